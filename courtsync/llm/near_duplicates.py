"""Near-duplicate documents by DartMinHash signatures over word shingles.

Every shingle owns a region as wide as its weight. Hashed darts fall evenly over all
regions, the same ones wherever a shingle occurs, and each dart belongs to one signature
place. The earliest dart of each place makes the signature, so two texts agree in a place
with the probability of their weighted Jaccard similarity, and a long text costs one dart
per shingle instead of one hash per place and shingle.

Texts that agree in a band of places meet in a bucket. Each bucket compares its members
with a few leaders, then all members that are still in different groups with each other;
every link is verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.common import keep, likely_among, read, texts
from courtsync.llm.components import components
from courtsync.llm.learning import PRIME, Bytes, groups_of, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 21, 6
#: Members of a bucket that the others are compared with in each turn after the first.
LEADERS = 16
#: Turns go on while at least this share of the compared pairs is alike; what is left is compared in blocks.
WORTH_A_TURN = 0.05
#: Texts on either side of a block in which all are compared with all.
BLOCK_TEXTS = 128

_NOT_BLANK = np.ones(256, dtype=bool)
_NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Chance of at most 0, 1, 2, ... darts in a region of area one.
_DARTS = np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, k + 1)) for k in range(12)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(batch: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each run of ``words`` words; a shorter text is one shingle, a blank one has none."""
    data = Bytes(batch, _NOT_BLANK)
    hashes, owner = _mix(data.word_hashes()), data.word_text
    count = np.bincount(owner, minlength=len(batch))[:len(batch)]
    last = np.cumsum(count)
    left = last[owner] - np.arange(len(owner))  # words from here to the end of the text
    total = np.zeros(len(owner), np.uint64)
    for k in range(words):
        ahead = np.minimum(np.arange(len(owner)) + k, max(len(owner) - 1, 0))
        total = total * PRIME + np.where(left > k, hashes[ahead], np.uint64(0))
    whole = (left >= words) | (left == count[owner])
    return owner[whole], _mix(total[whole])


def repeats_apart(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give the second, third, ... occurrence of a shingle in a text hashes of their own: its weight is its count."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(hashes))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return owner, _mix(hashes + nth.astype(np.uint64) * PRIME)


def signatures(owner: np.ndarray, hashes: np.ndarray, n_texts: int, places: int = BANDS * ROWS) -> np.ndarray:
    """(text, place) array of dart numbers. Texts without a shingle keep the largest number."""
    out = np.full((n_texts, places), _NONE)
    count = np.bincount(owner, minlength=n_texts)
    depth, todo = places * (np.log(places) + 4), count > 0
    while todo.any():
        # Throw enough darts into every region for each place to get one; repeat deeper for the texts that lack some.
        levels = np.where(todo, np.ceil(depth / count.clip(1)), 0).astype(np.int64)
        per = levels[owner]
        region = np.repeat(np.arange(len(owner)), per)
        level = np.arange(len(region)) - np.repeat(np.cumsum(per) - per, per)
        seed = _mix(hashes[region] + (level.astype(np.uint64) + np.uint64(1)) * PRIME)
        darts = np.searchsorted(_DARTS, (seed >> np.uint64(11)) * 2.0 ** -53)
        cell = np.repeat(np.arange(len(region)), darts)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = _mix(seed[cell] + (nth.astype(np.uint64) + np.uint64(7)) * PRIME)
        # The upper bits of a dart are when it lands, which also tells it from others; the lower ones its place.
        landing = level.astype(np.uint64)[cell] << np.uint64(40) | dart >> np.uint64(24)
        spot = owner[region[cell]] * places + ((dart & np.uint64(0xFFFFFF)) * np.uint64(places) >> np.uint64(24)).astype(np.int64)
        full = np.full(n_texts * places, _NONE)
        np.minimum.at(full, spot, landing)
        full = full.reshape(n_texts, places)
        out[todo] = full[todo]
        todo = todo & (full == _NONE).any(1)
        depth *= 2
    return out


def similarity(a: list[str], b: list[str], weighted: bool = False) -> np.ndarray:
    """Jaccard similarity of the shingles of each pair of texts; 0 if either has none."""
    sides = []
    for batch in (a, b):
        owner, hashes = shingles(batch)
        if weighted:
            owner, hashes = repeats_apart(owner, hashes)
        bounds = np.searchsorted(owner, np.arange(len(batch) + 1))
        sides.append([np.unique(hashes[s:e]) for s, e in zip(bounds, bounds[1:])])
    out = np.zeros(len(a))
    for k, (x, y) in enumerate(zip(*sides)):
        if len(x) and len(y):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out[k] = both / (len(x) + len(y) - both)
    return out


def band_keys(documents: DataFrame, weighted: bool) -> DataFrame:
    """``id, digest, keys``: one bucket key per band, none for texts without words."""
    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows, found = batch.tolist(), []
            for part in groups_of(rows, 1 << 19):
                owner, hashes = shingles(rows[part])
                if weighted:
                    owner, hashes = repeats_apart(owner, hashes)
                n = part.stop - part.start
                signature = signatures(owner, hashes, n).reshape(n, BANDS, ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
                for k in range(ROWS):
                    key = _mix(key * PRIME + signature[:, :, k])
                some = np.bincount(owner, minlength=n) > 0
                found += [row if has else [] for row, has in zip(key.astype(np.int64), some)]
            yield pd.Series(found)

    return documents.select("id", F.unhex(F.md5("text")).alias("digest"), keys("text").alias("keys"))


def linked_groups(rows: pd.DataFrame, threshold: float, weighted: bool) -> pd.DataFrame:
    """``a, b``: a pair of alike texts for any two groups that have one, from either side (``rest``) of ``rows``."""
    owner, hashes = shingles(rows["text"].tolist())
    if weighted:
        owner, hashes = repeats_apart(owner, hashes)
    distinct, code = np.unique(hashes, return_inverse=True)
    cells = np.unique(code * len(rows) + owner)
    code, owner = cells // len(rows), cells % len(rows)
    size = np.bincount(owner, minlength=len(rows))
    rest = rows["rest"].to_numpy(bool)
    one, two = np.flatnonzero(rest), np.flatnonzero(~rest)
    both = np.zeros((len(one), len(two)))
    for start in range(0, len(distinct), 4096):
        part = slice(*np.searchsorted(code, (start, start + 4096)))
        has = np.zeros((len(rows), 4096), np.float32)
        has[owner[part], code[part] - start] = 1
        both += has[one] @ has[two].T
    x, y = np.nonzero(both / np.maximum(size[one][:, None] + size[two] - both, 1) >= threshold)
    ids, groups = rows["first"].to_numpy(), rows["group"].to_numpy()
    found = pd.DataFrame({"a": ids[one[x]], "b": ids[two[y]], "group_a": groups[one[x]], "group_b": groups[two[y]]})
    return found[found["group_a"] != found["group_b"]].drop_duplicates(["group_a", "group_b"])[["a", "b"]]


def links_between_groups(grouped: DataFrame, bodies: DataFrame, threshold: float, weighted: bool) -> DataFrame:
    """``a, b``: links between the groups that share a bucket of ``grouped`` (``key, first, group``).

    All members outside a bucket's largest group are compared with all members, in blocks
    that spread over tasks; a bucket of one group needs nothing.
    """
    sizes = grouped.groupBy("key", "group").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main"), F.count("*").alias("groups"))
             .filter("groups > 1 and n > 2")  # the first leader has seen both members of a pair
             .select("key", F.col("main.group").alias("main"), F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK_TEXTS).alias("rest_blocks")))
    members = grouped.join(mixed, "key")
    dealt = F.xxhash64("first")
    every = members.select("key", "first", "group", F.lit(False).alias("rest"), F.pmod(dealt, "blocks").alias("j"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1)).alias("i"))
    rest = members.filter("group != main").select("key", "first", "group", F.lit(True).alias("rest"), F.pmod(dealt, "rest_blocks").alias("i"),
                                                  F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"))
    id_type = grouped.schema["first"].dataType.simpleString()
    return (every.unionByName(rest).join(bodies.withColumnRenamed("id", "first"), "first").groupBy("key", "i", "j")
            .applyInPandas(lambda rows: linked_groups(rows, threshold, weighted), f"a {id_type}, b {id_type}"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """``id, component_id, kept`` of every row: the least id of its group of exact and near copies.

    Texts are near copies if at least ``threshold`` of their distinct five-word shingles are
    shared (``weighted``: counting repeats). Words are runs of non-blank characters as they
    stand. Rows that share an id are one document. Texts without a word are only kept
    together by their id, and a row with a null id stays alone (``component_id`` null, kept).
    """
    docs = texts(documents, id_column, text_column)
    sketched = keep(band_keys(docs, weighted), "band-keys")
    named = sketched.filter("id is not null and size(keys) > 0")
    copies = named.groupBy("digest").agg(F.min("id").alias("first"), F.min("keys").alias("keys"))
    buckets = copies.select("first", F.explode("keys").alias("key")).distinct()
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    buckets = keep(buckets.join(shared, "key"), "buckets")
    wanted = buckets.select(F.col("first").alias("id")).distinct()
    bodies = keep(likely_among(docs, wanted).join(wanted, "id"), "bucket-texts")

    @F.pandas_udf("boolean")
    def alike(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            found = [similarity(a[part].tolist(), b[part].tolist(), weighted) >= threshold
                     for part in slices(a.str.len() + b.str.len(), 1 << 20)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0, bool))

    grouped = buckets.withColumn("group", F.col("first"))
    links, tried, turn = None, None, 0
    while True:
        # Each bucket compares its members with a leader, which ties most groups together at once. Buckets
        # that still hold several groups take new leaders in each turn, until a turn finds little new.
        ranked = F.struct(F.xxhash64("first", F.lit(turn)).alias("h"), F.col("first").alias("leader"), F.col("group").alias("leader_group"))
        deal = F.pmod(F.xxhash64("first", F.lit(-1 - turn)), F.lit(LEADERS if turn else 1))
        leaders = (grouped.groupBy("key", deal.alias("deal")).agg(F.min(ranked).alias("l"))
                   .select("key", "l.leader", "l.leader_group"))
        # A text first meets the one leader that it shares the most buckets with, which is the likeliest to be alike.
        # From then on two groups meet in one pair a turn, however many members and buckets they share.
        meeting = ["group", "leader_group"] if turn else ["first"]
        pairs = (grouped.join(leaders, "key").filter("group != leader_group")
                 .groupBy("first", "leader", "group", "leader_group").agg(F.count("*").alias("shared"))
                 .groupBy(*meeting).agg(F.max(F.struct("shared", F.xxhash64("leader", F.lit(turn)), F.xxhash64("first", F.lit(turn)), "first", "leader")).alias("p"))
                 .select(F.greatest("p.first", "p.leader").alias("a"), F.least("p.first", "p.leader").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = keep(pairs, "new-pairs")
        text_a, text_b = (likely_among(bodies, pairs.select(F.col(side).alias("id"))).select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
                          for side in ("a", "b"))
        pairs = (pairs.join(text_a, "a").join(text_b, "b")
                 .select("a", "b", alike("text_a", "text_b").alias("alike")))
        pairs = keep(pairs, "pairs")
        found = pairs.filter("alike").select("a", "b")
        tried = pairs.select("a", "b") if tried is None else tried.unionByName(pairs.select("a", "b"))
        links = found if links is None else links.unionByName(found)
        if turn and found.count() <= WORTH_A_TURN * pairs.count():
            break
        groups = components(links)  # of all links so far
        grouped = (buckets.join(groups.withColumnRenamed("id", "first"), "first", "left")
                   .select("key", "first", F.coalesce("component_id", "first").alias("group")))
        turn += 1
    groups = components(links.unionByName(keep(links_between_groups(grouped, bodies, threshold, weighted), "late-links")))
    same_text = named.join(copies.select("digest", "first"), "digest").select(F.col("id").alias("a"), F.col("first").alias("b")).filter("a != b")
    groups = components(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionByName(same_text))
    return (sketched.select("id").join(groups, "id", "left")
            .select("id", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents with one row of each group of near copies, with all their columns."""
    dropped = near_duplicates(documents).filter("not kept").select(F.col("id").alias("doc_id")).distinct()
    left = documents.join(dropped, "doc_id", "left_anti")
    return left.filter("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.filter("doc_id is null"))
