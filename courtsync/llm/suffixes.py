"""Remove byte strings that an earlier document has too, exactly, with suffix arrays.

Every 50-byte string holds a sampled 20-byte seed that depends on the string alone, so
equal strings share a seed. Seeds travel with a hash of their surroundings: those that an
earlier document has in full are settled by it. Only where surroundings differ are their
bytes gathered, by seed. Each task puts the different ones into one suffix array and reads
off which 50-byte strings are equal and the least document that has them. A seed with more
surroundings than an array should hold has its strings compared one by one over all tasks.

The array comes from two-stage sorting: suffixes smaller than the suffix after them are
sorted directly, all others follow from those in one scan over the buckets of first bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from courtsync.llm.common import keep, read, texts
from courtsync.llm.learning import PRIME, PRIME_INVERSE, groups_of
from courtsync.llm.near_duplicates import _mix

LENGTH = 50
SEED_BYTES = 20
#: Bytes of surroundings put into one suffix array at a time, and most that a seed may have there.
ARRAY_BYTES = 4 << 20


def _words(data: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """The ``length`` bytes from each place on as big-endian numbers of eight bytes; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)]).astype(np.uint64)
    out = []
    for start in range(0, length, 8):
        word = np.zeros(len(at), np.uint64)
        for k in range(start, min(start + 8, length)):
            word = word << np.uint64(8) | padded[at + k]
        out.append(word)
    return out


def suffix_array(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes of ``data``, sorted by their first ``depth`` bytes at least."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix is smaller than the next one if the first different byte after it is larger.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    at = change[np.searchsorted(change, np.arange(n))]
    smaller = (at < n - 1) & (data[np.minimum(at + 1, n - 1)] > data[at])
    direct = np.flatnonzero(smaller)
    direct = direct[np.lexsort(_words(data, direct, depth)[::-1])]
    by_byte = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[n - 1]].append(np.array([n - 1]))  # follows from the empty suffix, the least of all
    out = []
    for byte in range(256):
        induced, new = [], np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(new):  # runs of the same byte go on in this bucket
            induced.append(new)
            before = new[new > 0] - 1
            new = before[(data[before] == byte) & ~smaller[before]]
        bucket = np.concatenate([*induced, direct[by_byte[byte]:by_byte[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > byte) & ~smaller[before]]
        order = np.argsort(data[before], kind="stable")
        bytes_found, starts = np.unique(data[before][order], return_index=True)
        for target, part in zip(bytes_found.tolist(), np.split(before[order], starts[1:]) if len(starts) else []):
            waiting[target].append(part)
    return np.concatenate(out)


def same_as_before(data: np.ndarray, sorted_starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one sorted before it."""
    same = np.ones(len(sorted_starts), bool)
    same[:1] = False
    for word in _words(data, sorted_starts, length):
        same[1:] &= word[1:] == word[:-1]
    return same


def seeds(batch: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(text, hash, name, first string, end of strings) of each sampled seed: it stands for the strings that start there.

    ``name`` is a hash of all bytes of these strings, its surroundings.
    """
    data = np.frombuffer(b"".join(batch) + bytes(SEED_BYTES), np.uint8)
    sizes = np.array([len(t) for t in batch])
    ends = np.cumsum(sizes)
    n = int(ends[-1]) if len(ends) else 0
    eight = np.zeros(n + SEED_BYTES - 8, np.uint64)
    for k in range(8):
        eight |= data[k:k + len(eight)].astype(np.uint64) << np.uint64(8 * k)
    hashes = np.zeros(n, np.uint64)
    for k in (*range(0, SEED_BYTES - 8, 8), SEED_BYTES - 8):
        hashes = _mix(hashes ^ eight[k:k + n])
    owner = np.repeat(np.arange(len(batch)), sizes)
    window = length - SEED_BYTES + 1
    count = np.maximum(sizes - length + 1, 0)
    strings = np.repeat(ends - sizes - (np.cumsum(count) - count), count) + np.arange(count.sum())
    # The least of each window by doubling: the least of 1, 2, 4, ... places, then of two overlapping runs.
    order, width = hashes.copy(), 1
    while 2 * width <= window:
        order[:n - width] = np.minimum(order[:n - width], order[width:])
        width *= 2
    least = np.minimum(order[strings], order[strings + window - width])
    new = np.ones(len(strings), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(strings) != 1)
    first = np.flatnonzero(new)
    run = np.diff(np.append(first, len(strings)))
    text, start = owner[strings[first]], strings[first]
    # A polynomial over every eight bytes in a row, from running sums; dividing by the power of its start makes it independent of the place.
    power = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, PRIME, np.uint64)]))
    inverse = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, PRIME_INVERSE, np.uint64)]))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(eight[:n]) * power[:n])])
    names = _mix((total[start + run + length - 8] - total[start]) * inverse[start] + run.astype(np.uint64))
    start = start - (ends - sizes)[text]
    return text, least[first].view(np.int64), names.view(np.int64), start, start + run


def repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, body, start, end``: stretches of bytes covered by ``length``-byte strings that a smaller id has too.

    ``documents`` has ``id`` (not null), ``text`` and ``body``, which tells apart rows that share an id.
    Stretches may overlap.
    """
    id_type = documents.schema["id"].dataType.simpleString()

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["text"].tolist()
            for part in groups_of(rows, 1 << 19):
                text, hashes, names, start, end = seeds([t.encode() for t in rows[part]], length)
                yield pd.DataFrame({"id": batch["id"].to_numpy()[part][text], "body": batch["body"].to_numpy()[part][text],
                                    "hash": hashes, "name": names, "place": start << 32 | end - start})

    found = documents.mapInPandas(sampled, f"id {id_type}, body int, hash long, name long, place long").repartition("hash")
    same, seed = W.partitionBy("hash", "name"), W.partitionBy("hash")
    found = found.withColumn("first", F.min("id").over(same)).select(
        "*", F.min("id").over(seed).alias("a"), F.max("id").over(seed).alias("b"), (F.min("name").over(seed) != F.max("name").over(seed)).alias("differ"))
    found = keep(found.filter("a < b and (differ or first < id)").select(
        "id", "body", "hash", F.expr("int(place >> 32)").alias("start"), F.expr("int((place >> 32) + (place & 4294967295))").alias("end"),
        (F.col("first") < F.col("id")).alias("settled")), "repeated-seeds")
    settled = found.filter("settled").select("id", "body", "start", (F.col("end") + length - 1).alias("end"))
    per_text = (found.filter("not settled").groupBy("id", "body")
                .agg(F.collect_list("hash").alias("hashes"), F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in groups_of(batch["text"].tolist(), 1 << 19):
                rows, pieces = batch.iloc[part], []
                for text, starts, ends in zip(rows["text"], rows["starts"], rows["ends"]):
                    data = text.encode()
                    pieces += [data[s:e + length - 1] for s, e in zip(starts.tolist(), ends.tolist())]
                count = rows["starts"].str.len().to_numpy()
                yield pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(), count), "body": np.repeat(rows["body"].to_numpy(), count),
                                    "hash": np.concatenate(rows["hashes"].tolist()), "start": np.concatenate(rows["starts"].tolist()), "piece": pieces})

    pieces = (documents.join(per_text, ["id", "body"]).select("id", "body", "text", "hashes", "starts", "ends")
              .mapInPandas(surroundings, f"id {id_type}, body int, hash long, start int, piece binary"))
    pieces = keep(pieces.withColumn("name", F.xxhash64("piece")), "byte-pieces")
    frequent = keep(pieces.groupBy("hash").agg(F.sum(F.length("piece")).alias("n")).filter(F.col("n") > ARRAY_BYTES).select("hash"), "frequent-seeds")

    def different(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hash", "name", "piece").agg(F.min("id").alias("first"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # Pieces of one seed stay together; the last seed may go on in the next batch.
            if rest["piece"].str.len().sum() >= ARRAY_BYTES:
                last = rest["hash"].to_numpy() == rest["hash"].iloc[-1]
                if not last.all():
                    yield least_owner(rest[~last], length)
                    rest = rest[last]
        if rest is not None and len(rest):
            yield least_owner(rest, length)

    owners = (different(pieces.join(frequent, "hash", "left_anti")).repartition("hash").sortWithinPartitions("hash")
              .mapInPandas(compared, f"hash long, name long, from int, to int, least {id_type}"))
    # Equal strings have the same seed, so those of frequent seeds only meet each other.
    strings = (different(pieces.join(frequent, "hash", "left_semi"))
               .select("hash", "name", "first", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("from"))
               .select("hash", "name", "first", "from", F.substring("piece", F.col("from") + 1, F.lit(length)).alias("string")))
    least = strings.groupBy("string").agg(F.min("first").alias("least"))
    owners = owners.unionByName(strings.join(least, "string").select("hash", "name", "from", (F.col("from") + 1).alias("to"), "least"))
    compared_spans = (pieces.select("id", "body", "hash", "name", "start").join(owners, ["hash", "name"]).filter("least < id")
                      .select("id", "body", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + length - 1).alias("end")))
    return settled.unionByName(compared_spans)


def least_owner(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """For each piece, runs of strings (``from``, ``to``) and the least id of any piece that has the same string."""
    sizes = pieces["piece"].str.len().to_numpy()
    data = np.frombuffer(b"".join(pieces["piece"]), np.uint8)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    start = np.cumsum(sizes) - sizes
    array = suffix_array(data, length)
    array = array[array + length <= (start + sizes)[owner[array]]]
    group = np.flatnonzero(~same_as_before(data, array, length))
    ids = pieces["first"].to_numpy()
    least = np.repeat(np.minimum.reduceat(ids[owner[array]], group), np.diff(np.append(group, len(array))))
    order = np.argsort(array)
    array, least = array[order], least[order]
    piece = owner[array]
    new = np.ones(len(array), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (least[1:] != least[:-1])
    first = np.flatnonzero(new)
    run = np.diff(np.append(first, len(array)))
    begin = array[first] - start[piece[first]]
    return pd.DataFrame({"hash": pieces["hash"].to_numpy()[piece[first]], "name": pieces["name"].to_numpy()[piece[first]],
                         "from": begin, "to": begin + run, "least": least[first]})


def remove_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept_sha256`` of every row, and ``kept`` bytes if asked for.

    A byte goes if a ``length``-byte string over it also starts in a document with a smaller
    id. Rows that share an id don't count as earlier than each other; a row with a null id
    is neither cut nor a reason to cut. Null and empty texts have no bytes.
    """
    docs = texts(documents, id_column, text_column).withColumn("body", F.hash("text"))
    spans = (repeated_strings(docs.filter("id is not null"), length)
             .groupBy("id", "body").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for whole, found in zip(text, spans):
            data, parts, at, runs = whole.encode(), [], 0, 0
            for s, e in sorted((r["start"], r["end"]) for r in found) if found is not None else ():
                if s > at or not runs:
                    parts.append(data[at:s])
                    runs += 1
                at = max(at, e)
            kept = b"".join(parts) + data[at:]
            out.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    done = docs.join(spans, ["id", "body"], "left").select("id", cut("text", "spans").alias("r"))
    return done.select("id", "r.n_bytes", "r.n_removed", "r.n_spans", "r.kept_sha256", *["r.kept"] * with_text)


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier one has."""
    return remove_repeated_strings(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
