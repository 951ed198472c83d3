"""Passages that repeat across documents, exact or slightly changed, by collinear chaining.

Sampled runs of words (seeds) point each document to the first document with the same
seed. The shared seeds of two documents are chained in order, with a cost for gaps, by
means of a Fenwick tree; chains are then aligned on the texts to find where the passage
begins and ends.

The parts of a passage may each stand in other, still earlier documents. Where repeated
seeds led to no equal passage, pairs of successive seeds and all strings of the least
length are therefore looked up too, which lead to the first document that has those whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.common import keep, read, texts
from courtsync.llm.learning import PRIME, PRIME_INVERSE, Bytes, groups_of, slices
from courtsync.llm.near_duplicates import _NOT_BLANK, _mix

PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Words of a seed, and seeds of which the least is taken: any shared run of 17 words holds a shared seed.
SEED_WORDS, SEED_WINDOW = 6, 12
#: A chain ends where more words than this lie between two seeds, on either side.
MAX_GAP = 40
#: Words that are compared at a time where a passage is followed beyond its seeds.
STEP = 256


def seeds(batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, word number) of the sampled seeds of each text."""
    data = Bytes(batch, _NOT_BLANK)
    return sampled_seeds(_mix(data.word_hashes()), data.word_text, len(batch))


def sampled_seeds(words: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same from the hashes of all words and the text that each is in."""
    n = len(words) - SEED_WORDS + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    hashes = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        hashes = hashes * PRIME + words[k:k + n]
    hashes = _mix(hashes)
    hashes[owner[:n] != owner[SEED_WORDS - 1:]] = np.uint64(0xFFFFFFFFFFFFFFFF)  # would run into the next text
    padded = np.concatenate([hashes, np.full(SEED_WINDOW - 1, 0xFFFFFFFFFFFFFFFF, np.uint64)])
    least = np.arange(n)
    for k in range(1, SEED_WINDOW):
        ahead = np.minimum(np.arange(n) + k, n - 1)
        least = np.where(padded[k:k + n] < hashes[least], ahead, least)
    chosen = np.unique(least)
    chosen = chosen[hashes[chosen] != np.uint64(0xFFFFFFFFFFFFFFFF)]
    first_word = np.searchsorted(owner, np.arange(texts))
    return owner[chosen], hashes[chosen].view(np.int64), chosen - first_word[owner[chosen]]


def string_hashes(words: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each ``start`` on, from running sums: the same wherever the string stands."""
    powers = np.full(len(words) + 1, PRIME)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1])])
    powers[1:] = PRIME_INVERSE
    return (sums[start + length] - sums[start]) * np.cumprod(powers)[start]


def covering(strings: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Indexes of strings that cover all words that the given ones do.

    Where a text says the same over and over, equal strings overlap; only every so many of them are needed.
    """
    order = np.lexsort((start, strings))
    again = np.zeros(len(order), bool)
    again[1:] = (strings[order][1:] == strings[order][:-1]) & (np.diff(start[order]) <= length)
    if not again.any():
        return order
    kept, places = [], start[order].tolist()
    for k, (place, more) in enumerate(zip(places, again.tolist())):
        if more and len(kept) > 1 and place <= places[kept[-2]] + length and again[kept[-1]]:
            kept[-1] = k  # reaches as far back as the one it stands for, and further ahead
        else:
            kept.append(k)
    return order[kept]


def longer_keys(text: str, repeated: np.ndarray, settled: list[tuple[int, int]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, word number) of the strings of ``length`` words and the pairs of successive seeds that earlier documents may have.

    ``repeated`` has the places of the seeds that an earlier document has; a string with two
    other seeds needs no key, as those lead to this document. Neither does what lies whole in
    one of ``settled``, the (first word, end) of passages known to be equal to earlier ones.
    """
    words = _mix(Bytes([text], _NOT_BLANK).word_hashes())
    n = len(words)
    at = sampled_seeds(words, np.zeros(n, np.int64), 1)
    known = np.isin(at[2], repeated)
    reach = np.zeros(n + 1, np.int64)  # for each word, the furthest end of a settled passage that has begun
    for start, end in settled:
        reach[start] = max(reach[start], end)
    reach = np.maximum.accumulate(reach)
    pair = np.flatnonzero(known[1:] & known[:-1])
    pair = pair[reach[at[2][pair]] < at[2][pair + 1] + SEED_WORDS]
    hashes = at[1].view(np.uint64)
    pairs = _mix(hashes[pair] * PRIME + hashes[pair + 1])
    new = np.zeros(n + 1, np.int64)
    new[at[2][~known] + 1] = 1
    new = np.cumsum(new)
    start = np.arange(max(n - length + 1, 0))
    start = start[(new[np.maximum(start + length - SEED_WORDS + 1, start)] <= new[start] + 1) & (reach[start] < start + length)]
    strings = string_hashes(words, start, length)
    needed = covering(strings, start, length)
    strings, start = strings[needed], start[needed]
    return np.concatenate([_mix(strings), pairs]).view(np.int64), np.concatenate([start, at[2][pair]])


def diagonals(at: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, seeds) of each run of seeds that keep their distance between the texts, without wide gaps."""
    order = np.lexsort((at, there - at))
    new = np.ones(len(at), bool)
    new[1:] = (np.diff((there - at)[order]) != 0) | (np.diff(at[order]) > MAX_GAP)
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(at))
    return order[first], order[end - 1], end - first


def chains(at: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Chains of seeds that rise on both sides; each is an array of indexes into ``at`` and ``there``.

    What is chained are runs of seeds at one distance, of which a chain holds the first and
    the last. The best chain up to a run is found in a Fenwick tree over the places in the
    other text, whose entries hold scores freed of the gap cost, which is linear in both places.
    """
    first, last, seeds_in = diagonals(at, there)
    if len(first) == 1:
        return [np.array([first[0], last[0]])]
    places = np.unique(there[last])
    size = len(places)
    tree = [(-1e18, -1)] * (size + 1)
    cost, before, value = 1 / (4 * MAX_GAP), [-1] * len(first), [0.0] * len(first)
    below = np.searchsorted(places, there[first]).tolist()  # runs that end before this one begins
    rank = (np.searchsorted(places, there[last]) + 1).tolist()
    begin, finish = at[first], at[last]
    start_cost, end_cost = (cost * (begin + there[first])).tolist(), (cost * (finish + there[last])).tolist()
    ended, done = np.argsort(finish, kind="stable").tolist(), 0
    begins, finishes, weight = begin.tolist(), finish.tolist(), seeds_in.tolist()
    for i in np.lexsort((-there[first], begin)).tolist():
        while finishes[ended[done]] < begins[i]:
            j = ended[done]
            entry, k = (value[j] + end_cost[j], j), rank[j]
            while k <= size:
                if entry > tree[k]:
                    tree[k] = entry
                k += k & -k
            done += 1
        best, k = (-1e18, -1), below[i]
        while k:
            if tree[k] > best:
                best = tree[k]
            k &= k - 1
        score = best[0] - start_cost[i]
        if score > 0:
            before[i] = best[1]
        value[i] = max(score, 0.0) + weight[i]
    # Follow links from the last runs on; a run belongs to the first chain that reaches it.
    out, used = [], [False] * len(first)
    for i in reversed(ended):
        chain: list[int] = []
        while i >= 0 and not used[i]:
            used[i] = True
            if chain and (begins[chain[-1]] - finishes[i] > MAX_GAP or there[first[chain[-1]]] - there[last[i]] > MAX_GAP):
                out.append(chain)
                chain = []
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain)
    ends = np.stack([first, last], 1)
    return [ends[c[::-1]].reshape(-1) for c in out]


def _matching(words: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(words, equal words) that go on matching from each place in ``a`` and ``b`` on, single changed words included.

    ``room`` has how many words there are at most; less than ``least`` words may count as none.
    ``words`` ends with ``STEP`` words or more that are in no text.
    """
    ahead = np.lib.stride_tricks.sliding_window_view(words, STEP)
    total, equal = np.zeros((2, len(a)), np.int64)
    todo = np.flatnonzero(room > 0)
    while len(todo):  # in steps, so that long equal stretches cost little more than their length
        on = []
        for k in range(0, len(todo), 1024):
            own = todo[k:k + 1024]
            same = ahead[(a + total)[own]] == ahead[(b + total)[own]]
            same &= np.arange(STEP) < (room - total)[own, None]
            some = 4 * np.bitwise_count(same.view(np.uint64)).sum(1, dtype=np.int64) > 3 * least  # over three in four must be equal
            own, same = own[some], same[some]
            score = np.cumsum(np.where(same, np.int16(1), np.int16(-3)), axis=1, dtype=np.int16)
            best = score.argmax(1)
            top = score[np.arange(len(own)), best].astype(np.int64)
            best = np.where(top > 0, best + 1, 0)
            total[own] += best
            equal[own] += np.where(top > 0, (3 * best + top) // 4, 0)  # the score is that of the equal words less thrice the others
            on.append(own[(best == STEP) & (total[own] < room[own])])
        todo, least = np.concatenate(on), 1
    return total, equal


def _extend(words: np.ndarray, a: np.ndarray, b: np.ndarray, room_a: np.ndarray, room_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words from a on, words from b on, equal words) that match, a few added or missing words included."""
    i, equal = _matching(words, a, b, np.minimum(room_a, room_b))
    j, todo = i.copy(), np.arange(len(a))
    while len(todo):
        moved = []
        for x, y in ((0, 1), (1, 0), (0, 2), (2, 0), (0, 3), (3, 0)):
            n, same = _matching(words, (a + i)[todo] + x, (b + j)[todo] + y, np.minimum((room_a - i)[todo] - x, (room_b - j)[todo] - y), SEED_WORDS)
            goes_on = n >= SEED_WORDS
            own = todo[goes_on]
            i[own] += x + n[goes_on]
            j[own] += y + n[goes_on]
            equal[own] += same[goes_on]
            moved.append(own)
            todo = todo[~goes_on]
        todo = np.concatenate(moved)
    return i, j, equal


def _between(a: np.ndarray, b: np.ndarray, at: np.ndarray, there: np.ndarray) -> int:
    """How many words are equal from the first seed of a chain up to the last."""
    equal = 0
    for i, j, x, y in zip(at, at[1:], there, there[1:]):
        if j - i == y - x:
            equal += np.count_nonzero(a[i:j] == b[x:y])
        else:  # words were added or taken out between the seeds: match what follows one and precedes the other
            n = min(j - i, y - x)
            first = np.cumprod(a[i:i + n] == b[x:x + n]).sum()
            equal += first + min(np.cumprod((a[j - n:j] == b[y - n:y])[::-1]).sum(), n - first)
    return int(equal)


class Alignment:
    """The words of some texts, to find the passages around chains of seeds; many chains are aligned at once."""

    def __init__(self, batch: list[str]):
        data = Bytes(batch, _NOT_BLANK)
        gap = np.zeros(STEP, np.uint64)
        self.words = np.concatenate([gap, data.word_hashes(), gap])
        self.backwards = self.words[::-1].copy()
        self.bounds = STEP + np.searchsorted(data.word_text, np.arange(len(batch) + 1))
        points = np.cumsum((data.data & 0xC0) != 0x80)
        before = points[data.text_starts[data.word_text] - 1]  # code points up to the line feed in front of the text
        self.starts, self.ends = points[data.starts - 1] - before, points[data.ends - 1] - before

    def align(self, text: np.ndarray, other: np.ndarray, chains: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, start there, share of equal words) of the passage around each chain, in words of ``text`` and ``other``."""
        first, first_there, last, last_there = np.array([(at[0], there[0], at[-1], there[-1]) for at, there in chains], np.int64).T
        a, b = self.bounds[text], self.bounds[other]
        right, right_there, equal = _extend(self.words, a + last, b + last_there, self.bounds[text + 1] - a - last, self.bounds[other + 1] - b - last_there)
        size = len(self.words)
        left, left_there, more = _extend(self.backwards, size - a - first, size - b - first_there, first, first_there)
        equal += more + [_between(self.words[x:], self.words[y:], at.tolist(), there.tolist()) for x, y, (at, there) in zip(a.tolist(), b.tolist(), chains)]
        start, end, start_there, end_there = first - left, last + right, first_there - left_there, last_there + right_there
        return start, end, start_there, equal / np.maximum(np.maximum(end - start, end_there - start_there), 1)


def passages_around(texts: list[str], others: list[str], chains: list[list[tuple[np.ndarray, np.ndarray]]], min_words: int, threshold: float) -> list[list[dict]]:
    """The passages that each text shares with the other one, from the chains of seeds (places here and there) between them.

    Long chains come first: where a text repeats itself, their passages hold the others whole.
    """
    number = {text: k for k, text in enumerate(dict.fromkeys([*texts, *others]))}
    known = Alignment(list(number))
    text_number, other_number = (np.array([number[text] for text in side]) for side in (texts, others))
    found: list[list[dict]] = [[] for _ in texts]
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    waiting = [sorted(((int(at[0]), int(at[-1]) + min_words, (at, there)) for at, there in rows), key=lambda r: r[0] - r[1])[::-1] for rows in chains]

    def held(k: int, first: int, end: int) -> bool:
        for a, b in spans[k]:
            if a <= first and end <= b:
                return True
        return False

    todo, most = [k for k, rows in enumerate(waiting) if rows], 1
    while todo:  # one chain of each pair, then up to 4, 16, ... of those that no passage holds
        taken = []
        for k in todo:
            full = len(taken) + most
            while waiting[k] and len(taken) < full:
                first, end, chain = waiting[k].pop()
                if not held(k, first, end):
                    taken.append((k, first, end, chain))
        if taken:
            pair = np.array([k for k, *_ in taken])
            text, other = text_number[pair], other_number[pair]
            start, end, there, share = known.align(text, other, [chain for *_, chain in taken])
            good = np.flatnonzero((end - start >= min_words) & (share >= threshold))
            text, other, start, end, there, share = (column[good] for column in (text, other, start, end, there, share))
            mine, theirs = known.bounds[text] - STEP, known.bounds[other] - STEP
            rows = (start, known.starts[mine + start], known.ends[mine + end - 1], known.starts[theirs + there], end - start, share,
                    end - start == known.bounds[text + 1] - known.bounds[text])
            for n, *row in zip(good.tolist(), *(column.tolist() for column in rows)):
                k, first, last, _ = taken[n]
                if not held(k, first, last):
                    found[k].append(dict(zip(("at", "start", "end", "source_start", "words", "similarity", "whole"), row)))
                    spans[k].append((row[0], row[0] + row[4]))
        todo, most = [k for k in todo if waiting[k]], most * 4
    return found


def shared_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    min_words: int = PASSAGE_WORDS, threshold: float = SIMILARITY) -> DataFrame:
    """``id, start, end, source_id, source_start, words, similarity``: passages that an earlier document has too.

    Earlier means a smaller id, so one copy of each passage is never reported. Offsets are
    code points; ``words`` counts the words of the passage, at least ``min_words``, of which
    a share of ``threshold`` or more are the same in the source. Rows with a null id or text take no
    part; of rows that share an id, the text that sorts first counts.
    """
    docs = texts(documents, id_column, text_column).filter("id is not null and text != ''")

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["text"].tolist()
            for part in groups_of(rows, 1 << 19):
                owner, hashes, at = seeds(rows[part])
                yield pd.DataFrame({"id": batch["id"].to_numpy()[part][owner], "hash": hashes, "at": at})

    id_type = docs.schema["id"].dataType.simpleString()
    posting = f"id {id_type}, hash long, at int"

    def links(postings: DataFrame) -> DataFrame:
        """The postings whose hash stands earlier, with the document and place of the first, for hashes of several documents."""
        firsts = (postings.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last"))
                  .filter("first.id < last").select("hash", F.col("first.id").alias("source"), F.col("first.at").alias("there")))
        return postings.join(firsts, "hash").filter("id != source or at != there").select("id", "at", "source", "there")

    def unsettled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in groups_of(batch["text"].tolist(), 1 << 19):
                rows = batch.iloc[part]
                found = [longer_keys(text, repeated, [(r["at"], r["end"]) for r in settled] if settled is not None else [], min_words)
                         for text, repeated, settled in zip(rows["text"], rows["repeated"], rows["settled"])]
                hashes, at = (np.concatenate(column) for column in zip(*found))
                yield pd.DataFrame({"id": rows["id"].to_numpy().repeat([len(places) for _, places in found]), "hash": hashes, "at": at})

    shared = keep(links(keep(docs.mapInPandas(sampled, posting), "seeds")), "seed-links")
    found = keep(aligned_links(docs, shared, min_words, threshold, SEED_WORDS + 1), "passages")
    settled = (found.filter("similarity = 1").groupBy("id")
               .agg(F.collect_set(F.struct("at", (F.col("at") + F.col("words")).alias("end"))).alias("settled")))
    # A text that repeats itself leads others to its first seeds only, which make no chain: it needs longer keys too.
    known = shared.select("id", "at").unionByName(shared.filter("id = source").select("id", F.col("there").alias("at")))
    repeated = known.groupBy("id").agg(F.collect_set("at").alias("repeated")).filter("size(repeated) > 1")
    repeated = repeated.join(found.filter("whole and similarity = 1"), "id", "left_anti")  # nothing of these is left to find
    longer = (docs.join(repeated.join(settled, "id", "left"), "id").select("id", "text", "repeated", "settled")
              .mapInPandas(unsettled, posting))
    more = aligned_links(docs, links(keep(longer, "longer-keys")), min_words, threshold, 0)
    return found.unionByName(more).drop("at", "whole").distinct()


def aligned_links(docs: DataFrame, links: DataFrame, min_words: int, threshold: float, least: int) -> DataFrame:
    """The passages around ``links`` (``id, at, source, there``), from chains of ``least`` words on; ``at`` is the first word.

    Of a text that repeats itself, passages within a longer one from the same source aren't listed again.
    """
    grouped = links.filter("id != source").groupBy("id", "source").agg(F.collect_list("at").alias("at"), F.collect_list("there").alias("there"))
    if least > SEED_WORDS:  # a single seed is too short
        grouped = grouped.filter("size(at) > 1")

    # The chains of a pair stand one after another; ``sizes`` tells how many seeds each has.
    @F.pandas_udf("at array<int>, there array<int>, sizes array<int>")
    def chained(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int32)
        for ats, theres in batches:
            found = []
            for at, there in zip(ats, theres):
                if len(at) == 1:
                    found.append((at, there, np.ones(1, np.int32)) if SEED_WORDS >= least else (none, none, none))
                    continue
                at, there = np.asarray(at, np.int32), np.asarray(there, np.int32)
                long = [c for c in chains(at, there) if at[c[-1]] + SEED_WORDS - at[c[0]] >= least]
                every = np.concatenate(long) if long else np.zeros(0, np.int64)
                found.append((at[every], there[every], np.array([len(c) for c in long], np.int32)))
            yield pd.DataFrame(found, columns=["at", "there", "sizes"])

    candidates = keep(grouped.select("id", "source", chained("at", "there").alias("chains")).select("id", "source", "chains.*")
                      .filter("size(sizes) > 0"), "chains")
    wanted = candidates.select("id").unionByName(candidates.select(F.col("source").alias("id"))).distinct()
    bodies = keep(docs.join(wanted, "id").groupBy("id").agg(F.min("text").alias("text")), "passage-texts")

    @F.pandas_udf("array<struct<at:int,start:int,end:int,source_start:int,words:int,similarity:double,whole:boolean>>")
    def aligned(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for text, other, at, there, sizes in batches:
            out = []
            for part in slices(text.str.len() + other.str.len(), 1 << 20):
                found = []
                for mine, theirs, n in zip(at[part], there[part], sizes[part]):
                    ends = np.cumsum(n).tolist()
                    found.append([(mine[i:j], theirs[i:j]) for i, j in zip([0, *ends], ends)])
                out += passages_around(text[part].tolist(), other[part].tolist(), found, min_words, threshold)
            yield pd.Series(out)

    return (candidates.join(bodies, "id")
            .join(bodies.select(F.col("id").alias("source"), F.col("text").alias("other")), "source")
            .select("id", "source", F.explode(aligned("text", "other", "at", "there", "sizes")).alias("p"))
            .select("id", "p.at", "p.start", "p.end", F.col("source").alias("source_id"), "p.source_start", "p.words", "p.similarity",
                    "p.whole"))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more in ``documents`` that a document with a smaller id has too."""
    return shared_passages(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def without_shared_passages(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of all but the first, with all their columns.

    ``n_chars`` follows the text. Documents of which nothing but blanks is left are dropped.
    """
    found = max(documents.columns, key=len) + "_passages"  # longer than any column, so that no name clashes
    spans = (shared_passages(documents).groupBy(F.col("id").alias("doc_id"))
             .agg(F.collect_list(F.struct("start", "end")).alias(found)))

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for whole, found in zip(text, spans):
            if found is not None and whole is not None:
                parts, at = [], 0
                for s, e in sorted((r["start"], r["end"]) for r in found):
                    if e > at:
                        parts.append(whole[at:max(s, at)])
                        at = e
                whole = "".join(parts) + whole[at:]
            out.append(whole)
        return pd.Series(out, dtype=object)

    joined = documents.join(spans, "doc_id", "left").withColumn("text", F.when(F.col(found).isNull(), F.col("text")).otherwise(cut("text", found)))
    joined = joined.filter(F.col(found).isNull() | (F.trim("text") != ""))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.when(F.col(found).isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return joined.select(*documents.columns)
