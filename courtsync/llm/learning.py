"""What the text classifiers share: labelled samples, and texts as arrays of hashed words and n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = np.uint64(0x9E3779B97F4A7C15)
PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BATCH_CHARS = 1 << 17


def fold(id_column: str, parts: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``parts`` (null id: 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> pd.DataFrame:
    """At most ``per_class`` labelled texts of either class, whole, as ``text`` and ``y``.

    Which ones depends on a hash of the id alone. Ids with contradicting labels are left
    out. Only the chosen ids are joined to the documents, so the bound also holds for what
    is broadcast and what reaches the driver.
    """
    known = (labels.filter(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("y2")).filter("y = y2"))
    chosen = [known.filter(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    picked = chosen[0].unionByName(chosen[1]).select("doc_id", "y")
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").filter("text is not null")
    return rows.dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id", ignore_index=True)[["text", "y"]]


def slices(sizes: Iterable[int], max_size: int, max_rows: int | None = None) -> Iterator[slice]:
    """Consecutive slices of rows whose ``sizes`` add up to about ``max_size``, each of at most ``max_rows``."""
    start, total, end = 0, 0, 0
    for end, size in enumerate(sizes):
        if end > start and (total + size > max_size or end - start == max_rows):
            yield slice(start, end)
            start, total = end, 0
        total += size + 1
    if total:
        yield slice(start, end + 1)


def groups_of(texts: list[str], max_chars: int = BATCH_CHARS, max_texts: int | None = None) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``max_chars`` characters, so that arrays stay small."""
    return slices(map(len, texts), max_chars, max_texts)


class Bytes:
    """Texts joined by a line feed as one array of UTF-8 bytes, with the words of each.

    ``inside`` tells which byte values belong to words. ``starts`` and ``ends`` bound the
    words and ``word_text`` says which text each is in.
    """

    def __init__(self, texts: list[str], inside: np.ndarray):
        parts = [t.encode("utf-8", "replace") for t in texts]
        self.data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n" * 9, dtype=np.uint8)
        self.text_starts = 1 + np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
        mask = inside[self.data]
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.word_text = np.searchsorted(self.text_starts, self.starts, "right") - 1

    def word_hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word, the same wherever the word stands."""
        n = len(self.data)
        powers = np.full(n, PRIME)
        powers[0] = 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers))])
        powers[1:] = PRIME_INVERSE
        return (sums[self.ends] - sums[self.starts]) * np.cumprod(powers)[self.starts]

    def grams(self, n: int) -> np.ndarray:
        """The ``n`` bytes from each place on as one number (``n`` up to 8), for all places but the last eight."""
        size = len(self.data) - 8
        out = self.data[:size].astype(np.uint64)
        for k in range(1, n):
            out |= self.data[k:k + size].astype(np.uint64) << np.uint64(8 * k)
        return out


def buckets(hashes: np.ndarray, bits: int, salt: int) -> np.ndarray:
    """Hashes spread over ``2 ** bits`` buckets."""
    mixed = (hashes ^ np.uint64(salt)) * PRIME
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)).astype(np.int64)
