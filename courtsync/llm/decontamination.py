"""Find benchmark items in documents, allowing for edits.

An item with an error budget of ``e`` edits is split into ``e + 1`` pieces; whatever ``e``
edits do, one piece survives unchanged. All pieces are searched for at once with an
Aho-Corasick automaton, and each hit is verified with Myers' bit-parallel edit distance
over the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.common import read, texts

PIECE_CHARS = 16
BLOCK_BYTES = 8 << 20

_BLANKS = str.maketrans("\n\r\t ", "    ")


def _plain(text: str) -> str:
    """Lower case and plain blanks, with every character in its old place."""
    lower = text.lower()
    if len(lower) != len(text):  # a letter such as a dotted capital I grows: that one stays as it is
        lower = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    return lower.translate(_BLANKS)


def split_item(text: str, piece_chars: int = PIECE_CHARS) -> list[tuple[int, str]]:
    """(offset, piece) of the pieces of an item; their number less one is its error budget."""
    n = max(1, len(text) // piece_chars)
    bounds = [len(text) * k // n for k in range(n + 1)]
    return [(a, text[a:b]) for a, b in zip(bounds, bounds[1:])]


def char_masks(pattern: str) -> dict[str, int]:
    """For each character, the bits of the places where the pattern has it."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_end(masks: dict[str, int], n: int, text: str) -> tuple[int, int]:
    """Least edit distance of an ``n``-character pattern to any part of ``text``, and where that part ends."""
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score, best, end = full, 0, n, n, 0
    for j, c in enumerate(text):
        eq = masks.get(c, 0)
        same = (((eq & up) + up) ^ up) | eq | down
        rise, fall = down | ~(same | up) & full, up & same
        score += (1 if rise & top else 0) - (1 if fall & top else 0)
        if score < best:
            best, end = score, j + 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((eq | down) | rise) & full, rise & (eq | down)
    return best, end


class ItemMatcher:
    """All occurrences of a block of items in one text."""

    def __init__(self, items: list[tuple[int, str]], piece_chars: int):
        import ahocorasick
        self.items = [(key, text, char_masks(text), char_masks(text[::-1]), len(split_item(text, piece_chars)) - 1)
                      for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            for offset, piece in split_item(text, piece_chars):
                places.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, distance) of each occurrence within the item's error budget."""
        tried: dict[int, int] = {}
        for last, (n, where) in self.automaton.iter(text):
            for k, offset in where:
                at = last + 1 - n - offset
                if at < tried.get(k, -1 << 60):
                    continue  # the stretch of an occurrence already found
                key, item, masks, back, budget = self.items[k]
                if at >= 0 and text.startswith(item, at):
                    found = (at, at + len(item), 0)
                else:
                    low = max(0, at - budget)
                    part = text[low:at + len(item) + budget]
                    distance, end = best_end(masks, len(item), part)
                    if distance > budget:
                        continue
                    _, length = best_end(back, len(item), part[:end][::-1])
                    found = (low + end - length, low + end, distance)
                tried[k] = found[1] - budget
                yield key, *found


def benchmark_matches(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text",
                      piece_chars: int = PIECE_CHARS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents hold benchmark items: ``id, item_id, start, end, distance`` (code points).

    Letter case and the kind of blank don't matter. An item of ``n`` characters may differ by
    ``n // piece_chars - 1`` edits (none below two pieces). Items go to the tasks in blocks of
    about ``block_bytes`` of text, one pass over the documents per block, so any number of
    them fits. Null, empty and blank items match nothing, and neither do null or empty
    documents; repeated documents are reported once for each row.
    """
    docs = texts(documents, id_column, text_column).filter("text != ''")
    wanted = (texts(items, item_column, item_text_column).withColumn("text", F.trim("text"))
              .filter("text != ''").distinct())
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    types = docs.schema["id"].dataType.simpleString(), wanted.schema["id"].dataType.simpleString()
    schema = f"id {types[0]}, item_id {types[1]}, start int, end int, distance int"
    out = None
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        shared = documents.sparkSession.sparkContext.broadcast([(r["id"], _plain(r["text"])) for r in rows])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            matcher = ItemMatcher(shared.value, piece_chars)
            for batch in batches:
                found = [(key, *hit) for key, text in zip(batch["id"], batch["text"]) for hit in matcher.find(_plain(text))]
                yield pd.DataFrame(found, columns=["id", "item_id", "start", "end", "distance"])

        hits = docs.mapInPandas(search, schema)
        out = hits if out is None else out.unionByName(hits)
    return out if out is not None else documents.sparkSession.createDataFrame([], schema)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a ``benchmark`` item in ``documents``."""
    found = benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = benchmark_matches(documents, items).select(F.col("id").alias("doc_id")).distinct()
    return documents.join(leaked, documents["doc_id"].eqNullSafe(leaked["doc_id"]), "left_anti")
