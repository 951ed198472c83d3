"""Count the tokens of texts, encoding each distinct text only once for all runs.

Counts are kept in a cache table keyed by the digest of a text and the digest of the
tokenizer. Texts are known by their content: white space, which this kind of tokenizer
drops, makes no difference. A run joins its digests to the cache, encodes one text for
each digest that has no count yet and appends those counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.common import keep, read, texts
from courtsync.sources.storage import exists, shared_root

TOKEN_LIMIT = 2048
#: Digests with more than this share of all rows are joined apart, so there are at most 1,000 of them.
FREQUENT = 0.001
CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


# An ASCII letter never shares a token with the punctuation or digit after it; an apostrophe may start "'s", and "|" ends special tokens.
_AFTER_WORD = re.compile(r"(?<=[A-Za-z])(?=[!-&(-@\[-`{}~])")


# Byte-level tokenizers write printable Latin-1 bytes as themselves and the others, in order, as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordCounts(dict):
    """Tokens of words, found when first asked for; no token of such a tokenizer crosses white space."""

    def __init__(self, tokenizer_file: str, max_words: int = 400_000):
        super().__init__()
        self._tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = self._tokenizer.model.tokenize
        self._max_words = max_words

    def __missing__(self, word: str) -> int:
        if word.isalpha() and max(word) < "\u0250" and "\u0130" not in word:
            # Latin letters in their composed form are a single word to the tokenizer too, and change by case alone.
            n = len(self._pieces(word.lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS)))
        else:
            n = len(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= 64:
            self[word] = n
        return n

    def of_text(self, text: str) -> int:
        if len(self) > self._max_words:
            self.clear()
        return sum(map(self.__getitem__, _AFTER_WORD.sub(" ", text).split(" ")))


@lru_cache(maxsize=1)
def word_counts(tokenizer_file: str) -> WordCounts:
    """One cache of words per Python worker."""
    return WordCounts(tokenizer_file)


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of the tokenizer's file and its library's version: counts of another tokenizer are never taken."""
    with open(tokenizer_file, "rb") as file:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\0" + file.read()).hexdigest()


def normalised(text):
    """Runs of ASCII white space as one space; letters stay, since special tokens depend on their case."""
    return F.regexp_replace(text, r"[ \t\n\r\f]+", " ")


def _with_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join on ``digest``; digests that many rows share don't gather in one task."""
    total = rows.count()
    often = rows.groupBy("digest").count().filter(F.col("count") > total * FREQUENT).select("digest")
    often = keep(often.join(counts, "digest", "left"), "frequent-digests")
    marked = rows.join(F.broadcast(often.withColumn("often", F.lit(True)).withColumnRenamed("n_tokens", "known")), "digest", "left")
    rare = marked.filter("often IS NULL").drop("often", "known").join(counts, "digest", "left")
    return rare.unionByName(marked.filter("often").withColumnRenamed("known", "n_tokens").drop("often"))


def count_tokens(documents: DataFrame, tokenizer_file: str, cache: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` of each row, in whole texts; null counts as empty, repeated rows stay.

    ``cache`` is the folder of the cache table. A run that stops halfway leaves counts that
    the next one uses; two runs at once may both store a count, which changes no result.
    """
    spark, version = documents.sparkSession, tokenizer_version(tokenizer_file)
    docs = texts(documents, id_column, text_column)
    digest = F.sha2(normalised(F.col("text")), 256).alias("digest")
    rows = keep(docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), digest), "text-digests")

    def cached() -> DataFrame:
        if not exists(spark, cache):
            return spark.createDataFrame([], "digest string, n_tokens long")
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_counts(tokenizer_file)
        for batch in batches:
            yield pd.DataFrame({"tokenizer": version, "digest": batch["digest"], "n_tokens": [known.of_text(t) for t in batch["text"]]})

    # One row stands for all texts of a digest: the first that has it.
    misses = rows.groupBy("digest").agg(F.min("id").alias("first")).join(cached(), "digest", "left_anti")
    misses = keep(misses, "missing-digests")  # its size is known then: few misses move no texts
    wanted = docs.withColumn("digest", digest).join(misses.withColumnRenamed("digest", "missing"), [
        F.col("digest") == F.col("missing"), F.col("id").eqNullSafe(F.col("first"))], "left_semi")
    wanted.select("digest", normalised(F.col("text")).alias("text")).mapInPandas(encode, CACHE_SCHEMA) \
        .write.mode("append").parquet(cache)
    return _with_counts(rows, cached()).select("id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``TOKEN_LIMIT`` tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read(spark, folder, "documents"), path, f"{shared_root(spark)}/llm/token-counts")
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
