"""Token counts against the tokenizer itself, and what the cache saves a second run."""

import os
import random

import pytest
import tokenizers

from courtsync.llm import token_counts
from courtsync.llm.token_counts import WordCounts, count_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")


def direct(text):
    return len(tokenizers.Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids)


def test_counts_by_word_equal_direct_counts():
    rng, whole = random.Random(3), tokenizers.Tokenizer.from_file(TOKENIZER)
    alphabet = ["a", "The", "don't", " ", " ", "é", "é", "́", "12", "²", "!", "x.\ny", "\xa0", "語", "<|endoftext|>", "<|ENDOFTEXT|>", "İ",
                "ΑΣ", "\x1c", "\x85", "̸", *map(chr, range(33, 127)), *map(chr, range(192, 400))]
    known = WordCounts(TOKENIZER, max_words=500)
    for _ in range(5000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(12)))
        assert known.of_text(text) == len(whole.encode(text, add_special_tokens=False).ids), repr(text)


def test_odd_rows_and_the_cache(spark, tmp_path):
    texts = ["one two", "one \n\t two", None, "", "  ", "ONE two", "word " * 3000, "<|endoftext|> end", "x" * 20_000, "one two"]
    rows = [(None if k == 5 else k, t, "x", 1) for k, t in enumerate(texts)] + [(1, "one two", "x", 1)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, n_tokens int")
    cache = str(tmp_path / "cache")
    want = sorted((repr(k), len((t or "").encode()), direct(t)) for k, t, *_ in rows)

    def counted():
        return sorted((repr(r["id"]), r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, TOKENIZER, cache).collect())
    assert counted() == want
    stored = spark.read.parquet(cache)
    assert stored.select("digest").distinct().count() == 7
    before = stored.count()
    assert counted() == want
    assert spark.read.parquet(cache).count() == before  # nothing was encoded again


def test_counts_of_another_tokenizer_are_not_taken(spark, tmp_path, monkeypatch):
    docs, cache = spark.createDataFrame([(1, "one two")], "doc_id long, text string"), str(tmp_path / "cache")
    spark.createDataFrame([("other", "x", 99)], token_counts.CACHE_SCHEMA).write.parquet(cache)
    assert count_tokens(docs, TOKENIZER, cache).first()["n_tokens"] == direct("one two")


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, TOKENIZER, str(tmp_path / "cache")).count() == 0
