"""Packing against a direct encoding, and its cutting and placing rules on small rows."""

import functools
import os
import random
import zlib

import numpy as np
import pytest

from courtsync.llm.packing import BestFit, WordIds, pack, token_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")


@functools.cache
def tokenizer():
    from tokenizers import Tokenizer
    loaded = Tokenizer.from_file(TOKENIZER)
    loaded.encode_special_tokens = True
    return loaded


def direct(text):
    return tokenizer().encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_cached_ids_equal_direct_ids():
    rng = random.Random(3)
    alphabet = ["a", "The", "don't", " ", " ", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\0", "é", "12", "²", "!!", "x.\ny", " ", "語", "<|endoftext|>"]
    known = WordIds(TOKENIZER, max_words=20)
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(12)))
        assert np.frombuffer(known.of_text(text), "<u4").tolist() == direct(text), repr(text)


@needs_tokenizer
def test_pieces_cover_documents_and_fill_sequences(spark):
    rows = [(1, "one two " * 40, "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (None, "word", "x"), (5, "longer text " * 300, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = pack(token_pieces(docs, TOKENIZER, length=64, with_ids=True), length=64).toPandas()
    for key, text, _ in rows:
        own = got[got.id.isna()] if key is None else got[got.id == key]
        own = own.sort_values("piece").drop_duplicates("piece")
        ids = [i for part in own.ids for i in part]
        assert ids == direct(text or "") + [2]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert (own.length.iloc[1:] == 64).all()
        assert [zlib.crc32(np.array(p, "<u4").tobytes()) for p in own.ids] == own.ids_crc32.tolist()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 64


@needs_tokenizer
def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, TOKENIZER)).count() == 0


def test_tightest_sequence_wins_and_fullest_closes():
    bins = BestFit(10, max_open=2)
    assert [bins.place(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]
    assert [bins.place(n) for n in (8, 9)] == [(2, 0), (3, 0)]  # sequence 3, with one free place, closes
    assert bins.place(1) == (2, 8)
    assert bins.place(4) == (0, 6)
