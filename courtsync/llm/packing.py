"""Pack tokenised documents into fixed-length training sequences by bounded-space best fit.

Each document becomes its token ids plus an end id; only documents longer than a sequence
are cut. Pieces then go, longest first, into the open sequence with the least room that
still holds them. A task keeps a fixed number of sequences open, found through a bitset
with one bit per free space; when one too many is open, the fullest closes.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from courtsync.llm.common import keep, read, texts

SEQUENCE_LENGTH = 1024
END_ID = 2
OPEN_SEQUENCES = 65_536
PIECES_PER_TASK = 200_000

# A space or line feed next to other white space belongs to a longer run, which the tokenizer splits by context.
_SPACE_RUN = re.compile(r"\s[ \n]|[ \n]\s|[ \n]\Z")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \n])")
#: How byte-level BPE tokenizers split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer by the bytes of each token.

    Its file writes printable Latin-1 bytes as themselves and the others, in order, as the
    characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=False)
    return {bytes(map(byte_of.__getitem__, token)): k for token, k in vocabulary.items()}


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes, found when first asked for.

    Texts are split where a word meets the space or line feed after it, which no token
    crosses, so most words of a text are known from earlier ones.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 400_000):
        super().__init__()
        self._encode = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=byte_level_ranks(tokenizer_file),
                                         special_tokens={}).encode_ordinary
        self._max_words = max_words

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._encode(word), dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > self._max_words:
            self.clear()
        if "\0" in text or _SPACE_RUN.search(text):
            words = _BEFORE_SPACE.split(text)
        else:
            words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One cache per Python worker, so that later tasks find the words of earlier ones."""
    return WordIds(tokenizer_file)


def _cuts(n_tokens: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; a remainder comes first so that the other pieces are full."""
    first = n_tokens % length or length
    return [(0, first)] + [(s, length) for s in range(first, n_tokens, length)]


def token_pieces(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut those longer than ``length``.

    Returns ``id, piece, start, length, ids_crc32`` and, if asked for, the ``ids``. Null and
    empty texts give one piece that holds the end id alone; a null id stays null.
    """
    docs = texts(documents, id_column, text_column)
    id_type = docs.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = word_ids(tokenizer_file), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = known.of_text(text) + end
                for k, (start, n) in enumerate(_cuts(len(ids) // 4, length)):
                    part = ids[4 * start:4 * (start + n)]
                    rows.append((key, k, start, n, zlib.crc32(part)) + ((np.frombuffer(part, "<u4").astype("i8"),) if with_ids else ()))
            out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)
            out["id"] = out["id"].astype(batch["id"].dtype)
            yield out

    return docs.mapInPandas(encode, f"id {id_type}, piece int, start long, length long, ids_crc32 long"
                            + ", ids array<long>" * with_ids)


class BestFit:
    """Open sequences of one task: one bit per free space, and the sequences with that much room."""

    def __init__(self, length: int, max_open: int):
        self.length, self.max_open = length, max_open
        self.free_bits, self.n_open, self.n_made = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.n_open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that ``size`` tokens go to and their offset in it."""
        fitting = self.free_bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.length, self.n_made
            self.n_made += 1
        left = free - size
        if left:
            self.by_free[left].append(number)
            self.free_bits |= 1 << left
            self.n_open += 1
            if self.n_open > self.max_open:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        return number, self.length - free


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, max_open: int = OPEN_SEQUENCES,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`.

    Pieces are dealt evenly over tasks of about ``pieces_per_task`` and each task fills its
    own sequences, so at most a handful per task stay short. The dealing and the order
    depend on the rows alone: a task that runs again gives the same sequences.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        bins = BestFit(length, max_open)
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch["length"].tolist()], dtype="i8").reshape(-1, 2)
            yield batch.assign(sequence_id=first + placed[:, 0], offset=placed[:, 1])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return (pieces.repartition(tasks, "id", "piece", "ids_crc32")
            .sortWithinPartitions(pieces["length"].desc(), "id", "piece", "ids_crc32")
            .mapInPandas(fill, schema))


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document of ``documents`` packed into sequences of at most 1024 tokens."""
    return packed(read(spark, folder, "documents"), tokenizer_file)


def packed(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per piece of a document: where it starts, its checksum, its sequence and offset there."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(keep(token_pieces(documents, path), "token-pieces")).withColumnRenamed("id", "doc_id")
