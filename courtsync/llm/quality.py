"""Document quality from averaged vectors of hashed words and character n-grams.

Training learns a small vector for each hashed feature, averages them per document and
puts a softmax on top, by stochastic gradient descent in numpy. Averaging and the output
are both linear, so scoring needs one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.common import read
from courtsync.llm.learning import Bytes, buckets, fold, groups_of, labelled_sample

BUCKET_BITS = 18
GRAMS = (3, 5)
#: The bucket of the feature "this word repeats the one before it".
AGAIN = 0
#: Labelled documents of each class used for training, at most.
TRAINING_DOCUMENTS = 1500

_NOT_BLANK = np.ones(256, dtype=bool)
_NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False


def features(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word, every repeat of the word before, and every n-gram that doesn't run over a blank."""
    data = Bytes(batch, _NOT_BLANK)
    hashes = data.word_hashes()
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (data.word_text[1:] == data.word_text[:-1])) + 1
    owners = [data.word_text, data.word_text[again]]
    found = [buckets(hashes, BUCKET_BITS, 1), np.full(len(again), AGAIN)]
    size = len(data.data) - 8
    blank = ~_NOT_BLANK[data.data]
    owner = np.repeat(np.arange(len(batch) + 1), np.diff(np.append(data.text_starts, size)).clip(0))
    for n in GRAMS:
        # Blanks may stand at the ends of an n-gram: they mark where a word begins or ends.
        inner = np.concatenate([[0], np.cumsum(blank)])
        valid = np.flatnonzero(inner[n - 1:size + n - 1] == inner[1:size + 1])
        valid = valid[(valid >= 1) & (valid < data.text_starts[-1] - 1)]
        owners.append(owner[valid - 1])
        found.append(buckets(data.grams(n)[valid], BUCKET_BITS, n))
    return np.concatenate(owners), np.concatenate(found)


class QualityModel:
    """Scores texts with one weight per feature."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def scores(self, batch: list[str]) -> np.ndarray:
        out = np.zeros(len(batch))
        for part in groups_of(batch):
            n = part.stop - part.start
            owner, bucket = features(batch[part])
            total = np.bincount(owner, self.weights[bucket], n)[:n]
            out[part] = total / np.bincount(owner, minlength=n)[:n].clip(1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def train(batch: list[str], labels: np.ndarray, dim: int = 8, epochs: int = 6, rate: float = 2.0,
          seed: int = 7) -> QualityModel:
    """Learn feature vectors and a two-class softmax; without both classes every text scores the share of ones."""
    labels = np.asarray(labels, dtype=np.int64)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(1 << BUCKET_BITS), np.log(share / (1 - share)))
    rng = np.random.default_rng(seed)
    docs = []
    for text in batch:
        owner, bucket = features([text])
        ids, counts = np.unique(bucket, return_counts=True)
        docs.append((ids, counts / max(1, len(bucket))))
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dim)).astype(np.float32)
    output, bias = rng.normal(0, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    prior = np.bincount(labels, minlength=2) / len(labels)
    size, step = 16, 0
    total = epochs * -(-len(docs) // size)
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for at in range(0, len(docs), size):
            own = order[at:at + size]
            lr = rate * (1 - step / total)
            step += 1
            mean = np.stack([docs[i][1] @ vectors[docs[i][0]] if len(docs[i][0]) else np.zeros(dim) for i in own])
            logits = mean @ output + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(own)), labels[own]] -= 1
            error *= (0.5 / prior[labels[own]])[:, None]
            back = error @ output.T
            output -= lr * 0.1 * (mean.T @ error) / len(own)
            bias -= lr * 0.1 * error.mean(0)
            for i, gradient in zip(own, back):
                ids, share = docs[i]
                # Features are many and each share is tiny, so each vector takes a step relative to the largest share.
                vectors[ids] -= (lr * share / max(share.max(initial=0), 1e-9))[:, None] * gradient
    difference = output[:, 1] - output[:, 0]
    return QualityModel(vectors @ difference, bias[1] - bias[0])


def quality_of(spark: SparkSession, model: QualityModel):
    """A column function giving the quality (0 to 1) of whole texts; null counts as empty, which gets the model's bias."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores(batch.fillna("").tolist()))

    return score


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled rows outside the held-out third."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    sample = labelled_sample(documents, labels, "quality", fold("doc_id", 3) != 1, TRAINING_DOCUMENTS)
    score = quality_of(spark, train(sample["text"].tolist(), sample["y"].to_numpy()))
    return (documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
