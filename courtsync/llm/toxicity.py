"""Toxicity from a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters as the sum of a vector of
its own and the mean vector of the character 4-grams it begins with, so that unseen
endings of a known stem still count. Two gated recurrent layers read the window in both directions, attention
pools their states into one, and a text scores as its highest window. Training is plain
numpy: since labels are per text, each pass learns from the window that now scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.common import keep, read
from courtsync.llm.learning import Bytes, buckets, fold, groups_of, labelled_sample

WINDOW, STRIDE = 64, 32
WORD_BITS, GRAM_BITS, GRAMS, DIM, STATE = 16, 15, 4, 16, 8
#: From this score on a text counts as toxic; training shifts the scores so that it parts the classes best.
CUT = 0.3
#: Labelled documents of each class used for training, at most.
TRAINING_DOCUMENTS = 1500

_WORD = np.zeros(256, dtype=bool)
_WORD[128:] = True
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _WORD[_c] = True
_CLOSED = 30.0  # input to the update gate that keeps the state as it is, for places after the last word


class Words:
    """Hashed words of some texts with their character 4-grams, and the windows over them."""

    def __init__(self, batch: list[str]):
        data = Bytes([t.lower() for t in batch], _WORD)
        self.word = buckets(data.word_hashes(), WORD_BITS, 3).astype(np.int32)
        # 4-grams start at the blank before a word and end within it; short words repeat their last one.
        last = np.maximum(data.ends - 4, data.starts - 1)
        at = np.minimum(data.starts[:, None] + np.arange(-1, GRAMS - 1), last[:, None])
        self.gram = buckets(data.grams(4)[at], GRAM_BITS, 5).astype(np.int32)
        count = np.bincount(data.word_text, minlength=len(batch))[:len(batch)]
        self.text_starts = begin = np.cumsum(count) - count
        n_windows = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
        self.text = np.repeat(np.arange(len(batch)), n_windows)
        k = np.arange(len(self.text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        # The last window of a text ends with it; only texts shorter than a window have empty places.
        start = np.minimum(k * STRIDE, np.maximum(count - WINDOW, 0)[self.text])
        self.start = begin[self.text] + start
        self.length = np.minimum(count[self.text] - start, WINDOW)


def joined_words(batch: list[str]) -> Words:
    """The same as ``Words(batch)``, made in small groups to spare memory."""
    parts = [Words(batch[p]) for p in groups_of(batch)]
    texts, words = (np.cumsum([0, *(len(getattr(p, a)) for p in parts)]) for a in ("text_starts", "word"))
    out = parts[0]
    for name, shift in (("text_starts", words), ("text", texts), ("start", words), ("length", words * 0), ("word", words * 0), ("gram", words * 0)):
        setattr(out, name, np.concatenate([getattr(p, name) + by.astype(getattr(p, name).dtype) for p, by in zip(parts, shift)]))
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


class Network:
    """Parameters, scores and gradients; ``gates`` hold update, reset and candidate for either direction."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {
            "word": normal(0.1, 1 << WORD_BITS, DIM), "gram": normal(0.1, 1 << GRAM_BITS, DIM),
            "input": normal(0.3, 2, DIM, 3 * STATE), "bias": np.zeros((2, 3 * STATE), np.float32),
            "state": normal(0.3, 2, STATE, 3 * STATE), "attend": normal(0.3, 2 * STATE),
            "out": normal(0.3, 2 * STATE), "out_bias": np.array([-1.0], np.float32),
        }

    def vectors(self, word: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """The input vector of every word, and one of zeros for places without a word."""
        out = np.zeros((len(word) + 1, DIM), np.float32)
        for k in range(GRAMS):
            out[:-1] += self.p["gram"][gram[:, k]]
        out[:-1] *= 1 / GRAMS
        out[:-1] += self.p["word"][word]
        return out

    @staticmethod
    def places(words: Words, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word number, filled) per step and window; empty places take the last, zero vector."""
        steps = np.arange(WINDOW)[:, None]
        filled = steps < words.length[windows]
        return np.where(filled, words.start[windows] + steps, len(words.word)), filled

    def forward(self, x: np.ndarray, filled: np.ndarray, memory: list | None = None) -> np.ndarray:
        """Log odds of each window from its vectors ``x`` (step, window, dim); ``memory`` keeps what gradients need."""
        steps, n = filled.shape
        states = np.empty((steps, n, 2 * STATE), np.float32)
        full = filled.all()
        for d in (0, 1):
            gates = (x.reshape(-1, DIM) @ self.p["input"][d] + self.p["bias"][d]).reshape(steps, n, -1)
            if not full:
                gates[:, :, :STATE][~filled] = _CLOSED
            h, kept, weights = np.zeros((n, STATE), np.float32), [], self.p["state"][d]
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                inner = h @ weights
                both = _sigmoid(gates[t, :, :2 * STATE] + inner[:, :2 * STATE])
                update, reset = both[:, :STATE], both[:, STATE:]
                candidate = np.tanh(gates[t, :, 2 * STATE:] + reset * inner[:, 2 * STATE:])
                before, h = h, candidate + update * (h - candidate)
                states[t, :, d * STATE:(d + 1) * STATE] = h
                if memory is not None:
                    kept.append((t, before, inner[:, 2 * STATE:], update, reset, candidate))
            if memory is not None:
                memory.append(kept)
        energy = states @ self.p["attend"]
        energy[~filled] = -1e9
        weight = np.exp(energy - energy.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if memory is not None:
            memory += [states, weight, pooled]
        return pooled @ self.p["out"] + self.p["out_bias"][0]

    def gradients(self, x: np.ndarray, filled: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weighted log loss for the dense parameters, and for ``x``."""
        memory: list = []
        error = (_sigmoid(self.forward(x, filled, memory)) - target) * weight
        steps_of, (states, share, pooled) = memory[:2], memory[2:]
        g = {k: np.zeros_like(v) for k, v in self.p.items() if k not in ("word", "gram")}
        g["out"], g["out_bias"] = error @ pooled, np.array([error.sum()], np.float32)
        d_pooled = error[:, None] * self.p["out"]
        d_energy = share * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(1))
        g["attend"] = np.einsum("tn,tnh->h", d_energy, states)
        d_states = share[:, :, None] * d_pooled + d_energy[:, :, None] * self.p["attend"]
        dx = np.zeros_like(x)
        for d in (0, 1):
            back, weights = np.zeros((x.shape[1], STATE), np.float32), self.p["state"][d]
            for t, before, inner, update, reset, candidate in reversed(steps_of[d]):
                dh = d_states[t, :, d * STATE:(d + 1) * STATE] + back
                d_candidate = dh * (1 - update) * (1 - candidate ** 2)
                d_gates = np.concatenate([dh * (before - candidate) * update * (1 - update),
                                          d_candidate * inner * reset * (1 - reset), d_candidate], 1)
                d_gates[~filled[t], :STATE] = 0
                d_inner = d_gates.copy()
                d_inner[:, 2 * STATE:] *= reset
                back = dh * update + d_inner @ weights.T
                g["state"][d] += before.T @ d_inner
                g["input"][d] += x[t].T @ d_gates
                g["bias"][d] += d_gates.sum(0)
                dx[t] += d_gates @ self.p["input"][d].T
        return g, dx

    def window_odds(self, words: Words, chunk: int = 1024) -> np.ndarray:
        """Log odds of every window; input vectors are made for about a thousand windows at a time."""
        out = np.empty(len(words.text), np.float32)
        for at in range(0, len(out), chunk):
            own = np.arange(at, min(at + chunk, len(out)))
            first, last = words.start[own[0]], (words.start + words.length)[own].max()
            vectors = self.vectors(words.word[first:last], words.gram[first:last])
            whole = words.length[own] == WINDOW
            for part in (own[whole], own[~whole]):  # whole windows need no care for empty places
                if len(part):
                    place, filled = self.places(words, part)
                    out[part] = self.forward(vectors[np.where(filled, place - first, -1)], filled)
        return out

    def text_odds(self, batch: list[str]) -> np.ndarray:
        """Log odds of each whole text: those of its highest window, or of a window of none without a word."""
        odds = np.full(len(batch), self.p["out_bias"][0], np.float64)
        for part in groups_of(batch, 1 << 19):
            words = Words(batch[part])
            own = np.full(part.stop - part.start, -np.inf)
            np.maximum.at(own, words.text, self.window_odds(words))
            odds[part] = np.where(np.isfinite(own), own, odds[part])
        return odds

    def scores(self, batch: list[str]) -> np.ndarray:
        """Score of each whole text, from 0 to 1."""
        return _sigmoid(np.clip(self.text_odds(batch), -30, 30))


def row_sums(groups: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each of ``n`` groups."""
    return np.stack([np.bincount(groups, column, n) for column in rows.T], 1).astype(np.float32)


def label_odds(words: Words, bucket: np.ndarray, labels: np.ndarray, bits: int) -> np.ndarray:
    """For each bucket, how much likelier texts with label 1 are to have it, as shrunken log odds."""
    found, ends = np.ones((2, 1 << bits)), np.append(words.text_starts, len(words.word))
    for label, start, end in zip(labels > 0, ends, ends[1:]):
        found[int(label), np.unique(bucket[start:end])] += 1
    return np.log(found[1] / ((labels > 0).sum() + 2)) - np.log(found[0] / ((labels <= 0).sum() + 2))


def train(batch: list[str], labels: np.ndarray, epochs: int = 7, rate: float = 0.01, seed: int = 11) -> Network:
    """Learn from whole texts with a label each. The first passes take any window, later ones the highest."""
    net, rng = Network(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=np.float32)
    if not len(batch):
        return net
    words = joined_words(batch)
    if not len(words.text):
        return net
    share = np.clip(labels.mean(), 0.01, 0.99)
    # Vectors start from label statistics in one place, so that a few hundred labels already tell the telling words.
    if 0 < labels.sum() < len(labels):
        net.p["word"][:, 0] = label_odds(words, words.word, labels, WORD_BITS)
        net.p["gram"][:, 0] = label_odds(words, words.gram, labels, GRAM_BITS)
    first = {k: np.zeros_like(v) for k, v in net.p.items()}
    second = {k: np.zeros_like(v) for k, v in net.p.items()}
    for epoch in range(epochs):
        noise = rng.random(len(words.text))
        rank = noise if epoch < 2 else net.window_odds(words) + 1e-6 * noise
        order = np.lexsort((-rank, words.text))
        place_in_text = np.arange(len(order)) - np.searchsorted(words.text, words.text[order])
        positive = labels[words.text[order]] > 0
        taken = order[place_in_text < np.where(positive, 3 if epoch < 2 else 1, 3)]
        rng.shuffle(taken)
        for at in range(0, len(taken), 128):
            own = taken[at:at + 128]
            place, filled = net.places(words, own)
            used, local = np.unique(place, return_inverse=True)
            used = used[used < len(words.word)]
            target = labels[words.text[own]]
            word, gram = words.word[used], words.gram[used]
            vectors = net.vectors(word, gram)
            g, dx = net.gradients(vectors[local.reshape(place.shape)], filled, target,
                                  np.where(target > 0, 0.5 / share, 0.5 / (1 - share) / 2).astype(np.float32) / len(own))
            d_word = row_sums(local.reshape(-1), dx.reshape(-1, DIM), len(used) + 1)[:len(used)]
            lr = rate * (1 - epoch / epochs)
            sparse = {"word": (word, d_word), "gram": (gram.reshape(-1), np.repeat(d_word / GRAMS, GRAMS, axis=0))}
            for key in net.p:
                if key in sparse:
                    rows, inverse = np.unique(sparse[key][0], return_inverse=True)
                    gradient = row_sums(inverse, sparse[key][1], len(rows))
                else:
                    rows, gradient = slice(None), g[key]
                first[key][rows] = 0.9 * first[key][rows] + 0.1 * gradient
                second[key][rows] = 0.99 * second[key][rows] + 0.01 * gradient ** 2
                net.p[key][rows] -= lr * first[key][rows] / (np.sqrt(second[key][rows]) + 1e-5)
    if 0 < labels.sum() < len(labels):
        net.p["out_bias"] += np.float32(np.log(CUT / (1 - CUT)) - best_cut(net.text_odds(batch), labels > 0))
    return net


def best_cut(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the range of log odds that parts the two classes with the least mean error."""
    order = np.argsort(odds)
    missed = np.concatenate([[0], np.cumsum(toxic[order])]) / toxic.sum()
    wrong = 1 - np.concatenate([[0], np.cumsum(~toxic[order])]) / (~toxic).sum()
    edges = np.concatenate([[odds.min() - 1], np.sort(odds), [odds.max() + 1]])
    best = np.argmin(missed + wrong)
    return float(edges[best] + edges[best + 1]) / 2


def toxicity_of(spark: SparkSession, net: Network):
    """A column function giving the toxicity (0 to 1) of whole texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores(batch.fillna("").tolist()))

    return score


def trained_on(documents: DataFrame, labels: DataFrame) -> Network:
    """A network learned from the labelled rows outside the held-out quarter."""
    sample = labelled_sample(documents, labels, "toxic", fold("doc_id", 4) != 2, TRAINING_DOCUMENTS)
    return train(sample["text"].tolist(), sample["y"].to_numpy())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled rows outside the held-out quarter."""
    documents = read(spark, folder, "documents")
    score = toxicity_of(spark, trained_on(documents, read(spark, folder, "labels")))
    scored = keep(documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score("text").alias("score")), "toxicity")
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def without_toxic(documents: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score below the cut, after learning from labelled ``examples``."""
    score = toxicity_of(documents.sparkSession, trained_on(examples, labels))
    return keep(documents.filter(score("text") < CUT), "not-toxic")
