"""Whiten embeddings: project them on their principal components, each scaled to unit variance.

Components are fitted to the distinct vectors, so copies have no extra weight. Each task
reduces its centred rows block by block to a small triangular matrix by QR; those are
merged over tasks in groups until one is left, whose singular values and right singular
vectors (:mod:`courtsync.llm.bidiagonal`) give the components. A matrix of dimension x
dimension is all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.bidiagonal import principal
from courtsync.llm.common import keep, read

COMPONENTS = 16
MERGED_AT_ONCE = 32
#: Directions with less than this share of the greatest variance are rounding only and can't be scaled.
LEAST_VARIANCE = 1e-13
STEPS, SHIFT = 64, 1_000_000


def whole_numbers(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, x``: each entry in steps of 1/64, shifted by a million; rows with a null or non-finite entry go."""
    entries = F.col(vector_column).cast("array<double>")
    usable = rows.select(F.col(id_column).alias("id"), entries.alias("v")).filter(
        "v IS NOT NULL AND forall(v, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('Infinity'))")
    return usable.select("id", F.transform("v", lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))


def _matrices(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    return (np.stack(batch["x"].to_numpy()) for batch in batches if len(batch))


def _sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each dimension."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, 0
        for x in _matrices(batches):
            n, total = n + len(x), total + x.sum(0)
        if n:
            yield pd.DataFrame({"n": n, "dimension": range(len(total)), "total": total})
    sums = fit.mapInPandas(add, "n long, dimension int, total long").groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("s"))
    sums = sums.orderBy("dimension").collect()
    return (sums[0]["n"], [row["s"] for row in sums]) if sums else (0, [])


def _from_mean(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less the mean; whole parts are subtracted first, so that nothing is rounded before they are small."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def triangle(fit: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The triangular factor of all centred rows."""
    dimension, total = len(sums), np.array(sums, dtype=np.int64)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, dimension))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        if len(r):
            yield pd.DataFrame({"r": [np.vstack([r, np.zeros((dimension - len(r), dimension))]).ravel()]})

    parts = keep(fit.mapInPandas(lambda b: reduced(_from_mean(x, n, total) for x in _matrices(b)), "r array<double>"), "triangles")
    left = parts.count()
    while left > 1:
        left = -(-left // MERGED_AT_ONCE)
        parts = keep(parts.repartition(left).mapInPandas(
            lambda b: reduced(np.stack(x["r"].to_numpy()).reshape(-1, dimension) for x in b if len(x)), "r array<double>"), "triangles")
        left = parts.count()
    return np.array(parts.first()["r"]).reshape(dimension, dimension)


def whitened(rows: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row and component, those with the most variance first.

    ``id, component, n`` (distinct vectors), ``deviation`` (squared distance from the mean
    times n squared; exact, null if it needs over 64 bits), ``whitened``, ``explained``
    (share of all variance) and ``identity_error`` (how far the whitened distinct vectors'
    covariance is from the identity). A component without variance can't be scaled: its
    ``whitened`` is null. All vectors must have one length. No usable rows give no rows.
    """
    usable = keep(whole_numbers(rows, id_column, vector_column), "whole-vectors")
    id_type = usable.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = keep(usable.select("x").distinct(), "distinct-vectors")
    n, sums = _sums(fit)
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    total = np.array(sums, dtype=np.int64)
    r = triangle(fit, n, sums)
    values, vectors = principal(r, min(components, len(sums)))
    k, everything = vectors.shape[1], values.sum()
    explained = values[:k] / everything if everything else np.zeros(k)
    with np.errstate(divide="ignore"):
        scale = np.where(values[:k] > LEAST_VARIANCE * values[0], np.sqrt(n / values[:k]), np.nan)
    projection = vectors * scale

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((k, k))
        for x in _matrices(batches):
            w = _from_mean(x, n, total) @ projection
            products += w.T @ w
        yield pd.DataFrame({"cell": range(k * k), "product": products.ravel()})

    cells = fit.mapInPandas(spread, "cell int, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    covariance = np.array([row["product"] for row in cells.orderBy("cell").collect()], dtype=float).reshape(k, k) / n
    off = np.abs(covariance - np.eye(k))
    error = float(np.nanmax(off)) if not np.isnan(off).all() else 0.0

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            from_mean = _from_mean(x, n, total)
            fits = n ** 2 * (from_mean ** 2).sum(1) < 2.0 ** 62
            deviation = pd.array(((x * n - total) ** 2).sum(1), dtype="Int64")
            deviation[~fits] = pd.NA
            out = pd.DataFrame({"id": batch["id"].repeat(k), "component": np.tile(np.arange(1, k + 1), len(batch)), "n": n,
                                "deviation": deviation.repeat(k), "whitened": (from_mean @ projection).ravel(),
                                "explained": np.tile(explained, len(batch)), "identity_error": error})
            yield out.astype({"whitened": "Float64"})

    return usable.mapInPandas(project, schema).withColumn("whitened", F.nanvl("whitened", F.lit(None).cast("double")))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable rows of ``embeddings`` on their first 16 principal components."""
    return whitened(read(spark, folder, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")
