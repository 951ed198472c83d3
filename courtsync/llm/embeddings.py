"""Near-duplicate embeddings by cross-polytope hashing.

Fast Hadamard transforms with random signs turn each vector; the axis nearest to the
result, with its sign, is the hash. Each vector also enters the buckets of the next nearest
axes. Members of a bucket are compared in blocks, so that a bucket of any size spreads over
tasks, and a pair that meets in several buckets counts in only one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.common import keep, read
from courtsync.llm.components import components
from courtsync.llm.near_duplicates import _mix

COSINE = 0.98
TABLES, PROBES = 5, 3
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def bucket_numbers(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """(vector, bucket) for unit vectors: ``PROBES`` buckets in each table, each from two hashes."""
    n, dim = vectors.shape
    width = 1 << max(1, (dim - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dim] = vectors
    rng, out = np.random.default_rng(width), []
    for table in range(tables):
        axes, loss = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size = np.take_along_axis(turned, two, 1)
            swap = np.abs(size[:, 1]) > np.abs(size[:, 0])
            two[swap], size[swap] = two[swap][:, ::-1], size[swap][:, ::-1]
            axes.append((two * 2 + (size < 0)).astype(np.uint64))
        for i, j in ((0, 0), (0, 1), (1, 0))[:PROBES]:
            out.append(_mix(_mix(axes[0][:, i] + np.uint64((table * 2 * width + dim) << 20)) + axes[1][:, j]))
    return np.stack(out, 1).view(np.int64)


def compare(ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, buckets: np.ndarray, bucket: int,
            blocks: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each member of a bucket, counted with their copies, and the least id it reaches inside.

    Only pairs whose least common bucket is this one count. If there are two blocks, pairs go between them.
    """
    near = vectors @ vectors.T >= threshold
    np.fill_diagonal(near, False)
    if blocks.min() != blocks.max():
        near &= blocks[:, None] != blocks[None, :]
    links = np.zeros(len(ids), np.int64)
    a, b = np.nonzero(np.triu(near))
    for at in range(0, len(a), 1 << 16):
        i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        common = (buckets[i][:, :, None] == buckets[j][:, None, :]).any(2)
        mine = np.where(common, buckets[i], np.iinfo(np.int64).max).min(1) == bucket
        links += np.bincount(i[mine], copies[j[mine]], len(ids)).astype(np.int64)
        links += np.bincount(j[mine], copies[i[mine]], len(ids)).astype(np.int64)
    root = ids.copy()
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == root).all():
            break
        root = new
    return links, root


def near_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", threshold: float = COSINE) -> DataFrame:
    """``id, n_links, component_id, kept`` per row: direct links, and the least id reachable by links.

    Rows link if their labels are equal and the cosine, in double precision, is at least
    ``threshold``. Null or zero vectors, those with null or non-finite components, and rows
    with a null label or id link with nothing; neither do vectors of different lengths. Equal
    vectors are compared once. Rows that repeat an id count as vectors of their own.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False)))
    named = keep(rows.withColumn("name", F.when(usable, F.md5(F.concat_ws(",", F.col("vector").cast("array<string>"))))), "vectors")
    distinct = (named.filter("name is not null").groupBy("label", "name")
                .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    distinct = keep(distinct, "distinct-vectors")

    @F.pandas_udf("array<long>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sizes, out = batch.str.len().to_numpy(), np.empty(len(batch), object)
            for dim in np.unique(sizes):
                own = np.flatnonzero(sizes == dim)
                x = np.stack(batch.iloc[own].to_list()).astype(np.float64)
                x /= np.abs(x).max(1, keepdims=True)
                for i, row in zip(own, bucket_numbers(x / np.linalg.norm(x, axis=1, keepdims=True))):
                    out[i] = np.unique(row)
            yield pd.Series(out)

    placed = keep(distinct.withColumn("buckets", hashed("vector")), "hashed-vectors")
    entries = placed.select("*", F.explode("buckets").alias("bucket"))
    sizes = (entries.groupBy("label", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
             .select("label", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    entries = entries.join(sizes, ["label", "bucket"]).withColumn("block", F.pmod(F.xxhash64("name"), "blocks").cast("int"))
    # A member of a bucket with several blocks goes to each pair of blocks that its own is part of.
    entries = (entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    id_type = rows.schema["id"].dataType.simpleString()
    keys = ["label", "bucket", "low", "high"]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (rest[keys].to_numpy()[1:] != rest[keys].to_numpy()[:-1]).any(1)
            if new.any():
                cut = int(np.flatnonzero(new)[-1]) + 1
                yield groups(rest.iloc[:cut])
                rest = rest.iloc[cut:]
        if rest is not None and len(rest):
            yield groups(rest)

    def groups(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        key = part[keys].to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1, [len(part)]])
        ids, copies, blocks = (part[c].to_numpy() for c in ("first", "copies", "block"))
        rows, numbers = part["vector"].to_list(), part["buckets"].to_list()
        for s, e in zip(bounds, bounds[1:]):
            _, bucket, low, high = key[s]
            if e - s < 2 or low != high and blocks[s:e].min() == blocks[s:e].max() or len({len(v) for v in rows[s:e]}) > 1:
                continue
            x = np.stack(rows[s:e]).astype(np.float64)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            own = np.full((e - s, TABLES * PROBES), np.iinfo(np.int64).min)
            for i, row in enumerate(numbers[s:e]):
                own[i, :len(row)] = row
                own[i, len(row):] = row[0]
            links, root = compare(ids[s:e], x, copies[s:e], own, bucket, blocks[s:e], threshold)
            found.append(pd.DataFrame({"first": ids[s:e], "links": links, "root": root}))
        return pd.concat(found) if found else pd.DataFrame({"first": ids[:0], "links": copies[:0], "root": ids[:0]})

    compared = (entries.select("first", "copies", "vector", "buckets", "block", *keys).repartition(*keys)
                .sortWithinPartitions(*keys).mapInPandas(linked, f"first {id_type}, links long, root {id_type}"))
    compared = keep(compared.filter("links > 0 or root != first"), "vector-links")
    members = (named.join(distinct.select("label", "name", "first", "copies"), ["label", "name"], "left")
               .join(compared.groupBy("first").agg(F.sum("links").alias("links")), "first", "left"))
    links = (compared.select(F.col("first").alias("a"), F.col("root").alias("b"))
             .unionByName(members.select(F.col("id").alias("a"), F.col("first").alias("b")))).filter("a != b")
    return (members.join(components(links), "id", "left")
            .select("id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all ``embeddings`` with equal labels and a cosine of 0.98 or more."""
    return near_embeddings(read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
