"""Merkle trees over the rows of a dataset: a root per group, one root for all, and a proof per row.

The rows of a group, in the order of their ids, are the leaves of a binary tree. Leaves are
handled in aligned blocks of ``BLOCK``: a block keeps each of its levels as one string of
64-character digests, so that a parent is the hash of a fixed-width substring and a node's
sibling is the substring beside it. The tops of the blocks are the leaves of the next
round, until each group has one root; those roots form a last tree of the same kind.
All of it is Spark SQL, and no task ever holds more than one block of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtsync.llm.common import keep

LEVELS = 8
#: Leaves of a block; each round climbs ``LEVELS`` levels.
BLOCK = 1 << LEVELS
_ROW_BITS = 33  # monotonically_increasing_id: partition number above, row number in these bits


def record_hash(*fields: Column) -> Column:
    """SHA-256 (lower-case hex) of a record: per field ``-`` for null, else its UTF-8 length, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within ``tree``) and ``size`` (nodes of the tree).

    Rows are range-partitioned by tree and order, so a tree may span many tasks; only one
    count per tree and task is summed up.
    """
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = keep(spread.withColumn("at", F.monotonically_increasing_id()), "merkle-rows")
    part = F.shiftright("at", _ROW_BITS).alias("part")
    runs = rows.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    runs = runs.selectExpr("tree", "part", "first", "sum(n) OVER (PARTITION BY tree ORDER BY part) - n AS before",
                           "sum(n) OVER (PARTITION BY tree) AS size")
    return (rows.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("part", "at", "first", "before"))


def _parents(level: Column) -> Column:
    """The next level's string: each pair of digests, or a last single one, becomes its hash."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(128))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(128)), 256)), "")


def _steps(levels: Column, place: Column) -> Column:
    """What stands left and right of a node on each level of its block, from the bottom up."""
    below_top = F.slice(levels, F.lit(1), F.size(levels) - 1)

    def beside(level: Column, depth: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(2.0), depth)).cast("int")
        left = F.when(at % 2 == 1, F.substring(level, at * 64 - 63, F.lit(64))).otherwise("")
        right = F.when(at % 2 == 0, F.substring(level, at * 64 + 65, F.lit(64))).otherwise("")
        return F.struct(left.alias("left"), right.alias("right"))
    return F.transform(below_top, beside)


def _climb(nodes: DataFrame) -> DataFrame:
    """``tree, root`` and all columns of ``nodes`` (``tree, place, size, node, ...``) with ``steps``, the way to that root."""
    kept = F.struct(*[F.col(c) for c in nodes.columns if c not in ("tree", "size")])
    block = F.floor(F.col("place") / BLOCK).alias("block")
    # A tree of more than one block climbs all levels in each, so that its last block stays level with the others.
    depth = F.when(F.col("size") > BLOCK, LEVELS).otherwise(F.ceil(F.log2("size"))).cast("int")
    rising = F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), depth), F.array("leaves"),
                         lambda levels, _: F.array_append(levels, _parents(F.element_at(levels, -1))))
    blocks = nodes.withColumn("place", F.col("place").cast("long")).groupBy("tree", "size", block).agg(
        F.array_sort(F.collect_list(kept), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("rows"))
    blocks = blocks.withColumn("leaves", F.array_join("rows.node", "")).withColumn("levels", rising).drop("leaves")
    blocks = keep(blocks, "merkle-blocks")
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                         F.element_at("levels", -1).alias("node"))
    if tops.filter("size > 1").isEmpty():
        above = tops.select("tree", F.lit(0).cast("long").alias("block"), F.col("node").alias("root"),
                            F.array().cast("array<struct<left:string,right:string>>").alias("above"))
    else:
        above = _climb(tops).select("tree", F.col("place").alias("block"), "root", F.col("steps").alias("above"))
    # Steps are found inside the block's row, before it becomes many: its levels are never copied onto each leaf.
    found = F.transform("rows", lambda row: F.struct(row.alias("row"), _steps(F.col("levels"), row["place"] % BLOCK).alias("own")))
    rows = blocks.withColumn("found", found).join(above, ["tree", "block"]).select("tree", "root", "above", F.explode("found").alias("one"))
    return rows.select("tree", "root", "one.row.*", F.concat("one.own", "above").alias("steps"))


def folded(node: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the siblings in ``steps``."""
    return F.aggregate(steps, node, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def siblings(steps: Column) -> Column:
    """All siblings of a proof in one string, from the leaf's level up."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "")


def manifest(rows: DataFrame, id_column: str, group_column: str, leaf: Column, received: Column | None = None) -> DataFrame:
    """``id, group, leaf, received, subroot, root, steps`` of each row.

    ``leaf`` is the hash of a row; ``received`` that of the copy to be checked (null: the
    same), which :func:`folded` leads to the root with the row's ``steps``. Groups are
    ordered by their UTF-8 bytes, null first; rows by id, null first, then leaf. Repeated
    rows are leaves of their own. No rows give no manifest.
    """
    group = F.col(group_column).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_column).alias("id"),
                         leaf.alias("node"), (F.lit(None).cast("string") if received is None else received).alias("received"))
    low = _climb(_numbered(keep(leaves, "merkle-leaves"), "id", "node", "received"))
    low = keep(low.withColumnRenamed("root", "subroot"), "merkle-groups")
    subroots = low.groupBy("tree").agg(F.first("subroot").alias("node")).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    top = _climb(_numbered(subroots, "of")).select(F.col("of").alias("tree"), "root", F.col("steps").alias("above"))
    return low.join(top, "tree").select(
        "id", F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("group"), F.col("node").alias("leaf"),
        F.coalesce("received", "node").alias("received"), "subroot", "root", F.concat("steps", "above").alias("steps"))


def verified(proofs: DataFrame) -> DataFrame:
    """Add to a :func:`manifest` the hash of each proof, the root its received row leads to, and whether that is the root."""
    proofs = proofs.withColumn("proof_sha256", F.sha2(siblings(F.col("steps")), 256)) \
        .withColumn("folded_root", folded(F.col("received"), F.col("steps")))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root")).drop("steps")
