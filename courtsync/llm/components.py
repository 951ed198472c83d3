"""Connected components of links between ids, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtsync.llm.common import keep


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Tie each id's neighbours (the smaller ones, or the larger) to the least id among them and itself."""
    both = links if small else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.join(least, "a")
    if small:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    else:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a != b").distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether each id is tied to a single one that is tied to no other: then each star is a component."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up + down > 1").isEmpty()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component_id`` (the least id reachable) of every id with a link.

    Links point from larger to smaller ids; each round shortens all chains at once, so
    their number grows with the logarithm of the longest. Every round is written out,
    and no step needs the links of one id in one task. Null ends and loops are ignored.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    while True:
        links = keep(_stars(_stars(links, small=False), small=True), "links")
        if _only_stars(links):
            break
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
