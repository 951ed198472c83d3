"""Completeness and run reports as aggregates over whole tables.

All reports aggregate with partial (map-side) aggregation first; distinct counts are
planned by Spark as a two-level aggregate keyed by (group, value), so a hot group is
spread over many tasks before its final count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def verdict(universe: Column, present: Column, missing: Column) -> Column:
    """``EMPTY`` for an empty universe, ``complete`` with nothing missing, else ``gaps (N%)``.

    ``N = present * 100 // universe``; present counts every stored key, so ids missing
    from the master can raise it, even to 100.
    """
    pct = F.floor(present * 100 / universe).cast("long")
    return (F.when(universe == 0, F.lit("EMPTY"))
            .when(missing == 0, F.lit("complete"))
            .otherwise(F.format_string("gaps (%d%%)", pct)))


def seed_rows(spark, column: str, values: Sequence[str]) -> DataFrame:
    """One row per report group that must appear even when its inputs are empty."""
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def completeness_by_group(universe: DataFrame, stored: DataFrame, groups: Sequence[str],
                          key: str, group: str = "endpoint") -> DataFrame:
    """Per group: ``universe``, ``present``, ``missing`` and ``orphans`` key counts.

    ``universe`` has one column ``key`` (distinct, non-NULL); ``stored`` has ``group`` and
    ``key``. The universe is replicated once per group (a handful of groups) and full
    outer joined with the distinct stored keys on (group, key), so both sides shuffle
    on the same partitioning and every count is one aggregate.
    """
    spark = universe.sparkSession
    wanted = universe.select(key, F.explode(F.array(*[F.lit(g) for g in groups])).alias(group),
                             F.lit(True).alias("_in_u"))
    have = stored.where(F.col(group).isin(*groups)).select(group, key).distinct() \
        .withColumn("_in_p", F.lit(True))
    both = wanted.join(have, [group, key], "full_outer")
    counts = both.groupBy(group).agg(
        F.count_if(F.col("_in_u")).alias("universe"),
        F.count_if(F.col("_in_p")).alias("present"),
        F.count_if(F.col("_in_u") & F.col("_in_p").isNull()).alias("missing"),
        F.count_if(F.col("_in_p") & F.col("_in_u").isNull()).alias("orphans"))
    out = seed_rows(spark, group, groups).join(counts, group, "left")
    return out.select(group, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("universe", "present", "missing", "orphans")])


def key_cardinality(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` and ``distinct_keys`` of a key; a tuple holding NULLs is still one tuple."""
    key = F.struct(*keys)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))


def hours_between(start: Column, end: Column) -> Column:
    """Signed hours from ``start`` to ``end``; independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def ntz_literal(value: dt.datetime) -> Column:
    """A naive datetime as a TIMESTAMP_NTZ literal, untouched by any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
