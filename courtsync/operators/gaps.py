"""Gap finding: which requests should exist and have not been satisfied yet.

Every gap is a left anti join of the keys that should exist against the keys that are
stored. The stored side is reduced to distinct keys first: a partial aggregate before
the shuffle shrinks a detail table (dozens of rows per game) to one row per key, and
the anti join then reuses that hash partitioning. Grids of entity x season are built
with ``explode(sequence(...))`` over each entity row, never with a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtsync.functions.seasons import season_label, season_years, two_year_label


def distinct_keys(df: DataFrame, *keys: str | Column, names: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL key tuples of ``df``, optionally renamed to ``names``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if names:
        cols = [c.alias(n) for c, n in zip(cols, names)]
    out = df.select(*cols)
    cond = None
    for name in out.columns:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return out.where(cond).distinct()


def anti_join(wanted: DataFrame, stored: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``wanted`` whose key tuple is not in ``stored`` (stored reduced to distinct keys)."""
    return wanted.join(stored.select(*on).distinct(), list(on), "left_anti")


def missing_keys(master: DataFrame, master_key: str, target: DataFrame | None, target_key: str,
                 out: str = "key") -> DataFrame:
    """Distinct non-NULL master keys that the target has not stored (J1).

    ``target=None`` stands for a table that does not exist yet: every key is missing,
    and no join is planned at all.
    """
    keys = distinct_keys(master, master_key, names=[out])
    if target is None:
        return keys
    return anti_join(keys, target.select(F.col(target_key).alias(out)), [out])


def key_difference(master: DataFrame, master_key: str, target: DataFrame, target_key: str) -> DataFrame:
    """``NOT IN`` semantics without a broadcast null-aware join (J2).

    Master rows are kept with their repeats. A NULL master key survives only when the
    target holds no non-NULL key at all, which is what ``x NOT IN (subquery)`` does.
    Spark would plan ``NOT IN`` as a broadcast of the whole target; here the target is
    reduced to distinct keys and joined by shuffle, and emptiness is one limit-1 probe.
    """
    target_keys = target.select(F.col(target_key).alias("_k")).where(F.col("_k").isNotNull())
    if target_keys.isEmpty():
        return master
    kept = master.where(F.col(master_key).isNotNull())
    return kept.join(target_keys.distinct(), kept[master_key] == F.col("_k"), "left_anti")


def explode_seasons(entities: DataFrame, first_year: int, last_year: int,
                    season_format: str | Column = "two_year", year_col: str = "start_year",
                    label_col: str = "season") -> DataFrame:
    """Each entity row once per season start year in ``[first_year, last_year]``, with its label."""
    out = entities.withColumn(year_col, F.explode(season_years(first_year, last_year)))
    return out.withColumn(label_col, season_label(F.col(year_col), season_format))


def season_type_grid(season_types: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Seasons x season types valid in them: a type counts from its ``first_year`` (J6)."""
    types = season_types.where(F.col("in_game_grid"))
    grid = types.select("season_type", "first_year",
                        F.explode(season_years(first_year, last_year)).alias("start_year"))
    grid = grid.where(F.col("first_year").isNull() | (F.col("first_year") <= F.col("start_year")))
    return grid.select(two_year_label(F.col("start_year")).alias("season"), "season_type", "start_year")


def expand_career_spans(players: DataFrame, floor_year: int, from_col: str = "fromyear",
                        to_col: str = "toyear") -> DataFrame:
    """One row per player row and season of its career from ``floor_year`` on (J8).

    Bounds must be all digits; reversed or empty spans give nothing.
    """
    digits = r"\A[0-9]+\z"
    lo = F.greatest(F.col(from_col).try_cast("int"), F.lit(floor_year))
    hi = F.col(to_col).try_cast("int")
    ok = F.col(from_col).rlike(digits) & F.col(to_col).rlike(digits) & (lo <= hi)
    return players.where(ok).withColumn("start_year", F.explode(F.sequence(lo, hi)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject), so no task ever holds more than ``k`` rows per partition;
    the rank window then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def season_ranges(first_year: int, last_year: int, shards: int) -> list[tuple[int, int, int]]:
    """Contiguous ``(shard, first, last)`` year ranges of ``ceil(n / shards)`` years.

    30 seasons in 4 shards give 8, 8, 8, 6; there can be fewer ranges than shards.
    """
    n = last_year - first_year + 1
    if n <= 0 or shards <= 0:
        return []
    chunk = -(-n // shards)
    out, start, shard = [], first_year, 1
    while start <= last_year:
        out.append((shard, start, min(start + chunk - 1, last_year)))
        start += chunk
        shard += 1
    return out


def range_of_year(year: Column, first_year: int, last_year: int, shards: int) -> Column:
    """1-based shard of a start year under :func:`season_ranges`, NULL outside the window."""
    n = last_year - first_year + 1
    chunk = -(-n // shards) if n > 0 and shards > 0 else 1
    inside = (year >= first_year) & (year <= last_year)
    return F.when(inside, (F.floor((year - F.lit(first_year)) / chunk) + 1).cast("int"))
