"""Row filters that bound what a job reads: season ranges and high-water marks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtsync.functions.seasons import label_start_year, parse_game_date
from courtsync.sources.storage import shared_root


def in_season_range(season_label: Column, since: str | None, until: str | None) -> Column:
    """True when a season lies between two optional inclusive bounds, compared as start years.

    Comparing integer start years (not text) lets ``2017`` and ``2017-18`` mean the same
    season, and works for every request shape, not only game endpoints.
    """
    year = label_start_year(season_label)
    cond = F.lit(True)
    if since is not None:
        cond = cond & (year >= int(since[:4]))
    if until is not None:
        cond = cond & (year <= int(until[:4]))
    return cond & year.isNotNull() if (since is not None or until is not None) else cond


def after_watermark(batch: DataFrame, marks: DataFrame, group: str, date_col: str,
                    lookback_days: int = 0) -> DataFrame:
    """Rows of ``batch`` dated strictly after their group's mark; every row of a group without one.

    ``lookback_days`` moves the mark back, so rows that arrive late for the last loaded
    days are taken again; a keyed upsert downstream makes that overlap harmless.

    ``marks`` has one row per group (``group``, ``mark`` DATE). It is materialised once and
    broadcast when its row count is within bounds (one row per league in practice), so
    the batch is never shuffled; a larger one falls back to a shuffle join.
    """
    d = parse_game_date(F.col(date_col))
    shared_root(batch.sparkSession)
    small = marks.checkpoint(eager=True)
    joined = batch.join(small, group, "left")
    mark = F.date_sub(F.col("mark"), lookback_days) if lookback_days else F.col("mark")
    return joined.where(F.col("mark").isNull() | (d > mark)).drop("mark")


def watermarks(stored: DataFrame, group: str, date_col: str) -> DataFrame:
    """Greatest parsable date per group among stored rows."""
    return stored.groupBy(group).agg(F.max(parse_game_date(F.col(date_col))).alias("mark")) \
        .where(F.col("mark").isNotNull())
