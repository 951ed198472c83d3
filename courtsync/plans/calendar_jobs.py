"""Season calendars, date windows and filters that bound what a collection run reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.functions.seasons import (parse_game_date, season_id_start_year, season_label,
                                         season_start_year, season_years, trailing_window)
from courtsync.operators.filters import after_watermark, in_season_range, watermarks
from courtsync.sources.tables import Tables

CURRENT_START_YEAR = 2024


def season_of(spark: SparkSession, root: str) -> DataFrame:
    """Season label of each game from its date and its league's calendar.

    Two-year leagues roll over in October, single-year leagues in May.
    """
    t = Tables(spark, root)
    games = t.master_games.select("gameid", "league_id", "gamedate") \
        .where(parse_game_date(F.col("gamedate")).isNotNull()).distinct()
    leagues = t.leagues.select("league_id", "season_format")
    d = parse_game_date(F.col("gamedate"))
    year = season_start_year(d, F.col("season_format"))
    label = F.when(F.col("season_format").isNotNull(), season_label(year, F.col("season_format")))
    return games.join(leagues, "league_id", "left").select("gameid", "league_id", "gamedate", label.alias("season"))


SEASON_OF_SQL = """
WITH g AS (SELECT DISTINCT gameid, league_id, gamedate, CAST(gamedate AS DATE) AS d FROM master_games
           WHERE regexp_matches(gamedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(gamedate AS DATE) IS NOT NULL)
SELECT g.gameid, g.league_id, g.gamedate,
  CASE WHEN l.season_format = 'single_year' THEN CAST(year(d) - CASE WHEN month(d) < 5 THEN 1 ELSE 0 END AS VARCHAR)
       WHEN l.season_format IS NULL THEN NULL
       ELSE (year(d) - CASE WHEN month(d) < 10 THEN 1 ELSE 0 END) || '-' ||
            lpad(CAST((year(d) - CASE WHEN month(d) < 10 THEN 1 ELSE 0 END + 1) % 100 AS VARCHAR), 2, '0') END AS season
FROM g LEFT JOIN leagues l USING (league_id)
"""


def season_calendar(spark: SparkSession, root: str, current_year: int = CURRENT_START_YEAR) -> DataFrame:
    """All season labels of each league from its first season to the current one."""
    leagues = Tables(spark, root).leagues
    years = leagues.select("league_id", "season_format",
                           F.explode(season_years(F.col("start_year"), F.lit(current_year))).alias("start_year"))
    return years.select("league_id", "start_year", season_label(F.col("start_year"), F.col("season_format"))
                        .alias("season"))


SEASON_CALENDAR_SQL = """
SELECT league_id, y::INT AS start_year,
  CASE WHEN season_format = 'single_year' THEN CAST(y AS VARCHAR)
       ELSE y || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') END AS season
FROM (SELECT league_id, season_format, unnest(range(start_year, 2025)) AS y FROM leagues)
"""


def trailing_date_range(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """The ``days``-day window a date-range request would use, ending on each job's creation date."""
    q = Tables(spark, root).job_queue
    date_from, date_to = trailing_window(F.col("created_at"), days)
    return q.select("id", date_from.alias("date_from"), date_to.alias("date_to"))


TRAILING_DATE_RANGE_SQL = """
SELECT id, strftime(CAST(created_at AS DATE) - INTERVAL 30 DAY, '%Y-%m-%d') AS date_from,
  strftime(CAST(created_at AS DATE), '%Y-%m-%d') AS date_to
FROM job_queue
"""


def filter_season_range(spark: SparkSession, root: str, since: str | None = "2015-16",
                        until: str | None = "2019-20") -> DataFrame:
    """Game-log rows whose season lies between two inclusive bounds, compared as start years."""
    logs = Tables(spark, root).player_game_logs
    kept = logs.where(in_season_range(F.col("season_year"), since, until))
    return kept.select("playerid", "teamid", "gameid", "season_year", "league_id", "season_type",
                       "datacollecteddate")


FILTER_SEASON_RANGE_SQL = """
SELECT playerid, teamid, gameid, season_year, league_id, season_type, datacollecteddate FROM player_game_logs
WHERE regexp_matches(season_year, '^[0-9]{4}') AND CAST(substr(season_year, 1, 4) AS INTEGER) BETWEEN 2015 AND 2019
"""


def filter_after_watermark(spark: SparkSession, root: str, split_at: str = "2025-01-01") -> DataFrame:
    """Of the game-master rows collected from ``split_at`` on (the new batch), keep games dated
    strictly after their league's mark: the latest game date among rows collected before."""
    g = Tables(spark, root).master_games.select("gameid", "teamid", "league_id", "gamedate", "data_collected_date")
    split = F.lit(split_at).cast("timestamp_ntz")
    stored = g.where(F.col("data_collected_date") < split)
    batch = g.where(~(F.col("data_collected_date") < split))
    kept = after_watermark(batch, watermarks(stored, "league_id", "gamedate"), "league_id", "gamedate")
    return kept.select("gameid", "teamid", "league_id", "gamedate", "data_collected_date")


FILTER_AFTER_WATERMARK_SQL = """
WITH g AS (SELECT *, CASE WHEN regexp_matches(gamedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(gamedate AS DATE) END AS d
           FROM master_games),
m AS (SELECT league_id, max(d) AS mark FROM g WHERE data_collected_date < TIMESTAMP '2025-01-01' AND d IS NOT NULL GROUP BY league_id)
SELECT g.gameid, g.teamid, g.league_id, g.gamedate, g.data_collected_date
FROM g LEFT JOIN m USING (league_id)
WHERE NOT (g.data_collected_date < TIMESTAMP '2025-01-01') AND (m.mark IS NULL OR g.d > m.mark)
"""


def union_batches(spark: SparkSession, root: str, years=(2022, 2023)) -> DataFrame:
    """Per-season game-master fetches concatenated by column name, repeats kept, tagged with their season."""
    g = Tables(spark, root).master_games
    year = season_id_start_year(F.col("season_id"))
    # One scan tagged by season rather than one scan per season: the same rows as
    # concatenating the per-season fetches, read once.
    tagged = g.where(F.col("season_id").isNotNull()).withColumn("batch", year) \
        .where(F.col("batch").isin(*years))
    return tagged.select("batch", "gameid", "teamid", "league_id", "season_type", "gamedate",
                         "data_collected_date")


UNION_BATCHES_SQL = """
SELECT CAST(substr(season_id, 2) AS INTEGER) AS batch, gameid, teamid, league_id, season_type, gamedate, data_collected_date
FROM master_games
WHERE season_id IS NOT NULL AND regexp_matches(season_id, '^.[0-9]+$') AND TRY_CAST(substr(season_id, 2) AS INTEGER) IN (2022, 2023)
"""
