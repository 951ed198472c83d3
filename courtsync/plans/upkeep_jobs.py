"""Jobs that keep stored tables sound and save requests: repair, references, totals and request order.

Each job takes ``(spark, root)`` like the other plans; the ``*_SQL`` constants state the
same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtsync.sources import storage
from courtsync.sources.payloads import OK
from courtsync.sources.tables import Tables

# Which id columns refer to which master table, and the master's own id column.
REFERENCES = {
    "player_game_logs": {"gameid": "master_games", "playerid": "master_players", "teamid": "master_teams"},
    "boxscore_rows": {"gameid": "master_games", "personid": "master_players", "teamid": "master_teams"},
    "master_games": {"teamid": "master_teams"},
    "master_players": {"teamid": "master_teams"},
}
MASTER_IDS = {"master_games": "gameid", "master_players": "personid", "master_teams": "teamid"}


def rebuild_detail_table(spark: SparkSession, root: str) -> DataFrame:
    """The largest detail table with only each game's latest append, written as a new version.

    Readers of the version before are not disturbed. Rows that are equal in every column
    within an append count once.
    """
    rows = Tables(spark, root).boxscore_rows
    game = ["endpoint", "result_set", "league_id", "gameid"]
    latest = rows.groupBy(*game).agg(F.max("datacollecteddate").alias("datacollecteddate"))
    kept = rows.join(latest, [*game, "datacollecteddate"]).select(*rows.columns).distinct()
    return storage.write_version(kept, f"{storage.warehouse_for(spark, root)}/boxscore_rows_rebuilt")


REBUILD_DETAIL_TABLE_SQL = """
SELECT DISTINCT b.* FROM boxscore_rows b
WHERE datacollecteddate = (SELECT max(datacollecteddate) FROM boxscore_rows o WHERE o.endpoint = b.endpoint
  AND o.result_set = b.result_set AND o.league_id = b.league_id AND o.gameid = b.gameid)
"""


def season_totals_from_games(spark: SparkSession, root: str) -> DataFrame:
    """Season totals of each player from the stored game logs, each game counted once.

    A game's figures come from its latest fetch; where rows of that fetch disagree, the
    greatest figure counts. NULL and NaN figures are skipped.
    """
    logs = Tables(spark, root).player_game_logs
    player = [F.col("league_id"), F.col("season_year").alias("season"), F.col("season_type"), F.col("playerid").alias("player_id")]
    names, figures = ["league_id", "season", "season_type", "player_id"], ["minutes", "pts", "reb", "ast"]
    fetches = (logs.select(*player, "gameid", "datacollecteddate", "teamid",
                           F.when(~F.isnan("min"), F.col("min")).alias("minutes"), "pts", "reb", "ast")
               .groupBy(*names, "gameid", "datacollecteddate")
               .agg(*[F.max(c).alias(c) for c in figures], F.collect_set("teamid").alias("teams")))
    games = fetches.groupBy(*names, "gameid").agg(F.max_by(F.struct(*figures, "teams"), "datacollecteddate").alias("g"))
    # One row per team of a game; the figures count on the first of them only.
    by_team = games.select(*names, "g.*", F.posexplode_outer("g.teams").alias("nth", "team"))
    once = F.coalesce(F.col("nth"), F.lit(0)) == 0
    return by_team.groupBy(*names).agg(
        F.count_if(once).alias("games"), F.count_distinct("team").alias("teams"),
        *[F.sum(F.when(once, F.col(c))).alias(c) for c in figures])


SEASON_TOTALS_FROM_GAMES_SQL = """
WITH l AS (SELECT *, CASE WHEN NOT isnan("min") THEN "min" END AS m,
    rank() OVER (PARTITION BY league_id, season_year, season_type, playerid, gameid ORDER BY datacollecteddate DESC) AS r
  FROM player_game_logs),
g AS (SELECT league_id, season_year, season_type, playerid, gameid, max(m) AS m, max(pts) AS pts, max(reb) AS reb, max(ast) AS ast
  FROM l WHERE r = 1 GROUP BY ALL),
t AS (SELECT league_id, season_year, season_type, playerid, count(DISTINCT teamid) AS teams FROM l WHERE r = 1 GROUP BY ALL)
SELECT league_id, season_year AS season, season_type, playerid AS player_id, count(*)::BIGINT AS games, any_value(teams)::BIGINT AS teams,
  sum(m) AS minutes, sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast
FROM g JOIN t USING (league_id, season_year, season_type, playerid) GROUP BY ALL
"""


def plan_player_requests(spark: SparkSession, root: str, endpoint: str = "playerdashsplits") -> DataFrame:
    """Player-season requests still needed, ranked so that players with the most games come first."""
    params = F.col("params")
    season = F.when(F.map_contains_key(params, F.lit("season")), params["season"]).otherwise(params["season_nullable"])
    done = (Tables(spark, root).responses.filter((F.col("endpoint") == endpoint) & (F.col("status") == OK))
            .select(params["player_id"].alias("player_text"), season.alias("season")).distinct())
    needed = (season_totals_from_games(spark, root).groupBy("player_id", "season")
              .agg(F.sum("games").alias("games"), F.sum("minutes").alias("minutes"))
              .withColumn("player_text", F.col("player_id").cast("string"))
              .join(done, ["player_text", "season"], "left_anti"))
    # Ranks within equal (games, season) are counted apart, so that no task sorts all requests.
    before = Window.orderBy(F.desc("games"), F.desc("season")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (needed.groupBy("games", "season").agg(F.count("*").alias("n"))
               .select("games", "season", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("games", "season").orderBy("player_id"))
    return (needed.join(offsets, ["games", "season"])
            .select("player_id", "season", "games", "minutes", (F.col("before") + place).alias("rank")))


PLAN_PLAYER_REQUESTS_SQL = f"""
WITH totals AS ({SEASON_TOTALS_FROM_GAMES_SQL}),
done AS (SELECT params['player_id'] AS p,
    CASE WHEN list_contains(map_keys(params), 'season') THEN params['season'] ELSE params['season_nullable'] END AS s
  FROM responses WHERE endpoint = 'playerdashsplits' AND status = 'ok'),
n AS (SELECT player_id, season, sum(games)::BIGINT AS games, sum(minutes) AS minutes FROM totals GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY games DESC, season DESC, player_id)::BIGINT AS rank
FROM n WHERE NOT EXISTS (SELECT 1 FROM done WHERE p = player_id::VARCHAR AND s = season)
"""


def cross_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """How many rows and ids of the stored tables refer to games, players or teams that no master has.

    The orphan ids are written to the table ``orphan_ids`` for repair. Person 0 in the
    detail rows marks team totals and refers to nobody.
    """
    t = Tables(spark, root)
    used = None
    for table, columns in REFERENCES.items():
        refs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("master"), F.col(c).cast("string").alias("id"))
                         for c, m in columns.items()])
        found = getattr(t, table).select(F.lit(table).alias("table_name"), F.inline(refs))
        used = found if used is None else used.unionByName(found)
    used = (used.filter(~((F.col("column_name") == "personid") & F.col("id").eqNullSafe("0")))
            .groupBy("table_name", "column_name", "master", "id").agg(F.count("*").alias("n")))
    known = None
    for master, column in MASTER_IDS.items():
        ids = getattr(t, master).select(F.lit(master).alias("master"), F.col(column).cast("string").alias("id")).distinct()
        known = ids if known is None else known.unionByName(ids)
    checked = used.join(known.withColumn("known", F.lit(True)), ["master", "id"], "left")
    warehouse = storage.warehouse_for(spark, root)
    checked = storage.write_version(checked, f"{warehouse}/checked_references")
    orphan = F.col("known").isNull() & F.col("id").isNotNull()
    storage.write_version(checked.filter(orphan).select("table_name", "column_name", "id", "n"), f"{warehouse}/orphan_ids")
    n, some = F.col("n"), F.col("id").isNotNull()
    counts = checked.groupBy("table_name", "column_name").agg(
        F.sum(F.when(some, n)).alias("rows"), F.sum(F.when(~some, n)).alias("null_rows"), F.count("id").alias("ids"),
        F.count_if(orphan).alias("orphan_ids"), F.sum(F.when(orphan, n)).alias("orphan_rows"))
    all_references = spark.createDataFrame([(a, c) for a, columns in REFERENCES.items() for c in columns],
                                           "table_name string, column_name string")
    return all_references.join(counts, ["table_name", "column_name"], "left").na.fill(0)


CROSS_REFERENCE_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count({column})::BIGINT AS rows,
  count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS null_rows, count(DISTINCT {column})::BIGINT AS ids,
  count(DISTINCT {column}) FILTER (WHERE m IS NULL)::BIGINT AS orphan_ids,
  count({column}) FILTER (WHERE m IS NULL)::BIGINT AS orphan_rows
FROM {table} LEFT JOIN (SELECT DISTINCT {MASTER_IDS[master]} AS m FROM {master}) ON {column} = m
WHERE {"personid IS DISTINCT FROM 0" if column == "personid" else "true"}
""" for table, columns in REFERENCES.items() for column, master in columns.items())
