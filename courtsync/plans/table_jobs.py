"""Tables that analysts start from, and how the columns of stored tables have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from courtsync.functions.columns import clean_name, normalize_columns
from courtsync.functions.seasons import season_id_start_year, season_label
from courtsync.operators.merge import latest_per_key
from courtsync.sources import storage
from courtsync.sources.endpoint_tables import append_responses, column_kind
from courtsync.sources.payloads import OK, explode_positions, parsed_result_sets, payload_problem, table_suffix
from courtsync.sources.tables import Tables

# ---------------------------------------------------------------- column changes

#: The type that holds all values seen, by the kinds of value among them.
def _type_of(kinds: Column) -> Column:
    only = lambda *names: F.size(F.array_except(kinds, F.array(*map(F.lit, names)))) == 0
    return F.when(only("bigint"), "bigint").when(only("bigint", "double"), "double").when(only("boolean"), "boolean").otherwise("string")


def evolve_stored_tables(spark: SparkSession, root: str, store: str = "evolved") -> DataFrame:
    """Store every well-formed response and report each change of a column's type, the first value included.

    A column's type follows from all its values so far and never narrows; game ids are text.
    Only the first response with each kind of value matters, so that the history of a column
    comes from at most four rows, however many responses there are.
    """
    t = Tables(spark, root)
    ok = t.responses.where(F.col("status") == OK)
    append_responses(ok, f"{storage.warehouse_for(spark, root)}/{store}", well_formed=True)
    carried = ["endpoint", "response_id", "fetched_at"]
    parsed = ok.where(payload_problem("payload").isNull()).select(*carried, parsed_result_sets("payload").alias("sets"))
    sets = explode_positions(parsed, F.col("sets"), *carried, value="set").where("size(set.headers) > 0")

    def kinds(at: Column) -> Column:
        """The kinds of value in one column of a result set."""
        schemas = F.array_distinct(F.transform("set.rows", lambda row: F.schema_of_variant(F.get(row, at))))
        return F.array_sort(F.array_distinct(F.transform(F.filter(schemas, lambda s: s.isNotNull() & (s != "VOID")), column_kind)))
    # Result sets of one shape count once from here on: there are few shapes, and naming columns takes long.
    shape = ["endpoint", "pos", "headers", "kinds"]
    shapes = sets.select(*carried, "pos", "set.headers", F.transform(F.sequence(F.lit(0), F.size("set.headers") - 1), kinds).alias("kinds")) \
        .groupBy(*shape).agg(F.min(F.struct("fetched_at", "response_id")).alias("at"))
    kept = F.filter("kinds", lambda _, at: clean_name(F.get("headers", at)).isNotNull())
    columns = F.arrays_zip(normalize_columns("headers").alias("name"), kept.alias("kinds"))
    seen = shapes.select("endpoint", table_suffix("pos").alias("suffix"), "at", F.explode(columns).alias("c")) \
        .select("endpoint", "suffix", "at", F.col("c.name").alias("column_name"), F.explode("c.kinds").alias("kind"))
    column = ["endpoint", "suffix", "column_name"]
    firsts = seen.groupBy(*column, "kind").agg(F.min("at").alias("at"))
    by_response = firsts.groupBy(*column, "at").agg(F.collect_set("kind").alias("new"))
    history = by_response.groupBy(*column).agg(F.sort_array(F.collect_list(F.struct("at", "new"))).alias("steps"))
    typed = F.transform("steps", lambda step, i: F.struct(
        step["at"].alias("at"), F.when(F.col("column_name") == "game_id", "string").otherwise(
            _type_of(F.flatten(F.transform(F.slice("steps", F.lit(1), i + 1), lambda s: s["new"])))).alias("type")))
    history = history.withColumn("steps", typed)
    changes = F.filter("steps", lambda step, i: (i == 0) | (step["type"] != F.get("steps", i - 1)["type"]))
    return explode_positions(history, changes, *column, pos="at", value="change").select(
        *column, (F.col("at") + 1).cast("int").alias("version"), F.col("change.type").alias("column_type"),
        F.col("change.at.response_id").alias("response_id"), F.col("change.at.fetched_at").alias("changed_at"))


# ---------------------------------------------------------------- games

def build_game_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per game with its home and away side, from the game master or else from game logs.

    Ids that lost their leading zeros get them back. A side's team and points are those of its
    latest master row; logs give only the team.
    """
    t = Tables(spark, root)
    game_id = F.when((F.length("gameid") < 10) & F.col("gameid").rlike(r"\A[0-9]+\z"), F.lpad("gameid", 10, "0")).otherwise(F.col("gameid"))
    side = F.when(F.col("matchup").contains(" vs. "), "home").when(F.col("matchup").contains(" @ "), "away")
    key = ["league_id", "game_id"]
    master = t.master_games.select("league_id", game_id.alias("game_id"), side.alias("side"), F.substring("gamedate", 1, 10).alias("game_date"),
                                   F.struct("data_collected_date", "teamid", "pts").alias("latest"))
    logs = t.player_game_logs.select("league_id", game_id.alias("game_id"), side.alias("side"), F.substring("gamedate", 1, 10).alias("game_date"), "teamid")

    def of(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("side") == name, value))
    games = master.groupBy(*key).agg(F.max("game_date").alias("game_date"), of("home", F.col("latest")).alias("home"), of("away", F.col("latest")).alias("away"))
    games = games.select(*key, F.lit("master").alias("source"), "game_date", F.col("home.teamid").alias("home_team_id"), F.col("home.pts").alias("home_pts"),
                         F.col("away.teamid").alias("away_team_id"), F.col("away.pts").alias("away_pts"))
    logged = logs.groupBy(*key).agg(F.max("game_date").alias("game_date"), of("home", F.col("teamid")).alias("home"), of("away", F.col("teamid")).alias("away"))
    points = F.lit(None).cast("long")
    logged = logged.join(games.select(*key), key, "left_anti").select(*key, F.lit("logs").alias("source"), "game_date", F.col("home").alias("home_team_id"),
                                                                     points.alias("home_pts"), F.col("away").alias("away_team_id"), points.alias("away_pts"))
    return games.unionByName(logged)


BUILD_GAME_TABLE_SQL = """
WITH m AS (SELECT league_id, CASE WHEN length(gameid) < 10 AND regexp_full_match(gameid, '[0-9]+') THEN lpad(gameid, 10, '0') ELSE gameid END AS game_id,
             CASE WHEN matchup LIKE '% vs. %' THEN 'home' WHEN matchup LIKE '% @ %' THEN 'away' END AS side, gamedate[:10] AS d, teamid, pts, data_collected_date AS c
           FROM master_games),
l AS (SELECT league_id, CASE WHEN length(gameid) < 10 AND regexp_full_match(gameid, '[0-9]+') THEN lpad(gameid, 10, '0') ELSE gameid END AS game_id,
        CASE WHEN matchup LIKE '% vs. %' THEN 'home' WHEN matchup LIKE '% @ %' THEN 'away' END AS side, gamedate[:10] AS d, teamid FROM player_game_logs)
SELECT league_id, game_id, 'master' AS source, max(d) AS game_date,
  arg_max_null(teamid, (c, teamid, pts IS NOT NULL, pts)) FILTER (WHERE side = 'home') AS home_team_id,
  arg_max_null(pts, (c, teamid, pts IS NOT NULL, pts)) FILTER (WHERE side = 'home') AS home_pts,
  arg_max_null(teamid, (c, teamid, pts IS NOT NULL, pts)) FILTER (WHERE side = 'away') AS away_team_id,
  arg_max_null(pts, (c, teamid, pts IS NOT NULL, pts)) FILTER (WHERE side = 'away') AS away_pts
FROM m GROUP BY league_id, game_id
UNION ALL
SELECT league_id, game_id, 'logs', max(d), max(teamid) FILTER (WHERE side = 'home'), NULL, max(teamid) FILTER (WHERE side = 'away'), NULL
FROM l WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.league_id = l.league_id AND m.game_id = l.game_id) GROUP BY league_id, game_id
"""


def standings_from_games(spark: SparkSession, root: str) -> DataFrame:
    """League standings from the stored games: wins, losses, recent form and rank of each team in a season and season type.

    A game counts once it has a result; a team's result is that of its latest row. Undated
    games come before dated ones.
    """
    t = Tables(spark, root)
    group = ["league_id", "season", "season_type"]
    dated = t.master_games.groupBy("league_id", "gameid").agg(F.max("gamedate").alias("date"), F.max(season_id_start_year("season_id")).alias("year"))
    played = latest_per_key(t.master_games.where(F.col("wl").isin("W", "L")), ["league_id", "season_type", "gameid", "teamid"], ["data_collected_date"], ["wl"])
    games = played.join(dated, ["league_id", "gameid"]).join(t.leagues.select("league_id", "season_format"), "league_id", "left") \
        .withColumn("season", season_label(F.col("year"), F.col("season_format")))
    newest = W.partitionBy(*group, "teamid").orderBy(F.col("date").desc_nulls_last(), F.col("gameid").desc())
    games = games.withColumn("back", F.row_number().over(newest)).withColumn("won", F.col("wl") == "W")
    teams = games.groupBy(*group, F.col("teamid").alias("team_id")).agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"), F.count_if(F.col("won") & (F.col("back") <= 10)).alias("last10_wins"),
        F.min(F.when(F.col("won"), F.col("back"))).alias("last_win"), F.min(F.when(~F.col("won"), F.col("back"))).alias("last_loss"))
    total = F.col("wins") + F.col("losses")
    streak = F.when(F.col("last_win") == 1, F.coalesce(F.col("last_loss") - 1, total)).otherwise(-F.coalesce(F.col("last_win") - 1, total)).cast("long")
    teams = teams.withColumn("win_pct", F.col("wins") / total).withColumn("streak", streak)
    return teams.select(*group, "team_id", "wins", "losses", "win_pct", "last10_wins", "streak",
                        F.rank().over(W.partitionBy(*group).orderBy(F.col("win_pct").desc())).cast("long").alias("rank"))


STANDINGS_FROM_GAMES_SQL = """
WITH g AS (SELECT league_id, gameid, max(gamedate) AS d, max(CASE WHEN regexp_full_match(season_id, '.[0-9]+') THEN TRY_CAST(substr(season_id, 2) AS INTEGER) END) AS y
           FROM master_games GROUP BY league_id, gameid),
r AS (SELECT league_id, season_type, gameid, teamid, arg_max(wl, (data_collected_date, wl)) AS wl FROM master_games WHERE wl IN ('W', 'L') GROUP BY ALL),
s AS (SELECT r.*, g.d, CASE WHEN y IS NULL THEN NULL WHEN l.season_format = 'single_year' THEN y::VARCHAR ELSE y || '-' || lpad(((y + 1) % 100)::VARCHAR, 2, '0') END AS season
      FROM r JOIN g USING (league_id, gameid) LEFT JOIN leagues l USING (league_id)),
a AS (SELECT league_id, season, season_type, teamid AS team_id, list(wl ORDER BY d DESC NULLS LAST, gameid DESC) AS w FROM s GROUP BY ALL),
c AS (SELECT *, len(list_filter(w, lambda x: x = 'W')) AS wins, len(list_filter(w, lambda x: x = 'L')) AS losses,
        len(list_filter(w[1:10], lambda x: x = 'W')) AS last10_wins,
        coalesce(nullif(coalesce(list_position(w, CASE w[1] WHEN 'W' THEN 'L' ELSE 'W' END), 0), 0) - 1, len(w)) AS run FROM a)
SELECT league_id, season, season_type, team_id, wins::BIGINT AS wins, losses::BIGINT AS losses, wins / (wins + losses) AS win_pct,
  last10_wins::BIGINT AS last10_wins, (CASE WHEN w[1] = 'W' THEN run ELSE -run END)::BIGINT AS streak,
  rank() OVER (PARTITION BY league_id, season, season_type ORDER BY wins / (wins + losses) DESC) AS rank FROM c
"""
