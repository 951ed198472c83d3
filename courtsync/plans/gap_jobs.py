"""Gap jobs: which requests each endpoint shape still needs, over a folder of stored tables.

The request shapes are: one call per game, per player, per team, per player and
season, per team and season, per player, team and season, per season slice, and a
single call. Each gap is "keys that should exist" anti-joined with "keys stored".
Grids multiply each entity row by a bounded list of seasons with ``explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.functions.keys import param, request_shape
from courtsync.functions.seasons import (WINDOW_FIRST_YEAR, WINDOW_LAST_YEAR, season_id_start_year, season_label,
                                         two_year_label)
from courtsync.operators import gaps as G
from courtsync.plans.requests import request_backlog
from courtsync.sources.payloads import OK
from courtsync.sources import storage
from courtsync.sources.tables import Tables

# The current season of the collection window.
CURRENT_SEASON = "2024-25"


def missing_keys(spark: SparkSession, root: str, endpoint: str = "boxhustlev2") -> DataFrame:
    """Game ids of the game master that one per-game endpoint has not stored, ascending.

    Ids compare as exact strings, so ``'224050123'`` and ``'0224050123'`` differ.
    """
    t = Tables(spark, root)
    target = t.boxscore_rows.where(F.col("endpoint") == endpoint)
    gaps = G.missing_keys(t.master_games, "gameid", target, "gameid", out="game_id")
    return gaps.orderBy("game_id")


MISSING_KEYS_SQL = """
SELECT DISTINCT gameid AS game_id FROM master_games
WHERE gameid IS NOT NULL AND gameid NOT IN (SELECT gameid FROM boxscore_rows WHERE endpoint = 'boxhustlev2')
ORDER BY game_id
"""


def key_difference(spark: SparkSession, root: str) -> DataFrame:
    """Master player rows whose id never appears in the game logs, repeats kept (NOT IN form)."""
    t = Tables(spark, root)
    rows = G.key_difference(t.master_players, "personid", t.player_game_logs, "playerid")
    return rows.select("personid", "league_id", "season")


KEY_DIFFERENCE_SQL = """
SELECT personid, league_id, season FROM master_players
WHERE personid NOT IN (SELECT playerid FROM player_game_logs)
   OR (personid IS NULL AND NOT EXISTS (SELECT 1 FROM player_game_logs WHERE playerid IS NOT NULL))
"""


def _ledger_ids(t: Tables, prefix: str) -> DataFrame:
    return t.failed_ids.where((F.col("endpoint_prefix") == prefix) & F.col("id_column").isin("game_id", "gameid")) \
        .select(F.col("id_value").alias("game_id"))


def pending_games(t: Tables, endpoint: str, league_id: str, ledger_prefix: str) -> DataFrame:
    """Distinct game ids of one league's master neither stored for the endpoint nor in its ledger."""
    universe = G.distinct_keys(t.master_games.where(F.col("league_id") == league_id), "gameid", names=["game_id"])
    stored = t.boxscore_rows.where(F.col("endpoint") == endpoint).select(F.col("gameid").alias("game_id"))
    left = G.anti_join(universe, stored, ["game_id"])
    return G.anti_join(left, _ledger_ids(t, ledger_prefix), ["game_id"])


def pending_keys(spark: SparkSession, root: str, endpoint: str = "boxbasicv3", league_id: str = "01",
                 ledger_prefix: str = "mhl_boxbasicv3") -> DataFrame:
    """Work left for one endpoint in one league: master games neither stored nor recorded as failed."""
    return pending_games(Tables(spark, root), endpoint, league_id, ledger_prefix)


PENDING_KEYS_SQL = """
SELECT DISTINCT gameid AS game_id FROM master_games
WHERE league_id = '01' AND gameid IS NOT NULL
  AND gameid NOT IN (SELECT gameid FROM boxscore_rows WHERE endpoint = 'boxbasicv3')
  AND gameid NOT IN (SELECT id_value FROM failed_ids
                     WHERE endpoint_prefix = 'mhl_boxbasicv3' AND id_column IN ('game_id', 'gameid'))
"""


def _players(t: Tables, league_id: str) -> DataFrame:
    return G.distinct_keys(t.master_players.where(F.col("league_id") == league_id), "personid")


def entity_season_grid(spark: SparkSession, root: str, league_id: str = "01",
                       first_year: int = WINDOW_FIRST_YEAR, last_year: int = WINDOW_LAST_YEAR) -> DataFrame:
    """Every player of a league paired with every season label of the window."""
    grid = G.explode_seasons(_players(Tables(spark, root), league_id), first_year, last_year)
    return grid.select("personid", "season")


_SEASONS_SQL = """(SELECT y || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season
                   FROM range(1995, 2025) t(y))"""

ENTITY_SEASON_GRID_SQL = f"""
SELECT p.personid, s.season
FROM (SELECT DISTINCT personid FROM master_players WHERE league_id = '01' AND personid IS NOT NULL) p,
     {_SEASONS_SQL} s
"""


def missing_entity_seasons(spark: SparkSession, root: str, league_id: str = "01",
                           first_year: int = WINDOW_FIRST_YEAR, last_year: int = WINDOW_LAST_YEAR) -> DataFrame:
    """Player-season requests still needed: the grid minus pairs stored in the game logs."""
    t = Tables(spark, root)
    grid = G.explode_seasons(_players(t, league_id), first_year, last_year).select("personid", "season")
    stored = t.player_game_logs.where(F.col("league_id") == league_id) \
        .select(F.col("playerid").alias("personid"), F.col("season_year").alias("season"))
    return G.anti_join(grid, stored, ["personid", "season"]).orderBy("personid", "season")


MISSING_ENTITY_SEASONS_SQL = f"""
SELECT p.personid, s.season
FROM (SELECT DISTINCT personid FROM master_players WHERE league_id = '01' AND personid IS NOT NULL) p,
     {_SEASONS_SQL} s
WHERE NOT EXISTS (SELECT 1 FROM player_game_logs l
                  WHERE l.league_id = '01' AND l.playerid = p.personid AND l.season_year = s.season)
ORDER BY p.personid, s.season
"""


def season_type_grid(spark: SparkSession, root: str, first_year: int = WINDOW_FIRST_YEAR,
                     last_year: int = WINDOW_LAST_YEAR) -> DataFrame:
    """The game-master request grid: seasons x season types valid in them."""
    return G.season_type_grid(Tables(spark, root).season_types, first_year, last_year) \
        .select("season", "season_type")


_TYPE_GRID_SQL = """(SELECT y || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season, st.season_type
   FROM range(1995, 2025) t(y), season_types st
   WHERE st.in_game_grid AND (st.first_year IS NULL OR st.first_year <= y))"""

SEASON_TYPE_GRID_SQL = f"SELECT season, season_type FROM {_TYPE_GRID_SQL}"


def missing_season_slices(spark: SparkSession, root: str, league_id: str = "01",
                          first_year: int = WINDOW_FIRST_YEAR, last_year: int = WINDOW_LAST_YEAR) -> DataFrame:
    """Grid slices (season, season type) of the game master with no stored rows yet."""
    t = Tables(spark, root)
    grid = G.season_type_grid(t.season_types, first_year, last_year).select("season", "season_type")
    games = t.master_games.where((F.col("league_id") == league_id) & F.col("season_id").isNotNull())
    stored = games.select(two_year_label(season_id_start_year(F.col("season_id"))).alias("season"), "season_type")
    return G.anti_join(grid, stored, ["season", "season_type"])


MISSING_SEASON_SLICES_SQL = f"""
SELECT g.season, g.season_type FROM {_TYPE_GRID_SQL} g
WHERE NOT EXISTS (
  SELECT 1 FROM master_games m
  WHERE m.league_id = '01' AND m.season_id IS NOT NULL AND regexp_matches(m.season_id, '^.[0-9]+$')
    AND TRY_CAST(substr(m.season_id, 2) AS INTEGER) || '-' ||
        lpad(CAST((TRY_CAST(substr(m.season_id, 2) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') = g.season
    AND m.season_type = g.season_type)
"""


def expand_career_spans(spark: SparkSession, root: str, floor_year: int = 2020) -> DataFrame:
    """One row per player, league and season of the player's career from ``floor_year`` on."""
    t = Tables(spark, root)
    spans = G.expand_career_spans(t.master_players.select("personid", "league_id", "fromyear", "toyear"),
                                  floor_year)
    leagues = t.leagues.select("league_id", "season_format")
    labelled = spans.join(leagues, "league_id", "left") \
        .select("personid", "league_id", season_label(F.col("start_year"), F.col("season_format")).alias("season"))
    return labelled.distinct()


EXPAND_CAREER_SPANS_SQL = """
WITH s AS (
  SELECT personid, league_id, CAST(fromyear AS BIGINT) AS f, CAST(toyear AS BIGINT) AS t
  FROM master_players WHERE regexp_matches(fromyear, '^[0-9]+$') AND regexp_matches(toyear, '^[0-9]+$')),
y AS (SELECT personid, league_id, unnest(range(greatest(f, 2020), t + 1)) AS y FROM s WHERE greatest(f, 2020) <= t)
SELECT DISTINCT y.personid, y.league_id,
  CASE WHEN l.season_format = 'single_year' THEN CAST(y.y AS VARCHAR)
       ELSE y.y || '-' || lpad(CAST((y.y + 1) % 100 AS VARCHAR), 2, '0') END AS season
FROM y LEFT JOIN leagues l USING (league_id)
"""


def observed_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Player, team and season triples seen in the game logs, ordered by season then player."""
    logs = Tables(spark, root).player_game_logs
    triples = G.distinct_keys(logs, "playerid", "teamid", "season_year", names=["player_id", "team_id", "season"])
    return triples.orderBy("season", "player_id")


OBSERVED_COMBINATIONS_SQL = """
SELECT DISTINCT playerid AS player_id, teamid AS team_id, season_year AS season FROM player_game_logs
WHERE playerid IS NOT NULL AND teamid IS NOT NULL AND season_year IS NOT NULL
ORDER BY season, player_id
"""


def missing_observed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Player-season pairs of the player master that no game-log row covers (no grid built)."""
    t = Tables(spark, root)
    pairs = G.distinct_keys(t.master_players, "personid", "season")
    stored = t.player_game_logs.select(F.col("playerid").alias("personid"), F.col("season_year").alias("season"))
    return G.anti_join(pairs, stored, ["personid", "season"])


MISSING_OBSERVED_PAIRS_SQL = """
SELECT DISTINCT personid, season FROM master_players WHERE personid IS NOT NULL AND season IS NOT NULL
EXCEPT
SELECT playerid, season_year FROM player_game_logs
"""


def _fetched(t: Tables, endpoint: str, *params: str) -> DataFrame:
    ok = t.responses.where((F.col("endpoint") == endpoint) & (F.col("status") == OK))
    return ok.select(*[param(F.col("params"), p).alias(f"_{p}") for p in params])


def missing_team_seasons(spark: SparkSession, root: str, league_id: str = "01",
                         endpoint: str = "teamrosterlist", first_year: int = WINDOW_FIRST_YEAR,
                         last_year: int = WINDOW_LAST_YEAR) -> DataFrame:
    """Team-season roster requests still needed: teams x seasons minus rosters fetched ok.

    Team ids compare as decimal text against the request parameter.
    """
    t = Tables(spark, root)
    teams = G.distinct_keys(t.master_teams.where(F.col("league_id") == league_id), "teamid", names=["team_id"])
    grid = G.explode_seasons(teams, first_year, last_year).select("team_id", "season")
    grid = grid.withColumn("_team_id", F.col("team_id").cast("string")).withColumn("_season", F.col("season"))
    fetched = _fetched(t, endpoint, "team_id", "season")
    return G.anti_join(grid, fetched, ["_team_id", "_season"]).select("team_id", "season")


MISSING_TEAM_SEASONS_SQL = f"""
SELECT t.teamid AS team_id, s.season
FROM (SELECT DISTINCT teamid FROM master_teams WHERE league_id = '01' AND teamid IS NOT NULL) t, {_SEASONS_SQL} s
WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.endpoint = 'teamrosterlist' AND r.status = 'ok'
                  AND r.params['team_id'] = CAST(t.teamid AS VARCHAR) AND r.params['season'] = s.season)
"""


def missing_player_team_seasons(spark: SparkSession, root: str, endpoint: str = "playershotdash") -> DataFrame:
    """Player-team-season requests still needed: observed triples minus those fetched ok."""
    t = Tables(spark, root)
    triples = G.distinct_keys(t.player_game_logs, "playerid", "teamid", "season_year",
                              names=["player_id", "team_id", "season"])
    keyed = triples.select("*", F.col("player_id").cast("string").alias("_player_id"),
                           F.col("team_id").cast("string").alias("_team_id"), F.col("season").alias("_season"))
    fetched = _fetched(t, endpoint, "player_id", "team_id", "season")
    return G.anti_join(keyed, fetched, ["_player_id", "_team_id", "_season"]) \
        .select("player_id", "team_id", "season")


MISSING_PLAYER_TEAM_SEASONS_SQL = """
SELECT DISTINCT playerid AS player_id, teamid AS team_id, season_year AS season FROM player_game_logs l
WHERE playerid IS NOT NULL AND teamid IS NOT NULL AND season_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM responses r WHERE r.endpoint = 'playershotdash' AND r.status = 'ok'
                  AND r.params['player_id'] = CAST(l.playerid AS VARCHAR)
                  AND r.params['team_id'] = CAST(l.teamid AS VARCHAR) AND r.params['season'] = l.season_year)
"""


def union_league_backlogs(spark: SparkSession, root: str, endpoint: str = "boxbasicv3") -> DataFrame:
    """Missing game ids of one endpoint for every league at once, league kept on each row.

    League is part of the key of one anti join instead of one query per league.
    """
    t = Tables(spark, root)
    leagues = t.leagues.select("league_id")
    universe = G.distinct_keys(t.master_games, "league_id", "gameid", names=["league_id", "game_id"]) \
        .join(leagues, "league_id", "left_semi")
    stored = t.boxscore_rows.where(F.col("endpoint") == endpoint) \
        .select("league_id", F.col("gameid").alias("game_id"))
    return G.anti_join(universe, stored, ["league_id", "game_id"])


UNION_LEAGUE_BACKLOGS_SQL = """
SELECT DISTINCT m.league_id, m.gameid AS game_id FROM master_games m JOIN leagues l USING (league_id)
WHERE m.gameid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM boxscore_rows b WHERE b.endpoint = 'boxbasicv3' AND b.league_id = m.league_id AND b.gameid = m.gameid)
"""


def prioritize_backlog(spark: SparkSession, root: str, endpoint: str = "boxbasicv3", league_id: str = "01",
                       ledger_prefix: str = "mhl_boxbasicv3", limit: int = 1000) -> DataFrame:
    """The next ``limit`` pending games, newest first (NULL dates last, then game id descending)."""
    t = Tables(spark, root)
    pending = pending_games(t, endpoint, league_id, ledger_prefix)
    dates = t.master_games.where(F.col("gameid").isNotNull()) \
        .groupBy(F.col("gameid").alias("game_id")).agg(F.max("gamedate").alias("gamedate"))
    dated = pending.join(dates, "game_id", "left")
    ranked = G.top_k(dated, [F.col("gamedate").desc_nulls_last(), F.col("game_id").desc()], limit)
    return ranked.select("game_id", "gamedate", F.col("rank").cast("int").alias("rank"))


PRIORITIZE_BACKLOG_SQL = """
WITH p AS (""" + PENDING_KEYS_SQL + """),
d AS (SELECT p.game_id, (SELECT max(gamedate) FROM master_games m WHERE m.gameid = p.game_id) AS gamedate FROM p),
r AS (SELECT game_id, gamedate, row_number() OVER (ORDER BY gamedate DESC NULLS LAST, game_id DESC)::INT AS rank FROM d)
SELECT * FROM r WHERE rank <= 1000
"""


def sample_keys(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A trial subset of the game master: the ``n`` smallest distinct game ids, ranked."""
    keys = G.distinct_keys(Tables(spark, root).master_games, "gameid", names=["game_id"])
    ranked = G.top_k(keys, [F.col("game_id")], n)
    return ranked.select("game_id", F.col("rank").cast("int").alias("rank"))


SAMPLE_KEYS_SQL = """
SELECT game_id, rank FROM (
  SELECT game_id, row_number() OVER (ORDER BY game_id)::INT AS rank
  FROM (SELECT DISTINCT gameid AS game_id FROM master_games WHERE gameid IS NOT NULL)) WHERE rank <= 10
"""


def bucket_by_season(spark: SparkSession, root: str, endpoint: str = "boxhustlev2", first_year: int = 1996,
                     last_year: int = WINDOW_LAST_YEAR, shards: int = 4) -> DataFrame:
    """Split the season window into contiguous shard ranges and size the endpoint's backlog in each."""
    t = Tables(spark, root)
    target = t.boxscore_rows.where(F.col("endpoint") == endpoint)
    backlog = G.missing_keys(t.master_games, "gameid", target, "gameid", out="gameid")
    years = t.master_games.where(F.col("gameid").isNotNull()).groupBy("gameid") \
        .agg(F.max(season_id_start_year(F.col("season_id"))).alias("start_year"))
    sized = backlog.join(years, "gameid", "left") \
        .select(G.range_of_year(F.col("start_year"), first_year, last_year, shards).alias("shard")) \
        .where(F.col("shard").isNotNull()).groupBy("shard").agg(F.count(F.lit(1)).alias("games"))
    ranges = spark.createDataFrame(G.season_ranges(first_year, last_year, shards),
                                   "shard int, first_year int, last_year int")
    out = ranges.join(sized, "shard", "left")
    return out.select("shard", two_year_label(F.col("first_year")).alias("since_season"),
                      two_year_label(F.col("last_year")).alias("until_season"),
                      F.coalesce("games", F.lit(0)).cast("long").alias("games"))


BUCKET_BY_SEASON_SQL = """
WITH r AS (SELECT (i + 1)::INT AS shard, 1996 + i * 8 AS a, least(1996 + i * 8 + 7, 2024) AS b FROM range(0, 4) t(i)),
g AS (SELECT gameid, max(CASE WHEN regexp_matches(season_id, '^.[0-9]+$') THEN TRY_CAST(substr(season_id, 2) AS INTEGER) END) AS y
      FROM master_games WHERE gameid IS NOT NULL GROUP BY gameid),
m AS (SELECT g.* FROM g WHERE gameid NOT IN (SELECT gameid FROM boxscore_rows WHERE endpoint = 'boxhustlev2'))
SELECT r.shard, r.a || '-' || lpad(CAST((r.a + 1) % 100 AS VARCHAR), 2, '0') AS since_season,
  r.b || '-' || lpad(CAST((r.b + 1) % 100 AS VARCHAR), 2, '0') AS until_season,
  (SELECT count(*) FROM m WHERE m.y BETWEEN r.a AND r.b)::BIGINT AS games
FROM r
"""


def scan_table_family(spark: SparkSession, root: str, endpoint: str = "boxadvancedv3") -> DataFrame:
    """Distinct game ids stored in any result-set table of one endpoint (exact endpoint name)."""
    b = Tables(spark, root).boxscore_rows
    return G.distinct_keys(b.where(F.col("endpoint") == endpoint), "gameid")


SCAN_TABLE_FAMILY_SQL = """
SELECT DISTINCT gameid FROM boxscore_rows WHERE endpoint = 'boxadvancedv3' AND gameid IS NOT NULL
"""


def derive_requests(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Classify each catalog endpoint by the shape of requests it needs.

    With ``write`` each endpoint's request table (the gap query of its shape, see
    ``plans.requests.request_backlog``) is also built and written as a new version,
    partitioned by endpoint.
    """
    specs = Tables(spark, root).endpoint_specs
    shapes = specs.select("endpoint", request_shape("required_params", "master", "combination_type").alias("shape"))
    if write:
        storage.write_version(request_backlog(spark, root), f"{storage.warehouse_for(spark, root)}/requests",
                              partition_by=["endpoint"])
    return shapes


DERIVE_REQUESTS_SQL = """
SELECT endpoint, CASE
  WHEN master IS NOT NULL THEN 'master'
  WHEN coalesce(len(required_params), 0) = 0 THEN 'single_call'
  WHEN combination_type = 'player_team_season' THEN 'player_team_season'
  WHEN list_contains(required_params, 'game_id') THEN 'game'
  WHEN list_contains(required_params, 'player_id') AND list_contains(required_params, 'season') THEN 'player_season'
  WHEN list_contains(required_params, 'player_id') THEN 'player'
  WHEN list_contains(required_params, 'team_id') AND list_contains(required_params, 'season') THEN 'team_season'
  WHEN list_contains(required_params, 'team_id') THEN 'team'
  WHEN list_contains(required_params, 'season') THEN 'season'
  ELSE 'none' END AS shape
FROM endpoint_specs
"""

