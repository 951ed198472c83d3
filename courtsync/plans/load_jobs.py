"""Loads: stacking appends, replacing loads, master upserts, the failure ledger and a full sync.

Writes go below the warehouse folder that ``sources.storage`` derives from the
session's shared checkpoint folder. Every load is safe to repeat:

* stacking appends skip responses already stored (anti join on the response id);
* upserts and the ledger are written as a new version computed from the previous
  version and the batch, and the merge is idempotent;
* replacing loads write only the partitions (slices) with newer rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.functions.keys import param
from courtsync.operators.audit import ntz_literal
from courtsync.operators.gaps import distinct_keys
from courtsync.operators.merge import latest_per_key, merge_failures, upsert
from courtsync.operators.shape import conform_players
from courtsync.sources import storage
from courtsync.sources.endpoint_tables import append_responses, read_rows
from courtsync.sources.payloads import (FAILURE_STATUSES, OK, distinct_responses, first_nonempty_position, is_integer_value,
                                        parsed_result_sets)
from courtsync.sources.tables import Tables

PER_GAME_ENDPOINTS = ("boxbasicv3", "boxadvancedv3", "boxhustlev2", "boxtrackingv3")
RUN_TS = dt.datetime(2025, 7, 1)
CURRENT_SEASON = "2024-25"
LEDGER_COLUMNS = ["endpoint_prefix", "id_column", "id_value", "error_message", "failed_at"]


def value_bigint(v: Column) -> Column:
    """A JSON value as BIGINT when it is a whole number (or digits in a string), else NULL."""
    text = v.cast("string")
    return (F.when(is_integer_value(v), text.try_cast("long"))
            .when((F.schema_of_variant(v) == "STRING") & text.rlike(r"^-?[0-9]+$"), text.try_cast("long")))


def scan_table(spark: SparkSession, root: str, prefix: str = "mhl_boxbasicv3") -> DataFrame:
    """Failure-ledger entries of one endpoint prefix, read through a parameterised query.

    The prefix is bound as a value (``:prefix``), never spliced into the SQL text, and
    the table is read with its declared schema so the filter reaches the Parquet scan.
    """
    ledger = Tables(spark, root).failed_ids
    return spark.sql("SELECT id, endpoint_prefix, id_column, id_value, error_message, failed_at "
                     "FROM {ledger} WHERE endpoint_prefix = :prefix", args={"prefix": prefix}, ledger=ledger)


SCAN_TABLE_SQL = """
SELECT id, endpoint_prefix, id_column, id_value, error_message, failed_at FROM failed_ids
WHERE endpoint_prefix = 'mhl_boxbasicv3'
"""


def append_table(spark: SparkSession, root: str, endpoint: str = "boxbasicv3", store: str = "appended") -> DataFrame:
    """Stacking load of an endpoint's first result set, columns matched by canonical name.

    Header variants (``gameid``/``game_id``, ``teamid``/``team_id``, ...) land in one column;
    a missing column is NULL and extra columns do not stop the row. The table is created on
    first write, partitioned by league and season; responses already stored are skipped.
    """
    t = Tables(spark, root)
    landed = t.responses.where((F.col("endpoint") == endpoint) & (F.col("status") == OK) & F.col("payload").isNotNull())
    table = f"{storage.warehouse_for(spark, root)}/{store}"
    append_responses(landed, table, "first", [endpoint])
    value = lambda name: F.try_element_at("values", F.lit(name))
    return read_rows(spark, table).where(F.col("endpoint") == endpoint).select(
        "response_id", "row_pos", value("game_id").cast("string").alias("game_id"),
        *[value_bigint(value(name)).alias(name) for name in ("team_id", "player_id", "pts")], "data_collected_date")


APPEND_TABLE_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) response_id, fetched_at, json_extract(payload, '$.result_sets[0]') AS s
           FROM responses WHERE endpoint = 'boxbasicv3' AND status = 'ok' AND payload IS NOT NULL),
h AS (SELECT response_id, fetched_at, list_transform(CAST(s->'headers' AS VARCHAR[]), lambda x: lower(x)) AS hs,
        CAST(s->'rows' AS JSON[]) AS rs FROM r WHERE s IS NOT NULL),
x AS (SELECT response_id, fetched_at, hs, unnest(rs) AS row, unnest(range(len(rs)))::INT AS row_pos FROM h),
v AS (SELECT *, coalesce(nullif(list_position(hs, 'gameid'), 0), nullif(list_position(hs, 'game_id'), 0)) AS gi,
        coalesce(nullif(list_position(hs, 'team_id'), 0), nullif(list_position(hs, 'teamid'), 0)) AS ti,
        coalesce(nullif(list_position(hs, 'player_id'), 0), nullif(list_position(hs, 'playerid'), 0)) AS pi,
        nullif(list_position(hs, 'pts'), 0) AS si FROM x)
SELECT response_id, row_pos,
  json_extract(row, '$[' || (gi - 1) || ']') ->> '$' AS game_id,
  CASE WHEN regexp_matches(json_extract(row, '$[' || (ti - 1) || ']') ->> '$', '^-?[0-9]+$') THEN CAST(json_extract(row, '$[' || (ti - 1) || ']') ->> '$' AS BIGINT) END AS team_id,
  CASE WHEN regexp_matches(json_extract(row, '$[' || (pi - 1) || ']') ->> '$', '^-?[0-9]+$') THEN CAST(json_extract(row, '$[' || (pi - 1) || ']') ->> '$' AS BIGINT) END AS player_id,
  CASE WHEN regexp_matches(json_extract(row, '$[' || (si - 1) || ']') ->> '$', '^-?[0-9]+$') THEN CAST(json_extract(row, '$[' || (si - 1) || ']') ->> '$' AS BIGINT) END AS pts,
  fetched_at AS data_collected_date
FROM v
"""


PLAYER_VALUES = ["display_first_last", "teamid", "fromyear", "toyear", "rosterstatus"]


def upsert_master(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """All fetched player-master rows merged into one row per (player, league, season), latest fetch winning.

    Written as a new version of the keyed master; rows with a NULL key are rejected.
    Applying the upsert again gives the same table.
    """
    batch = Tables(spark, root).master_players
    keys = ["personid", "league_id", "season"]
    table = f"{storage.warehouse_for(spark, root)}/players_master"
    existing = storage.read_current(spark, table) if write else None
    merged, rejected = upsert(existing, batch, keys, PLAYER_VALUES, "data_collected_date")
    merged = merged.select(*keys, *PLAYER_VALUES, "created_at", "updated_at")
    if not write:
        return merged
    storage.append_new(rejected.withColumn("reason", F.lit("null key")), f"{table}_rejects",
                       ["personid", "league_id", "season", "data_collected_date"])
    return storage.write_version(merged, table)


# Ties at the latest time go to the greatest values, NULL lowest, as in the merge.
_PLAYER_ORDER = ("(data_collected_date, display_first_last IS NOT NULL, display_first_last, teamid IS NOT NULL, teamid, "
                 "fromyear IS NOT NULL, fromyear, toyear IS NOT NULL, toyear, rosterstatus IS NOT NULL, rosterstatus)")
UPSERT_MASTER_SQL = f"""
SELECT personid, league_id, season,
  arg_max_null(display_first_last, {_PLAYER_ORDER}) AS display_first_last, arg_max_null(teamid, {_PLAYER_ORDER}) AS teamid,
  arg_max_null(fromyear, {_PLAYER_ORDER}) AS fromyear, arg_max_null(toyear, {_PLAYER_ORDER}) AS toyear,
  arg_max_null(rosterstatus, {_PLAYER_ORDER}) AS rosterstatus,
  min(data_collected_date) AS created_at, max(data_collected_date) AS updated_at
FROM master_players WHERE personid IS NOT NULL AND league_id IS NOT NULL AND season IS NOT NULL
GROUP BY personid, league_id, season
"""


def ledger_rows(outcomes: DataFrame, t: Tables, message: Column | None = None,
                id_column: Column | None = None) -> DataFrame:
    """Failure-ledger rows for outcomes (``endpoint, league_id, request_key, fetched_at, response_id``).

    Rows with ``params`` are filed under the id that their request names: a game, else a
    player, else its key. The prefix is ``{league name lower}_{endpoint}``; the message is the error, or
    ``no data`` when the fetch failed without one.
    """
    leagues = t.leagues.select("league_id", "league_name")
    if id_column is None and "params" in outcomes.columns:
        named = lambda key: F.try_element_at("params", F.lit(key)).isNotNull()
        id_column = F.when(named("game_id"), "game_id").when(named("player_id"), "player_id").otherwise("request_key")
    msg = message if message is not None else F.coalesce(F.col("error"), F.lit("no data"))
    return outcomes.join(leagues, "league_id", "left").select(
        F.concat(F.lower("league_name"), F.lit("_"), F.col("endpoint")).alias("endpoint_prefix"),
        (id_column if id_column is not None else F.lit("game_id")).alias("id_column"),
        F.col("request_key").alias("id_value"), msg.alias("error_message"), F.col("fetched_at").alias("failed_at"),
        "response_id")


def failed_outcomes(responses: DataFrame, endpoints=PER_GAME_ENDPOINTS) -> DataFrame:
    """Outcomes that failed for per-game endpoints: errors, exhausted retries and empty answers."""
    return responses.where(F.col("endpoint").isin(*endpoints) & F.col("status").isin(*FAILURE_STATUSES)) \
        .select("endpoint", "league_id", "request_key", "error", "fetched_at", "response_id")


def write_ledger(spark: SparkSession, root: str, new_rows: DataFrame, name: str = "ledger") -> DataFrame:
    """Merge ledger rows into the warehouse ledger ``name`` (which starts as the stored ledger) as a new version."""
    table = f"{storage.warehouse_for(spark, root)}/{name}"
    current = storage.read_current(spark, table)
    old = current if current is not None else Tables(spark, root).failed_ids.select(*LEDGER_COLUMNS)
    return storage.write_version(merge_failures(old, new_rows).select(*LEDGER_COLUMNS), table)


def record_failures(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """The failure ledger updated with every failed per-game outcome, newest message and time per key.

    Written as a new ledger version; rerunning with the same input changes nothing.
    """
    t = Tables(spark, root)
    new = ledger_rows(failed_outcomes(t.responses), t)
    merged = merge_failures(t.failed_ids, new).select(*LEDGER_COLUMNS)
    if write:
        write_ledger(spark, root, new)
    return merged


RECORD_FAILURES_SQL = """
WITH n AS (
  SELECT lower(l.league_name) || '_' || r.endpoint AS endpoint_prefix, 'game_id' AS id_column, r.request_key AS id_value,
    coalesce(r.error, 'no data') AS error_message, r.fetched_at AS failed_at, 1 AS is_new, r.response_id AS rid
  FROM responses r LEFT JOIN leagues l USING (league_id)
  WHERE r.endpoint IN ('boxbasicv3', 'boxadvancedv3', 'boxhustlev2', 'boxtrackingv3')
    AND r.status IN ('permanent_error', 'retries_exhausted', 'empty')),
o AS (SELECT endpoint_prefix, id_column, id_value, error_message, failed_at, 0 AS is_new, NULL::BIGINT AS rid FROM failed_ids),
u AS (SELECT * FROM n UNION ALL SELECT * FROM o)
SELECT endpoint_prefix, id_column, id_value,
  substr(arg_max_null(error_message, (failed_at, is_new, coalesce(rid, -1), error_message)), 1, 500) AS error_message,
  max(failed_at) AS failed_at
FROM u GROUP BY endpoint_prefix, id_column, id_value
"""


SLICE_ENDPOINTS = ("standingsboardv3", "seasonmatchgrid", "statleaders")


def replace_slice(spark: SparkSession, root: str, endpoints=SLICE_ENDPOINTS, current_season: str = CURRENT_SEASON,
                  store: str = "season_slices") -> DataFrame:
    """Replacing load for season-level endpoints.

    A slice is (endpoint, season, season type) and a partition of the table. Slices of the
    current season hold only the rows of their latest ok response, which may be none, and
    only those with a newer response are written again. Past seasons stack every response.
    """
    t = Tables(spark, root)
    target = f"{storage.warehouse_for(spark, root)}/{store}"
    slice_key, when = ["endpoint", "season", "season_type"], ["fetched_at", "response_id"]
    r = distinct_responses(t.responses.where(F.col("endpoint").isin(*endpoints) & (F.col("status") == OK) & F.col("payload").isNotNull()),
                           "endpoint", "params", "fetched_at", "payload") \
        .withColumn("season", param(F.col("params"), "season")).withColumn("season_type", param(F.col("params"), "season_type"))
    schema = ("response_id long, row_pos int, team_id long, fetched_at timestamp_ntz, endpoint string, season string, season_type string")
    read = spark.read.schema(schema)
    stored = read.parquet(target) if storage.exists(spark, target) else spark.createDataFrame([], schema)
    is_current = F.col("season").eqNullSafe(F.lit(current_season))
    newest = latest_per_key(r.where(is_current).select(*slice_key, *when), slice_key, when, when)
    held = latest_per_key(stored.where(is_current), slice_key, when, when).select(*slice_key, F.struct(*when).alias("held"))
    newer = newest.join(held, [newest[k].eqNullSafe(held[k]) for k in slice_key], "left") \
        .where(F.col("held").isNull() | (F.struct(*[newest[c] for c in when]) > F.col("held"))).select("response_id")
    past = r.where(~is_current).join(stored.select("response_id").distinct(), "response_id", "left_anti")

    def rows(kept: DataFrame) -> DataFrame:
        """One row per payload row; a response without any keeps a row with no position, which marks its slice as empty."""
        sets = kept.select(*slice_key, *when, parsed_result_sets("payload").alias("sets"))
        first = sets.withColumn("set", F.get("sets", first_nonempty_position(F.col("sets"))))
        found = first.select(*slice_key, *when, F.col("set.headers").alias("headers"), F.posexplode_outer("set.rows").alias("row_pos", "values"))
        return found.select("response_id", "row_pos", value_bigint(F.get("values", (F.array_position("headers", F.lit("TeamID")) - 1).cast("int")))
                            .alias("team_id"), "fetched_at", *slice_key)
    storage.shared_root(spark)
    rows(past).write.mode("append").partitionBy(*slice_key).parquet(target)
    rows(r.join(newer, "response_id", "left_semi")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*slice_key).parquet(target)
    return read.parquet(target).where(F.col("row_pos").isNotNull() & F.col("endpoint").isin(*endpoints)) \
        .select(*slice_key, "response_id", "row_pos", "team_id")


REPLACE_SLICE_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) response_id, endpoint, params['season'] AS season,
             params['season_type'] AS season_type, fetched_at, payload
           FROM responses WHERE endpoint IN ('standingsboardv3', 'seasonmatchgrid', 'statleaders')
             AND status = 'ok' AND payload IS NOT NULL),
l AS (SELECT endpoint, season, season_type, arg_max_null(response_id, (fetched_at, response_id)) AS rid
      FROM r WHERE season = '2024-25' GROUP BY endpoint, season, season_type),
k AS (SELECT * FROM r WHERE season IS DISTINCT FROM '2024-25' OR response_id IN (SELECT rid FROM l)),
s AS (SELECT k.*, unnest(CAST(json_extract(payload, '$.result_sets') AS JSON[])) AS s,
        (unnest(range(len(CAST(json_extract(payload, '$.result_sets') AS JSON[])))) + 1) AS p FROM k),
f AS (SELECT * FROM s WHERE coalesce(json_array_length(s->'rows'), 0) > 0
      QUALIFY p = min(p) OVER (PARTITION BY response_id)),
x AS (SELECT endpoint, season, season_type, response_id, list_position(CAST(s->'headers' AS VARCHAR[]), 'TeamID') AS ti,
        unnest(CAST(s->'rows' AS JSON[])) AS row, unnest(range(len(CAST(s->'rows' AS JSON[]))))::INT AS row_pos
      FROM f)
SELECT endpoint, season, season_type, response_id, row_pos,
  CASE WHEN regexp_matches(json_extract(row, '$[' || (ti - 1) || ']') ->> '$', '^-?[0-9]+$')
       THEN CAST(json_extract(row, '$[' || (ti - 1) || ']') ->> '$' AS BIGINT) END AS team_id
FROM x
"""


def conform_schema(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Fetched player rows fitted to the declared players table, rejects split off with a reason.

    Accepted rows are written to the players table and rejects to a reject table, each
    as a new version.
    """
    fitted = conform_players(Tables(spark, root).master_players)
    if write:
        wh = storage.warehouse_for(spark, root)
        storage.write_version(fitted.where("accepted").drop("accepted", "reason"), f"{wh}/players")
        storage.write_version(fitted.where(~F.col("accepted")), f"{wh}/players_rejected")
    return fitted


CONFORM_SCHEMA_SQL = """
WITH p AS (SELECT CAST(personid AS VARCHAR) AS playerid, display_first_last AS playername, school AS college, country,
  birthdate, position, height, weight,
  CASE WHEN regexp_matches(draft_year, '^[0-9]+$') THEN TRY_CAST(draft_year AS INTEGER) END AS draftyear,
  league_id AS league, rosterstatus = 1 AS isactive FROM master_players),
r AS (SELECT *, CASE WHEN playername IS NULL THEN 'playername null'
  WHEN length(playername) > 200 THEN 'playername too long'
  WHEN length(college) > 200 THEN 'college too long'
  WHEN length(country) > 100 THEN 'country too long'
  WHEN length(birthdate) > 50 THEN 'birthdate too long'
  WHEN length(position) > 20 OR length(height) > 20 OR length(weight) > 20 THEN 'field too long' END AS reason FROM p)
SELECT playerid, playername, college, country, birthdate, position, height, weight, draftyear, league, isactive,
  reason IS NULL AS accepted, reason FROM r
"""


MASTER_KEYS = {
    "games": ("master_games", ["gameid", "league_id"]),
    "players": ("master_players", ["personid", "league_id", "season"]),
    "teams": ("master_teams", ["teamid", "league_id"]),
}


def upsert_masters(spark: SparkSession, batches: dict[str, tuple[DataFrame, list[str]]], warehouse: str,
                   write: bool = True, time_col: str = "data_collected_date") -> DataFrame:
    """Upsert each master's batch (``name -> (rows, key columns)``) into ``{warehouse}/master_{name}``.

    Each master is written as a new version; rows with a NULL key are rejected into
    ``master_{name}_rejects``. Returns per master and league the number of keys and the
    latest update.
    """
    reports = []
    for master, (batch, keys) in batches.items():
        values = [c for c in batch.columns if c not in keys and c != time_col]
        table = f"{warehouse}/master_{master}"
        existing = storage.read_current(spark, table) if write else None
        merged, rejected = upsert(existing, batch, keys, values, time_col)
        if write:
            storage.append_new(rejected.withColumn("_row", F.xxhash64(*rejected.columns)), f"{table}_rejects",
                               ["_row"])
            merged = storage.write_version(merged, table)
        reports.append(merged.groupBy("league_id").agg(F.count(F.lit(1)).alias("keys"),
                                                       F.max("updated_at").alias("latest_update"))
                       .select(F.lit(master).alias("master"), "league_id", "keys", "latest_update"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def refresh_masters(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Upsert all fetched game, player and team master rows into keyed masters.

    Each master is written as a new version; rows with a NULL key are rejected. The
    report gives, per master and league, the number of keys and the latest update.
    Running again on the job's own output gives the same result.
    """
    t = Tables(spark, root)
    batches = {master: (t[source], keys) for master, (source, keys) in MASTER_KEYS.items()}
    return upsert_masters(spark, batches, storage.warehouse_for(spark, root), write)


REFRESH_MASTERS_SQL = """
SELECT 'games' AS master, league_id, count(DISTINCT gameid)::BIGINT AS keys, max(data_collected_date) AS latest_update
FROM master_games WHERE gameid IS NOT NULL AND league_id IS NOT NULL GROUP BY league_id
UNION ALL
SELECT 'players', league_id, count(DISTINCT (personid, season)), max(data_collected_date)
FROM master_players WHERE personid IS NOT NULL AND league_id IS NOT NULL AND season IS NOT NULL GROUP BY league_id
UNION ALL
SELECT 'teams', league_id, count(DISTINCT teamid), max(data_collected_date)
FROM master_teams WHERE teamid IS NOT NULL AND league_id IS NOT NULL GROUP BY league_id
"""


def sync_per_game_endpoint(spark: SparkSession, root: str, endpoint: str = "boxbasicv3",
                           run_ts: dt.datetime = RUN_TS, write: bool = True) -> DataFrame:
    """Bring one per-game endpoint up to date from landed outcomes and report each pending game.

    Pending games are master games with no stored row for the endpoint. Each one's
    outcome is its latest landed response. Ok outcomes are stored (one table per
    result-set position, canonical names, ``game_id`` added where absent, collection time
    stamped); failed outcomes are merged into the failure ledger. A second run appends
    nothing, because responses already stored are skipped.
    """
    t = Tables(spark, root)
    stored = t.boxscore_rows.where(F.col("endpoint") == endpoint).select(F.col("gameid").alias("game_id"))
    pending = distinct_keys(t.master_games, "gameid", names=["game_id"]).join(stored.distinct(), "game_id",
                                                                                "left_anti")
    responses = t.responses.where(F.col("endpoint") == endpoint)
    # Which response is a pending game's latest is found without the payloads; only its own is fetched then.
    asked = responses.select(F.col("request_key").alias("game_id"), "response_id", "status", "league_id", "error", "fetched_at").join(pending, "game_id", "left_semi")
    latest = latest_per_key(asked, ["game_id"], ["fetched_at", "response_id"], ["response_id", "status", "league_id", "error", "fetched_at"])
    payloads = responses.where("payload IS NOT NULL").select("response_id", "payload").join(latest.select("response_id"), "response_id", "left_semi")
    outcomes = pending.join(latest, "game_id", "left").join(payloads.dropDuplicates(["response_id"]), "response_id", "left")
    if write:
        # The store, the ledger and the report all read the pending games' outcomes:
        # computed once (one row per pending game) instead of three times.
        storage.shared_root(spark)
        outcomes = outcomes.checkpoint(eager=True)
    rs = parsed_result_sets("payload", "rows")
    report = outcomes.select(
        "game_id", F.coalesce("status", F.lit("not_fetched")).alias("status"),
        F.coalesce(F.size(rs), F.lit(0)).cast("int").alias("result_sets"),
        F.coalesce(F.size(F.get(rs, 0)["rows"]), F.lit(0)).cast("int").alias("rows_a"))
    report = report.withColumn("stored", F.col("rows_a") > 0)
    if write:
        wh = storage.warehouse_for(spark, root)
        landed = outcomes.where((F.col("status") == OK) & F.col("payload").isNotNull()).select(
            "response_id", F.lit(endpoint).alias("endpoint"), "league_id", F.col("game_id").alias("request_key"),
            F.create_map(F.lit("game_id"), "game_id").alias("params"), "payload", ntz_literal(run_ts).alias("fetched_at"))
        append_responses(landed, f"{wh}/endpoint_tables", endpoints=[endpoint])
        failed = outcomes.where(F.col("status").isNotNull() & (F.col("status") != OK)) \
            .select(F.lit(endpoint).alias("endpoint"), "league_id", F.col("game_id").alias("request_key"), "error",
                    "fetched_at", "response_id")
        write_ledger(spark, root, ledger_rows(failed, t), name="ledger")
    return report


SYNC_PER_GAME_ENDPOINT_SQL = """
WITH p AS (SELECT DISTINCT gameid AS game_id FROM master_games WHERE gameid IS NOT NULL
           AND gameid NOT IN (SELECT gameid FROM boxscore_rows WHERE endpoint = 'boxbasicv3')),
o AS (SELECT request_key, arg_max_null(status, (fetched_at, response_id)) AS status,
        arg_max_null(payload, (fetched_at, response_id)) AS payload
      FROM responses WHERE endpoint = 'boxbasicv3' GROUP BY request_key)
SELECT p.game_id, coalesce(o.status, 'not_fetched') AS status,
  coalesce(json_array_length(o.payload, '$.result_sets'), 0)::INT AS result_sets,
  coalesce(json_array_length(o.payload, '$.result_sets[0].rows'), 0)::INT AS rows_a,
  coalesce(json_array_length(o.payload, '$.result_sets[0].rows'), 0) > 0 AS stored
FROM p LEFT JOIN o ON o.request_key = p.game_id
"""
