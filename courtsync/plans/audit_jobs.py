"""Completeness audits and collection reports over a folder of stored tables.

Each job takes ``(spark, root)`` where ``root`` holds the stored tables, and returns a
DataFrame. The ``*_SQL`` constants state the same result in plain SQL over tables
registered under their names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.functions.seasons import season_id_start_year, season_label
from courtsync.operators.audit import (completeness_by_group, hours_between, key_cardinality,
                                       ntz_literal, seed_rows, verdict)
from courtsync.operators.gaps import distinct_keys, top_k
from courtsync.operators.merge import latest_per_key
from courtsync.sources.payloads import OK, parsed_result_sets
from courtsync.sources.tables import Tables

# The per-game endpoints whose first result set is stored in boxscore_rows.
PER_GAME_ENDPOINTS = ("boxbasicv3", "boxadvancedv3", "boxhustlev2", "boxtrackingv3")
# Clock the run-log reports are taken at, and the limit after which a running job is stale.
REPORT_AS_OF = dt.datetime(2025, 7, 1)
STALE_AFTER_HOURS = 24


def completeness_report(spark: SparkSession, root: str,
                        endpoints=PER_GAME_ENDPOINTS) -> DataFrame:
    """Per per-game endpoint: universe, present, missing and orphan game ids, and a verdict.

    The universe is every distinct non-NULL game id of the game master; present counts
    every stored id of the endpoint, including ids the master lacks (``orphans``).
    """
    t = Tables(spark, root)
    universe = distinct_keys(t.master_games, "gameid")
    stored = t.boxscore_rows.select("endpoint", "gameid")
    counts = completeness_by_group(universe, stored, endpoints, "gameid")
    return counts.withColumn("verdict", verdict(F.col("universe"), F.col("present"), F.col("missing")))


COMPLETENESS_REPORT_SQL = """
WITH u AS (SELECT DISTINCT gameid FROM master_games WHERE gameid IS NOT NULL),
e AS (SELECT unnest(['boxbasicv3','boxadvancedv3','boxhustlev2','boxtrackingv3']) AS endpoint),
p AS (SELECT DISTINCT endpoint, gameid FROM boxscore_rows),
c AS (
  SELECT e.endpoint,
    (SELECT count(*) FROM u) AS universe,
    (SELECT count(*) FROM p WHERE p.endpoint = e.endpoint) AS present,
    (SELECT count(*) FROM u WHERE gameid NOT IN (SELECT gameid FROM p WHERE p.endpoint = e.endpoint)) AS missing,
    (SELECT count(*) FROM p WHERE p.endpoint = e.endpoint AND gameid NOT IN (SELECT gameid FROM u)) AS orphans
  FROM e)
SELECT endpoint, universe::BIGINT universe, present::BIGINT present, missing::BIGINT missing,
  orphans::BIGINT orphans,
  CASE WHEN universe = 0 THEN 'EMPTY' WHEN missing = 0 THEN 'complete'
       ELSE 'gaps (' || (present * 100 // universe) || '%)' END AS verdict
FROM c
"""


def key_cardinality_report(spark: SparkSession, root: str) -> DataFrame:
    """Row count against distinct composite keys of the stored detail tables.

    ``duplicate_rows > 0`` is the trace of repeated appends of the same data.
    """
    t = Tables(spark, root)
    parts = [
        key_cardinality(t.boxscore_rows, ["endpoint", "gameid", "personid"])
        .select(F.lit("boxscore_rows").alias("table_name"), "*"),
        key_cardinality(t.player_game_logs, ["playerid", "gameid"])
        .select(F.lit("player_game_logs").alias("table_name"), "*"),
    ]
    out = parts[0].unionByName(parts[1])
    return out.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_keys"))


KEY_CARDINALITY_SQL = """
SELECT 'boxscore_rows' AS table_name, count(*)::BIGINT AS rows,
  count(DISTINCT (endpoint, gameid, personid))::BIGINT AS distinct_keys,
  (count(*) - count(DISTINCT (endpoint, gameid, personid)))::BIGINT AS duplicate_rows
FROM boxscore_rows
UNION ALL
SELECT 'player_game_logs', count(*), count(DISTINCT (playerid, gameid)),
  count(*) - count(DISTINCT (playerid, gameid))
FROM player_game_logs
"""


MASTER_TABLES = ("master_games", "master_players", "master_teams")


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and latest collection time of each master table (empty tables keep their row)."""
    t = Tables(spark, root)
    tagged = None
    for name in MASTER_TABLES:
        part = t[name].select(F.lit(name).alias("table_name"), "data_collected_date")
        tagged = part if tagged is None else tagged.unionByName(part)
    stats = tagged.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"),
                                             F.max("data_collected_date").alias("latest_update"))
    out = seed_rows(spark, "table_name", MASTER_TABLES).join(stats, "table_name", "left")
    return out.select("table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      "latest_update")


TABLE_SUMMARY_SQL = """
SELECT 'master_games' AS table_name, count(*)::BIGINT AS rows, max(data_collected_date) AS latest_update FROM master_games
UNION ALL SELECT 'master_players', count(*), max(data_collected_date) FROM master_players
UNION ALL SELECT 'master_teams', count(*), max(data_collected_date) FROM master_teams
"""


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest collection time of the game master per league; NULL for a league without rows.

    The master is reduced per league first; the leagues list is a bounded
    configuration table joined by broadcast.
    """
    t = Tables(spark, root)
    marks = t.master_games.groupBy("league_id").agg(F.max("data_collected_date").alias("mark"))
    leagues = t.leagues.select("league_id")
    return leagues.join(marks, "league_id", "left").select("league_id", "mark")


HIGH_WATER_MARK_SQL = """
SELECT l.league_id, (SELECT max(data_collected_date) FROM master_games g WHERE g.league_id = l.league_id) AS mark
FROM leagues l
"""


def _ledger_prefix(league_name: str, endpoint: str) -> str:
    return f"{league_name.lower()}_{endpoint}"


def classify_games(spark: SparkSession, root: str, league_id: str, league_name: str,
                   endpoints=PER_GAME_ENDPOINTS) -> DataFrame:
    """Each (endpoint, game id) of one league's universe with a disjoint class.

    ``collected`` (stored for the endpoint), then ``failed`` (in the endpoint's ledger
    under ``game_id`` or ``gameid``), then ``never_attempted``.
    """
    t = Tables(spark, root)
    universe = distinct_keys(t.master_games.where(F.col("league_id") == league_id), "gameid")
    wanted = universe.select("gameid", F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint"))
    collected = t.boxscore_rows.where(F.col("endpoint").isin(*endpoints)) \
        .select("endpoint", "gameid").distinct().withColumn("_collected", F.lit(True))
    prefix_map = F.create_map(*[x for e in endpoints for x in (F.lit(_ledger_prefix(league_name, e)), F.lit(e))])
    failed = t.failed_ids.where(F.col("id_column").isin("game_id", "gameid")) \
        .select(F.try_element_at(prefix_map, F.col("endpoint_prefix")).alias("endpoint"),
                F.col("id_value").alias("gameid")) \
        .where(F.col("endpoint").isNotNull()).distinct().withColumn("_failed", F.lit(True))
    joined = wanted.join(collected, ["endpoint", "gameid"], "left").join(failed, ["endpoint", "gameid"], "left")
    status = (F.when(F.col("_collected").isNotNull(), F.lit("collected"))
              .when(F.col("_failed").isNotNull(), F.lit("failed"))
              .otherwise(F.lit("never_attempted")))
    return joined.select("endpoint", "gameid", status.alias("status"))


def coverage_breakdown(spark: SparkSession, root: str, league_id: str = "01", league_name: str = "MHL",
                       endpoints=PER_GAME_ENDPOINTS) -> DataFrame:
    """Share of one league's master games collected, failed and never attempted, per endpoint."""
    classes = classify_games(spark, root, league_id, league_name, endpoints)
    counts = classes.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("universe"),
        F.count_if(F.col("status") == "collected").alias("collected"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "never_attempted").alias("never_attempted"))
    out = seed_rows(spark, "endpoint", endpoints).join(counts, "endpoint", "left")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in
            ("universe", "collected", "failed", "never_attempted")}
    u = cols["universe"]

    def pct(c):
        return F.when(u == 0, F.lit(None).cast("double")).otherwise(c * 100.0 / u)
    return out.select("endpoint", *[v.alias(k) for k, v in cols.items()],
                      pct(cols["collected"]).alias("pct_collected"),
                      pct(cols["failed"]).alias("pct_failed"),
                      pct(cols["never_attempted"]).alias("pct_never"),
                      cols["never_attempted"].alias("to_pull"))


COVERAGE_BREAKDOWN_SQL = """
WITH u AS (SELECT DISTINCT gameid FROM master_games WHERE league_id = '01' AND gameid IS NOT NULL),
e AS (SELECT unnest(['boxbasicv3','boxadvancedv3','boxhustlev2','boxtrackingv3']) AS endpoint),
cls AS (
  SELECT e.endpoint, u.gameid,
    CASE WHEN EXISTS (SELECT 1 FROM boxscore_rows b WHERE b.endpoint = e.endpoint AND b.gameid = u.gameid) THEN 'c'
         WHEN EXISTS (SELECT 1 FROM failed_ids f WHERE f.endpoint_prefix = 'mhl_' || e.endpoint
                      AND f.id_column IN ('game_id','gameid') AND f.id_value = u.gameid) THEN 'f'
         ELSE 'n' END AS s
  FROM e, u),
agg AS (
  SELECT e.endpoint, count(cls.gameid) AS universe, count(*) FILTER (WHERE s = 'c') AS collected,
    count(*) FILTER (WHERE s = 'f') AS failed, count(*) FILTER (WHERE s = 'n') AS never_attempted
  FROM e LEFT JOIN cls ON cls.endpoint = e.endpoint GROUP BY e.endpoint)
SELECT endpoint, universe::BIGINT universe, collected::BIGINT collected, failed::BIGINT failed,
  never_attempted::BIGINT never_attempted,
  CASE WHEN universe = 0 THEN NULL ELSE collected * 100.0 / universe END::DOUBLE AS pct_collected,
  CASE WHEN universe = 0 THEN NULL ELSE failed * 100.0 / universe END::DOUBLE AS pct_failed,
  CASE WHEN universe = 0 THEN NULL ELSE never_attempted * 100.0 / universe END::DOUBLE AS pct_never,
  never_attempted::BIGINT AS to_pull
FROM agg
"""


def sample_by_status(spark: SparkSession, root: str, league_id: str = "01", league_name: str = "MHL",
                     endpoint: str = "boxbasicv3",
                     sizes=(("collected", 5), ("failed", 5), ("never_attempted", 10))) -> DataFrame:
    """The smallest game ids of each class (collected, failed, never attempted) for manual checks.

    Each class is its own ordered limit, so no task ever gathers a whole class.
    """
    classes = classify_games(spark, root, league_id, league_name, [endpoint])
    out = None
    for status, n in sizes:
        part = top_k(classes.where(F.col("status") == status).select("status", F.col("gameid").alias("game_id")),
                     [F.col("game_id")], n)
        out = part if out is None else out.unionByName(part)
    return out.select("status", "game_id", F.col("rank").cast("int").alias("rank"))


SAMPLE_BY_STATUS_SQL = """
WITH u AS (SELECT DISTINCT gameid FROM master_games WHERE league_id = '01' AND gameid IS NOT NULL),
cls AS (
  SELECT gameid AS game_id,
    CASE WHEN EXISTS (SELECT 1 FROM boxscore_rows b WHERE b.endpoint = 'boxbasicv3' AND b.gameid = u.gameid) THEN 'collected'
         WHEN EXISTS (SELECT 1 FROM failed_ids f WHERE f.endpoint_prefix = 'mhl_boxbasicv3'
                      AND f.id_column IN ('game_id','gameid') AND f.id_value = u.gameid) THEN 'failed'
         ELSE 'never_attempted' END AS status
  FROM u),
r AS (SELECT status, game_id, row_number() OVER (PARTITION BY status ORDER BY game_id)::INT AS rank FROM cls)
SELECT * FROM r WHERE rank <= CASE status WHEN 'never_attempted' THEN 10 ELSE 5 END
"""


def response_has_rows(payload="payload"):
    """True when a payload holds at least one result set with at least one row."""
    return F.coalesce(F.exists(parsed_result_sets(payload, "rows"),
                               lambda s: F.coalesce(F.size(s["rows"]), F.lit(0)) > 0), F.lit(False))


def request_outcomes(responses: DataFrame, keys=("endpoint", "request_key")) -> DataFrame:
    """One row per request (``keys``) with ``processed``: some ok response has rows."""
    flagged = responses.select(*keys, ((F.col("status") == OK) & response_has_rows("payload")).alias("_ok"))
    return flagged.groupBy(*keys).agg(F.bool_or("_ok").alias("processed"))


def summarize_requests(per_request: DataFrame) -> DataFrame:
    """Per endpoint: attempted, processed, failed requests and the success rate."""
    agg = per_request.groupBy("endpoint").agg(F.count(F.lit(1)).alias("attempted"),
                                              F.count_if("processed").alias("processed"))
    return agg.select("endpoint", "attempted", "processed",
                      (F.col("attempted") - F.col("processed")).alias("failed"),
                      F.when(F.col("attempted") == 0, F.lit(0.0))
                      .otherwise(F.col("processed") / F.col("attempted")).alias("success_rate"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: requests attempted, processed and failed over all landed outcomes.

    Retries and repeated landings of a request count once; a request is processed when
    any of its responses is ``ok`` with a non-empty result set.
    """
    return summarize_requests(request_outcomes(Tables(spark, root).responses))


RUN_SUMMARY_SQL = """
WITH r AS (
  SELECT endpoint, request_key,
    bool_or(coalesce(status = 'ok' AND EXISTS (
      SELECT 1 FROM (SELECT unnest(CAST(json_extract(payload, '$.result_sets') AS JSON[])) AS s)
      WHERE coalesce(json_array_length(s, '$.rows'), 0) > 0), false)) AS processed
  FROM responses GROUP BY endpoint, request_key)
SELECT endpoint, count(*)::BIGINT AS attempted, count(*) FILTER (WHERE processed)::BIGINT AS processed,
  (count(*) - count(*) FILTER (WHERE processed))::BIGINT AS failed,
  (count(*) FILTER (WHERE processed))::DOUBLE / count(*) AS success_rate
FROM r GROUP BY endpoint
"""


def run_log_report(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                   stale_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Per worker: completed, failed and running jobs, stale runs, hours worked, latest job."""
    q = Tables(spark, root).job_queue.where(F.col("worker_ip").isNotNull())
    stale_before = ntz_literal(as_of - dt.timedelta(hours=stale_hours))
    span = hours_between(F.col("started_at"), F.col("completed_at"))
    agg = q.groupBy("worker_ip").agg(
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.count_if((F.col("status") == "running") & (F.col("started_at") < stale_before)).alias("stale"),
        F.sum(F.when(F.col("status") == "completed", span)).alias("hours"),
        F.max_by(F.when(F.col("started_at").isNotNull(), F.col("endpoint_name")),
                 F.when(F.col("started_at").isNotNull(), F.struct("started_at", "id"))).alias("latest_endpoint"))
    return agg.select("worker_ip", "completed", "failed", "running", "stale",
                      F.coalesce("hours", F.lit(0.0)).alias("hours"), "latest_endpoint")


RUN_LOG_REPORT_SQL = """
SELECT worker_ip,
  count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
  count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
  count(*) FILTER (WHERE status = 'running')::BIGINT AS running,
  count(*) FILTER (WHERE status = 'running' AND started_at < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 24 HOUR)::BIGINT AS stale,
  coalesce(sum(epoch_us(completed_at) - epoch_us(started_at)) FILTER (WHERE status = 'completed') / 3600000000.0, 0)::DOUBLE AS hours,
  arg_max_null(endpoint_name, (started_at, id)) FILTER (WHERE started_at IS NOT NULL) AS latest_endpoint
FROM job_queue WHERE worker_ip IS NOT NULL GROUP BY worker_ip
"""


def queue_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per status with their mean run time in hours (NULL when none has both times)."""
    q = Tables(spark, root).job_queue
    return q.groupBy("status").agg(F.count(F.lit(1)).alias("jobs"),
                                   F.avg(hours_between(F.col("started_at"), F.col("completed_at"))).alias("avg_hours"))


QUEUE_STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS jobs,
  avg((epoch_us(completed_at) - epoch_us(started_at)) / 3600000000.0)::DOUBLE AS avg_hours
FROM job_queue GROUP BY status
"""


def stale_jobs(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
               stale_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Running jobs started more than ``stale_hours`` before ``as_of``: candidates to requeue."""
    q = Tables(spark, root).job_queue
    limit = ntz_literal(as_of - dt.timedelta(hours=stale_hours))
    stale = q.where((F.col("status") == "running") & (F.col("started_at") < limit))
    return stale.select("id", "endpoint_name", "worker_ip", "started_at",
                        hours_between(F.col("started_at"), ntz_literal(as_of)).alias("hours_running"))


STALE_JOBS_SQL = """
SELECT id, endpoint_name, worker_ip, started_at,
  ((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(started_at)) / 3600000000.0)::DOUBLE AS hours_running
FROM job_queue
WHERE status = 'running' AND started_at < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 24 HOUR
"""


def latest_outcome_per_request(spark: SparkSession, root: str) -> DataFrame:
    """The current outcome of every request: its latest response, fetch count and whether it ever succeeded."""
    r = Tables(spark, root).responses
    return latest_per_key(
        r, ["endpoint", "request_key"], ["fetched_at", "response_id"],
        ["response_id", "status", "attempts", "fetched_at"],
        extra_aggs=[F.count_distinct("response_id").alias("fetches"),
                    F.bool_or(F.col("status") == OK).alias("ever_ok")])


LATEST_OUTCOME_PER_REQUEST_SQL = """
SELECT endpoint, request_key,
  arg_max_null(response_id, (fetched_at, response_id)) AS response_id,
  arg_max_null(status, (fetched_at, response_id)) AS status,
  arg_max_null(attempts, (fetched_at, response_id)) AS attempts,
  max(fetched_at) AS fetched_at,
  count(DISTINCT response_id)::BIGINT AS fetches,
  bool_or(status = 'ok') AS ever_ok
FROM responses GROUP BY endpoint, request_key
"""


def duplicate_append_check(spark: SparkSession, root: str) -> DataFrame:
    """Per-game detail groups appended more than once (more than one collection time)."""
    b = Tables(spark, root).boxscore_rows
    g = b.groupBy("endpoint", "gameid").agg(F.count_distinct("datacollecteddate").alias("appends"),
                                            F.count(F.lit(1)).alias("rows"))
    return g.where(F.col("appends") > 1)


DUPLICATE_APPEND_CHECK_SQL = """
SELECT endpoint, gameid, count(DISTINCT datacollecteddate)::BIGINT AS appends, count(*)::BIGINT AS rows
FROM boxscore_rows GROUP BY endpoint, gameid HAVING count(DISTINCT datacollecteddate) > 1
"""


def orphan_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored detail groups whose game id the game master does not know (exact string match)."""
    t = Tables(spark, root)
    groups = t.boxscore_rows.groupBy("endpoint", "gameid").agg(F.count(F.lit(1)).alias("rows"))
    master = distinct_keys(t.master_games, "gameid")
    return groups.join(master, "gameid", "left_anti").select("endpoint", "gameid", "rows")


ORPHAN_DETAIL_ROWS_SQL = """
SELECT endpoint, gameid, count(*)::BIGINT AS rows FROM boxscore_rows
WHERE gameid NOT IN (SELECT gameid FROM master_games WHERE gameid IS NOT NULL)
GROUP BY endpoint, gameid
"""


def season_completeness(spark: SparkSession, root: str, endpoint: str = "boxbasicv3") -> DataFrame:
    """How complete one per-game endpoint is in each league and season.

    A game's season comes from the start year in its ``season_id`` (digits after the
    first character), labelled in its league's format.
    """
    t = Tables(spark, root)
    games = t.master_games.where(F.col("gameid").isNotNull()).groupBy("gameid", "league_id") \
        .agg(F.max(season_id_start_year(F.col("season_id"))).alias("start_year"))
    leagues = t.leagues.select("league_id", "season_format")
    games = games.join(leagues, "league_id", "left") \
        .withColumn("season", season_label(F.col("start_year"), F.col("season_format")))
    stored = t.boxscore_rows.where(F.col("endpoint") == endpoint).select("gameid").distinct() \
        .withColumn("_stored", F.lit(True))
    flagged = games.join(stored, "gameid", "left")
    agg = flagged.groupBy("league_id", "season").agg(F.count(F.lit(1)).alias("universe"),
                                                      F.count_if(F.col("_stored")).alias("present"))
    agg = agg.withColumn("missing", F.col("universe") - F.col("present"))
    return agg.withColumn("verdict", verdict(F.col("universe"), F.col("present"), F.col("missing")))


SEASON_COMPLETENESS_SQL = """
WITH g AS (
  SELECT gameid, league_id,
    max(CASE WHEN regexp_matches(season_id, '^.[0-9]+$') THEN TRY_CAST(substr(season_id, 2) AS INTEGER) END) AS y
  FROM master_games WHERE gameid IS NOT NULL GROUP BY gameid, league_id),
s AS (
  SELECT g.*, CASE WHEN y IS NULL THEN NULL WHEN l.season_format = 'single_year' THEN CAST(y AS VARCHAR)
    ELSE y || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') END AS season,
    EXISTS (SELECT 1 FROM boxscore_rows b WHERE b.endpoint = 'boxbasicv3' AND b.gameid = g.gameid) AS stored
  FROM g LEFT JOIN leagues l USING (league_id))
SELECT league_id, season, count(*)::BIGINT AS universe, count(*) FILTER (WHERE stored)::BIGINT AS present,
  (count(*) - count(*) FILTER (WHERE stored))::BIGINT AS missing,
  CASE WHEN count(*) - count(*) FILTER (WHERE stored) = 0 THEN 'complete'
       ELSE 'gaps (' || (count(*) FILTER (WHERE stored) * 100 // count(*)) || '%)' END AS verdict
FROM s GROUP BY league_id, season
"""


def completeness_audit(spark: SparkSession, root: str, endpoints=PER_GAME_ENDPOINTS) -> DataFrame:
    """The whole audit in one table, by kind: master sizes, per-game gaps, keyed cardinality, prerequisites."""
    t = Tables(spark, root)
    cols = ["kind", "table_name", "rows", "distinct_keys", "universe", "present", "missing", "verdict"]
    nl, ns = F.lit(None).cast("long"), F.lit(None).cast("string")
    parts = []
    for name, key in (("master_games", "gameid"), ("master_players", "personid"), ("master_teams", "teamid")):
        parts.append(t[name].agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
                     .select(F.lit("master").alias("kind"), F.lit(name).alias("table_name"), "rows",
                             "distinct_keys", nl.alias("universe"), nl.alias("present"), nl.alias("missing"),
                             ns.alias("verdict")))
    per_game = completeness_report(spark, root, endpoints)
    parts.append(per_game.select(F.lit("per_game").alias("kind"), F.col("endpoint").alias("table_name"),
                                 nl.alias("rows"), nl.alias("distinct_keys"), "universe", "present", "missing",
                                 "verdict"))
    logs = t.player_game_logs
    parts.append(key_cardinality(logs, ["playerid", "season_year"])
                 .select(F.lit("keyed").alias("kind"), F.lit("player_game_logs").alias("table_name"),
                         "rows", "distinct_keys", nl.alias("universe"), nl.alias("present"), nl.alias("missing"),
                         ns.alias("verdict")))
    ready = F.lit("BLOCKED") if logs.isEmpty() else F.lit("READY")
    parts.append(t.endpoint_specs.where(F.col("combination_type") == "player_team_season")
                 .select(F.lit("prerequisite").alias("kind"), F.col("endpoint").alias("table_name"),
                         nl.alias("rows"), nl.alias("distinct_keys"), nl.alias("universe"), nl.alias("present"),
                         nl.alias("missing"), ready.alias("verdict")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)


COMPLETENESS_AUDIT_SQL = """
SELECT 'master' AS kind, 'master_games' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT gameid)::BIGINT AS distinct_keys,
  NULL::BIGINT AS universe, NULL::BIGINT AS present, NULL::BIGINT AS missing, NULL::VARCHAR AS verdict FROM master_games
UNION ALL SELECT 'master', 'master_players', count(*), count(DISTINCT personid), NULL, NULL, NULL, NULL FROM master_players
UNION ALL SELECT 'master', 'master_teams', count(*), count(DISTINCT teamid), NULL, NULL, NULL, NULL FROM master_teams
UNION ALL SELECT 'per_game', endpoint, NULL, NULL, universe, present, missing, verdict FROM (""" + COMPLETENESS_REPORT_SQL + """)
UNION ALL SELECT 'keyed', 'player_game_logs', count(*), count(DISTINCT (playerid, season_year)), NULL, NULL, NULL, NULL FROM player_game_logs
UNION ALL SELECT 'prerequisite', endpoint, NULL, NULL, NULL, NULL, NULL,
  CASE WHEN (SELECT count(*) FROM player_game_logs) > 0 THEN 'READY' ELSE 'BLOCKED' END
FROM endpoint_specs WHERE combination_type = 'player_team_season'
"""


def approx_key_cardinality(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per endpoint of the largest detail table: exact rows, estimated distinct games and keys.

    HyperLogLog++ sketches merge map-side, so the estimate costs one pass and a shuffle
    of one small sketch per task and endpoint, however many rows an endpoint holds.
    With ``rsd=0.01`` the relative error stays well inside 5%.
    """
    b = Tables(spark, root).boxscore_rows
    return b.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("gameid", rsd).cast("double").alias("games"),
        F.approx_count_distinct(F.struct("gameid", "personid"), rsd).cast("double").alias("keys"))
