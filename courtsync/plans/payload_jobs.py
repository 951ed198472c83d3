"""Jobs over landed API responses: decoding, validating, naming, routing and classifying.

Landed responses are the system of record for everything fetched: one row per fetch
with its parameters, status and raw JSON payload. Every job here derives its output
from that table, so a restarted job recomputes the same result instead of fetching
again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.functions.checks import request_rejection
from courtsync.functions.columns import key_column, normalize_columns
from courtsync.functions.errors import error_class
from courtsync.functions.keys import has_param, param, request_key as request_key_expr
from courtsync.functions.keys import request_season, result_set_suffix as suffix_expr
from courtsync.operators.audit import ntz_literal
from courtsync.operators.naming import name_result_sets as names_for
from courtsync.operators.shape import (column_type_evidence, context_mismatches, infer_column_types as infer_types,
                                       inject_params as inject_expr, lineage_columns)
from courtsync.plans.load_jobs import ledger_rows, write_ledger
from courtsync.sources import storage
from courtsync.sources.payloads import (OK, deal_payloads, decode_result_sets as decode_sets, distinct_responses,
                                        explode_positions, first_nonempty_position, parsed_result_sets,
                                        payload_problem, table_suffix)
from courtsync.sources.tables import Tables

RUN_TS = dt.datetime(2025, 7, 1)


def _landed(t: Tables, *cols: str, ok_only: bool = False, endpoint: str | None = None,
            dedupe: bool = True) -> DataFrame:
    """Landed responses with a payload (optionally only ``ok`` ones of one endpoint).

    With ``dedupe`` landed copies are removed here, which shuffles payloads. Jobs whose
    output is one row per response or result set pass ``dedupe=False`` and remove
    copies from their compact output instead: copies of a response are exact, so the
    result is the same and far less data crosses the network.
    """
    r = t.responses.where(F.col("payload").isNotNull())
    if ok_only:
        r = r.where(F.col("status") == OK)
    if endpoint is not None:
        r = r.where(F.col("endpoint") == endpoint)
    if not dedupe:
        return r.select("response_id", *[c for c in cols if c != "response_id"], "payload")
    r = r.select("response_id", *[c for c in cols if c != "response_id"], "payload")
    return distinct_responses(deal_payloads(r), *cols, "payload")


def decode_result_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each landed payload as its ordered result sets: position, name, headers and row count."""
    sets = decode_sets(_landed(Tables(spark, root), "endpoint", dedupe=False), "endpoint", detail="rows")
    return sets.select("response_id", "endpoint", F.col("pos").cast("int").alias("pos"), "name", "headers",
                       F.col("n_cols").cast("int").alias("n_cols"), F.col("n_rows").cast("int").alias("n_rows")) \
        .dropDuplicates(["response_id", "pos"])


_SETS_SQL = """(
  SELECT response_id, endpoint, request_key, status, run_id, league_id, params, fetched_at,
    unnest(sets) AS s, unnest(range(len(sets)))::INT AS pos
  FROM (SELECT DISTINCT ON (response_id) *, CAST(json_extract(payload, '$.result_sets') AS JSON[]) AS sets
        FROM responses WHERE payload IS NOT NULL AND json_valid(payload)))"""

DECODE_RESULT_SETS_SQL = f"""
SELECT response_id, endpoint, pos, s->>'name' AS name, CAST(s->'headers' AS VARCHAR[]) AS headers,
  coalesce(json_array_length(s->'headers'), 0)::INT AS n_cols, coalesce(json_array_length(s->'rows'), 0)::INT AS n_rows
FROM {_SETS_SQL}
"""


def result_set_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Table suffix letters for every result-set position seen in landed payloads.

    Only the distinct set counts travel to the shuffle; positions are expanded after.
    """
    counts = _landed(Tables(spark, root), dedupe=False).select(F.size(parsed_result_sets("payload", "headers")).alias("n")) \
        .where(F.col("n") > 0).distinct()
    pos = counts.select(F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos")).distinct()
    return pos.select(F.col("pos").cast("int").alias("pos"), suffix_expr(F.col("pos")).alias("suffix"),
                      table_suffix(F.col("pos")).alias("table_suffix"))


RESULT_SET_SUFFIX_SQL = f"""
WITH p AS (SELECT DISTINCT pos FROM {_SETS_SQL})
SELECT pos,
  CASE WHEN pos < 26 THEN chr(65 + pos)
       WHEN pos < 702 THEN chr(64 + pos // 26) || chr(65 + pos % 26)
       ELSE chr(64 + (pos - 26) // 676) || chr(65 + ((pos - 26) // 26) % 26) || chr(65 + pos % 26) END AS suffix,
  lower(CASE WHEN pos < 26 THEN chr(65 + pos)
       WHEN pos < 702 THEN chr(64 + pos // 26) || chr(65 + pos % 26)
       ELSE chr(64 + (pos - 26) // 676) || chr(65 + ((pos - 26) // 26) % 26) || chr(65 + pos % 26) END) AS table_suffix
FROM p
"""


def request_key(spark: SparkSession, root: str) -> DataFrame:
    """Text key of each landed request rebuilt from its parameters, and whether it matches the stored key."""
    r = distinct_responses(Tables(spark, root).responses, "params", "request_key")
    derived = request_key_expr(F.col("params"))
    return r.select("response_id", derived.alias("derived"),
                    F.coalesce(derived == F.col("request_key"), F.lit(False)).alias("matches"))


REQUEST_KEY_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) response_id, params, request_key,
  CASE WHEN map_contains(params, 'season') THEN params['season'] ELSE params['season_nullable'] END AS season,
  map_contains(params, 'season') OR map_contains(params, 'season_nullable') AS season_known
  FROM responses),
d AS (SELECT response_id, request_key, CASE
  WHEN map_contains(params, 'game_id') THEN params['game_id']
  WHEN map_contains(params, 'player_id') AND season_known THEN params['player_id'] || '_' || season
  WHEN map_contains(params, 'player_id') THEN params['player_id']
  WHEN map_contains(params, 'team_id') AND season_known THEN params['team_id'] || '_' || season
  WHEN season_known THEN season
  ELSE '' END AS derived FROM r)
SELECT response_id, derived, coalesce(derived = request_key, false) AS matches FROM d
"""


def _distinct_headers(t: Tables) -> DataFrame:
    sets = decode_sets(_landed(t, dedupe=False), detail="headers")
    return sets.select("headers").where(F.col("headers").isNotNull()).distinct()


def normalize_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonical column names for every distinct header list found in landed payloads."""
    return _distinct_headers(Tables(spark, root)).select("headers", normalize_columns("headers").alias("normalized"))


def canonical_key(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct header list, which column carries the game, player and team key."""
    h = _distinct_headers(Tables(spark, root))
    out = []
    for entity in ("game", "player", "team"):
        key, found = key_column("headers", entity)
        out += [key.alias(f"{entity}_key"), found.alias(f"{entity}_found")]
    return h.select("headers", *out)


CANONICAL_KEY_SQL = f"""
WITH h AS (SELECT DISTINCT CAST(s->'headers' AS VARCHAR[]) AS headers FROM {_SETS_SQL}),
l AS (SELECT headers, list_transform(headers, lambda x: lower(x)) AS low FROM h WHERE headers IS NOT NULL)
SELECT headers,
  coalesce(list_filter(['gameid', 'game_id', 'id'], lambda c: list_contains(low, c))[1], 'gameid') AS game_key,
  len(list_filter(['gameid', 'game_id', 'id'], lambda c: list_contains(low, c))) > 0 AS game_found,
  coalesce(list_filter(['personid', 'player_id', 'playerid', 'person_id', 'id'], lambda c: list_contains(low, c))[1], 'personid') AS player_key,
  len(list_filter(['personid', 'player_id', 'playerid', 'person_id', 'id'], lambda c: list_contains(low, c))) > 0 AS player_found,
  coalesce(list_filter(['teamid', 'team_id', 'id'], lambda c: list_contains(low, c))[1], 'teamid') AS team_key,
  len(list_filter(['teamid', 'team_id', 'id'], lambda c: list_contains(low, c))) > 0 AS team_found
FROM l
"""


def profile_result_sets(spark: SparkSession, root: str) -> DataFrame:
    """Shape of every result set landed per endpoint and position, exposing header drift."""
    sets = decode_sets(_landed(Tables(spark, root), "endpoint", dedupe=False), "endpoint", detail="rows") \
        .select("response_id", "endpoint", "pos", "headers", "n_cols", "n_rows").dropDuplicates(["response_id", "pos"])
    return sets.groupBy("endpoint", "pos", "headers").agg(
        F.count_distinct("response_id").alias("responses"), F.sum("n_rows").cast("long").alias("rows"),
        F.first("n_cols").cast("int").alias("n_cols")) \
        .select("endpoint", F.col("pos").cast("int").alias("pos"), "headers", "responses", "rows", "n_cols")


PROFILE_RESULT_SETS_SQL = f"""
SELECT endpoint, pos, CAST(s->'headers' AS VARCHAR[]) AS headers, count(DISTINCT response_id)::BIGINT AS responses,
  sum(coalesce(json_array_length(s->'rows'), 0))::BIGINT AS rows,
  coalesce(json_array_length(s->'headers'), 0)::INT AS n_cols
FROM {_SETS_SQL} GROUP BY ALL
"""


def validate_landed_payloads(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Check every ok landed response for a well-formed payload; quarantine the bad ones.

    Valid responses are decoded into the result-set index; invalid ones go to a
    quarantine table with their reason. Both writes skip responses already written.
    """
    t = Tables(spark, root)
    ok = t.responses.where(F.col("status") == OK).select("response_id", "endpoint", "payload")
    reason = payload_problem("payload")
    if not write:
        return ok.select("response_id", reason.isNull().alias("valid"), reason.alias("reason")) \
            .dropDuplicates(["response_id"])
    # One pass over the payloads: the reason and the header-level sets, kept compact
    # (no payload text) so the quarantine, the index and the answer all read it.
    storage.shared_root(spark)
    judged = ok.select("response_id", "endpoint", "payload", reason.alias("reason"))
    checked = judged.select("response_id", "endpoint", "reason",
                            F.when(F.col("reason").isNull(), parsed_result_sets("payload", "headers")).alias("_rs")) \
        .dropDuplicates(["response_id"]).checkpoint(eager=True)
    wh = storage.warehouse_for(spark, root)
    storage.append_new(checked.where(F.col("reason").isNotNull()).select("response_id", "endpoint", "reason"),
                       f"{wh}/quarantine", ["response_id"])
    index = explode_positions(checked.where(F.col("reason").isNull()), F.col("_rs"), "response_id", "endpoint",
                              pos="pos", value="_set") \
        .select("response_id", "endpoint", "pos", F.col("_set.name").alias("name"),
                F.col("_set.headers").alias("headers"), F.coalesce(F.size("_set.headers"), F.lit(0)).alias("n_cols"))
    storage.append_new(index, f"{wh}/result_set_index", ["response_id", "pos"])
    return checked.select("response_id", F.col("reason").isNull().alias("valid"), "reason")


VALIDATE_LANDED_PAYLOADS_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) response_id, payload FROM responses WHERE status = 'ok'),
c AS (SELECT response_id, CASE
  WHEN payload IS NULL THEN 'no payload'
  WHEN NOT json_valid(payload) THEN 'not json'
  WHEN coalesce(json_type(payload, '$.result_sets') <> 'ARRAY', true) THEN 'no result_sets'
  WHEN EXISTS (SELECT 1 FROM (SELECT unnest(CAST(json_extract(payload, '$.result_sets') AS JSON[])) AS s)
               WHERE coalesce(json_type(s, '$.headers') <> 'ARRAY', true) OR coalesce(json_type(s, '$.rows') <> 'ARRAY', true))
    THEN 'bad set'
  WHEN EXISTS (SELECT 1 FROM (SELECT json_array_length(s, '$.headers') AS h, unnest(CAST(s->'rows' AS JSON[])) AS row
                              FROM (SELECT unnest(CAST(json_extract(payload, '$.result_sets') AS JSON[])) AS s))
               WHERE coalesce(json_type(row) <> 'ARRAY' OR json_array_length(row) <> h, true))
    THEN 'width mismatch'
  END AS reason FROM r)
SELECT response_id, reason IS NULL AS valid, reason FROM c
"""


def _ok_sets(t: Tables, *cols: str, endpoint: str | None = None, detail: str = "values",
             dedupe: bool = True) -> DataFrame:
    return decode_sets(_landed(t, *cols, ok_only=True, endpoint=endpoint, dedupe=dedupe), *cols, detail=detail)


def route_result_sets(spark: SparkSession, root: str) -> DataFrame:
    """Which stored table each non-empty result set of each ok response goes to.

    Set ``p`` goes to ``{league}_{endpoint}_{suffix(p)}``; empty sets are dropped but keep
    their letter. A master endpoint keeps only its first non-empty set, stored in
    ``master_{league}_{master}``. The first non-empty position is found inside the
    payload's array, so no grouping is needed.
    """
    t = Tables(spark, root)
    landed = _landed(t, "endpoint", "league_id", ok_only=True, dedupe=False) \
        .select("response_id", "endpoint", "league_id", parsed_result_sets("payload", "rows").alias("_rs"))
    sets = explode_positions(landed.withColumn("_first", first_nonempty_position(F.col("_rs"))), F.col("_rs"),
                             "response_id", "endpoint", "league_id", "_first", pos="pos", value="_set") \
        .select("*", F.coalesce(F.size("_set.rows"), F.lit(0)).alias("n_rows")).where(F.col("n_rows") > 0)
    leagues = t.leagues.select("league_id", "league_name")
    specs = t.endpoint_specs.select("endpoint", "master")
    joined = sets.join(leagues, "league_id", "left").join(specs, "endpoint", "left")
    league = F.lower(F.col("league_name"))
    is_master = F.col("master").isNotNull()
    target = F.when(is_master, F.concat(F.lit("master_"), league, F.lit("_"), F.col("master"))) \
        .otherwise(F.concat(league, F.lit("_"), F.col("endpoint"), F.lit("_"), table_suffix(F.col("pos"))))
    kept = joined.where(~is_master | (F.col("pos") == F.col("_first")))
    return kept.select("response_id", "endpoint", F.col("pos").cast("int").alias("pos"), target.alias("target_table"),
                       F.col("n_rows").cast("int").alias("n_rows")).dropDuplicates(["response_id", "pos"])


ROUTE_RESULT_SETS_SQL = f"""
WITH s AS (SELECT * FROM {_SETS_SQL} WHERE status = 'ok'),
n AS (SELECT s.*, json_array_length(s->'rows') AS n_rows FROM s WHERE coalesce(json_array_length(s->'rows'), 0) > 0),
f AS (SELECT response_id, min(pos) AS first_pos FROM n GROUP BY response_id)
SELECT n.response_id, n.endpoint, n.pos,
  CASE WHEN e.master IS NOT NULL THEN 'master_' || lower(l.league_name) || '_' || e.master
       ELSE lower(l.league_name) || '_' || n.endpoint || '_' ||
            lower(CASE WHEN n.pos < 26 THEN chr(65 + n.pos) ELSE chr(64 + n.pos // 26) || chr(65 + n.pos % 26) END) END AS target_table,
  n.n_rows::INT AS n_rows
FROM n JOIN f USING (response_id) LEFT JOIN leagues l ON l.league_id = n.league_id
LEFT JOIN endpoint_specs e ON e.endpoint = n.endpoint
WHERE e.master IS NULL OR n.pos = f.first_pos
"""


def replay_rows(t: Tables) -> DataFrame:
    """One row per payload row of each non-empty result set of ok responses."""
    sets = _ok_sets(t, "endpoint", "request_key").where(F.col("n_rows") > 0)
    rows = explode_positions(sets, F.col("rows"), "response_id", "endpoint", "request_key", "pos", "headers",
                             pos="row_pos", value="values")
    return rows.select("response_id", "endpoint", "request_key", table_suffix(F.col("pos")).alias("suffix"),
                       F.col("row_pos").cast("int").alias("row_pos"),
                       F.coalesce(F.size("values"), F.lit(0)).cast("int").alias("n_values"), "headers",
                       F.transform("values", lambda v: v.cast("string")).alias("values"))


def replay_landed_responses(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Second half of a sync: every landed ok response as stored rows, routed to its table suffix.

    Rows are appended per (endpoint, suffix) partition; responses already stored are
    skipped, so a restart after a stop never stores a response twice.
    """
    t = Tables(spark, root)
    rows = replay_rows(t)
    if write:
        storage.append_new(rows, f"{storage.warehouse_for(spark, root)}/replayed_rows", ["response_id"],
                           partition_by=["endpoint", "suffix"])
    return rows.drop("values")


REPLAY_LANDED_RESPONSES_SQL = f"""
WITH s AS (SELECT * FROM {_SETS_SQL} WHERE status = 'ok' AND coalesce(json_array_length(s->'rows'), 0) > 0)
SELECT response_id, endpoint, request_key,
  lower(CASE WHEN pos < 26 THEN chr(65 + pos) ELSE chr(64 + pos // 26) || chr(65 + pos % 26) END) AS suffix,
  unnest(range(len(CAST(s->'rows' AS JSON[]))))::INT AS row_pos,
  json_array_length(unnest(CAST(s->'rows' AS JSON[])))::INT AS n_values,
  CAST(s->'headers' AS VARCHAR[]) AS headers
FROM s
"""


def inject_params(spark: SparkSession, root: str, endpoint: str = "playerdashsplits") -> DataFrame:
    """Required request parameters a dashboard result set lacks, added under canonical names."""
    t = Tables(spark, root)
    sets = _ok_sets(t, "endpoint", "params", endpoint=endpoint, detail="rows", dedupe=False) \
        .where(F.col("n_rows") > 0)
    specs = t.endpoint_specs.select("endpoint", "required_params")
    joined = sets.join(specs, "endpoint", "left")
    names = normalize_columns("headers")
    columns, added = inject_expr(names, F.col("required_params"))
    out = joined.select("response_id", F.col("pos").cast("int").alias("pos"), columns.alias("columns"),
                        added.alias("added"), "params")
    st = F.when(F.array_contains("added", F.lit("seasontype")), param(F.col("params"), "season_type"))
    return out.select("response_id", "pos", "columns", "added", st.alias("seasontype_value")) \
        .dropDuplicates(["response_id", "pos"])


def stamp_lineage(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Collection metadata of every stored result set: collection time unless present, and the landing run."""
    t = Tables(spark, root)
    sets = _ok_sets(t, "run_id", detail="rows", dedupe=False).where(F.col("n_rows") > 0)
    return sets.select("response_id", F.col("pos").cast("int").alias("pos"),
                       *lineage_columns(F.col("headers"), ntz_literal(run_ts), F.col("run_id")),
                       F.col("n_rows").cast("int").alias("n_rows")).dropDuplicates(["response_id", "pos"])


STAMP_LINEAGE_SQL = f"""
SELECT response_id, pos,
  CASE WHEN list_contains(list_transform(CAST(s->'headers' AS VARCHAR[]), lambda x: lower(x)), 'data_collected_date')
       THEN NULL ELSE TIMESTAMP '2025-07-01 00:00:00' END AS data_collected_date,
  run_id AS collection_run_id, 'api' AS data_source, json_array_length(s->'rows')::INT AS n_rows
FROM {_SETS_SQL} WHERE status = 'ok' AND coalesce(json_array_length(s->'rows'), 0) > 0
"""


def infer_column_types(spark: SparkSession, root: str, endpoint: str = "boxbasicv3") -> DataFrame:
    """One storage type per column of an endpoint's first result set, over all its landed payloads."""
    landed = _landed(Tables(spark, root), ok_only=True, endpoint=endpoint, dedupe=False)
    landed = landed.withColumn("texts", F.get(parsed_result_sets("payload", "texts"), F.lit(0))["rows"])
    sets = decode_sets(landed, "texts").where(F.col("pos") == 0)
    evidence = column_type_evidence(sets, F.col("texts")).dropDuplicates(["response_id", "col_pos"])
    return infer_types(evidence)


INFER_COLUMN_TYPES_SQL = f"""
WITH s AS (SELECT * FROM {_SETS_SQL} WHERE status = 'ok' AND endpoint = 'boxbasicv3' AND pos = 0),
c AS (SELECT response_id, s, unnest(CAST(s->'headers' AS VARCHAR[])) AS h,
        unnest(range(len(CAST(s->'headers' AS VARCHAR[])))) AS i FROM s),
v AS (SELECT response_id, lower(h) AS column_name,
        json_type(json_extract(row, '$[' || i || ']')) AS t,
        json_extract(row, '$[' || i || ']')::VARCHAR AS txt
      FROM (SELECT *, unnest(CAST(s->'rows' AS JSON[])) AS row FROM c)),
cols AS (SELECT DISTINCT response_id, lower(h) AS column_name FROM c),
agg AS (SELECT column_name,
  count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL') AS non_null,
  bool_and(t IN ('BIGINT', 'UBIGINT') AND NOT regexp_matches(txt, '[.eE]')) FILTER (WHERE t IS NOT NULL AND t <> 'NULL') AS all_int,
  bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (WHERE t IS NOT NULL AND t <> 'NULL') AS all_num,
  bool_and(t = 'BOOLEAN') FILTER (WHERE t IS NOT NULL AND t <> 'NULL') AS all_bool
  FROM v GROUP BY column_name),
p AS (SELECT column_name, count(DISTINCT response_id) AS payloads FROM cols GROUP BY column_name)
SELECT p.column_name, CASE
  WHEN p.column_name IN ('game_id', 'gameid') THEN 'string'
  WHEN coalesce(agg.non_null, 0) = 0 THEN 'string'
  WHEN agg.all_int THEN 'bigint' WHEN agg.all_num THEN 'double' WHEN agg.all_bool THEN 'boolean'
  ELSE 'string' END AS spark_type,
  coalesce(agg.non_null, 0)::BIGINT AS non_null, p.payloads::BIGINT AS payloads
FROM p LEFT JOIN agg USING (column_name)
"""


def check_request_context(spark: SparkSession, root: str, endpoint: str = "playerdashsplits") -> DataFrame:
    """Dashboard result sets whose player or season differs from the request that fetched them."""
    sets = _ok_sets(Tables(spark, root), "params", endpoint=endpoint, dedupe=False).where(F.col("n_rows") > 0)
    sets = sets.where(F.array_contains("headers", F.lit("PLAYER_ID")) & F.array_contains("headers", F.lit("SEASON")))
    expected = {"PLAYER_ID": param(F.col("params"), "player_id"), "SEASON": request_season(F.col("params"))}
    bad = context_mismatches(F.col("headers"), F.col("rows"), expected)
    return sets.select("response_id", F.col("pos").cast("int").alias("pos"), (bad == 0).alias("consistent"),
                       bad.cast("int").alias("mismatched_rows")).dropDuplicates(["response_id", "pos"])


CHECK_REQUEST_CONTEXT_SQL = f"""
WITH s AS (SELECT *, CAST(s->'headers' AS VARCHAR[]) AS h FROM {_SETS_SQL}
           WHERE status = 'ok' AND endpoint = 'playerdashsplits' AND coalesce(json_array_length(s->'rows'), 0) > 0),
k AS (SELECT * FROM s WHERE list_contains(h, 'PLAYER_ID') AND list_contains(h, 'SEASON')),
r AS (SELECT response_id, pos, params, h, unnest(CAST(s->'rows' AS JSON[])) AS row FROM k),
m AS (SELECT response_id, pos,
  (json_extract(row, '$[' || (list_position(h, 'PLAYER_ID') - 1) || ']') ->> '$') AS pv,
  (json_extract(row, '$[' || (list_position(h, 'SEASON') - 1) || ']') ->> '$') AS sv,
  params['player_id'] AS want_p,
  CASE WHEN map_contains(params, 'season') THEN params['season'] ELSE params['season_nullable'] END AS want_s
  FROM r)
SELECT response_id, pos, count(*) FILTER (WHERE pv IS DISTINCT FROM want_p OR sv IS DISTINCT FROM want_s) = 0 AS consistent,
  (count(*) FILTER (WHERE pv IS DISTINCT FROM want_p OR sv IS DISTINCT FROM want_s))::INT AS mismatched_rows
FROM m GROUP BY response_id, pos
"""


def classify_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each failed fetch labelled permanent or transient from its error message."""
    r = distinct_responses(Tables(spark, root).responses.where(F.col("error").isNotNull()), "error")
    return r.select("response_id", error_class(F.col("error")).alias("error_class"))


_PERMANENT_SQL = """len(list_filter(['invalid game id', 'invalid player id', 'invalid team id', 'bad request',
  '400', '401', '403', 'unauthorized', 'forbidden', 'parameter', 'invalid parameter', 'missing required',
  '''nonetype'' object has no attribute', 'list index out of range', 'expecting value'],
  lambda m: contains(lower(error), m))) > 0"""

CLASSIFY_ERRORS_SQL = f"""
SELECT DISTINCT ON (response_id) response_id,
  CASE WHEN {_PERMANENT_SQL} THEN 'permanent' ELSE 'transient' END AS error_class
FROM responses WHERE error IS NOT NULL
"""


def error_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed outcomes per endpoint, status and error class, with their mean attempts."""
    r = distinct_responses(Tables(spark, root).responses, "endpoint", "status", "attempts", "error")
    classed = r.withColumn("error_class", error_class(F.col("error")))
    return classed.groupBy("endpoint", "status", "error_class").agg(
        F.count(F.lit(1)).alias("responses"), F.avg("attempts").alias("avg_attempts"))


ERROR_CLASS_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (response_id) response_id, endpoint, status, attempts,
  CASE WHEN error IS NULL THEN NULL WHEN {_PERMANENT_SQL} THEN 'permanent' ELSE 'transient' END AS error_class
  FROM responses)
SELECT endpoint, status, error_class, count(*)::BIGINT AS responses, avg(attempts)::DOUBLE AS avg_attempts
FROM r GROUP BY ALL
"""


def validate_requests(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Each landed request judged before fetching: the first failing rule, or valid.

    Rejected requests are merged into the failure ledger under their request key.
    """
    t = Tables(spark, root)
    r = distinct_responses(t.responses, "params", "endpoint", "league_id", "request_key", "fetched_at")
    judged = r.withColumn("reason", request_rejection(F.col("params")))
    if write:
        rejects = judged.where(F.col("reason").isNotNull())
        write_ledger(spark, root, ledger_rows(rejects, t, message=F.concat(F.lit("invalid request: "),
                                                                            F.col("reason"))))
    return judged.select("response_id", F.col("reason").isNull().alias("valid"), "reason")


VALIDATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) response_id, params FROM responses),
e AS (SELECT response_id, params, map_entries(params) AS es FROM r),
c AS (SELECT response_id, CASE
  WHEN cardinality(params) = 0 THEN 'no parameters'
  WHEN len(list_filter(es, lambda x: x.value IS NULL)) > 0 THEN 'null value'
  WHEN len(list_filter(es, lambda x: contains(x.key, 'game_id') AND (x.value = '' OR NOT regexp_matches(x.value, '^[0-9]+$') OR length(x.value) < 8))) > 0 THEN 'malformed game id'
  WHEN len(list_filter(es, lambda x: contains(x.key, 'player_id') AND (x.value = '' OR NOT regexp_matches(x.value, '^[0-9]+$') OR regexp_matches(x.value, '^0+$')))) > 0 THEN 'invalid player id'
  WHEN len(list_filter(es, lambda x: contains(x.key, 'team_id') AND (x.value = '' OR NOT regexp_matches(x.value, '^[0-9]+$') OR regexp_matches(x.value, '^0+$')))) > 0 THEN 'invalid team id'
  END AS reason FROM e)
SELECT response_id, reason IS NULL AS valid, reason FROM c
"""


def complete_params(spark: SparkSession, root: str, league_id: str = "01",
                    current_season: str = "2024-25") -> DataFrame:
    """Each request's parameters completed before calling.

    The league entry (``league_id_nullable`` if the request uses that spelling, else
    ``league_id``) is always set; ``season`` is added as the current season when the
    endpoint requires a season and the request has neither spelling.
    """
    t = Tables(spark, root)
    r = distinct_responses(t.responses, "endpoint", "params")
    specs = t.endpoint_specs.select("endpoint", "required_params")
    p = F.col("params")
    league_key = F.when(has_param(p, "league_id_nullable"), F.lit("league_id_nullable")).otherwise(F.lit("league_id"))
    without_league = F.map_filter(p, lambda k, v: k != league_key)
    completed = F.map_concat(without_league, F.create_map(league_key, F.lit(league_id)))
    needs_season = F.coalesce(F.array_contains("required_params", F.lit("season")), F.lit(False)) \
        & ~has_param(p, "season") & ~has_param(p, "season_nullable")
    completed = F.when(needs_season, F.map_concat(completed, F.create_map(F.lit("season"), F.lit(current_season)))) \
        .otherwise(completed)
    return r.join(specs, "endpoint", "left").select("response_id", "endpoint", "params", completed.alias("completed"))


COMPLETE_PARAMS_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) response_id, endpoint, params FROM responses),
j AS (SELECT r.*, coalesce(list_contains(e.required_params, 'season'), false) AS req_season,
        CASE WHEN map_contains(params, 'league_id_nullable') THEN 'league_id_nullable' ELSE 'league_id' END AS lk
      FROM r LEFT JOIN endpoint_specs e USING (endpoint))
SELECT response_id, endpoint, params,
  map_from_entries(list_concat(
    list_filter(map_entries(params), lambda x: x.key <> lk),
    [{'key': lk, 'value': '01'}],
    CASE WHEN req_season AND NOT map_contains(params, 'season') AND NOT map_contains(params, 'season_nullable')
         THEN [{'key': 'season', 'value': '2024-25'}] ELSE [] END)) AS completed
FROM j
"""


def declared_result_sets(sets: DataFrame) -> DataFrame:
    """Per endpoint, the names its labelled responses declare, in position order, with column counts.

    One row per endpoint; its list is bounded by the distinct set names the endpoint
    uses, not by the number of responses.
    """
    labelled = sets.where(F.col("name").isNotNull()).groupBy("endpoint", "name") \
        .agg(F.min("pos").alias("pos"), F.max("n_cols").cast("int").alias("n_cols"))
    per_endpoint = labelled.groupBy("endpoint").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name", "n_cols"))).alias("_d"))
    return per_endpoint.select("endpoint", F.transform("_d", lambda d: F.struct(d["name"].alias("name"),
                                                                              d["n_cols"].alias("n_cols")))
                               .alias("declared"))


def name_result_sets(spark: SparkSession, root: str, declared: DataFrame | None = None) -> DataFrame:
    """Names for the result sets of every ok response that has an unlabelled set.

    The names an endpoint declares (``endpoint, declared array<struct<name, n_cols>>``)
    are given, or learned from the endpoint's labelled responses; an endpoint with none
    still gets the content and row-count names. The sets of each response are named
    together (see ``operators.naming``).
    """
    t = Tables(spark, root)
    ok = _landed(t, "endpoint", ok_only=True, dedupe=False)
    # Cheap header-level parse to find responses with an unlabelled set; only those are
    # decoded down to values (GROUP_VALUE texts).
    flagged = ok.where(F.exists(parsed_result_sets("payload", "headers"), lambda s: s["name"].isNull()))
    landed = flagged.select("response_id", "endpoint", parsed_result_sets("payload").alias("_rs"))
    if declared is None:
        # Small (one row per endpoint): materialised once. Its size is unknown then, so the join below names it as the side to broadcast.
        storage.shared_root(spark)
        declared = declared_result_sets(decode_sets(ok, "endpoint", detail="headers")).checkpoint(eager=True)

    def features(s):
        idx = F.array_position(s["headers"], F.lit("GROUP_VALUE"))
        texts = F.transform(s["rows"], lambda r: F.coalesce(F.get(r, (idx - 1).cast("int")).cast("string"),
                                                            F.lit("None")))
        return F.struct(F.coalesce(F.size(s["headers"]), F.lit(0)).alias("n_cols"),
                        F.coalesce(F.size(s["rows"]), F.lit(0)).alias("n_rows"),
                        F.when(idx > 0, F.concat_ws(" ", F.array_distinct(texts))).alias("group_values"))

    joined = landed.join(F.broadcast(declared), "endpoint", "left")
    named = joined.select("response_id", "endpoint", F.col("_rs"),
                          names_for(F.transform("_rs", features),
                                    F.coalesce(F.col("declared"),
                                               F.array().cast("array<struct<name:string,n_cols:int>>")))
                          .alias("_names"))
    out = explode_positions(named, F.col("_names"), "response_id", "endpoint", "_rs", pos="pos", value="assigned")
    return out.select("response_id", "endpoint", F.col("pos").cast("int").alias("pos"),
                      F.get("_rs", F.col("pos"))["name"].alias("name"), "assigned") \
        .dropDuplicates(["response_id", "pos"])
