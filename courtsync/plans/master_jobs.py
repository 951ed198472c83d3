"""Keyed masters of games, players and teams, kept current from landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.operators.merge import latest_per_key
from courtsync.sources import storage
from courtsync.sources.payloads import OK, explode_positions, first_nonempty_position, parsed_result_sets, value_of
from courtsync.sources.tables import Tables

#: Per master endpoint: its master, and the headers (lower-case) of the id and of the name kept with it.
MASTER_ENDPOINTS = {
    "leaguegamelist": ("games", "game_id", "game_date"),
    "allplayerslist": ("players", "person_id", "display_first_last"),
    "teamyearslist": ("teams", "team_id", "abbreviation"),
}
MASTER_KEY = ["master", "league_id", "id", "season"]


def fetched_master_rows(responses: DataFrame) -> DataFrame:
    """All rows that master responses return, with ``reason`` where a row can't be used.

    Only the first result set with rows counts. ``name`` is a game's date, a player's name
    or a team's abbreviation; only players have a season.
    """
    ok = responses.where((F.col("status") == OK) & F.col("endpoint").isin(*MASTER_ENDPOINTS))
    sets = ok.select("response_id", "endpoint", "league_id", "season", "fetched_at", parsed_result_sets("payload").alias("sets"))
    first = sets.withColumn("set", F.get("sets", first_nonempty_position(F.col("sets"))))
    rows = explode_positions(first, F.col("set.rows"), "response_id", "endpoint", "league_id", "season", "fetched_at",
                             F.col("set.headers").alias("headers"), pos="row_pos", value="values")

    def of_endpoint(part: int, read=F.lit):
        found = F.lit(None).cast("string")
        for endpoint, entry in MASTER_ENDPOINTS.items():
            found = F.when(F.col("endpoint") == endpoint, read(entry[part])).otherwise(found)
        return found
    value = lambda name: value_of(F.col("headers"), F.col("values"), name).cast("string")
    rows = rows.select("response_id", "row_pos", "fetched_at", of_endpoint(0).alias("master"), "league_id", of_endpoint(1, value).alias("id"),
                       F.when(F.col("endpoint") == "allplayerslist", F.col("season")).alias("season"), of_endpoint(2, value).alias("name"))
    reason = F.when(F.col("id").isNull(), "no id").when((F.col("master") == "players") & F.col("season").isNull(), "no season")
    return rows.withColumn("reason", reason)


def stored_master_keys(t: Tables) -> DataFrame:
    """The stored master tables as one row per key, with when it was first and last collected."""
    tables = (("games", t.master_games, "gameid", None, "gamedate"), ("players", t.master_players, "personid", "season", "display_first_last"),
              ("teams", t.master_teams, "teamid", None, "abbreviation"))
    rows = None
    for master, table, key, season, name in tables:
        part = table.where(F.col(key).isNotNull()).select(
            F.lit(master).alias("master"), "league_id", F.col(key).cast("string").alias("id"),
            (F.col(season) if season else F.lit(None).cast("string")).alias("season"), F.col(name).alias("name"), "data_collected_date")
        rows = part if rows is None else rows.unionByName(part)
    return latest_per_key(rows, MASTER_KEY, ["data_collected_date"], ["name"],
                          [F.min("data_collected_date").alias("created_at"), F.max("data_collected_date").alias("updated_at")])


def merge_masters(spark: SparkSession, known: DataFrame | None, fetched: DataFrame, path: str) -> DataFrame:
    """Write and return the next version of the masters at ``path``: all keys of its last version and of ``fetched``.

    ``known`` is what the masters hold before their first version. A key keeps the time it
    was created; its name and update are those of the newest answer. Merging the same
    answers again gives the same rows.
    """
    current = storage.read_current(spark, path)
    known = current if current is not None else known
    incoming = fetched.select(*MASTER_KEY, F.col("name").alias("new_name"), F.col("updated_at").alias("fetched_at"), F.lit(True).alias("answered"))
    if known is None:
        known = spark.createDataFrame([], "master string, league_id string, id string, season string, name string, "
                                          "created_at timestamp_ntz, updated_at timestamp_ntz")
    keyed = [F.coalesce("season", F.lit("")).alias("_season")]
    both = known.select("*", *keyed).drop("season").join(incoming.select("*", *keyed).drop("season"), ["master", "league_id", "id", "_season"], "full_outer")
    newer = F.col("answered") & (F.col("updated_at").isNull() | (F.col("fetched_at") >= F.col("updated_at")))
    merged = both.select("league_id", "id", F.nullif("_season", F.lit("")).alias("season"), F.when(newer, F.col("new_name")).otherwise(F.col("name")).alias("name"),
                         F.coalesce("created_at", "fetched_at").alias("created_at"), F.greatest("updated_at", "fetched_at").alias("updated_at"), "master")
    storage.write_version(merged, path, partition_by=["master"])
    return storage.read_current(spark, path, merged.schema)


def latest_master_rows(rows: DataFrame) -> DataFrame:
    """One row per key: the name in its newest response (of equal ones, the greatest id, then the last row)."""
    return latest_per_key(rows.where("reason IS NULL"), MASTER_KEY, ["fetched_at", "response_id", "row_pos"],
                          ["name", "fetched_at"]).withColumnRenamed("fetched_at", "updated_at")


def refresh_masters_from_api(spark: SparkSession, root: str, store: str = "api-masters") -> DataFrame:
    """Refresh the masters from landed responses; of the games, only those after their league's latest stored date.

    Undated games are left out where the league has stored dates; a league without any takes
    all. Returns one row per key that was answered, and whether the stored masters lack it.
    """
    t = Tables(spark, root)
    path = f"{storage.warehouse_for(spark, root)}/{store}"
    rows = fetched_master_rows(t.master_responses)
    marks = t.master_games.groupBy("league_id").agg(F.max("gamedate").alias("mark")).where("mark IS NOT NULL")
    wanted = rows.join(marks, "league_id", "left").where("master != 'games' OR mark IS NULL OR name > mark").drop("mark")
    storage.shared_root(spark)
    fetched = latest_master_rows(wanted).checkpoint()
    storage.append_new(rows.where("reason IS NOT NULL"), f"{path}/rejected", ["response_id", "row_pos"])
    known = stored_master_keys(t).checkpoint()
    merge_masters(spark, known, fetched, f"{path}/masters")
    stored = known.select(*MASTER_KEY, F.lit(True).alias("stored"))
    same = [fetched[k].eqNullSafe(stored[k]) for k in MASTER_KEY]
    return fetched.join(stored, same, "left").select(*[fetched[k] for k in MASTER_KEY], "name", "updated_at", F.col("stored").isNull().alias("is_new"))


REFRESH_MASTERS_FROM_API_SQL = """
WITH s AS (SELECT *, unnest(CAST(json_extract(payload, '$.result_sets') AS JSON[])) AS s,
             unnest(range(len(CAST(json_extract(payload, '$.result_sets') AS JSON[])))) AS pos FROM master_responses WHERE status = 'ok'),
f AS (SELECT * FROM s WHERE json_array_length(s, '$.rows') > 0 QUALIFY pos = min(pos) OVER (PARTITION BY response_id)),
r AS (SELECT * EXCLUDE (s), list_transform(CAST(s->'headers' AS VARCHAR[]), lambda h: upper(h)) AS h, unnest(CAST(s->'rows' AS JSON[])) AS row,
        unnest(range(len(CAST(s->'rows' AS JSON[])))) AS row_pos FROM f),
v AS (SELECT CASE endpoint WHEN 'leaguegamelist' THEN 'games' WHEN 'allplayerslist' THEN 'players' ELSE 'teams' END AS master, league_id,
  row ->> ('$[' || list_position(h, CASE endpoint WHEN 'leaguegamelist' THEN 'GAME_ID' WHEN 'allplayerslist' THEN 'PERSON_ID' ELSE 'TEAM_ID' END) - 1 || ']') AS id,
  CASE WHEN endpoint = 'allplayerslist' THEN season END AS season,
  row ->> ('$[' || list_position(h, CASE endpoint WHEN 'leaguegamelist' THEN 'GAME_DATE' WHEN 'allplayerslist' THEN 'DISPLAY_FIRST_LAST' ELSE 'ABBREVIATION' END) - 1 || ']') AS name,
  fetched_at, response_id, row_pos FROM r),
m AS (SELECT league_id, max(gamedate) AS mark FROM master_games GROUP BY league_id),
k AS (SELECT v.* FROM v LEFT JOIN m USING (league_id) WHERE id IS NOT NULL AND (master != 'players' OR season IS NOT NULL)
      AND (master != 'games' OR mark IS NULL OR name > mark)),
o AS (SELECT 'games' AS master, league_id, gameid AS id, NULL AS season FROM master_games UNION
      SELECT 'players', league_id, personid::VARCHAR, season FROM master_players UNION SELECT 'teams', league_id, teamid::VARCHAR, NULL FROM master_teams)
SELECT master, league_id, id, season, arg_max_null(name, (fetched_at, response_id, row_pos)) AS name, max(fetched_at) AS updated_at,
  NOT EXISTS (SELECT 1 FROM o WHERE o.master = k.master AND o.league_id = k.league_id AND o.id = k.id AND o.season IS NOT DISTINCT FROM k.season) AS is_new
FROM k GROUP BY master, league_id, id, season
"""
