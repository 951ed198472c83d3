"""Declared schemas of the stored tables and a reader that never infers them.

Reading with a declared schema keeps id columns such as ``league_id = '01'`` as
strings, skips schema inference on large folders, and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampNTZType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "leagues": _schema(("league_id", S), ("league_name", S), ("full_name", S),
                       ("season_format", S), ("start_year", I)),
    "season_types": _schema(("season_type", S), ("type_code", S), ("first_year", I),
                            ("in_game_grid", B)),
    "endpoint_specs": _schema(("endpoint", S), ("priority", S), ("required_params", T.ArrayType(S)),
                              ("latest_version", B), ("policy", S), ("frequency", S), ("master", S),
                              ("combination_type", S), ("shard_count", I)),
    "master_teams": _schema(("teamid", L), ("league_id", S), ("abbreviation", S), ("team_name", S),
                            ("min_year", S), ("max_year", S), ("data_collected_date", TS)),
    "master_players": _schema(("personid", L), ("display_first_last", S), ("birthdate", S),
                              ("school", S), ("country", S), ("height", S), ("weight", S),
                              ("position", S), ("draft_year", S), ("draft_round", S),
                              ("draft_number", S), ("fromyear", S), ("toyear", S),
                              ("rosterstatus", I), ("teamid", L), ("league_id", S), ("season", S),
                              ("data_collected_date", TS)),
    "master_games": _schema(("gameid", S), ("season_id", S), ("teamid", L), ("team_abbreviation", S),
                            ("gamedate", S), ("matchup", S), ("wl", S), ("pts", L), ("plus_minus", D),
                            ("season_type", S), ("league_id", S), ("data_collected_date", TS)),
    "player_game_logs": _schema(("season_year", S), ("playerid", L), ("teamid", L), ("gameid", S),
                                ("gamedate", S), ("matchup", S), ("wl", S), ("min", D), ("pts", L),
                                ("reb", L), ("ast", L), ("plus_minus", D), ("season_type", S),
                                ("league_id", S), ("datacollecteddate", TS)),
    "boxscore_rows": _schema(("endpoint", S), ("result_set", S), ("league_id", S), ("gameid", S),
                             ("teamid", L), ("personid", L), ("player_name", S), ("minutes", S),
                             ("points", L), ("rebounds", L), ("assists", L), ("fg_pct", D),
                             ("plus_minus", D), ("comment", S), ("datacollecteddate", TS)),
    "responses": _schema(("response_id", L), ("run_id", S), ("endpoint", S), ("league_id", S),
                         ("request_key", S), ("params", T.MapType(S, S, True)), ("status", S),
                         ("attempts", I), ("error", S), ("payload", S), ("fetched_at", TS)),
    "failed_ids": _schema(("id", L), ("endpoint_prefix", S), ("id_column", S), ("id_value", S),
                          ("error_message", S), ("failed_at", TS)),
    "job_queue": _schema(("id", L), ("endpoint_name", S), ("status", S), ("worker_ip", S),
                         ("extra_args", S), ("started_at", TS), ("completed_at", TS),
                         ("error_message", S), ("created_at", TS)),
    "job_submissions": _schema(("submission_id", L), ("batch_id", L), ("endpoint_name", S),
                               ("extra_args", S), ("submitted_at", TS)),
    "master_responses": _schema(("response_id", L), ("endpoint", S), ("league_id", S), ("season", S), ("season_type", S),
                                ("status", S), ("payload", S), ("fetched_at", TS)),
    "api_replies": _schema(("reply_id", L), ("endpoint", S), ("league_id", S), ("request_key", S),
                           ("errors", T.ArrayType(S)), ("payload", S)),
}


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` under ``root`` (a local path or any Hadoop URI)."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name, suffix))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).master_games``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark, self.root, self.suffix = spark, root, suffix

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.suffix)

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
