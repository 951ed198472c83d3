"""Request tables for every catalog endpoint, and the end-to-end sync of one endpoint.

``request_backlog`` builds, for each endpoint of the catalog, the requests its shape
calls for (per game, per player and season, per team, per season slice, ...), minus
the requests already collected, as one DataFrame with API-spelled parameter maps.
:func:`refresh_masters_with` asks a live API for the masters that all of them start from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.functions.keys import request_key, request_season
from courtsync.functions.seasons import WINDOW_FIRST_YEAR, WINDOW_LAST_YEAR, season_label, season_years
from courtsync.operators.filters import in_season_range
from courtsync.operators.gaps import distinct_keys
from courtsync.plans.audit_jobs import request_outcomes
from courtsync.plans.collect_jobs import collect, landed_replies, store_path
from courtsync.plans.master_jobs import fetched_master_rows, latest_master_rows, merge_masters, stored_master_keys
from courtsync.sources import storage
from courtsync.sources.payloads import OK
from courtsync.sources.tables import Tables

REQUEST_COLUMNS = ["endpoint", "league_id", "shape", "request_key", "params"]


def _with_params(df: DataFrame, endpoints: list[str], shape: str, entries: dict[str, Column]) -> DataFrame:
    """Attach the endpoint (one row per endpoint of the group), the API parameter map
    (``entries``: parameter name -> value) and the request key."""
    params = F.create_map(*[x for k, v in entries.items() for x in (F.lit(k), v.cast("string"))]) if entries \
        else F.create_map().cast("map<string,string>")
    endpoint = F.explode(F.array(*[F.lit(e) for e in endpoints])) if len(endpoints) > 1 else F.lit(endpoints[0])
    out = df.select(endpoint.alias("endpoint"), "league_id", F.lit(shape).alias("shape"), params.alias("params"))
    return out.withColumn("request_key", request_key(F.col("params"))).select(*REQUEST_COLUMNS)


def _season_spelling(required: list[str]) -> str:
    return "season_nullable" if "season_nullable" in required and "season" not in required else "season"


def wanted_requests(t: Tables, endpoints: list[str], required: list[str], master: str | None,
                    combination_type: str | None, season_types: list[tuple[str, int | None]],
                    first_year: int = WINDOW_FIRST_YEAR, last_year: int = WINDOW_LAST_YEAR) -> DataFrame | None:
    """Every request the endpoints of one shape should have made, per league (None for shape ``none``).

    ``endpoints`` share one request signature (shape and parameter spelling), so each
    entity set is read once and multiplied by the endpoint list.

    ``season_types`` are the (name, first valid year) pairs of the game grid, a bounded
    configuration list; grids are built with ``explode`` per entity row, never a join.
    """
    shape = _shape_of(required, master, combination_type)
    leagues = t.leagues.select("league_id", "season_format")
    season = _season_spelling(required)

    def seasons(df: DataFrame) -> DataFrame:
        return df.withColumn("_y", F.explode(season_years(first_year, last_year))) \
            .withColumn("_season", season_label(F.col("_y"), F.col("season_format")))

    def with_types(df: DataFrame, entries: dict[str, Column]) -> tuple[DataFrame, dict[str, Column]]:
        if "season_type" in required and "season_type" not in entries:
            df = df.withColumn("_type", F.explode(F.array(*[F.lit(n) for n, _ in season_types])))
            entries = {**entries, "season_type": F.col("_type")}
        return df, entries

    if shape == "master":
        if master == "games":
            grid = leagues.select("league_id", "season_format",
                                  F.explode(season_years(first_year, last_year)).alias("_y"))
            grid = grid.withColumn("_season", season_label(F.col("_y"), F.col("season_format")))
            types = F.array(*[F.struct(F.lit(n).alias("season_type"), F.lit(y).cast("int").alias("first_year"))
                              for n, y in season_types])
            grid = grid.withColumn("_t", F.explode(types)).select("*", "_t.*") \
                .where(F.col("first_year").isNull() | (F.col("first_year") <= F.col("_y")))
            return _with_params(grid, endpoints, shape, {"league_id": F.col("league_id"), season: F.col("_season"),
                                                        "season_type": F.col("season_type")})
        if master == "players":
            return _with_params(seasons(leagues), endpoints, shape,
                                {"league_id": F.col("league_id"), season: F.col("_season")})
        return _with_params(leagues, endpoints, shape, {"league_id": F.col("league_id")})
    if shape == "single_call":
        return _with_params(leagues, endpoints, shape, {})
    if shape == "player_team_season":
        triples = distinct_keys(t.player_game_logs, "league_id", "playerid", "teamid", "season_year")
        return _with_params(triples, endpoints, shape, {"player_id": F.col("playerid"), "team_id": F.col("teamid"),
                                                       season: F.col("season_year")})
    if shape == "game":
        games = distinct_keys(t.master_games, "league_id", "gameid")
        return _with_params(games, endpoints, shape, {"game_id": F.col("gameid")})
    if shape in ("player_season", "player"):
        players = distinct_keys(t.master_players, "league_id", "personid").join(leagues, "league_id")
        entries = {"player_id": F.col("personid")}
        if shape == "player_season":
            players, entries = seasons(players), {**entries, season: F.col("_season")}
        players, entries = with_types(players, entries)
        return _with_params(players, endpoints, shape, entries)
    if shape in ("team_season", "team"):
        teams = distinct_keys(t.master_teams, "league_id", "teamid").join(leagues, "league_id")
        entries = {"team_id": F.col("teamid")}
        if shape == "team_season":
            teams, entries = seasons(teams), {**entries, season: F.col("_season")}
        teams, entries = with_types(teams, entries)
        return _with_params(teams, endpoints, shape, entries)
    if shape == "season":
        slices, entries = with_types(seasons(leagues), {season: F.col("_season")})
        return _with_params(slices, endpoints, shape, entries)
    return None


def _shape_of(required: list[str], master: str | None, combination_type: str | None) -> str:
    """The request shape of one catalog row, by the rules of ``functions.keys.request_shape``."""
    r = set(required or [])
    if master is not None:
        return "master"
    if not r:
        return "single_call"
    if combination_type == "player_team_season":
        return "player_team_season"
    for shape, need in (("game", {"game_id"}), ("player_season", {"player_id", "season"}), ("player", {"player_id"}),
                        ("team_season", {"team_id", "season"}), ("team", {"team_id"}), ("season", {"season"})):
        if need <= r:
            return shape
    return "none"


GAP_KEY = ["endpoint", "league_id", "request_key", "slice_type", "team"]


def _slice_type(params: Column) -> Column:
    """The season type of a request ('' when it has none): slices of one season differ only by it."""
    return F.coalesce(F.try_element_at(params, F.lit("season_type")), F.lit(""))


def _team(params: Column) -> Column:
    """The team of a request that names a player too: its key holds player and season only."""
    team = F.when(F.try_element_at(params, F.lit("player_id")).isNotNull(), F.try_element_at(params, F.lit("team_id")))
    return F.coalesce(team, F.lit(""))


def collected_keys(t: Tables, landed: DataFrame | None = None) -> DataFrame:
    """Requests already collected, by ``GAP_KEY``: ok responses with rows, and stored per-game detail."""
    responses = t.responses if landed is None else \
        t.responses.unionByName(landed.select(*t.responses.columns))
    ok = request_outcomes(responses.where(F.col("status") == OK).withColumn("slice_type", _slice_type(F.col("params")))
                          .withColumn("team", _team(F.col("params"))), GAP_KEY).where("processed").drop("processed")
    detail = t.boxscore_rows.select("endpoint", "league_id", F.col("gameid").alias("request_key"),
                                    F.lit("").alias("slice_type"), F.lit("").alias("team"))
    return ok.unionByName(detail).distinct()


def request_backlog(spark: SparkSession, root: str, endpoints: list[str] | None = None,
                    landed: DataFrame | None = None, first_year: int = WINDOW_FIRST_YEAR,
                    last_year: int = WINDOW_LAST_YEAR, since: str | None = None, until: str | None = None,
                    exclude_failed: bool = False) -> DataFrame:
    """Requests still needed for every catalog endpoint (or the given ones), with their shape.

    ``since``/``until`` keep requests whose season lies in the bounds, compared as start
    years, for every shape that carries a season. ``exclude_failed`` also drops keys the
    failure ledger holds for the endpoint (off by default: failures are retried).

    The catalog is a bounded configuration table, so its rows are read on the driver to
    choose one plan per endpoint; every plan is distributed, and one anti join against
    the collected keys removes what is already there.
    """
    t = Tables(spark, root)
    specs = t.endpoint_specs
    if endpoints:
        specs = specs.where(F.col("endpoint").isin(*endpoints))
    season_types = [(r["season_type"], r["first_year"]) for r in
                    t.season_types.where("in_game_grid").select("season_type", "first_year").collect()]
    groups: dict[tuple, list[str]] = {}
    typed, by_team = [], []
    for spec in specs.collect():
        required = list(spec["required_params"] or [])
        if "season_type" in required or spec["master"] == "games":
            typed.append(spec["endpoint"])
        if {"player_id", "team_id"} <= set(required):
            by_team.append(spec["endpoint"])
        signature = (tuple(sorted(set(required))), spec["master"], spec["combination_type"])
        groups.setdefault(signature, []).append(spec["endpoint"])
    parts = []
    for (required, master, combination), names in groups.items():
        wanted = wanted_requests(t, names, list(required), master, combination, season_types, first_year, last_year)
        if wanted is not None:
            parts.append(wanted)
    if not parts:
        return spark.createDataFrame([], "endpoint string, league_id string, shape string, request_key string, "
                                         "params map<string,string>")
    wanted = parts[0]
    for p in parts[1:]:
        wanted = wanted.unionByName(p)
    # Only endpoints that take a season type or a player's team tell requests apart by it.
    wanted = wanted.withColumn("slice_type", _slice_type(F.col("params"))) \
        .withColumn("team", F.when(F.col("endpoint").isin(*by_team), _team(F.col("params"))).otherwise(F.lit("")))
    collected = collected_keys(t, landed).withColumn(
        "slice_type", F.when(F.col("endpoint").isin(*typed), F.col("slice_type")).otherwise(F.lit(""))).withColumn(
        "team", F.when(F.col("endpoint").isin(*by_team), F.col("team")).otherwise(F.lit(""))).distinct()
    # Written once: the anti join is planned into every part of the union and would parse the payloads for each.
    storage.shared_root(spark)
    collected = collected.checkpoint(eager=True)
    gaps = wanted.join(collected, GAP_KEY, "left_anti").drop("slice_type", "team")
    if since is not None or until is not None:
        season = request_season(F.col("params"))
        gaps = gaps.where(season.isNull() | in_season_range(season, since, until))
    if exclude_failed:
        leagues = t.leagues.select("league_id", "league_name")
        failed = t.failed_ids.select("endpoint_prefix", F.col("id_value").alias("request_key")).distinct()
        gaps = gaps.join(leagues, "league_id", "left") \
            .withColumn("endpoint_prefix", F.concat(F.lower("league_name"), F.lit("_"), F.col("endpoint"))) \
            .join(failed, ["endpoint_prefix", "request_key"], "left_anti").drop("endpoint_prefix", "league_name")
    return gaps.select(*REQUEST_COLUMNS)


def refresh_masters_with(spark: SparkSession, root: str, answer: Callable[[DataFrame], DataFrame], run_id: str,
                         store: str = "live-masters") -> DataFrame:
    """Refresh the masters from a live API: ask every master endpoint for its whole grid, then merge the answers.

    Returns the merged masters, one row per master, league, id and, for players, season.
    ``answer`` calls the API (:func:`courtsync.sources.fetch.api_answers`).
    """
    t = Tables(spark, root)
    types = [(r["season_type"], r["first_year"]) for r in t.season_types.where("in_game_grid").collect()]
    wanted = None
    for spec in t.endpoint_specs.where(F.col("master").isNotNull()).collect():
        part = wanted_requests(t, [spec["endpoint"]], list(spec["required_params"] or []), spec["master"], None, types)
        wanted = part if wanted is None else wanted.unionByName(part)
    own_key = F.concat_ws("_", *[F.try_element_at("params", F.lit(name)) for name in ("season", "season_type")])
    requests = wanted.select("endpoint", "league_id", own_key.alias("request_key"), "params", F.lit(True).alias("refresh"), F.lit(True).alias("replacing"))
    collect(spark, root, requests, store, run_id, answer)
    path = store_path(spark, root, store)
    landed = landed_replies(spark, path).select("response_id", "endpoint", "league_id", F.try_element_at("params", F.lit("season")).alias("season"),
                                                "status", "payload", "fetched_at")
    return merge_masters(spark, stored_master_keys(t), latest_master_rows(fetched_master_rows(landed)), f"{path}/masters")
