"""Column rules on small rows built here, including odd ones (NULLs, repeats, bad values)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtsync.functions.checks import request_rejection
from courtsync.functions.keys import request_key, result_set_suffix, run_arg, suffix_letters
from courtsync.functions.seasons import season_label, season_start_year, two_year_label
from courtsync.operators.audit import verdict
from courtsync.operators.gaps import season_ranges
from courtsync.operators.naming import name_result_sets
from courtsync.operators.shape import inject_params


def one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_season_of_two_year_and_single_year(spark):
    rows = [(dt.date(2024, 9, 30), "two_year"), (dt.date(2024, 10, 1), "two_year"), (dt.date(1999, 12, 1), "two_year"),
            (dt.date(2024, 4, 30), "single_year"), (dt.date(2024, 5, 1), "single_year")]
    label = season_label(season_start_year(F.col("d"), F.col("f")), F.col("f"))
    assert one(spark, label, "d date, f string", *rows) == ["2023-24", "2024-25", "1999-00", "2023", "2024"]


def test_two_year_label_wraps_century(spark):
    assert one(spark, two_year_label(F.col("y")), "y int", (1999,), (2009,), (1995,)) == ["1999-00", "2009-10",
                                                                                        "1995-96"]


def test_suffix_letters(spark):
    positions = [0, 25, 26, 27, 52, 701, 702]
    got = one(spark, result_set_suffix(F.col("p")), "p int", *[(p,) for p in positions])
    assert got == ["A", "Z", "AA", "AB", "BA", "ZZ", "AAA"]
    assert [suffix_letters(p) for p in positions] == got


def test_verdicts(spark):
    rows = [(0, 0, 0), (3, 3, 0), (3, 2, 1), (3, 3, 1)]
    expr = verdict(F.col("u"), F.col("p"), F.col("m"))
    assert one(spark, expr, "u long, p long, m long", *rows) == ["EMPTY", "complete", "gaps (66%)", "gaps (100%)"]


def test_request_validation(spark):
    # Made-up request parameters for the test, valid and malformed.
    rows = [({"game_id": "1234567"},), ({"game_id": "12345678"},), ({"player_id": "0"},), ({"player_id": "abc"},),
            ({},), ({"season": None},), ({"vs_player_id": "000"},), ({"team_id": " 12"},), ({"team_id": "12"},),
            ({"game_id": "1234567x"},)]
    got = one(spark, request_rejection(F.col("p")), "p map<string,string>", *rows)
    assert got == ["malformed game id", None, "invalid player id", "invalid player id", "no parameters",
                   "null value", "invalid player id", "invalid team id", None, "malformed game id"]


def test_request_keys(spark):
    # Made-up request parameters for the test.
    rows = [({"game_id": "0022400001", "league_id": "00"},), ({"player_id": "2544", "season": "2023-24"},),
            ({"player_id": "2544"},), ({"team_id": "1610612747", "season_nullable": "2023-24"},),
            ({"season": "2023-24", "season_type": "Playoffs"},), ({"league_id": "00"},),
            ({"player_id": "2544", "season": None},)]
    got = one(spark, request_key(F.col("p")), "p map<string,string>", *rows)
    assert got == ["0022400001", "2544_2023-24", "2544", "1610612747_2023-24", "2023-24", "", None]


def test_run_args(spark):
    rows = [("--since-season 1996-97 --until-season 2003-04",), ("",), ("--until-season 2003-04",)]
    df = spark.createDataFrame(rows, "a string")
    got = [tuple(r) for r in df.select(run_arg("a", "--since-season"), run_arg("a", "--until-season")).collect()]
    assert got == [("1996-97", "2003-04"), ("...", "..."), ("...", "2003-04")]


def test_season_ranges():
    assert [(a, b) for _, a, b in season_ranges(1996, 2025, 4)] == [(1996, 2003), (2004, 2011), (2012, 2019),
                                                                     (2020, 2025)]
    assert len(season_ranges(1996, 2025, 7)) == 6
    assert [(a, b) for _, a, b in season_ranges(1996, 2024, 4)][-1] == (2020, 2024)


def test_inject_params_reverses_added(spark):
    df = spark.createDataFrame([(["group_value", "gp"], ["player_id", "season", "season_type"])],
                               "n array<string>, r array<string>")
    columns, added = inject_params(F.col("n"), F.col("r"))
    row = df.select(columns, added).first()
    assert row[0] == ["seasontype", "season", "player_id", "group_value", "gp"]
    assert row[1] == ["seasontype", "season", "player_id"]


def test_naming_passes(spark):
    # Three unlabelled sets with 4, 1 and 2 rows; declared sets all share one width.
    sets = [(7, 4, None), (7, 1, None), (7, 2, None)]
    declared = [("OverallPlayerDashboard", 7), ("ByHalfPlayerDashboard", 7), ("ByPeriodPlayerDashboard", 7)]
    df = spark.createDataFrame([(sets, declared)], "s array<struct<n_cols:int,n_rows:int,group_values:string>>, "
                                                   "d array<struct<name:string,n_cols:int>>")
    assert df.select(name_result_sets(F.col("s"), F.col("d"))).first()[0] == [
        "byperiodplayerdashboard", "overallplayerdashboard",
        "byhalfplayerdashboard"]


def test_naming_by_unique_width_and_fallback(spark):
    sets = [(3, 0, None), (5, 9, None), (5, 9, None)]
    declared = [("Summary", 3), ("Detail", 5)]
    df = spark.createDataFrame([(sets, declared)], "s array<struct<n_cols:int,n_rows:int,group_values:string>>, "
                                                   "d array<struct<name:string,n_cols:int>>")
    assert df.select(name_result_sets(F.col("s"), F.col("d"))).first()[0] == ["summary", "detail", "dataframe_2"]


def test_settings_for_input_scale_with_bytes():
    from courtsync.session import settings_for_input
    small = settings_for_input(10 << 20)
    big = settings_for_input(100 * (1 << 40))
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_not_in_semantics_and_absent_target(spark):
    from courtsync.operators.gaps import key_difference, missing_keys
    # Made-up master and target rows for the test, with a NULL key and a repeated row.
    master = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "c")], "k long, tag string")
    empty = spark.createDataFrame([(None,)], "k long")
    assert key_difference(master, "k", empty, "k").count() == 4
    target = spark.createDataFrame([(2,), (None,)], "k long")
    assert sorted(r["tag"] for r in key_difference(master, "k", target, "k").collect()) == ["a", "a"]
    assert sorted(r[0] for r in missing_keys(master, "k", None, "k", "key").collect()) == [1, 2]
