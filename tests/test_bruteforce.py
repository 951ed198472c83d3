"""Jobs without a SQL statement, checked against written-out cases and plain-Python counts."""

from __future__ import annotations

import json
import os
import tempfile

import duckdb
import pytest
from courtsync.plans import payload_jobs
from courtsync.plans.requests import request_backlog
from courtsync.sources.tables import SCHEMAS, table_path

from .conftest import data_dir


# Headers as an API might send them, and the stored names they get.
HEADERS = [
    (["GAME_ID", "TEAM_ID", "PLAYER_ID", "PTS"], ["game_id", "team_id", "player_id", "pts"]),
    (["FG_PCT", "fg_pct", "Plus Minus"], ["fgpct", "fgpct_1", "plusminus"]),
    (["RANK", "TO", "data_collected_date"], ["turnovers", "data_collected_date"]),
    ([], []),
]


def test_unlabelled_sets_take_declared_names(spark):
    # Made-up responses: one declares its sets' names, the other leaves them out.
    def payload(*sets):
        return json.dumps({"result_sets": [{"name": n, "headers": h, "rows": [[1] * len(h)] * k} for n, h, k in sets]})
    columns = spark.createDataFrame([], SCHEMAS["responses"]).columns
    base = dict.fromkeys(columns) | {"endpoint": "someboard", "league_id": "01", "request_key": "1", "status": "ok", "params": {}}
    rows = [base | {"response_id": 1, "payload": payload(("Totals", ["A"], 7), ("Detail", ["A", "B"], 9))},
            base | {"response_id": 2, "payload": payload((None, ["A", "B"], 9), (None, ["A"], 7), (None, ["A", "B", "C"], 8))}]
    root = tempfile.mkdtemp(prefix="naming-")
    spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], SCHEMAS["responses"]).write.parquet(f"{root}/responses.parquet")
    got = {r["pos"]: r["assigned"] for r in payload_jobs.name_result_sets(spark, root).collect() if r["response_id"] == 2}
    assert got == {0: "detail", 1: "totals", 2: "dataframe_2"}


def test_request_backlog_for_game_and_team_season_shapes(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = {(r["endpoint"], r["league_id"], r["request_key"])
           for r in request_backlog(spark, root, ["boxbasicv3", "teamrosterlist"]).collect()}
    con = duckdb.connect()
    t = {n: f"read_parquet('{table_path(root, n)}')" for n in ("master_games", "master_teams", "boxscore_rows",
                                                                "responses", "leagues")}
    games = con.execute(f"SELECT DISTINCT league_id, gameid FROM {t['master_games']} "
                        f"WHERE league_id IS NOT NULL AND gameid IS NOT NULL").fetchall()
    teams = con.execute(f"SELECT DISTINCT m.league_id, teamid, l.season_format FROM {t['master_teams']} m "
                        f"JOIN {t['leagues']} l USING (league_id) WHERE teamid IS NOT NULL").fetchall()
    done = set()
    for endpoint, league, key, status, payload in con.execute(
            f"SELECT endpoint, league_id, request_key, status, payload FROM {t['responses']}").fetchall():
        if status == "ok" and payload and any(s.get("rows") for s in json.loads(payload).get("result_sets", [])):
            done.add((endpoint, league, key))
    for endpoint, league, gid in con.execute(f"SELECT DISTINCT endpoint, league_id, gameid FROM {t['boxscore_rows']}"
                                             ).fetchall():
        done.add((endpoint, league, gid))
    expected = {("boxbasicv3", lg, g) for lg, g in games} - done
    for league, team, fmt in teams:
        for y in range(1995, 2025):
            season = str(y) if fmt == "single_year" else f"{y}-{(y + 1) % 100:02d}"
            expected.add(("teamrosterlist", league, f"{team}_{season}"))
    expected -= done
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_key_cardinality_within_five_percent(spark, folder):
    from courtsync.plans.audit_jobs import approx_key_cardinality
    root = os.path.join(data_dir(), folder)
    got = {r["endpoint"]: r for r in approx_key_cardinality(spark, root).collect()}
    con = duckdb.connect()
    exact = con.execute(f"SELECT endpoint, count(*), count(DISTINCT gameid), count(DISTINCT (gameid, personid)) "
                        f"FROM read_parquet('{table_path(root, 'boxscore_rows')}') GROUP BY endpoint").fetchall()
    assert set(got) == {e for e, *_ in exact}
    for endpoint, rows, games, keys in exact:
        assert got[endpoint]["rows"] == rows
        assert abs(got[endpoint]["games"] - games) <= 0.05 * games
        assert abs(got[endpoint]["keys"] - keys) <= 0.05 * keys
