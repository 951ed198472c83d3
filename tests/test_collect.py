"""Collections: results against SQL, stops between any two writes, live answers, and how rows are stored."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from courtsync.plans import load_jobs, master_jobs, table_jobs
from courtsync.sources import payloads, storage

from .conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("job, sql", [
    
    (master_jobs.refresh_masters_from_api, master_jobs.REFRESH_MASTERS_FROM_API_SQL),
    
    (table_jobs.build_game_table, table_jobs.BUILD_GAME_TABLE_SQL), (table_jobs.standings_from_games, table_jobs.STANDINGS_FROM_GAMES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collections_equal_sql_and_run_again(spark, folder, job, sql):
    root = os.path.join(data_dir(), folder)
    con = duck(root)
    assert_same(job(spark, root), con, sql)
    assert_same(job(spark, root), con, sql)


@pytest.fixture()
def own_root(tmp_path):
    """The small tables in a folder of their own, so that no other test has collected from them."""
    shutil.copytree(os.path.join(data_dir(), "sf0.001"), tmp_path / "tables")
    os.chmod(tmp_path / "tables", 0o755)  # the tables may lie in a folder that can't be written to
    return str(tmp_path / "tables")


class Stopped(Exception):
    pass


def _unsendable(spark, root, path):
    """Requests that were due but never sent, because their game id can't be right."""
    ledger = storage.read_current(spark, f"{path}/ledger")
    return ledger.where("error_message LIKE 'invalid request%'").count()


def responses(spark, *rows):
    """Landed responses with made-up payloads for the test: ``(id, endpoint, season, type, [[team, points], ...])``."""
    out = []
    for key, endpoint, season, kind, values in rows:
        params = {k: v for k, v in (("season", season), ("season_type", kind)) if v}
        payload = json.dumps({"result_sets": [{"name": "S", "headers": ["TeamID", "PTS"], "rows": values}]})
        out.append((key, "run", endpoint, "01", "_".join(params.values()), params, "ok", 1, None, payload, dt.datetime(2025, 1, 1) + dt.timedelta(key)))
    return spark.createDataFrame(out, "response_id long, run_id string, endpoint string, league_id string, request_key string, params map<string,string>, "
                                      "status string, attempts int, error string, payload string, fetched_at timestamp_ntz")


def test_past_seasons_stack_and_current_slices_are_replaced(spark, tmp_path):
    root, ids = str(tmp_path), lambda: sorted(r["response_id"] for r in load_jobs.replace_slice(spark, root).collect())
    landing = lambda *rows: responses(spark, *rows).coalesce(1).write.mode("overwrite").parquet(f"{root}/responses.parquet")
    landing((1, "statleaders", "2020-21", "A", [[1, 1]]), (2, "statleaders", "2024-25", "A", [[1, 1]]), (3, "statleaders", "2024-25", None, [[1, 1]]))
    assert ids() == ids() == [1, 2, 3]
    landing((4, "statleaders", "2020-21", "A", [[1, 1]]), (5, "statleaders", "2024-25", "A", [[1, 1]]), (6, "statleaders", "2024-25", None, []))
    assert ids() == ids() == [1, 4, 5]


def master_answers(endpoint, params):
    """Made-up answers for the test: one game a slice, two players a season, three teams."""
    season, league = params.get("season"), params["league_id"]
    rows = {"leaguegamelist": [[f"{league[0]}{params.get('season_type')}{season}", f"{season}-x"]], "allplayerslist": [[1, "A"], [2, "B"]],
            "teamyearslist": [[k, "T"] for k in range(3)]}[endpoint]
    headers = {"leaguegamelist": ["GAME_ID", "GAME_DATE"], "allplayerslist": ["person_id", "display_first_last"], "teamyearslist": ["TEAM_ID", "ABBREVIATION"]}
    return json.dumps({"result_sets": [{"name": None, "headers": ["X"], "rows": []}, {"name": "M", "headers": headers[endpoint], "rows": rows}]})
