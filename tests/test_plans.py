"""Physical plans: gaps are anti joins, scans are pruned, and no Python runs outside fetching."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from courtsync.plans import audit_jobs, calendar_jobs, gap_jobs, load_jobs, payload_jobs, queue_jobs
from courtsync.sources import payloads
from courtsync.sources.tables import SCHEMAS

from .conftest import data_dir

READ_ONLY_JOBS = [
    audit_jobs.completeness_report, audit_jobs.coverage_breakdown, audit_jobs.run_summary,
    audit_jobs.latest_outcome_per_request, audit_jobs.season_completeness, audit_jobs.completeness_audit,
    gap_jobs.missing_keys, gap_jobs.key_difference, gap_jobs.pending_keys, gap_jobs.missing_entity_seasons,
    gap_jobs.missing_season_slices, gap_jobs.missing_team_seasons, gap_jobs.missing_player_team_seasons,
    gap_jobs.union_league_backlogs, gap_jobs.prioritize_backlog, gap_jobs.bucket_by_season,
    calendar_jobs.filter_after_watermark, calendar_jobs.season_of, payload_jobs.route_result_sets,
    payload_jobs.infer_column_types, payload_jobs.profile_result_sets, payload_jobs.name_result_sets,
    load_jobs.record_failures, queue_jobs.parse_run_args,
]
GAP_JOBS = [gap_jobs.missing_keys, gap_jobs.pending_keys, gap_jobs.missing_entity_seasons,
            gap_jobs.missing_season_slices, gap_jobs.missing_team_seasons, gap_jobs.missing_player_team_seasons,
            gap_jobs.union_league_backlogs, gap_jobs.key_difference]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_and_no_cross_products(spark, root, job):
    plan = physical(job(spark, root))
    for bad in ("PythonUDF", "EvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job", GAP_JOBS, ids=[j.__name__ for j in GAP_JOBS])
def test_gaps_are_anti_joins(spark, root, job):
    assert "LeftAnti" in physical(job(spark, root))


def test_scans_are_pruned_and_filtered(spark, root):
    plan = physical(gap_jobs.missing_keys(spark, root))
    assert "ReadSchema: struct<endpoint:string,gameid:string>" in plan
    assert "EqualTo(endpoint,boxhustlev2)" in plan
    plan = physical(load_jobs.scan_table(spark, root))
    assert "EqualTo(endpoint_prefix,mhl_boxbasicv3)" in plan


def test_latest_per_key_is_partially_aggregated(spark, root):
    plan = physical(audit_jobs.latest_outcome_per_request(spark, root))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_payloads_to_sort_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(payloads, "TASK_BYTES", 1000, raising=False)
    responses = spark.range(400).selectExpr("id AS response_id", "repeat('x', 100) AS payload")
    landed = payload_jobs._landed(SimpleNamespace(responses=responses))
    sizes = landed.selectExpr("spark_partition_id() AS task", "length(payload) AS n").groupBy("task").sum("n").collect()
    assert sum(r[1] for r in sizes) == 40000 and max(r[1] for r in sizes) < 2000


def test_result_sets_are_named_where_they_are_read(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["responses"]).write.parquet(f"{tmp_path}/responses.parquet")
    plan = payload_jobs.name_result_sets(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
