"""Every job with a plain-SQL statement of its result is compared with it in DuckDB.

Runs over two folders: a regular scale and the small folder of odd rows (NULLs,
repeated rows, repeated keys, malformed values).
"""

from __future__ import annotations

import os

import pytest

from courtsync.plans import audit_jobs as A
from courtsync.plans import calendar_jobs as C
from courtsync.plans import gap_jobs as G
from courtsync.plans import load_jobs as LJ
from courtsync.plans import payload_jobs as P
from courtsync.plans import queue_jobs as Q
from courtsync.plans import upkeep_jobs as U

from .conftest import assert_same, data_dir, duck

CASES = [
    (A.completeness_report, A.COMPLETENESS_REPORT_SQL),
    (A.key_cardinality_report, A.KEY_CARDINALITY_SQL),
    (A.table_summary, A.TABLE_SUMMARY_SQL),
    (A.high_water_mark, A.HIGH_WATER_MARK_SQL),
    (A.coverage_breakdown, A.COVERAGE_BREAKDOWN_SQL),
    (A.sample_by_status, A.SAMPLE_BY_STATUS_SQL),
    (A.run_summary, A.RUN_SUMMARY_SQL),
    (A.run_log_report, A.RUN_LOG_REPORT_SQL),
    (A.queue_status_counts, A.QUEUE_STATUS_COUNTS_SQL),
    (A.stale_jobs, A.STALE_JOBS_SQL),
    (A.latest_outcome_per_request, A.LATEST_OUTCOME_PER_REQUEST_SQL),
    (A.duplicate_append_check, A.DUPLICATE_APPEND_CHECK_SQL),
    (A.orphan_detail_rows, A.ORPHAN_DETAIL_ROWS_SQL),
    (A.season_completeness, A.SEASON_COMPLETENESS_SQL),
    (A.completeness_audit, A.COMPLETENESS_AUDIT_SQL),
    (G.missing_keys, G.MISSING_KEYS_SQL),
    (G.key_difference, G.KEY_DIFFERENCE_SQL),
    (G.pending_keys, G.PENDING_KEYS_SQL),
    (G.entity_season_grid, G.ENTITY_SEASON_GRID_SQL),
    (G.missing_entity_seasons, G.MISSING_ENTITY_SEASONS_SQL),
    (G.season_type_grid, G.SEASON_TYPE_GRID_SQL),
    (G.missing_season_slices, G.MISSING_SEASON_SLICES_SQL),
    (G.expand_career_spans, G.EXPAND_CAREER_SPANS_SQL),
    (G.observed_combinations, G.OBSERVED_COMBINATIONS_SQL),
    (G.missing_observed_pairs, G.MISSING_OBSERVED_PAIRS_SQL),
    (G.missing_team_seasons, G.MISSING_TEAM_SEASONS_SQL),
    (G.missing_player_team_seasons, G.MISSING_PLAYER_TEAM_SEASONS_SQL),
    (G.union_league_backlogs, G.UNION_LEAGUE_BACKLOGS_SQL),
    (G.prioritize_backlog, G.PRIORITIZE_BACKLOG_SQL),
    (G.sample_keys, G.SAMPLE_KEYS_SQL),
    (G.bucket_by_season, G.BUCKET_BY_SEASON_SQL),
    (G.scan_table_family, G.SCAN_TABLE_FAMILY_SQL),
    (G.derive_requests, G.DERIVE_REQUESTS_SQL),
]

# Jobs whose output order is part of the result.
ORDERED = {G.missing_keys, G.missing_entity_seasons}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = os.path.join(data_dir(), folder)
    assert_same(job(spark, root), duck(root), sql, ordered=job in ORDERED)


MORE_CASES = [
    (C.season_of, C.SEASON_OF_SQL),
    (C.season_calendar, C.SEASON_CALENDAR_SQL),
    (C.trailing_date_range, C.TRAILING_DATE_RANGE_SQL),
    (C.filter_season_range, C.FILTER_SEASON_RANGE_SQL),
    (C.filter_after_watermark, C.FILTER_AFTER_WATERMARK_SQL),
    (C.union_batches, C.UNION_BATCHES_SQL),
    (Q.parse_run_args, Q.PARSE_RUN_ARGS_SQL),
    (Q.dedupe_requests, Q.DEDUPE_REQUESTS_SQL),
    (Q.enqueue_sharded_jobs, Q.ENQUEUE_SHARDED_JOBS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_more_jobs_match_sql(spark, folder, job, sql):
    root = os.path.join(data_dir(), folder)
    assert_same(job(spark, root), duck(root), sql)


UPKEEP_CASES = [
    (U.rebuild_detail_table, U.REBUILD_DETAIL_TABLE_SQL),
    (U.season_totals_from_games, U.SEASON_TOTALS_FROM_GAMES_SQL),
    (U.plan_player_requests, U.PLAN_PLAYER_REQUESTS_SQL),
    (U.cross_reference_report, U.CROSS_REFERENCE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", UPKEEP_CASES, ids=[c[0].__name__ for c in UPKEEP_CASES])
def test_upkeep_jobs_match_sql(spark, folder, job, sql):
    root = os.path.join(data_dir(), folder)
    assert_same(job(spark, root), duck(root), sql)


PAYLOAD_CASES = [
    (P.decode_result_sets, P.DECODE_RESULT_SETS_SQL),
    (P.result_set_suffix, P.RESULT_SET_SUFFIX_SQL),
    (P.request_key, P.REQUEST_KEY_SQL),
    (P.canonical_key, P.CANONICAL_KEY_SQL),
    (P.profile_result_sets, P.PROFILE_RESULT_SETS_SQL),
    (P.validate_landed_payloads, P.VALIDATE_LANDED_PAYLOADS_SQL),
    (P.route_result_sets, P.ROUTE_RESULT_SETS_SQL),
    (P.replay_landed_responses, P.REPLAY_LANDED_RESPONSES_SQL),
    (P.stamp_lineage, P.STAMP_LINEAGE_SQL),
    (P.infer_column_types, P.INFER_COLUMN_TYPES_SQL),
    (P.check_request_context, P.CHECK_REQUEST_CONTEXT_SQL),
    (P.classify_errors, P.CLASSIFY_ERRORS_SQL),
    (P.error_class_summary, P.ERROR_CLASS_SUMMARY_SQL),
    (P.validate_requests, P.VALIDATE_REQUESTS_SQL),
    (P.complete_params, P.COMPLETE_PARAMS_SQL),
    (LJ.scan_table, LJ.SCAN_TABLE_SQL),
    (LJ.append_table, LJ.APPEND_TABLE_SQL),
    (LJ.upsert_master, LJ.UPSERT_MASTER_SQL),
    (LJ.record_failures, LJ.RECORD_FAILURES_SQL),
    (LJ.replace_slice, LJ.REPLACE_SLICE_SQL),
    (LJ.conform_schema, LJ.CONFORM_SCHEMA_SQL),
    (LJ.refresh_masters, LJ.REFRESH_MASTERS_SQL),
    (LJ.sync_per_game_endpoint, LJ.SYNC_PER_GAME_ENDPOINT_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", PAYLOAD_CASES, ids=[c[0].__name__ for c in PAYLOAD_CASES])
def test_payload_and_load_jobs_match_sql(spark, folder, job, sql):
    root = os.path.join(data_dir(), folder)
    assert_same(job(spark, root), duck(root), sql)
