"""Loads are safe to repeat: second syncs store nothing new, merges are idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtsync.operators.merge import merge_failures, upsert
from courtsync.plans.requests import request_backlog
from courtsync.sources import storage

from .conftest import data_dir, rows_of_spark


def test_upsert_is_idempotent_and_later_null_wins(spark):
    # Made-up rows for the test: key 1 stored as x; the batch has y, then NULL later.
    batch = spark.createDataFrame(
        [(1, "x", "2024-01-01 00:00:00"), (1, "y", "2024-02-01 00:00:00"), (1, None, "2024-03-01 00:00:00"),
         (None, "z", "2024-03-01 00:00:00")], "k long, v string, t string") \
        .withColumn("t", F.col("t").cast("timestamp_ntz"))
    merged, rejected = upsert(None, batch, ["k"], ["v"], "t")
    row = merged.first()
    assert row["v"] is None and str(row["created_at"]) == "2024-01-01 00:00:00" and rejected.count() == 1
    again, _ = upsert(merged, batch, ["k"], ["v"], "t")
    assert rows_of_spark(again) == rows_of_spark(merged)
    self_merge, _ = upsert(merged, merged.withColumnRenamed("updated_at", "t").drop("created_at"), ["k"], ["v"], "t")
    assert rows_of_spark(self_merge.select("k", "v", "updated_at")) == rows_of_spark(merged.select("k", "v", "updated_at"))


def test_ledger_keeps_newest_and_cuts_message(spark):
    # Made-up ledger entries for the test.
    old = spark.createDataFrame([("mhl_boxbasicv3", "game_id", "0022400001", "old", "2024-01-01 00:00:00")],
                                "endpoint_prefix string, id_column string, id_value string, error_message string, "
                                "failed_at string").withColumn("failed_at", F.col("failed_at").cast("timestamp_ntz"))
    new = spark.createDataFrame([("mhl_boxbasicv3", "game_id", "0022400001", "e" * 600, "2024-02-01 00:00:00", 5)],
                                "endpoint_prefix string, id_column string, id_value string, error_message string, "
                                "failed_at string, response_id long") \
        .withColumn("failed_at", F.col("failed_at").cast("timestamp_ntz"))
    merged = merge_failures(old, new)
    row = merged.first()
    assert merged.count() == 1 and len(row["error_message"]) == 500 and str(row["failed_at"]) == "2024-02-01 00:00:00"
    assert rows_of_spark(merge_failures(merged, new)) == rows_of_spark(merged)


def test_watermark_lookback_takes_late_rows_again(spark):
    import datetime as dt

    # Made-up game dates for the test, one unparsable.
    from courtsync.operators.filters import after_watermark
    batch = spark.createDataFrame([("01", "2025-01-10"), ("01", "2025-01-09"), ("01", "bad"), ("11", None)],
                                  "league_id string, gamedate string")
    marks = spark.createDataFrame([("01", dt.date(2025, 1, 9))], "league_id string, mark date")
    strict = {tuple(r) for r in after_watermark(batch, marks, "league_id", "gamedate").collect()}
    assert strict == {("01", "2025-01-10"), ("11", None)}
    late = {tuple(r) for r in after_watermark(batch, marks, "league_id", "gamedate", lookback_days=1).collect()}
    assert late == {("01", "2025-01-10"), ("01", "2025-01-09"), ("11", None)}


def test_backlog_season_bounds_and_ledger_exclusion(spark):
    root = os.path.join(data_dir(), "sf0.01")
    bounded = request_backlog(spark, root, ["teamrosterlist", "boxbasicv3"], since="2019-20", until="2020-21")
    years = {r["request_key"].split("_")[1][:4] for r in bounded.where("endpoint = 'teamrosterlist'").collect()}
    assert years == {"2019", "2020"}
    assert bounded.where("endpoint = 'boxbasicv3'").count() == \
        request_backlog(spark, root, ["boxbasicv3"]).count()
    all_games = {r["request_key"] for r in request_backlog(spark, root, ["boxbasicv3"]).collect()}
    kept = {r["request_key"] for r in request_backlog(spark, root, ["boxbasicv3"], exclude_failed=True).collect()}
    failed = {r[0] for r in spark.read.parquet(os.path.join(root, "failed_ids.parquet"))
              .where("endpoint_prefix LIKE '%_boxbasicv3'").select("id_value").collect()}
    assert kept == all_games - failed


def test_queue_decisions_are_counted(spark):
    from courtsync.plans import queue_jobs
    root = os.path.join(data_dir(), "odd")
    wh = storage.warehouse_for(spark, root)
    decisions = queue_jobs.dedupe_requests(spark, root)
    counts = storage.read_current(spark, f"{wh}/submission_counts")
    assert counts.agg(F.sum("added")).first()[0] == decisions.where("added").count()
    assert counts.agg(F.sum("skipped")).first()[0] == decisions.where("NOT added").count()
    kept = queue_jobs.enqueue_sharded_jobs(spark, root)
    row = storage.read_current(spark, f"{wh}/sharded_job_counts").first()
    assert row["added"] == kept.count()
    log = spark.read.parquet(f"{wh}/job_queue")
    last = spark.read.parquet(os.path.join(root, "job_queue.parquet")).agg(F.max("id")).first()[0]
    ids = [r["id"] for r in log.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > last and log.where("created_at IS NULL OR status != 'pending'").count() == 0
    wanted = decisions.where("added").join(spark.read.parquet(os.path.join(root, "job_submissions.parquet")).drop("batch_id"), "submission_id") \
        .select("endpoint_name", "extra_args").unionByName(kept.select("endpoint_name", "extra_args")).distinct()
    assert rows_of_spark(log.select("endpoint_name", "extra_args")) == rows_of_spark(wanted)


def test_backlog_keeps_a_players_second_team(spark):
    from courtsync.plans.gap_jobs import missing_player_team_seasons
    root = os.path.join(data_dir(), "sf0.01")
    endpoints = [r["endpoint"] for r in spark.read.parquet(os.path.join(root, "endpoint_specs.parquet"))
                 .where("combination_type = 'player_team_season'").collect()]
    backlog = request_backlog(spark, root, endpoints[:1])
    assert backlog.select("params.player_id", "params.team_id", "request_key").distinct().count() >= \
        missing_player_team_seasons(spark, root).distinct().count()
