"""The job log as data: which work to add, which to skip, and what logged jobs asked for.

Scheduling itself (claiming, locking, worker loops) is not part of this library; these
jobs only decide, as DataFrame operations, which rows to append to the job log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.functions.keys import run_arg
from courtsync.functions.seasons import two_year_label
from courtsync.sources import storage
from courtsync.sources.tables import Tables

OPEN_STATUSES = ("pending", "running")
SHARD_FIRST_YEAR = 1996
SHARD_LAST_YEAR = 2024


def parse_run_args(spark: SparkSession, root: str) -> DataFrame:
    """Season bounds of each logged job read from its argument text, ``...`` for a missing bound."""
    q = Tables(spark, root).job_queue
    since = run_arg(F.col("extra_args"), "--since-season")
    until = run_arg(F.col("extra_args"), "--until-season")
    return q.select("id", since.alias("since_season"), until.alias("until_season"),
                    F.concat(since, F.lit(" to "), until).alias("span"))


PARSE_RUN_ARGS_SQL = """
SELECT id,
  coalesce(nullif(regexp_extract(extra_args, '(?:^|\\s)--since-season (\\S+)', 1), ''), '...') AS since_season,
  coalesce(nullif(regexp_extract(extra_args, '(?:^|\\s)--until-season (\\S+)', 1), ''), '...') AS until_season,
  coalesce(nullif(regexp_extract(extra_args, '(?:^|\\s)--since-season (\\S+)', 1), ''), '...') || ' to ' ||
  coalesce(nullif(regexp_extract(extra_args, '(?:^|\\s)--until-season (\\S+)', 1), ''), '...') AS span
FROM job_queue
"""


def open_work(job_log: DataFrame) -> DataFrame:
    """Distinct (endpoint_name, extra_args) of pending or running jobs."""
    return job_log.where(F.col("status").isin(*OPEN_STATUSES)).select("endpoint_name", "extra_args").distinct()


def decide_submissions(submissions: DataFrame, job_log: DataFrame) -> DataFrame:
    """``added`` for each submission: the first of its (endpoint, arguments) in batch then
    submission order, unless that work is already open. Completed or failed jobs never block.

    Because an added submission becomes open work, only the first submission of a key can
    be added; it is found with an aggregate (``min`` of (batch, submission)), so a key
    repeated across a huge batch never lands in one task.
    """
    key = ["endpoint_name", "extra_args"]
    first = submissions.groupBy(*key).agg(F.min(F.struct("batch_id", "submission_id")).alias("_first"))
    first = first.join(open_work(job_log), key, "left_anti") \
        .select(F.col("_first.submission_id").alias("submission_id"), F.lit(True).alias("_added"))
    decided = submissions.join(first, "submission_id", "left")
    return decided.select("submission_id", "batch_id", F.coalesce("_added", F.lit(False)).alias("added"),
                          "endpoint_name", "extra_args", "submitted_at")


def batch_counts(decisions: DataFrame) -> DataFrame:
    """Added and skipped submissions per batch."""
    return decisions.groupBy("batch_id").agg(F.count_if("added").alias("added"),
                                             F.count_if(~F.col("added")).alias("skipped"))


def append_pending(t: Tables, jobs: DataFrame, job_log_path: str, created: Column) -> None:
    """Append ``jobs`` (endpoint_name, extra_args) to the job log as pending rows.

    Work already in the log is not added again. Ids are unique and lie above the largest
    id of the stored job log and of the rows added since, without a global sort.
    """
    spark = jobs.sparkSession
    base = t.job_queue.agg(F.max("id")).first()[0] or 0
    if storage.exists(spark, job_log_path):
        base = max(base, spark.read.parquet(job_log_path).agg(F.max("id")).first()[0] or 0)
    log_cols = {
        "id": F.lit(base + 1) + F.monotonically_increasing_id(),
        "endpoint_name": F.col("endpoint_name"),
        "status": F.lit("pending"),
        "worker_ip": F.lit(None).cast("string"),
        "extra_args": F.col("extra_args"),
        "started_at": F.lit(None).cast("timestamp_ntz"),
        "completed_at": F.lit(None).cast("timestamp_ntz"),
        "error_message": F.lit(None).cast("string"),
        "created_at": created,
    }
    storage.append_new(jobs.select(*[c.alias(n) for n, c in log_cols.items()]), job_log_path, ["endpoint_name", "extra_args"])


def dedupe_requests(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Which submitted jobs are added to the queue: repeats of open work or of earlier
    submissions are skipped. Added submissions are appended to the job log as pending,
    and the numbers added and skipped per batch are recorded."""
    t = Tables(spark, root)
    decisions = decide_submissions(t.job_submissions, t.job_queue)
    if write:
        wh = storage.warehouse_for(spark, root)
        append_pending(t, decisions.where("added"), f"{wh}/job_queue", F.col("submitted_at"))
        storage.write_version(batch_counts(decisions), f"{wh}/submission_counts")
    return decisions.select("submission_id", "batch_id", "added")


DEDUPE_REQUESTS_SQL = """
WITH o AS (SELECT DISTINCT endpoint_name, extra_args FROM job_queue WHERE status IN ('pending', 'running')),
f AS (SELECT endpoint_name, extra_args, arg_min(submission_id, (batch_id, submission_id)) AS sid
      FROM job_submissions GROUP BY endpoint_name, extra_args)
SELECT s.submission_id, s.batch_id,
  (s.submission_id IN (SELECT sid FROM f WHERE NOT EXISTS (
     SELECT 1 FROM o WHERE o.endpoint_name = f.endpoint_name AND o.extra_args = f.extra_args))) AS added
FROM job_submissions s
"""


def sharded_candidates(specs: DataFrame, first_year: int = SHARD_FIRST_YEAR,
                       last_year: int = SHARD_LAST_YEAR) -> DataFrame:
    """Season-range jobs for every current endpoint with a shard count.

    ``n`` shards split the window into contiguous ranges of ``ceil(years / n)``; the last
    range may be shorter and there may be fewer ranges than shards.
    """
    years = last_year - first_year + 1
    n = F.col("shard_count")
    chunk = F.ceil(F.lit(years) / n).cast("int")
    ranges = F.ceil(F.lit(years) / chunk).cast("int")
    current = specs.where(F.col("latest_version") & n.isNotNull() & (n > 0))
    exploded = current.select("endpoint", chunk.alias("_chunk"),
                              F.explode(F.sequence(F.lit(0), ranges - 1)).alias("_i"))
    a = F.lit(first_year) + F.col("_i") * F.col("_chunk")
    b = F.least(a + F.col("_chunk") - 1, F.lit(last_year))
    since, until = two_year_label(a), two_year_label(b)
    return exploded.select(F.col("endpoint").alias("endpoint_name"),
                           F.concat(F.lit("--since-season "), since, F.lit(" --until-season "), until)
                           .alias("extra_args"),
                           since.alias("since_season"), until.alias("until_season"),
                           (F.col("_i") + 1).cast("int").alias("shard"))


def enqueue_sharded_jobs(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Season-range jobs for every sharded current endpoint, minus work already pending or running.

    Kept jobs are appended to the job log as pending, and the numbers added and skipped
    are recorded.
    """
    t = Tables(spark, root)
    candidates = sharded_candidates(t.endpoint_specs)
    open_keys = open_work(t.job_queue).withColumn("_open", F.lit(True))
    decided = candidates.join(open_keys, ["endpoint_name", "extra_args"], "left")
    kept = decided.where(F.col("_open").isNull()).drop("_open")
    if write:
        wh = storage.warehouse_for(spark, root)
        append_pending(t, kept, f"{wh}/job_queue", F.localtimestamp())
        counts = decided.agg(F.count_if(F.col("_open").isNull()).alias("added"),
                             F.count_if(F.col("_open")).alias("skipped"))
        storage.write_version(counts, f"{wh}/sharded_job_counts")
    return kept


ENQUEUE_SHARDED_JOBS_SQL = """
WITH s AS (SELECT endpoint, CAST(ceil(29.0 / shard_count) AS INTEGER) AS chunk FROM endpoint_specs
           WHERE latest_version AND shard_count IS NOT NULL AND shard_count > 0),
c AS (SELECT endpoint AS endpoint_name, 1996 + i * chunk AS a, least(1996 + i * chunk + chunk - 1, 2024) AS b, (i + 1)::INT AS shard
      FROM s, LATERAL (SELECT unnest(range(0, CAST(ceil(29.0 / chunk) AS INTEGER))) AS i)),
l AS (SELECT *, a || '-' || lpad(CAST((a + 1) % 100 AS VARCHAR), 2, '0') AS since_season,
        b || '-' || lpad(CAST((b + 1) % 100 AS VARCHAR), 2, '0') AS until_season FROM c)
SELECT endpoint_name, '--since-season ' || since_season || ' --until-season ' || until_season AS extra_args,
  since_season, until_season, shard
FROM l WHERE NOT EXISTS (SELECT 1 FROM job_queue q WHERE q.status IN ('pending', 'running')
  AND q.endpoint_name = l.endpoint_name AND q.extra_args = '--since-season ' || since_season || ' --until-season ' || until_season)
"""
