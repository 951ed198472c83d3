"""Where jobs write, and how tables are versioned on plain Parquet.

Without a table format that supports MERGE, an upserted table is written as a new
version folder ``{table}/version=N`` and readers take the highest committed version
(one that has Spark's ``_SUCCESS`` marker). A half-written version is never read, so a
job that dies mid-write leaves the previous version current.

Jobs write below the shared folder named by ``spark.checkpoint.dir``. Only when it is
unset and Spark runs in local mode is a scratch folder made (and set) for the session.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    scratch = tempfile.mkdtemp(prefix="courtsync-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_for(spark: SparkSession, source_root: str) -> str:
    """A warehouse folder for the tables a job derives from ``source_root``.

    Keyed by the source so that jobs over different inputs never mix their outputs.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/warehouse-{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The current (highest committed) version of a table, or None if it has none."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table}/version={versions[-1]}")


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None, version: int | None = None) -> DataFrame:
    """Write ``df`` as the next (or the given) version of ``table`` and return that version read back.

    Reading back cuts the lineage, so a later step never recomputes the inputs.
    """
    spark = df.sparkSession
    if version is None:
        version = max(committed_versions(spark, table), default=0) + 1
    target = f"{table}/version={version}"
    # A dynamic overwrite would leave no success marker, and the version would never count as committed.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target) if not partition_by else spark.read.parquet(target)


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet.

    The anti join against what is already stored makes a restarted or repeated load
    append nothing twice. The stored files are listed when the plan is made, so the
    append never reads its own output; Spark's commit protocol makes the new files
    visible only once the write has succeeded.
    """
    spark = df.sparkSession
    shared_root(spark)
    if exists(spark, path):
        stored = spark.read.parquet(path).select(*keys).distinct()
        df = df.join(stored, keys, "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merge_batches(table: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps ``table`` current: each batch writes the version that its number names.

    ``merge`` gets the version before the batch, or None, and the batch. A batch that is run
    again after a stop starts from that same version, so nothing is counted twice. Of the
    versions written by one run, only the last two are kept.
    """
    made: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = [v for v in committed_versions(spark, table) if v <= batch_id]
        base = spark.read.parquet(f"{table}/version={before[-1]}") if before else None
        write_version(merge(base, batch), table, version=batch_id + 1)
        if batch_id + 1 not in made:
            made.append(batch_id + 1)
        if len(made) > 2:
            fs, old = _fs(spark, f"{table}/version={made.pop(0)}")
            fs.delete(old, True)
    return write


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
