"""SparkSession defaults for running the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "courtsync",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume.

    AQE is on so that shuffle partitions are coalesced and skewed joins are split at
    run time; the session clock is UTC so that naive timestamps print as stored.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def settings_for_input(input_bytes: int, partition_bytes: int = 256 << 20, min_partitions: int = 200) -> dict:
    """Session settings sized to the input: shuffle partitions near ``input_bytes / partition_bytes``.

    Scans split files at ``partition_bytes``; shuffles start with enough partitions that
    none has to hold more than that, and AQE coalesces small ones and splits skewed ones
    at run time. For 100 TB with 256 MB partitions this gives about 400,000 initial
    shuffle partitions.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    size = str(partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
    }
