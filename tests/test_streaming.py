"""Streams over landed files: any split and arrival order, restarts, and late rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F


def _land(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in ``folder`` in a shuffled order (the arrival order)."""
    split = df.withColumn("_part", (F.abs(F.xxhash64(F.col(df.columns[0]), F.lit(seed))) % parts).cast("int"))
    for p in range(parts):
        split.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_a_batch_that_is_run_again_counts_once(spark):
    from courtsync.sources import storage
    table = os.path.join(tempfile.mkdtemp(prefix="batches-"), "totals")
    add = lambda base, batch: (batch if base is None else base.unionByName(batch)).agg(F.sum("id").alias("id"))
    total = lambda: storage.read_current(spark, table).first()["id"]
    write = storage.merge_batches(table, add)
    write(spark.range(3), 0)
    os.makedirs(f"{table}/version=2")  # a batch that a stop left half-written
    assert total() == 3
    for _ in range(2):
        write(spark.range(5), 1)
        assert total() == 13
    # After a restart the last batch may run again, too; later ones go on from it.
    write = storage.merge_batches(table, add)
    for batch in (1, 2, 3, 4):
        write(spark.range(5), batch)
    assert total() == 43 and 2 <= len(storage.committed_versions(spark, table)) <= 4
