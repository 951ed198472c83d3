"""Reading input tables and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.sources.storage import shared_root
from courtsync.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The stored table ``table`` of ``folder`` with the columns it has."""
    return spark.read.parquet(table_path(folder, table))


def texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only ``id`` and ``text`` of a table (null text as empty), so other columns can't clash."""
    return df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


#: Python functions get their rows in batches of about this size, since Spark's usual 10,000 long texts
#: at once take much memory in each task, twice: in the executor and in its Python worker.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the batches of what is run meanwhile, unless the session has a bound of its own."""
    if spark.conf.get(BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    This cuts the lineage: later steps read files that survive the loss of an executor
    instead of computing the rows again.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bits that ids are hashed to before a join; 4 MB however many ids there are.
ID_BITS = 1 << 25


def likely_among(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``id`` is in ``ids``, and a few others whose ids share a hash with those.

    Before a join on ``id`` this spares most rows that have no partner the way through a
    shuffle, which counts where they carry whole texts.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)) + 1
    marked = (ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.join(F.broadcast(marked), (F.bitmap_bucket_number(place) == F.col("part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")
