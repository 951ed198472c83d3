"""Keyed merges: latest row per key, master upserts and the failure ledger.

"Latest per key" is an aggregate, ``max(struct(order..., values...))``, not a window:
it is computed partially on each map task before the shuffle, so a key holding a third
of all rows still sends only one partial row per task. It is also deterministic:
ties on the ordering columns are broken by the values themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key with the ``values`` of its greatest ``order`` tuple.

    ``order`` entries may be column names or aliased expressions; they are compared left
    to right, then the values break remaining ties.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)],
                      *[F.col(v).alias(v) for v in values])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"), *extra_aggs)
    extra_names = [c for c in agg.columns if c not in (*keys, "_latest")]
    return agg.select(*keys, *[F.col("_latest")[v].alias(v) for v in values], *extra_names)


def upsert(existing: DataFrame | None, batch: DataFrame, keys: Sequence[str], values: Sequence[str],
           time_col: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` into ``existing`` on ``keys``; returns ``(merged, rejected)``.

    Rows with a NULL key column are rejected. Per key, non-key values come from the row
    with the latest ``time_col`` (a later NULL overwrites an earlier value),
    ``created_at`` is the earliest time seen and ``updated_at`` the latest. The merge is
    idempotent: merging the same batch again, or merging the output into itself,
    changes nothing.
    """
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    rejected = batch.where(null_key)
    incoming = batch.where(~null_key).select(
        *keys, *values, F.col(time_col).alias("created_at"), F.col(time_col).alias("updated_at"))
    rows = incoming if existing is None else \
        existing.select(*keys, *values, "created_at", "updated_at").unionByName(incoming)
    merged = latest_per_key(rows, keys, ["updated_at"], values,
                            extra_aggs=[F.min("created_at").alias("created_at"),
                                        F.max("updated_at").alias("updated_at")])
    return merged, rejected


LEDGER_KEY = ["endpoint_prefix", "id_column", "id_value"]


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Stored ledger rows in merge form: ``_new`` = 0 (stored), ``_rid`` = NULL."""
    return ledger.select(*LEDGER_KEY, "error_message", "failed_at",
                         F.lit(0).alias("_new"), F.lit(None).cast("long").alias("_rid"))


def merge_ledger_state(state: DataFrame, new_failures: DataFrame) -> DataFrame:
    """Merge new failures into ledger state, keeping the ordering columns ``_new`` and ``_rid``.

    Keeping them makes the merge associative and commutative: merging batches one at a
    time, in any order, gives the same ledger as merging them all at once. That is what
    lets a stream keep the ledger current batch by batch.
    """
    new = new_failures.select(*LEDGER_KEY, "error_message", "failed_at",
                              F.lit(1).alias("_new"), F.col("response_id").alias("_rid"))
    rows = state.select(*LEDGER_KEY, "error_message", "failed_at", "_new", "_rid").unionByName(new)
    return latest_per_key(rows, LEDGER_KEY, ["failed_at", "_new", "_rid"],
                          ["error_message", "failed_at", "_new", "_rid"])


def finish_ledger(state: DataFrame, max_message: int = 500) -> DataFrame:
    """Ledger rows from merge state, messages cut to ``max_message`` characters."""
    return state.select(*LEDGER_KEY, F.substring("error_message", 1, max_message).alias("error_message"),
                        "failed_at")


def merge_failures(ledger: DataFrame, new_failures: DataFrame, max_message: int = 500) -> DataFrame:
    """The failure ledger after adding ``new_failures``, one row per key.

    Both inputs have ``endpoint_prefix, id_column, id_value, error_message, failed_at``;
    new failures also carry ``response_id``. Per key the entry with the latest time
    wins; on a tie a new failure beats a stored one, then the greatest response id.
    Messages are cut to ``max_message`` characters. Re-merging the same input changes
    nothing, because the winner is a pure function of the union.
    """
    return finish_ledger(merge_ledger_state(ledger_state(ledger), new_failures), max_message)
