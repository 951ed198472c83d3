"""Decoding landed API payloads into result sets and rows.

A payload is JSON ``{"result_sets": [{"name", "headers", "rows"}]}``. Row values are
parsed as VARIANT so that a JSON number and a JSON string stay distinguishable (type
inference needs that) while the text of every value is still available. Decoding is a
projection plus ``posexplode``: it runs inside the scan stage, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtsync.functions.columns import once
from courtsync.functions.keys import result_set_suffix

PAYLOAD_SCHEMA = ("struct<result_sets: array<struct<name: string, headers: array<string>, "
                  "rows: array<array<variant>>>>>")
# Lighter schemas for jobs that need less: whole rows as one value each (row counts,
# row positions), or no rows at all (names and headers). The parser skips what a
# schema leaves out, which is most of the cost on large payloads.
ROWS_SCHEMA = "struct<result_sets: array<struct<name: string, headers: array<string>, rows: array<variant>>>>"
HEADERS_SCHEMA = "struct<result_sets: array<struct<name: string, headers: array<string>>>>"
# Row values as text: numbers keep their decimal point, which a VARIANT value drops from 5.0.
TEXTS_SCHEMA = "struct<result_sets: array<struct<rows: array<array<string>>>>>"
_SCHEMAS = {"values": PAYLOAD_SCHEMA, "rows": ROWS_SCHEMA, "headers": HEADERS_SCHEMA, "texts": TEXTS_SCHEMA}

#: Most payload text that one task should sort and decode; decoded rows take about ten times as much memory.
TASK_BYTES = 32 << 20

OK = "ok"
FAILURE_STATUSES = ("permanent_error", "retries_exhausted", "empty")


def parsed_result_sets(payload="payload", detail: str = "values") -> Column:
    """``array<struct<name, headers, rows>>`` of a payload; NULL for NULL or unparsable text.

    ``detail`` is ``values`` (rows as arrays of values), ``rows`` (each row one value,
    enough for counts), ``headers`` (no rows) or ``texts`` (only rows, as arrays of text).
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(p, _SCHEMAS[detail])["result_sets"]


def payload_tasks(responses: DataFrame) -> int:
    """Number of tasks that get about half of ``TASK_BYTES`` of payload each."""
    total = responses.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    return max(2 * total // TASK_BYTES, responses.sparkSession.sparkContext.defaultParallelism)


def deal_payloads(responses: DataFrame) -> DataFrame:
    """``responses`` dealt by id to tasks that get about half of ``TASK_BYTES`` of payload each.

    Payloads compress well, so that one file split may hold gigabytes of them. They are measured first.
    """
    return responses.repartition(payload_tasks(responses), "response_id")


def distinct_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """One row per ``response_id``; landed copies of a response are exact duplicates.

    Projecting first keeps the dedup shuffle to the columns a job needs.
    """
    cols = ["response_id", *[c for c in columns if c != "response_id"]]
    return responses.select(*cols).dropDuplicates(["response_id"])


def value_text(v: Column) -> Column:
    """Text of a JSON value: strings as they are, numbers in plain form, NULL for null."""
    return v.cast("string")


def is_integer_value(v: Column) -> Column:
    """A JSON number written without decimal point or exponent."""
    t = F.schema_of_variant(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\([0-9]+,0\)$")


def is_number_value(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def is_boolean_value(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("BOOLEAN")


def is_null_value(v: Column) -> Column:
    return v.isNull() | (F.schema_of_variant(v) == F.lit("VOID"))


def explode_positions(df: DataFrame, array, *keep, pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per element of ``array`` with its 0-based position; rows with no elements vanish.

    Written as ``posexplode_outer`` plus a filter on the position: for a plain
    ``posexplode`` Spark infers a ``size(array) > 0`` filter and places it below the
    projection, which evaluates the (expensive) expression that builds the array a
    second time.
    """
    return df.select(*keep, F.posexplode_outer(array).alias(pos, value)).where(F.col(pos).isNotNull())


def decode_result_sets(responses: DataFrame, *carry: str, detail: str = "values") -> DataFrame:
    """One row per (response, result set): ``pos``, ``name``, ``headers``, ``rows``, ``n_cols``, ``n_rows``.

    ``carry`` names response columns to keep (``response_id`` always is). Empty result
    sets are kept so that positions stay meaningful; a response whose ``result_sets``
    is empty or missing yields nothing.
    """
    keep = ["response_id", *[c for c in carry if c != "response_id"]]
    sets = responses.select(*keep, parsed_result_sets("payload", detail).alias("_rs"))
    exploded = explode_positions(sets, F.col("_rs"), *keep, pos="pos", value="_set")
    rows = [F.col("_set.rows").alias("rows"), F.coalesce(F.size("_set.rows"), F.lit(0)).alias("n_rows")] \
        if detail != "headers" else []
    return exploded.select(
        *keep, "pos",
        F.col("_set.name").alias("name"),
        F.col("_set.headers").alias("headers"),
        F.coalesce(F.size("_set.headers"), F.lit(0)).alias("n_cols"),
        *rows,
    )


def value_of(headers: Column, values: Column, *names: str) -> Column:
    """Value (variant) of the first header among ``names`` (lower-case compare), NULL if absent."""
    low = F.transform(headers, lambda h: F.lower(h))
    found = None
    for name in names:
        idx = F.array_position(low, F.lit(name))
        v = F.when(idx > 0, F.get(values, (idx - 1).cast("int")))
        found = v if found is None else F.coalesce(found, v)
    return found


def payload_problem(payload="payload") -> Column:
    """First structural problem of a payload, NULL when it is well formed.

    ``no payload``; ``not json``; ``no result_sets`` (missing or not an array);
    ``bad set`` (an entry without a headers array or a rows array); ``width mismatch``
    (a row whose length differs from its set's header count).
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    # What is no array where one is due becomes NULL.
    shape = "array<struct<headers: array<variant>, rows: array<array<variant>>>>"

    def in_sets(sets):
        bad_set = F.exists(sets, lambda s: s["headers"].isNull() | s["rows"].isNull())
        width = F.exists(sets, lambda s: F.exists(s["rows"], lambda r: F.coalesce(F.size(r) != F.size(s["headers"]), F.lit(True))))
        return F.when(sets.isNull(), "no result_sets").when(bad_set, "bad set").when(width, "width mismatch")

    def in_document(doc):
        return F.when(doc.isNull(), "not json").otherwise(once(F.try_variant_get(doc, "$.result_sets", shape), in_sets))
    return F.when(p.isNull(), "no payload").otherwise(once(F.try_parse_json(p), in_document))


def first_nonempty_position(result_sets: Column) -> Column:
    """0-based position of the first result set with rows, NULL when there is none."""
    flags = F.transform(result_sets, lambda s: F.coalesce(F.size(s["rows"]), F.lit(0)) > 0)
    idx = F.array_position(flags, F.lit(True))
    return F.when(idx > 0, (idx - 1).cast("int"))


def table_suffix(pos) -> Column:
    """Lower-case table suffix of a result-set position: 0 -> ``a``, 26 -> ``aa``."""
    return F.lower(result_set_suffix(pos))

