"""Shaping result sets before they are stored: names, injected parameters, lineage, types.

Operators here work on the decoded result-set table (one row per response and set,
see ``sources.payloads.decode_result_sets``) with array expressions, so the per-set
logic stays inside the JVM and never collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtsync.functions.columns import clean_name
from courtsync.sources.payloads import (is_boolean_value, is_integer_value, is_null_value, is_number_value,
                                        value_text)


def inject_params(names: Column, required: Column) -> tuple[Column, Column]:
    """``(columns, added)``: each required parameter the names lack, put first under its canonical name.

    Parameters are taken in list order and each missing one goes to position 0, so
    several added names end up in reverse order; ``added`` lists them in final order.
    """
    canon = F.transform(F.coalesce(required, F.array().cast("array<string>")), lambda p: clean_name(p))
    final = F.aggregate(canon, names, lambda acc, p: F.when(p.isNull() | F.array_contains(acc, p), acc)
                        .otherwise(F.concat(F.array(p), acc)))
    added = F.slice(final, 1, F.size(final) - F.size(names))
    return final, F.when(F.size(final) > F.size(names), added).otherwise(F.array().cast("array<string>"))


def lineage_columns(headers: Column, run_ts: Column, run_id: Column, source: str = "api") -> list[Column]:
    """Collection metadata for a stored result set.

    ``data_collected_date`` is the run time unless the set already carries that column;
    ``collection_run_id`` and ``data_source`` say which run and which source landed it.
    """
    has_date = F.exists(headers, lambda h: F.lower(h) == F.lit("data_collected_date"))
    return [F.when(has_date, F.lit(None).cast("timestamp_ntz")).otherwise(run_ts).alias("data_collected_date"),
            run_id.alias("collection_run_id"), F.lit(source).alias("data_source")]


def column_type_evidence(sets: DataFrame, texts: Column | None = None) -> DataFrame:
    """Per (response, column): evidence for one storage type, computed inside each result set.

    For every header position the rows are folded with array functions (all integer,
    all numeric, all boolean, non-null count), so only one row per column and response
    leaves the map side instead of one row per value. With ``texts``, the rows as text,
    a number written ``5.0`` is no integer.
    """
    idx = F.sequence(F.lit(0), F.size("headers") - 1)

    def per_column(i):
        vals = F.transform(F.col("rows"), lambda r: F.get(r, i))
        present = F.filter(vals, lambda v: ~is_null_value(v))
        whole = F.forall(present, lambda v: is_integer_value(v))
        if texts is not None:
            whole = whole & ~F.exists(texts, lambda r: F.coalesce(F.get(r, i).rlike("[.eE]"), F.lit(False)))
        return F.struct(
            i.alias("col_pos"),
            F.lower(F.get(F.col("headers"), i)).alias("column_name"),
            F.size(present).alias("non_null"),
            whole.alias("all_int"),
            F.forall(present, lambda v: is_number_value(v)).alias("all_num"),
            F.forall(present, lambda v: is_boolean_value(v)).alias("all_bool"))

    cols = sets.where(F.size("headers") > 0) \
        .select("response_id", F.explode_outer(F.transform(idx, per_column)).alias("c")).where(F.col("c").isNotNull())
    return cols.select("response_id", "c.*")


def infer_column_types(evidence: DataFrame, string_columns: Sequence[str] = ("game_id", "gameid")) -> DataFrame:
    """One storage type per column over all landed sets: bigint, double, boolean or string.

    Id columns stay strings (leading zeros matter); a column with only nulls is a string.
    """
    agg = evidence.groupBy("column_name").agg(
        F.sum("non_null").alias("non_null"),
        F.bool_and("all_int").alias("all_int"), F.bool_and("all_num").alias("all_num"),
        F.bool_and("all_bool").alias("all_bool"),
        F.count_distinct("response_id").alias("payloads"))
    kind = (F.when(F.col("column_name").isin(*string_columns), F.lit("string"))
            .when(F.col("non_null") == 0, F.lit("string"))
            .when(F.col("all_int"), F.lit("bigint"))
            .when(F.col("all_num"), F.lit("double"))
            .when(F.col("all_bool"), F.lit("boolean"))
            .otherwise(F.lit("string")))
    return agg.select("column_name", kind.alias("spark_type"), F.col("non_null").cast("long").alias("non_null"),
                      "payloads")


def context_mismatches(headers: Column, rows: Column, expected: dict[str, Column]) -> Column:
    """Rows of a set whose named columns differ from the request's values (compared as text)."""
    def differs(r):
        cond = F.lit(False)
        for name, want in expected.items():
            idx = F.array_position(headers, F.lit(name))
            got = value_text(F.get(r, (idx - 1).cast("int")))
            cond = cond | ~got.eqNullSafe(want)
        return cond
    return F.size(F.filter(rows, differs))


def conform_players(players: DataFrame) -> DataFrame:
    """Fit fetched player rows to the declared players table with the first failing rule.

    Length limits count characters; a row that breaks none is accepted.
    """
    digits = r"\A[0-9]+\z"
    out = players.select(
        F.col("personid").cast("string").alias("playerid"),
        F.col("display_first_last").alias("playername"),
        F.col("school").alias("college"), "country", "birthdate", "position", "height", "weight",
        F.when(F.col("draft_year").rlike(digits), F.col("draft_year").try_cast("int")).alias("draftyear"),
        F.col("league_id").alias("league"),
        (F.col("rosterstatus") == 1).alias("isactive"))
    n = F.char_length
    reason = (F.when(F.col("playername").isNull(), F.lit("playername null"))
              .when(n("playername") > 200, F.lit("playername too long"))
              .when(n("college") > 200, F.lit("college too long"))
              .when(n("country") > 100, F.lit("country too long"))
              .when(n("birthdate") > 50, F.lit("birthdate too long"))
              .when((n("position") > 20) | (n("height") > 20) | (n("weight") > 20), F.lit("field too long")))
    return out.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .select("playerid", "playername", "college", "country", "birthdate", "position", "height", "weight",
                "draftyear", "league", "isactive", "accepted", "reason")

