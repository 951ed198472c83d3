"""Naming unlabelled result sets of a response.

Some responses arrive with result sets that carry no name. The sets of one response
are named together, greedily, in four passes that share the names already used:

1. column count: a set whose column count matches exactly one declared set;
2. content: a non-empty set with a ``GROUP_VALUE`` column whose values contain a hint;
3. row count: 1 row is the overall set, 2 rows the halves, 4 rows the quarters;
4. the remaining declared names in declared order, else ``dataframe_{i}``.

Names are lower-cased. The state of the passes lives in one array per response, so
the whole naming is a projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtsync.functions.columns import once

# Dashboard set names and the GROUP_VALUE texts that identify them, in matching order.
CONTENT_HINTS = (
    ("OverallPlayerDashboard", ("Overall",)),
    ("ByHalfPlayerDashboard", ("1st Half", "2nd Half")),
    ("ByPeriodPlayerDashboard", ("1st Quarter", "2nd Quarter", "3rd Quarter", "4th Quarter")),
    ("ByScoreMarginPlayerDashboard", ("Behind", "Ahead", "Tied")),
    ("ByActualMarginPlayerDashboard", ("Lost", "Won")),
)
# Row counts that identify a dashboard set.
ROW_COUNT_HINTS = ((1, "OverallPlayerDashboard"), (2, "ByHalfPlayerDashboard"), (4, "ByPeriodPlayerDashboard"))


def _fold(n: Column, init: Column, step) -> Column:
    return F.aggregate(F.sequence(F.lit(0), n - 1), init, step)


def _assign(acc: Column, i: Column, name: Column) -> Column:
    """Give set ``i`` the name ``name`` (no-op for NULL), recording it as used."""
    def given(name: Column) -> Column:
        names = F.transform(acc["names"], lambda x, j: F.when((j == i) & name.isNotNull(), name).otherwise(x))
        used = F.when(name.isNotNull(), F.concat(acc["used"], F.array(name))).otherwise(acc["used"])
        return F.struct(names.alias("names"), used.alias("used"))
    return once(name, given)


def name_result_sets(sets: Column, declared: Column) -> Column:
    """Names for the result sets of one response.

    ``sets`` is ``array<struct<n_cols int, n_rows int, group_values string>>`` in payload
    order (``group_values`` is the space-joined distinct ``GROUP_VALUE`` texts, NULL when
    the set has no such column); ``declared`` is ``array<struct<name string, n_cols int>>``
    in declared order, NULL when the endpoint declares nothing (then every set is
    ``dataframe_{i}``).
    """
    n = F.size(sets)
    init = F.struct(F.array_repeat(F.lit(None).cast("string"), n).alias("names"),
                    F.array().cast("array<string>").alias("used"))

    def free(acc, name):
        return ~F.array_contains(acc["used"], name)

    def by_columns(acc, i):
        s = F.get(sets, i)
        matches = F.filter(declared, lambda d: d["n_cols"] == s["n_cols"])
        name = F.when((F.size(matches) == 1) & free(acc, F.get(matches, 0)["name"]), F.get(matches, 0)["name"])
        return _assign(acc, i, name)

    def by_content(acc, i):
        s = F.get(sets, i)
        todo = F.get(acc["names"], i).isNull() & (s["n_rows"] > 0) & s["group_values"].isNotNull()
        name = None
        for hint, values in reversed(CONTENT_HINTS):
            hit = F.lit(False)
            for v in values:
                hit = hit | s["group_values"].contains(v)
            cand = F.when(hit & free(acc, F.lit(hint)), F.lit(hint))
            name = cand if name is None else F.coalesce(cand, name)
        return _assign(acc, i, F.when(todo, name))

    def by_rows(acc, i):
        s = F.get(sets, i)
        todo = F.get(acc["names"], i).isNull() & (s["n_rows"] > 0)
        name = F.lit(None).cast("string")
        for rows, hint in reversed(ROW_COUNT_HINTS):
            name = F.when((s["n_rows"] == rows) & free(acc, F.lit(hint)), F.lit(hint)).otherwise(name)
        return _assign(acc, i, F.when(todo, name))

    def leftovers(acc, i):
        todo = F.get(acc["names"], i).isNull()
        left = F.filter(F.transform(declared, lambda d: d["name"]), lambda x: free(acc, x))
        name = F.coalesce(F.get(left, 0), F.concat(F.lit("dataframe_"), i.cast("string")))
        return _assign(acc, i, F.when(todo, name))

    state = init
    for step in (by_columns, by_content, by_rows, leftovers):
        state = _fold(n, state, step)
    fallback = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.concat(F.lit("dataframe_"), i.cast("string")))
    named = F.transform(state["names"], lambda x: F.lower(x))
    return F.when(n == 0, F.array().cast("array<string>")).when(declared.isNull(), fallback).otherwise(named)
