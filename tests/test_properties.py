"""Properties over generated small inputs: gaps partition the universe, ranges cover each year once."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtsync.functions.keys import suffix_letters
from courtsync.operators.audit import completeness_by_group
from courtsync.operators.gaps import missing_keys, range_of_year, season_ranges

ids = st.lists(st.one_of(st.none(), st.sampled_from(["0022400001", "224000001", "0022400002", "A", ""])),
               max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(master=ids, stored=ids)
def test_present_and_missing_partition_the_master(spark, master, stored):
    m = spark.createDataFrame([(x,) for x in master], "gameid string")
    s = spark.createDataFrame([(x,) for x in stored], "gameid string")
    missing = {r[0] for r in missing_keys(m, "gameid", s, "gameid", "k").collect()}
    universe = {x for x in master if x is not None}
    present = universe & {x for x in stored if x is not None}
    assert missing | present == universe and not (missing & present)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(master=ids, stored=ids, parts=st.integers(1, 5))
def test_counts_ignore_partitioning(spark, master, stored, parts):
    m = spark.createDataFrame([(x,) for x in master if x is not None], "gameid string").distinct()
    s = spark.createDataFrame([("e", x) for x in stored if x is not None], "endpoint string, gameid string")
    one = completeness_by_group(m, s, ["e", "f"], "gameid").collect()
    many = completeness_by_group(m.repartition(parts), s.repartition(parts), ["e", "f"], "gameid").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


@given(first=st.integers(1946, 2030), span=st.integers(0, 60), shards=st.integers(1, 40))
def test_season_ranges_cover_each_year_once(first, span, shards):
    last = first + span
    ranges = season_ranges(first, last, shards)
    years = [y for _, a, b in ranges for y in range(a, b + 1)]
    assert years == list(range(first, last + 1))
    assert len(ranges) <= shards


def test_range_of_year_agrees_with_ranges(spark):
    ranges = season_ranges(1996, 2024, 4)
    df = spark.range(1990, 2030).select(F.col("id").cast("int").alias("y"))
    got = {r[0]: r[1] for r in df.select("y", range_of_year(F.col("y"), 1996, 2024, 4)).collect()}
    for shard, a, b in ranges:
        assert all(got[y] == shard for y in range(a, b + 1))
    assert got[1995] is None and got[2025] is None


@given(pos=st.integers(0, 20000))
def test_suffix_letters_round_trip(pos):
    letters = suffix_letters(pos)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    assert n - 1 == pos


row_strategy = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["x", "y", None]),
                         st.integers(0, 3))


def _frame(spark, rows):
    import datetime as dt
    base = dt.datetime(2024, 1, 1)
    data = [(k, v, base + dt.timedelta(days=d)) for k, v, d in rows]
    return spark.createDataFrame(data, "k long, v string, t timestamp_ntz")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row_strategy, max_size=10), cut=st.integers(0, 10))
def test_upsert_in_two_batches_equals_one(spark, rows, cut):
    from courtsync.operators.merge import upsert
    whole, _ = upsert(None, _frame(spark, rows), ["k"], ["v"], "t")
    first, _ = upsert(None, _frame(spark, rows[cut:]), ["k"], ["v"], "t")
    both, _ = upsert(first, _frame(spark, rows[:cut]), ["k"], ["v"], "t")
    key = ["k", "created_at", "updated_at"]
    assert sorted(map(tuple, whole.select(*key).collect())) == sorted(map(tuple, both.select(*key).collect()))
    # Values agree wherever the latest time of a key is held by one row.
    latest = {}
    for k, v, d in rows:
        if k is not None:
            latest.setdefault(k, []).append((d, v))
    for r in both.collect():
        top = max(d for d, _ in latest[r["k"]])
        winners = {v for d, v in latest[r["k"]] if d == top}
        if len(winners) == 1:
            assert r["v"] == winners.pop()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 3), st.integers(1, 6)), max_size=10),
       cut=st.integers(0, 10))
def test_ledger_merge_is_order_independent(spark, rows, cut):
    import datetime as dt

    from courtsync.operators.merge import finish_ledger, ledger_state, merge_ledger_state
    base = dt.datetime(2024, 1, 1)
    schema = ("endpoint_prefix string, id_column string, id_value string, error_message string, "
              "failed_at timestamp_ntz, response_id long")

    def frame(part):
        return spark.createDataFrame([("p", "game_id", key, f"m{rid}", base + dt.timedelta(days=d), rid)
                                      for key, d, rid in part], schema)
    empty = ledger_state(spark.createDataFrame([], schema).drop("response_id"))
    whole = finish_ledger(merge_ledger_state(empty, frame(rows)))
    split = finish_ledger(merge_ledger_state(merge_ledger_state(empty, frame(rows[cut:])), frame(rows[:cut])))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))
