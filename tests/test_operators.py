"""Generic operators on small tables built here (all rows made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wayfare.operators import chains, ids
from wayfare.operators.chains import chain_flags, repair_purpose_chain, repair_trip_times
from wayfare.operators.households import consumption_units, equivalised_income_class
from wayfare.operators.ids import dense_ids
from wayfare.operators.quality import count_checks, repeated_rows, unmatched_rows

H = 3600.0


def _chain(spark, rows):
    return spark.createDataFrame(rows, "person_id long, trip_id long, departure_time double, arrival_time double")


def _times(df):
    return [(r["trip_id"], r["departure_time"], r["arrival_time"]) for r in df.orderBy("trip_id").collect()]


def test_midnight_crossing_shifts_later_values(spark):
    # 23:00 -> 23:30, then 00:30 -> 01:00 next day
    df = _chain(spark, [(1, 0, 23 * H, 23.5 * H), (1, 1, 0.5 * H, 1 * H)])
    assert _times(repair_trip_times(df)) == [(0, 23 * H, 23.5 * H), (1, 24.5 * H, 25 * H)]


def test_crossing_inside_a_trip(spark):
    df = _chain(spark, [(1, 0, 23.5 * H, 0.25 * H), (1, 1, 1 * H, 2 * H)])
    assert _times(repair_trip_times(df)) == [(0, 23.5 * H, 24.25 * H), (1, 25 * H, 26 * H)]


def test_reversed_pair_is_swapped(spark):
    df = _chain(spark, [(1, 0, 10 * H, 9 * H)])
    assert _times(repair_trip_times(df)) == [(0, 9 * H, 10 * H)]


def test_overlap_trims_or_drops(spark):
    df = _chain(spark, [(1, 0, 8 * H, 12 * H), (1, 1, 9 * H, 11 * H), (1, 2, 11 * H, 13 * H), (1, 3, 14 * H, 15 * H)])
    assert _times(repair_trip_times(df)) == [(0, 8 * H, 12 * H), (2, 12 * H, 13 * H), (3, 14 * H, 15 * H)]


def test_missing_time_leaves_person_untouched(spark):
    df = _chain(spark, [(1, 0, 10 * H, None), (1, 1, 9 * H, 8 * H), (2, 0, 10 * H, 9 * H)])
    got = [(r["person_id"], r["trip_id"], r["departure_time"], r["arrival_time"]) for r in repair_trip_times(df).collect()]
    assert sorted(got, key=repr) == sorted([(1, 0, 10 * H, None), (1, 1, 9 * H, 8 * H), (2, 0, 9 * H, 10 * H)], key=repr)


def test_chain_flags_and_purposes(spark):
    df = spark.createDataFrame(
        [(1, 0, 8 * H, 9 * H, "home", "work"), (1, 1, 17 * H, 18 * H, "shop", "home"), (2, 2, 10 * H, 11 * H, "home", "shop")],
        "person_id long, trip_id long, departure_time double, arrival_time double, "
        "preceding_purpose string, following_purpose string",
    )
    out = {r["trip_id"]: r for r in repair_purpose_chain(chain_flags(df)).collect()}
    assert (out[0]["is_first_trip"], out[0]["is_last_trip"]) == (True, False)
    assert (out[1]["is_first_trip"], out[1]["is_last_trip"]) == (False, True)
    assert (out[2]["is_first_trip"], out[2]["is_last_trip"]) == (True, True)
    assert out[0]["activity_duration"] == 8 * H and out[1]["activity_duration"] is None
    assert out[0]["trip_duration"] == H
    assert out[1]["preceding_purpose"] == "work" and out[0]["preceding_purpose"] == "home"


def test_consumption_units(spark):
    persons = spark.createDataFrame(
        [(1, 40), (1, 38), (1, 10), (2, None), (2, None), (3, 8), (3, 5), (4, 30)], "household_id long, age int"
    )
    got = {r[0]: r[1] for r in consumption_units(persons).collect()}
    assert got == pytest.approx({1: 1.8, 2: 1.5, 3: 1.3, 4: 1.0})


def test_equivalised_income_class_is_right_closed(spark):
    df = spark.createDataFrame([(1, 800.0, 1.0), (2, 800.01, 1.0), (3, 2e6, 1.0), (4, None, 1.5)],
                               "household_id long, household_income double, consumption_units double")
    got = {r["household_id"]: r["income_class_eq"] for r in equivalised_income_class(df).collect()}
    assert got == {1: 0, 2: 1, 3: 10, 4: None}


def test_dense_ids_are_dense_ordered_and_stable(spark):
    rows = [(k % 37, k % 5, f"x{k % 3}") for k in range(500)] + [(None, 1, "n")]
    df = spark.createDataFrame(rows, "a long, b int, c string").repartition(7)
    out = dense_ids(df, ["a", "b"], "id", start=1).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r["id"])
    keys = [(-1 if r["a"] is None else r["a"], r["b"], r["c"]) for r in ordered]
    assert keys == sorted(keys)
    again = dense_ids(df.repartition(3), ["a", "b"], "id", start=1)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == sorted((tuple(r) for r in out), key=repr)


def test_quality_counts(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "y")], "k long, v string")
    b = spark.createDataFrame([(1,), (5,)], "k long")
    checks = {r["check"]: (r["violations"], r["rows_checked"]) for r in count_checks(a, {"null_v": F.col("v").isNull()}).collect()}
    assert checks == {"null_v": (1, 4)}
    assert repeated_rows(a, "rep").first()["violations"] == 1
    assert unmatched_rows(a, b, ["k"], "orphan").first()["violations"] == 2


def test_chunked_chain_scans_match_whole_chains(spark, data_root):
    """Chains cut into 2-trip chunks give the same repair, flags and purposes as unsplit chains."""
    import os

    from wayfare.plans import survey_2010 as s10
    from wayfare.sources import tables

    folder = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001"
    linked = s10.link_levels(tables.households_2010(spark, folder), tables.persons_2010(spark, folder),
                             tables.trips_2010(spark, folder))
    trips = s10.trip_attributes(linked.trips).cache()
    small = s10.repaired_chains(trips, chunk_rows=2)
    whole = s10.repaired_chains(trips, chunk_rows=10**12)
    assert sorted((tuple(r) for r in small.collect()), key=repr) == sorted((tuple(r) for r in whole.collect()), key=repr)
    assert small.count() > 0


def test_dense_ids_split_a_hot_leading_key(spark):
    """One leading value holds 90% of the rows; numbering stays dense and spreads it over partitions."""
    rows = [(0, k) for k in range(900)] + [(k, k) for k in range(1, 101)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(4)
    out = dense_ids(df, ["a", "b"], "id")
    got = sorted((r["id"], r["a"], r["b"]) for r in out.collect())
    assert [g[0] for g in got] == list(range(1000))
    assert [(a, b) for _, a, b in got] == sorted((a, b) for a, b in rows)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the sort's range partitions visible on this small input
    try:
        parts = df.orderBy("a", "b").where(F.col("a") == 0).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(key, before)
    assert parts > 1


@pytest.mark.parametrize("most", [1 << 21, 1])
def test_rows_with_ids_equal_those_of_joins(spark, monkeypatch, most):
    monkeypatch.setattr(ids, "MOST_WORDS", most)
    rows = spark.createDataFrame([(i if i % 9 else None, str(i)) for i in [*range(300), 63, 64]], "person_id long, own string")
    some = spark.createDataFrame([(i,) for i in (1, 1, 62, 63, 64, 127, 128, 299, 5000, None)], "person_id long")
    for how, without in (("left_semi", False), ("left_anti", True)):
        want = sorted(map(tuple, rows.join(some, "person_id", how).collect()), key=repr)
        assert sorted(map(tuple, ids.rows_with_ids(rows, some, "person_id", without).collect()), key=repr) == want
        assert ids.rows_with_ids(rows, some.limit(0), "person_id", without).count() == (len(rows.collect()) if without else 0)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_chain_scans_share_one_shuffle_of_the_trips(spark):
    trips = spark.range(50).selectExpr("id as trip_id", "id % 7 as person_id", "double(id) as departure_time", "id + 1d as arrival_time", "'home' as preceding_purpose", "'work' as following_purpose")
    apart = chains.chain_flags_and_purposes(repair_trip_times(trips))
    assert _plan(chains.repaired_chains(trips)).count("Exchange") < _plan(apart).count("Exchange")
