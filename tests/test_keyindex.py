"""Appends that compare a batch with an index of stored keys, on rows made up for the tests."""

import datetime as dt

import pytest

from velomart.sinks import keyindex
from velomart.sinks.files import append_days, append_new_keys
from velomart.sinks.keyindex import KeyIndex
from velomart.sinks.stored import read_table

ROW = "ride_id string, value int, dt date"


def rows(spark, *found):
    return spark.createDataFrame([(ride, value, dt.date(2024, 1, day)) for ride, value, day in found], ROW)


def append(spark, path, *found):
    batch = rows(spark, *found)
    append_new_keys(spark, batch, path, ["ride_id"], "dt", prune_by_partition=False, schema=batch.schema)


def stored(spark, path):
    return sorted(((r.ride_id, r.value, r.dt.day) for r in spark.read.schema(ROW).parquet(path).collect()), key=str)


@pytest.fixture()
def path(scratch):
    return f"{scratch}/silver trips"  # blanks are escaped in file names


def test_resends_on_other_days_lose(spark, path):
    append(spark, path, ("a", 1, 1), ("b", 1, 1), (None, 1, 1))
    append(spark, path, ("a", 2, 2), ("c", 2, 2), (None, 2, 2))
    append(spark, path, ("b", 3, 3), ("c", 3, 1), ("d", 3, 3))
    assert stored(spark, path) == sorted([("a", 1, 1), ("b", 1, 1), (None, 1, 1), ("c", 2, 2), ("d", 3, 3)], key=str)


def test_rows_that_the_index_missed_are_taken_in(spark, path):
    append(spark, path, ("a", 1, 1))
    append(spark, path, ("b", 1, 1))
    append_days(rows(spark, ("c", 1, 1)), path)  # as if a run had ended right after its write
    append(spark, path, ("a", 2, 2), ("b", 2, 2), ("c", 2, 2))
    assert stored(spark, path) == [("a", 1, 1), ("b", 1, 1), ("c", 1, 1)]


def test_an_index_that_lost_its_list_of_files_still_works(spark, path, monkeypatch):
    append(spark, path, ("a", 1, 1))
    index = KeyIndex(spark, path, "ride_id", 4)
    table = read_table(spark, path)
    create = spark.createDataFrame
    monkeypatch.setattr(spark, "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
    with pytest.raises(RuntimeError, match="lost"):
        index.new_rows(table, table)
    monkeypatch.setattr(spark, "createDataFrame", create)
    assert index.new_rows(rows(spark, ("a", 2, 2), ("b", 2, 2)), table).select("ride_id").collect() == [("b",)]


def test_only_the_batch_is_shuffled(spark, path):
    append(spark, path, *((str(i), i, 1) for i in range(100)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = KeyIndex(spark, path, "ride_id").new_rows(rows(spark, ("5", 0, 2), ("x", 0, 2)), read_table(spark, path))
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert [r.ride_id for r in fresh.collect()] == ["x"]


def test_another_number_of_buckets_starts_a_new_index(spark, path, monkeypatch):
    append(spark, path, ("a", 1, 1), ("b", 1, 1))
    append(spark, path, ("a", 2, 2), ("c", 2, 2))
    monkeypatch.setattr(keyindex, "BUCKETS", 3)
    append(spark, path, ("a", 3, 3), ("b", 3, 3), ("c", 3, 3), ("d", 3, 3))
    assert stored(spark, path) == [("a", 1, 1), ("b", 1, 1), ("c", 2, 2), ("d", 3, 3)]
