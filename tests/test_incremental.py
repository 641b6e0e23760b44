"""Upserts, cursor exports, keyed appends, day replacement and their reruns.

Every station, ride, document and reading below is made up for the test.
"""

import datetime as dt
import re
import time

import pytest

from velomart import schemas
from velomart.operators.keyed import new_keys_only, upsert
from velomart.plans import incremental, silver
from velomart.sinks.files import append_new_keys, replace_days
from velomart.sinks.stored import read_or_empty

RUN_AT = dt.datetime(2024, 5, 1, 12, 0)


def registry(spark, rows):
    return spark.createDataFrame(rows, schemas.STATION_REGISTRY)


def feed_doc(spark, name, region, last_updated, stations):
    return spark.createDataFrame([(name, region, last_updated, 3600, {"stations": stations})],
                                 schemas.STATION_DOCUMENT)


def st(sid, name="N", cap=10):
    return {"station_id": sid, "name": name, "lat": 40.5, "lon": -74.0, "capacity": cap}


def test_upsert_replaces_and_inserts(spark):
    old = dt.datetime(2024, 1, 1)
    target = registry(spark, [("a", "A", 1.0, 1.0, 1, old), ("b", "B", 1.0, 1.0, 1, old)])
    feed = registry(spark, [("b", "B2", 2.0, 2.0, 2, RUN_AT), ("c", "C", 3.0, 3.0, 3, RUN_AT)])
    got = {r["station_id"]: (r["name"], r["updated_at"]) for r in upsert(target, feed, "station_id").collect()}
    assert got == {"a": ("A", old), "b": ("B2", RUN_AT), "c": ("C", RUN_AT)}


def test_sync_applies_newest_valid_document_only(spark):
    old = dt.datetime(2024, 1, 1)
    target = registry(spark, [("a", "A", 1.0, 1.0, 1, old), ("b", "B", 1.0, 1.0, 1, old)])
    docs = feed_doc(spark, "station_information_r000_1.json", "r000", 100, [st("a", "old")]).unionByName(
        feed_doc(spark, "station_information_r000_2.json", "r000", 200, [st("b", "B2", 5), st("c", "C")])).unionByName(
        feed_doc(spark, "station_information_r001_2.json", "r001", 200, [st("x"), st("x")])).unionByName(
        feed_doc(spark, "station_information_r002_2.json", "r002", 200, [st("y", None)]))
    synced, rejected = incremental.sync_station_registry(target, docs, RUN_AT)
    got = {r["station_id"]: (r["name"], r["capacity"], r["updated_at"]) for r in synced.collect()}
    assert got == {"a": ("A", 1, old), "b": ("B2", 5, RUN_AT), "c": ("C", 10, RUN_AT)}
    assert sorted(r["file_name"] for r in rejected.collect()) == [
        "station_information_r001_2.json", "station_information_r002_2.json"]
    again, _ = incremental.sync_station_registry(target, docs, RUN_AT)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, synced.collect()))


def cursors_frame(spark, value):
    rows = [] if value is None else [("stations", value)]
    return spark.createDataFrame(rows, schemas.LOAD_CURSORS)


def test_extract_moves_cursor_after_write(spark, scratch):
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    reg = registry(spark, [("a", "A", 1.0, 1.0, 1, t1), ("b", " B ", 1.0, 1.0, 1, t2),
                           ("c", "C, with comma", None, 1.0, None, t3), ("d", "D", 1.0, 1.0, 1, None)])
    cursors = incremental.CursorTable(spark, f"{scratch}/cursors", seed=cursors_frame(spark, t2))
    path = incremental.extract_station_changes(spark, reg, cursors, f"{scratch}/out", RUN_AT)
    assert path.endswith("stations_20240501_120000.csv")
    rows = incremental.read_station_export(spark, path).collect()
    assert [tuple(r) for r in rows] == [("c", "C, with comma", None, 1.0, None, t3)]
    assert cursors.get("stations") == t3
    assert incremental.extract_station_changes(spark, reg, cursors, f"{scratch}/out2", RUN_AT) is None
    assert cursors.get("stations") == t3


def test_extract_without_cursor_exports_every_timed_row(spark, scratch):
    t1 = dt.datetime(2024, 1, 1)
    reg = registry(spark, [("a", " A", 1.0, 1.0, 1, t1), ("d", "D", 1.0, 1.0, 1, None)])
    cursors = incremental.CursorTable(spark, f"{scratch}/cursors", seed=cursors_frame(spark, None))
    path = incremental.extract_station_changes(spark, reg, cursors, f"{scratch}/out", RUN_AT)
    assert [(r["station_id"], r["name"]) for r in incremental.read_station_export(spark, path).collect()] == [
        ("a", " A")]
    assert cursors.get("stations") == t1


def test_empty_extract_seeds_missing_cursor_with_epoch(spark, scratch):
    reg = registry(spark, [("d", "D", 1.0, 1.0, 1, None)])
    cursors = incremental.CursorTable(spark, f"{scratch}/cursors", seed=cursors_frame(spark, None))
    assert incremental.extract_station_changes(spark, reg, cursors, f"{scratch}/out", RUN_AT) is None
    assert cursors.get("stations") == incremental.EPOCH


def test_crash_between_export_and_cursor_loses_nothing(spark, scratch, monkeypatch):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    reg = registry(spark, [("a", "A", 1.0, 1.0, 1, t1), ("b", "B", 1.0, 1.0, 1, t2)])
    cursors = incremental.CursorTable(spark, f"{scratch}/cursors", seed=cursors_frame(spark, None))

    def crash(name, value):
        raise RuntimeError("simulated crash before the cursor write")
    monkeypatch.setattr(cursors, "put", crash)
    with pytest.raises(RuntimeError):
        incremental.extract_station_changes(spark, reg, cursors, f"{scratch}/out", RUN_AT)
    monkeypatch.undo()
    path = incremental.extract_station_changes(spark, reg, cursors, f"{scratch}/retry", RUN_AT)
    assert sorted(r["station_id"] for r in incremental.read_station_export(spark, path).collect()) == ["a", "b"]
    assert cursors.get("stations") == t2


def status_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.SILVER_STATUS)


def srow(sid, hour, bikes=1, day=1):
    t = dt.datetime(2024, 1, day, hour)
    return (sid, bikes, 1, t, t, t.date())


def test_keyed_append_is_idempotent_and_null_safe(spark, scratch):
    path = f"{scratch}/status"
    keys = ["station_id", "last_updated"]
    first = status_rows(spark, [srow("a", 1), srow(None, 2)])
    append_new_keys(spark, first, path, keys, "dt", schema=schemas.SILVER_STATUS)
    batch = status_rows(spark, [srow("a", 1, bikes=9), srow(None, 2, bikes=9), srow("b", 3, day=2)])
    append_new_keys(spark, batch, path, keys, "dt", schema=schemas.SILVER_STATUS)
    append_new_keys(spark, batch, path, keys, "dt", schema=schemas.SILVER_STATUS)
    got = sorted((r["station_id"] or "", r["num_bikes_available"]) for r in read_or_empty(
        spark, path, schemas.SILVER_STATUS).collect())
    assert got == [("", 1), ("a", 1), ("b", 1)]


def test_replace_days_only_touches_batch_days(spark, scratch):
    path = f"{scratch}/status"
    base = status_rows(spark, [srow("a", 1, day=1), srow("a", 1, day=2), srow("b", 2, day=2)])
    base.write.partitionBy("dt").parquet(path)
    batch = status_rows(spark, [srow("c", 5, day=2), srow("c", 5, day=3)])
    replace_days(batch, path)
    replace_days(batch, path)
    got = sorted((r["station_id"], r["dt"].day) for r in read_or_empty(spark, path, schemas.SILVER_STATUS).collect())
    assert got == [("a", 1), ("c", 2), ("c", 3)]


def test_backfill_rerun_adds_nothing(spark, scratch):
    rows = [("r1", "classic_bike", "2024-04-01 10:00:00", "2024-04-01 10:10:00", "A", "1", "B", "2",
             "1", "1", "1", "1", "member", "202404-tripdata_1.csv"),
            ("r2", "classic_bike", "2024-04-02 10:00:00", "2024-04-02 10:10:00", "A", "1", "B", "2",
             "1", "1", "1", "1", "member", "202404-tripdata_2.csv"),
            ("r3", "classic_bike", "2024-05-02 10:00:00", "2024-05-02 10:10:00", "A", "1", "B", "2",
             "1", "1", "1", "1", "member", "202405-tripdata_1.csv")]
    raw = spark.createDataFrame(rows, schemas.TRIP_RECORDS)
    path = f"{scratch}/trips"
    added = incremental.backfill_trip_month(spark, raw, "202404", path)
    assert sorted(r["ride_id"] for r in added.collect()) == ["r1", "r2"]
    assert incremental.backfill_trip_month(spark, raw, "202404", path).count() == 0
    assert read_or_empty(spark, path, schemas.SILVER_TRIPS).count() == 2


def test_trip_sample_is_least_by_start(spark):
    rows = [(f"r{i}", "classic_bike", f"2024-01-01 00:{59 - i:02d}:00", "2024-01-01 01:00:00", "A", "1", "B", "2",
             "1", "1", "1", "1", "member", "202401-tripdata_1.csv") for i in range(10)]
    trips = silver.clean_trips(spark.createDataFrame(rows, schemas.TRIP_RECORDS))
    got = [r["ride_id"] for r in incremental.trip_sample(trips, 3).collect()]
    assert sorted(got) == ["r7", "r8", "r9"]
    assert incremental.trip_sample(trips, 3).columns == incremental.TRIP_SAMPLE_COLUMNS


def test_retry_in_the_same_second_gets_a_new_file(spark, scratch, monkeypatch):
    t1 = dt.datetime(2024, 1, 1)
    reg = registry(spark, [("a", "A", 1.0, 1.0, 1, t1)])
    cursors = incremental.CursorTable(spark, f"{scratch}/cursors", seed=cursors_frame(spark, None))

    def crash(name, value):
        raise RuntimeError("simulated crash before the cursor write")
    monkeypatch.setattr(cursors, "put", crash)
    with pytest.raises(RuntimeError):
        incremental.extract_station_changes(spark, reg, cursors, f"{scratch}/out", RUN_AT)
    monkeypatch.undo()
    path = incremental.extract_station_changes(spark, reg, cursors, f"{scratch}/out", RUN_AT)
    assert path.endswith("stations_20240501_120001.csv")
    assert cursors.get("stations") == t1


def test_versioned_write_survives_a_crash_before_commit(spark, scratch, monkeypatch):
    from velomart.sinks.versioned import VersionedTable
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.createDataFrame([(1,)], "x int"))
    original = spark.createDataFrame

    def crash(*args, **kwargs):
        raise RuntimeError("simulated crash before the manifest commit")
    monkeypatch.setattr(spark, "createDataFrame", crash)
    with pytest.raises(RuntimeError):
        table.write(original([(2,)], "x int"))
    monkeypatch.undo()
    assert [r["x"] for r in table.read().collect()] == [1]
    table.write(spark.createDataFrame([(3,)], "x int"))
    assert [r["x"] for r in table.read().collect()] == [3]


def test_rows_without_a_time_are_stored_once(spark, scratch):
    # Reports made up for the test.
    rows = [("a", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)), ("a", None, None), (None, dt.datetime(2024, 1, 2), dt.date(2024, 1, 2))]
    batch = spark.createDataFrame(rows, "station_id string, last_updated timestamp, dt date")
    for _ in range(3):
        append_new_keys(spark, batch, f"{scratch}/status", ["station_id", "last_updated"], "dt", schema=batch.schema)
    assert spark.read.parquet(f"{scratch}/status").count() == 3


def test_appends_scan_only_the_days_of_the_batch(spark, scratch):
    rows = [("a", dt.datetime(2024, 1, d), dt.date(2024, 1, d)) for d in range(1, 29)]
    stored = spark.createDataFrame(rows, "station_id string, last_updated timestamp, dt date")
    stored.write.partitionBy("dt").parquet(f"{scratch}/status")
    target = spark.read.schema(stored.schema).parquet(f"{scratch}/status")
    fresh = new_keys_only(stored.where("dt = date'2024-01-05'"), target, ["station_id", "last_updated"], "dt")
    assert fresh.count() == 0
    filters = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", fresh._jdf.queryExecution().executedPlan().toString())
    assert any("2024-01-05" in f or "19727" in f for f in filters), filters


def test_instants_do_not_depend_on_the_local_zone(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        # The clocks go back in New York on 2024-11-03 at 06:00 UTC.
        times = ["2024-11-03 05:30:00.000001", "2024-11-03 06:30:00.000002"]
        registry = spark.sql(f"SELECT 's' || id AS station_id, 'n' AS name, 1D AS lat, 1D AS lon, 1 AS capacity, CAST(t AS timestamp) AS updated_at "
                             f"FROM VALUES (1, '{times[0]}'), (2, '{times[1]}') AS v(id, t)")
        cursors = incremental.CursorTable(spark, f"{scratch}/cursors")
        assert incremental.extract_station_changes(spark, registry.where("station_id = 's1'"), cursors, f"{scratch}/out")
        assert cursors.get("stations") == dt.datetime(2024, 11, 3, 5, 30, 0, 1)
        second = incremental.extract_station_changes(spark, registry, cursors, f"{scratch}/out")
        assert incremental.read_station_export(spark, second).select("station_id").collect()[0][0] == "s2"
        feed = spark.createDataFrame([("f", "r", 1, 1, ([("s9", "n", 1.0, 1.0, 1)],))], schemas.STATION_DOCUMENT)
        synced, _ = incremental.sync_station_registry(registry, feed, dt.datetime(2024, 6, 1, 12))
        assert synced.where("station_id = 's9'").selectExpr("string(updated_at)").first()[0] == "2024-06-01 12:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()
