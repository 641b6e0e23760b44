"""Registry catch-up, audits, compaction, refreshes and named marts, on rows written or stored by the tests."""

import datetime as dt
import glob
import pathlib
import random

import pytest
from pyspark.sql import functions as F

from velomart import schemas
from velomart.plans import incremental, maintenance, marts, silver
from velomart.plans.maintenance import (audit_silver_tables, catch_up_station_registry, compact_days, day_files, file_counts,
                                        merged_days, newest_day, refresh_changed_days, run_refresh_changed_days)
from velomart.session import run_folder
from velomart.sinks.days import NO_DAY, DayTable
from velomart.sinks.files import publish_table
from velomart.sources import LandedTables

EPOCH = dt.datetime(1970, 1, 1)
FEED = ("file_name string, region_id string, last_updated long, ttl int, data struct<stations: array<struct<station_id: string, "
        "name: string, lat: double, lon: double, capacity: int>>>")


def fold(registry, feed):
    """The registry after all documents, one station at a time."""
    state = {r[0]: (r[1:5], r[5]) for r in registry}
    for name, _, updated, _, data in sorted(feed, key=lambda d: (d[2] is None, d[2] or 0, d[0])):
        stations = data[0] or [] if data else []
        ids = [s[0] for s in stations]
        if updated is None or len(set(ids)) < len(ids) or None in ids or any(s[1] is None for s in stations):
            continue
        at = EPOCH + dt.timedelta(seconds=updated)
        for station, *content in stations:
            old = state.get(station)
            if old is None or (old[1] is None or at > old[1]) and old[0] != tuple(content):
                state[station] = (tuple(content), at)
    return sorted((k, *content, at) for k, (content, at) in state.items())


def test_catch_up_matches_fold(spark):
    rng = random.Random(1)
    hour = 3600
    registry = [(f"s{i}", "A", None, 1.0, rng.choice([5, None]), rng.choice([None, EPOCH + dt.timedelta(hours=rng.randrange(90))]))
                for i in range(12)]
    feed = []
    for number in range(160):
        stations = [(f"s{i}", rng.choice("AAAB"), rng.choice([None, None, 2.0]), 1.0, rng.choice([5, 5, None]))
                    for i in rng.sample(range(20), 8)]
        if rng.random() < 0.1:
            stations.append(rng.choice([stations[0], ("s9x", None, 1.0, 1.0, 1), (None, "A", 1.0, 1.0, 1)]))
        data = rng.choice([(stations,)] * 12 + [None, (None,), ([],)])
        feed.append((f"f{rng.random()}", "r", rng.choice([None] + [rng.randrange(100) * hour] * 15), 60, data))
    before = spark.createDataFrame(registry, schemas.STATION_REGISTRY)
    documents = spark.createDataFrame(feed, FEED)
    after, skipped = catch_up_station_registry(before, documents)
    assert [f.dataType for f in after.schema] == [f.dataType for f in schemas.STATION_REGISTRY] and after.columns == before.columns
    rows = after.collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == fold(registry, feed)
    again, _ = catch_up_station_registry(spark.createDataFrame(rows, schemas.STATION_REGISTRY), documents)
    assert sorted(again.collect()[i][0] for i in range(len(rows))) == sorted(r[0] for r in rows)
    assert sorted(map(tuple, again.collect()), key=lambda r: r[0]) == fold(registry, feed)
    assert skipped.where("last_updated IS NULL").count() == sum(d[2] is None for d in feed)


def test_audit_shows_lost_and_copied_rows(spark, data_root, scratch):
    t = LandedTables(spark, f"{data_root}/sf0.001")
    incremental.write_silver(spark, t, f"{scratch}/silver")
    audit = {r.feed: r for r in audit_silver_tables(spark, t, f"{scratch}/silver").collect()}
    assert sorted(audit) == ["stations", "status", "trips", "weather"] and all(r.passed for r in audit.values())
    for feed, cleaned, landed in (("trips", silver.clean_trips(t.trip_records), t.trip_records.count()),
                                  ("weather", silver.clean_weather(t.weather_current), t.weather_current.count())):
        assert (audit[feed].landed, audit[feed].stored) == (landed, cleaned.count())
        assert audit[feed].superseded == landed - audit[feed].rejected - audit[feed].stored >= 0

    # A row of weather is copied by hand, and a day of trips is left out.
    stored = spark.read.schema(schemas.SILVER_WEATHER).parquet(f"{scratch}/silver/weather")
    trips = spark.read.schema(schemas.SILVER_TRIPS).parquet(f"{scratch}/silver/trips")
    day = trips.agg({"dt": "min"}).first()[0]
    lost = trips.where(trips.dt == day).count()
    trips.where(trips.dt != day).write.partitionBy("dt").parquet(f"{scratch}/damaged/trips")
    stored.union(stored.limit(1)).write.partitionBy("dt").parquet(f"{scratch}/damaged/weather")
    audit = {r.feed: r for r in audit_silver_tables(spark, t, f"{scratch}/damaged").collect()}
    assert (audit["weather"].missing_keys, audit["weather"].repeated_keys, audit["weather"].passed) == (0, 1, False)
    assert (audit["trips"].missing_keys, audit["trips"].repeated_keys, audit["trips"].passed) == (lost, 0, False)
    assert audit["status"].stored == 0 and audit["status"].missing_keys > 0


@pytest.fixture()
def days(spark, scratch):
    table = DayTable(spark, f"{scratch}/table", spark.createDataFrame([], "k int, text string, dt date").schema)
    for turn in range(3):
        rows = [(i, "same" if i % 2 else f"{turn}", None if i % 4 == 0 else dt.date(2024, 1, 1 + i % 4)) for i in range(40)]
        table.append(spark.createDataFrame(rows, table.schema).repartition(4))
    return table


def test_compaction_keeps_rows(spark, scratch, days):
    days.append(spark.createDataFrame([(1, "alone", dt.date(2024, 2, 1))], days.schema))
    rows, old = sorted(map(str, days.read().collect())), days.days()
    report = {r.dt: r for r in compact_days(days).collect()}
    assert sorted(map(str, days.read().collect())) == rows
    assert {(r.rows, r.files_after) for d, r in report.items() if d != dt.date(2024, 2, 1)} == {(30, 1)}
    assert all(r.files_before >= 3 for d, r in report.items() if d != dt.date(2024, 2, 1)) and len(report) == 5 and None in report
    assert days.days()["2024-02-01"] == old["2024-02-01"]  # one file already: left alone
    assert not any(glob.glob(f"{scratch}/table/data/{folder}/*.parquet") for folder in old["2024-01-02"])
    second = compact_days(days).collect()
    assert all(r.files_before == r.files_after for r in second) and len(second) == 5
    assert {r.dt: r.files_after for r in second} == {d: r.files_after for d, r in report.items()}


def test_compaction_reads_days_apart_without_a_shuffle(days):
    merged = merged_days(days, {day: (folders, 1) for day, folders in days.days().items()})
    parts = merged.select("dt", F.spark_partition_id().alias("part")).distinct().collect()
    assert len(parts) == len({r.part for r in parts}) == len({r.dt for r in parts}) == 4 and merged.count() == 120
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()


def test_large_days_get_a_file_for_each_target(days):
    size = max(r.files_before for r in compact_days(days, 700).collect())
    assert size >= 3 and days.read().count() == 120
    assert all(r.files_before == r.files_after for r in compact_days(days, 700).collect())


def test_compaction_counts_stored_rows_once(days, monkeypatch):
    counted = []
    monkeypatch.setattr(maintenance, "day_files", lambda table: counted.append(table) or day_files(table))
    assert {(r.rows, r.files_after) for r in compact_days(days).collect()} == {(30, 1)} and counted == [days]
    assert file_counts(days, days.days()) == dict.fromkeys(days.days(), 1) and NO_DAY in days.days()


def test_committed_days_are_not_read_again(spark, days, monkeypatch):
    days.commit({"2024-01-02": []})
    stored = DayTable(spark, days.root, days.schema).days()
    monkeypatch.setattr(days.listing, "read", lambda schema: pytest.fail("the listing was read again"))
    assert days.days() == stored and len(stored) == 3


def test_readers_keep_the_old_day_until_the_commit(spark, days):
    before = sorted(map(str, days.read().collect()))
    staged = days.stage(days.read(["2024-01-02", NO_DAY]).limit(5))
    assert sorted(map(str, DayTable(spark, days.root, days.schema).read().collect())) == before  # as after a crash
    days.commit(staged)
    assert days.read().count() == 120 - 30 * len(staged) + 5
    days.commit({"2024-01-03": []})
    assert "2024-01-03" not in days.days() and days.remove_unlisted()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_ends_like_a_full_rebuild(spark, data_root, scratch, scale):
    t = LandedTables(spark, f"{data_root}/{scale}")
    is_new = newest_day(t.status_polls)
    feeds = [t.status_polls, t.weather_current, t.station_changes]
    first = refresh_changed_days(spark, scratch, *(f.where(~is_new) for f in feeds)).collect()
    assert all(r.rows_before == 0 and r.rows_after and r.rewritten for r in first)
    mart = DayTable(spark, f"{scratch}/gold/fct_station_status", marts.run_fct_station_status(spark, f"{data_root}/{scale}").schema)
    before, folders = {}, mart.days()
    for row in mart.read().collect():
        before.setdefault(row.dt, []).append(str(row))

    report = {r.dt: r for r in refresh_changed_days(spark, scratch, *(f.where(is_new) for f in feeds)).collect()}
    after = {}
    for row in mart.read().collect():
        after.setdefault(row.dt, []).append(str(row))
    rebuilt = marts.run_fct_station_status(spark, f"{data_root}/{scale}")
    assert sorted(map(str, rebuilt.collect())) == sorted(row for rows in after.values() for row in rows)
    assert report.keys() == before.keys() | after.keys()
    for day, r in report.items():
        old, new = sorted(before.get(day, [])), sorted(after.get(day, []))
        assert (r.rows_before, r.rows_after, r.rewritten) == (len(old), len(new), old != new)
        if not r.rewritten:
            name = str(day) if day else NO_DAY
            assert mart.days()[name] == folders[name]
    again = refresh_changed_days(spark, scratch, *(f.where(is_new) for f in feeds)).collect()
    assert again and not any(r.rewritten for r in again)


def test_renamed_station_rewrites_its_days(spark, scratch):
    def polls(*stamps):
        rows = [(f"status_r_{s:%Y%m%d_%H%M%S}.json", "r", int((s - EPOCH).total_seconds()), 60,
                 ([(i, 1, 2, "1", "1", int((s - EPOCH).total_seconds()))],)) for i, s in stamps]
        return spark.createDataFrame(rows, schemas.LANDED["status_polls"])

    def changes(*rows):
        return spark.createDataFrame([(i, name, "1.0", "2.0", "5", at, "stations_r_20240101_000000.csv") for i, name, at in rows],
                                     schemas.LANDED["station_changes"])
    weather = spark.createDataFrame([], schemas.LANDED["weather_current"])
    noon = [dt.datetime(2024, 1, d, 12) for d in range(1, 5)]
    refresh_changed_days(spark, scratch, polls(("a", noon[0]), ("b", noon[1]), ("a", noon[2])), weather,
                         changes(("a", "Old", "2024-01-01 00:00:00+00"), ("b", "B", "2024-01-01 00:00:00+00")))
    report = refresh_changed_days(spark, scratch, polls(("b", noon[3])), weather, changes(("a", "New", "2024-01-04 00:00:00+00")))
    got = {r.dt.day: (r.rows_before, r.rows_after, r.rewritten) for r in report.collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), 3: (1, 1, True), 4: (0, 1, True)}


def test_registered_refresh(spark, data_root):
    assert run_refresh_changed_days(spark, f"{data_root}/sf0.001").columns == ["dt", "rows_before", "rows_after", "rewritten"]


def test_marts_are_found_by_name(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for turn in range(2):  # the second run points the tables at its own files
        for name in ("dim_stations", "int_status_enriched", "fct_station_status", "fct_trips_monthly"):
            mart = getattr(marts, f"run_{name}")(spark, tables)
            named = spark.newSession().table(name)
            assert named.dtypes == mart.dtypes and named.count() > 0
            assert mart.exceptAll(spark.table(name)).count() == spark.table(name).exceptAll(mart).count() == 0
    with pytest.raises(ValueError):
        publish_table(spark.range(1), f"{run_folder(spark, 'other')}/table", "dim_stations")


def test_a_table_published_again_shows_only_its_new_days(spark, scratch):
    def publish(run, *rows):
        found = spark.createDataFrame([(v, day and dt.date(2024, 1, day)) for v, day in rows], "v int, dt date")
        publish_table(found, f"{scratch}/{run}", "republished_days", "dt")
        return sorted((r.v, r.dt and r.dt.day) for r in spark.table("republished_days").collect())

    assert publish("first", (1, 1), (2, 2), (3, None)) == [(1, 1), (2, 2), (3, None)]
    stored = {f.name for f in pathlib.Path(scratch, "first").iterdir()}
    assert publish("second", (4, 2), (5, 3), (6, None)) == [(4, 2), (5, 3), (6, None)]
    assert publish("third", (7, 1)) == [(7, 1)]
    assert {f.name for f in pathlib.Path(scratch, "first").iterdir()} == stored
