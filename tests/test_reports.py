"""Reports, landing manifests and refresh jobs on hand-written rows.

Every station, ride, document and reading below is made up for the test.
"""

import datetime as dt
import io
import zipfile

import pytest

from velomart import schemas
from velomart.operators.quality import ChecksFailed
from velomart.plans import jobs, landing, quality, reports
from velomart.sources import LandedTables
from velomart.sinks.versioned import VersionedTable

T = dt.datetime


def silver_status(spark, rows):
    return spark.createDataFrame(
        [(sid, bikes, docks, rep, lu, lu.date() if lu else None) for sid, bikes, docks, rep, lu in rows],
        schemas.SILVER_STATUS)


def silver_weather(spark, rows):
    return spark.createDataFrame([(lat, lon, temp, rain, 1.0, t, t.date()) for lat, lon, temp, rain, t in rows],
                                 schemas.SILVER_WEATHER)


def test_weather_asof_crosses_midnight_and_respects_age_and_tolerance(spark):
    registry = spark.createDataFrame(
        [("a", "A", 40.50, -74.00, 10, None), ("b", "B", 40.95, -74.00, 10, None),
         ("c", "C", None, -74.0, 10, None), ("d", "D", 40.54, -74.00, 10, None)], schemas.STATION_REGISTRY)
    weather = silver_weather(spark, [
        (40.50, -74.00, 1.0, 0.0, T(2024, 1, 1, 22)), (40.50, -74.00, 2.0, 0.0, T(2024, 1, 1, 23, 30)),
        (40.58, -74.00, 9.0, 0.0, T(2024, 1, 2, 0)), (40.60, -74.00, 5.0, 0.0, T(2024, 1, 2, 1))])
    status = silver_status(spark, [
        ("a", 1, 1, T(2024, 1, 2, 0, 10), T(2024, 1, 2, 0, 15)),   # last reading before midnight
        ("a", 1, 1, T(2024, 1, 2, 5, 0), T(2024, 1, 2, 5, 30)),    # 6 h after 23:30 exactly
        ("a", 1, 1, T(2024, 1, 2, 6, 0), T(2024, 1, 2, 5, 31)),    # one minute too old
        ("b", 1, 1, T(2024, 1, 2, 2), T(2024, 1, 2, 2)),           # no point within 0.1 degrees
        ("c", 1, 1, T(2024, 1, 2, 2), T(2024, 1, 2, 2)),           # no coordinates
        ("d", 1, 1, T(2024, 1, 2, 2), T(2024, 1, 2, 2)),           # nearest is 40.50, not 40.58/40.60
        ("z", 1, 1, T(2024, 1, 2, 2), T(2024, 1, 2, 2))])          # unknown station
    got = {(r["station_id"], r["last_updated"]): (r["weather_lat"], r["temperature"], r["observation_time"])
           for r in reports.weather_asof_status(status, registry, weather).collect()}
    assert len(got) == 7
    assert got[("a", T(2024, 1, 2, 0, 15))] == (40.5, 2.0, T(2024, 1, 1, 23, 30))
    assert got[("a", T(2024, 1, 2, 5, 30))] == (40.5, 2.0, T(2024, 1, 1, 23, 30))
    assert got[("a", T(2024, 1, 2, 5, 31))] == (None, None, None)
    assert got[("b", T(2024, 1, 2, 2))] == (None, None, None)
    assert got[("c", T(2024, 1, 2, 2))] == (None, None, None)
    assert got[("d", T(2024, 1, 2, 2))] == (40.5, 2.0, T(2024, 1, 1, 23, 30))
    assert got[("z", T(2024, 1, 2, 2))] == (None, None, None)


def test_station_operations_shares_and_latest_fill(spark):
    status = silver_status(spark, [
        ("a", 0, 5, T(2024, 1, 1, 0), T(2024, 1, 1, 0)), ("a", 5, 0, T(2024, 1, 1, 0), T(2024, 1, 1, 2)),
        ("a", 0, 0, T(2024, 1, 1, 3), T(2024, 1, 1, 3))])
    registry = spark.createDataFrame([("a", "Alder", 1.0, 1.0, 5, None)], schemas.STATION_REGISTRY)
    r = reports.station_operations(status, registry).first()
    assert (r["station_name"], r["snapshots"], r["latest_time"], r["latest_fill"]) == ("Alder", 3, T(2024, 1, 1, 3), None)
    assert (r["empty_share"], r["full_share"], r["stale_share"]) == (2 / 3, 2 / 3, 1 / 3)


def test_trips_by_weather_bands(spark):
    weather = silver_weather(spark, [(1.0, 1.0, 7.0, 0.0, T(2024, 1, 1, 10, 15)), (2.0, 2.0, -3.0, 0.5, T(2024, 1, 1, 10, 45)),
                                     (1.0, 1.0, None, None, T(2024, 1, 1, 11, 0))])
    trips = spark.createDataFrame([(T(2024, 1, 1, 10, m),) for m in (0, 59)] + [(T(2024, 1, 1, 11, 5),), (T(2024, 1, 1, 12),)],
                                  "started_at timestamp")
    got = sorted((r["rain"], r["temp_band"], r["hours"], r["trips"], r["trips_per_hour"])
                 for r in reports.trips_by_weather(trips, weather).collect())
    assert got == [("unknown", None, 2, 2, 1.0), ("wet", 0, 1, 2, 2.0)]


def test_trip_station_match_padding(spark):
    rows = [(sid, "2010.1") for sid in ("2010.1", "2010.1", "7", "2010.105", "3.5")]
    raw = spark.createDataFrame([(f"r{i}", "c", "2024-01-01 00:00:00", "2024-01-01 00:10:00", "A", s, "B", e,
                                  "1", "1", "1", "1", "member", "202401-tripdata_1.csv")
                                 for i, (s, e) in enumerate(rows)], schemas.TRIP_RECORDS)
    registry = spark.createDataFrame([(s, s, 1.0, 1.0, 1, None) for s in ("2010.10", "2010.100", "7", "3.5")],
                                     schemas.STATION_REGISTRY)
    got = {r["trip_station_id"]: (r["registry_id"], r["matched"], r["uses"])
           for r in quality.trip_station_match(raw, registry).collect()}
    assert got == {"2010.1": ("2010.10", True, 7), "7": ("7", True, 1), "2010.105": (None, False, 1),
                   "3.5": ("3.5", True, 1)}


def test_registry_drift_and_capacity_history(spark):
    def doc(name, region, t, stations):
        return (name, region, t, 3600, {"stations": stations})

    def st(sid, cap, name="N"):
        return {"station_id": sid, "name": name, "lat": 1.0, "lon": 1.0, "capacity": cap}
    feed = spark.createDataFrame([
        doc("f1", "r0", 100, [st("a", 10), st("b", 5)]),
        doc("f2", "r0", 200, [st("a", 12), st("a", 99), st("n", 3), st("b", None)]),
        doc("f3", "r0", 300, [st("a", 12), st("b", None)])], schemas.STATION_DOCUMENT)
    registry = spark.createDataFrame([("a", "N", 1.0, 1.0, 10, None), ("gone", "G", 1.0, 1.0, 1, None),
                                      ("b", "Other", 1.0, 1.0, None, None)], schemas.STATION_REGISTRY)
    drift = {r["station_id"]: (r["change"], list(r["changed_fields"]))
             for r in quality.registry_feed_drift(registry, feed).collect()}
    assert drift == {"a": ("changed", ["capacity"]), "gone": ("missing", []), "b": ("changed", ["name"])}
    history = sorted((r["station_id"], r["old_capacity"], r["new_capacity"])
                     for r in quality.station_capacity_history(feed).collect())
    assert history == [("a", 10, 12), ("b", 5, None)]


def test_feed_document_checks_count_repeats_and_nulls(spark):
    stations = [{"station_id": s, "name": n, "lat": 1.0, "lon": 1.0, "capacity": 1}
                for s, n in [("a", "A"), ("a", "A"), ("a", None), ("b", "B"), (None, "X"), (None, "Y")]]
    feed = spark.createDataFrame([("f1", "r0", 1, 60, {"stations": stations}), ("f2", "r0", 1, 60, None)],
                                 schemas.STATION_DOCUMENT)
    got = {r["file_name"]: tuple(r)[2:] for r in quality.feed_document_checks(feed).collect()}
    assert got == {"f1": (6, 2, 1, 2, False), "f2": (0, 0, 0, 0, True)}


def test_snapshot_manifest_and_archives_to_load(spark):
    files = spark.createDataFrame([
        ("bronze/status/status_r000_20240104_035916.json", 1, T(2024, 1, 4)),
        ("bronze/weather_hourly/weather_hourly_r001_20240104_000000.json", 1, T(2024, 1, 4)),
        ("bronze/status/status_r000_20241399_000000.json", 1, T(2024, 1, 4)),
        ("bronze/status/notes.json", 1, T(2024, 1, 4)),
        ("landing/trips/202401-tripdata.zip", 10, T(2024, 2, 1)),
        ("landing/trips/202402-tripdata.zip", 20, T(2024, 3, 1)),
        ("bronze/trips/202401-tripdata_1.csv", 5, T(2024, 2, 1)),
        ("bronze/trips/__MACOSX/._202402-tripdata_1.csv", 5, T(2024, 3, 1))], schemas.LANDED_FILES)
    manifest = {r["path"]: (r["feed"], r["region_id"], r["polled_at"]) for r in landing.snapshot_manifest(files).collect()}
    assert manifest == {
        "bronze/status/status_r000_20240104_035916.json": ("status", "r000", T(2024, 1, 4, 3, 59, 16)),
        "bronze/weather_hourly/weather_hourly_r001_20240104_000000.json": ("weather_hourly", "r001", T(2024, 1, 4))}
    assert [tuple(r) for r in landing.skip_loaded_archives(files).collect()] == [
        ("landing/trips/202402-tripdata.zip", "202402", 20)]


def test_monthly_refresh_members_and_missing_months(spark, data_root, scratch):
    t = LandedTables(spark, f"{data_root}/sf0.001")
    rows, missing = jobs.month_rows(spark, t, f"{scratch}/raw", ["202401", "202402", "202403", "202405", "202312"], "first")
    assert {r["source_file"] for r in rows.select("source_file").distinct().collect()} == {
        "202401-tripdata_1.csv", "202402-tripdata_1.csv", "202405-tripdata_1.csv"}
    assert sorted(r["month"] for r in missing.collect()) == ["202312", "202403"]
    mart = jobs.monthly_trip_refresh(spark, t, f"{scratch}/wh", ["202401", "202402"])
    again = jobs.monthly_trip_refresh(spark, t, f"{scratch}/wh", ["202401", "202402"])
    assert sorted(map(tuple, mart.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert {r["trip_month"] for r in mart.collect()} >= {1, 2}


def test_unpacking_archives_twice_adds_nothing(spark, scratch):
    def packed(members):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as archive:
            for name, text in members.items():
                archive.writestr(name, text)
        return bytearray(out.getvalue())
    # Trips made up for the test.
    archives = spark.createDataFrame([
        ("a/202402-tripdata.zip", packed({"202402-tripdata_1.csv": "ride_id,start_station_id\nr1,10.10\nr1,10.10\n",
                                          "202402-tripdata_2.csv": "start_station_id,ride_id\n,r2\n",
                                          "__MACOSX/._x.csv": "junk", "notes.txt": "junk"})),
        ("a/202403-tripdata.zip", bytearray(b"PK broken"))], schemas.TRIP_ARCHIVES)
    for _ in range(2):
        raw = jobs.unpack_trip_archives(spark, archives, f"{scratch}/raw")
        got = sorted(tuple(r) for r in raw.where("source_file IS NOT NULL")
                     .select("source_file", "ride_id", "start_station_id", "ended_at").collect())
        assert got == [("202402-tripdata_1.csv", "r1", "10.10", None)] * 2 + [("202402-tripdata_2.csv", "r2", None, None)]
        assert [r["archive_path"] for r in raw.where("source_file IS NULL").collect()] == ["a/202403-tripdata.zip"]


def test_station_version_as_of_each_trip(spark):
    # Stations and trips made up for the test.
    versions = spark.createDataFrame([("s", T(2024, 1, 2, 8), None, "first", 1.0, 1.0, 10), ("s", T(2024, 1, 2, 12), None, "second", 1.0, 1.0, 20),
                                      ("s", T(2024, 1, 9), None, "third", 1.0, 1.0, 30), ("other", T(2024, 1, 1), None, "o", 1.0, 1.0, 1)],
                                     "station_id string, valid_from timestamp, valid_to timestamp, name string, lat double, lon double, capacity int")
    trips = spark.createDataFrame([("before", "s", T(2024, 1, 2, 7)), ("at", "s", T(2024, 1, 2, 12)), ("between", "s", T(2024, 1, 2, 11)),
                                   ("carried", "s", T(2024, 1, 8, 23)), ("last", "s", T(2024, 3, 1)), ("nowhere", None, T(2024, 3, 1)),
                                   ("timeless", "s", None)], "ride_id string, start_station_id string, started_at timestamp")
    got = {r["ride_id"]: (r["station_name"], r["capacity"]) for r in reports.trips_with_station_asof(trips, versions).collect()}
    assert got == {"before": (None, None), "at": ("second", 20), "between": ("first", 10), "carried": ("second", 20),
                   "last": ("third", 30), "nowhere": (None, None), "timeless": (None, None)}


def test_hourly_refresh_writes_verdicts_before_failing(spark, data_root, scratch):
    t = LandedTables(spark, f"{data_root}/odd")
    with pytest.raises(ChecksFailed):
        jobs.hourly_station_refresh(spark, t, f"{scratch}/wh", T(2024, 6, 1))
    verdicts = VersionedTable(spark, f"{scratch}/wh/gold/check_verdicts").read()
    assert verdicts.count() == 6 and verdicts.where("not passed").count() == 1


def test_staging_reload_twice_gives_same_counts(spark, data_root, scratch):
    from velomart.plans import incremental
    t = LandedTables(spark, f"{data_root}/sf0.001")
    incremental.write_silver(spark, t, f"{scratch}/silver")
    first = sorted(map(tuple, incremental.load_staging_tables(spark, f"{scratch}/silver", f"{scratch}/stg").collect()))
    second = sorted(map(tuple, incremental.load_staging_tables(spark, f"{scratch}/silver", f"{scratch}/stg").collect()))
    assert first == second
    status = VersionedTable(spark, f"{scratch}/stg/stg_status_raw").read()
    assert "dt" in status.columns and status.count() == dict((r[0], r[1]) for r in first)["stg_status_raw"]


def test_days_written_as_they_are_read_are_not_shuffled(spark, scratch, monkeypatch):
    days = [None, *(dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40))]
    rows = spark.createDataFrame([(i % 7 or None, days[i % 41]) for i in range(400)] * 2, "k int, dt date")
    rows.coalesce(1).write.partitionBy("dt").parquet(f"{scratch}/days")
    stored, table = spark.read.parquet(f"{scratch}/days"), VersionedTable(spark, f"{scratch}/copy")
    monkeypatch.setattr(type(rows), "hint", lambda *_: pytest.fail("a shuffle was asked for"))
    table.write(stored.coalesce(1), "dt", grouped=True)  # one task, which meets more days than it keeps files open
    assert sorted(map(str, table.read().collect())) == sorted(map(str, rows.collect()))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_staging_reload_asks_for_no_shuffle(spark, data_root, scratch, monkeypatch):
    from velomart.plans import incremental
    incremental.write_silver(spark, LandedTables(spark, f"{data_root}/sf0.001"), f"{scratch}/silver")
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda *_: pytest.fail("a shuffle was asked for"))
    loaded = {r.table_name: r.rows_loaded for r in incremental.load_staging_tables(spark, f"{scratch}/silver", f"{scratch}/stg").collect()}
    for feed in ("status", "weather", "trips"):
        silver, staged = spark.read.parquet(f"{scratch}/silver/{feed}"), VersionedTable(spark, f"{scratch}/stg/stg_{feed}_raw").read()
        assert staged.schema == silver.schema and staged.exceptAll(silver).isEmpty() and silver.exceptAll(staged).isEmpty()
        assert loaded[f"stg_{feed}_raw"] == silver.count() > 0


def test_hourly_refresh_rerun_changes_nothing(spark, data_root, scratch):
    t = LandedTables(spark, f"{data_root}/sf0.001")
    run_at = T(2024, 6, 1)
    first = sorted(map(tuple, jobs.hourly_station_refresh(spark, t, f"{scratch}/wh", run_at).collect()))
    dim = sorted(map(tuple, VersionedTable(spark, f"{scratch}/wh/gold/dim_stations").read().collect()), key=repr)
    fact = VersionedTable(spark, f"{scratch}/wh/gold/fct_station_status").read().count()
    second = sorted(map(tuple, jobs.hourly_station_refresh(spark, t, f"{scratch}/wh", run_at).collect()))
    assert first == second
    assert sorted(map(tuple, VersionedTable(spark, f"{scratch}/wh/gold/dim_stations").read().collect()),
                  key=repr) == dim
    assert VersionedTable(spark, f"{scratch}/wh/gold/fct_station_status").read().count() == fact


def test_current_station_version_matches_clean_stations(spark, data_root):
    from velomart.plans import silver
    t = LandedTables(spark, f"{data_root}/odd")
    current = reports.station_versions(t.station_changes).where("is_current").select(
        "station_id", "name", "lat", "lon", "capacity", "valid_from")
    latest = silver.clean_stations(t.station_changes).where("updated_at is not null").select(
        "station_id", "name", "lat", "lon", "capacity", "updated_at")
    assert latest.count() > 0
    assert sorted(map(tuple, current.collect()), key=repr) == sorted(map(tuple, latest.collect()), key=repr)
    from pyspark.sql import functions as F
    intervals = reports.station_versions(t.station_changes)
    a, b = intervals.alias("a"), intervals.alias("b")
    overlaps = a.join(b, (F.col("a.station_id") == F.col("b.station_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlaps.count() == 0


def test_command_line_runs_the_monthly_job(spark, data_root, scratch):
    from velomart.__main__ import main
    assert main(["monthly", "--tables", f"{data_root}/sf0.001", "--warehouse", f"{scratch}/wh",
                 "--months", "202401", "--members", "first"]) == 0
    mart = VersionedTable(spark, f"{scratch}/wh/gold/fct_trips_monthly").read()
    assert mart.count() > 0


def test_status_hourly_weather_picks_the_snapshot_hour(spark):
    registry = spark.createDataFrame([("a", "A", 40.50, -74.00, 10, None)], schemas.STATION_REGISTRY)
    flat = spark.createDataFrame(
        [(40.5, -74.0, T(2024, 1, 1, 10), 5.0, 0.0, 1.0, dt.date(2024, 1, 1)),
         (40.5, -74.0, T(2024, 1, 1, 10), 3.0, 0.0, 1.0, dt.date(2024, 1, 1)),   # the same hour from another document
         (40.5, -74.0, T(2024, 1, 1, 11), None, 0.2, 2.0, dt.date(2024, 1, 1))],
        "latitude double, longitude double, observation_time timestamp, temperature double, "
        "precipitation double, wind_speed double, dt date")
    status = silver_status(spark, [("a", 1, 1, T(2024, 1, 1, 10), T(2024, 1, 1, 10, 59)),
                                   ("a", 1, 1, T(2024, 1, 1, 11), T(2024, 1, 1, 11, 30)),
                                   ("a", 1, 1, T(2024, 1, 1, 12), T(2024, 1, 1, 12, 5))])
    got = {r["last_updated"]: (r["weather_hour"], r["temperature"], r["precipitation"])
           for r in reports.status_hourly_weather(status, registry, flat).collect()}
    assert got == {T(2024, 1, 1, 10, 59): (T(2024, 1, 1, 10), 3.0, 0.0),
                   T(2024, 1, 1, 11, 30): (T(2024, 1, 1, 11), None, 0.2),
                   T(2024, 1, 1, 12, 5): (None, None, None)}
