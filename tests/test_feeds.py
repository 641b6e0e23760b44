"""Status, weather and station cleaning, flattening and the marts' joins on hand-written rows.

Every station, ride, document and reading below is made up for the test.
"""

import datetime as dt

import pytest

from velomart import schemas
from velomart.plans import marts, reports, silver
from velomart.operators.keyed import surplus_rows
from velomart.operators.quality import unique_check

T0 = 1704153660  # 2024-01-02 00:01 UTC


def status_doc(name, last_updated, stations):
    return (name, "r000", last_updated, 60, None if stations is None else {"stations": stations})


def element(sid, installed="1", renting="1", reported=T0 - 60, bikes=3, docks=4):
    return {"station_id": sid, "num_bikes_available": bikes, "num_docks_available": docks,
            "is_installed": installed, "is_renting": renting, "last_reported": reported}


def test_status_flags_and_placeholders(spark):
    docs = [status_doc("status_r000_20240102_000100.json", T0, [
        element("a", "1", "1"), element("b", "1", "0"), element("c", "0", "1"),
        element("d", None, "1"), element("e", " True ", "true"),
        element("f", reported=0), element("g", reported=86400), element("h", reported=86401),
        element("i", reported=None)])]
    got = sorted(r["station_id"] for r in silver.clean_status(spark.createDataFrame(docs, schemas.STATUS_DOCUMENT)).collect())
    assert got == ["a", "e", "h"]


def test_status_day_is_snapshot_day_and_reports_repeat(spark):
    late = 1704153540  # reported 2024-01-01 23:59
    docs = [status_doc("s1.json", T0, [element("a", reported=late)]),
            status_doc("s2.json", T0 + 3600, [element("a", reported=late)]),
            status_doc("s3.json", T0, []), status_doc("s4.json", T0, None)]
    rows = silver.clean_status(spark.createDataFrame(docs, schemas.STATUS_DOCUMENT)).collect()
    assert len(rows) == 2
    assert {r["dt"] for r in rows} == {dt.date(2024, 1, 2)}


def test_status_copies_keep_least(spark):
    docs = [status_doc("s1.json", T0, [element("a", bikes=5), element("a", bikes=2)]),
            status_doc("s1.json", T0, [element("a", bikes=5)])]
    rows = silver.clean_status(spark.createDataFrame(docs, schemas.STATUS_DOCUMENT)).collect()
    assert [(r["station_id"], r["num_bikes_available"]) for r in rows] == [("a", 2)]


def weather_row(name, lat, lon, time, temp=1.0):
    return (name, lat, lon, {"time": time, "temperature_2m": temp, "precipitation": 0.0, "wind_speed_10m": 2.0})


def test_weather_dedup_per_point_and_time(spark):
    rows = [weather_row("w1", 40.5, -74.0, "2024-01-01T10:15", 3.0),
            weather_row("w2", 40.5, -74.0, "2024-01-01T10:15", 2.0),
            weather_row("w3", 40.625, -74.0, "2024-01-01T10:15"),
            weather_row("w4", 40.5, -74.0, None), weather_row("w5", 40.5, -74.0, "not a time")]
    raw = spark.createDataFrame(rows, schemas.CURRENT_WEATHER)
    clean = silver.clean_weather(raw).collect()
    assert sorted((r["latitude"], r["temperature"]) for r in clean) == [(40.5, 2.0), (40.625, 1.0)]
    assert sorted(r["reason"] for r in silver.weather_rejects(raw).collect()) == ["bad_time", "missing_time"]


def test_hourly_weather_rejects_unequal_arrays(spark):
    ok = ("h1", 40.5, -74.0, {"time": ["2024-01-01T00:00", "2024-01-01T01:00"],
                              "temperature_2m": [1.0, None], "precipitation": [0.0, 0.1],
                              "wind_speed_10m": [3.0, 4.0]})
    bad = ("h2", 40.5, -74.0, {"time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"],
                               "temperature_2m": [1.0, 2.0], "precipitation": [0.0, 0.0, 0.0],
                               "wind_speed_10m": [1.0, 1.0, 1.0]})
    raw = spark.createDataFrame([ok, bad], schemas.HOURLY_WEATHER)
    rows = silver.flatten_hourly_weather(raw).collect()
    assert [(r["observation_time"].hour, r["temperature"]) for r in sorted(rows, key=lambda r: r[2])] == [
        (0, 1.0), (1, None)]
    assert [r["file_name"] for r in silver.hourly_rejects(raw).collect()] == ["h2"]


def change(sid, capacity, updated_at, lat="40.5", name="Alder"):
    return (sid, name, lat, "-74.0", capacity, updated_at, "stations_r000_20240101_000000.csv")


def test_clean_stations_newest_in_utc_wins(spark):
    rows = [change("s", "10", "2024-01-01 10:00:00+00:00"), change("s", "20", "2024-01-01 12:00:00+03:00"),
            change("s", "30", None)]
    got = silver.clean_stations(spark.createDataFrame(rows, schemas.STATION_CHANGES)).collect()
    assert [(r["capacity"], r["updated_at"]) for r in got] == [(10, dt.datetime(2024, 1, 1, 10, 0))]


def test_clean_stations_strict_and_quarantine(spark):
    rows = [change("s", "abc", "2024-01-01 10:00:00.123456+00"), change("t", "5", "2024-01-01 10:00:00+00"),
            change("u", "7", "yesterday"), change("v", " 8 ", " 2024-01-01 10:00:00+00 ", lat="x1")]
    changes = spark.createDataFrame(rows, schemas.STATION_CHANGES)
    with pytest.raises(silver.MalformedStationChange):
        silver.clean_stations(changes, strict=True)
    assert [r["station_id"] for r in silver.clean_stations(changes).collect()] == ["t"]
    reasons = {r["station_id"]: r["reason"] for r in silver.quarantine_station_changes(changes).collect()}
    assert reasons == {"s": "bad_capacity", "u": "bad_updated_at", "v": "bad_lat"}


def test_enrichment_keeps_unknown_stations_and_fans_out(spark):
    status = spark.createDataFrame(
        [("known", 1, 2, dt.datetime(2024, 1, 1, 9), dt.date(2024, 1, 1)),
         ("near", 1, 2, dt.datetime(2024, 1, 1, 9), dt.date(2024, 1, 1)),
         ("ghost", 1, 2, dt.datetime(2024, 1, 1, 9), dt.date(2024, 1, 1))],
        "station_id string, num_bikes_available int, num_docks_available int, last_reported timestamp, dt date")
    stations = spark.createDataFrame(
        [("known", "K", 40.5, -74.0, 10, None), ("near", "N", 40.5001, -74.0, 10, None)],
        "station_id string, station_name string, lat double, lng double, capacity int, updated_at timestamp")
    weather = spark.createDataFrame(
        [(40.5, -74.0, float(i), 0.0, 1.0, dt.date(2024, 1, 1)) for i in range(3)],
        "lat double, lng double, temperature double, precipitation double, wind_speed double, dt date")
    rows = marts.int_status_enriched(status, stations, weather).collect()
    per = {}
    for r in rows:
        per.setdefault(r["station_id"], []).append(r)
    assert len(per["known"]) == 3 and len(per["near"]) == 1 and len(per["ghost"]) == 1
    assert per["near"][0]["temperature"] is None
    assert per["ghost"][0]["station_name"] is None and per["ghost"][0]["temperature"] is None


def test_centroid_and_fallback(spark):
    registry = spark.createDataFrame(
        [("a", "A", 40.0, -74.0, 1, None), ("b", "B", 42.0, None, 1, None), ("c", "C", None, -10.0, 1, None)],
        schemas.STATION_REGISTRY)
    assert tuple(reports.weather_centroid(registry).first()) == (41.0, -74.0)
    assert tuple(reports.weather_centroid(registry.limit(0)).first()) == (40.7128, -74.0060)


def test_unique_and_surplus_keys(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "station_id string")
    assert unique_check(keys, "t", "station_id").first()["failures"] == 1
    assert tuple(surplus_rows(keys, "station_id").first()) == (6, 3, 3)
