"""Document-level and profile queries on hand-written rows.

Every document, ride and reading below is made up for the test.
"""

import datetime as dt

from velomart import schemas
from velomart.plans import quality

T0 = 1704153600  # 2024-01-02 00:00 UTC


def element(sid, installed="1", renting="1", reported=T0):
    return {"station_id": sid, "num_bikes_available": 1, "num_docks_available": 1,
            "is_installed": installed, "is_renting": renting, "last_reported": reported}


def doc(name, last_updated, stations, region="r000"):
    return (name, region, last_updated, 60, None if stations is None else {"stations": stations})


def test_out_of_service_counts_flags_and_copies(spark):
    stations = [element("a", "0", "1"), element("b", None, "0"), element("c", None, "1"),
                element("d", "yes", "1"), element("e", " TRUE ", "1")]
    docs = [doc("status_r000_20240102_000500.json", T0, stations),
            doc("status_r000_20240102_000500.json", T0, stations),
            doc("status_r000_20240102_010500.json", T0 + 3600, None)]
    got = {r["file_name"]: (r["reports"], r["out_of_service"], r["unknown_flags"], r["snapshot_time"])
           for r in quality.out_of_service_counts(spark.createDataFrame(docs, schemas.STATUS_DOCUMENT)).collect()}
    assert got == {"status_r000_20240102_000500.json": (5, 2, 3, dt.datetime(2024, 1, 2)),
                   "status_r000_20240102_010500.json": (0, 0, 0, dt.datetime(2024, 1, 2, 1))}


def test_feed_freshness_lag_repeats_and_stale_reports(spark):
    docs = [doc("status_r000_20240102_000500.json", T0, [element("a"), element("b", reported=T0 - 7200),
                                                          element("c", reported=86400)]),
            doc("status_r000_20240102_010500.json", T0, [element("a")]),            # feed not refreshed
            doc("status_r000_20240102_020500.json", T0 + 7200, [element("a")]),
            doc("status_r000_20240102_020500.json", T0 + 7200, [element("a")]),     # landed twice
            doc("status_r001_20240102_030000.json", None, [element("z")], region="r001")]
    rows = {(r["region_id"], r["day"]): tuple(r)[2:] for r in
            quality.feed_freshness(spark.createDataFrame(docs, schemas.STATUS_DOCUMENT)).collect()}
    assert rows == {("r000", dt.date(2024, 1, 2)): (3, 3900, 1, 2),
                    ("r001", dt.date(2024, 1, 2)): (1, None, 0, 0)}


def test_surplus_keys_count_null_elements(spark):
    changes = spark.createDataFrame(
        [(s, "N", None, None, None, None, "f.csv") for s in ("a", "a", "b")], schemas.STATION_CHANGES)
    polls = spark.createDataFrame([doc("s1", T0, [element("a"), element(None), element(None)]),
                                   doc("s1", T0, [element("a")])], schemas.STATUS_DOCUMENT)
    got = {r["source"]: tuple(r)[1:] for r in quality.surplus_station_keys(changes, polls).collect()}
    assert got == {"station_changes": (3, 2, 1), "status_reports": (4, 2, 2)}


def trip(ride, source, start_id="1", start_name="A", end_id="2", end_name="B", end="2024-01-01 00:10:00"):
    return (ride, "classic_bike", "2024-01-01 00:00:00", end, start_name, start_id, end_name, end_id,
            "1", "1", "1", "1", "member", source)


def test_first_member_uses_numeric_member_order(spark):
    rows = [trip("r1", "202401-tripdata_10.csv"), trip("r2", "202401-tripdata_2.csv"),
            trip("r3", "202401-tripdata_2.csv"), trip("r4", "202404-tripdata_1.csv"), trip("r5", "202404-notes.csv")]
    got = {r["month"]: tuple(r)[1:] for r in
           quality.first_member_trips(spark.createDataFrame(rows, schemas.TRIP_RECORDS)).collect()}
    assert got == {"202401": ("202401-tripdata_2.csv", 2, 1), "202404": ("202404-tripdata_1.csv", 1, 1)}


def test_station_name_conflicts_both_ways(spark):
    rows = [trip("r1", "f", "1", "Alder", "2", "Birch"), trip("r2", "f", "1", "Alder ", "3", "Birch"),
            trip("r3", "f", "4", None, None, "Birch")]
    got = {(r["kind"], r["value"]): (r["variants"], r["uses"]) for r in
           quality.station_name_conflicts(spark.createDataFrame(rows, schemas.TRIP_RECORDS)).collect()}
    assert got == {("id_with_names", "1"): (2, 2), ("name_with_ids", "Birch"): (2, 2)}


def test_weather_coverage_counts_colliding_times(spark):
    def reading(t, temp):
        return ("w", 40.5, -74.0, {"time": t, "temperature_2m": temp, "precipitation": 0.0, "wind_speed_10m": 1.0})
    rows = [reading("2024-01-01T10:00", 1.0), reading("2024-01-01T10:00", 1.0),
            reading("2024-01-01T10:15", 1.0), reading("2024-01-01T10:15", None),
            reading("2024-01-01T23:45", 2.0), reading("bad", 3.0)]
    r = quality.weather_coverage(spark.createDataFrame(rows, schemas.CURRENT_WEATHER)).collect()
    assert [tuple(x)[2:] for x in r] == [(dt.date(2024, 1, 1), 5, 3, 1, dt.datetime(2024, 1, 1, 10),
                                          dt.datetime(2024, 1, 1, 23, 45))]
