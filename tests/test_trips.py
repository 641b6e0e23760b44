"""Trip cleaning, the monthly mart and trip profiles on hand-written rides."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velomart import schemas
from velomart.plans import marts, quality, silver

# Rides made up for the test: copies, a month crossing, sub-second durations,
# a correction resent after a bad copy, missing ids and a NULL name.
RIDES = [
    ("r1", "2024-01-05 08:00:00", "2024-01-05 08:10:00", "10.10", "Alder", "20.20", "member"),
    ("r1", "2024-01-05 08:00:00", "2024-01-05 08:10:00", "10.10", "Alder", "20.20", "member"),
    ("r2", "2024-01-31 23:55:00", "2024-02-01 00:15:00", "10.1", "Alder", "20.20", "casual"),
    ("r3", "2024-01-06 09:00:00.900", "2024-01-06 09:00:01.100", "10.10", "Alder", "10.10", "Member"),
    ("r4", "2024-01-06 09:00:00.100", "2024-01-06 09:00:00.900", "10.10", "Alder", "20.20", "member"),
    ("r5", "2024-02-02 10:00:00", "2024-02-02 09:00:00", "20.20", "Birch", "10.10", "member"),
    ("r5", "2024-02-02 10:00:00", "2024-02-02 10:01:30", "20.20", "Birch", "10.10", "member"),
    ("r6", "2024-02-03 10:00:00", "2024-02-03 10:05:00", None, "Birch", "10.10", "member"),
    ("r7", "2024-02-03 11:00:00", "2024-02-03 11:05:00", "20.20", "Birch", None, "casual"),
    ("r8", "2024-02-04 10:00:00", None, "20.20", "Birch", "10.10", "casual"),
    ("r9", "2024-02-05 10:00:00", "2024-02-05 10:05:00", "30.30", None, "10.10", "casual"),
]


@pytest.fixture()
def raw_trips(spark):
    rows = [(rid, "classic_bike", s, e, name, sid, "Elm", eid, "40.5", "-74.0", "40.6", "-74.1", mc,
             "202401-tripdata_1.csv") for rid, s, e, sid, name, eid, mc in RIDES]
    return spark.createDataFrame(rows, schemas.TRIP_RECORDS)


def test_clean_trips_filters_before_dedup(raw_trips):
    got = {r["ride_id"]: r["duration_sec"] for r in silver.clean_trips(raw_trips).collect()}
    assert got == {"r1": 600, "r2": 1200, "r3": 1, "r5": 90, "r9": 300}


def test_clean_trips_types_and_day(raw_trips):
    r2 = silver.clean_trips(raw_trips).where("ride_id = 'r2'").first()
    assert r2["started_at"] == dt.datetime(2024, 1, 31, 23, 55)
    assert r2["dt"] == dt.date(2024, 1, 31)
    assert r2["start_lat"] == 40.5


def test_monthly_mart(raw_trips):
    mart = marts.fct_trips_monthly(marts.stg_trips(silver.clean_trips(raw_trips)))
    got = sorted((tuple(r) for r in mart.collect()), key=lambda r: (r[0] or "", r[2]))
    assert got == [
        (None, 2024, 2, 1, 5.0, 0, 1),
        ("Alder", 2024, 1, 3, 10.01, 1, 1),
        ("Birch", 2024, 2, 1, 1.5, 1, 0),
    ]


def test_trip_profile(raw_trips):
    assert tuple(quality.trip_profile(raw_trips).first()) == (11, 1, 1, 1)


def test_rejected_trips_reasons(raw_trips):
    reasons = sorted((r["ride_id"], r["reason"]) for r in quality.rejected_trips(raw_trips).collect())
    assert reasons == [("r4", "non_positive_duration"), ("r5", "non_positive_duration"),
                       ("r6", "missing_start_id"), ("r7", "missing_end_id"), ("r8", "missing_time")]


def test_half_up_rounding_is_exact(spark):
    # 3 trips of 1, 1 and 2 minutes plus 3 seconds: mean 1.345 minutes rounds up to 1.35.
    from pyspark.sql import functions as F
    from velomart.functions import half_up_minutes
    df = spark.createDataFrame([(60,), (60,), (123,)], "d long")
    got = df.agg(half_up_minutes(F.sum("d"), F.count("d")).alias("m")).first()["m"]
    assert got == 1.35
    empty = spark.createDataFrame([(None,)], "d long")
    assert empty.agg(half_up_minutes(F.sum("d"), F.count("d")).alias("m")).first()["m"] is None


def test_trip_corrections_ignore_exact_copies(spark):
    base = ("x", "classic_bike", "2024-01-01 00:00:00", "2024-01-01 00:10:00", "A", "1.1", "B", "2.2",
            "1", "1", "1", "1", "member")
    fixed = base[:3] + ("2024-01-01 00:12:00",) + base[4:]
    rows = [base + ("202401-tripdata_1.csv",), base + ("202401-tripdata_1.csv",),
            fixed + ("202404-tripdata_1.csv",),
            ("y",) + base[1:] + ("202401-tripdata_1.csv",), ("y",) + base[1:] + ("202401-tripdata_2.csv",)]
    got = [tuple(r) for r in quality.trip_corrections(spark.createDataFrame(rows, schemas.TRIP_RECORDS)).collect()]
    assert got == [("x", 2, 3, "202401-tripdata_1.csv", "202404-tripdata_1.csv", 2)]


def test_trip_corrections_tell_where_a_value_is_missing(spark):
    ride = dict.fromkeys(schemas.TRIP_TEXT_COLUMNS, "1") | {"source_file": "202401-tripdata_1.csv"}
    rows = [ride | {"start_station_id": None}, ride | {"end_station_id": None}, ride | {"ride_id": None}, ride | {"ride_id": None, "end_lat": "2"}]
    got = quality.trip_corrections(spark.createDataFrame(rows, schemas.TRIP_RECORDS)).collect()
    assert {(r.ride_id, r.versions, r.copies, r.months) for r in got} == {("1", 2, 2, 1), (None, 2, 2, 1)}


def test_trip_corrections_never_shuffle_the_content(raw_trips):
    plan = quality.trip_corrections(raw_trips)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("start_station_name" in line for line in exchanges)


def test_trip_times_have_one_form(spark):
    good = ["2024-01-01 10:00:00", "2024-01-01 10:00:00.5"]
    bad = ["2024-01-01 10:00", "2024-01-01T10:00:00", "2024-01-01 10:00:00+03", "2024-02-30 10:00:00", "12:30", "", None]
    rows = [{**dict.fromkeys(schemas.TRIP_TEXT_COLUMNS, "1"), "ride_id": str(i), "started_at": at, "ended_at": "2024-01-02 10:00:00",
             "source_file": "202401-tripdata_1.csv"} for i, at in enumerate([*good, *bad])]
    raw = spark.createDataFrame(rows, schemas.TRIP_RECORDS)
    assert {r.ride_id for r in silver.clean_trips(raw).collect()} == {"0", "1"}
    rejected = quality.rejected_trips(raw).collect()
    assert {r.reason for r in rejected} == {"missing_time"} and len(rejected) == len(bad)
    late = raw.withColumn("ended_at", F.lit("12:30"))
    assert quality.trip_profile(late).first().non_positive_duration == 0
