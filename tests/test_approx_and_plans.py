"""Approximate aggregates against exact answers, and the shape of the physical plans."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from velomart import schemas
from velomart.plans import marts, quality, reports, silver
from velomart.sources import LandedTables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return LandedTables(spark, os.path.join(data_root, "sf0.01"))


def test_approx_distinct_rides_within_two_percent(tables):
    raw = tables.trip_records
    exact = {r[0]: r[1] for r in raw.groupBy(F.substring("source_file", 1, 6)).agg(
        F.count_distinct("ride_id")).collect()}
    rows = quality.approx_distinct_rides(raw).collect()
    assert {r["month"] for r in rows} == set(exact)
    for r in rows:
        assert abs(r["distinct_rides"] - exact[r["month"]]) <= 0.02 * exact[r["month"]]
        assert r["rows"] >= exact[r["month"]]


def test_approx_active_stations_within_five_percent(tables):
    trips = silver.clean_trips(tables.trip_records)
    exact = {r[0]: r[1] for r in trips.groupBy(F.to_date("started_at")).agg(
        F.count_distinct("start_station_id")).collect()}
    for r in reports.approx_active_stations_daily(trips).collect():
        assert abs(r["active_stations"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_duration_percentiles_are_near_exact_ranks(tables):
    trips = silver.clean_trips(tables.trip_records)
    keys = ["start_station_id", "trip_year", "trip_month"]
    groups = trips.select("start_station_id", F.year("started_at").alias("trip_year"),
                          F.month("started_at").alias("trip_month"), "duration_sec").toPandas()
    values = {k: np.sort(g["duration_sec"].to_numpy()) for k, g in groups.groupby(keys)}
    for r in reports.trip_duration_percentiles(trips).collect():
        v = values[(r["start_station_id"], r["trip_year"], r["trip_month"])]
        n = len(v)
        assert r["trips"] == n
        for q, got in ((0.5, r["p50_sec"]), (0.9, r["p90_sec"])):
            lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
            assert hi > lo, "the returned duration occurs in the group"
            assert lo - 1 <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_cleaning_prunes_columns_and_shuffles_once(tables):
    plan = plan_text(silver.clean_status(tables.status_polls))
    assert "ReadSchema: struct<last_updated:bigint,data:" in plan
    assert "file_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan


def test_trip_filters_reach_the_scan(tables):
    plan = plan_text(silver.clean_trips(tables.trip_records))
    assert "PushedFilters: [IsNotNull(ended_at), IsNotNull(started_at), IsNotNull(start_station_id)" in plan


def test_no_python_in_the_plans(tables):
    t = tables
    frames = [
        marts.fct_trips_monthly(marts.stg_trips(silver.clean_trips(t.trip_records))),
        reports.weather_asof_status(silver.clean_status(t.status_polls), t.station_registry,
                                    silver.clean_weather(t.weather_current)),
        quality.feed_document_checks(t.station_feed),
        quality.trip_station_match(t.trip_records, t.station_registry),
        reports.empty_station_episodes(silver.clean_status(t.status_polls)),
    ]
    for df in frames:
        plan = plan_text(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_day_filters_prune_partitions(spark, tables, scratch):
    silver.clean_status(tables.status_polls).write.partitionBy("dt").parquet(f"{scratch}/status")
    stored = spark.read.schema(schemas.SILVER_STATUS).parquet(f"{scratch}/status")
    plan = plan_text(stored.where(F.col("dt") >= F.lit("2024-03-01").cast("date")))
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_episode_windows_split_each_station_by_day(tables):
    import re
    plan = plan_text(reports.empty_station_episodes(silver.clean_status(tables.status_polls)))
    row_windows = [line for line in plan.splitlines() if "lag(f#" in line and "prev_f" in line]
    assert row_windows
    for line in row_windows:
        assert re.search(r"windowspecdefinition\(k#\d+, day#\d+, t#\d+", line), line


def test_trip_copies_collapse_before_the_shuffle(tables):
    plan = plan_text(silver.clean_trips(tables.trip_records))
    assert "row_number(), 1, Partial" in plan and "row_number(), 1, Final" in plan
    partial_at = plan.index("row_number(), 1, Partial")
    exchange_at = plan.index("Exchange hashpartitioning(ride_id")
    assert exchange_at < partial_at, "the partial limit sits below (before) the shuffle"


def test_hub_holding_a_third_of_trips_is_dealt_by_day_in_the_asof_lookup(spark):
    # Trips made up for the test: a third start at the hub, spread over 30 days, whose version dates from before them.
    trips = spark.range(30000).select(
        F.concat(F.lit("r"), F.col("id").cast("string")).alias("ride_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hub"))
         .otherwise(F.concat(F.lit("s"), (F.col("id") % 200).cast("string"))).alias("start_station_id"),
        F.timestamp_seconds(F.lit(1_704_067_200) + (F.col("id") % 31) * 86_400).alias("started_at"))
    versions = spark.range(201).select(
        F.when(F.col("id") == 200, F.lit("hub"))
         .otherwise(F.concat(F.lit("s"), F.col("id").cast("string"))).alias("station_id"),
        F.timestamp_seconds(F.lit(1_672_531_200)).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit("N").alias("name"), F.lit(10).alias("capacity"))
    joined = reports.trips_with_station_asof(trips, versions)
    rows = joined.collect()
    assert len(rows) == 30000 and all(r["station_name"] == "N" for r in rows)
    # The window over single trips is cut by station and day; the one by station alone sees a row per day.
    windows = re.findall(r"windowspecdefinition\((start_station_id#\d+, \w+)#\d+", plan_text(joined))
    assert any(w.endswith(", day") for w in windows)
    assert re.search(r"Exchange hashpartitioning\(start_station_id#\d+, day#\d+", plan_text(joined))
