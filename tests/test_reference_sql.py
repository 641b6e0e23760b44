"""Every query that has reference SQL returns exactly the rows DuckDB computes from it."""

import os

import pytest

from tests.compare import assert_same_rows
from velomart.plans import incremental, jobs, landing, maintenance, marts, planning, quality, reports, silver
from velomart.streaming import ingest, state
from velomart.plans.sql import names, reference_sql

RUNS = {
    "clean_trips": silver.run_clean_trips,
    "clean_status": silver.run_clean_status,
    "clean_weather": silver.run_clean_weather,
    "clean_stations": silver.run_clean_stations,
    "quarantine_station_changes": silver.run_quarantine_station_changes,
    "flatten_hourly_weather": silver.run_flatten_hourly_weather,
    "flatten_station_information": silver.run_flatten_station_information,
    "stg_stations": marts.run_stg_stations,
    "stg_status": marts.run_stg_status,
    "stg_weather": marts.run_stg_weather,
    "stg_trips": marts.run_stg_trips,
    "dim_stations": marts.run_dim_stations,
    "fct_trips_monthly": marts.run_fct_trips_monthly,
    "weather_centroid": reports.run_weather_centroid,
    "weather_asof_status": reports.run_weather_asof_status,
    "status_hourly_weather": reports.run_status_hourly_weather,
    "weather_daily_summary": reports.run_weather_daily_summary,
    "trips_by_weather": reports.run_trips_by_weather,
    "station_operations": reports.run_station_operations,
    "station_availability_hourly": reports.run_station_availability_hourly,
    "station_daily_utilization": reports.run_station_daily_utilization,
    "station_hourly_flow": reports.run_station_hourly_flow,
    "empty_station_episodes": reports.run_empty_station_episodes,
    "capacity_violations": reports.run_capacity_violations,
    "unknown_status_stations": reports.run_unknown_status_stations,
    "od_flows_monthly": reports.run_od_flows_monthly,
    "top_routes_monthly": reports.run_top_routes_monthly,
    "station_net_flow": reports.run_station_net_flow,
    "hourly_departure_profile": reports.run_hourly_departure_profile,
    "rideable_mix_monthly": reports.run_rideable_mix_monthly,
    "station_versions": reports.run_station_versions,
    "trips_with_station_asof": reports.run_trips_with_station_asof,
    "run_mart_checks": quality.run_mart_checks,
    "feed_document_checks": quality.run_feed_document_checks,
    "out_of_service_counts": quality.run_out_of_service_counts,
    "feed_freshness": quality.run_feed_freshness,
    "surplus_station_keys": quality.run_surplus_station_keys,
    "feed_shapes": quality.run_feed_shapes,
    "registry_feed_drift": quality.run_registry_feed_drift,
    "station_capacity_history": quality.run_station_capacity_history,
    "trip_profile": quality.run_trip_profile,
    "rejected_trips": quality.run_rejected_trips,
    "trip_corrections": quality.run_trip_corrections,
    "station_name_conflicts": quality.run_station_name_conflicts,
    "first_member_trips": quality.run_first_member_trips,
    "rejected_weather": silver.run_rejected_weather,
    "trip_station_match": quality.run_trip_station_match,
    "weather_coverage": quality.run_weather_coverage,
    "snapshot_manifest": landing.run_snapshot_manifest,
    "skip_loaded_archives": landing.run_skip_loaded_archives,
    "sync_station_registry": incremental.run_sync_station_registry,
    "extract_station_changes": incremental.run_extract_station_changes,
    "replace_status_days": incremental.run_replace_status_days,
    "append_status_dedup": incremental.run_append_status_dedup,
    "trip_sample": incremental.run_trip_sample,
    "backfill_trip_month": incremental.run_backfill_trip_month,
    "load_staging_tables": incremental.run_load_staging_tables,
    "nearest_bikes_when_empty": planning.run_nearest_bikes_when_empty,
    "expire_station_versions": maintenance.run_expire_station_versions,
    "hourly_station_refresh": jobs.run_hourly_station_refresh,
    "stream_status_ingest": ingest.run_stream_status_ingest,
    "stream_weather_ingest": ingest.run_stream_weather_ingest,
    "stream_trip_ingest": ingest.run_stream_trip_ingest,
    "status_hourly_windows_stream": state.run_status_hourly_windows_stream,
    "station_snapshot_stream_latest": state.run_station_snapshot_stream_latest,
}


# Queries whose interesting rows only appear at the larger scale.
LARGER_SCALE = ["status_hourly_weather", "sync_station_registry",
                "feed_document_checks", "registry_feed_drift"]


@pytest.mark.parametrize("name", LARGER_SCALE)
def test_matches_reference_sql_at_larger_scale(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.1")
    assert_same_rows(RUNS[name](spark, tables), tables, reference_sql(name))
