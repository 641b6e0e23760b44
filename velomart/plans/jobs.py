"""End-to-end jobs: the hourly station refresh and the monthly trip refresh.

Each job is one Spark application over a warehouse folder laid out as
``registry/``, ``cursors/``, ``bronze/stations/``, ``silver/<table>``,
``gold/<mart>``.  Every write is either a committed new version or an append
of keys not yet stored, so rerunning a job after a failure is safe and a
rerun over the same input leaves every table as it was.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart import schemas
from velomart.operators.quality import enforce
from velomart.plans import incremental, landing, marts, silver
from velomart.plans.quality import mart_checks
from velomart.session import run_folder, use_utc
from velomart.sinks.files import append_new_keys, register_table
from velomart.sinks.stored import read_or_empty, read_table
from velomart.sinks.versioned import VersionedTable
from velomart.sources import LandedTables
from velomart.sources.files import unpack_archives

DEFAULT_MONTHS = ("202401", "202402", "202404", "202405")
#: An archive's file name, which holds its month.
ARCHIVE_FILE = r"(?:^|/)([0-9]{6})-tripdata\.zip$"


def hourly_station_refresh(spark: SparkSession, t: LandedTables, warehouse: str,
                           run_at: _dt.datetime, fail_on_check: bool = True) -> DataFrame:
    """Sync and export stations, clean the three hourly feeds, rebuild the marts and check them.

    Whole tables (registry, silver stations, marts, verdicts) are replaced by
    committing a new version, so readers never see a half-written table and
    nothing earlier is deleted.  The catalogue names the newest marts.  Returns the six verdicts; raises
    ``ChecksFailed`` after committing them when any check fails.
    """
    use_utc(spark)
    registry_table = VersionedTable(spark, f"{warehouse}/registry")
    registry = registry_table.read(schemas.STATION_REGISTRY)
    if registry is None:
        registry = t.station_registry
    synced, rejected = incremental.sync_station_registry(registry, t.station_feed, run_at)
    append_new_keys(spark, rejected, f"{warehouse}/rejected_documents", ["file_name"], partition_col=None)
    registry_table.write(synced)

    cursors = incremental.CursorTable(spark, f"{warehouse}/cursors", seed=t.load_cursors)
    export_dir = f"{warehouse}/bronze/stations"
    incremental.extract_station_changes(spark, registry_table.read(schemas.STATION_REGISTRY), cursors, export_dir)
    # Silver stations come from every exported batch so far, not only this run's, so a rerun rebuilds the same table.
    changes = t.station_changes
    exports = incremental.read_station_exports(spark, export_dir)
    if exports is not None:
        changes = changes.unionByName(exports)

    silver_root = f"{warehouse}/silver"
    stations_table = VersionedTable(spark, f"{silver_root}/stations")
    stations_table.write(silver.clean_stations(changes))
    append_new_keys(spark, silver.clean_status(t.status_polls), f"{silver_root}/status",
                    ["station_id", "last_updated"], "dt", schema=schemas.SILVER_STATUS)
    append_new_keys(spark, silver.rejected_weather(t.weather_current, t.weather_hourly), f"{warehouse}/rejected_weather",
                    ["feed", "file_name"], partition_col=None)
    append_new_keys(spark, silver.clean_weather(t.weather_current), f"{silver_root}/weather",
                    ["observation_time", "latitude", "longitude"], "dt", schema=schemas.SILVER_WEATHER)
    append_new_keys(spark, silver.clean_trips(t.trip_records), f"{silver_root}/trips", ["ride_id"], "dt",
                    prune_by_partition=False, schema=schemas.SILVER_TRIPS)

    stations = marts.stg_stations(stations_table.read(schemas.SILVER_STATIONS))
    status = marts.stg_status(read_or_empty(spark, f"{silver_root}/status", schemas.SILVER_STATUS))
    weather = marts.stg_weather(read_or_empty(spark, f"{silver_root}/weather", schemas.SILVER_WEATHER))
    trips = marts.stg_trips(read_or_empty(spark, f"{silver_root}/trips", schemas.SILVER_TRIPS))
    gold = {name: VersionedTable(spark, f"{warehouse}/gold/{name}") for name in
            ("dim_stations", "int_status_enriched", "fct_station_status", "fct_trips_monthly", "check_verdicts")}
    gold["dim_stations"].write(marts.dim_stations(stations))
    enriched = marts.int_status_enriched(status, stations, weather)
    gold["int_status_enriched"].write(enriched, "dt")
    fact = marts.fct_station_status(gold["int_status_enriched"].read(enriched.schema))
    gold["fct_station_status"].write(fact, "dt")
    gold["fct_trips_monthly"].write(marts.fct_trips_monthly(trips))

    verdicts = mart_checks(gold["dim_stations"].read(), gold["fct_station_status"].read(fact.schema),
                           gold["fct_trips_monthly"].read())
    gold["check_verdicts"].write(verdicts)
    for name, table in gold.items():
        days = "dt" if name in ("int_status_enriched", "fct_station_status") else None
        register_table(spark, table.latest()[1], name, table.read().schema, days)
    written = gold["check_verdicts"].read(schemas.CHECK_VERDICTS)
    if fail_on_check:
        enforce(written)
    return written


def unpack_trip_archives(spark: SparkSession, archives: DataFrame, raw_path: str) -> DataFrame:
    """Add the rows of archives not unpacked yet to the raw trip table at ``raw_path``; return the table.

    An archive that cannot be opened, or not as a whole, is reported as a row with nothing but its path.
    """
    stored = read_table(spark, raw_path, schemas.UNPACKED_TRIPS)
    if stored is not None:
        archives = archives.join(stored.select(F.col("archive_path").alias("path")).distinct(), "path", "left_anti")
    unpack_archives(archives).write.mode("append").parquet(raw_path)
    return read_table(spark, raw_path, schemas.UNPACKED_TRIPS)


def month_rows(spark: SparkSession, t: LandedTables, raw_path: str, months: Sequence[str], members: str = "all"
               ) -> tuple[DataFrame, DataFrame]:
    """Trip rows of the chosen CSV members of ``months``, and the requested months that have none.

    A month with landed members uses them; any other month is unpacked from its archives.
    ``first`` keeps the lowest-numbered member of each month.
    """
    if members not in ("all", "first"):
        raise ValueError("members must be 'all' or 'first'")
    wanted = spark.createDataFrame([(m,) for m in months], "month string")
    landed = landing.landed_members(t.landed_files).join(wanted, "month", "left_semi")
    open_months = wanted.join(landed, "month", "left_anti")
    month = F.regexp_extract("path", ARCHIVE_FILE, 1)
    archives = t.trip_archives.withColumn("month", month).join(open_months, "month", "left_semi")
    unpacked = (unpack_trip_archives(spark, archives, raw_path).where("source_file IS NOT NULL")
                .withColumn("month", F.regexp_extract("archive_path", ARCHIVE_FILE, 1))
                .join(open_months, "month", "left_semi"))
    rows = (t.trip_records.join(landed.select(F.col("member").alias("source_file"), "month"), "source_file")
            .unionByName(unpacked.drop("archive_path")))
    if members == "first":
        numbered = rows.withColumn("number", F.regexp_extract("source_file", r"_([0-9]+)\.csv$", 1).try_cast("bigint"))
        lowest = numbered.groupBy("month").agg(F.min("number").alias("number"))
        rows = numbered.join(lowest, ["month", "number"], "left_semi").drop("number")
    missing = open_months.join(unpacked.select("month").distinct(), "month", "left_anti")
    return rows.drop("month"), missing


def monthly_trip_refresh(spark: SparkSession, t: LandedTables, warehouse: str,
                         months: Sequence[str] = DEFAULT_MONTHS, members: str = "all") -> DataFrame:
    """Load the chosen members of ``months``, append new rides to silver, rebuild the monthly mart.

    Requested months with neither landed members nor a readable archive are written to
    ``reports/missing_months``.
    """
    use_utc(spark)
    rows, missing = month_rows(spark, t, f"{warehouse}/bronze/archived_trips", months, members)
    VersionedTable(spark, f"{warehouse}/reports/missing_months").write(missing)
    silver_trips = f"{warehouse}/silver/trips"
    append_new_keys(spark, silver.clean_trips(rows.select(t.trip_records.columns)), silver_trips, ["ride_id"], "dt",
                    prune_by_partition=False, schema=schemas.SILVER_TRIPS)
    trips = read_or_empty(spark, silver_trips, schemas.SILVER_TRIPS)
    mart = VersionedTable(spark, f"{warehouse}/gold/fct_trips_monthly")
    mart.write(marts.fct_trips_monthly(marts.stg_trips(trips)))
    return register_table(spark, mart.latest()[1], "fct_trips_monthly", mart.read().schema)


def run_unpack_trip_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the landed trip archives into a fresh raw trip table; returns its trip rows."""
    use_utc(spark)
    archives = LandedTables(spark, tables_dir).trip_archives
    raw = unpack_trip_archives(spark, archives, f"{run_folder(spark, 'unpack-archives')}/archived_trips")
    return raw.where("source_file IS NOT NULL")


def run_hourly_station_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly job over the landed tables into a fresh warehouse folder; returns the verdicts."""
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    run_at = incremental.default_run_time(t.station_feed)
    return hourly_station_refresh(spark, t, run_folder(spark, "hourly-refresh"), run_at, fail_on_check=False)


def run_monthly_trip_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly job for the default months into a fresh warehouse folder; returns the mart."""
    use_utc(spark)
    return monthly_trip_refresh(spark, LandedTables(spark, tables_dir), run_folder(spark, "monthly-refresh"))
