"""Staging views and gold marts over silver.

Staging renames and selects; marts join and aggregate.  All of it stays lazy
so Catalyst prunes columns back to the silver scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions import half_up_minutes
from velomart.plans import silver
from velomart.session import run_folder, use_utc
from velomart.sinks.files import publish_table, publish_view
from velomart.sources import LandedTables


# ---------------------------------------------------------------- staging

def stg_stations(stations: DataFrame) -> DataFrame:
    """Silver stations with published names: name as station_name, lon as lng."""
    return stations.select(
        "station_id", F.col("name").alias("station_name"), "lat", F.col("lon").alias("lng"),
        "capacity", "updated_at")


def stg_status(status: DataFrame) -> DataFrame:
    """Silver status without the snapshot time; rows that become equal stay separate."""
    return status.select("station_id", "num_bikes_available", "num_docks_available",
                         "last_reported", "dt")


def stg_weather(weather: DataFrame) -> DataFrame:
    """Silver weather with lat and lng, observation time dropped."""
    return weather.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                          "temperature", "precipitation", "wind_speed", "dt")


def stg_trips(trips: DataFrame) -> DataFrame:
    """Silver trips without coordinates: the eleven published columns."""
    return trips.select(
        "ride_id", "rideable_type", "started_at", "ended_at",
        "start_station_id", "start_station_name", "end_station_id", "end_station_name",
        "member_casual", "duration_sec", "dt")


# ---------------------------------------------------------------- marts

def dim_stations(staged_stations: DataFrame) -> DataFrame:
    """The station dimension: staging stations, unchanged."""
    return staged_stations.select("station_id", "station_name", "lat", "lng", "capacity", "updated_at")


def int_status_enriched(staged_status: DataFrame, staged_stations: DataFrame,
                        staged_weather: DataFrame) -> DataFrame:
    """Status rows with current station attributes and same-day weather at the exact coordinates.

    Both joins are left joins, so every status row survives; a station with k
    readings that day repeats the row k times.  Sizes are left to adaptive
    execution, which broadcasts the station and weather sides when their
    measured size is small and shuffles otherwise.
    """
    st = staged_status.alias("st")
    sn = staged_stations.alias("sn")
    w = staged_weather.alias("w")
    with_station = st.join(sn, F.col("st.station_id") == F.col("sn.station_id"), "left")
    joined = with_station.join(
        w,
        (F.col("sn.lat") == F.col("w.lat")) & (F.col("sn.lng") == F.col("w.lng"))
        & (F.col("st.dt") == F.col("w.dt")),
        "left",
    )
    return joined.select(
        F.col("st.station_id"), F.col("sn.station_name"), F.col("sn.lat"), F.col("sn.lng"),
        F.col("sn.capacity"), F.col("st.num_bikes_available"), F.col("st.num_docks_available"),
        F.col("st.last_reported"), F.col("w.temperature"), F.col("w.precipitation"),
        F.col("w.wind_speed"), F.col("st.dt"))


def fct_station_status(enriched: DataFrame) -> DataFrame:
    """The status fact: enriched rows without coordinates and capacity."""
    return enriched.select("station_id", "station_name", "num_bikes_available", "num_docks_available",
                           "last_reported", "temperature", "precipitation", "wind_speed", "dt")


def fct_trips_monthly(staged_trips: DataFrame) -> DataFrame:
    """Trips per start station name and start month, mean minutes and rider split.

    Partial aggregation before the shuffle keeps a busy hub from landing all
    its rows in one task.
    """
    durations = F.col("duration_sec")
    return staged_trips.groupBy(
        "start_station_name",
        F.year("started_at").cast("bigint").alias("trip_year"),
        F.month("started_at").cast("bigint").alias("trip_month"),
    ).agg(
        F.count("ride_id").alias("total_trips"),
        half_up_minutes(F.sum(durations), F.count(durations)).alias("avg_duration_minutes"),
        F.count_if(F.col("member_casual") == "member").alias("member_trips"),
        F.count_if(F.col("member_casual") == "casual").alias("casual_trips"),
    )


# ---------------------------------------------------------------- jobs

def run_stg_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    staged = stg_stations(silver.clean_stations(LandedTables(spark, tables_dir).station_changes))
    return publish_view(staged, "stg_stations")


def run_stg_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return publish_view(stg_status(silver.clean_status(LandedTables(spark, tables_dir).status_polls)),
                        "stg_status")


def run_stg_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return publish_view(stg_weather(silver.clean_weather(LandedTables(spark, tables_dir).weather_current)),
                        "stg_weather")


def run_stg_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return publish_view(stg_trips(silver.clean_trips(LandedTables(spark, tables_dir).trip_records)),
                        "stg_trips")


def run_dim_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the station dimension and save it as a table in a fresh gold folder."""
    gold = f"{run_folder(spark, 'dim-stations')}/gold"
    return publish_table(dim_stations(run_stg_stations(spark, tables_dir)), f"{gold}/dim_stations",
                         "dim_stations")


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    return int_status_enriched(
        stg_status(silver.clean_status(t.status_polls)),
        stg_stations(silver.clean_stations(t.station_changes)),
        stg_weather(silver.clean_weather(t.weather_current)))


def run_int_status_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the enriched status table and save it in a fresh gold folder."""
    gold = f"{run_folder(spark, 'status-enriched')}/gold"
    return publish_table(_enriched(spark, tables_dir), f"{gold}/int_status_enriched", "int_status_enriched", "dt")


def run_fct_station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the status fact and save it in a fresh gold folder; the enriched rows it selects from are not stored."""
    gold = f"{run_folder(spark, 'station-status')}/gold"
    return publish_table(fct_station_status(_enriched(spark, tables_dir)), f"{gold}/fct_station_status",
                         "fct_station_status", "dt")


def run_fct_trips_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the monthly trip mart and save it as a table in a fresh gold folder."""
    use_utc(spark)
    gold = f"{run_folder(spark, 'trips-monthly')}/gold"
    trips = stg_trips(silver.clean_trips(LandedTables(spark, tables_dir).trip_records))
    return publish_table(fct_trips_monthly(trips), f"{gold}/fct_trips_monthly", "fct_trips_monthly")
