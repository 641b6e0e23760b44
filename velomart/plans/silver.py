"""Bronze to silver: typing, filtering and deduplicating the four feeds.

Step order matters: filters run before deduplication, so a
dropped bad copy of a ride never hides its good copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart import schemas
from velomart.functions import (
    blank,
    epoch_instant,
    DATETIME_TEXT,
    parse_instant,
    parse_minute,
    parse_trip_time,
    service_flag,
    whole_second_duration,
)
from velomart.operators.keyed import latest_per_key, least_per_key
from velomart.session import run_folder, use_utc
from velomart.sinks.files import append_new_keys
from velomart.sinks.stored import read_or_empty
from velomart.sinks.versioned import VersionedTable
from velomart.sources import LandedTables

# Placeholder report times: at or below one day after the epoch means "never reported".
PLACEHOLDER_EPOCH = 86400

# What makes a row of each silver table unique.
STATION_KEY = ["station_id"]
STATUS_KEY = ["station_id", "last_updated"]
TRIP_KEY = ["ride_id"]
WEATHER_KEY = ["observation_time", "latitude", "longitude"]

# What a well-formed value of each station-change column looks like, after trimming.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"



# ---------------------------------------------------------------- trips

def type_trips(raw: DataFrame) -> DataFrame:
    """Raw trip text typed: instants, doubles, whole-second duration and start day.

    Extra columns of ``raw`` (such as ``source_file``) are carried at the end.
    """
    extra = [c for c in raw.columns if c not in schemas.TRIP_TEXT_COLUMNS]
    started = parse_trip_time("started_at")
    ended = parse_trip_time("ended_at")
    return raw.select(
        "ride_id", "rideable_type",
        started.alias("started_at"), ended.alias("ended_at"),
        "start_station_name", "start_station_id", "end_station_name", "end_station_id",
        *[F.col(c).try_cast("double").alias(c) for c in ("start_lat", "start_lng", "end_lat", "end_lng")],
        "member_casual",
        whole_second_duration(started, ended).alias("duration_sec"),
        F.to_date(started).alias("dt"),
        *extra,
    )


def trip_is_kept(typed: DataFrame) -> Column:
    """Both endpoints known and a positive whole-second duration."""
    return (~blank(typed["start_station_id"]) & ~blank(typed["end_station_id"])
            & (typed["duration_sec"] > 0))


def valid_trips(raw: DataFrame) -> DataFrame:
    """Typed trips that the cleaner keeps for their values, every copy of a ride included."""
    typed = type_trips(raw.select(*schemas.TRIP_TEXT_COLUMNS))
    return typed.where(trip_is_kept(typed))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Silver trips: typed, both endpoints known, positive duration, then one row per ride.

    Copies of a ride keep the least by the other columns, so a resend with a
    later corrected end loses to the original.  Copies collapse on the map
    side before the shuffle, so even a ride landed millions of times sends
    one row per map task.
    """
    return least_per_key(valid_trips(raw), TRIP_KEY)


# ---------------------------------------------------------------- status

def flatten_status(docs: DataFrame, *carried: str) -> DataFrame:
    """One row per station report, with its document's feed time (epoch seconds) and ``carried`` columns."""
    return docs.select(*carried, F.col("last_updated").alias("doc_last_updated"), F.inline("data.stations"))


def valid_status(docs: DataFrame, *carried: str) -> DataFrame:
    """Reports of installed, renting stations with a real report time, every copy included.

    ``carried`` names columns of the documents to keep in front.
    """
    flat = flatten_status(docs, *carried)
    in_service = (
        (service_flag("is_installed") == 1)
        & (service_flag("is_renting") == 1)
        & (F.col("last_reported") > PLACEHOLDER_EPOCH)
    )
    last_updated = epoch_instant("doc_last_updated")
    return flat.where(in_service).select(
        *carried, "station_id",
        F.col("num_bikes_available").cast("int").alias("num_bikes_available"),
        F.col("num_docks_available").cast("int").alias("num_docks_available"),
        epoch_instant("last_reported").alias("last_reported"),
        last_updated.alias("last_updated"),
        F.to_date(last_updated).alias("dt"),
    )


def clean_status(docs: DataFrame) -> DataFrame:
    """Silver status: reports of installed, renting stations with a real report time.

    One row per (station_id, last_updated); differing copies keep the least by
    the other columns.  ``dt`` is the UTC day of the snapshot.
    """
    return least_per_key(valid_status(docs), STATUS_KEY)


# ---------------------------------------------------------------- weather

def current_readings(raw: DataFrame) -> DataFrame:
    """Current-weather readings lifted out of their documents, time parsed as UTC."""
    return raw.select(
        "latitude", "longitude",
        F.col("current.temperature_2m").alias("temperature"),
        F.col("current.precipitation").alias("precipitation"),
        F.col("current.wind_speed_10m").alias("wind_speed"),
        parse_minute(F.col("current.time")).alias("observation_time"),
        F.col("current.time").alias("time_text"),
        "file_name",
    )


def valid_weather(raw: DataFrame) -> DataFrame:
    """Readings whose time can be read, every copy included."""
    readings = current_readings(raw).where(F.col("observation_time").isNotNull())
    return readings.select(
        "latitude", "longitude", "temperature", "precipitation", "wind_speed", "observation_time",
        F.to_date("observation_time").alias("dt"),
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """Silver weather: one reading per (observation_time, latitude, longitude).

    Nothing is filtered except readings whose time is missing or unparseable
    (see ``weather_rejects``).  Differing readings of one key keep the least
    by (temperature, precipitation, wind_speed), NULLs last.
    """
    return least_per_key(valid_weather(raw), WEATHER_KEY, ["temperature", "precipitation", "wind_speed"])


def weather_rejects(raw: DataFrame) -> DataFrame:
    """Readings that cannot enter silver weather, with the reason."""
    readings = current_readings(raw)
    return readings.where(F.col("observation_time").isNull()).select(
        "file_name", "latitude", "longitude", "time_text",
        F.when(F.col("time_text").isNull(), F.lit("missing_time"))
         .otherwise(F.lit("bad_time")).alias("reason"),
    )


def flatten_hourly_weather(raw: DataFrame) -> DataFrame:
    """One row per hour and point from documents of parallel hourly arrays.

    Documents whose arrays differ in length give no rows (``hourly_rejects``
    names them); nothing is padded.  NULL elements are kept.
    """
    hourly = raw.where(_arrays_aligned())
    zipped = F.arrays_zip(
        F.col("hourly.time").alias("time"),
        F.col("hourly.temperature_2m").alias("temperature"),
        F.col("hourly.precipitation").alias("precipitation"),
        F.col("hourly.wind_speed_10m").alias("wind_speed"),
    )
    rows = hourly.select("latitude", "longitude", F.inline(zipped))
    observed = parse_minute("time")
    return rows.select(
        "latitude", "longitude", observed.alias("observation_time"),
        "temperature", "precipitation", "wind_speed", F.to_date(observed).alias("dt"),
    )


def _arrays_aligned() -> Column:
    def n(measure: str) -> Column:
        return F.coalesce(F.array_size(f"hourly.{measure}"), F.lit(0))
    return ((n("temperature_2m") == n("time")) & (n("precipitation") == n("time"))
            & (n("wind_speed_10m") == n("time")))


def hourly_rejects(raw: DataFrame) -> DataFrame:
    """Hourly documents rejected for arrays of unequal length, by file name."""
    return raw.where(~_arrays_aligned()).select(
        "file_name", F.lit("unequal_array_lengths").alias("reason"))


def rejected_weather(current: DataFrame, hourly: DataFrame) -> DataFrame:
    """Landed weather documents that never reach silver weather, by feed and file, with the reason.

    Their hours are missing from the weather tables, so gaps there can be traced to files.
    """
    late = weather_rejects(current).select(F.lit("weather").alias("feed"), "file_name", F.lit("bad_time").alias("reason"))
    uneven = hourly_rejects(hourly).select(F.lit("weather_hourly").alias("feed"), "file_name",
                                           F.lit("unequal_lengths").alias("reason"))
    return late.unionByName(uneven)


# ---------------------------------------------------------------- stations

def flatten_station_information(docs: DataFrame) -> DataFrame:
    """One row per listed station, with its document's file, region and feed time."""
    return docs.select(
        "file_name", "region_id", epoch_instant("last_updated").alias("last_updated"),
        F.inline("data.stations"),
    )


def _bad(text: str, pattern: str, typed: Column) -> Column:
    trimmed = F.trim(F.col(text))
    return F.col(text).isNotNull() & (~trimmed.rlike(pattern) | typed.isNull())


def station_change_checks(changes: DataFrame) -> DataFrame:
    """Station-change rows with typed values and ``reason``, the first failing column or NULL."""
    lat = F.trim("lat").try_cast("double")
    lon = F.trim("lon").try_cast("double")
    capacity = F.trim("capacity").try_cast("int")
    updated_at = parse_instant(F.trim("updated_at"))
    reason = (
        F.when(_bad("lat", DECIMAL_TEXT, lat), F.lit("bad_lat"))
        .when(_bad("lon", DECIMAL_TEXT, lon), F.lit("bad_lon"))
        .when(_bad("capacity", INTEGER_TEXT, capacity), F.lit("bad_capacity"))
        .when(_bad("updated_at", DATETIME_TEXT, updated_at), F.lit("bad_updated_at"))
    )
    return changes.select(
        "station_id", "name",
        lat.alias("lat_value"), lon.alias("lon_value"), capacity.alias("capacity_value"),
        updated_at.alias("updated_at_value"),
        "lat", "lon", "capacity", "updated_at", "file_name",
        reason.alias("reason"),
    )


class MalformedStationChange(ValueError):
    """Raised in strict mode when a station-change value does not convert."""


def typed_station_changes(changes: DataFrame, *carried: str) -> DataFrame:
    """Station-change rows that convert, typed like the silver station table, after ``carried`` columns."""
    checked = station_change_checks(changes)
    return checked.where(F.col("reason").isNull()).select(
        *carried, "station_id", "name",
        F.col("lat_value").alias("lat"), F.col("lon_value").alias("lon"),
        F.col("capacity_value").alias("capacity"), F.col("updated_at_value").alias("updated_at"),
    )


def quarantine_station_changes(changes: DataFrame) -> DataFrame:
    """Station-change rows that cannot be typed, with all their text and the reason."""
    checked = station_change_checks(changes)
    return checked.where(F.col("reason").isNotNull()).select(
        "station_id", "name", "lat", "lon", "capacity", "updated_at", "file_name", "reason")


def clean_stations(changes: DataFrame, strict: bool = False) -> DataFrame:
    """Silver stations: the newest valid version of each station.

    Greatest ``updated_at`` wins, NULL times last; ties go to the least
    (name, lat, lon, capacity), NULLs last.  In strict mode any malformed
    value fails the job (this runs one small job to look); otherwise
    malformed rows are left out and ``quarantine_station_changes`` reports them.
    """
    if strict:
        bad = quarantine_station_changes(changes).select("reason").first()
        if bad is not None:
            raise MalformedStationChange(f"station change rejected: {bad['reason']}")
    typed = typed_station_changes(changes)
    return latest_per_key(typed, ["station_id"], "updated_at", ["name", "lat", "lon", "capacity"])


# ---------------------------------------------------------------- jobs

def run_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every landed trip row into a fresh silver trip table and return it."""
    use_utc(spark)
    path = f"{run_folder(spark, 'clean-trips')}/silver_trips"
    batch = clean_trips(LandedTables(spark, tables_dir).trip_records)
    # A resent ride may carry another start day, so every stored ride id is compared.
    append_new_keys(spark, batch, path, ["ride_id"], "dt", prune_by_partition=False,
                    schema=schemas.SILVER_TRIPS)
    return read_or_empty(spark, path, schemas.SILVER_TRIPS)


def run_clean_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every landed status document into a fresh silver status table and return it."""
    use_utc(spark)
    path = f"{run_folder(spark, 'clean-status')}/silver_status"
    batch = clean_status(LandedTables(spark, tables_dir).status_polls)
    append_new_keys(spark, batch, path, ["station_id", "last_updated"], "dt",
                    schema=schemas.SILVER_STATUS)
    return read_or_empty(spark, path, schemas.SILVER_STATUS)


def run_clean_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every landed current-weather reading into a fresh silver weather table."""
    use_utc(spark)
    folder = run_folder(spark, "clean-weather")
    path, landed = f"{folder}/silver_weather", LandedTables(spark, tables_dir).weather_current
    weather_rejects(landed).write.parquet(f"{folder}/rejected_weather")
    batch = clean_weather(landed)
    append_new_keys(spark, batch, path, ["observation_time", "latitude", "longitude"], "dt",
                    schema=schemas.SILVER_WEATHER)
    return read_or_empty(spark, path, schemas.SILVER_WEATHER)


def run_clean_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the silver station table from every exported change row (quarantine mode)."""
    use_utc(spark)
    table = VersionedTable(spark, f"{run_folder(spark, 'clean-stations')}/silver_stations")
    table.write(clean_stations(LandedTables(spark, tables_dir).station_changes))
    return table.read(schemas.SILVER_STATIONS)


def run_quarantine_station_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return quarantine_station_changes(LandedTables(spark, tables_dir).station_changes)


def run_flatten_hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the landed hourly documents; those with uneven arrays are written to ``rejected_weather``."""
    use_utc(spark)
    landed = LandedTables(spark, tables_dir).weather_hourly
    hourly_rejects(landed).write.parquet(f"{run_folder(spark, 'hourly-weather')}/rejected_weather")
    return flatten_hourly_weather(landed)


def run_rejected_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    return rejected_weather(t.weather_current, t.weather_hourly)


def run_flatten_station_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return flatten_station_information(LandedTables(spark, tables_dir).station_feed)
