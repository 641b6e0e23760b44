"""Declared schemas of the landed feeds and of the silver and gold tables.

Readers always pass a schema: inference costs a pass over the data, and a JSON
``true`` read under an integer field silently becomes NULL, so the service
flags are declared as text and normalised later.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STATUS_ELEMENT = _struct(
    ("station_id", StringType()),
    ("num_bikes_available", LongType()),
    ("num_docks_available", LongType()),
    ("is_installed", StringType()),
    ("is_renting", StringType()),
    ("last_reported", LongType()),
)

# One landed station-status document per row.
STATUS_DOCUMENT = _struct(
    ("file_name", StringType()),
    ("region_id", StringType()),
    ("last_updated", LongType()),
    ("ttl", IntegerType()),
    ("data", _struct(("stations", ArrayType(STATUS_ELEMENT)))),
)

STATION_ELEMENT = _struct(
    ("station_id", StringType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("capacity", IntegerType()),
)

# One landed station-information document per row.
STATION_DOCUMENT = _struct(
    ("file_name", StringType()),
    ("region_id", StringType()),
    ("last_updated", LongType()),
    ("ttl", IntegerType()),
    ("data", _struct(("stations", ArrayType(STATION_ELEMENT)))),
)

# The station master table that feeds are upserted into.
STATION_REGISTRY = _struct(
    ("station_id", StringType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("capacity", IntegerType()),
    ("updated_at", TimestampType()),
)

# Exported changed registry rows, all text as read from CSV.
STATION_CHANGES = _struct(
    ("station_id", StringType()),
    ("name", StringType()),
    ("lat", StringType()),
    ("lon", StringType()),
    ("capacity", StringType()),
    ("updated_at", StringType()),
    ("file_name", StringType()),
)

# An exported station batch read back as text, before its file name is attached.
STATION_EXPORT_TEXT = StructType(STATION_CHANGES.fields[:6])

CURRENT_WEATHER = _struct(
    ("file_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("current", _struct(
        ("time", StringType()),
        ("temperature_2m", DoubleType()),
        ("precipitation", DoubleType()),
        ("wind_speed_10m", DoubleType()),
    )),
)

HOURLY_WEATHER = _struct(
    ("file_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("hourly", _struct(
        ("time", ArrayType(StringType())),
        ("temperature_2m", ArrayType(DoubleType())),
        ("precipitation", ArrayType(DoubleType())),
        ("wind_speed_10m", ArrayType(DoubleType())),
    )),
)

# Text columns of a monthly trip CSV member, in header order.
TRIP_TEXT_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
]

TRIP_RECORDS = _struct(*[(c, StringType()) for c in TRIP_TEXT_COLUMNS], ("source_file", StringType()))

LANDED_FILES = _struct(
    ("path", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampType()),
)

TRIP_ARCHIVES = _struct(("path", StringType()), ("content", BinaryType()))

# Trip rows as unpacked from archives; a row with only a path stands for an archive that cannot be opened.
UNPACKED_TRIPS = _struct(("archive_path", StringType()), ("source_file", StringType()),
                         *[(c, StringType()) for c in TRIP_TEXT_COLUMNS])

LOAD_CURSORS = _struct(
    ("table_name", StringType()),
    ("last_load_time", TimestampType()),
)

# Landed raw tables by name.
LANDED = {
    "status_polls": STATUS_DOCUMENT,
    "station_feed": STATION_DOCUMENT,
    "station_registry": STATION_REGISTRY,
    "station_changes": STATION_CHANGES,
    "weather_current": CURRENT_WEATHER,
    "weather_hourly": HOURLY_WEATHER,
    "trip_records": TRIP_RECORDS,
    "landed_files": LANDED_FILES,
    "load_cursors": LOAD_CURSORS,
    "trip_archives": TRIP_ARCHIVES,
}

SILVER_STATIONS = STATION_REGISTRY

SILVER_STATUS = _struct(
    ("station_id", StringType()),
    ("num_bikes_available", IntegerType()),
    ("num_docks_available", IntegerType()),
    ("last_reported", TimestampType()),
    ("last_updated", TimestampType()),
    ("dt", DateType()),
)

SILVER_WEATHER = _struct(
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("temperature", DoubleType()),
    ("precipitation", DoubleType()),
    ("wind_speed", DoubleType()),
    ("observation_time", TimestampType()),
    ("dt", DateType()),
)

SILVER_TRIPS = _struct(
    ("ride_id", StringType()),
    ("rideable_type", StringType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("start_station_name", StringType()),
    ("start_station_id", StringType()),
    ("end_station_name", StringType()),
    ("end_station_id", StringType()),
    ("start_lat", DoubleType()),
    ("start_lng", DoubleType()),
    ("end_lat", DoubleType()),
    ("end_lng", DoubleType()),
    ("member_casual", StringType()),
    ("duration_sec", LongType()),
    ("dt", DateType()),
)

CHECK_VERDICTS = _struct(
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("check_name", StringType()),
    ("failures", LongType()),
    ("passed", BooleanType()),
)
