"""The landing store: which snapshots and archives have landed, and which still need loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.columns import STAMP_FORMAT
from velomart.session import use_utc
from velomart.sources import LandedTables

# bronze/<feed>/<feed>_<region>_<yyyyMMdd_HHmmss>.json for the four polled feeds.
SNAPSHOT_PATH = (r"^bronze/([^/]+)/(status|weather|weather_hourly|station_information)"
                 r"_([^_/]+)_([0-9]{8}_[0-9]{6})\.json$")
# landing/trips/<yyyyMM>-tripdata.zip, one archive per month.
ARCHIVE_PATH = r"^landing/trips/([0-9]{6})-tripdata\.zip$"
# bronze/trips/<yyyyMM>-tripdata_<n>.csv, an extracted archive member.
MEMBER_PATH = r"^bronze/trips/(([0-9]{6})-tripdata_([0-9]+)\.csv)$"


def snapshot_manifest(files: DataFrame) -> DataFrame:
    """Landed feed snapshots with feed, region and UTC poll time parsed from the name.

    Paths whose stamp does not print back to itself are left out, so the
    poll time always reproduces the original file name.
    """
    folder = F.regexp_extract("path", SNAPSHOT_PATH, 1)
    feed = F.regexp_extract("path", SNAPSHOT_PATH, 2)
    stamp = F.regexp_extract("path", SNAPSHOT_PATH, 4)
    polled_at = F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT))
    parsed = files.where(F.col("path").rlike(SNAPSHOT_PATH) & (folder == feed)).select(
        "path", feed.alias("feed"), F.regexp_extract("path", SNAPSHOT_PATH, 3).alias("region_id"),
        polled_at.alias("polled_at"), stamp.alias("stamp"), "size_bytes", "modified_at")
    return parsed.where(F.date_format("polled_at", STAMP_FORMAT) == F.col("stamp")).drop("stamp")


def landed_members(files: DataFrame) -> DataFrame:
    """Extracted archive members in bronze: member file name, month and member number."""
    return files.where(F.col("path").rlike(MEMBER_PATH)).select(
        F.regexp_extract("path", MEMBER_PATH, 1).alias("member"),
        F.regexp_extract("path", MEMBER_PATH, 2).alias("month"),
        F.regexp_extract("path", MEMBER_PATH, 3).cast("bigint").alias("member_number"))


def landed_archives(files: DataFrame) -> DataFrame:
    """Monthly trip archives in the landing area, with their month."""
    return files.where(F.col("path").rlike(ARCHIVE_PATH)).select(
        "path", F.regexp_extract("path", ARCHIVE_PATH, 1).alias("month"), "size_bytes")


def skip_loaded_archives(files: DataFrame) -> DataFrame:
    """Archives whose month has no CSV member in bronze yet, and so still need loading."""
    loaded = landed_members(files).select("month")
    return landed_archives(files).join(loaded, "month", "left_anti").select("path", "month", "size_bytes")


def run_snapshot_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return snapshot_manifest(LandedTables(spark, tables_dir).landed_files)


def run_skip_loaded_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return skip_loaded_archives(LandedTables(spark, tables_dir).landed_files)
