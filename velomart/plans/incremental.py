"""Incremental maintenance: registry upserts, cursor-driven exports and safe appends.

Data is always written before any bookkeeping (cursor, registry version)
moves, and every append compares keys against what is stored, so a job that
dies half-way can simply be run again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velomart import schemas
from velomart.functions import from_utc_micros, stamp_instant, utc_instant
from velomart.operators.keyed import first_per_key, upsert
from velomart.plans import silver
from velomart.plans.quality import feed_document_checks, newest_documents
from velomart.session import run_folder, use_utc
from velomart.sinks.files import (
    append_days,
    append_new_keys,
    export_csv,
    observation_rows,
    observed_count,
    read_csv_export,
    replace_days,
)
from velomart.sinks.keyindex import KeyIndex
from velomart.sinks.stored import path_exists, read_or_empty
from velomart.sinks.versioned import VersionedTable
from velomart.sources import LandedTables

# The cursor row that tracks station exports.
STATIONS_CURSOR = "stations"
EPOCH = _dt.datetime(1970, 1, 1)


# ---------------------------------------------------------------- registry

def sync_station_registry(registry: DataFrame, feed: DataFrame, run_at: _dt.datetime
                          ) -> tuple[DataFrame, DataFrame]:
    """Upsert each region's newest valid station document into the registry.

    A document that repeats a station id or lists a NULL name or id is not
    applied; it is returned in the second frame.  Every station of an applied
    document takes the document's attributes, NULLs included, and
    ``updated_at = run_at``; other registry rows are unchanged and nothing is
    deleted.  A station listed by two applied documents takes the newer one.
    """
    newest = newest_documents(feed)
    checks = feed_document_checks(newest)
    applied = newest.join(checks.where("valid").select("file_name"), "file_name", "left_semi")
    listed = silver.flatten_station_information(applied)
    fed = first_per_key(listed, ["station_id"], [F.col("last_updated").desc_nulls_last(),
                                                 F.col("file_name").desc()])
    stamped = fed.select("station_id", "name", "lat", "lon", "capacity",
                         utc_instant(run_at).alias("updated_at"))
    return upsert(registry, stamped, "station_id"), checks.where(~F.col("valid"))


def default_run_time(feed: DataFrame) -> _dt.datetime:
    """The feed time of the newest landed station document: when a sync of it would run."""
    latest = feed.agg(F.max("last_updated")).first()[0]
    return EPOCH if latest is None else EPOCH + _dt.timedelta(seconds=int(latest))


def changes_since(registry: DataFrame, cursor: _dt.datetime | None, high: _dt.datetime | None) -> DataFrame:
    """Registry rows changed after ``cursor`` and at most ``high``, oldest first.

    Fixing ``high`` before the scan keeps the exported batch and the new
    cursor consistent even while the registry keeps changing.
    """
    if high is None:
        return registry.limit(0)
    cond = F.col("updated_at") <= utc_instant(high)
    if cursor is not None:
        cond = cond & (F.col("updated_at") > utc_instant(cursor))
    else:
        cond = cond & F.col("updated_at").isNotNull()
    return registry.where(cond).orderBy("updated_at")


class CursorTable:
    """Extract cursors kept as a versioned table of (table_name, last_load_time)."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.table = VersionedTable(spark, root)
        self.spark = spark
        if self.table.latest() is None:
            initial = seed if seed is not None else spark.createDataFrame([], schemas.LOAD_CURSORS)
            self.table.write(initial.select("table_name", "last_load_time"))

    def frame(self) -> DataFrame:
        """All cursors, as of the newest committed version."""
        return self.table.read(schemas.LOAD_CURSORS)

    def get(self, name: str) -> _dt.datetime | None:
        """The cursor of ``name``, or None when it has none."""
        row = self.frame().where(F.col("table_name") == name).select(F.unix_micros("last_load_time")).first()
        return None if row is None else from_utc_micros(row[0])

    def seed(self, name: str) -> _dt.datetime:
        """Return the cursor, recording the epoch first when it is missing."""
        current = self.get(name)
        if current is None:
            self.put(name, EPOCH)
            return EPOCH
        return current

    def put(self, name: str, value: _dt.datetime) -> None:
        """Set the cursor of ``name`` by committing a new version of the table."""
        row = self.spark.range(1).select(F.lit(name).alias("table_name"), utc_instant(value).alias("last_load_time"))
        self.table.write(upsert(self.frame(), row, "table_name"))


def extract_station_changes(spark: SparkSession, registry: DataFrame, cursors: CursorTable,
                            export_dir: str, exported_at: _dt.datetime | None = None) -> str | None:
    """Export registry rows changed since the cursor as ``stations_<stamp>.csv``; advance the cursor.

    The stamp is the export time (now, unless given).  Returns the written
    path, or None for an empty batch, which writes no file and leaves the
    cursor alone.  The cursor moves only after the file is committed, to the
    greatest ``updated_at`` in it; a run that dies in between exports the same
    rows again next time, under a new stamp.
    """
    run_at = exported_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    high = from_utc_micros(registry.agg(F.max(F.unix_micros("updated_at"))).first()[0])
    cursor = cursors.get(STATIONS_CURSOR)
    batch = changes_since(registry, cursor, high)
    if batch.isEmpty():
        if cursor is None:
            cursors.seed(STATIONS_CURSOR)
        return None
    path = f"{export_dir.rstrip('/')}/stations_{run_at.strftime('%Y%m%d_%H%M%S')}.csv"
    while path_exists(spark, path):
        # An earlier attempt in the same second left its file behind; never write over it.
        run_at += _dt.timedelta(seconds=1)
        path = f"{export_dir.rstrip('/')}/stations_{run_at.strftime('%Y%m%d_%H%M%S')}.csv"
    newest = Observation("exported")
    export_csv(batch.observe(newest, F.max(F.unix_micros("updated_at")).alias("high")), path)
    cursors.put(STATIONS_CURSOR, from_utc_micros(newest.get["high"]))
    return path


def read_station_export(spark: SparkSession, path: str) -> DataFrame:
    """Read one exported station batch back, typed like the registry."""
    return read_csv_export(spark, path, schemas.STATION_REGISTRY)


def read_station_exports(spark: SparkSession, export_dir: str) -> DataFrame | None:
    """Every station batch exported so far under ``export_dir``, as text with its batch file name.

    None when nothing has been exported yet.
    """
    if not path_exists(spark, export_dir):
        return None
    text = read_csv_export(spark, f"{export_dir.rstrip('/')}/stations_*.csv", schemas.STATION_EXPORT_TEXT)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/(stations_[0-9]{8}_[0-9]{6}\.csv)/", 1)
    return text.select(*schemas.STATION_EXPORT_TEXT.fieldNames(), batch.alias("file_name"))


# ---------------------------------------------------------------- status days

def status_before(polls: DataFrame, instant: str) -> DataFrame:
    """Status documents polled before ``instant`` (UTC), by the stamp in their file name."""
    return polls.where(stamp_instant("file_name") < F.lit(instant).cast("timestamp"))


def status_from(polls: DataFrame, instant: str) -> DataFrame:
    """Status documents polled at or after ``instant`` (UTC), by the stamp in their file name."""
    return polls.where(stamp_instant("file_name") >= F.lit(instant).cast("timestamp"))


# ---------------------------------------------------------------- jobs

def run_sync_station_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the newest station documents into a new registry version and return it."""
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    feed = t.station_feed
    folder = run_folder(spark, "sync-registry")
    registry, rejected = sync_station_registry(t.station_registry, feed, default_run_time(feed))
    rejected.write.mode("errorifexists").parquet(f"{folder}/rejected_documents")
    table = VersionedTable(spark, f"{folder}/registry")
    table.write(registry)
    return table.read(schemas.STATION_REGISTRY)


def run_extract_station_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the registry rows changed since the landed cursor and return the exported batch."""
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    folder = run_folder(spark, "extract-stations")
    cursors = CursorTable(spark, f"{folder}/cursors", seed=t.load_cursors)
    path = extract_station_changes(spark, t.station_registry, cursors, f"{folder}/bronze/stations")
    if path is None:
        return spark.createDataFrame([], schemas.STATION_REGISTRY)
    return read_station_export(spark, path).orderBy("updated_at")


def run_replace_status_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver status up to March, then the days of a late-February-on batch rewritten in place."""
    use_utc(spark)
    polls = LandedTables(spark, tables_dir).status_polls
    path = f"{run_folder(spark, 'replace-days')}/silver_status"
    append_days(silver.clean_status(status_before(polls, "2024-03-01")), path)
    replace_days(silver.clean_status(status_from(polls, "2024-02-25")), path)
    return read_or_empty(spark, path, schemas.SILVER_STATUS)


def run_append_status_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver status up to March, then a batch from late February appended by new keys only."""
    use_utc(spark)
    polls = LandedTables(spark, tables_dir).status_polls
    path = f"{run_folder(spark, 'append-status')}/silver_status"
    keys = ["station_id", "last_updated"]
    append_new_keys(spark, silver.clean_status(status_before(polls, "2024-03-01")), path, keys, "dt",
                    schema=schemas.SILVER_STATUS)
    append_new_keys(spark, silver.clean_status(status_from(polls, "2024-02-20")), path, keys, "dt",
                    schema=schemas.SILVER_STATUS)
    return read_or_empty(spark, path, schemas.SILVER_STATUS)


TRIP_SAMPLE_COLUMNS = ["ride_id", "started_at", "ended_at", "start_station_id", "end_station_id",
                       "duration_sec", "dt"]


def trip_sample(trips: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` silver trips with the least (started_at, ride_id): a fixed trial sample."""
    return trips.orderBy("started_at", "ride_id").limit(n).select(*TRIP_SAMPLE_COLUMNS)


def run_trip_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trial sample and read it back."""
    use_utc(spark)
    path = f"{run_folder(spark, 'trip-sample')}/sample"
    trip_sample(silver.clean_trips(LandedTables(spark, tables_dir).trip_records)).write.parquet(path)
    return spark.read.parquet(path)


BACKFILL_COLUMNS = ["ride_id", "started_at", "ended_at", "start_station_id", "end_station_id",
                    "member_casual", "duration_sec", "dt"]


def backfill_trip_month(spark: SparkSession, raw: DataFrame, month: str, silver_path: str) -> DataFrame:
    """Clean every CSV member of one month and append new rides to silver; return the rides added."""
    rows = raw.where(F.col("source_file").startswith(f"{month}-tripdata_"))
    stored = read_or_empty(spark, silver_path, schemas.SILVER_TRIPS)
    fresh = KeyIndex(spark, silver_path, "ride_id").new_rows(silver.clean_trips(rows), stored).checkpoint()
    append_days(fresh, silver_path)
    return fresh.select(*BACKFILL_COLUMNS)


def run_backfill_trip_month(spark: SparkSession, tables_dir: str, month: str = "202404") -> DataFrame:
    use_utc(spark)
    path = f"{run_folder(spark, 'backfill')}/silver_trips"
    return backfill_trip_month(spark, LandedTables(spark, tables_dir).trip_records, month, path)


STAGING_TABLES = [("stg_stations_raw", "stations", None), ("stg_status_raw", "status", "dt"),
                  ("stg_weather_raw", "weather", "dt"), ("stg_trips_raw", "trips", "dt")]


def load_staging_tables(spark: SparkSession, silver_root: str, staging_root: str) -> DataFrame:
    """Replace each staging table by a new version of its silver table; report rows loaded.

    Day-partitioned silver is read through partition discovery, so ``dt``
    comes back from the folder names; rows are counted during the write.
    Each task writes the days it reads, so no row is shuffled.
    """
    loaded = []
    for table, source, part in STAGING_TABLES:
        if part:
            df = spark.read.parquet(f"{silver_root}/{source}")
        else:
            df = VersionedTable(spark, f"{silver_root}/{source}").read()
        observed, counted = observed_count(df, table)
        target = VersionedTable(spark, f"{staging_root}/{table}")
        target.write(observed, part, grouped=True)
        rows = observation_rows(counted)
        loaded.append((table, target.read().count() if rows is None else rows, part is not None))
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint, partitioned boolean")


def write_silver(spark: SparkSession, t: LandedTables, silver_root: str) -> None:
    """Build the four silver tables from the landed feeds under ``silver_root``."""
    VersionedTable(spark, f"{silver_root}/stations").write(silver.clean_stations(t.station_changes))
    append_new_keys(spark, silver.clean_status(t.status_polls), f"{silver_root}/status",
                    ["station_id", "last_updated"], "dt", schema=schemas.SILVER_STATUS)
    append_new_keys(spark, silver.clean_weather(t.weather_current), f"{silver_root}/weather",
                    ["observation_time", "latitude", "longitude"], "dt", schema=schemas.SILVER_WEATHER)
    append_new_keys(spark, silver.clean_trips(t.trip_records), f"{silver_root}/trips", ["ride_id"], "dt",
                    prune_by_partition=False, schema=schemas.SILVER_TRIPS)


def run_load_staging_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    folder = run_folder(spark, "load-staging")
    write_silver(spark, LandedTables(spark, tables_dir), f"{folder}/silver")
    return load_staging_tables(spark, f"{folder}/silver", f"{folder}/staging")
