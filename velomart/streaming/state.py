"""Continuously maintained tables fed by the status stream.

Both tables use a stored table as their state.  Hourly windows are kept as
append-only partial sums (reports, bike sum, bike count, least docks) of the
status rows each batch adds; reading merges them, so a late document only
appends and nothing is ever rewritten.  Each batch's sums are written before
its rows reach silver and are committed once per batch id, so a batch replayed
after a crash finds the same new rows, sees its sums committed, and counts
nothing twice.  The latest-status table is one row per station and is
committed as a new version each batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart import schemas
from velomart.operators.keyed import first_per_key, new_keys_only
from velomart.plans import silver
from velomart.sinks.files import append_days
from velomart.sinks.stored import read_table
from velomart.sinks.versioned import VersionedTable
from velomart.session import run_folder, use_utc
from velomart.streaming.ingest import STATUS_KEYS, landed_stream, landed_table, run_to_end

WINDOW_STATE = ("station_id string, window_start timestamp, reports bigint, bikes_sum bigint, "
                "bikes_n bigint, min_docks int, day date")
WINDOW_COLUMNS = ["station_id", "window_start", "reports", "bikes_sum", "bikes_n", "min_docks", "day"]
PART_MANIFEST = "batch bigint, attempt string"


def _window_partials(rows: DataFrame) -> DataFrame:
    start = F.date_trunc("hour", "last_updated")
    return rows.groupBy("station_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("num_bikes_available").cast("bigint").alias("bikes_sum"),
        F.count("num_bikes_available").alias("bikes_n"),
        F.min("num_docks_available").alias("min_docks"),
    ).withColumn("day", F.to_date("window_start"))


class BatchParts:
    """Per-batch parts of a table, each committed once in a manifest of (batch, attempt).

    Parts live under ``parts/batch=<id>/attempt=<uuid>``; only committed
    attempts are read, so an attempt cut short by a crash is simply ignored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/manifest"

    def _manifest(self) -> DataFrame | None:
        return read_table(self.spark, self.manifest_path, PART_MANIFEST)

    def committed(self, batch_id: int) -> bool:
        """Whether a part of ``batch_id`` has been committed."""
        manifest = self._manifest()
        return manifest is not None and not manifest.where(F.col("batch") == batch_id).isEmpty()

    def add(self, batch_id: int, part: DataFrame) -> None:
        """Write ``part`` as a new attempt of ``batch_id`` and commit it."""
        attempt = "a" + uuid.uuid4().hex[:12]
        part.write.mode("errorifexists").parquet(f"{self.root}/parts/batch={batch_id}/attempt={attempt}")
        entry = self.spark.createDataFrame([(batch_id, attempt)], PART_MANIFEST)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)

    def read(self) -> DataFrame | None:
        """Every committed part, or None before the first commit."""
        manifest = self._manifest()
        if manifest is None:
            return None
        parts = self.spark.read.parquet(f"{self.root}/parts")
        return parts.join(manifest, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def hourly_window_batches(silver_path: str, windows_path: str):
    """A micro-batch handler: clean, keep only new status keys, record their hourly sums, then store them."""
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = silver.clean_status(batch)
        stored = read_table(spark, silver_path, schemas.SILVER_STATUS)
        # The new rows are a pure function of the batch and of silver, which changes only at the end.
        fresh = new_keys_only(cleaned, stored, STATUS_KEYS, "dt")
        parts = BatchParts(spark, windows_path)
        if not parts.committed(batch_id):
            parts.add(batch_id, _window_partials(fresh).select(*WINDOW_COLUMNS))
        append_days(fresh, silver_path)
    return each


def merged_windows(partials: DataFrame) -> DataFrame:
    """Stored partial sums merged into one row per station and hour."""
    return partials.groupBy("station_id", "window_start").agg(
        F.sum("reports").cast("bigint").alias("reports"), F.sum("bikes_sum").cast("bigint").alias("bikes_sum"),
        F.sum("bikes_n").cast("bigint").alias("bikes_n"), F.min("min_docks").alias("min_docks"))


def hourly_windows(partials: DataFrame) -> DataFrame:
    """The published hourly availability windows from their stored partial sums."""
    return merged_windows(partials).select(
        "station_id", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "reports",
        F.when(F.col("bikes_n") > 0, F.col("bikes_sum") / F.col("bikes_n")).alias("mean_bikes"),
        "min_docks")


def latest_status(rows: DataFrame) -> DataFrame:
    """Each station's newest row; ties by the least bikes, then docks, then report time."""
    return first_per_key(rows, ["station_id"], [
        F.col("last_updated").desc_nulls_last(), F.col("num_bikes_available").asc_nulls_last(),
        F.col("num_docks_available").asc_nulls_last(), F.col("last_reported").asc_nulls_last()])


LATEST_COLUMNS = ["station_id", "last_updated", "num_bikes_available", "num_docks_available", "last_reported"]


def latest_status_batches(state_root: str):
    """A micro-batch handler upserting each station's latest status; older documents never win."""
    def each(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        table = VersionedTable(spark, state_root)
        candidates = silver.clean_status(batch).select(*LATEST_COLUMNS)
        current = table.read()
        if current is not None:
            candidates = candidates.unionByName(current.select(*LATEST_COLUMNS))
        table.write(latest_status(candidates))
    return each


def stream_hourly_windows(spark: SparkSession, landing: str, silver_path: str, windows_path: str,
                          checkpoint: str, glob: str | None = None, files_per_batch: int | None = None
                          ) -> DataFrame:
    """Stream new status documents into silver and the hourly windows; return the windows so far."""
    stream = landed_stream(spark, landing, schemas.STATUS_DOCUMENT, "parquet", glob, files_per_batch)
    run_to_end(stream, hourly_window_batches(silver_path, windows_path), checkpoint)
    stored = BatchParts(spark, windows_path).read()
    if stored is None:
        return hourly_windows(spark.createDataFrame([], WINDOW_STATE))
    return hourly_windows(stored)


def stream_latest_status(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                         glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream new status documents into the latest-status table; return it."""
    stream = landed_stream(spark, landing, schemas.STATUS_DOCUMENT, "parquet", glob, files_per_batch)
    run_to_end(stream, latest_status_batches(state_root), checkpoint)
    current = VersionedTable(spark, state_root).read()
    if current is None:
        return spark.createDataFrame([], schemas.SILVER_STATUS).select(*LATEST_COLUMNS)
    return current.select(*LATEST_COLUMNS)


# ---------------------------------------------------------------- jobs

def run_status_hourly_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed status documents into hourly windows in a fresh folder; return the windows."""
    use_utc(spark)
    folder = run_folder(spark, "status-windows")
    landing, glob = landed_table(spark, tables_dir, "status_polls")
    return stream_hourly_windows(spark, landing, f"{folder}/silver_status", f"{folder}/windows",
                                 f"{folder}/checkpoint", glob)


def run_station_snapshot_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed status documents into a latest-status table; return it."""
    use_utc(spark)
    folder = run_folder(spark, "latest-status")
    landing, glob = landed_table(spark, tables_dir, "status_polls")
    return stream_latest_status(spark, landing, f"{folder}/latest", f"{folder}/checkpoint", glob)
