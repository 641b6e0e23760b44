"""Incremental ingestion of landed files with Structured Streaming.

Each stream reads a landing folder under a declared schema; the file source
records which files it has processed in the checkpoint, so a restart reads
only new files.  Every micro-batch goes through ``foreachBatch`` and appends
only keys not yet stored, which makes a replayed batch harmless and keeps the
deduplication state in the table itself instead of in unbounded streaming
state.  Late files, however old, are processed like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomart import schemas
from velomart.operators.keyed import first_per_key
from velomart.plans import silver
from velomart.session import run_folder, use_utc
from velomart.sinks.files import append_new_keys
from velomart.sinks.stored import path_is_dir, read_or_empty

STATUS_KEYS = ["station_id", "last_updated"]
WEATHER_KEYS = ["observation_time", "latitude", "longitude"]


def landed_stream(spark: SparkSession, landing: str, schema: StructType, fmt: str = "parquet",
                  glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a landing folder, read under ``schema``.

    ``fmt`` is ``parquet``, ``json`` (one document per file) or ``csv`` (with
    a header, every field as text).
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "json":
        return reader.option("multiLine", True).option("mode", "FAILFAST").json(landing)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", False).csv(landing)
    return reader.parquet(landing)


def landed_table(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream a landed table from: its own folder, or the parent folder filtered to its file."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if path_is_dir(spark, path):
        return path, None
    return tables_dir, f"{name}.parquet"


def run_to_end(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available now in bounded micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def status_batches(silver_path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler cleaning status documents into silver by new keys."""
    def each(batch: DataFrame, _epoch: int) -> None:
        append_new_keys(batch.sparkSession, silver.clean_status(batch), silver_path, STATUS_KEYS, "dt",
                        schema=schemas.SILVER_STATUS)
    return each


def weather_batches(silver_path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler cleaning weather readings into silver by new keys."""
    def each(batch: DataFrame, _epoch: int) -> None:
        append_new_keys(batch.sparkSession, silver.clean_weather(batch), silver_path, WEATHER_KEYS, "dt",
                        schema=schemas.SILVER_WEATHER)
    return each


def first_file_trips(raw: DataFrame) -> DataFrame:
    """Clean trips where a ride's row comes from the earliest source file that has a surviving copy.

    Within that file the trip cleaner's usual choice applies, so a batch
    holding several files gives what processing them one by one would.
    """
    typed = silver.type_trips(raw.select(*schemas.TRIP_TEXT_COLUMNS, "source_file"))
    kept = typed.where(silver.trip_is_kept(typed))
    order = [F.col("source_file").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in kept.columns if c not in ("ride_id", "source_file")]
    return first_per_key(kept, ["ride_id"], order).drop("source_file")


def trip_batches(silver_path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler appending rides not yet in silver; stored rides keep their row."""
    def each(batch: DataFrame, _epoch: int) -> None:
        append_new_keys(batch.sparkSession, first_file_trips(batch), silver_path, ["ride_id"], "dt",
                        prune_by_partition=False, schema=schemas.SILVER_TRIPS)
    return each


def ingest_status(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                  fmt: str = "parquet", glob: str | None = None, files_per_batch: int | None = None) -> None:
    """Stream every new status document under ``landing`` into silver status, then stop."""
    stream = landed_stream(spark, landing, schemas.STATUS_DOCUMENT, fmt, glob, files_per_batch)
    run_to_end(stream, status_batches(silver_path), checkpoint)


def ingest_weather(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                   fmt: str = "parquet", glob: str | None = None, files_per_batch: int | None = None) -> None:
    """Stream every new current-weather reading under ``landing`` into silver weather, then stop."""
    stream = landed_stream(spark, landing, schemas.CURRENT_WEATHER, fmt, glob, files_per_batch)
    run_to_end(stream, weather_batches(silver_path), checkpoint)


def ingest_trips(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                 fmt: str = "parquet", glob: str | None = None, files_per_batch: int | None = None) -> None:
    """Stream trip rows into silver; landed CSV members take ``source_file`` from their file name.

    All pending files form one batch unless ``files_per_batch`` is set, so that a ride comes from the
    first file by name.  Smaller batches take files in the order of their modification.
    """
    if fmt == "csv":
        text = StructType([f for f in schemas.TRIP_RECORDS.fields if f.name != "source_file"])
        stream = landed_stream(spark, landing, text, fmt, glob, files_per_batch)
        stream = stream.withColumn("source_file", F.col("_metadata.file_name"))
    else:
        stream = landed_stream(spark, landing, schemas.TRIP_RECORDS, fmt, glob, files_per_batch)
    run_to_end(stream, trip_batches(silver_path), checkpoint)


# ---------------------------------------------------------------- jobs

def run_stream_status_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed status documents into a fresh silver status table and return it."""
    use_utc(spark)
    folder = run_folder(spark, "stream-status")
    landing, glob = landed_table(spark, tables_dir, "status_polls")
    ingest_status(spark, landing, f"{folder}/silver_status", f"{folder}/checkpoint", glob=glob)
    return read_or_empty(spark, f"{folder}/silver_status", schemas.SILVER_STATUS)


def run_stream_weather_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed weather readings into a fresh silver weather table and return it."""
    use_utc(spark)
    folder = run_folder(spark, "stream-weather")
    landing, glob = landed_table(spark, tables_dir, "weather_current")
    ingest_weather(spark, landing, f"{folder}/silver_weather", f"{folder}/checkpoint", glob=glob)
    return read_or_empty(spark, f"{folder}/silver_weather", schemas.SILVER_WEATHER)


STREAMED_TRIP_COLUMNS = ["ride_id", "started_at", "ended_at", "start_station_id", "end_station_id",
                         "duration_sec", "dt"]


def run_stream_trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed trip rows into a fresh silver trip table and return its published columns."""
    use_utc(spark)
    folder = run_folder(spark, "stream-trips")
    landing, glob = landed_table(spark, tables_dir, "trip_records")
    ingest_trips(spark, landing, f"{folder}/silver_trips", f"{folder}/checkpoint", glob=glob)
    return read_or_empty(spark, f"{folder}/silver_trips", schemas.SILVER_TRIPS).select(*STREAMED_TRIP_COLUMNS)
