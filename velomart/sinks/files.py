"""Parquet and CSV sinks.

Partitioned writes ask adaptive execution to rebalance on the partition
column, so a busy day is split over several files instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from velomart.operators.keyed import new_keys_only
from velomart.sinks.keyindex import KeyIndex
from velomart.sinks.stored import path_is_dir, read_table

# Timestamps in exported CSV keep microseconds and an explicit offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def publish_table(df: DataFrame, path: str, name: str, partition_col: str | None = None) -> DataFrame:
    """Save ``df`` at ``path`` as the catalogue table ``name``, and return the stored table."""
    if partition_col:
        df.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return register_table(df.sparkSession, path, name, df.schema, partition_col)


def register_table(spark: SparkSession, path: str, name: str, schema: StructType, partition_col: str | None = None) -> DataFrame:
    """Let the catalogue table ``name`` read the files at ``path``, so that any session finds them by name.

    An existing table is pointed at the new files and never missing.  Its earlier files stay where they are, and
    a table with other columns is an error rather than dropped.
    """
    stored = spark.read.schema(schema).parquet(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
        days = f"PARTITIONED BY (`{partition_col}`)" if partition_col else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {days} LOCATION '{path}'")
    elif spark.table(name).dtypes == stored.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        if partition_col:
            _move_partitions(spark, path, name, partition_col)
        spark.catalog.refreshTable(name)
    else:
        raise ValueError(f"the catalogue has a table {name} with other columns")
    if partition_col:
        spark.catalog.recoverPartitions(name)
    return stored


def _move_partitions(spark: SparkSession, path: str, name: str, partition_col: str) -> None:
    """Point the partitions that the catalogue lists for a table at ``path``; each keeps its own folder otherwise."""
    folders = {folder for folder, in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for folder in sorted(folders):
        value = folder.removeprefix(f"{partition_col}=")
        if value == "__HIVE_DEFAULT_PARTITION__":  # found again with the new partitions
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (`{partition_col}` = NULL)")
        elif path_is_dir(spark, f"{path}/{folder}"):
            spark.sql(f"ALTER TABLE {name} PARTITION (`{partition_col}` = '{value}') SET LOCATION '{path}/{folder}'")
        else:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (`{partition_col}` = '{value}')")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a view named ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def append_days(df: DataFrame, path: str, partition_col: str = "dt") -> None:
    """Add rows to day partitions, leaving stored files alone."""
    df.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def replace_days(df: DataFrame, path: str, partition_col: str = "dt") -> None:
    """Rewrite only the partitions present in ``df``; other days stay untouched."""
    (df.hint("rebalance", partition_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def append_new_keys(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                    partition_col: str | None = "dt", prune_by_partition: bool = True,
                    schema: StructType | None = None) -> None:
    """Append the rows of ``batch`` whose key is not stored at ``path`` yet.

    The stored table is the deduplication state, so a rerun, a replayed file or
    a restarted stream adds nothing, and no streaming state grows without
    bound.  ``prune_by_partition`` compares only the stored days the batch
    touches; use it only when the key determines the partition.  Where a single text key
    does not, an index of all stored keys spares them the shuffle.
    """
    target = read_table(spark, path, schema)
    if partition_col and not prune_by_partition and target is not None and [batch.schema[k].dataType for k in keys] == [StringType()]:
        fresh = KeyIndex(spark, path, keys[0]).new_rows(batch, target)
    else:
        fresh = new_keys_only(batch, target, keys,
                              partition_col if (prune_by_partition and partition_col) else None)
    if partition_col:
        append_days(fresh, path, partition_col)
    else:
        fresh.write.mode("append").parquet(path)


def observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row count collected while it is written, and the observation to read it from."""
    counted = Observation(name)
    return df.observe(counted, F.count(F.lit(1)).alias("rows")), counted


def observation_rows(counted: Observation) -> int | None:
    """The observed row count; None when adaptive execution dropped the counter with an empty plan."""
    return counted.get.get("rows")


def export_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, in the frame's order, timestamps to the microsecond."""
    (df.write.mode("errorifexists").option("header", True)
       .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` under ``schema``, blanks and embedded newlines kept."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
