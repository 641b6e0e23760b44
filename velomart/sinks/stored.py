"""Looking up and reading what is stored, where there may be nothing yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists on its file system; None when the session cannot tell."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    except Exception:
        return None


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A stored Parquet table, or None when nothing has been written there yet."""
    if path_exists(spark, path) is False:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table under its schema, or an empty frame of that schema."""
    df = read_table(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)
