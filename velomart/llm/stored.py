"""Intermediate tables kept on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velomart.session import run_folder


class Workspace:
    """A fresh folder for one run's intermediate tables.

    A written table cuts the lineage and survives the loss of any executor.
    The result of a run reads from these tables, so they stay in place; whoever
    owns the checkpoint folder expires them.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = run_folder(spark, label)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
