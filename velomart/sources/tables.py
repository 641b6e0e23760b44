"""Landed feeds kept as Parquet tables, one folder or file per feed, read under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velomart import schemas


class LandedTables:
    """The landed bike-share feeds under one root: ``<root>/<name>.parquet``.

    Reading under the declared schema keeps column pruning and filter pushdown
    at the scan and avoids an inference pass.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Where the landed table ``name`` lives."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The landed table ``name``, under its declared schema when it has one."""
        schema = schemas.LANDED.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDED:
            return self.read(name)
        raise AttributeError(name)
