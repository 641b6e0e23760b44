"""An index of stored keys, kept in buckets, so that an append need not move the keys of all that is stored.

The index follows from the table's data files and a list of the files it covers.  Each comparison first takes
in the files that are new since the last one, so a run that ends early at any point is made good by the next.
A batch is brought to the buckets; the indexed keys stay where they are.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from velomart.sinks.stored import read_or_empty

COVERED = StructType([StructField("file", StringType(), False)])
BUCKETS = 64


class KeyIndex:
    """The index of ``key``, a text column, for the Parquet table at ``path``; stored next to it.

    Choose ``buckets``, by default ``BUCKETS``, so that the keys of one fit into a task.  Another number starts a new index.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None):
        self.spark, self.key, self.buckets = spark, key, buckets or BUCKETS
        self.root = f"{path.rstrip('/')}_{key}_index_{self.buckets}"
        # Buckets are known only to the catalogue, which needs a name for them in each session.
        self.name = f"key_index_{hashlib.md5(self.root.encode()).hexdigest()}"

    def new_rows(self, batch: DataFrame, stored: DataFrame) -> DataFrame:
        """Rows of ``batch`` whose key is not in ``stored``, the table's rows as read from its files; NULL equals NULL."""
        keys = self._catch_up(stored)
        if keys is None:
            return batch
        fresh = batch.join(keys, self.key, "left_anti").select(*batch.columns)
        return fresh if keys.where(F.col(self.key).isNull()).isEmpty() else fresh.where(F.col(self.key).isNotNull())

    def _catch_up(self, stored: DataFrame) -> DataFrame | None:
        """The indexed keys after taking in data files not covered yet; None if there are no data files."""
        files = stored.inputFiles()
        if not files:
            return None
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (`{self.key}` STRING) USING parquet "
                       f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{self.root}/keys'")
        covered = {file for file, in read_or_empty(self.spark, f"{self.root}/covered", COVERED).collect()}
        fresh = sorted(set(files) - covered)
        if fresh:
            rows = self.spark.read.schema(stored.select(self.key).schema).parquet(*map(unquote, fresh))
            rows.repartition(self.buckets, self.key).write.insertInto(self.name)
            # Keys first: a run that ends here indexes some keys twice, which does no harm.
            self.spark.createDataFrame([(file,) for file in fresh], COVERED).coalesce(1).write.mode("append").parquet(f"{self.root}/covered")
        return self.spark.table(self.name)
