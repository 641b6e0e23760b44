"""Reading the station registry straight from its database.

The read is split over ``partitions`` ranges of a numeric column so several
executors pull rows at once, and the cursor predicate is pushed into the
database's SQL so only changed rows leave it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_registry(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                  changed_after: _dt.datetime | None = None, partition_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None,
                  partitions: int = 1) -> DataFrame:
    """Registry rows over JDBC, optionally only those with ``updated_at`` after ``changed_after``."""
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    if changed_after is not None:
        df = df.where(F.col("updated_at") > F.lit(changed_after).cast("timestamp"))
    return df
