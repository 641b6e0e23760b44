"""Keyed selection, deduplication, appends and upserts.

The ``row_number() == 1`` shape is used for "one row per key": Spark plans it
as a partial group limit before the shuffle and a final one after, so copies
of a hot key collapse on the map side and only one shuffle on the key is paid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import null_safe_equal

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  collapse_before_shuffle: bool = True) -> DataFrame:
    """One row per key: the first by ``order``. NULL keys form one group.

    ``order`` should be total over the remaining columns when copies of a key
    can differ, so the choice does not depend on partitioning.  With
    ``collapse_before_shuffle`` (the default) each map task sorts its rows and
    keeps one per key before the shuffle, so a key with a huge number of copies
    never lands whole in one task.  Turn it off only for keys known to be
    unique or nearly so, to shuffle first and sort once.
    """
    if not collapse_before_shuffle:
        df = df.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def least_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str] | None = None,
                  collapse_before_shuffle: bool = True) -> DataFrame:
    """One row per key, the least by ``by`` (default: every other column in order), NULLs last."""
    by = [c for c in df.columns if c not in keys] if by is None else list(by)
    return first_per_key(df, keys, [F.col(c).asc_nulls_last() for c in by], collapse_before_shuffle)


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str,
                   ties: Sequence[str] | None = None) -> DataFrame:
    """Newest row per key, NULL times last; ties broken by ``ties`` ascending, NULLs last."""
    ties = [c for c in df.columns if c not in keys and c != time_col] if ties is None else list(ties)
    order = [F.col(time_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]
    return first_per_key(df, keys, order)


def surplus_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct key values (NULL counted as one value) and the rows beyond the first per key."""
    distinct = F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("long"))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(distinct, F.lit(0)).cast("long").alias("distinct_keys"),
    ).withColumn("surplus", F.col("rows") - F.col("distinct_keys"))


def new_keys_only(batch: DataFrame, target: DataFrame | None, keys: Sequence[str],
                  partition_col: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target``, NULL matching NULL.

    When the key determines ``partition_col`` (as the snapshot time determines
    the day), only the target partitions that the batch touches are scanned: the
    batch's days are read first and become a literal filter, NULL included.
    """
    if target is None:
        return batch
    if partition_col:
        batch = batch.checkpoint()  # computed once, then read for its days and for its rows
        days = [row[0] for row in batch.select(partition_col).distinct().collect()]
        touched = F.col(partition_col).isin([day for day in days if day is not None])
        target = target.where(touched | F.col(partition_col).isNull() if None in days else touched)
    stored = target.select(*keys).alias("__t")
    return batch.alias("__b").join(stored, null_safe_equal("__b", "__t", keys), "left_anti")


def upsert(target: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Target rows whose key the feed lacks, plus every feed row; nothing is deleted."""
    kept = target.join(feed.select(key), key, "left_anti")
    return kept.unionByName(feed.select(*target.columns))
