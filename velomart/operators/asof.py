"""As-of lookups as equi-joins on time buckets.

Each reading becomes an interval ``[time, next time)`` capped at a maximum
age, and is copied into the few hour buckets that interval touches.  The
probe side is never multiplied: each probe row joins on (entity, its own
hour) and keeps the single interval that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def next_times(readings: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Readings with ``__until``, the time of the entity's next reading, or NULL for its last.

    The next reading is found inside (entity, day) first; only a day's last
    reading looks at the first reading of the entity's next day with readings,
    from a window over one summary row per day.  No task sorts an entity's
    whole history.
    """
    timed = readings.where(F.col(time_col).isNotNull()).withColumn("__day", F.to_date(F.col(time_col)))
    in_day = Window.partitionBy(*keys, "__day").orderBy(time_col)
    marked = timed.withColumn("__next_in_day", F.lead(time_col).over(in_day))
    days = timed.groupBy(*keys, "__day").agg(F.min(time_col).alias("__first"))
    by_day = Window.partitionBy(*keys).orderBy("__day")
    days = days.select(*keys, "__day", F.lead("__first").over(by_day).alias("__next_day_first"))
    joined = marked.join(days, [*keys, "__day"])
    return joined.withColumn("__until", F.coalesce("__next_in_day", "__next_day_first")) \
        .drop("__day", "__next_in_day", "__next_day_first")


def reading_intervals(readings: DataFrame, keys: Sequence[str], time_col: str,
                      max_age_seconds: int) -> DataFrame:
    """Readings with ``__until`` (next reading's time, or NULL) and one row per covered hour bucket."""
    t = F.unix_seconds(F.col(time_col))
    spans = next_times(readings, keys, time_col)
    last_second = F.when(
        F.col("__until").isNull(), t + max_age_seconds
    ).otherwise(F.least(F.unix_seconds("__until"), t + max_age_seconds))
    return spans.withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor(t / BUCKET_SECONDS), F.floor(last_second / BUCKET_SECONDS))),
    )


def asof_join(probe: DataFrame, probe_keys: Sequence[str], probe_time: str,
              readings: DataFrame, reading_keys: Sequence[str], reading_time: str,
              max_age_seconds: int, columns: Sequence[str]) -> DataFrame:
    """Each probe row with the latest reading at or before its time, not older than ``max_age_seconds``.

    Keys are matched pairwise (``probe_keys[i]`` to ``reading_keys[i]``).
    Probe rows without a reading keep NULLs in ``columns``.  Readings must be
    unique per (keys, time).
    """
    spans = reading_intervals(readings, reading_keys, reading_time, max_age_seconds).select(
        *[F.col(k).alias(f"__rk{i}") for i, k in enumerate(reading_keys)],
        F.col(reading_time).alias("__rtime"), "__until", "__bucket",
        *[F.col(c).alias(f"__v_{c}") for c in columns],
    )
    probe_t = F.col(probe_time)
    keyed = probe.withColumn("__bucket", F.floor(F.unix_seconds(probe_t) / BUCKET_SECONDS))
    cond = (keyed["__bucket"] == spans["__bucket"])
    for i, k in enumerate(probe_keys):
        cond = cond & (keyed[k] == spans[f"__rk{i}"])
    cond = (cond & (spans["__rtime"] <= probe_t)
            & (spans["__until"].isNull() | (probe_t < spans["__until"]))
            & (F.unix_seconds(probe_t) - F.unix_seconds(spans["__rtime"]) <= max_age_seconds))
    joined = keyed.join(spans, cond, "left")
    return joined.select(
        *probe.columns,
        *[F.col(f"__v_{c}").alias(c) for c in columns],
    )
