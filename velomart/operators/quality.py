"""Declared data checks as one-row aggregates, stacked into a verdict table.

Each check reads its table once; ``check_suite`` unions the verdicts so a
caller can write them before deciding whether to fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.schemas import CHECK_VERDICTS


def not_null_checks(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One verdict per column: failures is the number of NULL rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]
    stacked = counts.select(F.explode(F.array(*rows)).alias("v"))
    return _verdicts(stacked.select(
        F.lit(table).alias("table_name"), F.col("v.column_name"), F.lit("not_null").alias("check_name"),
        F.col("v.failures")))


def unique_check(df: DataFrame, table: str, column: str) -> DataFrame:
    """Failures is the number of distinct non-NULL values occurring more than once."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                  .where(F.col("count") > 1))
    return _verdicts(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"), "failures"))


def _verdicts(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("table_name").cast("string"), F.col("column_name").cast("string"),
        F.col("check_name").cast("string"), F.col("failures").cast("bigint"),
        (F.col("failures") == 0).alias("passed"))


def check_suite(verdicts: Sequence[DataFrame]) -> DataFrame:
    """All verdicts in one table."""
    out = verdicts[0]
    for v in verdicts[1:]:
        out = out.unionByName(v)
    return out.select(*[F.col(f.name) for f in CHECK_VERDICTS.fields])


class ChecksFailed(RuntimeError):
    """Raised after the verdicts are written when any check fails."""


def enforce(verdicts: DataFrame) -> None:
    """Raise ``ChecksFailed`` naming the failing checks, if any."""
    failing = verdicts.where(~F.col("passed")).select("table_name", "column_name", "check_name",
                                                     "failures").collect()
    if failing:
        names = ", ".join(f"{r[0]}.{r[1]} {r[2]} ({r[3]})" for r in failing)
        raise ChecksFailed(f"checks failed: {names}")


def repeated_values(values: Column) -> Column:
    """How many distinct values (NULL counted as one) occur more than once in an array.

    The array is sorted, NULLs last, and each run of equal neighbours of
    length two or more is counted at its last position; no explode or shuffle.
    """
    s = F.array_sort(values)
    n = F.size(s)

    def run_end(p: Column) -> Column:
        cur = F.try_element_at(s, p)
        prev = F.try_element_at(s, p - 1)
        nxt = F.try_element_at(s, p + 1)
        return cur.eqNullSafe(prev) & F.when(p == n, F.lit(True)).otherwise(~nxt.eqNullSafe(cur))

    positions = F.sequence(F.lit(2), F.greatest(n, F.lit(2)))
    return F.when(n >= 2, F.size(F.filter(positions, run_end))).otherwise(F.lit(0))
