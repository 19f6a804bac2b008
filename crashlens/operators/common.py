"""Shared report shapes: shares of a total, Pareto tables, top-k, dense spines.

All of these run over already-aggregated rows (one row per group), never over
the fact tables, so an unpartitioned window here spans at most a few hundred
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.numeric import pct_half_up

# Code lists are bounded by their code domains (cause codes 1-131, vehicle codes
# of a letter and two digits); a list larger than this is not a code list and is
# joined without broadcasting.
MAX_BROADCAST_DIMENSION_ROWS = 10_000


_checked_small: dict[tuple[int, int], bool] = {}


def small_dimension(dim: DataFrame, max_rows: int = MAX_BROADCAST_DIMENSION_ROWS) -> DataFrame:
    """Broadcast a dimension only when its row count is proven small.

    The check counts at most ``max_rows + 1`` rows of the dimension itself; above
    the bound the join falls back to the planner's shuffle join.  The verdict is
    remembered per dimension plan, so a code list is counted once per session.
    """
    key = (dim.semanticHash(), max_rows)
    if key not in _checked_small:
        _checked_small[key] = dim.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(dim) if _checked_small[key] else dim


def with_total(df: DataFrame, count_col: str = "n", total_col: str = "_total") -> DataFrame:
    """Add the sum of ``count_col`` over all (aggregated) rows."""
    return df.withColumn(total_col, F.sum(count_col).over(Window.partitionBy()))


def running_share(order: list[Column], count_col: str, total_col: str) -> Column:
    """Cumulative share from running counts in ``order`` (this row included)."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pct_half_up(F.sum(count_col).over(w), F.col(total_col))


def spine(spark: SparkSession, name: str, start: int, stop: int) -> DataFrame:
    """Integer keys ``start .. stop - 1`` as an int column, for gap filling."""
    return spark.range(start, stop).select(F.col("id").cast("int").alias(name))


def dense_counts(spark: SparkSession, counts: DataFrame, key: str, start: int, stop: int) -> DataFrame:
    """Counts per key on a fixed integer range, 0 where a key has no rows."""
    return (
        spine(spark, key, start, stop)
        .join(counts, key, "left")
        .select(key, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
        .orderBy(key)
    )
