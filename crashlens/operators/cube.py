"""Accident totals by every dashboard filter and chart dimension, and the panels they answer.

The rows of the cube have the columns that the dashboard filters act on, so
:func:`crashlens.operators.explore.filter_accidents` selects them like single accidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.numeric import ratio_half_up
from crashlens.operators.common import dense_counts
from crashlens.operators.explore import WEEKDAY_COLUMNS

DIMENSIONS = ("month", "district", "time_period", "severity", "vehicle_category", "hour", "weekday_name")


def _total(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def dashboard_cube(enriched: DataFrame) -> DataFrame:
    """One row per combination of the dimensions that occurs; NULL is a value of its own."""
    return enriched.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_fatal") == 1).alias("fatal_accidents"),
        (_total("deaths_24h") + _total("deaths_2_30d")).alias("deaths"),
        _total("injuries").alias("injuries"),
    )


def kpi_values(cube: DataFrame) -> DataFrame:
    """The headline figures of the selected part of the cube."""
    totals = cube.agg(*[_total(c).alias(c) for c in ("n", "deaths", "injuries")])
    ratio = ratio_half_up(F.col("deaths") + F.col("injuries"), F.col("n"))
    return totals.withColumn("casualties_per_accident", F.coalesce(ratio, F.lit(0.0)))


def monthly_counts(spark: SparkSession, cube: DataFrame) -> DataFrame:
    return dense_counts(spark, cube.groupBy("month").agg(F.sum("n").alias("n")), "month", 1, 13)


def hourly_counts(spark: SparkSession, cube: DataFrame) -> DataFrame:
    return dense_counts(spark, cube.groupBy("hour").agg(F.sum("n").alias("n")), "hour", 0, 24)


def weekday_heat(spark: SparkSession, cube: DataFrame) -> DataFrame:
    """Accidents per hour and weekday, Monday first, zeros included."""
    by_day = [F.sum(F.when(F.col("weekday_name") == name, F.col("n"))).alias(short) for short, name in WEEKDAY_COLUMNS]
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    counts = hours.join(cube.groupBy("hour").agg(*by_day), "hour", "left")
    return counts.select("hour", *[F.coalesce(s, F.lit(0)).cast("long").alias(s) for s, _ in WEEKDAY_COLUMNS]).orderBy("hour")
