"""Reading a feed folder and building the facts and dimensions from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.operators import clean
from crashlens.operators.common import small_dimension
from crashlens.operators.explore import enrich_accidents, selection_predicate
from crashlens.operators.search import POSITION
from crashlens.sources import feed as feed_source


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_source.read_party_feed(spark, folder)


def accidents(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    """The accident fact; ``numbered=False`` leaves out ``accident_id`` (and its shuffle)."""
    f = feed(spark, folder)
    return clean.build_accidents(f) if numbered else clean.accident_rows(f)


def parties(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    """The party fact; ``numbered=False`` leaves out ``accident_id`` (and its shuffle)."""
    f = feed(spark, folder)
    return clean.build_parties(f) if numbered else clean.party_rows(f)


def dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(cause_codes, vehicle_codes with category)."""
    return clean.code_dimensions(
        feed_source.read_cause_codes(spark, folder), feed_source.read_vehicle_codes(spark, folder)
    )


def enriched_accidents(spark: SparkSession, folder: str, numbered: bool = True, positioned: bool = False) -> DataFrame:
    """Labelled accidents; ``positioned`` gives them their feed position in place of an id."""
    causes, vehicles = dimensions(spark, folder)
    if positioned:
        return enrich_accidents(clean.accident_rows(feed(spark, folder), *POSITION), vehicles, causes)
    return enrich_accidents(accidents(spark, folder, numbered), vehicles, causes)


def selected_parties(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """All parties of the accidents that pass the dashboard filters."""
    rows = feed(spark, folder)
    if filters.get("vehicle_categories"):
        _, vehicles = dimensions(spark, folder)
        listed = vehicles.select(F.col("code").alias("vehicle_code"), F.col("category").alias("vehicle_category"))
        rows = rows.join(small_dimension(listed), "vehicle_code", "left")
    judged = rows.withColumn("time_period", C.time_period("hour")).withColumn("severity", C.severity_class("severity_code"))
    return clean.parties_of_accidents(judged, selection_predicate(**filters))
