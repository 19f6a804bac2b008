"""The accident search service: filtered totals and time-ordered pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import search as S
from crashlens.plans import tables


def search_accidents(
    spark: SparkSession, folder: str, month=None, district=None, severity=None, hour=None, limit: int = 100, offset: int = 0
) -> DataFrame:
    return S.search_feed(tables.feed(spark, folder), month, district, severity, hour, limit, offset)


def count_matches(spark: SparkSession, folder: str, month=None, district=None, severity=None, hour=None) -> DataFrame:
    return S.count_matches(tables.accidents(spark, folder, numbered=False), month, district, severity, hour)


def search_page(
    spark: SparkSession, folder: str, month=None, district=None, severity=None, hour=None, limit: int = 100, offset: int = 0
) -> DataFrame:
    page = search_accidents(spark, folder, month, district, severity, hour, limit, offset)
    return S.with_total(page, count_matches(spark, folder, month, district, severity, hour), limit, offset)
