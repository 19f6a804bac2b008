"""Accident search: validated equality filters, time-ordered paging and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.accident_ids import number_page
from crashlens.operators.clean import accident_rows

SEARCH_COLUMNS = [
    "accident_id",
    "date",
    "hour",
    "minute",
    "district",
    "location",
    "severity",
    "deaths_24h",
    "deaths_2_30d",
    "injuries",
    "weather_code",
    "cause_code",
    "first_vehicle_code",
    "lon",
    "lat",
]
MAX_PAGE = 1000
SLOT = ("date", "hour", "minute")
POSITION = ("feed_file", "row_no")


class InvalidSearchError(ValueError):
    """A search parameter is out of bounds."""


def search_predicate(month=None, district=None, severity=None, hour=None):
    """Equality filters for the parameters given; bounds are checked first.

    A plain conjunction, so it reaches the Parquet scan (and prunes year/month
    partitions of the stored star); NULL counts as no match in filters and in
    ``count_if``.
    """
    if month is not None and not (1 <= int(month) <= 12):
        raise InvalidSearchError(f"month must be within 1-12, got {month}")
    if hour is not None and not (0 <= int(hour) <= 23):
        raise InvalidSearchError(f"hour must be within 0-23, got {hour}")
    if severity is not None and severity not in ("A1", "A2"):
        raise InvalidSearchError(f"severity must be 'A1' or 'A2', got {severity!r}")
    pred = F.lit(True)
    if month is not None:
        pred = pred & (F.col("month") == int(month))
    if district is not None:
        pred = pred & (F.col("district") == district)
    if severity is not None:
        pred = pred & (F.col("severity") == severity)
    if hour is not None:
        pred = pred & (F.col("hour") == int(hour))
    return pred


def _check_page(limit: int, offset: int) -> None:
    if not (1 <= int(limit) <= MAX_PAGE):
        raise InvalidSearchError(f"limit must be within 1-{MAX_PAGE}, got {limit}")
    if int(offset) < 0:
        raise InvalidSearchError(f"offset must be >= 0, got {offset}")


def _from_page_on(rows: DataFrame, limit: int, offset: int) -> tuple[DataFrame, int]:
    """Only the rows of those minutes that the page touches, and how many of them precede it.

    Rows are counted per minute first, and minutes per day, so the running counts span a
    calendar, never single accidents.  One row with the bounds comes back.
    """
    minutes = rows.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("date").orderBy("hour", "minute").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy(F.col("date").alias("day")).agg(F.sum("n").alias("in_day"))
    days = days.select("day", F.coalesce(F.sum("in_day").over(earlier_days), F.lit(0)).alias("days_before"))
    placed = (
        minutes.withColumn("in_day", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(days, F.col("date").eqNullSafe(F.col("day")))
        .select("n", F.struct(*SLOT).alias("slot"), (F.col("days_before") + F.col("in_day")).alias("before"))
        .filter((F.col("before") < offset + limit) & (F.col("before") + F.col("n") > offset))
    )
    ends = placed.agg(F.min("slot").alias("first"), F.max("slot").alias("last"), F.min("before").alias("before")).first()
    if ends["first"] is None:
        return rows.limit(0), 0
    first, last = (
        F.struct(*[F.lit(ends[end][c]).cast(rows.schema[c].dataType).alias(c) for c in SLOT]) for end in ("first", "last")
    )
    return rows.filter((F.struct(*SLOT) >= first) & (F.struct(*SLOT) <= last)), offset - ends["before"]


def page_of(rows: DataFrame, ties: tuple[str, ...], limit: int, offset: int) -> DataFrame:
    """Rows ``offset`` to ``offset + limit`` by date, hour, minute and then ``ties`` (NULLs first).

    A top-k plan; in front of it, a page further on skips whole minutes by their counts
    instead of gathering all rows before it.
    """
    if offset:
        rows, offset = _from_page_on(rows, limit, offset)
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in (*SLOT, *ties)]).offset(offset).limit(limit)


def search_accidents(
    accidents: DataFrame, month=None, district=None, severity=None, hour=None, limit: int = 100, offset: int = 0
) -> DataFrame:
    """One page of matching stored accidents by date, hour, minute, id (NULLs first)."""
    _check_page(limit, offset)
    found = accidents.filter(search_predicate(month, district, severity, hour)).select(*SEARCH_COLUMNS)
    return page_of(found, ("accident_id",), int(limit), int(offset))


def numbered_page(feed: DataFrame, page: DataFrame) -> DataFrame:
    """Give the start rows of a page, known by their feed position, their accident ids.

    The page is fetched first, so that it is found once; it is as short as the caller asked.
    """
    fetched = page.sparkSession.createDataFrame(page.collect(), page.schema)
    return number_page(feed, fetched, *POSITION)


def search_feed(
    feed: DataFrame, month=None, district=None, severity=None, hour=None, limit: int = 100, offset: int = 0
) -> DataFrame:
    """:func:`search_accidents` straight from the feed, where accidents have no ids yet.

    Ids follow feed order, so the position breaks ties as the id would.  The page is found
    first and only its rows are numbered.
    """
    _check_page(limit, offset)
    found = accident_rows(feed, *POSITION).filter(search_predicate(month, district, severity, hour))
    page = page_of(found.select(*SEARCH_COLUMNS[1:], *POSITION), POSITION, int(limit), int(offset))
    return numbered_page(feed, page).select(*SEARCH_COLUMNS).orderBy(
        *[F.col(c).asc_nulls_first() for c in (*SLOT, "accident_id")]
    )


def count_matches(accidents: DataFrame, month=None, district=None, severity=None, hour=None) -> DataFrame:
    """Matching accidents and all accidents, in one pass."""
    pred = search_predicate(month, district, severity, hour)
    return accidents.agg(F.count_if(pred).alias("matched"), F.count(F.lit(1)).alias("total"))


def search_page(
    accidents: DataFrame, month=None, district=None, severity=None, hour=None, limit: int = 100, offset: int = 0
) -> DataFrame:
    """A page of :func:`search_accidents` with its total."""
    page = search_accidents(accidents, month, district, severity, hour, limit, offset)
    return with_total(page, count_matches(accidents, month, district, severity, hour), limit, offset)


def with_total(page: DataFrame, matches: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of accidents, each row carrying the filtered total, limit and offset.

    ``matches`` comes from :func:`count_matches`; its total is a one-row scalar subquery.
    """
    total = matches.select("matched").scalar()
    return page.select(
        *SEARCH_COLUMNS,
        total.cast("long").alias("total"),
        F.lit(int(limit)).cast("int").alias("limit"),
        F.lit(int(offset)).cast("int").alias("offset"),
    )
