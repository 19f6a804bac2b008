"""Cleaning the feed into the two fact tables and the two dimensions.

``build_parties`` keeps every feed row; ``build_accidents`` keeps one row per
start row (``party_seq = 1``), copying the accident fields of that row, so
repeated deliveries of an accident stay two accidents, as in the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.functions import codes
from crashlens.operators.accident_ids import DEFAULT_BLOCK_ROWS, assign_accident_id, number_first_parties

PARTY_CODE_COLUMNS = (
    "gender_code",
    "injury_code",
    "cause_code_individual",
    "cause_code_main",
    "drinking_code",
    "license_code",
    "hit_and_run_code",
)


# Row-level derivations over the raw feed (each keeps the source position).


def derive_date(feed: DataFrame) -> DataFrame:
    year = C.gregorian_year("roc_year")
    return feed.select("feed_file", "row_no", year.alias("year"), C.calendar_date(year, "month", "day").alias("date"))


def derive_weekday(feed: DataFrame) -> DataFrame:
    wd = C.weekday_number(C.calendar_date(C.gregorian_year("roc_year"), "month", "day"))
    return feed.select("feed_file", "row_no", wd.alias("weekday")).withColumn(
        "is_weekend", C.weekend_flag("weekday")
    )


def classify_time_period(feed: DataFrame) -> DataFrame:
    return feed.select("feed_file", "row_no", "hour", C.time_period("hour").alias("time_period"))


def null_invalid_values(feed: DataFrame) -> DataFrame:
    return feed.select(
        "feed_file",
        "row_no",
        C.valid_age(C.whole_int("age")).alias("age"),
        C.valid_speed_limit(C.whole_int("speed_limit")).alias("speed_limit"),
    )


def vehicle_category(feed: DataFrame) -> DataFrame:
    return feed.select("feed_file", "row_no", "vehicle_code", C.vehicle_category("vehicle_code").alias("vehicle_category"))


def derive_flags(feed: DataFrame) -> DataFrame:
    return feed.select(
        "feed_file",
        "row_no",
        C.rain_flag("weather_code").alias("is_rain"),
        C.severity_class("severity_code").alias("severity"),
        C.fatal_flag("deaths_24h", "deaths_2_30d").alias("is_fatal"),
    )


def cast_codes(feed: DataFrame) -> DataFrame:
    return feed.select("feed_file", "row_no", *[C.whole_int(c).alias(c) for c in codes.INTEGER_CODE_COLUMNS])


def decode_labels(feed: DataFrame) -> DataFrame:
    wd = C.weekday_number(C.calendar_date(C.gregorian_year("roc_year"), "month", "day"))
    gender = C.whole_int("gender_code")
    return feed.select(
        "feed_file",
        "row_no",
        gender.alias("gender_code"),
        C.gender_label(gender).alias("gender_label"),
        wd.alias("weekday"),
        C.weekday_name(wd).alias("weekday_name"),
    )


# Fact tables.


def _party_projection():
    return [
        F.col("accident_id").cast("long").alias("accident_id"),
        F.col("party_seq").cast("int").alias("party_seq"),
        F.col("vehicle_code"),
        C.vehicle_category("vehicle_code").alias("vehicle_category"),
        C.whole_int("gender_code").alias("gender_code"),
        C.valid_age(C.whole_int("age")).alias("age"),
        *[C.whole_int(c).alias(c) for c in PARTY_CODE_COLUMNS if c != "gender_code"],
    ]


PARTY_FEED_COLUMNS = ["feed_file", "row_no", "party_seq", "vehicle_code", "age", *PARTY_CODE_COLUMNS]


def party_projection(numbered: DataFrame) -> DataFrame:
    """Party columns from numbered feed rows."""
    return numbered.select(_party_projection())


def build_parties(feed: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, base: int = 0) -> DataFrame:
    """One cleaned row per feed row, keyed by the rebuilt accident id."""
    return party_projection(assign_accident_id(feed.select(*PARTY_FEED_COLUMNS), block_rows=block_rows, base=base))


def parties_of_accidents(feed: DataFrame, selected: Column, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The rows of :func:`build_parties` whose accident's first party row fulfils ``selected``.

    The verdict on the first row is carried along its accident while rows are numbered, so
    the feed is never joined with itself.
    """
    judged = feed.select(*PARTY_FEED_COLUMNS, selected.alias("_selected"))
    numbered = assign_accident_id(judged, block_rows=block_rows, flag="_selected")
    return party_projection(numbered.filter((F.col("accident_id") > 0) & F.col("_selected")))


def party_rows(feed: DataFrame) -> DataFrame:
    """The rows of :func:`build_parties` without the accident id.

    For reports that never read the id: numbering costs a shuffle of the feed
    and is skipped; the rows and every other column are the same.
    """
    return feed.withColumn("accident_id", F.lit(None).cast("long")).select(_party_projection()).drop("accident_id")


def accident_projection(first_parties: DataFrame, *beside: str) -> DataFrame:
    """Accident columns from numbered start rows, and those named in ``beside``."""
    year = C.gregorian_year("roc_year")
    date = C.calendar_date(year, "month", "day")
    weekday = C.weekday_number(date)
    return first_parties.select(
        F.col("accident_id").cast("long").alias("accident_id"),
        year.alias("year"),
        "month",
        "day",
        "hour",
        "minute",
        weekday.alias("weekday"),
        C.time_period("hour").alias("time_period"),
        "district",
        "location",
        "deaths_24h",
        "deaths_2_30d",
        "injuries",
        "weather_code",
        C.rain_flag("weather_code").alias("is_rain"),
        C.valid_speed_limit(C.whole_int("speed_limit")).alias("speed_limit"),
        C.whole_int("cause_code_individual").alias("cause_code"),
        F.col("vehicle_code").alias("first_vehicle_code"),
        "lon",
        "lat",
        C.severity_class("severity_code").alias("severity"),
        date.alias("date"),
        C.weekday_name(weekday).alias("weekday_name"),
        C.fatal_flag("deaths_24h", "deaths_2_30d").alias("is_fatal"),
        *beside,
    )


def build_accidents(feed: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, base: int = 0) -> DataFrame:
    """One row per start row of the feed, with derived date, period and flags."""
    return accident_projection(number_first_parties(feed, block_rows=block_rows, base=base))


def accident_rows(feed: DataFrame, *beside: str) -> DataFrame:
    """The rows of :func:`build_accidents` without the accident id, and the feed columns in ``beside``.

    An accident is its start row, so aggregate reports read the start rows
    straight from the scan (with ``party_seq = 1`` pushed into Parquet) and
    skip numbering altogether.
    """
    starts = feed.filter(F.col("party_seq") == 1).withColumn("accident_id", F.lit(None).cast("long"))
    return accident_projection(starts, *beside).drop("accident_id")


def code_dimensions(cause_codes: DataFrame, vehicle_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cause dimension, vehicle dimension with its category by prefix)."""
    vehicles = vehicle_codes.select(
        F.col("code").cast("string"),
        F.col("label").cast("string"),
        C.vehicle_category("code").alias("category"),
    )
    causes = cause_codes.select(F.col("code").cast("int"), F.col("label").cast("string"))
    return causes, vehicles
