"""Faults of a delivery: accidents delivered more than once, and rows that would break a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import codes
from crashlens.operators.accident_ids import DEFAULT_BLOCK_ROWS, assign_accident_id
from crashlens.operators.common import small_dimension
from crashlens.sources.schemas import POSITION_COLUMNS

# Repeated accidents.


def _values(numbered: DataFrame) -> list[Column]:
    """What two rows must agree in: every column but the position; spaces around a place don't count."""
    names = [c for c in numbered.columns if c not in (*POSITION_COLUMNS, "accident_id")]
    return [F.trim(c).alias(c) if c == "location" else F.col(f"`{c}`") for c in names]


def accident_digests(numbered: DataFrame) -> DataFrame:
    """Each accident's start (feed_file, row_no), parties and a digest of its rows in feed order.

    Only positions and digests are shuffled.  Hashes pass over NULLs, so a row's digest also
    covers which of its values are missing.
    """
    values = _values(numbered)
    row = F.struct(*POSITION_COLUMNS, F.xxhash64(*values, *[v.isNull() for v in values]).alias("hash"))
    runs = numbered.filter(F.col("accident_id") > 0).select("accident_id", row.alias("row")).groupBy("accident_id")
    return runs.agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "accident_id",
        F.col("rows")[0]["feed_file"].alias("feed_file"),
        F.col("rows")[0]["row_no"].alias("row_no"),
        F.size("rows").cast("long").alias("parties"),
        F.xxhash64("rows.hash").alias("digest"),
    )


def suspected_repeats(digests: DataFrame) -> DataFrame:
    """Ids of the accidents whose digest occurs more than once."""
    shared = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return digests.join(shared, "digest", "left_semi").select("accident_id")


def repeated_accidents(numbered: DataFrame, digests: DataFrame, suspects: DataFrame | None = None) -> DataFrame:
    """(accident_id, kept_id) of each accident that repeats an earlier one, row by row.

    A digest that occurs once rules an accident out.  The others are compared by all their
    values, so equal digests of different accidents do no harm.  ``suspects`` can hold the
    :func:`suspected_repeats` as a stored table: its size is known, so few suspects are found
    without a shuffle of all rows.
    """
    suspects = suspected_repeats(digests) if suspects is None else suspects
    row = F.struct(*POSITION_COLUMNS, F.struct(*_values(numbered)).alias("values"))
    content = (
        numbered.join(suspects, "accident_id", "left_semi")
        .select("accident_id", row.alias("row"))
        .groupBy("accident_id")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("accident_id", F.col("rows.values").alias("content"))
    )
    first = content.groupBy("content").agg(F.min("accident_id").alias("kept_id"))
    return content.join(first, "content").filter("accident_id > kept_id").select("accident_id", "kept_id")


def distinct_accidents(digests: DataFrame, repeats: DataFrame) -> DataFrame:
    """One row per distinct accident: where its first delivery starts, its parties and its deliveries."""
    times = repeats.groupBy(F.col("kept_id").alias("accident_id")).agg(F.count(F.lit(1)).alias("again"))
    return (
        digests.join(repeats, "accident_id", "left_anti")
        .join(times, "accident_id", "left")
        .select(
            "accident_id",
            "feed_file",
            "row_no",
            "parties",
            (F.coalesce("again", F.lit(0)) + 1).cast("long").alias("deliveries"),
        )
    )


def accident_states(accidents: DataFrame) -> DataFrame:
    """What tells whether an accident changed: its position, its deaths and a digest of all values but the id.

    Hashes pass over NULLs, so the digest also covers which values are missing.
    """
    values = [F.col(c) for c in sorted(set(accidents.columns) - {*POSITION_COLUMNS, "accident_id"})]
    digest = F.xxhash64(*values, *[v.isNull() for v in values]).alias("digest")
    return accidents.select("accident_id", *POSITION_COLUMNS, "deaths_2_30d", "is_fatal", digest)


def changed_accidents(states: DataFrame, earlier: DataFrame) -> DataFrame:
    """Accidents that are new, or differ from those of an earlier delivery in more than their id.

    Both are :func:`accident_states`.  The position of the accident's first row tells the same
    accident.
    """
    values = F.struct("deaths_2_30d", "is_fatal", "digest")
    before = earlier.select(*POSITION_COLUMNS, values.alias("old"))
    return (
        states.select("accident_id", *POSITION_COLUMNS, values.alias("now"))
        .join(before, list(POSITION_COLUMNS), "left")
        .filter(~F.col("now").eqNullSafe(F.col("old")))
        .select(
            "accident_id",
            F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
            F.col("old.deaths_2_30d").alias("old_deaths_2_30d"),
            F.col("now.deaths_2_30d").alias("deaths_2_30d"),
            F.col("old.is_fatal").alias("old_is_fatal"),
            F.col("now.is_fatal").alias("is_fatal"),
        )
    )


# Screening.

BLOCKING_TESTS = ("no_accident", "impossible_date", "fractional_value")
NOTED_TESTS = ("unlisted_vehicle", "unlisted_cause")
TESTS = (*BLOCKING_TESTS, *NOTED_TESTS)
LARGEST_INT = 2**31 - 1


def is_calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Whether the parts name a day of the calendar; NULL if one is missing."""
    first = F.when(month.between(1, 12) & year.between(1, 9999), F.make_date(year, month, F.lit(1)))
    known = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return F.when(known, first.isNotNull() & day.between(1, F.coalesce(F.dayofmonth(F.last_day(first)), F.lit(0))))


def _failed_tests(feed: DataFrame, cause_codes: DataFrame, vehicle_codes: DataFrame) -> DataFrame:
    """The feed with ``failed_tests``, apart from 'no_accident', which needs the accident id."""
    vehicles = vehicle_codes.select(F.col("code").alias("vehicle_code")).distinct().withColumn("_vehicle", F.lit(True))
    causes = cause_codes.select(F.col("code").cast("double").alias("_cause")).distinct()
    listed = feed.join(small_dimension(vehicles), "vehicle_code", "left").join(
        small_dimension(causes), F.col("cause_code_individual") == F.col("_cause"), "left"
    )
    numbers = [F.col(c).cast("double") for c in codes.INTEGER_CODE_COLUMNS]
    # A number too large for an integer column would stop the load as a fraction does.
    fractional = [n.isNotNull() & ((n != F.rint(n)) | ~(F.abs(n) <= LARGEST_INT)) for n in numbers]
    year = F.col("roc_year") + F.lit(codes.ROC_YEAR_OFFSET)
    tests = {
        "impossible_date": ~is_calendar_date(year, F.col("month"), F.col("day")),
        "fractional_value": F.greatest(*fractional),
        "unlisted_vehicle": F.col("vehicle_code").isNotNull() & F.col("_vehicle").isNull(),
        "unlisted_cause": F.col("cause_code_individual").isNotNull() & F.col("_cause").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(test, name) for name, test in tests.items()]))
    return listed.select(*feed.columns, failed.alias("failed_tests"))


def tested_feed(
    feed: DataFrame, cause_codes: DataFrame, vehicle_codes: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Every feed row with its ``accident_id`` and the ``failed_tests``."""
    tested = assign_accident_id(_failed_tests(feed, cause_codes, vehicle_codes), block_rows=block_rows)
    failed = F.concat(F.array(F.lit("no_accident")), "failed_tests")
    return tested.withColumn("failed_tests", F.when(F.col("accident_id") == 0, failed).otherwise(F.col("failed_tests")))


def blocked_accidents(tested: DataFrame) -> DataFrame:
    """Ids of the accidents with a row that would break the load."""
    blocks = F.arrays_overlap("failed_tests", F.array(*[F.lit(t) for t in BLOCKING_TESTS]))
    return tested.filter(blocks & (F.col("accident_id") > 0)).select("accident_id").distinct()


def screen_feed(tested: DataFrame, blocked: DataFrame) -> DataFrame:
    """Every row of the :func:`tested_feed` with ``quarantined`` in place of its accident id.

    One row that would break the load takes its whole accident along, also across files; rows
    that belong to no accident are quarantined too.  ``blocked`` holds the
    :func:`blocked_accidents`; as a stored table its size is known, so a short list is found
    without a shuffle of all rows.
    """
    outside = F.col("accident_id") == 0
    blocked = blocked.withColumn("_blocked", F.lit(True))
    return (
        tested
        # Rows of no accident have no partner; keys of their own keep them from meeting in one task.
        .withColumn("_key", F.when(outside, -F.col("row_no")).otherwise(F.col("accident_id")))
        .join(blocked.withColumnRenamed("accident_id", "_key"), "_key", "left")
        .withColumn("quarantined", outside | F.col("_blocked").isNotNull())
        .drop("_key", "_blocked", "accident_id")
    )


def screening_report(screened: DataFrame) -> DataFrame:
    """Failed rows per feed file and test, zeros included, beside the file's quarantined rows."""
    counts = screened.groupBy("feed_file").agg(
        F.count_if("quarantined").alias("quarantined_rows"),
        *[F.count_if(F.array_contains("failed_tests", t)).alias(t) for t in TESTS],
    )
    per_test = [
        F.struct(F.lit(t).alias("test"), F.lit(int(t in BLOCKING_TESTS)).alias("blocking"), F.col(t).alias("failed_rows"))
        for t in TESTS
    ]
    return counts.select("feed_file", F.explode(F.array(*per_test)).alias("t"), "quarantined_rows").select(
        "feed_file", "t.test", "t.blocking", "t.failed_rows", "quarantined_rows"
    )
