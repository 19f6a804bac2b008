"""Dashboard drill-downs over a selection of labelled accidents.

``enrich_accidents`` labels every accident once; ``filter_accidents`` turns the
user's filters into one predicate, giving a *selection* that every panel below
reads.  Panels that need parties take all parties of the selected accidents: stored ones by
a semi join on ``accident_id``, those of a feed by carrying each first party's verdict
along its accident.  Unlike the SQL reports, panels drop unlisted codes (a NULL
label), and vehicle categories come from the vehicle dimension, so an unlisted
code has no category here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.numeric import pct_half_up, ratio_half_up
from crashlens.operators.common import dense_counts, small_dimension
from crashlens.operators.search import POSITION, numbered_page

ENRICHED_ACCIDENT_COLUMNS = [
    "accident_id",
    "month",
    "hour",
    "date",
    "weekday_name",
    "time_period",
    "district",
    "location",
    "severity",
    "deaths_24h",
    "deaths_2_30d",
    "injuries",
    "weather_code",
    "is_fatal",
    "lon",
    "lat",
    "cause_code",
    "feed_file",
    "row_no",
]
DETAIL_COLUMNS = [
    "accident_id",
    "date",
    "hour",
    "district",
    "location",
    "severity",
    "deaths_24h",
    "deaths_2_30d",
    "injuries",
    "vehicle_label",
    "cause_label",
    "weather_code",
]


def enrich_accidents(accidents: DataFrame, vehicle_dim: DataFrame, cause_codes: DataFrame) -> DataFrame:
    """Every accident with its first party's vehicle category and label and its cause label."""
    vehicles = small_dimension(
        vehicle_dim.select(
            F.col("code").alias("first_vehicle_code"),
            F.col("category").alias("vehicle_category"),
            F.col("label").alias("vehicle_label"),
        )
    )
    causes = small_dimension(cause_codes.select(F.col("code").alias("cause_code"), F.col("label").alias("cause_label")))
    keep = [c for c in ENRICHED_ACCIDENT_COLUMNS if c in accidents.columns]
    return (
        accidents.select(*keep, "first_vehicle_code")
        .join(vehicles, "first_vehicle_code", "left")
        .join(causes, "cause_code", "left")
        .select(*keep, "vehicle_category", "vehicle_label", "cause_label")
    )


def enrich_parties(parties: DataFrame, vehicle_codes: DataFrame) -> DataFrame:
    """Every party with the label of its exact vehicle code (NULL if unlisted)."""
    labels = small_dimension(vehicle_codes.select(F.col("code").alias("vehicle_code"), F.col("label").alias("vehicle_label")))
    return parties.join(labels, "vehicle_code", "left").select("accident_id", "cause_code_individual", "vehicle_label")


def selection_predicate(
    month_from: int = 1,
    month_to: int = 12,
    districts: Iterable[str] | None = None,
    periods: Iterable[str] | None = None,
    severities: Iterable[str] | None = None,
    vehicle_categories: Iterable[str] | None = None,
):
    """One predicate for the dashboard filters; reversed month bounds are swapped.

    An empty or missing list means no filter on that column; a NULL in a
    filtered column never passes (a filter drops rows whose predicate is NULL).
    The predicate is a plain conjunction so that Parquet pushdown and partition
    pruning apply when the accidents come from the stored star.
    """
    lo, hi = sorted((int(month_from), int(month_to)))
    pred = F.col("month").between(lo, hi)
    for col, values in (
        ("district", districts),
        ("time_period", periods),
        ("severity", severities),
        ("vehicle_category", vehicle_categories),
    ):
        values = list(values or [])
        if values:
            pred = pred & F.col(col).isin(values)
    return pred


def filter_accidents(enriched: DataFrame, **filters) -> DataFrame:
    """The labelled accidents passing the filters, all columns unchanged."""
    return enriched.filter(selection_predicate(**filters))


def detail_rows(selection: DataFrame) -> DataFrame:
    return selection.select(*DETAIL_COLUMNS)


PREVIEW_COLUMNS = [c for c in DETAIL_COLUMNS if c != "weather_code"]


def selection_preview(selection: DataFrame, feed: DataFrame, limit: int = 1000) -> DataFrame:
    """The first ``limit`` selected accidents by id, without weather.

    ``selection`` carries feed positions in place of ids.  Ids follow feed order, so the
    preview is found by position, and only its rows are numbered.
    """
    first = selection.select(*PREVIEW_COLUMNS[1:], *POSITION).orderBy(*POSITION).limit(limit)
    return numbered_page(feed, first).select(*PREVIEW_COLUMNS).orderBy("accident_id")


def fatal_points(selection: DataFrame) -> DataFrame:
    """Fatal accidents with both coordinates, labelled 'yyyy-MM-dd location'."""
    return selection.filter(
        (F.col("is_fatal") == 1) & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    ).select(
        "accident_id",
        "lon",
        "lat",
        "date",
        "location",
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(" "), F.col("location")).alias("label"),
    )


def parties_in_selection(parties: DataFrame, selection: DataFrame) -> DataFrame:
    """All parties of the selected accidents.

    Id 0 (rows before the feed's first accident) is never an accident; it is
    dropped before the join so a long lead-in cannot become a hot join key.
    """
    return parties.filter(F.col("accident_id") > 0).join(selection.select("accident_id"), "accident_id", "left_semi")


def kpi_values(selection: DataFrame) -> DataFrame:
    """Accidents, deaths within 30 days, injuries, casualties per accident; 0 when empty."""

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    agg = selection.agg(
        F.count(F.lit(1)).alias("n"),
        (total("deaths_24h") + total("deaths_2_30d")).alias("deaths"),
        total("injuries").alias("injuries"),
    )
    return agg.select(
        "n",
        "deaths",
        "injuries",
        F.coalesce(ratio_half_up(F.col("deaths") + F.col("injuries"), F.col("n")), F.lit(0.0)).alias(
            "casualties_per_accident"
        ),
    )


def monthly_counts(spark: SparkSession, selection: DataFrame) -> DataFrame:
    """Twelve rows, month 1-12, zero-filled."""
    counts = selection.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    return dense_counts(spark, counts, "month", 1, 13)


def hourly_counts(spark: SparkSession, selection: DataFrame) -> DataFrame:
    """24 rows, hour 0-23, zero-filled; NULL or out-of-range hours are not counted."""
    counts = selection.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    return dense_counts(spark, counts, "hour", 0, 24)


WEEKDAY_COLUMNS = (
    ("mon", "Monday"),
    ("tue", "Tuesday"),
    ("wed", "Wednesday"),
    ("thu", "Thursday"),
    ("fri", "Friday"),
    ("sat", "Saturday"),
    ("sun", "Sunday"),
)


def weekday_heat(spark: SparkSession, selection: DataFrame) -> DataFrame:
    """Dense 24 x 7 hour-by-weekday counts, Monday first.

    One conditional aggregate per weekday instead of a pivot: a single hash
    aggregate with no extra distinct-values job.
    """
    counts = selection.groupBy("hour").agg(
        *[F.count_if(F.col("weekday_name") == name).alias(short) for short, name in WEEKDAY_COLUMNS]
    )
    hours = spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(counts, "hour", "left")
        .select("hour", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s, _ in WEEKDAY_COLUMNS])
        .orderBy("hour")
    )


def density_grid(selection: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Accidents per square grid cell of ``cell_deg`` degrees (non-NULL coordinates)."""
    cell = F.lit(float(cell_deg))
    return (
        selection.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy(
            F.floor(F.col("lon") / cell).cast("long").alias("cell_x"),
            F.floor(F.col("lat") / cell).cast("long").alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_causes(selection: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent listed causes of a selection (by code; ties: smaller code)."""
    return (
        selection.filter(F.col("cause_code").isNotNull() & F.col("cause_label").isNotNull())
        .groupBy("cause_code", F.col("cause_label").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "cause_code")
        .limit(k)
    )


def _vehicle_counts(selected_parties: DataFrame, vehicle_codes: DataFrame, keys: list[str]) -> DataFrame:
    """Parties per (keys, vehicle_label): counted by code first, then labelled."""
    by_code = selected_parties.groupBy(*keys, "vehicle_code").agg(F.count(F.lit(1)).alias("n"))
    labels = small_dimension(vehicle_codes.select(F.col("code").alias("vehicle_code"), F.col("label").alias("vehicle_label")))
    return by_code.join(labels, "vehicle_code", "left").groupBy(*keys, "vehicle_label").agg(
        F.sum("n").cast("long").alias("n")
    )


def top_vehicles(parties: DataFrame, selection: DataFrame, vehicle_codes: DataFrame, k: int = 10) -> DataFrame:
    """:func:`frequent_vehicles` of stored parties."""
    return frequent_vehicles(parties_in_selection(parties, selection), vehicle_codes, k)


def frequent_vehicles(selected_parties: DataFrame, vehicle_codes: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent vehicle labels among all parties of a selection."""
    counts = _vehicle_counts(selected_parties, vehicle_codes, [])
    return counts.filter(F.col("vehicle_label").isNotNull()).orderBy(F.desc("n"), "vehicle_label").limit(k)


def selection_cross(
    parties: DataFrame, selection: DataFrame, vehicle_codes: DataFrame, k: int = 5, m: int = 3
) -> DataFrame:
    """:func:`vehicles_by_cause` of stored parties."""
    return vehicles_by_cause(parties_in_selection(parties, selection), selection, vehicle_codes, k, m)


def vehicles_by_cause(
    selected_parties: DataFrame, selection: DataFrame, vehicle_codes: DataFrame, k: int = 5, m: int = 3
) -> DataFrame:
    """For the selection's top k causes, the m vehicle labels most involved.

    ``selected_parties`` are all parties of the accidents in ``selection``.  The denominator
    is those with that cause, unlabelled ones included.  The k causes are broadcast (k rows).
    """
    causes = top_causes(selection, k).select(
        F.col("cause_code").alias("cause_code_individual"),
        F.col("label").alias("cause_label"),
        F.col("n").alias("_cause_n"),
    )
    selected = selected_parties.join(F.broadcast(causes), "cause_code_individual")
    counts = _vehicle_counts(selected, vehicle_codes, ["cause_code_individual", "cause_label", "_cause_n"])
    counts = counts.withColumn("_cause_total", F.sum("n").over(Window.partitionBy("cause_code_individual")))
    rank = Window.partitionBy("cause_code_individual").orderBy(F.desc("n"), "vehicle_label")
    return (
        counts.filter(F.col("vehicle_label").isNotNull())
        .withColumn("_rank", F.row_number().over(rank))
        .filter(F.col("_rank") <= m)
        .orderBy(F.desc("_cause_n"), "cause_code_individual", F.desc("n"), "vehicle_label")
        .select(
            F.col("cause_code_individual").alias("cause_code"),
            "cause_label",
            "vehicle_label",
            "n",
            pct_half_up("n", "_cause_total").alias("pct"),
        )
    )


def filter_options(enriched: DataFrame) -> DataFrame:
    """Distinct non-NULL districts and vehicle categories offered as filters."""
    options = enriched.select(
        F.explode(
            F.array(
                F.struct(F.lit("district").alias("dimension"), F.col("district").alias("value")),
                F.struct(F.lit("vehicle_category").alias("dimension"), F.col("vehicle_category").alias("value")),
            )
        ).alias("o")
    ).select("o.dimension", "o.value")
    return options.filter(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")
