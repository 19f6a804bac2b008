"""The ten standard reports, the summary, the rain chart data and report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators import conflicts, followups, places, repair
from crashlens.operators import reports as R
from crashlens.plans import tables
from crashlens.plans.outputs import job_folder
from crashlens.sources import export, store
from crashlens.sources.feed import CAUSE_CODE_LIST, PARTY_FEED, VEHICLE_CODE_LIST, table_path


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_stats(tables.accidents(spark, folder, numbered=False))


def weather_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return R.weather_monthly(tables.accidents(spark, folder, numbered=False))


def gender_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.gender_stats(tables.parties(spark, folder, numbered=False))


def age_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.age_stats(tables.parties(spark, folder, numbered=False))


def accident_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.accident_summary(tables.accidents(spark, folder, numbered=False))


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_stats(tables.accidents(spark, folder, numbered=False))


def junction_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return places.junction_ranking(tables.accidents(spark, folder, numbered=False))


def vehicle_conflicts(spark: SparkSession, folder: str, cause_code: int | None = None) -> DataFrame:
    return conflicts.vehicle_conflicts(tables.feed(spark, folder), cause_code)


def worst_stretches(spark: SparkSession, folder: str, numbers: int = 100) -> DataFrame:
    return places.worst_stretches(tables.accidents(spark, folder, numbered=False), numbers)


def secondary_accidents(spark: SparkSession, folder: str, minutes: int = 60, metres: float = 500.0) -> DataFrame:
    return followups.secondary_accidents(tables.accidents(spark, folder), minutes, metres)


def reconcile_casualties(spark: SparkSession, folder: str) -> DataFrame:
    return repair.reconcile_casualties(tables.feed(spark, folder))


def cause_severity(spark: SparkSession, folder: str) -> DataFrame:
    return R.cause_severity(tables.accidents(spark, folder, numbered=False), tables.dimensions(spark, folder)[0])


def casualties_by_road_user(spark: SparkSession, folder: str) -> DataFrame:
    return R.casualties_by_road_user(tables.parties(spark, folder, numbered=False))


def time_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.time_period_stats(tables.accidents(spark, folder, numbered=False))


def vehicle_stats(spark: SparkSession, folder: str) -> DataFrame:
    _, vehicles = tables.dimensions(spark, folder)
    return R.vehicle_stats(tables.parties(spark, folder, numbered=False), vehicles)


def district_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.district_stats(tables.accidents(spark, folder, numbered=False))


def cause_stats(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    causes, _ = tables.dimensions(spark, folder)
    return R.cause_stats(tables.accidents(spark, folder, numbered=False), causes, k)


def cause_vehicle_cross(spark: SparkSession, folder: str, k: int = 5, m: int = 5) -> DataFrame:
    causes, vehicles = tables.dimensions(spark, folder)
    return R.cause_vehicle_cross(
        tables.accidents(spark, folder, numbered=False), tables.parties(spark, folder, numbered=False), causes, vehicles, k, m
    )


def party_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.party_count_distribution(tables.parties(spark, folder))


def accidents_by_day(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    return R.accidents_by_day(tables.accidents(spark, folder, numbered=False), days)


def peak_rain_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.peak_rain_month(R.weather_monthly(tables.accidents(spark, folder, numbered=False)))


def monthly_rain_chart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Chart data (months, rainy shares, peak flag), also stored as a CSV file."""
    chart = R.monthly_rain_chart(R.weather_monthly(tables.accidents(spark, folder, numbered=False)))
    out = job_folder(spark, folder, "charts", target)
    version = store.new_version(out)
    export.write_csv(chart, store.join(out, version, "monthly_rain_chart"), single_file=True)
    store.publish(spark, out, version)
    return chart


# The standard reports over the two facts and dimensions, by export name.
REPORT_NAMES = (
    "monthly_stats",
    "weather_monthly",
    "gender_stats",
    "age_stats",
    "hourly_stats",
    "time_period_stats",
    "vehicle_stats",
    "district_stats",
    "cause_stats",
    "cause_vehicle_cross",
)

# Names of the reports in the search service, mapped to report names.
SERVICE_REPORT_NAMES = {
    "monthly": "monthly_stats",
    "hourly": "hourly_stats",
    "time-periods": "time_period_stats",
    "districts": "district_stats",
    "causes": "cause_stats",
    "vehicles": "vehicle_stats",
    "cause-vehicle-cross": "cause_vehicle_cross",
    "gender": "gender_stats",
    "age": "age_stats",
    "weather": "weather_monthly",
}


class UnknownReportError(KeyError):
    """No report has the requested name."""


def standard_report(name: str, accidents: DataFrame, parties: DataFrame, causes: DataFrame, vehicles: DataFrame) -> DataFrame:
    builders = {
        "monthly_stats": lambda: R.monthly_stats(accidents),
        "weather_monthly": lambda: R.weather_monthly(accidents),
        "gender_stats": lambda: R.gender_stats(parties),
        "age_stats": lambda: R.age_stats(parties),
        "hourly_stats": lambda: R.hourly_stats(accidents),
        "time_period_stats": lambda: R.time_period_stats(accidents),
        "vehicle_stats": lambda: R.vehicle_stats(parties, vehicles),
        "district_stats": lambda: R.district_stats(accidents),
        "cause_stats": lambda: R.cause_stats(accidents, causes),
        "cause_vehicle_cross": lambda: R.cause_vehicle_cross(accidents, parties, causes, vehicles),
    }
    if name not in builders:
        raise UnknownReportError(f"unknown report {name!r}; valid names: {', '.join(REPORT_NAMES)}")
    return builders[name]()


def as_records(report: DataFrame) -> DataFrame:
    """(position, record): 1-based position in report order and a JSON object per row.

    Reports are a few hundred rows at most; the window numbering them runs over
    the aggregated rows only.
    """
    indexed = report.withColumn("_seq", F.monotonically_increasing_id())
    return indexed.select(
        F.row_number().over(Window.orderBy("_seq")).cast("int").alias("position"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in report.columns]), {"ignoreNullFields": "false"}).alias("record"),
    )


def report_by_name(spark: SparkSession, folder: str, name: str = "districts") -> DataFrame:
    """One standard report as records, chosen by its service name."""
    if name not in SERVICE_REPORT_NAMES:
        raise UnknownReportError(
            f"report {name!r} not found; valid names: {', '.join(SERVICE_REPORT_NAMES)}"
        )
    lacking = [t for t in (PARTY_FEED, CAUSE_CODE_LIST, VEHICLE_CODE_LIST) if not store.exists(spark, table_path(folder, t))]
    if lacking:
        raise store.NotBuiltError(f"report {name!r} is unavailable: {folder} lacks {', '.join(lacking)}")
    causes, vehicles = tables.dimensions(spark, folder)
    report = standard_report(
        SERVICE_REPORT_NAMES[name],
        tables.accidents(spark, folder, numbered=False),
        tables.parties(spark, folder, numbered=False),
        causes,
        vehicles,
    )
    return as_records(report)


def export_reports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the ten reports as one headed CSV file each (UTF-8 with BOM).

    Each report is a pruned scan of the feed and a small aggregate, so nothing
    is cached; the exports become the current version only after all ten are
    written.  Returns (report, rows) counted from the written files.
    """
    out = job_folder(spark, folder, "reports", target)
    version = store.new_version(out)
    causes, vehicles = tables.dimensions(spark, folder)
    accidents = tables.accidents(spark, folder, numbered=False)
    parties = tables.parties(spark, folder, numbered=False)
    for name in REPORT_NAMES:
        export.write_csv(
            standard_report(name, accidents, parties, causes, vehicles),
            store.join(out, version, name),
            single_file=True,
        )
    store.publish(spark, out, version)
    return written_rows(spark, store.join(out, version), REPORT_NAMES, "report")


def written_rows(spark: SparkSession, folder: str, names, label: str) -> DataFrame:
    """Data rows of each headed CSV folder ``folder/<name>``, counted in one read."""
    paths = [store.join(folder, n) for n in names]
    counted = (
        spark.read.option("header", "true")
        .csv(paths)
        .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias(label))
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    every = spark.createDataFrame([(n,) for n in names], f"{label} string")
    return every.join(counted, label, "left").select(label, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
