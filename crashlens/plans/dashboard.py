"""Dashboard jobs: a selection of labelled accidents and the panels over it.

Every job takes the dashboard filters as keyword arguments (``month_from``,
``month_to``, ``districts``, ``periods``, ``severities``,
``vehicle_categories``); without them the selection is every accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import cube, places
from crashlens.operators import explore as X
from crashlens.plans import tables
from crashlens.plans.outputs import job_folder
from crashlens.sources import export, store


def selection(spark: SparkSession, folder: str, numbered: bool = True, **filters) -> DataFrame:
    """The selected labelled accidents; panels that never read ``accident_id``
    pass ``numbered=False`` and skip numbering the feed."""
    return X.filter_accidents(tables.enriched_accidents(spark, folder, numbered), **filters)


def enrich_accidents(spark: SparkSession, folder: str) -> DataFrame:
    return tables.enriched_accidents(spark, folder)


def enrich_parties(spark: SparkSession, folder: str) -> DataFrame:
    _, vehicles = tables.dimensions(spark, folder)
    return X.enrich_parties(tables.parties(spark, folder), vehicles)


SELECTION_SUMMARY_COLUMNS = ["accident_id", "month", "district", "time_period", "severity", "vehicle_category", "is_fatal"]


def filter_accidents(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """The selected accidents with the columns the filters act on, plus the outcome."""
    return selection(spark, folder, **filters).select(*SELECTION_SUMMARY_COLUMNS)


def detail_rows(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return X.detail_rows(selection(spark, folder, **filters))


def selection_preview(spark: SparkSession, folder: str, limit: int = 1000, **filters) -> DataFrame:
    found = X.filter_accidents(tables.enriched_accidents(spark, folder, positioned=True), **filters)
    return X.selection_preview(found, tables.feed(spark, folder), limit)


def fatal_points(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return X.fatal_points(selection(spark, folder, **filters))


def parties_in_selection(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return tables.selected_parties(spark, folder, **filters)


def kpi_values(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return X.kpi_values(selection(spark, folder, numbered=False, **filters))


def monthly_counts(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return X.monthly_counts(spark, selection(spark, folder, numbered=False, **filters))


def hourly_counts(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return X.hourly_counts(spark, selection(spark, folder, numbered=False, **filters))


def weekday_heat(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return X.weekday_heat(spark, selection(spark, folder, numbered=False, **filters))


def density_grid(spark: SparkSession, folder: str, cell_deg: float = 0.01, **filters) -> DataFrame:
    return X.density_grid(selection(spark, folder, numbered=False, **filters), cell_deg)


def accident_hotspots(
    spark: SparkSession, folder: str, cell_deg: float = 0.01, area: places.Area = places.Area(), **filters
) -> DataFrame:
    found = selection(spark, folder, numbered=False, **filters)
    return places.accident_hotspots(spark, found, cell_deg, area)


def dashboard_cube(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store accident totals by every filter and chart dimension, in place of the previous ones.

    :mod:`crashlens.operators.cube` answers the KPI and count panels from them, without a scan
    of single accidents.
    """
    out = job_folder(spark, folder, "cube", target)
    version = store.new_version(out)
    cube.dashboard_cube(tables.enriched_accidents(spark, folder, numbered=False)).write.parquet(store.join(out, version))
    store.publish(spark, out, version)
    return read_dashboard_cube(spark, out)


def read_dashboard_cube(spark: SparkSession, cube_folder: str) -> DataFrame:
    """The totals stored last; fails if there are none."""
    return spark.read.parquet(store.current_folder(spark, cube_folder, "dashboard cube"))


def top_causes(spark: SparkSession, folder: str, k: int = 10, **filters) -> DataFrame:
    return X.top_causes(selection(spark, folder, numbered=False, **filters), k)


def top_vehicles(spark: SparkSession, folder: str, k: int = 10, **filters) -> DataFrame:
    _, vehicles = tables.dimensions(spark, folder)
    return X.frequent_vehicles(tables.selected_parties(spark, folder, **filters), vehicles, k)


def selection_cross(spark: SparkSession, folder: str, k: int = 5, m: int = 3, **filters) -> DataFrame:
    _, vehicles = tables.dimensions(spark, folder)
    parties = tables.selected_parties(spark, folder, **filters)
    return X.vehicles_by_cause(parties, selection(spark, folder, numbered=False, **filters), vehicles, k, m)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return X.filter_options(tables.enriched_accidents(spark, folder, numbered=False))


def export_selection(spark: SparkSession, folder: str, target: str | None = None, **filters) -> DataFrame:
    """Write every detail row of the selection as headed CSV (UTF-8 with BOM).

    The file omits ``accident_id``; it is written in parallel, one headed part
    file per task.  Returns the rows written, with their ids; they are computed once.
    """
    out = job_folder(spark, folder, "selections", target)
    version = store.new_version(out)
    rows_folder = store.join(out, version, "rows")
    X.detail_rows(selection(spark, folder, **filters)).write.parquet(rows_folder)
    rows = spark.read.parquet(rows_folder)
    export.write_csv(rows.drop("accident_id"), store.join(out, version, "selection"), single_file=False)
    store.publish(spark, out, version)
    return rows


def dashboard_selection_view(spark: SparkSession, folder: str, cell_deg: float = 0.01, **filters) -> DataFrame:
    """One dashboard refresh: the selected accidents and their parties are found once and kept
    until the application ends; every panel is derived from them.

    Returns (panel, record) rows, one JSON record per panel row: kpis,
    monthly, hourly, weekday_heat, density, fatal_points, top_causes,
    top_vehicles and selection_cross.
    """
    _, vehicles = tables.dimensions(spark, folder)
    work = job_folder(spark, folder, "dashboard")
    sel = store.working_table(selection(spark, folder, **filters), work)
    involved = tables.selected_parties(spark, folder, **filters).select("cause_code_individual", "vehicle_code")
    parties = store.working_table(involved, work)
    panels = {
        "kpis": X.kpi_values(sel),
        "monthly": X.monthly_counts(spark, sel),
        "hourly": X.hourly_counts(spark, sel),
        "weekday_heat": X.weekday_heat(spark, sel),
        "density": X.density_grid(sel, cell_deg),
        "fatal_points": X.fatal_points(sel),
        "top_causes": X.top_causes(sel),
        "top_vehicles": X.frequent_vehicles(parties, vehicles),
        "selection_cross": X.vehicles_by_cause(parties, sel, vehicles),
    }
    out = None
    for name, df in panels.items():
        rec = df.select(
            F.lit(name).alias("panel"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("record"),
        )
        out = rec if out is None else out.unionByName(rec)
    return out
