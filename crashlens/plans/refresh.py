"""The full refresh: load, report export, chart data, then the model step.

After the load, the reports and chart read the stored star schema, so the feed
is numbered once.  The model frame (each accident with its first party) is read
from the feed's start rows: joining the stored accidents to their first parties
would be a shuffle join of two fact tables, and on start rows that join is the
identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import reports as R
from crashlens.plans import load
from crashlens.plans.models import frame as model_rows
from crashlens.plans.models import store_model_results
from crashlens.plans.outputs import job_folder
from crashlens.plans.reports import REPORT_NAMES, standard_report, written_rows
from crashlens.sources import export, store
from crashlens.sources.star import read_star_tables


def refresh_all_outputs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run every step; one (step, artifact, rows) row per stored output."""
    root = job_folder(spark, folder, "refresh", target)
    results = []

    loaded = load.write_star(spark, folder, store.join(root, "star"))
    results += [("load", r["table_name"], r["rows"]) for r in loaded.collect()]

    star = read_star_tables(spark, store.join(root, "star"))
    acc, par = star["accidents"], star["parties"]
    causes, vehicles = star["cause_codes"], star["vehicle_codes"]

    reports_out = store.join(root, "reports")
    version = store.new_version(reports_out)
    for name in REPORT_NAMES:
        export.write_csv(standard_report(name, acc, par, causes, vehicles), store.join(reports_out, version, name), single_file=True)
    store.publish(spark, reports_out, version)
    written = written_rows(spark, store.join(reports_out, version), REPORT_NAMES, "report").collect()
    results += [("reports", r["report"], r["rows"]) for r in sorted(written, key=lambda r: REPORT_NAMES.index(r["report"]))]

    chart_out = store.join(root, "charts")
    version = store.new_version(chart_out)
    chart_path = store.join(chart_out, version, "monthly_rain_chart")
    export.write_csv(R.monthly_rain_chart(R.weather_monthly(acc)), chart_path, single_file=True)
    store.publish(spark, chart_out, version)
    results.append(("charts", "monthly_rain_chart", spark.read.option("header", "true").csv(chart_path).count()))

    model_counts = store_model_results(spark, model_rows(spark, folder), store.join(root, "models"))
    results += [("models", r["artifact"], r["rows"]) for r in model_counts.collect()]

    return spark.createDataFrame(results, "step string, artifact string, rows long").withColumn(
        "rows", F.col("rows").cast("long")
    )
