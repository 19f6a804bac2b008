"""Fatality model jobs: tests, the logistic regression and its stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators import clean, combinations
from crashlens.operators import inference as M
from crashlens.operators.accident_ids import number_first_parties
from crashlens.plans import tables
from crashlens.plans.outputs import job_folder
from crashlens.sources import export, store

CHI_SQUARE_SCHEMA = T.StructType(
    [
        T.StructField("test", T.StringType()),
        T.StructField("chi2", T.DoubleType()),
        T.StructField("dof", T.IntegerType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("cramers_v", T.DoubleType()),
        T.StructField("significant", T.StringType()),
    ]
)
ODDS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("odds_ratio", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("events", T.LongType()),
        T.StructField("frame_rows", T.LongType()),
        T.StructField("event_rate", T.DoubleType()),
        T.StructField("fitted_rows", T.LongType()),
        T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("null_log_likelihood", T.DoubleType()),
        T.StructField("mcfadden_r2", T.DoubleType()),
        T.StructField("lr_p_value", T.DoubleType()),
    ]
)


def frame(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame:
    """The model frame, read from the start rows of the feed (no fact join).

    Statistics never read ``accident_id``, so by default the frame is a
    filtered scan of the start rows; ``numbered=True`` adds the rebuilt ids.
    """
    feed = tables.feed(spark, folder)
    starts = number_first_parties(feed) if numbered else feed.filter(F.col("party_seq") == 1)
    return M.model_frame_from_first_parties(starts)


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    return frame(spark, folder, numbered=True)


def adjusted_district_risk(spark: SparkSession, folder: str) -> DataFrame:
    starts = tables.feed(spark, folder).filter(F.col("party_seq") == 1)
    return M.adjusted_district_risk(spark, M.model_frame_from_first_parties(starts, "district"))


def fatal_combinations(spark: SparkSession, folder: str, min_fatal: int = 5) -> DataFrame:
    accidents = clean.accident_rows(tables.feed(spark, folder), "age")
    return combinations.fatal_combinations(combinations.circumstances(accidents), min_fatal)


def contingency_table(spark: SparkSession, folder: str, factor: str = "vehicle_group") -> DataFrame:
    return M.contingency_table(frame(spark, folder), factor)


def chi_square_tests(spark: SparkSession, folder: str) -> DataFrame:
    return M.chi_square_tests(frame(spark, folder))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Complete cases with their accident ids; levels are found on the un-numbered frame."""
    levels = M.present_levels(M.complete_cases(frame(spark, folder)))
    return M.design_matrix(frame(spark, folder, numbered=True), levels)


def severity_logit(spark: SparkSession, folder: str) -> DataFrame:
    return M.severity_logit(spark, M.design_matrix(frame(spark, folder)))


def odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return M.odds_ratios(severity_logit(spark, folder))


def risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    return M.risk_factors(odds_ratios(spark, folder))


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    f = frame(spark, folder)
    return M.model_summary(spark, f, M.fit_logit(M.design_matrix(f)))


def run_models(spark: SparkSession, model_rows: DataFrame) -> dict[str, DataFrame]:
    """Tests, odds table and summary of one fit over a model frame."""
    design = M.design_matrix(model_rows)
    fit = M.fit_logit(design)
    return {
        "chi_square_tests": M.chi_square_tests(model_rows),
        "odds_ratios": M.odds_ratios(M.severity_logit(spark, design, fit)),
        "model_summary": M.model_summary(spark, model_rows, fit),
        "_fit": fit,
    }


def _caveat(summary: dict) -> str:
    rate = summary["event_rate"]
    rate_text = "n/a" if rate is None else f"{100.0 * rate:.2f}%"
    lines = [
        "Fatality model summary",
        "",
        *[f"{k}: {summary[k]}" for k in SUMMARY_SCHEMA.fieldNames()],
        "",
        f"Caveat: only {summary['events']} of {summary['frame_rows']} accidents ({rate_text}) were fatal;",
        "estimates for rare factor levels are imprecise and odds ratios are associations, not causes.",
    ]
    return "\n".join(lines) + "\n"


def store_model_results(spark: SparkSession, model_rows: DataFrame, target: str) -> DataFrame:
    """Write the test table, odds table (CSV with BOM) and summary as a new version."""
    results = run_models(spark, model_rows)
    version = store.new_version(target)
    folder = store.join(target, version)
    export.write_csv(results["chi_square_tests"], store.join(folder, "chi_square_tests"), single_file=True)
    export.write_csv(results["odds_ratios"], store.join(folder, "odds_ratios"), single_file=True)
    export.write_csv(results["model_summary"], store.join(folder, "model_summary"), single_file=True)
    summary = results["model_summary"].first().asDict()
    fit = results["_fit"]
    text = _caveat(summary)
    if not fit.converged:
        text += f"Non-convergence: {fit.message}\n"
    store.write_text(spark, store.join(folder, "model_summary.txt"), text)
    store.publish(spark, target, version)
    counts = [
        export.read_csv(spark, store.join(folder, name), schema)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("artifact"), "rows")
        for name, schema in (
            ("chi_square_tests", CHI_SQUARE_SCHEMA),
            ("odds_ratios", ODDS_SCHEMA),
            ("model_summary", SUMMARY_SCHEMA),
        )
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def export_model_results(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole model job over the feed; (artifact, rows) of the stored files."""
    return store_model_results(spark, frame(spark, folder), job_folder(spark, folder, "models", target))


def read_model_results(spark: SparkSession, results_folder: str, artifact: str = "odds_ratios") -> DataFrame:
    """A stored table of the latest model run, with its declared schema.

    Fails naming the missing file when no run has been stored.
    """
    schemas = {"chi_square_tests": CHI_SQUARE_SCHEMA, "odds_ratios": ODDS_SCHEMA, "model_summary": SUMMARY_SCHEMA}
    version = store.current_version(spark, results_folder)
    path = store.join(results_folder, version or "<no published run>", artifact)
    if version is None or not store.exists(spark, path):
        raise store.NotBuiltError(f"no stored model results: {path} does not exist")
    return export.read_csv(spark, path, schemas[artifact])


def read_stored_model_results(spark: SparkSession, folder: str) -> DataFrame:
    """The odds table stored by :func:`export_model_results` for this feed folder."""
    return read_model_results(spark, job_folder(spark, folder, "models"))
