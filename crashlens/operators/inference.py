"""Statistical inference on fatality: chi-square tests and a logistic model.

The model frame has one row per accident with its first party's attributes.
Tests and the fit run on Spark: the contingency tables are one grouped
aggregate over the frame, and the logistic regression is MLlib's
``GeneralizedLinearRegression`` (binomial family, logit link, no penalty),
fitted on the distinct feature rows weighted by their counts.  Only the fitted
coefficients - one number per term - come back to the driver.

Each statistic uses its own rows: a test drops only rows with a NULL factor,
the fit uses complete cases, and the event rate uses the whole frame.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import codes
from crashlens.functions import columns as C
from crashlens.functions.numeric import Z_975, chi2_upper_tail, normal_two_sided_p

log = logging.getLogger(__name__)


MODEL_FRAME_COLUMNS = [
    "accident_id",
    "is_fatal",
    "is_rain",
    "time_period",
    "weekday",
    "speed_limit",
    "age",
    "gender_code",
    "vehicle_category",
    "vehicle_group",
    "is_weekend",
]


def _frame_projection(df: DataFrame, *beside: str) -> DataFrame:
    keep = [c for c in ("accident_id",) if c in df.columns] + list(beside)
    return df.select(
        *keep,
        "is_fatal",
        "is_rain",
        "time_period",
        "weekday",
        "speed_limit",
        "age",
        "gender_code",
        "vehicle_category",
        C.vehicle_group("vehicle_category").alias("vehicle_group"),
        C.weekend_flag("weekday").alias("is_weekend"),
    )


def model_frame(accidents: DataFrame, parties: DataFrame) -> DataFrame:
    """Accidents joined to their first party (``party_seq = 1``), one row each."""
    first = parties.filter(F.col("party_seq") == 1).select("accident_id", "age", "gender_code", "vehicle_category")
    acc = accidents.select("accident_id", "is_fatal", "is_rain", "time_period", "weekday", "speed_limit")
    return _frame_projection(acc.join(first, "accident_id"))


def model_frame_from_first_parties(first_parties: DataFrame, *beside: str) -> DataFrame:
    """The model frame straight from the start rows of the feed, with their columns in ``beside``.

    The first party of accident ``i`` is the start row that opened it, so the
    join of :func:`model_frame` is the identity on start rows and is skipped.
    Without an ``accident_id`` column (un-numbered start rows) the frame has no
    id either: the tests, the fit and the summary never read it.
    """
    year = C.gregorian_year("roc_year")
    weekday = C.weekday_number(C.calendar_date(year, "month", "day"))
    ids = [F.col("accident_id").cast("long").alias("accident_id")] if "accident_id" in first_parties.columns else []
    return _frame_projection(
        first_parties.select(
            *ids,
            *beside,
            C.fatal_flag("deaths_24h", "deaths_2_30d").alias("is_fatal"),
            C.rain_flag("weather_code").alias("is_rain"),
            C.time_period("hour").alias("time_period"),
            weekday.alias("weekday"),
            C.valid_speed_limit(C.whole_int("speed_limit")).alias("speed_limit"),
            C.valid_age(C.whole_int("age")).alias("age"),
            C.whole_int("gender_code").alias("gender_code"),
            C.vehicle_category("vehicle_code").alias("vehicle_category"),
        ),
        *beside,
    )


# Contingency tables and chi-square tests.

TESTS = (
    ("rain x fatal", "is_rain"),
    ("time period x fatal", "time_period"),
    ("vehicle group x fatal", "vehicle_group"),
)


def _cells(frame: DataFrame, factors: list[tuple[str, str]], outcome: str) -> DataFrame:
    """Dense (test, level, outcome, n) cells over observed levels and outcomes.

    One pass over the frame: the factors are unpivoted into (test, level) rows,
    counted per outcome value, and zero cells are kept by emitting both outcome
    counts of every level - no cross join of the margins.
    """
    long = frame.select(
        F.col(outcome).alias("_outcome"),
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("test"), F.col(f).cast("string").alias("level")) for t, f in factors])
        ).alias("_f"),
    ).select("_f.test", "_f.level", "_outcome")
    per_level = (
        long.filter(F.col("level").isNotNull())
        .groupBy("test", "level")
        .agg(F.count_if(F.col("_outcome") == 0).alias("n0"), F.count_if(F.col("_outcome") == 1).alias("n1"))
    )
    by_test = Window.partitionBy("test")
    per_level = per_level.withColumn("_any0", F.sum("n0").over(by_test) > 0).withColumn(
        "_any1", F.sum("n1").over(by_test) > 0
    )
    return (
        per_level.select(
            "test",
            "level",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("outcome"), F.col("n0").alias("n"), F.col("_any0").alias("_seen")),
                    F.struct(F.lit(1).alias("outcome"), F.col("n1").alias("n"), F.col("_any1").alias("_seen")),
                )
            ).alias("_c"),
        )
        .filter(F.col("_c._seen"))
        .select("test", "level", F.col("_c.outcome").alias("outcome"), F.col("_c.n").cast("long").alias("n"))
    )


def contingency_table(frame: DataFrame, factor: str = "vehicle_group", outcome: str = "is_fatal") -> DataFrame:
    """Counts of (level, outcome) over observed values, zero cells included."""
    if factor not in ("is_rain", "time_period", "vehicle_group"):
        raise ValueError(f"unknown factor {factor!r}")
    return _cells(frame, [(factor, factor)], outcome).select("level", "outcome", "n").orderBy("level", "outcome")


def chi_square_tests(frame: DataFrame, outcome: str = "is_fatal") -> DataFrame:
    """Pearson tests of rain, time period and vehicle group against fatality.

    Yates' continuity correction applies when a table has one degree of
    freedom; Cramér's V uses the corrected statistic.
    """
    cells = _cells(frame, list(TESTS), outcome)
    by_test = Window.partitionBy("test")
    cells = (
        cells.withColumn("_row", F.sum("n").over(Window.partitionBy("test", "level")))
        .withColumn("_col", F.sum("n").over(Window.partitionBy("test", "outcome")))
        .withColumn("_N", F.sum("n").over(by_test))
        .withColumn("_r", F.size(F.collect_set("level").over(by_test)))
        .withColumn("_c", F.size(F.collect_set("outcome").over(by_test)))
    )
    cells = cells.withColumn("_dof", (F.col("_r") - 1) * (F.col("_c") - 1)).withColumn(
        "_E", F.col("_row").cast("double") * F.col("_col") / F.col("_N")
    )
    dev = F.abs(F.col("n") - F.col("_E"))
    corr = F.when(F.col("_dof") == 1, F.least(F.lit(0.5), dev)).otherwise(F.lit(0.0))
    cells = cells.withColumn("_term", F.pow(dev - corr, 2) / F.col("_E"))
    per_test = cells.groupBy("test").agg(
        F.sum("_term").alias("_chi2"),
        F.first("_dof").alias("dof"),
        F.first("_N").alias("_N"),
        F.least(F.first("_r"), F.first("_c")).alias("_k"),
    )
    chi2 = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_chi2"))
    per_test = per_test.withColumn("_chi2", chi2).withColumn(
        "_p", F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_upper_tail("dof", "_chi2"))
    )
    order = F.create_map(*[x for i, (t, _) in enumerate(TESTS) for x in (F.lit(t), F.lit(i))])
    # A factor without any value has no table: its test says nothing, as with one level.
    every = frame.sparkSession.createDataFrame([(t,) for t, _ in TESTS], "test string")
    per_test = every.join(per_test, "test", "left").fillna({"dof": 0, "_chi2": 0.0, "_p": 1.0})
    return per_test.select(
        "test",
        F.round("_chi2", 3).alias("chi2"),
        F.col("dof").cast("int").alias("dof"),
        F.round("_p", 5).alias("p_value"),
        F.when(F.col("_k") > 1, F.round(F.sqrt(F.col("_chi2") / (F.col("_N") * (F.col("_k") - 1))), 4)).alias(
            "cramers_v"
        ),
        F.when(F.col("_p") < 0.05, "yes").otherwise("no").alias("significant"),
    ).orderBy(F.try_element_at(order, F.col("test")))


# Logistic regression.

PERIOD_DUMMIES = (
    ("period_early_morning", codes.EARLY_MORNING),
    ("period_morning", codes.MORNING),
    ("period_night", codes.NIGHT),
)
PERIOD_BASE = codes.AFTERNOON
VEHICLE_DUMMIES = (
    ("vehicle_heavy", "heavy"),
    ("vehicle_light_truck", "light truck"),
    ("vehicle_motorcycle", "motorcycle"),
    ("vehicle_slow_vehicle", "slow vehicle"),
    ("vehicle_other", "other"),
)
VEHICLE_BASE = "car"
NUMERIC_TERMS = ("rain", "weekend", "age_per_10y", "male", "speed_per_10kmh")


def complete_cases(frame: DataFrame) -> DataFrame:
    """Rows usable by the fit: gender 1 or 2 and non-NULL age, speed limit, vehicle group."""
    return frame.filter(
        F.col("gender_code").isin(1, 2)
        & F.col("age").isNotNull()
        & F.col("speed_limit").isNotNull()
        & F.col("vehicle_group").isNotNull()
    )


def present_levels(rows: DataFrame) -> tuple[set[str], set[str]]:
    """Observed periods and vehicle groups of the complete cases (a tiny aggregate)."""
    got = rows.agg(
        F.collect_set("time_period").alias("periods"), F.collect_set("vehicle_group").alias("groups")
    ).first()
    return set(got["periods"] or []), set(got["groups"] or [])


def design_terms(periods: set[str], groups: set[str]) -> list[tuple[str, object]]:
    """(term, expression) of every feature column; base levels must be present."""
    if PERIOD_BASE not in periods:
        raise ValueError(f"base time period {PERIOD_BASE!r} has no complete-case rows")
    if VEHICLE_BASE not in groups:
        raise ValueError(f"base vehicle group {VEHICLE_BASE!r} has no complete-case rows")
    terms = [
        ("rain", F.col("is_rain")),
        ("weekend", F.col("is_weekend")),
        ("age_per_10y", F.col("age") / F.lit(10.0)),
        ("male", F.when(F.col("gender_code") == 1, 1).otherwise(0)),
        ("speed_per_10kmh", F.col("speed_limit") / F.lit(10.0)),
    ]
    terms += [(t, F.when(F.col("time_period") == v, 1).otherwise(0)) for t, v in PERIOD_DUMMIES if v in periods]
    terms += [(t, F.when(F.col("vehicle_group") == v, 1).otherwise(0)) for t, v in VEHICLE_DUMMIES if v in groups]
    return terms


def design_matrix(frame: DataFrame, levels: tuple[set[str], set[str]] | None = None) -> DataFrame:
    """Complete cases as accident_id (when the frame has it), label and one
    double column per term.

    ``levels`` are the observed periods and vehicle groups; by default they are
    collected from the frame's complete cases.
    """
    rows = complete_cases(frame)
    terms = design_terms(*(levels or present_levels(rows)))
    ids = ["accident_id"] if "accident_id" in frame.columns else []
    return rows.select(
        *ids,
        F.col("is_fatal").cast("int").alias("label"),
        *[e.cast("double").alias(t) for t, e in terms],
    )


def feature_columns(design: DataFrame) -> list[str]:
    return [c for c in design.columns if c not in ("accident_id", "label")]


LOGIT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


class LogitFit:
    """Coefficients and likelihood figures of one fit (small driver-side values)."""

    def __init__(self, terms, coefs, std_errs, deviance, null_deviance, fitted_rows, converged, message=""):
        self.terms = terms
        self.coefs = coefs
        self.std_errs = std_errs
        self.deviance = deviance
        self.null_deviance = null_deviance
        self.fitted_rows = fitted_rows
        self.converged = converged
        self.message = message

    @property
    def log_likelihood(self) -> float:
        # Labels are 0/1 within each weighted group, so the saturated model has
        # log-likelihood 0 and the deviance is -2 * log-likelihood.
        return -self.deviance / 2.0

    @property
    def null_log_likelihood(self) -> float:
        return -self.null_deviance / 2.0


def _separated_terms(grouped: DataFrame, features: list[str]) -> list[str]:
    """Binary features whose 1-level holds only one outcome (quasi-separation)."""
    binary = [f for f in features if f not in ("age_per_10y", "speed_per_10kmh")]
    aggs = []
    for f in binary:
        aggs.append(F.sum(F.when((F.col(f) == 1) & (F.col("label") == 1), F.col("w")).otherwise(0)).alias(f"{f}__1"))
        aggs.append(F.sum(F.when((F.col(f) == 1) & (F.col("label") == 0), F.col("w")).otherwise(0)).alias(f"{f}__0"))
    aggs.append(F.sum(F.when(F.col("label") == 1, F.col("w")).otherwise(0)).alias("_events"))
    aggs.append(F.sum(F.when(F.col("label") == 0, F.col("w")).otherwise(0)).alias("_non_events"))
    got = grouped.agg(*aggs).first()
    bad = [f for f in binary if (got[f"{f}__1"] or 0) == 0 or (got[f"{f}__0"] or 0) == 0]
    if not got["_events"] or not got["_non_events"]:
        bad.append("const")
    return bad


def fit_logit(design: DataFrame, max_iter: int = 100, tol: float = 1e-10) -> LogitFit:
    """Unpenalised binomial GLM with logit link on the design matrix.

    Identical feature rows are grouped first and their counts passed as
    weights, so each IRLS pass reads one row per distinct combination.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    features = feature_columns(design)
    grouped = design.groupBy("label", *features).agg(F.count(F.lit(1)).cast("double").alias("w")).cache()
    try:
        total = grouped.agg(F.sum("w")).first()[0] or 0.0
        separated = _separated_terms(grouped, features) if total else ["const"]
        if separated:
            return LogitFit(
                features + ["const"], [], [], float("nan"), float("nan"), int(total), False,
                f"no maximum-likelihood estimate: separation in {', '.join(separated)}",
            )
        data = VectorAssembler(inputCols=features, outputCol="features").transform(grouped)
        glr = GeneralizedLinearRegression(
            family="binomial",
            link="logit",
            regParam=0.0,
            maxIter=max_iter,
            tol=tol,
            weightCol="w",
            labelCol="label",
            featuresCol="features",
        )
        try:
            model = glr.fit(data)
        except Exception as exc:
            return LogitFit(features + ["const"], [], [], float("nan"), float("nan"), int(total), False, str(exc))
        summary = model.summary
        coefs = list(model.coefficients) + [model.intercept]
        std_errs = list(summary.coefficientStandardErrors)  # intercept last
        converged = summary.numIterations < max_iter and all(math.isfinite(x) for x in coefs + std_errs)
        return LogitFit(
            features + ["const"],
            coefs,
            std_errs,
            float(summary.deviance),
            float(summary.nullDeviance),
            int(total),
            converged,
            "" if converged else f"IRLS did not converge in {max_iter} iterations",
        )
    finally:
        grouped.unpersist()


def severity_logit(spark: SparkSession, design: DataFrame, fit: LogitFit | None = None) -> DataFrame:
    """One row per term (features, then 'const'): coef, std_err, z, Wald p."""
    fit = fit or fit_logit(design)
    if not fit.converged:
        log.warning("logistic regression reported non-convergence: %s", fit.message)
        return spark.createDataFrame([], LOGIT_SCHEMA)
    rows = [(t, float(c), float(s)) for t, c, s in zip(fit.terms, fit.coefs, fit.std_errs)]
    df = spark.createDataFrame(rows, "term string, coef double, std_err double")
    return df.select(
        "term", "coef", "std_err", (F.col("coef") / F.col("std_err")).alias("z"),
        normal_two_sided_p(F.col("coef") / F.col("std_err")).alias("p_value"),
    )


RISK_SCHEMA = "district string, accidents long, fatal long, expected double, ratio double, compared string"


def adjusted_district_risk(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Fatal accidents per district against what the fitted model expects from their circumstances.

    ``frame`` is a model frame with ``district``.  The model has an intercept, so over all
    districts the expected deaths add up to the fatal accidents.  Without a fit there are no rows.
    """
    rows = complete_cases(frame)
    levels = present_levels(rows)
    fit = fit_logit(design_matrix(frame.drop("district"), levels))
    if not fit.converged:
        log.warning("logistic regression reported non-convergence: %s", fit.message)
        return spark.createDataFrame([], RISK_SCHEMA)
    score = F.lit(float(fit.coefs[-1]))
    for (_, value), coef in zip(design_terms(*levels), fit.coefs):
        score = score + value.cast("double") * F.lit(float(coef))
    scored = rows.select("district", F.col("is_fatal").alias("label"), (1 / (1 + F.exp(-score))).alias("p"))
    districts = scored.groupBy("district").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum("label").cast("long").alias("fatal"),
        F.sum("p").alias("expected"),
        F.sum(F.col("p") * (1 - F.col("p"))).alias("variance"),
    )
    z = (F.col("fatal") - F.col("expected")) / F.sqrt("variance")
    compared = F.when(z >= Z_975, "deadlier").when(z <= -Z_975, "safer").otherwise("unclear")
    return districts.select(
        "district", "accidents", "fatal", "expected", (F.col("fatal") / F.col("expected")).alias("ratio"), compared.alias("compared")
    )


def odds_ratios(logit: DataFrame) -> DataFrame:
    """exp of each coefficient and of its 95% Wald bounds, without the intercept."""
    return logit.filter(F.col("term") != "const").select(
        "term",
        F.round("coef", 4).alias("coef"),
        F.round(F.exp("coef"), 3).alias("odds_ratio"),
        F.round(F.exp(F.col("coef") - F.lit(Z_975) * F.col("std_err")), 3).alias("ci_low"),
        F.round(F.exp(F.col("coef") + F.lit(Z_975) * F.col("std_err")), 3).alias("ci_high"),
        F.round("p_value", 5).alias("p_value"),
    )


def model_summary(spark: SparkSession, frame: DataFrame, fit: LogitFit) -> DataFrame:
    """Event count and rate of the whole frame, and the fit's likelihood figures."""
    counts = frame.agg(
        F.count_if(F.col("is_fatal") == 1).alias("events"), F.count(F.lit(1)).alias("frame_rows")
    )
    k = len(fit.terms) - 1
    ll = fit.log_likelihood if fit.converged else None
    ll0 = fit.null_log_likelihood if fit.converged else None
    figures = spark.createDataFrame(
        [(int(fit.fitted_rows), ll, ll0, k)],
        "fitted_rows long, log_likelihood double, null_log_likelihood double, _k int",
    )
    lr = F.lit(2.0) * (F.col("log_likelihood") - F.col("null_log_likelihood"))
    figures = figures.select(
        "fitted_rows",
        "log_likelihood",
        "null_log_likelihood",
        (F.lit(1.0) - F.col("log_likelihood") / F.col("null_log_likelihood")).alias("mcfadden_r2"),
        chi2_upper_tail(F.col("_k"), lr).alias("lr_p_value"),
    )
    events = counts.select("events").scalar()
    rows = counts.select("frame_rows").scalar()
    return figures.select(
        events.cast("long").alias("events"),
        rows.cast("long").alias("frame_rows"),
        (events.cast("double") / F.nullif(rows, F.lit(0))).alias("event_rate"),
        "fitted_rows",
        "log_likelihood",
        "null_log_likelihood",
        "mcfadden_r2",
        "lr_p_value",
    )


def risk_factors(odds: DataFrame) -> DataFrame:
    """Forest-plot rows: a star on terms whose rounded p < 0.05, distances to bounds."""
    sig = F.col("p_value") < 0.05
    return odds.select(
        "term",
        F.when(sig, F.concat(F.col("term"), F.lit(" *"))).otherwise(F.col("term")).alias("label"),
        "odds_ratio",
        (F.col("odds_ratio") - F.col("ci_low")).alias("err_minus"),
        (F.col("ci_high") - F.col("odds_ratio")).alias("err_plus"),
        F.when(sig, 1).otherwise(0).alias("significant"),
    )
