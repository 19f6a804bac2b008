"""Chi-square and logistic regression against closed forms and a NumPy Newton fit."""

import math
import os

import numpy as np
import pytest

from crashlens.operators import inference as M
from crashlens.plans import models


def _two_by_two(spark):
    # (factor, outcome) counts: (0,0)=30, (0,1)=10, (1,0)=20, (1,1)=40.
    rows = [(0, 0)] * 30 + [(0, 1)] * 10 + [(1, 0)] * 20 + [(1, 1)] * 40
    return spark.createDataFrame(
        [(i + 1, f, o, "afternoon (12:00-17:59)", "car") for i, (f, o) in enumerate(rows)],
        "accident_id long, is_rain int, is_fatal int, time_period string, vehicle_group string",
    )


def test_chi_square_with_yates_correction(spark):
    got = {r.test: r for r in M.chi_square_tests(_two_by_two(spark)).collect()}
    rain = got["rain x fatal"]
    assert rain.chi2 == pytest.approx(15.042, abs=1e-3)
    assert rain.dof == 1
    assert rain.p_value == pytest.approx(0.00011, abs=1e-5)
    assert rain.cramers_v == pytest.approx(0.3878, abs=1e-4)
    assert rain.significant == "yes"
    single = got["time period x fatal"]
    assert (single.chi2, single.dof, single.p_value, single.cramers_v, single.significant) == (0.0, 0, 1.0, None, "no")


def test_contingency_keeps_zero_cells(spark):
    frame = spark.createDataFrame(
        [(1, 1, "heavy"), (2, 0, "car"), (3, 0, "car"), (4, 1, None)],
        "accident_id long, is_fatal int, vehicle_group string",
    )
    got = [(r.level, r.outcome, r.n) for r in M.contingency_table(frame, "vehicle_group").collect()]
    assert got == [("car", 0, 2), ("car", 1, 0), ("heavy", 0, 0), ("heavy", 1, 1)]


def test_logit_closed_form(spark):
    design = _two_by_two(spark).selectExpr("accident_id", "is_fatal as label", "cast(is_rain as double) as rain")
    fit = M.fit_logit(design)
    assert fit.converged
    coef = dict(zip(fit.terms, fit.coefs))
    se = dict(zip(fit.terms, fit.std_errs))
    assert coef["rain"] == pytest.approx(math.log(6), abs=1e-6)
    assert coef["const"] == pytest.approx(-1.098612, abs=1e-6)
    assert se["rain"] == pytest.approx(0.456435, abs=1e-6)
    assert se["const"] == pytest.approx(0.365148, abs=1e-6)
    assert -2 * fit.log_likelihood == pytest.approx(121.368512, abs=1e-5)
    assert -2 * fit.null_log_likelihood == pytest.approx(138.629436, abs=1e-5)
    odds = M.odds_ratios(M.severity_logit(spark, design, fit)).first()
    assert (odds.odds_ratio, odds.ci_low, odds.ci_high) == (6.0, 2.453, 14.678)
    summary = M.model_summary(spark, _two_by_two(spark), fit).first()
    assert summary.mcfadden_r2 == pytest.approx(0.124511, abs=1e-6)
    assert summary.fitted_rows == 100 and summary.events == 50


def test_separation_reports_non_convergence(spark):
    design = spark.createDataFrame(
        [(1, 1, 1.0), (2, 1, 1.0), (3, 0, 0.0), (4, 1, 0.0), (5, 0, 0.0)], "accident_id long, label int, rain double"
    )
    fit = M.fit_logit(design)
    assert not fit.converged and "separation" in fit.message
    assert M.severity_logit(spark, design, fit).count() == 0


def _newton(x, y, iters=50):
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        info = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(info, x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    return beta, np.sqrt(np.diag(cov))


def test_logit_matches_newton_on_feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    design = models.design_matrix(spark, folder)
    pdf = design.toPandas()
    features = M.feature_columns(design)
    beta, se = _newton(pdf[features].to_numpy(float), pdf["label"].to_numpy(float))
    got = models.severity_logit(spark, folder).collect()
    assert [r.term for r in got] == features + ["const"]
    assert np.allclose([r.coef for r in got], beta, atol=1e-7)
    assert np.allclose([r.std_err for r in got], se, atol=1e-7)
    risk = models.risk_factors(spark, folder).collect()
    assert len(risk) == len(features)
    for r in risk:
        assert r.label.endswith(" *") == (r.significant == 1)


def test_expected_deaths_add_up_to_the_fatal_accidents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = models.adjusted_district_risk(spark, folder).collect()
    design = models.design_matrix(spark, folder)
    assert sum(r.accidents for r in rows) == design.count()
    assert sum(r.fatal for r in rows) == design.filter("label = 1").count()
    assert sum(r.expected for r in rows) == pytest.approx(sum(r.fatal for r in rows), rel=1e-6)
    assert all(r.ratio == pytest.approx(r.fatal / r.expected) for r in rows)
    # At this size no model can be fitted, so nothing is returned.
    assert models.adjusted_district_risk(spark, os.path.join(data_root, "sf0.001")).count() == 0
