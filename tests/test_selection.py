"""Dashboard jobs over a small feed folder made up here, with results worked out by hand."""

import datetime
import json

import pytest

from crashlens.operators import inference
from crashlens.plans import dashboard, reports
from crashlens.sources import export, store
from tests.feeds import make_feed

TEXT = 'Say "hi",\nthen  '


@pytest.fixture()
def folder(spark, scratch):
    rows = [
        {"month": 3, "hour": 8, "vehicle_code": "C03", "location": TEXT},
        {"month": 3, "hour": 8, "party_seq": 2, "vehicle_code": "B03", "location": TEXT},
        {"month": 3, "hour": 20, "vehicle_code": "B03", "severity_code": 1, "deaths_24h": 1, "injuries": 0, "location": ""},
        {"month": 7, "hour": 8, "vehicle_code": "C03", "district": "02北區", "cause_code_individual": 23.0, "location": None},
        {"month": 7, "hour": 8, "party_seq": 2, "vehicle_code": "H01", "district": "02北區", "cause_code_individual": 44.0},
        {"month": 7, "hour": 9, "vehicle_code": "ZZ9", "lon": None},
    ]
    make_feed(spark, rows).write.parquet(f"{scratch}/party_feed.parquet")
    vehicles = [("C03", "scooter"), ("B03", "private car"), ("H01", "walker")]
    spark.createDataFrame(vehicles, "code string, label string").write.parquet(f"{scratch}/vehicle_code_list.parquet")
    causes = [(23, "no signal"), (47, "too close")]
    spark.createDataFrame(causes, "code int, label string").write.parquet(f"{scratch}/cause_code_list.parquet")
    return scratch


def test_labels_and_filters(spark, folder):
    rows = dashboard.enrich_accidents(spark, folder).orderBy("accident_id").collect()
    assert [(r.vehicle_category, r.vehicle_label, r.cause_label) for r in rows] == [
        ("motorcycle", "scooter", "too close"),
        ("car", "private car", "too close"),
        ("motorcycle", "scooter", "no signal"),
        (None, None, "too close"),
    ]
    assert [r.vehicle_label for r in dashboard.enrich_parties(spark, folder).orderBy("accident_id", "party_seq").collect()] == [
        "scooter", "private car", "private car", "scooter", "walker", None
    ]
    picked = dashboard.filter_accidents(spark, folder, month_from=3, month_to=3).collect()
    assert sorted(r.accident_id for r in picked) == [1, 2]
    assert dashboard.parties_in_selection(spark, folder, month_from=7, month_to=7).count() == 3
    assert dashboard.fatal_points(spark, folder).count() == 1


def test_counts(spark, folder):
    months = {r[0]: r[1] for r in dashboard.monthly_counts(spark, folder).collect()}
    assert len(months) == 12 and (months[3], months[7], months[1]) == (2, 2, 0)
    hours = {r[0]: r[1] for r in dashboard.hourly_counts(spark, folder).collect()}
    assert len(hours) == 24 and (hours[8], hours[9], hours[20]) == (2, 1, 1)
    assert sum(dashboard.density_grid(spark, folder).toPandas()["n"]) == 3
    kpis = dashboard.kpi_values(spark, folder).first().asDict()
    assert sorted(v for v in kpis.values() if isinstance(v, int)) == [1, 3, 4]
    causes = dashboard.top_causes(spark, folder).toPandas()
    assert causes.iloc[0].tolist().count(3) == 1 and "too close" in causes.iloc[0].tolist()
    vehicles = dashboard.top_vehicles(spark, folder).toPandas()
    assert {tuple(r) for r in vehicles[["vehicle_label", "n"]].itertuples(index=False)} == {
        ("scooter", 2), ("private car", 2), ("walker", 1)
    }


def test_one_refresh_leaves_nothing_cached(spark, folder):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    panels = {r.panel for r in dashboard.dashboard_selection_view(spark, folder).collect()}
    assert {"kpis", "monthly", "top_causes", "top_vehicles", "selection_cross"} <= panels
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_export_reads_back_value_for_value(spark, folder):
    rows = dashboard.export_selection(spark, folder, f"{folder}/out")
    version = store.current_version(spark, f"{folder}/out")
    stored = rows.drop("accident_id")
    back = export.read_csv(spark, f"{folder}/out/{version}/selection", stored.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, stored.collect()))
    assert {TEXT, "", None} <= {r.location for r in back.collect()}
    assert all(isinstance(r.date, datetime.date) for r in back.collect())


def test_report_without_stored_tables_is_unavailable(spark, folder):
    assert json.loads(reports.report_by_name(spark, folder).first().record)
    with pytest.raises(store.NotBuiltError, match="party_feed"):
        reports.report_by_name(spark, f"{folder}/nothing")


def test_a_factor_without_values_keeps_its_test(spark):
    frame = spark.createDataFrame(
        [(1, 0, "a", None), (0, 1, "b", None), (1, 1, "a", None)],
        "is_fatal int, is_rain int, time_period string, vehicle_group string",
    )
    rows = {r.test: r for r in inference.chi_square_tests(frame).collect()}
    last = rows["vehicle group x fatal"]
    assert len(rows) == 3 and (last.chi2, last.dof, last.p_value, last.cramers_v, last.significant) == (0, 0, 1, None, "no")
