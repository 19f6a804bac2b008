"""Stored outputs: star schema, report and selection exports, model results."""

import glob
import os

import pytest

from crashlens.plans import dashboard, load, models, refresh, reports
from crashlens.sources import store


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_star_round_trip_and_rerun(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    target = os.path.join(scratch, "star")
    counts = {r.table_name: r.rows for r in load.write_star(spark, folder, target).collect()}
    feed = load.read_party_feed(spark, folder)
    assert counts == {
        "accidents": feed.filter("party_seq = 1").count(),
        "parties": feed.count(),
        "cause_codes": 119,
        "vehicle_codes": 45,
    }
    first = _rows(load.read_star(spark, target), ["accident_id"])
    assert first == _rows(load.build_accidents(spark, folder), ["accident_id"])
    load.write_star(spark, folder, target)
    assert _rows(load.read_star(spark, target), ["accident_id"]) == first
    assert len(store.list_names(spark, os.path.join(target, store.PUBLISHED))) == 2
    partitions = glob.glob(os.path.join(target, store.current_version(spark, target), "accidents", "year=*", "month=*"))
    assert partitions


def test_read_star_fails_naming_missing_tables(spark, scratch):
    with pytest.raises(store.NotBuiltError, match="accidents"):
        load.read_star(spark, os.path.join(scratch, "nothing-here"))


def test_report_exports_have_bom_and_all_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.report: r.rows for r in reports.export_reports(spark, folder).collect()}
    assert set(got) == set(reports.REPORT_NAMES)
    assert got["monthly_stats"] == reports.monthly_stats(spark, folder).count()
    assert got["cause_vehicle_cross"] == reports.cause_vehicle_cross(spark, folder).count()
    files = glob.glob(os.path.join(scratch, "**", "district_stats", "part-*.csv"), recursive=True)
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        head = fh.read(20)
    assert head.startswith(b"\xef\xbb\xbfdistrict,")


def test_report_by_name_records_and_unknown_name(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = reports.report_by_name(spark, folder, "districts").orderBy("position").collect()
    expected = reports.district_stats(spark, folder).collect()
    assert [r.position for r in got] == list(range(1, len(expected) + 1))
    import json

    assert json.loads(got[0].record) == expected[0].asDict()
    with pytest.raises(reports.UnknownReportError, match="districts"):
        reports.report_by_name(spark, folder, "nope")


def test_selection_export_reads_back(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    rows = dashboard.export_selection(spark, folder, month_from=3, month_to=4)
    files = glob.glob(os.path.join(scratch, "**", "selection", "part-*.csv"), recursive=True)
    assert files
    schema = rows.drop("accident_id").schema
    back = spark.read.schema(schema).option("header", "true").csv(os.path.dirname(files[0]))
    cols = [c for c in rows.columns if c != "accident_id"]
    a = sorted(map(tuple, rows.select(cols).fillna("").collect()), key=repr)
    b = sorted(map(tuple, back.select(cols).fillna("").collect()), key=repr)
    assert a == b


def test_model_results_round_trip(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    with pytest.raises(store.NotBuiltError, match="odds_ratios"):
        models.read_stored_model_results(spark, folder)
    got = {r.artifact: r.rows for r in models.export_model_results(spark, folder).collect()}
    odds = models.odds_ratios(spark, folder)
    assert got == {"chi_square_tests": 3, "odds_ratios": odds.count(), "model_summary": 1}
    stored = models.read_stored_model_results(spark, folder)
    assert _rows(stored, ["term"]) == _rows(odds, ["term"])
    texts = glob.glob(os.path.join(scratch, "**", "model_summary.txt"), recursive=True)
    assert texts and "Caveat" in open(texts[0], encoding="utf-8").read()


def test_refresh_runs_every_step(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    got = refresh.refresh_all_outputs(spark, folder).collect()
    steps = [r.step for r in got]
    assert steps == sorted(steps, key=["load", "reports", "charts", "models"].index)
    assert {r.artifact for r in got if r.step == "reports"} == set(reports.REPORT_NAMES)
    chart = [r for r in got if r.step == "charts"][0]
    assert chart.rows == reports.weather_monthly(spark, folder).count()


def test_exported_report_keeps_text_exactly(spark, data_root, scratch):
    from crashlens.sources import export

    folder = os.path.join(data_root, "odd")
    reports.export_reports(spark, folder)
    path = glob.glob(os.path.join(scratch, "**", "district_stats"), recursive=True)[0]
    expected = reports.district_stats(spark, folder)
    back = export.read_csv(spark, path, expected.schema)
    districts = [r.district for r in back.collect()]
    assert any(d is not None and d.endswith(" ") for d in districts)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))
