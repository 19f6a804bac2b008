"""Physical plans: no Python evaluation, pushdown and pruning at the scan,
and no single-partition exchange of fact rows."""

import contextlib
import io
import os
import re

import pytest

from crashlens.plans import dashboard, load, models, reports, search


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    load.build_parties,
    load.build_accidents,
    reports.district_stats,
    reports.cause_vehicle_cross,
    reports.vehicle_stats,
    dashboard.top_vehicles,
    dashboard.selection_cross,
    dashboard.weekday_heat,
    search.search_page,
    models.chi_square_tests,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def _single_partition_inputs(plan: str) -> list[int]:
    widths = []
    for block in plan.split("\n\n"):
        if re.search(r"^\(\d+\) Exchange", block, re.M) and "SinglePartition" in block:
            m = re.search(r"Input \[(\d+)\]", block)
            widths.append(int(m.group(1)))
    return widths


def test_numbering_never_gathers_fact_rows(spark, data_root):
    plan = _plan(load.build_parties(spark, os.path.join(data_root, "sf0.01")))
    assert "hashpartitioning(_feed_file" in plan
    assert all(w <= 2 for w in _single_partition_inputs(plan))


def test_numbering_reads_the_feed_twice(spark, data_root):
    parties = load.build_parties(spark, os.path.join(data_root, "sf0.01"))
    parties.tail(1)
    final = parties._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 2  # once for all offsets, once for the rows


def test_report_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(reports.district_stats(spark, os.path.join(data_root, "sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 1
    assert set(re.findall(r"(\w+):", schemas[0])) == {"district", "deaths_24h", "injuries", "party_seq"}
    assert "EqualTo(party_seq,1)" in plan


def test_search_over_stored_star_prunes_partitions(spark, data_root, scratch):
    from crashlens.operators import search as S

    target = os.path.join(scratch, "star")
    load.write_star(spark, os.path.join(data_root, "sf0.01"), target)
    plan = _plan(S.search_accidents(load.read_star(spark, target), month=3, hour=8))
    assert re.search(r"PartitionFilters: \[.*\(month#\d+ = 3\)", plan)
    assert "EqualTo(hour,8)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [reports.district_stats, reports.gender_stats, reports.cause_vehicle_cross, dashboard.kpi_values,
     dashboard.weekday_heat, models.chi_square_tests, search.count_matches],
    ids=lambda j: j.__name__,
)
def test_jobs_without_ids_skip_numbering(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert "_block" not in plan and "_feed_file" not in plan
