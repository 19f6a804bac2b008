"""Hot spots, junctions, vehicle conflicts and the dashboard cube; small feeds are made up here."""

import os

import numpy as np
import pytest

from crashlens.operators import clean, conflicts, cube, explore, places
from crashlens.plans import dashboard
from tests.feeds import make_feed

AREA = places.Area(12150, 12153, 2500, 2502)


def test_hotspots_at_borders_equal_a_direct_sum(spark):
    points = [(121.505, 25.005)] * 9 + [(121.535, 25.025)] * 2 + [(121.515, 25.015), (121.60, 25.0), (None, 25.0)]
    accidents = clean.accident_rows(make_feed(spark, [{"lon": x, "lat": y} for x, y in points]))
    counts = np.zeros((4, 3))
    counts[0, 0], counts[3, 2], counts[1, 1] = 9, 2, 1
    rows = places.accident_hotspots(spark, accidents, area=AREA).collect()
    assert len(rows) == 12
    for r in rows:
        x, y = r["cell_x"] - 12150, r["cell_y"] - 2500
        block = counts[max(x - 1, 0) : x + 2, max(y - 1, 0) : y + 2]
        w, n = block.size, counts.size
        z = (block.sum() - w * counts.mean()) / (counts.std() * np.sqrt((n * w - w * w) / (n - 1)))
        assert r["n"] == counts[x, y] and r["z"] == pytest.approx(z, abs=5.1e-5)
        assert r["hotspot"] == ("hot" if z >= 1.96 else "cold" if z <= -1.96 else "none")


def test_equal_counts_have_no_hotspots(spark):
    accidents = clean.accident_rows(make_feed(spark, [{}]))
    for selected in (accidents, accidents.limit(0)):
        rows = places.accident_hotspots(spark, selected, area=places.Area(12150, 12150, 2500, 2500)).collect()
        assert [(r["z"], r["hotspot"]) for r in rows] == [(None, "none")]
    assert places.accident_hotspots(spark, accidents.limit(0), area=AREA).filter("z is null and n = 0").count() == 12


def test_both_spellings_of_a_junction_meet(spark):
    names = ["甲路與乙街口", " 乙街與甲路口 （與丙路口相近） ", "甲路與甲路口", "甲路一段與乙街口", "甲路與乙街與丙路口", "甲路與口", "甲路5號", None, ""]
    rows = [{"location": n, "injuries": 2, "deaths_24h": None} for n in names]
    got = places.junction_ranking(clean.accident_rows(make_feed(spark, rows))).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        [("乙街", "甲路", 2, 0, 4, 1), ("甲路", "甲路", 1, 0, 2, 2), ("乙街", "甲路一段", 1, 0, 2, 2)]
    )


def test_an_accident_counts_once_per_pair(spark):
    rows = [
        {"party_seq": 2, "vehicle_code": "H01"},  # before the first accident
        {"vehicle_code": "B03"}, {"party_seq": 2, "vehicle_code": "C03"}, {"party_seq": 3, "vehicle_code": "C09"}, {"party_seq": None, "vehicle_code": None},
        {"vehicle_code": "B01", "deaths_24h": 1, "injuries": None},
        {"vehicle_code": "X", "cause_code_individual": 5.0}, {"party_seq": 2, "vehicle_code": "B03"},
    ]
    feed = make_feed(spark, rows)
    got = {(r["first_category"], r["other_category"]): tuple(r)[2:] for r in conflicts.vehicle_conflicts(feed, block_rows=2).collect()}
    assert got == {
        ("car", "motorcycle"): (1, 0, 1, 50.0),
        ("car", None): (1, 0, 1, 50.0),
        ("car", "none"): (1, 1, 0, 50.0),
        (None, "car"): (1, 0, 1, 100.0),
    }
    assert [tuple(r)[:3] for r in conflicts.vehicle_conflicts(feed, cause_code=5).collect()] == [(None, "car", 1)]


@pytest.mark.parametrize("filters", [{}, {"month_from": 3, "month_to": 6, "severities": ["A2"]}, {"vehicle_categories": ["car"], "periods": ["night (18:00-23:59)"]}])
def test_cube_answers_the_panels(spark, data_root, scratch, filters):
    folder, target = os.path.join(data_root, "odd"), os.path.join(scratch, "cube")
    dashboard.dashboard_cube(spark, folder, target)
    part = explore.filter_accidents(dashboard.read_dashboard_cube(spark, target), **filters)
    assert cube.kpi_values(part).collect() == dashboard.kpi_values(spark, folder, **filters).collect()
    assert cube.monthly_counts(spark, part).collect() == dashboard.monthly_counts(spark, folder, **filters).collect()
    assert cube.hourly_counts(spark, part).collect() == dashboard.hourly_counts(spark, folder, **filters).collect()
    assert cube.weekday_heat(spark, part).collect() == dashboard.weekday_heat(spark, folder, **filters).collect()
