"""Report shares, denominators, ties and empty selections on hand-built rows."""

from crashlens.functions.numeric import pct_half_up, ratio_half_up
from crashlens.operators import clean, explore, reports, search
from tests.feeds import make_feed


def _facts(spark, rows):
    feed = make_feed(spark, rows)
    return clean.build_accidents(feed), clean.build_parties(feed)


def _dims(spark):
    causes = spark.createDataFrame([(47, "distracted"), (24, "shared"), (124, "shared")], "code int, label string")
    vehicles = spark.createDataFrame([("C03", "scooter"), ("B03", "sedan"), ("G01", "cart"), ("G02", "cart")], "code string, label string")
    return clean.code_dimensions(causes, vehicles)


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(1, 800), (1, 8), (2, 3), (0, 5), (1, 0)], "a long, b long")
    got = [r.p for r in df.select(pct_half_up("a", "b").alias("p")).collect()]
    assert got == [0.13, 12.5, 66.67, 0.0, None]
    assert df.select(ratio_half_up("a", "b").alias("r")).first().r == 0.0


def test_gender_share_counts_null_in_denominator(spark):
    acc, par = _facts(spark, [{"party_seq": 1, "gender_code": 1.0}, {"party_seq": 2, "gender_code": 1.0},
                              {"party_seq": 3, "gender_code": 2.0}, {"party_seq": 4, "gender_code": None}])
    got = [(r.gender_code, r.label, r.n, r.pct) for r in reports.gender_stats(par).collect()]
    assert got == [(1, "male", 2, 50.0), (2, "female", 1, 25.0)]


def test_vehicle_share_counts_only_parties_with_a_code(spark):
    _, vehicles = _dims(spark)
    acc, par = _facts(spark, [{"party_seq": 1, "vehicle_code": "C03"}, {"party_seq": 2, "vehicle_code": "C03"},
                              {"party_seq": 3, "vehicle_code": "B03"}, {"party_seq": 4, "vehicle_code": None}])
    got = [(r.vehicle_code, r.n, r.pct) for r in reports.vehicle_stats(par, vehicles).collect()]
    assert got == [("C03", 2, 66.67), ("B03", 1, 33.33)]


def test_district_pareto_breaks_ties_by_name_and_ends_at_100(spark):
    rows = [{"district": d} for d in ["b", "a", "b", "a", "c"]]
    acc, _ = _facts(spark, rows)
    got = [(r.district, r.n, r.cum_pct) for r in reports.district_stats(acc).collect()]
    assert got == [("a", 2, 40.0), ("b", 2, 80.0), ("c", 1, 100.0)]


def test_null_district_is_a_group(spark):
    acc, _ = _facts(spark, [{"district": None}, {"district": "a"}])
    got = [(r.district, r.cum_pct) for r in reports.district_stats(acc).collect()]
    assert got == [(None, 50.0), ("a", 100.0)]


def test_unlisted_cause_kept_by_report_dropped_by_panel(spark):
    causes, vehicles = _dims(spark)
    acc, _ = _facts(spark, [{"cause_code_individual": 3.0}, {"cause_code_individual": 3.0}, {"cause_code_individual": 47.0},
                            {"cause_code_individual": None}])
    rep = [(r.cause_code, r.label, r.pct, r.cum_pct) for r in reports.cause_stats(acc, causes).collect()]
    assert rep == [(3, None, 50.0, 50.0), (47, "distracted", 25.0, 75.0)]
    panel = explore.top_causes(explore.enrich_accidents(acc, vehicles, causes))
    assert [(r.cause_code, r.label) for r in panel.collect()] == [(47, "distracted")]


def test_causes_sharing_a_label_stay_apart(spark):
    causes, vehicles = _dims(spark)
    acc, _ = _facts(spark, [{"cause_code_individual": 24.0}, {"cause_code_individual": 124.0}])
    panel = explore.top_causes(explore.enrich_accidents(acc, vehicles, causes))
    assert [(r.cause_code, r.label, r.n) for r in panel.collect()] == [(24, "shared", 1), (124, "shared", 1)]


def test_empty_selection_panels(spark):
    causes, vehicles = _dims(spark)
    acc, par = _facts(spark, [{"month": 3}])
    sel = explore.filter_accidents(explore.enrich_accidents(acc, vehicles, causes), districts=["nowhere"])
    k = explore.kpi_values(sel).first()
    assert (k.n, k.deaths, k.injuries, k.casualties_per_accident) == (0, 0, 0, 0.0)
    assert [r.n for r in explore.monthly_counts(spark, sel).collect()] == [0] * 12
    assert [r.n for r in explore.hourly_counts(spark, sel).collect()] == [0] * 24
    heat = explore.weekday_heat(spark, sel).collect()
    assert len(heat) == 24 and all(sum(r[1:]) == 0 for r in heat)
    assert explore.top_causes(sel).count() == 0
    assert explore.top_vehicles(par, sel, vehicles).count() == 0
    assert explore.selection_cross(par, sel, vehicles).count() == 0
    assert reports.accident_summary(acc.limit(0)).first().asDict() == {
        "total_accidents": 0, "a1_accidents": 0, "a2_accidents": 0, "deaths_24h": 0, "deaths_2_30d": 0, "injuries": 0
    }


def test_filters_swap_reversed_months_and_null_never_passes(spark):
    causes, vehicles = _dims(spark)
    acc, _ = _facts(spark, [{"month": 2}, {"month": 5}, {"month": 9, "district": None}, {"month": 5, "hour": 2}])
    enriched = explore.enrich_accidents(acc, vehicles, causes)
    assert explore.filter_accidents(enriched, month_from=6, month_to=1).count() == 3
    assert explore.filter_accidents(enriched, districts=["01青禾區"]).count() == 3
    got = explore.filter_accidents(enriched, periods=["early morning (00:00-05:59)"], month_from=5, month_to=5)
    assert [r.hour for r in got.collect()] == [2]


def test_weekday_heat_sums_to_selection(spark):
    causes, vehicles = _dims(spark)
    acc, _ = _facts(spark, [{"day": d, "hour": h} for d, h in ((4, 0), (5, 23), (10, 23), (10, None))])
    sel = explore.enrich_accidents(acc, vehicles, causes)
    heat = {r.hour: r for r in explore.weekday_heat(spark, sel).collect()}
    assert heat[0].mon == 1 and heat[23].tue == 1 and heat[23].sun == 1
    assert sum(sum(r[1:]) for r in heat.values()) == 3


def test_search_pages_are_disjoint_and_complete(spark):
    rows = [{"day": 1 + i % 5, "hour": i % 3, "minute": i % 2} for i in range(23)]
    acc, _ = _facts(spark, rows)
    pages = [search.search_accidents(acc, limit=5, offset=o).collect() for o in range(0, 25, 5)]
    ids = [r.accident_id for p in pages for r in p]
    assert sorted(ids) == list(range(1, 24)) and len(set(ids)) == 23
    keys = [(r.date, r.hour, r.minute, r.accident_id) for p in pages for r in p]
    assert keys == sorted(keys)
    page = search.search_page(acc, hour=1, limit=3, offset=1).collect()
    assert len(page) == 3 and {r.total for r in page} == {8} and {(r.limit, r.offset) for r in page} == {(3, 1)}


def test_search_rejects_out_of_bounds(spark):
    acc, _ = _facts(spark, [{}])
    import pytest

    for kwargs in ({"month": 13}, {"hour": 24}, {"severity": "A3"}, {"limit": 0}, {"limit": 1001}, {"offset": -1}):
        with pytest.raises(search.InvalidSearchError):
            search.search_accidents(acc, **kwargs)


def test_peak_month_prefers_count_and_earliest_month(spark):
    rows = [{"month": 3, "weather_code": 6}, {"month": 3, "weather_code": 8}, {"month": 5, "weather_code": 6}, {"month": 7}]
    acc, _ = _facts(spark, rows)
    weather = reports.weather_monthly(acc)
    peak = reports.peak_rain_month(weather).first()
    assert (peak.month, peak.rain_n, peak.rain_pct) == (3, 1, 50.0)
    chart = [(r.month, r.is_peak) for r in reports.monthly_rain_chart(weather).collect()]
    assert chart == [(3, 1), (5, 0), (7, 0)]


def test_daily_trend_counts_missing_days_as_zero(spark):
    rows = [{"day": d, "district": "a"} for d in (1, 2, 2, 9)] + [{"day": 2, "district": None}, {"day": None}]
    acc, _ = _facts(spark, rows)
    got = [(r.district, r.date.day, r.n, r.window_n, r.avg_n) for r in reports.accidents_by_day(acc).collect()]
    assert got == [(None, 2, 1, 1, 0.14), ("a", 1, 1, 1, 0.14), ("a", 2, 2, 3, 0.43), ("a", 9, 1, 1, 0.14)]
