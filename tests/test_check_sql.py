"""Every job with check SQL returns the same rows as the SQL, on a clean and an odd feed."""

import os

import pytest

from crashlens.plans import dashboard, load, models, reports, search
from crashlens.plans.checksql import check_sql, checked_queries
from tests.compare import compare_rows, duckdb_rows

JOBS = {
    "read_party_feed": load.read_party_feed,
    "assign_accident_id": load.assign_accident_id,
    "derive_date": load.derive_date,
    "derive_weekday": load.derive_weekday,
    "classify_time_period": load.classify_time_period,
    "null_invalid_values": load.null_invalid_values,
    "vehicle_category": load.vehicle_category,
    "derive_flags": load.derive_flags,
    "cast_codes": load.cast_codes,
    "decode_labels": load.decode_labels,
    "build_accidents": load.build_accidents,
    "build_parties": load.build_parties,
    "code_dimensions": load.code_dimensions,
    "write_star": load.write_star,
    "build_star_schema": load.build_star_schema,
    "deduplicate_accidents": load.deduplicate_accidents,
    "load_screened_feed": load.load_screened_feed,
    "accident_hotspots": dashboard.accident_hotspots,
    "dashboard_cube": dashboard.dashboard_cube,
    "repair_accidents": load.repair_accidents,
    "reconcile_casualties": reports.reconcile_casualties,
    "secondary_accidents": reports.secondary_accidents,
    "worst_stretches": reports.worst_stretches,
    "cause_severity": reports.cause_severity,
    "casualties_by_road_user": reports.casualties_by_road_user,
    "fatal_combinations": models.fatal_combinations,
    "vehicle_conflicts": reports.vehicle_conflicts,
    "junction_ranking": reports.junction_ranking,
    "monthly_stats": reports.monthly_stats,
    "weather_monthly": reports.weather_monthly,
    "gender_stats": reports.gender_stats,
    "age_stats": reports.age_stats,
    "accident_summary": reports.accident_summary,
    "hourly_stats": reports.hourly_stats,
    "time_period_stats": reports.time_period_stats,
    "vehicle_stats": reports.vehicle_stats,
    "district_stats": reports.district_stats,
    "cause_stats": reports.cause_stats,
    "cause_vehicle_cross": reports.cause_vehicle_cross,
    "peak_rain_month": reports.peak_rain_month,
    "party_count_distribution": reports.party_count_distribution,
    "accidents_by_day": reports.accidents_by_day,
    "monthly_rain_chart": reports.monthly_rain_chart,
    "export_reports": reports.export_reports,
    "report_by_name": reports.report_by_name,
    "search_accidents": search.search_accidents,
    "count_matches": search.count_matches,
    "search_page": search.search_page,
    "model_frame": models.model_frame,
    "contingency_table": models.contingency_table,
    "chi_square_tests": models.chi_square_tests,
    "design_matrix": models.design_matrix,
}
# Jobs whose SQL states a stored result read back by another step.
READ_BACK = {
    "read_star": "build_accidents",
    "ingest_feed_stream": "build_accidents",
    "read_party_csv": "read_party_feed",
    "ingest_csv_feed_stream": "build_accidents",
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in checked_queries() if n not in READ_BACK])
def test_job_matches_check_sql(spark, data_root, scratch, sample, name):
    folder = os.path.join(data_root, sample)
    df = JOBS[name](spark, folder)
    cols, rows = duckdb_rows(folder, check_sql(name))
    assert compare_rows(df.columns, df.collect(), cols, rows) is None
