"""Cleaning rules on hand-built rows, including the odd ones."""

import datetime

import pytest
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.operators import accident_ids, clean
from tests.feeds import make_feed


def test_ids_follow_feed_order_and_null_continues(spark):
    seqs = [2, 1, 2, None, 1, 1, 3]
    feed = make_feed(spark, [{"party_seq": s} for s in seqs])
    for block_rows in (1, 2, 3, 1 << 15):
        got = accident_ids.assign_accident_id(feed, block_rows=block_rows).orderBy("row_no")
        assert [r.accident_id for r in got.collect()] == [0, 1, 1, 1, 2, 3, 3]


def test_accident_crossing_files_keeps_one_id(spark):
    rows = [
        {"feed_file": "a.csv", "party_seq": 1},
        {"feed_file": "a.csv", "party_seq": 2},
        {"feed_file": "b.csv", "party_seq": 3},
        {"feed_file": "b.csv", "party_seq": 1},
        {"feed_file": "c.csv", "party_seq": None},
    ]
    feed = make_feed(spark, rows).repartition(3)
    got = accident_ids.assign_accident_id(feed, block_rows=1).orderBy("feed_file", "row_no")
    assert [r.accident_id for r in got.collect()] == [1, 1, 1, 2, 2]
    starts = accident_ids.number_first_parties(feed, block_rows=1).orderBy("accident_id")
    assert [(r.feed_file, r.accident_id) for r in starts.collect()] == [("a.csv", 1), ("b.csv", 2)]


def test_ids_ignore_input_order_and_splits(spark):
    rows = [{"feed_file": f"f{i % 3}.csv", "party_seq": (i % 4) + 1 if i % 5 else None} for i in range(60)]
    feed = make_feed(spark, rows)
    expected = {(r.feed_file, r.row_no): r.accident_id for r in accident_ids.assign_accident_id(feed).collect()}
    for parts, block in ((1, 4), (7, 2), (5, 1)):
        shuffled = feed.repartition(parts).orderBy(F.rand(seed=parts))
        got = accident_ids.assign_accident_id(shuffled, block_rows=block).collect()
        assert {(r.feed_file, r.row_no): r.accident_id for r in got} == expected


def test_dates_weekdays_and_impossible_date(spark):
    feed = make_feed(spark, [{"month": 2, "day": 29}, {"day": None}])
    got = clean.derive_weekday(feed).join(clean.derive_date(feed), ["feed_file", "row_no"]).orderBy("row_no").collect()
    assert got[0].date == datetime.date(2024, 2, 29) and got[0].weekday == 3 and got[0].is_weekend == 0
    assert got[1].date is None and got[1].weekday is None and got[1].is_weekend == 0
    with pytest.raises(Exception, match="(?i)date|FEBRUARY"):
        clean.derive_date(make_feed(spark, [{"month": 2, "day": 30}])).collect()


def test_time_periods_including_null_and_out_of_range(spark):
    hours = [5, 6, 11, 12, 17, 18, 24, None, -1]
    feed = make_feed(spark, [{"hour": h} for h in hours])
    got = [r.time_period.split(" (")[0] for r in clean.classify_time_period(feed).orderBy("row_no").collect()]
    assert got == ["early morning", "morning", "morning", "afternoon", "afternoon", "night", "night", "night", "night"]


def test_invalid_values_become_null(spark):
    feed = make_feed(spark, [{"age": -1.0, "speed_limit": 110.0}, {"age": 0.0, "speed_limit": 111.0}, {"age": None, "speed_limit": None}])
    got = [(r.age, r.speed_limit) for r in clean.null_invalid_values(feed).orderBy("row_no").collect()]
    assert got == [(None, 110), (0, None), (None, None)]


def test_vehicle_categories_by_prefix(spark):
    codes = ["C03", "C09", "Z99", "C", None, "C03 ", "c03", "G01", "A21", "A31", "H01"]
    feed = make_feed(spark, [{"vehicle_code": c} for c in codes])
    got = [r.vehicle_category for r in clean.vehicle_category(feed).orderBy("row_no").collect()]
    assert got == [
        "motorcycle", "motorcycle", "other vehicle", None, None, "motorcycle",
        "other vehicle", "other vehicle", "trailer", "trailer", "person",
    ]


def test_fatal_flag_is_zero_when_a_count_is_missing(spark):
    feed = make_feed(spark, [
        {"deaths_24h": 0, "deaths_2_30d": 1, "weather_code": 6, "severity_code": 1},
        {"deaths_24h": 1, "deaths_2_30d": None, "weather_code": None, "severity_code": 3},
        {"deaths_24h": 0, "deaths_2_30d": 0, "weather_code": 7, "severity_code": None},
    ])
    got = [(r.is_fatal, r.is_rain, r.severity) for r in clean.derive_flags(feed).orderBy("row_no").collect()]
    assert got == [(1, 1, "A1"), (0, 0, None), (0, 0, None)]


def test_codes_cast_to_integers_and_fractions_fail(spark):
    feed = make_feed(spark, [{"gender_code": 2.0, "cause_code_individual": 108.0, "age": -1.0}])
    row = clean.cast_codes(feed).first()
    assert (row.gender_code, row.cause_code_individual, row.age) == (2, 108, -1)
    with pytest.raises(Exception, match="not a whole number"):
        clean.cast_codes(make_feed(spark, [{"injury_code": 1.5}])).collect()


def test_labels(spark):
    feed = make_feed(spark, [{"gender_code": g, "day": d} for g, d in ((1.0, 4), (5.0, 9), (9.0, 10), (None, None))])
    got = [(r.gender_label, r.weekday_name) for r in clean.decode_labels(feed).orderBy("row_no").collect()]
    assert got == [("male", "Monday"), ("other", "Saturday"), (None, "Sunday"), (None, None)]


def test_build_keeps_rows_and_copies_text_unchanged(spark):
    rows = [
        {"party_seq": 3, "location": "lead-in"},
        {"party_seq": 1, "location": "  路口 ", "district": "3金橋區"},
        {"party_seq": 2, "vehicle_code": "c03 "},
        {"party_seq": 1, "location": "  路口 ", "district": "3金橋區"},
    ]
    feed = make_feed(spark, rows)
    parties = clean.build_parties(feed).orderBy("accident_id", "party_seq").collect()
    assert [p.accident_id for p in parties] == [0, 1, 1, 2]
    assert parties[2].vehicle_code == "c03 "
    accidents = clean.build_accidents(feed).orderBy("accident_id").collect()
    assert [(a.accident_id, a.location, a.district) for a in accidents] == [(1, "  路口 ", "3金橋區"), (2, "  路口 ", "3金橋區")]


def test_age_band_edges(spark):
    ages = [17, 18, 30, 31, 45, 46, 60, 61]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.b for r in df.select(C.age_band("age").alias("b")).collect()]
    assert got == ["under 18", "18-30", "18-30", "31-45", "31-45", "46-60", "46-60", "over 60"]
