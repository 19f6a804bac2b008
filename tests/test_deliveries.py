"""Repeated accidents and screened loads over a small feed folder made up here."""

import os

import pytest
from pyspark.sql import functions as F

from crashlens.operators import accident_ids, clean, deliveries
from crashlens.plans import load
from crashlens.sources import store
from crashlens.sources.star import write_star_tables
from tests.feeds import make_feed


def write_folder(spark, scratch, rows):
    notes = F.when(F.col("row_no") % 2 == 0, "seen").alias("officer_notes")
    make_feed(spark, rows).select("*", notes).write.parquet(f"{scratch}/party_feed.parquet")
    spark.createDataFrame([("C03", "scooter"), ("B03", "car")], "code string, label string").write.parquet(
        f"{scratch}/vehicle_code_list.parquet"
    )
    spark.createDataFrame([(47, "too close")], "code int, label string").write.parquet(f"{scratch}/cause_code_list.parquet")
    return scratch


def stored(spark, target, name):
    return spark.read.parquet(os.path.join(target, store.current_version(spark, target), name))


TWO_PARTIES = [{"location": "a路 "}, {"party_seq": 2, "age": None}]


@pytest.fixture()
def repeats(spark, scratch):
    rows = [{"party_seq": 3}, *TWO_PARTIES]  # a lead-in row, then accident 1 at rows 2 and 3
    rows += [{"location": " a路"}, {"party_seq": 2, "age": None, "injury_code": None}]  # 2: another value is missing
    rows += [{"party_seq": 2, "age": None}]  # ... and one party more
    rows += [*TWO_PARTIES, *TWO_PARTIES[::-1]]  # 3 repeats 1; 4 is a lone first party, its second belongs to 3
    rows += [{**r, "feed_file": "f2.csv", "row_no": n} for n, r in ((1, {"party_seq": 2, "age": None}), (4, TWO_PARTIES[0]), (5, TWO_PARTIES[1]))]
    return write_folder(spark, scratch, rows)


def test_repeats_go_and_first_deliveries_stay(spark, repeats):
    target = os.path.join(repeats, "out")
    found = load.deduplicate_accidents(spark, repeats, target).orderBy("accident_id").collect()
    by_id = {r["accident_id"]: tuple(r)[1:] for r in found}
    dropped = {r["accident_id"]: r["kept_id"] for r in stored(spark, target, "repeats").collect()}
    numbered = load.assign_accident_id(spark, repeats)
    starts = numbered.filter("party_seq = 1").count()
    assert sum(r["deliveries"] for r in found) == starts == len(by_id) + len(dropped)
    assert not set(dropped) & set(by_id) and set(dropped.values()) <= set(by_id)
    assert {r["accident_id"] for r in stored(spark, target, "accidents").collect()} == set(by_id)
    parties = stored(spark, target, "parties").groupBy("accident_id").count().collect()
    assert {r["accident_id"]: r["count"] for r in parties} == {i: v[2] for i, v in by_id.items()}


def test_repeats_are_told_by_values_not_by_digests(spark):
    """Digests that are all the same must not make different accidents one."""
    rows = [*TWO_PARTIES, {"location": "b路"}, {"party_seq": 2, "age": None}, *TWO_PARTIES, {"location": None}, {"location": None}]
    numbered = accident_ids.assign_accident_id(make_feed(spark, rows))
    digests = deliveries.accident_digests(numbered)
    repeats = deliveries.repeated_accidents(numbered, digests.withColumn("digest", F.lit(0))).collect()
    assert sorted(tuple(r) for r in repeats) == [(3, 1), (5, 4)]
    assert sorted(tuple(r) for r in deliveries.repeated_accidents(numbered, digests).collect()) == [(3, 1), (5, 4)]


@pytest.fixture()
def dirty(spark, scratch):
    rows = [
        {"party_seq": 2},  # belongs to no accident
        {}, {"party_seq": 2},
        {"month": 2, "day": 30}, {"party_seq": 2, "vehicle_code": "c03"},  # impossible date takes both along
        {"cause_code_individual": 3.0}, {"party_seq": 2, "day": None},
        {"minute": 1}, {"feed_file": "f2.csv", "party_seq": 2, "age": 30.5},  # a fraction in the next file
        {"feed_file": "f2.csv", "vehicle_code": None, "cause_code_individual": None, "minute": 2},
        {"feed_file": "f3.csv", "month": 13, "speed_limit": 1e12, "vehicle_code": "Z99"},
    ]
    return write_folder(spark, scratch, rows)


def test_bad_rows_are_quarantined_with_their_accident(spark, dirty):
    target = os.path.join(dirty, "out")
    report = {(r["feed_file"], r["test"]): tuple(r)[2:] for r in load.load_screened_feed(spark, dirty, target).collect()}
    assert len(report) == 15
    assert report["f1.csv", "no_accident"] == (1, 1, 4)
    assert report["f1.csv", "impossible_date"] == (1, 1, 4)
    assert report["f1.csv", "fractional_value"] == (1, 0, 4)
    assert report["f1.csv", "unlisted_vehicle"] == (0, 1, 4)
    assert report["f1.csv", "unlisted_cause"] == (0, 1, 4)
    assert report["f2.csv", "fractional_value"] == (1, 1, 1)
    assert [report["f3.csv", t][1] for t in deliveries.TESTS] == [0, 1, 1, 1, 0]

    held = stored(spark, target, "quarantine")
    failed = {(r["feed_file"], r["row_no"]): r["failed_tests"] for r in held.collect()}
    assert failed[("f1.csv", 1)] == ["no_accident"] and failed[("f1.csv", 8)] == [] and failed[("f2.csv", 1)] == ["fractional_value"]
    assert "officer_notes" in held.columns
    accidents = load.read_star(spark, target).orderBy("accident_id").collect()
    assert [(a["accident_id"], a["minute"]) for a in accidents] == [(1, 30), (2, 30), (3, 2)]
    assert stored(spark, target, "parties").count() + held.count() == 11


def test_a_rerun_replaces_the_screened_load(spark, dirty):
    target = os.path.join(dirty, "out")
    first = load.load_screened_feed(spark, dirty, target).collect()
    assert sorted(load.load_screened_feed(spark, dirty, target).collect()) == sorted(first)
    assert load.read_star(spark, target).count() == 3


def test_calendar_dates(spark):
    parts = [(2024, 2, 29, True), (2023, 2, 29, False), (2023, 0, 1, False), (2023, 4, 31, False), (2023, 12, 31, True), (2023, None, 5, None), (0, 1, 1, False)]
    df = spark.createDataFrame(parts, "y int, m int, d int, wanted boolean")
    assert df.select(deliveries.is_calendar_date(F.col("y"), F.col("m"), F.col("d")) .eqNullSafe(F.col("wanted")).alias("ok")).filter("not ok").count() == 0


def test_a_revised_delivery_updates_the_star_and_logs_changes(spark, scratch):
    first = [{}, {"party_seq": 2}, {"minute": 5, "deaths_2_30d": None}, {"minute": 6}]
    folder, target = write_folder(spark, scratch, first), os.path.join(scratch, "star")
    logged = load.apply_delivery(spark, load.read_party_feed(spark, folder), folder, target)
    assert sorted((r["accident_id"], r["change"]) for r in logged.collect()) == [(1, "new"), (2, "new"), (3, "new")]

    late = [{"feed_file": "f0.csv", "minute": 1}, {}, {"party_seq": 2, "injury_code": 1.0}]
    revised = make_feed(spark, [*late, {"minute": 5, "deaths_2_30d": 0}, {"minute": 6, "deaths_2_30d": 1}])
    log = load.apply_delivery(spark, revised, folder, target).orderBy("accident_id").collect()
    assert [tuple(r) for r in log] == [
        (1, "new", None, 0, None, 0), (3, "changed", None, 0, 0, 0), (4, "changed", 0, 1, 0, 1)
    ]
    assert load.read_star(spark, target).exceptAll(clean.build_accidents(revised)).count() == 0
    assert stored(spark, target, "parties").exceptAll(clean.build_parties(revised)).count() == 0
    version = store.current_version(spark, target)
    assert load.apply_delivery(spark, revised, folder, target).count() == 0
    assert store.current_version(spark, target) == version


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_few_suspects_are_compared_without_a_shuffle_of_all_rows(spark, repeats):
    numbered = store.working_table(accident_ids.assign_accident_id(load.read_party_feed(spark, repeats)), repeats)
    digests = store.working_table(deliveries.accident_digests(numbered), repeats)
    suspects = store.working_table(deliveries.suspected_repeats(digests), repeats)
    found = deliveries.repeated_accidents(numbered, digests, suspects)
    assert "SortMergeJoin [accident_id" not in plan(found) and "BroadcastHashJoin [accident_id" in plan(found)
    assert sorted(found.collect()) == sorted(deliveries.repeated_accidents(numbered, digests).collect())


def test_few_blocked_accidents_are_quarantined_without_a_shuffle(spark, dirty):
    feed, codes = load.read_party_feed(spark, dirty), load.tables.dimensions(spark, dirty)
    tested = store.working_table(deliveries.tested_feed(feed, *codes), dirty)
    blocked = store.working_table(deliveries.blocked_accidents(tested), dirty)
    screened = deliveries.screen_feed(tested, blocked)
    assert "hashpartitioning" not in plan(screened)
    assert screened.filter("quarantined").count() == 6 and screened.count() == 11


def test_changes_are_told_by_narrow_states(spark, scratch):
    """Also where the stored version has only the accidents' positions."""
    folder, target = write_folder(spark, scratch, [{}, {"minute": 5}, {"minute": 6, "district": None}]), os.path.join(scratch, "star")
    feed = load.read_party_feed(spark, folder)
    starts = accident_ids.number_first_parties(feed)
    beside = {
        "positions": starts.select("accident_id", "feed_file", "row_no"),
        "delivery": spark.createDataFrame([(0, 0)], "rows long, digest long"),
    }
    write_star_tables(spark, load.star_tables(spark, folder), target, beside)
    for change, wanted in ({"row_no": -1}, []), ({"row_no": 2}, [(2, "changed")]), ({"row_no": -1}, [(2, "changed")]):
        revised = feed.withColumn("lon", F.when(F.col("row_no") == change["row_no"], 121.0).otherwise(F.col("lon")))
        log = load.apply_delivery(spark, revised, folder, target).collect()
        assert [(r["accident_id"], r["change"]) for r in log] == wanted
    assert set(stored(spark, target, "states").columns) == {
        "accident_id", "feed_file", "row_no", "deaths_2_30d", "is_fatal", "digest"
    }
