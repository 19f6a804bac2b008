"""Pages, previews and selected parties found without numbering the whole feed; all rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.operators import accident_ids, clean, search
from crashlens.plans import dashboard, load, tables


@pytest.mark.parametrize("filters", [{}, {"month": 7, "hour": 8}, {"severity": "A2"}])
def test_feed_pages_equal_pages_of_numbered_accidents(spark, data_root, filters):
    folder = os.path.join(data_root, "odd")
    feed, accidents = tables.feed(spark, folder), load.build_accidents(spark, folder).cache()
    matched = search.count_matches(accidents, **filters).first()["matched"]
    for offset in {0, 3, matched // 2, matched - 2, matched + 5}:
        wanted = (
            accidents.filter(search.search_predicate(**filters))
            .select(*search.SEARCH_COLUMNS)
            .orderBy("date", "hour", "minute", "accident_id")
            .offset(offset)
            .limit(7)
        )
        assert search.search_feed(feed, **filters, limit=7, offset=offset).collect() == wanted.collect()


def test_a_far_page_keeps_few_rows(spark, data_root):
    accidents = tables.accidents(spark, os.path.join(data_root, "sf0.01"), numbered=False)
    rows, skipped = search._from_page_on(accidents, 10, 5000)
    assert rows.count() < 100 and skipped < 100


def test_preview_equals_the_first_numbered_accidents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    chosen = {"vehicle_categories": ["car", "bus"], "month_to": 6}
    preview = dashboard.selection_preview(spark, folder, limit=40, **chosen)
    whole = dashboard.detail_rows(spark, folder, **chosen).drop("weather_code").orderBy("accident_id").limit(40)
    assert preview.columns == whole.columns and preview.collect() == whole.collect()


@pytest.mark.parametrize("block_rows", [2, 7, 32768])
def test_first_party_verdict_follows_its_accident(spark, data_root, block_rows):
    """Small blocks make accidents run across blocks and files."""
    folder = os.path.join(data_root, "odd")
    feed = tables.feed(spark, folder)
    got = clean.parties_of_accidents(feed, C.severity_class("severity_code") == "A2", block_rows)
    chosen = load.build_accidents(spark, folder).filter("severity = 'A2'").select("accident_id")
    wanted = load.build_parties(spark, folder).join(chosen, "accident_id", "left_semi").select(*got.columns)
    assert got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0


def test_first_party_verdict_across_files_without_a_start(spark):
    rows = [("a", 1, 2), ("a", 2, 1), ("b", 1, 2), ("c", 1, None), ("c", 2, 1), ("c", 3, 2)]
    feed = spark.createDataFrame(rows, "feed_file string, row_no long, party_seq int").withColumn(
        "chosen", (F.col("feed_file") == "a") | F.lit(None).cast("boolean")
    )
    got = accident_ids.assign_accident_id(feed, flag="chosen").orderBy("feed_file", "row_no").collect()
    assert [r["accident_id"] for r in got] == [0, 1, 1, 1, 2, 2]
    assert [r["chosen"] for r in got] == [False, True, True, True, False, False]


def test_top_vehicles_reads_the_feed_twice(spark, data_root):
    top = dashboard.top_vehicles(spark, os.path.join(data_root, "sf0.01"), districts=["03金橋區"])
    top.collect()
    final = top._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("party_feed.parquet") == 2
