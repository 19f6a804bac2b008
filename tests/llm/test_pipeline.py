"""Each step from raw documents to sequences, over documents made up for these tests."""

import os
import random

import pytest
from pyspark.sql import functions as F
from crashlens.llm import mixing, pii, quality_rules

SCHEMA = "doc_id long, text string, source string, n_chars long, _toxic string, _key int, row string, own int, key string"


def documents(spark, texts):
    """Rows with columns that the steps might want to use themselves."""
    rows = [(i, t, "ab"[i % 2], len(t or ""), "t", i, "r", 7, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(9)
    return ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 9))) for _ in range(500)]


def test_columns_with_names_that_operators_use(spark, words):
    docs = documents(spark, [" ".join(words[:50]), None, ""]).withColumn("kept", F.lit(1)).withColumn("draws", F.lit(2))
    assert quality_rules.judge_quality(docs).count() == mixing.draw_documents(docs).count() == 3
    assert pii.with_spans(docs).columns == [*docs.columns, "pii_spans"]
