"""Vector search and whitening against NumPy, over vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import kdtree, whitening
from crashlens.llm.vectors import scaled


@pytest.fixture(scope="module")
def points(spark):
    """Clustered vectors with ties, exact copies, nulls, a repeated row and other columns."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (6, 5))
    vectors = centres[rng.integers(0, 6, 700)] + rng.integers(-6, 7, (700, 5))
    vectors[100:180] = vectors[100]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(7, vectors[7].tolist(), "x", 1), (900, None, "x", 1), (None, [1] * 5, "x", 1)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, score string, shard int").cache()


def as_dict(df) -> dict:
    return {r["vec_id"]: r["vector"] for r in df.where("vec_id is not null and vector is not null").collect()}


@pytest.mark.parametrize(("shard_rows", "block_rows", "leaf_rows"), [(8192, 32768, 256), (150, 40, 8)])
def test_search_equals_brute_force(points, shard_rows, block_rows, leaf_rows):
    asked = points.where("vec_id % 9 = 1 or vec_id = 100").withColumnRenamed("vec_id", "query_id")
    rows = kdtree.top_k(points, asked, 11, shard_rows, block_rows, leaf_rows).collect()
    vectors = as_dict(points)
    wanted = {
        (q, rank, i, score)
        for q in {i for i in vectors if i % 9 == 1 or i == 100}
        for rank, (score, i) in enumerate(
            sorted(((int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q), key=lambda p: (-p[0], p[1]))[:11], 1
        )
    }
    assert {tuple(r) for r in rows} == wanted and len(rows) == len(wanted)


def test_search_with_few_or_no_points(points):
    few = points.where("vec_id < 3")
    asked = few.withColumnRenamed("vec_id", "query_id")
    assert kdtree.top_k(few, asked, 20).count() == 6
    assert kdtree.top_k(few.where("false"), asked, 20).count() == 0
    assert kdtree.top_k(few, asked.where("false"), 20).count() == 0


def test_boxes_spare_most_products_of_clustered_points():
    rng = np.random.default_rng(1)
    ids = np.arange(4096)
    vectors = rng.integers(-1000, 1000, (64, 3)).repeat(64, axis=0) + rng.integers(-3, 4, (4096, 3))
    order = kdtree.leaf_order(vectors, 64)
    tree = kdtree.Tree(ids[order], vectors[order], 64)
    seen, keep = [], kdtree._keep_best
    kdtree._keep_best = lambda scores, found, who, products, of: (seen.append(len(of)), keep(scores, found, who, products, of))
    try:
        tree.search(np.array([-1]), vectors[:1], 5, np.array([-np.inf]))
    finally:
        kdtree._keep_best = keep
    assert sum(seen) <= 1024


def test_whitening_matches_an_eigensolver(spark, points):
    rows = whitening.whiten(points).collect()
    vectors = as_dict(points)
    fit = np.array(sorted({tuple(v) for v in [*vectors.values(), [1] * 5]}), dtype=float)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    n, mean, sums = len(fit), fit.mean(axis=0), fit.sum(axis=0).astype(int)
    assert len(rows) == 4 * (len(vectors) + 2)
    signs = {}
    for r in rows:
        v = np.array(vectors.get(r["vec_id"], [1] * 5))
        wanted = (v - mean) @ directions[:, -r["component"]] / np.sqrt(variances[-r["component"]])
        sign = signs.setdefault(r["component"], np.sign(wanted * r["whitened"]))
        assert r["whitened"] * sign == pytest.approx(wanted, abs=1e-9)
        assert r["explained"] == pytest.approx(variances[-r["component"]] / variances.sum())
        assert (r["n"], r["deviation"]) == (n, int(((n * v - sums) ** 2).sum()))
        assert r["identity_error"] < 1e-9


def test_whitening_of_equal_spread_and_of_none(spark):
    corners = [(i, [a, b, 7]) for i, (a, b) in enumerate([(0, 0), (0, 2), (2, 0), (2, 2)])]
    table = spark.createDataFrame(corners, "vec_id long, vector array<long>")
    rows = whitening.whiten(table).collect()
    assert sorted(r["component"] for r in rows) == [1] * 4 + [2] * 4  # the third never varies
    assert all(r["explained"] == 0.5 and r["identity_error"] < 1e-9 for r in rows)
    assert whitening.whiten(table.where("vec_id = 0")).count() == 0
    assert whitening.whiten(table.where("false")).count() == 0


def test_characteristic_polynomial_has_whole_coefficients(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], dtype=object)  # roots 1, 3, 3
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found == [-9, 15, -7, 1]
    assert [r / 2**whitening.ROOT_BITS for r in whitening.largest_roots(found, 7, 3)] == [3, 3, 1]


def test_large_entries_stay_exact(spark):
    big = spark.createDataFrame([(1, [3 * 10**9, 5]), (2, [-(10**9), 0])], "vec_id long, vector array<long>")
    n, sums, products = whitening.moments(big)
    assert (n, list(sums), products[0, 0]) == (2, [2 * 10**9, 5], 10**19)
    assert {r["deviation"] for r in whitening.whiten(big).collect()} == {None}  # beyond 64 bits


def test_scaling_rounds_down_and_skips_unusable_vectors(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([None, 1.0],), ([float("inf"), 0.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").select(scaled(F.col("v"), 64).alias("v"))
    assert [r["v"] for r in df.collect()] == [[32, -1], None, None, None, None, None]
