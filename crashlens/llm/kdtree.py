"""Exact top-k search by inner product, with a kd-tree per shard.

Points are dealt to shards of like size.  Each shard's tree halves its points at the median
of their widest dimension; every node keeps a tight bounding box.  The largest product that
a query can reach inside a box bounds all points there, so a search takes the most promising
box first and leaves out every box whose bound is below the kth score found so far.

A query is searched in one shard first.  Its kth score there travels with it to all other
shards, which start from that bound.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import stored
from crashlens.llm.vectors import EXACT, matrix

LEAF_ROWS = 256
#: Queries that walk a tree together.
WALK_TOGETHER = 512


def leaf_order(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """An order of the points in which each node of the tree is a range, halved at its middle."""
    order, todo = np.arange(len(points)), [(0, len(points))]
    while todo:
        a, b = todo.pop()
        if b - a > leaf_rows:
            inside, middle = points[order[a:b]], (b - a) // 2
            widest = np.argmax(inside.max(axis=0) - inside.min(axis=0))
            order[a:b] = order[a:b][np.argpartition(inside[:, widest], middle)]
            todo += [(a, a + middle), (a + middle, b)]
    return order


class Tree:
    """Points in leaf order with the bounding boxes of their nodes."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.ids, self.points, self.leaf_rows = ids, points.astype(np.float64), leaf_rows
        self.boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        self._bound(0, len(ids))

    def halves(self, a: int, b: int) -> list[tuple[int, int]]:
        middle = a + (b - a) // 2
        return [(a, middle), (middle, b)] if b - a > self.leaf_rows else []

    def _bound(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._bound(*half) for half in self.halves(a, b)]
        if parts:
            box = np.minimum(parts[0][0], parts[1][0]), np.maximum(parts[0][1], parts[1][1])
        else:
            box = self.points[a:b].min(axis=0), self.points[a:b].max(axis=0)
        self.boxes[a, b] = box
        return box

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> pd.DataFrame:
        """The k best points of each query, without its own id and without scores below ``least``."""
        queries = queries.astype(np.float64)
        widest = max(np.abs(self.points).max(), 1) * max(np.abs(queries).max(), 1)
        if widest * queries.shape[1] >= EXACT:
            raise ValueError("vectors are too large for exact scores")
        parts = [
            self._walk(ids[i : i + WALK_TOGETHER], queries[i : i + WALK_TOGETHER], k, least[i : i + WALK_TOGETHER])
            for i in range(0, len(ids), WALK_TOGETHER)
        ]
        return pd.concat(parts, ignore_index=True)

    def _walk(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> pd.DataFrame:
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        scores = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        root = (0, len(self.ids))
        boxes = [(-np.inf, root, np.arange(len(ids)), np.full(len(ids), np.inf))]
        while boxes:
            _, (a, b), who, reach = heapq.heappop(boxes)
            who = who[reach >= np.maximum(least, scores[:, -1])[who]]
            if not len(who):
                continue
            for half in self.halves(a, b):
                low, high = self.boxes[half]
                reach = up[who] @ high + down[who] @ low
                heapq.heappush(boxes, (-reach.max(), half, who, reach))
            if b - a <= self.leaf_rows:
                products = queries[who] @ self.points[a:b].T
                products[ids[who][:, None] == self.ids[a:b]] = -np.inf
                better = (products >= np.maximum(least, scores[:, -1])[who][:, None]).any(axis=1)
                if better.any():
                    _keep_best(scores, found, who[better], products[better], self.ids[a:b])
        row, place = np.nonzero(scores >= np.maximum(least, -EXACT)[:, None])
        return pd.DataFrame(
            {"query_id": ids[row], "vec_id": found[row, place], "score": scores[row, place].astype(np.int64)}
        )


def _keep_best(scores: np.ndarray, found: np.ndarray, who: np.ndarray, products: np.ndarray, ids: np.ndarray) -> None:
    """Merge new products into the best scores of the queries ``who``; equal scores go to the smaller id."""
    k = scores.shape[1]
    pool = np.hstack([scores[who], products])
    pool_ids = np.hstack([found[who], np.broadcast_to(ids, products.shape)])
    kth = np.partition(pool, -k, axis=1)[:, -k]
    row, column = np.nonzero(pool >= kth[:, None])
    order = np.lexsort((pool_ids[row, column], -pool[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(who)))
    take = first[:, None] + np.arange(k)
    scores[who], found[who] = pool[row[take], column[take]], pool_ids[row[take], column[take]]


def _build(leaf_rows: int):
    def run(points: pd.DataFrame) -> pd.DataFrame:
        vectors = matrix(points["vector"])
        order = leaf_order(vectors, leaf_rows)
        ids = points["vec_id"].to_numpy(np.int64)[order]
        packed = [(points["shard"].iloc[0], ids.tobytes(), vectors[order].tobytes())]
        return pd.DataFrame(packed, columns=["shard", "ids", "points"])

    return run


def _search(k: int, leaf_rows: int):
    def run(trees: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if trees.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        ids = np.frombuffer(trees["ids"][0], dtype=np.int64)
        tree = Tree(ids, np.frombuffer(trees["points"][0], dtype=np.int64).reshape(len(ids), -1), leaf_rows)
        least = queries["least"].to_numpy(np.float64, na_value=-np.inf)
        return tree.search(queries["query_id"].to_numpy(np.int64), matrix(queries["vector"]), k, least)

    return run


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def top_k(
    points: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int = 8192,
    block_rows: int = 32768,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """For each query the k points with the largest inner products: (query_id, rank, vec_id, score).

    ``points`` has vec_id and ``queries`` query_id, both with ``vector``, an array of whole
    numbers of one length.  A query never finds the point that has its own id.  Ranks count
    from 1; equal scores go to the smaller vec_id; with fewer points there are fewer rows.
    Rows without an id or a vector take no part, other columns are ignored, and of rows that
    share an id the one with the smallest vector counts.

    The work is the product of both tables.  It is cut into a group for each shard of about
    ``shard_rows`` points and each block of about ``block_rows`` queries, so no task
    holds more than these.
    """
    whole = points.where("vec_id is not null and vector is not null")
    shards = max(1, math.ceil(whole.count() / shard_rows))
    asked = stored(
        queries.where("query_id is not null and vector is not null")
        .groupBy(F.col("query_id").cast("long").alias("query_id"))
        .agg(F.min("vector").alias("vector")),
        "queries",
    )
    blocks = max(1, math.ceil(asked.count() / block_rows))
    trees = stored(
        whole.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("vector").alias("vector"))
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(_build(leaf_rows), "shard long, ids binary, points binary"),
        "trees",
    )
    spread = trees.withColumn("block", F.explode(_numbers(blocks)))
    placed = asked.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks))).withColumn(
        "home", F.pmod(F.xxhash64("query_id"), F.lit(shards))
    )

    def searched(sent: DataFrame) -> DataFrame:
        return (
            spread.groupBy("shard", "block")
            .cogroup(sent.select("shard", "block", "query_id", "vector", "least").groupBy("shard", "block"))
            .applyInPandas(_search(k, leaf_rows), "query_id long, vec_id long, score long")
        )

    near = stored(searched(placed.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("long"))), "near")
    kth = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = F.array_remove(_numbers(shards), F.col("home"))
    far = searched(placed.join(kth, "query_id", "left").withColumn("shard", F.explode(others)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.unionByName(far)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
