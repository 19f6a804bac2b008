"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node that isn't the smallest of its component.

    ``links`` has two columns of ids; null ids and links of a node with itself are ignored.
    Stars are built by turns: first each node passes its least neighbour to its larger
    neighbours, then to its smaller ones, until all nodes hang on the least of their
    component.  The number of links never grows, minima combine before the shuffle, and
    each turn is a written table, so lineage stays short.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    pairs = stored(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs
        before = state
        both = pairs.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), "least")
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("least").alias("root"))
        turned = larger.join(least, "node")
        pairs = turned.select("node", F.col("root").alias("component")).unionByName(
            turned.where("least > root").select(F.col("least").alias("node"), F.col("root").alias("component"))
        )
        pairs = stored(pairs.distinct(), "links")
