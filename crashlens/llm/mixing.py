"""Mixing sources to target weights, in words, and dealing the mix out to output shards.

Each source's documents stand in a random but fixed order, cut into blocks of whole
documents.  Its target, counted in blocks, is its quota.

A binary *splitting tree* deals the quotas out: at each node the blocks of all sources are
split between two children of equal size by a multivariate hypergeometric draw, so each
shard gets its exact share and sources mix as if all blocks had been shuffled.  Only counts
pass through the tree.  In turn, each shard then draws as many blocks as the tree gave it,
by a permutation of its own, from those that a source has left; a block comes again only
when all others were drawn.  So the tree decides which documents the mix takes.  Drawing
stops at the target to the word: only the last document of a source may be cut.  Shards
order their documents locally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import WORD, let, stored

_BUCKETS = 1024  # of the random order within a source; each is summed by itself
_BLOCKS_PER_SHARD = 64


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on nothing but ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def row_hash() -> Column:
    """Tells rows apart by id, source and text, and puts them in random order."""
    return F.xxhash64("doc_id", F.col("source").cast("string"), F.col("text").cast("string"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], multiple: float, most: float) -> DataFrame:
    """Per source key: its words, and its target in words.

    Sources in code-point order, null last, take the weights in turn.  Together the targets
    are ``multiple`` times all words; none exceeds ``most`` times its source, and what a
    source can't take goes to the others by weight.  There is one row a source, so these
    windows stay small.
    """
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    left = multiple * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))
    heavy = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The words a unit of weight gets, if all sources before this one are full: greatest where that is so.
    sources = sources.withColumn("unit", left / heavy).withColumn("unit", F.max("unit").over(everything))
    return sources.withColumn("target", F.least("cap", F.col("weight") * F.col("unit"))).select(
        "key", "source_size", "target", F.round("target").cast("long").alias("wanted")
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal ``quotas`` (key, blocks) out to ``shards`` (a power of two): (shard, key, blocks)."""
    both = F.sort_array(F.collect_list(F.struct("key", F.col("blocks").cast("long").alias("blocks"))))
    tree = quotas.agg(both.alias("own")).select(F.lit(0).alias("shard"), "own")
    size = lambda own: F.aggregate(own, F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
    for level in range(shards.bit_length() - 1):

        def source(state: Column, quota: Column) -> Column:
            """Each block goes left with the chance of free places there among blocks left over."""

            def block(s: Column, i: Column) -> Column:
                chance = _uniform(F.lit(seed), F.lit(level), F.col("shard"), quota["key"], i)
                taken = (chance * (s["rest"] - i) < s["free"]).cast("long")
                return F.struct(
                    (s["free"] - taken).alias("free"), s["rest"].alias("rest"), (s["left"] + taken).alias("left")
                )

            start = F.struct(state["free"].alias("free"), state["rest"].alias("rest"), F.lit(0).cast("long").alias("left"))
            drawn = F.when(
                quota["blocks"] > 0,
                F.aggregate(F.sequence(F.lit(0).cast("long"), quota["blocks"] - 1), start, block),
            ).otherwise(start)
            return F.transform(
                F.array(drawn),
                lambda d: F.struct(
                    d["free"].alias("free"),
                    (state["rest"] - quota["blocks"]).alias("rest"),
                    F.array_append(
                        state["halves"],
                        F.struct(quota["key"].alias("key"), d["left"].alias("l"), (quota["blocks"] - d["left"]).alias("r")),
                    ).alias("halves"),
                ),
            )[0]

        zero = F.struct(
            F.expr("n div 2").alias("free"),
            F.col("n").alias("rest"),
            F.array().cast("array<struct<key:string,l:bigint,r:bigint>>").alias("halves"),
        )
        halves = tree.withColumn("n", size(F.col("own"))).withColumn("halves", F.aggregate("own", zero, source, lambda s: s["halves"]))

        def side(name: str, bit: int) -> Column:
            own = F.transform("halves", lambda h: F.struct(h["key"].alias("key"), h[name].alias("blocks")))
            return F.struct((F.col("shard") * 2 + bit).alias("shard"), own.alias("own"))

        tree = halves.select(F.explode(F.array(side("l", 0), side("r", 1))).alias("half")).select("half.*")
        tree = stored(tree, "quotas")
    return tree.select("shard", F.explode("own").alias("q")).select("shard", "q.*")


def drawn_blocks(blocks: DataFrame, quotas: DataFrame, turns: int, seed: int = 0) -> DataFrame:
    """Which shard draws which block: (key, block, draws), draws being an array of (turn, shard, begin).

    ``blocks`` has key, block and words; ``quotas`` has shard, key and blocks.  Each block can
    be drawn ``turns`` times.  ``begin`` counts the words that the source's draws before this one
    hold.  What no quota covers is drawn last, as a reserve: blocks differ in words.
    """
    offered = blocks.groupBy("key").agg(F.sort_array(F.collect_list("block")).alias("own"))
    runs = quotas.where("blocks > 0").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("shard", "blocks"))).alias("runs"))
    both = offered.join(runs, "key")
    left = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(turns - 1)),
            lambda t: F.transform("own", lambda b: F.struct(t.alias("turn"), F.lit(0).cast("long").alias("random"), b.alias("block"))),
        )
    )

    def draw(state: Column, run: Column) -> Column:
        """The shard's own order of what is left; it takes the first blocks."""
        order = F.array_sort(
            F.transform(
                state["left"],
                lambda r: F.struct(
                    r["turn"].alias("turn"),
                    F.xxhash64(F.lit(seed), F.col("key"), run["shard"], r["block"]).alias("random"),
                    r["block"].alias("block"),
                ),
            )
        )

        def taken(o: Column) -> Column:
            own = F.transform(
                F.slice(o, F.lit(1), run["blocks"].cast("int")),
                lambda r: F.struct(r["turn"].alias("turn"), r["block"].alias("block"), run["shard"].alias("shard")),
            )
            rest = F.slice(o, run["blocks"].cast("int") + 1, F.size(o))
            return F.struct(rest.alias("left"), F.concat(state["drawn"], own).alias("drawn"))

        return let(order, taken)

    zero = F.struct(left.alias("left"), F.array().cast("array<struct<turn:int,block:bigint,shard:int>>").alias("drawn"))
    last = F.element_at("runs", -1)["shard"]
    reserve = lambda s: F.transform(s["left"], lambda r: F.struct(r["turn"].alias("turn"), r["block"].alias("block"), last.alias("shard")))
    order = both.select("key", F.posexplode(F.aggregate("runs", zero, draw, lambda s: F.concat(s["drawn"], reserve(s)))).alias("at", "d"))
    before = Window.partitionBy("key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = order.select("key", "at", "d.*").join(blocks, ["key", "block"])
    placed = placed.withColumn("begin", F.coalesce(F.sum("words").over(before), F.lit(0)))
    return placed.groupBy("key", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "shard", "begin"))).alias("draws"))


def draw_documents(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    multiple: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """What the mix takes of each row of ``documents`` (doc_id, text, source).

    Columns: doc_id, row (a hash of id, source and text), size, source_size, target (both of its
    source, in words) and draws, an array of (words, shard, place): the document's first ``words``
    words go to ``shard``, ordered there by ``place``.  ``seed`` seeds the tree and the draws, not
    the order of documents.  Reruns agree.  Documents without words are never drawn; a null
    source is a source like any other; repeated rows are drawn separately.
    """
    sizes = stored(
        documents.select(
            "doc_id",
            row_hash().alias("row"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("bucket", F.pmod("row", F.lit(_BUCKETS))),
        "sizes",
    )
    sources = stored(source_targets(sizes, weights, multiple, most), "sources")
    wanted = sources.agg(F.coalesce(F.sum("wanted"), F.lit(0))).first()[0]
    block = max(wanted // (_BLOCKS_PER_SHARD * shards), 1)
    quotas = split_quotas(sources.select("key", F.ceil(F.col("wanted") / block).alias("blocks")), shards, seed)

    buckets = sizes.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy("key", "bucket").orderBy("row", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sizes.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(buckets, ["key", "bucket"])
        .withColumn("start", F.col("bucket_start") + F.col("inside"))
        .withColumn("block", F.floor(F.col("start") / block))
        .select("doc_id", "row", "key", "size", "start", "block")
    )
    placed = stored(placed, "placed")
    blocks = placed.where("size > 0").groupBy("key", "block").agg(F.sum("size").alias("words"), F.min("start").alias("block_start"))
    blocks = stored(blocks, "blocks")
    drawn = drawn_blocks(blocks.drop("block_start"), quotas, math.ceil(most), seed)
    drawn = stored(blocks.drop("words").join(drawn, ["key", "block"]).withColumnRenamed("draws", "blocks"), "drawn")

    begin = lambda d: d["begin"] + F.col("start") - F.col("block_start")
    draws = F.transform(
        F.filter("blocks", lambda d: (F.col("size") > 0) & (begin(d) < F.col("wanted"))),
        lambda d: F.struct(
            F.least("size", F.col("wanted") - begin(d)).alias("words"),
            d["shard"].alias("shard"),
            F.xxhash64(F.lit(seed), "row", d["turn"]).alias("place"),
        ),
    )
    none = F.array().cast("array<struct<words:bigint,shard:int,place:bigint>>")
    return (
        placed.join(drawn, ["key", "block"], "left")
        .join(sources, "key")
        .select("doc_id", "row", "size", "source_size", "target", F.coalesce(draws, none).alias("draws"))
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of so many words."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*+{WORD}"), F.lit(0)), F.lit(1), words), "")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``documents``, repeated as often as drawn, dealt out to shards.

    One partition or several hold a shard, in its local random order.  Rows are told apart by
    id, source and text, so rows without an id or with a repeated one are drawn too; of rows that
    are equal in all three, each is drawn as the first is.
    """
    shards = options.get("shards", 16)
    draws = draw_documents(documents, **options).select("row", "size", "draws").dropDuplicates(["row"])
    draws = draws.select("row", "size", F.explode("draws").alias("draw"))
    cut = F.when(F.col("draw.words") < F.col("size"), first_words(F.col("own.text"), F.col("draw.words").cast("int")))
    return (
        documents.select(F.struct(*documents.columns).alias("own"), row_hash().alias("row"))
        .join(draws, "row")
        .withColumn("text", F.coalesce(cut, "own.text"))
        .repartition(4 * shards, "draw.shard", F.pmod("draw.place", F.lit(4)))
        .sortWithinPartitions("draw.shard", "draw.place")
        .select(*[F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in documents.columns])
    )
