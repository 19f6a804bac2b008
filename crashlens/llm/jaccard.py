"""Exact Jaccard self-join of documents on word shingles, and the groups it links.

1. Documents with equal shingle sets form a class; only its smallest id goes on.
2. *Slices* bring similar sets together.  Two sets at or above the threshold differ in at
   most ``d`` shingles, so if the hash space is cut into more than ``d`` slices, at least
   one slice holds the same shingles in both.  Each set emits one key a slice; sets that
   share a key are candidates, and connected candidates form a cluster.
3. A *signature tree* joins each cluster: leaves are the sets as token bitmaps, each node
   holds the OR of its children's bitmaps and their range of sizes.  The tree is traversed
   against itself; a pair of nodes is dropped when even the largest possible overlap can't
   reach the threshold, or when everything below is linked already.  A first pass over
   narrow bitmaps splits the clusters, a second one over the texts is exact.  Clusters too
   large for one task are cut into blocks by size, and pairs of blocks are joined.

No pair at or above the threshold is lost, and linked groups are given by their smallest
id, so copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import stored
from crashlens.llm.components import connected_components

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Shingles that a block of a cluster holds at most, unless a single document has more: as
#: signatures, from the least to the largest block, and as texts.
SIGNATURE_BLOCKS, TEXT_BLOCK = (1 << 18, 1 << 25), 1 << 18


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Shingler:
    """Distinct hashes of a text's runs of ``words`` words, A-Z in lower case."""

    def __init__(self, words: int) -> None:
        self.words, self.up, self.down = words, _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)

    def __call__(self, text: str | None) -> np.ndarray:
        found = (text or "").encode("utf-8", "replace").lower().split()
        if not found:
            return np.empty(0, dtype=np.uint64)
        data = np.frombuffer(b" ".join(found), dtype=np.uint8)
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ends = np.cumsum(lengths + 1) - 1
        starts, run = ends - lengths, min(self.words, len(found)) - 1
        starts, ends = starts[: len(found) - run], ends[run:]
        return np.unique(_mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64)))


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(least size, largest size, most differing shingles) of classes half as wide again each."""
    out, low = [], 1
    while low <= largest:
        high = max(low, low * 3 // 2)
        out.append((low, high, high * (100 - percent) // percent))
        low = high + 1
    return out


def slice_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, at least one of which it shares with every set that is similar enough.

    The smaller set of a pair decides the size class, so a set also emits keys for the
    class below if a similar set may lie there.
    """
    keys, n = [], len(tokens)
    for c, (low, high, differ) in enumerate(size_classes(percent, n)):
        if not differ or high * 100 < percent * n:
            continue
        slices = differ + 1 + differ // 8 + 2
        at = (tokens % np.uint64(slices)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        full, first = np.unique(at[order], return_index=True)
        content = np.add.reduceat(_mixed(tokens[order] + np.uint64(c + 1)), first)
        if len(full) <= differ:
            # So few slices have shingles that all of them may differ.  Two such sets share one of
            # their least shingles instead: each has fewer others than this that its partner lacks.
            keys.append(_mixed(tokens[: n - -(-n * percent // 100) + 1] + np.uint64((c + 1) << 16)))
        keys.append(_mixed(content ^ _mixed(full.astype(np.uint64) + np.uint64((c + 1) << 32))))
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def _sketches(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = shingles(text)
                rows.append(
                    (
                        doc_id,
                        len(tokens),
                        int(tokens.sum(dtype=np.uint64).astype(np.int64)),
                        int(_mixed(tokens).sum(dtype=np.uint64).astype(np.int64)),
                        signature(tokens),
                    )
                )
            yield pd.DataFrame(rows, columns=["doc_id", "n", "sum1", "sum2", "bits"]).astype({"doc_id": "Int64"})

    return run


def _keys(words: int, percent: int):
    """Slice keys of 48 bits: those of different slices still hardly ever meet, and they take less room."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(words)
        for batch in batches:
            keys = [(slice_keys(shingles(text), percent) >> np.uint64(16)).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "keys": keys})

    return run


def traverse(bits: np.ndarray, sizes: np.ndarray, percent: int, may_pair, exact: bool = False) -> list[tuple[int, int]]:
    """Links among sets in ascending order of size, given as bitmaps, by a tree joined with itself.

    Tokens may share a bit: an overlap is at most the common bits plus the tokens that either
    set has beyond its bits.  A link is a pair that can reach ``percent`` by this bound, for
    which ``may_pair(x, y)`` holds; pairs that other links connect already are left out.
    With ``exact`` every token that two sets share has a bit of its own.
    """
    spare = np.zeros_like(sizes) if exact else sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [(bits, sizes, sizes, spare)]
    while len(levels[-1][0]) > 8:
        below, low, high, over = levels[-1]
        first = np.arange(0, len(below), 8)
        levels.append(
            (
                np.bitwise_or.reduceat(below, first),
                np.minimum.reduceat(low, first),
                np.maximum.reduceat(high, first),
                np.maximum.reduceat(over, first),
            )
        )
    group, links, step = np.arange(len(bits)), [], np.arange(8)
    # Depth first and a few pairs at a time, so that memory stays bounded however many sets are alike.
    waiting = [(len(levels) - 1, *np.triu_indices(len(levels[-1][0])))]
    while waiting:
        depth, a, b = waiting.pop()
        signature, low, high, over = levels[depth]
        chunk = max(1, min(1 << (13 if depth else 17), (1 << 20) // bits.shape[1]))
        if len(a) > chunk:
            waiting.append((depth, a[chunk:], b[chunk:]))
            a, b = a[:chunk], b[:chunk]
        possible = high[a] * 100 >= percent * low[b]  # sizes ascend, so b's are the larger
        if not depth:
            possible &= (group[a] != group[b]) & may_pair(a, b)
        a, b = a[possible], b[possible]
        overlap = np.bitwise_count(signature[a] & signature[b]).sum(axis=1, dtype=np.int64)
        overlap += np.minimum(over[a], over[b])
        enough = overlap * (100 + percent) >= percent * (low[a] + low[b])
        a, b = a[enough], b[enough]
        if depth:
            x = (a[:, None, None] * 8 + step[None, :, None] + 0 * step[None, None, :]).ravel()
            y = (b[:, None, None] * 8 + step[None, None, :] + 0 * step[None, :, None]).ravel()
            inside = (x <= y) & (y < len(levels[depth - 1][0]))
            waiting.append((depth - 1, x[inside], y[inside]))
            continue
        for i, j in zip(a.tolist(), b.tolist()):
            if group[i] != group[j]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def tree_links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs among ``sets`` connect, each a similar pair.

    With ``side`` only pairs across the two sides count.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    _, column, seen = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    shared = np.cumsum(seen > 1) - 1  # a token of one set only can't be in an overlap
    width = int(shared[-1] + 1 + 63) // 64 if len(shared) else 0
    if not width:
        return []
    row, keep = np.repeat(np.arange(len(sets)), sizes), seen[column] > 1
    bits = np.zeros((len(sets), width), dtype=np.uint64)
    place = shared[column[keep]]
    np.bitwise_or.at(bits, (row[keep], place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    # Each shared token has a bit of its own, so the bound is the overlap itself.
    across = (lambda x, y: x != y) if side is None else (lambda x, y: side[order[x]] != side[order[y]])
    return [(int(order[i]), int(order[j])) for i, j in traverse(bits, sizes, percent, across, exact=True)]


def signature(tokens: np.ndarray) -> bytes:
    """A bitmap with four to eight bits per token, its width a power of two."""
    width = max(64, 1 << int(4 * len(tokens) - 1).bit_length()) if len(tokens) else 64
    flags = np.zeros(width, dtype=bool)
    flags[(tokens & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def signature_links(bitmaps: list[bytes], sizes: np.ndarray, percent: int, side: np.ndarray | None) -> list[tuple[int, int]]:
    """Links among all pairs that may be similar by their signatures.

    Similar sets have widths that are equal or one doubling apart; the wider one is folded.
    """
    widths, links = np.array([len(b) for b in bitmaps]), []
    for width in np.unique(widths):
        own = np.flatnonzero((widths == width) | (widths == 2 * width))
        own = own[np.argsort(sizes[own], kind="stable")]
        rows = [np.frombuffer(bitmaps[i], dtype=np.uint64) for i in own]
        bits = np.stack([r if 8 * len(r) == width else r[: len(r) // 2] | r[len(r) // 2 :] for r in rows])
        narrow, sides = widths[own] == width, None if side is None else side[own]

        def may_pair(x: np.ndarray, y: np.ndarray, narrow=narrow, sides=sides) -> np.ndarray:
            return (x != y) & (narrow[x] | narrow[y]) & (True if sides is None else sides[x] != sides[y])

        links += [(int(own[i]), int(own[j])) for i, j in traverse(bits, sizes[own], percent, may_pair)]
    return links


def _split_clusters(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, left, right), part in frame.groupby(["cluster", "left", "right"], sort=False):
            ids, side = part["doc_id"].to_numpy(), None if left == right else (part["block"] == right).to_numpy()
            links = signature_links(part["bits"].to_list(), part["n"].to_numpy(), percent, side)
            found += [(ids[i], ids[j]) for i, j in links]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _join_clusters(words: int, percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        shingles, found = Shingler(words), []
        for (_, left, right), part in frame.groupby(["cluster", "left", "right"], sort=False):
            ids = part["doc_id"].to_numpy()
            side = None if left == right else (part["block"] == right).to_numpy()
            found += [(ids[i], ids[j]) for i, j in tree_links([shingles(t) for t in part["text"]], percent, side)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _block_pairs(clusters: DataFrame, sizes: DataFrame, capacity: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Members of each cluster in blocks of bounded size, smaller sets first, and the pairs of
    blocks to join: (cluster, block, left, right, task), a row for each side."""
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).unionByName(
        clusters.select(F.col("component").alias("doc_id"), F.col("component").alias("cluster")).distinct()
    )
    filled = F.sum("n").over(Window.partitionBy("cluster").orderBy("n", "doc_id"))
    members = stored(members.join(sizes, "doc_id").withColumn("block", F.floor(filled / capacity)), "members")
    blocks = members.groupBy("cluster", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    left = blocks.select("cluster", F.col("block").alias("left"), F.col("high").alias("left_high"))
    right = blocks.select("cluster", F.col("block").alias("right"), F.col("low").alias("right_low"))
    pairs = left.join(right, "cluster").where(f"left <= right and left_high * 100 >= {percent} * right_low")
    # Small clusters share groups, by a hash; two different blocks have a group to themselves.
    tasks = int(members.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // capacity) + 1
    task = F.xxhash64("cluster", "left", "right")
    task = F.when(F.col("left") == F.col("right"), F.pmod(task, F.lit(tasks))).otherwise(task)
    sides = F.explode(F.array_distinct(F.array("left", "right"))).alias("block")
    return members, pairs.select("cluster", "left", "right", task.alias("task"), sides)


def jaccard_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; component_id is the smallest id reachable by
    links.  A text with fewer words is one shingle; one without words, or null, has none
    and is linked with nothing.  Rows without an id keep a null component.  Repeated ids
    give repeated rows.  ``percent`` is at least 50.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be from 50 to 100, not {percent}")
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n long, sum1 long, sum2 long, bits binary"
    sketches = stored(source.mapInPandas(_sketches(words), schema), "sketches")
    same = ["n", "sum1", "sum2"]
    classes = sketches.where("n > 0").groupBy(same).agg(F.min("doc_id").alias("first"))
    classes = stored(classes.where("first is not null"), "classes")

    # Keys are many times the size of a sketch.  Made anew here, they are neither stored nor joined.
    keys = source.where("doc_id is not null").mapInPandas(_keys(words, percent), "doc_id long, keys array<long>")
    keys = keys.select("doc_id", F.explode("keys").alias("key"))
    pivot = keys.withColumn("pivot", F.min("doc_id").over(Window.partitionBy("key")))
    pivot = stored(pivot.where("pivot < doc_id").select("doc_id", "pivot").distinct(), "candidates")
    # The least id of a key is that of a class; copies within a class need no candidates.
    clusters = connected_components(pivot.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"))

    # Common passages can chain many unlike documents; their signatures tell most apart.
    sizes = sketches.select("doc_id", "n").dropDuplicates(["doc_id"])
    # A block is copied for each partner, so the number of blocks must not grow with the corpus.
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    block = min(max(total // 64, SIGNATURE_BLOCKS[0]), SIGNATURE_BLOCKS[1])
    members, pairs = _block_pairs(clusters, sizes, block, percent)
    bits = sketches.select("doc_id", "bits").dropDuplicates(["doc_id"])
    alike = members.join(bits, "doc_id").join(pairs, ["cluster", "block"])
    # Signatures are small but take long to compare: as many tasks as the session allows, whatever their bytes.
    alike = alike.repartition(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "task")
    clusters = connected_components(alike.groupBy("task").applyInPandas(_split_clusters(percent), "a long, b long"))

    members, pairs = _block_pairs(clusters, sizes, TEXT_BLOCK, percent)
    texts = source.join(members.drop("n"), "doc_id").dropDuplicates(["doc_id"]).join(pairs, ["cluster", "block"])
    links = texts.groupBy("task").applyInPandas(_join_clusters(words, percent), "a long, b long")
    linked = connected_components(links)

    return (
        sketches.select("doc_id", *same)
        .join(classes, same, "left")
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"),
        )
    )
