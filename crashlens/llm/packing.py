"""Harmonic packing of tokenised documents into sequences of fixed capacity.

A piece whose length lies in ``(capacity / (k + 1), capacity / k]`` belongs to class ``k``;
each sequence of that class takes exactly ``k`` pieces, whatever their lengths.  Every
worker numbers the pieces of its own documents class by class, and a small table of
offsets joins these numberings, so no document waits for another.

Documents longer than the capacity are cut.  A remainder that would waste more than
``capacity / 50`` tokens of its sequences gives up a piece of exactly the next reciprocal
share first.  The last, unfilled sequence of each class is dissolved; these few pieces
(fewer than ``capacity`` tokens a class) are packed by first fit, longest first.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import stored
from crashlens.llm.tokens import WordEncoder


#: Tokens that a worker hands over at once, give or take one document.
FRAME_TOKENS = 1 << 18


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document with so many tokens, in order."""
    pieces, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        share = capacity // rest
        if capacity - share * rest > max(capacity // 50, 1) and capacity // (share + 1):
            pieces.append(capacity // (share + 1))
        else:
            pieces.append(rest)
        rest -= pieces[-1]
    return pieces


def tokenized_pieces(
    documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, keep_ids: bool = True
) -> DataFrame:
    """Pieces of all documents: where they lie, their ids (or only a checksum) and their place in line.

    ``rank`` counts the pieces of the same ``share`` class made earlier by the same ``worker``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, ends = WordEncoder(tokenizer), end_id.to_bytes(4, "little")
        worker, made = TaskContext.get().partitionId(), Counter()
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "worker", "share", "rank"]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns + ["ids"] * keep_ids).astype({"doc_id": "Int64"})

        for batch in batches:
            rows, tokens = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode([text or ""])[0] + ends
                start = 0
                for length in cut(len(ids) // 4, capacity):
                    own, share = ids[4 * start : 4 * (start + length)], capacity // length
                    rows.append(
                        (doc_id, start, length, zlib.crc32(own), len(ids) // 4, worker, share, made[share])
                        + ((np.frombuffer(own, dtype=np.int32),) if keep_ids else ())
                    )
                    made[share] += 1
                    start += length
                tokens += start
                if tokens >= FRAME_TOKENS:
                    yield frame(rows)
                    rows, tokens = [], 0
            yield frame(rows)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, worker long, share long, rank long"
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInPandas(run, schema + (", ids array<int>" if keep_ids else ""))


def _first_fit(capacity: int):
    def run(left: pd.DataFrame) -> pd.DataFrame:
        """Place the pieces, longest first, where the least room is left."""
        left = left.sort_values(["length", "worker", "share", "rank"], ascending=[False, True, True, True])
        rooms: list[tuple[int, int]] = []  # (room, sequence), ordered
        places, opened = [], 0
        for length in left["length"]:
            at = bisect.bisect_left(rooms, (length, -1))
            if at < len(rooms):
                room, sequence = rooms.pop(at)
            else:
                room, sequence, opened = capacity, opened, opened + 1
            places.append((sequence, capacity - room))
            bisect.insort(rooms, (room - length, sequence))
        left[["sequence_id", "offset"]] = pd.DataFrame(places, index=left.index, columns=["sequence_id", "offset"])
        return left[["worker", "share", "rank", "sequence_id", "offset"]]

    return run


def pack(
    documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, keep_ids: bool = True
) -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and ``offset`` there.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, with
    ``keep_ids``, ids.  A null or empty text is a document of the end token alone; null ids
    and repeated rows are packed like any other; an empty table gives no pieces.
    """
    pieces = stored(tokenized_pieces(documents, tokenizer, end_id, capacity, keep_ids), "pieces")
    place = pieces.select("worker", "share", "rank", "length")
    counts = place.groupBy("worker", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("share").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "worker",
        "share",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        F.sum("n").over(Window.partitionBy("share")).alias("in_class"),
    )
    # At most ``capacity`` classes: sequences are numbered class after class.
    classes = counts.groupBy("share").agg(F.expr("sum(n) div share").alias("sequences"))
    earlier = Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    classes = stored(
        classes.select("share", "sequences", F.coalesce(F.sum("sequences").over(earlier), F.lit(0)).alias("base")),
        "classes",
    )
    full = classes.agg(F.coalesce(F.sum("sequences"), F.lit(0))).first()[0]

    placed = place.join(starts, ["worker", "share"]).join(F.broadcast(classes), "share")
    placed = placed.withColumn("at", F.col("first") + F.col("rank")).withColumn("bin", F.expr("at div share"))
    inside = Window.partitionBy("sequence_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    regular = (
        placed.where("bin < sequences")
        .withColumn("sequence_id", F.col("base") + F.col("bin"))
        .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
        .select("worker", "share", "rank", "sequence_id", "offset")
    )
    rest = (
        placed.where("bin >= sequences")
        .select("worker", "share", "rank", "length", F.lit(0).alias("all"))
        .groupBy("all")
        .applyInPandas(_first_fit(capacity), "worker long, share long, rank long, sequence_id long, offset long")
        .withColumn("sequence_id", F.col("sequence_id") + F.lit(full))
    )
    return pieces.join(regular.unionByName(rest), ["worker", "share", "rank"]).drop("worker", "share", "rank")
