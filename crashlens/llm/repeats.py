"""Removal of passages that occurred earlier in the corpus, exact to the byte.

Every byte goes that lies in a string of ``length`` bytes which also starts earlier: in a
document with a smaller id, or earlier in the same one.

1. *Anchors.*  In each window of ``length`` bytes the 24-byte string with the least hash is
   the window's anchor.  The choice depends on the window's content alone, so all copies of
   a window have the same anchor.  Neighbouring windows mostly share one and form a segment.
2. *Equal segments.*  Segments are shuffled by anchor.  Of equal ones all but the first are
   repeats, whole; this settles copied documents and passages without comparing texts.
   Those that a document repeats itself are settled where it is read.
3. *Suffix sort.*  What is left are anchors with several different segments, of which only
   the first of each kind matters.  Their suffixes from the anchor onwards are merge-sorted,
   and so are their reversed prefixes.  Two suffixes are compared by a binary search for
   their common extension over prefix hashes, which the bytes then confirm.  With the common
   extensions of neighbours in both orders, the windows that agree are runs of the two
   orders, and the earliest of each run is the original.
4. *Crowded anchors.*  A passage that stands in many documents, each time with other text
   around it, has too many different segments for one task.  These are taken apart into
   their windows, and the earliest of each is found by a combinable minimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, reduce
from hashlib import blake2b
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import stored

_GRAM = 24
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = 28  # bits of a place in a text
#: Segments compared in one call, about.
_TOGETHER = 40_000
#: Different segments of one anchor that are still compared with each other.
_CROWD = 2_000


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE7037ED1A0B428DB)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x8EBC6AF09C88C6E3)
    return x ^ (x >> np.uint64(32))


class Segmenter:
    """Cuts a text's windows into segments that share an anchor."""

    def __init__(self, length: int) -> None:
        self.length, self.up, self.down = length, _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)

    def __call__(self, data: bytes) -> tuple[np.ndarray, ...]:
        """Per segment: anchor hash, content hash, start, size, and the anchor's place in it."""
        size, length = len(data), self.length
        if size < length:
            return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
        if size > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * size), _powers(_INVERSE, 2 * size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * self.up[:size], out=sums[1:])
        grams = _mixed((sums[_GRAM:] - sums[:-_GRAM]) * self.down[: size - _GRAM + 1])
        place = np.uint64((1 << _PLACE) - 1)
        least, span, reach = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), 1, length - _GRAM + 1
        while 2 * span <= reach:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < reach:
            least = np.minimum(least[: span - reach], least[reach - span :])
        anchor = (least & place).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.concatenate([start[1:], [len(anchor)]]) - 1 + length
        anchor = anchor[start]
        content = _mixed((sums[end] - sums[start]) * self.down[start] + _mixed(((end - start) << 8 | (anchor - start)).astype(np.uint64)))
        return grams[anchor].view(np.int64), content.view(np.int64), start, end - start, anchor - start


def _segments(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut = Segmenter(length)
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.iloc[part : part + 500]
                found = [cut((t or "").encode("utf-8", "replace")) for t in rows["text"]]
                row = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
                ids, version = (rows[c].to_numpy(dtype=np.int64)[row] for c in ("doc_id", "version"))
                anchor, content, start, size, at = (np.concatenate([f[i] for f in found]) for i in range(5))
                where = start << 24 | size << 12 | at
                # Segments that a text repeats itself need no comparison: they are spread, not sent to their anchor.
                order = np.lexsort((start, content, row))
                same = (np.diff(row[order]) == 0) & (np.diff(content[order]) == 0)
                own = np.zeros(len(ids), dtype=bool)
                own[order[1:][same]] = True
                spread = _mixed(ids.astype(np.uint64) ^ _mixed(start.astype(np.uint64))).view(np.int64)
                anchor = np.where(own, spread, anchor)
                yield pd.DataFrame({"anchor": anchor, "content": content, "doc_id": ids, "version": version, "place": where, "own": own})

    return run


def _prefix_hashes(data: bytes, powers: np.ndarray) -> list[int]:
    return np.cumsum((np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * powers[: len(data)]).tolist()


def common(x: bytes, y: bytes, hx: list[int], hy: list[int]) -> int:
    """Length of the common prefix: binary search over prefix hashes, confirmed by the bytes."""
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        if hx[middle - 1] == hy[middle - 1]:
            low = middle
        else:
            high = middle - 1
    if x[:low] != y[:low]:  # two hashes collided
        low = next(i for i in range(low) if x[i] != y[i])
    return low


def suffix_order(strings: list[bytes], powers: np.ndarray) -> tuple[list[int], list[int]]:
    """The sorted order of the strings, and each one's common extension with the one before it."""
    hashes = [_prefix_hashes(s, powers) for s in strings]

    def compare(i: int, j: int) -> int:
        x, y = strings[i], strings[j]
        n = common(x, y, hashes[i], hashes[j])
        return -1 if x[n : n + 1] < y[n : n + 1] else int(x[n : n + 1] > y[n : n + 1])

    order = sorted(range(len(strings)), key=cmp_to_key(compare))
    shared = [common(strings[i], strings[j], hashes[i], hashes[j]) for i, j in zip(order, order[1:])]
    return order, [-1, *shared]


def _originals(length: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """Windows of each segment that another segment of its anchor had earlier, as spans."""
        place = ["anchor", "doc_id", "version", "start"]
        frame = frame.drop_duplicates(place).sort_values(place, ignore_index=True)  # a row can come twice
        powers, at = _powers(_BASE, 2 * length), frame["at"].to_numpy()
        data = frame["data"].to_list()
        after, before = [d[a:] for d, a in zip(data, at)], [d[:a][::-1] for d, a in zip(data, at)]
        bounds = np.flatnonzero(np.concatenate([[True], np.diff(frame["anchor"].to_numpy()) != 0, [True]]))
        orders = []
        for strings in (after, before):
            order, shared = np.empty(len(frame), dtype=np.int64), np.empty(len(frame), dtype=np.int64)
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own, lcp = suffix_order(strings[low:high], powers)
                order[low:high], shared[low:high] = np.array(own) + low, lcp
            orders.append((order, shared))

        sizes, rows, places = np.array([len(d) for d in data]), [], []
        for left in range(int(at.max(initial=-1)) + 1):  # windows that start ``left`` bytes before the anchor
            has = np.flatnonzero((left <= at) & (left >= at - (sizes - length)))
            run_of = np.zeros((2, len(frame)), dtype=np.int64)
            for runs, (order, shared), depth in zip(run_of, orders, (length - left, left)):
                runs[order] = np.cumsum(shared < depth)
            key = run_of[0][has] * (len(frame) + 1) + run_of[1][has]
            _, first = np.unique(key, return_index=True)
            again = np.delete(has, first)  # rows are in corpus order, so the first is the original
            rows.append(again)
            places.append(at[again] - left)
        if not rows:
            return pd.DataFrame({"doc_id": [], "version": [], "start": [], "end": []}, dtype="int64")
        row, place = np.concatenate(rows), np.concatenate(places)
        order = np.lexsort((place, row))
        row, place = row[order], place[order]
        new = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(place) != 1)])[: len(row)]
        last = np.concatenate([new[1:], [True]])[: len(row)]
        start = frame["start"].to_numpy()
        return pd.DataFrame(
            {
                "doc_id": frame["doc_id"].to_numpy()[row[new]],
                "version": frame["version"].to_numpy()[row[new]],
                "start": start[row[new]] + place[new],
                "end": start[row[last]] + place[last] + length,
            }
        )

    return run


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments' bytes out of their texts."""
    for batch in batches:
        for part in range(0, len(batch), 500):
            out = []
            rows = batch.iloc[part : part + 500][["doc_id", "version", "text", "wanted"]]
            for doc_id, version, text, wanted in rows.itertuples(index=False):
                data = text.encode("utf-8", "replace")
                for w in wanted:
                    start, size = w["place"] >> 24, w["place"] >> 12 & 4095
                    out.append((w["anchor"], doc_id, version, start, w["place"] & 4095, data[start : start + size]))
            yield pd.DataFrame(out, columns=["anchor", "doc_id", "version", "start", "at", "data"])


def _windows(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each window of the segments, by a digest long enough to stand for its bytes."""
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = batch.iloc[part : part + 1000][["doc_id", "version", "start", "data"]]
                out = [
                    (blake2b(data[i : i + length], digest_size=16).digest(), doc_id, version, start + i)
                    for doc_id, version, start, data in rows.itertuples(index=False)
                    for i in range(len(data) - length + 1)
                ]
                yield pd.DataFrame(out, columns=["digest", "doc_id", "version", "start"])

    return run


def _later_windows(segments: DataFrame, length: int) -> DataFrame:
    """Windows of the segments that one of them had earlier, as spans; no task needs all segments of an anchor."""
    windows = stored(segments.mapInPandas(_windows(length), "digest binary, doc_id long, version long, start long"), "windows")
    place = F.struct("doc_id", "version", "start")
    first = windows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = windows.join(first.drop("last"), "digest").where(place > F.col("first"))
    return later.select("doc_id", "version", "start", (F.col("start") + length).alias("end"))


def _versions(documents: DataFrame) -> DataFrame:
    """(doc_id, version, text): rows that share an id are one document only if their texts are equal."""
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("version"), F.col("text").cast("string"))


def repeated_spans(documents: DataFrame, length: int = 100, crowd: int = _CROWD) -> DataFrame:
    """(doc_id, version, spans): the byte spans of each document that repeat earlier text; they may overlap.

    Anchors with more than ``crowd`` different segments are settled window by window.
    """
    source = _versions(documents).where("doc_id is not null and text is not null")
    segments = source.mapInPandas(_segments(length), "anchor long, content long, doc_id long, version long, place long, own boolean")
    anchor = Window.partitionBy("anchor")
    earlier = Window.partitionBy("anchor").orderBy("content", "doc_id", "version", "place")

    def as_before(*columns: str) -> Column:
        before = [F.lag(c).over(earlier) == F.col(c) for c in columns]
        return F.coalesce(reduce(and_, before), F.lit(False))

    marked = segments.withColumn("again", F.col("own") | as_before("content"))
    marked = marked.withColumn("same_row", as_before("content", "doc_id", "version", "place"))
    marked = marked.withColumn("kinds", F.count_if(~F.col("again") & ~F.col("same_row")).over(anchor))
    marked = marked.where("not same_row and (again or kinds > 1)").withColumn("crowded", F.col("kinds") > crowd)
    marked = marked.drop("content", "kinds", "own", "same_row")
    marked = stored(marked, "segments")

    start, size = F.shiftright("place", 24), F.shiftright("place", 12).bitwiseAND(F.lit(4095))
    whole = marked.where("again").select("doc_id", "version", start.alias("start"), (start + size).alias("end"))

    asked = marked.where("not again")
    count = {r["crowded"]: r["count"] for r in asked.groupBy("crowded").count().collect()}

    def cut_out(asked: DataFrame) -> DataFrame:
        asked = asked.groupBy("doc_id", "version").agg(F.collect_list(F.struct("anchor", "place")).alias("wanted"))
        schema = "anchor long, doc_id long, version long, start long, at long, data binary"
        return source.join(asked, ["doc_id", "version"]).mapInPandas(_cut_out, schema)

    partial = (
        cut_out(asked.where("not crowded"))
        .groupBy(F.pmod("anchor", F.lit(count.get(False, 0) // _TOGETHER + 1)))
        .applyInPandas(_originals(length), "doc_id long, version long, start long, end long")
    )
    if True in count:
        partial = partial.unionByName(_later_windows(cut_out(asked.where("crowded")), length))
    return whole.unionByName(partial).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data, kept, at, removed, runs = (text or "").encode("utf-8", "replace"), [], 0, 0, 0
            end = None
            for start, stop in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                if end is None or start > end:
                    kept.append(data[at:start])
                    removed, runs, at = removed + stop - start, runs + 1, stop
                elif stop > end:
                    removed, at = removed + stop - end, stop
                end = at
            kept.append(data[at:])
            out.append((doc_id, len(data), removed, runs, b"".join(kept)))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def without_repeats(documents: DataFrame, length: int = 100, crowd: int = _CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``documents`` (doc_id, text).

    ``kept`` is what is left of the UTF-8 text, as bytes, because a repeat can end inside a
    character.  Null texts are empty.  Rows with the same id and text are one document and
    end alike; rows without an id keep all text.
    """
    return _versions(documents).join(repeated_spans(documents, length, crowd), ["doc_id", "version"], "left").mapInPandas(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
