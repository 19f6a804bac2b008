"""Quality scores by a vote of the most similar labelled documents.

A document's terms are the shapes of its text: runs of letters, capitals, digits, spaces
and single signs, taken three at a time, so that they mean the same in every language;
repeated words and lines count as terms too.  Latent semantic analysis of labelled
documents turns these counts into short vectors.  The labelled vectors are broadcast, and
every document's exact cosine similarity to all of them is computed in blocks; the labels
of its nearest neighbours, weighted by similarity, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import training_row

_KINDS = 16
TERMS = _KINDS**3 + 3


def _kinds() -> np.ndarray:
    """The kind of each UTF-8 byte; lead bytes are dropped, what follows them counts as a letter."""
    kinds = np.full(256, 15, dtype=np.int64)
    for kind, members in enumerate(
        [range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".", b",", b"!?", b"|", b"*", b"#", b"$%&", b"<>{}[]()", b"\"'`", b"-_:;/"]
    ):
        kinds[list(members)] = kind
    kinds[0xA0:0xC0], kinds[0x80:0xA0] = 0, 1
    return kinds


def term_counts(texts: pd.Series) -> np.ndarray:
    """One row of term counts per text."""
    kinds, out = _kinds(), np.zeros((len(texts), TERMS), dtype=np.float32)
    for row, text in zip(out, texts):
        text = text or ""
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        shape = kinds[data[data < 0xC0]]
        if len(shape):
            shape = shape[np.concatenate([[True], shape[1:] != shape[:-1]])]
            shape = np.concatenate([[4], shape, [4]])
            row[: _KINDS**3] = np.bincount(shape[:-2] * _KINDS**2 + shape[1:-1] * _KINDS + shape[2:], minlength=_KINDS**3)
        words, lines = text.split(), text.split("\n")
        row[-3:] = sum(map(eq, words, words[1:])), len(lines) - len(set(lines)), not words
    return out


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors and what maps term counts to their space."""

    terms: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts[:, self.terms]) * self.scale
        x = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray, nearest: int, block: int = 512) -> np.ndarray:
        score, nearest = np.zeros(len(counts)), min(nearest, len(self.labels))
        for start in range(0, len(counts) if nearest else 0, block):
            likeness = self.place(counts[start : start + block]) @ self.vectors.T
            best = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
            weight = np.maximum(np.take_along_axis(likeness, best, axis=1), 0) ** 8
            total = weight.sum(axis=1)
            score[start : start + block] = (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(score, 0, 1)


def fit_neighbours(
    documents: DataFrame, labels: DataFrame, rows_per_class: int = 1500, dimensions: int = 40
) -> Neighbours:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality).

    Only training rows count, at most ``rows_per_class`` of each label, chosen by a hash of
    the id.  So the vectors to broadcast are bounded, whatever the corpus.
    """
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where(
        training_row(F.col("doc_id")) & F.col("quality").isNotNull()
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = usable.where("label = 1").orderBy(*order).limit(rows_per_class)
    chosen = chosen.unionByName(usable.where("label = 0").orderBy(*order).limit(rows_per_class))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in term_counts(texts)])

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 2 x rows_per_class ids
    rows = sample.select("doc_id", "label", counted("text").alias("counts")).toPandas().sort_values("doc_id")
    if rows.empty:
        return Neighbours(np.arange(1), np.ones(1), np.ones((1, 1)), np.zeros((0, 1)), np.zeros(0))
    counts = np.vstack([np.frombuffer(c, dtype=np.float32) for c in rows["counts"]])
    seen = (counts > 0).sum(axis=0)
    terms = np.sort(np.argsort(-seen, kind="stable")[:600])
    terms = terms[seen[terms] > 0]
    scale = np.log1p(len(counts) / seen[terms])
    x = np.log1p(counts[:, terms]) * scale
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    _, axes = np.linalg.eigh(x.T @ x)
    model = Neighbours(terms, scale, axes[:, ::-1][:, :dimensions], np.zeros((0, 1)), rows["label"].to_numpy(dtype=float))
    return Neighbours(model.terms, model.scale, model.axes, model.place(counts), model.labels)


def score_quality(
    documents: DataFrame, model: Neighbours, text: str = "text", score: str = "quality_score", nearest: int = 25
) -> DataFrame:
    """All rows and columns of ``documents`` plus ``score``: 0 for poor texts to 1 for good ones.

    Equal texts score alike; null and empty texts are alike too.  Without any labelled
    document every score is 0.  An existing column named as ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        near = Neighbours(**shared.value)
        for texts in batches:
            parts = [near.vote(term_counts(texts[i : i + 512]), nearest) for i in range(0, len(texts), 512)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn(score, vote(F.col(text).cast("string")))
