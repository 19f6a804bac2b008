"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digit substitutions mapped to
the Latin letters they imitate, punctuation to spaces.  One Aho-Corasick automaton then
finds every lexicon entry in a single pass; hits inside an exception phrase don't count.
The weighted sum of hits is normalised by a power of the text's length and mapped to a
probability.

The lexicon holds word stems (``" scum"``) and whole words (``" scum "``).  It can be
given, or learned by :func:`fit_lexicon` from labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored, training_row

# Letters and signs that stand in for Latin letters: Cyrillic, Greek, digits, signs.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans({c: " " for c in "\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„’…–— "} | LOOKALIKES)


def fold(text: str | None) -> str:
    """The text as the lexicon sees it, with a space at both ends."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, harmless phrases, and the three terms of the length-normalised score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    intercept: float = -4.0
    slope: float = 6.0
    length_slope: float = -0.5

    def matcher(self) -> ahocorasick.Automaton | None:
        entries = {fold(e)[1:-1]: (len(fold(e)) - 2, None) for e in self.exceptions}
        entries = {k: (len(k), w) for k, w in self.weights.items()} | {k: v for k, v in entries.items() if k}
        if not entries:
            return None
        found = ahocorasick.Automaton()
        for key, value in entries.items():
            found.add_word(key, value)
        found.make_automaton()
        return found

    def probability(self, hits: np.ndarray, words: np.ndarray) -> np.ndarray:
        z = self.intercept + self.slope * np.log1p(hits) + self.length_slope * np.log1p(words)
        return np.where(hits > 0, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)


def weigh(text: str, matcher: ahocorasick.Automaton | None) -> float:
    """Summed weights of the entries in a folded text, without those inside an exception."""
    if matcher is None:
        return 0.0
    hits, harmless = [], []
    for end, (length, weight) in matcher.iter(text):
        (harmless if weight is None else hits).append((end - length + 1, end, weight))
    if harmless:
        hits = [h for h in hits if not any(a <= h[0] + 1 and h[1] - 1 <= b for a, b, _ in harmless)]
    return float(sum(w for _, _, w in hits))


def score_toxicity(documents: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "toxicity") -> DataFrame:
    """All rows and columns of ``documents`` plus ``score``, 0 (harmless) to 1 (toxic).

    Null and empty texts score 0.  Equal texts score alike.  An existing column named as
    ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = lexicon.matcher()
        for texts in batches:
            folded = [fold(t) for t in texts]
            hits = np.array([weigh(t, matcher) for t in folded])
            yield pd.Series(lexicon.probability(hits, np.array([t.count(" ") for t in folded])))

    return documents.withColumn(score, probability(F.col(text).cast("string")))


def stems(text: str, shortest: int, longest: int) -> Iterable[str]:
    """Stems and whole words of a folded text, once each."""
    out = set()
    for word in set(text.split()):
        if len(word) >= shortest:
            out.add(f" {word} ")
            out.update(f" {word[:n]}" for n in range(shortest, min(len(word), longest) + 1))
    return out


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[bool(toxic)].update(stems(fold(text), 4, 12))
    both = counts[True]
    rows = [(k, n, counts[False].get(k, 0)) for k, n in both.items()]
    rows += [(k, 0, n) for k, n in counts[False].items() if k not in both]
    yield pd.DataFrame(rows, columns=["stem", "toxic", "harmless"])


def _sketch(texts: pd.Series) -> pd.Series:
    """Three min-hashes of each text's longer words, or of all its words if none is long, in one number.

    Near copies mostly share all three; texts that merely share a word don't.
    """

    def sketch(text: str) -> int:
        words = set(fold(text).split())
        words = {w for w in words if len(w) > 6} or words or {""}
        return hash(tuple(min(xxhash.xxh64_intdigest(w, seed) for w in words) for seed in range(3)))

    return texts.map(sketch, na_action=None)


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2000,
    entries: int = 400,
    least_evidence: float = 18.0,
    least_ratio: float = 4.0,
) -> Lexicon:
    """Learn a lexicon from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only training rows count (:func:`~crashlens.llm.common.training_row`), at most
    ``rows_per_class`` of each label, chosen by a hash of the id; near copies among them
    count once.  A stem enters if it is at least ``least_ratio`` times as frequent in toxic
    documents and the log-likelihood gain reaches ``least_evidence``.  Words that begin
    with a chosen stem but are as common in harmless documents become exceptions.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        training_row(F.col("doc_id")) & F.col("toxic").isNotNull()
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = usable.where("toxic = 1").orderBy(*order).limit(rows_per_class)
    chosen = chosen.unionByName(usable.where("toxic = 0").orderBy(*order).limit(rows_per_class))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 2 x rows_per_class ids
    sample = stored(sample.withColumn("sketch", F.pandas_udf(_sketch, "long")("text")), "toxic-sample")
    sample = sample.dropDuplicates(["sketch", "toxic"])

    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, harmless = size.get(1, 0), size.get(0, 0)
    if not toxic or not harmless:
        return Lexicon({})
    rate, other = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("harmless") + 0.5) / (harmless + 1)
    counted = (
        sample.select("text", "toxic")
        .mapInPandas(_count_stems, "stem string, toxic long, harmless long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .withColumn("weight", F.log(rate / other))
        .withColumn("evidence", F.col("toxic") * F.col("weight"))
    )
    counted = stored(counted.where("toxic + harmless >= 3"), "toxic-stems")
    best = (
        counted.where((F.col("evidence") >= least_evidence) & (F.col("weight") >= float(np.log(least_ratio))))
        .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem")
        .limit(20 * entries)
        .collect()
    )
    weights: dict[str, float] = {}
    for row in best:  # the strongest of each family of stems
        stem = row["stem"]
        if len(weights) < entries and not any(stem.startswith(w) or w.startswith(stem) for w in weights):
            weights[stem] = float(row["weight"])
    prefixes = [w for w in weights if not w.endswith(" ")]
    excused: list[str] = []
    if prefixes:
        begins = F.lit(False)
        for p in prefixes:
            begins = begins | F.col("stem").startswith(p)
        excused = [
            r["stem"]
            for r in counted.where(begins & F.col("stem").endswith(" ") & (F.col("weight") <= 0))
            .orderBy(F.desc("harmless"), "stem")
            .limit(entries)
            .collect()
        ]
    lexicon = Lexicon(weights, tuple(e.strip() for e in excused))
    return _calibrate(lexicon, sample)


def _calibrate(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit the score's three terms by ridge-penalised logistic regression, classes weighing alike."""

    @F.pandas_udf("struct<hits double, words double>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        matcher, folded = lexicon.matcher(), [fold(t) for t in texts]
        return pd.DataFrame({"hits": [weigh(t, matcher) for t in folded], "words": [float(t.count(" ")) for t in folded]})

    rows = sample.select("toxic", measure("text").alias("m")).select("toxic", "m.*").toPandas()
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows["hits"]), np.log1p(rows["words"])])
    y = rows["toxic"].to_numpy(dtype=float)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        penalty = np.diag([1e-3, 0.1, 0.1])
        step = np.linalg.solve((x.T * (share * p * (1 - p))) @ x + penalty, x.T @ (share * (y - p)) - penalty @ beta)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return Lexicon(lexicon.weights, lexicon.exceptions, *map(float, beta))
