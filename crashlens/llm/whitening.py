"""Whitening of embeddings by an exact characteristic polynomial.

Vectors of whole numbers have a whole-numbered scatter matrix ``n * sum(x x') - S S'``,
which is ``n * n`` times their covariance.  Its characteristic polynomial is computed
modulo many primes, each by reduction to Hessenberg form in a task of its own, and put
together by the Chinese remainder theorem, without any rounding.  All its roots are real, so
the sign changes of the shifted polynomial count the roots above a point; halving isolates
the largest roots to many digits.  The components are null vectors of the matrix less
a root, found by inverse iteration in decimal arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Context, Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import stored
from crashlens.llm.vectors import EXACT, matrix

#: Binary digits of a root behind the point; digits of the arithmetic that finds components.
ROOT_BITS = 64
DIGITS = 40
LONGEST = 2**63 - 1


def _exact_products(x: np.ndarray) -> np.ndarray:
    """``x' x`` in whole numbers of any size."""
    if float(np.abs(x).max()) ** 2 * len(x) < EXACT:
        return (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums of products of one task; a leading 1 in each vector adds the count and the plain sums."""
    total = 0
    for batch in batches:
        if len(batch):
            x = matrix(batch["vector"])
            total = total + _exact_products(np.hstack([np.ones((len(x), 1), dtype=np.int64), x]))
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(v)) for v in total[i, j]]})


def moments(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and sums of products of the vectors in ``fit``, exactly: as many numbers as the matrix has."""
    sums = fit.select("vector").mapInPandas(_partial_sums, "i int, j int, total decimal(38,0)")
    rows = sums.groupBy("i", "j").agg(F.sum("total").cast("string").alias("total")).collect()
    if not rows:
        return 0, np.zeros(0, dtype=object), np.zeros((0, 0), dtype=object)
    width = max(r["j"] for r in rows) + 1
    total = np.zeros((width, width), dtype=object)
    for r in rows:
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["total"])
    return total[0, 0], total[0, 1:], total[1:, 1:]


def primes_below(limit: int) -> Iterator[int]:
    """Primes under 2^31 from ``limit`` down, by strong tests that are certain at this size."""
    for n in range(limit - 1 | 1, 2, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(
            pow(a, odd, n) == 1 or any(pow(a, odd << r, n) == n - 1 for r in range(twos)) for a in (2, 3, 5, 7) if a != n
        ):
            yield n


def polynomial_modulo(scatter: np.ndarray, p: int) -> list[int]:
    """Coefficients modulo ``p`` of the characteristic polynomial, constant term first."""
    h, size = (scatter % p).astype(np.int64), len(scatter)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)
    leading[0, 0] = 1
    for k in range(size):
        weights, chain = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        rest = (weights[:, None] * leading[: k + 1] % p).sum(axis=0)
        leading[k + 1] = (np.roll(leading[k], 1) - rest) % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Whole coefficients, constant term first, of the polynomial of a positive semidefinite matrix."""
    size = len(scatter)
    # No coefficient exceeds the product of (1 + root), which is largest for equal roots.
    bits = size * math.log2(1 + math.ceil(int(np.trace(scatter)) / size)) + 2
    source = primes_below(2**31)
    primes = [next(source) for _ in range(math.ceil(bits / 30.9) + 1)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo(scatter, p) for p in batch["p"].tolist()]
            yield pd.DataFrame({"p": batch["p"], "coefficients": found})

    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 32))
    coefficients, product = [0] * (size + 1), 1
    for row in dealt.mapInPandas(run, "p long, coefficients array<long>").collect():
        p, inverse = row["p"], pow(product, -1, row["p"])
        coefficients = [c + product * ((r - c) * inverse % p) for c, r in zip(coefficients, row["coefficients"])]
        product *= p
    return [c - product if c > product // 2 else c for c in coefficients]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots exceed ``point``: the sign changes after a shift, for all roots are real."""
    shifted = list(coefficients)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(coefficients: list[int], point: int) -> int:
    total = 0
    for c in reversed(coefficients):
        total = total * point + c
    return total


def largest_roots(coefficients: list[int], bound: int, count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest roots, repeated ones as often as they occur, times ``2**bits`` and rounded up.

    ``bound`` is not below any root.
    """
    size = len(coefficients) - 1
    fine = [c << bits * (size - i) for i, c in enumerate(coefficients)]
    roots = []
    for wanted in range(min(count, size)):
        # The root with ``wanted`` others above it lies in (low, high].
        low, high = -1, bound << bits
        above_low, above_high = size, 0
        while high - low > 1 and not (above_low == wanted + 1 and above_high == wanted):
            middle = (low + high) // 2
            above = roots_above(fine, middle)
            if above > wanted:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        if high - low > 1:  # alone in there: the sign of the polynomial tells its side
            sign = _value(fine, high) > 0
            if _value(fine, high) == 0:
                low = high - 1
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(fine, middle)
                low, high = (low, middle) if value == 0 or (value > 0) == sign else (middle, high)
        roots.append(high)
    return roots


def null_vector(scatter: np.ndarray, root: int, earlier: list[np.ndarray], bits: int = ROOT_BITS) -> np.ndarray:
    """A unit vector that the matrix multiplies by ``root / 2**bits``, at right angles to ``earlier`` ones."""
    size = len(scatter)
    whole = len(str(int(np.trace(scatter))))
    with localcontext(Context(prec=2 * DIGITS + whole)):
        a = np.array([[Decimal(int(v)) for v in row] for row in scatter], dtype=object)
        a[np.diag_indices(size)] -= Decimal(root) / Decimal(2**bits)
        tiny, order = Decimal(10) ** (-DIGITS), np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1 :, k] = a[k + 1 :, k] / a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        v = np.array([Decimal(i + 2).sqrt() for i in range(size)], dtype=object)
        for _ in range(4):
            v = v[order]
            for k in range(1, size):
                v[k] -= a[k, :k] @ v[:k]
            for k in range(size - 1, -1, -1):
                v[k] = (v[k] - a[k, k + 1 :] @ v[k + 1 :] if k + 1 < size else v[k]) / a[k, k]
            v = v / max(np.abs(v))
            for other in earlier:
                v = v - (v @ other) * other
            v = v / (v @ v).sqrt()
        return v


@dataclass(frozen=True)
class Whitening:
    """The leading components of a set of vectors, as far as they vary at all."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # a row per component: unit vector over the square root of its variance
    explained: tuple[float, ...]

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened coordinates of vectors, and their exact squared distances from the mean times ``n * n``."""
        sums = self.sums
        if self.n * (float(np.abs(vectors).max()) + 1) * 2 < math.sqrt(LONGEST / max(len(sums), 1)):
            apart = vectors * self.n - sums.astype(np.int64)
            return (apart / self.n) @ self.directions.T, (apart**2).sum(axis=1).tolist()
        apart = vectors.astype(object) * self.n - sums
        squares = [v if v <= LONGEST else None for v in (apart**2).sum(axis=1)]
        return (apart / self.n).astype(np.float64) @ self.directions.T, squares


def fit_whitening(fit: DataFrame, components: int = 4) -> Whitening:
    """Learn the ``components`` directions of largest variance from ``vector`` of each row."""
    n, sums, products = moments(fit)
    scatter = n * products - np.outer(sums, sums)
    trace = int(np.trace(scatter)) if n else 0
    if not trace:
        return Whitening(n, sums, np.zeros((0, len(sums))), ())
    roots = [
        r for r in largest_roots(characteristic_polynomial(fit.sparkSession, scatter), trace, components) if r > 1
    ]
    found: list[np.ndarray] = []
    for root in roots:
        found.append(null_vector(scatter, root, found))
    with localcontext(Context(prec=DIGITS)):
        variances = [Decimal(r) / Decimal(2**ROOT_BITS) / Decimal(n) ** 2 for r in roots]
        directions = [[float(c / e.sqrt()) for c in v] for v, e in zip(found, variances)]
    return Whitening(n, sums, np.array(directions), tuple(r / (trace << ROOT_BITS) for r in roots))


def project(df: DataFrame, model: Whitening, key: str) -> DataFrame:
    """(key, deviation, whitened) of each row's ``vector``; ``whitened`` has a number per component."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                whitened, deviation = model.project(matrix(batch["vector"]))
                out = {key: batch[key], "deviation": pd.array(deviation, dtype="Int64"), "whitened": list(whitened)}
                yield pd.DataFrame(out)

    source = df.select(key, "vector")
    return source.mapInPandas(run, f"{key} {df.schema[key].dataType.simpleString()}, deviation long, whitened array<double>")


def _identity_error(whitened: DataFrame, components: int) -> Column:
    """The largest difference between the covariance of whitened vectors and the identity."""
    if not components:
        return F.lit(0.0)
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    return F.lit(whitened.agg(F.array_max(F.array(*errors))).first()[0])


def whiten(rows: DataFrame, key: str = "vec_id", components: int = 4) -> DataFrame:
    """Coordinates of each row's ``vector`` along the components of largest variance, scaled to unit variance.

    ``vector`` is an array of whole numbers of one length.  Each distinct vector counts once
    in the fit, however many rows repeat it.  Returns a row per row and component: ``key``,
    component (from 1, by falling variance), n (distinct vectors), deviation (squared distance
    from the mean times ``n * n``, exact; NULL beyond 64 bits), whitened, explained (share of the total
    variance) and identity_error (how far the whitened fit is from unit covariance).  Rows
    without a vector take no part, null keys are kept, and other columns are ignored.  A component
    without variance has no rows, so equal vectors and empty tables give none.
    """
    known = rows.where("vector is not null").select(key, "vector")
    fit = stored(known.select("vector").distinct().withColumn("row", F.lit(0)), "distinct-vectors")
    model = fit_whitening(fit, components)
    error = _identity_error(project(fit, model, "row"), len(model.explained))
    explained = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    return (
        project(known, model, key)
        .select(key, "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            key,
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            error.alias("identity_error"),
        )
    )
