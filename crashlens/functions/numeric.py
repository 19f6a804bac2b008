"""Exact rounding and statistical tails as Spark SQL expressions.

Shares are ratios of counts.  Rounding a double share half up is not exact
(0.125 may be stored as 0.12499...), so shares are rounded in integer
arithmetic: ``(20000 * a + b) div (2 * b) / 100`` is ``100 * a / b`` rounded half
up to two decimals for non-negative ``a`` and positive ``b``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A standard normal value lies beyond this, on either side, with a chance of 5 %.
Z_975 = 1.959963984540054


def _sql(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_half_up(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator, rounded half up to two decimals.

    NULL when the denominator is 0 or NULL (ANSI mode would raise instead).
    """
    a = _sql(numerator).cast("long")
    b = _sql(denominator).cast("long")
    q = F.call_function("div", a * 20000 + b, F.nullif(b * 2, F.lit(0)))
    return q.cast("double") / F.lit(100.0)


def ratio_half_up(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, rounded half up to two decimals; NULL for 0."""
    a = _sql(numerator).cast("long")
    b = _sql(denominator).cast("long")
    q = F.call_function("div", a * 200 + b, F.nullif(b * 2, F.lit(0)))
    return q.cast("double") / F.lit(100.0)


def chi2_upper_tail(dof: str | Column, statistic: str | Column) -> Column:
    """P(X > statistic) for X ~ chi-square(dof): the regularised gamma Q(dof/2, x/2).

    Evaluated in the JVM through Apache Commons Math, which ships with Spark.
    """
    a = _sql(dof).cast("double") / F.lit(2.0)
    x = _sql(statistic).cast("double") / F.lit(2.0)
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        a,
        x,
    ).cast("double")
    return F.when(x.isNull() | a.isNull(), F.lit(None).cast("double")).when(x <= 0, F.lit(1.0)).otherwise(q)


def normal_two_sided_p(z: str | Column) -> Column:
    """2 * P(Z > |z|) for a standard normal Z, i.e. erfc(|z| / sqrt 2)."""
    x = F.abs(_sql(z).cast("double")) / F.lit(2.0 ** 0.5)
    p = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(p)
