"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Two-sided 95% normal quantile.
Z_975 = 1.959963984540054
#: Value ranges per unit of ``log(1 + |v|)``.
RANGES = 64


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relevance(click: str | Column = "click_bool", booking: str | Column = "booking_bool") -> Column:
    """Graded relevance: 5 if booked, 1 if clicked only, else 0."""
    return F.greatest(col(click), col(booking) * F.lit(5)).cast("int")


def unlog(c: str | Column) -> Column:
    """Undo a natural logarithm, keeping 0 as the missing sentinel."""
    c = col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(F.exp(c))


def gain(rel: str | Column) -> Column:
    """DCG gain ``2^rel - 1``."""
    return F.pow(F.lit(2.0), col(rel)) - F.lit(1.0)


def discount(rank: str | Column) -> Column:
    """DCG discount ``1 / log2(rank + 1)`` for 1-based ranks."""
    return F.lit(1.0) / F.log2(col(rank) + F.lit(1))


def safe_corr(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over rows where both sides are present.

    NULL when either side has zero variance or fewer than two rows remain,
    instead of the error ``corr`` raises under ANSI mode.
    """
    a, b = col(a), col(b)
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def chi2_quantile(n: str | Column, z: float) -> Column:
    """Wilson-Hilferty approximation of the chi-square quantile with ``n`` degrees of freedom."""
    n = col(n).cast("double")
    t = F.lit(2.0) / (F.lit(9.0) * n)
    return n * F.pow(F.lit(1.0) - t + F.lit(z) * F.sqrt(t), F.lit(3.0))


def seeded_order(seed: int | str, *keys: str | Column) -> Column:
    """A reproducible pseudo-random sort key: ``md5('<seed>:<k1>:<k2>...')``.

    It depends only on the seed and the key values, never on partitioning,
    and equals DuckDB's ``md5`` of the same string.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), col(k).cast("string")]
    return F.md5(F.concat(*parts))


def seeded_int(seed: int | str, *keys: str | Column) -> Column:
    """A non-negative 31-bit integer drawn from :func:`seeded_order`."""
    return F.conv(F.substring(seeded_order(seed, *keys), 1, 7), 16, 10).cast("bigint")


def value_range(value: str | Column) -> Column:
    """Number of the range that holds ``value``; ranges keep the order of values and are wider further from 0."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES)
