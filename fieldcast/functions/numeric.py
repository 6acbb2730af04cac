"""Guarded arithmetic that keeps ANSI mode happy and matches the feature definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smoothed(mean, n, prior, k: float = 10.0) -> Column:
    """Shrink a group mean toward ``prior``: ``(mean*n + prior*k) / (n + k)``; null mean gives ``prior``."""
    m, cnt, g = _col(mean), _col(n), _col(prior)
    return F.when(m.isNull(), g).otherwise((m * cnt + g * F.lit(float(k))) / (cnt + F.lit(float(k))))


def clip(c, lo: float, hi: float) -> Column:
    """Clip into ``[lo, hi]``; null stays null."""
    x = _col(c)
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def log1p_or_null(c) -> Column:
    """``ln(1 + x)`` for ``x > -1``, else null."""
    x = _col(c)
    return F.when(x > -1, F.log1p(x.cast("double")))


def sample_std_from_sums(n, s, ss) -> Column:
    """Sample standard deviation from count, sum and sum of squares; 0 for fewer than two values.

    With integer inputs the variance numerator ``n*ss - s*s`` is exact.
    """
    cnt, total, sq = _col(n), _col(s), _col(ss)
    var = (cnt * sq - total * total).cast("double") / (cnt * (cnt - 1)).cast("double")
    return F.when(cnt >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0))
