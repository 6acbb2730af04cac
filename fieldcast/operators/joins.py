"""Join helpers: null-safe equi-joins and tables of fitted values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written_table


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the right side's key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


#: Rows of a fitted table up to which every executor gets a copy.
BROADCAST_ROWS = 200_000


def sized(table: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has no more than BROADCAST_ROWS rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def fitted_table(df: DataFrame, name: str) -> DataFrame:
    """Write what was fitted (one row per value) once, and say how joins with it should go.

    A table of up to BROADCAST_ROWS rows is broadcast, so the rows that look values up stay
    where they are.  With a larger one they are joined by a shuffle, in which adaptive
    execution splits the partitions of frequent values.
    """
    return sized(written_table(df, name))
