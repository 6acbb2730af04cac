"""Exact global orderings without a single-partition window.

``prefix_sums`` range-partitions the rows on the ordering (Spark samples the composite
key, so one hot value is split by the later keys), freezes the ranges with a reliable
checkpoint, takes running sums inside each range and adds the totals of all earlier
ranges.  Only groups that span several ranges need such offsets, and there are fewer
of them than ranges, so the broadcast offsets stay small whatever the data size or the
number of groups.  Row numbers, average ranks, stratified
splits and folds and exact medians are built on it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .joins import join_null_safe


def _ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def prefix_sums(df: DataFrame, order: list, values: dict[str, Column], partition_cols=(),
                num_ranges: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order`` (within ``partition_cols``).

    ``order`` must be a total order within each group (add a unique key as the last
    element) when the result is used per row.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    parts = list(partition_cols)
    base = df.withColumns({f"_pv_{k}": v for k, v in values.items()})
    ranged = base.repartitionByRange(_ranges(df, num_ranges), *[F.col(p) for p in parts], *order)
    ranged = checkpoint(ranged.withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy(*parts, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy(*parts, "_range").agg(*[F.sum(f"_pv_{k}").alias(f"_pt_{k}") for k in values])
    if parts:
        # In group-major range order only the first and last group of a range can continue
        # in another range: fewer groups than ranges span several, and only their totals
        # are kept, so the broadcast offsets stay bounded by the number of ranges.
        spans = (totals.groupBy(*parts).agg(F.count(F.lit(1)).alias("_spans"))
                 .where(F.col("_spans") > 1).drop("_spans"))
        totals = join_null_safe(totals, F.broadcast(spans), parts, "inner")
    earlier = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_range", *[F.coalesce(F.sum(f"_pt_{k}").over(earlier), F.lit(0)).alias(f"_po_{k}")
                                                 for k in values])
    running = ranged.withColumns({f"_pr_{k}": F.sum(f"_pv_{k}").over(inside) for k in values})
    out = join_null_safe(running, F.broadcast(offsets), parts + ["_range"], "left")
    out = out.withColumns({k: F.col(f"_pr_{k}") + F.coalesce(F.col(f"_po_{k}"), F.lit(0)) for k in values})
    return out.drop("_range", *[f"_p{x}_{k}" for x in "vrot" for k in values])


def row_numbers(df: DataFrame, order: list, partition_cols=(), out: str = "row_number",
                num_ranges: int | None = None) -> DataFrame:
    """Exact 1-based row number in ``order`` within ``partition_cols``."""
    return prefix_sums(df, order, {out: F.lit(1).cast("long")}, partition_cols, num_ranges)


def average_rank(df: DataFrame, score: str, out: str = "avg_rank", partition_cols=(),
                 num_ranges: int | None = None) -> DataFrame:
    """Ascending rank from 1 where ties share their mean rank; null scores get a null rank.

    Rows are first reduced to distinct scores with counts, so a heavily repeated score
    is a single row of the ordering.
    """
    parts = list(partition_cols)
    distinct = (df.where(F.col(score).isNotNull()).groupBy(*parts, score)
                .agg(F.count(F.lit(1)).alias("_cnt")))
    ps = prefix_sums(distinct, [F.col(score)], {"_cum": F.col("_cnt")}, parts, num_ranges)
    ps = ps.select(*parts, score, (F.col("_cum") - (F.col("_cnt") - 1) / 2.0).alias(out))
    return join_null_safe(df, ps, parts + [score], "left")


def stratified_order(df: DataFrame, id_col: str, class_cols: list[str], seed: int = 42,
                     out: str = "_class_rank") -> DataFrame:
    """Repeatable pseudo-random order within each class: rank by a seeded hash of the ID, then the ID."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(id_col)))
    return row_numbers(hashed, [F.col("_h"), F.col(id_col)], class_cols, out).drop("_h")


def stratified_holdout(df: DataFrame, id_col: str, label: str, fraction: float = 0.2, seed: int = 42,
                       names=("train", "validation")) -> DataFrame:
    """Tag ``ceil(fraction*n)`` rows as held out, with class counts by largest remainder.

    Each class's held-out count differs from its exact share by less than one, and the
    counts add up to the total.  Membership depends only on the seed and the IDs.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    n = F.sum("_nc").over(Window.partitionBy())
    # The class table has one row per label value, so these global windows stay tiny.
    frac_num, frac_den = _fraction_parts(fraction)
    # Products of row counts outgrow 64 bits and a double's exact range.
    q = counts.withColumn("_n", n)
    q = q.withColumn("_total", F.expr(f"(CAST(_n AS DECIMAL(19, 0)) * {frac_num} + {frac_den - 1}) DIV {frac_den}"))
    product = "CAST(_total AS DECIMAL(19, 0)) * CAST(_nc AS DECIMAL(19, 0))"
    q = q.withColumns({"_floor": F.expr(f"({product}) DIV _n"), "_rem": F.expr(f"({product}) % _n")})
    short = F.col("_total") - F.sum("_floor").over(Window.partitionBy())
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc_nulls_first())
    q = q.withColumn("_quota", F.col("_floor") + (F.row_number().over(order) <= short).cast("long"))
    ranked = stratified_order(df, id_col, [label], seed)
    ranked = join_null_safe(ranked, q.select(label, "_quota"), [label], "left")
    return ranked.withColumn("split", F.when(F.col("_class_rank") <= F.col("_quota"), F.lit(names[1]))
                             .otherwise(F.lit(names[0]))).drop("_class_rank", "_quota")


def _fraction_parts(fraction: float) -> tuple[int, int]:
    """Exact numerator and denominator for a decimal fraction such as 0.2."""
    den = 10 ** 9
    num = int(round(fraction * den))
    g = math.gcd(num, den)
    return num // g, den // g


def stratified_folds(df: DataFrame, id_col: str, class_cols: list[str], k: int = 7, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row; within a class the fold sizes differ by at most one."""
    ranked = stratified_order(df, id_col, class_cols, seed)
    return ranked.withColumn(out, ((F.col("_class_rank") - 1) % k).cast("int")).drop("_class_rank")


def exact_medians(df: DataFrame, columns: list[str], group_cols=(), num_ranges: int | None = None) -> DataFrame:
    """Exact median per (group, column) over non-null values; an even count averages the middle two.

    Values are reduced to distinct (value, count) pairs first and located by running
    counts, so no group's values are ever held in one task.  Returns
    ``(*group_cols, column_name, median)``; a column without values is absent.
    """
    groups = list(group_cols)
    stacked = df.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_kv"))
    stacked = stacked.select(*groups, "_kv.column_name", "_kv.value").where(F.col("value").isNotNull())
    distinct = stacked.groupBy(*groups, "column_name", "value").agg(F.count(F.lit(1)).alias("_cnt"))
    keys = groups + ["column_name"]
    ps = prefix_sums(distinct, [F.col("value")], {"_cum": F.col("_cnt")}, keys, num_ranges)
    n = ps.groupBy(*keys).agg(F.max("_cum").alias("_n"))
    ps = join_null_safe(ps, n, keys, "inner")
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    covers = lambda pos: (F.col("_cum") - F.col("_cnt") < pos) & (F.col("_cum") >= pos)
    picks = ps.groupBy(*keys).agg(
        F.max(F.when(covers(lo), F.col("value"))).alias("_lo"),
        F.max(F.when(covers(hi), F.col("value"))).alias("_hi"))
    return picks.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median"))


def fill_with_medians(df: DataFrame, medians: DataFrame, columns: list[str], group_cols=()) -> DataFrame:
    """Replace nulls of ``columns`` by the matching median (per group when ``group_cols`` is given)."""
    groups = list(group_cols)
    wide = medians.groupBy(*groups).pivot("column_name", columns).agg(F.first("median"))
    wide = wide.select(*groups, *[F.col(c).alias(f"_med_{c}") for c in columns])
    if not groups:
        one = wide.select(F.struct(*[F.col(f"_med_{c}") for c in columns]).alias("m")).scalar()
        return df.withColumns({c: F.coalesce(F.col(c), one.getField(f"_med_{c}")) for c in columns})
    out = join_null_safe(df, wide, groups, "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in columns})
    return out.drop(*[f"_med_{c}" for c in columns])
