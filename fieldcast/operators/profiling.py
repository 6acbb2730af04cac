"""Profile tables of a labelled dataset: class balance, grouped rates, histograms, correlations, top groups.

Each profile is a partial-then-final aggregate returned as a small table; nothing is
drawn or collected.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_null_safe


def _stack(df: DataFrame, columns: list[str], name: str = "segment", value: str = "value", keep=(),
           cast: str | None = None) -> DataFrame:
    structs = [F.struct(F.lit(c).alias(name), (F.col(c).cast(cast) if cast else F.col(c)).alias(value)) for c in columns]
    return df.select(*keep, F.explode(F.array(*structs)).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows and percentage per label value."""
    total = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).select(
        label, "rows", (F.lit(100.0) * F.col("rows") / total).alias("pct"))


def rate_by_segment(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Rows and ``100 * mean(label)`` per (segment column, non-null value), in one aggregation."""
    stacked = _stack(df, columns, keep=[label]).where(F.col("value").isNotNull())
    return stacked.groupBy("segment", "value").agg(
        F.count(F.lit(1)).alias("rows"), (F.avg(label) * 100.0).alias("adoption_pct"))


def rate_by_value(df: DataFrame, key, label: str, key_name: str) -> DataFrame:
    """Rows and ``100 * mean(label)`` per value of ``key``."""
    return df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("rows"),
                                                (F.avg(label) * 100.0).alias("adoption_pct"))


def histograms_by_class(df: DataFrame, columns: list[str], label: str, bins: int = 20) -> DataFrame:
    """Equal-width bins per column and label class on a range shared by both classes.

    Bin ``b`` holds ``lo+(b-1)w <= x < lo+bw``; the last bin also holds ``hi``.  A constant
    column spans ``lo-0.5 .. hi+0.5``.  Empty bins are reported with 0 rows.
    """
    stacked = _stack(df, columns, "column_name", "x", keep=[label], cast="double").where(F.col("x").isNotNull())
    rng = stacked.groupBy("column_name").agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"))
    const = F.col("_lo0") == F.col("_hi0")
    rng = rng.select("column_name",
                     F.when(const, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(const, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / float(bins))
    edge = lambda b: F.col("_lo") + (b - 1) * F.col("_w")
    j = stacked.join(F.broadcast(rng), "column_name")
    b0 = F.floor((F.col("x") - F.col("_lo")) / F.col("_w")).cast("int") + 1
    j = j.withColumn("_b0", F.least(F.greatest(b0, F.lit(1)), F.lit(bins)))
    # Correct floating-point rounding at bin edges so that the half-open rule holds exactly.
    j = j.withColumn("_b", F.when((F.col("_b0") > 1) & (F.col("x") < edge(F.col("_b0"))), F.col("_b0") - 1)
                     .when((F.col("_b0") < bins) & (F.col("x") >= edge(F.col("_b0") + 1)), F.col("_b0") + 1)
                     .otherwise(F.col("_b0")))
    counts = j.groupBy("column_name", label, "_b").agg(F.count(F.lit(1)).alias("rows"))
    classes = df.select(F.array_sort(F.collect_set(label))).scalar()
    grid = rng.select("column_name", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
                      F.explode(classes).alias(label))
    out = join_null_safe(grid.withColumnRenamed("bin", "_b"), counts, ["column_name", label, "_b"], "left")
    return out.select("column_name", F.col(label).cast("int"), F.col("_b").cast("int").alias("bin"),
                      edge(F.col("_b")).alias("bin_low"), edge(F.col("_b") + 1).alias("bin_high"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def _pair_stats(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(column_a, column_b, corr)`` per listed pair, as rows of one grouped aggregation."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")) for a, b in pairs])).alias("_p"))
    g = stacked.select("_p.*").groupBy("column_a", "column_b").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_count("y", "x").alias("n"))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return g.select("column_a", "column_b", F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("corr"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """All ordered pairs ``(column_a, column_b, corr)``; each unordered pair is aggregated once."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    half = _pair_stats(df, pairs)
    mirrored = half.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "corr")
    return half.unionByName(mirrored)


def label_correlations(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Correlation of each column with the label, ranked, with strength and direction words."""
    long = _pair_stats(df, [(c, label) for c in columns]).select(F.col("column_a").alias("column_name"), "corr")
    a = F.abs(F.col("corr"))
    strength = F.when(F.col("corr").isNull(), None).when(a > 0.3, "strong").when(a > 0.1, "moderate").otherwise("weak")
    direction = F.when(F.col("corr").isNull(), None).when(F.col("corr") > 0, "positive").otherwise("negative")
    # One row per listed column, so this ordering window is tiny.
    order = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name"))
    return long.select("column_name", "corr", strength.alias("strength"), direction.alias("direction"),
                       F.row_number().over(order).cast("int").alias("rank"))


def top_groups(df: DataFrame, key: str, label: str, min_rows: int, n: int = 10) -> DataFrame:
    """The ``n`` highest label rates among non-null keys with at least ``min_rows`` rows (ties by key)."""
    g = (df.where(F.col(key).isNotNull()).groupBy(key)
         .agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("rate"))
         .where(F.col("rows") >= min_rows))
    top = g.orderBy(F.col("rate").desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col("rate").desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, "rows", "rate")
