"""Global rates and smoothed target rates of categories and list items.

A smoothed rate shrinks a category's mean label toward the history-wide mean ``g``:
``(mean*n + g*k) / (n + k)``.  Rates are fitted as small DataFrames (one row per
category value), written once and applied by left joins, never collected to the driver;
only the global means are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import LABELS
from ..functions.numeric import smoothed
from .joins import fitted_table


def short(label: str) -> str:
    """``adopted_within_07_days`` -> ``07``."""
    return label.replace("adopted_within_", "").replace("_days", "")


def base_rates_table(history: DataFrame, labels=LABELS, items: str = "topics") -> DataFrame:
    """One row: row count, mean of each non-null label, and the mean item count per row."""
    return history.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(lab).alias(f"g_{short(lab)}") for lab in labels],
        F.avg(F.size(items)).alias("avg_topics"))


def global_means(history: DataFrame, labels=LABELS) -> dict[str, Column]:
    """``{label: mean}`` as literals, from one aggregate; a label without values has a null mean."""
    means = history.agg(*[F.avg(lab).alias(lab) for lab in labels]).first()
    return {lab: F.lit(means[lab]).cast("double") for lab in labels}


def fit_key_rates(history: DataFrame, keys: dict[str, str], g: dict[str, Column], labels=LABELS,
                  k: float = 10.0, count_label: str | None = None) -> DataFrame:
    """Smoothed rates per (level, value) for several key columns in one aggregation.

    ``keys`` maps a level name to the history column holding its value.  ``n`` counts rows
    with a non-null ``count_label`` (the first label by default) and is used for every
    label.  Null values are not grouped.
    """
    count_label = count_label or labels[0]
    stacked = history.select(
        F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("value"))
                            for level, c in keys.items()])).alias("_kv"), *labels)
    stacked = stacked.select("_kv.level", "_kv.value", *labels).where(F.col("value").isNotNull())
    stats = stacked.groupBy("level", "value").agg(
        F.count(count_label).alias("n"), *[F.avg(lab).alias(f"m_{short(lab)}") for lab in labels])
    return fitted_table(stats.select("level", "value", "n", *[
        smoothed(F.col(f"m_{short(lab)}"), F.col("n"), g[lab], k).alias(f"rate_{short(lab)}") for lab in labels]), "value-rates")


def apply_key_rates(rows: DataFrame, rates: DataFrame, level: str, row_col: str, names: dict[str, str],
                    g: dict[str, Column], labels=LABELS) -> DataFrame:
    """Join one level's rates onto rows; ``names`` maps a label to its output column.

    A null or unseen value gets the global mean of that label.
    """
    t = rates.where(F.col("level") == level).select(
        F.col("value").alias("_rk"), *[F.col(f"rate_{short(lab)}").alias(f"_rv_{short(lab)}") for lab in labels])
    out = rows.join(t, rows[row_col] == t["_rk"], "left")
    out = out.withColumns({names[lab]: F.coalesce(F.col(f"_rv_{short(lab)}"), g[lab]) for lab in labels})
    return out.drop("_rk", *[f"_rv_{short(lab)}" for lab in labels])


def fit_item_rates(history: DataFrame, items: str, g: dict[str, Column], labels=LABELS, k: float = 10.0,
                   shared_count: bool = True) -> DataFrame:
    """Smoothed rates per list item; each history row counts once per listed item, repeats included.

    With ``shared_count`` the support ``n`` is the count of non-null first labels for every
    horizon; otherwise each label uses its own non-null count.
    """
    ex = history.select(F.explode(items).alias("item"), *labels)
    aggs = []
    if shared_count:
        aggs.append(F.count(labels[0]).alias("n"))
    for lab in labels:
        if not shared_count:
            aggs.append(F.count(lab).alias(f"n_{short(lab)}"))
        aggs.append(F.avg(lab).alias(f"m_{short(lab)}"))
    stats = ex.groupBy("item").agg(*aggs)
    return fitted_table(stats.select("item", *[
        smoothed(F.col(f"m_{short(lab)}"), F.col("n") if shared_count else F.col(f"n_{short(lab)}"), g[lab], k)
        .alias(f"rate_{short(lab)}") for lab in labels]), "item-rates")


def item_rate_summary(rows: DataFrame, rates: DataFrame, items: str, g: dict[str, Column], prefix: str,
                      unseen_as_prior: bool, labels=LABELS, id_col: str = "ID",
                      spread_labels=None, max_labels=None) -> DataFrame:
    """Reduce the rates of each row's listed items to mean, maximum and population spread.

    With ``unseen_as_prior`` an unseen item counts at the global mean; otherwise only
    known items are reduced and an all-unseen list gives a null mean, a maximum of ``g``
    and a null spread.  An empty list gives ``g``, ``g`` and 0.  Spreads are 0 for lists
    of fewer than two items.  Output columns: ``{prefix}_{h}_rate``, ``{prefix}_{h}_max``,
    ``{prefix}_{h}_std`` for the labels named in ``max_labels`` and ``spread_labels``.
    """
    spread_labels = labels if spread_labels is None else spread_labels
    max_labels = labels if max_labels is None else max_labels
    ex = rows.select(id_col, F.posexplode(items).alias("_pos", "item"))
    j = ex.join(rates, "item", "left")
    if unseen_as_prior:
        j = j.withColumns({f"rate_{short(lab)}": F.coalesce(F.col(f"rate_{short(lab)}"), g[lab]) for lab in labels})
    aggs = []
    for lab in labels:
        h = short(lab)
        aggs.append(F.avg(f"rate_{h}").alias(f"_mean_{h}"))
        if lab in max_labels:
            aggs.append(F.max(f"rate_{h}").alias(f"_max_{h}"))
        if lab in spread_labels:
            aggs.append(F.stddev_pop(f"rate_{h}").alias(f"_std_{h}"))
    per_row = j.groupBy(id_col).agg(*aggs)
    out = rows.select(id_col, F.size(items).alias("_size")).join(per_row, id_col, "left")
    empty = F.col("_size") == 0
    cols = []
    for lab in labels:
        h = short(lab)
        cols.append(F.when(empty, g[lab]).otherwise(F.col(f"_mean_{h}")).alias(f"{prefix}_{h}_rate"))
        if lab in max_labels:
            cols.append(F.when(empty, g[lab]).otherwise(F.coalesce(F.col(f"_max_{h}"), g[lab])).alias(f"{prefix}_{h}_max"))
        if lab in spread_labels:
            cols.append(F.when(F.col("_size") >= 2, F.col(f"_std_{h}")).otherwise(F.lit(0.0)).alias(f"{prefix}_{h}_std"))
    return out.select(id_col, *cols)


def frequency_table(train: DataFrame, columns: list[str]) -> DataFrame:
    """``(level, value, freq)`` with ``freq = ln(1 + count / non-null rows)`` per column, in one pass."""
    stacked = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).alias("value"))
                                              for c in columns])).alias("_kv")).select("_kv.level", "_kv.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("level", "value").agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("level").agg(F.sum("cnt").alias("total"))
    return fitted_table(counts.join(totals, "level").select("level", "value", F.log1p(F.col("cnt") / F.col("total")).alias("freq")), "value-frequencies")


def apply_frequency(rows: DataFrame, freq: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``{c}_freq`` for each column; null or unseen values get 0."""
    out = rows
    for c in columns:
        t = freq.where(F.col("level") == c).select(F.col("value").alias(f"_fk_{c}"), F.col("freq").alias(f"{c}_freq"))
        out = out.join(t, out[c] == t[f"_fk_{c}"], "left").drop(f"_fk_{c}")
        out = out.withColumn(f"{c}_freq", F.coalesce(F.col(f"{c}_freq"), F.lit(0.0)))
    return out
