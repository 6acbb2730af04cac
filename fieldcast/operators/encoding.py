"""Fitted encoders, imputers and scalers whose state is a small DataFrame.

``fit`` aggregates the fitting rows; applying joins or projects the state onto any rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import fitted_table


def fill_constants(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls by fixed values per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def mean_encoding(rows: DataFrame, train: DataFrame, key: str, label: str, out: str) -> DataFrame:
    """Unsmoothed training mean of ``label`` per ``key``; unseen keys take the overall training mean."""
    overall = train.select(F.avg(label)).scalar()
    means = fitted_table(train.groupBy(key).agg(F.avg(label).alias("_m")).withColumnRenamed(key, "_k"), "value-means")
    j = rows.join(means, rows[key] == means["_k"], "left")
    return j.withColumn(out, F.coalesce(F.col("_m"), overall)).drop("_k", "_m")


def modes(train: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column as text, the smallest on a tie; null for a column without values.

    All columns are counted in one scan, and one row a column comes back.  The smallest of equally frequent
    values is the one of the column's own order, so numbers compare as numbers.
    """
    entries = [F.struct(F.lit(k).alias("k"), F.col(c).cast("string").alias("value"), (F.lit(None) if dict(train.dtypes)[c] == "string" else F.col(c)).cast("double").alias("number"))
               for k, c in enumerate(columns)]
    counts = train.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").where("value IS NOT NULL").groupBy("k", "value", "number").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("k").agg(F.min(F.struct(-F.col("n"), "number", "value")).alias("best")).collect()
    found = {r["k"]: r["best"]["value"] for r in best}
    return {c: found.get(k) for k, c in enumerate(columns)}


def mode_impute(rows: DataFrame, train: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with the training mode of each column."""
    types = dict(rows.dtypes)
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast(types[c])) for c, m in modes(train, columns).items()})


def standardize(rows: DataFrame, train: DataFrame, columns: list[str]) -> DataFrame:
    """``(x - mean) / population std`` fitted on ``train``; a zero spread divides by 1."""
    stats = train.select(F.struct(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                                  *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).alias("s")).scalar()
    cols = {}
    for i, c in enumerate(columns):
        sd = stats.getField(f"s_{i}")
        cols[c] = (F.col(c) - stats.getField(f"m_{i}")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return rows.withColumns(cols)


def dummy_levels(train: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value)`` for every non-first sorted level of each column, fitted on training rows."""
    stacked = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                              for c in columns])).alias("_kv")).select("_kv.*")
    levels = stacked.where(F.col("value").isNotNull()).distinct()
    first = levels.groupBy("column_name").agg(F.min("value").alias("_first"))
    return levels.join(first, "column_name").where(F.col("value") != F.col("_first")).select("column_name", "value")


def dummy_encode(rows: DataFrame, levels: list[tuple[str, str]], drop_source: bool = True) -> DataFrame:
    """Add a 0/1 column ``{column}_{value}`` per fitted level (the level list is schema metadata)."""
    cols = {f"{c}_{v}": (F.col(c).cast("string") == F.lit(v)).cast("int") for c, v in levels}
    cols = {k: F.coalesce(v, F.lit(0)) for k, v in cols.items()}
    out = rows.withColumns(cols)
    if drop_source:
        out = out.drop(*sorted({c for c, _ in levels}))
    return out
