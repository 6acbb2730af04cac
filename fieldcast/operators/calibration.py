"""Score calibration: monotone (isotonic) and two-parameter sigmoid (Platt) maps.

Both fits first reduce rows to one weighted point per distinct score, which leaves the
least-squares and cross-entropy objectives unchanged, and then run MLlib's solvers on the
reduced table.  Only model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """``(score, rows, label_mean)`` per distinct score."""
    return df.groupBy(F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("label_mean"))


def fit_isotonic(df: DataFrame, score: str, label: str):
    """MLlib isotonic model of ``label`` on ``score`` (non-decreasing, row-weighted)."""
    pts = score_points(df, score, label).withColumn("rows_w", F.col("rows").cast("double"))
    iso = IsotonicRegression(featuresCol="score", labelCol="label_mean", weightCol="rows_w", isotonic=True)
    return iso.fit(pts)


def isotonic_fit_table(df: DataFrame, score: str, label: str) -> DataFrame:
    """``(score, rows, label_mean, fitted)`` per distinct score."""
    pts = score_points(df, score, label)
    model = fit_isotonic(df, score, label)
    return model.transform(pts).select("score", "rows", "label_mean", F.col("prediction").alias("fitted"))


def platt_targets(df: DataFrame, label: str):
    """Soft targets ``(P+1)/(P+2)`` for positives and ``1/(N+2)`` for negatives as a Column."""
    counts = df.select(F.struct(F.count_if(F.col(label) == 1).alias("P"),
                                F.count_if(F.col(label) == 0).alias("N")).alias("c")).scalar()
    P, N = counts.getField("P"), counts.getField("N")
    return F.when(F.col(label) == 1, (P + 1.0) / (P + 2.0)).otherwise(1.0 / (N + 2.0))


def fit_platt(df: DataFrame, score: str, label: str, max_iter: int = 100, tol: float = 1e-10):
    """Fit ``1/(1+exp(-(a*s+b)))`` to soft targets; returns ``(model, points)``.

    Rows sharing a score collapse into one point whose weight is the row count and whose
    target is the mean soft target, which has the same cross-entropy gradient.
    """
    t = df.withColumn("_t", platt_targets(df, label))
    pts = t.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count(F.lit(1)).cast("double").alias("w"), F.avg("_t").alias("t"))
    pts = VectorAssembler(inputCols=["s"], outputCol="features").transform(pts)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="t", weightCol="w",
                                      maxIter=max_iter, tol=tol, regParam=0.0)
    return glr.fit(pts), pts


def platt_fit_table(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row ``(a, b, loss)`` with the minimum mean cross-entropy as ``loss``."""
    model, pts = fit_platt(df, score, label)
    a, b = float(model.coefficients[0]), float(model.intercept)
    q = 1.0 / (1.0 + F.exp(-(F.lit(a) * F.col("s") + F.lit(b))))
    ce = -(F.col("t") * F.log(q) + (1 - F.col("t")) * F.log(1 - q))
    return pts.agg((F.sum(F.col("w") * ce) / F.sum("w")).alias("loss")).select(
        F.lit(a).alias("a"), F.lit(b).alias("b"), "loss")
