"""One-hot logistic baseline on the summary records and its holdout evaluation.

Categories (and the cooperative flag, treated as a category) are filled with the
training mode, one-hot encoded on training levels (an unseen level is all zeros) and fed
to a class-balanced L2 logistic regression with inverse strength ``C``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding, metrics
from ..operators.indicators import indicator_rows, value_places
from ..operators.learners import balanced_weight
from ..operators.ranking import stratified_holdout
from ..session import run_folder
from ..sources.csv_files import write_csv
from ..sources.tables import SUMMARY_CATEGORIES, read_table

LABEL = "adopted_within_07_days"
INPUTS = [*SUMMARY_CATEGORIES, "belong_to_cooperative"]


@dataclass(frozen=True)
class Baseline:
    """The fitted fills, the place of every training level, and the model over them."""

    fills: dict[str, str | None]
    places: DataFrame
    model: LogisticRegressionModel


def _levels(fills: dict[str, str | None]) -> Column:
    """Each input of a row as (factor, value), missing ones at their most frequent value."""
    return F.array(*[F.struct(F.lit(c).alias("factor"), F.coalesce(F.col(c).cast("string"), F.lit(fills[c])).alias("value")) for c in INPUTS])


def fit_baseline(train: DataFrame, C: float = 1.0) -> Baseline:
    """Fit the fills, the one-hot places and the balanced logistic model."""
    fills = encoding.modes(train, INPUTS)
    places = value_places(train, _levels(fills))
    data = indicator_rows(train, _levels(fills), places, [LABEL])
    data = data.withColumn("_w", balanced_weight(data, LABEL)).withColumn("_y", F.col(LABEL).cast("double"))
    total_w = data.select(F.sum("_w")).collect()[0][0]
    learner = LogisticRegression(featuresCol="features", labelCol="_y", weightCol="_w", regParam=1.0 / (C * total_w),
                                 elasticNetParam=0.0, standardization=False, maxIter=300, tol=1e-10)
    return Baseline(fills, places, learner.fit(data))


def score_baseline(fitted: Baseline, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """ID, ``keep`` and ``score``: the predicted probability of adoption within 7 days."""
    data = indicator_rows(rows, _levels(fitted.fills), fitted.places, keep or [])
    return fitted.model.transform(data).select("ID", *(keep or []), vector_to_array("probability")[1].alias("score"))


def baseline_onehot_predictions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Baseline probabilities for the summary test records, written as headered CSV."""
    train, test = read_table(spark, data_dir, "summary_train"), read_table(spark, data_dir, "summary_test")
    model = fit_baseline(train)
    out = score_baseline(model, test).select("ID", F.col("score").alias("Target_AUC"), F.col("score").alias("Target_LogLoss"))
    path = out_path or run_folder(spark, "baseline-predictions")
    write_csv(out, path)
    return spark.read.option("header", True).schema("ID string, Target_AUC double, Target_LogLoss double").csv(path)


def baseline_holdout_metrics(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Ranking metrics of the baseline on a stratified 20% holdout of the summary training records."""
    train = read_table(spark, data_dir, "summary_train")
    split = stratified_holdout(train, "ID", LABEL, 0.2, seed)
    fit_rows, held = split.where(F.col("split") == "train"), split.where(F.col("split") == "validation")
    model = fit_baseline(fit_rows)
    scored = score_baseline(model, held, [LABEL])
    report = metrics.metric_report(scored, LABEL, "score", "ID")
    order = ["roc_auc", "average_precision", "recall_at_05", "recall_at_10", "recall_at_20", "log_loss", "prevalence"]
    return report.where(F.col("metric").isin(order))
