"""Evaluation and calibration of the smoothed group rate as a score for training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import LABELS
from ..operators import calibration, metrics, rates
from .inputs import attendance

LABEL = LABELS[0]


def _scored_train(spark: SparkSession, data_dir: str, k: float = 10.0) -> DataFrame:
    prior, train, _ = attendance(spark, data_dir)
    g = rates.global_means(prior)
    fitted = rates.fit_key_rates(prior, {"group": "group_name"}, g, k=k)
    scored = rates.apply_key_rates(train, fitted, "group", "group_name",
                                   {lab: f"group_{rates.short(lab)}_rate" for lab in LABELS}, g)
    return scored.where(F.col(LABEL).isNotNull()).select("ID", LABEL, F.col("group_07_rate").alias("score"))


def group_rate_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss, ROC AUC, average precision, recall at 5/10/20% and prevalence of the group rate."""
    return metrics.metric_report(_scored_train(spark, data_dir), LABEL, "score", "ID")


def isotonic_group_rate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone least-squares map from the group rate to observed 7-day adoption."""
    return calibration.isotonic_fit_table(_scored_train(spark, data_dir), "score", LABEL)


def platt_group_rate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid calibration of the group rate to soft 7-day targets."""
    return calibration.platt_fit_table(_scored_train(spark, data_dir), "score", LABEL)
