"""Loading and normalising the attendance tables for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.prepare import normalize_attendance, scoring_rows
from ..operators.sessions import session_key
from ..sources.tables import read_table


def attendance(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(prior, train, test)`` with parsed days, lists and session keys."""
    out = []
    for name in ("prior_attendance", "train_attendance", "test_attendance"):
        df = normalize_attendance(read_table(spark, data_dir, name))
        out.append(df.withColumn("session_key", session_key("day", "trainers")))
    return tuple(out)


def attendance_with_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``(prior, train, test, rows)`` where ``rows`` is train and test with a split tag."""
    prior, train, test = attendance(spark, data_dir)
    return prior, train, test, scoring_rows(train, test)
