"""Normalisation of raw attendance rows: parsed days, parsed trainer and topic lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_day
from ..functions.lists import parse_list


def normalize_attendance(df: DataFrame) -> DataFrame:
    """Add ``day``, ``first_day`` (when present), ``trainers`` and ``topics`` columns."""
    cols = {"day": parse_day("training_day"),
            "trainers": parse_list("trainer"),
            "topics": parse_list("topics_list")}
    if "first_training_date" in df.columns:
        cols["first_day"] = parse_day("first_training_date")
    return df.withColumns(cols)


def with_split(df: DataFrame, split: str) -> DataFrame:
    return df.withColumn("split", F.lit(split))


def scoring_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test rows in one frame with a ``split`` tag; test rows get null labels."""
    return with_split(train, "train").unionByName(with_split(test, "test"), allowMissingColumns=True)
