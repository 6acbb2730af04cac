"""Explicit schemas and readers for the attendance and summary tables.

Every table is read with a fixed ``StructType`` so that a drifting file never changes
types silently, and so that Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _D = T.StringType(), T.IntegerType(), T.DoubleType()

_EVENT_FIELDS = [
    ("ID", _S), ("farmer_name", _S), ("gender", _S), ("age", _S), ("registration", _S),
    ("belong_to_cooperative", _I), ("county", _S), ("subcounty", _S), ("ward", _S),
    ("group_name", _S), ("trainer", _S), ("topics_list", _S), ("training_day", _S),
]
_LABEL_FIELDS = [("adopted_within_07_days", _I), ("adopted_within_90_days", _I), ("adopted_within_120_days", _I)]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRIOR_SCHEMA = _struct(_EVENT_FIELDS + [("has_topic_trained_on", _I)] + _LABEL_FIELDS
                       + [("recorded_at", T.TimestampNTZType())])
TRAIN_SCHEMA = _struct(_EVENT_FIELDS + [("first_training_date", _S), ("has_topic_trained_on", _I)] + _LABEL_FIELDS)
TEST_SCHEMA = _struct(_EVENT_FIELDS + [("first_training_date", _S), ("has_topic_trained_on", _I)])
TEMPLATE_COLUMNS = ["ID", "Target_07_AUC", "Target_90_AUC", "Target_120_AUC",
                    "Target_07_LogLoss", "Target_90_LogLoss", "Target_120_LogLoss"]
TEMPLATE_SCHEMA = _struct([("ID", _S)] + [(c, _D) for c in TEMPLATE_COLUMNS[1:]])

SUMMARY_CATEGORIES = ["gender", "age", "registration", "county", "subcounty", "ward", "trainer"]
SUMMARY_COUNTERS = ["num_trainings_30d", "num_trainings_60d", "num_total_trainings",
                    "num_repeat_trainings", "num_unique_trainers"]
_SUMMARY_FIELDS = ([("ID", _S), ("topics_list", _S), ("first_training_date", _S)]
                   + [(c, _S) for c in SUMMARY_CATEGORIES]
                   + [("belong_to_cooperative", _D)] + [(c, _D) for c in SUMMARY_COUNTERS]
                   + [("days_to_second_training", _D), ("has_second_training", _I)])
SUMMARY_TRAIN_SCHEMA = _struct(_SUMMARY_FIELDS + [("adopted_within_07_days", _I)])
SUMMARY_TEST_SCHEMA = _struct(_SUMMARY_FIELDS)
COLUMN_NOTES_SCHEMA = _struct([("column_name", _S), ("description", _S)])

SCHEMAS = {
    "prior_attendance": PRIOR_SCHEMA,
    "train_attendance": TRAIN_SCHEMA,
    "test_attendance": TEST_SCHEMA,
    "submission_template": TEMPLATE_SCHEMA,
    "summary_train": SUMMARY_TRAIN_SCHEMA,
    "summary_test": SUMMARY_TEST_SCHEMA,
    "column_notes": COLUMN_NOTES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
