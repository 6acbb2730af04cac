"""Loading the attendance tables and the output template from CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.csv_files import read_csv
from ..sources.tables import PRIOR_SCHEMA, SCHEMAS, TRAIN_SCHEMA

SPLITS = {"prior": "prior_attendance", "train": "train_attendance", "test": "test_attendance"}
#: Every column that an attendance file can have, in the order of the joint table.
COLUMNS = ["ID", "farmer_name", "gender", "age", "registration", "belong_to_cooperative", "county", "subcounty", "ward", "group_name", "trainer", "topics_list",
           "training_day", "first_training_date", "has_topic_trained_on", "adopted_within_07_days", "adopted_within_90_days", "adopted_within_120_days", "recorded_at"]


def load_tables(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The three attendance tables and the template, loaded from ``<table>.csv`` and written as typed Parquet.

    Tables have the columns and the order of their files.  They go to ``out_dir``, or to a new
    run folder, as ``<table>.parquet``, where all other jobs find them.
    """
    out = out_dir or run_folder(spark, "loaded-tables")
    tables = {}
    for name in (*SPLITS.values(), "submission_template"):
        read_csv(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name]).write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        tables[name] = spark.read.parquet(f"{out}/{name}.parquet")
    return tables


def loaded_attendance(tables: dict[str, DataFrame]) -> DataFrame:
    """All records of the loaded attendance tables with a split tag; a column that a file lacks is null."""
    types = {f.name: f.dataType for f in (*PRIOR_SCHEMA.fields, *TRAIN_SCHEMA.fields)}
    parts = []
    for split, name in SPLITS.items():
        table = tables[name]
        parts.append(table.select(F.lit(split).alias("split"), *[(F.col(c) if c in table.columns else F.lit(None)).cast(types[c]).alias(c) for c in COLUMNS]))
    return reduce(DataFrame.unionByName, parts)
