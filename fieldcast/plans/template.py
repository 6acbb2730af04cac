"""Checks between the prediction template and the rows to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import TEMPLATE_COLUMNS, read_table, table_path


class TemplateMismatch(ValueError):
    """The template and the scored rows or prediction columns disagree."""


def template_problems(template: DataFrame, rows: DataFrame, id_col: str = "ID") -> DataFrame:
    """``(ID, problem, count)``: row IDs missing from the template, extra template IDs, duplicates."""
    t_ids = template.select(id_col)
    r_ids = rows.select(id_col)
    missing = r_ids.join(t_ids, id_col, "left_anti").dropDuplicates([id_col]).select(id_col, F.lit("missing").alias("problem"), F.lit(1).cast("long").alias("count"))
    extra = t_ids.join(r_ids, id_col, "left_anti").dropDuplicates([id_col]).select(id_col, F.lit("extra").alias("problem"), F.lit(1).cast("long").alias("count"))
    dup = (t_ids.groupBy(id_col).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
           .select(id_col, F.lit("duplicate").alias("problem"), "count"))
    return missing.unionByName(extra).unionByName(dup)


def require_columns(columns: list[str], expected: list[str] = TEMPLATE_COLUMNS) -> None:
    """Raise unless ``columns`` equal the template's columns in order."""
    if list(columns) != list(expected):
        raise TemplateMismatch(f"columns {list(columns)} differ from the template's {list(expected)}")


def template_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """The template's own columns in file order, read without imposing a schema."""
    return spark.read.parquet(table_path(data_dir, "submission_template")).columns


def require_no_problems(problems: DataFrame, shown: int = 20) -> None:
    """Raise with a sample of the problems when there is any."""
    sample = problems.limit(shown).collect()
    if sample:
        raise TemplateMismatch(f"template and scored rows disagree, e.g. {[tuple(r) for r in sample]}")


def prediction_template_check(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Problems between the submission template and the test rows; fails the run when any exist."""
    require_columns(template_columns(spark, data_dir))
    template = read_table(spark, data_dir, "submission_template")
    problems = template_problems(template, read_table(spark, data_dir, "test_attendance"))
    if fail:
        require_no_problems(problems)
    return problems
