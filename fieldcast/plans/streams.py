"""Streaming and incremental jobs over the history table, run to completion on the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder, written_table
from ..sources.history_table import HistoryTable
from ..sources.tables import read_table, table_path
from ..streaming import history as sh


def streaming_farmer_history(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-farmer running totals from the history rows read as a stream, written as one table when it has caught up."""
    work = work_dir or run_folder(spark, "farmer-history")
    q = sh.start_farmer_history(spark, table_path(data_dir, "prior_attendance"), f"{work}/sink", f"{work}/checkpoint")
    q.awaitTermination()
    return written_table(sh.farmer_history_table(spark, f"{work}/sink"), "farmer-history-table")


def streaming_daily_attendance(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Attendances, farmers and adoptions per training day and county from the streamed history."""
    work = work_dir or run_folder(spark, "daily-attendance")
    q = sh.start_daily_attendance(spark, table_path(data_dir, "prior_attendance"), f"{work}/sink", f"{work}/checkpoint")
    q.awaitTermination()
    return sh.daily_attendance_table(spark, f"{work}/sink")


def history_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The history rows merged into a table keyed by ID (one row per distinct ID)."""
    table = HistoryTable(spark, table_dir or run_folder(spark, "history-table"))
    return table.merge(read_table(spark, data_dir, "prior_attendance"))
