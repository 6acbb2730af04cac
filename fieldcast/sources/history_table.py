"""A history table keyed by attendance ID that absorbs repeated and restarted deliveries.

Each merge unions the current snapshot with the incoming batch, keeps one row per ID
(the latest ``recorded_at``; equal keys are exact copies, and the full-row maximum makes
the pick deterministic) and writes a new numbered snapshot.  A snapshot counts only once
Spark's ``_SUCCESS`` marker exists, so a merge stopped half-way leaves the previous
snapshot current and can simply be run again.  Merging is idempotent and independent of
batch order and boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_day

HISTORY_COLUMNS = ["ID", "farmer_name", "training_day", "recorded_at",
                   "adopted_within_07_days", "adopted_within_90_days", "adopted_within_120_days"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class HistoryTable:
    """Versioned Parquet snapshots under ``path`` named ``v=<n>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self, complete_only: bool = True) -> list[int]:
        fs, p, jvm = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if not (name.startswith("v=") and name[2:].isdigit()):
                continue
            if not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        v = self._versions()
        return self.spark.read.parquet(f"{self.path}/v={v[-1]}") if v else None

    @staticmethod
    def normalize(batch: DataFrame) -> DataFrame:
        """Raw history rows projected to the table's columns with the day parsed."""
        return batch.select("ID", "farmer_name", parse_day("training_day").alias("training_day"), "recorded_at",
                            "adopted_within_07_days", "adopted_within_90_days", "adopted_within_120_days")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert raw history rows by ID and return the new snapshot."""
        incoming = self.normalize(batch)
        cur = self.current()
        both = incoming if cur is None else cur.select(*HISTORY_COLUMNS).unionByName(incoming)
        rest = [c for c in HISTORY_COLUMNS if c not in ("ID", "recorded_at")]
        # A partial aggregate per ID: a hot ID with many copies never lands whole in one task.
        best = both.groupBy("ID").agg(F.max(F.struct("recorded_at", *rest)).alias("_r"))
        merged = best.select("ID", *[F.col(f"_r.{c}").alias(c) for c in ["recorded_at", *rest]]).select(*HISTORY_COLUMNS)
        # Number past every snapshot folder, finished or not: a folder left by a stopped
        # merge is never current (no _SUCCESS) and is left as it is.
        versions = self._versions(complete_only=False)
        nxt = (versions[-1] + 1) if versions else 0
        target = f"{self.path}/v={nxt}"
        merged.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)
