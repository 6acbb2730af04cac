"""Running farmer totals and daily attendance counts from a stream of history rows.

Each stream drops rows whose ID was seen before (the de-duplication state keeps every
ID, so a repeat is ignored however late it arrives), applies no watermark (late rows
still count), and keeps its aggregates in checkpointed state on disk.  A micro-batch takes
up to 1,000 waiting files, since each pays for saving the state of all partitions, and writes
only the keys it changed to ``<sink>/changes/batch=<id>``; re-running a batch after a
failure overwrites the same folder, so the output is exactly-once.  ``read_latest``
compacts the change log into the current table by keeping each key's newest version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from .. import LABELS
from ..functions.categories import normalize_county
from ..functions.dates import parse_day
from ..sources.tables import PRIOR_SCHEMA

L07 = LABELS[0]


def stream_path(path: str) -> str:
    """A file-stream path for a table that may be a single Parquet file or a folder.

    A one-character glob keeps the path's meaning but lets the stream treat it as a pattern.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def history_stream(spark: SparkSession, source: str, files_per_trigger: int = 1000) -> DataFrame:
    """History rows read as a stream with the fixed history schema, de-duplicated by ID."""
    rows = (spark.readStream.schema(PRIOR_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(stream_path(source)))
    return rows.dropDuplicates(["ID"]).withColumn("day", parse_day("training_day"))


def _write_changes(sink: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(sink, "changes", f"batch={batch_id}")))
    return write


def read_latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current table from the change log: each key's row from its latest batch."""
    changes = spark.read.parquet(os.path.join(sink, "changes"))
    values = [c for c in changes.columns if c not in keys and c not in ("_batch", "batch")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, "_v.*")


def _run(agg: DataFrame, sink: str, checkpoint: str, keys: list[str], available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_write_changes(sink, keys)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _start_with_state_on_disk(agg.sparkSession, writer)


#: State in RocksDB: every seen ID is kept, more than an executor's heap holds.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, which copies the session's settings, and give the session its own settings back."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    try:
        for k, v in STATE_SETTINGS.items():
            spark.conf.set(k, v)
        return writer.start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


FARMER_KEYS = ["farmer_name"]


def start_farmer_history(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per-farmer distinct events, first and last day and 7-day adoption totals."""
    rows = history_stream(spark, source).where(F.col("farmer_name").isNotNull())
    agg = rows.groupBy("farmer_name").agg(
        F.count(F.lit(1)).alias("events"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(L07).alias("adopt_07_events"), F.sum(L07).alias("adopt_07_sum"))
    return _run(agg, sink, checkpoint, FARMER_KEYS, available_now)


def farmer_history_table(spark: SparkSession, sink: str) -> DataFrame:
    cur = read_latest(spark, sink, FARMER_KEYS)
    return cur.select("farmer_name", F.col("events").cast("long"), "first_day", "last_day",
                      F.col("adopt_07_events").cast("long"),
                      F.coalesce(F.col("adopt_07_sum"), F.lit(0)).cast("long").alias("adopt_07_sum"),
                      F.try_divide(F.col("adopt_07_sum").cast("double"),
                                   F.when(F.col("adopt_07_events") > 0, F.col("adopt_07_events"))).alias("adopt_07_rate"))


DAILY_KEYS = ["training_day", "county", "farmer_name"]


def start_daily_attendance(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Per (day, county, farmer) attendance and adoption totals; the daily table rolls them up."""
    rows = history_stream(spark, source).where(F.col("day").isNotNull())
    rows = rows.select(F.col("day").alias("training_day"), normalize_county(F.col("county")).alias("county"),
                       "farmer_name", L07)
    agg = rows.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("attendances"), F.sum(L07).alias("adopted_07"))
    return _run(agg, sink, checkpoint, DAILY_KEYS, available_now)


def daily_attendance_table(spark: SparkSession, sink: str) -> DataFrame:
    cur = read_latest(spark, sink, DAILY_KEYS)
    return cur.groupBy("training_day", "county").agg(
        F.sum("attendances").cast("long").alias("attendances"),
        F.count("farmer_name").cast("long").alias("farmers"),
        F.coalesce(F.sum("adopted_07"), F.lit(0)).cast("long").alias("adopted_07"))
