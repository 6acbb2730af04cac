"""Restart and idempotence laws of the streaming jobs and the history table."""

import os
import tempfile

from pyspark.sql import functions as F

from fieldcast.plans import streams
from fieldcast.sources.history_table import HistoryTable
from fieldcast.sources.tables import read_table
from fieldcast.streaming import history as sh

from .compare import assert_same_rows, spark_to_pandas


def test_farmer_stream_restart_does_not_double_count(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(sf0001, "prior_attendance.parquet")
    sh.start_farmer_history(spark, src, f"{work}/sink", f"{work}/ck").awaitTermination()
    first = spark_to_pandas(sh.farmer_history_table(spark, f"{work}/sink"))
    # A second run on the same checkpoint finds nothing new and must leave the table unchanged.
    sh.start_farmer_history(spark, src, f"{work}/sink", f"{work}/ck").awaitTermination()
    second = spark_to_pandas(sh.farmer_history_table(spark, f"{work}/sink"))
    assert_same_rows(second, first)
    prior = read_table(spark, sf0001, "prior_attendance")
    assert first["events"].sum() == prior.where(F.col("farmer_name").isNotNull()).select("ID").distinct().count()


def test_daily_stream_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    got = spark_to_pandas(streams.streaming_daily_attendance(spark, sf0001, work))
    prior = read_table(spark, sf0001, "prior_attendance").dropDuplicates(["ID"])
    from fieldcast.functions.dates import parse_day
    batch = (prior.withColumn("training_day", parse_day("training_day")).where(F.col("training_day").isNotNull())
             .withColumn("county", sh.normalize_county(F.col("county")))
             .groupBy("training_day", "county").agg(F.count(F.lit(1)).alias("attendances"),
                                                    F.countDistinct("farmer_name").alias("farmers"),
                                                    F.coalesce(F.sum("adopted_within_07_days"), F.lit(0)).cast("long").alias("adopted_07")))
    assert_same_rows(got, spark_to_pandas(batch))


def test_history_upsert_is_idempotent_and_order_free(spark, sf0001):
    prior = read_table(spark, sf0001, "prior_attendance")
    a, b, c = prior.randomSplit([0.3, 0.3, 0.4], seed=7)
    t1 = HistoryTable(spark, tempfile.mkdtemp(prefix="hist-"))
    for batch in (a, b, c, b):
        t1.merge(batch)
    t2 = HistoryTable(spark, tempfile.mkdtemp(prefix="hist-"))
    for batch in (c, a, b):
        t2.merge(batch)
    r1, r2 = spark_to_pandas(t1.current()), spark_to_pandas(t2.current())
    assert_same_rows(r1, r2)
    assert len(r1) == prior.select("ID").distinct().count()


def test_history_upsert_latest_wins(spark):
    # Two made-up deliveries of one ID; the later capture replaces the earlier one.
    rows = [("ID_1", "f", "2024-01-02", 0, "2024-01-03 00:00:00"), ("ID_1", "f", "2024-01-02", 1, "2024-02-03 00:00:00")]
    df = spark.createDataFrame(rows, "ID string, farmer_name string, training_day string, adopted_within_07_days int, r string")
    df = df.select("ID", "farmer_name", "training_day", F.to_timestamp_ntz("r").alias("recorded_at"), "adopted_within_07_days",
                   F.lit(None).cast("int").alias("adopted_within_90_days"), F.lit(None).cast("int").alias("adopted_within_120_days"))
    t = HistoryTable(spark, tempfile.mkdtemp(prefix="hist-"))
    t.merge(df.limit(1).where("adopted_within_07_days = 1"))
    out = t.merge(df).collect()
    assert len(out) == 1 and out[0]["adopted_within_07_days"] == 1


def test_history_upsert_skips_and_keeps_an_unfinished_snapshot(spark):
    # A made-up leftover of a stopped merge: a snapshot folder without Spark's _SUCCESS marker.
    root = tempfile.mkdtemp(prefix="hist-")
    os.makedirs(os.path.join(root, "v=0"))
    stray = os.path.join(root, "v=0", "part-unfinished.parquet")
    open(stray, "w").close()
    rows = [("ID_9", "g", "2024-03-04", 1, "2024-03-05 00:00:00")]
    df = spark.createDataFrame(rows, "ID string, farmer_name string, training_day string, adopted_within_07_days int, r string")
    df = df.select("ID", "farmer_name", "training_day", F.to_timestamp_ntz("r").alias("recorded_at"), "adopted_within_07_days",
                   F.lit(None).cast("int").alias("adopted_within_90_days"), F.lit(None).cast("int").alias("adopted_within_120_days"))
    t = HistoryTable(spark, root)
    assert t.current() is None
    assert [r["ID"] for r in t.merge(df).collect()] == ["ID_9"]
    assert os.path.exists(stray) and os.path.exists(os.path.join(root, "v=1", "_SUCCESS"))
    assert [r["ID"] for r in t.current().collect()] == ["ID_9"]
