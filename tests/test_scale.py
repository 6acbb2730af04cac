"""How the work of the jobs is dealt to tasks, on rows made up for the test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fieldcast.sources.tables import PRIOR_SCHEMA
from fieldcast.streaming import history as sh


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("start", [sh.start_daily_attendance, sh.start_farmer_history])
def test_waiting_files_are_counted_in_one_batch(spark, start):
    work = tempfile.mkdtemp(prefix="stream-test-")
    empty = {f.name: F.lit(None).cast(f.dataType) for f in PRIOR_SCHEMA.fields}
    made = {"ID": F.col("id").cast("string"), "farmer_name": F.lit("a"), "training_day": F.lit("2024-01-02")}
    spark.range(0, 40, 1, 4).select(*[c.alias(n) for n, c in (empty | made).items()]).write.parquet(f"{work}/rows")
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    start(spark, f"{work}/rows", f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
    batches = [b for b in os.listdir(f"{work}/sink/changes") if spark.read.parquet(f"{work}/sink/changes/{b}").count()]
    assert len(batches) == 1
