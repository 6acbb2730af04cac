"""Jobs that write tables: what they return is what a reader finds, and feature matrices hold their columns."""

from fieldcast.plans import attendance, summary


def test_ingest_is_written(spark, sf0001, tmp_path):
    path = str(tmp_path / "ingest")
    out = attendance.attendance_ingest(spark, sf0001, path)
    assert spark.read.parquet(path).count() == out.count() > 0


def test_holdout_tables_and_feature_names(spark, sf0001, tmp_path):
    path = str(tmp_path / "holdout")
    out = summary.stratified_holdout_split(spark, sf0001, out_dir=path)
    tables = spark.read.parquet(f"{path}/tables")
    names = [r["name"] for r in spark.read.parquet(f"{path}/feature_names").orderBy("position").collect()]
    assert names == [c for c in spark.read.parquet(f"{sf0001}/summary_train.parquet").columns if c not in ("ID", summary.LABEL)]
    assert set(names) < set(tables.columns)
    held = tables.where("split = 'validation'").count()
    assert held == -(-tables.count() // 5) == out.where("split = 'validation'").count()
