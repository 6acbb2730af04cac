"""Round trips of the jobs whose rows are open: the profile report, prepared splits, feature matrices."""

import json
import os

import pandas as pd
from pyspark.sql import functions as F
from fieldcast.plans import summary

from .compare import assert_same_rows, spark_to_pandas


def test_profile_report_holds_each_profile_table(spark, sf001):
    report = summary.dataset_profile_report(spark, sf001).collect()
    by_name = {}
    for r in report:
        by_name.setdefault(r["report"], []).append(json.loads(r["row"]))
    jobs = {"class_distribution": summary.class_distribution, "segment_adoption_rates": summary.segment_adoption_rates,
            "adoption_by_topic_count": summary.adoption_by_topic_count, "class_histograms": summary.class_histograms,
            "feature_correlations": summary.feature_correlations, "label_correlations": summary.label_correlations,
            "top_counties_by_adoption": summary.top_counties_by_adoption,
            "top_trainers_by_adoption": summary.top_trainers_by_adoption}
    assert set(by_name) == set(jobs)
    for name, job in jobs.items():
        expected = spark_to_pandas(job(spark, sf001))
        got = pd.DataFrame([[row.get(c) for c in expected.columns] for row in by_name[name]],
                           columns=expected.columns, dtype=object)
        assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-9)


def test_prepared_splits_round_trip(spark, sf001, tmp_path):
    out_dir = str(tmp_path / "prepared")
    tables = summary.prepared_dataset_splits(spark, sf001, out_dir=out_dir)
    names = [r["name"] for r in spark.read.parquet(f"{out_dir}/feature_names").orderBy("position").collect()]
    assert [c for c in tables.columns if c not in ("ID", "split", summary.LABEL)] == names
    train = pd.read_parquet(os.path.join(sf001, "summary_train.parquet"))
    test = pd.read_parquet(os.path.join(sf001, "summary_test.parquet"))
    counts = {r["split"]: r["count"] for r in tables.groupBy("split").count().collect()}
    assert counts["test"] == len(test)
    assert counts["train"] + counts["validation"] == len(train)
    holdout = {r["ID"]: r["split"] for r in summary.stratified_holdout_split(spark, sf001).collect()}
    written = {r["ID"]: r["split"] for r in tables.where(F.col("split") != "test").select("ID", "split").collect()}
    assert written == holdout
    # Only the parts of a missing first training date, and their products, stay null.
    dated = {"train_month", "train_dayofweek", "train_quarter", "train_dayofyear", "training_month_intensity"}
    missing_dates = int(train["first_training_date"].isna().sum() + test["first_training_date"].isna().sum())
    nulls = tables.select([F.count_if(F.col(f"`{c}`").isNull()).alias(str(i)) for i, c in enumerate(names)]).first()
    for c, v in zip(names, nulls):
        assert v == (missing_dates if c in dated else 0), c
