"""Laws of the jobs whose rows are open: approximate medians, folds, holdouts and indicators."""

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from fieldcast import LABELS
from fieldcast.plans import attendance, summary


def _parquet(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_approximate_medians_lie_within_the_rank_error(spark, sf001):
    got = {(r["split"], r["column_name"]): r for r in summary.approx_feature_medians(spark, sf001).collect()}
    for split, table in (("train", "summary_train"), ("test", "summary_test")):
        frame = _parquet(sf001, table)
        for c in summary.NUMERIC:
            values = frame[c].dropna().sort_values().to_numpy()
            row = got[(split, c)]
            assert row["n"] == len(values)
            if len(values) == 0:
                assert row["median"] is None
                continue
            m = row["median"]
            assert m in set(values.tolist())
            below = int((values < m).sum())
            upto = int((values <= m).sum())
            # Some rank of the chosen value lies within 0.01*n of n/2.
            assert below - 0.01 * len(values) <= len(values) / 2 <= upto + 0.01 * len(values)


def test_folds_balance_each_class(spark, sf001):
    folds = attendance.stratified_folds(spark, sf001).toPandas()
    train = _parquet(sf001, "train_attendance")
    for lab, h in zip(LABELS, ("07", "90", "120")):
        part = folds[folds["horizon"] == h]
        assert set(part["ID"]) == set(train.loc[train[lab].notna(), "ID"])
        assert part["ID"].is_unique
        for _, cls in part.groupby("label"):
            sizes = cls["fold"].value_counts().reindex(range(7), fill_value=0)
            assert sizes.max() - sizes.min() <= 1
    again = attendance.stratified_folds(spark, sf001).toPandas()
    key = ["ID", "horizon"]
    assert folds.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_holdout_takes_a_fifth_by_class(spark, sf001):
    out = summary.stratified_holdout_split(spark, sf001).toPandas()
    n = len(out)
    held = out[out["split"] == "validation"]
    total = math.ceil(0.2 * n)
    assert len(held) == total
    for cls, rows in out.groupby("adopted_within_07_days"):
        share = total * len(rows) / n
        assert abs((held["adopted_within_07_days"] == cls).sum() - share) < 1


def test_indicators_drop_the_first_training_level(spark, sf001):
    out = summary.summary_dummy_encoding(spark, sf001)
    train = _parquet(sf001, "summary_train")
    cols = set(out.columns)
    for c in summary.DUMMY_COLUMNS:
        levels = sorted(set(train[c].fillna("Unknown")))
        assert f"{c}_{levels[0]}" not in cols
        assert all(f"{c}_{v}" in cols for v in levels[1:])
        names = [f"`{c}_{v}`" for v in levels[1:]]
        per_row = out.select(sum((F.col(n) for n in names), F.lit(0)).alias("s")).distinct().collect()
        assert {r["s"] for r in per_row} <= {0, 1}
