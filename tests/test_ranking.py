"""Exact ranking operators against brute force on made-up values with heavy ties."""

import math
import random

from pyspark.sql import functions as F

from fieldcast.operators import ranking


def _rows(n=600, seed=1):
    rnd = random.Random(seed)
    # Made-up scores: a third of all rows share one hot value.
    return [(f"id{i:04d}", 0.5 if i % 3 == 0 else round(rnd.random(), 2), int(rnd.random() < 0.3)) for i in range(n)]


def test_average_rank_matches_brute_force(spark):
    data = _rows()
    df = spark.createDataFrame(data, "ID string, s double, y int")
    got = {r["ID"]: r["avg_rank"] for r in ranking.average_rank(df, "s", num_ranges=7).collect()}
    vals = sorted(v for _, v, _ in data)
    for i, v, _ in data:
        first = vals.index(v) + 1
        ties = vals.count(v)
        assert math.isclose(got[i], first + (ties - 1) / 2)


def test_stratified_holdout_counts(spark):
    data = _rows(1001)
    df = spark.createDataFrame(data, "ID string, s double, y int")
    out = ranking.stratified_holdout(df, "ID", "y", 0.2, 42)
    counts = {(r["y"], r["split"]): r["count"] for r in out.groupBy("y", "split").count().collect()}
    total = math.ceil(0.2 * 1001)
    held = {c: counts.get((c, "validation"), 0) for c in (0, 1)}
    assert sum(held.values()) == total
    n_c = {c: sum(1 for _, _, y in data if y == c) for c in (0, 1)}
    for c in (0, 1):
        assert abs(held[c] - total * n_c[c] / 1001) < 1
    again = {r["ID"]: r["split"] for r in ranking.stratified_holdout(df.repartition(5), "ID", "y", 0.2, 42).collect()}
    assert again == {r["ID"]: r["split"] for r in out.collect()}


def test_folds_balanced(spark):
    df = spark.createDataFrame(_rows(997), "ID string, s double, y int")
    out = ranking.stratified_folds(df, "ID", ["y"], 7, 42)
    for c in (0, 1):
        sizes = [r["count"] for r in out.where(F.col("y") == c).groupBy("fold").count().collect()]
        assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert ranking.exact_medians(df, ["x"]).collect()[0]["median"] == 2.5


def test_grouped_running_sums_with_a_hot_group_and_many_groups(spark):
    rnd = random.Random(5)
    # Made-up events: group "hot" holds a third of the rows, the rest spread over many
    # small groups and a null group; several ranges must split the hot group.
    data = []
    for i in range(900):
        g = "hot" if i % 3 == 0 else (None if i % 50 == 1 else f"g{rnd.randint(0, 120)}")
        data.append((g, rnd.randint(0, 30), f"e{i:04d}", rnd.randint(0, 4)))
    df = spark.createDataFrame(data, "g string, day int, ID string, v int")
    got = {r["ID"]: (r["n"], r["total"]) for r in
           ranking.prefix_sums(df, ["day", "ID"], {"n": F.lit(1), "total": F.col("v")}, ["g"], num_ranges=9).collect()}
    for g, day, i, _ in data:
        before = [(d2, i2, v2) for g2, d2, i2, v2 in data if g2 == g and (d2, i2) <= (day, i)]
        assert got[i] == (len(before), sum(v for _, _, v in before)), (g, day, i)
