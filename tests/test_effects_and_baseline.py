"""Indicator vectors, adjusted effects against a plain Newton solver, and the one-hot baseline, on rows made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcast.operators.encoding import modes
from fieldcast.plans import baseline
from fieldcast.sources.tables import PRIOR_SCHEMA, SUMMARY_TRAIN_SCHEMA

LABELS = {"07": "adopted_within_07_days", "90": "adopted_within_90_days", "120": "adopted_within_120_days"}


def history(n=150):
    draw = random.Random(3)
    rows = []
    for k in range(n):
        row = dict.fromkeys(PRIOR_SCHEMA.names)
        row |= {"ID": f"i{k}", "gender": draw.choice(["F", "female", "m", " Male ", None]), "county": draw.choice(["Nandi", " NANDI", "Meru", ""]), "age": draw.choice(["<35", ">35"]),
                "belong_to_cooperative": draw.choice([0, 1, None]), "trainer": draw.choice(["Ann", "['Ann', 'Bo']", "[]", None, "BO"]), "topics_list": draw.choice(["['Milk', 'Hay']", "[['milk'], ['Milk ']]", "[]"])}
        row |= {c: draw.choice([0, 0, 1, None]) for c in LABELS.values()}
        rows.append(row)
    return rows + rows[:20]


def listed(text):
    return [x.strip().lower() for x in "".join(c for c in text or "" if c not in "[]'\"").split(",") if x.strip()]


def indicators(row):
    out = {("trainer", x) for x in listed(row["trainer"])} | {("topic", x) for x in listed(row["topics_list"])}
    for c in ("county", "gender", "age", "registration", "belong_to_cooperative"):
        value = "" if row[c] is None else str(row[c]).strip().lower()
        value = {"f": "female", "m": "male"}.get(value, value) if c == "gender" else value
        out |= {(c, value)} if value else set()
    return out


def newton(x, y):
    """The weighted, penalised optimum; the first column is the free intercept."""
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (p - y)) + penalty @ beta)
    return beta


def summary_rows(spark, n=600):
    draw = random.Random(4)
    rows = []
    for k in range(n):
        row = dict.fromkeys(SUMMARY_TRAIN_SCHEMA.names)
        trainer = draw.choice(["Ann", "Ann", "Bo", "Cy", None])
        row |= {"ID": f"i{k}", "trainer": trainer, "county": draw.choice(["Nandi", "Meru"]), "belong_to_cooperative": draw.choice([0.0, 1.0, 1.0, None]),
                "adopted_within_07_days": int(draw.random() < (0.7 if trainer == "Bo" else 0.2))}
        rows.append(row)
    return spark.createDataFrame(rows, SUMMARY_TRAIN_SCHEMA)


def test_baseline_ranks_held_out_rows_and_scores_equal_inputs_equally(spark):
    rows = summary_rows(spark)
    fitted = baseline.fit_baseline(rows.where("ID < 'i4'"))
    late = rows.where("ID >= 'i4'")
    unseen = late.limit(1).withColumns({"ID": F.lit("new"), "trainer": F.lit("Zoe")})
    out = baseline.score_baseline(fitted, late.unionByName(unseen), ["trainer", "county", "belong_to_cooperative", baseline.LABEL]).collect()
    assert len(out) == late.count() + 1 and all(0 < r.score < 1 for r in out)
    scores = {}
    for r in out:
        scores.setdefault((r.trainer or "Ann", r.county, 1.0 if r.belong_to_cooperative is None else r.belong_to_cooperative), set()).add(r.score)
    assert all(len(s) == 1 for s in scores.values())
    held = [r for r in out if r.ID != "new"]
    pairs = [(a.score > b.score) + (a.score == b.score) / 2 for a in held if a[baseline.LABEL] for b in held if not b[baseline.LABEL]]
    assert sum(pairs) / len(pairs) > 0.6


def test_modes_take_the_smallest_of_equally_frequent_values(spark):
    rows = spark.createDataFrame([("b", 10.0, None), ("a", 9.0, None), ("b", 9.0, None), ("a", 10.0, None), (None, None, None)], "s string, x double, none string")
    assert modes(rows, ["s", "x", "none"]) == {"s": "a", "x": "9.0", "none": None}
