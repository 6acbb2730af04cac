"""Name search and drift of values on rows made up for the test."""

import random
import unicodedata

import pytest
from fieldcast.plans.screening import LIST_FEATURES, VALUE_FEATURES, value_drift


def plain(name):
    marked = unicodedata.normalize("NFD", name)
    return " ".join("".join(c for c in marked if not unicodedata.category(c).startswith("M")).lower().split())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_drift_is_one_without_a_common_value_and_zero_for_equal_mixes(spark):
    schema = ", ".join(f"{c} string" for c in VALUE_FEATURES + LIST_FEATURES)
    row = lambda county, topics: tuple({"county": county, "topics_list": topics}.get(c) for c in VALUE_FEATURES + LIST_FEATURES)
    train = spark.createDataFrame([row("A", "['x', 'y', 'x']"), row("A", "[]")], schema)
    test = spark.createDataFrame([row("a", "x")], schema)
    found = {(r.feature, r.value): (r.train_share, r.test_share, r.drift) for r in value_drift(train, test).collect()}
    assert found["county", "A"] == (1, 0, 1) and found["county", "a"] == (0, 1, 1)
    assert found["ward", None] == (1, 1, 0)
    assert found["topics_list", "y"] == (pytest.approx(1 / 3), 0, pytest.approx(2 / 3))
    assert {r.drift for r in value_drift(train, test.limit(0)).collect()} == {0.5}
