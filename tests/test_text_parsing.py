"""List text and topic vocabularies on made-up rows."""

import math

from fieldcast.functions.lists import parse_list


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_list_items_lose_every_kind_of_edge_space_without_a_pattern_search(spark):
    # Made up for the test: items between no-break, ideographic and line-separating spaces.
    rows = spark.createDataFrame([("[' A b　', \" C\n\"]",), ("[[' x'], ['\x85']]",), ("[]",), (None,)], "t string")
    out = rows.select(parse_list("t").alias("items"))
    assert [r.items for r in out.collect()] == [["A b", "C"], ["x"], [], []]
    assert "regexp" not in plan(out)
