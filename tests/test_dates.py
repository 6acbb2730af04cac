"""Elapsed days, weekend flags and stop words on hand-made rows."""

from fieldcast.functions.dates import calendar_parts, elapsed_days, parse_day


def test_elapsed_days_count_the_time_of_day_and_round_down(spark):
    rows = [("2024-05-02 08:00", "2024-05-01 16:00", 0), ("2024-05-01 16:00", "2024-05-02 08:00", -1), ("2024-05-03", "2024-05-01 00:00:01", 1),
            ("2024-05-03 9:05", "2024-05-01 9:05", 2), ("2024-03-01", "2024-02-28 23:59:59.5", 1), ("2024-02-30", "2024-02-01", None), (None, "2024-02-01", None)]
    out = spark.createDataFrame(rows, "later string, earlier string, days int").select(elapsed_days("later", "earlier"), "days").collect()
    assert [r[0] for r in out] == [r[1] for r in out]


def test_weekend_flag_of_a_missing_date_is_0_and_other_parts_are_null(spark):
    days = spark.createDataFrame([("2024-05-04",), ("2024-05-06",), (None,)], "d string").select(parse_day("d").alias("d"))
    parts = calendar_parts("d", "d", ("month", "is_weekend"))
    assert [tuple(r) for r in days.select(*[c.alias(n) for n, c in parts.items()]).collect()] == [(5, 1), (5, 0), (None, 0)]
