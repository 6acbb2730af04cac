"""Jobs read the history only as often as their columns need."""

import pytest

from fieldcast.plans import attendance


@pytest.mark.parametrize("job", [attendance.history_stats, attendance.recency_frequency, attendance.adoption_trend_features])
def test_history_is_scanned_once(spark, sf0001, capsys, job):
    job(spark, sf0001).explain("formatted")
    plan = capsys.readouterr().out
    assert sum("Location" in line and "prior_attendance.parquet" in line for line in plan.splitlines()) == 1
