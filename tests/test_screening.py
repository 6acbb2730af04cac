"""Screening of attendance records against a plain version, and its written tables read back."""

import datetime
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from fieldcast.plans.screening import attendance_quality_check, screen_attendance

from .conftest import data_root

LABELS = ["adopted_within_07_days", "adopted_within_90_days", "adopted_within_120_days"]


def day(text):
    found = re.fullmatch(r"(\d{4}-\d{2}-\d{2})( \d{1,2}:\d{2}(:\d{2})?)?", text or "")
    try:
        return datetime.date.fromisoformat(found[1]) if found else None
    except ValueError:
        return None


def faults(row):
    out = set()
    if pd.isna(row.get("farmer_name")) or not row["farmer_name"].strip():
        out.add("no_farmer")
    when = day(None if pd.isna(row["training_day"]) else row["training_day"])
    first = row.get("first_training_date")
    first = day(None if pd.isna(first) else first)
    if when is None:
        out.add("bad_day")
    elif first and first > when:
        out.add("late_first_day")
    labels = [row.get(c) for c in LABELS]
    if any(labels[a] == 1 and labels[b] == 0 for a in range(3) for b in range(a + 1, 3)):
        out.add("label_order")
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_problems_and_written_tables(spark, tmp_path, which):
    folder, out = os.path.join(data_root(), which), str(tmp_path / "out")
    found = {tuple(r) for r in attendance_quality_check(spark, folder, out).collect()}
    tables = {s: pd.read_parquet(os.path.join(folder, f"{s}_attendance.parquet")).to_dict("records") for s in ("prior", "train", "test")}
    ids = {s: Counter(r["ID"] for r in rows) for s, rows in tables.items()}
    expected, bad = Counter(), defaultdict(Counter)
    for split, rows in tables.items():
        for row in rows:
            i = row["ID"]
            own = faults(row) | ({"shared_id"} if sum(i in x for x in ids.values()) > 1 else set())
            bad[split][i, bool(own)] += 1
            for problem in own | ({"repeated"} if ids[split][i] > 1 else set()):
                expected[split, i, problem] += 1
    assert found == {(*k, n) for k, n in expected.items()}
    for split in ("prior", "train"):
        clean = [r.ID for r in spark.read.parquet(f"{out}/{split}").select("ID").collect()]
        assert sorted(clean) == sorted({i for i, own in bad[split] if not own})
        held = spark.read.parquet(f"{out}/quarantine/{split}").select("ID", "problems").collect()
        assert Counter(r.ID for r in held) == Counter({i: n for (i, own), n in bad[split].items() if own})
        assert all(set(r.problems) - {"repeated"} for r in held)


def test_shared_and_repeated_ids(spark, tmp_path):
    ddl = "ID string, farmer_name string, training_day string, first_training_date string, " + ", ".join(f"{c} int" for c in LABELS)
    ok = ("x", "2024-05-02 10:00", "2024-05-01", 0, None, 1)
    prior = spark.createDataFrame([("a", *ok), ("a", *ok), ("b", *ok), ("c", " ", "2024-02-30", None, 1, 0, None)], ddl)
    train = spark.createDataFrame([("b", *ok), ("d", "x", "2024-05-01", "2024-05-02", 0, 0, 0)], ddl)
    out = screen_attendance({"prior": prior, "train": train, "test": train.limit(0).drop(*LABELS)}, str(tmp_path / "out"))
    assert {tuple(r) for r in out.collect()} == {("prior", "a", "repeated", 2), ("prior", "b", "shared_id", 1), ("train", "b", "shared_id", 1), ("prior", "c", "no_farmer", 1),
                                                 ("prior", "c", "bad_day", 1), ("prior", "c", "label_order", 1), ("train", "d", "late_first_day", 1)}
    assert [r.ID for r in spark.read.parquet(str(tmp_path / "out/prior")).collect()] == ["a"]
