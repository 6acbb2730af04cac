"""Hand-computed feature values on a tiny made-up history (same-day events, unseen items, empty lists)."""

import math

import pytest

from fieldcast import LABELS
from fieldcast.operators import rates, sessions
from fieldcast.operators.prepare import normalize_attendance
from fieldcast.sources.tables import PRIOR_SCHEMA, TEST_SCHEMA

# Made-up history rows: (ID, farmer, day, trainer text, topics text, 7-day label).
HISTORY = [
    ("h1", "a", "2024-01-01", "T1", "['feed', 'milk']", 1),
    ("h2", "a", "2024-01-11", "T1", "['feed']", 0),
    ("h3", "a", "2024-01-21", "T2", "['calf']", 0),
    ("h4", "a", "2024-01-31", "['T1', 'T2']", "['feed']", 1),
    ("h5", "a", "2024-03-01", "T2", "['hay']", 1),
    ("h6", "b", "2024-03-01", "T2", "['hay', 'hay']", 0),
    ("h7", "b", "2024-04-01", "T2", None, 0),
    ("h8", "c", "2024-04-01", None, "[]", 0),
]
ROWS = [
    ("r1", "a", "2024-03-01", "['T2', 'T1']", "[['feed', 'hay'], ['feed']]"),
    ("r2", "b", "2024-02-01", "['T9']", "['new']"),
    ("r3", "z", "2024-04-01", None, None),
]


@pytest.fixture(scope="module")
def frames(spark):
    names = [f.name for f in PRIOR_SCHEMA.fields]
    hist_rows = []
    for i, f, d, t, tp, y in HISTORY:
        rec = dict.fromkeys(names)
        rec.update(ID=i, farmer_name=f, training_day=d, trainer=t, topics_list=tp, has_topic_trained_on=1,
                   adopted_within_07_days=y, adopted_within_90_days=y, adopted_within_120_days=y)
        hist_rows.append(tuple(rec[n] for n in names))
    prior = spark.createDataFrame(hist_rows, PRIOR_SCHEMA.simpleString().replace("timestamp_ntz", "timestamp"))
    tnames = [f.name for f in TEST_SCHEMA.fields]
    rows = []
    for i, f, d, t, tp in ROWS:
        rec = dict.fromkeys(tnames)
        rec.update(ID=i, farmer_name=f, training_day=d, trainer=t, topics_list=tp)
        rows.append(tuple(rec[n] for n in tnames))
    rows = spark.createDataFrame(rows, TEST_SCHEMA)
    prior = normalize_attendance(prior).withColumn("session_key", sessions.session_key())
    rows = normalize_attendance(rows).withColumn("session_key", sessions.session_key())
    return prior, rows


def _by_id(df):
    return {r["ID"]: r.asDict() for r in df.collect()}


def close(a, b):
    return a is None and b is None or (a is not None and b is not None and math.isclose(a, b, abs_tol=5e-6))


def test_list_rates(frames):
    prior, rows = frames
    g = rates.global_means(prior)
    tr = _by_id(rates.item_rate_summary(rows, rates.fit_item_rates(prior, "trainers", g), "trainers", g, "trainer",
                                        unseen_as_prior=False, spread_labels=[LABELS[0]], max_labels=[LABELS[0]]))
    assert close(tr["r1"]["trainer_07_rate"], 0.412821) and close(tr["r1"]["trainer_07_max"], 0.442308)
    assert close(tr["r1"]["trainer_07_std"], 0.029487)
    assert tr["r2"]["trainer_07_rate"] is None and close(tr["r2"]["trainer_07_max"], 0.375) and tr["r2"]["trainer_07_std"] == 0
    assert close(tr["r3"]["trainer_07_rate"], 0.375) and close(tr["r3"]["trainer_07_max"], 0.375) and tr["r3"]["trainer_07_std"] == 0
    tp = _by_id(rates.item_rate_summary(rows, rates.fit_item_rates(prior, "topics", g, shared_count=False), "topics", g,
                                        "topic", unseen_as_prior=True))
    assert close(tp["r1"]["topic_07_rate"], 0.416667) and close(tp["r1"]["topic_07_std"], 0.036262)
    assert close(tp["r2"]["topic_07_rate"], 0.375) and close(tp["r3"]["topic_07_rate"], 0.375)
