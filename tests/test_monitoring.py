"""Group trainer continuity, topic-quarter load and ward gaps against brute force on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import types as T

from fieldcast.plans.monitoring import topic_quarter_load, trainer_continuity, ward_gap

SCHEMA = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("farmer_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("trainers", T.ArrayType(T.StringType())),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("adopted_within_07_days", T.IntegerType()),
    T.StructField("adopted_within_90_days", T.IntegerType()),
    T.StructField("adopted_within_120_days", T.IntegerType()),
])


def _rows(n=600, seed=7):
    # Made-up attendances: group "hot" holds about a third of them; empty lists, unknown
    # groups, farmers and labels, repeated topics and tied trainers appear too.
    rng = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else rng.choice(["g1", "g2", "g3", None])
        trainers = rng.choice([[], ["A"], ["B"], ["A", "B"], ["C", "A"]])
        topics = rng.choice([[], ["feed"], ["feed", "feed"], ["milk", "feed"], ["hay"]])
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(400))
        label = rng.choice([0, 1, None])
        out.append((group, rng.choice(["f1", "f2", "f3", None]), day, trainers, topics, label, label, label))
    # A made-up tie: group "tie" has one session each for trainers "Y" and "X".
    out.append(("tie", "f1", dt.date(2024, 2, 1), ["Y"], [], 1, 1, 1))
    out.append(("tie", "f1", dt.date(2024, 2, 2), ["X"], [], 1, 1, 1))
    return out


def test_trainer_continuity_matches_brute_force(spark):
    rows = _rows()
    got = {r["group_name"]: r for r in trainer_continuity(spark.createDataFrame(rows, SCHEMA)).collect()}
    sessions = defaultdict(set)
    for group, _, day, trainers, *_ in rows:
        if trainers:
            sessions[group].add((trainers[0], day))
    assert set(got) == set(sessions)
    for group, pairs in sessions.items():
        per = Counter(t for t, _ in pairs)
        top = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        r = got[group]
        assert (r["sessions"], r["trainers"], r["top_trainer"], r["top_trainer_sessions"]) == \
            (len(pairs), len(per), top[0], top[1])
        assert abs(r["top_trainer_share"] - top[1] / len(pairs)) < 1e-12
    assert got["tie"]["top_trainer"] == "X"


def test_topic_quarter_load_matches_brute_force(spark):
    rows = _rows()
    got = {(r["topic"], r["quarter"]): r for r in topic_quarter_load(spark.createDataFrame(rows, SCHEMA)).collect()}
    cells = defaultdict(list)
    for _, farmer, day, _, topics, y, *_ in rows:
        quarter = dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)
        for topic in set(topics):
            cells[(topic, quarter)].append((farmer, y))
    assert set(got) == set(cells)
    for key, items in cells.items():
        r = got[key]
        labels = [y for _, y in items if y is not None]
        assert r["attendances"] == len(items)
        assert r["farmers"] == len({f for f, _ in items if f is not None})
        expected = sum(labels) / len(labels) if labels else None
        assert (r["adoption_rate_07"] is None) == (expected is None)
        if expected is not None:
            assert abs(r["adoption_rate_07"] - expected) < 1e-12


def test_ward_gap_matches_brute_force(spark):
    # Made-up rows: county "Hot" holds about a third of them; spellings of one county,
    # unknown counties, wards and labels appear too.
    rng = random.Random(11)
    rows = []
    for i in range(500):
        county = "Hot" if i % 3 == 0 else rng.choice([" kisumu", "Kisumu", "NAKURU", None])
        rows.append((county, rng.choice(["w1", "w2", None]), *([rng.choice([0, 1, None])] * 3)))
    schema = T.StructType([T.StructField("county", T.StringType()), T.StructField("ward", T.StringType())]
                          + SCHEMA.fields[5:])
    got = {(r["county"], r["ward"]): r for r in ward_gap(spark.createDataFrame(rows, schema)).collect()}

    def norm(c):
        return None if c is None else c.strip()[:1].upper() + c.strip()[1:].lower()

    def rate(items):
        labels = [y for y in items if y is not None]
        return sum(labels) / len(labels) if labels else None

    wards, counties = defaultdict(list), defaultdict(list)
    for county, ward, y, *_ in rows:
        wards[(norm(county), ward)].append(y)
        counties[norm(county)].append(y)
    assert set(got) == set(wards)
    for (county, ward), items in wards.items():
        r = got[(county, ward)]
        assert (r["attendances"], r["county_attendances"]) == (len(items), len(counties[county]))
        w, c = rate(items), rate(counties[county])
        assert r["ward_rate_07"] == w or abs(r["ward_rate_07"] - w) < 1e-12
        assert abs(r["county_rate_07"] - c) < 1e-12
        if w is None:
            assert r["rate_gap_07"] is None
        else:
            assert abs(r["rate_gap_07"] - (w - c)) < 1e-12
