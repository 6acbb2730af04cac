"""Removal of repeated passages and near-duplicate groups against brute force, on texts made up for the test."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldcast.llm import jaccard
from fieldcast.llm.jaccard import divide_skip, near_duplicates, set_sketches
from fieldcast.llm.substrings import SuffixAutomaton, without_earlier_passages
from fieldcast.llm.suffixes import without_repeated_strings

SCHEMA = "doc_id long, text string, source string, at int, key string"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    made = [" ".join(pick.choice("ab") for _ in range(pick.randint(0, 60))) for _ in range(120)]
    made += ["For " * 300, "x" * 400, "été déjà vu " * 9, "", "  ", "one\x0btwo\xa0three"] + made[:4]
    return dict(enumerate(made)) | {len(made): None}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, 1, "k") for k, t in texts.items()], SCHEMA).repartition(3)


def covered(n, starts, window):
    marks = [False] * n
    for s in starts:
        marks[s : s + window] = [True] * window
    return marks


def test_earlier_passages(documents, texts):
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i : i + 13]), k)
    for row in without_earlier_passages(documents).collect():
        w = words[row.doc_id]
        marks = covered(len(w), [i for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < row.doc_id], 13)
        kept = b" ".join(x for x, m in zip(w, marks, strict=True) if not m)
        assert (row.n_words, row.n_removed, row.kept.encode()) == (len(w), sum(marks), kept)


@pytest.mark.parametrize("length", [5, 60, 200])
def test_repeated_strings(documents, texts, length):
    data = {k: (t or "").encode() for k, t in texts.items()}
    times = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    found = without_repeated_strings(documents, length).collect()
    assert len(found) == len(texts)
    for row in found:
        b = data[row.doc_id]
        marks = covered(len(b), [i for i in range(len(b) - length + 1) if times[b[i : i + length]] > 1], length)
        assert bytes(row.kept) == bytes(x for x, m in zip(b, marks, strict=True) if not m)
        assert row.n_spans == sum(m and (i == 0 or not marks[i - 1]) for i, m in enumerate(marks))


@pytest.mark.parametrize("list_block", [4000, 3])
def test_near_duplicates(documents, texts, list_block, monkeypatch):
    monkeypatch.setattr(jaccard, "LIST_BLOCK", list_block)
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()} == {k: (len(s), group[k]) for k, s in sets.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [f(none).count() for f in (without_earlier_passages, without_repeated_strings, near_duplicates)] == [0, 0, 0]


def test_rows_of_one_id_count_once(spark):
    rows = spark.createDataFrame([(1, "b c"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [r.kept for r in without_earlier_passages(rows).collect()] == ["a b"]


def test_automaton_matches():
    automaton = SuffixAutomaton()
    for text in ("abcab", "bcd"):
        automaton.add(list(text))
    assert automaton.matches(list("xabcdab")) == [0, 1, 2, 3, 3, 1, 2]


def test_divide_skip_counts():
    pick = random.Random(1)
    lists = {q: sorted(pick.sample(range(30), pick.randint(1, 30))) for q in range(12)}
    for least in (1, 4, 12):
        times = Counter(k for entries in lists.values() for k in entries)
        assert divide_skip(list(lists), lists, least) == {k: n for k, n in times.items() if n >= least}


def test_sketches_differ_in_no_more_bits_than_their_sets():
    pick = random.Random(5)
    sets = [set(pick.sample(range(5000), pick.randint(0, 900))) for _ in range(30)]
    sets += [s ^ set(pick.sample(range(5000), 40)) for s in sets]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    sketches = set_sketches(row, np.array([x for s in sets for x in s], dtype=np.uint64), len(sets))
    for a in range(len(sets)):
        for b in range(a):
            assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(sets[a] ^ sets[b])


def test_frequent_shingles_are_counted_in_little_memory():
    words = np.random.default_rng(0).integers(0, 1 << 40, (400, 5000)).astype(str)
    words[:5, :500] = words[0, :500]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(400), pa.int64()), "text": [" ".join(row) for row in words]})
    del words
    # Tables that are made once and kept do not count.
    list(jaccard._surveyed(iter([batch.slice(0, 50)])))
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(jaccard._surveyed(iter([batch]))).to_pydict()
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Two million shingles of eight bytes.
    assert most < 60e6
    assert [t for t in found["times"] if t is not None] == [5] * 496
