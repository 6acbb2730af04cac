"""Line cleaning, source divergence and phrase mining against plain versions, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldcast.llm import divergence, phrases
from fieldcast.llm.divergence import source_divergence
from fieldcast.llm.lines import cleaned_lines
from fieldcast.llm.phrases import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, n int, word string, words string"


def corpus(spark, n=300, seed=5):
    """Random texts with frequent words, odd separators, nulls, repeated rows and columns named like the operators' own."""
    draw = random.Random(seed)
    vocabulary = ["the", "The", "of", "état", "ÉTAT", "x1", "a-b", "new", "york", "city", "hall", "$$", "语"] + [f"w{k}" for k in range(40)]
    rows = []
    for k in range(n):
        words = [draw.choice(vocabulary[: draw.choice([6, 13, 53])]) for _ in range(draw.choice([0, 1, 4, 9, 30, 80]))]
        if draw.random() < 0.4:
            words += ["New", "york", "city", "hall"] * draw.choice([1, 1, 5])
        text = "".join(w + draw.choice([" ", " ", " ", "\t", ", ", ".\n", "\n", " ", " \x0b", ""]) for w in words)
        rows.append((k, draw.choice([text] * 20 + [None, " \n"]), draw.choice(["en", "en", "en", "fr", None]), draw.choice(["a", "a", "b", "é", None]), 1, "w", "ws"))
    return spark.createDataFrame(rows + rows[:20], SCHEMA)


def test_line_counts_match_a_plain_version(spark):
    docs = corpus(spark)
    found = sorted(tuple(r) for r in cleaned_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                         len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    assert found == sorted(expected)
    assert any(r[5] for r in found) and any(r[4] for r in found)


def test_failing_lines_go_and_a_text_that_loses_too_much_is_rejected(spark):
    prose = "Farmers met at the old mill on Monday and talked about calves.\nThey agreed to meet again (soon)."
    rows = [(1, prose), (2, f"Home | News | Sport | Weather | Shop | About\n{prose}\nRead more about cookies\n\nno ending here"), (3, "One | two | three | four | five | six | seven\n" * 3),
            (4, "All rights reserved by the people who made this page and nobody else.\n" + "Short line."), (5, None), (6, " ".join(f"word{k}" for k in range(50)))]
    out = {r.doc_id: r for r in cleaned_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[k].kept for k in range(1, 7)] == [True, True, False, False, False, True]
    assert out[1].cleaned == prose and out[2].cleaned == f"{prose}\n"
    assert out[2].faults.asDict() == {"boilerplate": 1, "navigation": 1, "symbols": 0, "punctuation": 1}
    assert out[5].n_words == 0 and out[5].cleaned == ""


def plain_divergence(rows, min_docs, top=10):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in docs:
        kept = [t for t in docs[lang] if docs[lang][t] >= min_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 2) // (sum(count[t] for t in kept) + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        price = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = sorted((-sum(price(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s)
            terms = sorted((-price(p[s][t], q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t])[:top]
            out |= {(lang, s, part, item, -v, k + 1) for part, found in (("pair", pairs), ("term", terms)) for k, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("block", [4, 4096])
def test_divergence_matches_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    docs = corpus(spark)
    rows = source_divergence(docs, min_docs=8).collect()
    assert {tuple(r) for r in rows} == plain_divergence(docs.select("lang", "source", "text").collect(), 8)
    assert len(rows) == len(set(rows))


def test_sources_without_terms_are_compared_at_nothing(spark):
    docs = spark.createDataFrame([("one two", "en", "a"), (None, "en", "b"), ("..", "en", "c")], "text string, lang string, source string")
    assert {tuple(r) for r in source_divergence(docs).collect()} == {
        ("en", s, "pair", o, 0, k + 1) for s in "abc" for k, o in enumerate(x for x in "abc" if x != s)}


def test_equal_subtrees_are_one_node():
    counts = np.array([[0, 0, 0, 0, 3, 0, 0, 0], [0, 0, 0, 0, 0, 0, 0, 0], [0, 0, 0, 0, 3, 0, 0, 0]])
    trees = divergence.SegmentTrees(counts)
    assert trees.roots[0] == trees.roots[2] != trees.roots[1]
    assert [x.shape[1] for x in trees.children] == [2, 2, 2]


def plain_collocations(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return out


@pytest.mark.parametrize("slots", [8, 1 << 24])
def test_collocations_match_a_plain_version(spark, monkeypatch, slots):
    # With 8 slots nearly every phrase is counted; the result is the same.
    monkeypatch.setattr(phrases, "SLOTS", slots)
    docs = corpus(spark)
    rows = collocations(docs, min_count=6, top=400).collect()
    assert {tuple(r) for r in rows} == plain_collocations(docs.select("lang", "text").collect(), 6, 400)
    assert any(len(r.phrase.split(" ")) == 4 for r in rows)


def test_slots_come_back_from_their_bitmaps(spark):
    slots = [0, 1, 7, 32_767, 32_768, 32_769, 5_000_000, (1 << 24) - 1]
    assert sorted(phrases._slots(spark.createDataFrame([(s,) for s in slots * 2], "slot int")).tolist()) == slots


def test_empty_tables_give_no_rows(spark):
    docs = corpus(spark).limit(0)
    for job in (cleaned_lines, source_divergence, collocations):
        assert job(docs).count() == 0
