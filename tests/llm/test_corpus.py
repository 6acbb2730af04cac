"""Stages of the corpus pipeline on texts made up for the test."""

import random

import pytest

import corpus_pipeline
from fieldcast.llm.decontaminate import without_items
from fieldcast.llm.language import identify, learned_languages
from fieldcast.llm.quality import quality_posteriors
from fieldcast.llm.suffixes import without_repeated_strings

SCHEMA = "doc_id long, text string, lang string, source string"


def test_different_texts_with_one_id_or_none_are_kept(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(40)) for x in "abcd")
    rows = [(1, a), (1, b), (1, b), (2, a + " end"), (None, c), (None, d), (3, c)]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == [(0, d), (1, a), (1, b), (3, c)]


def test_only_the_row_that_holds_an_item_is_dropped(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, item), (1, "other words"), (None, item), (None, "more words")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {(r.doc_id, r.text) for r in without_items(docs, items).collect()} == {(1, "other words"), (None, "more words")}


def test_all_stages_run_and_empty_tables_stay_empty(spark, tmp_path):
    draw = random.Random(1)
    stems = {"en": ["the", "and", "farmers", "with", "training"], "de": ["der", "und", "bauern", "mit", "schulung"]}
    rows = [(k, " ".join(draw.choice(stems[lang]) + draw.choice(["", "s", "en", "ly"]) for _ in range(60)), lang, draw.choice("ab"), 1) for k in range(60) for lang in [draw.choice(["en", "de"])]]
    item = " ".join(f"answer{k}" for k in range(12))
    rows += [(100, rows[0][1], "en", "a", 1), (101, f"{rows[1][1]} {item}", "en", "a", 1), (102, None, "en", "b", 1), (103, "12 34", None, None, 1)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, `n.chars` int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        for stage, job in corpus_pipeline.STAGES:
            table = job(spark, table, str(tmp_path))
            if stage != "token_files":
                assert table.columns == docs.columns, (name, stage)
        ids = {r.doc_id for r in table.collect()}
        assert ids == (set(range(60)) if name == "full" else set())


def test_empty_tables_give_no_quality_or_language(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_posteriors(docs, labels, docs.source, docs.lang).count() == 0
    languages, model = learned_languages(docs)
    assert languages == [] and identify(docs, languages, model).count() == 0


def test_passages_that_do_not_fit_are_refused(spark):
    with pytest.raises(ValueError, match="too long"):
        without_repeated_strings(spark.createDataFrame([(1, "x")], "doc_id long, text string"), length=3000)
