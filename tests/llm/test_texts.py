"""Tokens, fingerprints, language, quality, leaks and mixing, on texts made up for the test and on the sample tables."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldcast.llm import decontaminate, huffman, jaccard, language, mixing, quality, simhash, tokens

SCHEMA = "doc_id long, text string, source string, at int"
TEXTS = ["Hello, worlds. It's 42!", "Été déjà vu, Straße.", None, "", "  ", "<|endoftext|> a\x1cb c\xa0d", "thing " * 400, "x" * 3000, "Hello, worlds. It's 42!"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(3 * k, t, "a" if k else None, 1) for k, t in enumerate(TEXTS)], SCHEMA).repartition(2)


@pytest.fixture(scope="module")
def expected():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokens.tokenizer_text())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_token_counts(documents, expected):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.token_counts(documents).collect()}
    assert found == {3 * k: (len((t or "").encode()), len(ids)) for k, (t, ids) in enumerate(zip(TEXTS, expected, strict=True))}


def test_pieces_compose(expected):
    table = tokens.transducer(tokens.tokenizer_text())
    for size in (64, 1000):
        assert [tokens.count_tokens((t or "").encode(), table, size) for t in TEXTS] == [len(i) for i in expected]


def test_token_files_round_trip(spark, documents, expected, tmp_path):
    huffman.write_token_files(documents, str(tmp_path / "files"))
    start, want = 0, []
    for k, ids in enumerate(expected):
        raw = np.array([*ids, 2], dtype="<u4").tobytes()
        want.append((3 * k, start, len(ids) + 1, zlib.crc32(raw)))
        start += len(ids) + 1
    assert sorted(map(tuple, huffman.token_positions(huffman.read_token_files(spark, str(tmp_path / "files"))).collect())) == want


def test_code_lengths_are_limited_and_complete():
    lengths = huffman.code_lengths(np.array([0, *(2**k for k in range(30))]), 16)
    assert lengths[0] == 0 and lengths.max() == 16 and sum(2.0 ** -int(n) for n in lengths[1:]) == 1


def test_fingerprints(documents):
    rows = {r.doc_id: r for r in simhash.edited_fingerprints(documents).collect()}
    texts = [t or "" for t in TEXTS]
    for k, t in enumerate(texts):
        half = len(t) // 2
        edited = t[: len(t) - half] + texts[(k + 1) % len(texts)][:half]
        assert rows[3 * k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[3 * k].n_chars == len(t)
    assert rows[0].fingerprint == rows[24].fingerprint and rows[24].near_next == 1


def test_search_within_radius(spark):
    rng = np.random.default_rng(0)
    base = [int(x) for x in rng.integers(0, 2**63, 40)]
    prints = [(k, base[k % 40] ^ sum(1 << int(b) for b in rng.choice(63, k % 6, replace=False)), 5) for k in range(200)]
    df = spark.createDataFrame(prints, "doc_id long, high long, low long")
    want = {(a, b) for a, x, _ in prints for b, y, _ in prints if a != b and a % 10 == 0 and (x ^ y).bit_count() <= 3}
    found = [tuple(r) for r in simhash.within_radius(df.where("doc_id % 10 = 0"), df, 3).collect()]
    assert set(found) == want and len(found) == len(want)


@pytest.mark.parametrize("radius", [0, 10, 24, 31])
def test_search_within_wide_radius(spark, radius):
    rng = np.random.default_rng(radius)
    base = [int.from_bytes(rng.bytes(16), "little") for _ in range(5)]
    prints = {k: base[k % 5] ^ sum(1 << int(b) for b in rng.choice(128, k % 23, replace=False)) for k in range(150)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(k, signed(x >> 64), signed(x & (1 << 64) - 1)) for k, x in prints.items()], "doc_id long, high long, low long")
    want = {(a, b) for a in range(0, 150, 10) for b in prints if a != b and (prints[a] ^ prints[b]).bit_count() <= radius}
    found = [tuple(r) for r in simhash.within_radius(df.where("doc_id % 10 = 0"), df, radius).collect()]
    assert set(found) == want and len(found) == len(want)
    counts = {r.doc_id: r.n for r in simhash.count_within_radius(df.where("doc_id % 10 = 0"), df, radius).collect()}
    assert counts == {a: sum(a == x for x, _ in want) for a in range(0, 150, 10)}


def test_near_copies_are_found(spark):
    # Invented word lists: each text has 19 copies with some words changed, which keep 75 percent of its shingles or more.
    rng = np.random.default_rng(5)
    rows = []
    for first in range(0, 1000, 100):
        words = [f"w{x}" for x in rng.integers(0, 5000, 200)]
        rows.append((first, " ".join(words)))
        for k in range(1, 20):
            changed = list(words)
            for at in rng.choice(200, 1 + k % 5, replace=False):
                changed[at] = f"new{first + k}"
            rows.append((first + k, " ".join(changed)))
    found = simhash.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 100 = 0").collect()
    assert len(found) == 10 and all(r.n_within_radius <= 19 for r in found)
    assert sum(r.n_within_radius for r in found) >= 0.95 * 190


def test_contained_items(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, "so " * 500 + item.upper() + " end" * 500), (2, item[:30]), (3, None), (4, ""), (1, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "absent words only")], "item_id long, text string")
    assert [tuple(r)[:2] for r in decontaminate.contained_items(docs, items).collect()] == [(1, 7)]
    assert {r.doc_id for r in decontaminate.without_items(docs, items).collect()} == {2, 3, 4}
    assert decontaminate.contained_items(docs, items.limit(0)).count() == 0


def test_mix_keeps_every_document_and_its_bound(spark):
    rows = [(k, "w " * 20, "big" if k % 10 else None, 1) for k in range(3000)]
    mixed = mixing.mixed(spark.createDataFrame(rows, SCHEMA), max_repeats=2.0).select("row.*", "epoch", "slot")
    times = {r.source: (r.n, r.ids) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).collect()}
    assert times["big"] == (2700, 2700) and times[None][1] == 300 and 570 <= times[None][0] <= 620
    assert mixing.mixed(spark.createDataFrame([], SCHEMA), max_repeats=2.0).count() == 0


def test_mix_weighs_texts_without_spaces_by_their_tokens(spark):
    # Made up: both sources hold the same letters, one of them without spaces between its words.
    rows = [(k, ("語" * 60 if k % 2 else "語 " * 60), "joined" if k % 2 else "spaced", 1) for k in range(2000)]
    mixed = mixing.mixed(spark.createDataFrame(rows, SCHEMA), max_repeats=4.0)
    times = {r.source: r["count"] for r in mixed.groupBy("row.source").count().collect()}
    sizes = {r.doc_id: r.n_tokens for r in tokens.token_counts(spark.createDataFrame(rows[:2], SCHEMA)).collect()}
    # The flattest mix reads as many tokens of each source.
    assert times["joined"] * sizes[1] == pytest.approx(times["spaced"] * sizes[0], rel=0.1)


def test_entropy_target(spark):
    shares = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    w = np.array([r.weight for r in mixing.temperature_mix(shares, min_entropy=0.9).sources.collect()])
    assert -(w * np.log(w)).sum() == pytest.approx(0.9 * np.log(3), abs=1e-4)


def test_language_and_quality_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = docs.where("doc_id % 4 = 0").select("doc_id", "lang", "text")
    found = language.identify(held, *language.learned_languages(docs.where("doc_id % 4 <> 0"))).join(held, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.quality_posteriors(docs, labels.where("doc_id % 2 = 0"), F.col("source"), F.col("lang")).join(labels.where("doc_id % 2 = 1").withColumnRenamed("quality", "good"), "doc_id")
    rates = {r.good: r.kept for r in judged.groupBy("good").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.2


def test_texts_without_letters_are_undetermined(spark):
    model = language.train([b"abc abc", b"xyz xyz"], np.array([0, 1]), 2, steps=2)
    rows = spark.createDataFrame([(1, None), (2, "12 !"), (3, "abc"), (4, "")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language.identify(rows, ["p", "q"], model).collect()} == {1: True, 2: True, 3: False, 4: True}


def test_words_are_forgotten_when_a_task_ends(documents):
    spec = tokens.tokenizer_text()

    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(tokens.transducer(spec))] * batch.num_rows, pa.int64())], ["held"])

    tokens.token_ids(documents, 2).write.format("noop").mode("overwrite").save()
    assert {r.held for r in documents.sparkSession.range(64, numPartitions=8).mapInArrow(held, "held long").collect()} == {0}


def test_special_strings_and_composed_letters_keep_their_case():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokens.tokenizer_text())
    table = tokens.transducer(tokens.tokenizer_text())
    for text in ("<|ENDOFTEXT|> Word", "A<|endoftext|>B Word", "H̱orn Ab", "İ ÉTÉ, It's!! (YES) ...", "x'S O'RE'' $$$ Ab$$$ Ñu,., 3.5%"):
        assert b"".join(map(table.__getitem__, table.words(text.encode()))) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_sets_that_meet_often_make_one_pair():
    # Thirty sets, all in the same forty lists, with equal sketches.
    n_sets, n_lists = 30, 40
    name, shingle = np.tile(np.arange(n_sets), n_lists), np.repeat(np.arange(n_lists), n_sets)
    same = np.zeros(len(name), np.int32)
    lists = pa.record_batch({"shingle": shingle, "low": same, "high": same, "block": same, "name": name, "n": same + 100, "component": name,
                             "sketch": pa.array([bytes(8 * jaccard.SKETCH)] * len(name), pa.binary())})
    met = pa.Table.from_batches(jaccard._met(75)(iter([lists])))
    assert met.num_rows == n_sets * (n_sets - 1) // 2 and set(met["times"].to_pylist()) == {n_lists}
    closest = pa.Table.from_batches(jaccard._closest(75)(iter([lists])))
    assert closest["x"].to_pylist() == list(range(n_sets)) and all(x != y for x, y in zip(closest["x"].to_pylist(), closest["y"].to_pylist(), strict=True))


def test_groups_of_near_copies_equal_brute_force(spark):
    # Made-up texts: copies of one list of words, each with changes of its own, so that many pairs lie close to the limit.
    rng = np.random.default_rng(5)
    texts = []
    for k in range(60):
        words = [f"w{n}" for n in range(300)]
        for at in rng.choice(300, 8, replace=False):
            words[at] = f"new{k}x{at}"
        texts.append(" ".join(words))
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [{tuple(t.split()[k : k + 5]) for k in range(296)} for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    assert found == dict(enumerate(want))
