"""Collocations by dynamic itemset counting: longer phrases join the count as soon as their parts are frequent.

The corpus lies in a few shards that are scanned in a cycle.  Words are counted from the first
shard on.  Once both parts of a longer phrase (all but its last and all but its first word) have been
seen often enough, the phrase is counted from the next shard on, until it has met every shard
once; so its count is exact, lengths overlap, and the corpus is read fewer times than with one
pass a length.

Which phrases are frequent is kept as a table of fixed size: the step at which phrases of a
hash began to count as frequent.  Phrases that share a slot by chance let some rare ones be
counted, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder, written_table
from .words import _LOWER, mix, slices, span_hashes, window_hashes, word_spans

SHARDS = 3
LONGEST = 4
#: Slots of the table of frequent phrases, one byte each.
SLOTS = 1 << 24

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[9, 32]] = True
_ROW = "lang string, words array<long>, word string, slot int, begun int, n long"


def _phrases(step: int, frequent, shards: int):
    """Count the phrases of a shard that are in their cycle at this step."""

    def rows(langs: pa.Array, first: int, data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        data = _LOWER[data]
        starts, ends, bounds = word_spans(data, offsets, _BETWEEN)
        if not len(starts):
            return
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        # Words of one piece share this number: it grows with every break and every row.
        piece = np.cumsum(_BREAKS[data])[starts] + row
        codes = langs.dictionary_encode()
        lang = np.asarray(codes.indices)[first + row]
        names = np.array([int.from_bytes(x.encode(), "little") % ((1 << 61) - 1) for x in codes.dictionary.to_pylist()], dtype=np.uint64)
        words = span_hashes(data, starts, ends)
        shorter, begun = None, np.zeros(len(words), dtype=np.uint8)
        for size in range(1, LONGEST + 1):
            if len(words) < size:
                return
            last = len(words) - size + 1
            hashes = mix(window_hashes(words, size) + mix(names + np.uint64(size))[lang[:last]])
            slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int32)
            active = piece[:last] == piece[size - 1 :]
            if size > 1:
                parts = begins[shorter]
                begun = np.maximum(parts[:-1], parts[1:])
                active &= (parts[:-1] > 0) & (parts[1:] > 0)
            active &= (begun <= step) & (step < begun.astype(np.int64) + shards)
            shorter = slots
            at = np.flatnonzero(active)
            if not len(at):
                continue
            _, one, n = np.unique(hashes[at], return_index=True, return_counts=True)
            at = at[one]
            held = words.view(np.int64)[at[:, None] + np.arange(size)].ravel()
            text = pa.nulls(len(at), pa.string())
            if size == 1:
                text = pa.array([data[a:z].tobytes() for a, z in zip(starts[at], ends[at], strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([
                codes.dictionary.take(pa.array(lang[at])), pa.ListArray.from_arrays(pa.array(np.arange(0, len(held) + 1, size, dtype=np.int32)), pa.array(held)),
                text, pa.array(slots[at]), pa.array(begun[at].astype(np.int32)), pa.array(n.astype(np.int64))], ["lang", "words", "word", "slot", "begun", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = frequent.value
        for batch in batches:
            for first, data, offsets in slices(batch.column("text")):
                yield from rows(batch.column("lang"), first, data, offsets, begins)

    return count


def _slots(rows: DataFrame) -> np.ndarray:
    """The distinct slots of ``rows``, as bitmaps of fixed number and size."""
    slot = F.col("slot").cast("long")
    maps = rows.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    found = [np.zeros(0, dtype=np.int64)]
    for bucket, bits in maps:
        # Buckets count from 1, and slot 0 is the last bit of bucket 0.
        at = np.flatnonzero(np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little"))
        found.append(at + (bucket - 1) * 8 * len(bits) + 1 if bucket else np.zeros(1, np.int64))
    return np.concatenate(found)


def phrase_counts(documents: DataFrame, min_count: int, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to LONGEST words that occur ``min_count`` times in a language; and its number of words.

    The first table is (lang, words, word, n), with words as hashes and the text of single ones;
    the second (lang, n).
    """
    spark: SparkSession = documents.sparkSession
    path = run_folder(spark, "phrase-shards")
    text = lambda c, other: F.coalesce(F.col(c).cast("string"), F.lit(other)).alias(c)
    dealt = documents.select(text("lang", "und"), text("text", ""), F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard"))
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    corpus = spark.read.schema("lang string, text string, shard long").parquet(path)
    begins = np.zeros(SLOTS, dtype=np.uint8)
    going = spark.createDataFrame([], _ROW)
    counted, totals = [], None
    step = latest = 0
    while step < latest + shards:
        frequent = spark.sparkContext.broadcast(begins)
        found = corpus.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(_phrases(step, frequent, shards), _ROW)
        keys = ["lang", "words", "word", "slot", "begun"]
        rows = written_table(going.unionByName(found).groupBy(*keys).agg(F.sum("n").alias("n")), "phrase-counts")
        frequent.destroy()
        whole = rows.where(F.col("begun") + shards - 1 == step)
        if step == shards - 1:
            totals = written_table(whole.where("word IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n")), "phrase-words")
        counted.append(whole.where(F.col("n") >= min_count).select("lang", "words", "word", "n"))
        going = rows.where(F.col("begun") + shards - 1 > step)
        new = _slots(rows.where((F.col("n") >= min_count) & (F.size("words") < LONGEST)))
        new = new[begins[new] == 0]
        step += 1
        if len(new):
            begins[new] = latest = step
    out = counted[0]
    for more in counted[1:]:
        out = out.unionByName(more)
    return written_table(out, "frequent-phrases"), totals


def collocations(documents: DataFrame, min_count: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of 2 to 4 words that keep together most, ``top`` a language.

    Words are runs without white space, A-Z read as a-z; phrases do not cross ``. , ; : ! ?`` or
    line ends.  A phrase that occurs ``a`` times scores 2,000,000 * a / (l + r), rounded down, where its parts
    before and after a cut occur ``l`` and ``r`` times; its weakest cut counts, the first of equal ones.  A phrase goes if
    a longer one around it is at least ``absorbed`` percent as frequent.  Ranks go by score, a, then phrase; n is the
    language's number of words.

    Needs text and lang; other columns are ignored.  A null text is empty, a null language is
    ``und``; repeated rows count each; an empty table gives no rows.
    """
    counts, totals = phrase_counts(documents, min_count)
    phrases = counts.where("word IS NULL").select("lang", "words", F.col("n").alias("a"))
    part = lambda name: counts.select("lang", F.col("words").alias(name), F.col("n").alias(name[0]))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("cut")), "right": F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut"))})
    cuts = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
    # Exact for any count: 2,000,000 times a 64-bit number does not fit 64 bits.
    score = F.expr("CAST((CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r) AS LONG)")
    scored = cuts.withColumn("score", score).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    inside = phrases.where(F.size("words") > 2).select("lang", F.col("a").alias("longer"), "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inside = inside.select("lang", "longer", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda k: F.slice("words", k, F.col("size")))).alias("words"))
    around = inside.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    free = scored.join(around, ["lang", "words"], "left").where(F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * {int(absorbed)}"))
    free = free.select("lang", "words", "a", "weakest.l", "weakest.r", "weakest.score")
    # Only phrases that can be among the first need their text.
    order = [F.col("score").desc(), F.col("a").desc()]
    first = free.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top).drop("place")
    texts = counts.where("word IS NOT NULL").select("lang", F.element_at("words", 1).alias("w"), "word")
    spelt = first.select("lang", "words", F.posexplode("words").alias("k", "w")).join(texts, ["lang", "w"]).groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("k", "word"))).alias("held"))
    spelt = spelt.select("lang", "words", F.array_join(F.col("held.word"), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    out = first.join(spelt, ["lang", "words"]).withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
    return out.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
