"""Finding benchmark items inside training documents, by size-partitioned MinHash containment and an exact check.

An item's sketch is its smallest shingle hashes.  Items are partitioned by size, and the
sketch length follows the size: with n shingles, a document that holds the share t of them
misses at most floor((1 - t) * n), so a sketch one longer than that meets every such
document whatever its own length.  Documents that meet a sketch are then judged by the
exact share of the item's shingles they hold.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import without_rejected
from .simhash import words

SHINGLE = 5
#: Rows of item shingles up to which they are sent to every executor; larger sets are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def shingles(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, shingle): the hash of every run of five words of ``text``; a shorter text is one shingle, a blank one none."""
    listed = rows.select(*keys, words(F.col("text")).alias("w")).where(F.size("w") > 0)
    runs = F.greatest(F.size("w") - (SHINGLE - 1), F.lit(1))
    zipped = F.arrays_zip(*[F.slice("w", F.lit(k + 1), runs).alias(f"w{k}") for k in range(SHINGLE)])
    names = [f"w{k}" for k in range(SHINGLE)]
    return listed.select(*keys, F.inline(zipped).alias(*names)).select(*keys, F.xxhash64(*names).alias("shingle"))


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """(item_id, shingle, n_shingles, in_sketch) of every distinct shingle of the items."""
    sets = shingles(items, ["item_id"]).groupBy("item_id").agg(F.array_sort(F.collect_set("shingle")).alias("all"))
    # The partition's upper size fixes the sketch length of all its items.
    upper = F.pow(F.lit(2), F.ceil(F.log2(F.size("all").cast("double"))))
    length = F.floor(F.round((1 - threshold) * upper, 6)) + 1
    return (sets.select("item_id", F.size("all").alias("n_shingles"), length.alias("sketch"), F.posexplode("all").alias("at", "shingle"))
            .select("item_id", "shingle", "n_shingles", (F.col("at") < F.col("sketch")).alias("in_sketch")))


def contained_items(documents: DataFrame, items: DataFrame, threshold: float = 0.75) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_found, containment) of every document holding at least ``threshold`` of an item.

    Needs doc_id and text, item_id and text; other columns are ignored.  Null and blank
    texts hold nothing; an item of fewer than five words is found only where it is a whole
    text; repeated rows count once; empty tables give no rows.
    """
    sketches = item_sketches(items.select("item_id", "text"), threshold)
    small = sketches.count() <= BROADCAST_ROWS
    found = shingles(documents.select("doc_id", "text"), ["doc_id"]).join(F.broadcast(sketches) if small else sketches, "shingle")
    # A long document repeats shingles; each counts once.
    once = found.groupBy("doc_id", "item_id", "n_shingles", "shingle").agg(F.max("in_sketch").alias("in_sketch"))
    hits = once.groupBy("doc_id", "item_id", "n_shingles").agg(F.count(F.lit(1)).alias("n_found"), F.max("in_sketch").alias("met"))
    return (hits.where(F.col("met") & (F.col("n_found") >= F.col("n_shingles") * threshold))
            .select("doc_id", "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment")))


def without_items(documents: DataFrame, items: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The documents that hold no benchmark item; their columns are kept."""
    return without_rejected(documents, lambda rows: contained_items(rows, items, threshold))
