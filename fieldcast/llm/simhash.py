"""SimHash fingerprints of texts and a search for all fingerprints within a Hamming radius.

Every pair of neighbouring words is a term; its 128-bit hash votes for or against each
bit of the fingerprint with the pair's length as weight, since long words carry more of a
text's content than short ones.  Votes are summed two bits to a 64-bit integer, so Spark
adds them in generated code and combines them before the shuffle.  Everything here is
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint

BITS = 128
#: Bits in which near copies differ at most: of texts sharing 75 percent of their five-word shingles half lie
#: within 12 bits and all within 23, while unrelated texts lie about 64 apart and hardly ever under 36.
NEAR = 24
_BLOCKS = 8
_LANES = 0x0000000100000001


def words(text: Column) -> Column:
    """Lower-case words: runs of characters other than space and the ASCII controls tab to carriage return."""
    return F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+"), "")


def fingerprints(rows: DataFrame, text: Column, keys: list[str]) -> DataFrame:
    """(keys, high, low): the fingerprint of ``text`` as two longs, one row per distinct keys.

    Rows equal in all keys must hold the same text.  Null, empty and blank texts have the
    fingerprint zero.
    """
    listed = rows.select(*keys, words(text).alias("w"))
    following = F.slice("w", F.lit(2), F.greatest(F.size("w"), F.lit(1)))
    terms = listed.select(*keys, F.inline_outer(F.arrays_zip(F.col("w").alias("a"), following.alias("b"))).alias("a", "b"))
    weight = F.coalesce(F.octet_length("a"), F.lit(0)) + F.coalesce(F.octet_length("b"), F.lit(0))
    first = F.xxhash64("a", "b")
    hashed = terms.select(*keys, weight.cast("long").alias("weight"), first.alias("h0"), F.xxhash64(first, F.lit(1)).alias("h1"))
    lane = lambda h, k: F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"{h}_{k}")
    votes = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *[lane(h, k) for h in ("h0", "h1") for k in range(32)])

    def word(h: str) -> Column:
        bits = []
        for k in range(32):
            both = F.col(f"{h}_{k}")
            for ones, at in ((both.bitwiseAND(F.lit(0xFFFFFFFF)), k), (F.shiftrightunsigned(both, 32), k + 32)):
                bits.append(F.shiftleft((ones * 2 > F.col("total")).cast("long"), at))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return votes.select(*keys, word("h0").alias("high"), word("h1").alias("low"))


def shown(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1.0 - distance(a, b) / F.lit(float(BITS))


def near_prints(asked: DataFrame, held: DataFrame, radius: int = NEAR) -> DataFrame:
    """All pairs (qh, ql, high, low) of an asked and a held fingerprint that differ in at most ``radius`` bits.

    Both tables hold (high, low).  The bits are cut into eight blocks, and the radius is
    dealt out to them so that two fingerprints within it differ in no more than its part in
    one block at least.  Each block has a table keyed by its bits; an asked fingerprint
    looks there for its own bits and for all that differ in as many places as the part
    allows, and what it meets is compared in full.  A pair counts at the first block in
    which it meets, so none comes twice.
    """
    if not 0 <= radius <= 31:
        raise ValueError("the radius must be from 0 to 31 bits")
    # A block's part is one less than its share of radius + 1; blocks without a share are not needed.
    allowed = [n for n in ((radius + 1 + k) // _BLOCKS - 1 for k in range(_BLOCKS)) if n >= 0]
    width = BITS // _BLOCKS

    def block(high: Column, low: Column, k: int) -> Column:
        word, at = (low, k * width) if k * width < 64 else (high, k * width - 64)
        return F.shiftrightunsigned(word, at).bitwiseAND(F.lit((1 << width) - 1).cast("long"))

    tables = lambda high, low: F.posexplode(F.array(*[block(F.col(high), F.col(low), k) for k in range(len(allowed))]))
    flips = asked.sparkSession.range(1 << width).where(F.bit_count("id") <= max(allowed)).withColumnRenamed("id", "flip")
    looked = asked.select(F.col("high").alias("qh"), F.col("low").alias("ql")).distinct().select("qh", "ql", tables("qh", "ql").alias("block", "own"))
    looked = (looked.join(F.broadcast(flips), F.bit_count("flip") <= F.element_at(F.array(*map(F.lit, allowed)), F.col("block") + 1))
              .select("qh", "ql", "block", F.col("own").bitwiseXOR(F.col("flip")).alias("bits")))
    met = looked.join(held.select("high", "low").distinct().select("high", "low", tables("high", "low").alias("block", "bits")), ["block", "bits"])
    apart = F.col("qh").bitwiseXOR(F.col("high")), F.col("ql").bitwiseXOR(F.col("low"))
    earlier = reduce(lambda a, b: a | b, [(F.col("block") > k) & (F.bit_count(block(*apart, k)) <= n) for k, n in enumerate(allowed)])
    return met.where((distance((F.col("qh"), F.col("ql")), (F.col("high"), F.col("low"))) <= radius) & ~earlier).select("qh", "ql", "high", "low")


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = NEAR) -> DataFrame:
    """All pairs (query, found) of ids whose fingerprints differ in at most ``radius`` bits; both tables hold (doc_id, high, low)."""
    return (near_prints(queries, prints, radius).join(queries.select(F.col("doc_id").alias("query"), F.col("high").alias("qh"), F.col("low").alias("ql")), ["qh", "ql"])
            .join(prints.select(F.col("doc_id").alias("found"), "high", "low"), ["high", "low"])
            .where("query <> found").select("query", "found"))


def count_within_radius(queries: DataFrame, prints: DataFrame, radius: int = NEAR) -> DataFrame:
    """(doc_id, high, low, n): how many other documents each query has within ``radius`` bits.

    Both tables hold (doc_id, high, low), and ``prints`` holds the queries too.  Documents
    of one fingerprint are counted before the search, so a large group of copies is never
    paired with itself.
    """
    held = prints.distinct().groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"))
    sums = near_prints(queries, held, radius).join(held, ["high", "low"]).groupBy("qh", "ql").agg((F.sum("n") - 1).alias("n"))
    return queries.distinct().join(sums.select(F.col("qh").alias("high"), F.col("ql").alias("low"), "n"), ["high", "low"])


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text beside that of the next document by doc_id; after the last comes the first.

    The ids are cut into ranges at approximate quantiles, which are ids themselves; the
    first document of a range is also sent to the range before it, so one shuffle places
    every neighbour and no range depends on another.  Null texts count as empty; rows of
    one doc_id are ordered by text.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    cuts = rows.agg(F.min("doc_id"), F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()
    if cuts[0] is None:
        return rows.withColumn("next_text", F.col("text"))
    starts = sorted({cuts[0], *cuts[1]})
    at = F.expr(f"size(filter(array({', '.join(f'{s}L' for s in starts)}), s -> s <= doc_id)) - 1")
    begins = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("at") + 1) == F.col("doc_id")
    before = F.when(begins, F.struct(F.pmod(F.col("at") - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("guest"), (F.col("at") == 0).alias("wraps")))
    own = F.struct(F.col("at").alias("range"), F.lit(False).alias("guest"), F.lit(False).alias("wraps"))
    placed = rows.withColumn("at", at).select("doc_id", "text", F.explode(F.array_compact(F.array(own, before))).alias("p")).select("doc_id", "text", "p.*")
    order = Window.partitionBy("range").orderBy("wraps", "doc_id", "guest", "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")


def edited_fingerprints(documents: DataFrame, radius: int = NEAR) -> DataFrame:
    """Fingerprints of every text and of the text with its second half replaced by the next document's start.

    Also gives ``n_within_radius`` for the documents whose id is divisible by 100: how many
    other documents have a fingerprint within ``radius`` bits; null for the rest.  Needs
    doc_id and text; other columns are ignored.  A null text counts as empty; repeated
    rows give one row; an empty table gives no rows.
    """
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = with_next_text(documents).withColumn("edited", edited)
    keys = ["doc_id", "n_chars", "edited_sha256", "text_key", "next_key", "is_edited"]
    key = lambda c: F.xxhash64(c, F.char_length(c))
    both = rows.select("doc_id", n.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), key("text").alias("text_key"), key("next_text").alias("next_key"),
                       F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("t"))
    found = fingerprints(both.select(*keys[:-1], "t.*"), F.col("text"), keys)
    pair = lambda flag: F.max(F.when(F.col("is_edited") == flag, F.struct("high", "low")))
    docs = checkpoint(found.groupBy(*keys[:-1]).agg(pair(False).alias("own"), pair(True).alias("other")))
    texts = docs.groupBy(F.col("text_key").alias("next_key")).agg(F.max("own").alias("next"))
    prints = docs.select("doc_id", "own.high", "own.low")
    near = count_within_radius(prints.where("doc_id % 100 = 0"), prints, radius).select("doc_id", F.struct("high", "low").alias("own"), "n")
    side = lambda c: (F.col(f"{c}.high"), F.col(f"{c}.low"))
    out = docs.join(texts, "next_key").join(near, ["doc_id", "own"], "left")
    return out.select("doc_id", "n_chars", "edited_sha256", shown(*side("own")).alias("fingerprint"), shown(*side("other")).alias("edited_fingerprint"),
                      likeness(side("own"), side("other")).alias("near_edited"), likeness(side("own"), side("next")).alias("near_next"),
                      F.when(F.col("doc_id") % 100 == 0, F.coalesce("n", F.lit(0))).alias("n_within_radius"))
