"""How far the sources of a language differ in their words, term by term and pair by pair.

Texts are counted where they lie; terms found in too few texts of their language go.  The
others fall into blocks of terms by a hash.  A task gets one block with the counts of every
source and builds a segment tree over the block's term ids for each: nodes with equal counts
below them are one node (hash-consing), which the many terms that a source never uses make
common.  Two trees are then walked together from their roots, and a pair of nodes met in several places
is walked once, with the number of its places.  Prices are whole numbers, so blocks add up
exactly in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written_table

#: Terms of a block on average; a task holds one number for each of them and each source.
BLOCK_TERMS = 4096
#: Different (source, term) counts that a task holds before it hands them on.
HELD = 400_000
#: Trees walked against one other at a time.
TREES = 64
#: Shares are whole billionths.
UNIT = 1_000_000_000

#: ASCII letters in lower case and bytes of other letters stay; everything else parts terms.
_TERMS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of some of the texts; the group itself has a row with a space and its source as term."""
    held: dict[tuple, dict[bytes, list[int]]] = {}
    size = 0

    def out() -> pa.RecordBatch:
        rows = [(*group, term, n, docs) for group, terms in held.items() for term, (n, docs) in terms.items()]
        rows += [(*group, f" {group[1]}".encode(), 0, 0) for group in held]
        kinds = {"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "docs": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            terms = held.setdefault((lang, source), {})
            size -= len(terms)
            found: dict[bytes, int] = {}
            for term in text.as_py().translate(_TERMS).split():
                found[term] = found.get(term, 0) + 1
            for term, n in found.items():
                known = terms.get(term)
                if known is None:
                    terms[term] = [n, 1]
                else:
                    known[0] += n
                    known[1] += 1
            size += len(terms)
            if size > HELD:
                yield out()
                held, size = {}, 0
    if held:
        yield out()


def share(count: int, total: int, n_terms: int) -> int:
    """A term's smoothed share of a group's words, in billionths and never 0."""
    return 1 + UNIT * (count + 2) // (total + 2 * n_terms)


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How much two shares add to the difference of their groups."""
    return (p - q) ** 2 // (p + q)


class SegmentTrees:
    """Segment trees over the rows of ``counts``; equal subtrees, within a row or between rows, are one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        # Places beyond the last term hold -1 and cost nothing.
        padded = np.full((len(counts), width), -1, dtype=np.int64)
        padded[:, : counts.shape[1]] = counts
        self.values, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        #: Per level above the leaves, the two children of every node.
        self.children: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            pairs, nodes_flat = np.unique(nodes[:, 0::2] * (int(nodes.max()) + 1) + nodes[:, 1::2], return_inverse=True)
            self.children.append(np.stack(np.divmod(pairs, int(nodes.max()) + 1)))
            nodes = nodes_flat.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def distances(self, one: int, others: np.ndarray, shares: list[np.ndarray]) -> list[int]:
        """Summed price of row ``one`` against each of ``others``; ``shares`` has a row's share for each of the values."""
        return [v for k in range(0, len(others), TREES) for v in self._walked(one, others[k : k + TREES], shares).tolist()]

    def _walked(self, one: int, others: np.ndarray, shares: list[np.ndarray]) -> np.ndarray:
        at = np.arange(len(others))
        a, b, times = np.full(len(others), self.roots[one]), self.roots[others], np.ones(len(others), dtype=np.int64)
        for children in reversed(self.children):
            n = int(children.max()) + 1
            at, a, b, times = np.tile(at, 2), children[:, a].ravel(), children[:, b].ravel(), np.tile(times, 2)
            # Equal pairs of nodes go on as one.
            key, same = np.unique((at * n + a) * n + b, return_inverse=True)
            summed = np.zeros(len(key), dtype=np.int64)
            np.add.at(summed, same, times)
            times = summed
            rest, b = np.divmod(key, n)
            at, a = np.divmod(rest, n)
        real = self.values[a] >= 0
        at, a, b, times = at[real], a[real], b[real], times[real]
        table = np.stack([shares[k] for k in others])
        out = np.zeros(len(others), dtype=np.int64)
        np.add.at(out, at, price(shares[one][a], table[at, b]) * times)
        return out


def _audited(top: int):
    names = ["lang", "source", "part", "item", "value"]

    def audit(table: pa.Table) -> pa.Table:
        """One block of terms: the summed price of every pair of sources, and each source's dearest terms."""
        terms, sources, counts = (table[c].to_pylist() for c in ("term", "source", "n"))
        lang = table["lang"][0].as_py()
        # Rows without term hold the words of a whole group, the one without source the number of terms.
        n_terms = next(n for t, s, n in zip(terms, sources, counts, strict=True) if t is None and s is None)
        totals = {s: n for t, s, n in zip(terms, sources, counts, strict=True) if t is None and s is not None}
        groups = sorted(totals)
        place = {s: k for k, s in enumerate(groups)}
        # Code points sort as UTF-8 bytes do, so of equal prices the first term is the right one.
        ids = {t: k for k, t in enumerate(sorted({t for t in terms if t is not None}))}
        held = np.zeros((len(groups) + 1, len(ids)), dtype=np.int64)
        for t, s, n in zip(terms, sources, counts, strict=True):
            if t is not None:
                held[place[s], ids[t]] = n
        held[-1] = held.sum(axis=0)
        trees = SegmentTrees(held)
        sums = [*(totals[s] for s in groups), sum(totals.values())]
        shares = [np.array([share(v, n, n_terms) if v >= 0 else 1 for v in trees.values.tolist()], dtype=np.int64) if n_terms else np.ones(len(trees.values), np.int64)
                  for n in sums]
        out: list[tuple] = []
        words = list(ids)
        for k, source in enumerate(groups):
            others = np.arange(k + 1, len(groups))
            out += [(lang, source, "pair", groups[o], v) for o, v in zip(others.tolist(), trees.distances(k, others, shares), strict=True)]
            p = shares[k][np.searchsorted(trees.values, held[k])]
            q = shares[-1][np.searchsorted(trees.values, held[-1])]
            more = np.flatnonzero((held[k] > 0) & (p > q))
            value = price(p[more], q[more])
            first = np.argsort(-value, kind="stable")[:top]
            out += [(lang, source, "term", words[m], v) for m, v in zip(more[first].tolist(), value[first].tolist(), strict=True)]
        kinds = [pa.string()] * 4 + [pa.int64()]
        columns = zip(*out, strict=True) if out else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    return audit


def source_divergence(documents: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from the others of its language, and in which terms.

    A term is a run of letters, A-Z read as a-z and everything beyond ASCII a letter; those in at
    least ``min_docs`` texts of the language count.  Part ``pair`` has every other source with the summed
    price of all terms; part ``term`` the ``top`` terms that the source uses more than its language does.
    Ranks start at 1 with the largest value; ties go by item.

    Needs text, lang and source; other columns are ignored.  Nulls count as empty text, so a
    missing language or source is one of its own; repeated rows count each; a source
    without any term is compared all the same; an empty table gives no rows.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counted = documents.select(text("lang"), text("source"), text("text")).mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # Tasks have summed up their texts, so one exchange by term serves both sums.
    summed = counted.repartition(parts, "lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    known = F.sum("docs").over(Window.partitionBy("lang", "term"))
    term = F.when(~F.col("term").startswith(" "), F.col("term"))
    kept = summed.withColumn("known", known).where(term.isNull() | (F.col("known") >= min_docs)).select("lang", "source", term.alias("term"), "n")
    kept = written_table(kept, "source-terms")
    terms = kept.where("term IS NOT NULL")
    groups = written_table(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), "source-totals")
    sizes = groups.select("lang").distinct().join(terms.groupBy("lang").agg(F.count_distinct("term").alias("n_terms")), "lang", "left")
    sizes = written_table(sizes.select("lang", F.coalesce("n_terms", F.lit(0)).alias("n_terms")), "language-terms")
    blocks = F.greatest(F.ceil(F.col("n_terms") / BLOCK_TERMS), F.lit(1)).cast("long")
    each = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    none = F.lit(None).cast("string")
    rows = (terms.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "n")
            .unionByName(groups.join(sizes, "lang").select("lang", each.alias("block"), "source", none.alias("term"), "n"))
            .unionByName(sizes.select("lang", each.alias("block"), none.alias("source"), none.alias("term"), F.col("n_terms").alias("n"))))
    found = rows.groupBy("lang", "block").applyInArrow(_audited(top), "lang string, source string, part string, item string, value long")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    # A pair is priced once and listed for both of its sources.
    sides = F.when(F.col("part") == "pair", F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).otherwise(F.array(F.struct("source", "item")))
    found = found.select("lang", "part", "value", F.explode(sides).alias("side")).select("lang", "side.source", "part", "side.item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
