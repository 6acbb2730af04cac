"""Removing passages that repeat across or inside documents, however many documents there are.

A passage is a window of a fixed number of symbols (words, or bytes).  Comparing every
window with every other one would move the corpus many times over, so windows meet by
anchors: of the short runs of symbols (grams) inside a window, the one with the smallest
hash.  Equal windows have equal anchors, and neighbouring windows mostly share one, so a
document is a few stretches per hundred symbols, each with its anchor as key:

1. every document names its stretches, without their text;
2. stretches whose anchor occurs once are dropped; most of the corpus ends here;
3. the others fetch their text and meet, by anchor, in a shard of stretches;
4. the shard finds the windows that repeat (see ``substrings`` and ``suffixes``);
5. each document drops what these windows cover.

Stretches that are equal within a batch of rows are settled there, and one of them goes
on for all, so a passage held by a third of all documents does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written_table
from .words import _BASE, mix, slices

#: Row states: alone in its batch, known to repeat, and one that stands for the known ones of its batch.
ALONE, KNOWN, DEPUTY = 0, 1, 2


@dataclass(frozen=True)
class Passages:
    """What a passage is: its symbols, its length, and how repeated ones are found in a shard.

    ``symbols`` turns bytes and row offsets into (a value per symbol, row offsets in
    symbols); ``split`` cuts one text into symbols that can be sliced and joined by
    ``glue``.  ``settle`` gets a shard's stretches and returns for each the repeated
    windows as (row, first window, number of windows).  A window may hold 1,023 grams.  With ``earlier`` a passage only
    repeats another one in a document of smaller id.
    """

    window: int
    gram: int
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], list | bytes]
    glue: bytes
    earlier: bool
    settle: Callable[[pa.Table, Passages], tuple[np.ndarray, np.ndarray, np.ndarray]]

    def __post_init__(self):
        # Runs of windows are packed into ten bits.
        if self.window - self.gram + 1 > 1023:
            raise ValueError(f"a passage of {self.window} symbols is too long; {self.gram + 1022} is the most")


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on; each step joins two shorter runs of equal length or adds one value."""
    single = mix(values)
    held, span = single, 1
    for bit in bin(size)[3:]:
        n = len(held) - span
        out = held[:n] * _BASE
        out += held[span:]
        out ^= out >> np.uint64(29)
        held, span = out, 2 * span
        if bit == "1":
            held = held[:-1] * _BASE
            held += single[span:]
            held ^= held >> np.uint64(29)
            span += 1
    return held


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of the ``size`` values from each position on."""
    held, span = values, 1
    while span * 2 <= size:
        held = np.minimum(held[:-span], held[span:])
        span *= 2
    return np.minimum(held[: len(values) - size + 1], held[size - span :]) if span < size else held


def stretches(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, first window, number of windows) of every stretch of neighbouring windows with one anchor."""
    none = np.zeros(0, np.int64)
    if len(values) < window:
        # Shorter than any window.
        return none.astype(np.uint64), none, none, none
    hashes = gram_hashes(values, gram)
    anchor = sliding_min(hashes, window - gram + 1)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    whole = row[: len(anchor)] == row[window - 1 :]
    # The leftmost smallest gram is the anchor; it changes with its hash, or when it is left behind.
    turns = (anchor[1:] != anchor[:-1]) | (hashes[: len(anchor) - 1] == anchor[:-1])
    begins, ends = whole.copy(), whole.copy()
    begins[1:] &= turns | ~whole[:-1]
    ends[:-1] &= turns | ~whole[1:]
    first = np.flatnonzero(begins)
    return anchor[first], row[first], first - bounds[row[first]], np.flatnonzero(ends) + 1 - first


def _several(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur several times, and the first of each such."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    before, after = np.concatenate([[False], same])[: len(key)], np.concatenate([same, [False]])[: len(key)]
    several = np.empty(len(key), dtype=bool)
    several[order] = before | after
    return several, order[after & ~before]


def _named(what: Passages):
    """Name every stretch by (key, doc_id, place); place packs its first window, its length and its state."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            for first, data, offsets in slices(batch.column("text")):
                anchor, row, at, n = stretches(*what.symbols(data, offsets), what.window, what.gram)
                found.append((anchor.view(np.int64), ids[first + row], at << 12 | n << 2))
            if not found:
                continue
            key, doc, place = (np.concatenate(x) for x in zip(*found, strict=True))
            several, deputies = _several(key)
            state = np.concatenate([np.where(several, KNOWN, ALONE), np.full(len(deputies), DEPUTY)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x, x[deputies]]) | y) for x, y in ((key, 0), (doc, 0), (place, state))], ["key", "doc_id", "place"])

    return name


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches whose anchor occurs elsewhere too."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    key, place = table["key"].to_numpy(), table["place"].to_numpy()
    keep = (place & 3 == KNOWN) | ((place & 3 == ALONE) & _several(key)[0])
    out = pa.table({"doc_id": table["doc_id"].to_numpy()[keep], "at": (place[keep] >> 12).astype(np.int32)})
    yield from out.to_batches(50_000)


def _fetched(what: Passages):
    names = ["key", "doc_id", "at", "n", "state", "body"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # Only places travelled with the text; anchors are found again, which costs less than moving them.
            lists = batch.column("places")
            wanted = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32 | lists.flatten().to_numpy()
            found = []
            for first, data, offsets in slices(batch.column("text")):
                anchor, row, at, n = stretches(*what.symbols(data, offsets), what.window, what.gram)
                keep = np.isin((first + row.astype(np.int64)) << 32 | at, wanted)
                found.append((anchor[keep].view(np.int64), first + row[keep], at[keep], n[keep]))
            keys, of, ats, ns = (np.concatenate(x) for x in zip(*found, strict=True))
            sizes = np.bincount(of, minlength=len(lists)).tolist()
            keys, ats, ns = keys.tolist(), ats.tolist(), ns.tolist()
            seen: dict[tuple[int, bytes], int] = {}
            rows: list[list] = []
            k = 0
            for doc, text, size in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), sizes, strict=True):
                symbols = what.split(text)
                for k in range(k, k + size):
                    piece = symbols[ats[k] : ats[k] + ns[k] + what.window - 1]
                    body = piece if isinstance(piece, bytes) else what.glue.join(piece)
                    row = [keys[k], doc, ats[k], ns[k], ALONE, body]
                    other = seen.setdefault((keys[k], body), len(rows))
                    if other == len(rows):
                        rows.append(row)
                        continue
                    # Of equal stretches one goes on for all; the others are settled here.
                    first = rows[other]
                    if what.earlier:
                        if doc < first[1]:
                            rows[other], row = row, first
                        if row[1] > rows[other][1]:
                            row[4:] = KNOWN, None
                            rows.append(row)
                        # An equal stretch of the same document: both are compared, as neither is earlier.
                        else:
                            rows.append(row)
                    else:
                        if first[4] == ALONE:
                            rows.append([*first[:4], KNOWN, None])
                            first[4] = DEPUTY
                        row[4:] = KNOWN, None
                        rows.append(row)
                k += size > 0
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int8(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return fetch


def _settled(what: Passages):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        known = table["state"].to_numpy() == KNOWN
        done = table.filter(pa.array(known)).select(["doc_id", "at", "n"])
        rest = table.filter(pa.array(~known))
        row, start, n = what.settle(rest, what)
        found = pa.table({"doc_id": rest["doc_id"].to_numpy()[row], "at": (rest["at"].to_numpy()[row] + start).astype(np.int32), "n": n.astype(np.int32)})
        for part in (done, found):
            yield from part.combine_chunks().to_batches(50_000)

    return settle


def one_per_id(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with rows of one doc_id reduced to the one of smallest text.

    A null text counts as empty; a row without doc_id is left out.
    """
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Only ids are read here; texts are grouped where an id comes twice at all.
    if documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return rows
    return rows.groupBy("doc_id").agg(F.min("text").alias("text"))


def ids_are_unique(documents: DataFrame) -> bool:
    """Whether every row has a doc_id of its own."""
    return documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL").isEmpty()


def without_rejected(documents: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``documents`` but those whose doc_id is in what ``rejected`` makes of them; their columns are kept.

    Where ids repeat or are missing, ``rejected`` sees the row's place by (doc_id, text) as
    doc_id, missing ids last, so every row is judged by its own text.
    """
    columns = documents.columns
    # A name may hold dots and quotes of its own.
    quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in columns}
    if ids_are_unique(documents):
        return documents.join(rejected(documents).select("doc_id").distinct(), "doc_id", "left_anti").select(*quoted.values())
    rest = [quoted[c] for c in columns if c != "doc_id"]
    placed = documents.orderBy(F.col("doc_id").asc_nulls_last(), "text").select(*rest, F.col("doc_id").alias("_given_id"), F.monotonically_increasing_id().alias("doc_id"))
    placed = written_table(placed, "placed-documents")
    kept = placed.join(rejected(placed).select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.select(*[F.col("_given_id").alias(c) if c == "doc_id" else quoted[c] for c in columns])


def repeated_windows(rows: DataFrame, what: Passages) -> DataFrame:
    """(doc_id, at, n): runs of windows, by their first symbol, that repeat; ``rows`` holds unique doc_id and text."""
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Rows already known to repeat need not meet; they spread evenly.
    apart = lambda state: F.when(state == KNOWN, F.xxhash64("doc_id")).otherwise(F.col("key"))
    named = rows.mapInArrow(_named(what), "key long, doc_id long, place long")
    shared = named.repartition(parts, apart(F.col("place").bitwiseAND(F.lit(3)))).mapInArrow(_shared, "doc_id long, at int")
    listed = shared.groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    fetched = rows.join(listed, "doc_id").select("doc_id", "text", "places").mapInArrow(_fetched(what), "key long, doc_id long, at int, n int, state byte, body binary")
    return fetched.repartition(parts, apart(F.col("state"))).mapInArrow(_settled(what), "doc_id long, at int, n int")


def _kept(what: Passages):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("windows").to_pylist(), strict=True):
                symbols = what.split(text)
                pieces, at, spans = [], 0, 0
                for w in sorted(found or (), key=lambda w: w["at"]):
                    if w["at"] > at or not spans:
                        pieces.append(symbols[at : w["at"]])
                        spans += 1
                    at = max(at, w["at"] + w["n"] + what.window - 1)
                pieces.append(symbols[at:])
                kept = what.glue.join(p if isinstance(p, bytes) else what.glue.join(p) for p in pieces if p)
                out.append((len(symbols), len(symbols) - sum(map(len, pieces)), spans, kept))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_symbols", "n_removed", "n_spans", "kept"])

    return keep


def without_repeats(documents: DataFrame, what: Passages) -> DataFrame:
    """(doc_id, n_symbols, n_removed, n_spans, kept) after dropping all that repeated passages cover; kept as UTF-8 bytes."""
    rows = one_per_id(documents)
    found = repeated_windows(rows, what).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("windows"))
    return (rows.join(found, "doc_id", "left").select("doc_id", "text", "windows")
            .mapInArrow(_kept(what), "doc_id long, n_symbols long, n_removed long, n_spans long, kept binary"))
