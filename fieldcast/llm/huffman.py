"""Token ids stored as canonical, length-limited Huffman codes.

One code serves the whole corpus: its lengths come from the global id counts by
package-merge and never exceed ``MAX_BITS``.  Every document is a block of its own with
the bit offset of each ``STRIDE``-th id, so blocks, and the stretches inside one, decode
independently by table look-up.  Blocks are rows of Parquet files that Spark writes in
ascending doc_id order; the code's lengths are a table beside them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import prefix_sums
from ..session import run_folder, written_table
from .tokens import token_ids

MAX_BITS = 16
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of every symbol with a positive count, none above max_bits; 0 for the others."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    level, from_leaf = leaves, [np.ones(len(leaves), dtype=bool)]
    for _ in range(max_bits - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        level = both[order]
        from_leaf.append(order < len(leaves))
    take = 2 * len(leaves) - 2
    for picked in reversed(from_leaf):
        n = int(picked[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: by length, then by symbol."""
    out = np.zeros(len(lengths), dtype=np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    wide = lengths[order].astype(np.int64)
    span = np.uint64(1) << (np.uint64(MAX_BITS) - wide.astype(np.uint64))
    out[order] = (np.cumsum(span) - span) >> (np.uint64(MAX_BITS) - wide.astype(np.uint64))
    return out


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each MAX_BITS-bit look-ahead, the symbol it starts with and that symbol's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    fill = (1 << MAX_BITS) - int(span.sum())
    symbol = np.concatenate([np.repeat(order, span), np.zeros(fill, order.dtype)]).astype(np.uint32)
    return symbol, np.concatenate([np.repeat(lengths[order], span), np.ones(fill, np.uint8)]).astype(np.int64)


def encode(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Payload and checkpoints (bit offset of every STRIDE-th id) of each of several non-empty documents."""
    wide = lengths[ids].astype(np.int64)
    ends = np.cumsum(wide)
    last = np.cumsum(sizes)
    first = last - sizes
    before = (ends - wide)[first]
    words = (ends[last - 1] - before + 31) // 32
    base = np.cumsum(words) - words
    at = ends - wide + np.repeat(base * 32 - before, sizes)
    bits = code[ids] << (64 - (at & 31) - wide).astype(np.uint64)
    at >>= 5
    edges = np.flatnonzero(np.diff(at, prepend=-1))
    out = np.zeros(int(words.sum()) + 1, dtype=np.uint64)
    out[at[edges]] += np.add.reduceat(bits >> np.uint64(32), edges)
    out[at[edges] + 1] += np.add.reduceat(bits & np.uint64(0xFFFFFFFF), edges)
    raw = out.astype(">u4")
    starts = ends - wide
    payload = [raw[b : b + n].tobytes() for b, n in zip(base, words, strict=True)]
    return payload, [(starts[a:z:STRIDE] - o).astype(np.int64) for a, z, o in zip(first, last, before, strict=True)]


def decode(payloads: list[bytes], checkpoints: list[np.ndarray], sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """All ids of several documents, one after another; every checkpoint's stretch advances in step with the others."""
    words = np.frombuffer(b"".join(payloads) + bytes(4 * (MAX_BITS * STRIDE // 32 + 2)), dtype=">u4").astype(np.uint64)
    lanes = np.array([len(c) for c in checkpoints])
    base = np.cumsum([0, *map(len, payloads[:-1])]) * 8
    at = np.concatenate(checkpoints) + np.repeat(base, lanes)
    symbol, wide = table
    # Each word with the next one behind it, so that a look-ahead takes one access.
    words = (words[:-1] << np.uint64(32)) | words[1:]
    out = np.empty((len(at), STRIDE), dtype=np.uint32)
    for k in range(STRIDE):
        ahead = ((words[at >> 5] << (at & 31).view(np.uint64)) >> np.uint64(64 - MAX_BITS)).view(np.int64)
        out[:, k] = symbol[ahead]
        at = np.minimum(at + wide[ahead], (len(words) - 1) * 32)
    left = np.full(len(at), STRIDE)
    left[np.cumsum(lanes) - 1] = sizes - (lanes - 1) * STRIDE
    return out[np.arange(STRIDE) < left[:, None]]


def id_counts(counts: DataFrame) -> DataFrame:
    """How often each token id occurs, (token, n), from partial counts in ``ids``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in batch.column("ids"):
                found = np.frombuffer(part.as_py(), dtype="<i8").copy()
                if len(found) < len(total):
                    total, found = found, total.copy()
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["token", "n"])

    return counts.select("ids").mapInArrow(add, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(documents: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Tokenize every text, append ``end_id`` and write the coded ids to ``path`` in ascending doc_id order.

    Needs doc_id and text; other columns are ignored.  A null or empty text holds the end
    id alone; repeated rows are written each, in an order fixed by their ids; an empty
    table writes no blocks.
    """
    spark = documents.sparkSession
    held = f"{run_folder(spark, 'token-ids')}"
    token_ids(documents, end_id, tokenizer).write.option("compression", "zstd").parquet(held)
    written = spark.read.schema("doc_id long, ids binary, is_count boolean").parquet(held)
    ids = written.where("NOT is_count").select("doc_id", "ids")
    # One row per vocabulary entry: bounded whatever the corpus holds.
    found = id_counts(written.where("is_count")).toPandas()
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["token"]] = found["n"]
    lengths = code_lengths(counts)
    code = codes(lengths)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # The file of each block is known from its doc_id, so Spark need not pack a sample to find even ranges.
    ranks = F.percentile_approx("doc_id", F.lit([k / parts for k in range(1, parts)] or [1.0]), F.lit(20 * parts))
    bounds = np.unique(ids.agg(ranks).first()[0] or [0])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                raw = part.column("ids").to_pylist()
                sizes = np.array([len(x) // 4 for x in raw])
                payload, marks = encode(np.frombuffer(b"".join(raw), dtype="<u4"), sizes, lengths, code)
                # Missing ids come first.
                file = np.searchsorted(bounds, part.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.list_(pa.int64())), pa.array(payload, pa.binary()), pa.array(file)],
                                                 ["doc_id", "n_tokens", "checkpoints", "payload", "file"])

    blocks = ids.mapInArrow(pack, "doc_id long, n_tokens long, checkpoints array<long>, payload binary, file int")
    (blocks.repartitionById(len(bounds) + 1, "file").drop("file").sortWithinPartitions("doc_id", "n_tokens", "payload")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    spark.createDataFrame(pa.table({"token": pa.array(np.arange(len(lengths))), "bits": pa.array(lengths.astype(np.int32))})).coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: (doc_id, n_tokens, ids) with ids as little-endian unsigned 32-bit integers."""
    code = spark.read.parquet(f"{path}/code").toPandas().sort_values("token")
    table = decoding_table(code["bits"].to_numpy().astype(np.uint8))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                sizes = part.column("n_tokens").to_numpy()
                marks = [np.array(x) for x in part.column("checkpoints").to_pylist()]
                ids = decode(part.column("payload").to_pylist(), marks, sizes, table).astype("<u4", copy=False)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_tokens"), pa.array([ids[a:z].tobytes() for a, z in zip(ends - sizes, ends, strict=True)], pa.binary())],
                                                 ["doc_id", "n_tokens", "ids"])

    blocks = spark.read.schema("doc_id long, n_tokens long, checkpoints array<long>, payload binary").parquet(f"{path}/blocks")
    return blocks.mapInArrow(unpack, "doc_id long, n_tokens long, ids binary")


def token_positions(ids: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): where each document's ids start in the corpus, and their checksum."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(x.as_buffer()) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_tokens"), pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"])

    # Written before they are ordered, so that the files are decoded once.
    rows = written_table(ids.mapInArrow(checksum, "doc_id long, n_tokens long, ids_crc32 long"), "token-checksums")
    placed = prefix_sums(rows, ["doc_id", "n_tokens", "ids_crc32"], {"end": F.col("n_tokens")})
    return placed.select("doc_id", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
