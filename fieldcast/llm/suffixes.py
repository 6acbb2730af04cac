"""Removing byte strings that occur more than once, found by sorting suffixes with bucket-pointer refinement.

The suffixes of a shard start in buckets by their first q bytes.  A bucket is refined by
sorting its suffixes on the bucket of the suffix that starts where the known part ends, so
every round doubles the known part by reusing the buckets of the round before.  Suffixes
alone in their bucket are in place and take no further part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .repeats import DEPUTY, Passages, gram_hashes, without_repeats

#: Bytes that the first buckets go by, and bytes of text sorted together.
FIRST = 50
SORTED_BYTES = 1 << 20


def _buckets(keys: np.ndarray) -> np.ndarray:
    """A number for each key, equal for equal keys only."""
    order = np.argsort(keys)
    held = keys[order]
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.cumsum(np.concatenate([[False], held[1:] != held[:-1]])[: len(keys)])
    return out


def equal_suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """For every position with ``length`` bytes from there on, a bucket; equal buckets hold equal bytes."""
    known = min(FIRST, length)
    bucket = _buckets(gram_hashes(data.astype(np.uint64), known))
    while known < length:
        # The last round overlaps the known part instead of reaching too far.
        step = min(known, length - known)
        reach = len(data) - (known + step) + 1
        alone = np.bincount(bucket) == 1
        crowded = np.flatnonzero(~(alone[bucket[:reach]] | alone[bucket[step : step + reach]]))
        # Suffixes in place keep buckets of their own beyond all refined ones.
        refined = np.arange(reach) + len(crowded)
        refined[crowded] = _buckets((bucket[crowded] << 32) | bucket[crowded + step])
        bucket, known = refined, known + step
    return bucket


def repeated_strings(shard: pa.Table, what: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first window, number of windows) of the shard's strings that start somewhere else too."""
    none = np.zeros(0, np.int64)
    if not len(shard):
        return none, none, none
    n = shard["n"].to_numpy().astype(np.int64)
    deputy = shard["state"].to_numpy() == DEPUTY
    bodies = shard["body"].combine_chunks().dictionary_encode()
    code = bodies.indices.to_numpy()
    # A deputy stands for several equal stretches.
    times = np.bincount(code, weights=1 + deputy)
    whole = np.flatnonzero((times[code] > 1) & ~deputy)
    out = [(whole, np.zeros(len(whole), np.int64), n[whole])]
    # Of equal stretches one is compared; where nobody else brought the anchor, none.
    _, one = np.unique(code, return_index=True)
    key = shard["key"].to_numpy()[one]
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    meets = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    one, key = one[order[meets]], key[order[meets]]
    sizes = np.cumsum(n[one] + what.window - 1)
    # Stretches meet only under their anchor, so a shard is sorted in parts, cut between anchors.
    cuts = np.concatenate([np.flatnonzero(np.diff(key)) + 1, [len(one)]]) if len(one) else none
    parts = np.split(one, cuts[:-1][np.diff(sizes[cuts - 1] // SORTED_BYTES) > 0])
    for part in parts:
        if not len(part):
            continue
        texts = bodies.dictionary.take(pa.array(code[part])).to_pylist()
        bucket = equal_suffixes(np.frombuffer(b"".join(texts), dtype=np.uint8), what.window)
        begin = np.cumsum([0, *map(len, texts[:-1])])
        row = np.repeat(np.arange(len(part)), n[part])
        start = np.arange(len(row)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        held = bucket[begin[row] + start]
        twice = (np.bincount(held, weights=times[code[part]][row])[held] > 1) & (times[code[part]] == 1)[row]
        # Neighbouring windows are reported as one run.
        edge = row[1:] != row[:-1]
        first, last = twice.copy(), twice.copy()
        first[1:] &= ~twice[:-1] | edge
        last[:-1] &= ~twice[1:] | edge
        f, e = np.flatnonzero(first), np.flatnonzero(last)
        out.append((part[row[f]], start[f], e - f + 1))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data.astype(np.uint64), offsets


def _itself(text: bytes) -> bytes:
    return text


def without_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that starts anywhere else, in any document.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept); overlapping strings count, and
    strings are judged on the input, not on what is left.  ``kept`` is binary, as a cut may
    fall inside a character.  ``n_spans`` counts the runs removed.  Other columns are ignored.  A null text counts as empty; of rows with one doc_id the smallest
    text counts; an empty table gives no rows.
    """
    what = Passages(length, min(32, length), _bytes, _itself, b"", False, repeated_strings)
    return without_repeats(documents, what).withColumnRenamed("n_symbols", "n_bytes")
