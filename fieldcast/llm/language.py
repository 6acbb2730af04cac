"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives every byte a probability
per language, and a document the mean over its bytes.  It is trained in numpy by
backpropagation through time on a bounded sample of labelled texts and applied to whole
texts inside Spark tasks, where windows of all texts in a batch advance together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import slices

HIDDEN = 8
#: Bytes that the network reads from a fresh state; longer texts are read in several windows.
WINDOW = 128
LANES = 2048


def _pass(inputs: np.ndarray, table: np.ndarray, recur: np.ndarray, order: range, keep: bool = False):
    """Hidden states (steps, hidden, lanes) of one direction; with keep, also what its gradient needs."""
    steps, lanes = inputs.shape
    n = recur.shape[1]
    states = np.empty((steps, n, lanes), dtype=np.float32)
    held = np.zeros((n, lanes), dtype=np.float32)
    gates, fed = np.empty((3 * n, lanes), dtype=np.float32), np.empty((3 * n, lanes), dtype=np.float32)
    kept = []
    for t in order:
        np.take(table, inputs[t], axis=1, out=fed, mode="clip")
        np.matmul(recur, held, out=gates)
        both = fed[: 2 * n]
        both += gates[: 2 * n]
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        update, reset, back = both[:n], both[n:], gates[2 * n :]
        new = fed[2 * n :]
        if keep:
            kept.append((t, held, update.copy(), reset.copy(), back.copy()))
        back *= reset
        new += back
        np.tanh(new, out=new)
        if keep:
            kept[-1] += (new.copy(),)
        held = np.subtract(held, new, out=states[t])
        held *= update
        held += new
    return (states, kept) if keep else states


def _gradient(inputs: np.ndarray, recur: np.ndarray, kept: list, into: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: gradients of the input table and the recurrent weights."""
    n = recur.shape[1]
    table, weights = np.zeros((256, 3 * n), dtype=np.float32), np.zeros_like(recur)
    later = np.zeros_like(into[0])
    for t, held, update, reset, back, new in reversed(kept):
        d = into[t] + later
        d_new = d * (1 - update) * (1 - new * new)
        # The gates are (1 + tanh(a)) / 2, so their slope in a is 2 * g * (1 - g).
        d_update = d * (held - new) * 2 * update * (1 - update)
        d_reset = d_new * back * 2 * reset * (1 - reset)
        d_fed = np.concatenate([d_update, d_reset, d_new])
        d_gates = np.concatenate([d_update, d_reset, d_new * reset])
        np.add.at(table, inputs[t], d_fed.T)
        weights += d_gates @ held.T
        later = d * update + recur.T @ d_gates
    return table.T, weights


def _positions(states: tuple[np.ndarray, np.ndarray], out: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probability of each language at every position: (steps, languages, lanes)."""
    n = states[0].shape[1]
    scores = np.matmul(out[:, :n], states[0])
    scores += np.matmul(out[:, n:], states[1])
    scores += bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def train(texts: list[bytes], labels: np.ndarray, n_labels: int, steps: int = 160, batch: int = 256, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the network with Adam on windows of the texts; a text shorter than a window is padded with zero bytes."""
    rng = np.random.default_rng(seed)
    small = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    model = {"table_f": small(3 * HIDDEN, 256), "table_b": small(3 * HIDDEN, 256), "recur_f": small(3 * HIDDEN, HIDDEN), "recur_b": small(3 * HIDDEN, HIDDEN),
             "out": small(n_labels, 2 * HIDDEN), "bias": np.zeros(n_labels, np.float32)}
    first = {k: np.zeros_like(v) for k, v in model.items()}
    second = {k: np.zeros_like(v) for k, v in model.items()}
    length = WINDOW // 2
    groups = [np.flatnonzero(labels == k) for k in range(n_labels)]
    for step in range(1, steps + 1):
        # Every language has the same part of a batch.
        picked = np.concatenate([rng.choice(g, batch // n_labels + 1) for g in groups])
        windows = []
        for k in picked:
            start = int(rng.integers(0, max(len(texts[k]) - length, 0) + 1))
            windows.append(texts[k][start : start + length].ljust(length, b"\0"))
        inputs = np.ascontiguousarray(np.frombuffer(b"".join(windows), np.uint8).reshape(-1, length).T)
        real = (inputs > 0).astype(np.float32)
        ahead, kept_f = _pass(inputs, model["table_f"], model["recur_f"], range(length), keep=True)
        behind, kept_b = _pass(inputs, model["table_b"], model["recur_b"], range(length - 1, -1, -1), keep=True)
        error = _positions((ahead, behind), model["out"], model["bias"])
        error[:, labels[picked], np.arange(len(picked))] -= 1
        error *= real[:, None, :] / real.sum()
        both = np.concatenate([ahead, behind], axis=1)
        into = np.matmul(model["out"].T, error)
        slopes = {"out": np.einsum("tlb,thb->lh", error, both), "bias": error.sum(axis=(0, 2))}
        slopes["table_f"], slopes["recur_f"] = _gradient(inputs, model["recur_f"], kept_f, into[:, :HIDDEN])
        slopes["table_b"], slopes["recur_b"] = _gradient(inputs, model["recur_b"], kept_b, into[:, HIDDEN:])
        rate = 0.03 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for k, g in slopes.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            model[k] -= (rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return model


def probabilities(data: np.ndarray, offsets: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Mean probability of each language over all bytes of every row; empty rows have zeros."""
    sizes = np.diff(offsets)
    per_row = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), per_row)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    start = offsets[row] + nth * WINDOW
    length = np.minimum(offsets[row + 1] - start, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    total = np.zeros((len(sizes), len(model["bias"])))
    for k in range(0, len(row), LANES):
        a, n = start[k : k + LANES], length[k : k + LANES]
        steps = np.arange(WINDOW)[:, None]
        real = steps < n
        inputs = padded[a + steps] * real
        states = _pass(inputs, model["table_f"], model["recur_f"], range(WINDOW)), _pass(inputs, model["table_b"], model["recur_b"], range(WINDOW - 1, -1, -1))
        found = np.einsum("tlb,tb->bl", _positions(states, model["out"], model["bias"]), real.astype(np.float32))
        np.add.at(total, row[k : k + LANES], found)
    return total / np.maximum(sizes, 1)[:, None]


def learned_languages(labelled: DataFrame, per_language: int = 400, seed: int = 0, piece: int = 1000) -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages and network learned from (doc_id, text, lang).

    ``per_language`` bounds the texts taken of each language (the first by a hash of
    doc_id), and ``piece`` characters from a hashed place bound what is taken of each.  Rows
    with a null text or language, or without a letter, teach nothing; without any others
    no language is learned.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    h = F.xxhash64(F.lit(seed), "doc_id")
    start = F.pmod(h, F.greatest(F.char_length("text") - piece, F.lit(1))).cast("int") + 1
    pieces = usable.select("lang", h.alias("h"), F.substring("text", start, F.lit(piece)).alias("piece"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("h", "piece"))
    sample = pieces.withColumn("nth", nth).where(F.col("nth") <= per_language).toPandas().sort_values(["lang", "nth"])
    if not len(sample):
        return [], {}
    languages = sorted(sample["lang"].unique())
    labels = sample["lang"].map(languages.index).to_numpy()
    return languages, train([p.encode() for p in sample["piece"]], labels, len(languages), seed=seed)


def has_letter(text: Column) -> Column:
    """True where the text holds a letter of any alphabet; never null."""
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def identify(documents: DataFrame, languages: list[str], model: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) from whole texts; ``und`` with score 0 for null texts and those without a letter.

    Without a learned language every text is ``und``.
    Needs doc_id and text; other columns are ignored; repeated rows are judged each; an
    empty table gives no rows.
    """
    if not languages:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([probabilities(data, offsets, model) for _, data, offsets in slices(batch.column("text"))] or [np.zeros((0, len(languages)))])
            best = found.argmax(axis=1) if len(found) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("letters"), pa.array(np.array(languages, dtype=object)[best], pa.string()), pa.array(np.clip(found.max(axis=1), 0, 1) if len(found) else [], pa.float64())],
                                             ["doc_id", "letters", "lang", "p"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), has_letter(F.col("text")).alias("letters"), F.col("text").cast("string").alias("text"))
    out = rows.mapInArrow(read, "doc_id long, letters boolean, lang string, p double")
    return out.select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), F.col("p")).otherwise(0.0).alias("score"))
