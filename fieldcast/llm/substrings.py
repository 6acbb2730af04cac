"""Removing passages of words that an earlier document already holds, found with suffix automata.

Each shard of the corpus builds automata over the stretches of text it is a reference for.
Stretches stream through them in the order of their documents: the automaton says how many
of the last words occur in an earlier document (matching statistics), and a passage is
repeated where that reaches its length.  Then the stretch joins the reference.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .repeats import Passages, without_repeats
from .words import word_hashes


class SuffixAutomaton:
    """All runs of symbols of the texts added so far."""

    def __init__(self):
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, text: list) -> None:
        steps, link, length = self.steps, self.link, self.length
        last = 0
        for symbol in text:
            if symbol in steps[last]:
                # Another text already led here.
                q = steps[last][symbol]
                last = q if length[q] == length[last] + 1 else self._clone(last, symbol, q)
                continue
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and symbol not in steps[p]:
                steps[p][symbol] = new
                p = link[p]
            if p >= 0:
                q = steps[p][symbol]
                link[new] = q if length[q] == length[p] + 1 else self._clone(p, symbol, q)
            last = new

    def _clone(self, p: int, symbol, q: int) -> int:
        steps, link, length = self.steps, self.link, self.length
        copy = len(steps)
        steps.append(dict(steps[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = copy
        while p >= 0 and steps[p].get(symbol) == q:
            steps[p][symbol] = copy
            p = link[p]
        return copy

    def matches(self, text: list) -> list[int]:
        """For each position of ``text``, how many symbols up to there occur in a row in the texts added."""
        steps, link, length = self.steps, self.link, self.length
        state, n, out = 0, 0, []
        for symbol in text:
            while state and symbol not in steps[state]:
                state = link[state]
                n = length[state]
            if symbol in steps[state]:
                state = steps[state][symbol]
                n += 1
            out.append(n)
        return out


def earlier_passages(shard: pa.Table, what: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first window, number of windows) of the shard's stretches that an earlier document repeats."""
    groups = defaultdict(list)
    for k, (key, doc) in enumerate(zip(shard["key"].to_pylist(), shard["doc_id"].to_pylist(), strict=True)):
        groups[key].append((doc, k))
    bodies = shard["body"].combine_chunks()
    found = []
    for members in groups.values():
        members.sort()
        if members[0][0] == members[-1][0]:
            continue
        automaton, held, current = SuffixAutomaton(), set(), None
        waiting, added = [], []
        for doc, k in members:
            if doc != current:
                # What one document holds is no reference for itself.
                added += [body for body in waiting if body not in held]
                held.update(waiting)
                waiting, current = [], doc
            body = bodies[k].as_py()
            waiting.append(body)
            if body in held:
                found.append((k, 0, body.count(b" ") + 2 - what.window))
            elif held:
                for other in added:
                    automaton.add(other.split())
                added = []
                ends = [e for e, n in enumerate(automaton.matches(body.split())) if n >= what.window]
                found += [(k, e + 1 - what.window, 1) for e in ends]
    row, start, n = np.array(found, dtype=np.int64).reshape(-1, 3).T
    return row, start, n


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(data, offsets)


def without_earlier_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Each text without the words of any ``window`` consecutive words that also start in a document of smaller id.

    Returns (doc_id, n_words, n_removed, kept), kept words joined by one space;
    passages are judged on the input, not on what is left.  Words are runs of
    characters other than space and the ASCII controls tab to carriage return, taken
    unchanged.  Other columns are ignored.  A null, empty or blank text has no words; of
    rows with one doc_id the smallest text counts; an empty table gives no rows.
    """
    what = Passages(window, min(5, window), _words, bytes.split, b" ", True, earlier_passages)
    out = without_repeats(documents, what)
    return out.selectExpr("doc_id", "n_symbols AS n_words", "n_removed", "CAST(kept AS STRING) AS kept")
