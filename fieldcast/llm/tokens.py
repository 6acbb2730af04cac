"""Token ids and exact token counts of whole texts through a public word-level BPE tokenizer.

The tokenizer drops white space and never merges across it, so over words (runs of bytes
without ASCII white space) it is a deterministic transducer with a single state between
words: each word is a transition that emits a fixed list of ids.  Transitions are compiled
with the tokenizers library when a word is first met and kept in a table until the task ends, up to a
bound; counts and ids come from the same table.  A text may be cut anywhere: each piece becomes a state map (an open head, the
count inside, an open tail), and state maps compose associatively, so a very long text is
counted piece by piece with a scan over their maps.
"""

from __future__ import annotations

import gc
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Transitions, and bytes of words and ids, that a worker remembers; beyond either the table starts afresh.
TRANSITIONS = 600_000
TRANSITION_BYTES = 1 << 26
#: Bytes of a text summarised by one state map.
PIECE_BYTES = 1 << 20
ID_BYTES = 4

#: Marks that close a word and form a run of their own after letters.
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Bytes of ASCII and Latin-1 characters in UTF-8.
_LATIN = bytes(range(0xC4))
_SPACES = b" \t\n\r\x0b\x0c"
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and number the others from 256 on.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS = {b: 256 + k for k, b in enumerate(_UNPRINTED)}


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer's JSON (under 2 MB), read once on the driver; by default word_bpe_49k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Transducer(dict):
    """Word -> the ids its transition emits, as little-endian unsigned 32-bit integers, compiled on demand."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.held = 0
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def words(self, text: bytes) -> list[bytes]:
        """The text's words, in lower case where that changes no token, so that fewer differ.

        Case counts in special strings, and where a letter is composed with a mark of its own.
        """
        low = text.lower()
        plain = not text.translate(None, _LATIN) and not any(s in low for s in self.special)
        return (low if plain else text).split()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > TRANSITIONS or self.held > TRANSITION_BYTES:
            self.release()
        # A closing run of marks is a token run of its own, so words share the transitions of their core and of their marks.
        core = word.rstrip(_MARKS)
        if not core:
            ids = self._merged(word)
        elif core.isalpha():
            ids = self._letters(core.lower(), word)
        else:
            # Latin letters beyond ASCII stay one run of letters and need no composing either.
            text = core.decode()
            if text.isalpha() and not core.translate(None, _LATIN):
                ids = self._letters(text.lower().encode(), word)
            else:
                ids = _ids(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = ids
        self.held += len(word) + len(ids)
        return ids

    def _letters(self, low: bytes, word: bytes) -> bytes:
        """Ids of a word that is the letters ``low``, in any case, and closing marks."""
        ids = self.get(low)
        if ids is None:
            ids = self[low] = self._merged(low)
        marks = word[len(low) :]
        return ids + self[marks] if marks else ids

    def release(self) -> None:
        """Forget all transitions and give their memory back, as the process goes on to other tasks."""
        self.held = 0
        self.clear()
        pa.default_memory_pool().release_unused()

    def _merged(self, core: bytes):
        signs = core.decode() if core.isascii() else core.decode("latin-1").translate(_BYTE_SIGNS)
        return _ids([t.id for t in self.merge(signs)])


@lru_cache(maxsize=1)
def transducer(spec: str) -> Transducer:
    """One transducer per worker process, shared by its tasks."""
    # Encoding makes millions of short-lived lists; looking for cycles among them every few thousand takes a tenth of the time.
    gc.set_threshold(200_000, 20, 20)
    return Transducer(spec)


def state_map(piece: bytes, count: Callable[[list[bytes]], int]) -> tuple[bytes, int | None, bytes]:
    """(open head, tokens of the closed words, open tail) of a piece; the count is None where no space occurs."""
    words = piece.translate(None, _SPACES)
    if len(words) == len(piece):
        return piece, None, b""
    head = b"" if piece[:1] in _SPACES_SET else piece.split(None, 1)[0]
    tail = b"" if piece[-1:] in _SPACES_SET else piece.rsplit(None, 1)[-1]
    return head, count(piece[len(head) : len(piece) - len(tail)].split()), tail


_SPACES_SET = {_SPACES[k : k + 1] for k in range(len(_SPACES))}


def compose(a: tuple, b: tuple, count: Callable[[list[bytes]], int]) -> tuple:
    """The state map of two neighbouring pieces; associative."""
    if a[1] is None and b[1] is None:
        return a[0] + b[0], None, b""
    if a[1] is None:
        return a[0] + b[0], b[1], b[2]
    if b[1] is None:
        return a[0], a[1], a[2] + b[0]
    middle = a[2] + b[0]
    return a[0], a[1] + b[1] + (count([middle]) if middle else 0), b[2]


def count_tokens(text: bytes, table: Transducer, piece_bytes: int = PIECE_BYTES) -> int:
    """Tokens of a whole text, by composing the state maps of its pieces."""

    def count(words: list[bytes]) -> int:
        return sum(map(len, map(table.__getitem__, words))) // ID_BYTES

    maps = (state_map(text[k : k + piece_bytes], count) for k in range(0, len(text), piece_bytes))
    head, inner, tail = reduce(lambda a, b: compose(a, b, count), maps, (b"", None, b""))
    return (inner or 0) + sum(count([w]) for w in (head, tail) if w)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[bytes]]]:
    """(first row, UTF-8 texts) in slices of some MB; null counts as empty."""
    texts = batch.column(column).fill_null("").cast(pa.binary())
    for k in range(0, len(texts), 512):
        yield k, texts.slice(k, 512).to_pylist()


def text_sizes(rows: DataFrame, keys: list[str], tokenizer: str | None = None) -> DataFrame:
    """(keys, n_bytes, n_tokens) of every row's ``text``; a null or empty text has none of either."""
    spec = tokenizer_text(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = transducer(spec)
        known = table.__getitem__
        for batch in batches:
            n_bytes, n_tokens = [], []
            for _, texts in text_slices(batch):
                n_bytes += map(len, texts)
                n_tokens += [sum(map(len, map(known, table.words(t)))) // ID_BYTES if len(t) <= PIECE_BYTES else count_tokens(t, table) for t in texts]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             [*keys, "n_bytes", "n_tokens"])
        table.release()

    rows = rows.select(*keys, F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, StructType([*rows.schema.fields[:-1], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]))


def token_counts(documents: DataFrame, limit: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    Needs doc_id and text; other columns are ignored.  A null or empty text has no bytes
    and no tokens; repeated rows are counted each; an empty table gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return text_sizes(rows, ["doc_id"], tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)


def token_ids(documents: DataFrame, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, is_count): each text's ids as little-endian unsigned 32-bit integers, closed by ``end_id``.

    Rows with ``is_count`` instead hold how often each id, from 0 on, occurs in some of the
    texts, as 64-bit integers, so that the corpus is counted while it is encoded.
    """
    spec = tokenizer_text(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "ids", "is_count"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = transducer(spec)
        known = table.__getitem__
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for first, texts in text_slices(batch):
                ids = [b"".join(map(known, table.words(t))) + end for t in texts]
                found = np.bincount(np.frombuffer(b"".join(ids), dtype="<u4"), minlength=len(total))
                found[: len(total)] += total
                total = found
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(ids)), pa.array(ids, pa.binary()), pa.array([False] * len(ids))], names)
        table.release()
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([total.astype("<i8").tobytes()], pa.binary()), pa.array([True])], names)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, is_count boolean")
