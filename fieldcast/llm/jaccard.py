"""Exact joins of texts by the Jaccard similarity of their word shingles, as T-occurrence searches.

Two texts with similarity t share so many shingles that they share one among the first
(1 - t) of each, in any common order.  Taking frequent shingles last keeps the long
inverted lists out of the search:

1. a survey of all texts finds the frequent shingles and texts with equal sets;
2. each set posts its first shingles; those nobody else posts are dropped;
3. every list has a leader, its smallest set, and each member is compared with the leader
   it meets most, then with the others it meets often enough and is not yet joined to, so
   a large group of near copies needs about one comparison a member;
4. the links found so far form components; each set is compared with the closest one, by
   sketches, that it meets outside its component, as long as most of these pairs are similar;
5. only sets of different components that still meet in a list are then all compared with
   each other, so no link between different texts is lost.  Each list is searched inside
   one task, by sketches that bound how far two sets differ, so a passage that many texts
   share does not turn into a table of all their pairs.

How often two sets meet bounds their overlap, which rules most pairs out without their
texts.  The others are compared in full by a DivideSkip search: short lists are merged
with a heap, the longest are only probed for what the merge found.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written_table
from .components import components
from .repeats import one_per_id
from .words import mix, slices, window_hashes, word_hashes

SHINGLE = 5
#: Shingles in a larger share of texts count as frequent; with 600 shingles a text there are 3 million of them at most.
FREQUENT = 1 / 5000
#: Shingles that a task holds before it counts which of them are frequent.
SEEN_AT_ONCE = 6_000_000
#: Rows of groups up to this number are sent to every executor to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 500_000
#: Texts on either side of a group that are compared in one go.
BLOCK = 400
#: Members of a list that are compared with each other in one go; longer lists are split into blocks.
LIST_BLOCK = 4000
#: Meetings of two sets that a task holds before it counts them.
MET_AT_ONCE = 2_000_000
#: 64-bit words of a set's sketch.
SKETCH = 16
_RARE = np.uint64(1) << np.uint64(62)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle) of the distinct shingles of every row, sorted; A-Z count as a-z."""
    words, bounds = word_hashes(data, offsets, lower=True)
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    hashes = window_hashes(words, SHINGLE)
    whole = row[: len(hashes)] == row[len(row) - len(hashes) :]
    rows, found = [row[: len(hashes)][whole]], [hashes[whole]]
    for n in range(1, SHINGLE):
        # A text of fewer words is one shingle.
        short = np.flatnonzero(sizes == n)
        rows.append(short)
        found.append(mix(window_hashes(words, n)[bounds[short]] + np.uint64(n)) if len(short) else np.zeros(0, np.uint64))
    row, hashes = np.concatenate(rows), np.concatenate(found) >> np.uint64(2)
    order = np.argsort(hashes)
    order = order[np.argsort(row[order], kind="stable")]
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def set_names(row: np.ndarray, hashes: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row its number of shingles and a 64-bit name of the set; equal sets have equal names."""
    sizes = np.bincount(row, minlength=n_rows)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sizes, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def set_sketches(row: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row a sketch of its set: every shingle flips one bit.

    Two sketches differ in at most as many bits as there are shingles in only one of the sets.
    """
    bit = hashes % np.uint64(64 * SKETCH)
    out = np.zeros(n_rows * SKETCH, dtype=np.uint64)
    np.bitwise_xor.at(out, row * SKETCH + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return out.reshape(n_rows, SKETCH)


def _surveyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n_docs = [], 0
    names = ["doc_id", "name", "n", "times", "sketch"]
    for batch in batches:
        for first, data, offsets in slices(batch.column("text")):
            row, hashes = shingle_sets(data, offsets)
            sizes, name = set_names(row, hashes, len(offsets) - 1)
            sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * SKETCH), len(sizes), [None, pa.py_buffer(set_sketches(row, hashes, len(sizes)))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(sizes)), pa.array(name), pa.array(sizes.astype(np.int32)), pa.nulls(len(sizes), pa.int32()), sketch.cast(pa.binary())], names)
            seen.append(hashes)
            n_docs += len(sizes)
            if sum(map(len, seen)) > SEEN_AT_ONCE:
                yield _frequent(seen, n_docs, names)
                seen, n_docs = [], 0
    if seen:
        yield _frequent(seen, n_docs, names)


def _frequent(seen: list[np.ndarray], n_docs: int, names: list[str]) -> pa.RecordBatch:
    # A shingle frequent overall is as frequent in some part; fewer than four say nothing yet.
    found = []
    # Counting takes several times the memory of what is counted, so an eighth of all hashes, by their highest bits, is counted at a time.
    for part in range(8):
        shingle, times = np.unique(np.concatenate([x[x >> np.uint64(59) == part] for x in seen]), return_counts=True)
        many = times >= max(4, FREQUENT * n_docs)
        found.append((shingle[many], times[many]))
    shingle, times = map(np.concatenate, zip(*found, strict=True))
    n = len(shingle)
    return pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.array(shingle.view(np.int64)), pa.nulls(n, pa.int32()), pa.array(times.astype(np.int32)), pa.nulls(n, pa.binary())], names)


def first_shingles(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's first shingles must hold one of any similar set's: n - ceil(percent * n / 100) + 1."""
    return n - (n * percent + 99) // 100 + 1


def _posted(frequent: np.ndarray, percent: int):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for _, data, offsets in slices(batch.column("text")):
                row, hashes = shingle_sets(data, offsets)
                sizes, name = set_names(row, hashes, len(offsets) - 1)
                # Equal sets of a batch post once.
                fresh = np.array([n > 0 and x not in seen and not seen.add(x) for x, n in zip(name.tolist(), sizes.tolist(), strict=True)], dtype=bool)
                keep = fresh[row]
                row, hashes = row[keep], hashes[keep]
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    hashes = np.where(frequent[at] == hashes, hashes | _RARE, hashes)
                order = np.argsort(hashes)
                order = order[np.argsort(row[order], kind="stable")]
                row, hashes = row[order], hashes[order]
                sizes = sizes * fresh
                rank = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
                posted = first_shingles(sizes, percent)[row]
                keep = rank < posted
                # The size of the set, negative with its last posted shingle.
                n = np.where(rank == posted - 1, -sizes[row], sizes[row])[keep].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[keep].view(np.int64)), pa.array(name[row[keep]]), pa.array(n)], ["shingle", "name", "n"])

    return post


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inverted lists of at least two sets, each member with the list's leader; and the last posted shingle of every set."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    shingle, name, n = (table[c].to_numpy() for c in ("shingle", "name", "n"))
    order = np.lexsort((name, shingle))
    shingle, name, n = shingle[order], name[order], n[order]
    new = np.ones(len(name), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1])
    shingle, name, n = shingle[new], name[new], n[new]
    begins = np.ones(len(name), dtype=bool)
    begins[1:] = shingle[1:] != shingle[:-1]
    sizes = np.diff(np.append(np.flatnonzero(begins), len(name)))
    size, leader, leader_n = np.repeat(sizes, sizes), np.repeat(name[begins], sizes), np.repeat(np.abs(n[begins]), sizes)
    keep = (size > 1) | (n < 0)
    out = pa.table({"shingle": shingle[keep], "name": name[keep], "n": np.abs(n[keep]), "final": n[keep] < 0, "leader": leader[keep], "leader_n": leader_n[keep], "size": size[keep].astype(np.int32)})
    yield from out.to_batches(50_000)


def _near(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Names and sizes of the sets in some lists, and the pairs that meet in one and may be similar by their sketches.

    Pairs are of different components and come as places (x, y) among the names, x below y,
    with the share of both sets in which their sketches differ; once for each list.
    """
    shingle, low, high, n = (table[c].to_numpy() for c in ("shingle", "low", "high", "n"))
    order = np.lexsort((n, high, low, shingle))
    shingle, low, high, n = shingle[order], low[order], high[order], n[order].astype(np.int64)
    name, component, block = (table[c].to_numpy()[order] for c in ("name", "component", "block"))
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, SKETCH)[order]
    last = np.ones(len(n), dtype=bool)
    last[:-1] = (shingle[1:] != shingle[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    ends = np.flatnonzero(last) + 1
    end = np.repeat(ends, np.diff(ends, prepend=0))
    names, first, place = np.unique(name, return_index=True, return_inverse=True)

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # Compare every member with the next one of its list, then with the one after that, and so on.
        # Lists ascend by size, so a member is through once the other set is too large.
        x, step = np.arange(len(n)), 0
        while len(x):
            step += 1
            x = x[x + step < end[x]]
            x = x[n[x] * 100 >= n[x + step] * percent]
            y = x + step
            new = (component[x] != component[y]) & ((low[x] == high[x]) | (block[x] != block[y]))
            a, b = x[new], y[new]
            apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
            total = n[a] + n[b]
            # The overlap is at most (total - apart) / 2.
            near = (100 + percent) * (total - apart) >= 2 * percent * total
            a, b = place[a[near]], place[b[near]]
            if len(a):
                yield np.minimum(a, b), np.maximum(a, b), apart[near] / total[near]

    return names, n[first].astype(np.int32), pairs()


def _closest(percent: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every set (x) the one (y) of another component that its sketch is closest to, among those it meets here."""
        held = list(batches)
        if not held:
            return
        names, _, pairs = _near(pa.Table.from_batches(held), percent)
        least, partner = np.full(len(names), np.inf), np.full(len(names), -1)
        for a, b, apart in pairs:
            for x, y in ((a, b), (b, a)):
                np.minimum.at(least, x, apart)
                best = least[x] == apart
                partner[x[best]] = y[best]
        x = np.flatnonzero(partner >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(names[x]), pa.array(names[partner[x]]), pa.array(least[x])], ["x", "y", "apart"])

    return choose


def _met(percent: int):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of sets (x, y) from different components that may be similar, and in how many of the lists here they meet."""
        held = list(batches)
        if not held:
            return
        names, sizes, pairs = _near(pa.Table.from_batches(held), percent)

        def counted(found: list[np.ndarray]) -> pa.RecordBatch:
            pair, times = np.unique(np.concatenate(found), return_counts=True)
            x, y = pair // len(names), pair % len(names)
            return pa.RecordBatch.from_arrays([*map(pa.array, (names[x], names[y], sizes[x], sizes[y], times.astype(np.int32)))], ["x", "y", "nx", "ny", "times"])

        found: list[np.ndarray] = []
        for x, y, _ in pairs:
            found.append(x * len(names) + y)
            if sum(map(len, found)) > MET_AT_ONCE:
                yield counted(found)
                found = []
        if found:
            yield counted(found)

    return meet


def divide_skip(query: list[int], lists: dict[int, list[int]], least: int) -> dict[int, int]:
    """How many of the query's inverted lists hold each id, for all ids in at least ``least`` of them.

    The longest lists, up to least - 1, are set aside: an id in ``least`` lists is in some
    of the others, so those are merged with a heap and the long ones probed by bisection.
    """
    found = sorted((lists[q] for q in query if q in lists), key=len, reverse=True)
    aside = min(least - 1, len(found))
    # Merging costs a step an entry, probing one a candidate and list; short lists are cheaper to merge.
    while aside and len(found[aside - 1]) <= 2:
        aside -= 1
    long, short = found[:aside], found[aside:]
    out = {}
    for member, same in groupby(heapq.merge(*short)):
        n = sum(1 for _ in same)
        if n + aside < least:
            continue
        for k, entries in enumerate(long):
            at = bisect_left(entries, member)
            n += at < len(entries) and entries[at] == member
            if n + aside - k - 1 < least:
                break
        if n >= least:
            out[member] = n
    return out


def _compared(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        sets: list[list[int]] = []
        for _, data, offsets in slices(table["text"].combine_chunks()):
            row, hashes = shingle_sets(data, offsets)
            sizes = np.bincount(row, minlength=len(offsets) - 1)
            sets += [x.tolist() for x in np.split(hashes, np.cumsum(sizes)[:-1])]
        groups, ids, asked = (table[c].to_pylist() for c in ("group", "doc_id", "partners"))
        place = {key: k for k, key in enumerate(zip(groups, ids, strict=True))}
        out: list[tuple[int, int]] = []
        for group, a, query, partners in zip(groups, ids, sets, asked, strict=True):
            if not partners:
                continue
            lists, wanted = defaultdict(list), set(query)
            members = sorted(place[group, b] for b in partners)
            for k in members:
                for shingle in wanted.intersection(sets[k]):
                    lists[shingle].append(k)
            # overlap >= percent / 100 * union, with union = both sizes - overlap
            needs = {k: -(-percent * (len(query) + len(sets[k])) // (100 + percent)) for k in members}
            overlaps = divide_skip(query, lists, max(1, min(needs.values())))
            out += [(a, ids[k]) for k, n in overlaps.items() if n >= needs[k]]
        a, b = zip(*out, strict=True) if out else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def similar(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of doc_ids whose texts reach the similarity, compared in full.

    Pairs that hang together are compared in one group, so a text travels there once
    however many partners it has.  Large groups are split into blocks on both sides.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    pairs = written_table(pairs, "shingle-pairs")
    groups = components(pairs)
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = pairs.join(groups.withColumnRenamed("node", "a"), "a").join(sizes, "component")
    group = F.xxhash64("component", F.pmod(F.xxhash64("a"), "blocks"), F.pmod(F.xxhash64("b"), "blocks"))
    placed = placed.select(group.alias("group"), "a", "b")
    sides = placed.select("group", F.col("a").alias("doc_id"), F.col("b").alias("partner")).unionByName(placed.select("group", F.col("b").alias("doc_id"), F.lit(None).cast("long").alias("partner")))
    listed = written_table(sides.groupBy("group", "doc_id").agg(F.collect_list("partner").alias("partners")), "shingle-groups")
    small = listed.count() <= BROADCAST_IDS
    texts = rows.join(F.broadcast(listed) if small else listed, "doc_id")
    return texts.select("group", "doc_id", "partners", "text").repartition(parts, "group").mapInArrow(_compared(percent), "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked, directly or through others, by similar shingle sets.

    Two documents link when 100 * shared shingles >= percent * all shingles of both.  A
    shingle is five words in a row, A-Z read as a-z; a shorter text is one shingle.  The
    component is its smallest doc_id.  Needs doc_id and text; other columns are ignored.
    Null, empty and blank texts have no shingles and link with nothing; of rows with one
    doc_id the smallest text counts; an empty table gives no rows.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = one_per_id(documents)
    survey = written_table(rows.mapInArrow(_surveyed, "doc_id long, name long, n int, times int, sketch binary"), "shingle-survey")
    docs = survey.where("doc_id IS NOT NULL").select("doc_id", "name", "n", "sketch")
    count = docs.count()
    often = survey.where("doc_id IS NULL").groupBy("name").agg(F.sum("times").alias("times")).where(F.col("times") >= max(30, FREQUENT * count))
    frequent = np.sort(often.select("name").toPandas()["name"].to_numpy(dtype=np.int64)).view(np.uint64)
    lists = written_table(rows.mapInArrow(_posted(frequent, percent), "shingle long, name long, n int").repartition(parts, "shingle")
                          .mapInArrow(_listed, "shingle long, name long, n int, final boolean, leader long, leader_n int, size int"), "shingle-lists")
    shared = lists.where("size > 1")
    last = lists.where("final").groupBy("name").agg(F.max("shingle").alias("last"))
    sets = written_table(docs.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("doc_id")).join(last, "name"), "shingle-set-names")

    def enough(known: Column, other: Column) -> Column:
        """Whether sets of these sizes can be similar if, of the posted shingles of the known one, only ``met`` are shared."""
        apart = known - F.floor((known * percent + 99) / 100) + 1 - F.col("met")
        return (known - apart) * 100 >= (other + apart) * percent

    def possible(met: DataFrame) -> DataFrame:
        """Pairs of doc_ids (a, b), and how often they meet, of the sets (x, y) that can still be similar.

        ``met`` says in how many lists (``times``) two sets meet, in one row or several, with their sizes nx and ny.
        """
        pairs = met.groupBy("x", "y").agg(F.sum("times").alias("met"), F.max("nx").cast("long").alias("nx"), F.max("ny").cast("long").alias("ny"))
        nx, ny = F.col("nx"), F.col("ny")
        pairs = pairs.where((F.least(nx, ny) * 100 >= F.greatest(nx, ny) * percent) & (enough(nx, ny) | enough(ny, nx)))
        side = lambda c, doc_id: sets.select(F.col("name").alias(c), F.col("last").alias(f"last_{c}"), F.col("doc_id").alias(doc_id))
        pairs = pairs.join(side("x", "a"), "x").join(side("y", "b"), "y")
        # Up to the smaller of the last posted shingles both sets are known: what did not meet there is not shared.
        return pairs.where(F.when(F.col("last_x") <= F.col("last_y"), enough(nx, ny)).otherwise(enough(ny, nx))).select("a", "b", "met")

    def labelled(table: DataFrame, doc_id: str, label: str) -> DataFrame:
        """The table with the component that the document has so far, its own id if it has no link."""
        found = joined.select(F.col("node").alias(doc_id), F.col("component").alias(label))
        return table.join(found, doc_id, "left").withColumn(label, F.coalesce(label, doc_id))

    led = written_table(possible(shared.where("name <> leader").select(F.col("leader").alias("x"), F.col("name").alias("y"), F.col("leader_n").alias("nx"), F.col("n").alias("ny"), F.lit(1).alias("times"))), "shingle-led")
    nearest = led.groupBy("b").agg(F.max_by("a", F.struct("met", "a")).alias("a")).select("a", "b")
    links = written_table(similar(nearest, rows, percent), "shingle-links")
    joined = components(links)
    others = labelled(labelled(led, "a", "ca"), "b", "cb").where("ca <> cb").select("a", "b")
    links = links.unionByName(written_table(similar(others, rows, percent), "shingle-links"))
    joined = components(links)

    def unsettled() -> DataFrame:
        """The lists whose members are not all in one component, with the members' components and sketches."""
        placed = labelled(shared.select("shingle", "name", "n", "size").join(sets.select("name", "doc_id"), "name"), "doc_id", "component")
        split = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("shingle")
        # Every two blocks of a long list meet in one place, and so does each block with itself.
        blocks = F.ceil(F.col("size") / LIST_BLOCK).cast("int")
        dealt = (placed.join(split, "shingle").withColumn("block", F.pmod(F.xxhash64("name"), blocks).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .join(docs.select("doc_id", "sketch"), "doc_id")
                 .select("shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "name", "n", "component", "sketch"))
        return dealt.repartition(parts, "shingle", "low", "high")

    doc_id = lambda c, out: sets.select(F.col("name").alias(c), F.col("doc_id").alias(out))
    compared, linked = 0, 0
    while 2 * linked >= compared:
        # One partner a set: groups of near copies grow together before all their pairs would be compared.
        near = unsettled().mapInArrow(_closest(percent), "x long, y long, apart double").groupBy("x").agg(F.min_by("y", F.struct("apart", "y")).alias("y"))
        near = near.join(doc_id("x", "a"), "x").join(doc_id("y", "b"), "y").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        near = written_table(near.distinct(), "shingle-nearest")
        compared = near.count()
        if not compared:
            break
        found = written_table(similar(near, rows, percent), "shingle-links")
        linked = found.count()
        links = links.unionByName(found)
        joined = components(links)
    met = unsettled().mapInArrow(_met(percent), "x long, y long, nx int, ny int, times int")
    more = similar(possible(met).select("a", "b"), rows, percent)
    found = components(links.unionByName(more))
    # Documents with equal sets share their set's component.
    by_name = sets.select("name", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("name", F.coalesce("component", "doc_id").alias("component"))
    return (docs.join(by_name, "name", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))
