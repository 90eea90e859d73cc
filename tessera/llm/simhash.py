"""Near-duplicate documents by 64-bit SimHash fingerprints and a self-join of binary tries.

Two fingerprints with at most three different bits agree in at least five of their
eight bytes.  Each fingerprint therefore goes to 56 tables, one for every choice of
five bytes, and meets those with the same five.  The other three bytes of such a cell
form a binary trie.  Walking down pairs of its nodes, differing bits add up, and a pair
is left as soon as they exceed the budget.

A cell has at most 2**24 distinct fingerprints, whatever the documents are, and no cell
gets more than one of 56 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import stored

SEED = 42
BUDGET = 3
FREE = np.array(list(combinations(range(8), BUDGET)))  # per table, the bytes that may differ
FIXED = np.array([[b for b in range(8) if b not in free] for free in FREE.tolist()])
TRIE_BITS = 8 * BUDGET


def fingerprint(text: str, words: int = 3) -> int:
    """Bit i is set if it is set in more than half of the XXH64 values of the text's shingles, repeated ones included."""
    split = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not split:
        return 0
    joined = b" ".join(split)
    if len(split) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    size = np.fromiter(map(len, split), np.int64, len(split))
    end = np.cumsum(size + 1) - 1
    last = end[words - 1 :].tolist()
    first = (end - size)[: len(last)].tolist()
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(first), 1 << 16):
        shingles = [joined[a:b] for a, b in zip(first[lo : lo + (1 << 16)], last[lo : lo + (1 << 16)])]
        values = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(id, fingerprint) of every document, the fingerprint's bits as a long; NULL texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or "", words) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"id {dict(source.dtypes)['id']}, fingerprint long")


def _dealt(nodes: DataFrame) -> DataFrame:
    """(cell, fingerprint) for every table; a cell's number holds its table and the five bytes its members share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.ascontiguousarray(batch.column("fingerprint").to_numpy())
            octets = value.view(np.uint8).reshape(-1, 8)
            cell = np.zeros((len(value), len(FREE), 8), np.uint8)
            cell[:, :, :5] = octets[:, FIXED]
            cell[:, :, 5] = np.arange(len(FREE))
            yield pa.RecordBatch.from_arrays([pa.array(cell.view("<i8").ravel()), pa.array(np.repeat(value, len(FREE)))], ["cell", "fingerprint"])

    return nodes.select("fingerprint").mapInArrow(run, "cell long, fingerprint long")


class _Sets:
    """Which entries are linked so far, directly or not."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)
        self.run = np.arange(n)  # equal within stretches of entries of one set

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        found = False
        while True:
            x, y = self.root[a], self.root[b]
            new = x != y
            if not new.any():
                break
            found, a, b = True, a[new], b[new]
            np.minimum.at(self.root, np.maximum(x, y)[new], np.minimum(x, y)[new])
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
        if found:
            self.run = np.concatenate(([0], np.cumsum(self.root[1:] != self.root[:-1])))

    def apart(self, pairs: np.ndarray) -> np.ndarray:
        """Whether two nodes, given as ranges of entries, hold entries of different sets."""
        a, a_end, b, b_end = pairs[:4]
        one = (self.run[a] == self.run[a_end - 1]) & (self.run[b] == self.run[b_end - 1])
        return ~(one & (self.root[a] == self.root[b]))


def trie_links(keys: np.ndarray, bits: int, budget: int = BUDGET, at_once: int = 1 << 19) -> np.ndarray:
    """For each entry, the first one that it is linked with, directly or through others.

    ``keys`` are distinct and ascending; the lowest ``bits`` are the path through a trie,
    the others name the trie.  Keys of one trie are linked if at most ``budget`` bits
    differ.  A node is a range of entries.  Pairs of nodes are taken ``at_once``, deepest
    first, which bounds the memory, and pairs whose entries are all linked are left out.
    """
    sets = _Sets(len(keys))
    name = keys >> np.uint64(bits)
    cut = np.flatnonzero(name[1:] != name[:-1]) + 1
    start, end = np.concatenate(([0], cut)), np.concatenate((cut, [len(keys)]))
    roots = np.stack([start, end, start, end, np.zeros(len(start), np.int64)])
    todo = [(bits - 1, roots[:, end - start > 1])]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > at_once:
            todo += [(bit, pairs[:, at_once:]), (bit, pairs[:, :at_once])]
            continue
        pairs = pairs[:, sets.apart(pairs)]
        if not pairs.shape[1]:
            continue
        a, a_end, b, b_end, differing = pairs
        one = np.uint64(1 << bit)
        high = ~np.uint64((2 << bit) - 1)
        a_cut, b_cut = (np.searchsorted(keys, (keys[x] & high) | one) for x in (a, b))
        other = a != b  # a node paired with itself has the mixed pair of children once
        below = np.concatenate([
            np.stack([a, a_cut, b, b_cut, differing]), np.stack([a_cut, a_end, b_cut, b_end, differing]),
            np.stack([a, a_cut, b_cut, b_end, differing + 1]), np.stack([a_cut, a_end, b, b_cut, differing + 1])[:, other]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        single = (below[1] - below[0] == 1) & (below[3] - below[2] == 1)
        x, y = below[0, single], below[2, single]
        near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
        sets.link(x[near], y[near])
        todo.append((bit - 1, below[:, ~single]))
    return sets.root


def _links(cells: DataFrame, rows_at_once: int = 1 << 18) -> DataFrame:
    """Links (a, b) between fingerprints that connect what all near pairs of a cell connect."""

    def near(cell: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        same = cell[1:] == cell[:-1]
        paired = np.zeros(len(cell), bool)
        paired[1:] |= same
        paired[:-1] |= same
        cell, value = cell[paired], np.ascontiguousarray(value[paired])
        trie = np.searchsorted(np.unique(cell), cell)
        path = np.take_along_axis(value.view(np.uint8).reshape(-1, 8), FREE[cell >> 40], axis=1).astype(np.uint64)
        keys = trie.astype(np.uint64) << np.uint64(TRIE_BITS)
        for i in range(BUDGET):
            keys |= path[:, i] << np.uint64(8 * i)
        order = np.argsort(keys, kind="stable")
        root = trie_links(keys[order], TRIE_BITS)
        value, more = value[order], root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(value[root[more]]), pa.array(value[more])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, enough = [], 0, rows_at_once
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in ("cell", "fingerprint")])
            n += len(batch)
            if n >= enough:
                cell, value = map(np.concatenate, zip(*held))
                whole = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
                if whole:
                    yield near(cell[:whole], value[:whole])
                held, n = [[cell[whole:], value[whole:]]], len(cell) - whole
                enough = max(rows_at_once, 2 * n)
        if n:
            yield near(*map(np.concatenate, zip(*held)))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of every document with an id.

    Documents are linked when their fingerprints differ in at most three bits;
    ``component_id`` is the smallest id reachable.  Words are lower-cased (A-Z) runs
    without white space.  A text of fewer than ``words`` words is one shingle; texts
    without words have fingerprint zero and are linked like any other.  Documents with
    equal fingerprints are one node, so copies cost one row, and repeated ids do no harm.
    """
    found = stored(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text, words), "fingerprints")
    nodes = stored(found.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint-nodes")
    links = connected_components(_links(_dealt(nodes))).select(F.col("node").alias("fingerprint"), "component")
    linked = stored(nodes.join(links, "fingerprint"), "fingerprint-links")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    reached = linked.join(least, "component").select("fingerprint", "least")
    named = nodes.join(reached, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return found.join(named, "fingerprint").select("id", "fingerprint", "component_id")
