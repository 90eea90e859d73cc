"""Near-duplicate documents by MinHash with tensored banding.

A few small collections of minimum hashes are computed per document, and every
pair of collections forms the key of one table.  m collections of r hashes so
serve m(m-1)/2 tables with keys of 2r hashes at the cost of m*r hashes, about the
square root of what separate bands would need.

Documents in one bucket are linked to a leader, and links whose full signatures agree
too little are dropped.  A leader common to many tables connects large groups first;
leaders drawn anew for each table find the rest.  Connected links make
candidate groups; within each, exact set similarities decide.  Documents with
equal sets are one node throughout, so thousands of copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.llm.components import connected_components
from tessera.llm.storage import stored


def _shingle_sets(block: blocks.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text, sorted, with the offsets of the texts."""
    words = block.words(blocks.SPACE_SEPARATED, lower=True)
    key, at = words.ngrams(size)
    text = words.text[at]
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(size - 1):  # the whole sequence is the one shingle
            more = count[short] > i
            whole[more] = blocks.mix(whole[more] * np.uint64(31) + words.key[words.bounds[short[more]] + i] + np.uint64(i + 1))
        key, text = np.concatenate([key, whole]), np.concatenate([text, short])
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    key, text = key[new], text[new]
    return key, np.searchsorted(text, np.arange(block.n + 1))


def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 62, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(key: np.ndarray, bounds: np.ndarray, n_hashes: int) -> np.ndarray:
    """Minimum of each hash over each non-empty set, as 32-bit numbers."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, n_hashes), np.uint32)
    if len(full):
        for i, odd in enumerate(_multipliers(n_hashes)):
            out[full, i] = np.minimum.reduceat(((key ^ (odd >> np.uint64(7))) * odd >> np.uint64(32)).astype(np.uint32), bounds[full])
    return out


def signatures(docs: DataFrame, id_col: str, text: str, words: int, n_hashes: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, signature) of every text; the two keys identify the set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.word_blocks(batch.column("text")):
                key, bounds = _shingle_sets(block, words)
                totals = []
                for k in (key, blocks.mix(key + np.uint64(99))):
                    t = np.concatenate(([0], np.cumsum(k, dtype=np.uint64))).astype(np.uint64)
                    totals.append((t[bounds[1:]] - t[bounds[:-1]]).view(np.int64))
                raw = _signatures(key, bounds, n_hashes)
                sig = pa.Array.from_buffers(pa.binary(4 * n_hashes), block.n, [None, pa.py_buffer(raw.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, block.n), pa.array(np.diff(bounds)), *map(pa.array, totals), sig],
                    ["id", "n_shingles", "set_a", "set_b", "signature"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, signature binary")


def _table_keys(nodes: DataFrame, collections: int, per_collection: int) -> DataFrame:
    """(bucket, id, group) for every pair of collections; the bucket key names its table too."""
    pairs = list(combinations(range(collections), 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 2000):
                part = batch.slice(lo, 2000)
                sig = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32).reshape(len(part), collections, per_collection)
                each = np.zeros((len(part), collections), np.uint64)
                for i in range(per_collection):
                    each = blocks.mix(each * np.uint64(0x9E3779B97F4A7C15) + sig[:, :, i])
                keys = np.stack([blocks.mix(each[:, i] * np.uint64(3) + each[:, j] + np.uint64(t)) for t, (i, j) in enumerate(pairs)], axis=1)
                rest = [pa.array(np.repeat(part.column(c).to_numpy(), len(pairs))) for c in ("id", "group")]
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), *rest], ["bucket", "id", "group"])

    return nodes.select("id", "group", "signature").mapInArrow(run, "bucket long, id long, group long")


def _agreement(pairs: DataFrame, n_hashes: int, at_least: float) -> DataFrame:
    """The pairs (a, b) whose signatures x and y agree in the given share of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, n_hashes) for c in ("x", "y"))
            keep = (x == y).mean(axis=1) >= at_least
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep)) for c in ("a", "b")], ["a", "b"])

    return pairs.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _likely_links(nodes: DataFrame, collections: int, per_collection: int, min_agreement: float) -> DataFrame:
    """Links (a, b) that connect candidates: documents that share a bucket and agree in enough minimum hashes.

    Each document is first linked to one leader only, the first in a fixed order of all
    that lead its buckets.  This connects most of a large group with a link a document.
    Documents that share a bucket are then dealt again, with the group they are in by now,
    and the leaders drawn for each table add what is not connected yet.  So links don't
    multiply with the tables in which near copies meet.
    """
    bucket = Window.partitionBy("bucket")
    lead = lambda *by: F.min(F.struct(F.xxhash64(*by).alias("h"), F.col("id").alias("leader"), "group")).over(bucket)
    sig = lambda key, name: nodes.select(F.col("id").alias(key), F.col("signature").alias(name))
    ordered = lambda pairs: pairs.where("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    agreeing = lambda pairs: _agreement(pairs.join(sig("a", "x"), "a").join(sig("b", "y"), "b"), collections * per_collection, min_agreement)

    keys = _table_keys(nodes.withColumn("group", F.col("id")), collections, per_collection)
    shared = keys.select("id", lead("id").alias("first"), F.count("*").over(bucket).alias("n")).where("n > 1")
    met = stored(shared.groupBy("id").agg(F.min("first")["leader"].alias("leader")), "leaders")
    one_each = stored(agreeing(ordered(met)), "first-links")

    group = connected_components(one_each).select(F.col("node").alias("id"), F.col("component").alias("group"))
    again = nodes.join(met.select("id").join(group, "id", "left"), "id").withColumn("group", F.coalesce("group", "id"))
    drawn = _table_keys(again, collections, per_collection).select("id", "group", lead("bucket", "id").alias("drawn"))
    others = drawn.where("group <> drawn.group").select("id", "drawn.leader")
    return one_each.union(agreeing(ordered(others)))


def _spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs that connect what all pairs with 100 * |intersection| >= percent * |union| connect.

    One set at a time is compared with those that are not yet connected to it, through
    lists of the sets that hold each key.  A similar set must hold one of its rarest keys,
    so most sets without a partner are done after a few short lists.  The most typical set
    comes first, and what is connected to it needs no turn of its own: every other set
    still meets all.  Memory is in proportion to the keys, however many sets they form.
    """
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common) else []
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    _, number, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.split(np.repeat(np.arange(len(sets)), sizes)[np.argsort(number, kind="stable")], np.cumsum(found)[:-1])
    component = np.arange(len(sets))
    out = []

    def connect(i: int) -> None:
        mine = number[bounds[i] : bounds[i + 1]]
        mine = mine[np.argsort(found[mine], kind="stable")]
        rare = sizes[i] + percent * sizes[i] // -100 + 1
        open_ = (component != component[i]) & (100 * sizes >= percent * sizes[i]) & (percent * sizes <= 100 * sizes[i])
        if not open_[np.concatenate([holders[k] for k in mine[:rare]])].any():
            return
        common = np.bincount(np.concatenate([holders[k] for k in mine]), minlength=len(sets))
        near = np.flatnonzero(open_ & (100 * common >= percent * (sizes[i] + sizes - common)))
        joined, at = np.unique(component[near], return_index=True)
        out.extend((i, int(j)) for j in near[at])
        component[np.isin(component, joined)] = component[i]

    first = int(np.argmax(np.add.reduceat(found[number], bounds[:-1]) / sizes))
    connect(first)
    for i in range(len(sets)):
        if component[i] != component[first]:
            connect(i)
    return out


def _exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each ``cell`` of (cell, id, shingles); only a spanning set of links is returned."""

    def links(ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        return ((ids[i], ids[j]) for i, j in _spanning_links(sets, percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets, out = None, [], [], []
        for batch in batches:
            for c, i, raw in zip(*(batch.column(k).to_pylist() for k in ("cell", "id", "shingles"))):
                if c != cell:
                    if len(ids) > 1:
                        out += links(ids, sets)
                    cell, ids, sets = c, [], []
                ids.append(i)
                sets.append(np.frombuffer(raw, np.uint64))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])
                out = []
        if len(ids) > 1:
            out += links(ids, sets)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    return members.repartition("cell").sortWithinPartitions("cell").select("cell", "id", "shingles").mapInArrow(run, "a long, b long")


def _with_shingles(docs: DataFrame, words: int) -> DataFrame:
    """Replace ``text`` by the keys of its distinct shingles (8 bytes each)."""
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.word_blocks(batch.column("text")):
                key, bounds = _shingle_sets(block, words)
                sets = pa.array([key[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(block.first, block.n) for c in rest] + [sets], [*rest, "shingles"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text")
    return docs.select(*rest, "text").mapInArrow(run, kinds + ", shingles binary")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
    collections: int = 16, per_collection: int = 3, min_agreement: float = 0.4, cell_shingles: int = 1_500_000,
) -> DataFrame:
    """(id, n_shingles, component_id) of every document with a non-NULL whole-number id.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id reachable.
    Words are lower-cased (A-Z) runs without white space; a text of fewer words is one
    shingle, and one without words is linked with nothing.  Every link is confirmed on
    full sets.  At similarity 0.8 a pair misses all tables with probability 2e-4.

    A group of candidates with more than ``cell_shingles`` shingles in all is dealt to
    blocks, and every two blocks meet in one task, so no task holds a whole large group.
    Repeated ids count once, with their first set by key.
    """
    n_hashes = collections * per_collection
    all_docs = stored(signatures(docs.where(F.col(id_col).isNotNull()), id_col, text, words, n_hashes), "signatures")
    nodes = all_docs.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min(F.struct("id", "n_shingles", "signature")).alias("m")).select("m.*")
    nodes = stored(nodes, "shingle-sets")

    likely = _likely_links(nodes, collections, per_collection, min_agreement)
    groups = connected_components(likely).select(F.col("node").alias("id"), F.col("component").alias("group"))

    sized = groups.join(nodes.select("id", "n_shingles"), "id")
    blocks_of = sized.groupBy("group").agg(F.ceil(2 * F.sum("n_shingles") / F.lit(cell_shingles)).cast("int").alias("n_blocks"))
    members = groups.join(blocks_of, "group")
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    cells = F.when(F.col("n_blocks") <= 2, F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda other: F.least(own, other) * F.col("n_blocks") + F.greatest(own, other)))
    members = members.select("id", F.transform(cells, lambda c: F.xxhash64("group", c)).alias("cells"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(members, "id")
    dealt = _with_shingles(texts, words).select(F.explode("cells").alias("cell"), "id", "shingles")
    links = connected_components(_exact_links(dealt, percent))

    # Documents with equal sets follow the smallest of them.
    first = all_docs.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("node"))
    reached = first.join(links, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    out = all_docs.select("id", "n_shingles", "set_a", "set_b").join(reached, ["set_a", "set_b"], "left")
    alone = (F.col("n_shingles") == 0) | F.col("component").isNull()
    return out.select("id", "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component_id"))
