"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Both models are interpolated word-pair models over one vocabulary: the target's is
counted over one choice of documents, the background's over another.  A document's score
is the mean over its words of the target's loss less the background's; low scores
resemble the target.

Every distinct word and word pair has a count of its own, under a 64-bit key, so the
models grow with the corpus and no machine holds a whole one.  Documents are taken in
chunks of 4 MB.  Each chunk sends its distinct keys to the buckets of the key space,
which add up the counts of all chunks and send back those that were asked for.  A key
occurs once per chunk however common it is, so no bucket is hot.  There is a bucket for
every 16 MB of text.  A chunk sends at most one row to each and none without keys, so
there are never more rows than distinct keys in the chunks.

A task holds the distinct keys of one chunk and the words of one block of about 256 KB.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.llm.storage import stored

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20  # of text for each bucket of keys
BLOCK_BYTES = 1 << 18
START = np.uint64(0)  # stands before the first word of a text; words have odd keys, all others even ones
MODELS = ("background", "target")


def _in_chunks(docs: DataFrame) -> DataFrame:
    """(chunk, block, bytes, ids, docs): documents packed in blocks, and these in chunks of up to CHUNK_BYTES of text.

    A block is one compressed Arrow batch, which is small to store and to send.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, number = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            for block in blocks.word_blocks(batch.column("__text"), BLOCK_BYTES):
                more = len(block.data) + 64 * block.n  # so that a chunk of empty texts ends, too
                if size and size + more > CHUNK_BYTES:
                    chunk, size, number = chunk + 1, 0, 0
                part = batch.slice(block.first, block.n)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                ids = pa.ListArray.from_arrays(pa.array([0, block.n], pa.int32()), part.column("__id"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([number]), pa.array([len(block.data)]), ids, pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    ["chunk", "block", "bytes", "ids", "docs"])
                size, number = size + more, number + 1

    return docs.mapInArrow(run, f"chunk long, block long, bytes long, ids array<{dict(docs.dtypes)['__id']}>, docs binary")


def _members(source: DataFrame, marks: DataFrame) -> DataFrame:
    """(chunk, members): which documents of a chunk train which model.  Only ids are joined, so no text is moved for it."""
    marked = source.select("chunk", "block", F.posexplode("ids").alias("row", "id")).join(marks, "id")
    return marked.groupBy("chunk").agg(F.collect_list(F.struct("block", "row", F.col("target").cast("int").alias("model"))).alias("members"))


def _blocks(docs: pa.Table, members: pa.ChunkedArray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The documents of each block, and the index in MODELS of the model that each trains, or -1."""
    found = [m.values for m in members.drop_null()]
    block, row, model = (np.concatenate([np.zeros(0, np.int64), *(m.field(c).to_numpy() for m in found)]) for c in ("block", "row", "model"))
    for number, raw in zip(docs.column("block").to_pylist(), docs.column("docs")):
        batch = pa.ipc.open_stream(raw.as_buffer()).read_next_batch()
        which = np.full(len(batch), -1)
        mine = block == number
        which[row[mine].astype(int)] = model[mine]
        yield batch, which


@dataclass
class _Terms:
    """Words and word pairs of a block of texts: one entry per word."""

    word: np.ndarray
    pair: np.ndarray  # with the word before
    first: np.ndarray  # whether it is its text's first
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Terms:
        block = next(blocks.word_blocks(texts, 1 << 40))
        words = block.words(blocks.LETTERS_DIGITS, lower=True)
        word = words.key | np.uint64(1)
        first = np.zeros(len(word), bool)
        first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        before = np.where(first, START, np.roll(word, 1))
        pair = blocks.mix(before * np.uint64(0x9E3779B97F4A7C15) + word) & ~np.uint64(1)
        return cls(word, pair, first, words.text)

    def keys(self, use: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Every occurrence of a word, a pair or a start among the chosen entries, in order."""
        return np.sort(np.concatenate([self.word[use], self.pair[use], np.full(int(self.first[use].sum()), START)]))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted keys, and how often each occurs."""
    at = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    return keys[at], np.diff(at, append=len(keys))


def _merged(found: list[np.ndarray]) -> np.ndarray:
    """The distinct keys of several lists, in order."""
    return _distinct(np.sort(np.concatenate([np.zeros(0, np.uint64), *found])))[0]


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next, by byte plane: the upper planes of steps are nearly all zeros."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(_unpack(raw).view(np.uint64), dtype=np.uint64)


def _pack(counts: np.ndarray) -> bytes:
    """Counts by byte plane: most are small, so most planes are zeros and compress to nothing."""
    return counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _chunk_counts(source: DataFrame, members: DataFrame, bits: int) -> DataFrame:
    """(bucket, chunk, keys, background, target): sorted distinct keys of each chunk and their counts, by leading bits."""

    def count(key: tuple, docs: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        for batch, model in _blocks(docs, members.column("members")):
            terms = _Terms.of(batch.column("__text"))
            found.append([_distinct(terms.keys())[0], *(_distinct(terms.keys(model[terms.text] == m)) for m in (0, 1))])
        keys = _merged([f[0] for f in found])
        counts = np.zeros((2, len(keys)), np.int64)
        for _, *models in found:
            for total, (mine, n) in zip(counts, models):
                total[np.searchsorted(keys, mine)] += n
        buckets, at = np.unique(keys >> np.uint64(64 - bits), return_index=True)
        ends = [*at[1:], len(keys)]
        packed = [pa.array([pack(x[a:b]) for a, b in zip(at, ends)], pa.binary()) for x, pack in ((keys, _pack_keys), *((n, _pack) for n in counts))]
        return pa.table([pa.array(buckets.astype(np.int64)), pa.array(np.full(len(buckets), key[0].as_py())), *packed], ["bucket", "chunk", "keys", *MODELS])

    docs = source.select("chunk", "block", "docs").groupBy("chunk")
    return docs.cogroup(members.groupBy("chunk")).applyInArrow(count, "bucket long, chunk long, keys binary, background binary, target binary")


def _corpus_counts(parts: DataFrame) -> DataFrame:
    """(chunk, bucket, background, target): counts over all chunks of the keys that each chunk has in a bucket, by key.

    One row of each bucket also has its number of distinct words and both models' number of words.
    """
    kinds = "chunk long, bucket long, background binary, target binary, n_distinct long, n_background long, n_target long"

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        asked = [_unpack_keys(raw.as_buffer()) for raw in rows.column("keys")]
        keys = _merged(asked)
        at = [np.searchsorted(keys, mine) for mine in asked]
        total = np.zeros((2, len(keys)), np.int64)
        for model, sums in zip(MODELS, total):
            for mine, raw in zip(at, rows.column(model)):
                sums[mine] += _unpack(raw.as_buffer())
        words = keys & np.uint64(1) == 1
        sums = np.zeros((len(asked), 3), np.int64)
        sums[0] = [words.sum(), *total[:, words].sum(axis=1)]
        packed = [pa.array([_pack(n[mine]) for mine in at], pa.binary()) for n in total]
        return pa.table([rows.column("chunk"), rows.column("bucket"), *packed, *map(pa.array, sums.T)],
                        ["chunk", "bucket", *MODELS, "n_distinct", "n_background", "n_target"])

    return parts.groupBy("bucket").applyInArrow(add, kinds)


def _own(text: np.ndarray, key: np.ndarray, size: int) -> np.ndarray:
    """How often each entry's key number occurs in its own text."""
    entry = text * size + key
    keys, n = _distinct(np.sort(entry))
    return n[np.searchsorted(keys, entry)]


def cross_entropy_difference(
    docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text: str = "text", keep: list[str] | None = None,
    pair_weight: float = 0.6, unseen_weight: float = 0.04,
) -> DataFrame:
    """``keep`` with ``n_words``, ``target_loss``, ``background_loss`` and their ``difference`` per word, in nats.

    ``marks`` has an id and a boolean, true for documents of the target and false for those
    of the background; if an id is marked both ways, true wins.  Documents without a mark
    train neither model, and every document is scored.  NULL texts and texts without words
    have 0 words and NULL losses.  A word's probability is its share after the word
    before, its share of all words, and the same small share for every distinct word of
    the corpus, weighted ``pair_weight``, the rest, and ``unseen_weight``.  The last part
    is equal in both models, so a word that no other text has favours neither, whatever
    their sizes.  ``keep`` may not name a column of the result.
    """
    keep = keep or []
    made = ["n_words", "target_loss", "background_loss", "difference"]
    if clash := set(keep) & set(made):
        raise ValueError(f"rename {sorted(clash)} first: the result has columns of that name")
    source = docs.select(*keep, F.col(id_col).alias("__id"), F.col(text).alias("__text"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[: len(keep)]]
    kinds += ["n_words long", *(f"{c} double" for c in made[1:])]
    source = stored(_in_chunks(source), "chunks")
    marks = marks.toDF("id", "target").where("target is not null").groupBy("id").agg(F.max("target").alias("target"))
    members = stored(_members(source, marks), "model-members")
    n_bytes = source.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    counts = stored(_corpus_counts(_chunk_counts(source, members, (n_bytes // BUCKET_BYTES).bit_length() + 1)), "word-pair-counts")
    sums = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_distinct", "n_background", "n_target"))).first()
    n_distinct, totals = sums[0], sums[1:]
    word_weight = 1 - pair_weight - unseen_weight

    def losses(terms: _Terms, model: np.ndarray, keys: np.ndarray, known: list[np.ndarray]) -> list[pa.Array]:
        size, of, first = len(model), terms.text, terms.first
        n, loss = np.bincount(of, minlength=size), np.zeros((2, size))
        if len(of):
            word, pair = np.searchsorted(keys, terms.word), np.searchsorted(keys, terms.pair)
            # A text's own counts are taken out of the model that it helped to train.
            own_word, own_pair = _own(of, word, len(keys)), _own(of, pair, len(keys))
            for m in (0, 1):
                own = model[of] == m
                single = known[m][word] - own * own_word
                context = np.where(first, known[m][0] - own, np.roll(single, 1))
                both = np.minimum(known[m][pair] - own * own_pair, context)
                total = totals[m] - own * n[of]
                p = pair_weight * both / np.maximum(context, 1) + word_weight * single / np.maximum(total, 1) + unseen_weight / n_distinct
                loss[m] = np.bincount(of, -np.log(p), size) / np.maximum(n, 1)
        return [pa.array(n), *(pa.array(x, mask=n == 0) for x in (loss[1], loss[0], loss[1] - loss[0]))]

    def score(key: tuple, docs: pa.Table, counts: pa.Table) -> pa.Table:
        members = counts.column("members")
        keys = _merged([_distinct(_Terms.of(batch.column("__text")).keys())[0] for batch, _ in _blocks(docs, members)])
        counts = counts.filter(pc.is_valid(counts.column("bucket"))).sort_by("bucket")
        known = [np.concatenate([np.zeros(0, np.int64), *(_unpack(raw.as_buffer()) for raw in counts.column(m))]) for m in MODELS]
        out = []
        for batch, model in _blocks(docs, members):
            found = losses(_Terms.of(batch.column("__text")), model, keys, known)
            out.append(pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *found], [*keep, *made]))
        return pa.Table.from_batches(out)

    known = counts.select("chunk", "bucket", *MODELS).unionByName(members, allowMissingColumns=True)
    docs = source.select("chunk", "block", "docs").groupBy("chunk")
    return docs.cogroup(known.groupBy("chunk")).applyInArrow(score, ", ".join(kinds))
