"""Toxicity scores by online logistic regression (FTRL-proximal).

Features are hashed words, word pairs and skip-pairs.  Each weight has a learning
rate of its own, and an L1 penalty keeps all but the useful ones at zero, so the
model that goes to the executors is a short list of slots and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks


def _features(block: blocks.Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text (slot 0 is the constant), and their texts."""
    words = block.words(blocks.LETTERS_DIGITS, lower=True)
    keys, texts = [words.key], [words.text]
    for kind, step in ((1, 1), (2, 2)):
        key, at = words.ngrams(2, step)
        keys.append(blocks.mix(key + np.uint64(kind)))
        texts.append(words.text[at])
    slot = (np.concatenate(keys) >> np.uint64(64 - bits)).astype(np.int64)
    both = np.unique(np.concatenate([np.concatenate(texts) << bits | slot, np.arange(block.n) << bits]))
    return both & ((1 << bits) - 1), both >> bits


@dataclass
class SparseModel:
    bits: int
    slots: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        w = np.zeros(1 << self.bits, np.float32)
        w[self.slots] = self.weights
        return w


def fit_ftrl(
    texts: list[str], labels: list[int], bits: int = 20, alpha: float = 1.0, beta: float = 1.0, l1: float = 15.0, l2: float = 0.1,
    epochs: int = 4, seed: int = 5
) -> SparseModel:
    """One pass per epoch over the texts in random order; each step touches the text's own features only."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    rows = []
    for block in blocks.word_blocks(pa.array(texts, pa.string())):
        slot, text = _features(block, bits)
        rows += [x.astype(np.int32) for x in np.split(slot, np.searchsorted(text, np.arange(1, block.n)))]
    rng = np.random.default_rng(seed)

    def weight(i: np.ndarray) -> np.ndarray:
        w = (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= l1, 0, w)

    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            i = rows[k]
            w = weight(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weight(np.arange(1 << bits))
    used = np.flatnonzero(w)
    return SparseModel(bits, used, w[used].astype(np.float32))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text: str = "text", max_rows: int = 8000
) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of up to ``max_rows`` labelled documents, drawn by a hash of the id.

    The ids are drawn from the labels alone, so the few that are drawn can be sent to
    the documents.  Rows without a text or a label are left out.
    """
    drawn = labels.where(F.col(label).isin(0, 1)).select(id_col, F.col(label).cast("int").alias("__y"))
    drawn = drawn.orderBy(F.xxhash64(id_col, F.lit("train")), "__y").limit(max_rows)
    rows = docs.select(id_col, F.col(text).alias("__text")).where("__text is not null").join(F.broadcast(drawn), id_col)
    found = sorted((r[0], r[2], r[1]) for r in rows.toLocalIterator())
    return [x for _, _, x in found], [y for _, y, _ in found]


def score_toxicity(docs: DataFrame, model: SparseModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` with ``score``: the probability of the label for every whole text; NULL and empty texts get the base rate."""
    keep = keep or []
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]] + ["score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in batches:
            for block in blocks.word_blocks(batch.column("__text")):
                slot, of = _features(block, model.bits)
                total = np.bincount(of, weights[slot], minlength=block.n)
                score = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
                yield pa.RecordBatch.from_arrays([*batch.slice(block.first, block.n).columns[:-1], pa.array(score)], [*keep, "score"])

    return source.mapInArrow(run, schema)
