"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows; each filter keeps its
strongest answer in the window, and a softmax over these maxima gives the language.
The network is trained in numpy on labelled texts.  To score a text, all of it is
cut into windows and the windows' log-probabilities are averaged.

A filter over one-hot bytes is a sum of table rows.  For scoring, the tables of two
neighbouring bytes are added up once, so a width of four costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import Block, word_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"

# Symbols of the network: letters by case-folded value, everything else ASCII as one, non-ASCII bytes as they are.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
N_SYMBOLS = 155
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, symbols, filters)
    bias: np.ndarray  # (widths * filters)
    weights: np.ndarray  # (widths * filters, languages)
    offset: np.ndarray

    def tables(self) -> list[tuple[np.ndarray, np.ndarray | None]]:
        """Filters as one table for the first two symbols and one for the rest."""
        out = []
        for f in self.filters:
            pair = (f[0][:, None] + f[1][None]).reshape(N_SYMBOLS**2, -1)
            rest = None if len(f) == 2 else f[2] if len(f) == 3 else (f[2][:, None] + f[3][None]).reshape(N_SYMBOLS**2, -1)
            out.append((pair, rest))
        return out


def _windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of each text as rows of WINDOW symbols, the last one padded, and each row's text."""
    size = np.diff(block.offsets)
    rows = -(-size // WINDOW)
    first = np.concatenate(([0], np.cumsum(rows)))
    out = np.zeros(int(first[-1]) * WINDOW, np.int32)
    shift = np.repeat(first[:-1] * WINDOW - block.offsets[:-1], size)
    out[np.arange(len(block.data)) + shift] = _SYMBOL[block.data]
    return out.reshape(-1, WINDOW), np.repeat(np.arange(block.n), rows)


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def window_scores(net: ByteNetwork, tables: list, rows: np.ndarray, step: int = 128) -> np.ndarray:
    """Log-probability of each language for each window."""
    out = []
    for lo in range(0, len(rows), step):
        x = rows[lo : lo + step]
        pair = x[:, :-1] * N_SYMBOLS + x[:, 1:]
        best = []
        for width, (first, rest) in zip(WIDTHS, tables):
            n = WINDOW - width + 1
            z = first.take(pair[:, :n], axis=0)
            if rest is not None:
                z += rest.take(x[:, 2 : 2 + n] if width == 3 else pair[:, 2 : 2 + n], axis=0)
            best.append(z.max(axis=1))
        hidden = np.maximum(np.concatenate(best, axis=1) + net.bias, 0)
        out.append(_log_softmax(hidden @ net.weights + net.offset))
    return np.concatenate(out) if out else np.zeros((0, len(net.languages)), np.float32)


def train_network(
    texts: list[str], labels: list[str], n_filters: int = 12, steps: int = 900, batch: int = 64, rate: float = 0.01, seed: int = 11
) -> ByteNetwork:
    """Fit the network to random windows of the texts, every language equally often (Adam on cross-entropy)."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        languages, [rng.normal(0, 0.1, (w, N_SYMBOLS, n_filters)).astype(np.float32) for w in WIDTHS],
        np.zeros(n_filters * len(WIDTHS), np.float32),
        rng.normal(0, 0.2, (n_filters * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return net
    rows, of = [], []
    for block in word_blocks(pa.array(texts, pa.string())):
        x, text = _windows(block)
        rows.append(x)
        of.append(text + block.first)
    rows, of = np.concatenate(rows), np.concatenate(of)
    label = np.array([languages.index(x) for x in labels])[of]
    by_label = [np.flatnonzero(label == k) for k in range(len(languages))]
    by_label = [(k, x) for k, x in enumerate(by_label) if len(x)]
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (*net.filters, net.bias, net.weights, net.offset)]
    for t in range(1, steps + 1):
        picks = [by_label[i] for i in rng.integers(0, len(by_label), batch)]
        x = rows[[p[rng.integers(len(p))] for _, p in picks]]
        y = np.array([k for k, _ in picks])
        tops, best = [], []
        for width, f in zip(WIDTHS, net.filters):
            n = WINDOW - width + 1
            z = sum(f[j].take(x[:, j : j + n], axis=0) for j in range(width))
            tops.append(z.argmax(axis=1))
            best.append(np.take_along_axis(z, tops[-1][:, None], 1)[:, 0])
        raw = np.concatenate(best, axis=1) + net.bias
        hidden = np.maximum(raw, 0)
        error = np.exp(_log_softmax(hidden @ net.weights + net.offset))
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ net.weights.T) * (raw > 0)
        grads = []
        for i, (width, f) in enumerate(zip(WIDTHS, net.filters)):
            g, part = np.zeros_like(f), back[:, i * n_filters : (i + 1) * n_filters]
            for j in range(width):
                np.add.at(g[j], (np.take_along_axis(x, tops[i] + j, 1), np.arange(n_filters)[None]), part)
            grads.append(g)
        grads += [back.sum(axis=0), hidden.T @ error + 1e-4 * net.weights, error.sum(axis=0)]
        speed = rate * (1 - t / (steps + 1)) * np.sqrt(1 - 0.999**t) / (1 - 0.9**t)
        for (p, m, v), g in zip(state, grads):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= speed * m / (np.sqrt(v) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, text: str, lang: str, id_col: str, per_language: int, max_languages: int = 200) -> tuple[list[str], list[str]]:
    """Up to ``per_language`` texts of each language, drawn by a hash of the id.

    Bounded by ``per_language * max_languages`` texts; more languages are an error.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = rows.groupBy(lang).count().limit(max_languages + 1).collect()
    if len(share) > max_languages:
        raise ValueError(f"more than {max_languages} languages in column {lang}")
    draw, picked = F.xxhash64(id_col, F.lit("train")), F.lit(False)
    for r in share:  # expect half as many again, then cut: the sort sees few rows
        limit = min(1.0, (1.5 * per_language + 20) / r["count"])
        picked = picked | ((F.col(lang) == r[lang]) & (F.pmod(draw, F.lit(1 << 20)) < int(limit * (1 << 20)) + 1))
    found: dict[str, list[tuple[int, str]]] = {}
    for r in rows.where(picked).select(lang, text, draw.alias("draw")).toLocalIterator():
        found.setdefault(r[0], []).append((r[2], r[1]))
    both = [(x, k) for k, v in sorted(found.items()) for _, x in sorted(v)[:per_language]]
    return [x for x, _ in both], [k for _, k in both]


def identify_language(docs: DataFrame, net: ByteNetwork, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    NULL and texts without any letter are "und" with score 0, and so is every text when
    the network has learned no language.
    """
    keep = keep or []
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]] + ["lang_pred string", "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.tables()
        for batch in batches:
            for block in word_blocks(batch.column("__text")):
                part = batch.slice(block.first, block.n)
                letters = block.per_text(_ASCII_LETTER[block.data]) > 0
                for i in np.flatnonzero(~letters):
                    letters[i] = any(map(str.isalpha, part.column("__text")[int(i)].as_py() or ""))
                names, score = np.full(block.n, UNDETERMINED, object), np.zeros(block.n)
                if net.languages:
                    rows, text_of = _windows(block)
                    log_p = window_scores(net, tables, rows)
                    count = np.maximum(np.bincount(text_of, minlength=block.n), 1)
                    mean = np.stack([np.bincount(text_of, log_p[:, k], block.n) / count for k in range(len(net.languages))], axis=1)
                    p = np.exp(_log_softmax(mean))
                    names[letters] = np.array(net.languages, object)[p.argmax(axis=1)][letters]
                    score[letters] = p.max(axis=1)[letters]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))], [*keep, "lang_pred", "score"])

    return source.mapInArrow(run, schema)
