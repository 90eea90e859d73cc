"""Text quality by distribution divergence.

Each document is described by two histograms: its characters by class, and its
words over short lists of the commonest words of each language.  The references
are the same histograms summed over all documents of a language.  A document is
dropped when it is far, in Jensen-Shannon distance, from every language.
Histograms of short texts are noise, so each has a minimum length below which
it is not judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.llm.storage import stored

# The commonest function words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that it for was on are with as at be this have from or by an not but they",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}
WORDS = sorted({w for line in COMMON_WORDS.values() for w in line.split()})

# Character classes, by byte: lower, upper, non-ASCII, white space, sentence marks, other symbols.
# Digits are left out: numbers and keys say nothing about the language.
N_CLASSES = 6
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, N_CLASSES, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_CHAR_START = (np.arange(256) & 0xC0) != 0x80

FEATURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "char_classes array<long>, common_words array<long>"
)


def _repeated(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within texts: is it found twice or more, and is it a later copy."""
    both = blocks.mix(key + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _common_keys() -> np.ndarray:
    block = next(blocks.word_blocks(pa.array(WORDS)))
    return block.words(blocks.SPACE_SEPARATED).key


def _describe(block: blocks.Block, common: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    words = block.words(blocks.SPACE_SEPARATED)
    inside = blocks.SPACE_SEPARATED[block.data]
    n = block.n
    key, at = words.ngrams(3)
    twice, _ = _repeated(key, words.text[at])
    hit = np.zeros(len(words.key) + 2, bool)
    for i in range(3):
        hit[at[twice] + i] = True
    lines = block.words(blocks.LINES)
    marks = np.concatenate(([0], np.cumsum(inside, dtype=np.int64)))
    full = marks[lines.end] > marks[lines.start]
    _, later = _repeated(lines.key[full], lines.text[full])
    classes = np.zeros((n, N_CLASSES), np.int64)
    cls = _CLASS[block.data]
    for c in range(N_CLASSES):
        classes[:, c] = block.per_text((cls == c) & _CHAR_START[block.data])
    plain = block.words(blocks.LETTERS_DIGITS, lower=True)
    where = np.minimum(np.searchsorted(common[order], plain.key), len(common) - 1)
    slot = np.where(common[order][where] == plain.key, order[where], len(common))
    hist = np.bincount(plain.text * (len(common) + 1) + slot, minlength=n * (len(common) + 1))
    return [
        np.diff(words.bounds), block.per_text(inside & _CHAR_START[block.data]), block.per_text(_SYMBOL[block.data]),
        np.bincount(lines.text[full][later], minlength=n), np.bincount(words.text[hit[:-2]], minlength=n),
        classes, hist.reshape(n, -1),
    ]


def text_features(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts and histograms of every whole text, beside the columns ``keep``.

    Words are runs without white space.  ``n_repeat_words`` counts the words inside
    3-word windows that occur twice or more in the text, ``n_dup_lines`` the lines
    with a word that equal an earlier line.  NULL counts as an empty text.
    """
    keep = keep or []
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]] + [FEATURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = _common_keys()
        order = np.argsort(common)
        for batch in batches:
            for block in blocks.word_blocks(batch.column("__text")):
                *counts, classes, hist = _describe(block, common, order)
                part = batch.slice(block.first, block.n)
                cols = [part.column(i) for i in range(len(keep))] + [pa.array(c, pa.int64()) for c in counts]
                for m in (classes, hist):
                    sizes = np.arange(block.n + 1, dtype=np.int32) * m.shape[1]
                    cols.append(pa.ListArray.from_arrays(pa.array(sizes), pa.array(m.ravel(), pa.int64())))
                names = keep + ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_classes", "common_words"]
                yield pa.RecordBatch.from_arrays(cols, names)

    return source.mapInArrow(run, schema)


def language_references(
    features: DataFrame, lang: str = "lang", trusted: F.Column | None = None, max_languages: int = 1000
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Both histograms of every language over all its ``trusted`` documents, as shares.

    The reference is the median share of each character class and the mean share of
    each common word.  Every document weighs once, so neither a few very long ones
    nor a minority of odd ones set the reference.
    One short row per language reaches the driver; more than ``max_languages``
    distinct values is an error.
    """
    chars = F.aggregate("char_classes", F.lit(0).cast("long"), lambda a, x: a + x)
    shares = features.where(F.col(lang).isNotNull() & (F.col("n_words") > 0) & (trusted if trusted is not None else F.lit(True)))
    shares = shares.withColumn("__chars", chars).withColumn("__words", F.aggregate("common_words", F.lit(0).cast("long"), lambda a, x: a + x))
    means = [F.percentile_approx(F.col("char_classes")[i] / F.col("__chars"), 0.5) for i in range(N_CLASSES)]
    means += [F.avg(F.when(F.col("__words") > 0, F.col("common_words")[i] / F.col("__words"))) for i in range(len(WORDS) + 1)]
    rows = shares.groupBy(lang).agg(*means).limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"more than {max_languages} languages in column {lang}")
    out = {}
    for r in sorted(rows):
        classes, common = np.array(r[1 : 1 + N_CLASSES]), r[1 + N_CLASSES :]
        if common[0] is not None:
            out[r[0]] = (classes / classes.sum(), np.array(common))
    return out


def js_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts to fixed shares; 1 for an empty row."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    m = (p + shares) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1) + np.where(shares > 0, shares * np.log2(shares / m), 0).sum(axis=1)
    return np.where(total[:, 0] == 0, 1.0, np.sqrt(np.clip(bits / 2, 0, 1)))


def quality_by_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", keep: list[str] | None = None,
    max_char_distance: float = 0.2, max_word_distance: float = 0.9, min_chars: int = 400, min_words: int = 100,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Judge every document against the language references of the same table.

    Adds to ``keep`` the counts of ``text_features``, ``char_distance`` and
    ``word_distance`` (to the nearest language) and ``typical``: false when a
    histogram that is long enough to judge (``min_chars`` characters in words,
    ``min_words`` words) is farther than its limit from every language.  For common
    words the limit is the share ``max_word_distance`` of the distance that a text
    without any of them has to the language.  A language that hardly uses the listed
    words cannot be told by them: there, its character classes decide.  The references
    leave out texts whose repeated words exceed the share ``max_repeated``.  A document's own
    language label is not trusted: the nearest reference counts.  Without any
    labelled language nothing can be judged: distances are 0 and all are typical.
    """
    keep = list(dict.fromkeys([*(keep or []), lang]))
    features = stored(text_features(docs, text, keep), "text-features")
    refs = list(language_references(features, lang, F.col("n_repeat_words") <= max_repeated * F.col("n_words")).values())
    without = np.eye(len(WORDS) + 1)[-1:]  # the histogram of a text without common words
    limits = np.array([max_word_distance * js_distance(without, words)[0] for _, words in refs])[:, None]
    unlisted = np.array([words[-1] > 0.95 for _, words in refs])[:, None]
    names = [c for c in features.columns if c not in ("char_classes", "common_words")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema.fields if f.name in names)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = []
            for i, column in enumerate(("char_classes", "common_words")):
                rows = batch.column(column)
                counts = rows.flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 1))
                far.append(np.array([js_distance(counts, r[i]) for r in refs]) if refs and len(rows) else np.zeros((1, len(rows))))
            unlike = ~np.where(unlisted, far[0] <= max_char_distance, far[1] <= limits).any(axis=0) if refs else np.zeros(len(batch), bool)
            far = [f.min(axis=0) for f in far]
            n_chars, n_words = (batch.column(c).to_numpy() for c in ("word_chars", "n_words"))
            odd = (n_chars >= min_chars) & (far[0] > max_char_distance) | (n_words >= min_words) & unlike
            cols = [batch.column(c) for c in names] + [pa.array(far[0]), pa.array(far[1]), pa.array(~odd)]
            yield pa.RecordBatch.from_arrays(cols, [*names, "char_distance", "word_distance", "typical"])

    return features.mapInArrow(judge, schema + ", char_distance double, word_distance double, typical boolean")
