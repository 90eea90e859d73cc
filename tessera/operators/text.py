"""Text preparation for the review classifier: word tokens, a bounded
frequency vocabulary, fixed-length id sequences and their decoding.

Tokenizing is one projection of built-in string functions.  The vocabulary
is a frequency count (partial counts combine map-side) cut to a fixed number
of entries, so it has a size bound independent of the corpus; encoding and
decoding therefore use it as an in-expression lookup map and never shuffle
the documents.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every ASCII punctuation character: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION_CLASS = r"[!-/:-@\[-`{-~]"
# Runs of white space: the characters Python's str.isspace accepts.
WHITESPACE_RUN = r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

PAD, UNK = "", "[UNK]"
VOCAB_SIZE = 1000
SEQUENCE_LENGTH = 50
REVIEW_CLASSES = 3
REVIEW_CLASS_NAMES = ["negative", "mixed", "positive"]


def tokens(text: str | Column) -> Column:
    """Lower-case, delete ASCII punctuation, split on white space, drop empties.

    NULL text stays NULL; blank text gives an empty array.
    """
    c = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(F.lower(c), ASCII_PUNCTUATION_CLASS, "")
    return F.array_remove(F.split(cleaned, WHITESPACE_RUN), "")


def tokenize_words(df: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    return df.select(key, tokens(text).alias("tokens"))


def review_corpus(reviews: DataFrame, classes: int = REVIEW_CLASSES) -> DataFrame:
    """Reviews of the first ``classes`` labels, with their tokens."""
    return reviews.where(F.col("label") < F.lit(classes)).withColumn("tokens", tokens("text"))


def build_vocabulary(train_tokens: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """(token_id, token, frequency): padding, unknown, then the ``size - 2`` most
    frequent tokens by descending count, ties by token in code-point order.

    The count is a distributed aggregation; ``orderBy().limit()`` plans as a
    per-partition top-k, so at most ``size`` rows per partition reach the merge.
    """
    counts = (
        train_tokens.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    top = counts.orderBy(F.col("frequency").desc(), F.col("token").asc()).limit(size - 2)
    ranked = top.select(
        (F.row_number().over(_order_window()) + F.lit(1)).cast("int").alias("token_id"), "token", "frequency"
    )
    special = train_tokens.sparkSession.createDataFrame(
        [(0, PAD, None), (1, UNK, None)], "token_id int, token string, frequency bigint"
    )
    return special.unionByName(ranked)


def _order_window():
    from pyspark.sql import Window

    # Over the at most ``size`` rows left after the top-k.
    return Window.orderBy(F.col("frequency").desc(), F.col("token").asc())


def vocabulary_lists(vocab: DataFrame) -> list[str]:
    """The vocabulary as a list indexed by token_id (bounded by its size)."""
    rows = vocab.orderBy("token_id").select("token_id", "token").collect()
    out = [PAD] * (max((r.token_id for r in rows), default=1) + 1)
    for r in rows:
        out[r.token_id] = r.token
    return out


def encode_column(tok: Column, words: list[str], length: int = SEQUENCE_LENGTH) -> Column:
    """First ``length`` tokens as ids (1 when unknown), zero-padded on the right.

    Spark searches a map entry by entry, so the vocabulary is dealt by checksum to maps of a few words each.
    """
    n = max(1, len(words) // 2)
    shelves: list[dict[str, int]] = [{} for _ in range(n)]
    for i, word in enumerate(words[2:], start=2):
        shelves[zlib.crc32(word.encode()) % n][word] = i
    lookup = F.from_json(F.lit(json.dumps(shelves)), "array<map<string, int>>")  # a constant, read once when planning
    head = F.coalesce(F.slice(tok, 1, length), F.array().cast("array<string>"))
    ids = F.transform(head, lambda t: F.coalesce(F.element_at(F.get(lookup, F.crc32(t) % n), t), F.lit(1)))
    return F.concat(ids, F.array_repeat(F.lit(0), F.lit(length) - F.size(ids))).cast("array<int>")


def encode_sequences(corpus: DataFrame, words: list[str], length: int = SEQUENCE_LENGTH) -> DataFrame:
    return corpus.select("review_id", "label", encode_column(F.col("tokens"), words, length).alias("token_ids"))


def decode_sequences(encoded: DataFrame, words: list[str]) -> DataFrame:
    """Each id back to its vocabulary token: '' for padding, '[UNK]' for unknown."""
    table = F.array(*[F.lit(w) for w in words])
    return encoded.select("review_id", F.transform("token_ids", lambda i: F.get(table, i)).alias("words"))


def top_tokens(attributions: DataFrame, k: int = 5) -> DataFrame:
    """Per review, the ``k`` positions with the highest attribution (ties by position)."""
    from pyspark.sql import Window

    w = Window.partitionBy("review_id").orderBy(F.col("attribution").desc(), F.col("position").asc())
    return (
        attributions.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select("review_id", "rank", "position", "token", "attribution")
    )


def normalize_attributions(attributions: DataFrame) -> DataFrame:
    """(a + b) / 2b per review, b its largest |a|; 0.5 when b is 0."""
    from pyspark.sql import Window

    b = F.max(F.abs("attribution")).over(Window.partitionBy("review_id"))
    return attributions.withColumn("_b", b).select(
        "review_id", "position", "token", "attribution",
        F.when(F.col("_b") > 0, (F.col("attribution") + F.col("_b")) / (F.lit(2.0) * F.col("_b")))
        .otherwise(F.lit(0.5)).alias("normalized"),
    )
