"""Message text: labels, a TF-IDF spam classifier and WordPiece subword ids.

The spam model is an MLlib pipeline (tokenizer, term counts over a learned
vocabulary, IDF weights, logistic regression), fitted on training rows only.

Subword encoding follows WordPiece: text is lower-cased and split into words
and single punctuation marks; each word becomes the longest vocabulary piece
that starts it, then the longest '##'-prefixed piece that continues it, and so
on, or '[UNK]' if some part matches nothing.  The vocabulary is learned with
Spark from the training messages: the special tokens, every character seen
(alone and as a continuation), then the most frequent words, so its size has a
fixed bound and it travels to the executors as a broadcast set.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPECIAL = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
PAD_ID, UNK_ID, CLS_ID, SEP_ID = 0, 1, 2, 3
MAX_LENGTH = 512
WORD_VOCAB = 8000
# A word or a single punctuation mark, after lower-casing.
PIECE_PATTERN = r"\w+|[^\w\s]"
JAVA_UNICODE = "(?U)"  # Python's \w is Unicode-aware by itself


def binary_label(label: str | Column, positive: str = "spam", negative: str = "ham") -> Column:
    """Trimmed, lower-cased label to 1 (positive) or 0 (negative); anything else NULL."""
    c = F.lower(F.trim(F.col(label) if isinstance(label, str) else label))
    return F.when(c == positive, F.lit(1)).when(c == negative, F.lit(0))


def spam_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="message", outputCol="_words", pattern=r"\W+", toLowercase=True, minTokenLength=1),
        CountVectorizer(inputCol="_words", outputCol="_tf", vocabSize=1 << 16, minDF=2.0),
        IDF(inputCol="_tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_d", regParam=0.01, elasticNetParam=0.0, maxIter=50, tol=1e-6),
    ])


def spam_scores(model, rows: DataFrame) -> DataFrame:
    """msg_id, label, p_spam and prediction (1 exactly when p_spam > 0.5)."""
    p = vector_to_array("probability")[1]
    return model.transform(rows).select(
        "msg_id", F.col("label").cast("int").alias("label"), p.alias("p_spam"),
        F.when(p > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def words(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(JAVA_UNICODE + PIECE_PATTERN), 0)


def learn_vocabulary(spark: SparkSession, train_texts: DataFrame, text: str = "message", size: int = WORD_VOCAB) -> list[str]:
    """Special tokens, characters (alone and '##'-prefixed), then the ``size``
    most frequent words of the training texts (ties by word)."""
    w = train_texts.select(F.explode(words(text)).alias("w"))
    chars = sorted(r[0] for r in w.select(F.explode(F.split("w", "")).alias("ch")).where("ch != ''").distinct().collect())
    top = [r[0] for r in w.groupBy("w").count().orderBy(F.desc("count"), "w").limit(size).collect()]
    vocab = list(SPECIAL)
    seen = set(vocab)
    for tok in chars + ["##" + ch for ch in chars] + top:
        if tok not in seen:
            seen.add(tok)
            vocab.append(tok)
    return vocab


def wordpiece(word: str, index: dict[str, int], longest: int | None = None) -> list[int]:
    """Greedy longest-match-first segmentation of one word.

    No piece is longer than the ``longest`` entry of the vocabulary, so the time is in
    proportion to the word's length.
    """
    longest = longest or max(map(len, index))
    out, start = [], 0
    while start < len(word):
        end, found = min(len(word), start + longest), None
        while end > start:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            if piece in index:
                found = index[piece]
                break
            end -= 1
        if found is None:
            return [UNK_ID]
        out.append(found)
        start = end
    return out


def encode_subwords(spark: SparkSession, df: DataFrame, vocab: list[str], text: str = "message", max_length: int = MAX_LENGTH) -> DataFrame:
    """Adds ``ids``: [CLS] + subword ids + [SEP], cut to ``max_length``."""
    index = {t: i for i, t in enumerate(vocab)}
    bindex = spark.sparkContext.broadcast(index)
    pattern = re.compile(PIECE_PATTERN)

    def segment(texts: pd.Series) -> pd.Series:
        idx = bindex.value
        longest = max(map(len, idx))
        cache: dict[str, list[int]] = {}
        out = []
        for t in texts:
            ids = [CLS_ID]
            if t is not None:
                for w in pattern.findall(t.lower()):
                    if w not in cache:
                        cache[w] = wordpiece(w, idx, longest)
                    ids.extend(cache[w])
            ids = ids[: max_length - 1] + [SEP_ID]
            out.append(ids)
        return pd.Series(out)

    udf = F.pandas_udf(segment, ArrayType(IntegerType()))
    return df.withColumn("ids", udf(F.col(text)))


def pad_per_split(encoded: DataFrame, split: str = "split") -> DataFrame:
    """Pad ``ids`` with [PAD] to the longest sequence of its split; mask 1 on real tokens."""
    longest = encoded.groupBy(split).agg(F.max(F.size("ids")).alias("_len"))
    j = encoded.join(F.broadcast(longest), split)
    pad = F.array_repeat(F.lit(PAD_ID), F.col("_len") - F.size("ids"))
    return j.select(
        *[c for c in encoded.columns if c != "ids"],
        F.concat("ids", pad).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), F.size("ids")), F.array_repeat(F.lit(0), F.col("_len") - F.size("ids"))).alias("attention_mask"),
    )
