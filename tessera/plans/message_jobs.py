"""Message jobs: the spam classifier and subword encoding of the SMS messages.
Each ``*_job`` takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as mx
from tessera.operators import prep
from tessera.operators import subwords as sw
from tessera.plans.model_jobs import model_dir
from tessera.session import scratch_path, written_once
from tessera.sources.model_store import publish
from tessera.sources.tables import read_table

SPLIT_SEED = 42


def labelled_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a ham/spam label (trimmed, any case) and a text, split
    by a seeded shuffle with exactly ceil(0.2 n) rows in test, written once."""
    m = read_table(spark, tables_dir, "messages")
    eligible = m.select("msg_id", sw.binary_label("label").alias("label"), "message").where(
        F.col("label").isNotNull() & F.col("message").isNotNull()
    )
    path = scratch_path(spark, "labelled_messages")
    prep.exact_split(eligible, "msg_id", 0.2, SPLIT_SEED).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def spam_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on train rows only, save the model with its held-out errors, and score the held-out messages."""
    d = labelled_messages(spark, tables_dir).withColumn("label_d", F.col("label").cast("double"))
    model = sw.spam_pipeline().fit(d.where(F.col("split") == "train"))
    scores = written_once(sw.spam_scores(model, d.where(F.col("split") == "test")), "spam_scores")
    errors = mx.classification_metrics(scores, "label", "prediction", "p_spam")

    def save(folder: str) -> None:
        model.save(os.path.join(folder, "pipeline"))
        errors.write.parquet(os.path.join(folder, "held_out_errors"))

    publish(spark, model_dir(spark, tables_dir, "spam"), save)
    return scores


def spam_detection_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole spam job, from raw messages to the confusion matrix of the held-out ones; always four rows.

    Log loss and the other held-out errors are saved with the model.
    """
    found = spam_classifier_job(spark, tables_dir).groupBy(F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return grid.join(found, ["actual", "predicted"], "left").select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("messages"))


def encode_subwords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WordPiece ids and attention masks of every message, also of those without a
    usable label or text, padded to the longest sequence of its split.  A fifth of all
    messages is in test; the vocabulary comes from the others."""
    m = read_table(spark, tables_dir, "messages").select("msg_id", sw.binary_label("label").alias("label"), "message")
    d = written_once(prep.exact_split(m, "msg_id", 0.2, SPLIT_SEED), "split_messages")
    vocab = sw.learn_vocabulary(spark, d.where(F.col("split") == "train"))
    # Written once: padding needs each split's longest sequence and then the
    # sequences themselves, and the segmentation should run only once.
    ids = sw.encode_subwords(spark, d, vocab).select("msg_id", "split", "label", "ids")
    return sw.pad_per_split(written_once(ids, "subword_ids"))
