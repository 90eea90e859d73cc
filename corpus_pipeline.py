"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` takes the ``documents`` table through STAGES.  Each stage gets
all that the one before it kept, is written as Parquet under the cluster's shared
folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, language, near_duplicates, packing, secrets
from tessera.llm.storage import stored
from tessera.session import let_workers_import, scratch_path
from tessera.sources.tables import table_path


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` under column names that no operator adds, so a document's own ``score`` or the like does no harm."""
    return docs.toDF(*(f"doc__{c}" for c in docs.columns))


def named_as(docs: DataFrame) -> list[F.Column]:
    """The columns of ``docs`` by their own names again, out of a table made from ``set_aside(docs)``."""
    return [F.col(f"doc__{c}").alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or text, and those no learned language claims with a score of 0.35."""
    texts, labels = language.labelled_sample(docs, "text", "lang", "doc_id", per_language=300)
    own = set_aside(docs)
    found = language.identify_language(own, language.train_network(texts, labels), text="doc__text", keep=own.columns)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.35)).select(named_as(docs))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``__row``, unique also where ``doc_id`` is repeated or NULL; written once, so that it stays the same."""
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "row-keys")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by sharing 80 % of their five-word shingles, keep one: the smallest id, or a NULL one if all are."""
    rows = with_row_key(docs)
    groups = near_duplicates.near_duplicates(rows, "__row").select(F.col("id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    first = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(F.min(order)["__row"].alias("__row"))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all of a shorter one."""
    rows = with_row_key(docs)
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = decontamination.contamination(rows, benchmark, doc_id="__row").where("n_hit > 0").select(F.col("doc_id").alias("__row"))
    return rows.join(leaks, "__row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mark; ``n_chars`` follows the text."""
    found = secrets.find_secrets(set_aside(docs), scratch_path(spark, "secret-ledger"), text="doc__text")
    clean = found.withColumn("doc__text", secrets.redact("doc__text", "secret_spans"))
    length = F.when(F.size("secret_spans") > 0, F.length("doc__text").cast("long")).otherwise(F.col("doc__n_chars"))
    return clean.withColumn("doc__n_chars", length).select(named_as(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep=["doc_id"])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed pieces of the documents that every stage keeps."""
    let_workers_import(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
