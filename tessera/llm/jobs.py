"""Ready-made jobs over a folder of tables: ``name_job(spark, tables_dir)``.

Each applies an operator of this package to its whole table with production
settings and condenses the outcome to one short row per document, piece or capture.
``tokenizer_dir`` holds the vocabulary files and defaults to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    clustering, cross_entropy, decontamination, filter_audit, language, near_duplicates, packing, quality, secrets, simhash, token_counts, toxicity)
from tessera.session import let_workers_import, scratch_path
from tessera.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of the documents, never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def quality_by_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether it is long, varied and typical enough to keep."""
    judged = quality.quality_by_divergence(read(spark, tables_dir, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("typical")).alias("kept"), "char_distance", "word_distance")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs; the smallest id of each group is kept."""
    found = near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def identify_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a byte network trained on a sample of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    texts, labels = language.labelled_sample(docs.where(~held_out()), "text", "lang", "doc_id", per_language=300)
    found = language.identify_language(docs, language.train_network(texts, labels), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from a sample of the labelled ones; flagged from 0.3."""
    docs = read(spark, tables_dir, "documents")
    texts, labels = toxicity.labelled_texts(docs, read(spark, tables_dir, "labels").where(~held_out()), "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_ftrl(texts, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.token_counts(read(spark, tables_dir, "documents"), model, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of ten words or more of benchmark items, and of how many items.

    ``near_items`` names the items it holds only with other words put in, at most three within ten."""
    found = decontamination.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), slack=3)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, each distinct content scanned once under a new ledger."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, scratch_path(spark, "secret-ledger"))
    spans = F.col("secret_spans")
    number = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    joined = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))


def cross_entropy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good, against those labelled as bad."""
    labels = read(spark, tables_dir, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    return cross_entropy.cross_entropy_difference(read(spark, tables_dir, "documents"), labels, keep=["doc_id"])


def centroid_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every usable embedding, by ten exact rounds over eight centroids."""
    found = clustering.with_inertia(clustering.k_means(read(spark, tables_dir, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters keep and remove per source, in every order of applying them."""
    return filter_audit.filter_audit(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among those reached through fingerprints three bits apart."""
    found = simhash.simhash_groups(read(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
