"""Review text jobs: tokens, vocabulary, id sequences, the embedding classifier,
its predictions, token embeddings and integrated-gradient explanations.

Each ``*_job`` takes ``(spark, tables_dir)``.  The classifier is trained by
``embedding_classifier_job`` and published under the shared checkpoint root with its
vocabulary and settings.  The prediction and explanation jobs load the latest version,
training one first only when there is none, and encode texts with that vocabulary, so
an unchanged review keeps its prediction when the table changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import label_name, seeded_unit
from tessera.operators import embedding_net as net
from tessera.operators import metrics as mx
from tessera.operators import text as tx
from tessera.plans.model_jobs import model_dir
from tessera.session import scratch_path
from tessera.sources.model_store import latest, publish
from tessera.sources.tables import read_table

VALIDATION_SEED = 42
VALIDATION_SHARE = 0.1


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.review_corpus(read_table(spark, tables_dir, "reviews"))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.build_vocabulary(corpus(spark, tables_dir).where(F.col("split") == "train"))


def encoded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Encoded corpus (review_id, label, split, token_ids) and the vocabulary list."""
    c = corpus(spark, tables_dir)
    words = tx.vocabulary_lists(tx.build_vocabulary(c.where(F.col("split") == "train")))
    enc = c.select("review_id", "label", "split", tx.encode_column(F.col("tokens"), words).alias("token_ids"))
    return enc, words


def tokenize_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.tokenize_words(read_table(spark, tables_dir, "reviews"))


def build_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary(spark, tables_dir)


def encode_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc, _ = encoded(spark, tables_dir)
    return enc.select("review_id", "label", "token_ids")


def decode_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc, words = encoded(spark, tables_dir)
    return tx.decode_sequences(enc, words)


def _materialized(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared root and read it back: the training
    loop scans it every epoch, and the written copy cuts the lineage."""
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_classifier(spark: SparkSession, tables_dir: str, epochs: int = 5) -> tuple[net.ReviewModel, DataFrame]:
    """Train on 90% of the training reviews, validate on the disjoint 10% and
    publish the model; returns it with the per-epoch history."""
    enc, words = encoded(spark, tables_dir)
    train = enc.where(F.col("split") == "train").withColumn("_u", seeded_unit(VALIDATION_SEED, "review_id"))
    data = _materialized(spark, train, "review_training")
    fit = data.where(F.col("_u") >= F.lit(VALIDATION_SHARE))
    val = data.where(F.col("_u") < F.lit(VALIDATION_SHARE))
    cfg = net.NetConfig()
    weights, history = net.train(spark, fit, val, epochs, cfg)
    model = net.ReviewModel(weights, words, cfg)
    publish(spark, model_dir(spark, tables_dir, "reviews"), lambda folder: model.save(spark, folder))
    return model, spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, val_accuracy double")


def trained_model(spark: SparkSession, tables_dir: str) -> net.ReviewModel:
    """The model published last; one is trained if there is none."""
    folder = latest(spark, model_dir(spark, tables_dir, "reviews"))
    return net.ReviewModel.load(spark, folder) if folder else train_classifier(spark, tables_dir)[0]


def test_documents(spark: SparkSession, tables_dir: str, model: net.ReviewModel) -> DataFrame:
    """Test reviews as ids of the model's own vocabulary."""
    return tx.encode_sequences(corpus(spark, tables_dir).where(F.col("split") == "test"), model.words)


def embedding_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_classifier(spark, tables_dir)[1]


def classify_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = trained_model(spark, tables_dir)
    pred = net.predict(spark, test_documents(spark, tables_dir, model), model.weights, model.cfg)
    return pred.select(
        "review_id", "label", "probs", "predicted",
        label_name("predicted", tx.REVIEW_CLASS_NAMES).alias("predicted_name"),
        (F.lit(100.0) * F.array_max("probs")).alias("confidence_pct"),
    )


def review_confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the trained classifier takes test reviews of each class for each other one; nine rows."""
    names = tx.REVIEW_CLASS_NAMES
    pairs = [(a, names[a], p, names[p]) for a in range(len(names)) for p in range(len(names))]
    grid = spark.createDataFrame(pairs, "actual int, actual_name string, predicted int, predicted_name string")
    found = classify_texts_job(spark, tables_dir).groupBy(F.col("label").cast("int").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("reviews"))
    return grid.join(found, ["actual", "predicted"], "left").select(
        "actual", "actual_name", "predicted", "predicted_name", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"))


def embed_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedding of every non-padding token of every test review.

    The embedding table has one row per vocabulary entry (a fixed bound), so
    it is broadcast to the exploded tokens.
    """
    model = trained_model(spark, tables_dir)
    docs = test_documents(spark, tables_dir, model)
    toks = docs.select("review_id", F.posexplode("token_ids").alias("position", "token_id")).where(F.col("token_id") != 0)
    table = net.embedding_table(spark, model.weights, model.cfg)
    return toks.join(F.broadcast(table), "token_id").select(
        "review_id", F.col("position").cast("int"), "token_id", "embedding"
    )


def attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, position, token, attribution) for every test review's non-padding tokens."""
    model = trained_model(spark, tables_dir)
    ig = net.integrated_gradients(spark, test_documents(spark, tables_dir, model), model.weights, 50, model.cfg)
    table = F.array(*[F.lit(w) for w in model.words])
    return ig.select("review_id", "position", F.get(table, F.col("token_id")).alias("token"), "attribution")


def word_attributions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each word speaks for its reviews' true class, over all test reviews.

    Words are first summed within a review, so a word that stands in most
    reviews is combined before it is sent anywhere.
    """
    labels = read_table(spark, tables_dir, "reviews").select("review_id", "label")
    per_review = attributions(spark, tables_dir).groupBy("review_id", "token").agg(F.count(F.lit(1)).alias("n"), F.sum("attribution").alias("total"))
    out = per_review.join(labels, "review_id").groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("n").alias("occurrences"), (F.sum("total") / F.sum("n")).alias("mean_attribution"))
    return out.select("label", label_name("label", tx.REVIEW_CLASS_NAMES).alias("label_name"), "token", "reviews", "occurrences", "mean_attribution")


def integrated_gradients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributions(spark, tables_dir)


def top_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.top_tokens(attributions(spark, tables_dir))


def normalize_attributions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.normalize_attributions(attributions(spark, tables_dir))


def review_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole review job: train, classify every test review and list its five
    most influential tokens with their display-scaled attributions."""
    train_classifier(spark, tables_dir)
    attr = _materialized(spark, tx.normalize_attributions(attributions(spark, tables_dir)), "review_attributions")
    top = tx.top_tokens(attr).join(attr.select("review_id", "position", "normalized"), ["review_id", "position"])
    pred = classify_texts_job(spark, tables_dir).select(
        "review_id", "label", "predicted", "predicted_name", "confidence_pct",
        mx.rank_classes("probs", tx.REVIEW_CLASS_NAMES).alias("ranked_classes"),
    )
    return top.join(pred, "review_id").select(
        "review_id", "label", "predicted", "predicted_name", "confidence_pct", "ranked_classes",
        "rank", "position", "token", "attribution", "normalized",
    )


_TOKENS = (
    "list_filter(regexp_split_to_array(regexp_replace(lower(text), '" + tx.ASCII_PUNCTUATION_CLASS + "', '', 'g'), '"
    + tx.WHITESPACE_RUN + "'), lambda x: x <> '')"
)

TOKENIZE_WORDS_SQL = f"SELECT review_id, {_TOKENS} AS tokens FROM reviews"

_VOCAB_CTE = f"""
WITH toks AS (SELECT review_id, label, split, {_TOKENS} AS toks FROM reviews WHERE label < 3),
freq AS (SELECT t AS token, COUNT(*) AS frequency FROM (SELECT unnest(toks) AS t FROM toks WHERE split = 'train') GROUP BY t),
ranked AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY frequency DESC, token) + 1 AS INTEGER) AS token_id, token, frequency FROM freq),
vocab AS (SELECT 0 AS token_id, '' AS token, CAST(NULL AS BIGINT) AS frequency
          UNION ALL SELECT 1, '[UNK]', NULL UNION ALL SELECT * FROM ranked WHERE token_id <= 999)
"""

BUILD_VOCABULARY_SQL = _VOCAB_CTE + "SELECT * FROM vocab"

_ENCODED_CTE = _VOCAB_CTE + """
, pieces AS (SELECT review_id, generate_subscripts(toks[1:50], 1) AS pos, unnest(toks[1:50]) AS tok FROM toks),
ids AS (SELECT p.review_id, list(COALESCE(v.token_id, 1) ORDER BY p.pos) AS ids
        FROM pieces p LEFT JOIN vocab v ON v.token = p.tok GROUP BY p.review_id),
encoded AS (SELECT t.review_id, t.label, CAST(list_resize(COALESCE(i.ids, []), 50, 0) AS INTEGER[]) AS token_ids
            FROM toks t LEFT JOIN ids i ON t.review_id = i.review_id)
"""

ENCODE_SEQUENCES_SQL = _ENCODED_CTE + "SELECT * FROM encoded"

DECODE_SEQUENCES_SQL = _ENCODED_CTE + """
, words AS (SELECT list(token ORDER BY token_id) AS w FROM vocab)
SELECT review_id, list_transform(token_ids, lambda i: w[i + 1]) AS words FROM encoded, words
"""
