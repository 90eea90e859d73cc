"""Rain-tomorrow models on the all-numeric weather table: least squares on the
0/1 target, k nearest neighbours, a Gini decision tree, L2 logistic
regression and an approximate RBF-kernel SVM, compared on one shared split.

All five models train on the same rows: complete rows of the numeric table,
split once by a seeded shuffle with exactly ceil(0.2 n) test rows.  Each
``*_job`` takes ``(spark, tables_dir)`` and returns one row per input row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as fx
from tessera.operators import linear as ls
from tessera.operators import logistic as lg
from tessera.operators import metrics as mx
from tessera.operators import prep, trees
from tessera.operators.models import complete_rows
from tessera.operators.neighbors import knn_vote, nearest_neighbours
from tessera.session import scratch_path
from tessera.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET = "rain_tomorrow"
SPLIT_SEED = 10
NEIGHBOURS = 4
C = 1.0
RFF_DIM = 300
RFF_SEED = 7
RFF_ROWS = 1000  # rows whose features a worker holds at a time


def modelling_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Complete numeric rows with their split, written once to the shared root
    (every model reads them), and the feature column names."""
    nt = fx.numeric_table(read_table(spark, tables_dir, "rain_obs"))
    feats = [c for c in nt.columns if c not in ("obs_id", TARGET)]
    split = prep.exact_split(complete_rows(nt, nt.columns), "obs_id", 0.2, SPLIT_SEED)
    path = scratch_path(spark, "rain_model_table")
    split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), feats


def numeric_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-numeric weather table every rain model starts from."""
    return fx.numeric_table(read_table(spark, tables_dir, "rain_obs"))


def linear_regression(d: DataFrame, feats: list[str]) -> DataFrame:
    train = d.where(F.col("split") == "train")
    fit = ls.solve(ls.total(ls.sufficient_stats(train, feats, [TARGET])))
    return d.select("obs_id", "split", F.col(TARGET).alias("actual"), ls.prediction(fit, feats, 0).alias("predicted"))


def knn_classifier(d: DataFrame, feats: list[str]) -> DataFrame:
    train, test = d.where(F.col("split") == "train"), d.where(F.col("split") == "test")
    votes = knn_vote(nearest_neighbours(train, test, feats, "obs_id", TARGET, NEIGHBOURS))
    return d.join(votes.withColumnRenamed("qid", "obs_id"), "obs_id", "left").select(
        "obs_id", "split", F.col(TARGET).alias("actual"),
        F.when(F.col("split") == "test", F.coalesce("predicted", F.lit(0.0))).alias("predicted"),
    )


def tree_classifier(d: DataFrame, feats: list[str]) -> DataFrame:
    """Gini tree on exact thresholds, grown until leaves are pure or no split separates their rows."""
    rain = F.col(TARGET)
    rows = d.withColumn("_dry", 1.0 - rain).withColumn("_rain", rain.cast("double")).withColumn("_weight", (F.col("split") == "train").cast("double"))
    found = trees.fit_predict(rows, feats, ["_dry", "_rain"], ["obs_id", "split", TARGET], weight="_weight").where("prediction is not null")
    return found.select(
        "obs_id", "split", rain.alias("actual"), F.when(F.get("prediction", F.lit(1)) > 0.5, 1.0).otherwise(0.0).alias("predicted"))


def fit_logistic_l2(train: DataFrame, feats: list[str]):
    """Weights (features, then bias) of the L2 logistic model with C = 1."""
    return lg.fit(train, feats, TARGET, C)


def logistic_l2(d: DataFrame, feats: list[str]) -> DataFrame:
    """L2-penalised logistic regression with a penalised intercept, C = 1,
    unscaled features; p_rain and the class for every row."""
    w = fit_logistic_l2(d.where(F.col("split") == "train"), feats)
    p = lg.probability(w, feats)
    return d.select(
        "obs_id", "split", F.col(TARGET).alias("actual"), p.alias("p_rain"),
        F.when(p > F.lit(0.5), 1.0).otherwise(0.0).alias("predicted"),
    )


def smaller_batches(batches: Iterator[pd.DataFrame], rows: int = RFF_ROWS) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo in range(0, len(batch), rows):
            yield batch[lo : lo + rows]


def random_fourier(d: DataFrame, feats: list[str], gamma: float, dim: int = RFF_DIM, seed: int = RFF_SEED) -> DataFrame:
    """Random Fourier features z(x) = sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma),
    b ~ U(0, 2 pi): their inner products approximate exp(-gamma |x - y|^2)."""
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(feats), dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dim)
    scale = math.sqrt(2.0 / dim)

    def run(batches):
        for pdf in smaller_batches(batches):
            z = scale * np.cos(pdf[feats].to_numpy(np.float64) @ W + b)
            yield pd.DataFrame({"obs_id": pdf["obs_id"].to_numpy(), "split": pdf["split"].to_numpy(),
                                TARGET: pdf[TARGET].to_numpy(), "z": list(z)})

    return d.select("obs_id", "split", TARGET, *feats).mapInPandas(
        run, f"obs_id long, split string, {TARGET} double, z array<double>"
    ).withColumn("features", array_to_vector("z")).drop("z")


def rbf_svm(d: DataFrame, feats: list[str]) -> DataFrame:
    """Soft-margin SVM with C = 1 on random Fourier features of the RBF kernel,
    gamma = 1 / (d * variance of all train feature values together)."""
    train = d.where(F.col("split") == "train")
    long = train.select(F.explode(F.array(*[F.col(c) for c in feats])).alias("v"))
    var = long.agg(F.var_pop("v")).first()[0] or 1.0
    gamma = 1.0 / (len(feats) * var)
    z = random_fourier(d, feats, gamma)
    ztrain = z.where(F.col("split") == "train")
    n = ztrain.count()
    model = LinearSVC(labelCol=TARGET, regParam=1.0 / (C * n), standardization=False, maxIter=300, tol=1e-8).fit(ztrain)
    return model.transform(z).select("obs_id", "split", F.col(TARGET).alias("actual"), F.col("prediction").alias("predicted"))


def linear_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_regression(*modelling_table(spark, tables_dir))


def knn_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knn_classifier(*modelling_table(spark, tables_dir))


def tree_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree_classifier(*modelling_table(spark, tables_dir))


def logistic_l2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistic_l2(*modelling_table(spark, tables_dir))


def rbf_svm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rbf_svm(*modelling_table(spark, tables_dir))


def rain_model_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-set metrics of the five models on one shared split (16 rows)."""
    d, feats = modelling_table(spark, tables_dir)
    test = F.col("split") == "test"
    lin = mx.regression_metrics(linear_regression(d, feats).where(test), "actual", "predicted")
    parts = [mx.metric_report("LinearRegression", lin, {"mae": "MAE", "mse": "MSE", "r2": "R2"})]
    for model, prefix, fn in (("KNN", "KNN", knn_classifier), ("DecisionTree", "Tree", tree_classifier),
                              ("LR", "LR", logistic_l2), ("SVM", "SVM", rbf_svm)):
        pred = fn(d, feats).where(test)
        prob = "p_rain" if model == "LR" else "predicted"
        m = mx.classification_metrics(pred, "actual", "predicted", prob)
        names = {"accuracy": f"{prefix}_Accuracy_Score", "jaccard": f"{prefix}_JaccardIndex", "f1": f"{prefix}_F1_Score"}
        if model == "LR":
            names["log_loss"] = "LR_Log_Loss"
        parts.append(mx.metric_report(model, m, names))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
