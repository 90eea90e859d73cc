"""Model evaluation as aggregations: ROC AUC, regression errors, binary
classification scores, confusion matrices and parity tables.

Each metric is one or two aggregate passes; partial aggregates combine
map-side, so only a handful of rows cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import prefix_sums


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """AUC of ``score`` for a 0/1 ``label``; ties count one half.

    Rows are first collapsed to one row per distinct score with its positive
    and negative counts, then each score's negatives-below count is a prefix
    sum over those distinct scores (bucketed, never in one task):
    AUC = sum(pos(s) * (neg_below(s) + neg(s) / 2)) / (P * N).
    """
    per = df.groupBy(score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"),
    )
    pre = prefix_sums(per, score, ["neg"])
    return pre.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("before_neg") + F.col("neg") / 2.0)).alias("_u"),
    ).select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
        .cast("double").alias("auc"),
    )


def regression_metrics(df: DataFrame, y: str, pred: str) -> DataFrame:
    """n, MAE, MSE, RMSE, R-squared and 100 - MAPE over non-NULL pairs."""
    d = df.where(F.col(y).isNotNull() & F.col(pred).isNotNull()).select(
        F.col(y).alias("y"), (F.col(pred) - F.col(y)).alias("e")
    )
    a = d.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg(F.col("e") * F.col("e")).alias("mse"),
        F.sum(F.col("e") * F.col("e")).alias("sse"),
        F.var_pop("y").alias("vy"),
        F.avg(F.when(F.col("y") != 0, 100.0 * F.abs("e") / F.col("y"))).alias("mape"),
    )
    return a.select(
        "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("vy") > 0, 1 - F.col("sse") / (F.col("vy") * F.col("n"))).alias("r2"),
        (F.lit(100.0) - F.col("mape")).alias("mape_accuracy"),
    )


def binary_counts(df: DataFrame, y: str, pred: str) -> DataFrame:
    """One row of TP, FP, FN, TN for class 1."""
    yc, pc = F.col(y), F.col(pred)
    return df.agg(
        F.count_if((yc == 1) & (pc == 1)).alias("tp"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"),
        F.count_if((yc == 0) & (pc == 0)).alias("tn"),
    )


def classification_metrics(df: DataFrame, y: str, pred: str, prob: str, eps: float = 1e-15) -> DataFrame:
    """n, accuracy, Jaccard, F1 and log loss of a binary forecast."""
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    q = F.when(F.col(y) == 1, p).otherwise(1 - p)
    yc, pc = F.col(y), F.col(pred)
    a = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((yc == 1) & (pc == 1)).alias("tp"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"),
        F.count_if((yc == 0) & (pc == 0)).alias("tn"),
        F.avg(-F.log(q)).alias("log_loss"),
    )
    den_j = F.col("tp") + F.col("fp") + F.col("fn")
    den_f = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return a.select(
        "n",
        F.try_divide(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        F.when(den_j > 0, F.col("tp") / den_j).otherwise(0.0).alias("jaccard"),
        F.when(den_f > 0, 2 * F.col("tp") / den_f).otherwise(0.0).alias("f1"),
        "log_loss",
    )


def confusion_matrix(spark: SparkSession, df: DataFrame, y: str, pred: str, classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Counts per (actual, predicted) cell, every cell present, zero when empty."""
    cells = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = df.groupBy(F.col(y).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        cells.join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        .orderBy("actual", "predicted")
    )


def actual_vs_predicted(df: DataFrame, y: str, pred: str, width: float = 50.0) -> DataFrame:
    """Per band of true value: rows, mean truth and mean prediction."""
    d = df.where(F.col(y).isNotNull() & F.col(pred).isNotNull())
    band: Column = (F.floor(F.col(y) / F.lit(width)) * F.lit(width)).cast("double")
    return d.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_actual"), F.avg(pred).alias("mean_predicted")
    ).orderBy("band_low")


def row_errors(y: str, pred: str) -> list[Column]:
    """Per-row absolute, squared and percentage error (percentage NULL when the truth is 0)."""
    e = F.col(pred) - F.col(y)
    return [
        F.abs(e).alias("abs_error"),
        (e * e).alias("squared_error"),
        F.try_divide(F.lit(100.0) * F.abs(e), F.col(y)).alias("pct_error"),
    ]


def metric_report(model: str, metrics: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row of metrics unpivoted to (model, metric, value) rows, named as given."""
    return metrics.select(
        F.lit(model).alias("model"),
        F.explode(F.array(*[F.struct(F.lit(label).alias("metric"), F.col(col).cast("double").alias("value"))
                            for col, label in names.items()])).alias("m"),
    ).select("model", "m.metric", "m.value")


def rank_classes(probs: str, names: list[str]) -> Column:
    """Classes by descending probability as (class, name, pct) structs; ties by class index."""
    arr = F.col(probs)
    idx = F.sequence(F.lit(0), F.size(arr) - 1)
    pairs = F.transform(idx, lambda i: F.struct((-F.get(arr, i)).alias("neg"), i.alias("cls")))
    table = F.array(*[F.lit(n) for n in names])
    return F.transform(
        F.array_sort(pairs),
        lambda s: F.struct(s["cls"].alias("class"), F.get(table, s["cls"]).alias("name"), (F.lit(-100.0) * s["neg"]).alias("pct")),
    )
