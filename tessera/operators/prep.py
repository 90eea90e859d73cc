"""Data preparation: reproducible splits and folds, category indexing, slices,
class filters, completeness filters, summaries and quick looks.

Every seeded operator draws from a hash of (seed, row key), never from row
position, so the same seed gives the same rows at any partitioning and on
re-execution after a lost executor.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import label_name, seeded_order, seeded_unit
from tessera.operators.ranking import exact_quantiles, global_rank, hash_bucket, ordered_rank


def random_split(df: DataFrame, key: str, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Tag each row 'train' or 'test' by an independent seeded draw on its key."""
    cut = weights[0] / (weights[0] + weights[1])
    return df.withColumn("split", F.when(seeded_unit(seed, key) < F.lit(cut), "train").otherwise("test"))


def seeded_rank(df: DataFrame, key: str, seed: int) -> DataFrame:
    """0-based position of each row in a seeded shuffle, ``_pos``; ties broken by key."""
    h = seeded_order(seed, key)
    return global_rank(df.withColumn("_h", h), hash_bucket(F.col("_h")), [F.col("_h"), F.col(key)], "_pos").drop("_h")


def exact_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded shuffle with exactly ceil(test_share * n) rows tagged 'test'."""
    n = df.count()
    k = math.ceil(test_share * n - 1e-9)
    return seeded_rank(df, key, seed).withColumn(
        "split", F.when(F.col("_pos") < F.lit(k), "test").otherwise("train")
    ).drop("_pos")


def kfold_assign(df: DataFrame, key: str, k: int = 5, seed: int = 100) -> DataFrame:
    """Seeded shuffle dealt round-robin into ``k`` folds: sizes differ by at most one."""
    return seeded_rank(df, key, seed).withColumn("fold", (F.col("_pos") % F.lit(k)).cast("int")).drop("_pos")


def percent_slices(df: DataFrame, key: str, share: float = 0.9) -> DataFrame:
    """The leading and trailing ``share`` of rows in ``key`` order as slices
    'head' and 'tail'; m = round(share * n), halves up.  A row in both slices
    appears twice.
    """
    n = df.count()
    m = math.floor(share * n + 0.5)
    ranked = ordered_rank(df, [key], "_pos")
    head = ranked.where(F.col("_pos") < F.lit(m)).withColumn("slice", F.lit("head"))
    tail = ranked.where(F.col("_pos") >= F.lit(n - m)).withColumn("slice", F.lit("tail"))
    return head.unionByName(tail).drop("_pos")


def index_by_frequency(df: DataFrame, c: str, out: str) -> DataFrame:
    """Index the values of ``c`` by descending frequency (ties by text) as a double.

    Only the distinct values are ranked; NULL gets no index.
    """
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    idx = counts.select(
        c, (F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col(c).asc())) - 1).cast("double").alias(out)
    )
    return df.join(idx, c, "left")


def filter_classes(df: DataFrame, label: str = "label", k: int = 3) -> DataFrame:
    return df.where(F.col(label) < F.lit(k))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL and no NaN in any of ``columns``."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.where(cond)


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column; without values, count 0 and NULLs.

    The table is unpivoted to (column_name, value) so one aggregation handles
    every column; the quartiles are exact and computed by distributed ranking
    (``exact_quantiles``), never by gathering a column in one task.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("x")
    ).select("x.*").where(F.col("v").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    qs = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75])
    quart = qs.groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    quart = quart.select("column_name", *[F.col(f"`{c}`").alias(n) for c, n in zip(quart.columns[1:], ["p25", "p50", "p75"])])
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(agg, "column_name", "left").join(quart, "column_name", "left").orderBy(order).select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def first_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key``: a per-partition top-n, then a merge."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def sample_rows(df: DataFrame, key: str, n: int = 5, seed: int = 7) -> DataFrame:
    """``n`` distinct rows, each equally likely, reproducible for ``seed``.

    The rows with the ``n`` smallest seeded hashes of the key form a uniform
    sample without replacement; ordering by that hash plans as a top-n.
    """
    return df.withColumn("_h", seeded_order(seed, key)).orderBy("_h", key).limit(n).drop("_h")


def with_label_name(df: DataFrame, names: list[str], label: str = "label") -> DataFrame:
    return df.withColumn("label_name", label_name(label, names))
