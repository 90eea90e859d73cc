"""Incremental maintenance of the student master as score batches arrive.

The stored state is two Parquet tables under one folder: per-student score
totals (exact decimal sum and count) and the master itself.  Applying a batch
adds the batch's per-student totals to the stored totals, recomputes master
rows only for students the batch touched, and keeps every other row as it
was.  Each applied batch is written as a new numbered version and then
recorded by a commit marker; a version without its marker (a run stopped
mid-batch) is ignored and rewritten, and a batch whose marker exists is
skipped, so re-running or resuming never repeats or loses a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.columns import attendance_pct
from tessera.session import list_names, write_marker
from tessera.operators.education import MASTER_COLUMNS, PLACEMENT_DEFAULTS, SCORE_SCALE

TOTALS_TYPE = DecimalType(28, SCORE_SCALE)


def _committed(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n) for n in list_names(spark, os.path.join(root, "_commits")) if n.isdigit())


def _commit(spark: SparkSession, root: str, version: int) -> None:
    write_marker(spark, os.path.join(root, "_commits", str(version)))


def batch_totals(scores: DataFrame) -> DataFrame:
    """Per-student exact sum and count of non-NULL scores in one batch."""
    v = F.col("score").cast(TOTALS_TYPE)
    return scores.groupBy("student_id").agg(
        F.sum(v).cast(TOTALS_TYPE).alias("score_sum"), F.count(v).alias("score_count"), F.count(F.lit(1)).alias("_rows")
    ).drop("_rows")


def merge_totals(old: DataFrame | None, new: DataFrame) -> DataFrame:
    if old is None:
        return new
    j = old.alias("o").join(new.alias("n"), "student_id", "full_outer")
    s = F.coalesce(F.col("o.score_sum"), F.lit(0).cast(TOTALS_TYPE)) + F.coalesce(F.col("n.score_sum"), F.lit(0).cast(TOTALS_TYPE))
    return j.select(
        "student_id",
        F.when(F.col("o.score_sum").isNull() & F.col("n.score_sum").isNull(), F.lit(None).cast(TOTALS_TYPE))
        .otherwise(s).cast(TOTALS_TYPE).alias("score_sum"),
        (F.coalesce(F.col("o.score_count"), F.lit(0)) + F.coalesce(F.col("n.score_count"), F.lit(0))).alias("score_count"),
    )


def master_rows(students: DataFrame, totals: DataFrame, attendance: DataFrame, placements: DataFrame) -> DataFrame:
    """Student master rows from stored totals: the same rules as the batch master."""
    avg = totals.select(
        "student_id",
        F.when(F.col("score_count") > 0, F.round(F.col("score_sum") / F.col("score_count"), 2)).cast("double").alias("avg_score"),
    )
    return (
        students.join(avg.hint("merge"), "student_id", "left")
        .join(attendance.hint("merge"), "student_id", "left")
        .join(placements.hint("merge"), "student_id", "left")
        .fillna(PLACEMENT_DEFAULTS)
        .withColumn("attendance_pct", attendance_pct("attended_classes", "total_classes"))
        .select(*MASTER_COLUMNS)
    )


def apply_batch(
    spark: SparkSession, root: str, version: int, batch: DataFrame,
    students: DataFrame, attendance: DataFrame, placements: DataFrame,
) -> bool:
    """Apply one score batch as ``version``; returns False when it was already applied."""
    done = _committed(spark, root)
    if version in done:
        return False
    prev = max((v for v in done if v < version), default=None)
    vdir = os.path.join(root, f"v{version}")
    new = batch_totals(batch)
    if prev is None:
        totals = new
        master = master_rows(students, totals, attendance, placements)
    else:
        pdir = os.path.join(root, f"v{prev}")
        old_totals = spark.read.parquet(os.path.join(pdir, "totals"))
        totals = merge_totals(old_totals, new)
        changed = new.select("student_id").distinct().hint("merge")  # a batch may touch every student
        old_master = spark.read.parquet(os.path.join(pdir, "master"))
        kept = old_master.join(changed, "student_id", "left_anti")
        fresh = master_rows(students.join(changed, "student_id", "left_semi"), totals, attendance, placements)
        master = kept.unionByName(fresh)
    totals.write.mode("overwrite").parquet(os.path.join(vdir, "totals"))
    master.write.mode("overwrite").parquet(os.path.join(vdir, "master"))
    _commit(spark, root, version)
    return True


def current_master(spark: SparkSession, root: str) -> DataFrame:
    done = _committed(spark, root)
    if not done:
        raise FileNotFoundError(f"no committed master under {root}")
    return spark.read.parquet(os.path.join(root, f"v{max(done)}", "master"))


def run_by_semester(
    spark: SparkSession, root: str, scores: DataFrame, students: DataFrame, attendance: DataFrame, placements: DataFrame
) -> DataFrame:
    """Apply the score rows semester by semester in ascending order."""
    semesters = sorted(r[0] for r in scores.select("semester").distinct().collect())
    for s in semesters:
        apply_batch(spark, root, int(s), scores.where(F.col("semester") == F.lit(s)), students, attendance, placements)
    return current_master(spark, root)
