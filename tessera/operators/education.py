"""Student outcome reports: exam records, per-major and per-subject summaries,
the student master table and the joins that feed the placement model.

Every report takes DataFrames and returns a DataFrame.  Joins are equi-joins on
``student_id`` and ask for a merge of sorted rows: these tables compress so well
that Spark would take millions of students for a small table by its file size, and
send all of them through the driver to every executor.  Partial aggregation runs
map-side before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import attendance_pct, rounded_mean

# Scores are whole numbers; six decimals keep any fractional score exact as well.
SCORE_SCALE = 6


def high_scores(scores: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Exam rows with a score strictly above ``threshold``; a student can repeat."""
    return scores.where(F.col("score") > F.lit(threshold)).select("student_id", "score")


def with_attendance_pct(attendance: DataFrame) -> DataFrame:
    return attendance.withColumn("attendance_pct", attendance_pct("attended_classes", "total_classes"))


def academic_records(students: DataFrame, scores: DataFrame, attendance: DataFrame) -> DataFrame:
    """One row per (student, exam row, attendance sheet), with attendance percentage."""
    return (
        students.join(scores.hint("merge"), "student_id", "inner")
        .join(attendance.hint("merge"), "student_id", "inner")
        .select(
            "student_id", "name", "major", "subject", "semester", "score",
            "total_classes", "attended_classes",
            attendance_pct("attended_classes", "total_classes").alias("attendance_pct"),
        )
    )


def academic_placements(records: DataFrame, placements: DataFrame) -> DataFrame:
    """Each academic record joined to every placement row of its student."""
    return records.join(placements.hint("merge"), "student_id", "inner").select(
        *records.columns, "company", "package_lpa", "is_placed"
    )


def student_totals(scores: DataFrame) -> DataFrame:
    """Unrounded score total per student id, repeated rows counting each time."""
    return scores.groupBy("student_id").agg(F.sum("score").alias("total_score"))


def student_avg_score(scores: DataFrame, places: int = 2) -> DataFrame:
    """Mean score per student id, rounded half-up; NULL when all scores are NULL."""
    return scores.groupBy("student_id").agg(rounded_mean("score", SCORE_SCALE, places).alias("avg_score"))


def major_performance(records: DataFrame) -> DataFrame:
    """Mean score and mean attendance per major, each exam row weighing once."""
    return records.groupBy("major").agg(
        rounded_mean("score", SCORE_SCALE, 2).alias("avg_score"),
        rounded_mean("attendance_pct", 2, 2).alias("avg_attendance"),
    )


def major_performance_by_student(records: DataFrame) -> DataFrame:
    """Mean score and attendance per major with each student weighing once.

    The first aggregation collapses exam rows to one row per (major, student),
    so the second shuffle carries one row per student, not per exam.
    """
    per_student = records.groupBy("major", "student_id").agg(
        F.avg("score").alias("s"), F.avg("attendance_pct").alias("a")
    )
    return per_student.groupBy("major").agg(
        F.countDistinct("student_id").alias("students"),
        F.round(F.avg("s"), 2).alias("avg_score"),
        F.round(F.avg("a"), 2).alias("avg_attendance"),
    )


def attendance_by_major(records: DataFrame) -> DataFrame:
    """Mean attendance per major, highest first, ties by major, NULL means last."""
    return (
        records.groupBy("major")
        .agg(rounded_mean("attendance_pct", 2, 2).alias("avg_attendance"))
        .orderBy(F.col("avg_attendance").desc_nulls_last(), F.col("major").asc_nulls_last())
    )


def subject_performance(records: DataFrame) -> DataFrame:
    """Highest, lowest and mean score per subject as written."""
    return records.groupBy("subject").agg(
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
        rounded_mean("score", SCORE_SCALE, 2).alias("avg_score"),
    )


def placement_trends(records_with_placements: DataFrame) -> DataFrame:
    """Per major: joined exam-and-placement rows, placed rows and mean package."""
    return records_with_placements.groupBy("major").agg(
        F.count(F.lit(1)).alias("total_students"),
        F.sum("is_placed").cast("bigint").alias("placed_students"),
        rounded_mean("package_lpa", SCORE_SCALE, 2).alias("avg_package"),
    )


def semester_report(records: DataFrame) -> DataFrame:
    """Mean score and number of exam rows per semester."""
    return records.groupBy("semester").agg(
        rounded_mean("score", SCORE_SCALE, 2).alias("avg_semester_score"),
        F.count(F.lit(1)).alias("exams_taken"),
    )


def top_students(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` (name, major) groups with the highest rounded mean score.

    ``orderBy(...).limit(k)`` plans as a take-ordered top-k: each partition
    keeps k rows and only those reach the final merge.
    """
    return (
        records.groupBy("name", "major")
        .agg(rounded_mean("score", SCORE_SCALE, 2).alias("overall_avg"))
        .orderBy(
            F.col("overall_avg").desc_nulls_last(),
            F.col("name").asc_nulls_last(),
            F.col("major").asc_nulls_last(),
        )
        .limit(k)
    )


def student_profile(
    students: DataFrame, scores: DataFrame, attendance: DataFrame, placements: DataFrame
) -> DataFrame:
    """Every student with mean score, attendance sheets and placement rows,
    NULL where absent: the student master before placement defaults."""
    return (
        students.join(student_avg_score(scores).hint("merge"), "student_id", "left")
        .join(attendance.hint("merge"), "student_id", "left")
        .join(placements.hint("merge"), "student_id", "left")
        .select("student_id", "name", "major", "avg_score", "total_classes", "attended_classes",
                "company", "package_lpa", "is_placed")
    )


MASTER_COLUMNS = [
    "student_id", "name", "major", "avg_score", "total_classes", "attended_classes",
    "company", "package_lpa", "is_placed", "attendance_pct",
]

PLACEMENT_DEFAULTS = {"company": "Unplaced", "package_lpa": 0.0, "is_placed": 0}


def student_master(
    students: DataFrame, scores: DataFrame, attendance: DataFrame, placements: DataFrame
) -> DataFrame:
    """One row per student and combination of attendance sheet and placement row.

    Every student is kept; missing scores and attendance stay NULL, while a
    missing placement becomes 'Unplaced' with a 0.0 package.
    """
    avg = student_avg_score(scores)
    return (
        students.join(avg.hint("merge"), "student_id", "left")
        .join(attendance.hint("merge"), "student_id", "left")
        .join(placements.hint("merge"), "student_id", "left")
        .fillna(PLACEMENT_DEFAULTS)
        .withColumn("attendance_pct", attendance_pct("attended_classes", "total_classes"))
        .select(*MASTER_COLUMNS)
    )

