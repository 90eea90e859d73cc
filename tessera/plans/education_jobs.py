"""Education report jobs: each takes ``(spark, tables_dir)``, reads the raw
student tables and returns the report as a lazy DataFrame.

Each ``*_SQL`` constant states the same report as plain SQL over the raw
tables (registered as views under their table names); the test-suite runs it
on an independent SQL engine and compares the results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import education as ed
from tessera.session import scratch_path
from tessera.sources import formats
from tessera.sources.tables import read_table, read_tables


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["students", "scores", "attendance"])
    return ed.academic_records(t["students"], t["scores"], t["attendance"])


def _records_with_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.academic_placements(_records(spark, tables_dir), read_table(spark, tables_dir, "placements"))


def high_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.high_scores(read_table(spark, tables_dir, "scores"))


def academic_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def academic_placements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records_with_placements(spark, tables_dir)


def student_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.student_totals(read_table(spark, tables_dir, "scores"))


def student_avg_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.student_avg_score(read_table(spark, tables_dir, "scores"))


def major_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.major_performance(_records(spark, tables_dir))


def major_performance_by_student_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.major_performance_by_student(_records(spark, tables_dir))


def attendance_by_major_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.attendance_by_major(_records(spark, tables_dir))


def subject_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.subject_performance(_records(spark, tables_dir))


def placement_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.placement_trends(_records_with_placements(spark, tables_dir))


def semester_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.semester_report(_records(spark, tables_dir))


def top_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.top_students(_records(spark, tables_dir))


def student_master_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["students", "scores", "attendance", "placements"])
    return ed.student_master(t["students"], t["scores"], t["attendance"], t["placements"])


def student_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["students", "scores", "attendance", "placements"])
    return ed.student_profile(t["students"], t["scores"], t["attendance"], t["placements"])


MASTER_FOLDER = "master_analytics"


def write_student_master(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the student master to ``<output_dir>/master_analytics`` (replacing it) and read it back."""
    path = os.path.join(output_dir, MASTER_FOLDER)
    formats.write_parquet(student_master_frame(spark, tables_dir), path)
    return spark.read.parquet(path)


def student_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_student_master(spark, tables_dir, scratch_path(spark, "output"))


# Academic records in SQL: the common table expression every report below starts from.
RECORDS_CTE = """
WITH records AS (
  SELECT s.student_id, s.name, s.major, sc.subject, sc.semester, sc.score,
         a.total_classes, a.attended_classes,
         CASE WHEN a.total_classes = 0 THEN NULL
              ELSE CAST(ROUND(CAST(a.attended_classes AS DECIMAL(20,0)) * 100
                              / CAST(a.total_classes AS DECIMAL(20,0)), 2) AS DOUBLE) END AS attendance_pct
  FROM students s JOIN scores sc ON s.student_id = sc.student_id
  JOIN attendance a ON s.student_id = a.student_id
)
"""

HIGH_SCORES_SQL = "SELECT student_id, score FROM scores WHERE score > 80.0"

ACADEMIC_RECORDS_SQL = RECORDS_CTE + "SELECT * FROM records"

ACADEMIC_PLACEMENTS_SQL = RECORDS_CTE + """
SELECT r.*, p.company, p.package_lpa, p.is_placed
FROM records r JOIN placements p ON r.student_id = p.student_id
"""

STUDENT_TOTALS_SQL = "SELECT student_id, SUM(score) AS total_score FROM scores GROUP BY student_id"

STUDENT_AVG_SCORE_SQL = """
SELECT student_id, CAST(ROUND(AVG(CAST(score AS DECIMAL(24,6))), 2) AS DOUBLE) AS avg_score
FROM scores GROUP BY student_id
"""

MAJOR_PERFORMANCE_SQL = RECORDS_CTE + """
SELECT major,
       CAST(ROUND(AVG(CAST(score AS DECIMAL(24,6))), 2) AS DOUBLE) AS avg_score,
       CAST(ROUND(AVG(CAST(attendance_pct AS DECIMAL(24,2))), 2) AS DOUBLE) AS avg_attendance
FROM records GROUP BY major
"""

MAJOR_PERFORMANCE_BY_STUDENT_SQL = RECORDS_CTE + """
, per_student AS (
  SELECT major, student_id, AVG(score) AS s, AVG(attendance_pct) AS a FROM records GROUP BY major, student_id
)
SELECT major, COUNT(DISTINCT student_id) AS students,
       ROUND(AVG(s), 2) AS avg_score, ROUND(AVG(a), 2) AS avg_attendance
FROM per_student GROUP BY major
"""

ATTENDANCE_BY_MAJOR_SQL = RECORDS_CTE + """
SELECT major, CAST(ROUND(AVG(CAST(attendance_pct AS DECIMAL(24,2))), 2) AS DOUBLE) AS avg_attendance
FROM records GROUP BY major ORDER BY avg_attendance DESC NULLS LAST, major ASC NULLS LAST
"""

SUBJECT_PERFORMANCE_SQL = RECORDS_CTE + """
SELECT subject, MAX(score) AS max_score, MIN(score) AS min_score,
       CAST(ROUND(AVG(CAST(score AS DECIMAL(24,6))), 2) AS DOUBLE) AS avg_score
FROM records GROUP BY subject
"""

PLACEMENT_TRENDS_SQL = RECORDS_CTE + """
SELECT r.major, COUNT(*) AS total_students, SUM(p.is_placed) AS placed_students,
       CAST(ROUND(AVG(CAST(p.package_lpa AS DECIMAL(24,6))), 2) AS DOUBLE) AS avg_package
FROM records r JOIN placements p ON r.student_id = p.student_id
GROUP BY r.major
"""

SEMESTER_REPORT_SQL = RECORDS_CTE + """
SELECT semester, CAST(ROUND(AVG(CAST(score AS DECIMAL(24,6))), 2) AS DOUBLE) AS avg_semester_score,
       COUNT(*) AS exams_taken
FROM records GROUP BY semester
"""

TOP_STUDENTS_SQL = RECORDS_CTE + """
SELECT name, major, CAST(ROUND(AVG(CAST(score AS DECIMAL(24,6))), 2) AS DOUBLE) AS overall_avg
FROM records GROUP BY name, major
ORDER BY overall_avg DESC NULLS LAST, name ASC NULLS LAST, major ASC NULLS LAST
LIMIT 3
"""

STUDENT_PROFILE_SQL = """
WITH avg AS (SELECT student_id, CAST(ROUND(AVG(CAST(score AS DECIMAL(24,6))), 2) AS DOUBLE) AS avg_score
             FROM scores GROUP BY student_id)
SELECT s.student_id, s.name, s.major, a.avg_score, t.total_classes, t.attended_classes, p.company, p.package_lpa, p.is_placed
FROM students s LEFT JOIN avg a ON s.student_id = a.student_id
LEFT JOIN attendance t ON s.student_id = t.student_id
LEFT JOIN placements p ON s.student_id = p.student_id
"""
