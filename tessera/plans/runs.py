"""End-to-end runs of the education and energy analytics.

Each run loads its raw tables, builds the joined tables, registers them as
temporary views, runs the reports as Spark SQL, writes the master table and
fits the domain's model.  The result is one row per step: its name, its row
count and a short detail, so a scheduler can log what a run produced.  Every
report is also written as a Parquet table under the run's output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import education as ed
from tessera.operators import energy as en
from tessera.operators import models as md
from tessera.session import scratch_path
from tessera.sources import formats
from tessera.sources.tables import read_tables

# Each gives what the single report of the same name gives.
EDUCATION_REPORTS = {
    "attendance_by_major": """
        SELECT major, CAST(ROUND(AVG(CAST(attendance_pct AS DECIMAL(24, 2))), 2) AS DOUBLE) AS avg_attendance
        FROM academic_records GROUP BY major ORDER BY avg_attendance DESC NULLS LAST, major NULLS LAST""",
    "subject_performance": """
        SELECT subject, MAX(score) AS max_score, MIN(score) AS min_score,
               CAST(ROUND(AVG(CAST(score AS DECIMAL(24, 6))), 2) AS DOUBLE) AS avg_score
        FROM academic_records GROUP BY subject""",
    "placement_trends": """
        SELECT major, COUNT(*) AS total_students, SUM(is_placed) AS placed_students,
               CAST(ROUND(AVG(CAST(package_lpa AS DECIMAL(24, 6))), 2) AS DOUBLE) AS avg_package
        FROM academic_placements GROUP BY major""",
    "semester_report": """
        SELECT semester, CAST(ROUND(AVG(CAST(score AS DECIMAL(24, 6))), 2) AS DOUBLE) AS avg_semester_score,
               COUNT(*) AS exams_taken
        FROM academic_records GROUP BY semester""",
    "top_students": """
        SELECT name, major, CAST(ROUND(AVG(CAST(score AS DECIMAL(24, 6))), 2) AS DOUBLE) AS overall_avg
        FROM academic_records GROUP BY name, major
        ORDER BY overall_avg DESC NULLS LAST, name NULLS LAST, major NULLS LAST LIMIT 3""",
}

_KWH = "CAST(ROUND(SUM(CAST(energy_kwh AS DECIMAL(18, 3))), 2) AS DOUBLE)"
# Readings without a time form an hour and a month of their own, so the parts add up to the whole.
ENERGY_REPORTS = {
    "hourly_consumption": f"""
        SELECT HOUR(timestamp) AS hour_of_day, {_KWH} AS total_consumption
        FROM enriched_readings GROUP BY HOUR(timestamp) ORDER BY hour_of_day""",
    "region_usage": f"""
        SELECT region, {_KWH} AS total_usage
        FROM enriched_readings GROUP BY region ORDER BY total_usage DESC NULLS LAST, region NULLS LAST""",
    "category_usage": f"""
        SELECT category, COUNT(DISTINCT consumer_id) AS total_consumers, {_KWH} AS total_usage
        FROM enriched_readings GROUP BY category""",
    "monthly_consumption": f"""
        SELECT MONTH(timestamp) AS month, {_KWH} AS monthly_usage
        FROM enriched_readings GROUP BY MONTH(timestamp) ORDER BY month""",
    "peak_hours": f"""
        SELECT HOUR(timestamp) AS peak_hour, {_KWH} AS demand
        FROM enriched_readings GROUP BY HOUR(timestamp)
        ORDER BY demand DESC NULLS LAST, peak_hour NULLS LAST LIMIT 2""",
}


def _step(spark: SparkSession, name: str, df: DataFrame, out_dir: str, detail: str = "") -> tuple[str, int, str]:
    path = os.path.join(out_dir, name)
    formats.write_parquet(df, path)
    n = spark.read.parquet(path).count()
    return name, n, detail


def education_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["students", "scores", "attendance", "placements"])
    steps = [(f"load_{k}", v.count(), f"{len(v.columns)} columns") for k, v in t.items()]
    steps.append(_step(spark, "high_scores", ed.high_scores(t["scores"]), out_dir))
    steps.append(_step(spark, "student_totals", ed.student_totals(t["scores"]), out_dir))
    records = ed.academic_records(t["students"], t["scores"], t["attendance"])
    steps.append(_step(spark, "academic_records", records, out_dir))
    records = spark.read.parquet(os.path.join(out_dir, "academic_records"))
    placed = ed.academic_placements(records, t["placements"])
    steps.append(_step(spark, "major_performance", ed.major_performance(records), out_dir))
    records.createOrReplaceTempView("academic_records")
    placed.createOrReplaceTempView("academic_placements")
    for name, sql in EDUCATION_REPORTS.items():
        steps.append(_step(spark, name, spark.sql(sql), out_dir, "SQL report"))
    master = ed.student_master(t["students"], t["scores"], t["attendance"], t["placements"])
    steps.append(_step(spark, "master_analytics", master, out_dir))
    summary = md.placement_summary(spark, spark.read.parquet(os.path.join(out_dir, "master_analytics")),
                                   os.path.join(out_dir, "placement_model"))
    row = summary.first()
    steps.append(("placement_model", 1 if row else 0, f"auc={row['auc']}" if row else "no model: under 2 complete rows"))
    return spark.createDataFrame(steps, "step string, rows bigint, detail string")


def energy_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["consumers", "meter_readings", "weather"])
    steps = [(f"load_{k}", v.count(), f"{len(v.columns)} columns") for k, v in t.items()]
    readings, consumers = t["meter_readings"], t["consumers"]
    steps.append(_step(spark, "high_consumption", en.high_consumption(readings), out_dir))
    steps.append(_step(spark, "consumer_totals", en.consumer_totals(readings), out_dir))
    steps.append(_step(spark, "enriched_readings", en.enrich_readings(readings, consumers), out_dir))
    enriched = spark.read.parquet(os.path.join(out_dir, "enriched_readings"))
    enriched.createOrReplaceTempView("enriched_readings")
    steps.append(_step(spark, "region_energy", en.region_energy(readings, consumers), out_dir))
    for name, sql in ENERGY_REPORTS.items():
        steps.append(_step(spark, name, spark.sql(sql), out_dir, "SQL report"))
    steps.append(_step(spark, "energy_master", en.energy_master(readings, consumers, t["weather"]), out_dir))
    _, report = md.demand_model(spark.read.parquet(os.path.join(out_dir, "energy_master")))
    r = report.first()
    steps.append(("demand_model", 1, f"rmse={r['rmse']}"))
    return spark.createDataFrame(steps, "step string, rows bigint, detail string")


def education_analytics_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return education_run(spark, tables_dir, scratch_path(spark, "education_run"))


def energy_analytics_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy_run(spark, tables_dir, scratch_path(spark, "energy_run"))
