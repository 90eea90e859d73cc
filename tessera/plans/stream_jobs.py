"""Continuous and incremental jobs: the energy master and hourly regional load
built from readings read as a stream, and the student master kept up to date
batch by batch.  Each ``*_job`` takes ``(spark, tables_dir)`` and writes under
a fresh folder of the shared checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path
from tessera.sources.tables import read_table, read_tables, table_path
from tessera.streaming import energy as se
from tessera.streaming import student_master as sm


def streaming_energy_master(spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str) -> DataFrame:
    return se.run_energy_master(
        spark, table_path(tables_dir, "meter_readings"), read_table(spark, tables_dir, "consumers"),
        read_table(spark, tables_dir, "weather"), output_dir, checkpoint_dir,
    )


def streaming_energy_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "energy_master_stream")
    return streaming_energy_master(spark, tables_dir, os.path.join(root, "out"), os.path.join(root, "checkpoint"))


def streaming_hourly_load(spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str) -> DataFrame:
    return se.run_hourly_load(
        spark, table_path(tables_dir, "meter_readings"), read_table(spark, tables_dir, "consumers"), output_dir, checkpoint_dir
    )


def streaming_hourly_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "hourly_load_stream")
    return streaming_hourly_load(spark, tables_dir, os.path.join(root, "out"), os.path.join(root, "checkpoint"))


def incremental_student_master(spark: SparkSession, tables_dir: str, master_root: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["students", "scores", "attendance", "placements"])
    return sm.run_by_semester(spark, master_root, t["scores"], t["students"], t["attendance"], t["placements"])


def incremental_student_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_student_master(spark, tables_dir, scratch_path(spark, "student_master_incremental"))
