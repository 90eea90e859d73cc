"""Streaming and incremental jobs give the batch results, and restarts change nothing."""

import os

from helpers import assert_same_rows, duck
from pyspark.sql import Window

from tessera.plans import education_jobs as edj
from tessera.plans import energy_jobs as enj
from tessera.plans import stream_jobs as stj
from tessera.sources.tables import read_tables
from tessera.streaming import student_master as sm


def test_streaming_energy_master_equals_batch(spark, small, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    got = [tuple(r) for r in stj.streaming_energy_master(spark, small, out, ck).collect()]
    want = [tuple(r) for r in enj.energy_master_frame(spark, small).collect()]
    assert_same_rows(got, want)
    again = [tuple(r) for r in stj.streaming_energy_master(spark, small, out, ck).collect()]
    assert_same_rows(again, want)


def test_streaming_hourly_load_matches_sql_and_survives_restart(spark, odd, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    want = duck(odd).execute(enj.STREAMING_HOURLY_LOAD_SQL).fetchall()
    got = [tuple(r) for r in stj.streaming_hourly_load(spark, odd, out, ck).collect()]
    assert_same_rows(got, want)
    again = [tuple(r) for r in stj.streaming_hourly_load(spark, odd, out, ck).collect()]
    assert_same_rows(again, want)


def test_incremental_master_equals_batch_and_is_idempotent(spark, odd, tmp_path):
    root = str(tmp_path / "master")
    got = [tuple(r) for r in stj.incremental_student_master(spark, odd, root).collect()]
    want = [tuple(r) for r in edj.student_master_frame(spark, odd).collect()]
    assert_same_rows(got, want)
    versions = sorted(os.listdir(os.path.join(root, "_commits")))
    again = [tuple(r) for r in stj.incremental_student_master(spark, odd, root).collect()]
    assert_same_rows(again, want)
    assert sorted(os.listdir(os.path.join(root, "_commits"))) == versions


def test_hourly_load_counts_late_files_and_survives_a_stop_between_batches(spark, odd, tmp_path):
    """Readings as several files, the newest arrivals first, one file per batch, more files after a stop."""
    from pyspark.sql import functions as F

    from tessera.sources.tables import read_table
    from tessera.streaming import energy as se

    readings, consumers = read_table(spark, odd, "meter_readings"), read_table(spark, odd, "consumers")
    parts = readings.withColumn("part", F.ntile(4).over(Window.orderBy(F.desc("received_at")))).cache()
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (2, 4):
        for p in range(upto - 1, upto + 1):
            parts.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(folder)
        got = se.run_hourly_load(spark, folder, consumers, out, ck, max_files=1)
    want = duck(odd).execute(enj.STREAMING_HOURLY_LOAD_SQL).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_hourly_load_starts_with_an_empty_file_and_counts_undated_copies_once(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from tessera.sources.tables import read_table
    from tessera.streaming import energy as se

    readings, consumers = read_table(spark, odd, "meter_readings"), read_table(spark, odd, "consumers")
    undated = readings.withColumn("received_at", F.lit(None).cast(readings.schema["received_at"].dataType)).dropDuplicates(["reading_id"]).limit(500).persist()
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    run = lambda: {(r["region"], r["hour_start"]): r["readings"] for r in se.run_hourly_load(spark, folder, consumers, out, ck, max_files=1).collect()}
    undated.limit(0).coalesce(1).write.parquet(folder)
    assert run() == {}
    undated.coalesce(1).write.mode("append").parquet(folder)
    once = run()
    want = {(r["region"], r["hour_start"]): r["readings"] for r in se.hourly_load(undated, consumers).collect()}
    assert once == want and len(once) > 100
    undated.coalesce(1).write.mode("append").parquet(folder)
    assert run() == once


def test_no_student_table_is_sent_through_the_driver(spark, small):
    t = read_tables(spark, small, ["students", "scores", "attendance", "placements"])
    master = sm.master_rows(t["students"], sm.batch_totals(t["scores"]), t["attendance"], t["placements"])
    assert "Broadcast" not in master._jdf.queryExecution().executedPlan().toString()
