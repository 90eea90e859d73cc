"""Small steps on made-up rows, with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import label_name
from tessera.operators import energy, metrics, prep, text
from tessera.sources import tables


def test_a_missing_or_retyped_column_stops_the_load(spark, tmp_path):
    good = spark.createDataFrame([("C1", "North", None)], "consumer_id string, region string, category string")
    folder = lambda name, df: df.write.parquet(str(tmp_path / name / "consumers.parquet")) or str(tmp_path / name)
    read = tables.read_table(spark, folder("good", good.withColumn("more", F.lit(1))), "consumers")
    assert [tuple(r) for r in read.collect()] == [("C1", "North", None)]
    with pytest.raises(ValueError, match="region is missing"):
        tables.read_table(spark, folder("missing", good.drop("region")), "consumers")
    with pytest.raises(TypeError, match="region is int"):
        tables.read_table(spark, folder("retyped", good.withColumn("region", F.lit(1))), "consumers")


def test_shapes_count_stored_rows_and_columns(spark):
    a, b = spark.range(7), spark.createDataFrame([], "x int, y int, z int")
    assert {tuple(r) for r in tables.shape_rows({"a": a, "b": b}).collect()} == {("a", 7, 1), ("b", 0, 3)}


def test_incomplete_rows_go(spark):
    rows = [(1, 1.0, "a", None), (2, None, "a", "x"), (3, math.nan, "a", "x"), (4, 1.0, None, "x"), (5, 0.0, "", "x")]
    df = spark.createDataFrame(rows, "k int, v double, s string, other string")
    assert {r.k for r in prep.drop_incomplete(df, ["v", "s"]).collect()} == {1, 5}


def test_samples_are_distinct_reproducible_and_even(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    draw = lambda d, seed: [r.k for r in prep.sample_rows(d, "k", 20, seed).collect()]
    assert draw(df, 1) == draw(df.repartition(9), 1) != draw(df, 2)
    drawn = [k for seed in range(10) for k in draw(df, seed)]
    assert all(len(set(drawn[i : i + 20])) == 20 for i in range(0, 200, 20))
    assert 70 < sum(k < 50 for k in drawn) < 130 and len(set(drawn)) > 70


def test_class_names_ranks_and_metric_rows(spark):
    df = spark.createDataFrame([(0, [0.2, 0.5, 0.3]), (2, [0.4, 0.2, 0.4]), (3, [0.0, 0.0, 1.0]), (None, [1.0, 0.0, 0.0])], "c int, p array<double>")
    names = ["low", "mid", "high"]
    rows = df.select(label_name("c", names).alias("n"), metrics.rank_classes("p", names).alias("r")).collect()
    assert [r.n for r in rows] == ["low", "high", None, None]
    assert [[x["name"] for x in r.r] for r in rows] == [["mid", "high", "low"], ["low", "high", "mid"], ["high", "low", "mid"], ["low", "mid", "high"]]
    assert [(x["class"], x["pct"]) for x in rows[0].r] == [(1, 50.0), (2, 30.0), (0, 20.0)]
    one = spark.createDataFrame([(1.5, 2, None)], "mae double, n int, r2 double")
    report = metrics.metric_report("line", one, {"mae": "MAE", "n": "Rows", "r2": "R2"})
    assert [tuple(r) for r in report.collect()] == [("line", "MAE", 1.5), ("line", "Rows", 2.0), ("line", "R2", None)]


def test_energy_master_takes_weather_of_the_exact_time(spark):
    at = dt.datetime(2023, 1, 2)
    readings = [
        (1, "M1", "C1", "2023-01-01 14:00:00", 1.0, at), (2, "M1", "C1", "2023-01-01 14:30:00", 2.0, at),  # off the hour
        (3, "M2", "C2", "2023-01-01 03:00:00", 3.0, at), (4, "M9", "C9", "2023-01-01 14:00:00", 4.0, at),  # unknown consumer
        (5, "M1", "C1", "yesterday", None, at)]
    weather = [("North", "2023-01-01 14:00:00", 3.5, 80), ("North", "2023-01-01 14:00:00", None, 90),  # reported twice
               ("South", "2023-01-01 14:00:00", 9.0, 10), (None, "2023-01-01 03:00:00", 1.0, 1)]
    master = energy.energy_master(
        spark.createDataFrame(readings, "reading_id long, meter_id string, consumer_id string, timestamp string, energy_kwh double, received_at timestamp_ntz"),
        spark.createDataFrame([("C1", "North", "Industrial"), ("C2", None, "Residential")], "consumer_id string, region string, category string"),
        spark.createDataFrame(weather, "region string, timestamp string, temperature double, humidity long"))
    got = sorted(tuple(r) for r in master.select("reading_id", "temperature", "humidity", F.coalesce("is_peak_hour", F.lit(-1))).collect())
    assert got == [(1, 3.5, 80, 1), (1, 25.0, 90, 1), (2, 25.0, 50, 1), (3, 25.0, 50, 0), (5, 25.0, 50, -1)]


@pytest.mark.parametrize("size", [0, 1, 40])
def test_ids_follow_the_vocabulary(spark, size):
    words = ["", "[UNK]", *[f"wörd{i}" for i in range(size)]]
    df = spark.createDataFrame([(["wörd0", "none", "wörd39"] * 2,), ([],), (None,)], "t array<string>")
    number = lambda w: words.index(w) if w in words else 1
    want = [number("wörd0"), 1, number("wörd39"), number("wörd0"), 1]
    assert [r[0] for r in df.select(text.encode_column(F.col("t"), words, 5)).collect()] == [want, [0] * 5, [0] * 5]
