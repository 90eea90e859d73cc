"""Preparation operators against brute-force versions on made-up rows."""

import math

import numpy as np

from tessera.operators import prep
from tessera.operators.ranking import exact_quantiles, global_rank, hash_bucket, ordered_rank, prefix_sums


def test_exact_quantiles_match_numpy(spark):
    # Made-up groups: heavy ties, a single value, a two-value group and NULLs.
    rng = np.random.default_rng(1)
    rows = [("ties", float(x)) for x in rng.integers(0, 5, 500)]
    rows += [("wide", float(x)) for x in rng.normal(100, 30, 700)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 2.0), ("two", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], buckets=16).collect()}
    for g in ["ties", "wide", "one", "two"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for q in [0.25, 0.5, 0.75]:
            assert math.isclose(got[(g, q)], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    from pyspark.sql import functions as F

    h = F.xxhash64(F.lit(3), F.col("k"))
    ranked = global_rank(df.withColumn("_h", h), hash_bucket(F.col("_h"), 6), [F.col("_h"), F.col("k")], "pos")
    rows = ranked.collect()
    assert sorted(r["pos"] for r in rows) == list(range(5000))
    by_pos = [r["_h"] for r in sorted(rows, key=lambda r: r["pos"])]
    assert by_pos == sorted(by_pos)


def test_ranks_and_sums_with_a_far_off_value(spark):
    # Made-up keys: 999 close together, two far off, one NULL.
    keys = [None, -(10**17), *range(5, 1004), 10**17]
    df = spark.createDataFrame([(k, i % 7) for i, k in enumerate(keys)], "k long, v long").repartition(5)
    assert {r["k"]: r["pos"] for r in ordered_rank(df, ["k"], "pos").collect()} == {k: i for i, k in enumerate(keys)}
    want = {k: sum(i % 7 for i in range(n)) for n, k in enumerate(keys)}
    assert {r["k"]: r["before_v"] for r in prefix_sums(df, "k", ["v"]).collect()} == want
    assert ordered_rank(df.limit(0), ["k"]).count() == 0


def test_random_split_ignores_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "student_id")
    a = {r["student_id"]: r["split"] for r in prep.random_split(df, "student_id").collect()}
    b = {r["student_id"]: r["split"] for r in prep.random_split(df.repartition(13), "student_id").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_percent_slices(spark):
    df = spark.createDataFrame([(i * 3, i % 4) for i in range(101)], "review_id long, label long")
    out = prep.percent_slices(df, "review_id", 0.9).collect()
    m = math.floor(0.9 * 101 + 0.5)
    head = sorted(r["review_id"] for r in out if r["slice"] == "head")
    tail = sorted(r["review_id"] for r in out if r["slice"] == "tail")
    ids = [i * 3 for i in range(101)]
    assert head == ids[:m] and tail == ids[101 - m:]


def test_dedup_keeps_latest_and_collapses_copies(spark):
    from tessera.operators.energy import dedup_readings

    # Made-up deliveries: an exact copy, a later correction and a NULL time.
    rows = [
        (1, "M1", "C1", "2023-01-01 00:00:00", 1.0, "2023-01-01 01:00:00"),
        (1, "M1", "C1", "2023-01-01 00:00:00", 1.0, "2023-01-01 01:00:00"),
        (2, "M1", "C1", "2023-01-01 00:00:00", 2.5, "2023-01-05 00:00:00"),
        (3, "M1", "C1", None, 4.0, "2023-01-01 02:00:00"),
        (4, "M1", "C1", None, 5.0, "2023-01-01 03:00:00"),
    ]
    df = spark.createDataFrame(rows, "reading_id long, meter_id string, consumer_id string, timestamp string, energy_kwh double, received_at string")
    df = df.withColumn("received_at", df.received_at.cast("timestamp_ntz"))
    got = sorted(r["reading_id"] for r in dedup_readings(df).collect())
    assert got == [2, 3, 4]
