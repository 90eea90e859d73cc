"""Models checked against brute-force NumPy versions and their stated laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from tessera.operators import models as md
from tessera.operators.neighbors import balls_within, knn_vote, nearest_neighbours
from tessera.plans import model_jobs as mj
from tessera.plans import rain_jobs as rj
from tessera.sources.model_store import latest


def _np(df, cols):
    return np.array([[float(r[c]) for c in cols] for r in df.select(*cols).collect()])


def test_knn_matches_brute_force(spark):
    # Made-up points on a coarse grid, so equal distances and repeated points occur, and 60 copies of one point.
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.integers(0, 4, size=(60, 3)), np.full((60, 3), 9), rng.integers(0, 9, size=(30, 3))]).astype(float) + 1000
    labels = rng.integers(0, 2, size=150).astype(float)
    rows = [(i, float(labels[i]), *map(float, pts[i])) for i in range(150)]
    df = spark.createDataFrame(rows, "id long, y double, a double, b double, c double")
    train, test = df.where("id < 120"), df.where("id >= 120")
    for block_rows in (25, 1000):
        found = nearest_neighbours(train, test, ["a", "b", "c"], "id", "y", 4, block_rows=block_rows)
        got = {(r["qid"], r["rank"]): r["nid"] for r in found.collect()}
        votes = {r["qid"]: r["predicted"] for r in knn_vote(found).collect()}
        for q in range(120, 150):
            d = ((pts[:120] - pts[q]) ** 2).sum(1)
            order = sorted(range(120), key=lambda j: (d[j], j))[:4]
            assert [got[q, i] for i in (1, 2, 3, 4)] == order
            assert votes[q] == (1.0 if labels[order].sum() * 2 > 4 else 0.0)
    assert nearest_neighbours(train.limit(0), test, ["a", "b", "c"], "id", "y").count() == 0


def test_queries_visit_only_balls_within_reach(spark):
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 50.0], [3.0, 3.0]])
    # Made-up queries: one far from all other balls, one that reaches the second, one without a limit.
    rows = [(1, 0.5, 0.0, 0, 1.0), (2, 4.0, 0.0, 0, 4.5), (3, 0.0, 0.0, 0, math.inf)]
    df = spark.createDataFrame(rows, "qid long, a double, b double, _home long, _limit double")
    out = balls_within(df, ["a", "b"], centres, np.array([2.0, 2.0, 5.0, -1.0])).collect()
    assert {r["qid"]: r["_others"] for r in out} == {1: [], 2: [1], 3: [1, 2]}
    # Balls that overlap: a query needs the other one only if it reaches over the plane between them.
    overlapping = spark.createDataFrame([(1, 1.0, 0.0, 0, 3.9), (2, 1.0, 0.0, 0, 4.1)], df.schema)
    out = balls_within(overlapping, ["a", "b"], centres[:2], np.array([9.0, 9.0])).collect()
    assert {r["qid"]: r["_others"] for r in out} == {1: [], 2: [1]}


def test_logistic_l2_is_the_penalised_optimum(spark, small):
    d, feats = rj.modelling_table(spark, small)
    train = d.where("split = 'train'")
    w = rj.fit_logistic_l2(train, feats)
    rows = train.collect()
    X = np.array([[float(r[c]) for c in feats] + [1.0] for r in rows])
    y = np.array([r["rain_tomorrow"] for r in rows])
    p = 1 / (1 + np.exp(-(X @ w)))
    # Gradient of 0.5|w|^2 + C * sum log(1 + exp(-s w.x)) with C = 1 vanishes at the optimum.
    grad = w - X.T @ (y - p)
    assert np.abs(grad).max() < 1e-6 * max(1.0, np.abs(X).max())
    out = {r["obs_id"]: r["p_rain"] for r in rj.logistic_l2(d, feats).collect()}
    for r, pi in zip(rows, p):
        assert math.isclose(out[r["obs_id"]], pi, rel_tol=1e-9, abs_tol=1e-12)


def test_tree_fits_unique_train_rows(spark, small):
    d, feats = rj.modelling_table(spark, small)
    out = rj.tree_classifier(d, feats).where("split = 'train'")
    rows = d.where("split = 'train'").collect()
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[c] for c in feats), []).append(r["obs_id"])
    unique = {ids[0] for ids in seen.values() if len(ids) == 1}
    wrong = out.where("actual != predicted").collect()
    assert not [r for r in wrong if r["obs_id"] in unique]


def test_rain_comparison_has_sixteen_named_rows(spark, small):
    rows = rj.rain_model_comparison_job(spark, small).collect()
    names = {r["metric"] for r in rows}
    assert len(rows) == 16
    assert {"MAE", "MSE", "R2", "LR_Log_Loss", "KNN_F1_Score", "Tree_JaccardIndex", "SVM_Accuracy_Score"} <= names


def test_placement_model_laws(spark, small):
    from tessera.plans.education_jobs import student_master_frame

    master = student_master_frame(spark, small)
    row = mj.placement_model_job(spark, small).first()
    complete = md.complete_rows(master, md.PLACEMENT_FEATURES + [md.PLACEMENT_LABEL]).count()
    assert row["train_rows"] + row["test_rows"] in (complete, 2 * complete)
    assert row["auc"] is None or 0.0 <= row["auc"] <= 1.0


def test_placement_model_needs_two_rows(spark):
    # A made-up master with a single complete row: no model, empty output.
    one = spark.createDataFrame([(50.0, 60.0, 1)], "avg_score double, attendance_pct double, is_placed bigint")
    assert md.placement_summary(spark, one).count() == 0


def test_scoring_formula_and_nulls(spark):
    # Made-up requests, including NULL and out-of-range inputs.
    req = spark.createDataFrame(
        [(1, 80.0, 90.0), (2, None, 50.0), (3, 150.0, -5.0)], "request_id long, avg_score double, attendance_pct double"
    )
    out = {r["request_id"]: r for r in md.score_placements(req, -5.0, [0.05, 0.02]).collect()}
    p = 1 / (1 + math.exp(-(-5.0 + 0.05 * 80 + 0.02 * 90)))
    assert out[1]["probabilities"]["placed"] == round(p, 4)
    assert out[1]["prediction"]["is_placed"] == (p > 0.5)
    assert out[2]["prediction"] is None and out[2]["probabilities"] is None
    assert out[3]["avg_score"] == 150.0


def test_score_stream_equals_batch(spark, small):
    batch = sorted(tuple(r) for r in mj.score_batch_job(spark, small).collect())
    stream = sorted(tuple(r) for r in mj.score_stream_job(spark, small).collect())
    assert batch == stream


def test_demand_model_rows_add_up(spark, small):
    from tessera.plans.energy_jobs import energy_master_frame

    row = mj.demand_model_job(spark, small).first()
    complete = md.complete_rows(energy_master_frame(spark, small), md.DEMAND_COLUMNS)
    assert row["train_rows"] + row["test_rows"] == complete.count()
    test = complete.withColumn("humidity", F.col("humidity").cast("double"))
    test = test.where(md.row_draw(test) >= 0.8)
    saved = PipelineModel.load(latest(spark, mj.model_dir(spark, small, "demand")))
    error = np.array([r["prediction"] - r["energy_kwh"] for r in saved.transform(test).collect()])
    assert len(error) == row["test_rows"] and math.isclose(row["rmse"], math.sqrt((error**2).mean()), rel_tol=1e-9)


def test_numeric_table_dummies(spark, odd):
    from tessera.operators import features as fx
    from tessera.sources.tables import read_table

    raw = read_table(spark, odd, "rain_obs")
    nt = fx.numeric_table(raw)
    assert all(t == "double" for c, t in nt.dtypes if c != "obs_id")
    assert "obs_date" not in nt.columns and "location" not in nt.columns
    raw_rows = {r["obs_id"]: r for r in raw.collect()}
    for r in nt.limit(200).collect():
        src = raw_rows[r["obs_id"]]
        for col in fx.RAIN_CATEGORICAL:
            hot = [c for c in nt.columns if c.startswith(col + "_") and r[c] == 1.0]
            assert hot == ([] if src[col] is None else [f"{col}_{src[col]}"])
        assert r["rain_today"] == {"Yes": 1.0, "No": 0.0}.get(src["rain_today"])


def test_kernel_features_are_made_for_few_rows_at_a_time():
    batch = pd.DataFrame({"obs_id": range(2500)})
    pieces = list(rj.smaller_batches(iter([batch, batch[:10]])))
    assert [len(p) for p in pieces] == [1000, 1000, 500, 10]
    assert pd.concat(pieces).equals(pd.concat([batch, batch[:10]]))
