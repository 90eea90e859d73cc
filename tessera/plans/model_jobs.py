"""Model jobs: the placement classifier with batch and streaming scoring, the
energy demand model, and evaluation reports of simple stand-in predictors.

Each ``*_job`` takes ``(spark, tables_dir)``.  Fitted models are saved under
the shared checkpoint root, in a folder named for the tables folder, so the
scoring jobs reuse the model the training job fitted instead of refitting.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as mx
from tessera.operators import models as md
from tessera.plans.education_jobs import student_master_frame
from tessera.plans.energy_jobs import energy_master_frame
from tessera.session import checkpoint_root, path_exists, scratch_path
from tessera.sources.model_store import publish
from tessera.sources.schemas import PLACEMENT_REQUESTS
from tessera.sources.tables import read_table, table_path
from tessera.streaming import scoring


def model_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the model ``name`` fitted on ``tables_dir`` is kept."""
    place = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "models", f"{name}-{tag}")


def placement_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the placement classifier on the student master, save it, and report it."""
    master = student_master_frame(spark, tables_dir)
    return md.placement_summary(spark, master, model_dir(spark, tables_dir, "placement"))


def placement_coefficients(spark: SparkSession, tables_dir: str) -> tuple[float, list[float]]:
    """The saved placement model's intercept and coefficients, fitting it once if absent."""
    path = model_dir(spark, tables_dir, "placement")
    if not path_exists(spark, os.path.join(path, "metadata")):
        placement_model_job(spark, tables_dir).collect()
    model = md.load_placement_model(path)
    return float(model.intercept), model.coefficients.toArray().tolist()


def score_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b0, b = placement_coefficients(spark, tables_dir)
    return md.score_placements(read_table(spark, tables_dir, "placement_requests"), b0, b)


def score_stream(spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Score placement requests read as a stream, appending to ``output_dir``."""
    b0, b = placement_coefficients(spark, tables_dir)
    stream = scoring.stream_table(spark, table_path(tables_dir, "placement_requests"), PLACEMENT_REQUESTS)
    scoring.run_to_folder(scoring.score_request_stream(stream, b0, b), output_dir, checkpoint_dir, "score_requests")
    return spark.read.parquet(output_dir)


def score_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "score_stream")
    return score_stream(spark, tables_dir, os.path.join(root, "out"), os.path.join(root, "checkpoint"))


def demand_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the demand model on the energy master, publish it as a pipeline, and report it."""
    model, report = md.demand_model(energy_master_frame(spark, tables_dir))
    publish(spark, model_dir(spark, tables_dir, "demand"), model.save)
    return report


# Stand-in strength predictor used by the evaluation reports: tensile = 1.28 * proof + 60.
STRENGTH_SLOPE, STRENGTH_OFFSET = 1.28, 60.0
# Stand-in rain forecast: probability humidity_3pm / 100, rain when humidity_3pm >= 70.
RAIN_HUMIDITY_CUT = 70.0


def strength_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = read_table(spark, tables_dir, "alloy_tests")
    return a.select(
        F.col("tensile_strength_mpa").alias("y"),
        (F.lit(STRENGTH_SLOPE) * F.col("proof_stress_mpa") + F.lit(STRENGTH_OFFSET)).alias("prediction"),
    ).where(F.col("y").isNotNull() & F.col("prediction").isNotNull())


def rain_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_table(spark, tables_dir, "rain_obs")
    y = F.when(F.col("rain_tomorrow") == "Yes", 1).when(F.col("rain_tomorrow") == "No", 0)
    h = F.col("humidity_3pm")
    return r.select(
        y.alias("y"), (h / F.lit(100.0)).alias("p"), F.when(h >= F.lit(RAIN_HUMIDITY_CUT), 1).otherwise(0).alias("predicted")
    ).where(F.col("y").isNotNull() & h.isNotNull())


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.regression_metrics(strength_predictions(spark, tables_dir), "y", "prediction")


def actual_vs_predicted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.actual_vs_predicted(strength_predictions(spark, tables_dir), "y", "prediction", 50.0)


def classification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.classification_metrics(rain_forecast(spark, tables_dir), "y", "predicted", "p")


def strength_row_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-test absolute, squared and percentage error of the stand-in strength predictor."""
    a = read_table(spark, tables_dir, "alloy_tests")
    d = a.select("test_id", F.col("tensile_strength_mpa").alias("y"),
                 (F.lit(STRENGTH_SLOPE) * F.col("proof_stress_mpa") + F.lit(STRENGTH_OFFSET)).alias("prediction"))
    return d.where(F.col("y").isNotNull() & F.col("prediction").isNotNull()).select("test_id", "y", "prediction", *mx.row_errors("y", "prediction"))


def strength_metric_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in strength predictor's error measures as (model, metric, value) rows."""
    m = mx.regression_metrics(strength_predictions(spark, tables_dir), "y", "prediction")
    return mx.metric_report("strength_stand_in", m, {"mae": "MAE", "mse": "MSE", "rmse": "RMSE", "r2": "R2", "mape_accuracy": "MAPE_Accuracy"})


def metric_report_job(spark: SparkSession, tables_dir: str, model: str = "Humidity") -> DataFrame:
    """Every error measure of the stand-in rain forecast as (model, metric, value) rows."""
    forecast = rain_forecast(spark, tables_dir).where(~F.isnan("p"))
    errors = mx.metric_report(model, mx.regression_metrics(forecast, "y", "p"), {"mae": "MAE", "mse": "MSE", "r2": "R2"})
    names = {"accuracy": "Accuracy_Score", "jaccard": "JaccardIndex", "f1": "F1_Score", "log_loss": "Log_Loss"}
    classes = mx.classification_metrics(forecast, "y", "predicted", "p")
    return errors.unionByName(mx.metric_report(model, classes, {k: f"{model}_{v}" for k, v in names.items()}))


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.confusion_matrix(spark, rain_forecast(spark, tables_dir), "y", "predicted")


_STRENGTH = """
WITH d AS (SELECT tensile_strength_mpa AS y, 1.28 * proof_stress_mpa + 60 AS yhat FROM alloy_tests
           WHERE tensile_strength_mpa IS NOT NULL AND proof_stress_mpa IS NOT NULL)
"""

REGRESSION_METRICS_SQL = _STRENGTH + """
SELECT COUNT(*) AS n, AVG(ABS(yhat - y)) AS mae, AVG((yhat - y) * (yhat - y)) AS mse,
       SQRT(AVG((yhat - y) * (yhat - y))) AS rmse,
       CASE WHEN VAR_POP(y) > 0 THEN 1 - SUM((yhat - y) * (yhat - y)) / (VAR_POP(y) * COUNT(*)) END AS r2,
       100 - AVG(CASE WHEN y <> 0 THEN 100 * ABS(yhat - y) / y END) AS mape_accuracy
FROM d
"""

ACTUAL_VS_PREDICTED_SQL = _STRENGTH + """
SELECT CAST(FLOOR(y / 50.0) * 50.0 AS DOUBLE) AS band_low, COUNT(*) AS n, AVG(y) AS mean_actual, AVG(yhat) AS mean_predicted
FROM d GROUP BY 1 ORDER BY 1
"""

_RAIN = """
WITH d AS (SELECT CASE rain_tomorrow WHEN 'Yes' THEN 1 ELSE 0 END AS y, humidity_3pm / 100.0 AS p,
                  CASE WHEN humidity_3pm >= 70 THEN 1 ELSE 0 END AS yhat
           FROM rain_obs WHERE rain_tomorrow IN ('Yes', 'No') AND humidity_3pm IS NOT NULL)
"""

CLASSIFICATION_METRICS_SQL = _RAIN + """
, c AS (SELECT COUNT(*) AS n,
          COUNT(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, COUNT(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
          COUNT(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn, COUNT(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn,
          AVG(-LN(CASE WHEN y = 1 THEN LEAST(GREATEST(p, 1e-15), 1 - 1e-15)
                       ELSE 1 - LEAST(GREATEST(p, 1e-15), 1 - 1e-15) END)) AS log_loss FROM d)
SELECT n, (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp + fn > 0 THEN tp / (tp + fp + fn) ELSE 0.0 END AS jaccard,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, log_loss
FROM c
"""

STRENGTH_ROW_ERRORS_SQL = """
SELECT test_id, tensile_strength_mpa AS y, 1.28 * proof_stress_mpa + 60 AS prediction,
       ABS(1.28 * proof_stress_mpa + 60 - tensile_strength_mpa) AS abs_error,
       (1.28 * proof_stress_mpa + 60 - tensile_strength_mpa) * (1.28 * proof_stress_mpa + 60 - tensile_strength_mpa) AS squared_error,
       CASE WHEN tensile_strength_mpa <> 0 THEN 100 * ABS(1.28 * proof_stress_mpa + 60 - tensile_strength_mpa) / tensile_strength_mpa END AS pct_error
FROM alloy_tests WHERE tensile_strength_mpa IS NOT NULL AND proof_stress_mpa IS NOT NULL
"""

CONFUSION_MATRIX_SQL = _RAIN + """
, g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT g.actual, g.predicted, COUNT(d.y) AS rows
FROM g LEFT JOIN d ON d.y = g.actual AND d.yhat = g.predicted
GROUP BY g.actual, g.predicted ORDER BY 1, 2
"""
