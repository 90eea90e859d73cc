"""Tabular models on MLlib: the placement classifier and its scoring, the energy
demand model, and the row-level pieces they share (seeded splits of rows that
have no unique key, coefficient scoring as column expressions).

Fitting runs on MLlib's distributed optimisers (L-BFGS for logistic
regression, one Gram-matrix aggregation for least squares), so the data never
leaves the executors; only the fitted coefficients reach the driver.  Scoring
with a fitted linear model is a built-in column expression over those
coefficients and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.metrics import roc_auc
from tessera.session import written_once

PLACEMENT_FEATURES = ["avg_score", "attendance_pct"]
PLACEMENT_LABEL = "is_placed"
SPLIT_SEED = 42


def row_draw(df: DataFrame, seed: int = SPLIT_SEED) -> Column:
    """A uniform draw in [0, 1) from a seeded hash of every column of the row.

    Tables without a unique key (the masters repeat a student or reading per
    sheet, placement or weather report) still get a draw that depends only on
    the row's values, so the split is the same at any partitioning and when a
    lost task is recomputed.  Identical rows share a draw.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return (F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30)))


def seeded_split(df: DataFrame, train_share: float = 0.8, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """About ``train_share`` of rows to train and the rest to test, by ``row_draw``."""
    d = df.withColumn("_draw", row_draw(df, seed))
    return (
        d.where(F.col("_draw") < F.lit(train_share)).drop("_draw"),
        d.where(F.col("_draw") >= F.lit(train_share)).drop("_draw"),
    )


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def linear_score(intercept: float, coefs: list[float], features: list[str]) -> Column:
    s = F.lit(float(intercept))
    for b, c in zip(coefs, features):
        s = s + F.lit(float(b)) * F.col(c)
    return s


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_placement_model(master: DataFrame, max_iter: int = 10) -> tuple[DataFrame, LogisticRegressionModel | None, DataFrame, DataFrame]:
    """Fit the unregularised placement classifier on a seeded 80/20 split.

    Returns (train, model, test_scored, complete) where ``model`` is None when
    fewer than two complete rows exist.  When either side of the split is
    empty both sides become the whole complete table.  The complete rows are
    cached because they feed a count, the fit and the evaluation.
    """
    complete = complete_rows(master, PLACEMENT_FEATURES + [PLACEMENT_LABEL])  # whole rows: equal features are drawn apart
    complete = complete.withColumn("label", F.col(PLACEMENT_LABEL).cast("double")).cache()
    n = complete.count()
    if n < 2:
        return complete.limit(0), None, complete.limit(0), complete
    train, test = seeded_split(complete)
    n_train = train.count()
    if n_train == 0 or n_train == n:
        train, test = complete, complete
    assembler = VectorAssembler(inputCols=PLACEMENT_FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, fitIntercept=True)
    model = lr.fit(assembler.transform(train))
    b = model.coefficients.toArray().tolist()
    scored = test.withColumn("score", sigmoid(linear_score(model.intercept, b, PLACEMENT_FEATURES)))
    return train, model, scored, complete


def placement_summary(spark: SparkSession, master: DataFrame, model_dir: str | None = None) -> DataFrame:
    """One row: train/test sizes, intercept, two coefficients and held-out AUC.

    Empty when no model can be made.  The fitted model is saved to
    ``model_dir`` (replacing it) for the scoring jobs.
    """
    schema = (
        "train_rows bigint, test_rows bigint, intercept double, coef_avg_score double, "
        "coef_attendance_pct double, auc double"
    )
    train, model, scored, _ = fit_placement_model(master)
    if model is None:
        return spark.createDataFrame([], schema)
    if model_dir is not None:
        model.write().overwrite().save(model_dir)
    b = model.coefficients.toArray().tolist()
    auc = roc_auc(scored.select(F.col("label").cast("int").alias("y"), "score"), "y", "score")
    sizes = train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(
        scored.agg(F.count(F.lit(1)).alias("test_rows"))
    )
    return sizes.crossJoin(auc.select("auc")).select(
        F.col("train_rows").cast("bigint"),
        F.col("test_rows").cast("bigint"),
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(float(b[0])).alias("coef_avg_score"),
        F.lit(float(b[1])).alias("coef_attendance_pct"),
        F.col("auc").cast("double"),
    )


def load_placement_model(model_dir: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(model_dir)


def score_placements(requests: DataFrame, intercept: float, coefs: list[float]) -> DataFrame:
    """Class, label and both rounded probabilities for each request.

    Inputs are echoed unchanged; a NULL input gives NULL prediction and
    probabilities.  This is a pure projection, so it works unchanged on a
    streaming DataFrame.
    """
    ok = F.col("avg_score").isNotNull() & F.col("attendance_pct").isNotNull()
    p = sigmoid(linear_score(intercept, coefs, PLACEMENT_FEATURES))
    placed = p > F.lit(0.5)
    return requests.select(
        "request_id", "avg_score", "attendance_pct",
        F.when(ok, F.struct(placed.alias("is_placed"),
                            F.when(placed, F.lit("Placed")).otherwise(F.lit("Unplaced")).alias("label"))).alias("prediction"),
        F.when(ok, F.struct(F.round(p, 4).alias("placed"), F.round(F.lit(1.0) - p, 4).alias("unplaced"))).alias("probabilities"),
    )


DEMAND_COLUMNS = ["category", "temperature", "humidity", "energy_kwh"]


def demand_pipeline(complete: DataFrame) -> Pipeline:
    """Index the categories of all complete rows by descending frequency (ties by
    text), one-hot with the last level dropped, assemble with temperature and
    humidity, and fit least squares through the normal equations.  A single
    category carries no information and is left out."""
    levels = StringIndexer(inputCol="category", outputCol="category_index", stringOrderType="frequencyDesc").fit(complete)
    several = len(levels.labels) > 1
    one_hot = [OneHotEncoder(inputCols=["category_index"], outputCols=["category_vec"], dropLast=True)] if several else []
    return Pipeline(stages=[
        levels, *one_hot,
        VectorAssembler(inputCols=["category_vec"] * several + ["temperature", "humidity"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="energy_kwh", solver="normal", regParam=0.0, fitIntercept=True),
    ])


def demand_model(master: DataFrame) -> tuple[PipelineModel | None, DataFrame]:
    """Fit the demand model on a seeded 80% of complete master rows; report test RMSE.

    Levels, fit and test read one written table of the needed columns, so the master is built once.
    """
    d = complete_rows(master, DEMAND_COLUMNS).withColumn("humidity", F.col("humidity").cast("double"))
    d = written_once(d.select(*DEMAND_COLUMNS, (row_draw(d) < 0.8).alias("for_train")), "demand-rows")  # drawn on whole rows
    model = demand_pipeline(d).fit(d.where("for_train"))
    error = F.when(~F.col("for_train"), F.col("prediction") - F.col("energy_kwh"))
    return model, model.transform(d).agg(
        F.count_if("for_train").alias("train_rows"), F.count_if(~F.col("for_train")).alias("test_rows"), F.sqrt(F.avg(error * error)).alias("rmse"))
