"""Data-preparation and inspection jobs over the raw tables: shapes, label
inventories, summaries, splits, folds, slices, indexing, filters, quick looks
and Parquet round trips.  Each takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import energy as en
from tessera.operators import metrics as mx
from tessera.operators import prep
from tessera.session import scratch_path
from tessera.sources import formats
from tessera.sources.schemas import ALLOY_TESTS, TABLES
from tessera.sources.tables import read_table, read_tables, shape_rows

ALL_TABLES = list(TABLES)


def table_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of every table plus one filtered row count."""
    t = read_tables(spark, tables_dir, ALL_TABLES)
    t["meter_readings where energy_kwh > 10"] = en.high_consumption(t["meter_readings"])
    return shape_rows(t)


# Label column of each labelled table.
LABEL_COLUMNS = {"placements": "is_placed", "rain_obs": "rain_tomorrow", "messages": "label", "reviews": "label"}


def distinct_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct label values per labelled table with their row counts."""
    parts = [
        read_table(spark, tables_dir, name)
        .groupBy(F.col(col).cast("string").alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "label", "rows")
        for name, col in LABEL_COLUMNS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ALLOY_NUMERIC = [f.name for f in ALLOY_TESTS.fields if f.name not in ("test_id", "alloy_code")]


def describe_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.describe_numeric(read_table(spark, tables_dir, "alloy_tests"), ALLOY_NUMERIC)


def random_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.random_split(read_table(spark, tables_dir, "students"), "student_id").select("student_id", "split")


def exact_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.exact_split(read_table(spark, tables_dir, "alloy_tests").select("test_id"), "test_id", 0.2, 42)


def kfold_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.kfold_assign(read_table(spark, tables_dir, "alloy_tests").select("test_id"), "test_id", 5, 100)


def percent_slice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "reviews").where(F.col("split") == "train").select("review_id", "label")
    return prep.percent_slices(train, "review_id", 0.9).select("slice", "review_id", "label")


def index_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    consumers = read_table(spark, tables_dir, "consumers").select("consumer_id", "category")
    return prep.index_by_frequency(consumers, "category", "category_index").select("consumer_id", "category", "category_index")


def filter_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.filter_classes(read_table(spark, tables_dir, "reviews"), "label", 3)


RAIN_MODEL_COLUMNS = [f.name for f in TABLES["rain_obs"].fields if f.name not in ("obs_id", "obs_date", "location")]


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.drop_incomplete(read_table(spark, tables_dir, "rain_obs"), RAIN_MODEL_COLUMNS)


def first_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.first_rows(read_table(spark, tables_dir, "meter_readings"), "reading_id", 5)


def sample_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = read_table(spark, tables_dir, "reviews")
    s = prep.sample_rows(reviews, "review_id", 5, seed=7)
    return prep.with_label_name(s, formats.REVIEW_LABEL_NAMES).select("review_id", "label", "label_name", "text")


def read_labeled_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return formats.labeled_corpus(read_table(spark, tables_dir, "reviews"))


def write_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write meter_readings to a fresh folder under the shared checkpoint root and read it back."""
    out = scratch_path(spark, "meter_readings")
    formats.write_parquet(read_table(spark, tables_dir, "meter_readings"), out)
    return spark.read.parquet(out)


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of 3 pm humidity as a score for rain the next day."""
    rain = read_table(spark, tables_dir, "rain_obs")
    y = F.when(F.col("rain_tomorrow") == "Yes", 1).when(F.col("rain_tomorrow") == "No", 0)
    d = rain.select(y.alias("y"), F.col("humidity_3pm").alias("score")).where(F.col("y").isNotNull() & F.col("score").isNotNull())
    return mx.roc_auc(d, "y", "score")


DISTINCT_LABELS_SQL = """
SELECT 'placements' AS table_name, CAST(is_placed AS VARCHAR) AS label, COUNT(*) AS rows FROM placements GROUP BY 2
UNION ALL SELECT 'rain_obs', rain_tomorrow, COUNT(*) FROM rain_obs GROUP BY 2
UNION ALL SELECT 'messages', label, COUNT(*) FROM messages GROUP BY 2
UNION ALL SELECT 'reviews', CAST(label AS VARCHAR), COUNT(*) FROM reviews GROUP BY 2
"""

FILTER_CLASSES_SQL = "SELECT * FROM reviews WHERE label < 3"

FIRST_ROWS_SQL = "SELECT * FROM meter_readings ORDER BY reading_id LIMIT 5"

INDEX_CATEGORY_SQL = """
WITH idx AS (
  SELECT category, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, category) - 1 AS DOUBLE) AS category_index
  FROM consumers WHERE category IS NOT NULL GROUP BY category
)
SELECT c.consumer_id, c.category, idx.category_index FROM consumers c LEFT JOIN idx ON c.category = idx.category
"""

PERCENT_SLICE_SQL = """
WITH t AS (SELECT review_id, label, ROW_NUMBER() OVER (ORDER BY review_id) - 1 AS pos,
                  COUNT(*) OVER () AS n FROM reviews WHERE split = 'train'),
     m AS (SELECT *, CAST(FLOOR(0.9 * n + 0.5) AS BIGINT) AS m FROM t)
SELECT 'head' AS slice, review_id, label FROM m WHERE pos < m
UNION ALL SELECT 'tail', review_id, label FROM m WHERE pos >= n - m
"""

READ_LABELED_CORPUS_SQL = """
SELECT label, ['negative', 'mixed', 'positive', 'other'][label + 1] AS label_name, 4 AS num_classes,
       COUNT(*) FILTER (WHERE split = 'train') AS train_docs, COUNT(*) FILTER (WHERE split = 'test') AS test_docs
FROM reviews GROUP BY label ORDER BY label
"""

ROC_AUC_SQL = """
WITH d AS (SELECT CASE rain_tomorrow WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS y, humidity_3pm AS s
           FROM rain_obs WHERE rain_tomorrow IN ('Yes', 'No') AND humidity_3pm IS NOT NULL),
     r AS (SELECT y, RANK() OVER (ORDER BY s) + (COUNT(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM d)
SELECT SUM(y) AS positives, SUM(1 - y) AS negatives,
       CASE WHEN SUM(y) > 0 AND SUM(1 - y) > 0
            THEN (SUM(rk * y) - SUM(y) * (SUM(y) + 1) / 2.0) / (SUM(y) * SUM(1 - y)) END AS auc
FROM r
"""

WRITE_PARQUET_SQL = "SELECT * FROM meter_readings"

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, MIN({c}) AS min, "
    f"QUANTILE_CONT({c}, 0.25) AS p25, QUANTILE_CONT({c}, 0.5) AS p50, QUANTILE_CONT({c}, 0.75) AS p75, "
    f"MAX({c}) AS max FROM alloy_tests"
    for c in ALLOY_NUMERIC
)
