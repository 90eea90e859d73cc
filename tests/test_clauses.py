"""Single promises of the reports and models, on rows built for the purpose."""

import datetime as dt

import pytest

from tessera.functions.columns import hour_start
from tessera.operators import metrics, models, prep
from tessera.session import checkpoint_root
from tessera.sources import formats


def test_describe_keeps_a_column_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    rows = {r.column_name: r for r in prep.describe_numeric(df, ["a", "b"]).collect()}
    assert rows["a"]["mean"] == 2.0 and rows["b"]["count"] == 0 and rows["b"]["mean"] is None


def test_a_text_equal_to_the_null_marker_survives(spark, tmp_path):
    rows = [("ham", "\\N"), ("ham", None), (None, "\\\\N"), ("spam", "a\\Nb")]
    formats.write_labeled_text(spark.createDataFrame(rows, "label string, message string"), str(tmp_path / "t"), "label", "message")
    assert {tuple(r) for r in formats.read_labeled_text(spark, str(tmp_path / "t")).collect()} == set(rows)


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2023-03-12 02:40:07' as t")
        assert df.select(hour_start(df.t)).first()[0] == dt.datetime(2023, 3, 12, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("categories", [["A"], ["A"] * 60 + ["B"]])
def test_demand_model_takes_rare_and_single_categories(spark, categories):
    rows = [(i, categories[i % len(categories)], 10.0 + i % 7, 40 + i % 11, 1.0 + i % 7) for i in range(122)]
    df = spark.createDataFrame(rows, "reading_id long, category string, temperature double, humidity long, energy_kwh double")
    _, out = models.demand_model(df)
    row = out.first()
    assert row.train_rows + row.test_rows == 122 and row.rmse < 1e-3


def test_equal_rows_are_drawn_apart(spark):
    df = spark.createDataFrame([(i, 70.0, 80.0, i % 2) for i in range(200)], "student_id long, avg_score double, attendance_pct double, is_placed long")
    train, _, test, _ = models.fit_placement_model(df)
    assert {r.is_placed for r in train.collect()} == {r.is_placed for r in test.collect()} == {0, 1}
    assert train.count() + test.count() == 200


def test_classification_metrics_of_no_rows(spark):
    row = metrics.classification_metrics(spark.createDataFrame([], "y int, c int, p double"), "y", "c", "p").first()
    assert row.n == 0 and row.accuracy is None


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
