"""File formats round-trip their rows exactly."""

from helpers import assert_same_rows
from tessera.sources import formats
from tessera.sources.tables import read_table


def test_csv_round_trip(spark, odd, tmp_path):
    src = read_table(spark, odd, "alloy_tests")
    formats.write_csv(src, str(tmp_path / "csv"))
    back = formats.read_csv_inferred(spark, str(tmp_path / "csv"))
    assert dict(back.dtypes) == dict(src.dtypes)
    assert_same_rows([tuple(r) for r in back.select(*src.columns).collect()], [tuple(r) for r in src.collect()])


def test_labeled_text_round_trip(spark, tmp_path):
    # Made-up messages with tabs, newlines, quotes, empty text and NULLs.
    rows = [("ham", 'a\tb\nc'), ("spam", '"quoted start'), (None, "no label"), ("ham", ""), ("ham", None), ("spam", "émoji 🙂")]
    df = spark.createDataFrame(rows, "label string, message string")
    formats.write_labeled_text(df, str(tmp_path / "tsv"), "label", "message")
    back = [tuple(r) for r in formats.read_labeled_text(spark, str(tmp_path / "tsv")).collect()]
    want = [(lab, None if m is None else m.replace("\t", " ").replace("\n", " ").replace("\r", " ")) for lab, m in rows]
    assert_same_rows(back, want)


def test_parquet_replace(spark, small, tmp_path):
    path = str(tmp_path / "p")
    src = read_table(spark, small, "consumers")
    formats.write_parquet(src.limit(3), path)
    formats.write_parquet(src, path)
    assert_same_rows([tuple(r) for r in spark.read.parquet(path).collect()], [tuple(r) for r in src.collect()])
