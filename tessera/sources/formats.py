"""File formats: headed CSV with inferred types, headerless labelled TSV text,
Parquet folders written with replace semantics, and the labelled review corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Class names of the review corpus, by label 0-3.
REVIEW_LABEL_NAMES = ["negative", "mixed", "positive", "other"]

# Marker a labelled text file uses for a missing field.
NULL_MARKER = "\\N"


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder, inferring column types from the values.

    Inference samples the whole input once.  Inferred 32-bit integers are
    widened to BIGINT so a column's type does not depend on its largest value.
    """
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return df.select(
        *[F.col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, T.IntegerType) else F.col(f.name) for f in df.schema.fields]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, NULL as an empty field, replacing what it held."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_labeled_text(spark: SparkSession, path: str, names: tuple[str, str] = ("label", "message")) -> DataFrame:
    """Read headerless 'label<TAB>text' lines into two text columns.

    The line is split at its first tab only, so quotes and later characters are
    data; a field equal to the NULL marker comes back NULL, and the marker with
    backslashes before it loses one of them.
    """
    lines = spark.read.text(path)
    pos = F.instr("value", "\t")
    first = F.when(pos > 0, F.expr("substring(value, 1, instr(value, '\t') - 1)")).otherwise(F.col("value"))
    rest = F.when(pos > 0, F.expr("substring(value, instr(value, '\t') + 1)"))

    def unmark(c):
        literal = F.when(c.rlike(r"^\\{2,}N$"), F.substr(c, F.lit(2))).otherwise(c)
        return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(literal)

    return lines.select(unmark(first).alias(names[0]), unmark(rest).alias(names[1]))


def flatten_text(c) -> F.Column:
    """Tabs, carriage returns and newlines each become one space."""
    return F.translate(c, "\t\r\n", "   ")


def write_labeled_text(df: DataFrame, path: str, label: str, text: str) -> None:
    """Write one 'label<TAB>text' line per row, NULLs as the marker and a text equal to it with a backslash more."""

    def mark(c):
        return F.coalesce(F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c), F.lit(NULL_MARKER))

    line = F.concat(mark(F.col(label)), F.lit("\t"), mark(flatten_text(F.col(text))))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet folder, replacing its earlier contents."""
    df.write.mode("overwrite").parquet(path)


def labeled_corpus(reviews: DataFrame, names: list[str] = REVIEW_LABEL_NAMES) -> DataFrame:
    """Per label present: its name, the dictionary size and document counts by split."""
    return (
        reviews.groupBy("label")
        .agg(
            F.count_if(F.col("split") == "train").alias("train_docs"),
            F.count_if(F.col("split") == "test").alias("test_docs"),
        )
        .select(
            "label",
            F.get(F.array(*[F.lit(n) for n in names]), F.col("label").cast("int")).alias("label_name"),
            F.lit(len(names)).cast("int").alias("num_classes"),
            "train_docs",
            "test_docs",
        )
        .orderBy("label")
    )
