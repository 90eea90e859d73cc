"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import EDUCATION_TABLES, ENERGY_TABLES, TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (``<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or is stored with another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in have:
            raise ValueError(f"table {name}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise TypeError(
                f"table {name}: column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table and project it onto its declared schema.

    The file footer is compared with the declared schema first, so a renamed
    or retyped column raises instead of silently reading NULLs.
    """
    expected = TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    check_schema(df, expected, name)
    return df.select(*[F.col(f.name) for f in expected.fields])


def read_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def shape_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its stored row count and column count.

    Each count is a separate scan-and-count plan; Spark answers parquet counts
    from footers where it can.  The union is built lazily.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the education and energy tables with declared schemas and report their shapes."""
    return shape_rows(read_tables(spark, tables_dir, EDUCATION_TABLES + ENERGY_TABLES))
