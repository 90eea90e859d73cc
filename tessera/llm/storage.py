"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the table read back.

    This cuts the lineage: an executor lost later costs a re-read of files, never
    a second run of the work behind ``df``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
