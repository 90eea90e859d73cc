"""Structured Streaming jobs that append to an output folder exactly once.

Each job reads a Parquet table as a file stream with its declared schema,
applies the same stateless projection as the batch job, and appends to a
Parquet folder through the file sink.  The file sink records committed batches
in its own log and the query checkpoint records consumed input, so a restart
after a stop or a lost executor neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.models import score_placements
from tessera.session import is_file


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int = 1000) -> DataFrame:
    """A file stream over a Parquet table, ``max_files`` files per batch.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream source watches folders.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def run_to_folder(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, query_name: str, timeout_s: float | None = None
) -> None:
    """Append ``stream`` to ``output_dir`` until the input present now is consumed.

    ``availableNow`` processes everything that exists at start in bounded
    batches and then stops, the batch-style way to drive an incremental job.
    """
    q = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .queryName(query_name)
        .trigger(availableNow=True)
        .start(output_dir)
    )
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


def score_request_stream(stream: DataFrame, intercept: float, coefs: list[float]) -> DataFrame:
    return score_placements(stream, intercept, coefs)

