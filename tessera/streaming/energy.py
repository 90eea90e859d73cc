"""Streaming energy jobs: the enriched energy master appended continuously, and
hourly load per region maintained as readings arrive.

Readings are read as a file stream; consumers and weather are static lookup
tables joined to each micro-batch (stream-static joins).  The file sink and
the query checkpoint together make appends exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.columns import exact_sum, hour_start, parse_time
from tessera.operators import energy as en
from tessera.session import list_names
from tessera.sources.schemas import METER_READINGS
from tessera.streaming.scoring import run_to_folder, stream_table

KWH_SCALE = 3


def reading_stream(spark: SparkSession, readings_path: str) -> DataFrame:
    return stream_table(spark, readings_path, METER_READINGS)


def energy_master_stream(readings: DataFrame, consumers: DataFrame, weather: DataFrame) -> DataFrame:
    """The batch energy master expression applied to a stream of readings:
    every operator in it is a projection, filter or stream-static join."""
    return en.energy_master(readings, consumers, weather)


def run_energy_master(
    spark: SparkSession, readings_path: str, consumers: DataFrame, weather: DataFrame, output_dir: str, checkpoint_dir: str
) -> DataFrame:
    stream = energy_master_stream(reading_stream(spark, readings_path), consumers, weather)
    run_to_folder(stream, output_dir, checkpoint_dir, "energy_master_stream")
    return spark.read.parquet(output_dir)


def new_readings(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The readings of a batch, each once, that no earlier batch delivered.

    Copies of a reading share reading_id and received_at (NULL is a value like any
    other), so a batch is compared only with what was seen of its own arrival times.
    """
    key = ["reading_id", "received_at"]
    once = batch.dropDuplicates(key)
    if seen is None:
        return once
    first, last = once.agg(F.min("received_at"), F.max("received_at")).first()
    near = F.col("received_at").isNull() | F.col("received_at").between(F.lit(first), F.lit(last))
    known = seen.where(near).toDF("_id", "_at")
    return once.join(known, once["reading_id"].eqNullSafe(known["_id"]) & once["received_at"].eqNullSafe(known["_at"]), "left_anti")


def hourly_load(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Reading count and exact kWh per (region, hour); summed per consumer first, so a busy one is no hot key."""
    timed = readings.withColumn("_t", parse_time("timestamp")).where(F.col("_t").isNotNull() & F.col("energy_kwh").isNotNull())
    per = timed.groupBy("consumer_id", hour_start(F.col("_t")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum("energy_kwh", KWH_SCALE).alias("kwh"))
    joined = per.join(consumers.select("consumer_id", "region"), "consumer_id")
    return joined.groupBy("region", "hour_start").agg(F.sum("n").alias("readings"), F.sum("kwh").alias("kwh"))


def run_hourly_load(
    spark: SparkSession, readings_path: str, consumers: DataFrame, output_dir: str, checkpoint_dir: str, max_files: int = 1000
) -> DataFrame:
    """Keep ``output_dir`` equal to the hourly totals of all readings delivered so far.

    Files may arrive in any order and readings any time late.  Every batch writes its
    own totals and the ids it has seen under its number; a batch that is repeated after
    a stop overwrites the same folders, so nothing is lost or counted twice.
    """
    def folder(kind: str, batch_id: int) -> str:
        return f"{checkpoint_dir}/hourly/{kind}/batch={batch_id}"

    def earlier(kind: str, before: float) -> list[str]:
        names = [n.removeprefix("batch=") for n in list_names(spark, f"{checkpoint_dir}/hourly/{kind}")]
        return [folder(kind, int(n)) for n in names if n.isdigit() and int(n) < before]

    readings_schema = StructType([METER_READINGS["reading_id"], METER_READINGS["received_at"]])
    totals_schema = hourly_load(spark.createDataFrame([], METER_READINGS), consumers).schema

    def add(batch: DataFrame, batch_id: int) -> None:
        known = earlier("seen", batch_id)
        fresh = new_readings(batch, spark.read.schema(readings_schema).parquet(*known) if known else None).persist()
        # Sorted, so that later batches skip the stretches of other arrival times.
        fresh.select("reading_id", "received_at").sortWithinPartitions("received_at").write.mode("overwrite").parquet(folder("seen", batch_id))
        hourly_load(fresh, consumers).write.mode("overwrite").parquet(folder("totals", batch_id))
        fresh.unpersist()

    q = (
        stream_table(spark, readings_path, METER_READINGS, max_files)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .queryName("hourly_region_load_stream")
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    if parts := earlier("totals", float("inf")):
        all_batches = spark.read.schema(totals_schema).parquet(*parts).groupBy("region", "hour_start")
        totals = all_batches.agg(F.sum("readings").alias("readings"), F.round(F.sum("kwh"), 3).cast("double").alias("total_kwh"))
        totals.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)
