"""Metered-energy reports, cleaning and the energy master table.

Scale notes.  ``meter_readings`` is the large table and one consumer can own a
large share of it.  Reports that group by a consumer attribute (region,
category) first aggregate readings per consumer and time bucket, which Spark
combines map-side before any shuffle, and only then join the small
per-consumer result to ``consumers``.  A hot consumer therefore becomes one
row before the join, and the join moves one row per consumer and bucket
instead of one per reading.  Row-level joins (enrichment, the master table,
quantiles) are plain equi-joins: AQE splits a skewed join partition and the
fixed-size weather table is broadcast by Spark's size-checked threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import as_decimal, exact_sum, hour_start, parse_time

KWH_SCALE = 3
READING_COLUMNS = ["reading_id", "meter_id", "consumer_id", "timestamp", "energy_kwh", "received_at"]


def reading_time(df: DataFrame) -> Column:
    return parse_time(df["timestamp"])


def high_consumption(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings strictly above ``threshold`` kWh, all columns unchanged."""
    return readings.where(F.col("energy_kwh") > F.lit(threshold))


def enrich_readings(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Readings of known consumers with parsed time, region and category."""
    return readings.join(consumers, "consumer_id", "inner").select(
        "consumer_id", "reading_id", "meter_id",
        parse_time("timestamp").alias("timestamp"),
        "energy_kwh", "received_at", "region", "category",
    )


def category_readings(enriched: DataFrame, category: str = "Residential") -> DataFrame:
    """Enriched readings of one category, compared exactly."""
    return enriched.where(F.col("category") == F.lit(category)).select(
        "consumer_id", "region", "timestamp", "energy_kwh"
    )


def consumer_totals(readings: DataFrame) -> DataFrame:
    """Unrounded total kWh per consumer id as written (summed exactly, then a double)."""
    return readings.groupBy("consumer_id").agg(exact_sum("energy_kwh", KWH_SCALE).cast("double").alias("total_kwh"))


def _per_consumer(readings: DataFrame, *buckets: Column) -> DataFrame:
    """Exact kWh sum and reading counts per consumer (and optional time buckets)."""
    return readings.groupBy("consumer_id", *buckets).agg(
        exact_sum("energy_kwh", KWH_SCALE).alias("kwh"),
        F.count("energy_kwh").alias("n_kwh"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _with_consumer(per_consumer: DataFrame, consumers: DataFrame) -> DataFrame:
    return per_consumer.join(consumers, "consumer_id", "inner")


def _round2(total: Column) -> Column:
    return F.round(total, 2).cast("double")


def region_energy(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Total and mean reading per region (NULL region a group), rounded half-up to 2."""
    j = _with_consumer(_per_consumer(readings), consumers)
    return j.groupBy("region").agg(
        _round2(F.sum("kwh")).alias("total_energy"),
        _round2(F.sum("kwh") / F.sum("n_kwh")).alias("avg_energy"),
    )


def region_usage(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Total kWh per region, largest first, ties by region."""
    j = _with_consumer(_per_consumer(readings), consumers)
    return (
        j.groupBy("region")
        .agg(_round2(F.sum("kwh")).alias("total_usage"))
        .orderBy(F.col("total_usage").desc_nulls_last(), F.col("region").asc_nulls_last())
    )


def category_usage(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Exact distinct consumers with readings and total kWh per category.

    After the per-consumer aggregation each consumer is one row, so the
    distinct count is a plain count.
    """
    j = _with_consumer(_per_consumer(readings), consumers)
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_consumers"),
        _round2(F.sum("kwh")).alias("total_usage"),
    )


def approx_category_consumers(readings: DataFrame, consumers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct consumers per category from HyperLogLog++ sketches.

    The sketches are built per partition over the enriched readings and merged,
    so no (category, consumer) pairs are shuffled; the usage total stays exact.
    """
    j = readings.join(consumers, "consumer_id", "inner")
    return j.groupBy("category").agg(
        F.approx_count_distinct("consumer_id", rsd).alias("approx_consumers"),
        _round2(exact_sum("energy_kwh", KWH_SCALE)).alias("total_usage"),
    )


def hourly_consumption(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Total kWh per hour of day, all dates pooled; NULL time is a NULL hour, first."""
    hour = F.hour(reading_time(readings)).alias("hour_of_day")
    j = _with_consumer(_per_consumer(readings, hour), consumers)
    return (
        j.groupBy("hour_of_day")
        .agg(_round2(F.sum("kwh")).alias("total_consumption"))
        .orderBy(F.col("hour_of_day").asc_nulls_first())
    )


def monthly_consumption(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Total kWh per month number, years pooled; NULL time is a NULL month, first."""
    month = F.month(reading_time(readings)).alias("month")
    j = _with_consumer(_per_consumer(readings, month), consumers)
    return (
        j.groupBy("month")
        .agg(_round2(F.sum("kwh")).alias("monthly_usage"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def year_month_consumption(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Total kWh per calendar year and month; rows without a time are left out."""
    t = reading_time(readings)
    j = _with_consumer(_per_consumer(readings.where(t.isNotNull()), F.year(t).alias("year"), F.month(t).alias("month")), consumers)
    return j.groupBy("year", "month").agg(_round2(F.sum("kwh")).alias("usage")).orderBy("year", "month")


def peak_hours(readings: DataFrame, consumers: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` hours of day with the highest demand; a NULL hour competes too."""
    hourly = hourly_consumption(readings, consumers)
    return (
        hourly.select(F.col("hour_of_day").alias("peak_hour"), F.col("total_consumption").alias("demand"))
        .orderBy(F.col("demand").desc_nulls_last(), F.col("peak_hour").asc_nulls_last())
        .limit(k)
    )


def consumer_load_profile(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Mean kWh per reading by category and hour of day, with reading and consumer counts."""
    t = reading_time(readings)
    usable = readings.where(t.isNotNull() & F.col("energy_kwh").isNotNull())
    j = _with_consumer(_per_consumer(usable, F.hour(t).alias("hour_of_day")), consumers)
    return j.groupBy("category", "hour_of_day").agg(
        F.sum("n_rows").alias("readings"),
        F.count(F.lit(1)).alias("consumers"),
        F.round(F.sum("kwh") / F.sum("n_rows"), 3).cast("double").alias("avg_kwh"),
    )


def top_consumers_per_region(readings: DataFrame, consumers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` consumers with the largest total kWh in each region.

    The ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit ahead of the shuffle, so each task forwards at most k rows per region.
    """
    totals = _with_consumer(_per_consumer(readings), consumers).select(
        "region", "consumer_id", _round2(F.col("kwh")).alias("total_kwh")
    )
    w = Window.partitionBy("region").orderBy(F.col("total_kwh").desc_nulls_last(), F.col("consumer_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", "rank", "consumer_id", "total_kwh")
    )


def hourly_region_load(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Total kWh and reading count per region and clock hour that has readings."""
    t = reading_time(readings)
    usable = readings.where(t.isNotNull() & F.col("energy_kwh").isNotNull()).withColumn(
        "hour_start", hour_start(t)
    )
    per = usable.groupBy("consumer_id", "hour_start").agg(
        exact_sum("energy_kwh", KWH_SCALE).alias("kwh"), F.count(F.lit(1)).alias("n")
    )
    return (
        per.join(consumers, "consumer_id", "inner")
        .groupBy("region", "hour_start")
        .agg(F.sum("n").alias("readings"), F.round(F.sum("kwh"), 3).cast("double").alias("total_kwh"))
    )


def lateness_hours(received: Column, at: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", at, received).cast("double") / F.lit(3.6e9)


def late_readings_report(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Per region: readings, those over 1 and 7 days late, and the worst lateness in hours."""
    t = reading_time(readings)
    late = readings.where(t.isNotNull()).select("consumer_id", lateness_hours(F.col("received_at"), t).alias("h"))
    per = late.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("h") > 24).alias("d1"),
        F.count_if(F.col("h") > 24 * 7).alias("d7"),
        F.max("h").alias("mx"),
    )
    return (
        per.join(consumers, "consumer_id", "inner")
        .groupBy("region")
        .agg(
            F.sum("n").alias("readings"),
            F.sum("d1").alias("late_1d"),
            F.sum("d7").alias("late_7d"),
            F.max("mx").alias("max_late_hours"),
        )
    )


def approx_reading_quantiles(
    readings: DataFrame, consumers: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reading size per region.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    each region's values are never gathered in one task.
    """
    j = readings.where(F.col("energy_kwh").isNotNull()).join(consumers, "consumer_id", "inner")
    q = F.percentile_approx("energy_kwh", list(quantiles), accuracy)
    names = ["p" + format(x * 100, "g") for x in quantiles]
    out = j.groupBy("region").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select("region", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def align_weather_hourly(weather: DataFrame) -> DataFrame:
    """One weather value per region and clock hour: means of all reports in that hour."""
    t = parse_time("timestamp")
    return (
        weather.withColumn("_t", t)
        .where(F.col("_t").isNotNull())
        .groupBy("region", hour_start(F.col("_t")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.avg("temperature").alias("temperature"),
            F.avg("humidity").alias("humidity"),
        )
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest-received reading per meter and time text.

    One hash aggregation per (meter, time) keeps the greatest
    (received_at, reading_id, ...) struct: the latest delivery, the larger id
    on a tie, and exact copies of one reading collapse to one row.  A NULL
    time groups only with copies of its own reading.  The aggregation
    combines map-side before the shuffle, so repeated deliveries never cross
    it and nothing is sorted.
    """
    merge_key = F.when(F.col("timestamp").isNull(), F.col("reading_id"))
    latest = F.max(F.struct("received_at", "reading_id", "consumer_id", "energy_kwh")).alias("_latest")
    return readings.groupBy("meter_id", "timestamp", merge_key.alias("_k")).agg(latest).select(
        F.col("_latest.reading_id").alias("reading_id"), "meter_id", F.col("_latest.consumer_id").alias("consumer_id"),
        "timestamp", F.col("_latest.energy_kwh").alias("energy_kwh"), F.col("_latest.received_at").alias("received_at"),
    )


def daily_consumer_usage(readings: DataFrame) -> DataFrame:
    """Daily kWh per consumer id after deduplication; unknown consumers included."""
    d = dedup_readings(readings)
    t = parse_time("timestamp")
    return (
        d.withColumn("_t", t)
        .where(F.col("_t").isNotNull() & F.col("energy_kwh").isNotNull())
        .groupBy("consumer_id", F.to_date("_t").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.round(exact_sum("energy_kwh", KWH_SCALE), 3).cast("double").alias("total_kwh"))
    )


REJECT_REASONS = ("bad_time", "bad_kwh", "unknown_consumer")


def classify_readings(readings: DataFrame, consumers: DataFrame) -> DataFrame:
    """Every reading with its parsed time and the first rejection reason, NULL if accepted."""
    known = consumers.select("consumer_id", F.lit(True).alias("_known"))
    t = parse_time("timestamp")
    kwh = F.col("energy_kwh")
    reason = (
        F.when(F.col("reading_time").isNull(), F.lit("bad_time"))
        .when(kwh.isNull() | F.isnan(kwh) | (kwh < 0), F.lit("bad_kwh"))
        .when(F.col("_known").isNull(), F.lit("unknown_consumer"))
    )
    return (
        readings.withColumn("reading_time", t)
        .join(known, "consumer_id", "left")
        .withColumn("reason", reason)
        .select(*READING_COLUMNS, "reading_time", "reason")
    )


def accepted_readings(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "reading_id", "meter_id", "consumer_id", "reading_time", "energy_kwh", "received_at"
    )


def quarantined_readings(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")


WEATHER_DEFAULTS = {"temperature": 25.0, "humidity": 50}
PEAK_HOUR = 14

ENERGY_MASTER_COLUMNS = [
    "region", "date_hour", "consumer_id", "reading_id", "meter_id", "timestamp",
    "energy_kwh", "received_at", "category", "temperature", "humidity", "is_peak_hour",
]


def weather_by_time(weather: DataFrame) -> DataFrame:
    """Weather keyed by region and parsed time; rows without either can never match."""
    return weather.select(
        "region", parse_time("timestamp").alias("date_hour"), "temperature", "humidity"
    ).where(F.col("region").isNotNull() & F.col("date_hour").isNotNull())


def energy_master(readings: DataFrame, consumers: DataFrame, weather: DataFrame, peak_hour: int = PEAK_HOUR) -> DataFrame:
    """One row per reading of a known consumer with weather at its exact time.

    Weather is matched on region and the exact parsed time, so an off-the-hour
    reading keeps the default weather.  A region-hour reported twice gives two
    rows.
    """
    enriched = enrich_readings(readings, consumers).withColumn("date_hour", F.col("timestamp"))
    return (
        enriched.join(weather_by_time(weather), ["region", "date_hour"], "left")
        .fillna(WEATHER_DEFAULTS)
        .withColumn("is_peak_hour", (F.hour("date_hour") == F.lit(peak_hour)).cast("int"))
        .select(*ENERGY_MASTER_COLUMNS)
    )
