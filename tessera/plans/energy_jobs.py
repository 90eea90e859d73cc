"""Energy report jobs: each takes ``(spark, tables_dir)``, reads the raw meter,
consumer and weather tables and returns the report as a lazy DataFrame.

Each ``*_SQL`` constant states the same report as plain SQL over the raw
tables (registered as views under their table names); the test-suite runs it
on an independent SQL engine and compares the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import energy as en
from tessera.session import scratch_path
from tessera.sources import formats
from tessera.sources.tables import read_table


def _rc(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "meter_readings"), read_table(spark, tables_dir, "consumers")


def high_consumption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.high_consumption(read_table(spark, tables_dir, "meter_readings"))


def enrich_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.enrich_readings(*_rc(spark, tables_dir))


def category_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.category_readings(en.enrich_readings(*_rc(spark, tables_dir)))


def consumer_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.consumer_totals(read_table(spark, tables_dir, "meter_readings"))


def region_energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.region_energy(*_rc(spark, tables_dir))


def region_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.region_usage(*_rc(spark, tables_dir))


def category_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.category_usage(*_rc(spark, tables_dir))


def approx_category_consumers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.approx_category_consumers(*_rc(spark, tables_dir))


def hourly_consumption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.hourly_consumption(*_rc(spark, tables_dir))


def monthly_consumption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.monthly_consumption(*_rc(spark, tables_dir))


def year_month_consumption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.year_month_consumption(*_rc(spark, tables_dir))


def peak_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.peak_hours(*_rc(spark, tables_dir))


def consumer_load_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.consumer_load_profile(*_rc(spark, tables_dir))


def top_consumers_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.top_consumers_per_region(*_rc(spark, tables_dir))


def hourly_region_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.hourly_region_load(*_rc(spark, tables_dir))


def late_readings_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.late_readings_report(*_rc(spark, tables_dir))


def approx_reading_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.approx_reading_quantiles(*_rc(spark, tables_dir))


def align_weather_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.align_weather_hourly(read_table(spark, tables_dir, "weather"))


def dedup_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.dedup_readings(read_table(spark, tables_dir, "meter_readings"))


def daily_consumer_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.daily_consumer_usage(read_table(spark, tables_dir, "meter_readings"))


def validate_readings(spark: SparkSession, tables_dir: str, quarantine_dir: str) -> DataFrame:
    """Accepted readings, after writing the rejected ones with a reason to ``quarantine_dir``.

    The classification is written once to a shared folder so the accepted and
    quarantined outputs come from the same pass and the same lineage cut.
    """
    classified_dir = scratch_path(spark, "classified_readings")
    formats.write_parquet(en.classify_readings(*_rc(spark, tables_dir)), classified_dir)
    classified = spark.read.parquet(classified_dir)
    formats.write_parquet(en.quarantined_readings(classified), quarantine_dir)
    return en.accepted_readings(classified)


def validate_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings; the quarantine goes to a fresh folder under the shared root."""
    return validate_readings(spark, tables_dir, scratch_path(spark, "quarantine"))


def energy_master_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, consumers = _rc(spark, tables_dir)
    return en.energy_master(readings, consumers, read_table(spark, tables_dir, "weather"))


def write_energy_master(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the energy master to ``output_dir`` (replacing it) and read it back."""
    formats.write_parquet(energy_master_frame(spark, tables_dir), output_dir)
    return spark.read.parquet(output_dir)


def energy_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_energy_master(spark, tables_dir, scratch_path(spark, "energy_master"))


# Parsed reading time in SQL: NULL for impossible dates and other layouts.
_T = "try_strptime(m.timestamp, '%Y-%m-%d %H:%M:%S')"
# Readings of known consumers with region and category: the start of most reports below.
ENRICHED_CTE = f"""
WITH e AS (
  SELECT m.*, {_T} AS t, c.region, c.category
  FROM meter_readings m JOIN consumers c ON m.consumer_id = c.consumer_id
)
"""
_SUM2 = "CAST(ROUND(SUM(CAST(energy_kwh AS DECIMAL(18,3))), 2) AS DOUBLE)"

HIGH_CONSUMPTION_SQL = "SELECT * FROM meter_readings WHERE energy_kwh > 10.0"

ENRICH_READINGS_SQL = ENRICHED_CTE + """
SELECT consumer_id, reading_id, meter_id, t AS timestamp, energy_kwh, received_at, region, category FROM e
"""

CATEGORY_READINGS_SQL = ENRICHED_CTE + """
SELECT consumer_id, region, t AS timestamp, energy_kwh FROM e WHERE category = 'Residential'
"""

CONSUMER_TOTALS_SQL = """
SELECT consumer_id, CAST(SUM(CAST(energy_kwh AS DECIMAL(18,3))) AS DOUBLE) AS total_kwh
FROM meter_readings GROUP BY consumer_id
"""

REGION_ENERGY_SQL = ENRICHED_CTE + f"""
SELECT region, {_SUM2} AS total_energy,
       CAST(ROUND(AVG(CAST(energy_kwh AS DECIMAL(18,3))), 2) AS DOUBLE) AS avg_energy
FROM e GROUP BY region
"""

REGION_USAGE_SQL = ENRICHED_CTE + f"""
SELECT region, {_SUM2} AS total_usage FROM e GROUP BY region
ORDER BY total_usage DESC NULLS LAST, region ASC NULLS LAST
"""

CATEGORY_USAGE_SQL = ENRICHED_CTE + f"""
SELECT category, COUNT(DISTINCT consumer_id) AS total_consumers, {_SUM2} AS total_usage
FROM e GROUP BY category
"""

HOURLY_CONSUMPTION_SQL = ENRICHED_CTE + f"""
SELECT CAST(hour(t) AS INTEGER) AS hour_of_day, {_SUM2} AS total_consumption
FROM e GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_CONSUMPTION_SQL = ENRICHED_CTE + f"""
SELECT CAST(month(t) AS INTEGER) AS month, {_SUM2} AS monthly_usage
FROM e GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

YEAR_MONTH_CONSUMPTION_SQL = ENRICHED_CTE + f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, {_SUM2} AS usage
FROM e WHERE t IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

PEAK_HOURS_SQL = ENRICHED_CTE + f"""
SELECT CAST(hour(t) AS INTEGER) AS peak_hour, {_SUM2} AS demand
FROM e GROUP BY 1 ORDER BY demand DESC NULLS LAST, peak_hour ASC NULLS LAST LIMIT 2
"""

CONSUMER_LOAD_PROFILE_SQL = ENRICHED_CTE + """
SELECT category, CAST(hour(t) AS INTEGER) AS hour_of_day, COUNT(*) AS readings,
       COUNT(DISTINCT consumer_id) AS consumers,
       CAST(ROUND(AVG(CAST(energy_kwh AS DECIMAL(18,3))), 3) AS DOUBLE) AS avg_kwh
FROM e WHERE t IS NOT NULL AND energy_kwh IS NOT NULL GROUP BY 1, 2
"""

TOP_CONSUMERS_PER_REGION_SQL = ENRICHED_CTE + f"""
, totals AS (SELECT region, consumer_id, {_SUM2} AS total_kwh FROM e GROUP BY region, consumer_id)
SELECT region, rank, consumer_id, total_kwh FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region
                 ORDER BY total_kwh DESC NULLS LAST, consumer_id ASC) AS INTEGER) AS rank
  FROM totals) WHERE rank <= 5
"""

HOURLY_REGION_LOAD_SQL = ENRICHED_CTE + """
SELECT region, date_trunc('hour', t) AS hour_start, COUNT(*) AS readings,
       CAST(ROUND(SUM(CAST(energy_kwh AS DECIMAL(18,3))), 3) AS DOUBLE) AS total_kwh
FROM e WHERE t IS NOT NULL AND energy_kwh IS NOT NULL GROUP BY 1, 2
"""

LATE_READINGS_REPORT_SQL = ENRICHED_CTE + """
, l AS (SELECT region, epoch_us(received_at) - epoch_us(t) AS us FROM e WHERE t IS NOT NULL)
SELECT region, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE us > 24 * 3600e6) AS late_1d,
       COUNT(*) FILTER (WHERE us > 7 * 24 * 3600e6) AS late_7d,
       MAX(us) / 3.6e9 AS max_late_hours
FROM l GROUP BY region
"""

ALIGN_WEATHER_HOURLY_SQL = """
SELECT region, date_trunc('hour', t) AS hour_start, COUNT(*) AS reports,
       AVG(temperature) AS temperature, AVG(humidity) AS humidity
FROM (SELECT *, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS t FROM weather)
WHERE t IS NOT NULL GROUP BY 1, 2
"""

# Latest-received reading per meter and time text; copies of one reading tie and one is kept.
DEDUP_CTE = """
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY meter_id, timestamp, CASE WHEN timestamp IS NULL THEN reading_id END
      ORDER BY received_at DESC, reading_id DESC) AS rn
    FROM meter_readings) WHERE rn = 1
)
"""

DEDUP_READINGS_SQL = DEDUP_CTE + "SELECT * FROM d"

DAILY_CONSUMER_USAGE_SQL = DEDUP_CTE + """
SELECT consumer_id, CAST(t AS DATE) AS day, COUNT(*) AS readings,
       CAST(ROUND(SUM(CAST(energy_kwh AS DECIMAL(18,3))), 3) AS DOUBLE) AS total_kwh
FROM (SELECT *, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS t FROM d)
WHERE t IS NOT NULL AND energy_kwh IS NOT NULL GROUP BY 1, 2
"""

# Hourly load per region with each reading_id counted once.
STREAMING_HOURLY_LOAD_SQL = """
WITH once AS (SELECT DISTINCT reading_id, consumer_id, timestamp, energy_kwh, received_at FROM meter_readings),
e AS (SELECT c.region, try_strptime(o.timestamp, '%Y-%m-%d %H:%M:%S') AS t, o.energy_kwh
      FROM once o JOIN consumers c ON o.consumer_id = c.consumer_id)
SELECT region, date_trunc('hour', t) AS hour_start, COUNT(*) AS readings,
       CAST(ROUND(SUM(CAST(energy_kwh AS DECIMAL(18,3))), 3) AS DOUBLE) AS total_kwh
FROM e WHERE t IS NOT NULL AND energy_kwh IS NOT NULL GROUP BY 1, 2
"""
