"""Sensor jobs: ingest with event time in epoch seconds, time and count windows, running maximum.

Temperatures may be null, NaN or out of range.  Ingest keeps them as they
are; aggregates (mean, minimum, maximum) use only temperatures that are
neither null nor NaN (Spark orders NaN above every number, so it is removed
explicitly rather than left to ``max``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.operators.count_windows import sliding_count_windows, tumbling_count_windows
from chronoweave.operators.scan import Prefix, ordered_scan
from chronoweave.operators.time import seconds_to_time, with_window
from chronoweave.sources.tables import load_table, stream_table


def clean_temperature(c: str = "temperature") -> Column:
    """The temperature when it is a number, else null."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def sensor_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with a UTC event timestamp from its epoch-seconds time."""
    return with_event_time(load_table(spark, base_dir, "sensor_readings"))


def with_event_time(readings: DataFrame) -> DataFrame:
    return readings.select("sensor_id", "seq", "ts_s", seconds_to_time("ts_s").alias("event_time"), "temperature")


def sensor_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same ingest over a folder of reading files, read as a stream with the declared schema."""
    return with_event_time(stream_table(spark, source_dir, "sensor_readings"))


SENSOR_INGEST_SQL = """
SELECT sensor_id, seq, ts_s, make_timestamp(ts_s * 1000000) AS event_time, temperature FROM sensor_readings
"""


def sensor_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, one-minute tumbling windows with count, minimum, maximum and mean temperature.

    Re-sent readings (same sensor, time and value) count once.
    """
    # distinct groups null with null and NaN with NaN, which is what "equal" means here
    readings = load_table(spark, base_dir, "sensor_readings").select("sensor_id", "ts_s", "temperature").distinct()
    windowed = with_window(readings.withColumn("event_time", seconds_to_time("ts_s")), "event_time", "1 minute")
    t = clean_temperature()
    return windowed.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
        F.avg(t).alias("avg_temperature"))


SENSOR_WINDOW_STATS_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, ts_s, temperature FROM sensor_readings),
w AS (SELECT *, ts_s - (((ts_s % 60) + 60) % 60) AS ws,
             CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t FROM r)
SELECT sensor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       count(*) AS readings, min(t) AS min_temperature, max(t) AS max_temperature, avg(t) AS avg_temperature
FROM w GROUP BY sensor_id, ws
"""


def sensor_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, every ten readings by seq form a window; an incomplete tail never fires."""
    t = clean_temperature()
    windows = tumbling_count_windows(
        load_table(spark, base_dir, "sensor_readings"), ["seq"], 10,
        aggs=[F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
              F.avg(t).alias("avg_temperature"), F.max(t).alias("max_temperature")],
        keys=["sensor_id"])
    return windows.select("sensor_id", "window_id", "first_seq", "last_seq", "avg_temperature", "max_temperature")


SENSOR_COUNT_WINDOWS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn,
                  CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t FROM sensor_readings)
SELECT sensor_id, (rn - 1) // 10 + 1 AS window_id, min(seq) AS first_seq, max(seq) AS last_seq,
       avg(t) AS avg_temperature, max(t) AS max_temperature
FROM n GROUP BY sensor_id, (rn - 1) // 10 + 1 HAVING count(*) = 10
"""


def sensor_count_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, after every fifth reading, the last ten readings (fewer at the start)."""
    windows = sliding_count_windows(
        load_table(spark, base_dir, "sensor_readings"), ["seq"], 10, 5,
        aggs=[F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
              F.avg(clean_temperature()).alias("avg_temperature")],
        keys=["sensor_id"], count_name="readings")
    return windows.select("sensor_id", "window_id", "readings", "first_seq", "last_seq", "avg_temperature")


SENSOR_COUNT_SLIDING_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn,
                  CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t FROM sensor_readings),
tot AS (SELECT sensor_id, count(*) AS cnt FROM sensor_readings GROUP BY sensor_id),
k AS (SELECT n.*, kk AS window_id FROM n, range((n.rn + 4) // 5, (n.rn + 9) // 5 + 1) r(kk))
SELECT k.sensor_id, k.window_id, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq,
       avg(t) AS avg_temperature
FROM k JOIN tot ON k.sensor_id = tot.sensor_id
WHERE k.window_id * 5 <= tot.cnt
GROUP BY k.sensor_id, k.window_id
"""


def sensor_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, the whole reading with the highest temperature so far for its sensor."""
    readings = load_table(spark, base_dir, "sensor_readings").select("sensor_id", "seq", "ts_s", "temperature")
    scanned = ordered_scan(readings, ["seq"], [Prefix("best", "argmax", "temperature", carry=("seq", "ts_s"))],
                           keys=["sensor_id"])
    return scanned.select("seq", "sensor_id", F.col("best_seq"), F.col("best_ts_s"),
                          F.col("best").alias("best_temperature"))


SENSOR_RUNNING_MAX_SQL = """
WITH r AS (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t FROM sensor_readings),
b AS (SELECT r.seq, r.sensor_id,
             (SELECT x.seq FROM r x WHERE x.sensor_id = r.sensor_id AND x.seq <= r.seq AND x.t IS NOT NULL
              ORDER BY x.t DESC, x.seq LIMIT 1) AS best_seq
      FROM r)
SELECT b.seq, b.sensor_id, b.best_seq, x.ts_s AS best_ts_s, x.temperature AS best_temperature
FROM b LEFT JOIN sensor_readings x ON x.seq = b.best_seq AND x.sensor_id = b.sensor_id
"""
