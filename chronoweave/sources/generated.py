"""Distributed generation of sensor rounds from a row range.

Each round holds one reading per sensor, ``sensor_1`` .. ``sensor_<n>``; the
reading time advances one second per round from ``start_s`` and the
temperature is a repeatable pseudo-random value in [0, 100) fixed by the
seed, round and sensor.  Rows are derived from ``spark.range``, so any number
of rounds is generated in parallel and a retried task produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.functions.random import lehmer_hash


def sensor_rounds(spark: SparkSession, rounds: int, sensors: int = 10, start_s: int = 1_547_718_199,
                  seed: int = 7, partitions: int | None = None) -> DataFrame:
    """``rounds * sensors`` readings: sensor_id, seq, ts_s, temperature."""
    ids = spark.range(0, rounds * sensors, numPartitions=partitions)
    rnd = F.floor(F.col("id") / F.lit(sensors)).cast("bigint")
    sensor = (F.col("id") % F.lit(sensors) + 1).cast("bigint")
    temperature = lehmer_hash(seed, rnd, sensor) / F.lit(2147483647.0) * F.lit(100.0)
    return ids.select(F.concat(F.lit("sensor_"), sensor.cast("string")).alias("sensor_id"),
                      F.col("id").alias("seq"), (F.lit(start_s) + rnd).alias("ts_s"),
                      temperature.alias("temperature"))
