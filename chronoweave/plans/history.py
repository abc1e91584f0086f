"""What changed when: profile periods, service outages, and readings that depart from those before them.

All three look at a row's neighbours in its key's order.  They use ordered scans, which spread a busy key
over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoweave.operators.scan import Prefix, ordered_scan
from chronoweave.sources.tables import load_table

PROFILE = ("gender", "city", "age")


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's profile with the period in which it was valid, by time of change, not of arrival.

    Of changes at the same time the last to arrive counts; a version equal to the one before it is no change.
    A version that arrives late splits the period it belongs to.
    """
    updates = load_table(spark, base_dir, "profile_updates")
    versions = updates.groupBy("user_id", "update_ms").agg(F.max_by(F.struct("seq", *PROFILE), "seq").alias("v")) \
        .select("user_id", "update_ms", "v.*")
    before = ordered_scan(versions, ["update_ms"], [Prefix("before", "argmax", "update_ms", inclusive=False, carry=PROFILE)], keys=["user_id"])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"before_{c}")) for c in PROFILE])
    changes = before.filter(F.col("before").isNull() | ~same).select("user_id", "update_ms", "seq", *PROFILE, (-F.col("update_ms")).alias("back"))
    after = ordered_scan(changes, ["back"], [Prefix("after", "max", "back", inclusive=False)], keys=["user_id"])
    return after.select("user_id", F.col("update_ms").alias("valid_from_ms"), (-F.col("after")).alias("valid_to_ms"), "seq", *PROFILE)


PROFILE_HISTORY_SQL = """
WITH v AS (SELECT * FROM profile_updates QUALIFY row_number() OVER (PARTITION BY user_id, update_ms ORDER BY seq DESC) = 1),
l AS (SELECT *, row_number() OVER w AS n, lag(gender) OVER w AS g, lag(city) OVER w AS c, lag(age) OVER w AS a
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY update_ms)),
k AS (SELECT * FROM l WHERE n = 1 OR gender IS DISTINCT FROM g OR city IS DISTINCT FROM c OR age IS DISTINCT FROM a)
SELECT user_id, update_ms AS valid_from_ms, lead(update_ms) OVER (PARTITION BY user_id ORDER BY update_ms) AS valid_to_ms,
       seq, gender, city, age
FROM k
"""


def outages(states: DataFrame) -> DataFrame:
    """Unbroken runs of down states of an id, with the time of the state that ended each.

    ``states`` has id, seq (null for the state before all changes), service, status and time.  Every state is
    numbered by the states before it that weren't down, so an outage and the state that ends it share a number.
    """
    down = F.upper("status") == "DOWN"
    known = states.filter("status is not null").withColumn("_up", F.when(~down, 1))
    numbered = ordered_scan(known, ["seq"], [Prefix("_run", "count", "_up", inclusive=False)], keys=["id"])
    # Nulls sort first in structs as well, so the state before all changes is the least.
    first = F.min(F.when(F.col("_up").isNull(), F.struct("seq", "service", "time")))
    runs = numbered.groupBy("id", "_run").agg(first.alias("first"), F.max(F.when(F.col("_up") == 1, F.col("time"))).alias("down_to"))
    seconds = (F.unix_micros("down_to") - F.unix_micros("first.time")) / 1e6
    return runs.filter("first is not null").select("id", F.col("first.seq").alias("start_seq"), "first.service",
                                                   F.col("first.time").alias("down_from"), "down_to", seconds.alias("down_seconds"))


def service_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each service id went down and when it recovered; no end while it is still down."""
    before = load_table(spark, base_dir, "status_current").select(
        "id", F.lit(None).cast("long").alias("seq"), "service", "status", F.col("updated_time").alias("time"))
    changes = load_table(spark, base_dir, "status_updates").select("id", "seq", "service", "status", F.col("change_time").alias("time"))
    return outages(before.union(changes.distinct()))


SERVICE_OUTAGES_SQL = """
WITH s AS (SELECT id, CAST(NULL AS BIGINT) AS seq, service, status, updated_time AT TIME ZONE 'UTC' AS t FROM status_current
           UNION ALL
           SELECT id, seq, service, status, change_time AT TIME ZONE 'UTC' FROM (SELECT DISTINCT * FROM status_updates)),
k AS (SELECT *, upper(status) = 'DOWN' AS down FROM s WHERE status IS NOT NULL),
n AS (SELECT *, lag(down) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS was_down,
             first_value(CASE WHEN NOT down THEN t END IGNORE NULLS) OVER (
               PARTITION BY id ORDER BY seq NULLS FIRST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS down_to FROM k)
SELECT id, seq AS start_seq, service, t AS down_from, down_to, (epoch_us(down_to) - epoch_us(t)) / 1e6 AS down_seconds
FROM n WHERE down AND was_down IS NOT TRUE
"""


def anomalies(readings: DataFrame, baseline: int = 10, deviations: float = 3, least: float = 0.001, chunk: int = 10_000) -> DataFrame:
    """Readings further from the mean of their sensor's ``baseline`` readings before them than ``deviations`` standard deviations plus ``least``.

    A sensor's readings are numbered and looked at in chunks of ``chunk``; the last of a chunk are also given to the next.
    """
    usable = readings.filter(F.col("temperature").between(-1.7976931348623157e308, 1.7976931348623157e308))
    once = usable.groupBy("sensor_id", "ts_s", "temperature").agg(F.min("seq").alias("seq"))
    numbered = ordered_scan(once, ["seq"], [Prefix("n", "count")], keys=["sensor_id"])
    own = F.floor((F.col("n") - 1) / chunk)
    shared = F.pmod(F.col("n") - 1, F.lit(chunk)) >= chunk - baseline
    dealt = numbered.withColumn("own", own).withColumn("chunk", F.explode(F.when(shared, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy("sensor_id", "chunk").orderBy("n").rowsBetween(-baseline, -1)
    judged = dealt.withColumn("mean_temperature", F.avg("temperature").over(before)).withColumn("spread", F.stddev_pop("temperature").over(before))
    far = F.abs(F.col("temperature") - F.col("mean_temperature")) > deviations * F.col("spread") + least
    return judged.filter((F.col("chunk") == F.col("own")) & (F.col("n") > baseline) & far) \
        .select("seq", "sensor_id", "ts_s", "temperature", "mean_temperature")


def sensor_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature readings that depart sharply from the same sensor's ten before them; re-sent readings count once."""
    return anomalies(load_table(spark, base_dir, "sensor_readings"))


SENSOR_ANOMALIES_SQL = """
WITH r AS (SELECT sensor_id, ts_s, temperature, min(seq) AS seq FROM sensor_readings WHERE isfinite(temperature) GROUP BY ALL),
b AS (SELECT *, count(*) OVER w AS n, avg(temperature) OVER w AS mean_temperature, stddev_pop(temperature) OVER w AS spread
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT seq, sensor_id, ts_s, temperature, mean_temperature FROM b
WHERE n = 10 AND abs(temperature - mean_temperature) > 3 * spread + 0.001
"""
