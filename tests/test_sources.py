"""Line sources, schema-driven parsing and generated sensor rounds."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.context import input_bytes
from chronoweave.plans import activity, windows
from chronoweave.sources import tables
from chronoweave.sources.generated import sensor_rounds
from chronoweave.sources.text import parse_delimited


def test_parse_delimited_routes_or_fails(spark):
    # made-up sensor lines: good, padded, short, bad number, extra field
    lines = spark.createDataFrame([("sensor_1,1547718199,35.8",), ("sensor_6, 1547718201,15.4",), ("sensor_7",),
                                   ("sensor_8,x,1.0",), ("sensor_9,1547718205,38.1,extra",)], "value string")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts_s", T.LongType()),
                           T.StructField("temperature", T.DoubleType())])
    got = {r.value: (r.id, r.ts_s, r.temperature, r.error) for r in parse_delimited(lines, schema).collect()}
    assert got["sensor_1,1547718199,35.8"] == ("sensor_1", 1547718199, 35.8, None)
    assert got["sensor_6, 1547718201,15.4"][3] == "bad_ts_s"
    assert got["sensor_7"][3] == "too_few_fields"
    assert got["sensor_8,x,1.0"][3] == "bad_ts_s"
    assert got["sensor_9,1547718205,38.1,extra"][:3] == ("sensor_9", 1547718205, 38.1)
    with pytest.raises(Exception):
        parse_delimited(lines, schema, on_error="fail").select("id").collect()


def test_sensor_rounds_are_repeatable_and_in_range(spark):
    a = sensor_rounds(spark, 50, partitions=4).orderBy("seq").collect()
    b = sensor_rounds(spark, 50, partitions=7).orderBy("seq").collect()
    assert a == b and len(a) == 500
    assert {r.sensor_id for r in a} == {f"sensor_{i}" for i in range(1, 11)}
    assert all(0 <= r.temperature < 100 for r in a)
    assert a[10].ts_s == a[0].ts_s + 1


def test_custom_stream_reads_each_file_once_whatever_its_name(spark, sf0001, tmp_path):
    from chronoweave.sources.custom import read_partitioned
    from chronoweave.sources.tables import SCHEMAS, load_table
    from chronoweave.streaming.runs import run_available

    log, feed = load_table(spark, sf0001, "user_events"), str(tmp_path / "in")
    for name, rows in (("m", "shard >= 4"), ("a", "shard < 4")):  # the later folder sorts first
        log.filter(rows).write.parquet(f"{feed}/{name}")
        stream = read_partitioned(spark, feed, SCHEMAS["user_events"], log=str(tmp_path / "log"))
        run_available(stream, str(tmp_path / "c"), fmt="parquet", path=str(tmp_path / "o"))
    expected = sorted(map(repr, log.collect()))
    assert sorted(map(repr, spark.read.parquet(str(tmp_path / "o")).collect())) == expected
    assert sorted(map(repr, read_partitioned(spark, feed, SCHEMAS["user_events"]).collect())) == expected


def test_custom_reader_hooks_run_per_partition(spark, sf0001):
    from chronoweave.sources.custom import PartitionReader, read_partitioned
    from chronoweave.sources.tables import SCHEMAS

    class EvenOffsets(PartitionReader):
        """A user-written reader: keeps records with an even offset."""

        def read(self, partition):
            import pyarrow.compute as pc

            for batch in super().read(partition):
                yield batch.filter(pc.equal(pc.bit_wise_and(batch.column("offset"), 1), 0))

    df = read_partitioned(spark, f"{sf0001}/user_events.parquet", SCHEMAS["user_events"], reader_cls=EvenOffsets)
    offsets = [r.offset for r in df.select("offset").collect()]
    assert offsets and all(o % 2 == 0 for o in offsets)


def test_tasks_that_remove_copies_follow_the_size_of_the_log(spark, tmp_path, monkeypatch):
    rows = spark.range(20_000).selectExpr("int(id % 4) AS shard", "id AS offset", "xxhash64(id) AS guid")
    rows.unionAll(rows).write.parquet(str(tmp_path / "log"))
    monkeypatch.setattr(tables, "COMPARED_BYTES", 10_000, raising=False)
    kept = tables.distinct_log_records(spark.read.parquet(str(tmp_path / "log")))
    assert kept.count() == 20_000
    assert kept.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2_000


@pytest.mark.parametrize("job", [windows.arrival_sliding_counts, windows.global_sliding_counts, windows.global_tumbling_counts, windows.kind_tumbling_counts, activity.hot_pages])
def test_tasks_that_count_users_follow_the_size_of_the_log(spark, tmp_path, monkeypatch, job):
    rows = spark.range(20_000).selectExpr("int(id % 4) AS shard", "id AS offset", "timestamp_seconds(id) AS log_time", "id % 900 AS guid", "'e01' AS event_name",
                                          "id * 1000 AS ts_ms", "string(id % 50) AS page_id", "int(id % 7) AS duration_ms")
    rows.write.parquet(str(tmp_path / "user_events.parquet"))
    monkeypatch.setattr(tables, "COMPARED_BYTES", 10_000)
    plan = job(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    tasks = [int(n) for keys, n in re.findall(r"RepartitionByExpression \[(.*?)\], (\d+)", plan) if "guid" in keys]
    assert tasks and min(tasks) >= input_bytes(tables.load_table(spark, str(tmp_path), "user_events")) / 10_000 > 4
