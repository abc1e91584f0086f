"""Message-queue input and output through Spark's Kafka source and sink.

Messages are keyless strings.  Delivery to the topic is at least once: after
a restart a micro-batch may be written again, so readers compare as sets.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.functions.text import join_rendered


def keyless_messages(df: DataFrame, cols: list[str]) -> DataFrame:
    """``key`` (always null) and ``value``: the columns joined by ',', a null written as ``null``."""
    return df.select(F.lit(None).cast("string").alias("key"), join_rendered(cols).alias("value"))


def write_stream_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start a streaming query that publishes ``key``/``value`` rows to ``topic``."""
    writer = messages.writeStream.format("kafka")
    for k, v in write_stream_options(servers, topic, checkpoint).items():
        writer = writer.option(k, v)
    return writer.start()


def bounded_read_options(servers: str, topic: str, ending_offsets: dict[int, int],
                         starting: str = "earliest") -> dict[str, str]:
    """Options of a batch read from the start of ``topic`` up to an ending offset per partition."""
    ending = {topic: {str(p): int(o) for p, o in ending_offsets.items()}}
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting,
            "endingOffsets": json.dumps(ending)}


def read_bounded(spark: SparkSession, servers: str, topic: str, ending_offsets: dict[int, int]) -> DataFrame:
    """A bounded job over the topic: stops by itself once every partition reaches its ending offset."""
    reader = spark.read.format("kafka")
    for k, v in bounded_read_options(servers, topic, ending_offsets).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("partition").alias("shard"), "offset",
                                F.col("value").cast("string").alias("value"),
                                F.col("timestamp").alias("log_time"))


def stream_options(servers: str, topic: str, starting: str = "latest") -> dict[str, str]:
    """Options of a stream that starts at ``starting`` and later resumes from its checkpoint."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
