"""Output jobs: text folders, rolling hourly files, message payloads and labelled fan-out.

Each job writes into a folder it is given (by default a fresh folder under
the session's shared checkpoint root) and returns what it wrote, read back.
Streaming jobs run as bounded ``availableNow`` runs on a checkpoint, so a
restart continues without losing or repeating output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chronoweave.context import work_dir
from chronoweave.functions.text import join_rendered
from chronoweave.plans.records import label_events
from chronoweave.sinks.files import HourlyFileWriter, LabelFanout, hour_bucket, read_fanout, read_hourly_files, write_text
from chronoweave.sinks.kafka import keyless_messages
from chronoweave.sources.tables import event_log, stream_table
from chronoweave.streaming.replays import first_deliveries
from chronoweave.streaming.runs import run_available

EVENT_TEXT_COLS = ["guid", "event_name", "ts_ms", "page_id", "duration_ms"]
FANOUT_LABELS = ["marker", "no_page", "main"]


def event_lines_text(events: DataFrame, cols: list[str] = EVENT_TEXT_COLS) -> DataFrame:
    return events.select(join_rendered(cols).alias("value"))


def events_to_text_files(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         mode: str = "error") -> DataFrame:
    """Write each distinct event as one text line (one file per task) and read the folder back."""
    out_dir = out_dir or work_dir(spark, "event-text")
    write_text(event_lines_text(event_log(spark, base_dir)), out_dir, mode=mode)
    return spark.read.text(out_dir)


def deduplicated_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event log as a stream, with re-delivered copies dropped within the replay horizon.

    """
    return first_deliveries(stream_table(spark, base_dir, "user_events"))


def events_to_hourly_files(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None, max_lines_per_file: int = 10_000) -> DataFrame:
    """Stream events into rolling text files, one folder per arrival hour ``yyyy-MM-dd--HH``."""
    out_dir = out_dir or work_dir(spark, "event-hours")
    checkpoint = checkpoint or os.path.join(out_dir, "_checkpoint")
    lines = deduplicated_stream(spark, base_dir).select(
        hour_bucket("log_time").alias("bucket"),
        join_rendered(["guid", "event_name", "ts_ms", "page_id"]).alias("line"))
    run_available(lines, checkpoint, foreach_batch=HourlyFileWriter(out_dir, max_lines_per_file=max_lines_per_file))
    return read_hourly_files(spark, out_dir)


def events_to_kafka(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct keyless messages published for the event log (what the topic holds, as a set).

    :func:`chronoweave.sinks.kafka.publish_stream` sends these rows to a topic.
    """
    return keyless_messages(event_log(spark, base_dir), EVENT_TEXT_COLS).distinct()


def event_fanout_outputs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Route each event to marker, no_page or main and write every label to its own folder in one pass."""
    out_dir = out_dir or work_dir(spark, "event-labels")
    checkpoint = checkpoint or os.path.join(out_dir, "_checkpoint")
    labelled = label_events(deduplicated_stream(spark, base_dir)).select("shard", "offset", "label")
    run_available(labelled, checkpoint, foreach_batch=LabelFanout(out_dir, FANOUT_LABELS))
    return read_fanout(spark, out_dir, FANOUT_LABELS).select("shard", "offset", "label")


EVENT_FANOUT_OUTPUTS_SQL = """
SELECT shard, "offset",
       CASE WHEN lower(event_name) = 'e0x' THEN 'marker' WHEN page_id IS NULL THEN 'no_page' ELSE 'main' END AS label
FROM (SELECT DISTINCT * FROM user_events)
"""

EVENTS_TO_TEXT_FILES_SQL = """
SELECT concat_ws(',', CAST(guid AS VARCHAR), coalesce(event_name, 'null'), coalesce(CAST(ts_ms AS VARCHAR), 'null'),
                 coalesce(page_id, 'null'), coalesce(CAST(duration_ms AS VARCHAR), 'null')) AS value
FROM (SELECT DISTINCT * FROM user_events)
"""

EVENTS_TO_HOURLY_FILES_SQL = """
SELECT strftime(log_time AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       concat_ws(',', CAST(guid AS VARCHAR), coalesce(event_name, 'null'), coalesce(CAST(ts_ms AS VARCHAR), 'null'),
                 coalesce(page_id, 'null')) AS line
FROM (SELECT DISTINCT * FROM user_events)
"""

EVENTS_TO_KAFKA_SQL = """
SELECT DISTINCT CAST(NULL AS VARCHAR) AS key,
       concat_ws(',', CAST(guid AS VARCHAR), coalesce(event_name, 'null'), coalesce(CAST(ts_ms AS VARCHAR), 'null'),
                 coalesce(page_id, 'null'), coalesce(CAST(duration_ms AS VARCHAR), 'null')) AS value
FROM (SELECT DISTINCT * FROM user_events)
"""
