"""Output jobs: written folders read back equal their SQL statements; reruns and replays add nothing."""

import os
import tempfile

import pytest

from chronoweave.plans import outputs as O
from tests.conftest import assert_same_rows, duck


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="out-"), name)


def test_text_files_round_trip_and_modes(spark, sf0001):
    out = _fresh("text")
    assert_same_rows(O.events_to_text_files(spark, sf0001, out), duck(sf0001), O.EVENTS_TO_TEXT_FILES_SQL)
    with pytest.raises(Exception):
        O.events_to_text_files(spark, sf0001, out, mode="error")
    assert_same_rows(O.events_to_text_files(spark, sf0001, out, mode="overwrite"), duck(sf0001),
                     O.EVENTS_TO_TEXT_FILES_SQL)


def test_hourly_files_and_restart(spark, sf0001):
    out = _fresh("hours")
    first = O.events_to_hourly_files(spark, sf0001, out, max_lines_per_file=500)
    assert_same_rows(first, duck(sf0001), O.EVENTS_TO_HOURLY_FILES_SQL)
    names = [n for b in os.listdir(out) if not b.startswith("_")
             for n in os.listdir(os.path.join(out, b)) if not n.startswith(".")]
    assert names and all(n.startswith("ha-") and n.endswith(".hh") for n in names)
    # a restart on the same checkpoint finds nothing new and writes nothing again
    again = O.events_to_hourly_files(spark, sf0001, out, max_lines_per_file=500)
    assert_same_rows(again, duck(sf0001), O.EVENTS_TO_HOURLY_FILES_SQL)


def test_fanout_one_folder_per_label_and_restart(spark, sf0001):
    out = _fresh("labels")
    assert_same_rows(O.event_fanout_outputs(spark, sf0001, out), duck(sf0001), O.EVENT_FANOUT_OUTPUTS_SQL)
    assert sorted(d for d in os.listdir(out) if not d.startswith("_")) == ["main", "marker", "no_page"]
    assert_same_rows(O.event_fanout_outputs(spark, sf0001, out), duck(sf0001), O.EVENT_FANOUT_OUTPUTS_SQL)


def test_fanout_replayed_batch_overwrites(spark):
    from chronoweave.sinks.files import LabelFanout, read_fanout

    out = _fresh("replay")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id int, label string")
    sink = LabelFanout(out, ["a", "b"])
    sink(rows, 0)
    sink(rows, 0)
    assert sorted(r.id for r in read_fanout(spark, out, ["a", "b"]).collect()) == [1, 2, 3]


def test_kafka_messages(spark, table_dir):
    assert_same_rows(O.events_to_kafka(spark, table_dir), duck(table_dir), O.EVENTS_TO_KAFKA_SQL)


def test_kafka_options():
    from chronoweave.sinks.kafka import bounded_read_options, write_stream_options

    opts = bounded_read_options("broker:9092", "events", {0: 50000, 1: 50000})
    assert opts["endingOffsets"] == '{"events": {"0": 50000, "1": 50000}}'
    assert opts["startingOffsets"] == "earliest"
    assert write_stream_options("b", "t", "/c") == {"kafka.bootstrap.servers": "b", "topic": "t",
                                                    "checkpointLocation": "/c"}
