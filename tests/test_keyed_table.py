"""Batches applied exactly once: a stop at any step of a commit, followed by a restart, changes nothing."""

import random

import pytest

from chronoweave.plans.enrichment import BestByGender
from chronoweave.plans.status import apply_status_batches, open_status_table
from chronoweave.sinks.keyed_table import KeyedTable

CHANGES = "batch_id long, seq long, id long, service string, status string, change_time timestamp"


class Stop(Exception):
    pass


@pytest.mark.parametrize("step", ["_greatest", "_write", "_publish"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stop_and_a_restart(spark, tmp_path, monkeypatch, step, after):
    rng = random.Random(11)
    changes = [(s // 5, s, rng.randrange(12), f"s{s}", rng.choice(["UP", "DOWN", None]), None) for s in range(40)]
    changes += changes[5:10]  # a batch sent again
    current = spark.createDataFrame([(i, "old", "UP", None) for i in range(8)], "id long, service string, status string, updated_time timestamp")
    table = open_status_table(current, str(tmp_path / "table"))
    feed = spark.createDataFrame(changes, CHANGES)
    original, calls = getattr(KeyedTable, step), []

    def stops(self, *args):
        calls.append(1)
        if len(calls) == 2 and not after:
            raise Stop
        result = original(self, *args)
        if len(calls) == 2:
            raise Stop
        return result

    monkeypatch.setattr(KeyedTable, step, stops)
    with pytest.raises(Stop):
        apply_status_batches(table, feed, per_commit=3)
    monkeypatch.undo()
    halfway = {r["batch_id"] for r in table.ledger().collect()}
    assert halfway < set(range(8)) and {r["seq"] // 5 for r in table.read().collect() if r["seq"] is not None} <= halfway
    for _ in range(2):  # a second restart finds nothing to do
        apply_status_batches(table, feed, per_commit=3)
        expected = {i: ("old", "UP") for i in range(8)} | {c[2]: c[3:5] for c in sorted(changes, key=lambda c: c[1])}
        assert {r["id"]: (r["service"], r["status"]) for r in table.read().collect()} == expected
        assert sorted(r["batch_id"] for r in table.ledger().collect()) == list(range(8))


def test_a_long_backlog_takes_few_commits(spark, tmp_path):
    current = spark.createDataFrame([(1, "old", "UP", None)], "id long, service string, status string, updated_time timestamp")
    table = open_status_table(current, str(tmp_path / "table"))
    feed = spark.range(600).selectExpr("id AS batch_id", "id AS seq", "id % 7 AS id", "'s' AS service", "string(id) AS status", "timestamp_seconds(id) AS change_time")
    apply_status_batches(table, feed)
    ledger = table.ledger().collect()
    assert sorted(r["batch_id"] for r in ledger) == list(range(600)) and len({r["version"] for r in ledger}) <= 4
    assert {r["id"]: r["status"] for r in table.read().collect()} == {s % 7: str(s) for s in range(593, 600)}


def test_best_row_per_gender_and_unmatched_copies(spark, tmp_path):
    facts = "seq long, id long, event_name string, cnt int"
    profiles = spark.createDataFrame([(1, "M", "x"), (2, None, "y"), (3, "M", "z")], "user_id long, gender string, city string")
    batches = [spark.createDataFrame(rows, facts) for rows in ([(1, 1, "a", 3), (2, 9, "b", 2)], [(3, 2, "c", 4), (4, 3, None, 50), (5, 1, "d", 0)])]
    job = BestByGender(spark, str(tmp_path), lambda: profiles)
    seen = []
    for k in (0, 0, 1, 0, 1):  # batches that run again change nothing
        job = BestByGender(spark, str(tmp_path), lambda: profiles)
        job(batches[k], k)
        seen.append(sorted(map(tuple, job.table.read().collect()), key=repr))
    assert seen[0] == seen[1] and seen[2] == seen[3] == seen[4] and [r[0] for r in seen[0]] == ["M"] and {r[0] for r in seen[2]} == {"M", None}
    before, later = ({r[0]: r[7] for r in rows}["M"] for rows in (seen[0], seen[2]))
    assert later >= before
    unmatched = spark.read.parquet(f"{tmp_path}/unmatched").select("seq", "copy", "id").collect()
    assert sorted(map(tuple, unmatched)) == [(2, 1, 9), (2, 2, 9)]
