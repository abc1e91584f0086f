"""Service status jobs: keyed list state, expiring lists and upserts into the status table.

``status_updates`` arrives in writer batches; a resent batch repeats its rows
exactly (same ``seq``), so every job first keeps one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.context import work_dir
from chronoweave.operators.enrich import latest_versions
from chronoweave.operators.state import expiring_lists, running_concat
from chronoweave.sinks.keyed_table import KeyedTable
from chronoweave.sources.tables import load_table

TTL_SECONDS = 5


def distinct_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes with resent copies removed (copies are exact, so ``distinct`` is exact)."""
    return load_table(spark, base_dir, "status_updates").distinct()


def status_history_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id, in seq order, the statuses seen so far concatenated, and the list length."""
    changes = distinct_changes(spark, base_dir).select("seq", "id", "status")
    return running_concat(changes, ["id"], ["seq"], "status", out="history", items="items").select(
        "seq", "id", "items", "history")


STATUS_HISTORY_CONCAT_SQL = """
WITH c AS (SELECT DISTINCT * FROM status_updates)
SELECT seq, id,
       CAST(count(status) OVER w AS INTEGER) AS items,
       coalesce(string_agg(status, '') OVER w, '') AS history
FROM c WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def status_flap_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id, a status list that expires 5 s after its last access; each flapping burst gets its own list."""
    changes = distinct_changes(spark, base_dir).select("seq", "id", "change_time", "status")
    return expiring_lists(changes, ["id"], ["seq"], "change_time", TTL_SECONDS, "status",
                          out="history", burst_start="burst_start").select(
        "seq", "id", "change_time", "burst_start", "history")


STATUS_FLAP_TTL_SQL = """
WITH c AS (SELECT DISTINCT * FROM status_updates),
p AS (SELECT *, lag(change_time) OVER (PARTITION BY id ORDER BY seq) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(change_time) - epoch_us(prev) >= 5000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS burst FROM p)
SELECT seq, id, change_time AT TIME ZONE 'UTC' AS change_time,
       first_value(change_time) OVER (PARTITION BY id, burst ORDER BY seq) AT TIME ZONE 'UTC' AS burst_start,
       coalesce(string_agg(status, '') OVER (PARTITION BY id, burst ORDER BY seq ROWS UNBOUNDED PRECEDING), '')
         AS history
FROM s
"""


def merge_latest_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The status table after upserting the latest change per id (greatest seq wins).

    Ids without changes keep their row; new ids are inserted.  Applying the
    same changes again, in any split into batches, gives the same table.
    """
    latest = latest_versions(changes, "id", "seq", ["service", "status", "change_time"]).select(
        F.col("id").alias("_cid"), F.col("service").alias("_svc"), F.col("status").alias("_st"),
        F.col("change_time").alias("_t"))
    merged = current.join(latest, current["id"] == latest["_cid"], "full")
    changed = F.col("_cid").isNotNull()
    return merged.select(
        F.coalesce(F.col("_cid"), F.col("id")).alias("id"),
        F.when(changed, F.col("_svc")).otherwise(F.col("service")).alias("service"),
        F.when(changed, F.col("_st")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("_t")).otherwise(F.col("updated_time")).alias("updated_time"))


def status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole status table after the upsert of all changes."""
    return merge_latest_changes(load_table(spark, base_dir, "status_current"), distinct_changes(spark, base_dir))


STATUS_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM status_updates),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM c) WHERE rn = 1)
SELECT coalesce(l.id, s.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.service ELSE s.service END AS service,
       CASE WHEN l.id IS NOT NULL THEN l.status ELSE s.status END AS status,
       (CASE WHEN l.id IS NOT NULL THEN l.change_time ELSE s.updated_time END) AT TIME ZONE 'UTC' AS updated_time
FROM status_current s FULL OUTER JOIN l ON s.id = l.id
"""


#: A backlog of writer batches is applied by about this many commits, each of at least so many batches.  A commit writes the table anew,
#: so their number must not grow with the backlog.  Each batch is still applied as a whole, and once.
COMMITS, LEAST_PER_COMMIT = 4, 25


def open_status_table(current: DataFrame, folder: str) -> KeyedTable:
    """A status table in ``folder`` that starts as ``current``; each row keeps the place in order of its last change."""
    return KeyedTable.create(current.withColumn("seq", F.lit(None).cast("long")), folder, ["id"], ["seq"])


def apply_status_batches(table: KeyedTable, changes: DataFrame, per_commit: int | None = None) -> None:
    """Apply the writer batches in ``changes`` that are not in the table's ledger, in ascending order.

    Call again with the same changes after a stop: what was committed is skipped, the rest is applied.
    """
    pending = changes.select("batch_id").distinct().join(table.ledger(), "batch_id", "left_anti").orderBy("batch_id")
    pending = [row["batch_id"] for row in pending.collect()]
    per_commit = per_commit or max(LEAST_PER_COMMIT, -(-len(pending) // COMMITS))
    for at in range(0, len(pending), per_commit):
        now = pending[at:at + per_commit]
        rows = changes.join(F.broadcast(table.batches(now)), "batch_id", "left_semi")
        table.apply(rows.withColumnRenamed("change_time", "updated_time"), now)


def status_upsert_exactly_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status table after applying every writer batch once, from a table whose ledger names the batches applied."""
    table = open_status_table(load_table(spark, base_dir, "status_current"), work_dir(spark, "status-table"))
    apply_status_batches(table, load_table(spark, base_dir, "status_updates"))
    return table.read().drop("seq")


def status_shard_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per writer batch (the shard of the status feed), everything the shard has seen so far, per row.

    The operator list state of a source partition: each row emits the
    concatenation of the statuses its shard delivered up to and including it.
    """
    changes = distinct_changes(spark, base_dir).select("batch_id", "seq", "status")
    return running_concat(changes, ["batch_id"], ["seq"], "status", out="seen", items="items", sep="|").select(
        F.col("batch_id").alias("shard"), "seq", "items", "seen")


STATUS_SHARD_CONCAT_SQL = """
WITH c AS (SELECT DISTINCT * FROM status_updates)
SELECT batch_id AS shard, seq, CAST(count(status) OVER w AS INTEGER) AS items,
       coalesce(string_agg(status, '|') OVER w, '') AS seen
FROM c WINDOW w AS (PARTITION BY batch_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""
