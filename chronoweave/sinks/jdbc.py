"""Database output: batched upserts keyed by id, and an exactly-once variant with a batch ledger.

The rows of a batch are reduced to the last change per key, written in
parallel by ``DataFrame.write.jdbc`` into a staging table, then merged into
the target with one ``MERGE`` statement on one connection.  Replaying a batch
merges the same rows again and leaves the table unchanged.

The exactly-once variant records ``(job, batch_id)`` in a ledger table in the
same transaction as the merge; a batch already in the ledger is skipped, so
a crash at any point followed by a restart gives the same table and ledger.

Statements are generated for the SQL standard ``MERGE`` (Derby, PostgreSQL 15+,
SQL Server, Oracle) or MySQL's ``INSERT ... ON DUPLICATE KEY UPDATE``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chronoweave.operators.enrich import latest_versions


def _q(name: str, dialect: str = "standard") -> str:
    return f"`{name}`" if dialect == "mysql" else f'"{name.upper()}"'


def merge_statement(target: str, staging: str, key: list[str], cols: list[str], order: str,
                    dialect: str = "standard") -> str:
    """The statement that upserts every staging row into the target unless the target has a later change.

    ``order`` is one of ``cols``; the target keeps it, so an older batch sent again changes nothing.
    """
    non_key = [c for c in cols if c not in key and c != order] + [order]
    if dialect == "mysql":
        names = ", ".join(f"`{c}`" for c in cols)
        # Assignments run from left to right, so the order column is compared before it changes.
        later = f"`{order}` IS NULL OR VALUES(`{order}`) > `{order}`"
        updates = ", ".join(f"`{c}` = IF({later}, VALUES(`{c}`), `{c}`)" for c in non_key)
        return f"INSERT INTO {target} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    on = " AND ".join(f"t.{_q(k)} = s.{_q(k)}" for k in key)
    sets = ", ".join(f"{_q(c)} = s.{_q(c)}" for c in non_key)
    names = ", ".join(_q(c) for c in cols)
    values = ", ".join(f"s.{_q(c)}" for c in cols)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED AND (t.{_q(order)} IS NULL OR s.{_q(order)} > t.{_q(order)}) THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def ledger_check_statement(ledger: str, dialect: str = "standard") -> str:
    return f"SELECT COUNT(*) FROM {ledger} WHERE {_q('job', dialect)} = ? AND {_q('batch_id', dialect)} = ?"


def ledger_insert_statement(ledger: str, dialect: str = "standard") -> str:
    return f"INSERT INTO {ledger} ({_q('job', dialect)}, {_q('batch_id', dialect)}) VALUES (?, ?)"


def last_change_per_key(batch: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """The change with the greatest ``order`` per key, reduced to ``cols`` (a partial aggregate)."""
    return latest_versions(batch.select(*dict.fromkeys([*cols, key, order])), key, order).select(*cols)


class Connector:
    """Opens JDBC connections through the JVM of the Spark driver."""

    def __init__(self, spark, url: str, properties: dict | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def connect(self):
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)


@dataclass
class UpsertSink:
    """``foreachBatch`` upsert of the last change per key into ``table``.

    ``changes`` columns are mapped onto the target by name; ``order`` decides
    which change of a key wins; ``flush_rows`` bounds the statement batches of
    the staging write; one retry is made on failure.
    """

    url: str
    table: str
    key: str
    order: str
    cols: list[str]
    properties: dict | None = None
    dialect: str = "standard"
    flush_rows: int = 10
    retries: int = 1
    ledger: str = "BATCH_LEDGER"

    @property
    def stored(self) -> list[str]:
        """The columns of the target: ``cols``, and ``order`` to tell later changes from earlier ones."""
        return list(dict.fromkeys([*self.cols, self.order]))

    @property
    def staging(self) -> str:
        return f"{self.table}_STAGE"

    def _stage(self, latest: DataFrame) -> None:
        props = dict(self.properties or {})
        props["batchsize"] = str(self.flush_rows)
        # upper-case names, so the quoted identifiers of the MERGE match on every database
        staged = latest.toDF(*[c.upper() for c in latest.columns])
        staged.write.mode("overwrite").jdbc(self.url, self.staging, properties=props)

    def _apply(self, conn, job: str | None, batch_id: int) -> bool:
        """Merge the staged rows (and record the batch) in one transaction; False when skipped."""
        conn.setAutoCommit(False)
        try:
            if job is not None:
                check = conn.prepareStatement(ledger_check_statement(self.ledger, self.dialect))
                check.setString(1, job)
                check.setLong(2, batch_id)
                rs = check.executeQuery()
                rs.next()
                if rs.getLong(1) > 0:
                    conn.rollback()
                    return False
            conn.createStatement().executeUpdate(
                merge_statement(self.table, self.staging, [self.key], self.stored, self.order, self.dialect))
            if job is not None:
                ins = conn.prepareStatement(ledger_insert_statement(self.ledger, self.dialect))
                ins.setString(1, job)
                ins.setLong(2, batch_id)
                ins.executeUpdate()
            conn.commit()
            return True
        except Exception:
            conn.rollback()
            raise

    def __call__(self, batch: DataFrame, batch_id: int, job: str | None = None) -> bool:
        latest = last_change_per_key(batch, self.key, self.order, self.stored)
        attempt = 0
        while True:
            try:
                self._stage(latest)
                conn = Connector(batch.sparkSession, self.url, self.properties).connect()
                try:
                    return self._apply(conn, job, batch_id)
                finally:
                    conn.close()
            except Exception:
                attempt += 1
                if attempt > self.retries:
                    raise


def upsert_batches_exactly_once(sink: UpsertSink, job: str, batch_col: str = "batch_id"):
    """A ``foreachBatch`` function applying each batch of the feed at most once, recorded in the ledger.

    The ledger holds the feed's own ``batch_col``, since a batch sent again arrives in another micro-batch.
    """

    def apply(rows: DataFrame, _: int) -> None:
        for row in rows.select(batch_col).distinct().orderBy(batch_col).collect():
            sink(rows.filter(rows[batch_col] == row[0]), row[0], job=job)

    return apply
