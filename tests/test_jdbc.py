"""Database sink: generated statements, last change per key, and the ledgered transaction logic.

No database is started; the connection below is a stand-in made up for the test
that records what the sink asks of it.
"""

from chronoweave.sinks.jdbc import UpsertSink, last_change_per_key, merge_statement


def test_merge_statements():
    std = merge_statement("T_ID", "T_ID_STAGE", ["id"], ["id", "service", "status", "seq"], "seq")
    assert std == ('MERGE INTO T_ID t USING T_ID_STAGE s ON t."ID" = s."ID" '
                   'WHEN MATCHED AND (t."SEQ" IS NULL OR s."SEQ" > t."SEQ") THEN UPDATE SET '
                   '"SERVICE" = s."SERVICE", "STATUS" = s."STATUS", "SEQ" = s."SEQ" '
                   'WHEN NOT MATCHED THEN INSERT ("ID", "SERVICE", "STATUS", "SEQ") VALUES (s."ID", s."SERVICE", s."STATUS", s."SEQ")')
    my = merge_statement("t_id", "t_stage", ["id"], ["id", "status", "seq"], "seq", dialect="mysql")
    assert my.endswith("ON DUPLICATE KEY UPDATE `status` = IF(`seq` IS NULL OR VALUES(`seq`) > `seq`, VALUES(`status`), `status`), "
                       "`seq` = IF(`seq` IS NULL OR VALUES(`seq`) > `seq`, VALUES(`seq`), `seq`)")


def test_last_change_per_key(spark):
    rows = [(1, 1, "a", "UP"), (1, 3, "a", None), (1, 2, "a", "DOWN"), (2, 5, "b", "UP")]
    df = spark.createDataFrame(rows, "id long, seq long, service string, status string")
    got = sorted(tuple(r) for r in last_change_per_key(df, "id", "seq", ["id", "service", "status"]).collect())
    assert got == [(1, "a", None), (2, "b", "UP")]


class _Result:
    def __init__(self, n):
        self.n = n

    def next(self):
        return True

    def getLong(self, i):
        return self.n


class _Stmt:
    def __init__(self, conn, sql):
        self.conn, self.sql, self.params = conn, sql, []

    def setString(self, i, v):
        self.params.append(v)

    def setLong(self, i, v):
        self.params.append(v)

    def executeQuery(self):
        return _Result(1 if tuple(self.params) in self.conn.ledger else 0)

    def executeUpdate(self, sql=None):
        if sql is not None:
            self.conn.log.append(("update", sql.split()[0]))
        elif self.sql.startswith("INSERT"):
            self.conn.pending.append(tuple(self.params))
        return 1


class _Conn:
    """Records the calls of one transaction; committed ledger rows persist across connections."""

    def __init__(self, ledger):
        self.ledger, self.pending, self.log = ledger, [], []

    def setAutoCommit(self, v):
        self.log.append(("autocommit", v))

    def prepareStatement(self, sql):
        return _Stmt(self, sql)

    def createStatement(self):
        return _Stmt(self, "")

    def commit(self):
        self.ledger.update(self.pending)
        self.log.append(("commit",))

    def rollback(self):
        self.pending = []
        self.log.append(("rollback",))


def test_ledger_applies_a_batch_once():
    sink = UpsertSink(url="jdbc:none", table="T_ID", key="id", order="seq", cols=["id", "service", "status"])
    ledger: set = set()
    first = _Conn(ledger)
    assert sink._apply(first, "job", 7) is True
    assert ("update", "MERGE") in first.log and first.log[-1] == ("commit",)
    replay = _Conn(ledger)
    assert sink._apply(replay, "job", 7) is False
    assert ("update", "MERGE") not in replay.log and replay.log[-1] == ("rollback",)
    other = _Conn(ledger)
    assert sink._apply(other, "job", 8) is True
