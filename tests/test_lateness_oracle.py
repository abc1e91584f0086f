"""Lateness and trigger jobs against their SQL statements, on the sf0.01 and odd tables."""

import pytest

from chronoweave.plans import lateness as L
from tests.conftest import assert_same_rows, duck

CASES = [
    (L.lateness_status, L.LATENESS_STATUS_SQL),
    (L.late_rows_side_output, L.LATE_ROWS_SIDE_OUTPUT_SQL),
    (L.late_event_audit, L.LATE_EVENT_AUDIT_SQL),
    (L.late_window_firings, L.LATE_WINDOW_FIRINGS_SQL),
    (L.marker_trigger_firings, L.MARKER_TRIGGER_FIRINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, fn, sql):
    assert_same_rows(fn(spark, table_dir), duck(table_dir), sql)
