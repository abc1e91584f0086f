"""Windowing jobs against their SQL statements, on the sf0.01 and odd tables."""

import pytest

from chronoweave.plans import windows as W
from tests.conftest import assert_same_rows, duck

CASES = [
    (W.user_window_count, W.USER_WINDOW_COUNT_SQL),
    (W.user_window_avg_duration, W.USER_WINDOW_AVG_DURATION_SQL),
    (W.user_window_top2, W.USER_WINDOW_TOP2_SQL),
    (W.user_window_stats, W.USER_WINDOW_STATS_SQL),
    (W.window_rows_tagged, W.WINDOW_ROWS_TAGGED_SQL),
    (W.kind_tumbling_counts, W.KIND_TUMBLING_COUNTS_SQL),
    (W.global_sliding_counts, W.GLOBAL_SLIDING_COUNTS_SQL),
    (W.global_tumbling_counts, W.GLOBAL_TUMBLING_COUNTS_SQL),
    (W.arrival_tumbling_counts, W.ARRIVAL_TUMBLING_COUNTS_SQL),
    (W.arrival_sliding_counts, W.ARRIVAL_SLIDING_COUNTS_SQL),
    (W.user_sessions, W.USER_SESSIONS_SQL),
    (W.arrival_sessions, W.ARRIVAL_SESSIONS_SQL),
    (W.global_event_sessions, W.GLOBAL_EVENT_SESSIONS_SQL),
    (W.global_count_windows, W.GLOBAL_COUNT_WINDOWS_SQL),
    (W.running_duration_sum, W.RUNNING_DURATION_SUM_SQL),
    (W.watermark_annotate, W.WATERMARK_ANNOTATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, fn, sql):
    assert_same_rows(fn(spark, table_dir), duck(table_dir), sql)
