"""Enrichment and window-join jobs against their SQL statements, on the sf0.01 and odd tables."""

import pytest

from chronoweave.plans import enrichment as E
from chronoweave.plans import joins as J
from tests.conftest import assert_same_rows, duck

CASES = [
    (E.profile_latest, E.PROFILE_LATEST_SQL),
    (E.event_enrich_snapshot, E.EVENT_ENRICH_SNAPSHOT_SQL),
    (E.event_enrich_asof, E.EVENT_ENRICH_ASOF_SQL),
    (E.event_enrich_split_unmatched, E.EVENT_ENRICH_SPLIT_UNMATCHED_SQL),
    (E.activity_expand_scores, E.ACTIVITY_EXPAND_SCORES_SQL),
    (E.count_enrich_max_by_gender, E.COUNT_ENRICH_MAX_BY_GENDER_SQL),
    (E.running_best_by_gender, E.RUNNING_BEST_BY_GENDER_SQL),
    (E.enriched_user_sessions, E.ENRICHED_USER_SESSIONS_SQL),
    (E.city_window_counts, E.CITY_WINDOW_COUNTS_SQL),
    (J.user_profile_window_join, J.USER_PROFILE_WINDOW_JOIN_SQL),
    (J.user_profile_window_outer_join, J.USER_PROFILE_WINDOW_OUTER_JOIN_SQL),
    (J.user_profile_window_cogroup, J.USER_PROFILE_WINDOW_COGROUP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, fn, sql):
    assert_same_rows(fn(spark, table_dir), duck(table_dir), sql)
