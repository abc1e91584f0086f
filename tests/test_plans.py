"""Plan shape: ordered work never funnels the data through one task.

A single-partition exchange may only carry a scan's per-slice summary (its
rows are the last rows of the slices), never the events themselves.
"""

import pytest

from chronoweave.plans import enrichment, lateness, sensors, windows, words


def _subtrees(plan: str, marker: str):
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if marker in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            body = []
            for nxt in lines[i + 1:]:
                if nxt.strip() and len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                body.append(nxt)
            yield "\n".join(body)


@pytest.mark.parametrize("fn", [windows.user_window_count, windows.global_count_windows, windows.user_sessions,
                                windows.global_event_sessions, lateness.late_window_firings,
                                enrichment.event_enrich_asof, sensors.sensor_running_max, words.word_count_running],
                         ids=lambda f: f.__name__)
def test_no_single_task_over_the_data(spark, sf0001, fn):
    df = fn(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for body in _subtrees(plan, "SinglePartition"):
        scans = [ln for ln in body.split("\n") if "FileScan" in ln or "Scan parquet" in ln]
        assert scans, body
        assert all("_scan_last" in ln for ln in scans), body
