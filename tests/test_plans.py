"""Physical plan checks: nothing full-size funnels into one partition, and no Python runs per row.

Plans are taken as they are at scale, with ordered scans cut into many
ranges. A single-partition exchange is allowed only where its input is already small:
under a broadcast (the range table of an unkeyed prefix scan, with a bounded
number of rows), or right above a partial aggregate (one row per task for a
global aggregate).
Python appears only as the rising-alert walker (``MapInPandas``).
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rillflow.plans import control, events, ingest, pairs, readings, words

JOBS = [
    ingest.reading_reject_counts, ingest.positive_temperature_filter, events.global_watermark_per_row,
    events.window_count_drop_late, events.lateness_class_counts, events.two_feed_watermark,
    events.late_rows_by_key, events.window_event_count, events.event_time_timers,
    readings.hot_sensor_running_max, readings.running_max_all_sensors, readings.sensor_window_summary,
    readings.route_counts_per_window, readings.approx_distinct_sensors_per_window,
    readings.approx_window_median_temperature, readings.rising_temperature_alerts,
    readings.sensor_gap_report, control.smoke_fire_alerts, control.timed_switch_gate,
    pairs.pair_with_first_value, pairs.pair_with_first_per_key, words.running_word_count,
    words.word_count, words.approx_distinct_words,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def single_partition_outside_broadcast(plan: str) -> list[str]:
    """Single-partition exchanges not under a broadcast and not fed by a partial aggregate."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        if i + 1 < len(lines) and re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", lines[i + 1]):
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        above = False
        for prev in reversed(lines[:i]):
            d = len(prev) - len(prev.lstrip(" :+-"))
            if d < depth and "BroadcastExchange" in prev:
                above = True
                break
        if not above:
            bad.append(line.strip())
    return bad


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_scales(spark, small_dir, job):
    # plans as they are at scale: every ordered scan cut into many ranges
    spark.conf.set("rillflow.scan.rowsPerBucket", "97")
    try:
        plan = plan_text(job(spark, small_dir))
    finally:
        spark.conf.unset("rillflow.scan.rowsPerBucket")
    assert not single_partition_outside_broadcast(plan), plan
    python_nodes = [n for n in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas") if n in plan]
    assert not python_nodes, python_nodes
    if job is not readings.rising_temperature_alerts:
        assert "MapInPandas" not in plan


def test_scan_pushes_filters_and_prunes_columns(spark, small_dir):
    plan = plan_text(readings.sensor_window_summary(spark, small_dir))
    assert "PushedFilters: [IsNotNull(sensor_id), IsNotNull(ts_ms), IsNotNull(temperature)]" in plan
    assert "arrival_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]
