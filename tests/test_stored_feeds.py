"""Feeds as they are stored: folders of part files, empty tables, and values at the limits."""

from __future__ import annotations

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rillflow.functions.text import space_fields, whitespace_tokens
from rillflow.plans import events, ingest, pairs, readings, words
from rillflow.sources.feeds import FEED_SCHEMAS, read_feed
from rillflow.streaming import jobs, live

HOUR = 1_772_431_200_000  # 2026-03-02 06:00 UTC


def stored(spark, folder, **feeds):
    """Write rows (made up for the test) as the named feeds; feeds not named are empty."""
    for name, schema in FEED_SCHEMAS.items():
        spark.createDataFrame(feeds.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(("feed", "stream", "table"), [
    ("text_lines", jobs.stream_word_count, words.word_count),
    ("keyed_pairs", jobs.stream_pair_with_first_value, pairs.pair_with_first_value),
])
def test_streams_read_folders_of_part_files(spark, small_dir, scratch_dir, feed, stream, table):
    read_feed(spark, small_dir, feed).repartition(5).write.parquet(f"{scratch_dir}/{feed}.parquet")
    found = stream(spark, scratch_dir)
    expected = table(spark, scratch_dir)
    assert expected.count() > 0
    assert found.select(*expected.columns).exceptAll(expected).count() == 0
    assert found.count() == expected.count()


def test_empty_feeds_give_empty_tables(spark, scratch_dir):
    folder = stored(spark, scratch_dir)
    for job in (ingest.ingest_readings, ingest.ingest_smoke_levels, ingest.parse_event_lines,
                events.redirect_late_events, readings.threshold_side_outputs):
        result = job(spark, folder)
        assert result.columns and result.count() == 0, job.__name__


def test_rejects_are_stored_with_their_reasons(spark, scratch_dir):
    rows = [(1, "a", HOUR, 1.0, None), (2, None, HOUR, 1.0, None), (3, "a", None, 1.0, None),
            (4, "a", HOUR * 1_000_000, 1.0, None), (5, "a", HOUR, None, None), (6, "a", HOUR, float("nan"), None)]
    folder = stored(spark, scratch_dir, readings=rows, smoke_levels=[(7, None, None)])
    assert [r.seq for r in ingest.ingest_readings(spark, folder).collect()] == [1]
    rejects = ingest.ingest_readings_rejects(spark, folder).collect()
    assert {r.seq: r.reason for r in rejects} == {
        2: "null_key", 3: "null_time", 4: "bad_time", 5: "null_value", 6: "nan_value"}
    assert ingest.ingest_smoke_levels(spark, folder).count() == 0


def test_readings_with_times_beyond_a_timestamp_count(spark, scratch_dir):
    nanoseconds = HOUR * 1_000_000
    rows = [(1, "a", HOUR, 1.0, datetime(2026, 3, 2, 6)), (2, "a", nanoseconds, 5.0, datetime(2026, 3, 2, 6)),
            (3, "a", HOUR, 3.0, datetime(2026, 3, 2, 6))]
    folder = stored(spark, scratch_dir, readings=rows)
    for job in (readings.running_max_all_sensors, jobs.stream_running_max):
        assert {r.seq: r.max_temperature for r in job(spark, folder).collect()} == {1: 1.0, 2: 5.0, 3: 5.0}
    assert [tuple(r) for r in ingest.reading_reject_counts(spark, folder).collect()] == [("valid", 3, 3, 0)]
    assert readings.sensor_latest_state_upsert(spark, folder).first().readings == 3
    for job in (readings.threshold_side_outputs, readings.sensor_window_summary, readings.route_counts_per_window,
                readings.arrival_delay_profile, readings.approx_distinct_sensors_per_window,
                readings.approx_window_median_temperature, readings.sensor_gap_report):
        assert job(spark, folder).collect(), job.__name__


EVENT_JOBS = [
    events.window_event_count, events.event_time_timers, events.window_count_drop_late, events.flag_late_rows,
    events.global_watermark_per_row, events.redirect_late_events, events.lateness_class_counts,
    events.window_revisions_with_lateness, events.window_counts_merge, events.two_feed_watermark,
    events.watermark_delay_coverage, jobs.stream_event_timers, jobs.stream_window_count_drop_late,
    jobs.stream_window_revisions, jobs.stream_flag_late_rows, jobs.stream_two_feed_watermark]


@pytest.mark.parametrize("sign", [1, -1], ids=["last first", "first first"])
def test_event_times_at_the_limit_stop_no_job(spark, scratch_dir, sign):
    last = (1 << 63) // 1000
    times = [sign * last, 5, -sign * last]
    lines = [(2 * i + j, f"feed_{j}", f"k {t}", None) for i, t in enumerate(times) for j in (1, 2)]
    folder = stored(spark, scratch_dir, event_lines=lines)
    for job in EVENT_JOBS:
        assert job(spark, folder).count() > 0, job.__name__
    live.live_event_counts(spark, folder).collect()


def test_reading_times_at_the_limit_stop_no_job(spark, scratch_dir):
    rows = [(i, "a", t, 1.0, datetime(2026, 3, 2, 6)) for i, t in enumerate([(1 << 63) - 1, -(1 << 63), HOUR])]
    folder = stored(spark, scratch_dir, readings=rows)
    for job in (readings.sensor_window_summary, readings.route_counts_per_window,
                readings.approx_distinct_sensors_per_window):
        assert sum(r.readings for r in job(spark, folder).collect() if getattr(r, "route", "main") == "main") == 3


def test_sketches_count_the_empty_string(spark, scratch_dir):
    folder = stored(spark, scratch_dir, text_lines=[(1, " a b", None)],
                    readings=[(2, "", HOUR, 1.0, None), (3, "a", HOUR, 1.0, None)])
    assert words.approx_distinct_words(spark, folder).first().distinct_words == 3
    assert readings.approx_distinct_sensors_per_window(spark, folder).first().sensors == 2


def test_long_lines_are_trimmed_in_linear_time(spark):
    line = spark.createDataFrame([("a" + " " * 80_000 + "b \t ",)], "line string")
    spark.range(1).count()
    started = time.monotonic()
    row = line.select(F.size(space_fields(F.col("line"))).alias("n"),
                      F.size(whitespace_tokens(F.col("line"))).alias("m")).first()
    assert (row.n, row.m) == (80_002, 80_001)
    assert time.monotonic() - started < 10


@pytest.mark.parametrize("job", [readings.hot_sensor_running_max, readings.hot_sensor_running_reduce,
                                 readings.hot_sensor_window_min_max, readings.hot_sensor_window_min_max_incremental])
def test_one_sensor_is_filtered_in_the_files(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(sensor_id,sensor_1)" in plan
