"""Each job against its checking SQL, run by DuckDB over the same raw feeds."""

from __future__ import annotations

import duckdb
import pytest

from rillflow.plans import control, events, ingest, pairs, readings, reports, series, words
from rillflow.sources.feeds import FEED_SCHEMAS, feed_path
from tests.frames import assert_same_rows, to_pandas

CHECKS = [
    (ingest.ingest_readings, ingest.INGEST_READINGS_SQL),
    (ingest.ingest_text_time_readings, ingest.INGEST_TEXT_TIME_READINGS_SQL),
    (ingest.ingest_smoke_levels, ingest.INGEST_SMOKE_LEVELS_SQL),
    (ingest.ingest_switch_commands, ingest.INGEST_SWITCH_COMMANDS_SQL),
    (ingest.parse_event_lines, ingest.PARSE_EVENT_LINES_SQL),
    (ingest.parse_kv_lines, ingest.PARSE_KV_LINES_SQL),
    (ingest.reading_reject_counts, ingest.READING_REJECT_COUNTS_SQL),
    (ingest.sensor_id_projection, ingest.SENSOR_ID_PROJECTION_SQL),
    (ingest.positive_temperature_filter, ingest.POSITIVE_TEMPERATURE_FILTER_SQL),
    (events.global_watermark_per_row, events.GLOBAL_WATERMARK_PER_ROW_SQL),
    (events.window_count_drop_late, events.WINDOW_COUNT_DROP_LATE_SQL),
    (events.redirect_late_events, events.REDIRECT_LATE_EVENTS_SQL),
    (events.flag_late_rows, events.FLAG_LATE_ROWS_SQL),
    (events.window_revisions_with_lateness, events.WINDOW_REVISIONS_WITH_LATENESS_SQL),
    (events.window_counts_merge, events.WINDOW_COUNTS_MERGE_SQL),
    (events.lateness_class_counts, events.LATENESS_CLASS_COUNTS_SQL),
    (events.two_feed_watermark, events.TWO_FEED_WATERMARK_SQL),
    (events.late_rows_by_key, events.LATE_ROWS_BY_KEY_SQL),
    (events.window_event_count, events.WINDOW_EVENT_COUNT_SQL),
    (events.processing_time_timers, events.PROCESSING_TIME_TIMERS_SQL),
    (readings.sensor_latest_state_upsert, readings.SENSOR_LATEST_STATE_UPSERT_SQL),
    (readings.threshold_side_outputs, readings.THRESHOLD_SIDE_OUTPUTS_SQL),
    (readings.hot_sensor_running_max, readings.HOT_SENSOR_RUNNING_MAX_SQL),
    (readings.hot_sensor_running_reduce, readings.HOT_SENSOR_RUNNING_REDUCE_SQL),
    (readings.running_max_all_sensors, readings.RUNNING_MAX_ALL_SENSORS_SQL),
    (readings.window_avg_temperature, readings.WINDOW_AVG_TEMPERATURE_SQL),
    (readings.hot_sensor_window_min_max, readings.HOT_SENSOR_WINDOW_MIN_MAX_SQL),
    (readings.hot_sensor_window_min_max_incremental, readings.HOT_SENSOR_WINDOW_MIN_MAX_INCREMENTAL_SQL),
    (readings.sensor_window_summary, readings.SENSOR_WINDOW_SUMMARY_SQL),
    (readings.route_counts_per_window, readings.ROUTE_COUNTS_PER_WINDOW_SQL),
    (control.smoke_fire_alerts, control.SMOKE_FIRE_ALERTS_SQL),
    (control.fire_alert_counts_per_window, control.FIRE_ALERT_COUNTS_PER_WINDOW_SQL),
    (control.timed_switch_gate, control.TIMED_SWITCH_GATE_SQL),
    (control.gated_window_avg, control.GATED_WINDOW_AVG_SQL),
    (pairs.colour_replication, pairs.COLOUR_REPLICATION_SQL),
    (pairs.tag_and_merge_pairs, pairs.TAG_AND_MERGE_PAIRS_SQL),
    (pairs.pair_with_first_value, pairs.PAIR_WITH_FIRST_VALUE_SQL),
    (pairs.pair_with_first_per_key, pairs.PAIR_WITH_FIRST_PER_KEY_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.windowed_word_count, words.WINDOWED_WORD_COUNT_SQL),
    (readings.arrival_delay_profile, readings.ARRIVAL_DELAY_PROFILE_SQL),
    (events.watermark_delay_coverage, events.WATERMARK_DELAY_COVERAGE_SQL),
    (readings.sensor_gap_report, readings.SENSOR_GAP_REPORT_SQL),
    (reports.gate_opening_report, reports.GATE_OPENING_REPORT_SQL),
    (reports.smoke_incident_report, reports.SMOKE_INCIDENT_REPORT_SQL),
    (series.spike_free_readings, series.SPIKE_FREE_READINGS_SQL),
    (series.sensor_minute_series, series.SENSOR_MINUTE_SERIES_SQL),
    (series.activity_session_report, series.ACTIVITY_SESSION_REPORT_SQL),
    (words.trending_words, words.TRENDING_WORDS_SQL),
]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_path(data_dir, name)}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_matches_sql(spark, job, sql, which):
    from tests.conftest import data_root

    data_dir = str(data_root() / which)
    expected = duck(data_dir, sql)
    actual = to_pandas(job(spark, data_dir))
    assert len(expected) > 0
    assert_same_rows(actual, expected, list(expected.columns))


SCANNED = {"global_watermark_per_row", "window_count_drop_late", "redirect_late_events", "flag_late_rows",
           "window_revisions_with_lateness", "window_counts_merge", "lateness_class_counts",
           "two_feed_watermark", "late_rows_by_key", "hot_sensor_running_max", "hot_sensor_running_reduce",
           "running_max_all_sensors", "smoke_fire_alerts", "fire_alert_counts_per_window",
           "timed_switch_gate", "gated_window_avg", "running_word_count", "gate_opening_report",
           "smoke_incident_report"}


@pytest.mark.parametrize("job,sql", [c for c in CHECKS if c[0].__name__ in SCANNED],
                         ids=[j.__name__ for j, _ in CHECKS if j.__name__ in SCANNED])
def test_job_matches_sql_with_many_scan_ranges(spark, job, sql):
    """Ordered scans cut into many small ranges give the same rows as one range."""
    from tests.conftest import data_root

    data_dir = str(data_root() / "sf0.01")
    spark.conf.set("rillflow.scan.rowsPerBucket", "97")
    try:
        actual = to_pandas(job(spark, data_dir))
    finally:
        spark.conf.unset("rillflow.scan.rowsPerBucket")
    assert_same_rows(actual, duck(data_dir, sql))
