"""Operators on small hand-built rows, including the edge cases of each rule."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from rillflow.functions.text import whitespace_tokens
from rillflow.operators import lateness as L
from rillflow.operators import timers as T
from rillflow.operators.control import level_alerts, near_commands, timed_gate
from rillflow.operators.rising import rising_alerts
from rillflow.operators.rows import COLOUR_COPIES, replicate_by_value, threshold_routes
from rillflow.operators.scan import Running, prefix_scan
from rillflow.operators.validate import parse_reading_time, split_event_lines, split_kv_lines

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def events_df(spark, lines, feed="feed_1"):
    rows = [(i + 1, feed, line, BASE) for i, line in enumerate(lines)]
    return split_event_lines(spark.createDataFrame(rows, "seq bigint, feed string, line string, arrival_ts timestamp"))


def test_whitespace_tokens_keep_inner_empties(spark):
    lines = ["a  b ", " a", "", "  ", "x\ty\r", "no break"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(whitespace_tokens(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x", "y"], ["no break"]]


def test_event_line_parsing(spark):
    events, rejects = events_df(spark, ["a 1", "a 2 x", "a", "a x", "a 1.5", "k  5", " k 5", "k\t5", "",
                                        "b -3", "c +4", "d 99999999999999999", "e 5 "])
    got = sorted((r.key, r.ts_ms) for r in events.collect())
    assert got == [("a", 1000), ("a", 2000), ("b", -3000), ("c", 4000), ("e", 5000)]
    assert rejects.count() == 8


def test_kv_line_parsing(spark):
    rows = [(i, s, BASE) for i, s in enumerate(["k", "k ", "", "k  w", " k w", "k w extra"])]
    values, rejects = split_kv_lines(spark.createDataFrame(rows, "seq bigint, line string, arrival_ts timestamp"))
    assert sorted((r.key, r.value) for r in values.collect()) == [("", "k"), ("k", ""), ("k", "w")]
    assert rejects.count() == 3


def test_reading_time_is_strict(spark):
    texts = ["2026-03-02 06:00:00", "2026-03-02T06:00:00Z", "02/03/2026 06:00:00", "2026-03-02  06:00:00",
             "2026-03-02 25:00:00", "2026-02-30 06:00:00", "bad", "", None, "2026-03-02 06:00:00 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_reading_time(F.col("t"))).collect()]
    assert got[0] is not None and all(v is None for v in got[1:])


def test_prefix_scan_is_the_same_with_many_buckets(spark):
    rng = random.Random(7)
    rows = [(i * 3 + rng.randint(0, 2), rng.choice(["a", "b", "c", None]),
             rng.choice([None, rng.randint(-50, 50)])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint").dropDuplicates(["seq"])
    aggs = [Running("mx", "max", F.col("v")), Running("sm", "sum", F.col("v")),
            Running("lst", "last", F.col("v")), Running("fst", "first", F.col("v"))]
    for by in ([], ["k"]):
        for inclusive in (True, False):
            one = prefix_scan(df, ["seq"], aggs, by=by, inclusive=inclusive, rows_per_bucket=10 ** 9)
            many = prefix_scan(df, ["seq"], aggs, by=by, inclusive=inclusive, rows_per_bucket=7)
            a = one.toPandas().sort_values("seq").reset_index(drop=True)
            b = many.toPandas().sort_values("seq").reset_index(drop=True)
            pd.testing.assert_frame_equal(a, b)
    pdf = df.toPandas().sort_values("seq")
    expected = pdf.groupby(pdf.k.fillna("~"))["v"].transform(lambda s: s.cummax().ffill())
    got = prefix_scan(df, ["seq"], aggs[:1], by=["k"], rows_per_bucket=7).toPandas().set_index("seq")
    assert got.loc[pdf.seq, "mx"].fillna(-999).tolist() == expected.fillna(-999).tolist()


def test_window_count_drops_events_of_closed_windows(spark):
    events, _ = events_df(spark, ["a 1", "a 2", "a 7", "a 4", "a 10", "a 3", "a 15"])
    classified = L.classify_lateness(events, 5000, 0, 5000)
    counts = L.count_windows(classified.where(F.col("lateness_class") == L.ON_TIME))
    got = sorted((r.window_start_ms, r.events) for r in counts.collect())
    assert got == [(0, 3), (5000, 1), (10000, 1), (15000, 1)]


def test_redirect_and_flag_late(spark):
    events, _ = events_df(spark, ["a 1", "a 9", "a 6", "a 2", "b 3", "a 10"])
    classified = L.classify_lateness(events, 0, 0, 5000)
    late = sorted(r.ts_ms for r in classified.where(F.col("lateness_class") != L.ON_TIME).collect())
    assert late == [2000, 3000]
    flagged = sorted(r.ts_ms for r in L.flag_late(events).where("is_late").collect())
    assert flagged == [2000, 3000, 6000]


def test_window_revisions_under_allowed_lateness(spark):
    events, _ = events_df(spark, ["a 1", "a 10", "a 2", "b 3", "a 15", "a 4"])
    revisions = L.window_revisions(L.classify_lateness(events, 5000, 5000, 5000))
    got = sorted((r.key, r.window_start_ms, r.revision, r.events, r.is_update) for r in revisions.collect())
    assert got == [("a", 0, 1, 1, False), ("a", 0, 2, 2, True), ("a", 10000, 1, 1, False),
                   ("a", 15000, 1, 1, False), ("b", 0, 1, 1, False)]


def test_two_feed_watermark_example(spark):
    rows = [(1, "feed_1", "x 10", BASE), (2, "feed_2", "x 3", BASE), (3, "feed_1", "x 30", BASE),
            (4, "feed_2", "x 7", BASE), (5, "feed_1", "x 31", BASE)]
    events, _ = split_event_lines(spark.createDataFrame(rows, "seq bigint, feed string, line string, arrival_ts timestamp"))
    got = [r.watermark_ms for r in L.with_feed_watermark(events).orderBy("seq").collect()]
    assert got == [None, None, 2999, 2999, 6999]


def test_event_timers_example(spark):
    events, _ = events_df(spark, ["a 1", "a 1", "a 11", "a 12"])
    got = sorted((r.deadline_ms, r.firing) for r in T.event_time_timers(events).collect())
    assert got == [(11000, 1), (21000, 1), (22000, 1)]


def _at(seconds):
    return BASE + timedelta(seconds=seconds)


def test_timed_gate_every_expiry_closes(spark):
    commands = spark.createDataFrame([(1, "sensor_1", 10000, _at(0)), (2, "sensor_1", 10000, _at(5))],
                                     "seq bigint, sensor_id string, duration_ms bigint, arrival_ts timestamp")
    reads = [(10 + i, "sensor_1", s) for i, s in enumerate([1, 9, 10, 12, 16])] + [(30, "sensor_2", 1)]
    readings = spark.createDataFrame([(q, k, _at(s)) for q, k, s in reads],
                                     "seq bigint, sensor_id string, arrival_ts timestamp")
    passed = timed_gate(readings, commands).selectExpr(
        "sensor_id", "unix_seconds(arrival_ts) - unix_seconds(timestamp'2024-01-01 00:00:00+00:00') AS s")
    assert sorted((r.sensor_id, r.s) for r in passed.collect()) == [("sensor_1", 1), ("sensor_1", 9)]


def test_readings_far_from_commands_are_left_out_of_the_gate(spark):
    rng = random.Random(6)
    commands = spark.createDataFrame(
        [(n, f"s{rng.randrange(9)}", rng.choice([1000, 10000, 3600000]), _at(rng.randrange(20000))) for n in range(30)]
        + [(30, "untimed", 1000, None)],
        "seq bigint, sensor_id string, duration_ms bigint, arrival_ts timestamp")
    readings = spark.createDataFrame(
        [(100 + n, f"s{rng.randrange(12)}", _at(rng.randrange(-50, 25000))) for n in range(3000)]
        + [(5000, "untimed", None), (5001, "untimed", _at(5)), (5002, "held", _at(9000)), (5003, "ends", _at(40))],
        "seq bigint, sensor_id string, arrival_ts timestamp")
    start = int(BASE.timestamp()) * 1_000_000
    initial = spark.createDataFrame([("held", start, 1, 1, True), ("ends", start, 1, 1, True),
                                     ("ends", start + 50_000_000, 0, 1, False)],
                                    "sensor_id string, t_us bigint, rank int, seq bigint, is_open boolean")
    near = near_commands(readings, commands, initial)
    assert near.count() < 1500
    passed, expected = ({r.seq for r in timed_gate(rows, commands, initial).collect()} for rows in (near, readings))
    assert passed == expected and {5000, 5001, 5002, 5003} < passed
    assert near_commands(readings, commands, most_sensors=3).count() == readings.count()
    assert near_commands(readings, commands.limit(0)).count() == readings.count()


def test_level_alerts_use_latest_earlier_level(spark):
    readings = spark.createDataFrame([(1, "s", 20.0), (3, "s", 21.0), (4, "s", -100.0), (6, "s", 22.0)],
                                     "seq bigint, sensor_id string, temperature double")
    levels = spark.createDataFrame([(2, "HIGH"), (5, "LOW")], "seq bigint, level string")
    assert [r.temperature for r in level_alerts(readings, levels).collect()] == [21.0]


def rising(spark, temps, literal=False):
    rows = [(i + 1, "s", float(t), BASE + timedelta(milliseconds=300 * i)) for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, temperature double, arrival_ts timestamp")
    out = rising_alerts(df, literal=literal).selectExpr("unix_millis(alert_ts) - unix_millis(timestamp'2024-01-01 00:00:00+00:00') AS ms")
    return sorted(r.ms for r in out.collect())


def test_rising_alert_examples(spark):
    assert rising(spark, [1, 2, 3, 4, 5, 6, 7]) == [1300, 2500]
    assert rising(spark, [1, 2, 1]) == []
    assert rising(spark, [1, 2, 2, 2]) == [1300]
    assert rising(spark, [1, 2, 1, 2, 3, 4, 5, 6]) == [1900, 3100]
    assert rising(spark, [1, 2, 1], literal=True) == [1300]
    assert rising(spark, [-1, 0, 1], literal=True) == [1300]
    assert rising(spark, [1, 2, 1, 2, 3, 4, 5, 6], literal=True) == [1300, 1900, 2500, 3100]


def test_routes_and_replication(spark):
    df = spark.createDataFrame([(1, 21.9), (2, 22.0), (3, 32.0)], "seq bigint, temperature double")
    routes = sorted((r.seq, r.route) for r in threshold_routes(df).collect())
    assert routes == [(1, "below_22"), (1, "below_32"), (1, "main"), (2, "below_32"), (2, "main"), (3, "main")]
    colours = spark.createDataFrame([(1, "white"), (2, "black"), (3, "grey"), (4, "White"), (5, None)],
                                    "seq bigint, colour string")
    got = sorted((r.seq, r.copy) for r in replicate_by_value(colours, "colour", COLOUR_COPIES).collect())
    assert got == [(1, 1), (2, 1), (2, 2)]


def test_word_count_over_plain_text_files(spark, scratch_dir):
    from pathlib import Path

    from rillflow.plans.words import tokens
    from rillflow.sources import read_text_lines

    Path(scratch_dir, "a.txt").write_text("hello world\nhello world\n")
    counts = tokens(read_text_lines(spark, scratch_dir)).groupBy("word").count()
    assert sorted((r.word, r["count"]) for r in counts.collect()) == [("hello", 2), ("world", 2)]
