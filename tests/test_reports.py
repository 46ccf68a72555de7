"""Reports add up to the jobs they bring together, and follow their rules on small cases."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd

from rillflow.operators.control import alert_periods, gate_openings
from rillflow.operators.validate import dedupe_arrivals
from rillflow.plans import control, ingest, readings, reports
from rillflow.sources import read_feed

START = datetime(2026, 3, 2, 6)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_older_expiry_cuts_a_later_command_short(spark):
    commands = spark.createDataFrame(
        [(1, "a", 10000, at(0)), (2, "a", 10000, at(5)), (3, "a", 10000, at(12)), (4, "b", 1000, at(0)),
         (5, "b", 1000, at(1))], "seq long, sensor_id string, duration_ms long, arrival_ts timestamp")
    rows = spark.createDataFrame(
        [(10, "a", at(0)), (11, "a", at(9)), (12, "a", at(10)), (13, "a", at(14)), (14, "a", at(15)), (15, "c", at(1))],
        "seq long, sensor_id string, arrival_ts timestamp")
    start = int(pd.Timestamp(START, tz="UTC").value // 1000)
    got = sorted((r.sensor_id, (r.opened_us - start) / 1e6, (r.closed_us - start) / 1e6, r.commands, r.cut_short, r.forwarded)
                 for r in gate_openings(rows, commands).collect())
    assert got == [("a", 0, 10, 2, 1, 2), ("a", 12, 15, 1, 1, 1), ("b", 0, 1, 1, 0, 0), ("b", 1, 2, 1, 0, 0)]
    assert gate_openings(rows, commands.limit(0)).count() == 0


def test_periods_end_with_any_other_level(spark):
    levels = ["LOW", "HIGH", "HIGH", "high", "HIGH", "LOW", "LOW", "HIGH"]
    df = spark.createDataFrame([(i, level, at(i)) for i, level in enumerate(levels)],
                               "seq long, level string, arrival_ts timestamp")
    got = sorted((r.start_seq, r.start_ts, r.end_ts) for r in alert_periods(df).collect() if r.end_ts)
    assert got == [(1, at(1), at(3)), (4, at(4), at(5))]
    assert [r.start_seq for r in alert_periods(df).collect() if not r.end_ts] == [7]
    assert alert_periods(df.limit(0)).count() == 0


def test_hourly_report_adds_up(spark, small_dir):
    got = reports.hourly_sensor_report(spark, small_dir).toPandas()
    assert not got.duplicated(["sensor_id", "hour_start"]).any()
    clean = ingest.ingest_readings(spark, small_dir).toPandas()
    assert got.readings.sum() == len(clean)
    assert got.rising_alerts.sum() == readings.rising_temperature_alerts(spark, small_dir).count()
    assert got.fire_alerts.sum() == control.smoke_fire_alerts(spark, small_dir).count()
    assert got.forwarded.sum() == control.timed_switch_gate(spark, small_dir).count()
    keyed = dedupe_arrivals(read_feed(spark, small_dir, "readings")).where("sensor_id is not null").count()
    assert got.rejected.sum() == keyed - len(clean)
    hours = clean.groupby(["sensor_id", clean.arrival_ts.dt.floor("h").rename("hour_start")]).temperature
    expected = hours.agg(["size", "min", "max", "mean"]).reset_index()
    both = got[got.readings > 0].merge(expected, on=["sensor_id", "hour_start"], how="outer")
    assert (both.readings == both["size"]).all() and (both.min_temperature == both["min"]).all()
    assert (both.max_temperature == both["max"]).all() and ((both.avg_temperature - both["mean"]).abs() < 1e-9).all()
    assert got[got.readings == 0][["min_temperature", "max_temperature", "avg_temperature"]].isna().all(axis=None)
