"""Two-input jobs: smoke-level fire alerts and the timed switch gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.windows import time_window
from rillflow.operators.control import level_alerts, near_commands, timed_gate
from rillflow.operators.validate import dedupe_arrivals, valid_temperature, valid_text_readings
from rillflow.plans.sql_parts import VALID_TEXT_READINGS
from rillflow.sources import read_feed

ARRIVAL_WINDOW = "5 seconds"


def smoke_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null smoke levels in arrival order."""
    return read_feed(spark, data_dir, "smoke_levels").where(F.col("level").isNotNull()).select("seq", "level")


def fire_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting readings with their arrival time."""
    readings = valid_text_readings(read_feed(spark, data_dir, "readings_text")).select(
        "seq", "sensor_id", "reading_time", "temperature", "arrival_ts")
    return level_alerts(readings, smoke_levels(spark, data_dir))


def smoke_fire_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fire alert for each reading that arrives while the latest smoke level is ``HIGH``."""
    return fire_alerts(spark, data_dir).select("seq", "sensor_id", "reading_time", "temperature")


def fire_alert_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire alerts per sensor per 5 s arrival-time window."""
    return (fire_alerts(spark, data_dir)
            .groupBy("sensor_id", time_window(F.col("arrival_ts"), ARRIVAL_WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("alerts"))
            .select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "alerts"))


def gate_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Readings that may find an open gate and valid commands (duration above 0), once per arrival."""
    commands = read_feed(spark, data_dir, "switch_commands").where(
        F.col("sensor_id").isNotNull() & (F.col("duration_ms") > 0))
    readings = near_commands(read_feed(spark, data_dir, "readings").where(F.col("sensor_id").isNotNull()), commands)
    return dedupe_arrivals(readings), dedupe_arrivals(commands)


def timed_switch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings forwarded only while their sensor's switch gate is open."""
    readings, commands = gate_inputs(spark, data_dir)
    return timed_gate(readings, commands).select("seq", "sensor_id", "ts_ms", "temperature", "arrival_ts")


def gated_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor per 5 s arrival window over readings that pass the gate."""
    passed = timed_switch_gate(spark, data_dir).where(valid_temperature(F.col("temperature")))
    return (passed.groupBy("sensor_id", time_window(F.col("arrival_ts"), ARRIVAL_WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
            .select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "avg_temperature"))


# Checking SQL (DuckDB) of what each job returns, over the raw feeds.

FIRE_ALERTS = VALID_TEXT_READINGS + """,
merged AS (
  SELECT seq, sensor_id, reading_time, temperature, arrival_ts, NULL::VARCHAR AS level FROM valid_text
  UNION ALL SELECT seq, NULL, NULL, NULL, NULL, level FROM smoke_levels WHERE level IS NOT NULL),
scanned AS (
  SELECT *, coalesce(last_value(level IGNORE NULLS) OVER (
                ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'LOW') AS current_level
  FROM merged),
alerts AS (
  SELECT seq, sensor_id, reading_time, temperature, arrival_ts FROM scanned
  WHERE level IS NULL AND current_level = 'HIGH' AND temperature > -100.0)"""

SMOKE_FIRE_ALERTS_SQL = "WITH " + FIRE_ALERTS + """
SELECT seq, sensor_id, reading_time, temperature FROM alerts"""

FIRE_ALERT_COUNTS_PER_WINDOW_SQL = "WITH " + FIRE_ALERTS + """
SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end, count(*) AS alerts
FROM alerts GROUP BY ALL"""

GATE = """
r AS (SELECT DISTINCT * FROM readings WHERE sensor_id IS NOT NULL),
c AS (SELECT DISTINCT * FROM switch_commands WHERE sensor_id IS NOT NULL AND duration_ms > 0),
ev AS (
  SELECT sensor_id, epoch_us(arrival_ts) AS t, 2 AS rnk, seq, NULL::BOOLEAN AS is_open,
         ts_ms, temperature, arrival_ts FROM r
  UNION ALL SELECT sensor_id, epoch_us(arrival_ts), 1, seq, true, NULL, NULL, NULL FROM c
  UNION ALL SELECT sensor_id, epoch_us(arrival_ts) + duration_ms * 1000, 0, seq, false, NULL, NULL, NULL FROM c),
gated AS (
  SELECT *, last_value(is_open IGNORE NULLS) OVER (
              PARTITION BY sensor_id ORDER BY t, rnk, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gate
  FROM ev),
passed AS (SELECT seq, sensor_id, ts_ms, temperature, arrival_ts FROM gated WHERE rnk = 2 AND gate)"""

TIMED_SWITCH_GATE_SQL = "WITH " + GATE + """
SELECT * FROM passed"""

GATED_WINDOW_AVG_SQL = "WITH " + GATE + """
SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM passed WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL"""
