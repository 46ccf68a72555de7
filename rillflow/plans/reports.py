"""Reports that bring several jobs together: gate openings, smoke incidents, sensors by the hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.windows import time_window
from rillflow.operators.control import alert_periods, gate_openings
from rillflow.operators.scan import Running, prefix_scan
from rillflow.operators.validate import dedupe_arrivals, reading_outcome
from rillflow.plans.control import FIRE_ALERTS, GATE, fire_alerts, gate_inputs, timed_switch_gate
from rillflow.plans.readings import rising_temperature_alerts
from rillflow.sources import read_feed


def gate_opening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor's gate was open, what passed, and which commands an older one's expiry cut short."""
    openings = gate_openings(*gate_inputs(spark, data_dir))
    return openings.select("sensor_id", F.timestamp_micros("opened_us").alias("opened_ts"),
                           F.timestamp_micros("closed_us").alias("closed_ts"), "commands", "cut_short", "forwarded")


def smoke_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unbroken ``HIGH`` smoke period, with its fire alerts, also when there are none."""
    levels = read_feed(spark, data_dir, "smoke_levels").where(F.col("level").isNotNull())
    incidents = alert_periods(levels)
    alerts = fire_alerts(spark, data_dir).select("seq", "sensor_id", "temperature")
    merged = alerts.unionByName(incidents.select(F.col("start_seq").alias("seq"), "start_seq"), allowMissingColumns=True)
    placed = prefix_scan(merged, ["seq"], [Running("_incident", "last", F.col("start_seq"))], reuse_input=True)
    # one row per incident and sensor first, so that a long incident is counted by many tasks
    totals = (placed.where(F.col("start_seq").isNull())
              .groupBy(F.col("_incident").alias("start_seq"), "sensor_id")
              .agg(F.count(F.lit(1)).alias("alerts"), F.max("temperature").alias("max_temperature"))
              .groupBy("start_seq").agg(F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("sensors"),
                                        F.max("max_temperature").alias("max_temperature")))
    return (incidents.join(totals, "start_seq", "left")
            .select("start_seq", "start_ts", "end_ts", F.coalesce("alerts", F.lit(0)).alias("alerts"),
                    F.coalesce("sensors", F.lit(0)).alias("sensors"), "max_temperature"))


def hourly_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC hour: readings, rejects, temperatures, rising and fire alerts, forwarded readings.

    Each source is reduced to its time and kind, and one aggregation, partial
    before its shuffle, counts them all. Rows without a sensor are left out.
    """
    readings = dedupe_arrivals(read_feed(spark, data_dir, "readings").where(F.col("sensor_id").isNotNull()))
    valid = reading_outcome(readings, for_timestamp=True).isNull()

    def counted(rows: DataFrame, at: str, kind: Column, temperature: Column | None = None) -> DataFrame:
        value = F.lit(None).cast("double") if temperature is None else temperature
        return rows.select("sensor_id", F.col(at).alias("at"), kind.alias("kind"), value.alias("temperature"))

    rows = (counted(readings, "arrival_ts", F.when(valid, "reading").otherwise("rejected"),
                    F.when(valid, F.col("temperature")))
            .unionByName(counted(rising_temperature_alerts(spark, data_dir), "alert_ts", F.lit("rising")))
            .unionByName(counted(fire_alerts(spark, data_dir), "arrival_ts", F.lit("fire")))
            .unionByName(counted(timed_switch_gate(spark, data_dir), "arrival_ts", F.lit("forwarded"))))

    def count(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1))

    return (rows.where(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id", time_window(F.col("at"), "1 hour").alias("w"))
            .agg(count("reading").alias("readings"), count("rejected").alias("rejected"),
                 F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
                 F.avg("temperature").alias("avg_temperature"), count("rising").alias("rising_alerts"),
                 count("fire").alias("fire_alerts"), count("forwarded").alias("forwarded"))
            .withColumn("hour_start", F.col("w.start"))
            .select("sensor_id", "hour_start", "readings", "rejected", "min_temperature", "max_temperature",
                    "avg_temperature", "rising_alerts", "fire_alerts", "forwarded"))


# Checking SQL (DuckDB) of what the jobs return, over the raw feeds.

GATE_OPENING_REPORT_SQL = "WITH " + GATE + """,
switches AS (
  SELECT *, coalesce(lag(is_open) OVER (PARTITION BY sensor_id ORDER BY t, rnk, seq), false) AS was_open
  FROM ev WHERE rnk < 2),
starts AS (SELECT sensor_id, t AS opened FROM switches WHERE is_open AND NOT was_open),
openings AS (
  SELECT s.sensor_id, opened, min(x.t) AS closed FROM starts s
  JOIN switches x ON x.sensor_id = s.sensor_id AND NOT x.is_open AND x.t > s.opened GROUP BY ALL),
held AS (
  SELECT o.sensor_id, opened, count(*) AS commands,
         count(*) FILTER (epoch_us(arrival_ts) + duration_ms * 1000 > closed) AS cut_short
  FROM openings o JOIN c ON c.sensor_id = o.sensor_id AND epoch_us(arrival_ts) >= opened AND epoch_us(arrival_ts) < closed
  GROUP BY ALL),
let_through AS (
  SELECT o.sensor_id, opened, count(*) AS forwarded
  FROM openings o JOIN r ON r.sensor_id = o.sensor_id AND epoch_us(arrival_ts) >= opened AND epoch_us(arrival_ts) < closed
  GROUP BY ALL)
SELECT sensor_id, make_timestamp(opened) AS opened_ts, make_timestamp(closed) AS closed_ts, commands, cut_short,
       coalesce(forwarded, 0) AS forwarded
FROM openings JOIN held USING (sensor_id, opened) LEFT JOIN let_through USING (sensor_id, opened)"""

SMOKE_INCIDENT_REPORT_SQL = "WITH " + FIRE_ALERTS + """,
levels AS (
  SELECT seq, arrival_ts, level = 'HIGH' AS high, lead(arrival_ts) OVER (ORDER BY seq) AS next_ts,
         row_number() OVER (ORDER BY seq) - row_number() OVER (PARTITION BY level = 'HIGH' ORDER BY seq) AS run
  FROM smoke_levels WHERE level IS NOT NULL),
incidents AS (
  SELECT min(seq) AS start_seq, min(arrival_ts) AS start_ts, arg_max(coalesce(epoch_us(next_ts), -1), seq) AS end_us
  FROM levels WHERE high GROUP BY run)
SELECT start_seq, start_ts, CASE WHEN end_us >= 0 THEN make_timestamp(end_us) END AS end_ts,
       count(a.seq) AS alerts, count(DISTINCT a.sensor_id) AS sensors, max(a.temperature) AS max_temperature
FROM incidents LEFT JOIN (
  SELECT alerts.*, (SELECT max(start_seq) FROM incidents WHERE start_seq < alerts.seq) AS incident FROM alerts) a
  ON a.incident = start_seq
GROUP BY ALL"""
