"""Readings without faults, and the regular series and device sessions made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.windows import later_ms, window_start_ms
from rillflow.operators.slices import sessions, with_nearby
from rillflow.operators.validate import dedupe_arrivals, parse_events, reading_outcome
from rillflow.plans.output import output_dir, write_table
from rillflow.plans.sql_parts import PARSED_EVENTS, VALID_READINGS
from rillflow.sources import parts_for, read_feed

READING_COLUMNS = ["seq", "sensor_id", "ts_ms", "temperature"]
NEIGHBOURS = 3
MOST_DEGREES_OFF = 10.0
MINUTE_MS = 60_000
HOLD_MS = 5 * MINUTE_MS
SESSION_GAP_MS = 60_000


def with_faults(readings: DataFrame, neighbours: int = NEIGHBOURS, most_off: float = MOST_DEGREES_OFF,
                parts: int | None = None) -> DataFrame:
    """Readings with a ``reason``: ``clock_reset`` for time 0, ``spike`` for a wild value, null for sound ones.

    A value is wild if it is infinite or further than ``most_off`` from the median of itself and up
    to ``neighbours`` readings of the sensor on either side; of an even number, the lower middle one counts.
    ``parts`` is that of ``with_nearby``.
    """
    reset = F.col("ts_ms") == 0
    near = with_nearby(readings.where(~reset), ["sensor_id"], ["ts_ms", "seq"], F.col("temperature"), "_near",
                       neighbours, neighbours, parts)
    centre = F.element_at(F.array_sort("_near"), F.expr("cast((size(_near) + 1) div 2 as int)"))
    wild = (F.abs("temperature") == float("inf")) | (F.abs(F.col("temperature") - centre) > most_off)
    return (near.withColumn("reason", F.when(wild, "spike")).drop("_near")
            .union(readings.where(reset).withColumn("reason", F.lit("clock_reset"))))


def judged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir, "readings").select(*READING_COLUMNS)
    parts = parts_for(feed)
    raw = dedupe_arrivals(feed, parts)
    return with_faults(raw.where(reading_outcome(raw, for_timestamp=True).isNull()), parts=parts)


def spike_free_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings without clock resets and single wild values, which go to quarantine with their reason.

    One table holds both, partitioned by ``status`` (``clean`` or ``quarantine``). A rerun replaces it.
    """
    judged = judged_readings(spark, data_dir).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    written = write_table(judged, f"{output_dir(spark, 'spike_free_readings', data_dir)}/readings", ["status"])
    return written.where(F.col("status") == "clean").select(*READING_COLUMNS)


def minute_series(readings: DataFrame, hold_ms: int = HOLD_MS, parts: int | None = None) -> DataFrame:
    """One row per sensor and minute in which a temperature holds, which it does until the next reading.

    After ``hold_ms`` without another reading it holds no longer. Of readings at the same
    time, the one that arrived last gives the temperature. ``parts`` is that of ``with_nearby``.
    """
    moments = readings.groupBy("sensor_id", "ts_ms").agg(
        F.max_by("temperature", "seq").alias("temperature"), F.count(F.lit(1)).alias("readings"))
    held = with_nearby(moments, ["sensor_id"], ["ts_ms"], F.col("ts_ms"), "_next", after=1, parts=parts)
    until = F.least(F.get("_next", F.lit(1)), F.col("ts_ms") + hold_ms)
    own = window_start_ms(F.col("ts_ms"), MINUTE_MS)
    minutes = F.sequence(own, window_start_ms(F.col("until") - 1, MINUTE_MS), F.lit(MINUTE_MS).cast("long"))
    parts = held.withColumn("until", until).withColumn("minute_start_ms", F.explode(minutes))
    covered = F.least("until", F.col("minute_start_ms") + MINUTE_MS) - F.greatest("ts_ms", "minute_start_ms")
    return (parts.withColumn("covered", covered).groupBy("sensor_id", "minute_start_ms")
            .agg(F.sum(F.when(own == F.col("minute_start_ms"), F.col("readings")).otherwise(0)).alias("readings"),
                 F.sum("covered").alias("covered_ms"),
                 (F.sum(F.col("temperature") * F.col("covered")) / F.sum("covered")).alias("avg_temperature"),
                 F.max_by("temperature", "ts_ms").alias("last_temperature")))


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular temperature series per sensor and minute from readings without faults."""
    return minute_series(judged_readings(spark, data_dir).where(F.col("reason").isNull()),
                         parts=parts_for(read_feed(spark, data_dir, "readings")))


def sessions_with_readings(events: DataFrame, readings: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of events per key, with the readings taken from their start until ``gap_ms`` after their last event."""
    found = sessions(events, "key", "ts_ms", gap_ms).select(
        "key", F.col("first").alias("session_start_ms"), F.col("last").alias("last_event_ms"), "events")
    # Events of a session are less than a gap apart, so it spans about as many gaps as it has events at most.
    ends = later_ms(F.col("last_event_ms"), gap_ms - 1)
    spans = found.select("key", "session_start_ms", ends.alias("end_ms"), F.explode(F.sequence(
        F.floor(F.col("session_start_ms") / gap_ms), F.floor(ends / gap_ms))).alias("span"))
    taken = readings.select(F.col("sensor_id").alias("key"), "ts_ms", "temperature",
                            F.floor(F.col("ts_ms") / gap_ms).alias("span"))
    measured = (taken.join(spans, ["key", "span"]).where(F.col("ts_ms").between(F.col("session_start_ms"), F.col("end_ms")))
                .groupBy("key", "session_start_ms")
                .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
                     F.max("temperature").alias("max_temperature")))
    return (found.join(measured, ["key", "session_start_ms"], "left")
            .select("key", "session_start_ms", "last_event_ms", "events",
                    F.coalesce("readings", F.lit(0)).alias("readings"), "min_temperature", "max_temperature"))


def activity_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device was active on either event feed, and what it measured meanwhile."""
    events = parse_events(read_feed(spark, data_dir, "event_lines"), feed=None)
    return sessions_with_readings(events, judged_readings(spark, data_dir).where(F.col("reason").isNull()))


# Checking SQL (DuckDB) of what each job returns, over the raw feeds.

SPIKE_FREE = VALID_READINGS + """,
near AS (
  SELECT *, list_sort(list(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq
                                              ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)) AS near
  FROM valid_readings WHERE ts_ms <> 0),
spike_free AS (
  SELECT seq, sensor_id, ts_ms, temperature FROM near
  WHERE NOT isinf(temperature) AND abs(temperature - near[(len(near) + 1) // 2]) <= 10)"""

SPIKE_FREE_READINGS_SQL = "WITH " + SPIKE_FREE + """
SELECT * FROM spike_free"""

SENSOR_MINUTE_SERIES_SQL = "WITH " + SPIKE_FREE + """,
moments AS (
  SELECT sensor_id, ts_ms, arg_max(temperature, seq) AS t, count(*) AS n FROM spike_free GROUP BY ALL),
held AS (
  SELECT *, least(coalesce(lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms), ts_ms + 300000),
                  ts_ms + 300000) AS until
  FROM moments),
parts AS (
  SELECT *, unnest(range(ts_ms - ((ts_ms % 60000) + 60000) % 60000, until, 60000)) AS minute_start_ms FROM held)
SELECT sensor_id, minute_start_ms, sum(CASE WHEN ts_ms >= minute_start_ms THEN n ELSE 0 END) AS readings,
       sum(least(until, minute_start_ms + 60000) - greatest(ts_ms, minute_start_ms)) AS covered_ms,
       sum(t * (least(until, minute_start_ms + 60000) - greatest(ts_ms, minute_start_ms)))
         / sum(least(until, minute_start_ms + 60000) - greatest(ts_ms, minute_start_ms)) AS avg_temperature,
       arg_max(t, ts_ms) AS last_temperature
FROM parts GROUP BY ALL"""

ACTIVITY_SESSION_REPORT_SQL = "WITH " + PARSED_EVENTS + ", " + SPIKE_FREE + """,
begun AS (
  SELECT key, ts_ms, coalesce(ts_ms::HUGEINT - lag(ts_ms) OVER k >= 60000, true) AS new
  FROM parsed_events WINDOW k AS (PARTITION BY key ORDER BY ts_ms)),
numbered AS (
  SELECT key, ts_ms, sum(new::INT) OVER (PARTITION BY key ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS no FROM begun),
found AS (
  SELECT key, min(ts_ms) AS session_start_ms, max(ts_ms) AS last_event_ms, count(*) AS events
  FROM numbered GROUP BY key, no)
SELECT key, session_start_ms, last_event_ms, events, count(seq) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM found LEFT JOIN spike_free
  ON sensor_id = key AND ts_ms >= session_start_ms AND ts_ms < last_event_ms::HUGEINT + 60000
GROUP BY ALL"""
