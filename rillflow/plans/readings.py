"""Jobs on sensor readings: rolling state, windows, routes, sketches and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.windows import time_window, window_start_ms
from rillflow.operators.rising import rising_alerts
from rillflow.operators.rows import threshold_routes
from rillflow.operators.running import running_max
from rillflow.operators.scan import Running, prefix_scan
from rillflow.operators.validate import valid_readings, valid_temperature, valid_text_readings
from rillflow.plans.output import output_dir, write_table
from rillflow.plans.sql_parts import VALID_READINGS, VALID_TEXT_READINGS
from rillflow.sources import parts_for, read_feed

HOT_SENSOR = "sensor_1"
EVENT_WINDOW_MS = 5000
SKETCH_WINDOW_MS = 60000
ARRIVAL_WINDOW = "5 seconds"
# log2 of the HLL sketch's bucket count: relative error about 1.04 / sqrt(2^14), under 1%.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/10000 of the group.
PERCENTILE_ACCURACY = 10000


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid epoch-millisecond readings, once per arrival."""
    return valid_readings(read_feed(spark, data_dir, "readings"))


def text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid text-time readings (key and numeric temperature), once per arrival."""
    return valid_text_readings(read_feed(spark, data_dir, "readings_text"))


def latest_state(valid: DataFrame) -> DataFrame:
    """Per sensor: the latest arrival's time and value, the maximum and the reading count."""
    return valid.groupBy("sensor_id").agg(
        F.max("seq").alias("last_seq"),
        F.max_by("ts_ms", "seq").alias("last_ts_ms"),
        F.max_by("temperature", "seq").alias("last_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("readings"))


def merge_latest_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert per-sensor summaries: later arrivals win, maxima and counts add up.

    Both inputs have the ``latest_state`` columns and summarise disjoint
    arrivals; the result has one row per sensor.
    """
    both = state.unionByName(update)
    return both.groupBy("sensor_id").agg(
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_ts_ms", "last_seq").alias("last_ts_ms"),
        F.max_by("last_temperature", "last_seq").alias("last_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("readings").alias("readings"))


def sensor_latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sensor with its latest reading, maximum and count, as a state table.

    The table job summarises the whole input and replaces the table at the
    job's folder, so its content depends only on the input. The stream form
    upserts each micro-batch's summaries with ``merge_latest_state``.
    """
    state = latest_state(readings(spark, data_dir))
    return write_table(state, f"{output_dir(spark, 'sensor_latest_state_upsert', data_dir)}/state")


def threshold_side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading to route ``main``, cold ones also to ``below_32`` / ``below_22``.

    One pass, written partitioned by route: each route is its own folder.
    """
    feed = read_feed(spark, data_dir, "readings").select("seq", "sensor_id", "ts_ms", "temperature")
    routed = threshold_routes(valid_readings(feed, parts_for(feed))).select(
        "seq", "route", "sensor_id", "ts_ms", "temperature")
    out = output_dir(spark, "threshold_side_outputs", data_dir)
    return write_table(routed, f"{out}/routes", ["route"]).select(
        "seq", "route", "sensor_id", "ts_ms", "temperature")


def _hot_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot sensor's valid readings; other sensors are left in the files."""
    return valid_text_readings(read_feed(spark, data_dir, "readings_text").where(F.col("sensor_id") == HOT_SENSOR))


def _hot_text_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``_hot_text_readings``, with re-delivered copies: they do not change a minimum or maximum."""
    return read_feed(spark, data_dir, "readings_text").where(
        (F.col("sensor_id") == HOT_SENSOR) & valid_temperature(F.col("temperature")))


def hot_sensor_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """sensor_1's highest temperature so far, with the time text of its first reading."""
    hot = _hot_text_readings(spark, data_dir)
    first_time = hot.agg(F.min_by("reading_time", "seq")).scalar()
    return (running_max(hot, by=()).select(
        "seq", "sensor_id", first_time.alias("first_reading_time"), "max_temperature"))


def hot_sensor_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """sensor_1's readings reduced to the running maximum, one row per reading."""
    hot = _hot_text_readings(spark, data_dir).select("seq", "sensor_id", "temperature")
    return running_max(hot, by=()).select("seq", "sensor_id", "max_temperature")


def running_max_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its sensor's highest temperature so far."""
    valid = readings(spark, data_dir).select("seq", "sensor_id", "ts_ms", "temperature")
    return running_max(valid)


def window_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor per 5 s arrival-time window."""
    return (text_readings(spark, data_dir)
            .groupBy("sensor_id", time_window(F.col("arrival_ts"), ARRIVAL_WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
            .select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "avg_temperature"))


def hot_sensor_window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """sensor_1's minimum and maximum temperature per 5 s arrival-time window."""
    return (_hot_text_arrivals(spark, data_dir)
            .groupBy("sensor_id", time_window(F.col("arrival_ts"), ARRIVAL_WINDOW).alias("w"))
            .agg(F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"))
            .select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "min_temperature", "max_temperature"))


def hot_sensor_window_min_max_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same windows folded incrementally: one running (min, max) pair per window.

    Each reading becomes a (min, max) accumulator and accumulators are
    combined field by field, so a window keeps one accumulator instead of
    buffering its rows; Spark folds them per task before the shuffle
    (partial aggregation) and merges the partial results after it.
    """
    hot = _hot_text_arrivals(spark, data_dir).select(
        "sensor_id", time_window(F.col("arrival_ts"), ARRIVAL_WINDOW).alias("w"),
        F.struct(F.col("temperature").alias("lo"), F.col("temperature").alias("hi")).alias("acc"))
    folded = hot.groupBy("sensor_id", "w").agg(
        F.min("acc.lo").alias("lo"), F.max("acc.hi").alias("hi"))
    return folded.select("sensor_id", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"),
                         F.col("lo").alias("min_temperature"), F.col("hi").alias("max_temperature"))


def sensor_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean temperature per sensor per 5 s event-time window."""
    return (readings(spark, data_dir)
            .groupBy("sensor_id", window_start_ms(F.col("ts_ms"), EVENT_WINDOW_MS).alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature"))
            .select("sensor_id", "window_start_ms",
                    F.try_add("window_start_ms", F.lit(EVENT_WINDOW_MS)).alias("window_end_ms"),
                    "readings", "min_temperature", "max_temperature", "avg_temperature"))


def route_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per threshold route per 5 s event-time window."""
    return (threshold_routes(readings(spark, data_dir))
            .groupBy("route", window_start_ms(F.col("ts_ms"), EVENT_WINDOW_MS).alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("readings"))
            .select("route", "window_start_ms",
                    F.try_add("window_start_ms", F.lit(EVENT_WINDOW_MS)).alias("window_end_ms"), "readings"))


def approx_distinct_sensors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting sensors per 1-minute window, estimated with an HLL sketch.

    The sketch is mergeable, so partial sketches are built before the
    shuffle and the state per window is a fixed few kilobytes. Readings are
    counted exactly per arrival. The sketch skips empty strings, so every id
    gets a character in front.
    """
    valid = readings(spark, data_dir)
    return (valid.groupBy(window_start_ms(F.col("ts_ms"), SKETCH_WINDOW_MS).alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("."), "sensor_id"), HLL_LG_K)).alias("sensors"))
            .select("window_start_ms", F.try_add("window_start_ms", F.lit(SKETCH_WINDOW_MS)).alias("window_end_ms"),
                    "readings", "sensors"))


def approx_window_median_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per sensor per 1-minute event-time window."""
    return (readings(spark, data_dir)
            .groupBy("sensor_id", window_start_ms(F.col("ts_ms"), SKETCH_WINDOW_MS).alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx("temperature", [0.5, 0.95], PERCENTILE_ACCURACY).alias("p"))
            .select("sensor_id", "window_start_ms", "readings",
                    F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95")))


def _rising_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a key and a numeric temperature, with re-delivered copies: the alerts skip them."""
    return read_feed(spark, data_dir, "readings").where(
        F.col("sensor_id").isNotNull() & valid_temperature(F.col("temperature")))


def rising_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature rises and does not fall for one second of arrival time."""
    return rising_alerts(_rising_input(spark, data_dir))


def rising_temperature_alerts_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rising alert with literal timers: falls keep timers, a previous 0.0 counts as none."""
    return rising_alerts(_rising_input(spark, data_dir), literal=True)


def rising_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the number of rising-temperature alerts and the first and last alert time."""
    return (rising_alerts(_rising_input(spark, data_dir))
            .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("alerts"),
                                      F.min("alert_ts").alias("first_alert_ts"),
                                      F.max("alert_ts").alias("last_alert_ts")))


# Checking SQL (DuckDB) of what each job returns, over the raw feeds.

SENSOR_LATEST_STATE_UPSERT_SQL = "WITH " + VALID_READINGS + """
SELECT sensor_id, max(seq) AS last_seq, arg_max(ts_ms, seq) AS last_ts_ms,
       arg_max(temperature, seq) AS last_temperature, max(temperature) AS max_temperature, count(*) AS readings
FROM valid_readings GROUP BY sensor_id"""

THRESHOLD_SIDE_OUTPUTS_SQL = "WITH " + VALID_READINGS + """
SELECT seq, 'main' AS route, sensor_id, ts_ms, temperature FROM valid_readings
UNION ALL SELECT seq, 'below_32', sensor_id, ts_ms, temperature FROM valid_readings WHERE temperature < 32.0
UNION ALL SELECT seq, 'below_22', sensor_id, ts_ms, temperature FROM valid_readings WHERE temperature < 22.0"""

HOT_SENSOR_RUNNING_MAX_SQL = "WITH " + VALID_TEXT_READINGS + """
SELECT seq, sensor_id, first_value(reading_time) OVER (ORDER BY seq) AS first_reading_time,
       max(temperature) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM valid_text WHERE sensor_id = 'sensor_1'"""

HOT_SENSOR_RUNNING_REDUCE_SQL = "WITH " + VALID_TEXT_READINGS + """
SELECT seq, sensor_id,
       max(temperature) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM valid_text WHERE sensor_id = 'sensor_1'"""

RUNNING_MAX_ALL_SENSORS_SQL = "WITH " + VALID_READINGS + """
SELECT seq, sensor_id, ts_ms, temperature,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM valid_readings"""

WINDOW_AVG_TEMPERATURE_SQL = "WITH " + VALID_TEXT_READINGS + """
SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM valid_text GROUP BY ALL"""

HOT_SENSOR_WINDOW_MIN_MAX_SQL = "WITH " + VALID_TEXT_READINGS + """
SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM valid_text WHERE sensor_id = 'sensor_1' GROUP BY ALL"""

HOT_SENSOR_WINDOW_MIN_MAX_INCREMENTAL_SQL = HOT_SENSOR_WINDOW_MIN_MAX_SQL

SENSOR_WINDOW_SUMMARY_SQL = "WITH " + VALID_READINGS + """
SELECT sensor_id, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM valid_readings GROUP BY ALL"""

ROUTE_COUNTS_PER_WINDOW_SQL = "WITH " + VALID_READINGS + """,
routed AS (
  SELECT 'main' AS route, ts_ms FROM valid_readings
  UNION ALL SELECT 'below_32', ts_ms FROM valid_readings WHERE temperature < 32.0
  UNION ALL SELECT 'below_22', ts_ms FROM valid_readings WHERE temperature < 22.0)
SELECT route, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms, count(*) AS readings
FROM routed GROUP BY ALL"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, how long valid readings took to arrive after their device time.

    Counts readings by delay band (under 1 s, 1 s to 60 s, 60 s and more),
    readings that arrived before their device time (clock skew), device
    clock resets (time 0, left out of the bands), and the largest delay in
    whole milliseconds. It shows how large a watermark delay must be to keep
    late readings; all counts are partial aggregates before the shuffle.
    """
    # a time whose delay does not fit 64 bits counts as the longest delay on its side
    delay_us = F.coalesce(F.try_subtract(F.unix_micros("arrival_ts"), F.try_multiply("ts_ms", F.lit(1000))),
                          F.when(F.col("arrival_ts").isNotNull(),
                                 F.when(F.col("ts_ms") > 0, F.lit(-(1 << 63))).otherwise(F.lit((1 << 63) - 1))))
    rows = readings(spark, data_dir).select(
        "sensor_id", F.when(F.col("ts_ms") != 0, delay_us).alias("d"), (F.col("ts_ms") == 0).alias("reset"))
    return (rows.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("reset"), 1)).alias("clock_resets"),
                 F.count(F.when(F.col("d") < 0, 1)).alias("before_device_time"),
                 F.count(F.when((F.col("d") >= 0) & (F.col("d") < 1_000_000), 1)).alias("under_1s"),
                 F.count(F.when((F.col("d") >= 1_000_000) & (F.col("d") < 60_000_000), 1)).alias("from_1s_to_60s"),
                 F.count(F.when(F.col("d") >= 60_000_000, 1)).alias("over_60s"),
                 F.floor(F.max("d") / 1000).cast("bigint").alias("max_delay_ms")))


ARRIVAL_DELAY_PROFILE_SQL = "WITH " + VALID_READINGS + """,
d AS (SELECT sensor_id, ts_ms = 0 AS reset,
             CASE WHEN ts_ms <> 0 THEN epoch_us(arrival_ts) - ts_ms * 1000 END AS d FROM valid_readings)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE reset) AS clock_resets,
       count(*) FILTER (WHERE d < 0) AS before_device_time,
       count(*) FILTER (WHERE d >= 0 AND d < 1000000) AS under_1s,
       count(*) FILTER (WHERE d >= 1000000 AND d < 60000000) AS from_1s_to_60s,
       count(*) FILTER (WHERE d >= 60000000) AS over_60s, CAST(floor(max(d) / 1000) AS BIGINT) AS max_delay_ms
FROM d GROUP BY sensor_id"""


# A pause between two arrivals of one sensor longer than this counts as a gap.
GAP_THRESHOLD_MS = 60000


def sensor_gap_report(spark: SparkSession, data_dir: str, threshold_ms: int = GAP_THRESHOLD_MS) -> DataFrame:
    """Per sensor, pauses in arrival longer than ``threshold_ms``: how many, the longest, their total.

    Silent stretches point at devices that stopped reporting. The previous
    arrival of each sensor comes from a bucketed prefix scan, so a hot
    sensor is split over many tasks. Sensors with no gap are listed with 0.
    """
    valid = readings(spark, data_dir).select("sensor_id", "seq", F.unix_micros("arrival_ts").alias("t"))
    lagged = prefix_scan(valid, ["seq"], [Running("prev_t", "last", F.col("t"))], by=["sensor_id"],
                         inclusive=False)
    gap = F.col("t") - F.col("prev_t")
    long_gap = F.when(gap > threshold_ms * 1000, gap)
    return (lagged.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.count(long_gap).alias("gaps"),
                 F.floor(F.coalesce(F.max(long_gap), F.lit(0)) / 1000).cast("bigint").alias("longest_gap_ms"),
                 F.floor(F.coalesce(F.sum(long_gap), F.lit(0)) / 1000).cast("bigint").alias("gap_ms_total")))


SENSOR_GAP_REPORT_SQL = "WITH " + VALID_READINGS + """,
g AS (SELECT sensor_id, epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY sensor_id ORDER BY seq) AS gap
      FROM valid_readings)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE gap > 60000000) AS gaps,
       CAST(floor(coalesce(max(gap) FILTER (WHERE gap > 60000000), 0) / 1000) AS BIGINT) AS longest_gap_ms,
       CAST(floor(coalesce(sum(gap) FILTER (WHERE gap > 60000000), 0) / 1000) AS BIGINT) AS gap_ms_total
FROM g GROUP BY sensor_id"""


def rising_alert_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-temperature alerts per sensor per 5 s window of alert time."""
    return (rising_alerts(_rising_input(spark, data_dir))
            .groupBy("sensor_id", time_window(F.col("alert_ts"), ARRIVAL_WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("alerts"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "alerts"))
