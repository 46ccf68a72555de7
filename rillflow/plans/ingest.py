"""Ingestion jobs: validate raw feeds, drop re-delivered copies, split rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import validate as V
from rillflow.operators.rows import above
from rillflow.plans.output import output_dir, write_outcomes, write_table
from rillflow.plans.sql_parts import PARSED_EVENTS
from rillflow.sources import read_feed
from rillflow.sources.feeds import FEED_SCHEMAS

CLEAN_READING_COLUMNS = ["seq", "sensor_id", "ts", "temperature", "arrival_ts"]


def event_partitions(ts_ms):
    """Event date and hour (UTC) of an epoch-millisecond time, for partitioned tables."""
    return [F.date_from_unix_date(F.floor(ts_ms / 86_400_000).cast("int")).alias("event_date"),
            F.pmod(F.floor(ts_ms / 3_600_000), F.lit(24)).cast("int").alias("event_hour")]


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean epoch-millisecond readings, one per arrival; invalid rows go to the rejects table.

    One pass: rows are validated once and written to one table partitioned
    by status, then event date and hour. ``status=clean`` is the clean
    table (time-bounded readers prune by date and hour) and
    ``status=rejected`` the rejects with their reason. A rerun replaces both.
    """
    raw = V.dedupe_arrivals(read_feed(spark, data_dir, "readings"))
    reason = V.reading_outcome(raw, for_timestamp=True)
    tagged = raw.select(
        "seq", "sensor_id", "ts_ms",
        F.when(V.usable_time(F.col("ts_ms")), F.timestamp_millis("ts_ms")).alias("ts"), "temperature", "arrival_ts",
        reason.alias("reason"), F.when(reason.isNull(), "clean").otherwise("rejected").alias("status"),
        *event_partitions(F.when(V.usable_time(F.col("ts_ms")), F.col("ts_ms"))))
    out = output_dir(spark, "ingest_readings", data_dir)
    parts = ["status", "event_date", "event_hour"]
    # a few large files per hour, and a crowded hour split over several tasks
    written = write_table(tagged.hint("rebalance", *parts), f"{out}/readings", parts)
    return written.where(F.col("status") == "clean").select(*CLEAN_READING_COLUMNS)


def ingest_readings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejects written by ``ingest_readings``: raw columns and the reason."""
    out = output_dir(spark, "ingest_readings", data_dir)
    schema = f"{FEED_SCHEMAS['readings']}, reason string, status string"
    return spark.read.schema(schema).parquet(f"{out}/readings").where(F.col("status") == "rejected").select(
        "seq", "sensor_id", "ts_ms", "temperature", "arrival_ts", "reason")


def ingest_text_time_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``yyyy-MM-dd HH:mm:ss`` UTC text time, parsed strictly; rejects split off."""
    outcomes = V.text_time_outcomes(read_feed(spark, data_dir, "readings_text"))
    out = output_dir(spark, "ingest_text_time_readings", data_dir)
    return write_outcomes(outcomes, f"{out}/readings")


def ingest_smoke_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoke-level control feed as level changes with ``is_high``; null levels rejected."""
    outcomes = V.level_outcomes(read_feed(spark, data_dir, "smoke_levels"))
    out = output_dir(spark, "ingest_smoke_levels", data_dir)
    return write_outcomes(outcomes, f"{out}/levels")


def ingest_switch_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid gate commands with their closing time; bad durations rejected."""
    outcomes = V.command_outcomes(read_feed(spark, data_dir, "switch_commands"))
    out = output_dir(spark, "ingest_switch_commands", data_dir)
    return write_outcomes(outcomes, f"{out}/commands")


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``key seconds`` lines of both feeds parsed to events; bad lines to ``rejects``."""
    outcomes = V.event_line_outcomes(read_feed(spark, data_dir, "event_lines"))
    out = output_dir(spark, "parse_event_lines", data_dir)
    return write_outcomes(outcomes, f"{out}/lines")


def parse_kv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``key word`` lines parsed to keyed values; bad lines to ``rejects``."""
    outcomes = V.kv_line_outcomes(read_feed(spark, data_dir, "kv_lines"))
    out = output_dir(spark, "parse_kv_lines", data_dir)
    return write_outcomes(outcomes, f"{out}/lines")


def reading_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: rows and distinct arrivals per validation outcome.

    Rows are first counted per arrival (a partial aggregate keyed by seq),
    then per outcome, so no distinct-count buffer grows per group.
    """
    raw = read_feed(spark, data_dir, "readings")
    per_arrival = (raw.withColumn("outcome", F.coalesce(V.reading_outcome(raw), F.lit("valid")))
                   .groupBy("outcome", "seq").agg(F.count(F.lit(1)).alias("n")))
    return (per_arrival.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("arrivals"), F.sum("n").alias("rows"))
            .withColumn("copies", F.col("rows") - F.col("arrivals")))


def sensor_id_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text-time reading mapped to its sensor id, one row per arrival."""
    return V.dedupe_arrivals(read_feed(spark, data_dir, "readings_text").select("seq", "sensor_id"))


def positive_temperature_filter(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Text-time readings with a temperature strictly above ``threshold``."""
    raw = read_feed(spark, data_dir, "readings_text").select("seq", "sensor_id", "reading_time", "temperature")
    return V.dedupe_arrivals(above(raw, threshold))


# Checking SQL (DuckDB) of what each job returns, over the raw feeds.

INGEST_READINGS_SQL = """
SELECT DISTINCT seq, sensor_id, make_timestamp(ts_ms * 1000) AS ts, temperature, arrival_ts FROM readings
WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)"""

INGEST_TEXT_TIME_READINGS_SQL = """
SELECT DISTINCT seq, sensor_id, CAST(try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
       temperature, arrival_ts
FROM readings_text
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND regexp_full_match(reading_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

INGEST_SMOKE_LEVELS_SQL = """
SELECT seq, level, arrival_ts, level = 'HIGH' AS is_high FROM smoke_levels WHERE level IS NOT NULL"""

INGEST_SWITCH_COMMANDS_SQL = """
SELECT DISTINCT seq, sensor_id, duration_ms, arrival_ts, arrival_ts + to_milliseconds(duration_ms) AS close_ts
FROM switch_commands WHERE sensor_id IS NOT NULL AND duration_ms > 0"""

PARSE_EVENT_LINES_SQL = "WITH " + PARSED_EVENTS + """
SELECT seq, feed, key, ts_ms, arrival_ts FROM parsed_events"""

PARSE_KV_LINES_SQL = """
WITH f AS (
  SELECT seq, arrival_ts, CASE WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS fields
  FROM kv_lines)
SELECT seq, fields[1] AS key, fields[2] AS value, arrival_ts FROM f WHERE len(fields) >= 2"""

READING_REJECT_COUNTS_SQL = """
SELECT outcome, count(DISTINCT seq) AS arrivals, count(*) AS rows, count(*) - count(DISTINCT seq) AS copies
FROM (SELECT seq, CASE WHEN sensor_id IS NULL THEN 'null_key' WHEN ts_ms IS NULL THEN 'null_time'
                       WHEN temperature IS NULL THEN 'null_value' WHEN isnan(temperature) THEN 'nan_value'
                       ELSE 'valid' END AS outcome FROM readings)
GROUP BY outcome"""

SENSOR_ID_PROJECTION_SQL = "SELECT DISTINCT seq, sensor_id FROM readings_text"

POSITIVE_TEMPERATURE_FILTER_SQL = """
SELECT DISTINCT seq, sensor_id, reading_time, temperature FROM readings_text
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0.0"""
