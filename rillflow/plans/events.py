"""Jobs on parsed event lines: watermarks, late data, windows and timers.

Events are the ``feed_1`` lines parsed as ``key seconds`` (bad lines are
left out). ``M`` is the largest event time among earlier arrivals over all
keys; windows are 5 s tumbling windows in milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.windows import window_end_ms, window_start_ms
from rillflow.operators import lateness as L
from rillflow.operators import timers as T
from rillflow.operators.scan import bucket_bounds
from rillflow.operators.validate import parse_events, split_kv_lines
from rillflow.plans.output import output_dir, write_table
from rillflow.plans.sql_parts import FEED1_CLASSIFIED, FEED1_WITH_MAX_BEFORE, PARSED_EVENTS
from rillflow.sources import read_feed

WINDOW_MS = 5000
DELAY_MS = 5000
ALLOWED_LATENESS_MS = 5000
TIMER_DELAY_MS = 10000
WINDOW_COLUMNS = ["key", "window_start_ms", "window_end_ms", "events"]


def feed_events(spark: SparkSession, data_dir: str, feed: str | None = "feed_1") -> DataFrame:
    """Parsed events of one feed (``None``: both)."""
    return parse_events(read_feed(spark, data_dir, "event_lines"), feed)


def _ranges(events: DataFrame) -> dict:
    """One range cut of seq, taken from the parsed events and shared by every scan of a job."""
    return {"bounds": bucket_bounds(events, "seq")}


def global_watermark_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the global bounded-disorder watermark it sees (delay 5 s)."""
    return (L.with_watermark_ms(feed_events(spark, data_dir), DELAY_MS)
            .select("seq", "key", "ts_ms", "watermark_ms"))


def window_count_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per key and 5 s window, dropping events whose window had closed (delay 5 s)."""
    classified = L.classify_lateness(feed_events(spark, data_dir), DELAY_MS, 0, WINDOW_MS)
    return L.count_windows(classified.where(F.col("lateness_class") == L.ON_TIME))


def redirect_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time counts per key and 5 s window (no delay); late events go to their own table.

    Events are classified once and written partitioned by route
    (``route=on_time`` and ``route=late``); the counts read the on-time
    partition back, so the ordered scan runs a single time.
    """
    classified = L.classify_lateness(feed_events(spark, data_dir), 0, 0, WINDOW_MS)
    routed = classified.select(
        "seq", "key", "ts_ms", "window_start_ms", "window_end_ms",
        F.when(F.col("lateness_class") == L.ON_TIME, "on_time").otherwise("late").alias("route"))
    written = write_table(routed, f"{output_dir(spark, 'redirect_late_events', data_dir)}/events", ["route"])
    return L.count_windows(written.where(F.col("route") == "on_time"))


def flag_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event flagged late when below the no-delay global watermark; late rows also to ``late``."""
    flagged = write_table(L.flag_late(feed_events(spark, data_dir)).select("seq", "key", "ts_ms", "is_late"),
                          f"{output_dir(spark, 'flag_late_rows', data_dir)}/flagged")
    write_table(flagged.where("is_late"), f"{output_dir(spark, 'flag_late_rows', data_dir)}/late")
    return flagged


def _classified_with_lateness(spark: SparkSession, data_dir: str, ranges: dict | None = None) -> DataFrame:
    events = feed_events(spark, data_dir)
    ranges = ranges or _ranges(events)
    return L.classify_lateness(events, DELAY_MS, ALLOWED_LATENESS_MS, WINDOW_MS, **ranges)


def _revisions(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Revisions from classified events written once to the job's folder.

    The revisions read the classified events twice (on-time counts and the
    ranked allowed events); writing them once cuts the lineage, so the
    ordered scan runs a single time and a lost executor never re-runs it.
    """
    ranges = _ranges(feed_events(spark, data_dir))
    classified = _classified_with_lateness(spark, data_dir, ranges).select(
        "seq", "key", "ts_ms", "window_start_ms", "window_end_ms", "lateness_class")
    written = write_table(classified.where(F.col("lateness_class") != L.DROPPED),
                          f"{output_dir(spark, job, data_dir)}/classified")
    return L.window_revisions(written, **ranges)


def window_revisions_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """First count and one revision per allowed late event of each 5 s window (delay 5 s, lateness 5 s)."""
    return _revisions(spark, data_dir, "window_revisions_with_lateness")


def window_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of the latest count per key and window, each firing merged over the last.

    Firings are merged by window key, so the table never holds two rows for
    one window; the written table is replaced on rerun.
    """
    merged = L.latest_revision(_revisions(spark, data_dir, "window_counts_merge"))
    return write_table(merged, f"{output_dir(spark, 'window_counts_merge', data_dir)}/windows")


def lateness_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per key and lateness class (on time, allowed, dropped)."""
    return (_classified_with_lateness(spark, data_dir)
            .groupBy("key", "lateness_class").agg(F.count(F.lit(1)).alias("events")))


def two_feed_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds merged; each event with the least of the feeds' own watermarks."""
    return (L.with_feed_watermark(feed_events(spark, data_dir, None))
            .select("seq", "feed", "key", "ts_ms", "watermark_ms"))


def late_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, events and events late against the no-delay global watermark."""
    return (L.flag_late(feed_events(spark, data_dir))
            .groupBy("key").agg(F.count(F.lit(1)).alias("events"),
                                F.sum(F.col("is_late").cast("bigint")).alias("late_events")))


def window_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per key and 5 s event-time window, however late."""
    events = feed_events(spark, data_dir)
    return (events.groupBy("key", window_start_ms(F.col("ts_ms"), WINDOW_MS).alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("key", "window_start_ms",
                    F.try_add("window_start_ms", F.lit(WINDOW_MS)).alias("window_end_ms"), "events"))


def event_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, a notice 10 s of event time after each event, under an ascending watermark."""
    return T.event_time_timers(feed_events(spark, data_dir), TIMER_DELAY_MS)


def processing_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, a notice 10 s after each key-value line arrives."""
    values, _ = split_kv_lines(read_feed(spark, data_dir, "kv_lines"))
    return T.processing_time_timers(values, TIMER_DELAY_MS)


# Watermark delays compared by watermark_delay_coverage, in milliseconds.
CANDIDATE_DELAYS_MS = (0, 1000, 5000, 10000, 30000, 60000)


def watermark_delay_coverage(spark: SparkSession, data_dir: str,
                             delays_ms=CANDIDATE_DELAYS_MS) -> DataFrame:
    """For each candidate watermark delay, how many events 5 s windows would drop.

    The largest earlier event time ``M`` is scanned once; each delay then
    only changes a comparison, so all delays come from one pass:
    ``events`` per delay and ``dropped`` (window end at or below ``M - delay``).
    Choosing the delay is a trade between dropped events and latency.
    """
    events = L.with_max_before(feed_events(spark, data_dir)).select(
        "max_before", window_end_ms(F.col("ts_ms"), WINDOW_MS).alias("end"))
    per_delay = events.select(F.explode(F.array(*[F.lit(d) for d in delays_ms])).alias("delay_ms"),
                              "max_before", "end")
    dropped = F.coalesce(F.try_subtract("max_before", "delay_ms") >= F.col("end"), F.lit(False))
    return (per_delay.groupBy("delay_ms")
            .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(dropped, 1)).alias("dropped"))
            .withColumn("delay_ms", F.col("delay_ms").cast("bigint")))


# Checking SQL (DuckDB) of what each job returns, over the raw feeds.

WATERMARK_DELAY_COVERAGE_SQL = "WITH " + FEED1_WITH_MAX_BEFORE + """,
delays AS (SELECT unnest([0, 1000, 5000, 10000, 30000, 60000]) AS delay_ms)
SELECT CAST(delay_ms AS BIGINT) AS delay_ms, count(*) AS events,
       count(*) FILTER (WHERE m IS NOT NULL AND m - delay_ms >= ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000)
         AS dropped
FROM feed1, delays GROUP BY delay_ms"""

GLOBAL_WATERMARK_PER_ROW_SQL = "WITH " + FEED1_WITH_MAX_BEFORE + """
SELECT seq, key, ts_ms, m - 5001 AS watermark_ms FROM feed1"""

WINDOW_COUNT_DROP_LATE_SQL = "WITH " + FEED1_WITH_MAX_BEFORE + """
SELECT key, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms, count(*) AS events
FROM feed1
WHERE m IS NULL OR m - 5000 < ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000
GROUP BY ALL"""

REDIRECT_LATE_EVENTS_SQL = "WITH " + FEED1_WITH_MAX_BEFORE + """
SELECT key, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms, count(*) AS events
FROM feed1
WHERE m IS NULL OR m < ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000
GROUP BY ALL"""

FLAG_LATE_ROWS_SQL = "WITH " + FEED1_WITH_MAX_BEFORE + """
SELECT seq, key, ts_ms, coalesce(ts_ms < m - 1, false) AS is_late FROM feed1"""

WINDOW_REVISIONS_WITH_LATENESS_SQL = "WITH " + FEED1_CLASSIFIED + """,
on_time AS (
  SELECT key, window_start_ms, window_end_ms, count(*) AS n FROM classified
  WHERE lateness_class = 'on_time' GROUP BY ALL),
allowed AS (
  SELECT key, window_start_ms, window_end_ms,
         row_number() OVER (PARTITION BY key, window_start_ms ORDER BY seq) AS r
  FROM classified WHERE lateness_class = 'allowed')
SELECT key, window_start_ms, window_end_ms, 1 AS revision, n AS events, false AS is_update FROM on_time
UNION ALL
SELECT a.key, a.window_start_ms, a.window_end_ms,
       CAST(a.r + CASE WHEN o.n IS NULL THEN 0 ELSE 1 END AS INTEGER) AS revision,
       a.r + coalesce(o.n, 0) AS events,
       a.r + CASE WHEN o.n IS NULL THEN 0 ELSE 1 END > 1 AS is_update
FROM allowed a LEFT JOIN on_time o USING (key, window_start_ms, window_end_ms)"""

WINDOW_COUNTS_MERGE_SQL = "WITH " + FEED1_CLASSIFIED + """
SELECT key, window_start_ms, window_end_ms, count(*) AS events,
       CAST(count(*) FILTER (WHERE lateness_class = 'allowed')
            + CASE WHEN count(*) FILTER (WHERE lateness_class = 'on_time') > 0 THEN 1 ELSE 0 END AS INTEGER)
         AS revisions
FROM classified WHERE lateness_class <> 'dropped' GROUP BY ALL"""

LATENESS_CLASS_COUNTS_SQL = "WITH " + FEED1_CLASSIFIED + """
SELECT key, lateness_class, count(*) AS events FROM classified GROUP BY ALL"""

TWO_FEED_WATERMARK_SQL = "WITH " + PARSED_EVENTS + """,
scanned AS (
  SELECT *,
    max(CASE WHEN feed = 'feed_1' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
    max(CASE WHEN feed = 'feed_2' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
  FROM parsed_events)
SELECT seq, feed, key, ts_ms, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) - 1 END AS watermark_ms
FROM scanned"""

LATE_ROWS_BY_KEY_SQL = "WITH " + FEED1_WITH_MAX_BEFORE + """
SELECT key, count(*) AS events, count(*) FILTER (WHERE ts_ms < m - 1) AS late_events
FROM feed1 GROUP BY key"""

WINDOW_EVENT_COUNT_SQL = "WITH " + PARSED_EVENTS + """
SELECT key, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms, count(*) AS events
FROM parsed_events WHERE feed = 'feed_1' GROUP BY ALL"""

PROCESSING_TIME_TIMERS_SQL = """
WITH f AS (
  SELECT CASE WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS fields, arrival_ts
  FROM kv_lines)
SELECT DISTINCT fields[1] AS key, arrival_ts + INTERVAL 10 SECOND AS fire_ts FROM f WHERE len(fields) >= 2"""
