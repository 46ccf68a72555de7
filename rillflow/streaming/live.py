"""Jobs made for input that never ends, such as a socket, a log folder or a broker's feed.

Each ``start_`` function returns the running query: with an ``interval`` it
keeps running through pauses and takes a batch at that pace; without one it
processes what is there and stops (timers go on until ``stop_after_timers``). A query started again on the same ``root``
goes on where the last one ended. The functions beside them read the results.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rillflow.functions.text import whitespace_tokens
from rillflow.functions.windows import window_end_ms, window_start_ms
from rillflow.operators import lateness as L
from rillflow.operators.validate import split_event_lines, split_kv_lines
from rillflow.plans.sql_parts import PARSED_EVENTS
from rillflow.session import job_dir
from rillflow.streaming.runner import BatchStore, start_batches, stream_feed

FEEDS = ("feed_1", "feed_2")
WINDOW_MS = DELAY_MS = 5000
TIMER_MS = 10000
WINDOW_COUNTS = "key string, window_start_ms bigint, window_end_ms bigint, events bigint"
FEED_MAXIMA = "feed string, max_ts bigint"
WORD_COUNTS = "word string, count bigint"
FIRST_VALUES = "key int, first_seq bigint, first_value string"
KEYED_PAIRS = "seq bigint, key int, side string, combined string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# ---------------------------------------------------------------- events of two feeds

def start_event_counts(lines: DataFrame, root: str, interval: str | None = None) -> StreamingQuery:
    """Count events per key and 5 s window over both feeds; a window is appended once it closes.

    The watermark is the lower of the feeds' largest event times, less 5 s,
    and it never moves while a feed is silent: open windows wait. Lines that
    do not parse go to ``rejects`` and events of closed windows to ``late``.
    Between batches only the open windows and one time per feed are kept.
    """
    spark = lines.sparkSession
    store = BatchStore(spark, root)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        events, rejects = split_event_lines(batch)
        store.write("rejects", batch_id, rejects)
        # at most one row per feed
        maxima = {r.feed: r.max_ts for r in store.state("maxima", batch_id, FEED_MAXIMA).collect()}
        marked = (L.with_feed_watermark(events, FEEDS, initial=maxima, delay_ms=DELAY_MS)
                  .withColumn("window_start_ms", window_start_ms(F.col("ts_ms"), WINDOW_MS))
                  .withColumn("window_end_ms", window_end_ms(F.col("ts_ms"), WINDOW_MS))
                  .withColumn("late", F.coalesce(F.col("watermark_ms") >= F.col("window_end_ms") - 1, F.lit(False)))
                  .persist())
        store.write("late", batch_id, marked.where("late").select("seq", "feed", "key", "ts_ms"))
        for r in events.where(F.col("feed").isin(*FEEDS)).groupBy("feed").agg(F.max("ts_ms").alias("m")).collect():
            maxima[r.feed] = max(r.m, maxima.get(r.feed, r.m))
        lowest = min(maxima.values()) if len(maxima) == len(FEEDS) else None
        windows = (store.state("open", batch_id, WINDOW_COUNTS).unionByName(L.count_windows(marked.where(~F.col("late"))))
                   .groupBy("key", "window_start_ms", "window_end_ms").agg(F.sum("events").alias("events")).persist())
        closed = L.closed_by(lowest, DELAY_MS)
        store.write("windows", batch_id, windows.where(closed))
        store.save_state("open", batch_id, windows.where(~closed))
        store.save_state("maxima", batch_id, spark.createDataFrame(list(maxima.items()), FEED_MAXIMA))
        for df in (windows, marked, batch):
            df.unpersist()

    return start_batches(lines, step, f"{root}/checkpoint", interval)


def event_counts(spark: SparkSession, root: str) -> DataFrame:
    """The windows that have closed so far."""
    return BatchStore(spark, root).output_rows("windows", WINDOW_COUNTS)


def live_event_counts(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Event counts of all windows that the events so far have closed."""
    root = job_dir(spark, "live_event_counts", data_dir)
    start_event_counts(stream_feed(spark, data_dir, "event_lines", per_feed_folders, max_files_per_trigger),
                       root).awaitTermination()
    return event_counts(spark, root)


# ---------------------------------------------------------------- words of bare lines

def start_word_counts(lines: DataFrame, root: str, interval: str | None = None) -> StreamingQuery:
    """Count the words of a stream of bare lines (``line``) in Spark's own state.

    Every batch writes only the words it changed, with their new counts.
    """
    store = BatchStore(lines.sparkSession, root)
    counts = (lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def step(changed: DataFrame, batch_id: int) -> None:
        store.write("counts", batch_id, changed)

    return start_batches(counts, step, f"{root}/checkpoint", interval, output_mode="update")


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest count of each word; counts only grow, so it is the largest one written."""
    return BatchStore(spark, root).output_rows("counts", WORD_COUNTS).groupBy("word").agg(F.max("count").alias("count"))


# ---------------------------------------------------------------- first value of each key

def stream_pair_with_first_per_key(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Each key's first streamed payload, kept for ever, followed by every later payload of the key.

    A first value never changes, so a batch only adds those of new keys to
    what is stored, and rewrites nothing. A frequent key is spread over
    tasks: its rows are joined, never gathered.
    """
    root = job_dir(spark, "stream_pair_with_first_per_key", data_dir)
    store = BatchStore(spark, root)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("key").isNotNull() & F.col("value").isNotNull()).persist()
        known = store.output("firsts", FIRST_VALUES).where(F.col("batch") < batch_id).drop("batch")
        new = (rows.join(known, "key", "left_anti").groupBy("key")
               .agg(F.min("seq").alias("first_seq"), F.min_by("value", "seq").alias("first_value")))
        store.write("firsts", batch_id, new)
        firsts = store.output("firsts", FIRST_VALUES).where(F.col("batch") <= batch_id)
        store.write("pairs", batch_id, rows.join(firsts, "key").where(F.col("seq") > F.col("first_seq")).select(
            "seq", "key", "side", F.concat("first_value", "value").alias("combined")))
        rows.unpersist()

    start_batches(stream_feed(spark, data_dir, "keyed_pairs", per_feed_folders, max_files_per_trigger), step,
                  f"{root}/checkpoint").awaitTermination()
    return store.output_rows("pairs", KEYED_PAIRS)


# ---------------------------------------------------------------- timers on the clock

class ArrivalTimers(StatefulProcessor):
    """Keeps the timers of a key and fires each at its time, whether or not input comes.

    A key's instants (in microseconds) wait together, with one of Spark's timers for
    the first of them, so a batch costs a key the same few state calls
    however many lines it has. Those already due when their line is read, as after a pause,
    fire at once. Lines of a key arrive in order, so of the fired instants
    only the last can be asked for again.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", "instants array<bigint>")
        self.fired = handle.getValueState("fired", "instant bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        asked = set()
        for chunk in rows:
            asked.update(chunk["fire_us"].unique().tolist())
        last, waiting = self.fired.get(), self._waiting()
        if last is not None:
            asked.discard(last[0])
        return self._fire(key, asked.union(waiting), timerValues, min(waiting, default=None))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._fire(key, set(self._waiting()), timerValues, None)

    def _waiting(self) -> list[int]:
        state = self.pending.get()
        return [] if state is None else list(state[0])

    def _fire(self, key, instants: set[int], timerValues, timed: int | None) -> Iterator[pd.DataFrame]:
        """Give the instants that are due, keep the others, and set a timer for the first unless it is ``timed``."""
        now_us = timerValues.getCurrentProcessingTimeInMs() * 1000
        due = sorted(i for i in instants if i <= now_us)
        later = sorted(i for i in instants if i > now_us)
        if later:
            self.pending.update((later,))
            if later[0] != timed:
                self.handle.registerTimer(math.ceil(later[0] / 1000))
        else:
            self.pending.clear()
        if due:
            self.fired.update((due[-1],))
            yield pd.DataFrame({"key": key[0], "fire_us": due})

    def close(self) -> None:
        pass


def start_arrival_timers(lines: DataFrame, root: str, interval: str | None = None) -> StreamingQuery:
    """A notice per key 10 s after each of its ``key word`` lines arrived, written to ``notices``.

    Timers of a key at one instant fire once. They live in Spark's keyed
    state, in RocksDB.
    """
    spark = lines.sparkSession
    store = BatchStore(spark, root)
    timers = (split_kv_lines(lines)[0]
              .select("key", (F.unix_micros("arrival_ts") + TIMER_MS * 1000).alias("fire_us"))
              .observe("timers", F.max("fire_us").alias("last_us")))
    notices = timers.groupBy("key").transformWithStateInPandas(
        ArrivalTimers(), "key string, fire_us bigint", outputMode="append", timeMode="processingTime")

    def step(fired: DataFrame, batch_id: int) -> None:
        # batches go on while no input comes; most of them fire nothing and leave no folder
        if fired.persist().count():
            store.write("notices", batch_id, fired)
        fired.unpersist()

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # a query keeps the settings it started with
        return start_batches(notices, step, f"{root}/checkpoint", interval, output_mode="append")
    finally:
        spark.conf.set(STATE_STORE, before)


def stop_after_timers(query: StreamingQuery) -> None:
    """Stop a timer query once a batch without new input has run after the last timer fell due.

    No timer is more than 10 s away, as lines have arrived already. The first
    batch does not count: it may be the one that an earlier stop cut off.
    """
    last_us = 0
    while query.isActive:
        for i, progress in enumerate(query.recentProgress):
            seen = progress.observedMetrics.get("timers")
            if seen and seen.last_us:
                last_us = max(last_us, seen.last_us)
            began_us = datetime.fromisoformat(progress.timestamp).timestamp() * 1e6
            if i and began_us > last_us and all(s.startOffset == s.endOffset for s in progress.sources):
                query.stop()
                break
        time.sleep(0.2)
    query.awaitTermination()  # raises what stopped the query, if it failed


def arrival_notices(spark: SparkSession, root: str) -> DataFrame:
    """The notices given so far, with the instant each timer was set for."""
    rows = BatchStore(spark, root).output_rows("notices", "key string, fire_us bigint")
    return rows.select("key", F.timestamp_micros("fire_us").alias("fire_ts"))


def stream_processing_time_timers(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A notice per key 10 s after each streamed line arrived, for all lines there are."""
    root = job_dir(spark, "stream_processing_time_timers", data_dir)
    stop_after_timers(start_arrival_timers(
        stream_feed(spark, data_dir, "kv_lines", per_feed_folders, max_files_per_trigger), root))
    return arrival_notices(spark, root)


# Checking SQL (DuckDB) of what the job returns, over the raw feeds.

LIVE_EVENT_COUNTS_SQL = "WITH " + PARSED_EVENTS + """,
scanned AS (
  SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
    max(CASE WHEN feed = 'feed_1' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
    max(CASE WHEN feed = 'feed_2' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
  FROM parsed_events),
final AS (SELECT max(ts_ms) FILTER (feed = 'feed_1') AS a, max(ts_ms) FILTER (feed = 'feed_2') AS b FROM parsed_events)
SELECT key, window_end_ms - 5000 AS window_start_ms, window_end_ms, count(*) AS events FROM scanned
WHERE (a IS NULL OR b IS NULL OR least(a, b) - 5000 < window_end_ms)
  AND window_end_ms <= (SELECT least(a, b) - 5000 FROM final WHERE a IS NOT NULL AND b IS NOT NULL)
GROUP BY ALL"""
