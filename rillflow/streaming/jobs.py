"""Stream jobs: each runs its feed(s) as a file stream to the end of what is available.

Each job takes ``(spark, data_dir)`` and optional ``per_feed_folders`` /
``max_files_per_trigger``, runs with ``availableNow`` from its checkpoint
(so a rerun resumes and never repeats a batch), and returns what the stream
has written, equal to the table job over the same rows for any batch split.
Inputs are delivered in ``seq`` order; copies of a ``seq`` are dropped by
streaming de-duplication, also across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.windows import later_ms, time_window
from rillflow.operators import lateness as L
from rillflow.operators import timers as T
from rillflow.operators.control import level_alerts, near_commands, timed_gate, CLOSE, OPEN
from rillflow.operators.rising import rising_alerts_step
from rillflow.operators.rows import threshold_routes
from rillflow.operators.running import running_count, running_max
from rillflow.operators.validate import (keyed_numeric_readings, parse_events, split_event_lines,
                                         split_readings, valid_readings, valid_temperature)
from rillflow.plans.readings import HOT_SENSOR, latest_state, merge_latest_state
from rillflow.plans.words import tokens
from rillflow.session import job_dir
from rillflow.streaming.runner import BatchStore, ordered_merge, run_batches, stream_feed

CLEAN_READINGS = "seq bigint, sensor_id string, ts timestamp, temperature double, arrival_ts timestamp"
READING_REJECTS = ("seq bigint, sensor_id string, ts_ms bigint, temperature double, "
                   "arrival_ts timestamp, reason string")
EVENTS = "seq bigint, feed string, key string, ts_ms bigint, arrival_ts timestamp"
LINE_REJECTS = "seq bigint, feed string, line string"
ROUTES = "seq bigint, sensor_id string, ts_ms bigint, temperature double, route string"
SENSOR_STATE = ("sensor_id string, last_seq bigint, last_ts_ms bigint, last_temperature double, "
                "max_temperature double, readings bigint")
SENSOR_MAX = "sensor_id string, max_temperature double"
RUNNING_MAX = "seq bigint, sensor_id string, ts_ms bigint, temperature double, max_temperature double"
WORD_COUNTS = "word string, count bigint"
RUNNING_WORDS = "seq bigint, pos int, word string, count bigint"
FIRST_VALUE = "first_seq bigint, first_value string"
PAIRS = "seq bigint, side string, combined string"
PROGRESS = "max_value bigint"
MIN_MAX_WINDOWS = ("sensor_id string, window_start timestamp, window_end timestamp, "
                   "min_temperature double, max_temperature double")
AVG_WINDOWS = ("sensor_id string, window_start timestamp, window_end timestamp, "
               "readings bigint, total double")
FLAGGED = "seq bigint, key string, ts_ms bigint, is_late boolean"
WINDOW_COUNTS = "key string, window_start_ms bigint, window_end_ms bigint, events bigint"
LATE_EVENTS = "seq bigint, key string, ts_ms bigint"
REVISION_STATE = ("key string, window_start_ms bigint, window_end_ms bigint, on_time bigint, "
                  "allowed bigint, first_sent boolean")
REVISIONS = ("key string, window_start_ms bigint, window_end_ms bigint, revision int, "
             "events bigint, is_update boolean")
PENDING_TIMERS = "key string, deadline_ms bigint"
FIRINGS = "key string, deadline_ms bigint, fire_pos bigint"
RISING_STATE = "sensor_id string, last_temp double, pending_us bigint"
ALERTS = "sensor_id string, alert_ts timestamp"
TEXT_ROW = ("seq bigint, sensor_id string, reading_time string, temperature double, "
            "arrival_ts timestamp, level string, _input string")
GATE_ROW = ("seq bigint, sensor_id string, ts_ms bigint, temperature double, arrival_ts timestamp, "
            "duration_ms bigint, _input string")
GATE_EVENTS = "sensor_id string, t_us bigint, rank int, seq bigint, is_open boolean"
FEED_ROW = "seq bigint, feed string, key string, ts_ms bigint, arrival_ts timestamp, _input string"
INPUT_PROGRESS = "_input string, max_seq bigint"


def _setup(spark: SparkSession, job: str, data_dir: str) -> tuple[str, BatchStore]:
    root = job_dir(spark, job, data_dir)
    return root, BatchStore(spark, root)


def _scalar_state(store: BatchStore, name: str, batch_id: int | None):
    row = store.state(name, batch_id, PROGRESS).first()
    return None if row is None else row[0]


def _latest(*values):
    """The largest of the values that are known, or None."""
    known = [v for v in values if v is not None]
    return max(known) if known else None


def _save_scalar(store: BatchStore, name: str, batch_id: int, value) -> None:
    store.save_state(name, batch_id, store.spark.createDataFrame([(value,)], PROGRESS))


# ---------------------------------------------------------------- stateless routing

def stream_ingest_readings(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings ingested from a stream into clean and rejects tables, exactly once."""
    root, store = _setup(spark, "stream_ingest_readings", data_dir)
    source = stream_feed(spark, data_dir, "readings", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        clean, rejects = split_readings(batch)
        store.write("clean", batch_id, clean)
        store.write("rejects", batch_id, rejects)
        batch.unpersist()

    run_batches(source.dropDuplicates(["seq"]), step, f"{root}/checkpoint")
    return store.output_rows("clean", CLEAN_READINGS)


def stream_parse_event_lines(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Event lines parsed from a stream into events and rejected lines, exactly once."""
    root, store = _setup(spark, "stream_parse_event_lines", data_dir)
    source = stream_feed(spark, data_dir, "event_lines", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        events, rejects = split_event_lines(batch)
        store.write("events", batch_id, events)
        store.write("rejects", batch_id, rejects)
        batch.unpersist()

    run_batches(source, step, f"{root}/checkpoint")
    return store.output_rows("events", EVENTS)


def stream_threshold_routes(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Every streamed reading to ``main``, cold ones also to warning routes; one folder per route."""
    root, store = _setup(spark, "stream_threshold_routes", data_dir)
    source = stream_feed(spark, data_dir, "readings", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        routed = threshold_routes(valid_readings(batch)).select(
            "seq", "sensor_id", "ts_ms", "temperature", "route")
        store.write("routes", batch_id, routed, partition_by=["route"])

    run_batches(source.dropDuplicates(["seq"]), step, f"{root}/checkpoint")
    return store.output_rows("routes", ROUTES).select("seq", "route", "sensor_id", "ts_ms", "temperature")


# ---------------------------------------------------------------- keyed running state

def stream_sensor_latest_state(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor latest reading, maximum and count, merged into the state table each batch."""
    root, store = _setup(spark, "stream_sensor_latest_state", data_dir)
    source = stream_feed(spark, data_dir, "readings", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        before = store.state("sensors", batch_id, SENSOR_STATE)
        store.save_state("sensors", batch_id, merge_latest_state(before, latest_state(valid_readings(batch))))

    run_batches(source.dropDuplicates(["seq"]), step, f"{root}/checkpoint")
    return store.state("sensors", None, SENSOR_STATE)


def stream_running_max(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each streamed reading with its sensor's highest temperature so far."""
    root, store = _setup(spark, "stream_running_max", data_dir)
    source = stream_feed(spark, data_dir, "readings", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        valid = valid_readings(batch).select("seq", "sensor_id", "ts_ms", "temperature").persist()
        before = store.state("max", batch_id, SENSOR_MAX).withColumnRenamed("max_temperature", "_before")
        rows = (running_max(valid).join(before, "sensor_id", "left")
                .withColumn("max_temperature", F.greatest("max_temperature", "_before")).drop("_before"))
        store.write("rows", batch_id, rows.select("seq", "sensor_id", "ts_ms", "temperature", "max_temperature"))
        after = (before.select("sensor_id", F.col("_before").alias("m"))
                 .unionByName(valid.select("sensor_id", F.col("temperature").alias("m")))
                 .groupBy("sensor_id").agg(F.max("m").alias("max_temperature")))
        store.save_state("max", batch_id, after)
        valid.unpersist()

    run_batches(source.dropDuplicates(["seq"]), step, f"{root}/checkpoint")
    return store.output_rows("rows", RUNNING_MAX)


def stream_word_count(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts over a text stream, the result table updated after every batch."""
    root, store = _setup(spark, "stream_word_count", data_dir)
    source = stream_feed(spark, data_dir, "text_lines", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        counts = tokens(batch.select("seq", "line")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        before = store.state("counts", batch_id, WORD_COUNTS)
        store.save_state("counts", batch_id, before.unionByName(counts)
                         .groupBy("word").agg(F.sum("count").alias("count")))

    run_batches(source, step, f"{root}/checkpoint")
    return store.state("counts", None, WORD_COUNTS)


def stream_running_word_count(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each streamed token with its word's running count, counts kept across batches."""
    root, store = _setup(spark, "stream_running_word_count", data_dir)
    source = stream_feed(spark, data_dir, "text_lines", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        toks = tokens(batch.select("seq", "line")).persist()
        before = store.state("counts", batch_id, WORD_COUNTS).withColumnRenamed("count", "_before")
        rows = (running_count(toks).join(before, "word", "left")
                .select("seq", "pos", "word", (F.col("count") + F.coalesce("_before", F.lit(0))).alias("count")))
        store.write("tokens", batch_id, rows)
        counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        store.save_state("counts", batch_id, before.withColumnRenamed("_before", "count").unionByName(counts)
                         .groupBy("word").agg(F.sum("count").alias("count")))
        toks.unpersist()

    run_batches(source, step, f"{root}/checkpoint")
    return store.output_rows("tokens", RUNNING_WORDS)


def stream_pair_with_first_value(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The first streamed payload, kept for ever, concatenated with every later payload."""
    root, store = _setup(spark, "stream_pair_with_first_value", data_dir)
    source = stream_feed(spark, data_dir, "keyed_pairs", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("value").isNotNull())
        first = store.state("first", batch_id, FIRST_VALUE)
        if first.first() is None:
            first = rows.agg(F.min("seq").alias("first_seq"), F.min_by("value", "seq").alias("first_value"))
        # one row: the first payload, read once per batch
        first_seq, first_value = first.first()
        if first_seq is None:
            return
        store.write("pairs", batch_id, rows.where(F.col("seq") > F.lit(first_seq)).select(
            "seq", "side", F.concat(F.lit(first_value), F.col("value")).alias("combined")))
        store.save_state("first", batch_id, spark.createDataFrame([(first_seq, first_value)], FIRST_VALUE))

    run_batches(source, step, f"{root}/checkpoint")
    return store.output_rows("pairs", PAIRS)


# ---------------------------------------------------------------- arrival-time windows

def _arrival_windows(spark: SparkSession, data_dir: str, job: str, hot_only: bool,
                     per_feed_folders: bool, max_files_per_trigger: int | None) -> DataFrame:
    """Shared 5 s arrival-window stream: per-window partials carried until arrival time passes the end."""
    root, store = _setup(spark, job, data_dir)
    source = stream_feed(spark, data_dir, "readings_text", per_feed_folders, max_files_per_trigger)
    schema = MIN_MAX_WINDOWS if hot_only else AVG_WINDOWS
    keys = ["sensor_id", "window_start", "window_end"]

    def partials(rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy("sensor_id", time_window(F.col("arrival_ts")).alias("w"))
        if hot_only:
            agg = grouped.agg(F.min("temperature").alias("min_temperature"),
                              F.max("temperature").alias("max_temperature"))
        else:
            agg = grouped.agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("total"))
        return agg.select("sensor_id", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *[c for c in agg.columns if c not in ("sensor_id", "w")])

    def merge(df: DataFrame) -> DataFrame:
        if hot_only:
            return df.groupBy(*keys).agg(F.min("min_temperature").alias("min_temperature"),
                                         F.max("max_temperature").alias("max_temperature"))
        return df.groupBy(*keys).agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = keyed_numeric_readings(batch)
        if hot_only:
            rows = rows.where(F.col("sensor_id") == HOT_SENSOR)
        progress = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        before_progress = _scalar_state(store, "progress", batch_id)
        now = _latest(progress, before_progress)
        windows = merge(store.state("open", batch_id, schema).unionByName(partials(rows))).persist()
        closed = F.unix_micros("window_end") <= F.lit(now) if now is not None else F.lit(False)
        store.write("windows", batch_id, windows.where(closed))
        store.save_state("open", batch_id, windows.where(~closed))
        _save_scalar(store, "progress", batch_id, now)
        windows.unpersist()
        batch.unpersist()

    run_batches(source.dropDuplicates(["seq"]), step, f"{root}/checkpoint")
    store.write_final("windows", store.state("open", None, schema))
    return store.output_rows("windows", schema, with_final=True)


def stream_hot_sensor_window_min_max(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """sensor_1's per-window min and max, each window appended once when arrival time passes its end."""
    return _arrival_windows(spark, data_dir, "stream_hot_sensor_window_min_max", True,
                            per_feed_folders, max_files_per_trigger)


def stream_window_avg(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor 5 s arrival-window averages, each window appended once when it closes."""
    windows = _arrival_windows(spark, data_dir, "stream_window_avg", False,
                               per_feed_folders, max_files_per_trigger)
    return windows.select("sensor_id", "window_start", "window_end", "readings",
                          (F.col("total") / F.col("readings")).alias("avg_temperature"))


# ---------------------------------------------------------------- global watermark streams

def _events_stream(spark, data_dir, per_feed_folders, max_files_per_trigger):
    return stream_feed(spark, data_dir, "event_lines", per_feed_folders, max_files_per_trigger)


def _carried_max(store: BatchStore, batch_id: int, events: DataFrame):
    """M before this batch, and M after it."""
    before = _scalar_state(store, "max_ts", batch_id)
    return before, _latest(before, events.agg(F.max("ts_ms")).first()[0])


def stream_flag_late_rows(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed events flagged late against the no-delay global watermark; late ones also to a side table."""
    root, store = _setup(spark, "stream_flag_late_rows", data_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        events = parse_events(batch).persist()
        before, after = _carried_max(store, batch_id, events)
        flagged = L.flag_late(events, initial_max=before).select("seq", "key", "ts_ms", "is_late").persist()
        store.write("flagged", batch_id, flagged)
        store.write("late", batch_id, flagged.where("is_late").select("seq", "key", "ts_ms"))
        _save_scalar(store, "max_ts", batch_id, after)
        flagged.unpersist()
        events.unpersist()

    run_batches(_events_stream(spark, data_dir, per_feed_folders, max_files_per_trigger), step,
                f"{root}/checkpoint")
    return store.output_rows("flagged", FLAGGED)


def _closing_windows(spark, data_dir, job, delay_ms, write_late, per_feed_folders, max_files_per_trigger):
    """Counts per key and window of on-time events, each window emitted once it can no longer change."""
    root, store = _setup(spark, job, data_dir)
    keys = ["key", "window_start_ms", "window_end_ms"]

    def step(batch: DataFrame, batch_id: int) -> None:
        events = parse_events(batch).persist()
        before, after = _carried_max(store, batch_id, events)
        classified = L.classify_lateness(events, delay_ms, 0, 5000, initial_max=before).persist()
        if write_late:
            store.write("late", batch_id, classified.where(F.col("lateness_class") != L.ON_TIME)
                        .select("seq", "key", "ts_ms"))
        counts = L.count_windows(classified.where(F.col("lateness_class") == L.ON_TIME))
        merged = (store.state("open", batch_id, WINDOW_COUNTS).unionByName(counts)
                  .groupBy(*keys).agg(F.sum("events").alias("events"))).persist()
        final = L.closed_by(after, delay_ms)
        store.write("windows", batch_id, merged.where(final))
        store.save_state("open", batch_id, merged.where(~final))
        _save_scalar(store, "max_ts", batch_id, after)
        for df in (merged, classified, events):
            df.unpersist()

    run_batches(_events_stream(spark, data_dir, per_feed_folders, max_files_per_trigger), step,
                f"{root}/checkpoint")
    store.write_final("windows", store.state("open", None, WINDOW_COUNTS))
    return store.output_rows("windows", WINDOW_COUNTS, with_final=True)


def stream_window_count_drop_late(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed event counts per key and 5 s window, events of closed windows dropped (delay 5 s)."""
    return _closing_windows(spark, data_dir, "stream_window_count_drop_late", 5000, False,
                            per_feed_folders, max_files_per_trigger)


def stream_redirect_late(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed on-time counts per key and 5 s window (no delay); late events to their own table."""
    return _closing_windows(spark, data_dir, "stream_redirect_late", 0, True,
                            per_feed_folders, max_files_per_trigger)


def stream_window_revisions(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed first counts and late revisions per 5 s window (delay 5 s, lateness 5 s).

    Per window the state keeps the on-time count, the allowed events so far
    and whether revision 1 was sent; it is cleared once the watermark passes
    the end of the allowed lateness.
    """
    root, store = _setup(spark, "stream_window_revisions", data_dir)
    keys = ["key", "window_start_ms", "window_end_ms"]
    delay = lateness = 5000

    def step(batch: DataFrame, batch_id: int) -> None:
        events = parse_events(batch).persist()
        before, after = _carried_max(store, batch_id, events)
        classified = L.classify_lateness(events, delay, lateness, 5000, initial_max=before).persist()
        on_time = (classified.where(F.col("lateness_class") == L.ON_TIME).groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("on_time")))
        allowed = classified.where(F.col("lateness_class") == L.ALLOWED)
        state = (store.state("windows", batch_id, REVISION_STATE)
                 .unionByName(on_time.select(*keys, "on_time", F.lit(0).cast("bigint").alias("allowed"),
                                             F.lit(False).alias("first_sent")))
                 .groupBy(*keys).agg(F.sum("on_time").alias("on_time"), F.sum("allowed").alias("allowed"),
                                     F.max("first_sent").alias("first_sent"))).persist()
        ranked = (running_count(allowed, by=keys, order=["seq"], out="rank")
                  .join(state, keys, "left"))
        has_on_time = F.coalesce(F.col("on_time"), F.lit(0)) > 0
        revisions = ranked.select(
            *keys,
            (F.col("rank") + F.coalesce("allowed", F.lit(0)) + F.when(has_on_time, 1).otherwise(0))
            .cast("int").alias("revision"),
            (F.col("rank") + F.coalesce("allowed", F.lit(0)) + F.coalesce("on_time", F.lit(0))).alias("events"))
        closed = L.closed_by(after, delay)
        firsts = state.where((F.col("on_time") > 0) & ~F.col("first_sent") & closed).select(
            *keys, F.lit(1).alias("revision"), F.col("on_time").alias("events"))
        store.write("revisions", batch_id, firsts.unionByName(revisions)
                    .withColumn("is_update", F.col("revision") > 1))
        added = allowed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        expired = L.closed_by(after, delay, lateness)
        new_state = (state.join(added, keys, "full")
                     .select(*keys, F.coalesce("on_time", F.lit(0)).alias("on_time"),
                             (F.coalesce("allowed", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("allowed"),
                             (F.coalesce("first_sent", F.lit(False)) | ((F.coalesce("on_time", F.lit(0)) > 0) & closed))
                             .alias("first_sent"))
                     .where(~expired))
        store.save_state("windows", batch_id, new_state)
        _save_scalar(store, "max_ts", batch_id, after)
        for df in (state, classified, events):
            df.unpersist()

    run_batches(_events_stream(spark, data_dir, per_feed_folders, max_files_per_trigger), step,
                f"{root}/checkpoint")
    leftover = store.state("windows", None, REVISION_STATE)
    store.write_final("revisions", leftover.where((F.col("on_time") > 0) & ~F.col("first_sent")).select(
        *keys, F.lit(1).alias("revision"), F.col("on_time").alias("events"), F.lit(False).alias("is_update")))
    return store.output_rows("revisions", REVISIONS, with_final=True)


# ---------------------------------------------------------------- timers and alerts

def stream_event_timers(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-key event-time timers 10 s after each streamed event, under an ascending watermark.

    Within a batch a timer for deadline ``D`` fires at the first arrival
    whose event time exceeds ``D`` (or at once if the carried ``M`` already
    does); timers that do not fire stay pending in state. Each firing is
    stored with its position, and firings are numbered per key and deadline
    when read.
    """
    root, store = _setup(spark, "stream_event_timers", data_dir)
    delay = 10000

    def step(batch: DataFrame, batch_id: int) -> None:
        events = parse_events(batch).select("key", "seq", "ts_ms").persist()
        before, after = _carried_max(store, batch_id, events)
        pending = store.state("pending", batch_id, PENDING_TIMERS)
        timers = (events.select("key", "seq", later_ms(F.col("ts_ms"), delay).alias("deadline_ms"))
                  .unionByName(pending.select("key", F.lit(None).cast("bigint").alias("seq"), "deadline_ms")))
        fire_at = T.first_arrival_after(events, timers.select(F.col("deadline_ms").alias("v")))
        joined = timers.join(fire_at, timers["deadline_ms"] == fire_at["v"], "left")
        already = F.lit(before).isNotNull() & (F.lit(before) > F.col("deadline_ms"))
        # a pending timer (null seq) always waits for the shared firing
        shared = ~already & (F.col("seq").isNull() | F.col("first_after").isNull()
                             | (F.col("seq") <= F.col("first_after")))
        joined = joined.withColumn("_shared", shared).persist()
        grouped = joined.groupBy("key", "deadline_ms").agg(
            F.max(F.col("_shared").cast("int")).alias("shared"), F.min("first_after").alias("fire_seq")).persist()
        shared_fire = grouped.where((F.col("shared") == 1) & F.col("fire_seq").isNotNull()).select(
            "key", "deadline_ms", F.col("fire_seq").alias("fire_pos"))
        solo_fire = joined.where(~F.col("_shared")).select("key", "deadline_ms", F.col("seq").alias("fire_pos"))
        store.write("firings", batch_id, shared_fire.unionByName(solo_fire))
        store.save_state("pending", batch_id, grouped.where(
            (F.col("shared") == 1) & F.col("fire_seq").isNull()).select("key", "deadline_ms"))
        _save_scalar(store, "max_ts", batch_id, after)
        grouped.unpersist()
        joined.unpersist()
        events.unpersist()

    run_batches(_events_stream(spark, data_dir, per_feed_folders, max_files_per_trigger), step,
                f"{root}/checkpoint")
    store.write_final("firings", store.state("pending", None, PENDING_TIMERS)
                      .select("key", "deadline_ms", F.lit(None).cast("bigint").alias("fire_pos")))
    firings = store.output("firings", FIRINGS, with_final=True)
    order = Window.partitionBy("key", "deadline_ms").orderBy(
        F.col("batch").asc_nulls_last(), F.col("fire_pos").asc_nulls_last())
    return firings.select("key", "deadline_ms", F.row_number().over(order).cast("int").alias("firing"))


def stream_rising_alerts(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Rising-temperature alerts on a stream; last value and deadline per sensor carried in state."""
    root, store = _setup(spark, "stream_rising_alerts", data_dir)
    source = stream_feed(spark, data_dir, "readings", per_feed_folders, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("sensor_id").isNotNull() & valid_temperature(F.col("temperature"))).select(
            "sensor_id", "seq", "temperature", "arrival_ts").persist()
        carried = store.state("sensors", batch_id, RISING_STATE)
        alerts, state = rising_alerts_step(rows, carried)
        store.write("alerts", batch_id, alerts)
        store.save_state("sensors", batch_id, state)
        rows.unpersist()

    run_batches(source.dropDuplicates(["seq"]), step, f"{root}/checkpoint")
    store.write_final("alerts", store.state("sensors", None, RISING_STATE)
                      .where(F.col("pending_us").isNotNull())
                      .select("sensor_id", F.timestamp_micros("pending_us").alias("alert_ts")))
    return store.output_rows("alerts", ALERTS, with_final=True).dropDuplicates(["sensor_id", "alert_ts"])


# ---------------------------------------------------------------- two ordered inputs

def _two_inputs(spark, store: BatchStore, root: str, source: DataFrame, inputs: tuple[str, str],
                row_schema: str, process) -> None:
    """Merge two tagged inputs in seq order, hold rows until both have passed them, then ``process``."""

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = store.stored("batch", batch_id, batch)
        progress = {r["_input"]: r["max_seq"] for r in
                    store.state("progress", batch_id, INPUT_PROGRESS).collect()}
        held = store.state("held", batch_id, row_schema)
        released, still_held, progress = ordered_merge(batch, held, progress, inputs)
        process(released, batch_id, False)
        store.save_state("held", batch_id, still_held)
        store.save_state("progress", batch_id, spark.createDataFrame(
            [(k, v) for k, v in progress.items()], INPUT_PROGRESS))

    run_batches(source, step, f"{root}/checkpoint")
    # end of input: release everything still held, against the latest state
    process(store.state("held", None, row_schema), None, True)


def stream_fire_alerts(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Fire alerts over streamed readings and a streamed smoke level applied to every sensor."""
    root, store = _setup(spark, "stream_fire_alerts", data_dir)
    readings = stream_feed(spark, data_dir, "readings_text", per_feed_folders, max_files_per_trigger) \
        .withColumn("level", F.lit(None).cast("string")).withColumn("_input", F.lit("readings"))
    levels = stream_feed(spark, data_dir, "smoke_levels", per_feed_folders, max_files_per_trigger) \
        .withColumn("_input", F.lit("levels"))
    source = readings.unionByName(levels, allowMissingColumns=True).dropDuplicates(["seq"]) \
        .select(*[f.split(" ")[0] for f in TEXT_ROW.split(", ")])

    def process(rows: DataFrame, batch_id: int | None, final: bool) -> None:
        rows = rows.persist()
        level = store.state("level", batch_id, "level string").first()
        level = None if level is None else level[0]
        reads = keyed_numeric_readings(rows.where(F.col("_input") == "readings")).select(
            "seq", "sensor_id", "reading_time", "temperature")
        lv = rows.where((F.col("_input") == "levels") & F.col("level").isNotNull()).select("seq", "level")
        alerts = level_alerts(reads, lv, initial_level=level)
        if final:
            store.write_final("alerts", alerts)
        else:
            store.write("alerts", batch_id, alerts)
            latest = lv.agg(F.max_by("level", "seq")).first()[0]
            store.save_state("level", batch_id, spark.createDataFrame(
                [(latest if latest is not None else level,)], "level string"))
        rows.unpersist()

    _two_inputs(spark, store, root, source, ("readings", "levels"), TEXT_ROW, process)
    return store.output_rows("alerts", "seq bigint, sensor_id string, reading_time string, temperature double",
                             with_final=True)


def _gated_stream(spark: SparkSession, data_dir: str, job: str, emit, finish,
                  per_feed_folders: bool, max_files_per_trigger: int | None) -> BatchStore:
    """Readings and switch commands merged in seq order; ``emit`` gets each batch's passing readings.

    State per sensor: the gate event in force and the closes still to come;
    they are injected ahead of each batch's readings and commands.
    ``emit(store, passed, batch_id, now, final)`` writes what the job returns.
    """
    root, store = _setup(spark, job, data_dir)
    readings = stream_feed(spark, data_dir, "readings", per_feed_folders, max_files_per_trigger) \
        .withColumn("_input", F.lit("readings"))
    commands = stream_feed(spark, data_dir, "switch_commands", per_feed_folders, max_files_per_trigger) \
        .withColumn("_input", F.lit("commands"))
    source = readings.unionByName(commands, allowMissingColumns=True).dropDuplicates(["seq"]) \
        .select(*[f.split(" ")[0] for f in GATE_ROW.split(", ")])
    out_cols = ["seq", "sensor_id", "ts_ms", "temperature", "arrival_ts"]

    def process(rows: DataFrame, batch_id: int | None, final: bool) -> None:
        rows = rows.where(F.col("sensor_id").isNotNull())
        carried = store.state("gate", batch_id, GATE_EVENTS)
        cmds = rows.where((F.col("_input") == "commands") & (F.col("duration_ms") > 0)).select(
            "seq", "sensor_id", "duration_ms", "arrival_ts")
        reads = near_commands(rows.where(F.col("_input") == "readings").select(*out_cols), cmds, carried)
        passed = timed_gate(reads, cmds, initial=carried).select(*out_cols)
        now = rows.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        emit(store, passed, batch_id, now, final)
        if final:
            return
        events = carried.unionByName(
            cmds.select("sensor_id", F.unix_micros("arrival_ts").alias("t_us"), F.lit(OPEN).alias("rank"),
                        "seq", F.lit(True).alias("is_open"))).unionByName(
            cmds.select("sensor_id", (F.unix_micros("arrival_ts") + F.col("duration_ms") * 1000).alias("t_us"),
                        F.lit(CLOSE).alias("rank"), "seq", F.lit(False).alias("is_open")))
        if now is not None:
            # keep the latest event at or before now (the gate in force) and every later close
            latest = Window.partitionBy("sensor_id").orderBy(
                F.col("t_us").desc(), F.col("rank").desc(), F.col("seq").desc())
            past = events.where(F.col("t_us") <= now).withColumn("_r", F.row_number().over(latest)) \
                .where(F.col("_r") == 1).drop("_r")
            events = past.unionByName(events.where(F.col("t_us") > now))
        store.save_state("gate", batch_id, events)

    _two_inputs(spark, store, root, source, ("readings", "commands"), GATE_ROW, process)
    finish(store)
    return store


def stream_timed_gate(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed readings forwarded while their sensor's switch gate is open."""
    def emit(store, passed, batch_id, now, final):
        if final:
            store.write_final("passed", passed)
        else:
            store.write("passed", batch_id, passed)

    store = _gated_stream(spark, data_dir, "stream_timed_gate", emit, lambda store: None,
                          per_feed_folders, max_files_per_trigger)
    return store.output_rows("passed", "seq bigint, sensor_id string, ts_ms bigint, temperature double, "
                             "arrival_ts timestamp", with_final=True)


def stream_gated_window_avg(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor 5 s arrival-window averages of gated readings, each window appended once it closes.

    Passing readings with a numeric temperature are folded into per-window
    (count, sum) partials kept in state; a window is written once arrival
    time reaches its end, and the rest at the end of input.
    """
    keys = ["sensor_id", "window_start", "window_end"]

    def emit(store, passed, batch_id, now, final):
        valid = passed.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
        partial = (valid.groupBy("sensor_id", time_window(F.col("arrival_ts")).alias("w"))
                   .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("total"))
                   .select("sensor_id", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "readings", "total"))
        windows = (store.state("open", batch_id, AVG_WINDOWS).unionByName(partial)
                   .groupBy(*keys).agg(F.sum("readings").alias("readings"), F.sum("total").alias("total")))
        if final:
            store.write_final("windows", windows)
            return
        windows = windows.persist()
        progress = _latest(now, _scalar_state(store, "progress", batch_id))
        closed = F.unix_micros("window_end") <= F.lit(progress) if progress is not None else F.lit(False)
        store.write("windows", batch_id, windows.where(closed))
        store.save_state("open", batch_id, windows.where(~closed))
        _save_scalar(store, "progress", batch_id, progress)
        windows.unpersist()

    store = _gated_stream(spark, data_dir, "stream_gated_window_avg", emit, lambda store: None,
                          per_feed_folders, max_files_per_trigger)
    return (store.output_rows("windows", AVG_WINDOWS, with_final=True)
            .select(*keys, "readings", (F.col("total") / F.col("readings")).alias("avg_temperature")))


def stream_two_feed_watermark(spark: SparkSession, data_dir: str, per_feed_folders: bool = False,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Two streamed event feeds, each event with the least of the feeds' own watermarks."""
    root, store = _setup(spark, "stream_two_feed_watermark", data_dir)
    feeds = ("feed_1", "feed_2")
    parts = []
    for feed in feeds:
        lines = _events_stream(spark, data_dir, per_feed_folders, max_files_per_trigger).where(
            F.col("feed") == feed)
        parts.append(split_event_lines(lines)[0].withColumn("_input", F.col("feed")))
    source = parts[0].unionByName(parts[1])

    def process(rows: DataFrame, batch_id: int | None, final: bool) -> None:
        rows = rows.persist()
        maxima = {r["_input"]: r["max_seq"] for r in store.state("maxima", batch_id, INPUT_PROGRESS).collect()}
        marked = L.with_feed_watermark(rows.drop("_input"), feeds, initial=maxima).select(
            "seq", "feed", "key", "ts_ms", "watermark_ms")
        if final:
            store.write_final("events", marked)
            rows.unpersist()
            return
        store.write("events", batch_id, marked)
        here = {r["feed"]: r["m"] for r in rows.groupBy("feed").agg(F.max("ts_ms").alias("m")).collect()}
        for feed, m in here.items():
            maxima[feed] = m if maxima.get(feed) is None else max(m, maxima[feed])
        store.save_state("maxima", batch_id, spark.createDataFrame(list(maxima.items()), INPUT_PROGRESS))
        rows.unpersist()

    _two_inputs(spark, store, root, source, feeds, FEED_ROW, process)
    return store.output_rows("events", "seq bigint, feed string, key string, ts_ms bigint, watermark_ms bigint",
                             with_final=True)
