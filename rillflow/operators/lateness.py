"""Global watermarks, lateness classes and late-data routing on keyed events.

The watermark is global, not per key: for an event, ``M`` is the largest
event time among all events that arrived before it (smaller ``seq``). With a
disorder bound ``d`` the event sees the watermark ``M - d - 1 ms``. A window
``[start, end)`` closes once ``M - d >= end``; rows of a closed window are late.

Every function takes ``initial_max``: the ``M`` carried in from earlier data,
so a stream can apply the same rules batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.windows import FIRST_MS, earlier_ms, later_ms, window_end_ms, window_start_ms
from rillflow.operators.scan import Running, prefix_scan

ON_TIME, ALLOWED, DROPPED = "on_time", "allowed", "dropped"


def _carry(column: Column, initial) -> Column:
    return column if initial is None else F.greatest(column, F.lit(initial))


def with_max_before(events: DataFrame, value: str = "ts_ms", out: str = "max_before",
                    initial_max: int | None = None, **scan) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of smaller ``seq`` (all keys)."""
    scanned = prefix_scan(events, ["seq"], [Running(out, "max", F.col(value))],
                          inclusive=False, **scan)
    return scanned.withColumn(out, _carry(F.col(out), initial_max))


def with_watermark_ms(events: DataFrame, delay_ms: int, initial_max: int | None = None,
                      **scan) -> DataFrame:
    """Add ``watermark_ms = M - delay - 1``, null for the very first event."""
    return (with_max_before(events, initial_max=initial_max, **scan)
            .withColumn("watermark_ms", earlier_ms(F.col("max_before"), delay_ms + 1)))


def with_feed_watermark(events: DataFrame, feeds=("feed_1", "feed_2"),
                        initial: dict | None = None, delay_ms: int = 0, **scan) -> DataFrame:
    """Merged watermark of several feeds: the least of each feed's own ``M``, minus the delay and 1 ms.

    Null while any feed has had no earlier event. ``initial`` maps a feed to
    the ``M`` carried in from earlier data.
    """
    initial = initial or {}
    aggs = [Running(f"_m{i}", "max", F.when(F.col("feed") == f, F.col("ts_ms")))
            for i, f in enumerate(feeds)]
    scanned = prefix_scan(events, ["seq"], aggs, inclusive=False, **scan)
    maxes = [_carry(F.col(f"_m{i}"), initial.get(f)) for i, f in enumerate(feeds)]
    any_missing = F.lit(False)
    for m in maxes:
        any_missing = any_missing | m.isNull()
    watermark = F.when(~any_missing, earlier_ms(F.least(*maxes), delay_ms + 1))
    return scanned.select(*events.columns, watermark.alias("watermark_ms"))


def closed_by(max_ts: int | None, delay_ms: int, lateness_ms: int = 0) -> Column:
    """Whether a window is closed, and its allowed lateness over, once the largest event time is ``max_ts``."""
    if max_ts is None:
        return F.lit(False)
    mark = F.lit(max(max_ts - delay_ms, FIRST_MS))
    return F.coalesce(later_ms(F.col("window_end_ms"), lateness_ms) <= mark, F.lit(False))


def lateness_class(max_before: Column, end_ms: Column, delay_ms: int, lateness_ms: int) -> Column:
    """``on_time`` while the window is open, ``allowed`` within the allowed lateness, else ``dropped``.

    A window without an end, as it does not fit 64 bits, never closes.
    """
    mark = earlier_ms(max_before, delay_ms)
    return (F.when(max_before.isNull() | end_ms.isNull() | (mark < end_ms), ON_TIME)
            .when(mark < later_ms(end_ms, lateness_ms), ALLOWED)
            .otherwise(DROPPED))


def classify_lateness(events: DataFrame, delay_ms: int, lateness_ms: int = 0,
                      size_ms: int = 5000, initial_max: int | None = None, **scan) -> DataFrame:
    """Add window bounds and ``lateness_class`` to each event."""
    return (with_max_before(events, initial_max=initial_max, **scan)
            .withColumn("window_start_ms", window_start_ms(F.col("ts_ms"), size_ms))
            .withColumn("window_end_ms", window_end_ms(F.col("ts_ms"), size_ms))
            .withColumn("lateness_class", lateness_class(
                F.col("max_before"), F.col("window_end_ms"), delay_ms, lateness_ms)))


def flag_late(events: DataFrame, delay_ms: int = 0, initial_max: int | None = None,
              **scan) -> DataFrame:
    """Add ``is_late``: the event time is below the watermark ``M - delay - 1``."""
    return (with_max_before(events, initial_max=initial_max, **scan)
            .withColumn("is_late", F.coalesce(
                F.col("ts_ms") < earlier_ms(F.col("max_before"), delay_ms + 1), F.lit(False))))


def count_windows(events: DataFrame, keys=("key",)) -> DataFrame:
    """Events per key and window, from classified events (partial aggregation first)."""
    return (events.groupBy(*keys, "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("events")))


def window_revisions(classified: DataFrame, **scan) -> DataFrame:
    """Firings of each window under allowed lateness.

    Revision 1 counts the on-time events (or, if there are none, is the first
    allowed event); each allowed event, in arrival order, adds a revision with
    the cumulative count. Dropped events never fire.
    """
    keys = ["key", "window_start_ms", "window_end_ms"]
    on_time = (classified.where(F.col("lateness_class") == ON_TIME)
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("on_time")))
    allowed = prefix_scan(classified.where(F.col("lateness_class") == ALLOWED),
                          ["seq"], [Running("rank", "sum", F.lit(1))], by=keys, **scan)
    first = on_time.select(*keys, F.lit(1).alias("revision"), F.col("on_time").alias("events"))
    later = (allowed.join(on_time, on=keys, how="left")
             .select(*keys,
                     (F.col("rank") + F.when(F.col("on_time").isNotNull(), 1).otherwise(0))
                     .cast("int").alias("revision"),
                     (F.col("rank") + F.coalesce(F.col("on_time"), F.lit(0))).alias("events")))
    return (first.unionByName(later)
            .select(*keys, F.col("revision").cast("int").alias("revision"),
                    F.col("events").cast("bigint").alias("events"),
                    (F.col("revision") > 1).alias("is_update")))


def latest_revision(revisions: DataFrame) -> DataFrame:
    """Merge firings into one row per window: the latest count and the number of firings."""
    return (revisions.groupBy("key", "window_start_ms", "window_end_ms")
            .agg(F.max_by("events", "revision").alias("events"),
                 F.max("revision").cast("int").alias("revisions")))
