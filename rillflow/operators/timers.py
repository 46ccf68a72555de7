"""Per-key timers: event-time notices and processing-time notices.

Event-time timers fire under an ascending global watermark. A timer set by
an event at ``seq = s`` for deadline ``D`` fires at the first arrival where
the largest event time seen so far exceeds ``D``. Because that running
maximum never decreases, the first such arrival is the same for every timer
with deadline ``D``: ``g(D)``, the smallest ``seq`` of any event with time
``> D``. So a timer set at ``s <= g(D)`` fires at ``g(D)`` (shared by all
events of the key that set ``D`` before then), while one set after ``g(D)``
fires at once, on its own. No per-event state machine is needed: ``g`` is a
suffix minimum over event times, and firings are counted per key and deadline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.windows import add_ms, later_ms
from rillflow.operators.scan import Running, prefix_scan


def first_arrival_after(events: DataFrame, points: DataFrame, **scan) -> DataFrame:
    """For each distinct value ``v`` of ``points.v``: the smallest ``seq`` of an event with ``ts_ms > v``.

    Event times and query points are grouped into one table of distinct
    values, and a descending suffix minimum runs over it; that table is at
    most the number of distinct times, and the scan is bucketed.
    """
    values = (events.select(F.col("ts_ms").alias("v"), "seq")
              .unionByName(points.select("v", F.lit(None).cast("bigint").alias("seq")))
              .groupBy("v").agg(F.min("seq").alias("min_seq"))
              .withColumn("neg_v", F.bitwise_not("v")))
    scanned = prefix_scan(values, ["neg_v"], [Running("first_after", "min", F.col("min_seq"))],
                          inclusive=False, **scan)
    return scanned.select("v", "first_after")


def event_time_timers(events: DataFrame, delay_ms: int = 10000, **scan) -> DataFrame:
    """Firings of per-key timers set at ``ts_ms + delay`` by each event.

    Returns ``key, deadline_ms, firing``: one row per firing, numbered from 1
    for each key and deadline. Timers still pending at the end of input fire
    then, once per key and deadline. A deadline that does not fit 64 bits is the
    last one that does.
    """
    timers = events.select("key", "seq", later_ms(F.col("ts_ms"), delay_ms).alias("deadline_ms"))
    fire_at = first_arrival_after(events, timers.select(F.col("deadline_ms").alias("v")), **scan)
    joined = timers.join(fire_at, timers["deadline_ms"] == fire_at["v"], "left")
    shared = F.col("first_after").isNull() | (F.col("seq") <= F.col("first_after"))
    per_timer = (joined.groupBy("key", "deadline_ms")
                 .agg((F.max(shared.cast("int")) + F.sum((~shared).cast("int"))).alias("n")))
    return (per_timer.select("key", "deadline_ms", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("firing"))
            .withColumn("firing", F.col("firing").cast("int")))


def processing_time_timers(values: DataFrame, delay_ms: int = 10000) -> DataFrame:
    """One notice per key and distinct time ``arrival_ts + delay``; equal timers fire once."""
    return (values.select("key", add_ms(F.col("arrival_ts"), delay_ms).alias("fire_ts"))
            .dropDuplicates(["key", "fire_ts"]))
