"""Two-input operators: a broadcast control feed and a keyed timed gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import Running, prefix_scan

# Level in force before any control row arrives, and the level that alerts.
INITIAL_LEVEL = "LOW"
ALERT_LEVEL = "HIGH"
# A reading alerts only above this temperature.
FIRE_MIN_TEMPERATURE = -100.0


def level_alerts(readings: DataFrame, levels: DataFrame, initial_level: str | None = None,
                 **scan) -> DataFrame:
    """Readings that arrive while the latest control level is exactly ``HIGH``.

    There is no key: each level row applies to every sensor from its
    arrival on. Readings and levels are merged in ``seq`` order and the level
    in force is carried forward with an unkeyed, bucketed prefix scan: the
    control feed is never collected or broadcast whole. ``initial_level`` is
    the level carried in from earlier data (default ``LOW``).
    """
    merged = (readings.select("*", F.lit(None).cast("string").alias("_level"))
              .unionByName(levels.select("seq", F.col("level").alias("_level")),
                           allowMissingColumns=True))
    scanned = prefix_scan(merged, ["seq"], [Running("_current", "last", F.col("_level"))],
                          inclusive=False, **scan)
    current = F.coalesce(F.col("_current"), F.lit(initial_level or INITIAL_LEVEL))
    return (scanned.where(F.col("_level").isNull() & F.col("sensor_id").isNotNull()
                          & (current == ALERT_LEVEL)
                          & (F.col("temperature") > F.lit(FIRE_MIN_TEMPERATURE)))
            .select(*readings.columns))


# Order of gate events at one instant: closes, then opens, then readings.
CLOSE, OPEN, READING = 0, 1, 2
# Stretches of time in which a sensor's gate may be open are told apart this finely.
STRETCHES = 250
# sensors whose stretches may be sent to every executor
MOST_SENSORS = 500_000


def near_commands(readings: DataFrame, commands: DataFrame, initial: DataFrame | None = None,
                  most_sensors: int = MOST_SENSORS) -> DataFrame:
    """``readings`` without most of those that meet a closed gate in ``timed_gate`` or ``gate_openings``.

    A gate is never open for longer than the command that opened it lasts. The
    time of the commands is cut into stretches, and readings in a stretch that no command of
    their sensor reaches are left out before anything is sorted or shuffled. All
    readings stay if commands name more than ``most_sensors`` sensors.
    ``initial`` is that of ``timed_gate``.
    """
    opens = F.unix_micros("arrival_ts")
    spans = commands.select("sensor_id", opens.alias("start"), (opens + F.col("duration_ms") * 1000).alias("end"))
    if initial is not None:
        opened, closed = (F.max(F.when(F.col("is_open") == state, F.col("t_us"))) for state in (True, False))
        spans = spans.union(initial.groupBy("sensor_id").agg(F.min("t_us"), F.when(opened < closed, closed)))
    first, last, sensors = spans.agg(F.min("start"), F.max("start"), F.approx_count_distinct("sensor_id")).first()
    if first is None or sensors > most_sensors:
        return readings
    width = (last - first) // STRETCHES + 1

    def stretch(t_us: Column) -> Column:
        inside = F.least(F.greatest(t_us, F.lit(first)), F.lit(last))
        return F.floor((inside - first) / width).cast("int")

    # without a time, a command comes before all readings; without an end, its gate stays open
    reached = F.sequence(F.when(F.col("start").isNull(), 0).otherwise(stretch(F.col("start"))),
                         F.when(F.col("end").isNull(), STRETCHES).otherwise(stretch(F.col("end"))))
    near = (spans.select("sensor_id", F.explode(reached).alias("stretch"))
            .groupBy("sensor_id").agg(F.collect_set("stretch").alias("_near")))
    return (readings.join(F.broadcast(near), "sensor_id")
            .where(opens.isNull() | F.array_contains("_near", stretch(opens))).select(*readings.columns))


def timed_gate(readings: DataFrame, commands: DataFrame, initial: DataFrame | None = None,
               **scan) -> DataFrame:
    """Readings that arrive while their sensor's gate is open.

    Each command opens its sensor's gate at ``arrival_ts`` and closes it at
    ``arrival_ts + duration_ms``; every close applies, even while a later
    command is running. At one instant, closes come first, then opens, then
    readings. The state at each reading is the latest open or close before
    it, carried with a prefix scan per sensor that is bucketed by time, so a
    hot sensor is split over many tasks.

    ``initial`` (``sensor_id, t_us, rank, seq, is_open`` rows) injects gate
    events carried in from earlier data.
    """
    events = (commands.select("sensor_id", F.unix_micros("arrival_ts").alias("t_us"),
                              F.lit(OPEN).alias("rank"), "seq", F.lit(True).alias("is_open"))
              .unionByName(commands.select(
                  "sensor_id",
                  (F.unix_micros("arrival_ts") + F.col("duration_ms") * 1000).alias("t_us"),
                  F.lit(CLOSE).alias("rank"), "seq", F.lit(False).alias("is_open"))))
    if initial is not None:
        events = events.unionByName(initial)
    rows = readings.select("*", F.unix_micros("arrival_ts").alias("t_us"),
                           F.lit(READING).alias("rank"), F.lit(None).cast("boolean").alias("is_open"))
    merged = rows.unionByName(events, allowMissingColumns=True)
    scanned = prefix_scan(merged, ["t_us", "rank", "seq"],
                          [Running("_gate", "last", F.col("is_open"))], by=["sensor_id"],
                          inclusive=True, **scan)
    return (scanned.where((F.col("rank") == READING) & F.coalesce(F.col("_gate"), F.lit(False)))
            .select(*readings.columns))


def gate_openings(readings: DataFrame, commands: DataFrame, **scan) -> DataFrame:
    """One row per opening of a sensor's gate, under the rules of ``timed_gate``.

    An opening starts with a command that finds the gate closed and ends with
    the next expiry, whichever command set it. ``commands`` counts those that
    arrive while it lasts, ``cut_short`` those of them that would have run on,
    and ``forwarded`` the readings let through. Times are in microseconds.

    Opens and closes alternate along three prefix scans per sensor: two over
    the few commands find the openings, one over the readings assigns them.
    """
    opens = commands.select("sensor_id", F.unix_micros("arrival_ts").alias("t_us"), "seq",
                            (F.unix_micros("arrival_ts") + F.col("duration_ms") * 1000).alias("expiry_us"))
    events = (opens.withColumn("rank", F.lit(OPEN))
              .unionByName(opens.select("sensor_id", F.col("expiry_us").alias("t_us"), "seq", "expiry_us",
                                        F.lit(CLOSE).alias("rank"))))
    order = ["t_us", "rank", "seq"]
    before = prefix_scan(events, order, [Running("_before", "last", F.col("rank"))], by=["sensor_id"],
                         inclusive=False, **scan)
    starts = (F.col("rank") == OPEN) & (F.coalesce("_before", F.lit(CLOSE)) == CLOSE)
    placed = prefix_scan(before, order, [Running("opened_us", "last", F.when(starts, F.col("t_us")))],
                         by=["sensor_id"], reuse_input=True, **scan)
    is_open = F.col("rank") == OPEN
    # Every command in an opening expires at its end or later, so only those expiring right then run their time.
    openings = (placed.groupBy("sensor_id", "opened_us", F.when(is_open, F.col("expiry_us")).alias("own_us"))
                .agg(F.count(F.when(is_open, 1)).alias("n"), F.min(F.when(~is_open, F.col("t_us"))).alias("close_us"))
                .groupBy("sensor_id", "opened_us")
                .agg(F.min("close_us").alias("closed_us"), F.sum("n").alias("commands"),
                     F.min("own_us").alias("_first_own"), F.min_by("n", "own_us").alias("_in_full"))
                .withColumn("cut_short", F.col("commands") - F.when(
                    F.col("_first_own") == F.col("closed_us"), F.col("_in_full")).otherwise(0))
                .drop("_first_own", "_in_full"))

    merged = (readings.select("sensor_id", F.unix_micros("arrival_ts").alias("t_us"), F.lit(READING).alias("rank"), "seq")
              .unionByName(openings.select("sensor_id", F.col("opened_us").alias("t_us"), F.lit(OPEN).alias("rank"),
                                           F.lit(0).cast("bigint").alias("seq"), "opened_us", "closed_us"),
                           allowMissingColumns=True))
    passed = prefix_scan(merged, order, [Running("_opened", "last", F.col("opened_us")),
                                         Running("_closed", "last", F.col("closed_us"))],
                         by=["sensor_id"], reuse_input=True, **scan)
    forwarded = (passed.where((F.col("rank") == READING) & (F.col("t_us") < F.col("_closed")))
                 .groupBy("sensor_id", F.col("_opened").alias("opened_us")).agg(F.count(F.lit(1)).alias("forwarded")))
    return (openings.join(forwarded, ["sensor_id", "opened_us"], "left")
            .select("sensor_id", "opened_us", "closed_us", "commands", "cut_short",
                    F.coalesce("forwarded", F.lit(0)).alias("forwarded")))


def alert_periods(levels: DataFrame, **scan) -> DataFrame:
    """Longest runs of consecutive levels equal to ``HIGH``: ``start_seq, start_ts, end_ts``.

    ``end_ts`` is the arrival of the first level after the run, null while it lasts.
    """
    before = prefix_scan(levels.select("seq", "level", "arrival_ts"), ["seq"],
                         [Running("_before", "last", F.col("level"))], inclusive=False, **scan)
    high = F.col("level") == ALERT_LEVEL
    was_high = F.coalesce(F.col("_before") == ALERT_LEVEL, F.lit(False))
    changes = before.where(high != was_high).select("seq", "arrival_ts", high.alias("_high"))
    placed = prefix_scan(changes, ["seq"], [Running("start_seq", "last", F.when(F.col("_high"), F.col("seq")))],
                         reuse_input=True, **scan)
    return placed.groupBy("start_seq").agg(F.min(F.when(F.col("_high"), F.col("arrival_ts"))).alias("start_ts"),
                                           F.min(F.when(~F.col("_high"), F.col("arrival_ts"))).alias("end_ts"))
