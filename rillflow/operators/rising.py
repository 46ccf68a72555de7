"""Rising-temperature alerts: a rise that is not followed by a fall for one second.

Per sensor, in arrival order, with time ``t = arrival_ts``:

* before a reading at ``t``, a pending deadline ``<= t`` fires (an alert);
* a first reading or a fall clears the pending deadline;
* a strict rise with nothing pending sets a deadline at ``t + 1 s``;
* an equal value changes nothing; deadlines still pending at the end fire.

Each deadline depends on the previous one, so no fixed window frame
expresses it. The readings are sorted once, by sensor and arrival, into
slices of nearly equal size, so a hot sensor is spread over tasks, and each
slice is walked with constant memory. Only the first sensor of a slice may go
on from the slice before. Its state is known again at the first fall, and at the
first reading a second or more after the last rise (a deadline fires within
a second of the rise that set it). The few readings until then are walked
afterwards, from the state in which the slice before ended.

The *literal* form keeps timers after a fall, counts a previous 0.0 as no
reading, and lets any firing clear the recorded deadline. Timers of the slice
before may thus decide which rises set new ones. A walk that starts within a sensor
keeps apart the timers that are set in any case and those that may be; the state is
known once none of the latter is left, also if the sensor rises many times a second.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.session import shared_dir

SECOND_US = 1_000_000


def _take_due(timers: list[int], t: int) -> list[int]:
    """Remove the deadlines up to ``t`` from the heap ``timers`` and return them."""
    due = []
    while timers and timers[0] <= t:
        due.append(heappop(timers))
    return due


class _Sensor:
    """Walk state of one sensor: the pending deadline(s) and the last temperature."""

    def __init__(self, literal: bool, last: float | None = None, pending: int | None = None, timers=()):
        self.literal = literal
        self.last = last
        self.pending = pending       # literal form: the deadline recorded as pending
        self.timers = list(timers)   # literal form: every timer still to fire, a heap

    def reading(self, t: int, x: float) -> list[int]:
        """Take the next reading and return the deadlines that fire before it."""
        prev, self.last = self.last, x
        if self.literal:
            due = _take_due(self.timers, t)
            if due:
                self.pending = None
            if not prev or x < prev:
                self.pending = None
            elif x > prev and self.pending is None:
                self.pending = t + SECOND_US
                heappush(self.timers, self.pending)
            return due
        due = []
        if self.pending is not None and self.pending <= t:
            due = [self.pending]
            self.pending = None
        if prev is None or x < prev:
            self.pending = None
        elif x > prev and self.pending is None:
            self.pending = t + SECOND_US
        return due

    def finish(self, end_t: int | None = None) -> list[int]:
        """What is still due by the reading that clears all deadlines, or by the end of input."""
        if self.literal:
            return self.timers
        return [self.pending] if self.pending is not None and (end_t is None or self.pending <= end_t) else []


class _Entered:
    """What is known of a sensor in the literal form if its readings before the first one here are not."""

    def __init__(self, t: int, x: float):
        self.last = x
        self.sure: list[int] = []      # timers that are set whatever came before
        self.maybe: list[int] = []     # timers that are set or not, depending on it
        self.earlier = t + SECOND_US   # timers from before fire by then
        self.pending: bool | None = None   # whether a deadline is recorded; None: not known
        self.recorded = self.earlier   # the latest deadline that may be recorded

    def reading(self, t: int, x: float) -> _Sensor | None:
        """Take the next reading; return the state after it once that is known."""
        prev, self.last = self.last, x
        sure, maybe = _take_due(self.sure, t), _take_due(self.maybe, t)
        if sure or t >= self.recorded:
            self.pending = False
        elif self.pending and (maybe or self.earlier is not None):
            self.pending = None
        if self.earlier is not None and t >= self.earlier:
            self.earlier = None
        if not prev or x < prev:
            self.pending = False
        elif x > prev and not self.pending:
            self.recorded = t + SECOND_US
            heappush(self.maybe if self.pending is None else self.sure, self.recorded)
            self.pending = True
        if self.maybe or self.earlier is not None or self.pending is None:
            return None
        return _Sensor(True, x, self.recorded if self.pending else None, self.sure)


# What a walk gives. ``alert``: t_us is its time. ``state``: where a sensor stands after its last reading.
# Of a slice's border: ``open`` readings before its state is known, the reading ``shut`` that
# makes it known, and the state its last sensor ``left``, which may share the seq of the one before.
_WALKED = ("kind string, sensor_id string, seq bigint, t_us bigint, temperature double, pending_us bigint, "
           "timers array<bigint>")
_BORDER = ("open", "shut", "left")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    kind, sensor, seq, t, x, pending, timers = zip(*rows) if rows else [()] * 7
    return pd.DataFrame({
        "kind": pd.Series(kind, dtype=object), "sensor_id": pd.Series(sensor, dtype=object),
        "seq": pd.Series(seq, dtype="Int64"), "t_us": pd.Series(t, dtype="Int64"),
        "temperature": pd.Series(x, dtype="float64"), "pending_us": pd.Series(pending, dtype="Int64"),
        "timers": pd.Series(timers, dtype=object)})


def _alerts(sensor: str, due: list[int]) -> list[tuple]:
    return [("alert", sensor, None, d, None, None, None) for d in due]


def _ended(sensor: str, state: _Sensor, carry: bool) -> list[tuple]:
    """What a sensor without further readings gives: with ``carry`` its state, as more may follow in a later batch."""
    if carry:
        return [("state", sensor, None, None, state.last, state.pending, None)]
    return _alerts(sensor, state.finish())


def _slice_walker(literal: bool, carry: bool):
    """Walk one slice, sorted by sensor and arrival; copies of a reading count once."""
    def walk(batches):
        sensor = last_seq = state = last = rise_t = entered = None
        for pdf in batches:
            out = []
            carried = pdf["carried"].tolist() if carry else [False] * len(pdf)
            pending = pdf["pending_us"].tolist() if carry else carried
            for name, seq, t, x, known, due in zip(pdf["sensor_id"].tolist(), pdf["seq"].tolist(), pdf["t_us"].tolist(),
                                                   pdf["temperature"].tolist(), carried, pending):
                if name != sensor:
                    if state is not None:
                        out += _ended(sensor, state, carry)
                    # the first sensor may have begun in the slice before
                    state = None if sensor is None else _Sensor(literal)
                    sensor, last = name, None
                elif seq == last_seq:
                    continue
                last_seq = seq
                if known:
                    state = _Sensor(literal, x, None if due != due or due is None else int(due))
                elif state is not None:
                    fired = state.reading(t, x)
                    if fired:
                        out += _alerts(name, fired)
                elif literal:
                    if entered is None:
                        entered = _Entered(t, x)
                    else:
                        state = entered.reading(t, x)
                    out.append(("shut" if state else "open", name, seq, t, x, None, None))
                elif last is not None and (t - rise_t >= SECOND_US or x < last):
                    out.append(("shut", name, seq, t, x, None, None))
                    state = _Sensor(literal, last)
                    state.reading(t, x)
                else:
                    out.append(("open", name, seq, t, x, None, None))
                    if last is None or x > last:
                        rise_t = t
                    last = x
            yield _frame(out)
        if state is not None:
            yield _frame([("left", sensor, last_seq, None, state.last, state.pending, state.timers)])
    return walk


def _border_walker(literal: bool, carry: bool):
    """Walk what lies at the borders of slices, sorted by sensor and arrival."""
    def walk(batches):
        sensor = state = None
        for pdf in batches:
            out = []
            for kind, name, seq, t, x, pending, timers in zip(*(pdf[c].tolist() for c in pdf)):
                if name != sensor:
                    if state is not None:
                        out += _ended(sensor, state, carry)
                    sensor, state = name, _Sensor(literal)
                if kind == "open":
                    out += _alerts(name, state.reading(int(t), x))
                elif kind == "shut":
                    out += _alerts(name, state.finish(int(t)))
                    state = None  # the slice went on from here
                else:
                    state = _Sensor(literal, x, None if pending != pending or pending is None else int(pending), timers)
            yield _frame(out)
        if state is not None:
            yield _frame(_ended(sensor, state, carry))
    return walk


def _walked(rows: DataFrame, literal: bool, carry: bool) -> DataFrame:
    """Alerts of all ``rows`` (``sensor_id, seq, t_us, temperature``) and, with ``carry``, each sensor's state."""
    shared_dir(rows.sparkSession)
    order = ["sensor_id", "seq"]
    # stored, as other borders would be drawn if it were computed again; few of the readings are left in it
    slices = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInPandas(_slice_walker(literal, carry), _WALKED).checkpoint())
    at_border = F.col("kind").isin(*_BORDER)
    borders = (slices.where(at_border).repartition("sensor_id")
               .sortWithinPartitions(*order, F.col("kind") == "left")
               .mapInPandas(_border_walker(literal, carry), _WALKED))
    return slices.where(~at_border).union(borders)


def _timed(readings: DataFrame) -> DataFrame:
    return readings.select("sensor_id", "seq", F.unix_micros("arrival_ts").alias("t_us"), "temperature")


def _alert_times(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("kind") == "alert").select("sensor_id", F.timestamp_micros("t_us").alias("alert_ts"))


def rising_alerts(readings: DataFrame, literal: bool = False) -> DataFrame:
    """Alerts ``sensor_id, alert_ts`` for readings with a sensor and a temperature, in arrival order.

    Rows of a sensor that are equal in ``seq`` are copies and count once.
    """
    return _alert_times(_walked(_timed(readings), literal, carry=False)).dropDuplicates(["sensor_id", "alert_ts"])


def rising_alerts_step(readings: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One micro-batch of the rising alert: alerts so far, and each sensor's state to carry.

    State per sensor is ``last_temp, pending_us``; pending deadlines fire in a
    later batch (or at the end of input).
    """
    # a carried state comes before every reading of its sensor
    states = carried.select("sensor_id", F.lit(-(1 << 63)).alias("seq"), F.lit(0).cast("bigint").alias("t_us"),
                            F.col("last_temp").alias("temperature"), F.lit(True).alias("carried"), "pending_us")
    rows = _timed(readings).select("*", F.lit(False).alias("carried"), F.lit(None).cast("bigint").alias("pending_us"))
    walked = _walked(rows.unionByName(states), literal=False, carry=True)
    state = walked.where(F.col("kind") == "state").select("sensor_id", F.col("temperature").alias("last_temp"), "pending_us")
    return _alert_times(walked), state
