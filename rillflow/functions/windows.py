"""Tumbling-window bounds, epoch-aligned, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start_ms(ts_ms: Column, size_ms: int) -> Column:
    """Start of the ``[start, start + size)`` window holding ``ts_ms``; floors negatives.

    Null where it does not fit 64 bits.
    """
    return F.try_subtract(ts_ms, F.pmod(ts_ms, F.lit(size_ms)))


def window_end_ms(ts_ms: Column, size_ms: int) -> Column:
    """Exclusive end of the window holding ``ts_ms``; null where it does not fit 64 bits."""
    return F.try_add(ts_ms, F.lit(size_ms) - F.pmod(ts_ms, F.lit(size_ms)))


# Bounds of a 64-bit time in milliseconds.
FIRST_MS, LAST_MS = -(1 << 63), (1 << 63) - 1


def earlier_ms(ts_ms: Column, ms: int) -> Column:
    """A time moved back by ``ms``, but not before the first one that fits 64 bits."""
    return F.when(ts_ms < F.lit(FIRST_MS + ms), F.lit(FIRST_MS)).otherwise(ts_ms - F.lit(ms))


def later_ms(ts_ms: Column, ms: int) -> Column:
    """A time moved on by ``ms``, but not past the last one that fits 64 bits."""
    return F.when(ts_ms > F.lit(LAST_MS - ms), F.lit(LAST_MS)).otherwise(ts_ms + F.lit(ms))


def time_window(ts: Column, size: str = "5 seconds") -> Column:
    """Epoch-aligned tumbling window of a timestamp column (struct of start, end)."""
    return F.window(ts, size)


def add_ms(ts: Column, ms: Column | int) -> Column:
    """A timestamp moved by a number of milliseconds (exact, in microseconds)."""
    if isinstance(ms, int):
        ms = F.lit(ms)
    return F.timestamp_micros(F.unix_micros(ts) + ms * F.lit(1000))
