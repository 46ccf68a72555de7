"""Ordered prefix scans (running max, min, sum, last and first value) at scale.

Arrival-order semantics need running aggregates along ``seq``: the largest
event time seen before a row, the level in force when a reading arrives, a
word's count so far. A plain ``Window.orderBy(seq)`` with no partition, or one
partitioned by a hot key, moves that whole order into one task. This module
computes the same values with a two-level scan:

1. cut the order column into ranges (buckets) of about ``rows_per_bucket`` rows;
2. aggregate each bucket (a small table, partial aggregation before the shuffle);
3. scan that small table per key to get what precedes each bucket;
4. scan inside each ``(key, bucket)`` with an ordinary window and combine.

No single task sees more than one bucket of one key, and what is broadcast
(only for unkeyed scans) has at most ``max_buckets`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import shared_dir

DEFAULT_ROWS_PER_BUCKET = 1 << 18
DEFAULT_MAX_BUCKETS = 1 << 17
_KINDS = ("max", "min", "sum", "last", "first")


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` of ``kind`` over ``expr``.

    ``last`` and ``first`` give the value of the latest or earliest row in
    scan order where ``expr`` is not null.
    """

    name: str
    kind: str
    expr: Column
    # overrides the scan's ``inclusive`` for this aggregate when set
    inclusive: bool | None = None

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"kind must be one of {_KINDS}")


def bucket_bounds(df: DataFrame, column: str, rows_per_bucket: int | None = None,
                  max_buckets: int = DEFAULT_MAX_BUCKETS) -> tuple[int, int, int]:
    """Origin, width and number of the ranges that cut ``column`` into buckets.

    One small aggregate (min, max, count) is computed; the width is chosen so
    buckets hold about ``rows_per_bucket`` rows if values are spread evenly.
    """
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(
            "rillflow.scan.rowsPerBucket", str(DEFAULT_ROWS_PER_BUCKET)))
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    if row is None or row["lo"] is None:
        return 0, 1, 1
    lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    buckets = max(1, min(max_buckets, -(-n // max(1, rows_per_bucket))))
    width = max(1, -(-(hi - lo + 1) // buckets))
    return lo, width, -(-(hi - lo + 1) // width)


def _within(kind: str, expr: Column, frame) -> Column:
    if kind == "max":
        return F.max(expr).over(frame)
    if kind == "min":
        return F.min(expr).over(frame)
    if kind == "sum":
        return F.sum(expr).over(frame)
    if kind == "last":
        return F.last(expr, ignorenulls=True).over(frame)
    return F.first(expr, ignorenulls=True).over(frame)


def _summary(kind: str, expr: Column, order: Sequence[str]) -> Column:
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    if kind == "sum":
        return F.sum(expr)
    position = F.when(expr.isNotNull(), F.struct(*[F.col(c) for c in order]))
    return F.max_by(expr, position) if kind == "last" else F.min_by(expr, position)


def _combine(kind: str, before: Column, here: Column) -> Column:
    if kind == "max":
        return F.greatest(before, here)
    if kind == "min":
        return F.least(before, here)
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0))
    if kind == "last":
        return F.coalesce(here, before)
    return F.coalesce(before, here)


def prefix_scan(df: DataFrame, order: Sequence[str], aggs: Sequence[Running],
                by: Sequence[str] = (), inclusive: bool = True,
                bucket_on: str | None = None, bounds: tuple[int, int] | None = None,
                rows_per_bucket: int | None = None,
                max_buckets: int = DEFAULT_MAX_BUCKETS, reuse_input: bool = False) -> DataFrame:
    """Add running aggregates along ``order`` (within each ``by`` group).

    ``inclusive`` chooses whether a row's own value counts (a running max up
    to and including it) or not (the largest value *before* it). Rows must be
    totally ordered by ``order`` for results to be deterministic.

    ``bucket_on`` (default: the first order column) must be an integral
    column that never decreases along ``order``; it is cut into ranges.

    The input feeds two branches (range summary and in-range window). With
    ``reuse_input`` it is checkpointed to the shared checkpoint folder first,
    so an expensive input (such as an earlier scan) is computed once; chained
    scans should set it.
    """
    by, order = list(by), list(order)
    bucket_on = bucket_on or order[0]
    lo, width, buckets = bounds or bucket_bounds(df, bucket_on, rows_per_bucket, max_buckets)

    def frame(agg: Running, *keys: str):
        own = inclusive if agg.inclusive is None else agg.inclusive
        return (Window.partitionBy(*keys).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow if own else -1))

    if buckets == 1:
        # everything fits one range (at most rows_per_bucket rows): a plain window suffices
        return df.select("*", *[_combine(a.kind, F.lit(None), _within(a.kind, a.expr, frame(a, *by)))
                               .alias(a.name) for a in aggs])

    if reuse_input:
        shared_dir(df.sparkSession)
        df = df.checkpoint()
    # exact integer division (a double quotient could round across a range edge)
    # keys as text that is never null, so that the join below can use plain equality
    # and finds the rows partitioned as the windows left them
    # (a range wider than 63 bits is measured in decimals)
    place = f"`{bucket_on}`" if width * buckets < 1 << 62 else f"cast(`{bucket_on}` as decimal(20, 0))"
    key_names = [f"_key_{k}" for k in by]
    staged = df.withColumns(
        {n: F.coalesce(F.concat(F.lit("."), F.col(k).cast("string")), F.lit(""))
         for n, k in zip(key_names, by, strict=True)}
        | {"_bucket": F.expr(f"({place} - {lo}) div {width}")})
    scanned = staged.select("*", *[_within(a.kind, a.expr, frame(a, *key_names, "_bucket")).alias(f"_w_{a.name}")
                                   for a in aggs])
    # The summary reads the input again unless it is checkpointed (``reuse_input``).
    keys = [*key_names, "_bucket"]
    summary = staged.groupBy(*keys).agg(
        *[_summary(a.kind, a.expr, order).alias(f"_s_{a.name}") for a in aggs])
    preceding = Window.partitionBy(*key_names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(*keys, *[
        _within(a.kind, F.col(f"_s_{a.name}"), preceding).alias(f"_b_{a.name}") for a in aggs])
    if not by:
        # at most max_buckets rows: bounded, so safe to broadcast
        before = F.broadcast(before)
    joined = scanned.join(before, on=keys, how="left")
    return joined.select(*df.columns, *[
        _combine(a.kind, F.col(f"_b_{a.name}"), F.col(f"_w_{a.name}")).alias(a.name) for a in aggs])
