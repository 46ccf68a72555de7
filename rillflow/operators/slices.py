"""Rows near each other in a sorted table, also where one key holds most of the rows.

A window per key brings every row of a key to one task. Here the whole table is
sorted into slices of nearly equal size first, whatever the keys, and windows
run within a slice. What crosses the border of two slices is a few rows per
slice and key, and is put right afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import shared_dir


def sorted_slices(df: DataFrame, columns: Sequence[str], parts: int | None = None) -> DataFrame:
    """``df`` with a ``_slice`` number; slices follow each other in the order of ``columns``.

    Spark samples the borders, so slices stay even if values are not. The result is
    stored, as another sample would cut elsewhere. ``parts`` sets how many there are.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*([parts] if parts else []), *columns).withColumn("_slice", F.spark_partition_id()).checkpoint()


def with_nearby(df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column, name: str,
                before: int = 0, after: int = 0, parts: int | None = None) -> DataFrame:
    """Add an array of ``value`` from ``before`` rows earlier to ``after`` rows later of the same key.

    The row's own value is among them; at either end of a key the array is
    shorter. ``value`` must never be null, and ``order`` must tell the rows of a
    key apart. A null key is a key like any other. With ``parts``, the table is sorted in
    so many parts, so that a task's share can stay the same for any table.
    """
    by, order, reach = list(by), list(order), before + after
    group = Window.partitionBy("_slice", *by)
    slices = sorted_slices(df, [*by, *order], parts)
    placed = ((slices.repartition(parts, "_slice", *by) if parts else slices)
              .withColumn("_at", F.row_number().over(group.orderBy(*order)))
              .withColumn("_left", F.count(F.lit(1)).over(group) - F.col("_at")))
    at_border = (F.col("_at") <= before) | (F.col("_left") < after)

    def collected(keys: Window) -> Column:
        return F.collect_list(value).over(keys.orderBy(*order).rowsBetween(-before, after))

    inside = placed.withColumn(name, collected(group)).where(~at_border)
    # all that a row at a border can see lies near that border
    borders = placed.where((F.col("_at") <= reach) | (F.col("_left") < reach))
    across = borders.withColumn(name, collected(Window.partitionBy(*by))).where(at_border)
    return inside.union(across).select(*df.columns, name)


def sessions(events: DataFrame, key: str, time: str, gap: int) -> DataFrame:
    """Sessions of each key: ``key, first, last, events``; a pause of ``gap`` or more starts a new one.

    ``time`` is a 64-bit integer, never null. Sessions are found within each
    slice, then those that a border cut apart are joined. A key has at most one
    session per ``gap`` of time and slice, so joining them stays small.
    """
    counted = events.groupBy(F.col(key).alias("key"), F.col(time).alias("first")).agg(F.count(F.lit(1)).alias("events"))
    moments = sorted_slices(counted.withColumn("last", F.col("first")), ["key", "first"])

    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        ordered = Window.partitionBy(*keys).orderBy("first")
        # no time lies beyond an end that does not fit 64 bits
        pause = F.coalesce(F.try_add(F.lag("last").over(ordered), F.lit(gap)) <= F.col("first"), F.lit(False))
        return (parts.withColumn("_new", pause.cast("int")).withColumn("_session", F.sum("_new").over(ordered))
                .groupBy(*keys, "_session")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
                .drop("_session"))

    return joined(joined(moments, "_slice", "key"), "key").select("key", "first", "last", "events")
