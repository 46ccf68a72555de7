"""Rolling aggregates in arrival order: one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import Running, prefix_scan


def running_max(df: DataFrame, value: str = "temperature", by=("sensor_id",),
                out: str = "max_temperature", **scan) -> DataFrame:
    """Each row with the largest ``value`` of its group so far, in ``seq`` order."""
    return prefix_scan(df, ["seq"], [Running(out, "max", F.col(value))], by=list(by), **scan)


def running_count(df: DataFrame, by=("word",), order=("seq", "pos"), out: str = "count",
                  **scan) -> DataFrame:
    """Each row with the number of rows of its group at or before it."""
    return (prefix_scan(df, list(order), [Running(out, "sum", F.lit(1))], by=list(by), **scan)
            .withColumn(out, F.col(out).cast("bigint")))


def pair_with_first(df: DataFrame, by=(), value: str = "value", out: str = "combined") -> DataFrame:
    """Concatenate the group's first value (smallest ``seq``) with every later value.

    The first row itself gives no output. Without ``by`` the first value is a
    single scalar (one small aggregate); with ``by`` it is a per-key table
    joined back on the key (adaptive execution splits a hot key's partition).
    """
    by = list(by)
    if not by:
        first = df.agg(F.min_by(value, "seq").alias("v"), F.min("seq").alias("s"))
        first_value = first.select("v").scalar()
        first_seq = first.select("s").scalar()
        return (df.where(F.col("seq") > first_seq)
                .withColumn(out, F.concat(first_value, F.col(value))))
    firsts = df.groupBy(*by).agg(F.min_by(value, "seq").alias("_first"),
                                 F.min("seq").alias("_first_seq"))
    return (df.join(firsts, on=by)
            .where(F.col("seq") > F.col("_first_seq"))
            .withColumn(out, F.concat(F.col("_first"), F.col(value)))
            .drop("_first", "_first_seq"))
