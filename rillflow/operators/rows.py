"""Row-level operators: projections, filters, replication and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.operators.validate import valid_temperature

# Copies emitted per colour value; any other value is dropped.
COLOUR_COPIES = {"white": 1, "black": 2}

# Warning routes of the threshold splitter: route name and the temperature
# a reading must be strictly below to take it. Every reading also takes "main".
THRESHOLD_ROUTES = (("below_32", 32.0), ("below_22", 22.0))


def above(df: DataFrame, threshold: float = 0.0, column: str = "temperature") -> DataFrame:
    """Rows whose value is a number strictly above ``threshold`` (NaN and null drop out)."""
    return df.where(valid_temperature(F.col(column)) & (F.col(column) > F.lit(threshold)))


def replicate_by_value(df: DataFrame, column: str, copies: dict[str, int],
                       copy_col: str = "copy") -> DataFrame:
    """Emit each row ``copies[value]`` times, numbered from 1; other values vanish.

    Values match exactly: case, white space and accents matter.
    """
    n = F.lit(0)
    for value, count in copies.items():
        n = F.when(F.col(column) == value, F.lit(count)).otherwise(n)
    counted = df.withColumn("_n", n).where(F.col("_n") > 0)
    return counted.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias(copy_col)).drop("_n")


def tag_and_merge(pairs: DataFrame, left_copies: int = 2, right_copies: int = 1) -> DataFrame:
    """Merge both sides of a keyed feed: left rows twice, right rows once, labelled by side."""
    n = F.when(F.col("side") == "left", F.lit(left_copies)).otherwise(F.lit(right_copies))
    return (pairs.select("*", F.explode(F.sequence(F.lit(1), n)).alias("copy"))
            .withColumn("copy", F.col("copy").cast("int")))


def threshold_routes(readings: DataFrame, routes=THRESHOLD_ROUTES) -> DataFrame:
    """Route every reading to ``main`` and to each warning route it is below.

    One pass emits all routes as rows with a ``route`` column; a sink then
    writes them partitioned by route, instead of one scan per output.
    """
    names = [F.lit("main")] + [F.when(F.col("temperature") < F.lit(limit), F.lit(name))
                               for name, limit in routes]
    return readings.select("*", F.explode(F.array_compact(F.array(*names))).alias("route"))
