"""Balanced shards by range-partitioning on sampled, size-weighted splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.common import checkpointed, text_or_empty

ROWS_PER_RANGE = 250_000
SAMPLES_PER_RANGE = 64
TEXT_BITS = 40


def range_of(splitters: np.ndarray):
    """A column function: the number of the range that holds a key."""
    def find(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype("int32"))
    return F.pandas_udf(find, "int")


def sampled_splitters(rows: DataFrame, total: int, ranges: int, samples: int) -> np.ndarray:
    """Quantiles of ``key`` by ``size``, from a sample of about ``samples`` rows.

    A row is drawn with a chance in proportion to its size, by a hash, so a
    repeated run draws the same rows. Rows too large for that weigh more.
    """
    weight = F.col("size") * F.lit(samples / max(total, 1))
    chance = F.pmod(F.xxhash64("key", "row", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    drawn = (rows.where(chance < weight)
             .select("key", F.greatest(weight, F.lit(1.0)).alias("weight")).toPandas())
    if drawn.empty or ranges < 2:
        return np.empty(0, "int64")
    drawn = drawn.sort_values("key")
    upto = drawn["weight"].cumsum().to_numpy()
    at = np.searchsorted(upto, upto[-1] * np.arange(1, ranges) / ranges)
    return np.unique(drawn["key"].to_numpy()[at])


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  rows_per_range: int = ROWS_PER_RANGE, samples_per_range: int = SAMPLES_PER_RANGE,
                  slack: float = 0.01) -> DataFrame:
    """Deal documents over shards of nearly equal bytes, equal texts side by side.

    The sort key of a document is a hash of its text followed by a hash of its
    row, so copies are neighbours and yet a text that fills a third of the
    table can be split. Splitters are quantiles of a size-weighted sample of
    keys; a range that holds more than twice its share is subdivided by a
    sample of its own. Inside each range a running sum gives every document
    its exact place in the whole order, and shards are equal stretches of it.
    A boundary inside a group of equal texts moves to the group's edge if that
    costs at most ``slack`` of a shard; a larger group is split.

    Returns ``doc_id, size, text_crc32, shard, slot, range``. ``size`` is the text's
    UTF-8 bytes plus one; ``slot`` counts from 0 in each shard. A null text has
    no bytes. Repeated rows each get a slot of their own; other columns are
    ignored; an empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    row = F.monotonically_increasing_id()
    low = 64 - TEXT_BITS
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), row.alias("row"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftleft(F.shiftright(F.xxhash64(text), low), low)
        .bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col(id_col), row), TEXT_BITS)).alias("key")))
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = 8 * shards + n // rows_per_range

    splitters = sampled_splitters(rows, total, ranges, samples_per_range * ranges)
    totals = _range_totals(rows, splitters)
    full = totals[(totals["bytes"] > 2 * total / ranges) & (totals["rows"] > 1)]
    if len(full):
        # one further sample, of the overfull ranges alone
        crowded = rows.where(range_of(splitters)("key").isin(full["range"].tolist()))
        held = int(full["bytes"].sum())
        parts = 2 * int(np.ceil(held * ranges / total))
        more = sampled_splitters(crowded, held, parts, samples_per_range * parts)
        splitters = np.union1d(splitters, more)
        totals = _range_totals(rows, splitters)
    totals = totals.sort_values("range")
    totals["bytes_before"] = totals["bytes"].cumsum() - totals["bytes"]
    totals["rows_before"] = totals["rows"].cumsum() - totals["rows"]
    before = rows.sparkSession.createDataFrame(
        totals[["range", "bytes_before", "rows_before"]],
        "range int, bytes_before long, rows_before long")

    order = Window.partitionBy("range").orderBy("key", "row")
    placed = checkpointed(
        rows.withColumn("range", range_of(splitters)("key"))
        .withColumn("upto", F.sum("size").over(order)).withColumn("nth", F.row_number().over(order))
        .join(F.broadcast(before), "range")  # a row per range
        .select("doc_id", "size", "text_crc32", "range", F.shiftright("key", low).alias("text_key"),
                (F.col("bytes_before") + F.col("upto") - F.col("size")).alias("start"),
                (F.col("rows_before") + F.col("nth") - 1).alias("place")))

    cuts = _shard_cuts(placed, total, shards, slack)
    shard = sum((F.col("start") >= c).cast("int") for c in cuts) if cuts else F.lit(0)
    placed = placed.withColumn("shard", shard)
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # a row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"), "range")


def _range_totals(rows: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    return (rows.groupBy(range_of(splitters)("key").alias("range"))
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
            .astype({"range": "int32", "bytes": "int64", "rows": "int64"}))


def _shard_cuts(placed: DataFrame, total: int, shards: int, slack: float) -> list[int]:
    """Where in the order of all bytes each shard but the first begins."""
    cuts = [total * k // shards for k in range(1, shards)]
    inside = F.lit(False)
    for c in cuts:
        inside = inside | ((F.col("start") < c) & (F.col("start") + F.col("size") >= c))
    keys = [r["text_key"] for r in placed.where(inside).select("text_key").distinct().collect()]
    groups = (placed.where(F.col("text_key").isin(keys)).groupBy("text_key")
              .agg(F.min("start"), F.max(F.col("start") + F.col("size"))).collect())
    moved = []
    for c in cuts:
        for _, start, end in groups:
            edge = start if c - start < end - c else end
            if start < c < end and abs(edge - c) <= slack * total / shards:
                c = edge
                break
        moved.append(c)
    return moved
