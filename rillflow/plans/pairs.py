"""Jobs on the colour feed and the two keyed payload feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.rows import COLOUR_COPIES, replicate_by_value, tag_and_merge
from rillflow.operators.running import pair_with_first
from rillflow.sources import read_feed


def colour_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """``white`` once, ``black`` twice, any other colour dropped."""
    colours = read_feed(spark, data_dir, "colours")
    return (replicate_by_value(colours, "colour", COLOUR_COPIES)
            .select("seq", F.col("copy").cast("int").alias("copy"), "colour"))


def tag_and_merge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both payload feeds merged: each left value twice, each right value once."""
    return tag_and_merge(read_feed(spark, data_dir, "keyed_pairs")).select(
        "seq", "copy", "side", "key", "value")


def pair_with_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first payload of the whole feed concatenated with every later payload."""
    pairs = read_feed(spark, data_dir, "keyed_pairs").where(F.col("value").isNotNull())
    return pair_with_first(pairs).select("seq", "side", "combined")


def pair_with_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the key's first payload concatenated with every later payload of the key."""
    pairs = read_feed(spark, data_dir, "keyed_pairs").where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    return pair_with_first(pairs, by=["key"]).select("seq", "key", "side", "combined")


# Checking SQL (DuckDB) of what each job returns, over the raw feeds.

COLOUR_REPLICATION_SQL = """
SELECT seq, CAST(1 AS INTEGER) AS copy, colour FROM colours WHERE colour IN ('white', 'black')
UNION ALL SELECT seq, CAST(2 AS INTEGER), colour FROM colours WHERE colour = 'black'"""

TAG_AND_MERGE_PAIRS_SQL = """
SELECT seq, CAST(1 AS INTEGER) AS copy, side, key, value FROM keyed_pairs
UNION ALL SELECT seq, CAST(2 AS INTEGER), side, key, value FROM keyed_pairs WHERE side = 'left'"""

PAIR_WITH_FIRST_VALUE_SQL = """
WITH p AS (SELECT * FROM keyed_pairs WHERE value IS NOT NULL)
SELECT seq, side, (SELECT arg_min(value, seq) FROM p) || value AS combined
FROM p WHERE seq > (SELECT min(seq) FROM p)"""

PAIR_WITH_FIRST_PER_KEY_SQL = """
WITH p AS (SELECT * FROM keyed_pairs WHERE value IS NOT NULL AND key IS NOT NULL),
f AS (SELECT key, arg_min(value, seq) AS v, min(seq) AS s FROM p GROUP BY key)
SELECT p.seq, p.key, p.side, f.v || p.value AS combined FROM p JOIN f USING (key) WHERE p.seq > f.s"""
