"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the cluster's shared folder.

    Spark removes the files once the DataFrame is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def stored_row() -> Column:
    """Names a row of a table that was just read from Parquet files, the same in every scan.

    Numbers given out while scanning depend on how Spark splits the files, which changes with the cluster.
    """
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))


def with_row(docs: DataFrame, name: str, row: Column | None) -> DataFrame:
    """``docs`` with a column that tells rows apart in every scan; without ``row``, a numbered copy is stored."""
    if row is not None:
        return docs.withColumn(name, row)
    return checkpointed(docs.withColumn(name, F.monotonically_increasing_id()))


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def join_spread(rows: DataFrame, table: DataFrame, key: str, row: str, salts: int = 64) -> DataFrame:
    """``rows`` joined with the one row that ``table`` has for each ``key``.

    Rows of a key are spread over up to ``salts`` partitions by a hash of ``row``, and
    the table's row is copied only to those that hold some.
    """
    salt = free_name(rows, "salt")
    dealt = rows.withColumn(salt, F.pmod(F.xxhash64(row), F.lit(salts)))
    places = dealt.select(key, salt).distinct().join(table, key)
    return dealt.join(places, [key, salt]).drop(salt)


def semi_join(rows: DataFrame, keys: DataFrame, key: str, most_rows: int = 1_000_000) -> DataFrame:
    """``rows`` whose ``key`` is in ``keys``; the keys are broadcast if a count finds at most ``most_rows``."""
    keys = checkpointed(keys.select(key).distinct())
    return rows.join(F.broadcast(keys) if keys.count() <= most_rows else keys, key, "left_semi")
