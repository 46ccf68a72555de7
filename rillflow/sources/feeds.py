"""Declared schemas of the raw feeds and their batch and stream readers.

Schemas are declared, never inferred: a stream needs them, and a declared
schema keeps a malformed file from silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feed schemas as the ingest broker delivers them.
FEED_SCHEMAS = {
    "readings": "seq bigint, sensor_id string, ts_ms bigint, temperature double, arrival_ts timestamp",
    "readings_text": "seq bigint, sensor_id string, reading_time string, temperature double, arrival_ts timestamp",
    "smoke_levels": "seq bigint, level string, arrival_ts timestamp",
    "switch_commands": "seq bigint, sensor_id string, duration_ms bigint, arrival_ts timestamp",
    "event_lines": "seq bigint, feed string, line string, arrival_ts timestamp",
    "kv_lines": "seq bigint, line string, arrival_ts timestamp",
    "text_lines": "seq bigint, line string, arrival_ts timestamp",
    "colours": "seq bigint, colour string",
    "keyed_pairs": "seq bigint, side string, key int, value string",
}


def feed_path(data_dir: str, name: str) -> str:
    """Location of one feed under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed as a table with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))


# rows of a feed that one task may have to sort: about 200 MB
ROWS_PER_TASK = 1 << 19


def parts_for(feed: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """Into how many parts to deal a stored feed so that a task's memory does not grow with it.

    None if it fits one task: Spark's own number of partitions does then. Only
    the row counts in the files are read.
    """
    needed = -(-feed.count() // rows_per_task)
    return max(needed, feed.sparkSession.sparkContext.defaultParallelism) if needed > 1 else None


def stream_feed(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file) of a feed's parquet files as an unbounded stream."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files as rows of ``line``. Only a line feed ends a line; a carriage return stays in it.

    Plain text carries no arrival sequence, so these rows suit jobs that do
    not depend on order, such as word counts; ordered jobs need the feeds'
    ``seq`` column.
    """
    reader = spark.readStream if stream else spark.read
    return reader.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
