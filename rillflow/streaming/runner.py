"""Running a job's per-batch step over a stream, exactly once across restarts.

Each micro-batch is handed to ``foreachBatch`` with its batch id. Everything
a batch writes goes to folders named by that id and is written with
``overwrite``: outputs to ``out/<name>/batch=<id>`` and carried state to one of
two folders in turn, ``state/<name>/slot=<0 or 1>``. A batch replayed after a
failure rewrites the same folders from the same previous state, so results are
exactly once, and Spark's own checkpoint records which batches are committed.
The state a batch reads is the latest version below its id, and older versions
are written over, so a job that runs for ever keeps two.

Rows are processed in ``seq`` order inside a batch by the same operators the
table jobs use, seeded with the carried state. Streams with two inputs are
merged in ``seq`` order first: rows above the lower of the two inputs'
progress are held back in state until the other input catches up.

At the end of input, ``finish`` writes what is still open (windows, timers)
to ``out/<name>_final``, replaced by each run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rillflow.sources.feeds import FEED_SCHEMAS, feed_path


def stream_feed(spark: SparkSession, data_dir: str, name: str, per_feed_folders: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a file stream with its declared schema.

    By default the feed is ``<data_dir>/<name>.parquet``: a single file, or a
    folder whose part files are picked up as they arrive. With
    ``per_feed_folders`` it is the folder ``<data_dir>/<name>``.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if per_feed_folders:
        return reader.parquet(f"{data_dir.rstrip('/')}/{name}")
    path = feed_path(data_dir, name)
    if _is_single_file(spark, path, name):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str, name: str) -> bool:
    """Whether a feed is stored as one file rather than a folder of part files."""
    files = spark.read.schema(FEED_SCHEMAS[name]).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")


STATE_VERSIONS = 2  # the batch being written and the one it starts from


class BatchStore:
    """Outputs and carried state of one stream job, versioned by batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, batch_id: int, df: DataFrame, partition_by=None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/out/{name}/batch={batch_id}")

    def write_final(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/out/{name}_final")

    def output(self, name: str, schema: str, with_final: bool = False) -> DataFrame:
        """Everything written under ``name`` (and its end-of-input part), without the batch column."""
        parts = [self._read(f"{self.root}/out/{name}", schema, keep_batch=True)]
        if with_final:
            final = self._read(f"{self.root}/out/{name}_final", schema)
            parts.append(final.withColumn("batch", F.lit(None).cast("bigint")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def output_rows(self, name: str, schema: str, with_final: bool = False) -> DataFrame:
        return self.output(name, schema, with_final).drop("batch")

    def save_state(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Save a state version over the one before the last; a marker row keeps even an empty one visible."""
        marker = self.spark.createDataFrame([(True,)], "_marker boolean")
        (df.withColumn("_marker", F.lit(False)).unionByName(marker, allowMissingColumns=True)
         .withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(self._slot(name, batch_id)))

    def state(self, name: str, batch_id: int | None, schema: str) -> DataFrame:
        """The latest saved version of a state table below ``batch_id`` (of all when None)."""
        full = f"{schema}, _marker boolean, batch bigint"
        versions = self._read(f"{self.root}/state/{name}", full).where("_marker")
        if batch_id is not None:
            versions = versions.where(F.col("batch") < batch_id)
        latest = versions.agg(F.max("batch")).first()[0]
        if latest is None:
            return self.spark.createDataFrame([], schema)
        version = self.spark.read.schema(full).parquet(self._slot(name, latest))
        return version.where(~F.col("_marker")).drop("_marker", "batch")

    def stored(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """``df`` written once and read back, in place of the rows of the batch before the last.

        A batch may be read several times. Each time, a streamed one would pass through
        de-duplication and its state again.
        """
        path = self._slot(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _slot(self, name: str, batch_id: int) -> str:
        return f"{self.root}/state/{name}/slot={batch_id % STATE_VERSIONS}"

    def _read(self, path: str, schema: str, keep_batch: bool = False) -> DataFrame:
        full = f"{schema}, batch bigint" if keep_batch else schema
        try:
            return self.spark.read.schema(full).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)


def start_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                  interval: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``step(batch_df, batch_id)`` on a stream and return the running query.

    With ``interval`` (for example ``"60 seconds"``) the query keeps running
    and takes a micro-batch per interval, so carried watermarks advance at
    that pace; without it, it processes what is available and stops.
    """
    writer = (stream.writeStream.foreachBatch(step).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``step(batch_df, batch_id)`` over everything available, then stop.

    The checkpoint records committed batches, so a rerun after a stop
    resumes with the next batch.
    """
    start_batches(stream, step, checkpoint).awaitTermination()


def ordered_merge(batch: DataFrame, held: DataFrame, progress_before: dict[str, int | None],
                  inputs: tuple[str, str], input_col: str = "_input"):
    """Split the rows of both inputs into those safe to process now and those to hold back.

    Every input arrives in ``seq`` order, so once an input has delivered
    ``seq = s`` it will never deliver a smaller one. Rows up to the lower of
    the two inputs' progress are released in order; the rest are held.
    Returns ``(released, still_held, progress)``.
    """
    rows = held.unionByName(batch)
    maxima = {k: v for k, v in progress_before.items()}
    got = {r[input_col]: r["m"] for r in batch.groupBy(input_col).agg(F.max("seq").alias("m")).collect()}
    for name in inputs:
        if got.get(name) is not None:
            maxima[name] = max(got[name], maxima.get(name) or got[name])
    known = [maxima.get(n) for n in inputs]
    if any(m is None for m in known):
        return rows.where(F.lit(False)), rows, maxima
    cut = min(known)
    return rows.where(F.col("seq") <= cut), rows.where(F.col("seq") > cut), maxima
