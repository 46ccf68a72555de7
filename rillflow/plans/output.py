"""Writing job tables under the shared folder, rerun-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import job_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier run) and return the written table.

    It is read with the schema of ``df``, so a table without rows keeps its columns.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_outcomes(outcomes, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write validated rows once, as one table partitioned by ``status``.

    ``status=clean`` holds the clean form and ``status=rejected`` the
    rejects with their reason; the input is scanned and de-duplicated a
    single time. Returns the clean rows as written.
    """
    columns = list(dict.fromkeys(outcomes.clean_columns + outcomes.reject_columns))
    tagged = outcomes.tagged.select(
        *columns, *[c for c in (partition_by or []) if c not in columns],
        F.when(F.col("reason").isNull(), "clean").otherwise("rejected").alias("status"))
    written = write_table(tagged, path, ["status", *(partition_by or [])])
    return written.where(F.col("status") == "clean").select(*outcomes.clean_columns)


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one job's tables for one input folder."""
    return job_dir(spark, job, data_dir)
