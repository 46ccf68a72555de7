"""Exact de-duplication by a tree of merges over sorted digest runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import checkpointed, free_name, text_or_empty, with_row

FAN_IN = 8


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest", row_col: str | None = None) -> DataFrame:
    """For each row, which row of its group of equal texts stays.

    Rows are dealt over runs by a hash of their identity, and every run keeps
    one entry per digest. Each round then merges up to ``FAN_IN`` neighbouring
    runs into one, keeping the smallest (or largest) identifier and adding the
    counts, until one run is left. A text copied a million times is therefore
    never gathered by one task: each merge sees at most ``FAN_IN`` entries of
    it. The winners of real groups go back to the runs that hold their copies.

    An entry is verified at every level: texts only merge when their SHA-256,
    a second independent digest and their byte length all agree.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, row``. A null text
    counts as empty. Of rows repeated with the same id and text exactly one is
    kept. A null id is chosen only when all ids of its group are null. An empty
    table gives an empty result. Other columns are ignored. ``row_col`` names a
    column that identifies rows, if the caller has one.
    """
    largest = {"largest": True, "smallest": False}[keep]
    pick = F.max if largest else F.min
    text = text_or_empty(text_col)
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), row.alias("row"),
        F.unhex(F.sha2(text, 256)).alias("sha"), F.xxhash64(text).alias("check"),
        F.octet_length(text).alias("bytes")))

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = FAN_IN
    while runs < partitions:
        runs *= FAN_IN
    entry = ["sha", "check", "bytes"]
    known = F.col("doc_id").isNotNull() if largest else F.col("doc_id").isNull()
    best = F.struct(known.alias("known"), "doc_id", "row")
    dealt = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "row"), F.lit(runs)))
    first = dealt.groupBy("run", *entry).agg(pick(best).alias("best"), F.count("*").alias("n"))
    merged = first
    while runs > 1:
        runs //= FAN_IN
        merged = (merged.withColumn("run", F.expr(f"run div {FAN_IN}"))
                  .groupBy("run", *entry).agg(pick("best").alias("best"), F.sum("n").alias("n")))

    groups = merged.where("n > 1").drop("run")
    winners = first.select("run", *entry).join(groups, entry)
    won = F.coalesce(F.col("best"), best)
    return dealt.join(winners, ["run", *entry], "left").select(
        "doc_id", won["doc_id"].alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (won["row"] == F.col("row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"), "row")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest", row: Column | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts, in its own columns.

    The rows are scanned twice. ``row`` names them alike in both scans, such as ``common.stored_row()`` for a
    table just read from files; without it, a numbered copy of ``docs`` is stored first.
    """
    name = free_name(docs, "row")
    numbered = with_row(docs, name, row)
    dropped = (mark_copies(numbered, id_col, text_col, keep, name)
               .where(~F.col("kept")).select(F.col("row").alias(name)))
    return numbered.join(dropped, name, "left_anti").select(*docs.columns)
