"""The corpus pipeline: whole results whatever the file splits, and odd documents."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillflow.llm.common import read_table

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture()
def changing_splits(spark, monkeypatch):
    """Every scan of a table splits its files in another way, as on a cluster that grows and shrinks."""
    from rillflow.llm import exact_dedup, packing, simhash

    for module, name in ((exact_dedup, "mark_copies"), (simhash, "near_copies"), (packing, "pack_pieces")):
        def changed(*args, inner=getattr(module, name), **kwargs):
            spark.conf.set(SPLITS, "1")
            found = inner(*args, **kwargs).checkpoint()
            spark.conf.set(SPLITS, "16")
            return found

        monkeypatch.setattr(module, name, changed)
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    yield
    spark.conf.unset("spark.sql.files.openCostInBytes")
    spark.conf.unset(SPLITS)


def test_stages_keep_whole_results(spark, small_dir, scratch_dir, changing_splits):
    read_table(spark, small_dir, "documents").repartition(12).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = read_table(spark, scratch_dir, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}

    left = corpus_pipeline.keep_one_copy(spark, docs, scratch_dir)
    assert left.columns == docs.columns
    largest = {t or "": i for i, t in sorted(texts.items())}
    assert sorted(r.doc_id for r in left.collect()) == sorted(largest.values())

    groups = {r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs, scratch_dir).collect()}
    from rillflow.llm.simhash import near_copies
    assert groups == {r.component_id for r in near_copies(docs).collect()}

    pieces = corpus_pipeline.pack_sequences(spark, docs, scratch_dir).toPandas()
    assert set(pieces["doc_id"]) == set(texts)
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    ends = pieces.groupby("doc_id").agg({"piece": ["max", "count"]})["piece"]
    assert (ends["max"] + 1 == ends["count"]).all()


def test_run_on_odd_documents(spark, odd_texts, scratch_dir):
    columns = "doc_id long, text string, lang string, source string, n_chars int, row int"
    odd = [(i, t, None, None, None, 1) for i, t in odd_texts]
    spark.createDataFrame(odd, columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, i % 2, None) for i in range(1, 10)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).toPandas()
    assert (packed["ids"].map(lambda ids: len(np.frombuffer(ids, "<u4"))) == packed["length"]).all()

    empty = f"{scratch_dir}/none"
    spark.createDataFrame([], columns).write.parquet(f"{empty}/documents.parquet")
    read_table(spark, scratch_dir, "labels").where(F.lit(False)).write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
