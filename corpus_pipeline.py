"""From raw documents to training sequences, one stored stage after another.

Each stage takes the session, the documents that its predecessor kept and the
folder of the input tables. All but the last return documents in the columns
they came in. Rows are only removed by the rule that a stage names. Documents
must come straight from Parquet files, as ``run`` passes them on.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import read_table, stored_row
from rillflow.llm.exact_dedup import drop_copies
from rillflow.llm.packing import pack_documents
from rillflow.llm.personal import masked_text
from rillflow.llm.quality import quality_score, train_quality
from rillflow.llm.queries import fold, tokenizer_file
from rillflow.llm.simhash import drop_near_copies
from rillflow.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at least 0.5, learned from the stored labels.

    A null text is judged as an empty one.
    """
    model = train_quality(docs, read_table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1))
    return docs.where(quality_score(model) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts, the one with the largest id."""
    return drop_copies(docs, keep="largest", row=stored_row())


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are within 2 bits, the one with the smallest id."""
    return drop_near_copies(docs, words=3, threshold=2, row=stored_row())


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", masked_text())
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 2048, row=stored_row())


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result but the last is stored in the shared folder."""
    folder = f"{shared_dir(spark)}/rillflow/corpus_pipeline/{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
