"""Corpus jobs over the stored tables. Each takes the session and the data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import line_dedup
from rillflow.llm.common import read_table
from rillflow.llm.exact_dedup import mark_copies
from rillflow.llm.language import detect_languages, train_languages
from rillflow.llm.neighbours import nearest_neighbours
from rillflow.llm.packing import pack_pieces
from rillflow.llm.personal import BASE_KINDS, KINDS, personal_spans
from rillflow.llm.quality import quality_score, train_quality
from rillflow.llm.sharding import assign_shards
from rillflow.llm.simhash import near_copies
from rillflow.llm.substring_dedup import remove_repeats
from rillflow.llm.subwords import encode_texts
from rillflow.llm.tokens import token_pieces


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    packed = pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays: the one with the largest id."""
    return mark_copies(read_table(spark, data_dir, "documents"), keep="largest").drop("row")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each document's place."""
    return assign_shards(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "range")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most 2 bits."""
    return near_copies(read_table(spark, data_dir, "documents"), 3, 2).select(
        "doc_id", "fingerprint", "component_id")


def subword_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document encodes to sentence pieces: digests of ids and decoded text, and each piece's original bytes."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "begins", "ends")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, by a checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    model = train_quality(docs, labels)
    return (docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the languages outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(fold("doc_id", 4) != 2))
    return detect_languages(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_spans().alias("found"))

    def places(kinds: tuple[str, ...]) -> Column:
        held = F.filter("found", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(held, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(places(BASE_KINDS), 256).alias("base_sha256"),
                        places(KINDS).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all vectors."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_equal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of lines that are equal or differ in at most a tenth of their characters."""
    return line_dedup.near_equal_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of 13 words or more that an earlier one holds."""
    left = remove_repeats(read_table(spark, data_dir, "documents"), 13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
