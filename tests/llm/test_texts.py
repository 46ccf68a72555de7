"""Tokens, packing, scores and personal data of single texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import language, packing, personal, quality, subwords
from rillflow.llm.neighbours import nearest_neighbours
from rillflow.llm.tokens import token_ids, token_pieces

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


@needs_vocabulary
def test_packed_pieces_restore_every_document(odd_docs, odd_texts, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    ranks = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    rows = packing.pack_documents(odd_docs, ranks).toPandas().sort_values(["piece"])
    expected = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t in odd_texts)
    found = {}
    pieces = token_pieces(odd_docs, ranks).toPandas().sort_values("piece")
    for row, ids in zip(pieces["row"], pieces["ids"], strict=True):
        found.setdefault(row, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert sorted(found.values()) == expected
    assert sorted(rows["ids"]) == sorted(pieces["ids"])
    assert (rows["length"] * 4 == rows["ids"].map(len)).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 2048
    assert (rows[rows["piece"] > 0]["length"] == 2048).all()
    assert packing.pack_documents(no_docs, ranks).count() == 0


@needs_vocabulary
@pytest.mark.parametrize("text", ["a" + " " * 1_100_000 + "b  c", "\n" * 1_100_000, " " * 100_000 + ".\u3000\x1c x",
                                  "a <|endoftext|> b<|endoftext|>"])
def test_unusual_texts_are_encoded(text):
    from tokenizers import Tokenizer

    with open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb") as f:
        found = token_ids(text, f.read())
    assert found == Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids


def test_nonnegative_fit_finds_an_exact_solution():
    random = np.random.default_rng(1)
    a, x = random.random((12, 40)), np.zeros(40)
    x[[3, 8, 20]] = [2.0, 5.0, 1.0]
    fitted = packing.nonnegative_fit(a, a @ x)
    assert (fitted >= 0).all()
    assert np.allclose(a @ fitted, a @ x, atol=1e-6)


def test_packing_is_close_to_the_lower_bound():
    lengths = np.random.default_rng(2).integers(1, 2049, 8000)
    sequence, _ = packing.pack_lengths(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert len(np.unique(sequence)) <= 1.01 * lengths.sum() / 2048 + 1


def test_packing_keeps_clashing_columns(spark):
    rows = spark.createDataFrame([(5, 1, 2, 3)] * 4, "length long, block int, offset int, sequence_id int")
    packed = packing.pack_pieces(rows, 10, pieces_per_block=3)
    assert packed.columns == ["length", "block", "offset", "sequence_id", "sequence_id_", "offset_"]
    assert packed.where("block = 1 and offset = 2").count() == 4


@needs_vocabulary
def test_pieces_cover_the_original_bytes(odd_docs, odd_texts, no_docs):
    from sentencepiece import SentencePieceProcessor

    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    rows = subwords.encode_texts(odd_docs, model).collect()
    expected = sorted(library.encode(t or "", add_eos=True) for _, t in odd_texts)
    assert sorted(r.ids for r in rows) == expected
    for r in rows:
        text = r.decoded.encode()
        assert r.decoded == library.decode(r.ids)
        pieces = [text[a:b] for a, b in zip(r.begins, r.ends, strict=True)]
        assert b"".join(pieces) == text
    assert subwords.encode_texts(no_docs, model).count() == 0


def test_normaliser_follows_a_compiled_map():
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto()
    proto.ParseFromString(SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto())
    characters = subwords.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ("Ａ ﬁne①day", "  two   spaces ", "ｶﾞ é É", "plain", " ", "", "x　​y"):
        library = SentencePieceNormalizer(rule_name="nmt_nfkc_cf", add_dummy_prefix=True, escape_whitespaces=True,
                                          remove_extra_whitespaces=True)
        normal, source = subwords.Normaliser(characters, True, True)(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(source) == len(normal) + 1
        assert (np.diff(source) >= 0).all()


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    return [("email", *m.span()) for m in EMAIL.finditer(text)] + \
        [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))] + \
        [("card", *m.span()) for m in CARD.finditer(text)
         if 16 <= len(digits(m)) <= 19 and personal.passes_luhn(digits(m))] + \
        [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_anchors_find_what_whole_scans_find():
    random.seed(19)
    # made-up fragments that run into each other
    parts = ["a.b@c.de", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+", " ", "-",
             "7", "é", "x@y", "..", "000.0.0.1", "5500005555555559", "(", "_", "\n", "+49-30-1234567"]
    for _ in range(4000):
        text = "".join(random.choices(parts, k=random.randrange(1, 9)))
        assert [s for s in personal.find_spans(text) if s[0] in personal.BASE_KINDS] == plain_spans(text), text


def test_cues_and_masking():
    # made-up accounts and keys
    text = ('IBAN DE89 3704 0044 0532 0130 00, account no. 12345678; ftp://me:pw@host.example/x token = "abcdef0123456789" '
            "IBAN DE00 3704 0044 0532 0130 00 https://host.example/a")
    spans = personal.find_spans(text)
    assert {k: text[a:b] for k, a, b in spans if k not in personal.BASE_KINDS} == {
        "iban": "DE89 3704 0044 0532 0130 00", "account": "12345678", "login": "ftp://me:pw@host.example",
        "secret": "abcdef0123456789"}
    masked = personal.mask_spans(text, spans)
    assert "12345678" not in masked and "[login]/x" in masked and masked.endswith("https://host.example/a")
    assert personal.mask_spans("clean", []) == "clean"


def test_personal_data_of_odd_documents(odd_docs, odd_texts):
    rows = odd_docs.select("text", personal.personal_spans().alias("s"), personal.masked_text().alias("m")).collect()
    assert len(rows) == len(odd_texts)
    assert all(r.s == [] and r.m == r.text for r in rows)


def test_quality_tells_held_out_junk(spark, odd_docs, odd_texts, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    held = F.xxhash64("doc_id") % 4 == 0
    model = quality.train_quality(docs, labels.where(~held))
    judged = docs.join(labels.where(held), "doc_id").select("quality", quality.quality_score(model).alias("score"))
    rows = judged.where("quality is not null").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.95
    scores = [r.s for r in odd_docs.select(quality.quality_score(model).alias("s")).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)


def test_quality_without_labels(spark, no_docs, odd_docs):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    for docs in (no_docs, odd_docs):
        model = quality.train_quality(docs, none)
        assert {r.s for r in odd_docs.select(quality.quality_score(model).alias("s")).collect()} == {0.5}


def test_language_of_held_out_and_mixed_texts(spark, odd_docs, odd_texts, no_docs, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("lang is not null")
    held = F.xxhash64("doc_id") % 4 == 0
    model = language.train_languages(docs.where(~held), per_language=60)
    rows = language.detect_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    texts = {r.lang: r.text for r in docs.where("length(text) between 900 and 3000").collect()}
    mixed = [(1, " ".join([*texts["en"].split()[:100], *texts["de"].split()[:50]]))]
    shares = language.detect_languages(spark.createDataFrame(mixed, "doc_id long, text string"), model).first()
    assert shares.lang_pred == "en" and 0.2 < shares.shares["de"] < 0.45
    odd = language.detect_languages(odd_docs, model).collect()
    assert len(odd) == len(odd_texts)
    assert {r.lang_pred for r in odd if r.doc_id in (3, 4)} == {"und"}
    assert language.detect_languages(no_docs, model).count() == 0


def test_language_without_labels(odd_docs):
    model = language.train_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.detect_languages(odd_docs, model).collect()} == {"und"}


def test_forward_backward_against_all_paths():
    random = np.random.default_rng(4)
    model = language.LanguageModel(["a", "b"], random.normal(size=(1 << language.GRAM_BITS, 2)).astype("float32"),
                                   {}, np.zeros((0, 2), "float32"), random.normal(size=(2, 2)))
    words = ["one", "zwei", "tres", "four"]
    scores, moves = model.word_scores(words), np.exp(model.moves)
    total, share = 0.0, np.zeros(2)
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.prod([scores[t, s] for t, s in enumerate(path)]) * np.prod([moves[p] for p in zip(path, path[1:])])
        total += weight
        share += weight * np.bincount(path, minlength=2) / 4
    assert np.allclose(model.shares([["one"], words, []])[1], share / total, atol=1e-4)


def test_neighbours_against_all_distances(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(3000, 24)).round(3)
    vectors[1000:2000] = vectors[0]
    values = [v.tolist() for v in vectors] + [None, [0.0] * 24, [float("nan")] * 24, [1.0] * 3, [None] * 24]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)],
                                  "vec_id long, embedding array<double>, list int")
    rows = nearest_neighbours(table, F.col("vec_id") % 100 == 0, 10, sample=500, rows_per_block=400).toPandas()
    hits = 0
    for query, found in rows.groupby("query_id"):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(3000), apart))[:10]
        found = found.sort_values("rank")
        assert list(found["rank"]) == list(range(1, 11))
        assert np.allclose(found["score"], apart[found["vec_id"]])
        hits += len(set(best) & set(found["vec_id"]))
    assert hits >= 0.9 * len(rows) and rows["query_id"].nunique() == 30
    few = nearest_neighbours(table.where("vec_id < 4 or vec_id >= 3000"), F.lit(True)).count()
    assert few == 4 * 3
    assert nearest_neighbours(table.where("vec_id < 0"), F.lit(True)).count() == 0
