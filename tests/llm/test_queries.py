"""The corpus jobs over stored tables: every column against a plain computation from the documents."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from rillflow.llm import queries
from rillflow.llm.common import read_table

needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()}


@needs_vocabulary
def test_pieces_and_their_original_bytes(spark, small_dir, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    rows = queries.subword_documents(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = model.encode(text, add_eos=True)
        assert r.n_tokens == len(ids) == len(r.begins) == len(r.ends)
        assert r.ids_sha256 == sha256(" ".join(map(str, ids)))
        assert r.decoded_sha256 == sha256(model.decode(ids))
        if text.isascii():
            covered = "".join(text[b:e] for b, e in zip(r.begins, r.ends, strict=True))
            assert "".join(covered.split()) == "".join(text.split())


@needs_vocabulary
def test_packed_pieces_hold_every_id(spark, small_dir, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, small_dir).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for doc_id, held in pieces.items():
        at = 0
        for n, r in enumerate(sorted(held, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[doc_id][r.start:at], "<u4").tobytes())
        assert at == len(ids[doc_id]) and (len(held) == 1 or at > 2048)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_copies_and_shards(spark, small_dir, texts):
    same = defaultdict(list)
    for doc_id, text in texts.items():
        same[text or ""].append(doc_id)
    rows = queries.exact_copies(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size, r.kept) == (max(same[text]), len(same[text]), r.doc_id == max(same[text]))
        assert r.text_sha256 == sha256(text)
    slots = defaultdict(list)
    for r in queries.document_shards(spark, small_dir).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(texts) and set(slots) == set(range(8))
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())


def test_folds_follow_the_id(spark, small_dir, texts):
    for job, folds, held, columns in [(queries.document_quality, 3, 1, {"predicted"}),
                                      (queries.document_languages, 4, 2, {"lang_pred"})]:
        rows = job(spark, small_dir).collect()
        assert len(rows) == len(texts) and columns <= set(rows[0].asDict())
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
            assert 0 <= r.score <= 1
