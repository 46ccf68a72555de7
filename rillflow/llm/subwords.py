"""SentencePiece encoding that keeps each piece's place in the original text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import text_or_empty

SPACE_MARK = "▁".encode()  # stands for a space in pieces
UNKNOWN_PIECE, CONTROL_PIECE, BYTE_PIECE = 2, 3, 6  # piece types of the model format
TEXTS_AT_ONCE = 500


class CharacterMap:
    """A compiled character map: a double-array trie from byte strings to replacements.

    The first four bytes give the size of the trie, an array of 32-bit units;
    zero-terminated replacement strings follow it.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest mapped string that starts at ``at``; 0 if none."""
        found = (0, b"")
        if not self.units:
            return found

        def step(unit: int) -> int:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        node = step(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = (i + 1 - at, self.texts[start:self.texts.index(b"\0", start)])
        return found


@dataclass
class Normaliser:
    """Normalised bytes of a text, each with the place in the original it came from."""

    characters: CharacterMap
    dummy_prefix: bool
    squeeze_spaces: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and one original offset per byte and for its end."""
        if not text:
            return b"", np.zeros(1, "int64")
        if not self.characters.units and not self.squeeze_spaces:
            # no replacements: only spaces change their length
            raw = np.frombuffer(text, "u1")
            width = np.where(raw == 0x20, len(SPACE_MARK), 1)
            source = np.repeat(np.arange(len(raw)), width)
            prefix = len(SPACE_MARK) * self.dummy_prefix
            return (SPACE_MARK * self.dummy_prefix + text.replace(b" ", SPACE_MARK),
                    np.concatenate([np.zeros(prefix, "int64"), source, [len(raw)]]))
        return self._mapped(text)

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        steps, at = [], 0
        while at < len(text):
            length, new = self.characters.longest_prefix(text, at)
            if not length:
                first = text[at]
                length = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                new = text[at:at + length]
            steps.append((at, new))
            at += length
        end = len(text)
        if self.squeeze_spaces:
            while steps and not steps[0][1].strip(b" "):
                steps.pop(0)
            while steps and steps[-1][1].endswith(b" "):
                end, new = steps.pop()
                if new.rstrip(b" "):
                    steps.append((end, new.rstrip(b" ")))
                    end += len(new.rstrip(b" "))
                    break
        out, source = bytearray(), []
        if steps and self.dummy_prefix:
            out += SPACE_MARK
            source += [steps[0][0]] * len(SPACE_MARK)
        after_space = self.squeeze_spaces
        for at, new in steps:
            if after_space:
                new = new.lstrip(b" ")
            if new:
                marked = new.replace(b" ", SPACE_MARK)
                out += marked
                source += [at] * len(marked)
                after_space = self.squeeze_spaces and new.endswith(b" ")
        return bytes(out), np.array([*source, end], "int64")


@dataclass
class Encoder:
    """A SentencePiece model with the alignment of its pieces."""

    processor: object
    normalise: Normaliser
    piece_bytes: np.ndarray  # bytes of normalised text that a piece covers
    end_id: int

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids with an end id, and the byte span in the original text of each."""
        out = []
        for text, ids in zip(texts, self.processor.encode(texts, num_threads=1), strict=True):
            ids = np.array(ids, "int32")
            normal, source = self.normalise(text.encode())
            upto = np.cumsum(self.piece_bytes[ids])
            if len(ids) and upto[-1] != len(normal):
                raise ValueError("the pieces do not cover the normalised text")
            begin = np.concatenate([[0], upto]).astype("int64")
            spans = source[begin]
            end = len(text.encode())
            out.append((np.append(ids, self.end_id).astype("int32"),
                        np.append(spans[:-1], end), np.append(spans[1:], end)))
        return out


@lru_cache(maxsize=2)
def load_encoder(model: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto()
    proto.ParseFromString(model)
    if not proto.trainer_spec.byte_fallback:
        raise ValueError("the model must fall back to bytes: an unknown piece has no fixed length")
    width = {BYTE_PIECE: lambda piece: 1, CONTROL_PIECE: lambda piece: 0, UNKNOWN_PIECE: lambda piece: 0}
    lengths = [width.get(p.type, lambda piece: len(piece.encode()))(p.piece) for p in proto.pieces]
    rules = proto.normalizer_spec
    return Encoder(SentencePieceProcessor(model_proto=model),
                   Normaliser(CharacterMap(rules.precompiled_charsmap), rules.add_dummy_prefix,
                              rules.remove_extra_whitespaces),
                   np.array(lengths), proto.trainer_spec.eos_id)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text, the original bytes of each piece, and the text decoded again.

    Ids are exactly the model's, followed by the end id. The text is normalised
    by the longest entry of the model's character map that matches at each
    place, remembering where every normalised byte came from; a piece then
    covers a stretch of normalised bytes and so a span of the original.
    A character that falls back to bytes gives one span per byte.

    Returns ``doc_id, ids, begins, ends, decoded``; spans are UTF-8 byte offsets and
    the end id's span is empty. A null text counts as empty and gives the end id
    alone. Repeated rows are encoded like any others; other columns are ignored.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        encoder = load_encoder(model.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                found = encoder.encode(batch.column("text").to_pylist())
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part).astype("int32")))
                         for part in zip(*found, strict=True)]
                decoded = encoder.processor.decode([ids.tolist() for ids, _, _ in found], num_threads=1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists, pa.array(decoded, pa.string())],
                                                 ["doc_id", "ids", "begins", "ends", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, begins array<int>, ends array<int>, decoded string")
