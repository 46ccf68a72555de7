"""Byte-level BPE token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import text_or_empty

# The vocabulary's own split of a text into words, numbers, signs and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The split gives up on about a million white-space characters in a row, so longer runs than this are cut out
# before. A run's last character belongs to what follows, if anything does.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
END_ID = 0
END_OF_TEXT = "<|endoftext|>"  # the one string with an id of its own, the number after the last merge
TEXTS_AT_ONCE = 500


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: len(merges)})


def token_ids(text: str, ranks: bytes) -> list[int]:
    """The ids of a text, however long its runs of white space are."""
    encoding, ids, start = load_encoding(ranks), [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode(text[start:run.start()], allowed_special="all")
        ids += load_encoding(ranks, r"\s+").encode_ordinary(text[run.start():end])
        start = end
    return ids + encoding.encode(text[start:], allowed_special="all")


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text", row: Column | None = None) -> DataFrame:
    """Token ids of every text, ended by ``END_ID`` and cut to at most ``capacity``.

    ``ranks_file`` holds the vocabulary as merge ranks. ``END_OF_TEXT`` in a text has
    its own id. Only longer documents are cut: the first piece takes what is
    left over, all others are full.

    Returns ``doc_id, row, piece, start, length, ids``; ``row`` tells repeated
    documents apart (see ``common.stored_row`` for numbers that outlast a scan) and ``ids`` holds little-endian unsigned 32-bit numbers. A null
    or empty text is one piece with the end id alone. Other columns are ignored.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                out: dict[str, list] = {"at": [], "piece": [], "start": [], "length": [], "ids": []}
                for i, text in enumerate(batch.column("text").to_pylist()):
                    ids = np.array([*token_ids(text, ranks.value), END_ID], "<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    start = 0
                    for piece, end in enumerate(ends if len(ids) > capacity else [len(ids)]):
                        for name, value in zip(out, (i, piece, start, end - start, ids[start:end].tobytes()),
                                               strict=True):
                            out[name].append(value)
                        start = end
                at_row = pa.array(out.pop("at"), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at_row), batch.column("row").take(at_row),
                     pa.array(out["piece"], pa.int32()), pa.array(out["start"], pa.int64()),
                     pa.array(out["length"], pa.int64()), pa.array(out["ids"], pa.binary())],
                    ["doc_id", "row", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), (F.monotonically_increasing_id() if row is None else row).alias("row"),
                       text_or_empty(text_col).alias("text"))
    kind, number = (rows.schema[c].dataType.simpleString() for c in ("doc_id", "row"))
    return rows.mapInArrow(encode, f"doc_id {kind}, row {number}, piece int, start long, length long, ids binary")
