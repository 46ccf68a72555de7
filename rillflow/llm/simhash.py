"""Near-duplicates by SimHash, compared around the code words of a covering code."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import checkpointed, free_name, join_spread, text_or_empty, with_row
from rillflow.llm.components import connected

# The perfect Golay code: 23 bits, 12 of them free, every word within 3 bits of one code word.
GOLAY_BITS, GOLAY_RADIUS = 23, 3
GOLAY_GENERATOR = 0b101011100011
BLOCKS = 2  # code words of 46 of the 64 bits are the anchors


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """A 64-bit SimHash of the word shingles of ``text``.

    A-Z become lower case and words end at ASCII white space. A bit is 1 if it
    is set in over half of the shingles' XXH64 hashes, repeats included. A
    text of fewer words is one shingle; one without words gives 0.
    """
    import xxhash

    parts = text.encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-words].tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed)
                       for a, b in zip(starts, (ends[words - 1:] - 1).tolist() or [len(line)], strict=False)], "<u8")
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the code's generator; 0 for code words."""
    left = words.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        left ^= np.where(left >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return left


@lru_cache(maxsize=2)
def errors_by_syndrome(reach: int) -> list[list[tuple[int, int]]]:
    """For each remainder, the bit patterns of up to ``reach`` ones that lead to a code word."""
    words = np.arange(1 << GOLAY_BITS, dtype="int64")
    ones = np.bitwise_count(words)
    near = words[ones <= reach]
    out: list[list[tuple[int, int]]] = [[] for _ in range(1 << 11)]
    for remainder, pattern, weight in zip(syndromes(near).tolist(), near.tolist(),
                                          ones[ones <= reach].tolist(), strict=True):
        out[remainder].append((weight, pattern))
    return out


def anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors around each fingerprint: position in ``prints``, anchor, and whether it is the nearest.

    An anchor joins one code word for each 23-bit block. The nearest is within
    ``GOLAY_RADIUS`` bits per block; all that lie up to ``threshold`` bits further follow.
    """
    table = errors_by_syndrome(GOLAY_RADIUS + threshold)
    mask = (1 << GOLAY_BITS) - 1
    at = np.arange(len(prints))
    anchor, beyond = np.zeros(len(prints), "int64"), np.zeros(len(prints), "int64")
    for block in range(BLOCKS):
        word = (prints[at] >> np.uint64(block * GOLAY_BITS) & np.uint64(mask)).astype("int64")
        remainder = syndromes(word)
        counts = np.array([len(t) for t in table])
        firsts = np.cumsum(counts) - counts
        weight, pattern = np.array([e for t in table for e in t], "int64").T
        repeat = counts[remainder]
        nth = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        entry = np.repeat(firsts[remainder], repeat) + nth
        further = np.repeat(beyond, repeat) + np.maximum(weight[entry] - GOLAY_RADIUS, 0)
        keep = further <= threshold
        anchor = (np.repeat(anchor, repeat) << GOLAY_BITS | np.repeat(word, repeat) ^ pattern[entry])[keep]
        at, beyond = np.repeat(at, repeat)[keep], further[keep]
    return at, anchor, beyond == 0


def near_prints(prints: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``a, b`` of the distinct fingerprints in column ``print`` that differ in up to ``threshold`` bits.

    Two such fingerprints meet at the anchor nearest to either: the other one
    lies within the covering radius plus ``threshold`` of it. So each is filed
    once at its nearest anchor and copied to every anchor in that reach.
    """
    def spread(batches):
        for rows in batches:
            for start in range(0, len(rows), 20_000):
                part = rows["print"].to_numpy("int64")[start:start + 20_000]
                at, anchor, nearest = anchors(part.view("uint64"), threshold)
                yield pd.DataFrame({"anchor": anchor, "print": part[at], "nearest": nearest})

    filed = prints.select("print").mapInPandas(spread, "anchor long, print long, nearest boolean")
    home = filed.where("nearest").select("anchor", F.col("print").alias("a"))
    reach = filed.select("anchor", F.col("print").alias("b"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(reach, "anchor").where((F.col("a") < F.col("b")) & (differ <= threshold)).select("a", "b")


def near_copies(docs: DataFrame, words: int = 3, threshold: int = 2, id_col: str = "doc_id",
                text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Documents are first gathered by fingerprint, so copies cost nothing further
    on; only distinct fingerprints are compared. Fingerprints link at up to
    ``threshold`` differing bits, with no other check.

    Returns ``doc_id, fingerprint, component_id, kept, row``: 16 hex digits, the smallest
    doc_id of the group, and whether this row is the one that carries it. A null text
    counts as empty; texts without words share fingerprint 0. A null id is
    chosen only when the whole group has none. Other columns are ignored; an empty
    table gives an empty result. ``row_col`` names a column that identifies rows.
    """
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], "uint64").view("int64"))

    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = checkpointed(docs.select(F.col(id_col).alias("doc_id"), row.alias("row"),
                                    F.pandas_udf(prints_of, "long")(text_or_empty(text_col)).alias("print")))
    best = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")
    prints = checkpointed(rows.groupBy("print").agg(F.min(best).alias("best")))
    groups = connected(checkpointed(near_prints(prints, threshold)))
    # fingerprints in a group, and the smallest document of each group
    member = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "best", F.coalesce("component", "print").alias("component"))
    member = checkpointed(member)
    smallest = member.groupBy("component").agg(F.min("best").alias("first"))
    named = member.join(smallest, "component").select("print", "first")
    return join_spread(rows, named, "print", "row").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept"), "row")


def drop_near_copies(docs: DataFrame, words: int = 3, threshold: int = 2, id_col: str = "doc_id",
                     text_col: str = "text", row: Column | None = None) -> DataFrame:
    """``docs`` with the smallest document of each group alone, in its own columns.

    The rows are scanned twice. ``row`` names them alike in both scans, such as ``common.stored_row()`` for a
    table just read from files; without it, a numbered copy of ``docs`` is stored first.
    """
    name = free_name(docs, "row")
    numbered = with_row(docs, name, row)
    dropped = (near_copies(numbered, words, threshold, id_col, text_col, name)
               .where(~F.col("kept")).select(F.col("row").alias(name)))
    return numbered.join(dropped, name, "left_anti").select(*docs.columns)
