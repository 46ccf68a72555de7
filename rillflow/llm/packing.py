"""Packing pieces of text into training sequences by fitted length patterns."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rillflow.llm.common import checkpointed, free_name, with_row
from rillflow.llm.tokens import token_pieces

PIECES_PER_BLOCK = 50_000
BINS = 64
MOST_PARTS = 4


@lru_cache(maxsize=4)
def length_patterns(bins: int = BINS, most: int = MOST_PARTS) -> np.ndarray:
    """Every way to fill ``bins`` units with at most ``most`` parts: counts per part size."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int) -> None:
        if not left:
            found.append(parts)
        elif len(parts) < most:
            for size in range(min(left, parts[-1] if parts else left), 0, -1):
                if size * (most - len(parts)) < left:
                    break
                extend([*parts, size], left - size)

    extend([], bins)
    return np.stack([np.bincount(p, minlength=bins + 1)[1:] for p in found], axis=1).astype(float)


def nonnegative_fit(a: np.ndarray, b: np.ndarray, most_steps: int = 1000) -> np.ndarray:
    """The x >= 0 with the least squared error of ``a @ x - b``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(most_steps):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-8 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (trial <= 1e-12)
            if not below.any():
                x = trial
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x += step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


class Shelf:
    """Items kept by a whole number, to find the nearest number that has any."""

    def __init__(self, top: int) -> None:
        self.items: list[list[int]] = [[] for _ in range(top + 1)]
        self.held = 0  # bit n is set while number n has items

    def put(self, number: int, item: int) -> None:
        self.items[number].append(item)
        self.held |= 1 << number

    def take(self, number: int) -> int:
        item = self.items[number].pop()
        if not self.items[number]:
            self.held ^= 1 << number
        return item

    def at_most(self, number: int) -> int:
        """The largest number up to this one that has items, or -1."""
        return (self.held & ((2 << number) - 1)).bit_length() - 1

    def at_least(self, number: int) -> int:
        """The smallest number from this one on that has items, or -1."""
        above = self.held >> number
        return number + (above & -above).bit_length() - 1 if above else -1


def pack_lengths(lengths: np.ndarray, capacity: int, bins: int = BINS,
                 spare: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length.

    Lengths are counted in ``bins`` classes. Repeat counts of the patterns that
    fill a sequence are fitted to that histogram and rounded. Each repeat takes
    the longest piece of each class, and for its last part the longest piece
    that still fits; a pattern ends early once that would leave more than
    ``spare`` places empty. The residual pieces go, longest first, into the
    fullest sequence that has room, or open a new one.
    """
    size = lengths.tolist()
    waiting = Shelf(capacity)
    for piece, length in enumerate(size):
        waiting.put(length, piece)
    patterns = length_patterns(bins)
    counts = np.bincount(-(-lengths * bins // capacity), minlength=bins + 1)[1:]
    fitted = np.rint(nonnegative_fit(patterns, counts.astype(float))).astype(int)

    sequence, offset = np.empty(len(lengths), "int64"), np.empty(len(lengths), "int64")
    used: list[int] = []

    def put(piece: int, to: int) -> None:
        sequence[piece], offset[piece] = to, used[to]
        used[to] += size[piece]

    for k in np.flatnonzero(fitted):
        *parts, _ = np.repeat(np.arange(1, bins + 1), patterns[:, k].astype(int))[::-1].tolist()
        for _ in range(fitted[k]):
            chosen, room = [], capacity
            for part in parts:
                length = waiting.at_most(part * capacity // bins)
                if length > (part - 1) * capacity // bins:
                    chosen.append(waiting.take(length))
                    room -= length
            length = waiting.at_most(room)
            if len(chosen) < len(parts) or length < max(1, room - spare):
                for piece in chosen:
                    waiting.put(size[piece], piece)
                break
            used.append(0)
            for piece in [*chosen, waiting.take(length)]:
                put(piece, len(used) - 1)

    rooms = Shelf(capacity)
    for i, u in enumerate(used):
        rooms.put(capacity - u, i)
    while waiting.held:
        length = waiting.at_most(capacity)
        room = rooms.at_least(length)
        if room < 0:
            used.append(0)
            room, to = capacity, len(used) - 1
        else:
            to = rooms.take(room)
        put(waiting.take(length), to)
        rooms.put(room - length, to)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length",
                pieces_per_block: int = PIECES_PER_BLOCK) -> DataFrame:
    """``pieces`` with the sequence that each belongs to and its offset there.

    Pieces are dealt at random over blocks of about ``pieces_per_block``, which are
    packed independently: the memory of a task does not grow with the table,
    and a block wastes at most about one sequence more than one packing of everything.
    ``pieces`` should be narrow; keep token ids elsewhere and join them later.

    Adds ``sequence_id`` and ``offset`` (an underscore follows where a column has that
    name). Lengths must lie between 1 and ``capacity``. Equal lengths and
    repeated rows are packed like any others; an empty table stays empty.
    """
    pieces = checkpointed(pieces)
    blocks = -(-pieces.count() // pieces_per_block) or 1
    block, sequence, offset = (free_name(pieces, c) for c in ("block", "sequence_id", "offset"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows[length_col].to_numpy("int64")
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        number, start = pack_lengths(lengths, capacity)
        first = int(rows[block].iloc[0]) << 32
        return rows.drop(columns=block).assign(**{sequence: number + first, offset: start})

    schema = StructType([*pieces.schema.fields, StructField(sequence, LongType()), StructField(offset, LongType())])
    dealt = pieces.withColumn(block, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    return dealt.groupBy(block).applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", row: Column | None = None) -> DataFrame:
    """Training sequences: every piece of every document with its token ids and its place.

    Only lengths are dealt over blocks; the ids are made again and joined with
    their places, so they are shuffled once. ``row`` names the rows alike in both scans, such as
    ``common.stored_row()`` for a table just read from files; without it, a numbered copy of ``docs`` is stored first.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``. Ordered by offset, the
    pieces of a sequence follow each other without gaps.
    """
    name = free_name(docs, "row")
    pieces = token_pieces(with_row(docs, name, row), ranks_file, capacity, id_col, text_col, F.col(name))
    places = pack_pieces(pieces.select("row", "piece", "length"), capacity).drop("length")
    return pieces.join(places, ["row", "piece"]).drop("row").select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
