"""Words of many texts at once, as places in one buffer and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], "u8")


def mix(numbers: np.ndarray) -> np.ndarray:
    """A scrambled copy of 64-bit numbers, different for different ones."""
    out = numbers * _FIRST
    out ^= out >> np.uint64(29)
    out *= _SECOND
    out ^= out >> np.uint64(32)
    return out


@dataclass
class Words:
    """All words of a list of texts: the characters between spaces, tabs and line ends.

    Word ``i`` is ``buffer[begins[i]:ends[i]]``, belongs to text ``text[i]`` and hashes to ``hashes[i]``;
    the words of text ``t`` start at ``first[t]``.
    """

    buffer: bytes
    begins: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def read_words(texts: list[str]) -> Words:
    encoded = [text.encode() for text in texts]
    buffer = b" ".join(encoded)
    characters = np.frombuffer(buffer, "u1")
    inside = np.zeros(len(characters) + 2, bool)
    inside[1:-1] = (characters != 0x20) & (characters - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    first = np.searchsorted(begins, starts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(buffer, begins, ends, text, first, _hashes(buffer, begins, ends))


def _hashes(buffer: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Reads eight bytes of every word at a time, going on with those that are longer."""
    eight = np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=(1,))
    length = ends - begins
    hashes = mix(length.astype("u8"))
    longer, done = np.arange(len(begins)), 0
    while len(longer):
        left = length[longer] - done
        part = eight[begins[longer] + done] & _LOW_BYTES[np.minimum(left, 8)]
        hashes[longer] = mix(hashes[longer] ^ part)
        longer, done = longer[left > 8], done + 8
    return hashes


def window_keys(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit keys for every stretch of ``length`` words."""
    count = max(len(hashes) - length + 1, 0)
    one, two, again = np.zeros(count, "u8"), np.zeros(count, "u8"), mix(~hashes)
    for i in range(length):
        one = one * _FIRST + hashes[i:i + count]
        two = two * _SECOND + again[i:i + count]
    return mix(one), mix(two)


def by_size(batches: Iterator[pd.DataFrame], column: str, most: int) -> Iterator[pd.DataFrame]:
    """The rows of each batch in parts whose texts hold about ``most`` characters; a longer text is a part's last."""
    for rows in batches:
        length = rows[column].str.len()
        for _, part in rows.groupby((length.cumsum() - length) // most):
            yield part
