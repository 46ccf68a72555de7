"""Stretches of a text that say the same thing over and over, found with suffix trees."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import text_or_empty
from rillflow.llm.words import Words, by_size, mix, read_words, window_keys

PERIODS = 3  # a run holds its period at least so many times
BLOCK = 2_000_000  # characters that a task looks at together


class SuffixTree:
    """Ukkonen's suffix tree of positive symbols, with a zero as the end mark.

    ``lce`` gives the length of the longest common extension of two suffixes in constant time: the
    depth of their lowest common ancestor, the least depth between them on the Euler tour.
    """

    def __init__(self, symbols: list[int]) -> None:
        self.text = [*symbols, 0]
        self._build()
        depths, self.place = self._tour(sorted)
        self.levels = [np.array(depths, "int32")]
        while 2 << len(self.levels) - 1 <= len(depths):
            half, below = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def _build(self) -> None:
        text, size = self.text, len(self.text)
        begin, end, link, children = [0], [0], [0], [{}]
        node = edge = along = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = at
                below = children[node]
                child = below.get(text[edge])
                if child is None:
                    below[text[edge]] = len(begin)
                    link[unlinked], unlinked = node, 0
                else:
                    width = end[child] - begin[child]
                    if along >= width:
                        node, edge, along = child, edge + width, along - width
                        continue
                    middle = begin[child] + along
                    if text[middle] == symbol:
                        link[unlinked] = node
                        along += 1
                        break
                    split = len(begin)
                    below[text[edge]] = split
                    begin.append(begin[child])
                    end.append(middle)
                    link.append(0)
                    children.append({text[middle]: child, symbol: split + 1})
                    begin[child] = middle
                    link[unlinked], unlinked = split, split
                begin.append(at)
                end.append(size)
                link.append(0)
                children.append(None)
                waiting -= 1
                link[0] = 0
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1
            link[0] = 0
        self.begin, self.end, self.children = begin, end, children

    def _tour(self, order) -> tuple[list[int], np.ndarray]:
        """String depths along the Euler tour, children taken in ``order``, and where each suffix stands on it."""
        begin, end, children, size = self.begin, self.end, self.children, len(self.text)
        tour, place, depth, stack = [], [0] * size, [0] * len(begin), [0]
        while stack:
            node = stack.pop()
            if node < 0:  # back from a child
                tour.append(depth[~node])
                continue
            here = depth[node]
            below = children[node]
            if below is None:
                place[size - here] = len(tour)
            else:
                for symbol in reversed(order(below)):
                    child = below[symbol]
                    depth[child] = here + end[child] - begin[child]
                    stack += (~node, child)
            tour.append(here)
        return tour, np.array(place)

    def lce(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        low, high = np.sort([self.place[one], self.place[two]], axis=0)
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), "int64")
        for number in np.unique(level):
            held, least = level == number, self.levels[number]
            out[held] = np.minimum(least[low[held]], least[high[held] + 1 - (1 << number)])
        return out

    def lyndon_lengths(self, rising: bool) -> np.ndarray:
        """The longest Lyndon word at each place, under the order of the symbols or the opposite one.

        It ends where the next smaller suffix begins. The end mark is the smallest symbol in both orders.
        """
        rank = self.place if rising else self._tour(lambda symbols: sorted(symbols, key=lambda s: (s > 0, -s)))[1]
        rank, stop, stack = rank.tolist(), [0] * len(rank), []
        for at, value in enumerate(rank):
            while stack and rank[stack[-1]] > value:
                stop[stack.pop()] = at
            stack.append(at)
        return np.array(stop[:-1]) - np.arange(len(stop) - 1)


def runs_of(symbols: np.ndarray, shortest: int) -> np.ndarray:
    """All runs (start, length, period) of positive symbols, ordered.

    The first period of a run holds a Lyndon word, under one of two opposite orders, that is the longest
    one at its place. So each place and order gives one candidate, extended as far as it repeats.
    """
    size, at = len(symbols), np.arange(len(symbols))
    tree, reverse = SuffixTree(symbols.tolist()), SuffixTree(symbols[::-1].tolist())
    found = []
    for rising in (True, False):
        period = tree.lyndon_lengths(rising)
        near = period * PERIODS <= size
        start, period = at[near], period[near]
        end = start + period + tree.lce(start, start + period)
        start = start - reverse.lce(size - start, size - start - period)
        length = end - start
        enough = length >= np.maximum(shortest, PERIODS * period)
        found.append(np.stack([start, length, period], axis=1)[enough])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_stretches(words: Words, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one words of the stretches outside which no run can lie.

    Every window of a third of ``shortest`` words in a run occurs in that run twice. So
    windows that occur once in their stretch are no part of a run, and cut it.
    """
    window = max(1, shortest // PERIODS)
    count = max(len(words.text) - window + 1, 0)
    at = np.flatnonzero(words.text[:count] == words.text[window - 1:window - 1 + count])
    keys = window_keys(words.hashes, window)[0][at]
    stretch = words.text[at]
    while True:
        own = mix(stretch.astype("u8")) ^ keys
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at, keys, stretch = at[twice], keys[twice], stretch[twice]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (stretch[1:] != stretch[:-1])
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(at)))
        stretch = np.repeat(np.arange(len(begin)), length)
        long = length + window - 1 >= shortest
        if twice.all() and long.all():
            return at[begin], at[begin] + length + window - 1
        held = long[stretch]
        at, keys, stretch = at[held], keys[held], stretch[held]


def find_runs(docs: DataFrame, shortest: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    A run is a stretch of at least ``shortest`` words that repeats its smallest period three times or
    more and cannot be extended. Suffix trees are built for those stretches alone whose windows
    all occur twice, as no run lies elsewhere; most texts have none.

    Returns ``doc_id, n_words, runs, text`` for every row. ``runs`` is an array of ``start, length, period``,
    counted in words and ordered by start and period; ``text`` holds the words left, joined by
    single spaces. A null or empty text has no words and no runs. Rows with equal ids are
    independent; an empty table gives an empty result; other columns are ignored.
    """
    if shortest < PERIODS:
        raise ValueError(f"a run has at least {PERIODS} words")
    parts = ["start", "length", "period"]

    def search(batches):
        for docs in by_size(batches, "text", BLOCK):
            words = read_words(docs["text"].tolist())
            found: dict[int, list[np.ndarray]] = {}
            for begin, end in zip(*repeating_stretches(words, shortest), strict=True):
                symbols = np.unique(words.hashes[begin:end], return_inverse=True)[1] + 1
                text = words.text[begin]
                runs = runs_of(symbols, shortest) + [begin - words.first[text], 0, 0]
                found.setdefault(text, []).append(runs)
            rows = []
            for number, text in enumerate(docs["text"]):
                kept = text.encode().split()
                size, runs = len(kept), np.concatenate(found.get(number, [np.empty((0, 3), "int64")]))
                if len(runs):
                    covered = np.zeros(size + 1, "int64")
                    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
                    kept = compress(kept, np.cumsum(covered[:-1]) == 0)
                rows.append((size, *runs.T, b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_words", *parts, "text"]).assign(doc_id=docs["doc_id"].to_numpy())

    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    lists = ", ".join(f"{part} array<long>" for part in parts)
    return rows.mapInPandas(search, f"doc_id {kind}, n_words long, {lists}, text string").select(
        "doc_id", "n_words", F.arrays_zip(*parts).alias("runs"), "text")
