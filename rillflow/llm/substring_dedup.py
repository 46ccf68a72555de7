"""Passages that repeat across documents, found by dealing out stretches of words by their minimisers."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import text_or_empty
from rillflow.llm.words import Words, by_size, mix, read_words, window_keys

WINDOW = 13
MINIMISER = 2  # words
BLOCK = 3_000_000  # characters that a task looks at together
LONGEST = 4096  # windows in one packed string
NO_ID = -(1 << 63)
STRETCH = "minimiser long, doc_id long, print long, start long, windows long, words string"
REPEAT = "doc_id long, print long, start long, windows long"


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    count = max(len(values) - width + 1, 0)
    least = values[:count].copy()
    for i in range(1, width):
        np.minimum(least, values[i:i + count], out=least)
    return least


def whole_windows(words: Words, window: int) -> np.ndarray:
    """Whether the window that starts at each word ends in the same text."""
    count = max(len(words.text) - window + 1, 0)
    return words.text[:count] == words.text[window - 1:window - 1 + count]


def first_holders(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each window, given by two keys, the place of the first equal one."""
    order = np.lexsort((two, one))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    first = np.empty(len(order), "int64")
    first[order] = order[fresh][np.cumsum(fresh) - 1]
    return first


def runs(starts: np.ndarray, *apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive ``starts`` begin that agree in every array of ``apart``, and their lengths."""
    new = np.ones(len(starts), bool)
    new[1:] = np.diff(starts) != 1
    for values in apart:
        new[1:] |= values[1:] != values[:-1]
    begin = np.flatnonzero(new)
    return begin, np.diff(np.append(begin, len(starts)))


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of windows (``doc_id, print, start, windows``) that also start in a document with a smaller id.

    ``docs`` has the columns ``doc_id, print, text``. The smallest hash among the neighbouring
    words of a window is its minimiser. Consecutive windows with the same one travel as one
    string of words, so a word is sent about three times and not ``window`` times, and equal
    windows meet. There they are sorted with the smallest document first.

    Every task first drops the windows that its own block of texts holds in a smaller document.
    A passage of a million copies is therefore sent once per block, and a bucket, which is read
    as a stream, only keeps the different windows of one minimiser in memory.
    """
    places = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                       for name, kind in (column.split() for column in STRETCH.split(", "))])

    def cut(docs: pd.DataFrame) -> pa.Table:
        """Repeats within the block (without words), and the strings of all other windows."""
        docs = docs.sort_values("doc_id", kind="stable")
        words = read_words(docs["text"].tolist())
        ids, prints = docs["doc_id"].to_numpy(), docs["print"].to_numpy()
        starts = np.flatnonzero(whole_windows(words, window))
        text = words.text[starts]
        first = first_holders(*(keys[starts] for keys in window_keys(words.hashes, window)))
        repeated = ids[text] > ids[text[first]]

        pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) if len(words.hashes) else words.hashes
        least = least_within(pairs, window - MINIMISER + 1)[starts]
        tables = []
        for held in (repeated, ~repeated):
            at = starts[held]
            apart = [text[held]] if held is repeated else [text[held], least[held], at // LONGEST]
            begin, length = runs(at, *apart)
            at, row = at[begin], text[held][begin]
            strings = None if held is repeated else [
                words.buffer[a:b].decode() for a, b in
                zip(words.begins[at].tolist(), words.ends[at + length + window - 2].tolist(), strict=True)]
            tables.append(pa.table([
                pa.nulls(len(at), pa.int64()) if held is repeated else least[held][begin].view("int64"),
                ids[row], prints[row], at - words.first[row], length,
                pa.nulls(len(at), pa.string()) if held is repeated else pa.array(strings, pa.string())], kinds))
        return pa.concat_tables(tables)

    def pack(batches):
        packing = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        for docs in by_size(batches, "text", BLOCK):
            table = cut(docs)
            place = table["minimiser"].fill_null(0).to_numpy().view("u8") % np.uint64(places)
            order = np.argsort(place, kind="stable")
            table, (filled, first) = table.take(order), np.unique(place[order], return_index=True)
            packed, edges = [], np.append(first, len(order))
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, kinds, options=packing) as out:
                    out.write_table(table.slice(begin, end - begin).combine_chunks())
                packed.append(sink.getvalue().to_pybytes())
            yield pd.DataFrame({"place": filled.astype("int32"), "packed": packed})

    def unpack(batches):
        for batch in batches:
            for packed in batch.column("packed"):
                yield from pa.ipc.open_stream(packed.as_buffer())

    def scan(batches):
        """Reads stretches by minimiser and document; carries the windows of the last minimiser along."""
        last, carried = None, (np.empty(0, "u8"), np.empty(0, "u8"), np.empty(0, "int64"))
        for rows in batches:
            packed = rows["words"].notna()
            yield rows.loc[~packed, ["doc_id", "print", "start", "windows"]]
            rows = rows[packed]
            if not len(rows):
                continue
            words = read_words(rows["words"].tolist())
            starts = np.flatnonzero(whole_windows(words, window))
            text = words.text[starts]
            minimiser, ids = rows["minimiser"].to_numpy(), rows["doc_id"].to_numpy()
            if minimiser[0] != last:
                carried = tuple(part[:0] for part in carried)
            old = len(carried[0])
            one, two = (np.concatenate([before, keys[starts]])
                        for before, keys in zip(carried, window_keys(words.hashes, window)))
            holder = np.concatenate([carried[2], ids[text]])
            first = first_holders(one, two)
            repeated = (holder > holder[first])[old:]
            at, row = starts[repeated], text[repeated]
            begin, length = runs(at, row)
            at, row = at[begin], row[begin]
            yield pd.DataFrame({"doc_id": ids[row], "print": rows["print"].to_numpy()[row],
                                "start": rows["start"].to_numpy()[row] + at - words.first[row], "windows": length})
            stay = first == np.arange(len(first))
            stay[old:] &= minimiser[text] == minimiser[-1]
            stay[:old] &= minimiser[-1] == last
            last, carried = minimiser[-1], (one[stay], two[stay], holder[stay])

    return (docs.mapInPandas(pack, "place int, packed binary")
            .repartitionById(places, F.col("place")).select("packed")
            .mapInArrow(unpack, STRETCH).sortWithinPartitions("minimiser", "doc_id")
            .mapInPandas(scan, REPEAT))


def without(text: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
    """The words of each text outside the given stretches, joined by single spaces."""
    out = []
    for whole, begin, length in zip(text, starts, lengths, strict=True):
        words = whole.encode().split()
        kept = words
        if begin is not None:
            covered = np.zeros(len(words) + 1, "int64")
            np.add.at(covered, begin, 1)
            np.add.at(covered, begin + length, -1)
            kept = list(compress(words, np.cumsum(covered[:-1]) == 0))
        out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the passages of ``window`` words or more that a document with a smaller id holds too.

    A word goes if it lies in a window of ``window`` words that also starts in a document with a
    smaller id, whatever is removed there. So the first document keeps the passage. Repeats
    within one document stay. Words are what stands between spaces, tabs and line ends, and are
    compared exactly, by two 64-bit keys for each window.

    Returns ``doc_id, n_words, n_removed, text`` for every row; ``text`` holds the words that are left,
    joined by single spaces. Ids are whole numbers, and a null id counts as the smallest. Rows
    that share an id are one document: they do not remove each other's words. A null or empty
    text has no words. An empty table gives an empty result; other columns are ignored.
    """
    if window < MINIMISER:
        raise ValueError(f"a window has at least {MINIMISER} words")
    text = text_or_empty(text_col)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.crc32(text.cast("binary")).alias("print"), text.alias("text"))
    repeats = find_repeats(rows, window).groupBy("doc_id", "print").agg(
        F.collect_list(F.struct("start", (F.col("windows") + window - 1).alias("length"))).alias("repeats"))
    cut = F.pandas_udf(without, "n_words long, n_removed long, text string")
    left = rows.join(repeats, ["doc_id", "print"], "left").select(
        "doc_id", cut("text", "repeats.start", "repeats.length").alias("left"))
    return left.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "left.*")
