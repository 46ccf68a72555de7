"""Repeated passages, periodic runs and hard negatives against plain searches over the same rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import negatives, substring_dedup
from rillflow.llm.negatives import mine_negatives
from rillflow.llm.periodic import SuffixTree, find_runs
from rillflow.llm.substring_dedup import remove_repeats
from rillflow.llm.words import read_words


@pytest.fixture(autouse=True)
def separate_partitions(spark):
    """Small tables stay in several partitions, so rows that belong together must be brought together."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def passages(seed: int, count: int = 120) -> list[tuple[int | None, str]]:
    """Texts made up for the tests that share passages of 5 to 40 words, some of them within one text."""
    r = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(60)] + ["a" * 70, "a" * 71]
    shared = [r.choices(vocabulary, k=r.randrange(5, 40)) for _ in range(12)]
    rows = []
    for i in range(count):
        words: list[str] = []
        for _ in range(r.randrange(5)):
            words += r.choices(vocabulary, k=r.randrange(12)) + r.choice(shared)
        rows.append((i if i % 17 else None, r.choice([" ", "\n", "\t  "]).join(words)))
    return rows


def without_repeats(rows: list[tuple], window: int) -> list[tuple]:
    split = [(-math.inf if i is None else i, (text or "").encode().split()) for i, text in rows]
    first: dict[tuple, float] = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, math.inf), i)
    out = []
    for (given, _), (i, words) in zip(rows, split, strict=True):
        gone = {at + j for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < i
                for j in range(window)}
        out.append((str(given), len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone)
                    .decode()))
    return sorted(out)


@pytest.mark.parametrize("window,block", [(13, 2_000_000), (13, 300), (2, 300)])
def test_repeated_passages_stay_in_the_first_document(spark, monkeypatch, window, block):
    monkeypatch.setattr(substring_dedup, "BLOCK", block)
    monkeypatch.setattr(substring_dedup, "LONGEST", 7)
    rows = passages(window + block)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), window).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == without_repeats(rows, window)


def test_repeated_passages_of_odd_documents(odd_docs, odd_texts, no_docs):
    found = remove_repeats(odd_docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == without_repeats(odd_texts, 13)
    assert remove_repeats(no_docs).count() == 0
    with pytest.raises(ValueError, match="window"):
        remove_repeats(no_docs, 1)


def test_a_common_word_pair_is_read_in_many_batches(spark):
    """All windows share one minimiser, and equal ones lie in different batches of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i, "x " * 12 + f"v{i % 30} " + "x " * 12) for i in range(90)]
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(9)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == without_repeats(rows, 13)


def test_words_end_at_ascii_space_only():
    texts = ["", " \t\n\x0b\x0c\r ", "a b  c\x1fd", "longer than eight bytes", "longer than eight bytex"]
    words = read_words(texts)
    split = [(t, w) for t, text in enumerate(texts) for w in text.encode().split()]
    assert [(t, words.buffer[a:b]) for t, a, b in zip(words.text, words.begins, words.ends, strict=True)] == split
    assert len(set(words.hashes.tolist())) == len({w for _, w in split})


def runs_by_period(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(shortest, 3 * period) and at > start and not any(
                    period % p == 0 and s <= start and start + length <= s + n for s, n, p in found):
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("shortest", [3, 9, 24])
def test_runs_of_looping_texts(spark, shortest):
    r = random.Random(shortest)
    rows: list[tuple[int, str | None]] = []
    for i in range(400):
        words = r.choices("abcde"[:r.randrange(1, 6)], k=r.randrange(60))
        for _ in range(r.randrange(3)):
            loop, at = r.choices("abc", k=r.randrange(1, 12)) * 12, r.randrange(len(words) + 1)
            words[at:at] = loop[:r.randrange(90)]
        rows.append((i, " ".join(words)))
    found = {x.doc_id: x for x in find_runs(spark.createDataFrame(rows, "doc_id int, text string"), shortest).collect()}
    for i, text in rows:
        expected = runs_by_period(text.split(), shortest)
        assert list(map(tuple, found[i].runs)) == expected
        assert (found[i].n_words, found[i].text) == (len(text.split()), collapsed(text.split(), expected))


def test_runs_of_odd_documents(odd_docs, odd_texts, no_docs):
    found = sorted((str(r.doc_id), r.n_words, len(r.runs), r.text) for r in find_runs(odd_docs).collect())
    short = [(t or "").split() for _, t in odd_texts]
    assert found == sorted((str(i), len(w), int(len(w) > 999), "word" if len(w) > 999 else " ".join(w))
                           for (i, _), w in zip(odd_texts, short, strict=True))
    assert find_runs(no_docs).count() == 0


def test_common_extensions_of_suffixes():
    r = random.Random(2)
    for _ in range(30):
        text = r.choices([1, 2, 3], k=r.randrange(1, 40))
        tree = SuffixTree(text)
        one, two = np.array([(i, j) for i in range(len(text) + 1) for j in range(len(text) + 1) if i != j]).T
        plain = [next((n for n in range(99) if [*text, 0][i + n:i + n + 1] != [*text, 0][j + n:j + n + 1]), 0)
                 for i, j in zip(one, two, strict=True)]
        assert tree.lce(one, two).tolist() == plain


def negatives_by_sorting(rows: list[tuple]) -> list[tuple]:
    usable: dict[int, tuple] = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and len(vector) == 4 and all(
                x is not None and math.isfinite(x) for x in vector):
            entry = (str(label), [math.floor(256 * x) for x in vector])
            usable[i] = min(usable.get(i, entry), entry)
    out = []
    for anchor in (i for i in usable if i % 10 == 0):
        own, point = usable[anchor]
        scored = sorted((-sum(x * y for x, y in zip(point, v, strict=True)), i, label)
                        for i, (label, v) in usable.items() if i != anchor)
        for positive, top in [(i, -s) for s, i, label in scored if label == own][:5]:
            near = [(i, -s) for s, i, label in scored if label != own and 80 * top <= -100 * s <= 100 * top][:5]
            out += [(anchor, positive, n, i, top, s) for n, (i, s) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_PER_TREE", 9)
    monkeypatch.setattr(negatives, "ROWS_PER_PART", 60)
    r = random.Random(4)
    rows = [(i, [r.choice([r.gauss(0, 1), 0.5]) for _ in range(4)], r.choice([1, 1, 1, 2, 3])) for i in range(300)]
    rows += [(7, [9.0] * 4, 1), (20, [0.0] * 4, 0), (400, [0.0] * 4, 1), (401, None, 1), (402, [1.0, None, 1.0, 1.0], 1),
             (410, [math.nan] * 4, 1), (420, [math.inf] * 4, 2), (430, [1.0] * 3, 2), (440, [1.0] * 4, None),
             (None, [1.0] * 4, 1), (450, [2.0] * 4, 1), (451, [2.0] * 4, 1), (452, [2.0] * 4, 2), (453, [2.0] * 4, 2),
             (460, [1e6, 1.0, 0.0, 0.0], 1), (461, [1e6, 0.0, 0.0, 0.0], 1),
             (462, [999999.0, 1.0, 0.0, 0.0], 2)]
    vectors = spark.createDataFrame([(*row, 0) for row in rows],
                                    "vec_id long, embedding array<double>, label int, vector int")
    mined = mine_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, mined.collect())) == negatives_by_sorting(rows)
    assert mine_negatives(vectors.where("false"), F.lit(True)).count() == 0
    assert mine_negatives(vectors, F.lit(False)).count() == 0
