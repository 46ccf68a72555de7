"""Copies, near copies, lines and shards against plain counts over the same rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import line_dedup, simhash
from rillflow.llm.components import connected
from rillflow.llm.exact_dedup import drop_copies, mark_copies
from rillflow.llm.sharding import assign_shards


def joined(links: list[tuple], nodes) -> dict:
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_row_of_equal_texts_stays(odd_docs, odd_texts, keep):
    groups = defaultdict(list)
    for i, text in odd_texts:
        groups[text or ""].append(i)
    pick = max if keep == "largest" else min
    expected = sorted((str(i), str(pick((j for j in ids if j is not None), default=None)), len(ids))
                      for ids in groups.values() for i in ids)
    rows = mark_copies(odd_docs, keep=keep).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_dropping_copies_keeps_the_columns(odd_docs, odd_texts, no_docs):
    left = drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted({t or "" for _, t in odd_texts})
    assert drop_copies(no_docs).count() == 0


def test_components_of_random_links(spark):
    random.seed(3)
    links = [(random.randrange(400), random.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == joined([x for x in links if x[0] != x[1]], linked)


def test_every_word_has_one_nearest_anchor():
    table = simhash.errors_by_syndrome(simhash.GOLAY_RADIUS)
    assert [len(entry) for entry in table] == [1] * 2048


def test_close_fingerprints_meet_at_an_anchor(spark):
    random.seed(5)
    prints = set()
    for _ in range(60):
        base = random.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in random.sample(range(64), n)) for n in (1, 2, 2, 3, 4)}
    signed = np.array(sorted(prints), "uint64").view("int64").tolist()
    rows = simhash.near_prints(spark.createDataFrame([(p,) for p in signed], "print long"), 2).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert len(rows) == len(set(map(tuple, rows)))
    assert set(map(tuple, rows)) == expected


def test_near_copies_of_odd_documents(odd_docs, odd_texts, no_docs):
    prints = [(i, simhash.fingerprint(t or "")) for i, t in odd_texts]
    links = [(a, b) for a, (_, p) in enumerate(prints) for b, (_, q) in enumerate(prints)
             if a < b and (p ^ q).bit_count() <= 2]
    group = joined(links, range(len(prints)))
    smallest = {g: min((i for n, (i, _) in enumerate(prints) if group[n] == g and i is not None), default=None)
                for g in group.values()}
    expected = sorted((str(i), f"{p:016x}", str(smallest[group[n]])) for n, (i, p) in enumerate(prints))
    rows = simhash.near_copies(odd_docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(smallest)
    assert simhash.drop_near_copies(odd_docs).columns == odd_docs.columns
    assert simhash.near_copies(no_docs).count() == 0


def test_fingerprint_of_few_words():
    import xxhash

    assert simhash.fingerprint(" \t\n") == 0
    assert simhash.fingerprint("One  TWO") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint("É one two") == xxhash.xxh64_intdigest("É one two".encode(), 42)


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(text: str, times: int) -> str:
    for _ in range(times):
        at = random.randrange(len(text) + 1)
        text = random.choice([text[:at] + "é" + text[at:], text[:at] + text[at + 1:], text[:at] + "a" + text[at + 1:]])
    return text


def test_bounded_distance(spark):
    random.seed(11)
    pairs = [("", ""), ("", "ab"), ("abc", ""), ("a", "b")]
    for _ in range(300):
        a = "".join(random.choices("abc", k=random.randrange(12)))
        pairs.append((a, edited(a, random.randrange(5))))
    for edits in (1, 2, 3):
        rows = spark.createDataFrame(pairs, "a string, b string").withColumn(
            "near", line_dedup.within_edits(F.col("a"), F.col("b"), edits)).collect()
        assert [r.near for r in rows] == [edits_between(a, b) <= edits for a, b in pairs]


def test_common_ends_do_not_change_the_distance(spark):
    random.seed(12)
    pairs = [("", ""), ("", "ab"), ("aaa", "aa"), ("same", "same"), ("xaby", "xabaaby")]
    for _ in range(200):
        a = "".join(random.choices("abé", k=random.randrange(40)))
        pairs.append((a, edited(a, random.randrange(4))))
    short = line_dedup.without_common_ends(spark.createDataFrame(pairs, "a string, b string"), "a", "b").collect()
    for (a, b), r in zip(pairs, short, strict=True):
        assert edits_between(r.a, r.b) == edits_between(a, b)
        assert not (r.a and r.b) or (r.a[0] != r.b[0] and r.a[-1] != r.b[-1])


def test_lines_within_two_edits_share_a_class(spark, odd_docs, no_docs):
    random.seed(13)
    lines = []
    for _ in range(25):
        line = "".join(random.choices("abcde ", k=random.randrange(6, 24)))
        lines += [edited(line, n) for n in (0, 0, 1, 2, 2, 3)]
    random.shuffle(lines)
    docs = [(n, "\n".join(lines[n * 5:n * 5 + 5])) for n in range(30)]
    rows = line_dedup.near_equal_lines(spark.createDataFrame(docs, "doc_id long, text string"), 2, 8).collect()
    assert len(rows) == len(lines)
    distinct = sorted(set(lines))
    links = [(a, b) for a in distinct for b in distinct
             if a < b and min(len(a), len(b)) >= 8 and edits_between(a, b) <= 2]
    group = joined(links, distinct)
    classes = defaultdict(set)
    for r in rows:
        line = lines[r.doc_id * 5 + r.line_no]
        classes[r.class_id].add(group[line])
        assert r.links == sum(line in pair for pair in links)
        first = next(n for n, other in enumerate(lines) if group[other] == group[line])
        assert r.kept == (first == r.doc_id * 5 + r.line_no)
    assert all(len(c) == 1 for c in classes.values())
    assert len(classes) == len(set(group.values()))
    assert line_dedup.near_equal_lines(odd_docs).count() == 14
    assert line_dedup.near_equal_lines(no_docs).count() == 0


def test_long_lines_with_other_words_share_a_class(spark):
    random.seed(14)
    words = ["".join(random.choices("abcdefgh", k=random.randrange(2, 8))) for _ in range(400)]
    lines = []
    for size in (12, 25, 60, 300):
        line = random.choices(words, k=size)
        changed, longer = line.copy(), line.copy()
        for at in range(5, size, 14):
            changed[at] = "other"
            longer.insert(at, "more")
        lines += [" ".join(x) for x in (line, changed, longer, random.choices(words, k=size))]
    rows = line_dedup.near_equal_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    classes = {r.line_no: r.class_id for r in rows}
    for at in range(0, len(lines), 4):
        assert edits_between(lines[at], lines[at + 1]) > 2
        assert classes[at] == classes[at + 1] == classes[at + 2] != classes[at + 3]


def test_short_lines_link_within_one_edit(spark):
    pairs = [("Are is anwh reenen.", "Are, is anwh reenen."), ("ten signs.", "ten sign."), ("some words", "some words!"),
             ("one more than that", "one morre than that"), ("a line of twenty-two..", "a lime of twenty-two.")]
    text = "\n".join(line for pair in pairs for line in pair)
    rows = line_dedup.near_equal_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    classes = {r.line_no: r.class_id for r in rows}
    assert [classes[2 * n] == classes[2 * n + 1] for n in range(len(pairs))] == [True, False, True, True, True]
    assert len(set(classes.values())) == 6


def test_two_edits_are_found_where_words_take_over_from_segments(spark):
    random.seed(15)
    lines = []
    for size in range(28, 44):
        line = " ".join("".join(random.choices("abcdefgh", k=random.randrange(1, 5))) for _ in range(size))
        lines += [line, edited(line, 2), line.replace(" ", "", 2), line[:20] + " " + line[20:70] + " " + line[70:]]
    rows = line_dedup.near_equal_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    classes = {r.line_no: r.class_id for r in rows}
    for at in range(0, len(lines), 4):
        assert len({classes[at + n] for n in range(4)}) == 1
    assert len(set(classes.values())) == len(lines) // 4


def test_words_of_latin_lines_are_cut_like_all_others(spark):
    random.seed(16)
    lines = [" ".join(["".join(random.choices("ab1é½ß .,-–’\t", k=random.randrange(1, 50)))]) for _ in range(300)]
    lines += ["漢字 and kana", "е́ а", "a\u0301 b"]
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select(
        line_dedup.words_of(F.col("line")).alias("words"), F.split("line", line_dedup.WORD_CUTS).alias("cut")).collect()
    assert all(r.words == r.cut for r in rows)


def test_only_the_first_of_equal_lines_has_keys(spark):
    line = "a line of many words that comes again and again in this table"
    lines = spark.createDataFrame([(n, n, 0, line, 7) for n in range(5)] + [(9, 9, 0, f"{line}.", 8)],
                                  "doc_id long, row long, line_no int, line string, id long")
    first = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("best"), F.count("*").alias("places"))
    left = line_dedup.without_repeats(lines, first)
    assert sorted(r.doc_id for r in left.collect()) == [0, 9]
    keys = line_dedup.line_keys(left, 2, 20).groupBy("key").agg(F.countDistinct("id").alias("lines"))
    assert keys.where("lines = 2").count() > 0


@pytest.mark.parametrize("most", [0, 1000])
def test_repeated_lines_are_whole_with_and_without_their_repeats(spark, monkeypatch, most):
    monkeypatch.setattr(line_dedup, "MOST_REPEATED", most)
    line, other = "a line that comes again and again", "a line that comes again and agaim"
    docs = [(None, line), (None, line), (2, f"{line}\n{line}"), (2, f"{line}\n{line}"), (1, other), (3, None)]
    rows = line_dedup.near_equal_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == 8 and len({r.class_id for r in rows}) == 2
    assert sorted(r.links for r in rows) == [0] + [1] * 7
    assert [(r.doc_id, r.line_no) for r in rows if r.kept and r.links] == [(1, 0)]


@pytest.mark.parametrize(("per_range", "samples"), [(250_000, 64), (50, 1)])
def test_shards_hold_nearly_equal_bytes(spark, per_range, samples):
    random.seed(17)
    texts = ["hot text"] * 1500 + [f"{random.random()} " * random.randrange(1, 9) for _ in range(2500)] + [None, "é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = assign_shards(docs, 8, rows_per_range=per_range, samples_per_range=samples).toPandas()
    assert len(rows) == len(texts)
    assert (rows["size"] == [len((texts[i] or "").encode()) + 1 for i in rows["doc_id"]]).all()
    held = rows.groupby("shard")
    assert held["size"].sum().max() - held["size"].sum().min() < 0.03 * rows["size"].sum() / 8
    for slots in held["slot"]:
        assert sorted(slots[1]) == list(range(len(slots[1])))


def test_shards_of_odd_tables(odd_docs, odd_texts, no_docs):
    assert assign_shards(odd_docs, 8).count() == len(odd_texts)
    assert assign_shards(no_docs, 8).count() == 0
