"""Property tests: random lines through the tokenizer and the line parsers.

Each example is a whole batch of generated lines, run as one DataFrame and
compared with a plain-Python statement of the rule.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.functions.text import whitespace_tokens
from rillflow.operators.validate import split_event_lines, split_kv_lines

SEPARATORS = " \t\n\x0b\x0c\r"
ALPHABET = st.sampled_from(list("ab+-1907.") + list(SEPARATORS) + [" ", "　", "é"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


def tokens_rule(line: str) -> list[str]:
    stripped = re.sub("[" + re.escape(SEPARATORS) + "]+$", "", line)
    if line != "" and stripped == "":
        return []
    return re.split("[" + re.escape(SEPARATORS) + "]", stripped)


def fields_rule(line: str) -> list[str]:
    stripped = line.rstrip(" ")
    return stripped.split(" ") if stripped else []


def event_rule(line: str):
    fields = fields_rule(line)
    if len(fields) < 2 or not re.fullmatch(r"[+-]?[0-9]+", fields[1]):
        return None
    ms = int(fields[1]) * 1000
    return (fields[0], ms) if -(2 ** 63) <= ms < 2 ** 63 else None


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lines=LINES)
def test_tokens_follow_the_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", whitespace_tokens(F.col("line")).alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [tokens_rule(s) for s in lines]


@SETTINGS
@given(lines=LINES)
def test_event_lines_follow_the_rule(spark, lines):
    rows = [(i, "feed_1", s, None) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, "seq bigint, feed string, line string, arrival_ts timestamp")
    events, rejects = split_event_lines(df)
    got = {r.seq: (r.key, r.ts_ms) for r in events.collect()}
    expected = {i: event_rule(s) for i, s in enumerate(lines) if event_rule(s) is not None}
    assert got == expected
    assert rejects.count() + len(got) == len(lines)


@SETTINGS
@given(lines=LINES)
def test_kv_lines_follow_the_rule(spark, lines):
    df = spark.createDataFrame([(i, s, None) for i, s in enumerate(lines)], "seq bigint, line string, arrival_ts timestamp")
    values, _ = split_kv_lines(df)
    got = {r.seq: (r.key, r.value) for r in values.collect()}
    expected = {i: tuple(fields_rule(s)[:2]) for i, s in enumerate(lines) if len(fields_rule(s)) >= 2}
    assert got == expected
