"""Series, sessions and spikes on small cases, and across the borders of slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rillflow.operators import slices
from rillflow.operators.validate import dedupe_arrivals
from rillflow.plans import series, words
from rillflow.sources import parts_for

READING = "seq long, sensor_id string, ts_ms long, temperature double"


@pytest.fixture()
def many_slices(spark):
    """Sorted tables are cut into many slices, not joined into one for being small."""
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_nearby_rows_across_slices(spark, many_slices):
    rng = random.Random(3)
    rows = [(n, rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randrange(50)) for n in range(400)]
    df = spark.createDataFrame(rows, "id long, key string, at long")
    got = slices.with_nearby(df, ["key"], ["at", "id"], F.col("id"), "near", 2, 3).collect()
    assert len(got) == len(rows)
    for key in {r[1] for r in rows}:
        ids = [r[0] for r in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))]
        expected = {n: ids[max(0, i - 2):i + 4] for i, n in enumerate(ids)}
        assert {r.id: r.near for r in got if r.key == key} == expected


def test_sessions_across_slices(spark, many_slices):
    rng = random.Random(4)
    rows = [(rng.choice("aaab"), rng.randrange(3000)) for _ in range(600)] + [("c", -2 ** 63), ("c", 2 ** 63 - 1)]
    expected = []
    for key in "abc":
        for at in sorted(t for k, t in rows if k == key):
            if expected and expected[-1][0] == key and at - expected[-1][2] < 10:
                expected[-1][2:] = at, expected[-1][3] + 1
            else:
                expected.append([key, at, at, 1])
    found = slices.sessions(spark.createDataFrame(rows, "key string, at long"), "key", "at", 10).collect()
    assert sorted(map(list, found)) == expected


def test_two_wild_values_in_a_row_are_spikes(spark):
    values = [20.0, 21.0, 9999.0, 9999.0, 22.0, 23.0]
    rows = [(n, "a", 1000 + n, v) for n, v in enumerate(values)] + [(9, "a", 0, 20.0), (10, "b", 5, float("-inf"))]
    judged = series.with_faults(spark.createDataFrame(rows, READING)).collect()
    assert {r.seq: r.reason for r in judged if r.reason} == {2: "spike", 3: "spike", 9: "clock_reset", 10: "spike"}
    assert len(judged) == len(rows)
    assert series.with_faults(spark.createDataFrame([], READING)).count() == 0


def test_temperatures_hold_for_five_minutes(spark):
    df = spark.createDataFrame([(1, "a", 30_000, 10.0), (2, "a", 75_000, 20.0)], READING)
    got = {r.minute_start_ms // 60_000: r for r in series.minute_series(df).collect()}
    assert [got[m].avg_temperature for m in range(7)] == [10.0, 17.5, 20.0, 20.0, 20.0, 20.0, 20.0]
    assert [got[m].covered_ms for m in range(7)] == [30_000, *[60_000] * 5, 15_000]
    assert [got[m].readings for m in range(7)] == [1, 1, 0, 0, 0, 0, 0]


def test_a_pause_of_a_minute_ends_a_session(spark):
    events = spark.createDataFrame([("a", 0), ("a", 59_000), ("a", 119_000)], "key string, ts_ms long")
    rows = [(1, "a", -1, 1.0), (2, "a", 0, 2.0), (3, "a", 118_999, 3.0), (4, "a", 119_000, 4.0), (5, "A", 1, 9.0)]
    got = sorted(map(tuple, series.sessions_with_readings(events, spark.createDataFrame(rows, READING)).collect()))
    assert got == [("a", 0, 59_000, 2, 2, 2.0, 3.0), ("a", 119_000, 119_000, 1, 1, 4.0, 4.0)]


def test_growing_words_are_ranked(spark):
    counts = spark.sql("""SELECT timestamp'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, at * 10) AS window_start,
                                 word, count
                          FROM VALUES (0, 'a', 5L), (1, 'a', 7L), (1, 'b', 2L), (0, 'c', 9L), (1, 'c', 9L), (3, 'a', 1L)
                               AS t(at, word, count)""")
    got = [(r.window_start.minute, r.rank, r.word, r.growth) for r in words.fastest_growing(counts, 600_000, 10).collect()]
    assert sorted(got) == [(0, 1, "c", 9), (0, 2, "a", 5), (10, 1, "a", 2), (10, 2, "b", 2), (30, 1, "a", 1)]


def test_nearby_rows_in_a_set_number_of_parts(spark):
    rows = [(n, "hot" if n % 9 else None, n % 50) for n in range(400)]
    df = spark.createDataFrame(rows, "id long, key string, at long")
    found = [sorted((r.id, r.near) for r in slices.with_nearby(df, ["key"], ["at", "id"], F.col("id"), "near", 1, 2, parts).collect())
             for parts in (None, 7)]
    assert found[0] == found[1]
    assert slices.sorted_slices(df, ["at"], 7).select("_slice").distinct().count() == 7


def test_tasks_get_more_parts_not_more_rows(spark, scratch_dir):
    spark.range(1000).withColumn("seq", F.col("id") % 990).write.parquet(f"{scratch_dir}/feed")
    feed = spark.read.parquet(f"{scratch_dir}/feed")
    assert parts_for(feed) is None
    assert parts_for(feed, 50) == 20
    once = dedupe_arrivals(feed, parts_for(feed, 50))
    assert once.rdd.getNumPartitions() == 20 and once.count() == 990
