"""Live jobs: they keep running through pauses, go on after a stop, and give the same rows for any batches."""

from __future__ import annotations

import time
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pandas as pd

from rillflow.operators.validate import parse_events
from rillflow.sources import read_feed
from rillflow.sources.feeds import read_text_lines
from rillflow.streaming import live
from rillflow.streaming.runner import BatchStore, stream_feed
from tests.frames import assert_same_rows
from tests.test_sql_checks import duck
from tests.test_streams import cut_feed, write_piece


def closed_windows(events) -> tuple[set, set]:
    """Row by row: counts of closed windows, and the late events."""
    maxima, counts, late = {}, Counter(), set()
    for e in sorted(events, key=lambda e: e.seq):
        end = e.ts_ms // 5000 * 5000 + 5000
        if len(maxima) == 2 and min(maxima.values()) - 5000 >= end:
            late.add(e.seq)
        else:
            counts[e.key, end] += 1
        maxima[e.feed] = max(e.ts_ms, maxima.get(e.feed, e.ts_ms))
    mark = min(maxima.values()) - 5000 if len(maxima) == 2 else float("-inf")
    return {(key, end - 5000, end, n) for (key, end), n in counts.items() if end <= mark}, late


def test_event_counts_wait_through_a_pause_and_go_on_after_a_stop(spark, small_dir, scratch_dir):
    feeds, root = Path(scratch_dir) / "feeds", f"{scratch_dir}/job"
    pieces = cut_feed(small_dir, "event_lines", feeds, 3)
    events = parse_events(read_feed(spark, small_dir, "event_lines"), feed=None).collect()

    def written():
        return {tuple(r) for r in live.event_counts(spark, root).collect()}

    def run(piece):
        """Run at an interval until the piece is taken, then pause for a while, and stop."""
        write_piece(*pieces[piece], 1_700_000_000 + piece)
        lines = stream_feed(spark, str(feeds), "event_lines", per_feed_folders=True, max_files_per_trigger=1)
        query = live.start_event_counts(lines, root, interval="1 second")
        try:
            query.processAllAvailable()
            before = written()
            time.sleep(3)
            assert query.isActive and written() == before
        finally:
            query.stop()
        return before

    last_seq = max(pieces[0][1].column("seq").to_pylist())
    first = run(0)
    assert first == closed_windows([e for e in events if e.seq <= last_seq])[0]
    second, third = run(1), run(2)
    assert first < second < third
    expected, late = closed_windows(events)
    assert third == expected and live.event_counts(spark, root).count() == len(expected)
    assert sorted(r.seq for r in BatchStore(spark, root).output_rows("late", "seq bigint").collect()) == sorted(late)


def test_event_counts_match_sql(spark, medium_dir):
    assert_same_rows(live.live_event_counts(spark, medium_dir).toPandas(), duck(medium_dir, live.LIVE_EVENT_COUNTS_SQL))


def test_words_of_bare_lines_are_counted_once_across_restarts(spark, scratch_dir):
    texts = ["a b\n\nB  a\r\n", "a \n \t\na\rb\nc d", "", "b\n"]
    folder, root = Path(scratch_dir) / "text", f"{scratch_dir}/job"
    folder.mkdir()
    for i, text in enumerate(texts):
        (folder / f"{i}.log").write_bytes(text.encode())
        if i % 2:
            live.start_word_counts(read_text_lines(spark, str(folder), stream=True), root).awaitTermination()
    got = {r["word"]: r["count"] for r in live.word_counts(spark, root).collect()}
    assert got == {"a": 4, "b": 3, "B": 1, "": 2, "c d": 1}


def test_timers_fire_while_no_line_comes(spark, scratch_dir):
    feeds, root = Path(scratch_dir) / "feeds", f"{scratch_dir}/job"
    arrived = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = spark.createDataFrame([(1, "k word", arrived), (2, "k again", arrived), (3, "bad", arrived)],
                                 "seq long, line string, arrival_ts timestamp")
    rows.write.parquet(f"{feeds}/kv_lines")
    query = live.start_arrival_timers(stream_feed(spark, str(feeds), "kv_lines", per_feed_folders=True), root, "1 second")
    try:
        deadline = time.time() + 60
        while not live.arrival_notices(spark, root).count() and time.time() < deadline:
            time.sleep(1)
        assert query.isActive
    finally:
        query.stop()
    notices = live.arrival_notices(spark, root).collect()
    assert [(n.key, (n.fire_ts - arrived).total_seconds()) for n in notices] == [("k", 10.0)]


class CountedState:
    """Stands in for Spark's keyed state and counts the calls."""

    def __init__(self):
        self.values, self.timers, self.calls = {}, [], 0

    def getValueState(self, name, schema):
        return CountedValue(self, name)

    def getMapState(self, name, *schemas):
        return CountedValue(self, name)

    def registerTimer(self, at_ms):
        self.calls += 1
        self.timers.append(at_ms)


class CountedValue:
    def __init__(self, state, name):
        self.state, self.name = state, name

    def get(self):
        self.state.calls += 1
        return self.state.values.get(self.name)

    def update(self, value):
        self.state.calls += 1
        self.state.values[self.name] = value

    def clear(self):
        self.state.calls += 1
        self.state.values.pop(self.name, None)

    def containsKey(self, key):
        self.state.calls += 1
        return key in self.state.values

    def updateValue(self, key, value):
        self.state.calls += 1
        self.state.values[key] = value


class Clock:
    def __init__(self, now_ms):
        self.now_ms = now_ms

    def getCurrentProcessingTimeInMs(self):
        return self.now_ms


def test_timers_of_a_frequent_key_cost_few_state_calls():
    state, timers = CountedState(), live.ArrivalTimers()
    timers.init(state)

    def taken(instants, now_ms):
        return [i for part in timers.handleInputRows(("k",), iter([pd.DataFrame({"fire_us": instants})]), Clock(now_ms))
                for i in part.fire_us]

    def expired(now_ms):
        return [i for part in timers.handleExpiredTimer(("k",), Clock(now_ms), None) for i in part.fire_us]

    instants = [n * 1500 for n in range(1, 2001)]
    assert taken(instants + instants[:5], 1500) == instants[:1000]
    assert state.timers == [1502]
    assert state.calls < 10
    # a second line of the instant fired last, and one of an instant that waits
    assert taken([instants[999], instants[-1], instants[-1] + 1], 1501) == []
    assert expired(1502) == [instants[1000]]
    assert expired(3000) == instants[1001:]
    assert state.timers == [1502, 1503, 3001]
    assert expired(3001) == [instants[-1] + 1]
    assert expired(3002) == []
