"""Jobs with no exact SQL form, checked against direct simulations of their rules."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rillflow.operators.rising import rising_alerts, rising_alerts_step
from rillflow.plans import events, readings, words
from rillflow.sources.feeds import feed_path
from tests.conftest import data_root
from tests.frames import assert_same_rows

import pandas as pd


def feed(data_dir, name):
    return pq.read_table(feed_path(data_dir, name)).to_pandas()


def parsed_feed1(data_dir):
    rows = []
    for r in feed(data_dir, "event_lines").sort_values("seq").itertuples():
        if r.feed != "feed_1":
            continue
        fields = r.line.rstrip(" ").split(" ") if r.line.rstrip(" ") else []
        if len(fields) < 2:
            continue
        f2 = fields[1]
        body = f2[1:] if f2[:1] in "+-" else f2
        if not body or not all("0" <= c <= "9" for c in body):
            continue
        ms = int(f2) * 1000
        if -(2 ** 63) <= ms < 2 ** 63:
            rows.append((r.seq, fields[0], ms))
    return rows


def simulate_timers(rows, delay=10000):
    pending = defaultdict(set)
    fired = defaultdict(int)
    out = []
    m = None
    for _, key, ts in rows:
        pending[key].add(ts + delay)
        m = ts if m is None else max(m, ts)
        for k, ds in pending.items():
            for d in sorted(ds):
                if d < m:
                    fired[(k, d)] += 1
                    out.append((k, d, fired[(k, d)]))
            pending[k] = {d for d in ds if d >= m}
    for k, ds in pending.items():
        for d in ds:
            fired[(k, d)] += 1
            out.append((k, d, fired[(k, d)]))
    return pd.DataFrame(out, columns=["key", "deadline_ms", "firing"])


def simulate_rising(df, literal=False):
    df = df[df.sensor_id.notna() & df.temperature.notna() & ~df.temperature.isna()]
    df = df.drop_duplicates("seq").sort_values("seq")
    out = set()
    for sensor, g in df.groupby("sensor_id", sort=False):
        prev, pending, timers, recorded = None, None, [], None
        for r in g.itertuples():
            t = int(r.arrival_ts.value // 1000)
            x = r.temperature
            if literal:
                due = [d for d in timers if d <= t]
                if due:
                    out.update((sensor, d) for d in due)
                    timers = [d for d in timers if d > t]
                    recorded = None
                p = 0.0 if prev is None else prev
                if p == 0.0 or x < p:
                    recorded = None
                elif x > p and recorded is None:
                    recorded = t + 1_000_000
                    timers.append(recorded)
            else:
                if pending is not None and pending <= t:
                    out.add((sensor, pending))
                    pending = None
                if prev is None or x < prev:
                    pending = None
                elif x > prev and pending is None:
                    pending = t + 1_000_000
            prev = x
        if literal:
            out.update((sensor, d) for d in timers)
        elif pending is not None:
            out.add((sensor, pending))
    return pd.DataFrame(sorted(out), columns=["sensor_id", "alert_us"])


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_event_time_timers_match_simulation(spark, which):
    data_dir = str(data_root() / which)
    expected = simulate_timers(parsed_feed1(data_dir))
    actual = events.event_time_timers(spark, data_dir).toPandas()
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("literal", [False, True])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_rising_alerts_match_simulation(spark, which, literal):
    data_dir = str(data_root() / which)
    expected = simulate_rising(feed(data_dir, "readings"), literal)
    job = readings.rising_temperature_alerts_literal if literal else readings.rising_temperature_alerts
    actual = job(spark, data_dir).selectExpr("sensor_id", "unix_micros(alert_ts) AS alert_us").toPandas()
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.fixture()
def many_slices(spark):
    """Small tables are spread over many tasks, as large ones are."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "9"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def made_up_readings(rows: int, seed: int) -> pd.DataFrame:
    """Readings made up for the test: few values, so they often stay equal; one sensor has most; some rows come twice."""
    rng = random.Random(seed)
    t, out = pd.Timestamp("2024-01-01"), []
    for seq in range(rows):
        t += pd.Timedelta(milliseconds=rng.choice([0, 20, 90, 250, 1100]))
        rising = float(seq) if 200 < seq < 320 else float(rng.randrange(4))
        out += [(seq, rng.choice(["a", "a", "a", "a", "b", "c"]), rising, t)] * rng.choice([1, 1, 1, 2])
    return pd.DataFrame(out, columns=["seq", "sensor_id", "temperature", "arrival_ts"])


@pytest.mark.parametrize("literal", [False, True])
def test_rising_alerts_across_slices_without_storing_the_readings(spark, many_slices, monkeypatch, literal):
    table, stored = made_up_readings(900, 7), []
    rows = spark.createDataFrame(table).persist()
    checkpoint = type(rows).checkpoint

    def counted(df, *args):
        kept = checkpoint(df, *args)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(type(rows), "checkpoint", counted)
    got = rising_alerts(rows.dropDuplicates(["seq"]), literal).selectExpr("sensor_id", "unix_micros(alert_ts) AS alert_us")
    assert_same_rows(got.toPandas(), simulate_rising(table, literal))
    assert_same_rows(rising_alerts(rows, literal).selectExpr("sensor_id", "unix_micros(alert_ts) AS alert_us").toPandas(),
                     simulate_rising(table, literal))
    assert sum(stored) < 2 * len(table)


def test_literal_alerts_of_a_busy_sensor_are_walked_within_slices(spark, many_slices, monkeypatch):
    """A sensor that rises many times a second, without a pause, leaves only the start of each slice for later."""
    rng, start, left = random.Random(9), pd.Timestamp("2024-01-01"), []
    # made up for the test
    table = pd.DataFrame([(n, "a", rng.randrange(-30, 300) / 10, start + pd.Timedelta(milliseconds=20 * n)) for n in range(12000)],
                         columns=["seq", "sensor_id", "temperature", "arrival_ts"])
    rows = spark.createDataFrame(table)
    checkpoint = type(rows).checkpoint

    def counted(df, *args):
        kept = checkpoint(df, *args)
        left.append(kept.where("kind = 'open'").count())
        return kept

    monkeypatch.setattr(type(rows), "checkpoint", counted)
    got = rising_alerts(rows, literal=True).selectExpr("sensor_id", "unix_micros(alert_ts) AS alert_us")
    assert_same_rows(got.toPandas(), simulate_rising(table, literal=True))
    assert 0 < sum(left) < len(table) / 2


def test_rising_alerts_in_batches_across_slices(spark, many_slices):
    table = made_up_readings(900, 8)
    state = spark.createDataFrame([], "sensor_id string, last_temp double, pending_us bigint")
    alerts = []
    for low, high in ((0, 250), (250, 270), (270, 900)):
        batch = spark.createDataFrame(table[table.seq.between(low, high - 1)])
        fired, after = rising_alerts_step(batch, state)
        alerts += [(r.sensor_id, r.alert_us) for r in fired.selectExpr("sensor_id", "unix_micros(alert_ts) AS alert_us").collect()]
        rows = after.collect()
        assert len(rows) == len({r.sensor_id for r in rows})
        state = spark.createDataFrame(rows, after.schema)
    alerts += [(r.sensor_id, r.pending_us) for r in rows if r.pending_us is not None]
    assert_same_rows(pd.DataFrame(sorted(alerts), columns=["sensor_id", "alert_us"]), simulate_rising(table))


def test_rising_alert_counts_agree_with_alerts(spark, small_dir):
    alerts = readings.rising_temperature_alerts(spark, small_dir).toPandas()
    counts = readings.rising_alert_counts(spark, small_dir).toPandas().set_index("sensor_id")
    per = alerts.groupby("sensor_id").alert_ts.agg(["count", "min", "max"])
    assert (counts.loc[per.index, "alerts"] == per["count"]).all()
    assert (counts.loc[per.index, "first_alert_ts"] == per["min"]).all()


def test_approx_distinct_words_within_error(spark, medium_dir):
    exact = words.word_count(spark, medium_dir).toPandas()
    got = words.approx_distinct_words(spark, medium_dir).first()
    assert got["tokens"] == exact["count"].sum()
    assert abs(got["distinct_words"] - len(exact)) <= 0.03 * len(exact)


def test_approx_distinct_sensors_within_error(spark, medium_dir):
    df = feed(medium_dir, "readings")
    df = df[df.sensor_id.notna() & df.ts_ms.notna() & df.temperature.notna() & ~df.temperature.isna()]
    df = df.drop_duplicates("seq")
    df["w"] = df.ts_ms - df.ts_ms % 60000
    exact = df.groupby("w").agg(readings=("seq", "count"), sensors=("sensor_id", "nunique"))
    got = readings.approx_distinct_sensors_per_window(spark, medium_dir).toPandas().set_index("window_start_ms")
    assert len(got) == len(exact)
    both = got.join(exact, rsuffix="_exact")
    assert (both.readings == both.readings_exact).all()
    small = both.sensors_exact <= 50
    assert (both.sensors[small] == both.sensors_exact[small]).all()
    err = (both.sensors - both.sensors_exact).abs() / both.sensors_exact
    assert (err <= 0.10).all() and (err <= 0.05).mean() >= 0.95


def test_approx_percentiles_within_rank_error(spark, small_dir):
    df = feed(small_dir, "readings")
    df = df[df.sensor_id.notna() & df.ts_ms.notna() & df.temperature.notna() & ~df.temperature.isna()]
    df = df.drop_duplicates("seq")
    df["w"] = df.ts_ms - df.ts_ms % 60000
    got = readings.approx_window_median_temperature(spark, small_dir).toPandas()
    groups = {k: sorted(g.temperature) for k, g in df.groupby(["sensor_id", "w"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.sensor_id, r.window_start_ms)]
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_timers_and_alerts_with_many_scan_ranges(spark, small_dir):
    """The same results when every ordered scan is cut into many small ranges."""
    spark.conf.set("rillflow.scan.rowsPerBucket", "37")
    try:
        timers = events.event_time_timers(spark, small_dir).toPandas()
        alerts = readings.rising_temperature_alerts(spark, small_dir).selectExpr(
            "sensor_id", "unix_micros(alert_ts) AS alert_us").toPandas()
    finally:
        spark.conf.unset("rillflow.scan.rowsPerBucket")
    assert_same_rows(timers, simulate_timers(parsed_feed1(small_dir)))
    assert_same_rows(alerts, simulate_rising(feed(small_dir, "readings")))


def test_rising_alert_counts_per_window_agree_with_alerts(spark, small_dir):
    alerts = readings.rising_temperature_alerts(spark, small_dir).toPandas()
    alerts["w"] = alerts.alert_ts.dt.floor("5s")
    expected = alerts.groupby(["sensor_id", "w"]).size()
    got = readings.rising_alert_counts_per_window(spark, small_dir).toPandas()
    got = got.set_index(["sensor_id", "window_start"])["alerts"]
    assert len(got) == len(expected) and int(got.sum()) == int(expected.sum())
