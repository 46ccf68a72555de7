"""Stream jobs equal their table jobs for any batch split, across a stop and restart.

Each feed is cut into files in ``seq`` order, one file per micro-batch.
Half of the files are streamed, the job stops, the rest arrive and the job
resumes from its checkpoint. Re-delivered copies are moved to the last file,
so a copy arrives in a later batch than its original.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillflow.plans import control, events, ingest, pairs, readings, words
from rillflow.sources.feeds import FEED_SCHEMAS, feed_path
from rillflow.streaming import jobs as S
from rillflow.streaming import live
from rillflow.streaming.runner import BatchStore
from tests.frames import assert_same_rows

PIECES = 6

CASES = [
    (S.stream_ingest_readings, ingest.ingest_readings, ["readings"]),
    (S.stream_parse_event_lines, ingest.parse_event_lines, ["event_lines"]),
    (S.stream_threshold_routes, readings.threshold_side_outputs, ["readings"]),
    (S.stream_sensor_latest_state, readings.sensor_latest_state_upsert, ["readings"]),
    (S.stream_running_max, readings.running_max_all_sensors, ["readings"]),
    (S.stream_word_count, words.word_count, ["text_lines"]),
    (S.stream_running_word_count, words.running_word_count, ["text_lines"]),
    (S.stream_pair_with_first_value, pairs.pair_with_first_value, ["keyed_pairs"]),
    (S.stream_hot_sensor_window_min_max, readings.hot_sensor_window_min_max, ["readings_text"]),
    (S.stream_window_avg, readings.window_avg_temperature, ["readings_text"]),
    (S.stream_flag_late_rows, events.flag_late_rows, ["event_lines"]),
    (S.stream_window_count_drop_late, events.window_count_drop_late, ["event_lines"]),
    (S.stream_redirect_late, events.redirect_late_events, ["event_lines"]),
    (S.stream_window_revisions, events.window_revisions_with_lateness, ["event_lines"]),
    (S.stream_event_timers, events.event_time_timers, ["event_lines"]),
    (S.stream_rising_alerts, readings.rising_temperature_alerts, ["readings"]),
    (S.stream_fire_alerts, control.smoke_fire_alerts, ["readings_text", "smoke_levels"]),
    (S.stream_timed_gate, control.timed_switch_gate, ["readings", "switch_commands"]),
    (S.stream_gated_window_avg, control.gated_window_avg, ["readings", "switch_commands"]),
    (S.stream_two_feed_watermark, events.two_feed_watermark, ["event_lines"]),
    (live.stream_pair_with_first_per_key, pairs.pair_with_first_per_key, ["keyed_pairs"]),
    (live.stream_processing_time_timers, events.processing_time_timers, ["kv_lines"]),
]


def cut_feed(src_dir: str, name: str, dest: Path, pieces: int) -> list[tuple[Path, pa.Table]]:
    """Split one feed into ``pieces`` files by seq ranges; copies go to the last piece."""
    table = pq.read_table(feed_path(src_dir, name))
    table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
    seqs = table.column("seq").to_pylist()
    first = [i == 0 or seqs[i] != seqs[i - 1] for i in range(len(seqs))]
    originals = table.filter(pa.array(first))
    copies = table.filter(pa.array([not f for f in first]))
    n = originals.num_rows
    parts = []
    for i in range(pieces):
        part = originals.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        if i == pieces - 1:
            part = pa.concat_tables([part, copies])
        parts.append((dest / name / f"part-{i:03d}.parquet", part))
    return parts


def write_piece(path: Path, part: pa.Table, stamp: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(part, path)
    os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("stream_job,table_job,feeds", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_table(spark, small_dir, scratch_dir, stream_job, table_job, feeds):
    dest = Path(scratch_dir) / "feeds"
    pieces = {name: cut_feed(small_dir, name, dest, PIECES) for name in feeds}
    # interleave the feeds' files by piece so two-input streams see both progress together
    stamp = 1_700_000_000
    for half in (range(PIECES // 2), range(PIECES // 2, PIECES)):
        for i in half:
            for name in feeds:
                path, part = pieces[name][i]
                write_piece(path, part, stamp)
                stamp += 10
        got = stream_job(spark, str(dest), per_feed_folders=True, max_files_per_trigger=1)
    got = got.toPandas()
    expected = table_job(spark, small_dir).toPandas()
    assert len(expected) > 0
    assert_same_rows(got, expected, list(expected.columns))


def test_a_stored_batch_is_read_from_files(spark, scratch_dir):
    store = BatchStore(spark, scratch_dir)
    for batch_id in range(3):
        rows = store.stored("batch", batch_id, spark.range(batch_id, 5).withColumn("name", F.lit(None).cast("string")))
        assert rows.inputFiles() and sorted(r.id for r in rows.collect()) == list(range(batch_id, 5))


TRICKY = {"stream_fire_alerts", "stream_timed_gate", "stream_gated_window_avg", "stream_two_feed_watermark", "stream_window_revisions",
          "stream_event_timers", "stream_rising_alerts", "stream_hot_sensor_window_min_max",
          "stream_running_word_count", "stream_pair_with_first_per_key", "stream_processing_time_timers"}


@pytest.mark.parametrize("stream_job,table_job,feeds", [c for c in CASES if c[0].__name__ in TRICKY],
                         ids=[c[0].__name__ for c in CASES if c[0].__name__ in TRICKY])
def test_stream_equals_table_on_odd_rows(spark, scratch_dir, stream_job, table_job, feeds):
    """The same over the table copy with nulls, repeated rows and repeated keys."""
    from tests.conftest import data_root

    odd = str(data_root() / "odd")
    dest = Path(scratch_dir) / "feeds"
    stamp = 1_700_000_000
    pieces = {name: cut_feed(odd, name, dest, 4) for name in feeds}
    for i in range(4):
        for name in feeds:
            path, part = pieces[name][i]
            write_piece(path, part, stamp)
            stamp += 10
        if i in (1, 3):
            got = stream_job(spark, str(dest), per_feed_folders=True, max_files_per_trigger=2)
    expected = table_job(spark, odd).toPandas()
    assert_same_rows(got.toPandas(), expected, list(expected.columns))


def test_feed_schemas_cover_stream_inputs():
    used = {f for _, _, feeds in CASES for f in feeds}
    assert used <= set(FEED_SCHEMAS)


REPLAYED = {"stream_running_max", "stream_window_revisions", "stream_fire_alerts", "stream_event_timers",
            "stream_running_word_count", "stream_ingest_readings", "stream_rising_alerts", "stream_timed_gate"}


@pytest.mark.parametrize("stream_job,table_job,feeds", [c for c in CASES if c[0].__name__ in REPLAYED],
                         ids=[c[0].__name__ for c in CASES if c[0].__name__ in REPLAYED])
def test_replayed_batch_is_written_once(spark, small_dir, scratch_dir, stream_job, table_job, feeds):
    """A batch that ran but was never committed (a lost Spark driver) is run again without duplicates."""
    from rillflow.session import job_dir

    dest = Path(scratch_dir) / "feeds"
    stamp = 1_700_000_000
    for name in feeds:
        for path, part in cut_feed(small_dir, name, dest, 3):
            write_piece(path, part, stamp)
            stamp += 10
    stream_job(spark, str(dest), per_feed_folders=True, max_files_per_trigger=1)
    commits = Path(job_dir(spark, stream_job.__name__, str(dest))) / "checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    checksum = commits / f".{last.name}.crc"
    if checksum.exists():
        checksum.unlink()
    got = stream_job(spark, str(dest), per_feed_folders=True, max_files_per_trigger=1).toPandas()
    expected = table_job(spark, small_dir).toPandas()
    assert_same_rows(got, expected, list(expected.columns))


def test_interval_trigger_keeps_running_until_stopped(spark, small_dir, scratch_dir):
    """A long-lived query takes a micro-batch per interval and picks up files as they arrive."""
    import time

    from rillflow.operators.validate import valid_readings
    from rillflow.streaming.runner import BatchStore, start_batches, stream_feed

    dest = Path(scratch_dir) / "feeds"
    pieces = cut_feed(small_dir, "readings", dest, 2)
    write_piece(*pieces[0], 1_700_000_000)
    store = BatchStore(spark, f"{scratch_dir}/job")

    def step(batch, batch_id):
        store.write("valid", batch_id, valid_readings(batch).select("seq"))

    expected = valid_readings(spark.read.parquet(feed_path(small_dir, "readings"))).count()
    query = start_batches(stream_feed(spark, str(dest), "readings", per_feed_folders=True),
                          step, f"{scratch_dir}/job/checkpoint", interval="1 second")
    try:
        query.processAllAvailable()
        write_piece(*pieces[1], 1_700_000_010)
        deadline = time.time() + 60
        while time.time() < deadline:
            query.processAllAvailable()
            if store.output_rows("valid", "seq bigint").count() >= expected:
                break
            time.sleep(1)
        assert query.isActive
    finally:
        query.stop()
    assert store.output_rows("valid", "seq bigint").distinct().count() == expected


def test_state_keeps_two_versions_and_replays(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    assert store.state("sum", 0, "n long").count() == 0
    for batch in (0, 1, 2, 3, 3, 4):  # batch 3 is replayed
        before = store.state("sum", batch, "n long")
        assert [r.n for r in before.collect()] == ([batch - 1] if batch else [])
        store.save_state("sum", batch, spark.createDataFrame([(batch,)], "n long"))
    assert [r.n for r in store.state("sum", None, "n long").collect()] == [4]
    assert len(list((tmp_path / "state" / "sum").iterdir())) == 2
    store.save_state("sum", 5, spark.createDataFrame([], "n long"))
    assert store.state("sum", None, "n long").count() == 0
