"""Streaming jobs equal their batch backfills, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from idlewatch import schemas
from idlewatch.operators import summaries, timeouts
from idlewatch.plans.common import keyed_rows
from idlewatch.plans.streams import run_sessionizer, run_to_end
from idlewatch.sources.tables import read_table, stream_table
from idlewatch.streaming.sessionizer import keyed_state, read_open_sessions, sessionize_stream
from idlewatch.streaming.sinks import EpochSink, SessionTable, newest_version, read_epochs, write_epoch

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 4, tzinfo=UTC)


def _write_events(folder, name, rows):
    table = pa.table(
        {
            "event_id": pa.array([r[0] for r in rows], pa.int64()),
            "sessionId": pa.array([r[1] for r in rows], pa.string()),
            "timestamp": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "arrival": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def _sample_rows():
    """Made-up keyed events over 20 minutes, with nulls, copies, a hot key and late rows."""
    rows = []
    i = 0
    for sec in range(0, 1200, 3):
        arrival = T0 + dt.timedelta(seconds=sec)
        rows.append((i, "hot", arrival, arrival))
        i += 1
        if sec % 50 < 20:
            rows.append((i, "Visit", arrival - dt.timedelta(seconds=2), arrival))
            i += 1
        if sec in (30, 240, 241, 600, 830):
            rows.append((i, "", arrival - dt.timedelta(minutes=30), arrival))
            i += 1
        if sec in (60, 900):
            rows.append((i, None, arrival, arrival))
            rows.append((i + 1, "visit ", None, arrival))
            rows.append((i + 2, "visit ", arrival, None))
            i += 3
    rows.append(rows[5])
    return rows


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_with_restart_equals_backfill(spark):
    rows = _sample_rows()
    src = tempfile.mkdtemp(prefix="idlewatch-src-")
    out = tempfile.mkdtemp(prefix="idlewatch-out-")
    half = len(rows) // 2
    cut = rows[half][3] or rows[half + 1][3]
    first = [r for r in rows if r[3] is None or r[3] < cut]
    second = [r for r in rows if r[3] is not None and r[3] >= cut]
    live = timeouts.Timeout(10_000, 180_000)

    def run():
        events = keyed_rows(stream_table(spark, src, schemas.KEY_EVENTS), True, live.batch_ms)
        return run_sessionizer(sessionize_stream(events, live), EpochSink(f"{out}/updates"), f"{out}/checkpoint")

    _write_events(src, "part-1.parquet", first)
    run()
    _write_events(src, "part-2.parquet", second)
    run()
    streamed = read_epochs(spark, f"{out}/updates", schemas.SESSION_LOG)
    # The state holds one row per session still open: nothing is evaluated twice.
    latest = streamed.groupBy("id").agg(F.max_by("expired", "batchId").alias("expired"))
    still_open = latest.where(~F.col("expired")).count()
    with keyed_state(spark):
        assert read_open_sessions(spark, f"{out}/checkpoint").count() == still_open
    batch = keyed_rows(read_table(spark, src, schemas.KEY_EVENTS), True, live.batch_ms)
    expected = timeouts.changelog(summaries.batch_summaries(batch), live.batches)
    assert _collect(streamed) == _collect(expected)
    counts = streamed.where(~F.col("expired")).groupBy("id").agg(F.max("numEvents"))
    assert counts.count() > 0


def test_session_table_ignores_a_reapplied_batch(spark):
    root = tempfile.mkdtemp(prefix="idlewatch-table-")
    table = SessionTable(spark, root).create()
    batch0 = spark.createDataFrame([(0, "a", 0, 1, False), (0, "b", 0, 1, False)], schemas.SESSION_LOG)
    batch1 = spark.createDataFrame([(1, "a", 3000, 2, False)], schemas.SESSION_LOG)
    table.upsert_batch(batch0, 0)
    table.upsert_batch(batch1, 1)
    before = _collect(table.read())
    table.upsert_batch(batch1, 1)
    assert _collect(table.read()) == before == [("a", 3000, 2, False), ("b", 0, 1, False)]
    reopened = SessionTable(spark, root)
    assert _collect(reopened.read()) == before
    reset = SessionTable(spark, root).create(reset=True)
    assert reset.read().count() == 0


def test_streamed_gap_sessions_are_the_sessions_the_watermark_passed(spark):
    from idlewatch.plans import keyed, streams
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    streamed = streams.stream_gap_sessions(spark, folder)
    events = keyed_rows(read_table(spark, f"{folder}/key_events.parquet", schemas.KEY_EVENTS), clock=False)
    watermark = events.agg(F.max("ms")).first()[0] - 10_000
    sessions = keyed.gap_sessions(spark, folder)
    passed = sessions.where(F.col("startMs") + F.col("durationMs") + 180_000 <= watermark)
    assert _collect(streamed.select(*passed.columns)) == _collect(passed)


def test_live_run_leaves_every_word_with_its_totals(spark):
    from idlewatch.plans import streams, words
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    table = streams.live_word_session_stream(spark, folder, trigger="1 second")
    totals = words.word_totals(spark, folder)
    assert table.where("expired").count() == 0
    got = _collect(table.select("id", "numEvents", "durationMs"))
    assert got == _collect(totals.select("id", "numEvents", "durationMs"))


def test_compaction_keeps_the_table(spark):
    root = tempfile.mkdtemp(prefix="idlewatch-compact-")
    table = SessionTable(spark, root, compact_every=2).create()
    batches = [
        [(0, "a", 0, 1, False), (0, "b", 0, 1, False)],
        [(1, "a", 3000, 2, False)],
        [(2, "c", 0, 1, False), (21, "b", 0, 1, True)],
        [(3, "a", 4000, 3, False)],
    ]
    for epoch, rows in enumerate(batches):
        table.upsert_batch(spark.createDataFrame(rows, schemas.SESSION_LOG), epoch)
    number, folder = newest_version(spark, root)
    stored = spark.read.parquet(folder)
    assert number == 1 and _collect(stored.select("id", "epoch")) == [("a", 1), ("a", 3), ("b", 2), ("c", 2)]
    expected = [("a", 4000, 3, False), ("b", 0, 1, True), ("c", 0, 1, False)]
    assert _collect(table.read()) == expected
    table.upsert_batch(spark.createDataFrame(batches[3], schemas.SESSION_LOG), 3)
    assert _collect(SessionTable(spark, root).read()) == expected


def test_upsert_sink_survives_a_restart(spark):
    from idlewatch.plans.streams import stream_upsert_sink

    src = tempfile.mkdtemp(prefix="idlewatch-log-")
    root = tempfile.mkdtemp(prefix="idlewatch-logtable-")
    log = pa.table(
        {
            "batchId": pa.array([0, 0, 1, 1, 2], pa.int64()),
            "id": ["a", "b", "a", "a", "c"],
            "durationMs": pa.array([0, 0, 3000, 3000, 0], pa.int64()),
            "numEvents": pa.array([1, 1, 2, 2, 1], pa.int32()),
            "expired": [False, False, True, True, False],
        }
    )
    pq.write_table(log.slice(0, 2), os.path.join(src, "session_log.parquet"))
    first = _collect(stream_upsert_sink(spark, src, table=root))
    assert first == [("a", 0, 1, False), ("b", 0, 1, False)]
    pq.write_table(log.slice(2), os.path.join(src, "session_log-2.parquet"))
    after = _collect(stream_upsert_sink(spark, src, table=root))
    assert after == [("a", 3000, 2, True), ("b", 0, 1, False), ("c", 0, 1, False)]
    assert _collect(stream_upsert_sink(spark, src, table=root)) == after


def test_streams_equal_backfills_on_dirty_tables(spark):
    from idlewatch.plans import keyed, streams, words
    from tests.conftest import data_dir

    folder = data_dir("odd")
    pairs = [
        (streams.stream_session_updates, keyed.session_changelog),
        (streams.word_session_stream, words.word_session_backfill),
    ]
    for stream_job, batch_job in pairs:
        streamed, batch = stream_job(spark, folder), batch_job(spark, folder)
        assert streamed.exceptAll(batch).count() == 0
        assert batch.exceptAll(streamed).count() == 0


def test_text_lines_are_stamped_on_arrival(spark):
    from idlewatch.plans.common import line_words
    from idlewatch.sources.tables import stream_lines

    src = tempfile.mkdtemp(prefix="idlewatch-text-")
    out = tempfile.mkdtemp(prefix="idlewatch-text-out-")
    with open(os.path.join(src, "lines-1.txt"), "w") as fh:
        fh.write("a b\n\nx  y \n")
    lines = stream_lines(spark, "text", path=src).withColumn("line_id", F.lit(0).cast("bigint"))
    events = line_words(lines.withColumnRenamed("value", "line"))
    run_to_end(events.writeStream.outputMode("append").format("parquet").option("path", f"{out}/e"), f"{out}/c")
    got = spark.read.parquet(f"{out}/e")
    assert sorted(r.sessionId for r in got.collect()) == ["", "", "a", "b", "x", "y"]
    assert got.where(F.col("timestamp").isNull()).count() == 0


def test_table_survives_writes_cut_short(spark, tmp_path):
    """A crash is imitated by removing data files from what was written last."""
    rows = lambda n: spark.createDataFrame([(0, f"k{i}", 0, n, False) for i in range(8)], schemas.SESSION_LOG)
    table = SessionTable(spark, str(tmp_path / "t")).create()
    table.upsert_batch(rows(1), 0)
    before = set(tmp_path.rglob("part-*.parquet"))
    table.upsert_batch(rows(2), 1)
    for part in sorted(set(tmp_path.rglob("part-*.parquet")) - before)[1:]:
        part.unlink()
    table.upsert_batch(rows(2), 1)
    assert [r.numEvents for r in table.read().collect()] == [2] * 8
    # A version that was not written to its end is not listed, so nobody reads it.
    listed = newest_version(spark, str(tmp_path / "t"))
    rows(3).write.parquet(listed[1].rsplit("/", 1)[0] + "/unfinished")
    assert [r.numEvents for r in table.read().collect()] == [2] * 8
    table.compact()
    assert [r.numEvents for r in table.read().collect()] == [2] * 8


def test_a_micro_batch_written_twice_counts_once(spark, tmp_path):
    """Equal rows of different micro-batches both count, also where no marker files are written."""
    counts = spark.createDataFrame([(7, 1, 0, 0)], schemas.ACTIVITY)
    for epoch in (0, 1, 1):
        write_epoch(counts, str(tmp_path / "log"), epoch)
    (tmp_path / "log" / "_SUCCESS").unlink(missing_ok=True)
    assert read_epochs(spark, str(tmp_path / "log"), schemas.ACTIVITY).count() == 2
    assert read_epochs(spark, str(tmp_path / "missing"), schemas.ACTIVITY).count() == 0


def test_micro_batches_written_once_are_read_without_a_shuffle(spark, tmp_path):
    counts = spark.createDataFrame([(7, 1, 0, 0), (8, 1, 0, 0)], schemas.ACTIVITY)
    for epoch in (0, 1):
        write_epoch(counts, str(tmp_path / "log"), epoch)
    stored = read_epochs(spark, str(tmp_path / "log"), schemas.ACTIVITY)
    assert stored.count() == 4
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()


def test_streams_do_not_measure_arrow_batches_after_every_row(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit, None)
    with keyed_state(spark):
        assert int(spark.conf.get(limit)) == 2**31 - 1
    assert spark.conf.get(limit, None) == before


def _wait_for(table, wanted, seconds=90):
    """Poll a streamed table until ``wanted`` holds for its rows by id."""
    end = time.monotonic() + seconds
    while time.monotonic() < end:
        rows = {r.id: r for r in table.read().collect()}
        if wanted(rows):
            return rows
        time.sleep(0.5)
    raise AssertionError(f"not reached in {seconds} s: {rows}")


def test_text_lines_become_live_sessions_that_expire(spark, tmp_path):
    from idlewatch.operators.timeouts import Timeout
    from idlewatch.plans.common import word_rows
    from idlewatch.plans.streams import start_session_stream
    from idlewatch.sources.tables import stream_lines

    src = tmp_path / "lines"
    src.mkdir()
    (src / "1.txt").write_text("tea milk\ntea\n")
    table = SessionTable(spark, str(tmp_path / "table")).create()
    words = word_rows(stream_lines(spark, "text", path=str(src)), 1000)
    query = start_session_stream(words, table, Timeout(1000, 4000), trigger="1 second")
    try:
        rows = _wait_for(table, lambda rows: rows and all(r.expired for r in rows.values()))
        assert {k: r.numEvents for k, r in rows.items()} == {"tea": 2, "milk": 1}
        (src / "2.txt").write_text("tea\n")
        rows = _wait_for(table, lambda rows: not rows["tea"].expired)
        assert rows["tea"].numEvents == 1 and rows["milk"].expired
    finally:
        query.stop()


def test_live_sessions_outlast_jumps_of_line_time(spark, tmp_path):
    from idlewatch.plans.streams import start_session_stream, word_stream

    src = tmp_path / "lines"
    src.mkdir()
    table = SessionTable(spark, str(tmp_path / "table")).create()
    query = None
    try:
        for n in (1, 2):
            lines = {"value": ["tea"], "timestamp": pa.array([T0 + dt.timedelta(hours=n)], pa.timestamp("us", tz="UTC"))}
            pq.write_table(pa.table(lines), src / f"line_feed-{n}.parquet")
            query = query or start_session_stream(word_stream(spark, str(src)), table, trigger="1 second")
            rows = _wait_for(table, lambda rows: "tea" in rows and rows["tea"].numEvents == n)
    finally:
        query.stop()
    assert (rows["tea"].durationMs, rows["tea"].expired) == (3_600_000, False)


def test_late_rows_count(spark, tmp_path):
    """The last file holds rows from a minute and from ten years before the others."""
    from idlewatch.plans.streams import stream_session_table

    src = tmp_path / "events"
    src.mkdir()
    at = [0, 100, 200, 210, 150]
    rows = [(i, "a", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s)) for i, s in enumerate(at)]
    rows.append((9, "b", T0, T0 - dt.timedelta(days=3650)))
    for n, part in enumerate([rows[:3], rows[3:4], rows[4:]]):
        _write_events(src, f"key_events-{n}.parquet", part)
        os.utime(src / f"key_events-{n}.parquet", (1000 + n, 1000 + n))
    for _ in range(2):
        table = stream_session_table(spark, str(src), str(tmp_path / "table"), max_files_per_trigger=1)
        assert [r[:3] for r in _collect(table)] == [("a", 210_000, 5), ("b", 0, 1)]


@pytest.mark.parametrize("compacted", [False, True])
def test_an_old_batch_delivered_again_changes_nothing(spark, tmp_path, compacted):
    table = SessionTable(spark, str(tmp_path / "t"), by_batch=True).create()
    old = spark.createDataFrame([(5, "a", 0, 1, False), (5, "b", 0, 1, False)], schemas.SESSION_LOG)
    table.upsert_batch(old, 0)
    table.upsert_batch(spark.createDataFrame([(9, "a", 4000, 7, False)], schemas.SESSION_LOG), 1)
    if compacted:
        table.compact()
    table.upsert_batch(old, 2)
    expected = [("a", 4000, 7, False), ("b", 0, 1, False)]
    assert _collect(table.read()) == expected
    table.compact()
    assert _collect(table.read()) == expected


def test_streamed_gap_sessions_merge_before_the_shuffle(spark, tmp_path, monkeypatch):
    from idlewatch.plans import streams

    plans = []
    run = streams.run_to_end

    def keep_plan(*args):
        plans.append(run(*args)._jsq.explainInternal(False))

    monkeypatch.setattr(streams, "run_to_end", keep_plan)
    _write_events(tmp_path, "key_events.parquet", _sample_rows())
    streams.stream_gap_sessions(spark, str(tmp_path), str(tmp_path / "out"))
    shuffle = plans[0].index("Exchange hashpartitioning")
    assert "MergingSessions" in plans[0][shuffle:]


def test_keys_share_state_rows_and_a_micro_batch_stores_one_row_per_key(spark, tmp_path):
    from idlewatch.plans.streams import stream_session_table
    from idlewatch.streaming.sessionizer import KEY_GROUPS

    keys = 3 * KEY_GROUPS
    at = [T0 + dt.timedelta(seconds=s) for s in (0, 20, 40)]
    _write_events(tmp_path, "key_events.parquet", [(i, f"k{i % keys}", at[i // keys], at[i // keys]) for i in range(3 * keys)])
    table = stream_session_table(spark, str(tmp_path), str(tmp_path / "table"))
    assert {tuple(r)[1:] for r in table.collect()} == {(40_000, 3, False)} and table.count() == keys
    assert spark.read.parquet(newest_version(spark, str(tmp_path / "table"))[1]).count() == keys
    with keyed_state(spark):
        checkpoint = SessionTable(spark, str(tmp_path / "table")).checkpoint
        assert read_open_sessions(spark, checkpoint).count() == keys
        assert spark.read.format("statestore").option("stateVarName", "sessions").load(checkpoint).count() <= KEY_GROUPS


def test_a_stream_has_few_state_parts_however_many_a_shuffle_has(spark, tmp_path):
    from idlewatch.plans.streams import stream_session_updates
    from idlewatch.streaming.sessionizer import STATE_PARTS

    shuffle = "spark.sql.shuffle.partitions"
    before = spark.conf.get(shuffle)
    most = max(STATE_PARTS, 3 * spark.sparkContext.defaultParallelism)
    _write_events(tmp_path, "key_events.parquet", [(i, f"k{i}", T0, T0) for i in range(500)])
    spark.conf.set(shuffle, str(most + 20))
    try:
        assert stream_session_updates(spark, str(tmp_path), str(tmp_path / "out")).count() == 500
        assert spark.conf.get(shuffle) == str(most + 20)
    finally:
        spark.conf.set(shuffle, before)
    assert len(list((tmp_path / "out/checkpoint/state/0").glob("[0-9]*"))) == most


def test_parts_of_a_key_group_hold_each_text_once(spark):
    from idlewatch.streaming.sessionizer import group_parts

    events = spark.range(0, 6000, 1, 2).select(
        F.concat(F.lit("key "), F.col("id") % 700).alias("id"),
        F.col("id").alias("ms"),
        F.expr("id div 1000 - 3").alias("batchId"),
    )
    sums = {}
    for row in group_parts(events).collect():
        part = pa.ipc.open_stream(row.part).read_all().combine_chunks()
        texts = part["id"].chunk(0).dictionary.to_pylist()
        assert len(set(texts)) == len(texts) == len(set(part["id"].to_pylist()))
        assert row.newest == max(part["batchId"].to_pylist())
        for key, batch, n, lo, hi in zip(*(part[c].to_pylist() for c in part.column_names)):
            n0, lo0, hi0 = sums.get((batch, key), (0, lo, hi))
            sums[batch, key] = n0 + n, min(lo0, lo), max(hi0, hi)
    assert sorted((*k, *v) for k, v in sums.items()) == _collect(summaries.batch_summaries(events))
