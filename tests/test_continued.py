"""Jobs that go on from earlier results give what one run over everything gives.

All events, lines and tables written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from idlewatch import schemas
from idlewatch.operators import gaps, upsert
from idlewatch.plans import keyed, logs, patches, streams
from idlewatch.plans.common import keyed_rows
from idlewatch.runtime import fresh_dir
from idlewatch.streaming.sessionizer import keyed_state, read_open_sessions
from idlewatch.streaming.sinks import SessionTable
from tests.conftest import data_dir

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 4, 23, 30, tzinfo=UTC)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _events(seed: int, count: int = 600) -> list[tuple]:
    """Events over two hours around midnight, with nulls, copies and late event times."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        arrival = START + dt.timedelta(seconds=draw.randrange(7200))
        event = arrival - dt.timedelta(seconds=draw.choice([0, 1, 5, 2000]))
        key = draw.choice(["hot", "hot", "hot", "a", "b", "", "B ", None])
        rows.append((i, key, draw.choice([event] * 30 + [None]), draw.choice([arrival] * 30 + [None])))
    return rows + rows[:20]


def _write(spark, rows, path, mode="errorifexists"):
    spark.createDataFrame(rows, schemas.KEY_EVENTS).coalesce(1).write.mode(mode).parquet(str(path))


def test_resumed_stream_continues_archived_sessions(spark, tmp_path):
    rows = _events(1)
    cutover, half = START + dt.timedelta(minutes=40), START + dt.timedelta(minutes=80)
    _write(spark, rows, tmp_path / "key_events.parquet")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for low, high in ((START, half), (half, START + dt.timedelta(days=1))):
        # Rows from before the cutover are still in the feed and must not count twice.
        _write(spark, [r for r in rows if r[3] and low <= r[3] < high], landing, "append")
        got = streams.resume_session_stream(spark, str(landing), str(tmp_path), cutover, out, file_glob="*.parquet")
    first = int(cutover.timestamp()) // 10
    whole = keyed.session_changelog(spark, str(tmp_path)).where(F.col("batchId") >= first)
    assert _rows(got) == _rows(whole)
    # Some sessions did go on: their first streamed update counts archived events.
    alone = keyed_rows(spark.createDataFrame([r for r in rows if r[3] and r[3] >= cutover], schemas.KEY_EVENTS))
    assert whole.agg(F.sum("numEvents")).first()[0] > alone.count()


def test_state_shows_open_sessions_and_the_stream_goes_on(spark, tmp_path):
    rows = _events(2)
    half = START + dt.timedelta(minutes=60)
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    for n, part in enumerate(([r for r in rows if r[3] and r[3] < half], [r for r in rows if not r[3] or r[3] >= half])):
        _write(spark, part, landing, "append")
        _write(spark, part, tmp_path / "key_events.parquet", "append")
        streamed = streams.stream_session_table(spark, str(landing), table, file_glob="*.parquet")
        history = keyed.timeout_sessions(spark, str(tmp_path)).where("expiryBatch IS NULL")
        with keyed_state(spark):
            state = _rows(read_open_sessions(spark, SessionTable(spark, table).checkpoint))
        expected = history.select("id", "numEvents", "startMs", (F.col("startMs") + F.col("durationMs")).alias("endMs"), "lastBatch")
        assert state == _rows(expected) != []
        assert _rows(streamed) == _rows(keyed.event_session_table(spark, str(tmp_path)))


def test_streamed_activity_survives_restarts(spark, tmp_path):
    rows = _events(3)
    half = START + dt.timedelta(minutes=50)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for part in ([r for r in rows if r[3] and r[3] < half], [r for r in rows if not r[3] or r[3] >= half], None):
        if part:
            _write(spark, part, landing, "append")
            _write(spark, part, tmp_path / "key_events.parquet", "append")
        got = streams.stream_activity(spark, str(landing), out, file_glob="*.parquet")
        assert _rows(got) == _rows(keyed.event_session_activity(spark, str(tmp_path)).drop("open"))


def test_repeated_deliveries_count_once(spark, tmp_path):
    """Copies come soon, much later or with other values, before and after a restart. All made up."""
    draw = random.Random(9)
    rows = _events(4, 400)
    complete = [r for r in rows if None not in r]
    for number, _, event, arrival in draw.sample(complete, 200):
        late = arrival + dt.timedelta(seconds=draw.choice([0, 0, 3, 200, 4000]))
        rows.append((number, draw.choice(["hot", "a", "again"]), event - dt.timedelta(seconds=draw.randint(0, 1)), late))
    first = {}
    for row in sorted((r for r in rows if None not in r), key=lambda r: (r[3], r[2], r[1])):
        first.setdefault(row[0], row)
    _write(spark, list(first.values()), tmp_path / "key_events.parquet")

    half = START + dt.timedelta(minutes=50)
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    for part in ([r for r in rows if r[3] and r[3] < half], [r for r in rows if not r[3] or r[3] >= half]):
        _write(spark, part, landing, "append")
        got = streams.stream_unique_sessions(spark, str(landing), table, file_glob="*.parquet")
    assert _rows(got) == _rows(keyed.event_session_table(spark, str(tmp_path)))


def test_daily_runs_need_no_earlier_events(spark, tmp_path):
    rows = _events(4)
    midnight = dt.datetime(2024, 3, 5, tzinfo=UTC)
    both, second, out = tmp_path / "both", tmp_path / "second", str(tmp_path / "out")
    first_day = tmp_path / "first"
    _write(spark, rows, both / "key_events.parquet")
    _write(spark, [r for r in rows if r[3] and r[3] < midnight], first_day / "key_events.parquet")
    _write(spark, [r for r in rows if r[3] and r[3] >= midnight], second / "key_events.parquet")
    keyed.daily_changelog(spark, str(first_day), out)
    whole = _rows(keyed.session_changelog(spark, str(both)))
    assert _rows(keyed.daily_changelog(spark, str(second), out)) == whole
    keyed.add_day(spark, str(second), out, int(midnight.timestamp()) // 86_400)
    assert _rows(keyed.daily_changelog(spark, str(second), out)) == whole


@pytest.mark.parametrize("seed", range(3))
def test_extended_gap_sessions_equal_one_run(spark, seed):
    draw = random.Random(seed)
    events = [(draw.choice("aab"), draw.randrange(60_000), draw.random() < 0.5) for _ in range(draw.choice([1, 40, 200]))]
    df = spark.createDataFrame(events, "id string, ms long, late boolean")
    stored = gaps.gap_sessions(df.where("NOT late"), 500)
    got = gaps.extend_gap_sessions(stored, gaps.gap_sessions(df.where("late"), 500), 500)
    assert _rows(got.drop("storedSessions")) == _rows(gaps.gap_sessions(df, 500))
    assert (got.agg(F.sum("storedSessions")).first()[0] or 0) == stored.count()


def test_labels_count_as_many_events_as_their_sessions(spark):
    folder = data_dir("odd")
    labels = keyed.label_session_events(spark, folder)
    assert labels.count() == spark.read.parquet(f"{folder}/key_events.parquet").count()
    counted = labels.where("openBatch IS NOT NULL").groupBy("sessionId", "openBatch").agg(F.count("*").cast("int"))
    assert _rows(counted) == _rows(keyed.timeout_sessions(spark, folder).select("id", "openBatch", "numEvents"))


def test_upserts_leave_other_parts_as_they_were(spark, tmp_path):
    path = tmp_path / "table"
    table = spark.createDataFrame([(f"k{i}", i, 1, False) for i in range(200)], schemas.SESSION_TABLE)
    patches.store_in_parts(table, str(path), parts=16)
    files = {f: f.stat().st_mtime_ns for f in path.glob("part=*/*.parquet")}
    rows = [(1, "k7", 70, 2, True), (2, "k7", 71, 3, True), (3, "new", 5, 1, False), (4, None, 6, 1, False)]
    updates = spark.createDataFrame(rows, schemas.SESSION_PATCHES)
    patches.upsert_parts(spark, str(path), updates, parts=16)
    stored = spark.read.schema(patches.PARTED_TABLE).parquet(str(path))
    assert _rows(stored.drop("part")) == _rows(upsert.upsert(table, updates, order="seq"))
    kept = {f for f, time in files.items() if f.exists() and f.stat().st_mtime_ns == time}
    touched = {f"part={r.part}" for r in stored.where("id IN ('k7', 'new')").select("part").collect()}
    assert {f.parent.name for f in files} - {f.parent.name for f in kept} == touched & {f.parent.name for f in files}


def test_changes_carry_a_copy_to_the_new_version(spark):
    folder = data_dir("odd")
    changes = logs.session_table_changes(spark, folder)
    snapshot = spark.read.schema(schemas.SESSION_TABLE).parquet(f"{folder}/session_snapshot.parquet")
    followed = upsert.upsert(snapshot, changes.select(*schemas.TABLE_COLUMNS))
    assert _rows(followed) == _rows(logs.merge_log_into_snapshot(spark, folder))


def test_only_line_feeds_end_a_line_of_text(spark, tmp_path):
    lines, table = tmp_path / "lines", fresh_dir(spark, "text_words")
    lines.mkdir()
    (lines / "1.txt").write_bytes("a b\r c\u2028d\n\n  \nb  b \n".encode())
    expected = [("", 2), ("a", 1), ("b", 2), ("b\r", 1), ("c\u2028d", 1)]
    got = streams.text_file_sessions(spark, str(lines), table)
    assert _rows(got.select("id", "numEvents")) == expected
    (lines / "2.txt").write_bytes(b"a\n")
    got = streams.text_file_sessions(spark, str(lines), table)
    assert _rows(got.select("id", "numEvents")) == [("", 2), ("a", 2), *expected[2:]]
    assert got.where("expired OR durationMs < 0").count() == 0
