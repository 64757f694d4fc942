"""Streaming jobs: tables replayed as streams through the sessionizer and sinks.

Each job reads its input as a file stream with a fixed schema (by default the
files ``<table>*.parquet`` of the folder, so new files landing there are
picked up by later runs; ``max_files_per_trigger`` replays a folder of files
one micro-batch at a time, oldest first), runs until every available row is
processed (``availableNow``), and returns what its sink wrote. Every query
has a checkpoint, so a stopped job restarted on the same folders resumes where
it stopped, and the sinks are idempotent, so a re-applied micro-batch changes
nothing. Output folders are new folders below the shared checkpoint folder
unless given.

The sessionizer jobs count every row, however late it comes.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from idlewatch import schemas
from idlewatch.operators.summaries import batch_summaries
from idlewatch.operators.timeouts import Timeout, sessions_left_open
from idlewatch.plans.common import (
    LIVE_BATCH_MS,
    LIVE_TIMEOUT_MS,
    VISIT_BATCH_MS,
    VISIT_GAP_MS,
    VISIT_TIMEOUT_MS,
    bad_lines,
    keyed_rows,
    line_words,
    valid_lines,
    visit_rows,
    word_rows,
)
from idlewatch.runtime import fresh_dir, materialize, table_path
from idlewatch.sources.tables import SHARED_EVENTS, read_table, stream_lines, stream_table
from idlewatch.streaming.deliveries import first_deliveries
from idlewatch.streaming.gaps import gap_session_stream
from idlewatch.streaming.sessionizer import WATERMARK_MS, keyed_state, read_open_sessions, sessionize_stream
from idlewatch.streaming.sinks import (
    EpochSink,
    SessionTable,
    newest_version,
    read_epochs,
    write_epoch,
    write_version,
)

LIVE = Timeout(LIVE_BATCH_MS, LIVE_TIMEOUT_MS)
HOURLY = Timeout(VISIT_BATCH_MS, VISIT_TIMEOUT_MS)
GAP_MS = 180_000
# Write a streamed session table as a new version every hour of 10 s batches.
COMPACT_EVERY = 360
MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Run a streaming query over everything available now, then stop; return the query."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def run_sessionizer(
    updates: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, few_parts: bool = True
) -> StreamingQuery:
    """Run the sessionizer over everything available now, handing every micro-batch to ``sink``."""
    with keyed_state(updates.sparkSession, few_parts):
        return run_to_end(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def key_event_stream(
    spark: SparkSession,
    folder: str,
    timeout: Timeout = LIVE,
    file_glob: str = "key_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keyed events as a stream of ``id, ms, batchId`` (arrival is the clock)."""
    raw = stream_table(spark, folder, schemas.KEY_EVENTS, file_glob, max_files_per_trigger)
    return keyed_rows(raw, True, timeout.batch_ms)


def word_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "line_feed*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Words of raw lines as a stream of ``id, ms, batchId`` (line time is the clock)."""
    raw = stream_table(spark, folder, schemas.LINE_FEED, file_glob, max_files_per_trigger)
    return word_rows(raw, LIVE.batch_ms)


def visit_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Shared user events as a stream of ``id, ms, batchId`` with hourly batches."""
    raw = stream_table(spark, folder, SHARED_EVENTS, file_glob, max_files_per_trigger)
    return visit_rows(raw, HOURLY.batch_ms)


def _updates_to_folder(
    spark: SparkSession,
    events: DataFrame,
    timeout: Timeout,
    out: str,
) -> DataFrame:
    updates = sessionize_stream(events, timeout)
    run_sessionizer(updates, EpochSink(f"{out}/updates", schemas.LOG_COLUMNS), f"{out}/checkpoint")
    return read_epochs(spark, f"{out}/updates", schemas.SESSION_LOG)


def _updates_to_table(
    spark: SparkSession,
    events: DataFrame,
    timeout: Timeout,
    root: str,
    reset: bool,
    few_parts: bool = True,
) -> DataFrame:
    table = SessionTable(spark, root, COMPACT_EVERY).create(reset)
    updates = sessionize_stream(events, timeout)
    run_sessionizer(updates.where("latest"), table.upsert_batch, table.checkpoint, few_parts)
    return table.read()


def stream_session_updates(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_glob: str = "key_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per micro-batch, one update for each key with data or a timeout (update mode)."""
    source = (file_glob, max_files_per_trigger)
    out = out or fresh_dir(spark, "session_updates")
    return _updates_to_folder(spark, key_event_stream(spark, folder, LIVE, *source), LIVE, out)


def stream_session_table(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    reset: bool = False,
    file_glob: str = "key_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keyed events through the sessionizer, every micro-batch upserted into the session table."""
    source = (file_glob, max_files_per_trigger)
    root = table or fresh_dir(spark, "session_table")
    events = key_event_stream(spark, folder, LIVE, *source)
    return _updates_to_table(spark, events, LIVE, root, reset)


def stream_unique_sessions(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    file_glob: str = "key_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The session table of a source that delivers some events repeatedly: each ``event_id`` counts once."""
    root = table or fresh_dir(spark, "unique_session_table")
    raw = stream_table(spark, folder, schemas.KEY_EVENTS, file_glob, max_files_per_trigger)
    events = keyed_rows(first_deliveries(raw), True, LIVE.batch_ms)
    # The state also holds every event id, which needs all the parts that a shuffle has.
    return _updates_to_table(spark, events, LIVE, root, reset=False, few_parts=False)


def stream_closed_sessions(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_glob: str = "key_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every session, once it times out, to a history table of closed sessions."""
    source = (file_glob, max_files_per_trigger)
    out = out or fresh_dir(spark, "closed_sessions")
    updates = sessionize_stream(key_event_stream(spark, folder, LIVE, *source), LIVE)
    closed = updates.where(F.col("expired")).select("batchId", "id", "durationMs", "numEvents")
    run_sessionizer(closed, EpochSink(f"{out}/history"), f"{out}/checkpoint")
    schema = schemas.SESSION_LOG
    return read_epochs(spark, f"{out}/history", schema.__class__(schema.fields[:4]))


def stream_activity(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_glob: str = "key_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per batch, sessions opened, extended and expired, counted inside the running job.

    A batch's expiries can come in a later micro-batch than its data, so every
    micro-batch stores its own counts and a reader adds them up.
    """
    out = out or fresh_dir(spark, "stream_activity")
    updates = sessionize_stream(key_event_stream(spark, folder, LIVE, file_glob, max_files_per_trigger), LIVE)

    def count(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.groupBy("batchId").agg(
            F.count_if("opened").alias("opened"),
            F.count_if(~F.col("opened") & ~F.col("expired")).alias("extended"),
            F.count_if("expired").alias("expired"),
        )
        write_epoch(counts, f"{out}/activity", epoch_id)

    run_sessionizer(updates, count, f"{out}/checkpoint")
    parts = read_epochs(spark, f"{out}/activity", schemas.ACTIVITY)
    return parts.groupBy("batchId").agg(*(F.sum(c).alias(c) for c in ("opened", "extended", "expired")))


def resume_session_stream(
    spark: SparkSession,
    folder: str,
    archive: str,
    cutover: dt.datetime,
    out: str | None = None,
    file_glob: str = "key_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A new sessionizer stream that continues the sessions an archive leaves open.

    ``archive`` is a folder whose ``key_events`` table holds the events that arrived
    before ``cutover``, a time between two batches; ``folder`` is streamed from there
    on. The open sessions are backfilled once and stored in ``out``; they become the
    first state of the stream, so a restart goes on from its checkpoint.
    """
    out = out or fresh_dir(spark, "resumed_sessions")
    first_batch = int(cutover.timestamp() * 1000) // LIVE.batch_ms
    stored = newest_version(spark, f"{out}/first_state")
    if stored is None:
        old = read_table(spark, table_path(archive, "key_events"), schemas.KEY_EVENTS)
        old = keyed_rows(old.where(F.col("arrival") < F.lit(cutover)), True, LIVE.batch_ms)
        still_open = sessions_left_open(batch_summaries(old), LIVE.batches, F.lit(first_batch - 1))
        stored = first_batch, write_version(still_open, f"{out}/first_state", first_batch)
    first_state = spark.read.schema(schemas.OPEN_SESSIONS).parquet(stored[1])
    raw = stream_table(spark, folder, schemas.KEY_EVENTS, file_glob, max_files_per_trigger)
    events = keyed_rows(raw.where(F.col("arrival") >= F.lit(cutover)), True, LIVE.batch_ms)
    updates = sessionize_stream(events, LIVE, open_sessions=first_state)
    run_sessionizer(updates, EpochSink(f"{out}/updates", schemas.LOG_COLUMNS), f"{out}/checkpoint")
    return read_epochs(spark, f"{out}/updates", schemas.SESSION_LOG)


def stream_open_sessions(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    file_glob: str = "line_feed*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Word sessions that the stream holds open, ``id, numEvents, startMs, endMs``, read from its state."""
    root = table or fresh_dir(spark, "word_table")
    word_session_stream(spark, folder, root, False, file_glob, max_files_per_trigger)
    with keyed_state(spark):
        still_open = read_open_sessions(spark, SessionTable(spark, root).checkpoint)
        return materialize(still_open.select("id", "numEvents", "startMs", "endMs"), "open_sessions")


def text_file_sessions(
    spark: SparkSession, folder: str, table: str | None = None, timeout_ms: int = LIVE_TIMEOUT_MS, trigger: str = "1 second"
) -> DataFrame:
    """Text files of lines to live per-word sessions, upserted into the one-row-per-word table.

    Every line is stamped with the time of its arrival; only a line feed ends one. Runs
    until the files found at the start are processed, and goes on from there when it
    is called again with the same ``table``.
    """
    session_table = SessionTable(spark, table or fresh_dir(spark, "text_word_table"), COMPACT_EVERY).create()
    lines = word_rows(stream_lines(spark, "text", {"lineSep": "\n"}, folder), LIVE_BATCH_MS)
    query = start_session_stream(lines, session_table, Timeout(LIVE_BATCH_MS, timeout_ms), trigger)
    try:
        wait_until_caught_up(query)
    finally:
        query.stop()
    return session_table.read()


def word_session_updates(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_glob: str = "line_feed*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The word change stream: per 10 s batch, an update per word with data or a timeout."""
    source = (file_glob, max_files_per_trigger)
    out = out or fresh_dir(spark, "word_updates")
    return _updates_to_folder(spark, word_stream(spark, folder, *source), LIVE, out)


def word_session_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    reset: bool = False,
    file_glob: str = "line_feed*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines to per-word sessions, each 10 s batch upserted into the one-row-per-word table."""
    source = (file_glob, max_files_per_trigger)
    root = table or fresh_dir(spark, "word_table")
    return _updates_to_table(spark, word_stream(spark, folder, *source), LIVE, root, reset)


def visit_session_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    reset: bool = False,
    file_glob: str = "events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Shared events with hourly batches and a six-hour timeout, upserted per batch."""
    source = (file_glob, max_files_per_trigger)
    root = table or fresh_dir(spark, "visit_table")
    return _updates_to_table(spark, visit_stream(spark, folder, *source), HOURLY, root, reset)


def stream_upsert_sink(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    file_glob: str = "session_log*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the change log and upsert every batch into the session table."""
    root = table or fresh_dir(spark, "log_table")
    session_table = SessionTable(spark, root, COMPACT_EVERY, by_batch=True).create()
    log = stream_table(spark, folder, schemas.SESSION_LOG, file_glob, max_files_per_trigger)
    writer = log.writeStream.outputMode("append").foreachBatch(session_table.upsert_batch)
    run_to_end(writer, session_table.checkpoint)
    return session_table.read()


def _gap_sessions_to_folder(
    spark: SparkSession,
    events: DataFrame,
    gap_ms: int,
    out: str,
) -> DataFrame:
    sessions = gap_session_stream(events, gap_ms, WATERMARK_MS)
    writer = (
        sessions.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/sessions")
    )
    # Sessions of a key are merged within each task before the shuffle, which spreads a hot key.
    before = spark.conf.get(MERGE_BEFORE_SHUFFLE)
    spark.conf.set(MERGE_BEFORE_SHUFFLE, "true")
    try:
        run_to_end(writer, f"{out}/checkpoint")
    finally:
        spark.conf.set(MERGE_BEFORE_SHUFFLE, before)
    return spark.read.parquet(f"{out}/sessions")


def stream_gap_sessions(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_glob: str = "key_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streamed 180 s event-time gap sessions, each emitted once the watermark passes it."""
    out = out or fresh_dir(spark, "gap_sessions")
    raw = stream_table(spark, folder, schemas.KEY_EVENTS, file_glob, max_files_per_trigger)
    return _gap_sessions_to_folder(spark, keyed_rows(raw, clock=False), GAP_MS, out)


def visit_gap_sessions_stream(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_glob: str = "events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streamed 30 minute gap sessions over the shared events."""
    source = (file_glob, max_files_per_trigger)
    out = out or fresh_dir(spark, "visit_gap_sessions")
    return _gap_sessions_to_folder(spark, visit_stream(spark, folder, *source), VISIT_GAP_MS, out)


def stream_line_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw lines streamed into word events; lines missing a value or time go to quarantine.

    Both outputs use the exactly-once file sink, each with its own checkpoint.
    """
    out = out or fresh_dir(spark, "line_events")
    raw = stream_table(spark, folder, schemas.LINE_FEED, "line_feed*.parquet")
    events = line_words(valid_lines(raw))
    run_to_end(
        events.writeStream.outputMode("append").format("parquet").option("path", f"{out}/events"),
        f"{out}/checkpoint/events",
    )
    run_to_end(
        bad_lines(raw)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/quarantine"),
        f"{out}/checkpoint/quarantine",
    )
    return spark.read.schema(schemas.WORD_EVENTS).parquet(f"{out}/events")


def start_session_stream(
    events: DataFrame,
    table: SessionTable,
    timeout: Timeout = LIVE,
    trigger: str = "10 seconds",
    query_name: str | None = None,
    live: bool = True,
) -> StreamingQuery:
    """Start the sessionizer on a stream of ``id, ms, batchId`` rows and upsert into ``table``.

    Runs a micro-batch every ``trigger`` until stopped and returns the running
    query. ``live`` selects wall-clock expiry; otherwise sessions expire on
    the batch clock, as in replays.
    """
    updates = sessionize_stream(events, timeout, live=live)
    writer = (
        updates.where("latest").writeStream.outputMode("update")
        .foreachBatch(table.upsert_batch)
        .option("checkpointLocation", table.checkpoint)
        .trigger(processingTime=trigger)
    )
    if query_name:
        writer = writer.queryName(query_name)
    with keyed_state(updates.sparkSession):
        return writer.start()


def live_word_session_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    trigger: str = "10 seconds",
    query_name: str = "word_sessions",
) -> DataFrame:
    """The line-to-session job run live: 180 s of wall-clock silence closes a session.

    Runs with a processing-time trigger until the lines available at start are
    processed, then stops; sessions that have not yet been silent for the
    timeout stay open in the returned table.
    """
    session_table = SessionTable(
        spark, table or fresh_dir(spark, "live_word_table"), COMPACT_EVERY
    ).create()
    query = start_session_stream(
        word_stream(spark, folder), session_table, LIVE, trigger, query_name, live=True
    )
    try:
        wait_until_caught_up(query)
    finally:
        query.stop()
    return session_table.read()


def wait_until_caught_up(query, poll_seconds: float = 1.0) -> None:
    """Block until a running query has processed every offset its sources offered.

    With processing-time timers the query keeps running batches without new
    data, so ``processAllAvailable`` would never see an idle query; instead
    this waits for a progress report that read no rows while the sources
    offered nothing new.
    """
    while query.isActive:
        progress = query.lastProgress
        if progress and progress["numInputRows"] == 0 and not query.status["isDataAvailable"]:
            return
        time.sleep(poll_seconds)
    if query.exception() is not None:
        raise query.exception()
