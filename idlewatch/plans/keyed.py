"""Jobs over keyed events (``key_events``): arrival time is the micro-batch clock.

Keys compare exactly: case, spaces and Unicode form matter, and the empty
string is a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlewatch import schemas
from idlewatch.functions import batch_of, epoch_ms
from idlewatch.operators import gaps, quantiles, summaries, timeouts
from idlewatch.plans import sql_templates as sql
from idlewatch.plans.common import LIVE_BATCH_MS, LIVE_TIMEOUT_MS, keyed_events, keyed_rows, write_table
from idlewatch.runtime import fresh_dir, materialize, table_path
from idlewatch.sources.tables import read_table
from idlewatch.streaming.sinks import newest_version, read_epochs, write_epoch, write_version

LIVE = timeouts.Timeout(LIVE_BATCH_MS, LIVE_TIMEOUT_MS)
GAP_MS = 180_000

# DuckDB statements of what the jobs return, used to cross-check them.
KEY_SUMMARY_SQL = sql.summary_sql(sql.KEYED)
GAP_SESSIONS_SQL = sql.gap_sql(sql.KEYED, GAP_MS)
BATCH_KEY_SUMMARY_SQL = (
    f"WITH e AS ({sql.KEYED_CLOCKED}) SELECT b AS batchId, id, CAST(count(*) AS INTEGER) AS numEvents, "
    "min(ms) AS minMs, max(ms) AS maxMs FROM e GROUP BY b, id"
)
SESSION_CHANGELOG_SQL = sql.changelog_sql(sql.KEYED_CLOCKED, LIVE.batches)
EVENT_SESSION_TABLE_SQL = sql.table_sql(sql.KEYED_CLOCKED, LIVE.batches)
STREAM_UNIQUE_SESSIONS_SQL = sql.table_sql(sql.KEYED_UNIQUE, LIVE.batches)
TIMEOUT_SESSIONS_SQL = sql.history_sql(sql.KEYED_CLOCKED, LIVE.batches)
KEY_SESSION_STATS_SQL = sql.stats_sql(sql.KEYED_CLOCKED, LIVE.batches)
EVENT_SESSION_ACTIVITY_SQL = sql.activity_sql(sql.KEYED_CLOCKED, LIVE.batches)
SESSION_LATENESS_SQL = sql.lateness_sql(sql.KEYED_CLOCKED, LIVE.batches)
LABEL_SESSION_EVENTS_SQL = sql.label_sql(sql.KEYED_CLOCKED, LIVE.batches)
STREAM_ACTIVITY_SQL = f"SELECT batchId, opened, extended, expired FROM ({EVENT_SESSION_ACTIVITY_SQL})"
STREAM_CLOSED_SESSIONS_SQL = (
    "SELECT expiryBatch AS batchId, id, durationMs, numEvents "
    f"FROM ({TIMEOUT_SESSIONS_SQL}) WHERE expiryBatch IS NOT NULL"
)


def _summaries(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.batch_summaries(keyed_events(spark, folder, clock=True, batch_ms=LIVE.batch_ms))


def key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per key over all events: count, earliest and latest event time, their difference."""
    return summaries.key_summary(keyed_events(spark, folder, clock=False))


def gap_sessions(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions split where consecutive event times lie more than ``gap_ms`` apart."""
    return gaps.gap_sessions(keyed_events(spark, folder, clock=False), gap_ms)


def session_length_quantiles(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gap-session duration and size."""
    return quantiles.length_quantiles(gap_sessions(spark, folder, gap_ms))


def batch_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10 s arrival batch and key: events that arrived and their event-time range."""
    return summaries.batch_key_summary(_summaries(spark, folder))


def session_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of the live sessionizer's updates, written as a change-log table."""
    log = timeouts.changelog(_summaries(spark, folder), LIVE.batches)
    return write_table(spark, log, "session_changelog")


def event_session_table(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row-per-key session table the streaming job leaves, written as a table."""
    table = timeouts.session_table(_summaries(spark, folder), LIVE.batches)
    return write_table(spark, table, "event_session_table")


def timeout_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every session under the inactivity timeout: open, last data and expiry batch, final size."""
    return timeouts.session_history(_summaries(spark, folder), LIVE.batches)


def key_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: sessions opened and closed, events and the longest session."""
    return timeouts.key_session_stats(timeout_sessions(spark, folder))


def event_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: sessions opened, extended, expired, and still open afterwards."""
    return timeouts.session_activity(_summaries(spark, folder), LIVE.batches)


def session_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: how far late-arriving old events reach back before its start."""
    return timeouts.session_lateness(_summaries(spark, folder), LIVE.batches)


def label_session_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed event with ``openBatch``, the first batch of the session that counted it.

    Rows without a key, event time or arrival keep a null label and never enter the
    join. It is on key and batch, so a busy key is spread over all its batches.
    """
    raw = read_table(spark, table_path(folder, "key_events"), schemas.KEY_EVENTS)
    counted = F.col("sessionId").isNotNull() & F.col("timestamp").isNotNull() & F.col("arrival").isNotNull()
    events = raw.where(counted).withColumn("batchId", batch_of(epoch_ms("arrival"), LIVE.batch_ms))
    labels = timeouts.event_labels(events.select(F.col("sessionId").alias("id"), "batchId"), LIVE.batches)
    labelled = events.join(labels.withColumnRenamed("id", "sessionId"), ["sessionId", "batchId"])
    unlabelled = raw.where(~counted).withColumn("openBatch", F.lit(None).cast("bigint"))
    return labelled.select(*unlabelled.columns).unionByName(unlabelled)


def add_day(spark: SparkSession, folder: str, out: str, day: int) -> None:
    """Add one day of arrivals, counted from 1970 in UTC, to the change log in ``out``.

    Reads that day's events and the sessions that the last run before it left open,
    and stores those that this one leaves open. A day that is run again changes nothing.
    """
    start = F.timestamp_seconds(F.lit(day * 86_400))
    raw = read_table(spark, table_path(folder, "key_events"), schemas.KEY_EVENTS)
    today = raw.where((F.col("arrival") >= start) & (F.col("arrival") < start + F.expr("INTERVAL 1 DAY")))
    today = materialize(summaries.batch_summaries(keyed_rows(today, True, LIVE.batch_ms)), "day_summaries")
    earlier = newest_version(spark, f"{out}/open", before=day)
    together = today
    if earlier:
        still_open = spark.read.schema(schemas.OPEN_SESSIONS).parquet(earlier[1])
        together = materialize(today.unionByName(timeouts.carried_over(still_open)), "day_with_open_sessions")
    log = timeouts.changelog(together, LIVE.batches, clock=today)
    first_batch = day * 86_400_000 // LIVE.batch_ms
    write_epoch(log.where(F.col("expired") | (F.col("batchId") >= first_batch)), f"{out}/log", day)
    left = timeouts.sessions_left_open(together, LIVE.batches, timeouts.last_batch(today))
    write_version(left, f"{out}/open", day)


def daily_changelog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The sessionizer's updates, backfilled one day of arrivals after the other.

    With ``out`` from an earlier run, only the days after its last one are added.
    """
    out = out or fresh_dir(spark, "daily_changelog")
    done = newest_version(spark, f"{out}/open")
    events = keyed_events(spark, folder, clock=True, batch_ms=LIVE.batch_ms)
    day = F.floor(F.col("batchId") * LIVE.batch_ms / 86_400_000).alias("day")
    days = sorted(row.day for row in events.select(day).distinct().collect())
    for day in days:
        if done is None or day > done[0]:
            add_day(spark, folder, out, day)
    return read_epochs(spark, f"{out}/log", schemas.SESSION_LOG)


def extend_gap_sessions(spark: SparkSession, folder: str, since: dt.datetime, gap_ms: int = GAP_MS) -> DataFrame:
    """Store the gap sessions of events that arrived before ``since``, then add the later ones.

    The second step reads the stored sessions and the new events, and writes the
    extended table with ``storedSessions``, the stored sessions that each one contains.
    """
    raw = read_table(spark, table_path(folder, "key_events"), schemas.KEY_EVENTS)
    is_new = F.coalesce(F.col("arrival") >= F.lit(since), F.lit(False))
    stored = write_table(spark, gaps.gap_sessions(keyed_rows(raw.where(~is_new), clock=False), gap_ms), "gap_sessions")
    added = gaps.gap_sessions(keyed_rows(raw.where(is_new), clock=False), gap_ms)
    return write_table(spark, gaps.extend_gap_sessions(stored, added, gap_ms), "gap_sessions")
