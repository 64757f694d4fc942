"""The line-to-word job over the line feed: each word is a session key.

Lines with a null value or timestamp are set aside; copies of a line count
again. Words are split at single spaces with trailing empty words dropped,
and nothing is trimmed, folded or normalized. The line timestamp is the
clock of 10 s micro-batches; sessions time out after 180 s.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from idlewatch import schemas
from idlewatch.operators import gaps, summaries, timeouts
from idlewatch.plans import sql_templates as sql
from idlewatch.plans.common import (
    LIVE_BATCH_MS,
    LIVE_TIMEOUT_MS,
    bad_lines,
    line_clock,
    line_words,
    valid_lines,
    word_occurrences,
    write_table,
)
from idlewatch.runtime import fresh_dir, table_path
from idlewatch.sources.tables import read_table

LIVE = timeouts.Timeout(LIVE_BATCH_MS, LIVE_TIMEOUT_MS)
GAP_MS = 180_000

# DuckDB statements of what the jobs return, used to cross-check them.
READ_LINE_FEED_SQL = (
    'SELECT line_id, feed, value AS line, "timestamp" FROM line_feed '
    'WHERE value IS NOT NULL AND "timestamp" IS NOT NULL'
)
LINE_EVENTS_SQL = (
    "SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS position, "
    'unnest(w) AS sessionId, "timestamp" FROM ('
    f'SELECT line_id, {sql.words("value")} AS w, "timestamp" FROM line_feed '
    'WHERE value IS NOT NULL AND "timestamp" IS NOT NULL)'
)
WORD_TOTALS_SQL = (
    f"SELECT id, numEvents, startMs, durationMs FROM ({sql.summary_sql(sql.WORDS)})"
)
WORD_GAP_SESSIONS_SQL = sql.gap_sql(sql.WORDS, GAP_MS)
WORD_CHANGELOG_BACKFILL_SQL = sql.changelog_sql(sql.WORDS, LIVE.batches)
WORD_SESSION_BACKFILL_SQL = sql.table_sql(sql.WORDS, LIVE.batches)
WORD_SESSION_ACTIVITY_SQL = sql.activity_sql(sql.WORDS, LIVE.batches)
WORD_TIMEOUT_SESSIONS_SQL = sql.history_sql(sql.WORDS, LIVE.batches)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "line_feed"), schemas.LINE_FEED)


def _with_timeouts(operator: Callable, spark: SparkSession, folder: str) -> DataFrame:
    """Apply an operator on batch summaries; the last batch comes from the lines, not their words."""
    sums = summaries.batch_summaries(word_occurrences(spark, folder, LIVE.batch_ms))
    return operator(sums, LIVE.batches, line_clock(spark, folder))


def read_line_feed(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid lines with a fixed schema; lines missing a value or time go to quarantine.

    The quarantine rows are written unchanged to ``quarantine`` (a new folder
    by default); valid and quarantined rows together hold every input row once.
    """
    raw = _feed(spark, folder)
    bad_lines(raw).write.mode("errorifexists").parquet(
        quarantine or fresh_dir(spark, "line_feed_quarantine")
    )
    return valid_lines(raw)


def line_events(spark: SparkSession, folder: str) -> DataFrame:
    """One event per word of each valid line, stamped with the line's timestamp."""
    return line_words(valid_lines(_feed(spark, folder)))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: occurrences, first time and span (the table when nothing times out)."""
    summary = summaries.key_summary(word_occurrences(spark, folder, LIVE.batch_ms))
    return summary.select("id", "numEvents", "startMs", "durationMs")


def word_gap_sessions(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Each word's occurrences split where line times lie more than 180 s apart."""
    return gaps.gap_sessions(word_occurrences(spark, folder, LIVE.batch_ms), gap_ms)


def word_changelog_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The word change stream the live job would have emitted, written as a table."""
    log = _with_timeouts(timeouts.changelog, spark, folder)
    return write_table(spark, log, "word_changelog")


def word_session_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The per-word session table the streaming job leaves, written as a table."""
    table = _with_timeouts(timeouts.session_table, spark, folder)
    return write_table(spark, table, "word_session_table")


def word_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: word sessions opened, extended, expired and still open."""
    return _with_timeouts(timeouts.session_activity, spark, folder)


def word_timeout_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every word session: open, last data and expiry batch, final size."""
    return _with_timeouts(timeouts.session_history, spark, folder)
