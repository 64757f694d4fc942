"""The line-to-word job over the shared documents.

Each document's text is cut into lines at ``\\n`` (empty lines included) and
every line of document ``d`` is stamped 2024-01-01T00:00:00Z plus ``d``
seconds, as a line source would deliver them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlewatch.operators import summaries, timeouts
from idlewatch.plans import sql_templates as sql
from idlewatch.plans.common import (
    LIVE_BATCH_MS,
    LIVE_TIMEOUT_MS,
    document_clock,
    document_occurrences,
    document_words,
    write_table,
)
from idlewatch.streaming.sessionizer import precombine

LIVE = timeouts.Timeout(LIVE_BATCH_MS, LIVE_TIMEOUT_MS)

_DOC_EVENTS = f"SELECT id, ms, ms // 10000 AS b FROM ({sql.DOCUMENT_WORDS})"

# DuckDB statements of what the jobs return, used to cross-check them.
DOCUMENT_WORD_EVENTS_SQL = (
    "SELECT doc_id, line, position, id AS sessionId, make_timestamp(ms * 1000) AS timestamp "
    f"FROM ({sql.DOCUMENT_WORDS})"
)
DOCUMENT_WORD_TOTALS_SQL = (
    f"SELECT id, numEvents, startMs, durationMs FROM ({sql.summary_sql(_DOC_EVENTS)})"
)
DOCUMENT_WORD_SESSIONS_SQL = sql.table_sql(_DOC_EVENTS, LIVE.batches)


def document_word_events(spark: SparkSession, folder: str) -> DataFrame:
    """One event per word occurrence: ``doc_id, line, position, sessionId, timestamp``."""
    words = document_words(spark, folder)
    return words.select(
        "doc_id", "line", "position", "sessionId", F.timestamp_millis("ms").alias("timestamp")
    )


def document_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: occurrences, first time and span."""
    summary = summaries.key_summary(document_occurrences(spark, folder, LIVE.batch_ms))
    return summary.select("id", "numEvents", "startMs", "durationMs")


def document_word_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word session table with 10 s batches and a 180 s timeout, written as a table."""
    partial = precombine(document_occurrences(spark, folder, LIVE.batch_ms))
    sums = summaries.merged_summaries(partial)
    table = timeouts.session_table(sums, LIVE.batches, document_clock(spark, folder))
    return write_table(spark, table, "document_word_sessions")
