"""User visits in the shared event table: event time is the clock.

Keys are ``user_id`` as a string. Batches are hourly and a visit times out
after six hours without events; gap sessions split at 30 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idlewatch.operators import gaps, summaries, timeouts
from idlewatch.plans import sql_templates as sql
from idlewatch.plans.common import VISIT_BATCH_MS, VISIT_GAP_MS, VISIT_TIMEOUT_MS, visit_events

HOURLY = timeouts.Timeout(VISIT_BATCH_MS, VISIT_TIMEOUT_MS)

# DuckDB statements of what the jobs return, used to cross-check them.
VISIT_SESSIONS_SQL = sql.gap_sql(sql.VISITS, VISIT_GAP_MS)
VISIT_SUMMARY_SQL = sql.summary_sql(sql.VISITS)
VISIT_CHANGELOG_SQL = sql.changelog_sql(sql.VISITS, HOURLY.batches)
VISIT_SESSION_TABLE_SQL = sql.table_sql(sql.VISITS, HOURLY.batches)
VISIT_ACTIVITY_SQL = sql.activity_sql(sql.VISITS, HOURLY.batches)
# Streamed gap sessions: those the final watermark (last time minus 10 s) has passed.
VISIT_GAP_SESSIONS_STREAM_SQL = (
    f"SELECT * FROM ({VISIT_SESSIONS_SQL}) "
    f"WHERE startMs + durationMs + {VISIT_GAP_MS} <= (SELECT max(ms) - 10000 FROM ({sql.VISITS}))"
)


def _summaries(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.batch_summaries(visit_events(spark, folder, HOURLY.batch_ms))


def visit_sessions(spark: SparkSession, folder: str, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Each user's events split into visits at gaps of more than 30 minutes."""
    return gaps.gap_sessions(visit_events(spark, folder), gap_ms)


def visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: event count, first and last event time and their difference."""
    return summaries.key_summary(visit_events(spark, folder))


def visit_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionizer updates with hourly batches and a six-hour timeout."""
    return timeouts.changelog(_summaries(spark, folder), HOURLY.batches)


def visit_session_table(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row-per-user session table those updates leave."""
    return timeouts.session_table(_summaries(spark, folder), HOURLY.batches)


def visit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly batch: visits opened, extended, expired and still open."""
    return timeouts.session_activity(_summaries(spark, folder), HOURLY.batches)
