"""Jobs over a stored change log (``session_log``) and a published snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idlewatch import schemas
from idlewatch.operators import changelog, upsert
from idlewatch.plans.common import write_table
from idlewatch.runtime import table_path
from idlewatch.sources.tables import read_table

# The batch up to which ``session_table_as_of`` applies the log by default:
# the middle of a week of 10 s batches.
AS_OF_BATCH = 30_239

# DuckDB statements of what the jobs return, used to cross-check them.
_LATEST = (
    "SELECT id, durationMs, numEvents, expired FROM session_log {where} "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY batchId DESC) = 1"
)
LATEST_PER_KEY_SQL = _LATEST.format(where="")
SESSION_TABLE_AS_OF_SQL = _LATEST.format(where=f"WHERE batchId <= {AS_OF_BATCH}")
DEDUP_SESSION_LOG_SQL = "SELECT DISTINCT batchId, id, durationMs, numEvents, expired FROM session_log"
CLOSED_SESSIONS_SQL = (
    "SELECT DISTINCT batchId, id, durationMs, numEvents FROM session_log WHERE expired"
)
OPEN_SESSIONS_SQL = (
    "SELECT id, lastBatch, durationMs, numEvents FROM ("
    "SELECT id, batchId AS lastBatch, durationMs, numEvents, expired FROM session_log "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY batchId DESC) = 1) WHERE NOT expired"
)
SESSION_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT batchId, id, expired FROM session_log),
m AS (SELECT batchId, expired,
             NOT expired AND coalesce(lag(expired) OVER (PARTITION BY id ORDER BY batchId), true)
               AS opens FROM d),
per AS (SELECT batchId, CAST(count(*) FILTER (WHERE opens) AS BIGINT) AS opened,
               CAST(count(*) FILTER (WHERE NOT expired AND NOT opens) AS BIGINT) AS extended,
               CAST(count(*) FILTER (WHERE expired) AS BIGINT) AS expired
        FROM m GROUP BY batchId)
SELECT batchId, opened, extended, expired,
       CAST(sum(opened - expired) OVER (ORDER BY batchId) AS BIGINT) AS open FROM per
"""
MERGE_LOG_INTO_SNAPSHOT_SQL = f"""
WITH l AS ({LATEST_PER_KEY_SQL})
SELECT id, durationMs, numEvents, expired FROM session_snapshot
WHERE id NOT IN (SELECT id FROM l)
UNION ALL SELECT * FROM l
"""
SESSION_TABLE_CHANGES_SQL = f"""
SELECT l.id, l.durationMs, l.numEvents, l.expired,
       s.durationMs AS oldDurationMs, s.numEvents AS oldNumEvents, s.expired AS oldExpired
FROM ({LATEST_PER_KEY_SQL}) AS l LEFT JOIN session_snapshot AS s USING (id)
WHERE (l.durationMs, l.numEvents, l.expired) IS DISTINCT FROM (s.durationMs, s.numEvents, s.expired)
"""


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "session_log"), schemas.SESSION_LOG)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The session table: each key's update from its latest batch."""
    return changelog.table_as_of(_log(spark, folder))


def session_table_as_of(spark: SparkSession, folder: str, last_applied: int = AS_OF_BATCH) -> DataFrame:
    """The session table as it stood after batch ``last_applied``."""
    return changelog.table_as_of(_log(spark, folder), last_applied)


def session_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of the log: sessions opened, extended, expired and still open."""
    return changelog.log_activity(_log(spark, folder))


def closed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every session that timed out, with its expiry batch and final size."""
    return changelog.closed_sessions(_log(spark, folder))


def open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with a session still open at the end of the log."""
    return changelog.open_sessions(_log(spark, folder))


def dedup_session_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with one copy of every update, written as a table."""
    return write_table(spark, changelog.dedup_log(_log(spark, folder)), "session_log_dedup")


def merge_log_into_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a new snapshot: every log batch merged, in order, into the previous one.

    The new snapshot goes to a new folder; the snapshot being read is never
    overwritten.
    """
    snapshot = read_table(spark, table_path(folder, "session_snapshot"), schemas.SESSION_TABLE)
    merged = upsert.merge_latest(snapshot, _log(spark, folder))
    return write_table(spark, merged, "session_snapshot")


def session_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that merging the log into the snapshot adds or changes, with new and old values."""
    snapshot = read_table(spark, table_path(folder, "session_snapshot"), schemas.SESSION_TABLE)
    return upsert.changed_rows(snapshot, changelog.table_as_of(_log(spark, folder)))
