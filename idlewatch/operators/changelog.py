"""Jobs over a stored change log of session updates.

The log holds at most one distinct row per ``(batchId, id)``; a batch written
twice repeats its rows, and such copies count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlewatch.operators.timeouts import activity_totals
from idlewatch.operators.upsert import latest_per_key
from idlewatch.schemas import LOG_COLUMNS


def dedup_log(log: DataFrame) -> DataFrame:
    """Keep one copy of every ``(batchId, id)`` update."""
    return log.dropDuplicates(["batchId", "id"]).select(*LOG_COLUMNS)


def table_as_of(log: DataFrame, last_applied: int | None = None) -> DataFrame:
    """The session table after merging every batch up to ``last_applied`` (all if None).

    The batch filter is pushed into the Parquet scan.
    """
    if last_applied is not None:
        log = log.where(F.col("batchId") <= F.lit(int(last_applied)))
    return latest_per_key(log)


def open_sessions(log: DataFrame) -> DataFrame:
    """Keys whose latest update is not an expiry: ``id, lastBatch, durationMs, numEvents``."""
    latest = latest_per_key(log, keep_order="lastBatch")
    return latest.where(~F.col("expired")).select(
        "id", "lastBatch", "durationMs", "numEvents"
    )


def closed_sessions(log: DataFrame) -> DataFrame:
    """Every expiry row once: ``batchId, id, durationMs, numEvents``."""
    return (
        log.where(F.col("expired"))
        .select("batchId", "id", "durationMs", "numEvents")
        .dropDuplicates(["batchId", "id"])
    )


def log_activity(log: DataFrame) -> DataFrame:
    """Per batch: ``batchId, opened, extended, expired, open``.

    A non-expired row opens a session when the key has no earlier row or its
    previous row is an expiry; otherwise it extends one. The log is hash
    partitioned by key once; copy removal and the per-key window both reuse
    that partitioning. A key has at most one row per batch, so its window is
    bounded by the number of batches.
    """
    clean = log.select("batchId", "id", "expired").repartition("id").dropDuplicates(
        ["id", "batchId"]
    )
    w = Window.partitionBy("id").orderBy("batchId")
    prev_expired = F.lag("expired").over(w)
    opens = (~F.col("expired")) & (prev_expired.isNull() | prev_expired)
    marks = clean.select(
        "batchId",
        opens.cast("bigint").alias("opened"),
        ((~F.col("expired")) & ~opens).cast("bigint").alias("extended"),
        F.col("expired").cast("bigint").alias("expired"),
    )
    return activity_totals(marks)
