"""Helpers shared by the job modules: cleaned inputs and table writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlewatch import schemas
from idlewatch.functions import batch_of, epoch_ms, line_pieces, split_words
from idlewatch.runtime import materialize, table_path
from idlewatch.sources.tables import DOCUMENTS, SHARED_EVENTS, read_table

# Ten-second micro-batches and a 180 s inactivity timeout: the settings of
# the live line-to-session job.
LIVE_BATCH_MS = 10_000
LIVE_TIMEOUT_MS = 180_000

# Hourly batches and a six-hour timeout for user visits in the shared events.
VISIT_BATCH_MS = 3_600_000
VISIT_TIMEOUT_MS = 21_600_000
VISIT_GAP_MS = 1_800_000

# Documents become a line source: every line of document d is stamped
# 2024-01-01T00:00:00Z plus d seconds.
DOCUMENT_EPOCH_MS = 1_704_067_200_000
DOCUMENT_STEP_MS = 1_000

_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table as written."""
    return materialize(df, name)


def keyed_rows(raw: DataFrame, clock: bool = True, batch_ms: int = LIVE_BATCH_MS) -> DataFrame:
    """Clean keyed events (batch or stream) into ``id, ms`` (and ``batchId`` when ``clock``).

    Rows with a null key or event time, and with ``clock`` a null arrival,
    are dropped; copies and redeliveries count. The arrival time is the clock.
    """
    keep = F.col("sessionId").isNotNull() & F.col("timestamp").isNotNull()
    cols = [F.col("sessionId").alias("id"), epoch_ms("timestamp").alias("ms")]
    if clock:
        keep = keep & F.col("arrival").isNotNull()
        cols.append(batch_of(epoch_ms("arrival"), batch_ms).alias("batchId"))
    return raw.where(keep).select(*cols)


def keyed_events(
    spark: SparkSession, folder: str, clock: bool = True, batch_ms: int = LIVE_BATCH_MS
) -> DataFrame:
    """The ``key_events`` table of ``folder`` as :func:`keyed_rows`."""
    raw = read_table(spark, table_path(folder, "key_events"), schemas.KEY_EVENTS)
    return keyed_rows(raw, clock, batch_ms)


def ntz_epoch_ms(col: str) -> Column:
    """Epoch ms of a zone-less timestamp read as UTC, independent of the session zone."""
    return F.timestamp_diff("MILLISECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), F.col(col))


def visit_rows(raw: DataFrame, batch_ms: int = VISIT_BATCH_MS) -> DataFrame:
    """Shared user events (batch or stream) as ``id, ms, batchId``; event time is the clock."""
    return (
        raw.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select(F.col("user_id").cast("string").alias("id"), ntz_epoch_ms("ts").alias("ms"))
        .withColumn("batchId", batch_of("ms", batch_ms))
    )


def visit_events(spark: SparkSession, folder: str, batch_ms: int = VISIT_BATCH_MS) -> DataFrame:
    """The shared ``events`` table of ``folder`` as :func:`visit_rows`."""
    return visit_rows(read_table(spark, table_path(folder, "events"), SHARED_EVENTS), batch_ms)


def valid_lines(raw: DataFrame) -> DataFrame:
    """Lines with a value and a timestamp: ``line_id, feed, line, timestamp``."""
    return raw.where(F.col("value").isNotNull() & F.col("timestamp").isNotNull()).select(
        "line_id", "feed", F.col("value").alias("line"), "timestamp"
    )


def bad_lines(raw: DataFrame) -> DataFrame:
    """Lines with a null value or timestamp, all columns unchanged."""
    return raw.where(F.col("value").isNull() | F.col("timestamp").isNull())


def line_words(lines: DataFrame) -> DataFrame:
    """One event per word: ``line_id, position, sessionId, timestamp``."""
    return lines.select(
        "line_id",
        F.posexplode(split_words("line")).alias("position", "sessionId"),
        "timestamp",
    )


def line_clock(spark: SparkSession, folder: str, batch_ms: int = LIVE_BATCH_MS) -> DataFrame:
    """The ``batchId`` of every line of the ``line_feed`` table that holds a word."""
    lines = read_table(spark, table_path(folder, "line_feed"), schemas.LINE_FEED)
    with_word = lines.where(F.col("timestamp").isNotNull() & (F.size(split_words("value")) > 0))
    return with_word.select(batch_of(epoch_ms("timestamp"), batch_ms).alias("batchId"))


def word_rows(raw: DataFrame, batch_ms: int = LIVE_BATCH_MS) -> DataFrame:
    """Word occurrences of raw lines (batch or stream) as ``id, ms, batchId``.

    Needs only ``value`` and ``timestamp``; lines where either is null are left out.
    """
    lines = raw.where(F.col("value").isNotNull() & F.col("timestamp").isNotNull())
    return lines.select(
        F.explode(split_words("value")).alias("id"), epoch_ms("timestamp").alias("ms")
    ).withColumn("batchId", batch_of("ms", batch_ms))


def word_occurrences(spark: SparkSession, folder: str, batch_ms: int = LIVE_BATCH_MS) -> DataFrame:
    """Word occurrences of the ``line_feed`` table; line time is the clock."""
    raw = read_table(spark, table_path(folder, "line_feed"), schemas.LINE_FEED)
    return word_rows(raw, batch_ms)


def _document_ms() -> Column:
    return F.lit(DOCUMENT_EPOCH_MS) + F.col("doc_id") * F.lit(DOCUMENT_STEP_MS)


def document_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the shared documents: ``doc_id, line, position, sessionId, ms``."""
    docs = read_table(spark, table_path(folder, "documents"), DOCUMENTS)
    lines = docs.where(F.col("text").isNotNull()).select(
        "doc_id",
        F.posexplode(line_pieces("text")).alias("line", "text"),
    )
    return lines.select(
        "doc_id",
        "line",
        F.posexplode(split_words("text")).alias("position", "sessionId"),
        _document_ms().alias("ms"),
    )


def document_clock(spark: SparkSession, folder: str, batch_ms: int = LIVE_BATCH_MS) -> DataFrame:
    """The ``batchId`` of every document that holds a word."""
    docs = read_table(spark, table_path(folder, "documents"), DOCUMENTS)
    with_word = docs.where(F.exists(line_pieces("text"), lambda line: F.size(split_words(line)) > 0))
    return with_word.select(batch_of(_document_ms(), batch_ms).alias("batchId"))


def document_occurrences(spark: SparkSession, folder: str, batch_ms: int = LIVE_BATCH_MS) -> DataFrame:
    """Document words as ``id, ms, batchId``."""
    words = document_words(spark, folder)
    return words.select(F.col("sessionId").alias("id"), "ms").withColumn(
        "batchId", batch_of("ms", batch_ms)
    )
