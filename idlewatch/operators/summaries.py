"""Per-key and per-(key, batch) summaries: count, earliest and latest time.

Both are one ``groupBy`` with partial aggregation, so a hot key is reduced on
the map side before the shuffle and its final merge handles one partial row
per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlewatch.functions import checked_int


def key_summary(events: DataFrame, key: str = "id", ms: str = "ms") -> DataFrame:
    """One row per key: ``id, numEvents, startMs, endMs, durationMs``."""
    agg = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ms).alias("startMs"),
        F.max(ms).alias("endMs"),
    )
    return agg.select(
        F.col(key).alias("id"),
        checked_int("n", "numEvents").alias("numEvents"),
        "startMs",
        "endMs",
        (F.col("endMs") - F.col("startMs")).alias("durationMs"),
    )


def batch_summaries(
    events: DataFrame, key: str = "id", ms: str = "ms", batch: str = "batchId"
) -> DataFrame:
    """One row per key and micro-batch: ``batchId, id, n, lo, hi``.

    ``n`` counts the rows (64 bit); ``lo`` and ``hi`` are their earliest and
    latest event milliseconds.
    """
    return events.groupBy(F.col(batch).alias("batchId"), F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ms).alias("lo"),
        F.max(ms).alias("hi"),
    )


def merged_summaries(partial: DataFrame) -> DataFrame:
    """:func:`batch_summaries` from partial ones, ``id, batchId, n, lo, hi``.

    They are dealt out by key alone, so windows over a key need no second shuffle.
    """
    return partial.repartition("id").groupBy("batchId", "id").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def batch_key_summary(summaries: DataFrame) -> DataFrame:
    """Shape :func:`batch_summaries` as ``batchId, id, numEvents, minMs, maxMs``."""
    return summaries.select(
        "batchId",
        "id",
        checked_int("n", "numEvents").alias("numEvents"),
        F.col("lo").alias("minMs"),
        F.col("hi").alias("maxMs"),
    )
