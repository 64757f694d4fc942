"""Event-time gap sessions: split a key's events where consecutive times differ by more than a gap.

Plan: events are first combined per key and *tick* (``floor(ms / gap)``) with
partial aggregation. All events of one tick lie less than ``gap`` apart, so a
tick never splits; only the boundary between consecutive ticks of a key can.
A key therefore reaches the per-key window with at most ``span / gap`` rows,
however many events it has, and a hot key costs no more than a quiet one.
The final ``groupBy(key, start)`` reuses the window's partitioning (no
second shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlewatch.functions import checked_int


def gap_sessions(
    events: DataFrame, gap_ms: int, key: str = "id", ms: str = "ms"
) -> DataFrame:
    """One row per session: ``id, startMs, durationMs, numEvents``.

    A gap of exactly ``gap_ms`` stays inside the session; equal times stay
    together. Rows with a null key or time must be removed by the caller.
    """
    gap = int(gap_ms)
    ticks = events.groupBy(
        F.col(key).alias("id"), F.floor(F.col(ms) / F.lit(gap)).alias("tick")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ms).alias("lo"),
        F.max(ms).alias("hi"),
    )
    w = Window.partitionBy("id").orderBy("tick")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_hi = F.lag("hi").over(w)
    opens = prev_hi.isNull() | ((F.col("lo") - prev_hi) > F.lit(gap))
    marked = ticks.withColumn("opens", opens)
    started = marked.withColumn(
        "startMs", F.max(F.when(F.col("opens"), F.col("lo"))).over(run)
    )
    sessions = started.groupBy("id", "startMs").agg(
        F.sum("n").alias("n"), F.max("hi").alias("endMs")
    )
    return sessions.select(
        "id",
        "startMs",
        (F.col("endMs") - F.col("startMs")).alias("durationMs"),
        checked_int("n", "numEvents").alias("numEvents"),
    )


def extend_gap_sessions(stored: DataFrame, added: DataFrame, gap_ms: int) -> DataFrame:
    """Merge the sessions of new events into a stored table of gap sessions.

    Both hold ``id, startMs, durationMs, numEvents``. A new session can lie anywhere
    in time: it stands alone, extends a stored session, or joins several into one.
    Returns the same columns and ``storedSessions``, how many stored sessions each one
    contains. No event is needed again: sessions of a key are ordered by their
    start, and one begins wherever all before it ended more than the gap earlier.
    """
    both = stored.withColumn("storedSessions", F.lit(1).cast("bigint")).unionByName(
        added.withColumn("storedSessions", F.lit(0).cast("bigint"))
    )
    both = both.withColumn("endMs", F.col("startMs") + F.col("durationMs"))
    order = Window.partitionBy("id").orderBy("startMs", "endMs")
    latest_end = F.max("endMs").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest_end.isNull() | (F.col("startMs") - latest_end > F.lit(int(gap_ms)))
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = both.withColumn("opens", opens).withColumn("first", F.max(F.when(F.col("opens"), F.col("startMs"))).over(run))
    merged = started.groupBy("id", F.col("first").alias("startMs")).agg(
        F.max("endMs").alias("endMs"), F.sum("numEvents").alias("n"), F.sum("storedSessions").alias("storedSessions")
    )
    return merged.select(
        "id",
        "startMs",
        (F.col("endMs") - F.col("startMs")).alias("durationMs"),
        checked_int("n", "numEvents").alias("numEvents"),
        "storedSessions",
    )
