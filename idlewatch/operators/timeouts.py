"""Inactivity-timeout sessions, computed as a batch backfill.

This is the stateful streaming sessionizer replayed over stored data. Time is
cut into micro-batches (``batchId``). Each batch holding a key adds its events
to the key's open session and lifts the session's end to their latest time,
or opens a session with their count, earliest and latest time; the start
never moves afterwards. After data in batch ``b`` and none in ``b+1 .. b+K``
the session expires in batch ``b+K``, provided that batch is not past the
last batch with data (``K = timeout // batch width + 1``, 19 for 180 s over
10 s batches, since a timer fires only once it is strictly overdue). Data in
``b+K`` itself beats the timer.

Plan: events are combined per ``(key, batch)`` with partial aggregation
(:func:`idlewatch.operators.summaries.batch_summaries`); a key then has at
most one row per batch, so its work is bounded by the time span, not by its
event count. One ``Window.partitionBy(key).orderBy(batch)`` sort carries all
running values: session boundaries come from ``lag``/``lead``; the running
``max`` of a struct that is set only on opening rows yields the current
session's opening batch, start and count base; and the running ``max`` of
``(opening batch, hi)`` yields its end, since earlier sessions have smaller
opening batches and never win. The last batch with data is a scalar
subquery, not a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlewatch.functions import checked_int
from idlewatch.operators.running import running_total
from idlewatch.runtime import materialize


@dataclass(frozen=True)
class Timeout:
    """Batch width and timeout, both in milliseconds."""

    batch_ms: int = 10_000
    timeout_ms: int = 180_000

    @property
    def batches(self) -> int:
        """Batches of silence after which a session expires (``K``)."""
        return self.timeout_ms // self.batch_ms + 1


def last_batch(clock: DataFrame) -> Column:
    """The last batch with data, as a scalar subquery column.

    ``clock`` is any frame whose largest ``batchId`` is that batch: the batch
    summaries, or rows that are cheaper to read again than those.
    """
    return clock.agg(F.max("batchId")).scalar()


def session_progress(summaries: DataFrame, timeout_batches: int) -> DataFrame:
    """Session values after every ``(key, batch)`` with data.

    Input: :func:`batch_summaries` rows ``batchId, id, n, lo, hi``.
    Output keeps ``batchId, id, lo`` and adds ``openBatch`` (first batch of the session), ``numEvents``
    (64 bit, running), ``startMs``, ``endMs``, ``durationMs`` and ``isLast``
    (no later batch of the same session) plus ``isFinal`` (the key's last row).
    """
    k = int(timeout_batches)
    w = Window.partitionBy("id").orderBy("batchId")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("batchId").over(w)
    nxt = F.lead("batchId").over(w)
    step1 = summaries.select(
        "*",
        (prev.isNull() | ((F.col("batchId") - prev) > F.lit(k))).alias("opens"),
        nxt.isNull().alias("isFinal"),
        (nxt.isNull() | ((nxt - F.col("batchId")) > F.lit(k))).alias("isLast"),
        F.sum("n").over(run).alias("cumN"),
    )
    opening = F.max(
        F.when(
            F.col("opens"),
            F.struct(
                F.col("batchId").alias("batch"),
                F.col("lo").alias("lo"),
                (F.col("cumN") - F.col("n")).alias("base"),
            ),
        )
    ).over(run)
    step2 = step1.withColumn("_open", opening)
    end = F.max(F.struct(F.col("_open.batch"), F.col("hi"))).over(run)
    step3 = step2.select(
        "batchId",
        "id",
        "lo",
        F.col("_open.batch").alias("openBatch"),
        "isLast",
        "isFinal",
        (F.col("cumN") - F.col("_open.base")).alias("numEvents"),
        F.col("_open.lo").alias("startMs"),
        end["hi"].alias("endMs"),
    )
    return step3.withColumn("durationMs", F.col("endMs") - F.col("startMs"))


def _expires(progress_row_batch: Column, k: int, last: Column) -> Column:
    return progress_row_batch + F.lit(k) <= last


def _with_expiry(progress: DataFrame, k: int, last: Column) -> DataFrame:
    """Add ``expiryBatch``: the batch in which a session's last row times out, else null."""
    due = F.col("isLast") & _expires(F.col("batchId"), k, last)
    return progress.withColumn("expiryBatch", F.when(due, F.col("batchId") + F.lit(k)))


def changelog(
    summaries: DataFrame, timeout_batches: int, clock: DataFrame | None = None
) -> DataFrame:
    """Every update the sessionizer emits: ``batchId, id, durationMs, numEvents, expired``.

    One row per batch and key with data, plus one expiry row per session that
    times out; expiry rows repeat the session's last values.
    """
    k = int(timeout_batches)
    progress = _with_expiry(session_progress(summaries, k), k, last_batch(summaries if clock is None else clock))
    num = checked_int("numEvents", "numEvents")
    live = F.struct(
        F.col("batchId").alias("batchId"),
        F.col("durationMs").alias("durationMs"),
        num.alias("numEvents"),
        F.lit(False).alias("expired"),
    )
    expiry = F.when(
        F.col("expiryBatch").isNotNull(),
        F.struct(
            F.col("expiryBatch").alias("batchId"),
            F.col("durationMs").alias("durationMs"),
            num.alias("numEvents"),
            F.lit(True).alias("expired"),
        ),
    )
    rows = progress.select(
        "id", F.explode(F.filter(F.array(live, expiry), lambda x: x.isNotNull())).alias("u")
    )
    return rows.select("u.batchId", "id", "u.durationMs", "u.numEvents", "u.expired")


def sessions_left_open(summaries: DataFrame, timeout_batches: int, last: Column) -> DataFrame:
    """Sessions that have not timed out by batch ``last``, one per key at most.

    ``id, numEvents, startMs, endMs, lastBatch``: what is needed to continue them, as
    rows of :func:`carried_over` or as the first state of a stream.
    """
    progress = session_progress(summaries, int(timeout_batches))
    still_open = progress.where(F.col("isFinal") & ~_expires(F.col("batchId"), int(timeout_batches), last))
    return still_open.select("id", "numEvents", "startMs", "endMs", F.col("batchId").alias("lastBatch"))


def carried_over(open_sessions: DataFrame) -> DataFrame:
    """Open sessions as batch summaries, so that later batches continue them."""
    return open_sessions.select(
        F.col("lastBatch").alias("batchId"),
        "id",
        F.col("numEvents").alias("n"),
        F.col("startMs").alias("lo"),
        F.col("endMs").alias("hi"),
    )


def event_labels(events: DataFrame, timeout_batches: int) -> DataFrame:
    """``id, batchId, openBatch``: the session that each key's batch belongs to.

    ``events`` holds ``id, batchId``, one row or more for each batch of a key.
    """
    batches = events.groupBy("id", "batchId").agg(F.count(F.lit(1)).alias("n"))
    places = batches.select("*", F.lit(0).alias("lo"), F.lit(0).alias("hi"))
    return session_progress(places, int(timeout_batches)).select("id", "batchId", "openBatch")


def session_history(
    summaries: DataFrame, timeout_batches: int, clock: DataFrame | None = None
) -> DataFrame:
    """One row per session with its final values.

    ``id, openBatch, lastBatch, expiryBatch, startMs, durationMs, numEvents``;
    ``expiryBatch`` is null for a session still open after the last batch.
    """
    k = int(timeout_batches)
    last = last_batch(summaries if clock is None else clock)
    progress = session_progress(summaries, k)
    return progress.where("isLast").select(
        "id",
        "openBatch",
        F.col("batchId").alias("lastBatch"),
        F.when(
            _expires(F.col("batchId"), k, last), F.col("batchId") + F.lit(k)
        ).alias("expiryBatch"),
        "startMs",
        "durationMs",
        checked_int("numEvents", "numEvents").alias("numEvents"),
    )


def session_table(
    summaries: DataFrame, timeout_batches: int, clock: DataFrame | None = None
) -> DataFrame:
    """The one-row-per-key table that upserting every update in order leaves.

    Each key keeps the values of its last session, flagged ``expired`` when
    that session timed out before the last batch. No merge is needed: the
    key's last progress row already holds its final update.
    """
    k = int(timeout_batches)
    last = last_batch(summaries if clock is None else clock)
    progress = session_progress(summaries, k)
    return progress.where("isFinal").select(
        "id",
        "durationMs",
        checked_int("numEvents", "numEvents").alias("numEvents"),
        _expires(F.col("batchId"), k, last).alias("expired"),
    )


def session_lateness(summaries: DataFrame, timeout_batches: int) -> DataFrame:
    """Per session, how far its counted events reach back before its start.

    A session starts at the earliest event time of its opening batch; rows of
    later batches with older event times are counted but never move the start.
    One row per session: ``id, openBatch, startMs, earliestMs`` (earliest event
    time among all counted rows), ``latenessMs`` (``startMs - earliestMs``) and
    ``lateBatches`` (batches holding a row older than the start). The
    aggregation reuses the window's partitioning by key.
    """
    progress = session_progress(summaries, int(timeout_batches))
    per_session = progress.groupBy("id", "openBatch").agg(
        F.max("startMs").alias("startMs"),
        F.min("lo").alias("earliestMs"),
        F.count_if(F.col("lo") < F.col("startMs")).alias("lateBatches"),
    )
    return per_session.select(
        "id",
        "openBatch",
        "startMs",
        "earliestMs",
        (F.col("startMs") - F.col("earliestMs")).alias("latenessMs"),
        "lateBatches",
    )


def key_session_stats(history: DataFrame) -> DataFrame:
    """Per key: ``sessions, closedSessions, numEvents, maxDurationMs``.

    ``history`` is :func:`session_history`, already partitioned by key, so
    this aggregation adds no shuffle.
    """
    return history.groupBy("id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("expiryBatch").alias("closedSessions"),
        F.sum("numEvents").cast("bigint").alias("numEvents"),
        F.max("durationMs").alias("maxDurationMs"),
    )


def session_activity(
    summaries: DataFrame, timeout_batches: int, clock: DataFrame | None = None
) -> DataFrame:
    """Per batch with data or expiry: ``batchId, opened, extended, expired, open``.

    ``open`` is the number of sessions open after the batch: opened minus
    expired, summed over all batches up to this one.
    """
    k = int(timeout_batches)
    progress = _with_expiry(session_progress(summaries, k), k, last_batch(summaries if clock is None else clock))
    opens = F.col("batchId") == F.col("openBatch")
    here = F.struct(
        F.col("batchId").alias("batchId"),
        opens.cast("bigint").alias("opened"),
        (~opens).cast("bigint").alias("extended"),
        F.lit(0).cast("bigint").alias("expired"),
    )
    expiry = F.when(
        F.col("expiryBatch").isNotNull(),
        F.struct(
            F.col("expiryBatch").alias("batchId"),
            F.lit(0).cast("bigint").alias("opened"),
            F.lit(0).cast("bigint").alias("extended"),
            F.lit(1).cast("bigint").alias("expired"),
        ),
    )
    marks = progress.select(
        F.explode(F.filter(F.array(here, expiry), lambda x: x.isNotNull())).alias("m")
    ).select("m.*")
    return activity_totals(marks)


def activity_totals(marks: DataFrame) -> DataFrame:
    """Sum ``opened, extended, expired`` per batch and add the running ``open``."""
    per_batch = marks.groupBy("batchId").agg(
        F.sum("opened").alias("opened"),
        F.sum("extended").alias("extended"),
        F.sum("expired").alias("expired"),
    )
    # The running total reads the per-batch counts twice (block totals and
    # in-block sums). Writing them once to the shared folder keeps the
    # upstream sessionization from running twice; the frame has one row per
    # batch.
    per_batch = materialize(per_batch, "batch_activity")
    delta = per_batch.withColumn("_delta", F.col("opened") - F.col("expired"))
    return running_total(delta, "batchId", "_delta", "open").select(
        "batchId", "opened", "extended", "expired", "open"
    )
