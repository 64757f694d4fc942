"""The stateful streaming sessionizer.

Input is a stream of ``id, ms, batchId`` rows, where ``batchId`` is the
micro-batch clock (arrival or line time cut into fixed-width batches). For
each key the operator keeps one open session (count, start, end, last batch)
in Spark's state store and emits, per batch with data, the session's running
values; a session that sees no data for ``K`` batches emits a final row with
``expired = true`` and its state is removed.

* Keys are dealt into a fixed number of groups, and one call handles a group's
  keys together as arrays, so the cost of a call is shared by many keys and rows.
* Rows are first combined per ``(id, batchId)`` inside each task by a stateless
  step, so a hot key crosses the shuffle as a few partial rows per task rather
  than as every raw event.
* Replay mode (default) uses an event-time timer on the batch clock: a session last
  fed in batch ``b`` ends once the stream has reached batch ``b + K``, and data in
  ``b + K`` itself still wins because Spark hands groups with data to the processor
  before it fires timers. A replay of stored data is therefore deterministic and
  equals the batch backfill.
* Live mode uses a processing-time timer of the timeout duration, as a live
  job against a wall clock does, and folds all rows of a key in one
  micro-batch together.

The watermark trails the newest batch by ten seconds and only moves the timers. Spark
drops rows behind the watermark when timers run on event time, so the column that
carries it is set a century ahead of the batch clock: no row is ever late.
An expiry is written in the micro-batch after the one that passes its batch
(the watermark advances between micro-batches); its ``batchId`` is the batch
in which the session timed out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from idlewatch.operators.timeouts import Timeout
from idlewatch.runtime import session_settings
from idlewatch.schemas import KEY_GROUP_STATE, OPEN_SESSIONS, SESSION_UPDATES

WATERMARK_MS = 10_000
# Groups that keys are dealt into. A stream's state depends on it.
KEY_GROUPS = 256
# A part of the state takes a task about a third of a second in every micro-batch, however little it
# holds. A stream has no more parts than this, or than a few for each core.
STATE_PARTS = 32
_PARTS_PER_CORE = 3
_SHUFFLE = "spark.sql.shuffle.partitions"
_NEVER_LATE_MS = 100 * 365 * 86_400_000
_COMBINE_BYTES = 32 << 20
_PARTIAL_SCHEMA = "id string, batchId bigint, n bigint, lo bigint, hi bigint"
_PART_SCHEMA = "keyGroup int, newest bigint, part binary"
_INT_MAX = 2147483647
# With a limit on an Arrow batch's bytes Spark measures the batch after every row, which takes
# longer than moving the row. A limit on its rows alone keeps batches small as well.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_INT_MAX),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def _key_group() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(KEY_GROUPS)).cast("int").alias("keyGroup")


def _combine_in_tasks(rows: DataFrame, combine: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Hand a task's rows to ``combine``, a bounded amount at a time."""
    limit = _COMBINE_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= limit:
                yield combine(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield combine(pa.Table.from_batches(held))

    return rows.mapInArrow(run, schema)


def precombine(events: DataFrame) -> DataFrame:
    """Combine ``id, ms, batchId`` rows per ``(id, batchId)`` within each task: ``id, batchId, n, lo, hi``."""

    def combine(rows: pa.Table) -> pa.RecordBatch:
        sums = rows.group_by(["id", "batchId"], use_threads=False).aggregate([("ms", "count"), ("ms", "min"), ("ms", "max")])
        columns = [sums[c].combine_chunks() for c in ("id", "batchId", "ms_count", "ms_min", "ms_max")]
        return pa.RecordBatch.from_arrays(columns, ["id", "batchId", "n", "lo", "hi"])

    return _combine_in_tasks(events.select("id", "ms", "batchId"), combine, _PARTIAL_SCHEMA)


def group_parts(events: DataFrame) -> DataFrame:
    """Combine rows as :func:`precombine` does, and pack them: one row per group of keys, ``keyGroup, newest, part``.

    ``part`` is an Arrow stream of ``id, batchId, n, lo, hi`` that holds every key's text once.
    Spark moves it as it is, where it would copy arrays value by value.
    """

    def pack(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["id"].combine_chunks().dictionary_encode()
        code = ids.indices.to_numpy()
        group = np.empty(len(ids.dictionary), np.int32)
        group[code] = rows["keyGroup"].to_numpy()
        # Number the keys by group, so that a group's keys lie side by side.
        order = np.argsort(group, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        group, names = group[order], ids.dictionary.take(pa.array(order))

        sums = pa.table({"key": rank[code], "batchId": rows["batchId"], "ms": rows["ms"]})
        sums = sums.group_by(["key", "batchId"], use_threads=False).aggregate([("ms", "count"), ("ms", "min"), ("ms", "max")])
        sums = sums.take(pa.array(np.argsort(sums["key"].to_numpy(), kind="stable"))).combine_chunks()
        key = sums["key"].to_numpy()
        batch, n, lo, hi = (sums[c].chunk(0) for c in ("batchId", "ms_count", "ms_min", "ms_max"))
        first = np.flatnonzero(np.diff(group, prepend=-1))
        starts = np.searchsorted(key, first)
        parts = []
        for a, b, start, end in zip(first, [*first[1:], len(group)], starts, [*starts[1:], len(key)]):
            packed = pa.DictionaryArray.from_arrays(pa.array(key[start:end] - np.int32(a)), names.slice(a, b - a))
            columns = [packed, *(c.slice(start, end - start) for c in (batch, n, lo, hi))]
            part = pa.RecordBatch.from_arrays(columns, ["id", "batchId", "n", "lo", "hi"])
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, part.schema) as stream:
                stream.write_batch(part)
            parts.append(out.getvalue().to_pybytes())
        newest = np.maximum.reduceat(batch.to_numpy(), starts)
        columns = [pa.array(group[first]), pa.array(newest), pa.array(parts, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["keyGroup", "newest", "part"])

    return _combine_in_tasks(events.select(_key_group(), "id", "ms", "batchId"), pack, _PART_SCHEMA)


def session_processor(timeout: Timeout, live: bool) -> StatefulProcessor:
    """The sessionizer of one group of keys.

    The class is defined here so that it is shipped to executors by value and
    needs no installed package there.
    """
    k, width, timeout_ms = timeout.batches, timeout.batch_ms, timeout.timeout_ms
    delay, int_max, state_schema = WATERMARK_MS, _INT_MAX, KEY_GROUP_STATE
    fields, text = state_schema.fieldNames(), pd.ArrowDtype(pa.string())

    class Sessions(StatefulProcessor):
        """Keeps the open sessions of the group's keys: an array for each field, and when each session is due to end."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.sessions = handle.getValueState("sessions", state_schema)

        def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues) -> None:
            added = {c: initialState[c].to_numpy() for c in fields if c != "dueMs"}
            added["dueMs"] = self._due(added["lastBatch"], timerValues)
            held = self._held()
            self._keep({c: np.concatenate([held[c], added[c]]) for c in fields}, self._timer(held))

        def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
            held = self._held()
            known = len(held["id"])
            parts = pa.concat_tables(pa.ipc.open_stream(part).read_all() for some in rows for part in some["part"])
            parts = parts.unify_dictionaries().combine_chunks()
            ids = parts["id"].chunk(0)
            batch, n, lo, hi = (parts[c].to_numpy() for c in ("batchId", "n", "lo", "hi"))
            keys = pa.concat_arrays([pa.array(held["id"], pa.string()), ids.dictionary]).dictionary_encode()
            code, names = keys.indices.to_numpy(), keys.dictionary
            old, new = code[:known], code[known:][ids.indices.to_numpy()]
            # Late rows count in the session's last batch. A live micro-batch is one batch.
            newest = np.full(len(names), np.iinfo(np.int64).min)
            newest[old] = held["lastBatch"]
            if live:
                np.maximum.at(newest, new, batch)
            batch = np.maximum(batch, newest[new])

            order = np.lexsort((batch, new))
            new, batch, n, lo, hi = (a[order] for a in (new, batch, n, lo, hi))
            at = np.flatnonzero((np.diff(new, prepend=-1) != 0) | (np.diff(batch, prepend=0) != 0))
            sums = np.add.reduceat(n, at), np.minimum.reduceat(lo, at), np.maximum.reduceat(hi, at)
            # What a key has open comes first, then its new batches in order.
            fresh = (new[at], batch[at], *sums, np.zeros(len(at), np.int64))
            kept = (old, *(held[c] for c in ("lastBatch", "numEvents", "startMs", "endMs", "dueMs")))
            code, batch, n, lo, hi, due = (np.concatenate(pair) for pair in zip(kept, fresh))
            order = np.lexsort((batch, code))
            fed = order >= known
            code, batch, n, lo, hi, due = (a[order] for a in (code, batch, n, lo, hi, due))

            first = np.diff(code, prepend=-1) != 0
            # Live sessions end by the wall clock alone, however far the line time jumps.
            silent = ~first & (np.diff(batch, prepend=batch[0]) > k) & (not live)
            opens = first | silent
            session, opening = np.cumsum(opens) - 1, np.flatnonzero(opens)
            total = np.cumsum(n)
            values = {
                "id": code,
                "numEvents": total - (total - n)[opening][session],
                "startMs": lo[opening][session],
                "endMs": pd.Series(hi).groupby(session).cummax().to_numpy(),
                "lastBatch": batch,
            }
            last = np.append(first[1:], True)
            values["dueMs"] = np.where(fed, self._due(batch, timerValues), due)
            still_open = {c: values[c][last] for c in fields}
            self._keep(still_open | {"id": names.take(pa.array(still_open["id"])).to_numpy(False)}, self._timer(held))
            # A row for every batch with data, and one more for a session that timed out before the key's next batch.
            ended = np.flatnonzero(silent) - 1
            rows = np.concatenate([np.flatnonzero(fed), ended])
            expired = np.arange(len(rows)) >= len(rows) - len(ended)
            flags = expired, opens[rows] & ~expired, last[rows] & ~expired
            updates = {c: v[rows] for c, v in values.items()}
            yield self._updates(updates | {"id": names.take(pa.array(updates["id"]))}, *flags)

        def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
            held = self._held()
            over = held["dueMs"] <= self._now(timerValues)
            self._keep({c: v[~over] for c, v in held.items()}, None)
            yield self._updates({c: v[over] for c, v in held.items()}, np.ones(over.sum(), bool), False, True)

        def _held(self) -> dict[str, np.ndarray]:
            stored = self.sessions.get() or [[] for _ in fields]
            return {c: np.array(v, object if c == "id" else np.int64) for c, v in zip(fields, stored)}

        def _timer(self, sessions: dict[str, np.ndarray]) -> int | None:
            """The group has one timer, for the session that is due first."""
            return int(sessions["dueMs"].min()) if len(sessions["id"]) else None

        def _keep(self, sessions: dict[str, np.ndarray], timer: int | None) -> None:
            """Store the open sessions and move the group's timer, which stands at ``timer``."""
            due = self._timer(sessions)
            if due is None:
                self.sessions.clear()
            else:
                self.sessions.update(tuple(sessions[c].tolist() for c in fields))
            if due != timer:
                if timer is not None:
                    self.handle.deleteTimer(timer)
                if due is not None:
                    self.handle.registerTimer(due)

        def _now(self, timerValues: TimerValues) -> int:
            return timerValues.getCurrentProcessingTimeInMs() if live else timerValues.getCurrentWatermarkInMs()

        def _due(self, batch: np.ndarray, timerValues: TimerValues) -> np.ndarray:
            """When sessions last fed in ``batch`` end, on the clock of the timers."""
            return np.full(len(batch), self._now(timerValues) + timeout_ms) if live else (batch + k) * width - delay - 1

        def _updates(self, sessions: dict[str, np.ndarray], expired: np.ndarray, opened: np.ndarray | bool, latest: np.ndarray | bool) -> pd.DataFrame:
            n = sessions["numEvents"]
            if len(n) and n.max() > int_max:
                raise ArithmeticError(f"numEvents of {str(sessions['id'][n.argmax()])!r} exceeds the INT range")
            return pd.DataFrame({
                "batchId": sessions["lastBatch"] + k * expired,
                "id": pd.Series(pa.array(sessions["id"], pa.string()), dtype=text),
                "durationMs": sessions["endMs"] - sessions["startMs"],
                "numEvents": n.astype(np.int32),
                "expired": expired,
                "opened": opened,
                "latest": latest,
            })

    return Sessions()


def keyed_state(spark: SparkSession, few_parts: bool = True) -> AbstractContextManager[None]:
    """Start sessionizers inside this: they need the state store that keeps single values on disk.

    A new stream's state gets as many parts as a shuffle has, and with ``few_parts`` not more
    than pay off; a restarted stream keeps the number that it began with.
    """
    settings = dict(_STREAM_SETTINGS)
    if few_parts:
        most = max(STATE_PARTS, _PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
        settings[_SHUFFLE] = str(min(int(spark.conf.get(_SHUFFLE)), most))
    return session_settings(spark, settings)


def sessionize_stream(
    events: DataFrame, timeout: Timeout = Timeout(), live: bool = False, open_sessions: DataFrame | None = None
) -> DataFrame:
    """Stream of updates ``batchId, id, durationMs, numEvents, expired, opened, latest``.

    ``events`` holds ``id, ms, batchId`` with nulls already removed. ``opened`` marks the
    first update of a session; ``latest`` marks the updates that a table of one row per key
    needs, as a micro-batch's other updates of the key come before them. ``open_sessions``
    has one row per key, ``id, numEvents, startMs, endMs, lastBatch``: sessions that a new
    stream continues; a restarted one has them in its state already. Start the query inside
    :func:`keyed_state`.
    """
    ahead = F.timestamp_millis(F.col("newest") * F.lit(timeout.batch_ms) + F.lit(_NEVER_LATE_MS))
    parts = group_parts(events).withColumn("clock", ahead).drop("newest")
    watermarked = parts.withWatermark("clock", f"{_NEVER_LATE_MS + WATERMARK_MS} milliseconds")
    if open_sessions is not None:
        open_sessions = open_sessions.select(_key_group(), *OPEN_SESSIONS.fieldNames()).groupBy("keyGroup")
    return watermarked.groupBy("keyGroup").transformWithStateInPandas(
        session_processor(timeout, live),
        SESSION_UPDATES,
        "Update",
        "ProcessingTime" if live else "EventTime",
        open_sessions,
    )


def read_open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions that a sessionizer's state holds: ``id, numEvents, startMs, endMs, lastBatch``.

    Reads the state as of the last finished micro-batch and leaves it as it is. The
    stream may be running or stopped. Use the result inside :func:`keyed_state`.
    """
    state = spark.read.format("statestore").option("stateVarName", "sessions").load(checkpoint)
    columns = OPEN_SESSIONS.fieldNames()
    return state.select("value.*").select(F.inline(F.arrays_zip(*columns))).select(*columns)
