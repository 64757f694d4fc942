"""Keyed upserts: merge updates into a one-row-per-key table.

The merge replaces a matched row whole, inserts a new key and deletes
nothing. It is expressed as ``left_anti`` join plus ``unionByName``, so it
runs on any storage; Catalyst and adaptive execution choose a broadcast or a
sort-merge join from the runtime size of the updates. A null key never
matches (SQL equality), so every distinct null-key update is inserted as a
row of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlewatch.schemas import TABLE_COLUMNS


class RepeatedKeyError(ValueError):
    """Raised when updates without an order column hold a key more than once."""


def _latest_values(order: str, values: Sequence[str]) -> list:
    """One ``max_by`` per column: each keeps the value from the row with the largest order.

    With primitive columns and a primitive order every buffer is fixed width,
    so Spark runs a hash aggregation with map-side combine (a ``max_by`` over
    a struct would force a sort-based aggregation). Rows that tie on the
    order must be copies, which holds for batch ids and correction sequence
    numbers.
    """
    return [F.max_by(F.col(v), F.col(order)).alias(v) for v in values]


def latest_per_key(
    log: DataFrame,
    key: str = "id",
    order: str = "batchId",
    values: Sequence[str] = ("durationMs", "numEvents", "expired"),
    keep_order: str | None = None,
) -> DataFrame:
    """Each key's row with the largest ``order``: what merging every batch in order leaves.

    Exact copies of a row do not matter. The aggregation is combined on the
    map side, so a hot key ships one partial row per input partition.
    """
    aggs = _latest_values(order, values)
    if keep_order:
        aggs.append(F.max(order).alias(keep_order))
    return log.groupBy(key).agg(*aggs)


def winning_updates(
    updates: DataFrame, key: str = "id", order: str = "seq", columns: Sequence[str] = TABLE_COLUMNS
) -> DataFrame:
    """One update per non-null key (largest ``order`` wins); null keys stay distinct.

    Rows equal in ``order`` are copies and count once. Null-key rows are
    grouped by their order value instead of by key, so each distinct one
    survives in the same single aggregation.
    """
    values = [c for c in columns if c != key]
    group = F.when(F.col(key).isNull(), F.col(order))
    best = updates.groupBy(F.col(key).alias(key), group.alias("_nullseq")).agg(
        *_latest_values(order, values)
    )
    return best.select(*columns)


def repeated_keys(updates: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Keys in more than one distinct update: ``id, patches, firstSeq, lastSeq``.

    Copies (equal ``order``) count once; null keys are left out since they
    never match.
    """
    return (
        updates.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_distinct(order).alias("patches"),
            F.min(order).alias("firstSeq"),
            F.max(order).alias("lastSeq"),
        )
        .where(F.col("patches") >= 2)
    )


def require_unique_keys(updates: DataFrame, key: str = "id") -> None:
    """Refuse updates whose non-null keys repeat (exact copies count once)."""
    repeated = (
        updates.where(F.col(key).isNotNull())
        .distinct()
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
    )
    if not repeated.isEmpty():
        sample = [r[key] for r in repeated.limit(5).collect()]
        raise RepeatedKeyError(
            f"updates repeat keys {sample!r}; pass an order column to choose the latest"
        )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str = "id",
    order: str | None = None,
    columns: Sequence[str] = TABLE_COLUMNS,
) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``key``.

    With ``order``, the latest update per key wins; without it, updates must
    not repeat a key (checked, and :class:`RepeatedKeyError` otherwise).
    Applying the same updates twice gives the same table.
    """
    if order is None:
        require_unique_keys(updates.select(*columns), key)
        winners = updates.select(*columns).distinct()
    else:
        winners = winning_updates(updates, key, order, columns)
    kept = target.select(*columns).join(
        winners.select(key).where(F.col(key).isNotNull()), key, "left_anti"
    )
    return kept.unionByName(winners.select(*columns))


def merge_latest(
    target: DataFrame, log: DataFrame, key: str = "id", order: str = "batchId",
    columns: Sequence[str] = TABLE_COLUMNS,
) -> DataFrame:
    """Merge every batch of a change log, in order, into a one-row-per-key table.

    Equal to ``upsert(target, latest_per_key(log))`` but in one pass: target
    rows are ordered before every log row, both are unioned, and each key
    keeps its row with the largest order (``max_by``, combined on the map
    side). There is no join, and the log is read once. Rows with a null key
    never match: null-key target rows stay and each distinct null-key log row
    (copies, equal in ``order`` too, count once) is added.

    Unlike :func:`upsert`, this shuffles the target; it suits a log that is
    large next to the table. For a small batch of updates into a large table,
    :func:`upsert` lets adaptive execution broadcast the updates instead.
    """
    values = [c for c in columns if c != key]
    before_all = F.lit(-(2**63)).cast("bigint")
    both = target.select(*columns, before_all.alias("_order")).unionByName(
        log.select(*columns, F.col(order).cast("bigint").alias("_order"))
    )
    keyed = both.where(F.col(key).isNotNull())
    merged = keyed.groupBy(key).agg(*_latest_values("_order", values))
    unkeyed_target = target.where(F.col(key).isNull()).select(*columns)
    unkeyed_log = (
        log.where(F.col(key).isNull()).select(*columns, order).distinct().select(*columns)
    )
    return merged.unionByName(unkeyed_target).unionByName(unkeyed_log)


def part_of(key: Column | str, parts: int) -> Column:
    """The part of a table that a key belongs to; null keys have one of their own."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key.isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(key), F.lit(int(parts)))).cast("int")


def changed_rows(old: DataFrame, latest: DataFrame) -> DataFrame:
    """What merging ``latest`` into ``old`` changes: new values and, as ``old...``, those before.

    Both hold one row per ``id`` with the session table's columns. A new id has nulls as
    old values; rows that stay as they were are left out.
    """
    values = [c for c in TABLE_COLUMNS if c != "id"]
    named = {c: f"old{c[0].upper()}{c[1:]}" for c in values}
    before = old.select("id", F.lit(True).alias("known"), *(F.col(c).alias(n) for c, n in named.items()))
    both = latest.select(*TABLE_COLUMNS).join(before, "id", "left")
    differs = F.col("known").isNull()
    for column, name in named.items():
        differs = differs | ~F.col(column).eqNullSafe(F.col(name))
    return both.where(differs).select(*TABLE_COLUMNS, *named.values())
