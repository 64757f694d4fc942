"""Histogram sort: shards of near-equal bytes with a single exchange of the rows.

Rows are ordered by a key that puts equal texts side by side and spreads
everything else. The bounds between shards are found by counting, not by
sorting: exact bytes are summed between candidate keys, and only the gaps that
hold a wanted bound are split further, until every bound is within tolerance.
Then each row knows its shard and moves once.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlewatch.runtime import materialize

_ID_BITS = 23


class Gap(NamedTuple):
    """Keys from ``low`` to ``high``; ``before`` bytes lie below, ``wanted`` bounds inside."""

    low: int
    high: int
    before: int
    wanted: list[int]


def order_key(text: str, doc_id: str) -> Column:
    """A key from 0 to 2^63 - 1: 40 bits of the text's hash, then 23 of the id's."""
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - 40), _ID_BITS)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS))


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.001, probes: int = 256) -> list[int]:
    """The largest key of every shard but the last.

    ``keys`` has ``key`` and ``size``. Each round splits every open gap at
    ``probes`` evenly spaced keys and sums the bytes between them, so the
    driver sees ``shards * probes`` sums at most. A bound is settled when it is
    within ``tolerance`` of a shard's share, or when only one key is left.
    """
    total, low, high = keys.agg(F.sum("size"), F.min("key"), F.max("key")).first()
    if total is None:
        return []
    slack = tolerance * total / shards
    found: dict[int, int] = {}
    gaps = [Gap(low, high, 0, list(range(1, shards)))]
    while gaps:
        number, cell = F.lit(None).cast("int"), F.lit(None).cast("long")
        for i, gap in enumerate(gaps):
            inside = F.col("key").between(gap.low, gap.high)
            width = (gap.high - gap.low) // probes + 1
            number = F.when(inside, F.lit(i)).otherwise(number)
            cell = F.when(inside, F.floor((F.col("key") - gap.low) / width)).otherwise(cell)
        counted = (
            keys.select(number.alias("gap"), cell.alias("cell"), "key", "size")
            .where("gap is not null")
            .groupBy("gap", "cell")
            .agg(F.sum("size"), F.min("key"), F.max("key"))
            .collect()
        )
        reached = {i: gap.before for i, gap in enumerate(gaps)}
        finer = []
        for i, _, size, first, last in sorted(counted):
            start, end = reached[i], reached[i] + size
            reached[i], wanted = end, []
            for n in gaps[i].wanted:
                target = total * n / shards
                if n in found or not start <= target <= end:
                    continue
                to_start, to_end = target - start, end - target
                if min(to_start, to_end) <= slack or first == last:
                    found[n] = last if to_end <= to_start else first - 1
                else:
                    wanted.append(n)
            if wanted:
                finer.append(Gap(first, last, start, wanted))
        gaps = finer
    return [found[n] for n in range(1, shards)]


def shard_documents(
    docs: DataFrame,
    shards: int,
    row_overhead: int = 16,
    tolerance: float = 0.001,
    bytes_per_block: int = 128 << 20,
) -> DataFrame:
    """Put every row of ``docs`` in one of ``shards`` shards of near-equal bytes.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    text, size, shard, slot``: the text's UTF-8 bytes plus ``row_overhead``
    (null: the overhead alone), the shard from 0, and the row's place in it,
    without gaps from 0. A shard differs from the mean by its longest
    document at most. Equal texts are neighbours, also across a bound; rows that
    repeat an id and its text share a shard. With fewer rows than shards some
    shards stay empty. An empty table gives an empty result.

    A shard of over ``bytes_per_block`` is numbered in blocks of about that size, so
    no task sorts a whole shard.
    """
    sized = docs.select(
        "doc_id",
        "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(row_overhead)).cast("long").alias("size"),
        order_key("text", "doc_id").alias("key"),
    )
    keys = materialize(sized.select("key", "size"), "shard_keys")
    splitters = find_splitters(keys, shards, tolerance)
    shard = reduce(add, [(F.col("key") > s).cast("int") for s in splitters], F.lit(0))
    total = keys.agg(F.sum("size")).first()[0] or 0
    blocks = total // shards // bytes_per_block + 1
    place = {"shard": shard, "block": F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")}
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keys.withColumns(place)
        .groupBy("shard", "block")
        .count()
        .withColumn("offset", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .drop("count")
    )
    in_block = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "doc_id"))
    return (
        sized.withColumns(place)
        .withColumn("number", in_block)
        .join(offsets, ["shard", "block"])
        .select("doc_id", "text", "size", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
    )
