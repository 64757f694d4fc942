"""Exact duplicate removal through an extendible-hash index in shared files.

Texts are indexed by a 64-bit hash. A directory of hash prefixes says which
bucket holds a key: it starts with one bucket and doubles while some bucket
holds more text than it may, so buckets stay bounded however the hashes fall.
Copies are folded into one entry before they travel, each owner task takes a
run of buckets, chains the entries of equal hash and compares their bytes. The
index has one small row per distinct text and lies in the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlewatch.llm.words import as_text
from idlewatch.runtime import materialize

INDEX_SCHEMA = "key long, sha256 string, keep_id long, group_size long"
_ENTRY_SCHEMA = "owner int, key long, text string, keep_id long, group_size long"
_LEVEL_BITS = 8


def grow_directory(
    sizes: DataFrame, bucket_bytes: int, max_depth: int = 32, max_buckets: int = 40_000
) -> list[tuple[int, int]]:
    """Buckets as ``(depth, prefix)`` in key order, each of about ``bucket_bytes`` at most.

    Over ``max_buckets`` times half of that, buckets grow with the table instead of
    their number, so the directory stays small whatever the table's size.

    ``sizes`` has ``slot`` (the hash as a 32-bit number counted from the
    smallest) and ``bytes``. Only overfull buckets are counted again at a
    finer depth. A single hash with more text than that keeps its own bucket.
    """
    done: list[tuple[int, int]] = []
    overfull, depth = [0], 0
    while overfull:
        finer = min(depth + _LEVEL_BITS, max_depth)
        prefix = F.shiftright("slot", 32 - finer)
        parent = F.shiftright("slot", 32 - depth)
        rows = sizes.where(parent.isin(overfull)) if depth else sizes
        counted = dict(rows.groupBy(prefix.alias("p")).agg(F.sum("bytes")).collect())
        if not depth:
            bucket_bytes = max(bucket_bytes, 2 * sum(counted.values()) // max_buckets)
        pending = [(depth, p) for p in overfull]
        overfull = []
        while pending:
            at, p = pending.pop()
            low, high = p << (finer - at), (p + 1) << (finer - at)
            if sum(counted.get(q, 0) for q in range(low, high)) <= bucket_bytes or at == max_depth:
                done.append((at, p))
            elif at == finer:
                overfull.append(p)
            else:
                pending += [(at + 1, 2 * p), (at + 1, 2 * p + 1)]
        depth = finer
    return sorted(done, key=lambda b: b[1] << (32 - b[0]))


def _slot(key: str) -> Column:
    """The upper half of a signed 64-bit hash, counted from the smallest."""
    return F.shiftright(key, 32) + F.lit(1 << 31)


def _fold(table: pa.Table) -> pa.Table:
    folded = table.group_by(["owner", "key", "text"], use_threads=False).aggregate(
        [("keep_id", "max"), ("group_size", "sum")]
    )
    names = {"keep_id_max": "keep_id", "group_size_sum": "group_size"}
    folded = folded.rename_columns([names.get(c, c) for c in folded.column_names])
    return folded.select(["owner", "key", "text", "keep_id", "group_size"])


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of equal keys in a task's key-ordered entries.

    The last key of a batch may go on in the next one, so its chain is carried over.
    """

    def entries(table: pa.Table) -> Iterator[pa.RecordBatch]:
        shas = [hashlib.sha256(t.as_buffer()).hexdigest() for t in table["text"].cast(pa.binary())]
        out = table.select(["key", "keep_id", "group_size"]).add_column(1, "sha256", pa.array(shas, pa.string()))
        yield from out.to_batches()

    carried = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if carried is not None:
            table = pa.concat_tables([carried, table])
        table = _fold(table)
        if not table.num_rows:
            continue
        keys = table["key"].to_numpy()
        last = keys == keys.max()
        carried = table.filter(pa.array(last))
        yield from entries(table.filter(pa.array(~last)))
    if carried is not None:
        yield from entries(carried)


def build_index(docs: DataFrame, bucket_bytes: int = 32 << 20, max_owners: int = 20_000) -> DataFrame:
    """One row per distinct text of ``docs`` (``doc_id``, ``text``): hash, SHA-256,
    the largest id that has it and how many rows do.

    ``bucket_bytes`` bounds the text that one bucket holds. An owner task takes
    one bucket, or several neighbours where there are over ``max_owners``, and
    holds one batch and one chain at a time.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    sizes = (
        keyed.groupBy("key")
        .agg(F.max(F.octet_length("text") + F.lit(32)).cast("long").alias("bytes"))
        .select(_slot("key").alias("slot"), "bytes")
    )
    buckets = grow_directory(materialize(sizes, "exact_sizes"), bucket_bytes)
    starts = np.array([p << (32 - d) for d, p in buckets], dtype=np.int64)
    owners = min(len(buckets), max_owners)

    def fold_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            key = b.column("key")
            slot = (key.to_numpy() >> 32) + (1 << 31)
            bucket = np.searchsorted(starts, slot, side="right") - 1
            owner = bucket * owners // len(starts)
            table = pa.table(
                {
                    "owner": pa.array(owner, pa.int32()),
                    "key": key,
                    "text": as_text(b.column("text")),
                    "keep_id": b.column("doc_id"),
                    "group_size": pa.array(np.ones(len(key), dtype=np.int64)),
                }
            )
            yield from _fold(table).to_batches()

    entries = keyed.mapInArrow(fold_copies, _ENTRY_SCHEMA)
    owned = entries.repartitionById(owners, F.col("owner")).sortWithinPartitions("key")
    return materialize(owned.mapInArrow(_chain, INDEX_SCHEMA), "exact_index")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 32 << 20, hot_share: float = 0.001) -> DataFrame:
    """For every row of ``docs`` the row that stays for its text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal when
    they are identical; a null text counts as empty. The largest ``doc_id`` of
    a group stays. Rows that repeat a ``doc_id`` with its text are counted one
    by one and kept or dropped together; a row without an id stays only if no
    row of its group has one. An empty table gives an empty result.

    Groups with over ``hot_share`` of all rows (at most ``1 / hot_share`` of
    them) are looked up by broadcast, so their copies never meet in one task.
    """
    index = build_index(docs, bucket_bytes)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("sha256"))
    total = index.agg(F.sum("group_size")).first()[0] or 0
    is_hot = F.col("group_size") > F.lit(total * hot_share)
    hot = index.where(is_hot).select(
        "key", "sha256", F.col("keep_id").alias("hot_id"), F.col("group_size").alias("hot_size")
    )
    marked = rows.join(F.broadcast(hot), ["key", "sha256"], "left")
    # Rows that are already answered take a random key, which matches nothing and spreads them.
    answered = F.col("hot_size").isNotNull()
    rest = index.where(~is_hot).withColumnsRenamed({"key": "join_key", "sha256": "join_sha"})
    found = marked.withColumn("own_key", F.when(answered, F.xxhash64("doc_id")).otherwise(F.col("key"))).join(
        rest, (F.col("own_key") == F.col("join_key")) & (F.col("sha256") == F.col("join_sha")) & ~answered, "left"
    )
    keep_id = F.when(answered, F.col("hot_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("hot_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


# The same result in SQL for DuckDB.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
