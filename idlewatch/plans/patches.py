"""Keyed corrections (``session_patches``) upserted into the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from idlewatch import schemas
from idlewatch.operators import upsert
from idlewatch.plans.common import write_table
from idlewatch.runtime import fresh_dir, materialize, table_path
from idlewatch.sources.tables import read_table

# A table stored in parts; their number suits the size of the table, not of the updates.
PARTS = 64
PARTED_TABLE = StructType(schemas.SESSION_TABLE.fields + [StructField("part", IntegerType())])

# DuckDB statements of what the jobs return, used to cross-check them.
_WINNERS = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM session_patches),
w AS (SELECT id, durationMs, numEvents, expired FROM p WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
      UNION ALL SELECT id, durationMs, numEvents, expired FROM p WHERE id IS NULL)
"""
UPSERT_INTO_EMPTY_SQL = _WINNERS + "SELECT * FROM w"
UPSERT_PATCHES_SQL = _WINNERS + """
SELECT id, durationMs, numEvents, expired FROM session_snapshot
WHERE id NOT IN (SELECT id FROM w WHERE id IS NOT NULL)
UNION ALL SELECT * FROM w
"""
REPEATED_PATCH_IDS_SQL = """
SELECT id, count(DISTINCT seq) AS patches, min(seq) AS firstSeq, max(seq) AS lastSeq
FROM session_patches WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT seq) >= 2
"""


def _patches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "session_patches"), schemas.SESSION_PATCHES)


def create_empty_table(spark: SparkSession, path: str) -> DataFrame:
    """Create, or reset, an empty session table with its fixed schema at ``path``."""
    spark.createDataFrame([], schemas.SESSION_TABLE).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.SESSION_TABLE).parquet(path)


def repeated_patch_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Keys in more than one correction, which an upsert without order must refuse."""
    return upsert.repeated_keys(_patches(spark, folder))


def upsert_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest correction per key into the snapshot, as a new table version."""
    target = read_table(spark, table_path(folder, "session_snapshot"), schemas.SESSION_TABLE)
    merged = upsert.upsert(target, _patches(spark, folder), order="seq")
    return write_table(spark, merged, "session_table")


def upsert_into_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty typed table and load the corrections into it."""
    target = create_empty_table(spark, fresh_dir(spark, "session_table_empty"))
    merged = upsert.upsert(target, _patches(spark, folder), order="seq")
    return write_table(spark, merged, "session_table")


def store_in_parts(table: DataFrame, path: str, parts: int = PARTS) -> None:
    """Store a session table at ``path`` in parts by the hash of its ids."""
    placed = table.withColumn("part", upsert.part_of("id", parts))
    placed.repartition("part").write.partitionBy("part").parquet(path)


def upsert_parts(spark: SparkSession, path: str, updates: DataFrame, parts: int = PARTS) -> None:
    """Upsert ``updates`` (the latest ``seq`` per key wins) into the table stored at ``path``.

    Only parts that receive an update are read and replaced; the files of all others stay.
    The number of parts must be the one that the table was stored with.
    """
    latest = materialize(upsert.winning_updates(updates), "winning_updates")
    latest = latest.withColumn("part", upsert.part_of("id", parts))
    touched = [row.part for row in latest.select("part").distinct().collect()]
    stored = read_table(spark, path, PARTED_TABLE).where(F.col("part").isin(touched))
    kept = stored.join(latest.select("id").where("id IS NOT NULL"), "id", "left_anti")
    merged = kept.unionByName(latest).repartition("part")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def upsert_touched_parts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store the snapshot in parts, then upsert the corrections and rewrite only parts that change."""
    path = path or f"{fresh_dir(spark, 'session_table_parts')}/table"
    store_in_parts(read_table(spark, table_path(folder, "session_snapshot"), schemas.SESSION_TABLE), path)
    upsert_parts(spark, path, _patches(spark, folder))
    return read_table(spark, path, PARTED_TABLE).drop("part")
