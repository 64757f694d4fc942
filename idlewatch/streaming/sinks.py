"""Micro-batch sinks for ``foreachBatch``: plain Parquet folders that Spark appends to.

Every row carries the ``epoch`` of its micro-batch and the ``attempt`` that wrote it. A
micro-batch that is applied again after a crash appends equal rows, and readers count
equal rows of an epoch with several attempts once, so nothing has to be overwritten or deleted. A reader that comes while a
micro-batch is being committed can see a part of its rows early.

A table that is replaced whole gets a new folder for each version; a list beside
it names the folder once it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.utils import AnalysisException

from idlewatch.operators.upsert import latest_per_key
from idlewatch.schemas import SESSION_LOG, TABLE_COLUMNS

_VERSIONS = "number bigint, folder string"


def _with_epoch(schema: StructType) -> StructType:
    return StructType([*schema.fields]).add("epoch", LongType())


def _read(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The rows of a Parquet folder; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Append the rows of one micro-batch to ``folder``; none of them may be equal."""
    marks = {"epoch": F.lit(int(epoch_id)).cast("bigint"), "attempt": F.lit(uuid.uuid4().hex)}
    df.withColumns(marks).write.mode("append").parquet(folder)


def read_epochs(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_epoch` stored, equal rows of a micro-batch once.

    Only micro-batches that were applied more than once can hold equal rows, so the
    others are read without a shuffle.
    """
    rows = _read(spark, folder, _with_epoch(schema).add("attempt", StringType()))
    attempts = rows.select("epoch", "attempt").distinct().groupBy("epoch")
    attempts = attempts.agg(F.count("*").alias("all"), F.count("attempt").alias("named"))
    repeated = [r.epoch for r in attempts.where("all > 1 OR named = 0").collect()]
    rows = rows.drop("attempt")
    if repeated:
        again = F.col("epoch").isin(repeated)
        rows = rows.where(~again).unionByName(rows.where(again).distinct())
    return rows.drop("epoch")


class EpochSink:
    """``foreachBatch`` callback appending each micro-batch to a folder."""

    def __init__(self, folder: str, columns: list[str] | None = None):
        self.folder = folder
        self.columns = columns

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        out = df.select(*self.columns) if self.columns else df
        write_epoch(out, self.folder, epoch_id)


def newest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the newest version listed in ``root``, below ``before`` if given."""
    listed = _read(spark, f"{root}/versions", _VERSIONS)
    if before is not None:
        listed = listed.where(F.col("number") < before)
    newest = listed.agg(F.max(F.struct("number", "folder"))).first()[0]
    return tuple(newest) if newest else None


def _list_version(spark: SparkSession, root: str, number: int, folder: str) -> None:
    row = spark.createDataFrame([(number, folder)], _VERSIONS)
    row.coalesce(1).write.mode("append").parquet(f"{root}/versions")


def write_version(df: DataFrame, root: str, number: int, parent: str | None = None) -> str:
    """Write ``df`` to a new folder below ``parent`` (or ``root``), then list it as version ``number``."""
    folder = f"{parent or root}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    _list_version(df.sparkSession, root, number, folder)
    return folder


class SessionTable:
    """A one-row-per-key session table upserted by micro-batches (merge on read).

    Updates are appended to the folder of the current version, and reading keeps
    each key's latest one: what merging every micro-batch in order into an empty
    table leaves (matched rows replaced whole, new keys inserted, nothing deleted).
    Every ``compact_every`` micro-batches the table is written as a new version with
    one row per key, which bounds what a reader has to go through. A reset starts
    an empty version with a stream checkpoint of its own; earlier ones stay.

    The latest update is the one with the largest ``(epoch, batchId)``: a batch
    of a live sessionizer can be split across micro-batches, whose later part
    carries the larger running values. With ``by_batch`` it is the one with the
    largest ``batchId`` alone, so an old batch that is delivered again in a later
    micro-batch changes nothing; open such a table with ``by_batch`` each time.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 0, by_batch: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = int(compact_every)
        self.by_batch = by_batch

    def create(self, reset: bool = False) -> SessionTable:
        """Create the table if missing; with ``reset``, start again from an empty one."""
        current = newest_version(self.spark, self.root)
        if current is None or reset:
            number = current[0] + 1 if current else 0
            _list_version(self.spark, self.root, number, f"{self.root}/start-{number}/{uuid.uuid4().hex}")
        return self

    def _current(self) -> tuple[int, str]:
        current = newest_version(self.spark, self.root)
        if current is None:
            raise ValueError(f"no session table at {self.root}; call create() first")
        return current

    @property
    def checkpoint(self) -> str:
        """Where the stream that feeds this table keeps its checkpoint."""
        return self._current()[1].rsplit("/", 1)[0] + "/checkpoint"

    def upsert_batch(self, updates: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch of updates (``batchId`` and the table columns)."""
        write_epoch(updates.select(*SESSION_LOG.fieldNames()), self._current()[1], epoch_id)
        if self.compact_every and epoch_id > 0 and epoch_id % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Write the table as a new version that holds one row per key."""
        number, folder = self._current()
        write_version(self._latest(folder), self.root, number + 1, folder.rsplit("/", 1)[0])

    def read(self) -> DataFrame:
        """The table as it stands: one row per key."""
        return self._latest(self._current()[1]).select(*TABLE_COLUMNS)

    def _latest(self, folder: str) -> DataFrame:
        """Each key's latest update, with its ``batchId`` and ``epoch``."""
        rows = _read(self.spark, folder, _with_epoch(SESSION_LOG))
        # A struct order makes the aggregation sort based; compaction bounds how much it reads.
        order = F.col("batchId") if self.by_batch else F.struct("epoch", "batchId")
        values = [c for c in rows.columns if c != "id"]
        return latest_per_key(rows.withColumn("_order", order), order="_order", values=values)
