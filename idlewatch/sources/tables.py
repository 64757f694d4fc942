"""Batch and stream readers for the input tables.

Each reader passes a fixed schema, so the scan never infers types and Catalyst
can prune columns and push filters into the Parquet reader. Readers return
the raw columns; cleaning rules (which nulls to drop) belong to the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


# The shared event table: user activity with a wall-clock time without zone.
SHARED_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

DOCUMENTS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)



def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files of a folder as a stream with a fixed schema.

    New files that land in the folder are picked up by later micro-batches,
    oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_lines(
    spark: SparkSession,
    fmt: str,
    options: dict[str, str] | None = None,
    path: str | None = None,
    time_col: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """A stream of timestamped lines ``value, timestamp`` from any streaming source.

    ``fmt`` and ``options`` go to ``spark.readStream`` (for example ``text``
    files, or a message queue connector whose value column holds the line).
    The source's own time column is used when ``time_col`` is given; otherwise
    each line is stamped with the time its micro-batch runs, as a socket
    source stamps arrival.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.load(path) if path else reader.load()
    stamp = F.col(time_col).cast("timestamp") if time_col else F.current_timestamp()
    return raw.select(F.col("value").cast("string").alias("value"), stamp.alias("timestamp"))
