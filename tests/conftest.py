"""Shared fixtures: one local Spark session and DuckDB cross-checks.

The folder holding the table sets (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = [
    "key_events",
    "line_feed",
    "session_log",
    "session_snapshot",
    "session_patches",
    "events",
    "documents",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("idlewatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        if not session.sparkContext.getCheckpointDir():
            session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="idlewatch-test-"))
    return session


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    return sorted(rows, key=_sort_key)


def duck_rows(sql: str, folder: str, df: DataFrame) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(f'epoch_us("{f.name}") AS "{f.name}"')
        else:
            cols.append(f'"{f.name}"')
    rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) AS q").fetchall()
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=_sort_key)


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    got = spark_rows(df)
    want = duck_rows(sql, folder, df)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
