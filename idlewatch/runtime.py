"""Where jobs keep what they write: checkpoints, tables, quarantine.

Every job writes below the shared folder that the cluster names in
``spark.checkpoint.dir``. A machine-local temporary folder is only used when
the session runs in local mode and names no such folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if unset."""
    root = spark.conf.get(_CONF, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not root:
        root = context_dir
    if root:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"set {_CONF} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="idlewatch-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/idlewatch/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold ``settings`` in the session's configuration while the block runs."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def table_path(sf_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared root and read it back.

    Cuts the lineage in a single job, so a frame read by several branches of
    a plan is computed once (a reliable ``checkpoint()`` would compute it a
    second time to write it unless it were cached).
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
