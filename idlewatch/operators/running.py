"""Running totals over a global order without moving every row into one task.

A window with ``orderBy`` and no ``partitionBy`` sends the whole frame to a
single partition. Instead, rows are cut into blocks of the order column; each
block gets its running sum in parallel (``partitionBy(block)``), and the
offsets of earlier blocks come from a frame with one row per block, which is
the only part computed in a single task. Its size is bounded by the order
range divided by the block width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, order: str, value: str, out: str, block_width: int = 4096
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows with ``order`` <= this row's.

    ``order`` must be an integer column that is unique per row.
    """
    width = int(block_width)
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(width)))
    totals = blocked.groupBy("_block").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = blocked.withColumn("_local", F.sum(value).over(inside))
    return (
        local.join(offsets, "_block")
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_block", "_local", "_offset")
    )
