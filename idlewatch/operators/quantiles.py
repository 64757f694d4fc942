"""Approximate quantiles of session length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def length_quantiles(
    sessions: DataFrame,
    qs: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per ``q``: ``q, durationMs, numEvents``.

    ``percentile_approx`` keeps a mergeable sketch per partition, so only
    sketches (not sessions) reach the final task. Its rank error is at most
    ``n / accuracy``.
    """
    probs = F.array(*[F.lit(float(q)) for q in qs])
    agg = sessions.agg(
        F.percentile_approx("durationMs", probs, accuracy).alias("d"),
        F.percentile_approx(F.col("numEvents").cast("bigint"), probs, accuracy).alias("n"),
    )
    rows = agg.select(F.posexplode(probs).alias("i", "q"), "d", "n")
    return rows.select(
        "q",
        F.col("d")[F.col("i")].cast("bigint").alias("durationMs"),
        F.col("n")[F.col("i")].cast("bigint").alias("numEvents"),
    )
