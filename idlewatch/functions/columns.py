"""Scalar column expressions shared by every job.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: Column | str) -> Column:
    """Split a line into words at single spaces, dropping trailing empty words.

    This is the word rule of the line-to-event job: inner and leading empty
    words are kept, trailing ones are dropped, so ``""`` gives one empty word
    and a line of only spaces gives none. Tabs, case, punctuation and Unicode
    form are left untouched. Spark's ``split`` keeps trailing empty strings, so
    trailing spaces are cut first; ``rtrim`` only removes the space character.
    A null line gives a null array (no words once exploded).
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def line_pieces(text: Column | str) -> Column:
    """Split a text into its lines at ``\\n``, keeping empty pieces."""
    return F.split(_col(text), "\n", -1)


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, truncated (not rounded)."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def batch_of(ms: Column | str, width_ms: int) -> Column:
    """Micro-batch number of an epoch-millisecond clock: ``floor(ms / width)``."""
    return F.floor(_col(ms) / F.lit(int(width_ms))).cast("bigint")


def checked_int(count: Column | str, what: str = "count") -> Column:
    """Cast a 64-bit count to INT, failing instead of wrapping on overflow."""
    count = _col(count)
    return F.when(
        count > F.lit(INT_MAX),
        F.raise_error(F.lit(f"{what} exceeds the INT range")),
    ).otherwise(count).cast("int")
