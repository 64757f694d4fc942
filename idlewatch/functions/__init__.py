"""Column-level building blocks, all built-in Spark expressions."""

from idlewatch.functions.columns import (
    batch_of,
    checked_int,
    epoch_ms,
    line_pieces,
    split_words,
)

__all__ = ["batch_of", "checked_int", "epoch_ms", "line_pieces", "split_words"]
