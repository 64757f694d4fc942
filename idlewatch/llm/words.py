"""Word splitting of whole Arrow text columns, one distinct word at a time.

Inside Python workers texts arrive as Arrow batches. Most work per word can be
done once per distinct word of a batch and then spread over its occurrences,
which keeps the inner loops in compiled code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class WordBatch:
    """Words of consecutive texts: text ``i`` owns ``codes[offsets[i]:offsets[i + 1]]``.

    ``codes`` index ``distinct``. White space at either end of a text gives an
    empty word there.
    """

    offsets: np.ndarray
    codes: np.ndarray
    distinct: list[str]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def as_text(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array of strings, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def slices(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``max_bytes`` with the index of their first text.

    A longer text is a slice of its own, so memory follows the longest text
    and not the batch.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def split_words(texts: pa.Array) -> WordBatch:
    """Words separated by ASCII white space, dictionary-encoded."""
    lists = pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    return WordBatch(
        offsets - offsets[0],
        encoded.indices.to_numpy(zero_copy_only=False),
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
    )


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` that belong to each text; zero for texts without any."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], axis=0)
    return out
