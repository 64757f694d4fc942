"""Events that a source delivers repeatedly, each kept once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_deliveries(raw: DataFrame) -> DataFrame:
    """The first delivery of every ``event_id`` in a stream of keyed events, its columns unchanged.

    Of a micro-batch's rows with the same id, the one that arrived first is taken (then
    the one with the earliest timestamp, then the smallest key). Ids of earlier
    micro-batches stay in Spark's state for good, as a copy may come at any time, so the
    state grows by one id for each event. Rows that lack a key, a timestamp or an
    arrival are left out before copies are compared.
    """
    order = ["arrival", "timestamp", "sessionId"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        repeated = pd.Series(rows["event_id"].to_numpy()).duplicated(keep=False).to_numpy()
        yield from rows.filter(pa.array(~repeated)).to_batches()
        copies = rows.filter(pa.array(repeated)).to_pandas()
        earliest = copies.sort_values(order).drop_duplicates("event_id")
        yield pa.RecordBatch.from_pandas(earliest, rows.schema, preserve_index=False)

    micros = [F.unix_micros(c).alias(c) for c in ("timestamp", "arrival")]
    rows = raw.dropna(subset=order).select("event_id", "sessionId", *micros).repartition("event_id")
    chosen = rows.mapInArrow(choose, "event_id long, sessionId string, timestamp long, arrival long")
    times = {c: F.timestamp_micros(c) for c in ("timestamp", "arrival")}
    return chosen.dropDuplicates(["event_id"]).withColumns(times)
