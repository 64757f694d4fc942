"""Approximate quantiles keep the rank guarantee against exact ranks."""

from __future__ import annotations

import bisect

from idlewatch.plans import keyed
from tests.conftest import data_dir


def test_quantiles_are_within_one_percent_in_rank(spark):
    folder = data_dir("odd")
    quantiles = {r.q: r for r in keyed.session_length_quantiles(spark, folder).collect()}
    sessions = keyed.gap_sessions(spark, folder).select("durationMs", "numEvents").collect()
    n = len(sessions)
    assert sorted(quantiles) == [0.5, 0.9, 0.99]
    for measure in ("durationMs", "numEvents"):
        values = sorted(getattr(s, measure) for s in sessions)
        for q, row in quantiles.items():
            v = getattr(row, measure)
            below = bisect.bisect_left(values, v)
            at_or_below = bisect.bisect_right(values, v)
            assert below <= (q + 0.01) * n
            assert at_or_below >= (q - 0.01) * n
