"""Random inputs against brute-force simulations of the session rules."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from idlewatch.operators import gaps, summaries, timeouts

# Made-up keys, including the empty key and case and space variants.
KEYS = st.sampled_from(["a", "A", "a ", "", "b", "hot"])
EVENT = st.tuples(KEYS, st.integers(0, 400), st.integers(-30, 30))
SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def simulate(events, k):
    """Step through batches one by one: data first, then due timers."""
    by_batch = defaultdict(lambda: defaultdict(list))
    for key, batch, ms in events:
        by_batch[batch][key].append(ms)
    last_batch = max(by_batch)
    state, out = {}, []
    for b in range(min(by_batch), last_batch + 1):
        data = by_batch.get(b, {})
        for key, ms in data.items():
            if key in state:
                s = state[key]
                s["n"] += len(ms)
                s["end"] = max(s["end"], max(ms))
                s["last"] = b
            else:
                state[key] = {"n": len(ms), "start": min(ms), "end": max(ms), "last": b}
            s = state[key]
            out.append((b, key, s["end"] - s["start"], s["n"], False))
        for key in [key for key, s in state.items() if key not in data and s["last"] + k == b]:
            s = state.pop(key)
            out.append((b, key, s["end"] - s["start"], s["n"], True))
    return out


def _events_df(spark, events):
    rows = [(key, batch * 10_000 + offset * 1_000, batch) for key, batch, offset in events]
    return rows, spark.createDataFrame(rows, "id string, ms bigint, batchId bigint")


@SETTINGS
@given(events=st.lists(EVENT, min_size=1, max_size=60), k=st.integers(1, 25))
def test_changelog_equals_simulation(spark, events, k):
    rows, df = _events_df(spark, events)
    expected = sorted(simulate([(key, b, ms) for key, ms, b in rows], k))
    sums = summaries.batch_summaries(df)
    got = sorted(tuple(r) for r in timeouts.changelog(sums, k).collect())
    assert got == expected
    latest = {}
    for row in expected:
        if row[1] not in latest or row[0] >= latest[row[1]][0]:
            latest[row[1]] = row
    table = sorted(tuple(r) for r in timeouts.session_table(sums, k).collect())
    assert table == sorted((key, r[2], r[3], r[4]) for key, r in latest.items())
    history = timeouts.session_history(sums, k).collect()
    assert sum(r.numEvents for r in history) == len(rows)
    activity = {r.batchId: r for r in timeouts.session_activity(sums, k).collect()}
    assert sum(r.opened for r in activity.values()) == len(history)
    assert sum(r.expired for r in activity.values()) == sum(1 for r in expected if r[4])


def brute_gap_sessions(rows, gap):
    out = []
    for key in {r[0] for r in rows}:
        times = sorted(ms for k2, ms in rows if k2 == key)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((key, start, prev - start, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev - start, n))
    return sorted(out)


@SETTINGS
@given(
    events=st.lists(st.tuples(KEYS, st.integers(0, 2_000)), min_size=1, max_size=80),
    gap=st.sampled_from([1, 7, 10, 100, 180]),
)
def test_gap_sessions_equal_brute_force(spark, events, gap):
    df = spark.createDataFrame(events, "id string, ms bigint")
    got = sorted(tuple(r) for r in gaps.gap_sessions(df, gap).collect())
    assert got == brute_gap_sessions(events, gap)


@SETTINGS
@given(
    values=st.dictionaries(st.integers(-50, 5_000), st.integers(-3, 9), min_size=1, max_size=60),
    width=st.sampled_from([1, 3, 7, 4096]),
)
def test_running_total_equals_a_cumulative_sum(spark, values, width):
    from idlewatch.operators.running import running_total

    df = spark.createDataFrame(sorted(values.items()), "batchId bigint, v bigint")
    got = {r.batchId: r.total for r in running_total(df, "batchId", "v", "total", width).collect()}
    total, expected = 0, {}
    for batch in sorted(values):
        total += values[batch]
        expected[batch] = total
    assert got == expected


# Made-up session-table rows and corrections; None is a missing key.
ROW = st.tuples(st.sampled_from(["a", "b", "c", "A", " a", None]), st.integers(0, 9))


@SETTINGS
@given(
    target=st.lists(st.sampled_from(["a", "b", "d"]), unique=True),
    patches=st.lists(ROW, max_size=12),
)
def test_upsert_equals_a_dictionary_merge(spark, target, patches):
    from idlewatch import schemas
    from idlewatch.operators import upsert

    target_rows = [(k, 0, 1, False) for k in target]
    patch_rows = [(seq, key, v, v + 1, v % 2 == 0) for seq, (key, v) in enumerate(patches)]
    patch_rows += patch_rows[:2]
    table = {k: (k, 0, 1, False) for k in target}
    unkeyed = []
    for seq, key, d, n, e in sorted(set(patch_rows)):
        if key is None:
            unkeyed.append((None, d, n, e))
        else:
            table[key] = (key, d, n, e)
    expected = sorted(list(table.values()) + unkeyed, key=str)
    got = upsert.upsert(
        spark.createDataFrame(target_rows, schemas.SESSION_TABLE),
        spark.createDataFrame(patch_rows, schemas.SESSION_PATCHES),
        order="seq",
    )
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 30), KEYS, st.booleans()), min_size=1, max_size=40))
def test_log_activity_equals_a_per_key_walk(spark, rows):
    from idlewatch import schemas
    from idlewatch.operators import changelog

    log = {}
    for batch, key, expired in rows:
        log.setdefault((batch, key), expired)
    data = [(b, k, 0, 1, e) for (b, k), e in log.items()]
    data += data[:3]
    per_batch = defaultdict(lambda: [0, 0, 0])
    previous = {}
    for (b, k), e in sorted(log.items()):
        if e:
            per_batch[b][2] += 1
        elif k not in previous or previous[k]:
            per_batch[b][0] += 1
        else:
            per_batch[b][1] += 1
        previous[k] = e
    expected, running = [], 0
    for b in sorted(per_batch):
        opened, extended, expired = per_batch[b]
        running += opened - expired
        expected.append((b, opened, extended, expired, running))
    got = changelog.log_activity(spark.createDataFrame(data, schemas.SESSION_LOG))
    assert sorted(tuple(r) for r in got.collect()) == expected


@SETTINGS
@given(
    target=st.lists(st.sampled_from(["a", "b", "d", ""]), unique=True),
    log=st.lists(st.tuples(st.integers(0, 20), KEYS, st.integers(0, 5)), max_size=30),
)
def test_merging_a_log_equals_applying_each_batch_in_order(spark, target, log):
    from idlewatch import schemas
    from idlewatch.operators import upsert

    batches = {}
    for batch, key, v in log:
        batches.setdefault((batch, key), (batch, key, v, v + 1, v == 0))
    rows = list(batches.values())
    target_rows = [(k, 0, 1, False) for k in target]
    table = {row[0]: row for row in target_rows}
    for batch, key, d, n, e in sorted(rows):
        table[key] = (key, d, n, e)
    got = upsert.merge_latest(
        spark.createDataFrame(target_rows, schemas.SESSION_TABLE),
        spark.createDataFrame(rows + rows[:2], schemas.SESSION_LOG),
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(table.values())


@SETTINGS
@given(events=st.lists(EVENT, min_size=1, max_size=60), k=st.integers(1, 25))
def test_session_lateness_equals_a_per_key_walk(spark, events, k):
    rows, df = _events_df(spark, events)
    per_key = defaultdict(lambda: defaultdict(list))
    for key, ms, batch in rows:
        per_key[key][batch].append(ms)
    expected = []
    for key, batches in per_key.items():
        session = None
        for b in sorted(batches):
            lo = min(batches[b])
            if session is None or b - session["last"] > k:
                if session:
                    expected.append(session)
                session = {"id": key, "open": b, "start": lo, "earliest": lo, "late": 0}
            else:
                session["earliest"] = min(session["earliest"], lo)
                session["late"] += lo < session["start"]
            session["last"] = b
        expected.append(session)
    want = sorted(
        (s["id"], s["open"], s["start"], s["earliest"], s["start"] - s["earliest"], s["late"])
        for s in expected
    )
    got = timeouts.session_lateness(summaries.batch_summaries(df), k)
    assert sorted(tuple(r) for r in got.collect()) == want
