"""Small hand-traced cases for the word rule, session lifecycle, boundaries and upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from idlewatch import schemas
from idlewatch.functions import split_words
from idlewatch.operators import gaps, summaries, timeouts, upsert


def test_split_words_keeps_inner_and_leading_empties(spark):
    lines = ["a b", "a  b", " a", "a b  ", "", "   ", "a\tb", "A a,", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.w for r in df.select("i", split_words("line").alias("w")).collect()}
    assert got[0] == ["a", "b"]
    assert got[1] == ["a", "", "b"]
    assert got[2] == ["", "a"]
    assert got[3] == ["a", "b"]
    assert got[4] == [""]
    assert got[5] == []
    assert got[6] == ["a\tb"]
    assert got[7] == ["A", "a,"]
    assert got[8] is None


def _events(spark, rows):
    return spark.createDataFrame(rows, "id string, ms bigint, batchId bigint")


def test_session_lifecycle_with_one_batch_timeout(spark):
    # Batch b holds the listed events (key, seconds); a key expires in the first batch without it.
    batches = [
        [("a", 100), ("a", 103), ("b", 103)],
        [("a", 900)],
        [("a", 901)],
        [("a", 5), ("b", 910)],
        [("b", 915)],
    ]
    rows = [(k, s * 1000, b) for b, evs in enumerate(batches) for k, s in evs]
    log = timeouts.changelog(summaries.batch_summaries(_events(spark, rows)), 1)
    got = sorted(tuple(r) for r in log.collect())
    assert got == sorted(
        [
            (0, "a", 3000, 2, False),
            (0, "b", 0, 1, False),
            (1, "a", 800000, 3, False),
            (1, "b", 0, 1, True),
            (2, "a", 801000, 4, False),
            (3, "a", 801000, 5, False),
            (3, "b", 0, 1, False),
            (4, "a", 801000, 5, True),
            (4, "b", 5000, 2, False),
        ]
    )
    table = timeouts.session_table(summaries.batch_summaries(_events(spark, rows)), 1)
    assert sorted(tuple(r) for r in table.collect()) == [("a", 801000, 5, True), ("b", 5000, 2, False)]


def test_gap_of_exactly_the_limit_stays_in_the_session(spark):
    events = _events(spark, [("k", 0, 0), ("k", 180000, 0), ("k", 360001, 0)])
    got = sorted(tuple(r) for r in gaps.gap_sessions(events, 180000).collect())
    assert got == [("k", 0, 180000, 2), ("k", 360001, 0, 1)]


@pytest.mark.parametrize(
    "second_s,expected",
    [
        (190, [(0, False), (19, False)]),
        (200, [(0, False), (19, True), (20, False)]),
    ],
)
def test_data_in_the_timeout_batch_beats_the_timer(spark, second_s, expected):
    rows = [("k", 0, 0), ("k", second_s * 1000, second_s * 1000 // 10000)]
    live = timeouts.Timeout(10_000, 180_000)
    log = timeouts.changelog(summaries.batch_summaries(_events(spark, rows)), live.batches)
    got = sorted((r.batchId, r.expired) for r in log.collect())
    assert got == expected


def _table(spark, rows):
    return spark.createDataFrame(rows, schemas.SESSION_TABLE)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_upsert_replaces_inserts_and_keeps(spark):
    empty = _table(spark, [])
    assert _rows(upsert.upsert(empty, _table(spark, [("a", 0, 1, False)]))) == [("a", 0, 1, False)]
    target = _table(spark, [("a", 0, 1, False), ("b", 0, 1, False)])
    got = upsert.upsert(target, _table(spark, [("a", 3000, 2, False)]))
    assert _rows(got) == [("a", 3000, 2, False), ("b", 0, 1, False)]
    reopened = upsert.upsert(_table(spark, [("a", 9000, 7, True)]), _table(spark, [("a", 0, 1, False)]))
    assert _rows(reopened) == [("a", 0, 1, False)]
    assert _rows(upsert.upsert(target, empty)) == _rows(target)


def test_upsert_twice_equals_once_and_null_keys_never_match(spark):
    target = _table(spark, [("a", 0, 1, False), (None, 5, 5, False)])
    updates = _table(spark, [("a", 3000, 2, False), (None, 7, 7, True)])
    once = upsert.upsert(target, updates)
    twice = upsert.upsert(once, updates)
    keyed = F.col("id").isNotNull()
    assert _rows(once.where(keyed)) == _rows(twice.where(keyed)) == [("a", 3000, 2, False)]
    assert _rows(once.where(~keyed)) == [(None, 5, 5, False), (None, 7, 7, True)]
    assert twice.where(~keyed).count() == 3


def test_upsert_refuses_repeated_keys_without_order(spark):
    target = _table(spark, [])
    updates = _table(spark, [("a", 0, 1, False), ("a", 10, 2, False)])
    with pytest.raises(upsert.RepeatedKeyError):
        upsert.upsert(target, updates)
    patches = spark.createDataFrame(
        [(1, "a", 0, 1, False), (2, "a", 10, 2, False), (2, "a", 10, 2, False), (3, None, 1, 1, True)],
        schemas.SESSION_PATCHES,
    )
    got = _rows(upsert.upsert(target, patches, order="seq"))
    assert got == [(None, 1, 1, True), ("a", 10, 2, False)]
    report = upsert.repeated_keys(patches).collect()
    assert [(r.id, r.patches, r.firstSeq, r.lastSeq) for r in report] == [("a", 2, 1, 2)]


def test_counts_above_int_range_fail(spark):
    from idlewatch.functions import checked_int

    df = spark.createDataFrame([(3_000_000_000,)], "n bigint")
    with pytest.raises(Exception):
        df.select(checked_int("n")).collect()
    assert df.select(checked_int(F.lit(5))).first()[0] == 5


def test_merge_latest_applies_the_log_in_order(spark):
    target = _table(spark, [("a", 0, 1, False), ("b", 0, 1, False), (None, 9, 9, True)])
    log = spark.createDataFrame(
        [
            (5, "a", 3000, 2, False),
            (7, "a", 3000, 2, True),
            (7, "a", 3000, 2, True),
            (6, "c", 0, 1, False),
            (8, None, 1, 1, False),
        ],
        schemas.SESSION_LOG,
    )
    got = _rows(upsert.merge_latest(target, log))
    expected = _rows(upsert.upsert(target, upsert.latest_per_key(log.where("id is not null"))))
    expected = sorted(expected + [(None, 1, 1, False)], key=lambda r: tuple(str(v) for v in r))
    assert got == expected
    assert ("a", 3000, 2, True) in got and ("b", 0, 1, False) in got


def test_valid_lines_and_quarantine_hold_every_row_once(spark):
    import tempfile

    from idlewatch.plans import words
    from idlewatch.runtime import table_path
    from idlewatch.sources.tables import read_table
    from tests.conftest import data_dir

    folder = data_dir("odd")
    quarantine = tempfile.mkdtemp(prefix="idlewatch-quarantine-") + "/rows"
    valid = words.read_line_feed(spark, folder, quarantine=quarantine)
    bad = spark.read.schema(schemas.LINE_FEED).parquet(quarantine)
    raw = read_table(spark, table_path(folder, "line_feed"), schemas.LINE_FEED)
    assert bad.where(F.col("value").isNotNull() & F.col("timestamp").isNotNull()).count() == 0
    together = valid.withColumnRenamed("line", "value").select(*raw.columns).unionByName(bad)
    assert together.exceptAll(raw).count() == 0
    assert raw.exceptAll(together).count() == 0


def test_document_word_sessions_shuffle_words_once(spark, tmp_path, monkeypatch):
    from idlewatch.plans import documents

    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(["a b a", "b\n c", "a"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    plans = []
    monkeypatch.setattr(documents, "write_table", lambda spark, df, name: plans.append(df) or df)
    table = documents.document_word_sessions(spark, str(tmp_path))
    assert plans[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in table.collect()) == [("", 0, 1, False), ("a", 2000, 3, False), ("b", 1000, 2, False), ("c", 0, 1, False)]
