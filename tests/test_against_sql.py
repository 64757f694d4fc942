"""Every job with a SQL statement of its result matches that statement in DuckDB.

The ``odd`` tables hold nulls, repeated rows and repeated keys; ``sf0.01`` is
a clean sample.
"""

from __future__ import annotations

import pytest

from idlewatch.plans import documents, keyed, logs, patches, visits, words
from tests.conftest import assert_same_rows, data_dir

CHECKS = [
    (keyed.key_summary, keyed.KEY_SUMMARY_SQL),
    (keyed.gap_sessions, keyed.GAP_SESSIONS_SQL),
    (keyed.batch_key_summary, keyed.BATCH_KEY_SUMMARY_SQL),
    (keyed.session_changelog, keyed.SESSION_CHANGELOG_SQL),
    (keyed.event_session_table, keyed.EVENT_SESSION_TABLE_SQL),
    (keyed.timeout_sessions, keyed.TIMEOUT_SESSIONS_SQL),
    (keyed.key_session_stats, keyed.KEY_SESSION_STATS_SQL),
    (keyed.event_session_activity, keyed.EVENT_SESSION_ACTIVITY_SQL),
    (keyed.session_lateness, keyed.SESSION_LATENESS_SQL),
    (keyed.label_session_events, keyed.LABEL_SESSION_EVENTS_SQL),
    (keyed.daily_changelog, keyed.SESSION_CHANGELOG_SQL),
    (logs.session_table_changes, logs.SESSION_TABLE_CHANGES_SQL),
    (patches.upsert_touched_parts, patches.UPSERT_PATCHES_SQL),
    (visits.visit_sessions, visits.VISIT_SESSIONS_SQL),
    (visits.visit_summary, visits.VISIT_SUMMARY_SQL),
    (visits.visit_changelog, visits.VISIT_CHANGELOG_SQL),
    (visits.visit_session_table, visits.VISIT_SESSION_TABLE_SQL),
    (visits.visit_activity, visits.VISIT_ACTIVITY_SQL),
    (words.read_line_feed, words.READ_LINE_FEED_SQL),
    (words.line_events, words.LINE_EVENTS_SQL),
    (words.word_totals, words.WORD_TOTALS_SQL),
    (words.word_gap_sessions, words.WORD_GAP_SESSIONS_SQL),
    (words.word_changelog_backfill, words.WORD_CHANGELOG_BACKFILL_SQL),
    (words.word_session_backfill, words.WORD_SESSION_BACKFILL_SQL),
    (words.word_session_activity, words.WORD_SESSION_ACTIVITY_SQL),
    (words.word_timeout_sessions, words.WORD_TIMEOUT_SESSIONS_SQL),
    (documents.document_word_events, documents.DOCUMENT_WORD_EVENTS_SQL),
    (documents.document_word_totals, documents.DOCUMENT_WORD_TOTALS_SQL),
    (documents.document_word_sessions, documents.DOCUMENT_WORD_SESSIONS_SQL),
    (logs.latest_per_key, logs.LATEST_PER_KEY_SQL),
    (logs.session_table_as_of, logs.SESSION_TABLE_AS_OF_SQL),
    (logs.dedup_session_log, logs.DEDUP_SESSION_LOG_SQL),
    (logs.closed_sessions, logs.CLOSED_SESSIONS_SQL),
    (logs.open_sessions, logs.OPEN_SESSIONS_SQL),
    (logs.session_activity, logs.SESSION_ACTIVITY_SQL),
    (logs.merge_log_into_snapshot, logs.MERGE_LOG_INTO_SNAPSHOT_SQL),
    (patches.upsert_patches, patches.UPSERT_PATCHES_SQL),
    (patches.upsert_into_empty, patches.UPSERT_INTO_EMPTY_SQL),
    (patches.repeated_patch_ids, patches.REPEATED_PATCH_IDS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[job.__name__ for job, _ in CHECKS])
def test_job_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)
