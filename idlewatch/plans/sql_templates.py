"""DuckDB SQL templates that state what the jobs return, for cross-checks.

Each job module builds top-level ``*_SQL`` constants from these pieces. The
SQL runs over views named after the input tables. It is written for clarity,
not speed: per-key windows over raw rows, exactly as the rules read.
"""

from __future__ import annotations

# Epoch milliseconds, truncated, of a DuckDB timestamp column.
_MS = '(epoch_us("{c}") // 1000)'

# The word rule: split at single spaces, drop trailing empty words.
_WORDS = (
    "CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({c}, ' '), ' ') END"
)


def ms(col: str) -> str:
    return _MS.format(c=col)


def words(col: str) -> str:
    return _WORDS.format(c=col)


# Keyed events with arrival as a 10 s batch clock: e(id, ms, b).
KEYED_CLOCKED = (
    f'SELECT sessionId AS id, {ms("timestamp")} AS ms, {ms("arrival")} // 10000 AS b '
    'FROM key_events WHERE sessionId IS NOT NULL AND "timestamp" IS NOT NULL '
    "AND arrival IS NOT NULL"
)

# The same, each event once, by its first delivery: e(id, ms, b).
KEYED_UNIQUE = (
    f"{KEYED_CLOCKED} QUALIFY row_number() OVER "
    '(PARTITION BY event_id ORDER BY arrival, "timestamp", sessionId) = 1'
)

# Keyed events by event time only: e(id, ms).
KEYED = (
    f'SELECT sessionId AS id, {ms("timestamp")} AS ms FROM key_events '
    'WHERE sessionId IS NOT NULL AND "timestamp" IS NOT NULL'
)

# Shared events, hourly batches: e(id, ms, b).
VISITS = (
    f"SELECT CAST(user_id AS VARCHAR) AS id, {ms('ts')} AS ms, {ms('ts')} // 3600000 AS b "
    "FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL"
)

# Word occurrences of the line feed, 10 s batches: e(id, ms, b).
WORDS = (
    "SELECT w AS id, ms, ms // 10000 AS b FROM ("
    f"SELECT unnest({words('value')}) AS w, {ms('timestamp')} AS ms FROM line_feed "
    'WHERE value IS NOT NULL AND "timestamp" IS NOT NULL)'
)

# Word occurrences of the shared documents: e(doc_id, line, position, id, ms).
DOCUMENT_WORDS = (
    "WITH l AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS piece, "
    "generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line, "
    "1704067200000 + doc_id * 1000 AS ms FROM documents WHERE text IS NOT NULL) "
    f"SELECT doc_id, CAST(line AS INTEGER) AS line, unnest({words('piece')}) AS id, "
    f"CAST(generate_subscripts({words('piece')}, 1) - 1 AS INTEGER) AS position, ms FROM l"
)


def summary_sql(events: str) -> str:
    """Per key: id, numEvents, startMs, endMs, durationMs."""
    return (
        f"WITH e AS ({events}) SELECT id, CAST(count(*) AS INTEGER) AS numEvents, "
        "min(ms) AS startMs, max(ms) AS endMs, max(ms) - min(ms) AS durationMs "
        "FROM e GROUP BY id"
    )


def gap_sql(events: str, gap_ms: int) -> str:
    """Gap sessions: id, startMs, durationMs, numEvents."""
    return f"""
WITH e AS ({events}),
g AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY id ORDER BY ms) <= {gap_ms}
                     THEN 0 ELSE 1 END AS brk FROM e),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ms
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM g)
SELECT id, min(ms) AS startMs, max(ms) - min(ms) AS durationMs,
       CAST(count(*) AS INTEGER) AS numEvents
FROM s GROUP BY id, seq
"""


def _timeout_ctes(events: str, k: int) -> str:
    return f"""
WITH e AS ({events}),
s0 AS (SELECT id, b AS batchId, count(*) AS n, min(ms) AS lo, max(ms) AS hi FROM e GROUP BY id, b),
mx AS (SELECT max(batchId) AS last FROM s0),
g AS (SELECT *, CASE WHEN batchId - lag(batchId) OVER (PARTITION BY id ORDER BY batchId) <= {k}
                     THEN 0 ELSE 1 END AS brk FROM s0),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY batchId
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM g),
live AS (SELECT id, seq, batchId, max(hi) OVER w - first_value(lo) OVER w AS durationMs,
                CAST(sum(n) OVER w AS INTEGER) AS numEvents
         FROM s WINDOW w AS (PARTITION BY id, seq ORDER BY batchId
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
sess AS (SELECT id, seq, min(batchId) AS openBatch, max(batchId) AS lastBatch,
                arg_min(lo, batchId) AS startMs, max(hi) - arg_min(lo, batchId) AS durationMs,
                CAST(sum(n) AS INTEGER) AS numEvents,
                CASE WHEN max(batchId) + {k} <= (SELECT last FROM mx)
                     THEN max(batchId) + {k} END AS expiryBatch
         FROM s GROUP BY id, seq)
"""


def changelog_sql(events: str, k: int) -> str:
    """Sessionizer updates: batchId, id, durationMs, numEvents, expired."""
    return _timeout_ctes(events, k) + """
SELECT batchId, id, durationMs, numEvents, false AS expired FROM live
UNION ALL
SELECT expiryBatch, id, durationMs, numEvents, true FROM sess WHERE expiryBatch IS NOT NULL
"""


def history_sql(events: str, k: int) -> str:
    """Sessions: id, openBatch, lastBatch, expiryBatch, startMs, durationMs, numEvents."""
    return _timeout_ctes(events, k) + """
SELECT id, openBatch, lastBatch, expiryBatch, startMs, durationMs, numEvents FROM sess
"""


def table_sql(events: str, k: int) -> str:
    """Session table: id, durationMs, numEvents, expired (the key's last session)."""
    return _timeout_ctes(events, k) + """
SELECT id, durationMs, numEvents, expiryBatch IS NOT NULL AS expired
FROM sess QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""


def stats_sql(events: str, k: int) -> str:
    """Per key: id, sessions, closedSessions, numEvents, maxDurationMs."""
    return _timeout_ctes(events, k) + """
SELECT id, count(*) AS sessions, count(expiryBatch) AS closedSessions,
       CAST(sum(numEvents) AS BIGINT) AS numEvents, max(durationMs) AS maxDurationMs
FROM sess GROUP BY id
"""


def activity_sql(events: str, k: int) -> str:
    """Per batch: batchId, opened, extended, expired, open."""
    return _timeout_ctes(events, k) + """,
marks AS (
  SELECT batchId, CASE WHEN batchId = openBatch THEN 1 ELSE 0 END AS opened,
         CASE WHEN batchId = openBatch THEN 0 ELSE 1 END AS extended, 0 AS expired
  FROM s JOIN (SELECT id, seq, openBatch FROM sess) USING (id, seq)
  UNION ALL
  SELECT expiryBatch, 0, 0, 1 FROM sess WHERE expiryBatch IS NOT NULL),
per AS (SELECT batchId, CAST(sum(opened) AS BIGINT) AS opened,
               CAST(sum(extended) AS BIGINT) AS extended, CAST(sum(expired) AS BIGINT) AS expired
        FROM marks GROUP BY batchId)
SELECT batchId, opened, extended, expired,
       CAST(sum(opened - expired) OVER (ORDER BY batchId) AS BIGINT) AS open
FROM per
"""


def lateness_sql(events: str, k: int) -> str:
    """Per session: id, openBatch, startMs, earliestMs, latenessMs, lateBatches."""
    return _timeout_ctes(events, k) + """,
sl AS (SELECT s.id, s.lo, sess.openBatch, sess.startMs FROM s JOIN sess USING (id, seq))
SELECT id, openBatch, startMs, min(lo) AS earliestMs, startMs - min(lo) AS latenessMs,
       count(*) FILTER (WHERE lo < startMs) AS lateBatches
FROM sl GROUP BY id, openBatch, startMs
"""


def label_sql(events: str, k: int) -> str:
    """Keyed events with the first batch of the session that counted them."""
    return _timeout_ctes(events, k) + f"""
SELECT event_id, sessionId, "timestamp", arrival, openBatch
FROM key_events LEFT JOIN (SELECT id, batchId, openBatch FROM s JOIN sess USING (id, seq)) AS labels
  ON id = sessionId AND batchId = {ms("arrival")} // 10000 AND "timestamp" IS NOT NULL
"""
