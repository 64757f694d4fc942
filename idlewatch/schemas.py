"""Fixed schemas. Nothing is inferred from data.

Column names follow the session-update record of the streaming job
(``id, durationMs, numEvents, expired``); always bind columns by name.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw timestamped lines as a line source delivers them.
LINE_FEED = StructType(
    [
        StructField("line_id", LongType()),
        StructField("feed", StringType()),
        StructField("value", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Keyed events with event time and arrival time.
KEY_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("sessionId", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("arrival", TimestampType()),
    ]
)

# One event per word: the key and the line's timestamp.
WORD_EVENTS = StructType(
    [
        StructField("line_id", LongType()),
        StructField("position", IntegerType()),
        StructField("sessionId", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

# The session table: one row per key.
SESSION_TABLE = StructType(
    [
        StructField("id", StringType()),
        StructField("durationMs", LongType()),
        StructField("numEvents", IntegerType()),
        StructField("expired", BooleanType()),
    ]
)

# The change log: the session updates of every micro-batch.
SESSION_LOG = StructType([StructField("batchId", LongType())] + SESSION_TABLE.fields)

# What the streaming sessionizer emits: an update, whether it opens a session, and whether
# it is the key's latest so far.
SESSION_UPDATES = StructType(SESSION_LOG.fields + [StructField(c, BooleanType()) for c in ("opened", "latest")])

# Keyed corrections to the session table, ordered by ``seq``.
SESSION_PATCHES = StructType([StructField("seq", LongType())] + SESSION_TABLE.fields)

# What the stateful sessionizer knows of a key's open session.
SESSION_STATE = StructType(
    [
        StructField("numEvents", LongType()),
        StructField("startMs", LongType()),
        StructField("endMs", LongType()),
        StructField("lastBatch", LongType()),
    ]
)

# Sessions still open, with what is needed to continue them.
OPEN_SESSIONS = StructType([StructField("id", StringType())] + SESSION_STATE.fields)

# State of the stateful sessionizer: the open sessions of a group of keys, an array per field.
KEY_GROUP_STATE = StructType(
    [StructField(f.name, ArrayType(f.dataType)) for f in OPEN_SESSIONS] + [StructField("dueMs", ArrayType(LongType()))]
)

# What a micro-batch did to the sessions of a batch.
ACTIVITY = StructType([StructField(c, LongType()) for c in ("batchId", "opened", "extended", "expired")])

TABLE_COLUMNS = [f.name for f in SESSION_TABLE.fields]
LOG_COLUMNS = [f.name for f in SESSION_LOG.fields]
