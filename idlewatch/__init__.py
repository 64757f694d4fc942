"""idlewatch: keyed sessionization and session-table upserts on Spark.

Timestamped text lines or keyed events become per-key sessions (event count,
first and last time). Sessions close after a period of inactivity, and every
change is upserted into a table that holds one row per key. The same results
are available as streaming jobs and as batch backfills over stored data.
"""

__version__ = "0.1.0"
