"""Structured Streaming versions of the incremental jobs.

Append-only streams (daily source counts, quarantined log rows) write to
exactly-once Parquet file sinks.  Keyed streams (history, endpoint status)
use ``foreachBatch`` upserts: each batch keeps its best row per key, drops
keys already stored better, and lands once as its own folder, so a restart
resumes without duplicates and nothing is deleted.  The ``read_*``
functions present each sink as the current table (best row per key).  A
sink belongs to one checkpoint folder.
"""
