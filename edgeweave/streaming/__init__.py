"""Structured Streaming versions of the counting jobs.

Streams read the edge table (a folder of Parquet files, or a single file)
as files land.  Aggregations keep their running state in Spark's state
store; every micro-batch's updated rows go through ``foreachBatch`` into a
keyed sink folder, one sub-folder per batch id, written with overwrite so a
replayed batch after a restart replaces its own output instead of adding
to it.  The checkpoint folder records stream progress, so a restart resumes
exactly after the last committed batch.  The current table of a keyed sink
is the latest row per key (``read_keyed``).
"""
