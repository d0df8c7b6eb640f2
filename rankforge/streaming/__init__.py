"""Structured Streaming jobs that keep crawl-derived tables current.

Each job reads crawl records as a stream (new Parquet files in a folder),
keeps its running state in Spark's state store under a checkpoint location,
and appends changed rows to a log that readers resolve to the newest row per key.
No watermark is set, so late records are never dropped: a record dated days
before its neighbours still counts in its own document, term or day.  A
restarted job resumes from the checkpoint without losing or double counting
records, and a replayed batch or a new checkpoint appends rows that change
nothing.
"""
