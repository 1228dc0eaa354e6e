"""Structured Streaming jobs: the continuously running half of the pipeline.

Every job reads frames from a folder as a stream (from the earliest file),
keeps its progress and state in a checkpoint folder, and writes with an
exactly-once sink: the file sink for append-only tables, and replay-safe
batch folders (:class:`canopy.sources.upsert.UpsertTable`) for tables whose
rows are revised in place.  Stopping and restarting a job from its
checkpoint neither loses nor doubles output.
"""
