"""Incremental ingest and upserts with Structured Streaming.

Every stream here runs as ``trigger(availableNow=True)``: it processes what
is new, then stops, and keeps its progress in a checkpoint so the next run
starts where the last one ended. Micro-batches are written with
``foreachBatch`` into a per-batch folder (``batch=<id>``) with overwrite, so
a batch replayed after a failure replaces its own earlier output instead of
duplicating it: together with the checkpoint this gives exactly-once tables.
"""
