"""Structured Streaming versions of the indexing and request-log jobs.

Every job reads its table as a file stream with a fixed schema, keeps its
progress in a checkpoint folder, and writes each micro-batch's output under
the batch id with an overwrite of that batch's own folder, so a batch that is
run again after a failure replaces its own output instead of adding to it.
"""
