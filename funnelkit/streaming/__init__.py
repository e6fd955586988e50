"""Incremental jobs on Structured Streaming.

Each job reads an export folder as a file stream, applies the batch cleaning
rules row by row, keeps what must be remembered across micro-batches in Spark's
state store (checkpointed with the query), and writes through an exactly-once
sink, so a stopped job restarted on the same checkpoint neither loses nor
repeats rows.
"""
