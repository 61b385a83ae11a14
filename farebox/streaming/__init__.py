"""Structured Streaming versions of the ride pipeline.

Inputs arrive as files in table folders. Every query keeps its progress and
state in a checkpoint folder, so a stopped query restarts where it left off,
and writes through sinks that make each micro-batch's output exactly once.
Records are never dropped for being late: de-duplication keeps its state without
a watermark, and the ride join saves every distinct record in a Parquet table.
"""
