"""Structured Streaming jobs over landed tables.

Every job reads its source folder as a file stream, keeps its progress and
state under a checkpoint folder in the shared folder, and writes either with
Spark's exactly-once file sink or through an idempotent per-batch changelog,
so a stop and restart neither loses nor repeats output.
"""
