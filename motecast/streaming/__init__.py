"""Structured Streaming versions of the batch jobs.

Each job is a class with ``start``, which takes a streaming DataFrame, and ``result``, which reads the
job's output so far. Checkpoints are stored alongside the tables in the job's ``Store``, and every
write is idempotent, so a restart neither loses nor double-counts readings.

Spark's state store evicts per-day state only with a watermark, which would also drop readings that
arrive days late. It therefore holds only per-device state. Per-day state lives in the job's own
table, where each micro-batch looks up the rows for its devices, however old the day is.
"""
