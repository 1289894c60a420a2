"""Batch jobs. Each takes DataFrames as input, writes to a ``Store`` and is safe to interrupt and rerun at any point."""
