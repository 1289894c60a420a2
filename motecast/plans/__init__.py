"""Entry points for every report and job, each a function of a Spark session and a data directory.

A plan wires input tables to operators or to a job and returns the result. ``run_time`` is the
logical timestamp of the run. Plans that write take ``output``, the directory where their state
persists between runs; without it they write to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with reference queries in plain SQL for DuckDB.
The tests compare the results of the two.
"""
