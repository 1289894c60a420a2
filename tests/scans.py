"""Test helpers for checking which files and rows a query scans."""

from pathlib import Path

from pyspark.sql import DataFrame


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Run a query and sum a metric over its file scans. The session must have adaptive query execution disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.metrics().contains("numFiles")
    ]
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def corrupt_files(*files: Path) -> None:
    """Deliberately corrupt Parquet files so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_bytes(b"made-up damage")
