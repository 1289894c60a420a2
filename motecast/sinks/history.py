"""The cumulative daily history table, shared by multiple jobs."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from motecast import schemas
from motecast.functions.literals import date_literal, text_literal
from motecast.operators.frames import aggregate, with_columns
from motecast.session import cached, get_shuffle_partitions
from motecast.sinks.table import CommitLogTable

# Allowed bucket counts for a commit, and the target maximum rows per bucket within a month.
BUCKET_COUNTS = tuple(2**power for power in range(2, 21))
ROWS_PER_BUCKET = 250_000


def _build_bucket_expr(device_id: str, num_buckets: int) -> str:
    """Build the SQL for a device's bucket ID. IDs start at ``num_buckets``, so different counts never overlap."""
    return f"{num_buckets} + pmod(hash({device_id}), {num_buckets})"


class HistoryTable:
    """Daily history with one row per device and day, labeled with the job that wrote it.

    The table is partitioned by month, so a daily run reads one or two months, and then by a hash
    bucket of the device ID. Each commit uses enough buckets to keep them under ``bucket_rows``.
    A device lookup therefore opens one small file per month and commit, regardless of fleet size.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket_rows: int = ROWS_PER_BUCKET
    ):
        schema = f"{schemas.DAILY_SCHEMA}, writer string, month date, bucket int"
        partition_cols = ["month", "bucket"]
        key_cols = ["month", "device_id", "day"]
        self.table = CommitLogTable(
            spark, path, schema, key=key_cols, partition_by=partition_cols
        )
        self.bucket_rows = bucket_rows

    def exists(self) -> bool:
        """Return whether any job has written to the table."""
        return self.table.exists()

    def read(
        self, since: date | None = None, device_id: str | None = None
    ) -> DataFrame:
        """Return a snapshot unaffected by later writes, optionally filtered by start date or device."""
        return self.with_writers(since, device_id).drop("writer")

    def with_writers(
        self, since: date | None = None, device_id: str | None = None
    ) -> DataFrame:
        """Return the same rows as ``read``, including the ``writer`` column."""
        predicates = ["true"]
        first_month = since and since.replace(day=1)
        if since:
            predicates += (
                f"month >= {date_literal(first_month)}",
                f"day >= {date_literal(since)}",
            )
        if device_id is not None:
            bucket_exprs = ", ".join(
                _build_bucket_expr(text_literal(device_id), n) for n in BUCKET_COUNTS
            )
            predicates += (
                f"bucket IN ({bucket_exprs})",
                f"device_id = {text_literal(device_id)}",
            )
        return self.table.read(first_month, " AND ".join(predicates)).drop(
            "month", "bucket"
        )

    def replace(self, daily_df: DataFrame, writer: str) -> None:
        """Overwrite the table with ``daily_df``."""
        self._write(self.table.replace, daily_df, text_literal(writer))

    def append(self, daily_df: DataFrame, writer: str, tag: str = "") -> DataFrame:
        """Append device-days, which must be new, and return the written rows. Idempotent per ``tag``."""
        return self._write(
            partial(self.table.append, tag=tag), daily_df, text_literal(writer)
        )

    def upsert(self, daily_df: DataFrame, writer: str) -> DataFrame:
        """Upsert rows by device and day, and return the written rows."""
        return self._write(self.table.upsert, daily_df, text_literal(writer))

    def compact(self) -> None:
        """Rewrite the table as a single commit."""
        self._write(self.table.replace, self.with_writers(), "writer")

    def _write(
        self,
        commit_fn: Callable[[DataFrame], DataFrame],
        daily_df: DataFrame,
        writer_expr: str,
    ) -> DataFrame:
        with cached(
            with_columns(daily_df, writer=writer_expr, month="trunc(day, 'month')")
        ) as df:
            (max_month_rows,) = (
                aggregate(df, ["month"], "count(*) AS n")
                .selectExpr("coalesce(max(n), 0)")
                .first()
            )
            num_buckets = next(
                (n for n in BUCKET_COUNTS if n * self.bucket_rows >= max_month_rows),
                BUCKET_COUNTS[-1],
            )
            bucketed_df = with_columns(
                df, bucket=_build_bucket_expr("device_id", num_buckets)
            )
            written_df = commit_fn(
                bucketed_df.repartition(
                    get_shuffle_partitions(self.table.spark), "month", "bucket"
                )
            )
        return written_df.drop("writer", "month", "bucket")
