"""Streaming sink table stored as plain Parquet under ``<partition>=<value>/batches=<first>-<last>``.

Each micro-batch writes only its changed rows, to a separate folder. For each key, the rows with
the highest ``batch`` are current. To keep reads cheap, a batch periodically *compacts* the newest
folders into its own, whose name then starts with the first batch id that it covers.

A batch reads only the folders of earlier batches, so replaying it after a failure is idempotent.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motecast import filesystem
from motecast.functions.literals import build_lookup_expr, text_literal
from motecast.operators.frames import with_columns
from motecast.session import MAX_LOOKUP_KEYS
from motecast.sinks.table import get_latest_versions, apply_upserts
from motecast.sources.tables import create_empty_df

# A folder is compacted once the newer folders total this many times its size. This keeps both
# write amplification and the number of live folders logarithmic in the partition size.
COMPACTION_RATIO = 3

# Parquet skips pages using device_id min/max statistics, so a device lookup reads this many rows per folder.
PAGE_ROWS = 256

_FOLDER_NAME_PATTERN = re.compile(r"batches=(-?\d+)-(-?\d+)")


class BatchFolder(NamedTuple):
    """A folder holding the changes to one partition from batches ``first`` through ``last``."""

    first: int
    last: int
    path: str


class BatchFolderTable:
    """A table with a ``device_id`` column. Use ``upsert`` if it has a ``key``, and ``append`` otherwise.

    Partitions are identified by their value as a string. An unpartitioned table has a single partition, "".
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, batch bigint"
        self.key = list(key)
        self.partition_by = [partition] if partition else []
        self._partition_name = f"CAST({partition} AS STRING)" if partition else "''"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch folder to each partition in ``df``, overwriting any output from a failed attempt."""
        self._write(with_columns(df, batch=f"{batch_id}L"), batch_id, {})

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[str]:
        """Upsert ``df`` by key and return the affected partitions. ``df`` should be cached.

        If given, ``combine`` is applied to the union of ``df`` and the matching existing rows, and its result is stored.
        """
        affected_partitions = self._touched_by(df)
        to_compact = {
            value: self._outgrown(self.live_folders(value, batch_id))
            for value in affected_partitions
        }
        for value in self.finished_by(affected_partitions, batch_id):
            if (
                len(live_folders := self.live_folders(value, batch_id)) > 1
                or value in affected_partitions
            ):
                to_compact[value] = live_folders
        updates_df = df
        if combine:
            updates_df = combine(
                self._matching(df, affected_partitions, batch_id)
                .select(*df.columns)
                .union(df)
            )
        unchanged_df = self._current(to_compact.values()).join(
            df, self.key, "left_anti"
        )
        self._write(
            unchanged_df.unionByName(
                with_columns(updates_df, batch=f"{batch_id}L").select(
                    *unchanged_df.columns
                )
            ),
            batch_id,
            to_compact,
        )
        return affected_partitions

    def finished_by(
        self, affected_partitions: Sequence[str], batch_id: int
    ) -> list[str]:
        """Return the partitions to compact fully because few further updates are expected. Empty unless overridden."""
        return []

    def partitions(self) -> list[str]:
        """Return all partition values, sorted."""
        if not self.partition_by:
            return [""]
        name_parts = (
            name.partition("=") for name in filesystem.list_names(self.spark, self.path)
        )
        return [value for column, _, value in name_parts if column in self.partition_by]

    def live_folders(
        self, partition_value: str, before: float = inf
    ) -> list[BatchFolder]:
        """Return a partition's live folders, oldest first, optionally as they were ``before`` a batch."""
        folders = []
        for folder in sorted(
            self._folders(partition_value),
            key=lambda folder: (-folder.last, folder.first),
        ):
            if folder.last < before:
                folders.append(folder)
                before = folder.first
        return folders[::-1]

    def last_batch(self, partitions: Iterable[str] | None = None) -> int:
        """Return the last batch id written to the given partitions (default: all), or -1 if there is none."""
        return max(
            (
                folder.last
                for value in self._or_all(partitions)
                for folder in self._folders(value)
            ),
            default=-1,
        )

    def latest(
        self, partitions: Iterable[str] | None = None, before: float = inf
    ) -> DataFrame:
        """Return a snapshot of the given partitions (default: all), optionally as they were ``before`` a batch."""
        return self._current(
            self.live_folders(value, before) for value in self._or_all(partitions)
        ).drop("batch")

    def changes(self, partitions: Iterable[str], after: int) -> DataFrame:
        """Return the current rows in the given partitions that were written ``after`` a batch."""
        newer_folders = (
            [folder for folder in self.live_folders(value) if folder.last > after]
            for value in partitions
        )
        return self._current(newer_folders).where(f"batch > {after}").drop("batch")

    def matching(self, keys_df: DataFrame, before: float = inf) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``, optionally as they were ``before`` a batch."""
        return self._matching(keys_df, self._touched_by(keys_df), before)

    def superseded(self) -> list[str]:
        """Return the folder paths that no read or replay needs, which the storage retention policy can expire."""
        last_batch_id = self.last_batch()
        obsolete_paths = []
        for value in self.partitions():
            required_folders = self.live_folders(value) + self.live_folders(
                value, last_batch_id
            )
            obsolete_paths += [
                folder.path
                for folder in self._folders(value)
                if folder not in required_folders
            ]
        return obsolete_paths

    def _touched_by(self, df: DataFrame) -> list[str]:
        return sorted(
            value
            for (value,) in df.selectExpr(self._partition_name).distinct().collect()
        )

    def _or_all(self, partitions: Iterable[str] | None) -> Iterable[str]:
        return self.partitions() if partitions is None else partitions

    def _folders(self, partition_value: str) -> list[BatchFolder]:
        partition_path = "/".join(
            [
                self.path,
                *(f"{column}={partition_value}" for column in self.partition_by),
            ]
        )
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                filesystem.list_names(self.spark, partition_path),
            ),
        )
        return sorted(
            BatchFolder(int(match[1]), int(match[2]), f"{partition_path}/{match[0]}")
            for match in matches
        )

    def _outgrown(self, folders: list[BatchFolder]) -> list[BatchFolder]:
        """Return the folders to compact: the oldest one that meets ``COMPACTION_RATIO`` and all newer ones."""
        sizes = [filesystem.size(self.spark, folder.path) for folder in folders]
        return next(
            (
                folders[i:]
                for i, size in enumerate(sizes)
                if COMPACTION_RATIO * size <= sum(sizes[i + 1 :])
            ),
            [],
        )

    def _matching(
        self, keys_df: DataFrame, partitions: Sequence[str], before: float
    ) -> DataFrame:
        folders = [
            folder
            for value in partitions
            for folder in self.live_folders(value, before)
        ]
        versions_df = self._scan(folders)
        if (
            folders
            and len(
                device_rows := keys_df.select("device_id").take(MAX_LOOKUP_KEYS + 1)
            )
            <= MAX_LOOKUP_KEYS
        ):
            versions_df = versions_df.where(
                f"device_id IN ({', '.join(text_literal(device_id) for (device_id,) in device_rows)})"
            )
        return get_latest_versions(
            versions_df.join(keys_df, self.key, "left_semi"), self.key, "batch"
        ).drop("batch")

    def _current(self, folders_by_partition: Iterable[list[BatchFolder]]) -> DataFrame:
        """Return the current rows of each partition. Only keyed partitions with multiple folders need merge-on-read."""
        scan_only_folders = []
        base_folders = []
        delta_folders = []
        for folders in folders_by_partition:
            if len(folders) > 1 and self.key:
                base_folders += folders[:1]
                delta_folders += folders[1:]
            else:
                scan_only_folders += folders
        if not delta_folders:
            return self._scan(scan_only_folders)
        return self._scan(scan_only_folders).unionByName(
            apply_upserts(
                self._scan(base_folders), self._scan(delta_folders), self.key, "batch"
            )
        )

    def _scan(self, folders: Sequence[BatchFolder]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, batches string").option(
            "basePath", self.path
        )
        return reader.parquet(*[folder.path for folder in folders]).selectExpr(
            *StructType.fromDDL(self.schema).names
        )

    def _write(
        self, df: DataFrame, batch_id: int, to_compact: dict[str, list[BatchFolder]]
    ) -> None:
        default_range = f"'{batch_id}-{batch_id}'"
        compacted_ranges = {
            value: f"'{folders[0].first}-{batch_id}'"
            for value, folders in to_compact.items()
            if folders
        }
        range_expr = (
            build_lookup_expr(self._partition_name, compacted_ranges, default_range)
            if compacted_ranges
            else default_range
        )
        output_df = with_columns(
            df.to(StructType.fromDDL(self.schema)), batches=range_expr
        )
        partition_cols = [*self.partition_by, "batches"]
        sorted_df = output_df.repartitionByRange(
            *self.partition_by, "device_id"
        ).sortWithinPartitions(*partition_cols, "device_id")
        options = {
            "partitionOverwriteMode": "dynamic",
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        sorted_df.write.options(**options).parquet(
            self.path, mode="overwrite", partitionBy=partition_cols
        )
