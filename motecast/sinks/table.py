"""A Parquet table with atomic overwrite, append and upsert."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from motecast import filesystem
from motecast.sinks.commits import Commit, CommitLog, WriteMode
from motecast.sources.tables import create_empty_df


def get_latest_versions(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the rows with the highest ``version_col`` for each key, including ties."""
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY {version_col} DESC)"
    )
    return (
        df.selectExpr("*", f"{rank_expr} AS version_age")
        .where("version_age = 1")
        .drop("version_age")
    )


def apply_upserts(
    base_df: DataFrame, updates_df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Upsert the latest version of each key into ``base_df``, which isn't shuffled if ``updates_df`` is small."""
    unchanged_df = base_df.join(updates_df.select(*key), list(key), "left_anti")
    return get_latest_versions(updates_df, key, version_col).unionByName(unchanged_df)


class CommitLogTable:
    """A table that stores each write as one commit, so write cost scales with the change, not the table.

    Each write method returns the committed rows, read back from disk. A write whose ``tag`` is
    already committed is a no-op, so a restarted job skips the steps it has completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        """Upserts match on ``key``. Files are sorted by ``sort_by`` (default: ``key``) for row-group pruning."""
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.file_order = list(dict.fromkeys([*partition_by, *(sort_by or key)]))
        self.commits = CommitLog(spark, path)
        self._last_days = f"{path}/_last_days"

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.commits.exist()

    def read(self, since: date | None = None, key_filter: str = "true") -> DataFrame:
        """Return a snapshot unaffected by later writes, or an empty DataFrame if the table doesn't exist.

        If the first partition column is a date, ``since`` prunes earlier partitions without listing their
        files and skips earlier appends entirely, so read cost doesn't grow with the table's age.
        ``key_filter`` is pushed down to every commit's scan, and must keep or drop all rows of a key together.
        """
        commits = self.commits.live(without=self._ending_before(since) if since else ())
        first_upsert = next(
            (i for i in range(1, len(commits)) if commits[i].mode == "upsert"),
            len(commits),
        )
        df = self._scan(commits[:first_upsert], since).where(key_filter)
        if first_upsert < len(commits):
            df = apply_upserts(
                df,
                self._scan(commits[first_upsert:], since).where(key_filter),
                self.key,
                "commit",
            )
        return df.drop("commit")

    def has(self, tag: str) -> bool:
        """Return whether a write with ``tag`` has been committed."""
        return self.commits.find(tag) is not None

    def written(self, *tags: str) -> DataFrame:
        """Return the rows committed under ``tags``, ignoring uncommitted tags."""
        return self._scan(list(filter(None, map(self.commits.find, tags)))).drop(
            "commit"
        )

    def written_after(self, commit_number: int) -> tuple[DataFrame, int]:
        """Return the rows committed after ``commit_number``, and the commit number to resume from."""
        new_commits = self.commits.complete(after=commit_number)
        return self._scan(new_commits).drop("commit"), (
            new_commits[-1].number if new_commits else commit_number
        )

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._commit("replace", df, tag)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append ``df``. If the table has a key, the appended keys must be new."""
        return self._commit("append", df, tag)

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Upsert ``df``, replacing all existing rows with a matching key."""
        if not self.key:
            raise ValueError(f"{self.commits.path} has no key to upsert on")
        return self._commit("upsert", df, tag)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it doesn't exist."""
        if not self.exists():
            self.replace(df)

    def compact(self) -> None:
        """Rewrite the current rows as one commit so reads need no merge. Writes never compact automatically."""
        self.replace(self.read())

    def _commit(self, mode: WriteMode, df: DataFrame, tag: str) -> DataFrame:
        def write_parquet(path: str) -> None:
            typed_df = df.to(StructType.fromDDL(self.schema))
            sorted_df = (
                typed_df.sortWithinPartitions(*self.file_order)
                if self.file_order
                else typed_df
            )
            sorted_df.write.partitionBy(*self.partition_by).parquet(path)

        commit = self.commits.add(mode, write_parquet, tag)
        if commit.mode == "append" and self._is_dated():
            self._note_last_day(commit)
        return self._scan([commit]).drop("commit")

    def _is_dated(self) -> bool:
        return any(
            StructType.fromDDL(self.schema)[name].dataType == DateType()
            for name in self.partition_by[:1]
        )

    def _days_in(self, commit: Commit, since: date = date.min) -> list[str]:
        specs = (
            name.partition("=")
            for name in filesystem.list_names(self.spark, commit.path)
        )
        return [
            day
            for column, _, day in specs
            if column in self.partition_by and str(since) <= day <= str(date.max)
        ]

    def _note_last_day(self, commit: Commit) -> None:
        """Record an append's max date in a marker file name. If a crash prevents it, reads list the commit instead."""
        marker_path = f"{self._last_days}/{max(self._days_in(commit), default=date.min)}_{commit.name}"
        if not filesystem.exists(self.spark, marker_path):
            filesystem.touch(self.spark, marker_path)

    def _ending_before(self, since: date) -> set[str]:
        markers = (
            marker.partition("_")
            for marker in filesystem.list_names(self.spark, self._last_days)
        )
        return {commit_name for day, _, commit_name in markers if day < str(since)}

    def _scan(self, commits: Sequence[Commit], since: date | None = None) -> DataFrame:
        schema = f"{self.schema}, commit string"
        paths = [commit.path for commit in commits]
        if since:
            date_col = self.partition_by[0]
            paths = [
                f"{commit.path}/{date_col}={day}"
                for commit in commits
                for day in self._days_in(commit, since)
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.commits.path)
        return reader.parquet(*paths).selectExpr(*StructType.fromDDL(schema).names)
