"""Atomic commit protocol for plain files.

Spark's overwrite mode deletes the old files before the new ones are complete, and its append mode
duplicates rows on a rerun. Instead, each write goes to a new numbered folder, which becomes visible
only once its commit marker exists. Nothing is renamed, modified or deleted, so this is also safe on
object stores and lets a job read a table while writing to it. Each folder supports one writer at a time.
"""

import re
from collections.abc import Callable, Container
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import SparkSession

from motecast import filesystem

WriteMode = Literal["replace", "append", "upsert"]

_COMMIT_MARKER = "_COMMITTED"
_TAG_PATTERN = re.compile(r"[\w.-]*", re.ASCII)
_COMMIT_NAME_PATTERN = re.compile(
    rf"commit=(\d+)-(replace|append|upsert)-?({_TAG_PATTERN.pattern})"
)


@dataclass(frozen=True)
class Commit:
    """The output folder and metadata of a single write."""

    path: str
    number: int
    mode: WriteMode
    tag: str

    @property
    def name(self) -> str:
        """The base name of the commit folder."""
        return self.path.rpartition("/")[2]


class CommitLog:
    """The ordered log of commits under a root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(
        self, mode: WriteMode, write_fn: Callable[[str], None], tag: str = ""
    ) -> Commit:
        """Call ``write_fn`` with a new folder path, then mark the folder as committed.

        ``tag`` is an idempotency key for the unit of work, such as a run or a micro-batch. If it is
        already committed, the write is skipped and the existing commit is returned.
        """
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-', not {tag!r}"
            )
        if tag and (existing_commit := self.find(tag)):
            return existing_commit
        number = max((attempt.number for attempt in self._attempts()), default=0) + 1
        name = (
            f"commit={number:09d}-{mode}-{tag}"
            if tag
            else f"commit={number:09d}-{mode}"
        )
        commit = Commit(f"{self.path}/{name}", number, mode, tag)
        write_fn(commit.path)
        filesystem.touch(self.spark, f"{commit.path}/{_COMMIT_MARKER}")
        return commit

    def find(self, tag: str) -> Commit | None:
        """Return the completed commit with the given tag, or None."""
        return next(
            (
                commit
                for commit in self._attempts()
                if commit.tag == tag and self._is_complete(commit)
            ),
            None,
        )

    def tags(self, prefix: str = "", suffix: str = "") -> list[str]:
        """Return the tags of completed commits, filtered by ``prefix`` and ``suffix``."""
        candidates = (
            commit
            for commit in self._attempts()
            if commit.tag.startswith(prefix) and commit.tag.endswith(suffix)
        )
        return [commit.tag for commit in candidates if self._is_complete(commit)]

    def complete(self, after: int = 0) -> list[Commit]:
        """Return the completed, unexpired commits with a number greater than ``after``, oldest first."""
        return [
            attempt
            for attempt in self._attempts()
            if attempt.number > after and self._is_complete(attempt)
        ]

    def exist(self) -> bool:
        """Return whether any completed commit exists."""
        return any(map(self._is_complete, reversed(self._attempts())))

    def live(self, without: Container[str] = ()) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first: the last ``replace`` commit and all later ones.

        Commits named in ``without`` are skipped and incur no additional file system calls.
        """
        live_commits = []
        candidates = [
            attempt for attempt in self._attempts() if attempt.name not in without
        ]
        for commit in filter(self._is_complete, reversed(candidates)):
            live_commits.append(commit)
            if commit.mode == "replace":
                break
        return live_commits[::-1]

    def newest(self) -> Commit:
        """Return the latest completed commit."""
        if not (live_commits := self.live()):
            raise FileNotFoundError(f"nothing has been committed under {self.path}")
        return live_commits[-1]

    def superseded(self) -> list[Commit]:
        """Return the commits superseded by a later ``replace``, which the storage retention policy can expire."""
        live_commits = self.live()
        return [
            attempt
            for attempt in self._attempts()
            if live_commits and attempt.number < live_commits[0].number
        ]

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch,
                filesystem.list_names(self.spark, self.path),
            ),
        )
        return [
            Commit(f"{self.path}/{match[0]}", int(match[1]), match[2], match[3])
            for match in matches
        ]

    def _is_complete(self, commit: Commit) -> bool:
        return filesystem.exists(self.spark, f"{commit.path}/{_COMMIT_MARKER}")
