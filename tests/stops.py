"""Fault injection helpers that simulate a cluster failure in the middle of a write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from motecast import filesystem


@contextmanager
def stopped_while_writing(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a crash just before or after files written to ``table`` are committed, and expect the block to raise."""
    touch = filesystem.touch

    def fail_for_table(spark, path: str) -> None:
        is_target_commit = f"/{table}/commit=" in path
        if after_commit or not is_target_commit:
            touch(spark, path)
        if is_target_commit:
            raise OSError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(filesystem, "touch", fail_for_table)
        yield


def crash_after_each_write(run_stream: Callable[[], object]) -> int:
    """Crash a stream after its first write, restart and crash it after its second, and so on until it completes.

    Both Parquet writes and commit markers count as writes. Returns the number of crashes.
    """
    for n_crashes in count():
        write_counter = count()

        def inject_crash(write):
            def write_then_crash(*args, **kwargs):
                write(*args, **kwargs)
                if next(write_counter) == n_crashes:
                    raise OSError("made-up stop")

            return write_then_crash

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                DataFrameWriter, "parquet", inject_crash(DataFrameWriter.parquet)
            )
            patch.setattr(filesystem, "touch", inject_crash(filesystem.touch))
            try:
                run_stream()
                return n_crashes
            except (StreamingQueryException, OSError) as error:
                assert "made-up stop" in str(error)
