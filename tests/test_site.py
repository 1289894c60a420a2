"""Test what readers see at fixed output paths, including after file errors, directory errors and interruptions."""

import errno
import json
import zlib
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyarrow.fs import LocalFileSystem
from motecast.sinks.whole_files import AtomicFileWriter, DestinationError
from tests.builders import to_history_lines, make_daily_rows, write_input_tables


class FlakyFileSystem:
    """A local filesystem wrapper in which the `step` operation fails once per given errno before succeeding."""

    def __init__(self, step: str, *error_codes: int):
        self.step, self.numbers = step, list(error_codes)

    def __getattr__(self, step: str):
        if step == self.step and self.numbers:
            raise OSError(self.numbers.pop(0), "made-up failure")
        return getattr(LocalFileSystem(), step)


def write_small_fleet(
    folder: Path, ids_with_history: list[str], ids_without_history: list[str] = ()
) -> str:
    days = [
        line
        for device in ids_with_history
        for line in to_history_lines(make_daily_rows(device, pm25=[8.0]))
    ]
    devices = [
        {"device_id": device} for device in (*ids_with_history, *ids_without_history)
    ]
    return str(write_input_tables(folder, devices=devices, daily_history=days))


@pytest.mark.parametrize("step", ["create_dir", "open_output_stream", "move"])
def test_transient_failure_is_retried(tmp_path, step):
    writer = AtomicFileWriter(
        FlakyFileSystem(step, errno.ETIMEDOUT, errno.EIO), str(tmp_path), pauses=[0, 0]
    )
    assert writer.put("a/b", "é") is None and writer.get("a/b") == "é"
    assert [path.name for path in tmp_path.iterdir()] == ["a"]


@pytest.mark.parametrize(
    ("step", "numbers"),
    [
        ("open_output_stream", [errno.EACCES] * 9),
        ("move", [errno.EBUSY] * 9),
        ("move", [errno.ENOSPC] * 2),
    ],
)
def test_unwritable_directory_raises_destination_error(tmp_path, step, numbers):
    with pytest.raises(DestinationError, match="made-up failure"):
        AtomicFileWriter(
            FlakyFileSystem(step, *numbers), str(tmp_path), pauses=[0]
        ).put("a", "")


def test_invalid_path_fails_fast_and_leaves_no_temp_file(tmp_path):
    (tmp_path / "file").touch()
    (tmp_path / "folder").mkdir()
    writer = AtomicFileWriter(LocalFileSystem(), str(tmp_path), pauses=[3600])
    assert all(
        writer.put(path, "text")
        for path in ("long" * 100, "long" * 100 + "/a", "file/a", "folder")
    )
    assert AtomicFileWriter(
        FlakyFileSystem("move", *[errno.EBUSY] * 2), str(tmp_path), pauses=[0]
    ).put("locked", "text")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["file", "folder"]


def test_bulk_writes_use_private_staging_directory(tmp_path):
    fs = Mock(wraps=LocalFileSystem())
    paths = ["a.csv", "a/latest.csv", "b.csv", "c.csv"]
    writer = AtomicFileWriter(fs, str(tmp_path))
    with writer.own_drafts():
        assert not any(writer.put(path, path) for path in paths)
    (staging_dir,) = {
        Path(call.args[0]).parent for call in fs.open_output_stream.call_args_list
    }
    assert staging_dir.parent == tmp_path and staging_dir.name.startswith(".")
    assert [Path(call.args[0]) for call in fs.create_dir.call_args_list] == [
        staging_dir,
        tmp_path / "a",
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "a",
        "a.csv",
        "b.csv",
        "c.csv",
    ]
    assert list(map(writer.get, paths)) == paths
