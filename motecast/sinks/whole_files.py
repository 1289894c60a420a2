"""Write files with explicit names from inside a task, which Spark's built-in writers don't support."""

import errno
import sys
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Backoff before each retry of a failed file write.
RETRY_DELAYS_SECONDS = (0.2, 1.0, 3.0)

# Non-retryable errors specific to one path, such as an invalid name or a conflicting entry.
_PATH_ERRNOS = frozenset(
    getattr(errno, name)
    for name in "ENAMETOOLONG EINVAL EILSEQ EEXIST EISDIR ENOTDIR ENOTEMPTY EACCES EPERM".split()
)
# Errors that indicate a storage-wide failure, regardless of which operation raised them.
_STORAGE_ERRNOS = frozenset({errno.ENOSPC, errno.EDQUOT, errno.EROFS, errno.EIO})


class DestinationError(OSError):
    """Raised when no file can be written to the destination directory, regardless of its name."""


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Return a path's file system and the path within it. Hadoop paths are unescaped, but PyArrow expects URIs."""
    return FileSystem.from_uri(
        qualified_path
        if qualified_path.startswith("/")
        else quote(qualified_path, safe=":/@")
    )


def _make_temp_path(folder: str) -> str:
    return f"{folder}/.{uuid.uuid4().hex}.tmp"


@contextmanager
def replacing(system: FileSystem, path: str) -> Iterator[NativeFile]:
    """Write to a hidden temp file and rename it on success, so readers never see a partial file."""
    temp_path = _make_temp_path(path.rpartition("/")[0])
    with system.open_output_stream(temp_path, compression=None) as file:
        yield file
    system.move(temp_path, path)


class AtomicFileWriter:
    """Atomically writes small files under a root directory.

    Each file is written to a temp path under the root and then moved into place. If that keeps failing,
    the same text is written to a probe file to distinguish a per-file error from an unwritable destination.
    """

    def __init__(
        self,
        system: FileSystem,
        root: str,
        pauses: Sequence[float] = RETRY_DELAYS_SECONDS,
    ):
        self.system = system
        self.root = root
        self.pauses = pauses
        self._drafts = root
        self._has_drafts_folder = False

    @contextmanager
    def own_drafts(self) -> Iterator[None]:
        """Stage temp files in a private hidden directory that is deleted on exit.

        Changes to a directory are serialized, so writers that share a staging directory block each other.
        """
        staging_dir = _make_temp_path(self.root)
        self._drafts, self._has_drafts_folder = staging_dir, False
        try:
            yield
        finally:
            self._drafts = self.root
            with suppress(OSError):
                self.system.delete_dir(staging_dir)

    def put(self, path: str, text: str) -> str | None:
        """Write a file with retries and return any per-file error. Raise if the whole destination is unwritable."""
        error = self._attempt(f"{self.root}/{path}", text)
        for delay in self.pauses:
            if error is None or error.errno in _PATH_ERRNOS:
                break
            time.sleep(delay)
            error = self._attempt(f"{self.root}/{path}", text)
        if error is None:
            return None
        probe_path = _make_temp_path(self.root)
        if error.errno in _STORAGE_ERRNOS or self._attempt(probe_path, text):
            raise DestinationError(f"{self.root} can't be written to: {error}")
        self.system.delete_file(probe_path)
        return str(error)

    def get(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        with self.system.open_input_stream(
            f"{self.root}/{path}", compression=None
        ) as file:
            return file.read().decode()

    def find(self, path: str) -> str | None:
        """Like ``get``, but return None for a missing file and an empty string for invalid UTF-8."""
        try:
            return self.get(path)
        except UnicodeDecodeError:
            return ""
        except OSError:
            if self.system.get_file_info(f"{self.root}/{path}").is_file:
                raise
            return None

    def _attempt(self, target_path: str, text: str) -> OSError | None:
        temp_path = _make_temp_path(self._drafts)
        parent_dir = target_path.rpartition("/")[0]
        try:
            if not self._has_drafts_folder:
                self.system.create_dir(self._drafts)
                self._has_drafts_folder = True
            if parent_dir != self.root:
                self.system.create_dir(parent_dir)
            with self.system.open_output_stream(temp_path, compression=None) as file:
                file.write(text.encode())
            self.system.move(temp_path, target_path)
        except OSError as error:
            self._has_drafts_folder = False
            with suppress(OSError):
                self.system.delete_file(temp_path)
            return error
        return None
