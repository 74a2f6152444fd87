"""File system access from within Spark tasks.

Paths use the ``file``, ``hdfs``, ``s3a``, ``gs`` or ``abfss`` scheme and are never percent-encoded. A path without a
scheme resolves against the session's default file system, as it does for Spark's own readers and writers.
"""

import errno
import os
import posixpath
import re
import time
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from chromatally.sources.hadoop import qualified

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?P<host>//[^/]*)?(?P<path>/.*|)", re.DOTALL
)
_PERMANENT_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
    pa.ArrowInvalid,
)
# Match on the message: Arrow sets no errno when the path is a directory or an object store denies access.
_PERMANENT_ERROR_PATTERN = re.compile(
    r"is a directory|not a regular file|access.denied|permission.denied", re.IGNORECASE
)
_PAUSE_SECONDS = (0.2, 1.0, 5.0)


def _is_permanent_error(error: Exception) -> bool:
    """Return whether a read error is permanent, as opposed to a transient timeout or connection failure."""
    return (
        isinstance(error, _PERMANENT_ERRORS)
        or getattr(error, "errno", None) in (errno.ELOOP, errno.ENAMETOOLONG)
        or _PERMANENT_ERROR_PATTERN.search(str(error)) is not None
    )


def call_with_retries(operation: Callable[[], Any]) -> tuple[Any, str | None]:
    """Call ``operation`` and return ``(result, None)``, or ``(None, message)`` on a permanent error.

    Transient errors are never returned. They are retried with backoff, then raised so that Spark retries the task.
    """
    for delay in (*_PAUSE_SECONDS, None):
        try:
            return operation(), None
        except (OSError, pa.ArrowInvalid) as error:
            if _is_permanent_error(error):
                return None, str(error)
            if delay is None:
                raise
            time.sleep(delay)


class Storage:
    """A serialisable client for a session's file systems. Each task lazily opens the ones it needs."""

    def __init__(self, spark: SparkSession):
        self._home = _URI_PATTERN.fullmatch(qualified(spark, ".")).groups()
        self._opened = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``path`` to an Arrow file system and the corresponding path within it."""
        if uri_match := _URI_PATTERN.fullmatch(path):
            scheme, host, path = uri_match.groups()
        else:
            scheme, host, path = *self._home[:2], posixpath.join(self._home[2], path)
        root_uri = (
            "file:///"
            if scheme == "file"
            else f"{re.sub('^s3[an]$', 's3', scheme)}:{host or '//'}/"
        )
        if root_uri not in self._opened:
            self._opened[root_uri] = fs.FileSystem.from_uri(root_uri)
        file_system, base_path = self._opened[root_uri]
        return file_system, base_path.rstrip("/") + path

    def entries(
        self, folder: str
    ) -> Iterator[tuple[str, bool, int | None, datetime | None]]:
        """Yield ``(name, is_dir, size, mtime)`` for each direct child of ``folder``.

        Size and modification time are None unless the listing provides them at no extra cost.
        """
        file_system, path = self.locate(folder)
        if not isinstance(file_system, fs.LocalFileSystem):
            listing = file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            yield from (
                (entry.base_name, not entry.is_file, entry.size, entry.mtime)
                for entry in listing
            )
        elif os.path.isdir(path):
            with os.scandir(path) as listing:
                yield from (
                    (entry.name, entry.is_dir(), None, None) for entry in listing
                )

    def describe(self, path: str) -> tuple[int, datetime | None]:
        """Return a file's size and modification time, or ``(0, None)`` for a broken symlink or a deleted file."""
        file_system, path = self.locate(path)
        file_info, _ = call_with_retries(lambda: file_system.get_file_info(path))
        return (file_info.size or 0, file_info.mtime) if file_info else (0, None)

    def read(self, path: str) -> tuple[bytes | None, str | None]:
        """Read a file and return ``(content, None)``, or ``(None, message)`` on a permanent error."""

        def read_bytes() -> bytes:
            with self.open(path) as file:
                return file.read()

        return call_with_retries(read_bytes)

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for sequential or random-access reads."""
        file_system, path = self.locate(path)
        return file_system.open_input_file(path)

    def write(self, path: str, *parts: bytes) -> None:
        """Write to a temporary file and rename it, so a failed or duplicate task leaves no partial file at ``path``."""
        file_system, path = self.locate(path)
        folder = posixpath.dirname(path)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.writelines(parts)
        file_system.move(temp_path, path)
