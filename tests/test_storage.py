"""Tests for simulated transient and permanent read errors, and for tables staged in shared storage."""

import errno
from unittest.mock import Mock

import pytest

from chromatally.sources import storage
from chromatally.sources.staging import stage
from chromatally.sources.storage import Storage


@pytest.fixture
def files(spark, monkeypatch):
    monkeypatch.setattr(storage, "_PAUSE_SECONDS", (0, 0))
    return Storage(spark)


def test_read_retries_transient_errors(files, tmp_path):
    path = str(tmp_path / "inner" / "a.jpg")
    files.write(path, b"con", b"tent")
    files.open = Mock(
        side_effect=[
            TimeoutError("slow"),
            OSError(errno.ECONNRESET, "reset"),
            files.open(path),
        ]
    )
    assert files.read(path) == (b"content", None)


def test_read_raises_transient_error_after_exhausting_retries(files):
    files.open = Mock(side_effect=TimeoutError("slow"))
    with pytest.raises(TimeoutError):
        files.read("/a.jpg")


@pytest.mark.parametrize(
    "name",
    ["missing", "", "x" * 300, "nul\0"],
    ids=["missing", "directory", "long", "nul"],
)
def test_read_returns_message_for_permanent_error(files, tmp_path, name):
    content, message = files.read(f"{tmp_path}/{name}")
    assert content is None and message


def test_path_without_scheme_resolves_to_default_file_system(spark, monkeypatch):
    monkeypatch.setattr(
        storage, "qualified", lambda *_: "hdfs://name:8020/user/someone"
    )
    monkeypatch.setattr(
        storage, "fs", Mock(**{"FileSystem.from_uri": lambda root: (root, "/")})
    )
    files = Storage(spark)
    assert files.locate("/a b") == ("hdfs://name:8020/", "/a b")
    assert files.locate("a") == ("hdfs://name:8020/", "/user/someone/a")
    assert files.locate("file:/a") == ("file:///", "/a")


def test_staged_table_is_broadcast_only_within_size_limit(spark, request):
    struct_expr = "named_struct('texts', array(repeat('x', 500), NULL), 'counts', map(id, repeat('y', 500))) AS `a.b`"
    staged = stage(spark.range(100).selectExpr("id", struct_expr), "table")
    assert staged.count == staged.rows.count() == 100
    assert 100_000 < staged.size < 130_000
    assert staged.lookup is not staged.rows
    request.getfixturevalue("scattered")
    assert staged.lookup is staged.rows
