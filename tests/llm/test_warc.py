"""Tests for WARC format validity, index offsets and write/read round trips."""

import gzip
import hashlib
import io
from datetime import datetime, timezone

import pytest

from chromatally.llm import queries, queries_sql, warc
from tests.llm.support import PAGES_SCHEMA, random_text, run_sql, table
from tests.support.compare import assert_same_rows

BODIES = {
    page_id: f"<p>é {random_text(page_id % 20, 200)}</p>" for page_id in range(30)
}


def read_records_sequentially(content):
    """Yield the headers and content block of each record in an archive, without using the index."""
    stream = io.BytesIO(gzip.decompress(content))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = dict(
            line.decode("ascii").rstrip().split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        yield headers, stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture
def index(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/é {page_id}", body)
        for page_id, body in BODIES.items()
    ]
    pages_df = table(
        spark, [*rows, rows[3], (None, None, "lost")], PAGES_SCHEMA, clashing=True
    )
    return warc.write_archives(
        pages_df,
        str(tmp_path),
        datetime(2025, 3, 3, tzinfo=timezone.utc),
        bytes_per_file=4000,
    )


def test_round_trip_matches_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.ARCHIVED_PAGES, corpus_dir)
    assert_same_rows(queries.warc_round_trip(spark, corpus_dir).toArrow(), expected)


def test_round_trip_matches_sql_without_broadcast(spark, odd_corpus, scattered):
    expected = run_sql(queries_sql.ARCHIVED_PAGES, odd_corpus)
    assert_same_rows(queries.warc_round_trip(spark, odd_corpus).toArrow(), expected)


def test_index_entries_match_sequentially_read_records(index, tmp_path):
    files = {path.name: path.read_bytes() for path in tmp_path.glob("*.warc.gz")}
    records = {
        headers["WARC-Record-ID"]: block
        for content in files.values()
        for headers, block in read_records_sequentially(content)
    }
    assert len(files) > 3 and len(records) == len(BODIES) + len(files)
    for entry in index.collect():
        ((headers, block),) = read_records_sequentially(
            files[entry.file][entry.offset :][: entry.length]
        )
        payload = BODIES[entry.page_id].encode()
        assert (
            headers["WARC-Target-URI"]
            == entry.url
            == f"http://example.org/%C3%A9%20{entry.page_id}"
        )
        assert headers["WARC-Date"] == "2025-03-03T00:00:00Z"
        assert entry.digest == hashlib.sha1(payload).hexdigest()
        assert entry.refers_to == (entry.page_id + 20 if entry.page_id < 10 else None)
        assert (payload in block) == (entry.refers_to is None)
        assert records[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ].endswith(b"\r\n\r\n" + payload)


def test_selected_pages_are_readable_when_other_records_are_corrupt(index, tmp_path):
    for entry in index.where("page_id NOT IN (2, 15, 22)").collect():
        with open(tmp_path / entry.file, "r+b") as file:
            file.seek(entry.offset + entry.length - 8)
            file.write(bytes(4))
    records_df = warc.read_records(
        warc.with_originals(index.where("page_id IN (2, 15)"), index), str(tmp_path)
    )
    actual = (
        warc.resolve_revisits(records_df, "payload")
        .select("page_id", "payload")
        .collect()
    )
    assert sorted(actual) == [
        (page_id, BODIES[page_id].encode()) for page_id in (2, 15, 22)
    ]
    with pytest.raises(Exception, match="CRC check failed"):
        warc.read_records(index, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 5), (19, 1), (25, 10), (35, 30), (65, 200), (265, 1)]
    groups = list(warc.coalesce_ranges(ranges, max_gap=4, max_read=40))
    assert groups == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]
