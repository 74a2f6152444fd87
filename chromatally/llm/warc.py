"""Write web pages to WARC 1.1 archives and read them back through an index.

Each record is a separate gzip member. The Parquet table ``index`` stores its file, offset, length, URL and payload
digest. Readers select index rows, whose byte ranges are sorted and coalesced so that nearby records share one read.
The index is committed after the archives are fully written, and records missing from it are ignored.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chromatally.functions.columns import integer_divide
from chromatally.llm.arrays import split_batches_by_bytes
from chromatally.llm.tables import deduplicate_by_id, sanitise_text
from chromatally.operators.joins import join_salted
from chromatally.sources import hadoop
from chromatally.sources.staging import stage
from chromatally.sources.storage import Storage

MIN_REVISIT_BYTES = 1000
BYTES_PER_FILE = 64 << 20

# Reading through a gap this size is cheaper than another request. Each read, like each per-task file split, is capped.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_TEXT, _NUMBER = pa.string(), pa.int64()
_METADATA_FIELDS = {
    "page_id": _NUMBER,
    "url": _TEXT,
    "record_type": _TEXT,
    "refers_to": _NUMBER,
    "digest": _TEXT,
}
_INDEX_SCHEMA = pa.schema(
    {**_METADATA_FIELDS, "file": _TEXT, "offset": _NUMBER, "length": _NUMBER}
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    bytes_per_file: int = BYTES_PER_FILE,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to ``folder`` and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    ``response`` and the others as ``revisit`` records that reference it and omit the payload. Null html is treated as
    empty. A missing URL defaults to ``urn:page:ID``, and characters not allowed in a URI are percent-encoded. Rows
    with a null ``page_id`` are dropped and the rest are deduplicated by ``page_id``. Empty input produces an empty
    index. Raises an error if ``folder`` already contains an index.
    """
    spark = pages.sparkSession
    storage = Storage(spark)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in split_batches_by_bytes(batches, "payload")
            for page in batch.to_pylist()
        )
        while entries := _write_archive(storage, folder, rows, date, bytes_per_file):
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("bigint"), "url", sanitise_text("html")),
        "page_id",
        "html",
    )
    payloads = pages.select(
        "page_id",
        F.col("url").cast("string"),
        F.col("html").cast("binary").alias("payload"),
    )
    revisits = stage(_find_revisits(payloads, min_revisit_bytes), "revisits").lookup
    index = payloads.join(revisits, "page_id", "left").mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``refers_to`` and ``original_url`` for each page that duplicates another's payload.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    large_payloads = payloads.where(F.octet_length("payload") >= min_bytes)
    hashed = stage(
        large_payloads.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("content")
        ),
        "payloads",
    ).rows
    originals = hashed.groupBy("content").agg(
        F.max("page_id").alias("refers_to"),
        F.max_by("url", "page_id").alias("original_url"),
        F.count("*").alias("n"),
    )
    joined = join_salted(
        hashed.drop("url"),
        originals.where(F.col("n") > 1),
        "content",
        size="n",
        spread_by="page_id",
    )
    return joined.where(F.col("page_id") != F.col("refers_to")).select(
        "page_id", "refers_to", "original_url"
    )


def _write_archive(
    storage: Storage, folder: str, pages: Iterator[dict], date: str, size: int
) -> list[dict]:
    """Write one archive from ``pages`` and return its index entries. The file name is stable across task retries."""
    members = []
    entries = []
    buffered_bytes = 0
    content_hash = hashlib.sha1()
    for page in pages:
        entry, member = _build_page_record(page, date)
        entries.append({**entry, "offset": buffered_bytes, "length": len(member)})
        members.append(member)
        content_hash.update(member)
        buffered_bytes += len(member)
        if buffered_bytes >= size:
            break
    if not entries:
        return []
    file_name = f"{content_hash.hexdigest()}.warc.gz"
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    warcinfo = _serialise_record(
        "warcinfo",
        file_name,
        date,
        headers,
        b"software: chromatally\r\nformat: WARC File Format 1.1\r\n",
    )
    storage.write(f"{folder}/{file_name}", warcinfo, b"".join(members))
    return [
        {**entry, "file": file_name, "offset": len(warcinfo) + entry["offset"]}
        for entry in entries
    ]


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    page_id = page["page_id"]
    original_id = page["refers_to"]
    payload = page["payload"]
    url = _target_uri(page["url"], page_id)
    digest = hashlib.sha1(payload).digest()
    headers = {
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        record_type, block = "response", block + payload
    else:
        record_type = "revisit"
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(f"{original_id}/{digest.hex()}", date),
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"], original_id),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original_id,
        }
    entry = {
        "page_id": page_id,
        "url": url,
        "record_type": record_type,
        "refers_to": original_id,
        "digest": digest.hex(),
    }
    return entry, _serialise_record(
        record_type, f"{page_id}/{digest.hex()}", date, headers, block
    )


def _target_uri(url: str | None, page_id: int) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record_id(record_key: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_key}').urn}>"


def _serialise_record(
    record_type: str, record_key: str, date: str, headers: dict, block: bytes
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_key, date),
        "WARC-Date": date,
    }
    header_lines = (
        f"\r\n{name}: {value}"
        for name, value in {
            **required_headers,
            **headers,
            "Content-Length": len(block),
        }.items()
    )
    record = b"".join(
        [b"WARC/1.1", "".join(header_lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return gzip.compress(record, compresslevel=4, mtime=0)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index in ``folder``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``digest``, ``file``, ``offset`` and ``length``.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        hadoop.escape_glob(f"{folder}/index")
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group ascending ``(offset, length)`` byte ranges so that each group can be fetched in a single read."""
    range_group = []
    for offset, length in ranges:
        if range_group and (
            offset - sum(range_group[-1]) > max_gap
            or offset + length - range_group[0][0] > max_read
        ):
            yield range_group
            range_group = []
        range_group.append((offset, length))
    if range_group:
        yield range_group


def read_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by ``index_entries`` as stored, without resolving revisits.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``digest`` and ``payload`` (null for revisits).
    A corrupt record fails its checksum and raises an error.
    """
    storage = Storage(index_entries.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, entries in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            with storage.open(f"{folder}/{file_name}") as file:
                for range_group in coalesce_ranges(
                    map(itemgetter("offset", "length"), entries)
                ):
                    start = range_group[0][0]
                    content = file.read_at(sum(range_group[-1]) - start, start)
                    members = (
                        content[offset - start : offset - start + length]
                        for offset, length in range_group
                    )
                    yield pa.RecordBatch.from_pylist(
                        [*map(_parse_record, members)], _RECORD_SCHEMA
                    )

    ranges = index_entries.select("file", "offset", "length")
    # Index rows are much smaller than their records, so derive the partition count from the bytes to be read.
    total_bytes = ranges.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        2 * index_entries.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_FILE,
    )
    partitioned = ranges.repartition(
        num_partitions, "file", integer_divide("offset", MAX_READ_BYTES)
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _parse_record(member: bytes) -> dict:
    header_bytes, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    block = body[: int(headers["Content-Length"])]
    is_revisit = headers["WARC-Type"] == "revisit"
    return {
        "page_id": int(headers["WARC-Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers["WARC-Refers-To-Page-ID"]) if is_revisit else None,
        "digest": base64.b32decode(
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": None if is_revisit else block.partition(_BLANK_LINE)[2],
    }


def with_originals(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``index`` rows for the ``selected`` pages and the original responses they reference."""
    required_ids = selected.select(
        F.explode(F.array("page_id", "refers_to")).alias("page_id")
    ).distinct()
    return index.join(required_ids, "page_id", "left_semi")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` (e.g. ``payload``) from its original response. Both must be in ``records``."""
    records = stage(records, "records").rows
    responses = records.where(F.isnull("refers_to"))
    revisits = records.where(F.isnotnull("refers_to"))
    originals = responses.select(F.col("page_id").alias("refers_to"), *columns)
    referenced_originals = originals.join(
        revisits.groupBy("refers_to").agg(F.count("*").alias("revisits")), "refers_to"
    )
    resolved = join_salted(
        revisits.drop(*columns),
        referenced_originals,
        "refers_to",
        size="revisits",
        spread_by="page_id",
    )
    return responses.unionByName(resolved.drop("revisits"))
