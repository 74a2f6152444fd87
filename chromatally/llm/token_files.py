"""Store a corpus as one token id array in ascending ``doc_id`` order, sharded into files a trainer can memory-map.

File layout (little-endian):

    header      "TOKENSEF", bytes per token id (2 or 4), the first doc_id, and the sizes of the next two sections
    boundaries  each document's start offset plus the final end offset, Elias-Fano encoded
    doc ids     deltas from the first doc_id, Elias-Fano encoded and padded to an eight-byte boundary
    ids         the concatenated token ids of all documents in the file

For documents of a thousand tokens, a boundary takes about 12 bits, compared with 64 in a plain offset table. The
``manifest`` Parquet table lists each file with its global token offset. It is written last, and unlisted files are
ignored.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.llm.arrays import (
    BATCH_BYTES,
    ID_BYTES,
    split_batches_by_bytes,
    ids_to_binary,
    lengths_to_offsets,
    chunk_ranges,
)
from chromatally.llm.elias_fano import EliasFanoReader, encode_sorted
from chromatally.llm.tables import deduplicate_by_id, sanitise_text
from chromatally.llm.tokenising import create_text_encoder
from chromatally.operators.ranking import range_partition, with_running_values
from chromatally.sources import hadoop
from chromatally.sources.staging import stage
from chromatally.sources.storage import Storage

TOKENS_PER_FILE = 1 << 25

_MAGIC = b"TOKENSEF"
_HEADER = "<8sQqII"
_FILE_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_LEAST_ID = -(1 << 63)
_GREATEST_ID = (1 << 63) - 1


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, write the ids to ``directory`` and return the manifest.

    Null or empty text encodes to ``end_id`` alone. Documents are never split, so a file may exceed ``tokens_per_file``.
    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by id. Empty input produces an empty manifest.
    Raises ``FileExistsError`` if the directory already contains a manifest.
    """
    spark = docs.sparkSession
    if hadoop.exists(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} holds token files already.")
    encoder = create_text_encoder(spark, tokenizer_path, end_id)
    storage = Storage(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for batch in split_batches_by_bytes(
            batches, "text", min(BATCH_BYTES, tokens_per_file)
        ):
            offsets, ids = encoder.get().encode(batch["text"])
            dtype = "<u2" if encoder.get().largest_id < 1 << 16 else "<u4"
            buffer.append(
                (batch["doc_id"].to_numpy().copy(), np.diff(offsets), ids.astype(dtype))
            )
            buffered_tokens += len(ids)
            if buffered_tokens >= tokens_per_file:
                yield _write_file(storage, directory, *zip(*buffer))
                buffer, buffered_tokens = [], 0
        if buffer:
            yield _write_file(storage, directory, *zip(*buffer))

    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), sanitise_text())
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stage(
        sorted_texts.mapInArrow(write_partition, _FILE_SCHEMA), "token-files"
    ).rows
    file_offsets = with_running_values(
        range_partition(files, ["first_doc_id"]),
        ["first_doc_id"],
        sums={"end": "n_tokens"},
    )
    file_offsets.select(
        *files.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    ).write.parquet(f"{directory}/manifest")
    return read_manifest(spark, directory)


def _write_file(
    storage: Storage,
    directory: str,
    doc_ids: list[np.ndarray],
    lengths: list[np.ndarray],
    ids: list[np.ndarray],
) -> pa.RecordBatch:
    """Write one token file and return its metadata. It is named by its doc id range, so task retries are idempotent."""
    doc_ids = np.concatenate(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    first_id = int(doc_ids[0])
    last_id = int(doc_ids[-1])
    encoded_boundaries = encode_sorted(boundaries)
    encoded_doc_ids = encode_sorted((doc_ids - first_id).view(np.uint64))
    encoded_doc_ids += bytes(-(len(encoded_boundaries) + len(encoded_doc_ids)) % 8)
    header = struct.pack(
        _HEADER,
        _MAGIC,
        ids[0].itemsize,
        first_id,
        len(encoded_boundaries),
        len(encoded_doc_ids),
    )
    filename = f"{first_id - _LEAST_ID:016x}-{last_id - _LEAST_ID:016x}.tokens"
    storage.write(
        f"{directory}/{filename}", header, encoded_boundaries, encoded_doc_ids, *ids
    )
    metadata = {
        "file": filename,
        "first_doc_id": first_id,
        "last_doc_id": last_id,
        "n_docs": len(doc_ids),
    }
    return pa.RecordBatch.from_pylist([{**metadata, "n_tokens": int(boundaries[-1])}])


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per file: its name, doc id range, document and token counts, and global ``start`` offset."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start bigint").parquet(
        hadoop.escape_glob(f"{directory}/manifest")
    )


def read_token_files(
    spark: SparkSession,
    directory: str,
    first_doc_id: int = _LEAST_ID,
    last_doc_id: int = _GREATEST_ID,
) -> DataFrame:
    """Read each stored document's ``doc_id``, global ``start`` offset and binary ``ids``.

    If a doc id range is given, only overlapping files are opened and only the matching documents' tokens are read.
    """
    storage = Storage(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with storage.open(f"{directory}/{entry['file']}") as file:
                    yield from _read_file(
                        file, entry["start"], first_doc_id, last_doc_id
                    )

    overlaps = (F.col("last_doc_id") >= first_doc_id) & (
        F.col("first_doc_id") <= last_doc_id
    )
    files = read_manifest(spark, directory).where(overlaps)
    n_tokens = files.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0]
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_tokens // TOKENS_PER_FILE
    )
    return (
        files.select("file", "start")
        .repartition(n_partitions)
        .mapInArrow(read_partition, "doc_id bigint, start bigint, ids binary")
    )


def _read_file(
    file: pa.NativeFile, file_start: int, first_doc_id: int, last_doc_id: int
) -> Iterator[pa.RecordBatch]:
    magic, id_bytes, base_id, boundary_size, doc_id_size = struct.unpack(
        _HEADER, file.read(struct.calcsize(_HEADER))
    )
    if magic != _MAGIC:
        raise ValueError("Not a token file.")
    boundaries = EliasFanoReader(file.read(boundary_size))
    id_deltas = EliasFanoReader(file.read(doc_id_size))
    data_offset = file.tell()
    if file.size() != data_offset + id_bytes * boundaries[len(id_deltas)]:
        raise ValueError("A token file is not as long as its boundaries say.")
    lo = bisect_left(id_deltas, first_doc_id - base_id)
    hi = bisect_right(id_deltas, last_doc_id - base_id)
    if lo >= hi:
        return
    offsets = boundaries.select(lo, hi + 1).astype(np.int64)
    doc_ids = id_deltas.select(lo, hi).view(np.int64) + base_id
    for start, stop in chunk_ranges(np.diff(offsets), BATCH_BYTES // ID_BYTES):
        content = file.read_at(
            id_bytes * (offsets[stop] - offsets[start]),
            data_offset + id_bytes * offsets[start],
        )
        ids = ids_to_binary(
            offsets[start : stop + 1] - offsets[start],
            np.frombuffer(content, f"<u{id_bytes}"),
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": file_start + offsets[start:stop],
                "ids": ids,
            }
        )
