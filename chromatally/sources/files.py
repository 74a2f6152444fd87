"""List, read and write image files on the executors.

Spark's file sources hold the entire listing on the driver, and they skip empty files and names that
start with an underscore. Here paths are ordinary rows, so a listing scales like any other table.
"""

import itertools
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chromatally.functions.paths import (
    ALWAYS_INCLUDED_PATTERNS,
    DEFAULT_PATTERN,
    file_name,
    has_wildcards,
    matches_any_glob,
)
from chromatally.sources.storage import Storage
from chromatally.sources.tables import create_string_table
from chromatally.workspace import materialise_measured

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ENTRY_SCHEMA = pa.schema(
    {
        "image_path": "string",
        "is_directory": "bool",
        "byte_length": "int64",
        "modified_at": _TIMESTAMP_TYPE,
    }
)
_CONTENT_SCHEMA = pa.schema({"image_bytes": "binary", "read_error": "string"})

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20

# Target number of encoded bytes per decoding task, including a fixed cost for opening each file.
_BYTES_PER_TASK = 64 << 20
_OPEN_COST_BYTES = 32 << 10
_TYPICAL_FILE_BYTES = 2 << 20


def _append_columns(
    batch: pa.RecordBatch, values: list[tuple], new_fields: pa.Schema
) -> pa.RecordBatch:
    for field, column in zip(new_fields, zip(*values)):
        batch = batch.append_column(field, pa.array(column, field.type))
    return batch


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def _list_entries(directories: DataFrame, *patterns: str) -> DataFrame:
    """Expand each ``location`` into one row per direct child file or directory whose name matches a pattern."""
    storage = Storage(directories.sparkSession)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_entries = (
                (row_index, (posixpath.join(location, name), *metadata))
                for row_index, location in enumerate(batch["location"].to_pylist())
                for name, *metadata in storage.entries(location)
            )
            while chunk := list(itertools.islice(indexed_entries, _NAMES_PER_BATCH)):
                row_indices, entries = zip(*chunk)
                yield _append_columns(
                    batch.take(list(row_indices)), entries, _ENTRY_SCHEMA
                )

    listing = directories.mapInArrow(
        list_directories,
        StructType([*directories.schema, *from_arrow_schema(_ENTRY_SCHEMA)]),
    )
    return listing.where(matches_any_glob(file_name(), *patterns)).drop("location")


def _expand_glob_levels(directories: DataFrame, segments: list[str]) -> DataFrame:
    """Return the subdirectories matching the glob path ``segments``. Each level is listed in parallel."""
    for segment in filter(None, segments):
        if has_wildcards(segment):
            subdirectories = (
                _list_entries(directories, segment)
                .where("is_directory")
                .withColumn("location", F.col("image_path"))
            )
            directories = _repartition_by_key(
                subdirectories.select(*directories.columns), "location"
            )
        else:
            directories = directories.withColumn(
                "location", F.concat("location", F.lit(f"/{segment}"))
            )
    return directories


def glob_directories(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``location`` of every directory that matches a glob pattern."""
    segments = pattern.split("/")
    prefix_length = len(
        list(itertools.takewhile(lambda segment: not has_wildcards(segment), segments))
    )
    base_path = "/".join(segments[:prefix_length]) or ("/" if prefix_length else ".")
    return _expand_glob_levels(
        create_string_table(spark, "location", [base_path]), segments[prefix_length:]
    )


def list_images(
    directories: DataFrame, file_pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Expand each ``location`` into the ``image_path``, ``byte_length`` and ``modified_at`` of its image files.

    Only direct children are listed, unless ``file_pattern`` includes subdirectories, as in ``*/*.jpg``. The task that
    lists a directory only streams file names; the size lookups are distributed across all cores.
    """
    storage = Storage(directories.sparkSession)

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [
                (
                    path,
                    False,
                    *(storage.describe(path) if size is None else (size, modified_at)),
                )
                for path, _, size, modified_at in zip(
                    *batch.select(_ENTRY_SCHEMA.names).to_pydict().values()
                )
            ]
            yield _append_columns(
                batch.drop_columns(_ENTRY_SCHEMA.names), entries, _ENTRY_SCHEMA
            )

    *segments, name_pattern = file_pattern.split("/")
    if segments := [segment for segment in segments if segment not in ("", ".")]:
        listing = _list_entries(directories, *ALWAYS_INCLUDED_PATTERNS).union(
            _list_entries(_expand_glob_levels(directories, segments), name_pattern)
        )
    else:
        listing = _list_entries(directories, name_pattern, *ALWAYS_INCLUDED_PATTERNS)
    files = _repartition_by_key(listing.where(~F.col("is_directory")), "image_path")
    return files.mapInArrow(fetch_metadata, files.schema).drop("is_directory")


def rebalance_listing(listing: DataFrame) -> DataFrame:
    """Materialise a listing and repartition it into roughly equal tasks. Only paths are shuffled, never content."""
    size = (
        F.col("byte_length")
        if "byte_length" in listing.columns
        else F.lit(_TYPICAL_FILE_BYTES)
    )
    listing, metrics = materialise_measured(
        listing, files=F.count("*"), work=F.zeroifnull(F.sum(size + _OPEN_COST_BYTES))
    )
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        metrics["files"], max(parallelism, metrics["work"] // _BYTES_PER_TASK)
    )
    return listing.repartition(max(num_partitions, 1), "image_path")


def read_files(listing: DataFrame) -> DataFrame:
    """Read each ``image_path`` into ``image_bytes``. Unreadable files get null content and a ``read_error``."""
    storage = Storage(listing.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["image_path"].to_pylist(), start=1):
                results.append(storage.read(path))
                buffered_bytes += len(results[-1][0] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                    yield _append_columns(
                        batch.slice(num_read - len(results), len(results)),
                        results,
                        _CONTENT_SCHEMA,
                    )
                    results, buffered_bytes = [], 0

    return rebalance_listing(listing).mapInArrow(
        read_partition,
        StructType([*listing.schema, *from_arrow_schema(_CONTENT_SCHEMA)]),
    )


def write_files(files: DataFrame) -> DataFrame:
    """Write ``image_bytes`` to each ``image_path`` when the result is evaluated, replacing it with ``byte_length``."""
    storage = Storage(files.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["image_path"].to_pylist(), batch["image_bytes"]
            ):
                storage.write(path, content.as_buffer())
            yield batch.drop_columns("image_bytes")

    files_with_size = files.withColumn(
        "byte_length", F.length("image_bytes").cast("bigint")
    )
    return files_with_size.mapInArrow(
        write_partition, files_with_size.drop("image_bytes").schema
    )
