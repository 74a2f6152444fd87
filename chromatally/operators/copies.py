"""Deduplication of batch and streaming DataFrames. Rows with the same key are treated as duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.operators.joins import get_broadcast_limit
from chromatally.sources.tables import has_too_few_row_groups
from chromatally.workspace import materialise_measured

_ROW_OVERHEAD_BYTES = 64


def deduplicate_by_key(df: DataFrame, key: str = "image_path") -> DataFrame:
    """Return one row per ``key``.

    Partial aggregation drops duplicates before the shuffle, so hot keys do not cause skew. The other columns are
    packed into one struct so that every branch of a plan needs the same exchange. Spark then reuses that exchange
    and runs the shuffle and the upstream pixel processing only once.
    """
    value_struct = F.struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key).agg(F.first(value_struct).alias("copy")).select(key, "copy.*")
    )


def deduplicate_by_path(scan: DataFrame) -> DataFrame:
    """Deduplicate a Parquet ``scan`` by ``image_path``, without shuffling pixel data where possible.

    A path-only pass finds the duplicate paths and the location of their first occurrence. If that result is small
    enough to broadcast, the scan tasks use it to filter out the other occurrences. Otherwise full rows are shuffled.
    """
    with_location = scan.withColumn(
        "place", F.struct("_metadata.file_path", "_metadata.row_index")
    )
    path_stats = with_location.groupBy("image_path").agg(
        F.min("place").alias("first_place"), F.count("*").alias("copies")
    )
    row_bytes = (
        F.octet_length("image_path")
        + F.octet_length("first_place.file_path")
        + _ROW_OVERHEAD_BYTES
    )
    duplicate_paths, metrics = materialise_measured(
        path_stats.where(F.col("copies") > 1).drop("copies"),
        bytes=F.zeroifnull(F.sum(row_bytes)),
    )
    if metrics["bytes"] > get_broadcast_limit(scan.sparkSession):
        return deduplicate_by_key(scan)
    is_first = F.isnull("first_place") | (F.col("first_place") == F.col("place"))
    return (
        with_location.join(F.broadcast(duplicate_paths), "image_path", "left")
        .where(is_first)
        .drop("place", "first_place")
    )


def deduplicate_and_distribute_files(scan: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_path`, repartitioning if needed to use all cores.

    A table with too few row groups has to be shuffled anyway, so it uses shuffle-based deduplication.
    """
    if has_too_few_row_groups(scan):
        return deduplicate_by_key(scan).repartition(
            scan.sparkSession.sparkContext.defaultParallelism
        )
    return deduplicate_by_path(scan)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``.

    Each Arrow batch is deduplicated first, because stateful deduplication does no map-side reduction.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(first_occurrence_indices(batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def first_occurrence_indices(keys: pa.Array) -> np.ndarray:
    """Return the index of the first occurrence of each distinct key."""
    return pc.index_in(keys.unique(), keys).to_numpy()
