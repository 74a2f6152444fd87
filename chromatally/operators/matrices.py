"""Model helpers for converting histograms to feature vectors and computing fixed-size sums over all rows.

Each model is fitted from these sums, whose size depends on the model and not on the number of images.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chromatally.functions.pixels import Tally, grid_cell_indices

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]

# Above this many partitions, an extra stage merges the partial sums before they are collected to the driver.
_MAX_COLLECTED_SUMS = 64


def build_share_matrix(images: pa.RecordBatch, step: int) -> np.ndarray:
    """Return one row per image with its pixel share in each grid cell, from histograms quantised by ``step``."""
    histograms = Tally.from_arrow(images["histogram"])
    counts = histograms.regroup(
        grid_cell_indices(histograms.keys, step), (256 // step) ** 3
    )
    return counts / counts.sum(axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    df: DataFrame, aggregate_fn: BatchAggregator, zero: np.ndarray
) -> np.ndarray:
    """Sum ``aggregate_fn`` over all batches of the materialised ``df``. ``zero`` sets the result's shape and dtype."""
    partial_sums = _sum_per_partition(df, aggregate_fn, zero)
    if df.rdd.getNumPartitions() > _MAX_COLLECTED_SUMS:
        partial_sums = _sum_per_partition(
            partial_sums.repartition(_MAX_COLLECTED_SUMS),
            lambda batch: _merge_partial_sums(batch["total"].to_pylist(), zero),
            zero,
        )
    return _merge_partial_sums([row.total for row in partial_sums.collect()], zero)


def _sum_per_partition(
    df: DataFrame, aggregate_fn: BatchAggregator, zero: np.ndarray
) -> DataFrame:
    shape, dtype = zero.shape, zero.dtype

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += aggregate_fn(batch)
        yield pa.record_batch({"total": [total.tobytes()]})

    return df.mapInArrow(sum_partition, "total binary")


def _merge_partial_sums(partial_sums: list[bytes], zero: np.ndarray) -> np.ndarray:
    return (
        np.frombuffer(b"".join(partial_sums), zero.dtype)
        .reshape(-1, *zero.shape)
        .sum(axis=0)
    )


def score_images(
    images: DataFrame,
    score_fn: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Replace ``total_pixels`` and ``histogram`` with the output of ``score_fn``, declared in ``schema``."""
    passthrough_schema = images.drop("total_pixels", "histogram").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    passthrough_names = passthrough_schema.fieldNames()
    output_names = output_schema.fieldNames()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *score_fn(batch)],
                names=output_names,
            )

    return images.mapInArrow(score_batches, output_schema)
