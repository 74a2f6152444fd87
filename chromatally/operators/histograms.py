"""Reduce rasters to one compact row per image, the first step of every analysis.

Pixels are aggregated in the scan task, so they are never shuffled. Duplicate images are either skipped by their
row position in the table or dropped after aggregation.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from chromatally.functions.colour import QUANTISED_STEP, validate_step
from chromatally.functions.columns import ColumnOrName
from chromatally.functions.histogram import HISTOGRAM_TYPE
from chromatally.functions.pixels import Pixels, chunk_indices_by_size
from chromatally.functions.validity import (
    RASTER_COLUMNS,
    is_valid_raster,
    raster_validation_error,
)
from chromatally.operators.copies import (
    deduplicate_by_key,
    deduplicate_by_path,
    first_occurrence_indices,
)

MeasureFn = Callable[[Pixels], Sequence[pa.Array | np.ndarray]]

# Small images are processed in chunks of about this many pixels, to fit in the CPU cache.
_PIXELS_PER_CHUNK = 1 << 18


def filter_valid_rasters(
    rasters: DataFrame, *extra_columns: ColumnOrName, key: str = "image_path"
) -> DataFrame:
    """Keep rasters that match their declared size, selecting ``key``, ``extra_columns`` and the raster columns."""
    return rasters.where(is_valid_raster()).select(key, *extra_columns, *RASTER_COLUMNS)


def flag_invalid_rasters(rasters: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return all rasters, with a ``reason`` and null ``pixels`` for the invalid ones."""
    flagged = rasters.select(
        "image_path",
        *extra_columns,
        raster_validation_error().alias("reason"),
        *RASTER_COLUMNS,
    )
    return flagged.withColumn("pixels", F.when(F.isnull("reason"), F.col("pixels")))


def measure_rasters(
    rasters: DataFrame, measure_fn: MeasureFn, schema: str, key: str = "image_path"
) -> DataFrame:
    """Replace the raster columns with ``total_pixels`` and the output of ``measure_fn``, declared in ``schema``.

    Rasters must be valid or have null ``pixels``; the latter get null metrics. Other columns pass through.
    ``key`` must be non-null. Rows with the same key are deduplicated only within each Arrow batch.
    Streaming DataFrames are supported.
    """
    passthrough_fields = [
        StructField(field.name, field.dataType, nullable=field.name != key)
        for field in rasters.schema
        if field.name not in RASTER_COLUMNS
    ]
    metric_schema = StructType.fromDDL(f"total_pixels int, {schema}")
    passthrough_names = [field.name for field in passthrough_fields]
    output_names = passthrough_names + metric_schema.fieldNames()
    arrow_types = [to_arrow_type(field.dataType) for field in metric_schema]

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_channels, chunk in _chunk_by_channel_count(
                batch, first_occurrence_indices(batch[key])
            ):
                if n_channels:
                    pixels = Pixels.unpack(chunk, n_channels)
                    values = [np.diff(pixels.offsets), *measure_fn(pixels)]
                    columns = [
                        pa.array(value).cast(dtype)
                        for value, dtype in zip(values, arrow_types, strict=True)
                    ]
                else:
                    columns = [pa.nulls(len(chunk), dtype) for dtype in arrow_types]
                yield pa.record_batch(
                    [*chunk.select(passthrough_names).columns, *columns],
                    names=output_names,
                )

    return rasters.mapInArrow(
        measure_batches, StructType([*passthrough_fields, *metric_schema])
    )


def _chunk_by_channel_count(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the rows at ``row_indices`` in chunks of equal channel count, using 0 for rows without pixels."""
    byte_lengths = pc.binary_length(batch["pixels"]).fill_null(0).to_numpy()
    channel_counts = np.where(
        byte_lengths > 0, batch["n_channels"].fill_null(0).to_numpy(), 0
    )[row_indices]
    for n_channels in np.unique(channel_counts).tolist():
        group_indices = row_indices[channel_counts == n_channels]
        for chunk_indices in chunk_indices_by_size(
            byte_lengths[group_indices], max(n_channels, 1) * _PIXELS_PER_CHUNK
        ):
            yield n_channels, batch.take(group_indices[chunk_indices])


def count_colours(
    rasters: DataFrame, step: int = QUANTISED_STEP, key: str = "image_path"
) -> DataFrame:
    """Replace the raster columns with ``total_pixels`` and a ``histogram`` of colours quantised by ``step``."""
    validate_step(step)
    return measure_rasters(
        rasters,
        lambda pixels: [pixels.histogram(step).to_arrow()],
        f"histogram {HISTOGRAM_TYPE}",
        key,
    )


def compute_image_histograms(
    rasters: DataFrame, *extra_columns: ColumnOrName, step: int = QUANTISED_STEP
) -> DataFrame:
    """Return ``image_path``, ``extra_columns``, ``total_pixels`` and ``histogram`` for each distinct valid raster."""
    return deduplicate_by_key(
        count_colours(filter_valid_rasters(rasters, *extra_columns), step)
    )


def compute_scan_histograms(
    scan: DataFrame, *extra_columns: ColumnOrName, step: int = QUANTISED_STEP
) -> DataFrame:
    """Shuffle-free :func:`compute_image_histograms` for a Parquet ``scan``. Each plan branch recomputes the result."""
    return count_colours(
        filter_valid_rasters(deduplicate_by_path(scan), *extra_columns), step
    )


def explode_histograms(images: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return one row per histogram entry, with ``extra_columns``, ``position``, ``colour`` and ``pixel_count``."""
    return images.select(
        *extra_columns,
        F.posexplode("histogram").alias("position", "colour", "pixel_count"),
    )


def is_first_colour() -> Column:
    """Flag each image's first row from :func:`explode_histograms`, so images can be counted while summing pixels."""
    return F.col("position") == 0
