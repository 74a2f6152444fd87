"""Per-image colour statistics. They are computed in the scan task, so only the results are shuffled."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import (
    CHANNELS,
    EXACT_STEP,
    QUANTISED_STEP,
    hex_colour,
    format_rgb,
    quantisation_mask,
)
from chromatally.functions.histogram import (
    HISTOGRAM_TYPE,
    min_colours_for_coverage,
    sum_pixel_counts,
    entropy_bits,
    top_n_colours,
    dominant_colour,
)
from chromatally.functions.pixels import Pixels, Tally, unpack_channels
from chromatally.functions.shares import percentage
from chromatally.operators.copies import deduplicate_by_key
from chromatally.operators.coverage import DEFAULT_TOP_COLOURS
from chromatally.operators.histograms import (
    count_colours,
    measure_rasters,
    filter_valid_rasters,
)


def find_dominant_colours(
    rasters: DataFrame, count: int = DEFAULT_TOP_COLOURS
) -> DataFrame:
    """Return each image's top ``count`` quantised colours by pixel count."""
    images = count_colours(filter_valid_rasters(rasters))
    top_colours = deduplicate_by_key(
        images.select(
            "image_path", "total_pixels", top_n_colours(count).alias("leaders")
        )
    )
    return top_colours.select(
        "image_path", "total_pixels", F.posexplode("leaders").alias("position", "entry")
    ).select(
        "image_path",
        (F.col("position") + 1).alias("colour_rank"),
        hex_colour("entry.colour"),
        format_rgb("entry.colour"),
        "entry.pixel_count",
        percentage("entry.pixel_count", "total_pixels").alias("coverage_percentage"),
    )


def summarise_image_colours(rasters: DataFrame) -> DataFrame:
    """Return each image's mean colour and four colour diversity metrics."""
    schema = f"red bigint, green bigint, blue bigint, exact_colours int, histogram {HISTOGRAM_TYPE}"
    total_pixels = F.col("total_pixels")
    summaries = measure_rasters(
        filter_valid_rasters(rasters), _compute_colour_stats, schema
    ).select(
        "image_path",
        total_pixels.cast("bigint").alias("pixel_count"),
        *(
            (F.col(channel) / total_pixels).alias(f"mean_{channel}")
            for channel in CHANNELS
        ),
        "exact_colours",
        F.size("histogram").alias("colours"),
        min_colours_for_coverage(90).alias("colours_for_90"),
        entropy_bits().alias("entropy_bits"),
    )
    return deduplicate_by_key(summaries)


def _compute_colour_stats(pixels: Pixels) -> list[pa.Array | np.ndarray]:
    """Return the three channel sums, the number of distinct exact colours and the quantised histogram."""
    exact = pixels.histogram(EXACT_STEP)
    channel_sums = np.add.reduceat(
        unpack_channels(exact.keys) * exact.counts, exact.offsets[:-1], axis=1
    )
    return [
        *channel_sums,
        np.diff(exact.offsets),
        pixels.histogram(QUANTISED_STEP).to_arrow(),
    ]


def _remove_backdrops(rasters: DataFrame) -> DataFrame:
    """Return each image's ``backdrop`` (its most common border colour) and a ``histogram`` excluding that colour."""
    schema = f"histogram {HISTOGRAM_TYPE}, border {HISTOGRAM_TYPE}"
    return (
        measure_rasters(rasters, _count_image_and_border_colours, schema)
        .withColumn("backdrop", dominant_colour("border"))
        .withColumn(
            "histogram",
            F.map_filter("histogram", lambda colour, _: colour != F.col("backdrop")),
        )
        .drop("border")
    )


def compute_subject_histograms(rasters: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one histogram per distinct image, excluding its backdrop, for foreground-only coverage tables."""
    return deduplicate_by_key(
        _remove_backdrops(filter_valid_rasters(rasters, *extra_columns))
    )


def summarise_foregrounds(rasters: DataFrame) -> DataFrame:
    """Return each image's backdrop colour and the size and dominant colour of its foreground."""
    summaries = _remove_backdrops(filter_valid_rasters(rasters)).select(
        "image_path",
        "total_pixels",
        "backdrop",
        sum_pixel_counts().alias("foreground_pixels"),
        dominant_colour().alias("subject"),
        F.zeroifnull(F.array_max(F.map_values("histogram")))
        .cast("bigint")
        .alias("subject_pixels"),
    )
    return deduplicate_by_key(summaries).select(
        "image_path",
        hex_colour("backdrop").alias("backdrop_colour"),
        "foreground_pixels",
        percentage("foreground_pixels", "total_pixels").alias("foreground_percentage"),
        hex_colour("subject").alias("subject_colour"),
        "subject_pixels",
    )


def _count_image_and_border_colours(pixels: Pixels) -> list[pa.Array]:
    """Return quantised histograms of the whole image and of its one-pixel border."""
    row, column = pixels.positions()
    last_row, last_column = (
        pixels.per_pixel(pixels.column(dimension) - 1)
        for dimension in ("height", "width")
    )
    border = np.flatnonzero(
        (row == 0) | (row == last_row) | (column == 0) | (column == last_column)
    )
    border_histogram = Tally.of(
        pixels.colours[border] & quantisation_mask(QUANTISED_STEP),
        np.searchsorted(border, pixels.offsets),
    )
    return [pixels.histogram(QUANTISED_STEP).to_arrow(), border_histogram.to_arrow()]
