"""Channel and hue histograms per folder, computed from exact pixel values.

The scan task reduces each image to 768 level counts or 13 hue counts, so exact colours are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromatally.functions.colour import CHANNELS, EXACT_STEP
from chromatally.functions.columns import sum_columns
from chromatally.functions.histogram import HISTOGRAM_TYPE
from chromatally.functions.pixels import Pixels, Tally, unpack_channels
from chromatally.functions.shares import percentage
from chromatally.operators.aggregates import with_coverage
from chromatally.operators.copies import deduplicate_by_key
from chromatally.operators.histograms import measure_rasters, filter_valid_rasters

HUE_SECTORS = 12

# A pixel is neutral (has no meaningful hue) if its channel range (max - min) is below this threshold.
NEUTRAL_SPREAD = 16


def compute_channel_histograms(rasters: DataFrame) -> DataFrame:
    """Compute pixel counts and cumulative percentages per folder, RGB channel and level."""
    images = deduplicate_by_key(
        measure_rasters(
            filter_valid_rasters(rasters, "folder"),
            _count_levels,
            f"levels {HISTOGRAM_TYPE}",
        )
    )
    level_counts = (
        images.select("folder", F.explode("levels").alias("slot", "pixel_count"))
        .groupBy("folder", "slot")
        .agg(*sum_columns("pixel_count"))
        .select(
            "folder",
            F.get(F.lit(list(CHANNELS)), F.shiftright("slot", 8)).alias("channel"),
            F.col("slot").bitwiseAND(255).alias("channel_level"),
            "pixel_count",
        )
    )
    channel_window = Window.partitionBy("folder", "channel")
    pixel_sum = F.sum("pixel_count")
    cumulative_percentage = percentage(
        pixel_sum.over(channel_window.orderBy("channel_level")),
        pixel_sum.over(channel_window),
    )
    return level_counts.withColumn("cumulative_percentage", cumulative_percentage)


def _count_levels(pixels: Pixels) -> list[pa.Array]:
    """Count pixels per image and bin, with 256 bins each for red, green and blue, in that order."""
    histogram = pixels.histogram(EXACT_STEP)
    channel_counts = [
        histogram.regroup(levels, 256) for levels in unpack_channels(histogram.keys)
    ]
    return [Tally.from_dense(np.hstack(channel_counts)).to_arrow()]


def compute_hue_coverage(rasters: DataFrame) -> DataFrame:
    """Compute pixel coverage and mean brightness per folder and hue sector. Neutral tones have ``hue_start`` -1."""
    schema = "counts array<int>, brightness array<bigint>"
    images = deduplicate_by_key(
        measure_rasters(filter_valid_rasters(rasters, "folder"), _count_hues, schema)
    )
    bin_index = F.col("slot")
    sector_totals = (
        images.select(
            "folder", "brightness", F.posexplode("counts").alias("slot", "pixel_count")
        )
        .where(F.col("pixel_count") > 0)
        .groupBy("folder", "slot")
        .agg(
            *sum_columns("pixel_count"),
            F.sum(F.get("brightness", bin_index)).alias("brightness"),
        )
    )
    return with_coverage(sector_totals, "pixel_count", ["folder"]).select(
        "folder",
        F.when(bin_index == 0, -1)
        .otherwise((bin_index - 1) * (360 // HUE_SECTORS))
        .alias("hue_start"),
        "pixel_count",
        "coverage_percentage",
        (F.col("brightness") / F.col("pixel_count")).alias("mean_brightness"),
    )


def _count_hues(pixels: Pixels) -> list[pa.Array]:
    """Count pixels and sum brightness per image and bin. Bin 0 holds neutral tones; the rest are the hue sectors."""
    histogram = pixels.histogram(EXACT_STEP)
    red, green, blue = levels = unpack_channels(histogram.keys)
    brightness = levels.max(axis=0)
    chroma = brightness - levels.min(axis=0)
    # Express hue in units of 60 degrees and scale it by chroma to keep the arithmetic in integers.
    scaled_hue = np.select(
        [brightness == red, brightness == green],
        [green - blue, 2 * chroma + blue - red],
        4 * chroma + red - green,
    )
    sector = scaled_hue * HUE_SECTORS // np.maximum(6 * chroma, 1) % HUE_SECTORS
    bin_index = np.where(chroma < NEUTRAL_SPREAD, 0, sector + 1)
    totals = (
        histogram.regroup(bin_index, HUE_SECTORS + 1, weights)
        for weights in (1, brightness)
    )
    return [
        pa.FixedSizeListArray.from_arrays(matrix.ravel(), HUE_SECTORS + 1)
        for matrix in totals
    ]
