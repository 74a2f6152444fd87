"""K-means palettes fitted to exact pixel colours, independent of quantisation bin boundaries.

Both global and per-image palettes are seeded with the most frequent quantised colours and use integer arithmetic,
so the result is deterministic regardless of partitioning.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import (
    EXACT_STEP,
    QUANTISED_STEP,
    hex_colour,
    quantise,
)
from chromatally.functions.pixels import (
    Pixels,
    Tally,
    unpack_channels,
    find_nearest_colours,
    pack_channels,
)
from chromatally.functions.shares import percentage
from chromatally.operators.copies import deduplicate_by_key
from chromatally.operators.coverage import aggregate_colour_totals
from chromatally.operators.histograms import (
    measure_rasters,
    compute_scan_histograms,
    filter_valid_rasters,
)
from chromatally.operators.matrices import sum_over_batches
from chromatally.workspace import materialise

# Sentinel channel value for unseeded centres, far enough out of range that no pixel is assigned to them.
_UNUSED_CENTRE = 1024


def _update_centres(
    centres: np.ndarray, channel_sums: np.ndarray, pixels: np.ndarray
) -> np.ndarray:
    """Move each centre to the mean of its pixels, rounding half up. Centres of empty clusters are unchanged."""
    means = (2 * channel_sums + pixels) // np.maximum(2 * pixels, 1)
    return np.where(pixels > 0, means, centres).astype(np.int32)


def fit_global_palette(
    rasters: DataFrame, size: int = 10, max_iterations: int = 20
) -> DataFrame:
    """Fit one palette to a Parquet scan of ``rasters``, with pixel count, coverage and squared error per centre.

    Pixels are read once. K-means iterates over the archive's exact colour totals (at most 16.7 million, regardless
    of archive size), packed into one block of at most 4096 per quantised colour.
    """
    blocks = materialise(
        aggregate_colour_totals(compute_scan_histograms(rasters, step=EXACT_STEP))
        .groupBy(quantise("colour").alias("block"))
        .agg(
            F.sum("total_pixel_count").alias("pixels"),
            F.collect_list("colour").alias("colours"),
            F.collect_list("total_pixel_count").alias("counts"),
        )
    )
    seeds = (
        blocks.orderBy(F.desc("pixels"), "block").select("block").limit(size).collect()
    )
    centres = unpack_channels(np.array([seed.block for seed in seeds], np.int32))
    sums = np.zeros((5, len(seeds)), np.int64)
    for iteration in range(max_iterations + 1 if seeds else 0):
        sums = sum_over_batches(
            blocks, partial(_sum_by_centre, centres), np.zeros_like(sums)
        )
        new_centres = _update_centres(centres, sums[:3], sums[3])
        if iteration == max_iterations or np.array_equal(new_centres, centres):
            break
        centres = new_centres
    palette = pa.table(
        {
            "centre": np.arange(1, len(seeds) + 1, dtype=np.int32),
            "colour": pack_channels(centres),
            "pixel_count": sums[3],
            "squared_error": sums[4],
        }
    )
    coverage = percentage("pixel_count", F.lit(int(sums[3].sum())))
    return rasters.sparkSession.createDataFrame(palette).select(
        "centre",
        hex_colour(),
        "pixel_count",
        coverage.alias("coverage_percentage"),
        "squared_error",
    )


def _sum_by_centre(centres: np.ndarray, blocks: pa.RecordBatch) -> np.ndarray:
    """Return five rows of sums over each centre's pixels: red, green, blue, pixel count and squared distance."""
    channels = unpack_channels(blocks["colours"].flatten().to_numpy())
    counts = blocks["counts"].flatten().to_numpy()
    assignments, distances = find_nearest_colours(channels, centres.T)
    sums = np.zeros((5, centres.shape[1]), np.int64)
    for row, values in zip(sums, (*channels, 1, distances)):
        np.add.at(row, assignments, counts * values)
    return sums


def fit_image_palettes(
    rasters: DataFrame, size: int = 5, max_iterations: int = 10
) -> DataFrame:
    """Fit a palette to each image, with the number of pixels assigned to each centre."""
    fit = partial(_fit_palettes, size=size, max_iterations=max_iterations)
    palettes = deduplicate_by_key(
        measure_rasters(
            filter_valid_rasters(rasters),
            fit,
            "colours array<int>, counts array<bigint>",
        )
    )
    return palettes.select(
        "image_path", "counts", F.posexplode("colours").alias("position", "colour")
    ).select(
        "image_path",
        (F.col("position") + 1).alias("centre"),
        hex_colour(),
        F.get("counts", "position").alias("pixel_count"),
    )


def _fit_palettes(pixels: Pixels, size: int, max_iterations: int) -> list[pa.Array]:
    """Run vectorised k-means on a batch of images. ``centres`` is indexed by channel, image and centre."""
    quantised = pixels.histogram(QUANTISED_STEP)
    image_indices = quantised.owners()
    ranked_colours = quantised.keys[
        np.lexsort((quantised.keys, -quantised.counts, image_indices))
    ]
    rank = np.arange(len(image_indices)) - quantised.offsets[image_indices]
    seed_indices = image_indices[rank < size], rank[rank < size]
    centres = np.full((3, quantised.images, size), _UNUSED_CENTRE, np.int32)
    centres[:, seed_indices[0], seed_indices[1]] = unpack_channels(
        ranked_colours[rank < size]
    )

    exact = unconverged = pixels.histogram(EXACT_STEP)
    for _ in range(max_iterations):
        assignments = _assign_to_centres(unconverged, centres)
        channel_sums = [
            unconverged.regroup(assignments, size, channel)
            for channel in unpack_channels(unconverged.keys)
        ]
        previous = centres
        centres = _update_centres(
            centres, np.stack(channel_sums), unconverged.regroup(assignments, size)
        )
        unconverged = unconverged.where(
            (previous != centres).any(axis=(0, 2))[unconverged.owners()]
        )
    counts = exact.regroup(_assign_to_centres(exact, centres), size)
    seeds = quantised.where(rank < size)
    return [
        seeds.lists_of(pack_channels(centres)[seed_indices]),
        seeds.lists_of(counts[seed_indices]),
    ]


def _assign_to_centres(colours: Tally, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre in the same image for each histogram entry."""
    entries_per_image = np.diff(colours.offsets)
    candidate_centres = (
        np.repeat(centre, entries_per_image, axis=1)
        for centre in centres.transpose(2, 0, 1)
    )
    return find_nearest_colours(unpack_channels(colours.keys), candidate_centres)[0]
