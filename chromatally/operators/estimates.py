"""Approximate aggregations with known error bounds, for metrics that are expensive to compute exactly."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import (
    EXACT_STEP,
    QUANTISED_STEP,
    hex_colour,
    quantisation_mask,
)
from chromatally.functions.columns import sum_columns
from chromatally.functions.histogram import HISTOGRAM_TYPE
from chromatally.functions.pixels import Pixels, Tally
from chromatally.functions.shares import percentage
from chromatally.operators.aggregates import with_coverage, with_grand_totals
from chromatally.operators.copies import deduplicate_by_key
from chromatally.operators.coverage import aggregate_colour_totals
from chromatally.operators.histograms import (
    explode_histograms,
    count_colours,
    is_first_colour,
    measure_rasters,
    filter_valid_rasters,
)


def estimate_distinct_colours(rasters: DataFrame, precision: int = 15) -> DataFrame:
    """Count images and pixels and estimate distinct exact colours per folder, with a grand total under a null folder.

    The estimate uses a HyperLogLog sketch of ``2 ** precision`` registers, with a standard error of 0.6% by
    default. Duplicates do not affect a sketch, so colours are sketched in the scan task and never shuffled.
    Only each image's first colour row keeps its path, so that the image is counted once.
    """
    images = count_colours(filter_valid_rasters(rasters, "folder"), EXACT_STEP)
    partial_sketches = (
        explode_histograms(images, "folder", "image_path", "total_pixels")
        .groupBy(
            "folder", F.when(is_first_colour(), F.col("image_path")).alias("image_path")
        )
        .agg(
            F.max(F.when(is_first_colour(), F.col("total_pixels"))).alias(
                "total_pixels"
            ),
            F.hll_sketch_agg("colour", precision).alias("sketch"),
        )
    )
    merge_aggs = F.zeroifnull(F.sum("total_pixels")).alias(
        "total_pixels"
    ), F.hll_union_agg("sketch").alias("sketch")
    folder_totals = partial_sketches.groupBy("folder").agg(
        F.count("image_path").alias("images"), *merge_aggs
    )
    grand_total = folder_totals.agg(
        F.zeroifnull(F.sum("images")).alias("images"), *merge_aggs
    )
    estimate = F.when(F.col("images") > 0, F.hll_sketch_estimate("sketch")).otherwise(0)
    return folder_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "folder", "images", "total_pixels", estimate.alias("estimated_colours")
    )


def find_heavy_hitter_colours(
    rasters: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return every exact colour with at least ``min_share`` of all pixels, and none with less than half of that.

    Colours with a local share below ``min_share / 4`` are pruned per image and again per batch. A colour's
    overall share is therefore underestimated by less than ``min_share / 2``, and each image or batch emits at
    most ``4 / min_share`` colours.
    """
    prune_threshold = min_share / 4
    pruned = measure_rasters(
        filter_valid_rasters(rasters),
        partial(_count_frequent_colours, prune_threshold),
        f"histogram {HISTOGRAM_TYPE}",
    )
    batch_counts = (
        deduplicate_by_key(pruned)
        .drop("image_path")
        .mapInArrow(
            partial(_merge_frequent_colours, negligible=prune_threshold),
            "colour int, pixels bigint",
        )
    )
    totals = with_grand_totals(
        batch_counts.groupBy("colour").agg(*sum_columns("pixels")), "pixels"
    )
    # A plain filter on colour would be pushed below the shuffle, so the grand total could not reuse the exchange.
    colour_pixels = F.when(F.isnotnull("colour"), F.col("pixels")).otherwise(0)
    return totals.where(
        colour_pixels / F.col("overall.pixels") >= min_share / 2
    ).select(
        hex_colour(),
        F.col("pixels").alias("estimated_pixels"),
        F.col("overall.pixels").alias("total_pixels"),
    )


def _count_frequent_colours(negligible: float, pixels: Pixels) -> list[pa.Array]:
    histograms = pixels.histogram(EXACT_STEP)
    min_counts = (negligible * np.diff(pixels.offsets))[histograms.owners()]
    return [histograms.where(histograms.counts >= min_counts).to_arrow()]


def _merge_frequent_colours(
    batches: Iterator[pa.RecordBatch], negligible: float
) -> Iterator[pa.RecordBatch]:
    """Yield pixel counts for each batch's frequent colours, with all remaining pixels under a null colour."""
    for batch in batches:
        entries = Tally.from_arrow(batch["histogram"])
        total = batch["total_pixels"].to_numpy().sum(dtype=np.int64)
        colours, inverse = np.unique(entries.keys, return_inverse=True)
        pixel_counts = np.bincount(inverse, entries.counts, len(colours)).astype(
            np.int64
        )
        is_frequent = pixel_counts >= negligible * total
        yield pa.record_batch(
            {
                "colour": pa.array([*colours[is_frequent], None], pa.int32()),
                "pixels": np.append(
                    pixel_counts[is_frequent], total - pixel_counts[is_frequent].sum()
                ),
            }
        )


def estimate_coverage_quantiles(
    images: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate each colour's coverage quantiles over the images containing it, with rank error ``1 / accuracy``."""
    coverage = percentage("pixel_count", "total_pixels")
    fractions = [percent / 100 for percent in percents]
    colour_quantiles = (
        explode_histograms(images, "total_pixels")
        .groupBy("colour")
        .agg(
            F.count("*").alias("images"),
            F.percentile_approx(coverage, fractions, accuracy).alias("quantiles"),
        )
    )
    quantile_columns = (
        F.get("quantiles", index).alias(f"p{percent}")
        for index, percent in enumerate(percents)
    )
    return colour_quantiles.select(hex_colour(), "images", *quantile_columns)


def estimate_coverage_from_sample(
    rasters: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the global colour table from a Bernoulli sample that keeps each pixel with probability ``fraction``.

    Sampling depends only on the seed, the image path and the pixel position, so the result is deterministic
    regardless of input order or task retries.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}.")
    salted = filter_valid_rasters(
        rasters, F.xxhash64("image_path", F.lit(seed).cast("bigint")).alias("salt")
    )
    images = measure_rasters(
        salted, partial(_count_sampled_colours, fraction), f"histogram {HISTOGRAM_TYPE}"
    )
    sampled_pixels = F.col("total_pixel_count")
    return with_coverage(
        aggregate_colour_totals(deduplicate_by_key(images.drop("salt"))),
        "total_pixel_count",
    ).select(
        hex_colour(),
        sampled_pixels.alias("sampled_pixels"),
        F.rint(sampled_pixels / fraction).cast("bigint").alias("estimated_pixels"),
        "coverage_percentage",
    )


def _count_sampled_colours(fraction: float, pixels: Pixels) -> list[pa.Array]:
    counters = pixels.per_pixel(
        pixels.column("salt") - pixels.offsets[:-1]
    ) + np.arange(len(pixels.colours))
    indices = np.flatnonzero(
        _splitmix64(counters.view(np.uint64)) >> 11 < int(fraction * 2**53)
    )
    sample = Tally.of(
        pixels.colours[indices] & quantisation_mask(QUANTISED_STEP),
        np.searchsorted(indices, pixels.offsets),
    )
    return [sample.to_arrow()]


def _splitmix64(counters: np.ndarray) -> np.ndarray:
    """Hash counters to uniformly distributed 64-bit integers using the SplitMix64 constants."""
    bits = counters * 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31
