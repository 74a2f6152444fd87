"""Statistics of colours over the whole archive, beyond their share of pixels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import (
    EXACT_STEP,
    QUANTISED_STEP,
    VALID_STEPS,
    channel_differences,
    hex_colour,
    quantise,
    squared_norm,
    quantisation_mask,
)
from chromatally.functions.columns import sum_columns
from chromatally.functions.histogram import HISTOGRAM_TYPE
from chromatally.functions.pixels import Pixels, Tally
from chromatally.functions.shares import percentage, reaches_percent, share_sort_key
from chromatally.operators.aggregates import with_grand_totals
from chromatally.operators.copies import deduplicate_by_key
from chromatally.operators.coverage import aggregate_colour_totals, most_common_colour
from chromatally.operators.histograms import (
    explode_histograms,
    measure_rasters,
    filter_valid_rasters,
)


def _image_count_subquery(images: DataFrame) -> Column:
    """A subquery that counts ``images``. As it names a measured column, it shares their shuffle and reads no pixels."""
    return images.select(F.count("total_pixels")).scalar()


def compute_prevalence(images: DataFrame) -> DataFrame:
    """How many images have each quantised colour, its mean coverage and the image that it covers most.

    The peak is found as a number and then looked up among at most 4096 broadcast rows, which spares sorting all
    entries by path.
    """
    entries = explode_histograms(images, "image_path", "total_pixels").withColumns(
        {
            "coverage": percentage("pixel_count", "total_pixels"),
            "share": share_sort_key("pixel_count", "total_pixels"),
        }
    )
    colours = entries.groupBy("colour").agg(
        F.count("*").alias("images"),
        F.sum("coverage").alias("coverage_sum"),
        F.max("share").alias("share"),
    )
    peaks = (
        entries.join(F.broadcast(colours), ["colour", "share"])
        .groupBy("colour", "images", "coverage_sum")
        .agg(
            F.max("coverage").alias("peak_coverage"),
            F.min("image_path").alias("peak_image"),
        )
    )
    return peaks.withColumn("all_images", _image_count_subquery(images)).select(
        hex_colour(),
        "images",
        percentage("images", "all_images").alias("image_percentage"),
        (F.col("coverage_sum") / F.col("all_images")).alias("mean_coverage"),
        "peak_coverage",
        "peak_image",
    )


def compute_cooccurrence(images: DataFrame, min_percent: int = 5) -> DataFrame:
    """How often two quantised colours are both prominent in an image, and the lift over chance.

    A prominent colour covers ``min_percent`` of an image, so at 5% an image has at most 20 of them. Images with the
    same prominent colours are counted together before any pair is formed.
    """
    prominent = F.map_filter(
        "histogram",
        lambda _, pixels: reaches_percent(pixels, "total_pixels", min_percent),
    )
    looks = images.groupBy(F.map_keys(prominent).alias("colours")).agg(
        F.count("*").alias("images")
    )
    # One row for each of at most 4096 colours.
    singles = F.broadcast(
        looks.withColumn("colour", F.explode("colours"))
        .groupBy("colour")
        .agg(*sum_columns("images"))
    )
    greater_colours = F.slice("colours", F.col("position") + 2, F.size("colours"))
    pairs = (
        looks.select(
            "images", "colours", F.posexplode("colours").alias("position", "a")
        )
        .withColumn("b", F.explode(greater_colours))
        .groupBy("a", "b")
        .agg(F.sum("images").alias("images_both"))
    )
    both, first, second = (
        F.col(name).cast("double") for name in ("images_both", "images_a", "images_b")
    )
    return (
        pairs.join(singles.toDF("a", "images_a"), "a")
        .join(singles.toDF("b", "images_b"), "b")
        .select(
            hex_colour("a").alias("colour_a"),
            hex_colour("b").alias("colour_b"),
            "images_both",
            "images_a",
            "images_b",
            (both * _image_count_subquery(images) / (first * second)).alias("lift"),
        )
    )


def sweep_quantisation_steps(rasters: DataFrame) -> DataFrame:
    """For every quantising step, the colours and detailed rows that it leaves and the error that it causes.

    The pixels are read once. All steps are worked out from the archive's exact colour totals.
    """
    schema = f"histogram {HISTOGRAM_TYPE}, colours_by_step array<int>"
    images = deduplicate_by_key(
        measure_rasters(filter_valid_rasters(rasters), _count_at_every_step, schema)
    )
    at_every_step = F.array(*(quantise("colour", step) for step in VALID_STEPS))
    loss = F.col("total_pixel_count").cast("double") * squared_norm(
        channel_differences("colour", "floored")
    )
    colours = (
        aggregate_colour_totals(images)
        .select("*", F.posexplode(at_every_step).alias("step_number", "floored"))
        .groupBy("step_number", "floored")
        .agg(F.sum("total_pixel_count").alias("pixels"), F.sum(loss).alias("loss"))
    )
    steps = colours.groupBy("step_number").agg(
        F.count("*").alias("colours"),
        hex_colour(most_common_colour("floored", "pixels")).alias("top_colour"),
        percentage(F.max("pixels"), F.sum("pixels")).alias("top_coverage_percentage"),
        (F.sum("loss") / (F.sum("pixels") * 3)).alias("mean_squared_error"),
    )
    # One row per step.
    table_sizes = (
        images.select(
            F.posexplode("colours_by_step").alias("step_number", "detailed_rows")
        )
        .groupBy("step_number")
        .agg(*sum_columns("detailed_rows"))
    )
    return steps.join(F.broadcast(table_sizes), "step_number").select(
        F.get(F.lit(list(VALID_STEPS)), "step_number").alias("step"),
        "colours",
        "detailed_rows",
        "top_colour",
        "top_coverage_percentage",
        "mean_squared_error",
    )


def _count_at_every_step(pixels: Pixels) -> list[pa.Array]:
    """The exact histogram, and how many colours each step leaves of it."""
    tallies = [pixels.histogram(EXACT_STEP)]
    for step in VALID_STEPS[1:]:
        tallies.append(
            Tally.of(tallies[-1].keys & quantisation_mask(step), tallies[-1].offsets)
        )
    distinct = np.column_stack([np.diff(tally.offsets) for tally in tallies])
    return [
        tallies[0].to_arrow(),
        pa.FixedSizeListArray.from_arrays(distinct.ravel(), len(VALID_STEPS)),
    ]


def compute_alpha_weighted_coverage(rasters: DataFrame) -> DataFrame:
    """Each quantised colour's share of all pixels beside its share of all opacity, which is what a viewer sees."""
    schema = f"histogram {HISTOGRAM_TYPE}, opacity array<bigint>"
    images = deduplicate_by_key(
        measure_rasters(filter_valid_rasters(rasters), _count_opacity, schema)
    )
    totals = (
        explode_histograms(images, "opacity")
        .groupBy("colour")
        .agg(
            F.sum("pixel_count").alias("total_pixel_count"),
            F.sum(F.get("opacity", "position")).alias("opacity_sum"),
        )
    )
    return with_grand_totals(totals, "total_pixel_count", "opacity_sum").select(
        hex_colour(),
        "total_pixel_count",
        percentage("total_pixel_count", "overall.total_pixel_count").alias(
            "coverage_percentage"
        ),
        "opacity_sum",
        percentage("opacity_sum", "overall.opacity_sum").alias("visible_percentage"),
    )


def _count_opacity(pixels: Pixels) -> list[pa.Array]:
    """The quantised histogram, and the summed opacity of each of its entries."""
    colours = pixels.histogram(QUANTISED_STEP)
    if pixels.opacity is None:
        opacity = colours.counts * 255
    else:
        owners = pixels.per_pixel(np.arange(colours.images))
        entries = colours.find(
            owners, pixels.colours & quantisation_mask(QUANTISED_STEP)
        )
        opacity = np.bincount(entries, pixels.opacity).astype(np.int64)
    return [colours.to_arrow(), colours.lists_of(opacity)]
