"""Quantised colour statistics per folder.

Images are pre-aggregated by folder and colour before any grouping by folder alone. This limits each folder to
4096 rows, regardless of its image count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromatally.functions.colour import grid_cell_index, hex_colour
from chromatally.functions.columns import sum_columns
from chromatally.functions.paths import ancestor_directories
from chromatally.functions.shares import (
    descending_order,
    fraction_sort_keys,
    percentage,
    reaches_percent,
)
from chromatally.operators.aggregates import with_grand_totals
from chromatally.operators.coverage import (
    aggregate_colour_totals,
    most_common_colour,
    global_colours,
)
from chromatally.operators.histograms import explode_histograms, is_first_colour
from chromatally.operators.joins import ROWS_PER_SHARD, join_salted
from chromatally.operators.ranking import top_per_group


def rank_colours_by_folder(images: DataFrame) -> DataFrame:
    """Return each folder's colour table, ranked by coverage."""
    by_coverage = Window.partitionBy("folder").orderBy(
        F.desc("total_pixel_count"), "hex_colour"
    )
    return global_colours(images, ["folder"]).withColumn(
        "colour_rank", F.row_number().over(by_coverage)
    )


def roll_up_folder_tree(images: DataFrame) -> DataFrame:
    """Return image, pixel and colour totals for each directory, including its subdirectories."""
    is_own_folder = F.col("directory") == F.col("folder")
    directory_colours = (
        aggregate_colour_totals(
            images, ["folder"], images=F.count_if(is_first_colour())
        )
        .withColumn("directory", F.explode(ancestor_directories("folder")))
        .groupBy("directory", "colour")
        .agg(
            F.sum("total_pixel_count").alias("pixels"),
            F.sum("images").alias("images"),
            F.sum(F.when(is_own_folder, F.col("images")).otherwise(0)).alias(
                "own_images"
            ),
        )
    )
    return directory_colours.groupBy("directory").agg(
        *sum_columns("images", "own_images"),
        F.sum("pixels").alias("total_pixels"),
        F.count("*").alias("colours"),
        hex_colour(most_common_colour("colour", "pixels")).alias("top_colour"),
        percentage(F.max("pixels"), F.sum("pixels")).alias("top_coverage_percentage"),
    )


def find_signature_colours(
    images: DataFrame, count: int = 5, min_percent: int = 1
) -> DataFrame:
    """Return each folder's top colours by lift over the archive, among those covering at least ``min_percent``."""
    folder_totals = aggregate_colour_totals(images, ["folder"])
    global_totals = with_grand_totals(
        folder_totals.groupBy("colour").agg(
            F.sum("total_pixel_count").alias("everywhere")
        ),
        "everywhere",
    )
    candidates = (
        folder_totals.withColumn(
            "folder_pixels",
            F.sum("total_pixel_count").over(Window.partitionBy("folder")),
        ).where(reaches_percent("total_pixel_count", "folder_pixels", min_percent))
        # Safe to broadcast: one row per colour, at most 4096 rows.
        .join(F.broadcast(global_totals), "colour")
    )
    # Within a folder, lift is proportional to the fraction of a colour's pixels that are in that folder.
    by_lift = descending_order(
        fraction_sort_keys("total_pixel_count", "everywhere", denominator_bits=62)
    )
    folder_percentage = percentage("total_pixel_count", "folder_pixels")
    global_percentage = percentage("everywhere", "overall.everywhere")
    return top_per_group(
        candidates, "folder", [*by_lift, "colour"], count, "lift_rank"
    ).select(
        "folder",
        "lift_rank",
        hex_colour(),
        folder_percentage.alias("folder_percentage"),
        global_percentage.alias("global_percentage"),
        (folder_percentage / global_percentage).alias("lift"),
    )


def find_colour_outliers(
    images: DataFrame, count: int = 3, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Return the ``count`` images per folder with the lowest colour overlap with the rest of that folder.

    Each image is compared with its folder's leave-one-out totals, which avoids pairwise comparisons, and large
    folders are salted into shards. Overlap is the histogram intersection: the smaller of the two shares, summed
    over all colours. It is ranked as an exact fraction so that rounding cannot affect ties.
    """
    folder_histograms = _aggregate_folder_colours(images).where(F.col("images") > 1)
    joined = join_salted(
        images, folder_histograms, "folder", "images", "image_path", rows_per_shard
    )
    image_pixels = F.col("pixel_count")
    image_total = F.col("total_pixels")
    other_pixels = F.get("pool", grid_cell_index("colour")) - image_pixels
    other_total = F.col("folder_pixels") - image_total
    overlaps = (
        explode_histograms(
            joined, "folder", "image_path", "total_pixels", "folder_pixels", "pool"
        )
        .groupBy("folder", "image_path", "total_pixels", "folder_pixels")
        .agg(
            F.sum(
                F.least(
                    _multiply_counts(image_pixels, other_total),
                    _multiply_counts(image_total, other_pixels),
                )
            ).alias("numerator")
        )
        .withColumn("denominator", _multiply_counts(image_total, other_total))
    )
    by_overlap = fraction_sort_keys("numerator", "denominator", denominator_bits=84)
    overlap = F.col("numerator").cast("double") / F.col("denominator").cast("double")
    outliers = top_per_group(
        overlaps, "folder", [*by_overlap, "image_path"], count, "outlier_rank"
    )
    return outliers.select(
        "folder", "outlier_rank", "image_path", overlap.alias("overlap")
    )


def _aggregate_folder_colours(images: DataFrame) -> DataFrame:
    """Return one row per folder, with ``pool`` as a dense array of pixel counts indexed by colour grid cell."""
    cell = F.struct(
        grid_cell_index("colour").alias("cell"),
        F.col("total_pixel_count").alias("pixels"),
    )
    folder_totals = (
        aggregate_colour_totals(
            images, ["folder"], images=F.count_if(is_first_colour())
        )
        .groupBy("folder")
        .agg(
            F.sum("images").alias("images"),
            F.sum("total_pixel_count").alias("folder_pixels"),
            F.sort_array(F.collect_list(cell)).alias("cells"),
        )
    )

    def pad_missing_cells(entry: Column, index: Column) -> Column:
        gap_start = F.zeroifnull(F.get("cells", index - 1).cell + 1)
        return F.array_append(
            F.array_repeat(F.lit(0).cast("bigint"), entry.cell - gap_start),
            entry.pixels,
        )

    return folder_totals.withColumn(
        "pool", F.flatten(F.transform("cells", pad_missing_cells))
    ).drop("cells")


def _multiply_counts(image_pixels: Column, folder_pixels: Column) -> Column:
    """Multiply an image-level count by a folder-level count exactly, using decimals to avoid overflow."""
    return image_pixels.cast("decimal(10,0)") * folder_pixels
