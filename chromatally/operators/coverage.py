"""Build the result tables of a colour analysis from per-image histograms.

``images`` always has one row per distinct image with ``image_path``, ``total_pixels`` and ``histogram``. For failed
images, the last two are null and ``reason`` holds the failure reason.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import colour_labels, hex_colour, format_rgb
from chromatally.functions.shares import percentage, format_percentage
from chromatally.operators.aggregates import with_coverage
from chromatally.operators.histograms import explode_histograms
from chromatally.operators.ranking import range_partition, with_running_values

DEFAULT_TOP_COLOURS = 10

DETAILED_SCHEMA = "image_path string, hex_colour string, rgb string, pixel_count int"
GLOBAL_SCHEMA = "hex_colour string, rgb string, total_pixel_count bigint, coverage_percentage double"
IMAGE_DATA_TYPE = "struct<colours:array<struct<hex_colour:string,rgb:string,pixel_count:int>>,total_pixels:int>"


class ColourTables(NamedTuple):
    """The result tables of one analysis. Field names are also used as the output table names."""

    global_colours: DataFrame
    per_image_stats: DataFrame
    detailed_colours: DataFrame
    failed_images: DataFrame


def build_colour_tables(
    images: DataFrame, by: Sequence[str] = (), is_quantised: bool = True
) -> ColourTables:
    """Build all result tables from analysed ``images``, with totals and coverage computed per ``by`` group."""
    return ColourTables(
        sorted_global_colours(images, by, is_quantised),
        per_image_stats(images, *by),
        detailed_colours(images, *by),
        failed_images(images, *by),
    )


def detailed_colours(images: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per image and colour, with its pixel count."""
    return explode_histograms(images, *keep_cols, "image_path").select(
        *keep_cols, "image_path", *colour_labels(), "pixel_count"
    )


def per_image_stats(images: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the pixel count of each successfully analysed image."""
    valid_images = images.where(F.isnotnull("total_pixels"))
    return valid_images.select(
        *keep_cols,
        "image_path",
        F.col("total_pixels").cast("bigint").alias("pixel_count"),
    )


def failed_images(images: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the images that failed analysis, with their ``reason`` and, for file inputs, their ``cause``."""
    error_cols = (name for name in ("reason", "cause") if name in images.columns)
    return images.where(F.isnotnull("reason")).select(
        *keep_cols, "image_path", *error_cols
    )


def image_data_struct() -> Column:
    """Build an ``IMAGE_DATA_TYPE`` struct of an image's colours, in ascending order, and its total pixel count."""
    colours = F.transform(
        F.map_entries("histogram"),
        lambda entry: F.struct(
            hex_colour(entry.key),
            format_rgb(entry.key),
            entry.value.alias("pixel_count"),
        ),
    )
    return F.struct(colours.alias("colours"), "total_pixels")


def build_nested_results(images: DataFrame) -> DataFrame:
    """Return each image's full result as a nested ``image_data`` struct."""
    return images.select("image_path", image_data_struct().alias("image_data"))


def aggregate_colour_totals(
    images: DataFrame, /, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute ``total_pixel_count`` and any ``extra_aggs`` per group and packed ``colour``.

    With partial aggregation, each task shuffles at most one row per group and colour.
    """
    aggregates = {"total_pixel_count": F.sum("pixel_count"), **extra_aggs}
    grouped = explode_histograms(images, *by).groupBy(*by, "colour")
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def global_colours(images: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each colour's pixel count and coverage percentage, overall or per ``by`` group."""
    return build_coverage_table(aggregate_colour_totals(images, by), by)


def sorted_global_colours(
    images: DataFrame, by: Sequence[str] = (), is_quantised: bool = True
) -> DataFrame:
    """Return :func:`global_colours` in output order: descending coverage, with ties broken by ascending colour."""
    coverage = with_coverage(
        aggregate_colour_totals(images, by),
        "total_pixel_count",
        by,
        None if is_quantised else "colour",
    )
    return _select_labelled_columns(
        coverage.orderBy(*by, F.desc("total_pixel_count"), "colour"), by
    )


def build_coverage_table(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a global colour table from ``total_pixel_count`` per group and packed colour."""
    return _select_labelled_columns(with_coverage(totals, "total_pixel_count", by), by)


def _select_labelled_columns(coverage: DataFrame, by: Sequence[str]) -> DataFrame:
    return coverage.select(
        *by, *colour_labels(), "total_pixel_count", "coverage_percentage"
    )


def most_common_colour(colour_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the colour with the highest pixel count.

    Expects one row per colour. Ties are broken by the smallest colour.
    """
    return F.min_by(colour_col, F.struct(F.negate(count_col), colour_col))


def build_top_colours_report(
    colours: DataFrame, top_n: int = DEFAULT_TOP_COLOURS
) -> DataFrame:
    """Return the ``top_n`` most common colours of a global colour table, with rank and formatted coverage.

    Each task emits only its local top N rows, and only the global top N are collected into an array for ranking.
    """
    top_colours = colours.orderBy(F.desc("total_pixel_count"), "hex_colour").limit(
        max(top_n, 0)
    )
    entry = F.struct(
        F.negate("total_pixel_count").alias("sort_key"),
        "hex_colour",
        "rgb",
        "total_pixel_count",
        "coverage_percentage",
    )
    ranked = top_colours.select(
        F.posexplode(F.sort_array(F.collect_list(entry))).alias("position", "entry")
    )
    return ranked.select(
        (F.col("position") + 1).alias("colour_rank"),
        "entry.*",
        format_percentage("entry.coverage_percentage").alias("coverage_text"),
    ).drop("sort_key")


def rank_colours_globally(images: DataFrame) -> DataFrame:
    """Compute each colour's rank and cumulative coverage. Runs in parallel, even with all 16.7 million colours."""
    sort_keys = [F.negate("total_pixel_count"), "colour"]
    totals = range_partition(aggregate_colour_totals(images), sort_keys)
    ranked = with_running_values(
        totals,
        sort_keys,
        sums={"colour_rank": F.lit(1), "running_pixels": "total_pixel_count"},
    )
    return ranked.withColumn(
        "all_pixels", totals.select(F.sum("total_pixel_count")).scalar()
    ).select(
        *colour_labels(),
        "total_pixel_count",
        percentage("total_pixel_count", "all_pixels").alias("coverage_percentage"),
        "colour_rank",
        percentage("running_pixels", "all_pixels").alias("cumulative_percentage"),
    )
