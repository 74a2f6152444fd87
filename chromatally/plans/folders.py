"""Jobs that summarise and compare the folders in ``rasters``."""

from pyspark.sql import DataFrame, SparkSession

from chromatally.operators import folders, tones, trends
from chromatally.operators.images import compute_subject_histograms
from chromatally.plans.rasters import (
    load_archive_histograms,
    load_unshuffled_histograms,
)
from chromatally.sources.tables import read_table


def folder_colour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each folder's colours by coverage.

    One row per folder and quantised colour. Coverage is relative to the folder's own pixels, excluding subfolders.
    """
    return folders.rank_colours_by_folder(
        load_unshuffled_histograms(spark, data_dir, "folder")
    )


def subject_colour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each folder's colours, excluding image backdrops, which would otherwise dominate the counts.

    The backdrop is the most frequent quantised colour on an image's border. Coverage is relative to the remaining
    pixels.
    """
    return folders.rank_colours_by_folder(
        compute_subject_histograms(read_table(spark, data_dir, "rasters"), "folder")
    )


def folder_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up image, pixel and colour totals through the directory tree.

    One row per directory with images in its subtree. ``own_images`` counts only the images directly in the directory;
    the other metrics include all subdirectories.
    """
    return folders.roll_up_folder_tree(
        load_archive_histograms(spark, data_dir, "folder")
    )


def folder_signature_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most over-represented colours in each folder relative to the archive.

    Colours that cover at least 1% of a folder are ranked by ``lift``, the ratio of folder coverage to archive
    coverage.
    """
    return folders.find_signature_colours(
        load_archive_histograms(spark, data_dir, "folder")
    )


def folder_colour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three colour outliers in each folder, such as misfiled or badly lit images.

    ``overlap`` with the folder's other images ranges from 0 (no colours in common) to 1. Single-image folders produce
    no rows.
    """
    return folders.find_colour_outliers(
        load_archive_histograms(spark, data_dir, "folder")
    )


def folder_colour_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each folder's week-over-week colour drift, e.g. from changes in lighting or subjects.

    One row per folder and UTC week with images, including its ``overlap`` with the previous non-empty week, if any.
    """
    return trends.compute_weekly_drift(read_table(spark, data_dir, "rasters"))


def channel_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RGB channel histograms per folder, for assessing exposure, clipping and colour cast.

    One row per folder, channel and observed level, with the cumulative percentage of pixels at or below that level.
    """
    return tones.compute_channel_histograms(read_table(spark, data_dir, "rasters"))


def hue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each folder's coverage over twelve hue bins and a neutral bin, grouping shades of the same hue.

    ``hue_start`` is the lower bound of a 30-degree bin, or -1 for pixels whose channels differ by less than 16.
    """
    return tones.compute_hue_coverage(read_table(spark, data_dir, "rasters"))
