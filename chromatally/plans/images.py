"""Jobs that compute per-image colour statistics from ``rasters``."""

from pyspark.sql import DataFrame, SparkSession

from chromatally.operators import images, palettes, regions
from chromatally.sources.tables import read_table


def image_top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten dominant colours of each image, with their coverage.

    Colours are quantised and ranked from 1, with ties broken by lowest colour value.
    """
    return images.find_dominant_colours(read_table(spark, data_dir, "rasters"))


def image_colour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's mean colour and colour diversity metrics.

    The means and ``exact_colours`` use exact levels. ``colours``, ``colours_for_90`` (the fewest colours that cover
    90% of the pixels) and ``entropy_bits`` use quantised levels.
    """
    return images.summarise_image_colours(read_table(spark, data_dir, "rasters"))


def foreground_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's backdrop colour, foreground size and dominant foreground colour.

    The backdrop is the most frequent quantised colour on the border, and all other pixels are foreground. A
    single-colour image has a null ``subject_colour``.
    """
    return images.summarise_foregrounds(read_table(spark, data_dir, "rasters"))


def image_palette_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-colour palette to each image using k-means.

    Centroids are initialised from the image's dominant quantised colours and refined for up to ten iterations, so they
    are not restricted to bin edges. One row per image and ``centre``.
    """
    return palettes.fit_image_palettes(read_table(spark, data_dir, "rasters"))


def colour_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each colour in each image, to distinguish solid patches from speckle.

    Pixels of the same quantised colour are grouped using 4-connectivity (no diagonals). One row per image and colour.
    """
    return regions.compute_colour_regions(read_table(spark, data_dir, "rasters"))
