"""Jobs that match the images in ``rasters`` against colour charts, example images and each other."""

from pyspark.sql import DataFrame, SparkSession

from chromatally.operators import similarity, swatches
from chromatally.operators.histograms import count_colours, filter_valid_rasters
from chromatally.plans.rasters import load_archive_histograms
from chromatally.sources.tables import read_table


def swatch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's coverage using each chart's named colours instead of fixed bins.

    Within each chart, every pixel is assigned to the nearest swatch. Returns one row per swatch that has a chart and a
    well-formed colour.
    """
    rasters = read_table(spark, data_dir, "rasters")
    return swatches.chart_coverage(rasters, read_table(spark, data_dir, "swatches"))


def search_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten images with the highest share of matching pixels for each swatch.

    A pixel matches if each of its channels is within 16 levels of the swatch's. Ties are broken by ascending path.
    """
    rasters = read_table(spark, data_dir, "rasters")
    return swatches.best_covered_images(
        rasters, read_table(spark, data_dir, "swatches")
    )


def search_by_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten archive images with the most similar colour distribution to each example image.

    ``overlap`` is the histogram intersection: the smaller of the two pixel shares, summed over all quantised colours.
    It is therefore independent of image size and layout. The ranking is exact.
    """
    probes = filter_valid_rasters(
        read_table(spark, data_dir, "probe_rasters"), key="probe_id"
    )
    return similarity.find_probe_matches(
        load_archive_histograms(spark, data_dir), count_colours(probes, key="probe_id")
    )


def approx_similar_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's five nearest neighbours by colour distribution, for browsing by visual similarity.

    The search is approximate and avoids comparing all pairs, but every reported ``overlap`` is exact.
    """
    return similarity.find_approx_nearest_neighbours(
        load_archive_histograms(spark, data_dir)
    )
