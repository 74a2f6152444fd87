"""Jobs that compute colour statistics over the entire ``rasters`` table."""

from pyspark.sql import DataFrame, SparkSession

from chromatally.operators import estimates, palettes, statistics, trends
from chromatally.plans.rasters import load_archive_histograms
from chromatally.sources.tables import read_table


def daily_colour_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each colour's daily coverage and seven-day rolling coverage.

    Returns one row per UTC ``capture_day`` and quantised colour present that day. ``week_percentage`` smooths out
    spikes from individual photo shoots.
    """
    return trends.compute_daily_trend(read_table(spark, data_dir, "rasters"))


def colour_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each colour's prevalence, weighting images equally so that large ones don't dominate.

    Returns one row per quantised colour, with the number of images that contain it, its mean coverage over all images,
    and the image where its coverage is highest.
    """
    return statistics.compute_prevalence(load_archive_histograms(spark, data_dir))


def colour_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of prominent colours.

    A colour is prominent if it covers at least 5% of an image. Returns one row per observed pair, with the lower colour
    value first. A ``lift`` of 1 is expected for independent colours.
    """
    return statistics.compute_cooccurrence(load_archive_histograms(spark, data_dir))


def quantisation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quantisation steps by distinct colour count and quantisation error, to help choose a step.

    Returns one row per power of two from 1 to 128, with the row count that the detailed table would have and the mean
    squared error per channel.
    """
    return statistics.sweep_quantisation_steps(read_table(spark, data_dir, "rasters"))


def alpha_weighted_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare standard coverage, which ignores transparency, with alpha-weighted (visible) coverage.

    Returns one row per quantised colour. ``visible_percentage`` weights each pixel by its opacity. Images without an
    alpha channel are treated as fully opaque.
    """
    return statistics.compute_alpha_weighted_coverage(
        read_table(spark, data_dir, "rasters")
    )


def global_palette_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a k-means palette to the archive's exact pixel values, initialised from its top ten colours.

    Runs at most twenty iterations. Returns one row per ``centre``, with its colour, pixel count, coverage and squared
    error.
    """
    return palettes.fit_global_palette(read_table(spark, data_dir, "rasters"))


def approx_distinct_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct exact colours per folder and overall, for sizing an unquantised run.

    The overall row has a null ``folder``. Image and pixel counts are exact; ``estimated_colours`` has a standard error
    of 0.6%.
    """
    return estimates.estimate_distinct_colours(read_table(spark, data_dir, "rasters"))


def approx_heavy_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (exact colours that cover at least 0.1% of the archive) without counting every colour.

    Colours below 0.05% coverage are never reported. ``estimated_pixels`` undercounts by less than 0.05% of all pixels.
    """
    return estimates.find_heavy_hitter_colours(read_table(spark, data_dir, "rasters"))


def approx_coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each colour's coverage quantiles across the images that contain it.

    Returns one row per quantised colour with ``p50``, ``p90`` and ``p99``. Each is an observed coverage value with a
    rank error of at most 0.1%.
    """
    return estimates.estimate_coverage_quantiles(
        load_archive_histograms(spark, data_dir)
    )


def sampled_colour_coverage(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the global coverage table from a reproducible random sample of all pixels.

    Returns one row per quantised colour in the sample, with its sampled pixel count, estimated total and coverage.
    """
    return estimates.estimate_coverage_from_sample(
        read_table(spark, data_dir, "rasters"), fraction, seed
    )
