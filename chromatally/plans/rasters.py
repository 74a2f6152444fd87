"""The coverage job and its variants for the already decoded images in the ``rasters`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.colour import (
    EXACT_STEP,
    QUANTISED_STEP,
    get_quantisation_step,
)
from chromatally.operators import coverage
from chromatally.operators.copies import deduplicate_by_path
from chromatally.operators.coverage import ColourTables
from chromatally.operators.histograms import (
    flag_invalid_rasters,
    count_colours,
    compute_image_histograms,
    compute_scan_histograms,
)
from chromatally.operators.quarantine import with_validation_verdict
from chromatally.plans.coverage import store
from chromatally.sources.results import write_table
from chromatally.sources.tables import read_table
from chromatally.workspace import materialise, new_scratch_path


def analyse_rasters(
    rasters: DataFrame, output_path: str | None = None, reduce_colours: bool = True
) -> ColourTables:
    """Count the colours in a Parquet scan of rasters in a single pass. Invalid rasters are reported as failed images."""
    images = count_colours(
        flag_invalid_rasters(deduplicate_by_path(rasters)),
        get_quantisation_step(reduce_colours),
    )
    tables = coverage.build_colour_tables(materialise(images))
    return store(tables, output_path) if output_path else tables


def load_archive_histograms(
    spark: SparkSession, data_dir: str, *keep_cols: str, step: int = QUANTISED_STEP
) -> DataFrame:
    """Return one histogram per distinct valid image in ``rasters``, after a shuffle that all plan branches reuse."""
    return compute_image_histograms(
        read_table(spark, data_dir, "rasters"), *keep_cols, step=step
    )


def load_unshuffled_histograms(
    spark: SparkSession, data_dir: str, *keep_cols: str, step: int = QUANTISED_STEP
) -> DataFrame:
    """Like :func:`load_archive_histograms`, but without shuffling the histograms, for plans that read them once."""
    return compute_scan_histograms(
        read_table(spark, data_dir, "rasters"), *keep_cols, step=step
    )


def raster_coverage_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the result tables for all decoded images and return the global colour table.

    The tables match those of the file-based job. Rasters that do not match their declared size go to ``failed_images``.
    """
    rasters = read_table(spark, data_dir, "rasters")
    return analyse_rasters(
        rasters, output_path or new_scratch_path(spark, "raster-coverage")
    ).global_colours


def raster_quarantine(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Store each raster once, under ``verdict=accepted`` or ``verdict=quarantined``, and list the latter.

    The ``reason`` is the first of ``missing``, ``undecoded``, ``bad_size``, ``bad_channels`` and ``bad_length`` that
    applies.
    """
    validated = with_validation_verdict(
        deduplicate_by_path(read_table(spark, data_dir, "rasters"))
    )
    stored = write_table(
        validated,
        output_path or new_scratch_path(spark, "quarantine"),
        "rasters",
        "verdict",
    )
    return stored.where(F.col("verdict") == "quarantined").select(
        "image_path", "folder", "reason", "actual_bytes"
    )


def nested_colour_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's full quantised histogram as a nested struct.

    ``image_data`` holds the ``colours`` in ascending order and ``total_pixels``, for consumers that want one record
    per image.
    """
    return coverage.build_nested_results(load_unshuffled_histograms(spark, data_dir))


def exact_detailed_colours(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return the detailed table without quantisation. An image can produce up to one row per pixel."""
    detailed = coverage.detailed_colours(
        load_unshuffled_histograms(spark, data_dir, step=EXACT_STEP)
    )
    return write_table(
        detailed,
        output_path or new_scratch_path(spark, "exact-colours"),
        "detailed_colours",
    )


def exact_colour_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all exact colours in the archive, with their individual and cumulative share of all pixels.

    The cumulative share shows how many colours a palette needs to reproduce a given fraction of the archive exactly.
    """
    return coverage.rank_colours_globally(
        load_unshuffled_histograms(spark, data_dir, step=EXACT_STEP)
    )
