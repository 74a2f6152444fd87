"""Jobs over the saved runs in ``run_requests``."""

from pyspark.sql import DataFrame, SparkSession

from chromatally.operators import runs
from chromatally.operators.coverage import detailed_colours
from chromatally.sources.results import write_table
from chromatally.sources.tables import read_table
from chromatally.workspace import new_scratch_path


def _read_requests_and_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_requests"), read_table(
        spark, data_dir, table
    )


def run_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files each saved run would analyse, based on its folder, its pattern and the always-included extensions.

    Returns one row per run and file. ``by_user_pattern`` indicates whether the file matches the run's own pattern.
    """
    return runs.select_run_files(
        *_read_requests_and_table(spark, data_dir, "image_files")
    )


def run_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved run's input size and whether it would write output, without decoding any images.

    Returns one row per run. ``outcome`` is ``no_images``, ``report_only`` or ``write``, and ``target_partitions`` is
    the number of tasks the run needs.
    """
    return runs.check_inputs(*_read_requests_and_table(spark, data_dir, "image_files"))


def requested_top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top colours of the decoded images for each saved run, using that run's arguments.

    Null arguments fall back to their defaults. Shares are relative to all pixels in the run, and a requested count
    below 1 yields no rows.
    """
    return runs.compute_run_top_colours(
        *_read_requests_and_table(spark, data_dir, "rasters")
    )


def compare_run_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour similarity of each pair of saved runs and the colour whose share differs most.

    Returns one row per pair of non-empty runs, with the smaller id as ``run_a``. Colours are always quantised.
    ``overlap`` is the histogram intersection: the sum of the smaller share of each colour. ``gap_percentage`` is the
    share of ``gap_colour`` in the first run minus its share in the second. Ties go to the smallest colour value.
    """
    return runs.compare_runs(
        runs.compute_run_histograms(
            *_read_requests_and_table(spark, data_dir, "rasters")
        )
    )


def combined_run_coverage(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write every run's detailed table, then aggregate the stored rows into one global table.

    An image selected by several runs is counted once. Each colour includes the number of ``images`` and ``runs`` that
    contain it.
    """
    detailed = detailed_colours(
        runs.compute_run_histograms(
            *_read_requests_and_table(spark, data_dir, "rasters")
        ),
        "run_id",
    )
    return runs.combine_runs(
        write_table(
            detailed, output_path or new_scratch_path(spark, "runs"), "detailed_colours"
        )
    )
