"""Colour coverage job: builds the global, per-image and detailed tables from image files."""

import logging
import sys
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.colour import EXACT_STEP, get_quantisation_step
from chromatally.functions.paths import DEFAULT_PATTERN, is_listed, is_listed_under
from chromatally.functions.validity import LOSSLESS_FORMATS, file_format
from chromatally.operators import coverage
from chromatally.operators.copies import deduplicate_and_distribute_files
from chromatally.operators.coverage import DEFAULT_TOP_COLOURS, ColourTables
from chromatally.operators.decoding import (
    count_file_colours,
    get_decode_outcomes,
    decode_to_rgb_rasters,
)
from chromatally.operators.joins import semi_join, join_salted
from chromatally.sources.files import list_images, glob_directories, read_files
from chromatally.sources.results import read_result_table, write_table, write_tables
from chromatally.sources.tables import (
    read_with_schema,
    read_table,
    table_path,
    create_string_table,
)
from chromatally.workspace import materialise, materialise_measured, new_scratch_path

log = logging.getLogger(__name__)


class CoverageRun(NamedTuple):
    """Metrics and result tables from one run of the coverage job."""

    files_found: int
    files_failed: int
    total_pixels: int
    tables: ColourTables
    top_colours: DataFrame

    def report(self) -> str:
        """Format the run's metrics and top colours as text, or report that no images were found."""
        if not self.files_found:
            return "No images found; nothing is written"
        summary = f"Found {self.files_found} images; {self.files_failed} failed; {self.total_pixels} pixels"
        return f"{summary}\n{format_report(self.top_colours)}"


def run_coverage_job(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    top_colours: int = DEFAULT_TOP_COLOURS,
    reduce_colours: bool = True,
    file_pattern: str = DEFAULT_PATTERN,
    wildcards: bool = False,
    read_tiff: bool = False,
) -> CoverageRun:
    """Count the colours of all images at ``input_path``, decoding each file once.

    Args:
        input_path: a directory of images, or a ``.parquet`` table with the ``image_files`` schema.
        output_path: where to write the tables, overwriting any previous run. Nothing is written
            if it is omitted or no files are found.
        top_colours: the number of colours in the report.
        reduce_colours: whether to quantise channels down to multiples of 16, so that similar shades are grouped.
        file_pattern: a glob pattern for file names. PNG, GIF, BMP and ``.jpeg`` files are always included.
            Subdirectories are searched only to the depth of the pattern, e.g. one level for ``*/*.jpg``.
        wildcards: whether to treat ``input_path`` as a directory glob rather than a literal path.
        read_tiff: whether to decode TIFF files. Otherwise they fail as an unknown format.
    """
    log.info(
        "Analysing %s (pattern %s, step %d)",
        input_path,
        file_pattern,
        get_quantisation_step(reduce_colours),
    )
    files = find_files(spark, input_path, file_pattern, wildcards)
    images = analyse_found(files, reduce_colours=reduce_colours, read_tiff=read_tiff)
    return _finalise_run(images, output_path, top_colours)


def _finalise_run(
    images: DataFrame, output_path: str | None, top_colours: int = DEFAULT_TOP_COLOURS
) -> CoverageRun:
    images, metrics = materialise_measured(
        images,
        files_found=F.count("*"),
        files_failed=F.count("reason"),
        total_pixels=F.zeroifnull(F.sum("total_pixels")),
    )
    tables = coverage.build_colour_tables(images)
    if not metrics["files_found"]:
        log.warning("No images found; nothing is written")
    else:
        log.info(
            "Found %(files_found)d images; %(files_failed)d failed; %(total_pixels)d pixels",
            metrics,
        )
        if output_path:
            tables = store(tables, output_path)
            log.info("Stored the result tables in %s", output_path)
    report = coverage.build_top_colours_report(tables.global_colours, top_colours)
    return CoverageRun(**metrics, tables=tables, top_colours=report)


def find_files(
    spark: SparkSession,
    input_path: str,
    file_pattern: str = DEFAULT_PATTERN,
    wildcards: bool = False,
) -> DataFrame:
    """Return the deduplicated input files, as file table rows with ``image_bytes`` or as a directory listing."""
    if input_path.rstrip("/").endswith(".parquet"):
        return deduplicate_and_distribute_files(
            read_with_schema(spark, input_path, "image_files").where(
                is_listed(file_pattern)
            )
        )
    directories = (
        glob_directories(spark, input_path)
        if wildcards
        else create_string_table(spark, "location", [input_path])
    )
    return list_images(directories, file_pattern)


def analyse_found(
    files: DataFrame, *keep: str, reduce_colours: bool = True, read_tiff: bool = False
) -> DataFrame:
    """Return a histogram or failure for each file. Reading, decoding and counting run in a single stage."""
    contents = files if "image_bytes" in files.columns else read_files(files)
    return count_file_colours(
        contents, *keep, step=get_quantisation_step(reduce_colours), read_tiff=read_tiff
    )


def store(tables: ColourTables, output_path: str) -> ColourTables:
    """Write all result tables and return the stored versions."""
    return ColourTables(**write_tables(tables._asdict(), output_path))


def load(spark: SparkSession, output_path: str) -> ColourTables:
    """Read the result tables written by a previous run."""
    return ColourTables(
        *(read_result_table(spark, output_path, name) for name in ColourTables._fields)
    )


def format_report(top_colours: DataFrame) -> str:
    """Format a top-colours report as a text table."""
    format_row = "{:>4}  {:<8} {:<14} {:>18} {:>9}".format
    rows = [
        format_row(
            row.colour_rank,
            row.hex_colour,
            row.rgb,
            row.total_pixel_count,
            row.coverage_text,
        )
        for row in sorted(top_colours.collect())
    ]
    return "\n".join([format_row("rank", "colour", "rgb", "pixels", "coverage"), *rows])


def analyse_paths(
    spark: SparkSession,
    paths: DataFrame | Iterable[str],
    output_path: str | None = None,
    reduce_colours: bool = True,
) -> ColourTables:
    """Analyse the given files without filtering by name. A DataFrame input must have an ``image_path`` column.

    Paths are deduplicated, and nonexistent paths are reported as ``unreadable``.
    """
    if not isinstance(paths, DataFrame):
        paths = create_string_table(spark, "image_path", paths)
    listing = paths.select("image_path").dropna().distinct()
    tables = coverage.build_colour_tables(
        materialise(analyse_found(listing, reduce_colours=reduce_colours))
    )
    return store(tables, output_path) if output_path else tables


def analyse_directories(
    directories: DataFrame,
    output_path: str,
    reduce_colours: bool = True,
    file_pattern: str = DEFAULT_PATTERN,
) -> ColourTables:
    """Analyse multiple directories in one job, computing totals and coverage for each.

    ``directories`` holds each directory's ``location`` and the ``folder`` name to report it under. An additional
    ``empty_directories`` table is written, listing the folders in which no image files were found.
    """
    normalised_location = F.regexp_replace("location", r"(?<=[^/:])/+\z", "")
    directories = directories.select(
        normalised_location.alias("location"), "folder"
    ).distinct()
    num_partitions = directories.sparkSession.sparkContext.defaultParallelism
    listing = list_images(
        directories.repartition(num_partitions, "location"), file_pattern
    )
    images = materialise(
        analyse_found(listing, "folder", reduce_colours=reduce_colours)
    )
    tables = coverage.build_colour_tables(images, ["folder"], reduce_colours)._asdict()
    empty_directories = directories.join(
        images.select("folder").distinct(), "folder", "left_anti"
    )
    stored_tables = write_tables(
        {**tables, "empty_directories": empty_directories}, output_path
    )
    return ColourTables(*(stored_tables[name] for name in tables))


def analyse_path_lists(
    path_lists: DataFrame,
    files: DataFrame,
    output_path: str | None = None,
    reduce_colours: bool = True,
) -> ColourTables:
    """Analyse the files referenced by ``path_lists``, computing totals and coverage per ``batch_id``.

    ``files`` is a Parquet scan. Only requested files are decoded, once each, and only their histograms are joined back
    to the path lists. A path with no matching file fails with the reason ``missing``.
    """
    requested_paths = (
        path_lists.select("batch_id", "image_path")
        .where(F.isnotnull("image_path"))
        .distinct()
    )
    path_counts = requested_paths.groupBy("image_path").count()
    analysed = analyse_found(
        semi_join(deduplicate_and_distribute_files(files), path_counts, "image_path"),
        reduce_colours=reduce_colours,
    )
    outcomes = path_counts.join(analysed, "image_path", "left")
    images = join_salted(
        requested_paths, outcomes, "image_path", size="count", spread_by="batch_id"
    ).drop("count")
    reason = F.when(F.isnull("total_pixels"), F.coalesce("reason", F.lit("missing")))
    tables = coverage.build_colour_tables(
        materialise(images.withColumn("reason", reason)), ["batch_id"], reduce_colours
    )
    return store(tables, output_path) if output_path else tables


def listed_files(
    spark: SparkSession, data_dir: str, file_pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return the deduplicated rows of ``image_files`` selected for a run with ``file_pattern``."""
    return find_files(spark, table_path(data_dir, "image_files"), file_pattern)


def colour_coverage_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the full coverage job on ``image_files`` and return the stored global table.

    Prints the file count and top colours to stderr. See :func:`run_coverage_job` for the arguments and
    :class:`ColourTables` for the output tables.
    """
    output_path = output_path or new_scratch_path(spark, "coverage")
    run = run_coverage_job(spark, table_path(data_dir, "image_files"), output_path)
    print(run.report(), file=sys.stderr)
    return run.tables.global_colours


def wildcard_coverage_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    input_path: str = "/data/images/*/*",
    file_pattern: str = "*/*.jpg",
) -> DataFrame:
    """Run a single coverage job over all directories in ``image_files`` that match the ``input_path`` glob.

    Table paths are matched the same way ``run_coverage_job(..., wildcards=True)`` matches real directories, and the
    report is printed to stderr. Returns one row per selected file from the stored tables: ``ok`` with its pixel count,
    or ``failed`` with the ``cause``.
    """
    files = deduplicate_and_distribute_files(
        read_table(spark, data_dir, "image_files").where(
            is_listed_under(input_path, file_pattern)
        )
    )
    run = _finalise_run(
        analyse_found(files), output_path or new_scratch_path(spark, "coverage")
    )
    print(run.report(), file=sys.stderr)
    succeeded = run.tables.per_image_stats.select(
        "image_path", F.lit("ok").alias("status"), "pixel_count"
    )
    failed = run.tables.failed_images.select(
        "image_path", F.lit("failed").alias("status"), "cause"
    )
    return succeeded.unionByName(failed, allowMissingColumns=True)


def global_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantised colour's pixel count and coverage across ``image_files``, without writing output."""
    return coverage.global_colours(count_file_colours(listed_files(spark, data_dir)))


def top_colours_report(
    spark: SparkSession, data_dir: str, top_colours: int = DEFAULT_TOP_COLOURS
) -> DataFrame:
    """Return the top colours in ``image_files`` by pixel count, without writing output.

    Ranks start at 1, with ties broken by lowest colour value. ``coverage_text`` is the coverage formatted for display.
    """
    return coverage.build_top_colours_report(
        global_colours(spark, data_dir), top_colours
    )


def detailed_colours(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return the pixel count per image file and quantised colour.

    A file's counts sum to its width times height. Failed files have no rows.
    """
    colour_counts = coverage.detailed_colours(
        count_file_colours(listed_files(spark, data_dir))
    )
    return write_table(
        colour_counts,
        output_path or new_scratch_path(spark, "coverage"),
        "detailed_colours",
    )


def per_image_stats(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return the pixel count of each successfully decoded image file.

    Each file is fully decoded, since a valid header does not guarantee that the pixel data is present.
    """
    stats = coverage.per_image_stats(get_decode_outcomes(listed_files(spark, data_dir)))
    return write_table(
        stats, output_path or new_scratch_path(spark, "coverage"), "per_image_stats"
    )


def failed_images(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return every listed file that cannot be read or decoded, with the failure reason.

    These are exactly the listed files absent from ``per_image_stats``. See :mod:`chromatally.operators.decoding` for
    the possible reasons. The stored table also includes the ``cause`` of each failure.
    """
    failures = coverage.failed_images(
        get_decode_outcomes(listed_files(spark, data_dir))
    )
    return write_table(
        failures, output_path or new_scratch_path(spark, "coverage"), "failed_images"
    ).drop("cause")


def lossless_exact_coverage(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return the global table of exact colours for the lossless formats (PNG, GIF and BMP)."""
    images = listed_files(spark, data_dir).where(file_format().isin(*LOSSLESS_FORMATS))
    colours = coverage.sorted_global_colours(
        count_file_colours(images, step=EXACT_STEP)
    )
    return write_table(
        colours, output_path or new_scratch_path(spark, "coverage"), "global_colours"
    )


def path_list_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the result tables for every list in ``path_lists`` and return the status of each path.

    One row per list and distinct path. ``status`` is ``ok`` (with the file's pixel count), ``failed`` or ``missing``.
    Paths must match exactly, and no file name filter is applied.
    """
    tables = analyse_path_lists(
        read_table(spark, data_dir, "path_lists"),
        read_table(spark, data_dir, "image_files"),
        output_path or new_scratch_path(spark, "path-lists"),
    )
    succeeded = tables.per_image_stats.select(
        "batch_id", "image_path", F.lit("ok").alias("status"), "pixel_count"
    )
    status = F.when(F.col("reason") == "missing", "missing").otherwise("failed")
    failed_or_missing = tables.failed_images.select(
        "batch_id", "image_path", status.alias("status")
    )
    return succeeded.unionByName(failed_or_missing, allowMissingColumns=True)


def decoded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the listed files to a common RGB raster format for downstream analysis, skipping failures.

    ``rgb_pixels`` is row-major from the top, with three bytes per pixel and no quantisation.
    """
    return decode_to_rgb_rasters(listed_files(spark, data_dir))
