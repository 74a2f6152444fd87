"""Saved runs: parameter sets for multiple analyses, evaluated together in a single pass over the archive.

A run selects the files directly in its folder (non-recursively) that match either its pattern or one of the
always-included extensions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromatally.functions.colour import QUANTISED_STEP, colour_labels, hex_colour
from chromatally.functions.columns import array_sum, integer_divide, sum_columns
from chromatally.functions.histogram import HISTOGRAM_TYPE
from chromatally.functions.paths import (
    ALWAYS_INCLUDED_PATTERNS,
    DEFAULT_PATTERN,
    file_name,
    matches_any_glob,
    shell_pattern_regex,
)
from chromatally.functions.pixels import Pixels, Tally, sizes_to_offsets
from chromatally.functions.shares import percentage
from chromatally.operators.aggregates import with_grand_totals
from chromatally.operators.copies import deduplicate_by_key
from chromatally.operators.coverage import DEFAULT_TOP_COLOURS, aggregate_colour_totals
from chromatally.operators.histograms import (
    count_colours,
    measure_rasters,
    filter_valid_rasters,
)
from chromatally.operators.joins import join_lookup
from chromatally.workspace import materialise

# Suggested partition count for a run: one per ten files, with a minimum of eight.
FILES_PER_PARTITION = 10
MIN_PARTITIONS = 8

MAX_FILTER_FOLDERS = 2_000


def _resolve(requests: DataFrame) -> DataFrame:
    """Apply defaults to each request and return ``run_id, folder, name_regex, top_colours, is_exact``."""

    @F.arrow_udf("string")
    def glob_to_regex(patterns: pa.Array) -> pa.Array:
        return pa.array(map(shell_pattern_regex, patterns.to_pylist()), pa.string())

    return requests.select(
        "run_id",
        F.rtrim("input_path", F.lit("/")).alias("folder"),
        glob_to_regex(F.coalesce("file_pattern", F.lit(DEFAULT_PATTERN))).alias(
            "name_regex"
        ),
        F.coalesce("top_colours", F.lit(DEFAULT_TOP_COLOURS)).alias("top_colours"),
        F.col("reduce_colours").eqNullSafe(False).alias("is_exact"),
    )


def _matches_run_pattern() -> Column:
    return F.rlike(file_name(), "name_regex")


def _join_to_runs(images: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each row of ``images`` to every run that selects it."""
    folder_matches = join_lookup(images, runs, "folder", spread_by="image_path")
    return folder_matches.where(
        matches_any_glob(file_name(), *ALWAYS_INCLUDED_PATTERNS)
        | _matches_run_pattern()
    )


def select_run_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return each run's distinct input files, matched by folder and name without reading their content."""
    run_files = _join_to_runs(
        files.select("folder", "image_path", "byte_length").distinct(),
        _resolve(requests),
    )
    return run_files.select(
        "run_id",
        "image_path",
        "byte_length",
        _matches_run_pattern().alias("by_user_pattern"),
    )


def check_inputs(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Report each run's input size, whether it would write output and its target partition count."""
    run_files = select_run_files(requests, files)
    input_stats = run_files.groupBy("run_id").agg(
        F.count("*").alias("files"), F.sum("byte_length").alias("bytes")
    )
    has_files = F.isnotnull("files")
    outcome = (
        F.when(~has_files, "no_images")
        .when(F.col("output_path") != "", "write")
        .otherwise("report_only")
    )
    num_partitions = F.greatest(
        F.lit(MIN_PARTITIONS), integer_divide("files", FILES_PER_PARTITION)
    )
    return requests.join(input_stats, "run_id", "left").select(
        "run_id",
        F.zeroifnull("files").alias("files_found"),
        F.zeroifnull("bytes").alias("total_bytes"),
        outcome.alias("outcome"),
        F.when(has_files, num_partitions).alias("target_partitions"),
    )


def _select_requested_rasters(rasters: DataFrame, runs: DataFrame) -> DataFrame:
    """Return valid rasters in the runs' folders, with ``wants_exact`` set if any run on the folder needs exact colours.

    The join determines which rasters are counted and how. If the folder list is short enough, it is also pushed down
    to the scan as a filter so that row groups can be skipped.
    """
    folders = materialise(
        runs.groupBy("folder").agg(F.bool_or("is_exact").alias("wants_exact"))
    )
    folder_names = [row.folder for row in folders.take(MAX_FILTER_FOLDERS + 1)]
    if len(folder_names) <= MAX_FILTER_FOLDERS:
        rasters = rasters.where(F.col("folder").isin(folder_names))
    return join_lookup(
        filter_valid_rasters(rasters, "folder"),
        folders,
        "folder",
        spread_by="image_path",
    )


def compute_run_histograms(requests: DataFrame, rasters: DataFrame) -> DataFrame:
    """Return a quantised histogram per run and selected image, computing each image's histogram only once."""
    runs = _resolve(requests)
    images = deduplicate_by_key(
        count_colours(_select_requested_rasters(rasters, runs).drop("wants_exact"))
    )
    return _join_to_runs(images, runs).select(
        "run_id", "image_path", "total_pixels", "histogram"
    )


def compute_run_top_colours(requests: DataFrame, rasters: DataFrame) -> DataFrame:
    """Return each run's top colours, using its own folder, pattern, quantisation flag and colour limit.

    Each image is read once. Its exact colours are counted only if a run on its folder requests them.
    """
    runs = _resolve(requests).where(F.col("top_colours") > 0)
    schema = f"quantised {HISTOGRAM_TYPE}, exact {HISTOGRAM_TYPE}"
    images = deduplicate_by_key(
        measure_rasters(
            _select_requested_rasters(rasters, runs), _count_requested_colours, schema
        )
    )
    histogram = F.when(F.col("is_exact"), F.col("exact")).otherwise(F.col("quantised"))
    totals = aggregate_colour_totals(
        _join_to_runs(images, runs).withColumn("histogram", histogram),
        ["run_id", "top_colours"],
    )
    return _rank_top_colours(totals).select(
        "run_id",
        "colour_rank",
        *colour_labels(),
        "total_pixel_count",
        percentage("total_pixel_count", "run_pixels").alias("coverage_percentage"),
    )


def _count_requested_colours(pixels: Pixels) -> list[pa.Array]:
    """Return each image's quantised and exact histograms. The exact histogram is empty unless ``wants_exact`` is set."""
    wants_exact = pixels.column("wants_exact")
    exact = Tally.of(
        pixels.colours[pixels.per_pixel(wants_exact)],
        sizes_to_offsets(np.diff(pixels.offsets) * wants_exact),
    )
    return [pixels.histogram(QUANTISED_STEP).to_arrow(), exact.to_arrow()]


def _rank_top_colours(totals: DataFrame) -> DataFrame:
    """Return each run's ``top_colours`` most frequent colours, with ``colour_rank`` and the run total ``run_pixels``.

    A run can have 16.7 million colours, so they are first ranked within 256 shards, one per red value. Only the top
    rows of each shard enter the final ranking.
    """
    order = F.desc("total_pixel_count"), "colour"
    shard_window = Window.partitionBy("run_id", "red")
    run_window = Window.partitionBy("run_id")
    top_per_shard = (
        totals.withColumn("red", F.shiftright("colour", 16))
        .withColumn("shard_rank", F.row_number().over(shard_window.orderBy(*order)))
        .withColumn("shard_pixels", F.sum("total_pixel_count").over(shard_window))
        .where(F.col("shard_rank") <= F.col("top_colours"))
    )
    return (
        top_per_shard.withColumn(
            "colour_rank", F.row_number().over(run_window.orderBy(*order))
        )
        .withColumn(
            "run_pixels",
            F.sum(F.when(F.col("shard_rank") == 1, F.col("shard_pixels"))).over(
                run_window
            ),
        )
        .where(F.col("colour_rank") <= F.col("top_colours"))
    )


def compare_runs(images: DataFrame) -> DataFrame:
    """Return the colour overlap and largest coverage gap for each pair of runs from :func:`compute_run_histograms`.

    Each run is first aggregated to one row with at most 4096 colours, so the cost of the pairwise comparison is
    independent of archive size. Shares are compared as integers over a common denominator.
    """
    decimal_type = "decimal(38,0)"
    colours = F.map_from_entries(
        F.collect_list(F.struct("colour", "total_pixel_count"))
    ).alias("colours")
    runs = (
        aggregate_colour_totals(images, ["run_id"])
        .groupBy("run_id")
        .agg(colours, F.sum("total_pixel_count").alias("pixels"))
    )
    run_number = F.row_number().over(Window.orderBy("run_id")).alias("turn")
    numbered = materialise(runs.select(run_number, F.struct("*").alias("run")))
    preceding_run_numbers = F.explode(F.sequence(F.lit(0), F.col("turn") - 1)).alias(
        "turn"
    )
    pairs = numbered.toDF("turn", "a").join(
        numbered.select(preceding_run_numbers, F.col("run").alias("b")), "turn"
    )

    def compare_shares(colour: Column, count_a: Column, count_b: Column) -> Column:
        a = F.zeroifnull(count_a).cast(decimal_type) * F.col("b.pixels")
        b = F.zeroifnull(count_b).cast(decimal_type) * F.col("a.pixels")
        fields = {
            "order": -F.abs(a - b),
            "colour": colour,
            "gap": a - b,
            "shared": F.least(a, b),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    comparisons = pairs.withColumn(
        "entries",
        F.map_values(F.map_zip_with("a.colours", "b.colours", compare_shares)),
    )
    largest_gap = F.array_min("entries")
    denominator = F.col("a.pixels").cast("double") * F.col("b.pixels")
    return comparisons.select(
        F.col("a.run_id").alias("run_a"),
        F.col("b.run_id").alias("run_b"),
        (array_sum("entries.shared", decimal_type) / denominator).alias("overlap"),
        hex_colour(largest_gap["colour"]).alias("gap_colour"),
        percentage(largest_gap["gap"], denominator).alias("gap_percentage"),
    )


def combine_runs(detailed: DataFrame) -> DataFrame:
    """Aggregate the detailed rows of overlapping runs into one global table, deduplicating shared images."""
    image_totals = (
        detailed.select("image_path", "hex_colour", "pixel_count")
        .distinct()
        .groupBy("hex_colour")
        .agg(
            F.sum("pixel_count").alias("total_pixel_count"),
            F.count("*").alias("images"),
        )
    )
    run_counts = detailed.groupBy("hex_colour").agg(
        F.count_distinct("run_id").alias("runs")
    )
    measures = ("total_pixel_count", "images", "runs")
    totals = (
        image_totals.unionByName(run_counts, allowMissingColumns=True)
        .groupBy("hex_colour")
        .agg(*sum_columns(*measures))
    )
    return with_grand_totals(totals, *measures).select(
        "hex_colour",
        "total_pixel_count",
        percentage("total_pixel_count", "overall.total_pixel_count").alias(
            "coverage_percentage"
        ),
        "images",
        "runs",
    )
