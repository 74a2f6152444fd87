"""Match pixel colours against the named swatches of colour charts.

Swatches stay in a DataFrame, so the table can be any size. They are joined to the images' exact colours using a coarse
colour grid cell as the join key, so each colour is compared only with the candidate swatches for its cell.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromatally.functions.colour import (
    EXACT_STEP,
    QUANTISED_STEP,
    channel_differences,
    split_channels,
    grid_cell_index,
    parse_colour,
    quantise,
    squared_norm,
)
from chromatally.functions.columns import integer_divide, sum_columns
from chromatally.functions.shares import percentage, reaches_percent, share_sort_key
from chromatally.operators.aggregates import with_coverage
from chromatally.operators.coverage import aggregate_colour_totals
from chromatally.operators.histograms import explode_histograms, compute_scan_histograms
from chromatally.operators.joins import join_lookup
from chromatally.operators.ranking import top_per_group

_GRID_SIDE = 256 // QUANTISED_STEP


def filter_valid_swatches(swatches: DataFrame) -> DataFrame:
    """Return swatches that have a chart and a valid colour, parsed into the packed ``target`` column."""
    parsed = swatches.select(
        "swatch_id", "chart", "swatch_name", parse_colour("colour").alias("target")
    )
    return parsed.dropna(subset=["chart", "target"])


def chart_coverage(rasters: DataFrame, swatches: DataFrame) -> DataFrame:
    """Count the pixels nearest to each swatch, per chart. Ties go to the lowest ``swatch_id``."""
    valid_swatches = filter_valid_swatches(swatches)
    assigned = _assign_swatches_by_grid(
        aggregate_colour_totals(_compute_exact_histograms(rasters)), valid_swatches
    )
    totals = valid_swatches.join(
        assigned.groupBy("swatch_id").agg(*sum_columns("pixels")), "swatch_id", "left"
    )
    swatch_counts = totals.select(
        "swatch_id", "chart", "swatch_name", F.zeroifnull("pixels").alias("pixel_count")
    )
    return with_coverage(swatch_counts, "pixel_count", ["chart"])


def _compute_exact_histograms(scan: DataFrame) -> DataFrame:
    """Compute exact histograms. They can be larger than the pixel data, so deduplicate first to avoid shuffling them."""
    return compute_scan_histograms(scan, step=EXACT_STEP)


def _compute_cell_distance_bounds(valid_swatches: DataFrame) -> DataFrame:
    """Compute distance bounds between each swatch and the colours in each of the 4096 grid cells.

    ``nearest`` and ``farthest`` bound the squared distance. Every colour in the cell differs from the swatch by at
    least ``channel_gap`` in some channel.
    """
    cell = F.explode(F.sequence(F.lit(0), F.lit(_GRID_SIDE**3 - 1)))
    min_diffs, max_diffs = [], []
    for level, power in zip(split_channels("target"), (2, 1, 0)):
        low = integer_divide("cell", _GRID_SIDE**power) % _GRID_SIDE * QUANTISED_STEP
        high = low + QUANTISED_STEP - 1
        min_diffs.append(F.greatest(low - level, level - high, F.lit(0)))
        max_diffs.append(F.greatest(level - low, high - level))
    return valid_swatches.select(
        "swatch_id", "chart", "target", cell.alias("cell")
    ).withColumns(
        {
            "nearest": squared_norm(min_diffs),
            "farthest": squared_norm(max_diffs),
            "channel_gap": F.greatest(*min_diffs),
        }
    )


def _assign_swatches_by_grid(
    colour_totals: DataFrame, valid_swatches: DataFrame
) -> DataFrame:
    """Assign colour totals to the nearest swatch in each chart, pruning candidates by per-cell distance bounds."""
    # Deduplicate swatches by chart and colour, since ties go to the lowest ID. This bounds the candidates per cell
    # by the number of distinct nearby colours.
    distinct_swatches = valid_swatches.groupBy("chart", "target").agg(
        F.min("swatch_id").alias("swatch_id")
    )
    cell_candidates = (
        _compute_cell_distance_bounds(distinct_swatches)
        .withColumn(
            "to_beat", F.min("farthest").over(Window.partitionBy("chart", "cell"))
        )
        .where(F.col("nearest") <= F.col("to_beat"))
        .groupBy("chart", "cell")
        .agg(F.collect_list(F.struct("target", "swatch_id")).alias("contenders"))
    )
    candidate_distances = F.transform(
        "contenders",
        lambda swatch: F.struct(
            squared_norm(channel_differences("colour", swatch.target)),
            swatch.swatch_id.alias("id"),
        ),
    )
    return (
        colour_totals.withColumn("cell", grid_cell_index("colour"))
        .join(cell_candidates.hint("merge"), "cell")
        .select(
            F.array_min(candidate_distances).id.alias("swatch_id"),
            F.col("total_pixel_count").alias("pixels"),
        )
    )


def best_covered_images(
    rasters: DataFrame, swatches: DataFrame, count: int = 10, tolerance: int = 16
) -> DataFrame:
    """Return the top ``count`` images per swatch by share of pixels within ``tolerance`` on every channel."""
    matches = _count_matches_by_grid(
        _compute_exact_histograms(rasters), filter_valid_swatches(swatches), tolerance
    )
    sort_keys = [share_sort_key("pixels", "total_pixels").desc(), "image_path"]
    return top_per_group(matches, "swatch_id", sort_keys, count, "match_rank").select(
        "swatch_id",
        "match_rank",
        "image_path",
        F.col("pixels").cast("bigint").alias("matching_pixels"),
        percentage("pixels", "total_pixels").alias("coverage_percentage"),
    )


def _count_matches_by_grid(
    images: DataFrame, valid_swatches: DataFrame, tolerance: int
) -> DataFrame:
    """Count matching pixels by joining each exact colour to the swatches within ``tolerance`` of its grid cell."""
    candidates = (
        _compute_cell_distance_bounds(valid_swatches)
        .where(F.col("channel_gap") <= tolerance)
        .select("cell", "swatch_id", "target")
    )
    entries = explode_histograms(images, "image_path", "total_pixels").withColumn(
        "cell", grid_cell_index("colour")
    )
    return (
        join_lookup(entries, candidates, "cell", spread_by="image_path")
        .where(
            F.greatest(*map(F.abs, channel_differences("colour", "target")))
            <= tolerance
        )
        .groupBy("image_path", "total_pixels", "swatch_id")
        .agg(F.sum("pixel_count").alias("pixels"))
    )


def find_prominent_swatches(
    put_events: DataFrame, swatches: DataFrame, min_percent: int = 10
) -> DataFrame:
    """Return one row per put event and swatch whose quantised colour covers at least ``min_percent`` of the image.

    Supports both batch and streaming DataFrames.
    """
    targets = filter_valid_swatches(swatches).select(
        "swatch_id", quantise("target").alias("colour")
    )
    entries = explode_histograms(
        put_events, "event_id", "image_path", "event_time", "total_pixels"
    )
    prominent = entries.where(
        reaches_percent("pixel_count", "total_pixels", min_percent)
    )
    return join_lookup(prominent, targets, "colour", spread_by="event_id").select(
        "event_id",
        "swatch_id",
        "image_path",
        "event_time",
        F.col("pixel_count").cast("bigint"),
        percentage("pixel_count", "total_pixels").alias("coverage_percentage"),
    )
