"""Colour trends by UTC day and week. Images without ``captured_at`` are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromatally.functions.colour import hex_colour
from chromatally.functions.columns import array_sum
from chromatally.functions.shares import percentage
from chromatally.functions.times import utc_day, utc_week_start
from chromatally.operators.coverage import aggregate_colour_totals
from chromatally.operators.histograms import compute_image_histograms, is_first_colour


def compute_weekly_drift(rasters: DataFrame) -> DataFrame:
    """Compute the colour overlap between each week and the previous week with images, per folder.

    Overlap is the histogram intersection: the smaller of the two pixel shares, summed over all colours. A value of 1
    means no drift. Each folder and week is aggregated to one row of at most 4096 colours before the comparison.
    """
    dated_rasters = rasters.where(F.isnotnull("captured_at"))
    images = compute_image_histograms(
        dated_rasters, "folder", utc_week_start("captured_at").alias("week_start")
    )
    weekly_totals = (
        aggregate_colour_totals(
            images, ["folder", "week_start"], images=F.count_if(is_first_colour())
        )
        .groupBy("folder", "week_start")
        .agg(
            F.sum("images").alias("images"),
            F.sum("total_pixel_count").alias("total_pixels"),
            F.map_from_entries(
                F.collect_list(F.struct("colour", "total_pixel_count"))
            ).alias("colours"),
        )
    )
    folder_window = Window.partitionBy("folder").orderBy("week_start")
    week_pairs = weekly_totals.withColumn(
        "previous",
        F.lag(F.struct("week_start", "total_pixels", "colours")).over(folder_window),
    )
    min_shares = F.map_zip_with(
        "colours",
        "previous.colours",
        lambda _, current, previous: F.least(
            F.zeroifnull(current) / F.col("total_pixels"),
            F.zeroifnull(previous) / F.col("previous.total_pixels"),
        ),
    )
    # Cap at 1, since floating-point rounding can push the sum slightly above it.
    overlap = F.least(array_sum(F.map_values(min_shares), "double"), F.lit(1.0))
    return week_pairs.select(
        "folder",
        "week_start",
        "images",
        "total_pixels",
        F.col("previous.week_start").alias("previous_week"),
        F.when(F.isnotnull("previous"), overlap).alias("overlap"),
    )


def compute_daily_trend(rasters: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each colour's daily coverage and rolling coverage over ``window_days``, for every day it appears.

    Each day's totals are exploded into every trailing window that contains the day. The rolling denominator therefore
    also includes colours that are absent on the window's last day.
    """
    images = compute_image_histograms(
        rasters.where(F.isnotnull("captured_at")), utc_day("captured_at").alias("day")
    )
    rolling_totals = (
        aggregate_colour_totals(images, ["day"])
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("day", "age").alias("capture_day"), "colour")
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("total_pixel_count"))).alias(
                "pixel_count"
            ),
            F.sum("total_pixel_count").alias("recent"),
        )
    )
    day_window = Window.partitionBy("capture_day")
    return rolling_totals.select(
        "capture_day",
        hex_colour(),
        "pixel_count",
        percentage("pixel_count", F.sum("pixel_count").over(day_window)).alias(
            "coverage_percentage"
        ),
        percentage("recent", F.sum("recent").over(day_window)).alias("week_percentage"),
    ).where(F.isnotnull("pixel_count"))
