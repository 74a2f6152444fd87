"""Sessionisation of upload activity per folder.

A session consists of ``folder, session_start, session_end, puts`` and a colour histogram. Sessions can be merged
incrementally, so a late-arriving put event extends or merges stored sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromatally.functions.colour import hex_colour
from chromatally.functions.histogram import sum_pixel_counts, dominant_colour
from chromatally.functions.times import micros_between, period_start
from chromatally.operators.histograms import explode_histograms, is_first_colour

SESSION_SCHEMA = "folder string, session_start timestamp, session_end timestamp, puts bigint, histogram map<int,bigint>"


def _aggregate_sessions(sessions: DataFrame, group_col: str) -> DataFrame:
    """Aggregate to one session per folder and ``group_col``. Summing by colour first caps each group at 4096 rows."""
    time_bounds = F.min("session_start").alias("session_start"), F.max(
        "session_end"
    ).alias("session_end")
    colour_totals = (
        explode_histograms(
            sessions, "folder", group_col, "session_start", "session_end", "puts"
        )
        .groupBy("folder", group_col, "colour")
        .agg(
            *time_bounds,
            F.sum(F.when(is_first_colour(), F.col("puts"))).alias("puts"),
            F.sum("pixel_count").alias("pixels"),
        )
    )
    histogram = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("colour", "pixels")))
    )
    merged = colour_totals.groupBy("folder", group_col).agg(
        *time_bounds, F.sum("puts").alias("puts"), histogram.alias("histogram")
    )
    return merged.drop(group_col)


def build_partial_sessions(puts: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate put events into tumbling windows of ``gap_micros`` microseconds.

    A folder's events in one window always share a session, so even the busiest folder reduces to one row per window.
    """
    single_put_sessions = puts.select(
        "folder",
        period_start("event_time", gap_micros).alias("period"),
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).alias("puts"),
        "histogram",
    )
    return _aggregate_sessions(single_put_sessions, "period")


def merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge sessions in the same folder that overlap or are at most ``gap_micros`` microseconds apart."""
    folder_window = Window.partitionBy("folder").orderBy("session_start")
    preceding_window = folder_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = folder_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    idle_micros = micros_between(
        F.max("session_end").over(preceding_window), "session_start"
    )
    flagged = sessions.withColumn("after_pause", idle_micros > gap_micros)
    return _aggregate_sessions(
        flagged.withColumn("session", F.count_if("after_pause").over(running_window)),
        "session",
    )


def summarise_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session's time range, put count, total pixels and dominant colour."""
    return sessions.select(
        "folder",
        "session_start",
        "session_end",
        "puts",
        sum_pixel_counts().alias("total_pixels"),
        hex_colour(dominant_colour()).alias("top_colour"),
    )
