"""Operators for the change feed of puts and deletes. Events are ordered by ``event_time``, then ``event_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import hex_colour
from chromatally.functions.histogram import dominant_colour
from chromatally.functions.validity import RASTER_COLUMNS, event_fault
from chromatally.operators.copies import deduplicate_by_key
from chromatally.operators.histograms import count_colours, filter_valid_rasters
from chromatally.operators.ranking import range_partition, with_running_values

EVENT_ORDER = ("event_time", "event_id")

REJECTED_SCHEMA = (
    "event_id bigint, image_path string, folder string, event_type string, "
    "event_time timestamp, received_at timestamp, reason string"
)


def compute_event_histograms(events: DataFrame) -> DataFrame:
    """Return valid events with the image histogram for puts and null for deletes. Duplicates may remain."""
    valid_events = (
        events.where(event_fault().isNull())
        .withColumn("pixels", F.when(F.col("event_type") == "put", F.col("pixels")))
        .select("event_id", "event_time", "image_path", "folder", *RASTER_COLUMNS)
    )
    return count_colours(valid_events, key="event_id")


def compute_put_histograms(events: DataFrame) -> DataFrame:
    """Apply :func:`compute_event_histograms` to put events only."""
    return compute_event_histograms(events.where(F.col("event_type") == "put"))


def rejected_events(events: DataFrame) -> DataFrame:
    """Return each distinct invalid event with its rejection reason."""
    return (
        events.withColumn("reason", event_fault())
        .where(F.isnotnull("reason"))
        .drop(*RASTER_COLUMNS)
        .distinct()
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per image. Partial aggregation avoids skew from hot keys, including on streams."""
    event = F.struct(*(name for name in events.columns if name != "image_path"))
    latest = events.groupBy("image_path").agg(
        F.max_by(event, F.struct(*EVENT_ORDER)).alias("last")
    )
    return latest.select("image_path", "last.*")


def build_version_history(rasters: DataFrame, events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each image: the archived version followed by one version per put.

    A delete only closes the current version. Long histories are numbered across multiple tasks to avoid skew.
    """
    version_columns = (
        "image_path",
        F.col("total_pixels").cast("bigint").alias("pixel_count"),
        dominant_colour().alias("colour"),
    )
    archived = deduplicate_by_key(
        count_colours(filter_valid_rasters(rasters)).select(*version_columns)
    )
    changes = deduplicate_by_key(
        compute_event_histograms(events).select(*version_columns, *EVENT_ORDER),
        "event_id",
    )
    is_version = F.isnotnull("pixel_count")
    # The archived version has a null event_time, so it sorts first.
    timeline = with_running_values(
        range_partition(
            changes.unionByName(archived, allowMissingColumns=True),
            EVENT_ORDER,
            by=["image_path"],
        ),
        EVENT_ORDER,
        by=["image_path"],
        sums={"version_number": is_version.cast("int")},
        following={"valid_to": "event_time"},
    )
    return timeline.where(is_version).select(
        "image_path",
        "version_number",
        "event_id",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        "pixel_count",
        hex_colour().alias("top_colour"),
    )
