"""Streaming jobs for the feed of put and delete events, which may be duplicated, late or out of order."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chromatally.functions.colour import hex_colour
from chromatally.functions.columns import sum_columns
from chromatally.functions.histogram import dominant_colour
from chromatally.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_day,
    micros_between,
    period_start,
)
from chromatally.operators import sessions
from chromatally.operators.aggregates import with_coverage
from chromatally.operators.coverage import DEFAULT_TOP_COLOURS, aggregate_colour_totals
from chromatally.operators.events import (
    compute_event_histograms,
    get_latest_events,
    compute_put_histograms,
)
from chromatally.operators.swatches import find_prominent_swatches
from chromatally.sources.batches import KeyedTable
from chromatally.sources.tables import read_table, stream_table
from chromatally.streaming.job import StreamJob, TableJob
from chromatally.workspace import new_scratch_path

_WINDOW_SCHEMA = "window_start timestamp, colour_rank int, hex_colour string, total_pixel_count bigint, coverage_percentage double"
_CURRENT_SCHEMA = "image_path string, event_id bigint, event_time timestamp, pixel_count bigint, colours int, top_colour string"
_ALERT_SCHEMA = (
    "event_id bigint, swatch_id bigint, image_path string, event_time timestamp, "
    "pixel_count bigint, coverage_percentage double"
)


class WindowColours(TableJob):
    """Ranks the colours of put events in sliding event-time windows.

    All colours are stored for each window, so arbitrarily late events can update the ranking. Each batch reads only
    the day partitions of the windows it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        hours: int = 24,
        slide_hours: int = 6,
        top_colours: int = DEFAULT_TOP_COLOURS,
    ):
        if hours % slide_hours:
            raise ValueError(
                "A window must last a whole number of the steps between windows."
            )
        super().__init__(spark, output_path)
        self.hours = hours
        self.every_hours = slide_hours
        self.top_colours = top_colours
        self.windows = KeyedTable(
            spark,
            f"{output_path}/window_colours",
            _WINDOW_SCHEMA,
            ["window_start"],
            epoch_day("window_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        slide_start = period_start(
            "event_time", self.every_hours * MICROS_PER_HOUR
        ).alias("step")
        return (
            compute_put_histograms(stream)
            .select("event_id", slide_start, "histogram")
            .dropDuplicates(["event_id"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate put events per slide interval before expanding them into overlapping windows.
        window_start = F.window(
            "step", f"{self.hours} hours", f"{self.every_hours} hours"
        ).start.alias("window_start")
        batch_totals = aggregate_colour_totals(batch_df, ["step"]).select(
            window_start, hex_colour(), "total_pixel_count"
        )
        totals = (
            self.windows.together_with(batch_totals, before=batch_id)
            .groupBy("window_start", "hex_colour")
            .agg(*sum_columns("total_pixel_count"))
        )
        rank_window = Window.partitionBy("window_start").orderBy(
            F.desc("total_pixel_count"), "hex_colour"
        )
        coverage_df = with_coverage(totals, "total_pixel_count", ["window_start"])
        self.windows.replace(
            batch_id,
            coverage_df.withColumn("colour_rank", F.row_number().over(rank_window)),
        )

    def result(self) -> DataFrame:
        return self.windows.read().where(F.col("colour_rank") <= self.top_colours)


class CurrentImages(TableJob):
    """Maintains one row per image whose latest event is a put.

    The state holds each image's latest event, including deletes, so duplicate and stale events have no effect.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.images = KeyedTable(
            spark, f"{output_path}/current_images", _CURRENT_SCHEMA, ["image_path"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_summaries = compute_event_histograms(stream).select(
            "image_path",
            "event_id",
            "event_time",
            F.col("total_pixels").cast("bigint").alias("pixel_count"),
            F.size("histogram").alias("colours"),
            dominant_colour().alias("top_colour"),
        )
        return get_latest_events(event_summaries).withColumn(
            "top_colour", hex_colour("top_colour")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_delete = F.isnull("pixel_count")
        self.images.replace(
            batch_id, batch_df.where(~is_delete), cleared=batch_df.where(is_delete)
        )

    def result(self) -> DataFrame:
        return self.images.read()


class UploadSessions(TableJob):
    """Sessionises put events per folder. An inactivity gap longer than ``gap_minutes`` ends a session.

    Sessions are partitioned by end date. Each batch prunes the partitions before its earliest event time minus the
    gap, and rewrites only the sessions within one gap of its event-time range for that folder.
    """

    def __init__(self, spark: SparkSession, output_path: str, gap_minutes: int = 30):
        super().__init__(spark, output_path)
        self.gap = gap_minutes * MICROS_PER_MINUTE
        path = f"{output_path}/upload_sessions"
        key_cols = ["folder", "session_end"]
        self.sessions = KeyedTable(
            spark, path, sessions.SESSION_SCHEMA, key_cols, epoch_day("session_end")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            compute_put_histograms(stream)
            .drop("image_path")
            .dropDuplicates(["event_id"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        time_ranges = batch_df.groupBy("folder").agg(
            F.min("event_time").alias("earliest"), F.max("event_time").alias("latest")
        )
        gaps = micros_between("session_end", "earliest"), micros_between(
            "latest", "session_start"
        )
        min_event_micros = batch_df.agg(F.unix_micros(F.min("event_time"))).first()[0]
        partitions = (
            ()
            if min_event_micros is None
            else range((min_event_micros - self.gap) // MICROS_PER_DAY, sys.maxsize)
        )
        affected_sessions = (
            self.sessions.read(before=batch_id, parts=partitions)
            .join(time_ranges, "folder")
            .where(F.greatest(*gaps) <= self.gap)
            .drop("earliest", "latest")
        )
        merged = sessions.merge_sessions(
            affected_sessions.unionByName(
                sessions.build_partial_sessions(batch_df, self.gap)
            ),
            self.gap,
        )
        self.sessions.replace(batch_id, merged, cleared=affected_sessions)

    def result(self) -> DataFrame:
        return sessions.summarise_sessions(self.sessions.read())


class SwatchAlerts(StreamJob):
    """Appends an alert whenever a swatch colour covers at least ``min_percent`` of an uploaded image."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        swatches: DataFrame,
        min_percent: int = 10,
    ):
        super().__init__(spark, output_path)
        self.swatches = swatches
        self.min_percent = min_percent
        self.alerts_path = f"{output_path}/swatch_alerts"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        alerts = find_prominent_swatches(
            compute_put_histograms(stream), self.swatches, self.min_percent
        )
        # Deduplicate the alerts rather than the input, so state is kept only for put events that raised an alert.
        deduplicated = alerts.dropDuplicates(["event_id", "swatch_id"])
        return deduplicated.writeStream.format("parquet").option(
            "path", self.alerts_path
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ALERT_SCHEMA).parquet(self.alerts_path)


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raster_events")


def stream_window_top_colours(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the top ten upload colours per 24-hour event-time window, sliding every six hours.

    Every valid put event counts in all four of its windows, even if it arrives late or its image is later replaced.
    """
    return WindowColours(
        spark, output_path or new_scratch_path(spark, "windows")
    ).catch_up(_read_event_stream(spark, data_dir))


def stream_current_images(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the size and colours of the current version of every image that has not been deleted.

    The latest event by event time wins, so an older put that arrives after a delete does not restore the image.
    """
    return CurrentImages(
        spark, output_path or new_scratch_path(spark, "current")
    ).catch_up(_read_event_stream(spark, data_dir))


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return each folder's upload sessions with their volume and dominant colour.

    An inactivity gap of over 30 minutes ends a session. Open sessions are included, and a late put event may merge
    two sessions.
    """
    return UploadSessions(
        spark, output_path or new_scratch_path(spark, "sessions")
    ).catch_up(_read_event_stream(spark, data_dir))


def stream_swatch_alerts(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return alerts for uploads in which a swatch colour covers at least a tenth of the image.

    One row per put event and swatch, matched on quantised colour. Alerts are appended once and never retracted.
    """
    job = SwatchAlerts(
        spark,
        output_path or new_scratch_path(spark, "alerts"),
        read_table(spark, data_dir, "swatches"),
    )
    return job.catch_up(_read_event_stream(spark, data_dir))
