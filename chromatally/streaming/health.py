"""Data quality monitoring for the upload feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.columns import sum_columns
from chromatally.functions.times import (
    MICROS_PER_HOUR,
    epoch_day,
    micros_between,
    period_start,
)
from chromatally.functions.validity import event_fault
from chromatally.operators.copies import deduplicate_stream
from chromatally.sources.batches import BatchLog, KeyedTable
from chromatally.sources.tables import SCHEMAS, stream_table
from chromatally.streaming.job import TableJob
from chromatally.workspace import run_concurrently, new_scratch_path

# An event is late if it is received more than this long after its event_time.
LATE_AFTER = MICROS_PER_HOUR

_METRICS = ("deliveries", "events", "puts", "deletes", "rejected", "late")


class FeedHealth(TableJob):
    """Counts deliveries and distinct, rejected and late events per arrival hour, and quarantines each reject once."""

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        schema = "hour_start timestamp, " + ", ".join(
            f"{name} bigint" for name in _METRICS
        )
        self.hours = KeyedTable(
            spark,
            f"{output_path}/feed_health",
            schema,
            ["hour_start"],
            epoch_day("hour_start"),
        )
        self.quarantine = BatchLog(
            spark,
            f"{output_path}/quarantine",
            f"{SCHEMAS['raster_events']}, reason string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union deduplicated events with a ``received_at``-only row per delivery. Only rejected events keep pixels."""
        validated = stream.withColumn("reason", event_fault())
        events = deduplicate_stream(
            validated.withColumn(
                "pixels", F.when(F.isnotnull("reason"), F.col("pixels"))
            ),
            "event_id",
        )
        return events.unionByName(
            stream.select("received_at"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.isnull("reason")
        event_type = F.col("event_type")
        batch_totals = batch_df.groupBy(
            period_start("received_at", MICROS_PER_HOUR).alias("hour_start")
        ).agg(
            F.count_if(F.isnull("event_id")).alias("deliveries"),
            F.count("event_id").alias("events"),
            F.count_if(is_valid & (event_type == "put")).alias("puts"),
            F.count_if(is_valid & (event_type == "delete")).alias("deletes"),
            F.count("reason").alias("rejected"),
            F.count_if(micros_between("event_time", "received_at") > LATE_AFTER).alias(
                "late"
            ),
        )
        totals = (
            self.hours.together_with(batch_totals, before=batch_id)
            .groupBy("hour_start")
            .agg(*sum_columns(*_METRICS))
        )
        run_concurrently(
            self.spark,
            partial(self.hours.replace, batch_id, totals),
            partial(self.quarantine.write, batch_id, batch_df.where(~is_valid)),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Validate ``raster_events`` as a stream and return the stored counts per hour.

    One row per UTC arrival hour. ``deliveries`` includes duplicates; ``events`` is the distinct count, split into
    ``puts``, ``deletes`` and ``rejected``; ``late`` counts events received over an hour after their event time.
    """
    job = FeedHealth(spark, output_path or new_scratch_path(spark, "feed-health"))
    return job.catch_up(stream_table(spark, data_dir, "raster_events"))
