"""Consume image messages from one topic and publish colour results to another.

Both message types are JSON, keyed by ``image_path``. Image messages follow the ``raster_events`` schema,
with Base64-encoded pixels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chromatally.functions.validity import event_fault
from chromatally.operators.coverage import IMAGE_DATA_TYPE, image_data_struct
from chromatally.operators.histograms import count_colours
from chromatally.sources.tables import SCHEMAS
from chromatally.sources.topics import Topic
from chromatally.streaming.job import StreamJob

RESULT_SCHEMA = (
    "event_id bigint, image_path string, event_time timestamp, status string, reason string, "
    f"image_data {IMAGE_DATA_TYPE}"
)

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_messages(df: DataFrame) -> DataFrame:
    """Serialise each row as a JSON message keyed by ``image_path``."""
    payload = F.to_json(F.struct("*"), _JSON_OPTIONS)
    return df.select(
        F.col("image_path").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    )


def from_messages(
    messages: DataFrame, schema: str, *passthrough_cols: str
) -> DataFrame:
    """Parse JSON messages into columns, with nulls for missing fields and malformed messages."""
    # Wrapping from_json in a generator parses each message once, regardless of how many fields are referenced.
    return messages.select(
        *passthrough_cols,
        F.inline(F.array(F.from_json(F.col("value").cast("string"), schema))),
    )


class ColourResponder(StreamJob):
    """Publishes one result per distinct message: ``analysed`` with the colours, ``deleted``, or ``rejected``.

    Kafka may deliver duplicate results after a failure; consumers can deduplicate on ``event_id``.
    """

    def __init__(self, spark: SparkSession, output_path: str, results_topic: Topic):
        super().__init__(spark, output_path)
        self.results = results_topic

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_malformed = F.isnull("event_id") | F.isnull("image_path")
        status = (
            F.when(F.isnotnull("reason"), "rejected")
            .when(F.col("event_type") == "put", "analysed")
            .otherwise("deleted")
        )
        is_analysed = F.col("status") == "analysed"
        events = (
            from_messages(stream, SCHEMAS["raster_events"], "value")
            .withColumn(
                "message_id",
                F.coalesce(F.col("event_id").cast("string"), F.md5("value"), F.lit("")),
            )
            .withColumn(
                "reason", F.when(is_malformed, "malformed").otherwise(event_fault())
            )
            .withColumn("status", status)
            .withColumn("pixels", F.when(is_analysed, F.col("pixels")))
            .drop("value", "folder", "event_type", "received_at")
        )
        deduplicated = count_colours(events, key="message_id").dropDuplicates(
            ["message_id"]
        )
        image_data = F.when(is_analysed, image_data_struct()).alias("image_data")
        results = deduplicated.select(
            "event_id", "image_path", "event_time", "status", "reason", image_data
        )
        return self.results.publisher(to_messages(results))

    def result(self) -> DataFrame:
        return from_messages(self.results.read(self.spark), RESULT_SCHEMA)
