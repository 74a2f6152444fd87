"""Message topics. Each message has a binary ``key`` and ``value``."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


class Topic(NamedTuple):
    """A message topic backed by Kafka or by a Parquet directory."""

    format: str
    read_options: Mapping[str, str]
    write_options: Mapping[str, str]
    schema: str | None = None

    @classmethod
    def kafka(
        cls, servers: str, name: str, options: Mapping[str, str] | None = None
    ) -> "Topic":
        """Return a Kafka-backed topic with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` package."""
        config = {"kafka.bootstrap.servers": servers, **(options or {})}
        return cls(
            "kafka",
            {"startingOffsets": "earliest", **config, "subscribe": name},
            {**config, "topic": name},
        )

    @classmethod
    def folder(cls, path: str) -> "Topic":
        """Return a topic backed by a Parquet directory, for deployments without a broker.

        Write to it either from a single streaming query or with :meth:`send`.
        """
        return cls(
            "parquet", {"path": path}, {"path": path}, "key binary, value binary"
        )

    def _load(self, reader) -> DataFrame:
        if self.schema:
            reader = reader.schema(self.schema)
        return (
            reader.format(self.format)
            .options(**self.read_options)
            .load()
            .select("key", "value")
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic's messages as a streaming DataFrame."""
        return self._load(spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return self._load(spark.read)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages to the topic."""
        return messages.writeStream.format(self.format).options(**self.write_options)

    def send(self, messages: DataFrame) -> None:
        """Publish a batch DataFrame of messages to the topic."""
        messages.write.format(self.format).options(**self.write_options).mode(
            "append"
        ).save()
