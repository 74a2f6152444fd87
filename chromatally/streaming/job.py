"""Base classes for streaming jobs: query startup, checkpoint recovery and deduplication state configuration."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chromatally.workspace import default_settings, is_local

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The number of state partitions is fixed when a query first starts, so leave headroom for the cluster to scale out.
_MIN_CLUSTER_PARTITIONS = 200


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark configuration for an on-disk RocksDB state store with at least one partition per core."""
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
        ),
    }


class StreamJob(ABC):
    """A streaming query checkpointed under ``output_path``. Restarting it with the same path resumes the query."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output_path = output_path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query from the input stream to its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its stored output."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. ``trigger`` takes Spark's trigger options, such as ``processingTime="1 minute"``."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.output_path}/progress"
        )
        with default_settings(self.spark, _get_state_store_conf(self.spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()


class TableJob(StreamJob):
    """A streaming job that writes each micro-batch to its tables idempotently, keyed by batch ID.

    After a failure, Spark replays the micro-batch with the same ID. ``store`` reads only earlier batches and
    overwrites the current one, so no data is lost or double-counted.
    """

    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
        )

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Eagerly cache the micro-batch before writing it, so that streaming state is updated once for all tables."""
        batch_df.persist()
        try:
            batch_df.count()
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()
