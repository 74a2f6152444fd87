"""A Spark session tuned for image tables. Job results do not depend on these settings."""

from pyspark.sql import SparkSession

from chromatally.workspace import set_defaults

DEFAULT_SPARK_CONF = {
    # A row can hold megabytes of pixels, so the default of 4096 rows per batch would exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Shuffled histograms are small but explode into many rows, so use smaller shuffle partitions than the default.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def start_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Start a session, applying ``DEFAULT_SPARK_CONF`` for keys not set by ``builder`` or ``spark-submit``."""
    builder = builder or SparkSession.builder.appName("chromatally").config(
        "spark.ui.enabled", False
    )
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    spark = builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", False
    ).getOrCreate()
    set_defaults(spark, DEFAULT_SPARK_CONF)
    return spark
