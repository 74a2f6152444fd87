"""The archive's input tables, each stored as ``NAME.parquet`` (a file or a directory) in one data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chromatally.sources.hadoop import escape_glob, estimate_row_groups

_BATCH_BYTES_PER_CORE = 1 << 30

_RASTER_FIELDS = "height int, width int, n_channels int, pixels binary"

SCHEMAS = {
    "image_files": (
        "image_path string, folder string, modified_at timestamp, byte_length bigint, image_bytes binary"
    ),
    "rasters": f"image_path string, folder string, captured_at timestamp, {_RASTER_FIELDS}",
    "raster_events": (
        "event_id bigint, image_path string, folder string, event_type string, "
        f"event_time timestamp, received_at timestamp, {_RASTER_FIELDS}"
    ),
    "probe_rasters": f"probe_id bigint, {_RASTER_FIELDS}",
    "path_lists": "batch_id bigint, image_path string",
    "variety_labels": "label_id bigint, image_path string, variety string",
    "band_recipes": (
        "recipe_id bigint, width int, height int, bands array<struct<colour:string,height_share:double>>"
    ),
    "run_requests": (
        "run_id bigint, input_path string, output_path string, "
        "top_colours int, reduce_colours boolean, file_pattern string"
    ),
    "swatches": "swatch_id bigint, chart string, swatch_name string, colour string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data at ``path`` using the schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(escape_glob(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def has_too_few_row_groups(df: DataFrame) -> bool:
    """Return whether a Parquet scan has fewer row groups than cores. A row group cannot be split across tasks."""
    return estimate_row_groups(df) < df.sparkSession.sparkContext.defaultParallelism


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan evenly if it has too few row groups to use all cores.

    Decoding a file costs far more than shuffling it. Tables with enough row groups, including all large tables, are
    not shuffled.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_too_few_row_groups(df)
        else df
    )


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the target input bytes per micro-batch, sized to keep every core busy for a few minutes."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each Parquet file once.

    A backlog is split into micro-batches, sized for the cluster by default, so a failure replays only one batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", get_target_batch_bytes(spark))
    escaped_dir = escape_glob(data_dir)
    if escaped_dir != data_dir:
        # If the path contains glob metacharacters, the default file lookup returns a batch of n files n times.
        reader = reader.option("recursiveFileLookup", True)
    # A literal streaming source path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def create_string_table(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with a single string column from ``values``."""
    return spark.createDataFrame(
        pa.table({column_name: pa.array(map(str, values), pa.string())})
    )
