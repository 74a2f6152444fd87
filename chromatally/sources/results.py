"""Read and write result tables as Parquet directories under one output path."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromatally.sources.hadoop import escape_glob
from chromatally.workspace import run_concurrently


def write_table(
    rows: DataFrame, output_path: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the table ``name`` and return a DataFrame backed by the written files."""
    path = f"{output_path}/{name}"
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def read_result_table(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """Read the table ``name`` written by a previous run."""
    return spark.read.parquet(escape_glob(f"{output_path}/{name}"))


def write_tables(
    tables: Mapping[str, DataFrame], output_path: str
) -> dict[str, DataFrame]:
    """Write ``tables`` concurrently and return DataFrames backed by the written files, keyed by table name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, output_path, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))
