"""Staging tables in the shared directory. They truncate lineage, survive executor loss and collect stats on write."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chromatally.operators.joins import get_broadcast_limit, prefilter_by_keys
from chromatally.sources.hadoop import escape_glob, temporary_folder
from chromatally.workspace import default_settings, new_scratch_path, get_shared_folder

_ROW_OVERHEAD_BYTES = 48
_ROWS_PER_TASK = 100_000
_MIN_PASS_BYTES = 64 << 20

# Arrow batches sent to Python (64 MB by default) are held off-heap in multiple copies, so keep them small.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Without this, Spark keeps the files of a completed shuffle until garbage collection triggers their cleanup.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class StagedTable:
    """A materialised table with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def lookup(self) -> DataFrame:
        """The table as the lookup side of a join, with a broadcast hint if it fits within the broadcast limit."""
        return (
            F.broadcast(self.rows)
            if self.size <= get_broadcast_limit(self.rows.sparkSession)
            else self.rows
        )

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter a large ``df`` to drop most unmatched rows if joining it with :attr:`lookup` needs a shuffle."""
        if self.size <= get_broadcast_limit(df.sparkSession):
            return df
        return prefilter_by_keys(df, self.rows, key, self.count)

    @property
    def row_size(self) -> float:
        """The estimated average row size in bytes."""
        return self.size / max(self.count, 1)

    @property
    def tasks(self) -> int:
        """The suggested number of tasks for lightweight processing, based on the row count."""
        return self.count // _ROWS_PER_TASK + 1

    def passes(self, shuffled_bytes: float) -> int:
        """Return the number of passes needed to keep each pass's shuffle data within this table's size."""
        return max(math.ceil(shuffled_bytes / max(self.size, _MIN_PASS_BYTES)), 1)


def stage(df: DataFrame, label: str) -> StagedTable:
    """Materialise ``df`` as Parquet so that it is computed once and downstream reads can prune columns."""
    return stage_parts(df.sparkSession, [df], label)


def stage_parts(
    spark: SparkSession, parts: Iterable[DataFrame], label: str
) -> StagedTable:
    """Like :func:`stage`, but write one or more ``parts`` sequentially to a single table.

    With ``SHUFFLE_CLEANUP_CONF``, only one part's shuffle files are on disk at a time.
    """
    return _write_parts(spark, parts, new_scratch_path(spark, label))


@contextmanager
def staged_briefly(
    spark: SparkSession, parts: Iterable[DataFrame], label: str
) -> Iterator[StagedTable]:
    """Like :func:`stage_parts`, but delete the table on exit. Intended for large, short-lived tables."""
    with temporary_folder(spark, f"{get_shared_folder(spark)}/{label}") as path:
        yield _write_parts(spark, parts, path)


def split_by_key(df: DataFrame, key: str, num_parts: int) -> list[DataFrame]:
    """Split ``df`` into ``num_parts`` DataFrames by the hash of ``key``, keeping rows with the same key together."""
    if num_parts == 1:
        return [df]
    # Unlike a numeric literal, an array literal is not inlined by codegen, so the code is compiled once for all parts.
    return [
        df.where(F.array_contains(F.lit([part]), F.pmod(F.xxhash64(key), num_parts)))
        for part in range(num_parts)
    ]


def _write_parts(
    spark: SparkSession, parts: Iterable[DataFrame], path: str
) -> StagedTable:
    row_count = total_bytes = 0
    for df in parts:
        observation = Observation()
        row_bytes = _estimate_bytes(F.struct("*"), df.schema) + _ROW_OVERHEAD_BYTES
        observed_df = df.observe(
            observation,
            F.count("*").alias("count"),
            F.zeroifnull(F.sum(row_bytes)).alias("size"),
        )
        with default_settings(spark, _SMALL_BATCH_CONF):
            observed_df.write.parquet(path, mode="append", compression="zstd")
        metrics = observation.get
        row_count = row_count + metrics["count"]
        total_bytes = total_bytes + metrics["size"]
    return StagedTable(
        spark.read.schema(df.schema).parquet(escape_glob(path)), row_count, total_bytes
    )


def _estimate_bytes(column: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(column[field.name], field.dataType) for field in dtype),
            F.lit(8).cast("bigint"),
        )
    if isinstance(dtype, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(column)).cast("bigint") + 8
    if isinstance(dtype, ArrayType):
        if isinstance(
            dtype.elementType, (StructType, StringType, BinaryType, ArrayType, MapType)
        ):
            overhead = F.lit(16).cast("bigint")
            return F.zeroifnull(
                F.aggregate(
                    column,
                    overhead,
                    lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
                )
            )
        return F.zeroifnull(F.array_size(column)).cast("bigint") * 8 + 16
    if isinstance(dtype, MapType):
        keys_type = ArrayType(dtype.keyType)
        values_type = ArrayType(dtype.valueType)
        return _estimate_bytes(F.map_keys(column), keys_type) + _estimate_bytes(
            F.map_values(column), values_type
        )
    return F.lit(8)
