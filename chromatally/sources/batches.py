"""Parquet tables that are written in batches and stay consistent if a job fails mid-write.

Each batch is an ordinary Spark write to its own ``batch=N`` folder and is committed once Spark writes the
``_SUCCESS`` marker. Rewriting a batch ID overwrites that batch, so retries are idempotent. A table supports only
one writer at a time.
"""

import re
from collections import defaultdict
from collections.abc import Container, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chromatally.sources import hadoop
from chromatally.workspace import materialise

# A new table gets one bucket per core, capped because every read lists the folders of all buckets.
MAX_BUCKETS = 256

_LAYER_PATH_PATTERN = re.compile(r"batch=(\d+)/part=(-?\d+)/whole=(true|false)$")


class BatchLog:
    """An append-only table of numbered batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = hadoop.glob(
            self.spark, f"{hadoop.escape_glob(self.path)}/batch=*/_SUCCESS"
        )
        batch_ids = sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self.path}/batch={batch_id}"

    def write(self, batch_id: int, rows: DataFrame, *partition_by: str) -> None:
        """Write ``rows`` as the given batch."""
        writer = (
            rows.select(*self.columns)
            .write.mode("overwrite")
            .partitionBy(*partition_by)
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self.folder(batch_id)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        return self.read_folders([*map(self.folder, batch_ids)]).drop("batch")

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of the table, including the ``batch`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        if not folders:
            # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins against it.
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(
            *map(hadoop.escape_glob, folders)
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest committed batch, for small tables where each batch is a full snapshot."""
        return self.read(self.batches(before)[-1:])


class _Layer(NamedTuple):
    """One batch's data for one partition: a full snapshot if ``whole`` is true, otherwise a delta."""

    batch: int
    part: int
    whole: bool


class KeyedTable:
    """A merge-on-read table in which a batch replaces all rows for some keys without rewriting other keys' files.

    Keys are partitioned by ``part``, an integer expression over the key columns, or by hash bucket by default. A batch
    writes a delta of only the changed keys, and reads merge the deltas into the partition's latest snapshot. A
    partition with ``max_changes`` deltas is compacted on its next change, which keeps reads fast. An update reads and
    writes only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_expr: Column | None = None,
        max_changes: int = 16,
    ):
        self.key = list(key)
        self.max_changes = max_changes
        self._given_part = partition_expr
        self._log = BatchLog(
            spark, path, f"{schema}, removed boolean, part bigint, whole boolean"
        )
        self._columns = self._log.columns[:-3]

    def _part(self) -> Column:
        """Return the partition expression. The bucket count is chosen once and persisted with the table."""
        if self._given_part is not None:
            return self._given_part
        spark = self._log.spark
        bucket_count_marker = CommitMarkers(spark, f"{self._log.path}/_buckets")
        if bucket_count_marker.last() is None:
            bucket_count_marker.reach(
                min(spark.sparkContext.defaultParallelism, MAX_BUCKETS)
            )
        return F.pmod(F.xxhash64(*self.key), bucket_count_marker.last())

    def _layers(self, before: int | None = None) -> list[_Layer]:
        committed_ids = set(self._log.batches(before))
        folders = hadoop.glob(
            self._log.spark,
            f"{hadoop.escape_glob(self._log.path)}/batch=*/part=*/whole=*",
        )
        path_values = (
            _LAYER_PATH_PATTERN.search(folder).groups() for folder in folders
        )
        layers = (
            _Layer(int(batch_id), int(part), whole == "true")
            for batch_id, part, whole in path_values
        )
        return sorted(layer for layer in layers if layer.batch in committed_ids)

    def _in_force(self, before: int | None = None) -> dict[int, list[_Layer]]:
        """Return each partition's active layers: its latest snapshot followed by any later deltas."""
        layers_by_part = defaultdict(list)
        for layer in self._layers(before):
            layers_by_part[layer.part] = (
                [layer] if layer.whole else [*layers_by_part[layer.part], layer]
            )
        return dict(layers_by_part)

    def _folder(self, layer: _Layer) -> str:
        return f"{self._log.folder(layer.batch)}/part={layer.part}/whole={str(layer.whole).lower()}"

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions that the keys in ``rows`` map to."""
        return {row[0] for row in rows.select(self._part()).distinct().collect()}

    def read(
        self, before: int | None = None, parts: Container[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were ``before`` a given batch, optionally pruned to ``parts``."""
        selected_layers = [
            layers
            for part, layers in self._in_force(before).items()
            if parts is None or part in parts
        ]
        rows = self._log.read_folders(
            [self._folder(layers[0]) for layers in selected_layers]
        )
        if delta_folders := [
            self._folder(layer) for layers in selected_layers for layer in layers[1:]
        ]:
            changes = self._log.read_folders(delta_folders)
            latest_batch_per_key = changes.groupBy(*self.key).agg(
                F.max("batch").alias("batch")
            )
            if any(len(layers) > 2 for layers in selected_layers):
                changes = changes.join(
                    latest_batch_per_key, [*self.key, "batch"], "left_semi"
                )
            rows = rows.join(latest_batch_per_key, self.key, "left_anti").unionByName(
                changes
            )
        return rows.where(~F.col("removed")).select(*self._columns)

    def rows_of(self, keys: DataFrame, before: int) -> DataFrame:
        """Look up the rows stored for ``keys`` ``before`` a batch, reading only their partitions. Keys may repeat."""
        if not self._log.batches(before):
            return self.read(before)
        return self.read(before, self.parts_of(keys)).join(
            keys.select(*self.key).distinct(), self.key, "left_semi"
        )

    def together_with(self, rows: DataFrame, before: int) -> DataFrame:
        """Union ``rows`` with the rows stored for their keys ``before`` a batch, projected to the same columns."""
        return self.rows_of(rows, before).select(*rows.columns).unionByName(rows)

    def replace(
        self, batch_id: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys. Existing rows for ``cleared`` keys are deleted."""
        active_layers = self._in_force(before=batch_id)
        not_removed = F.lit(False).alias("removed")
        changes = rows.select(*self._columns, not_removed)
        if active_layers and cleared is not None:
            # Snapshots keep these tombstones too, so a partition whose rows were all deleted still gets a folder.
            tombstones = cleared.select(*self.key, F.lit(True).alias("removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if parts_to_compact := {
            part
            for part, layers in active_layers.items()
            if len(layers) > self.max_changes
        }:
            changes = materialise(changes)
            existing_rows = self.read(
                batch_id, parts_to_compact & self.parts_of(changes)
            )
            unchanged_rows = existing_rows.join(
                changes.select(*self.key).distinct(), self.key, "left_anti"
            )
            changes = changes.unionByName(unchanged_rows.select("*", not_removed))
        partitioned = changes.withColumn("part", self._part())
        self._log.write(
            batch_id,
            partitioned.withColumn(
                "whole", ~F.col("part").isin(active_layers.keys() - parts_to_compact)
            ),
            "part",
            "whole",
        )

    def superseded(self) -> list[str]:
        """List the folders a retention job can delete because neither reads nor a retry of the last batch need them."""
        last_batch_id = max(self._log.batches(), default=0)
        active_layers = self._in_force(before=last_batch_id)
        return [
            self._folder(layer)
            for layer in self._layers(last_batch_id)
            if layer not in active_layers[layer.part]
        ]


class CommitMarkers:
    """Numbered marker files in a folder, each written once a multi-table step has finished all its writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last(self) -> int | None:
        """Return the highest marker number, or ``None`` if there are no markers."""
        markers = hadoop.glob(self.spark, f"{hadoop.escape_glob(self.path)}/[0-9]*")
        return max((int(marker.rpartition("/")[2]) for marker in markers), default=None)

    def reach(self, number: int) -> None:
        """Write the marker file for ``number``."""
        hadoop.write_bytes(self.spark, f"{self.path}/{number}", b"")
