"""Incremental updates to the stored colour tables from a change feed of uploads and deletes.

The archive's pixels are counted once, and each image's histogram is stored. A change then subtracts the image's old
histogram from a table and adds the new one, without reprocessing other images. The initial load is treated as a set
of changes with no old histograms.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.colour import parse_colour
from chromatally.functions.columns import sum_columns
from chromatally.functions.histogram import HISTOGRAM_TYPE
from chromatally.functions.shares import percentage
from chromatally.operators import coverage
from chromatally.operators.aggregates import with_grand_totals
from chromatally.operators.coverage import DETAILED_SCHEMA, GLOBAL_SCHEMA
from chromatally.operators.events import (
    EVENT_ORDER,
    REJECTED_SCHEMA,
    compute_event_histograms,
    get_latest_events,
    rejected_events,
    build_version_history,
)
from chromatally.operators.histograms import (
    explode_histograms,
    compute_image_histograms,
)
from chromatally.sources import hadoop
from chromatally.sources.batches import BatchLog, KeyedTable, CommitMarkers
from chromatally.sources.results import write_table
from chromatally.sources.tables import read_table
from chromatally.workspace import (
    materialise,
    materialise_measured,
    run_concurrently,
    new_scratch_path,
)

TABLES = ("detailed_colours", "global_colours", "folder_colours")

# A deleted image leaves a tombstone (a row with a null histogram), so that an older put cannot restore it.
_IMAGE_SCHEMA = f"image_path string, folder string, event_time timestamp, event_id bigint, histogram {HISTOGRAM_TYPE}"


class StoredArchive:
    """An archive's versioned colour tables under ``path``. ``tables`` must match those of the initial load.

    An update becomes visible atomically across all tables when its commit marker is written. An update that fails
    before committing is overwritten by the next attempt.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[str] = TABLES):
        self.spark = spark
        self._applied = CommitMarkers(spark, f"{path}/applied")
        self._images = KeyedTable(
            spark, f"{path}/images", _IMAGE_SCHEMA, ["image_path"]
        )
        self._rejected = BatchLog(spark, f"{path}/rejected_events", REJECTED_SCHEMA)
        self._detailed = KeyedTable(
            spark, f"{path}/detailed_colours", DETAILED_SCHEMA, ["image_path"]
        )
        self._global = BatchLog(spark, f"{path}/global_colours", GLOBAL_SCHEMA)
        self._folders = KeyedTable(
            spark,
            f"{path}/folder_colours",
            f"folder string, {GLOBAL_SCHEMA}",
            ["folder"],
        )
        updaters = dict(
            zip(
                TABLES,
                (self._update_detailed, self._update_global, self._update_folders),
            )
        )
        self._updates = [updaters[table] for table in tables]
        if self.version() is not None:
            existing_tables = [
                table for table in TABLES if hadoop.exists(spark, f"{path}/{table}")
            ]
            if set(existing_tables) != set(tables):
                raise ValueError(
                    f"The archive in {path} keeps {', '.join(existing_tables)}; other tables need another path."
                )

    def load(self, rasters: DataFrame) -> None:
        """Run the initial load and commit it as version 0. Does nothing if the archive is already loaded."""
        if self.version() is None:
            null = F.lit(None)
            null_columns = {
                "event_time": null.cast("timestamp"),
                "event_id": null.cast("bigint"),
                "old": null.cast(f"struct<folder:string,histogram:{HISTOGRAM_TYPE}>"),
            }
            self._commit(
                0,
                materialise(compute_image_histograms(rasters, "folder")).withColumns(
                    null_columns
                ),
            )

    def apply(self, events: DataFrame) -> DataFrame:
        """Apply the latest valid event for each image and return the affected folders.

        Events no newer than the last one applied to their image are ignored, so out-of-order and duplicate
        delivery are safe. Invalid events are quarantined.
        """
        if self.version() is None:
            raise ValueError(
                "The archive has to be loaded before events can be applied."
            )
        version = self.version() + 1
        existing_images = self._images.rows_of(events, before=version)
        previous_state = existing_images.select(
            "image_path", F.struct("folder", "histogram", *EVENT_ORDER).alias("old")
        )
        new_events = (
            get_latest_events(compute_event_histograms(events))
            .join(previous_state, "image_path", "left")
            .where(
                F.isnull("old.event_id")
                | (F.struct(*EVENT_ORDER) > F.struct("old.event_time", "old.event_id"))
            )
        )
        (changes, metrics), _ = run_concurrently(
            self.spark,
            partial(materialise_measured, new_events, changes=F.count("*")),
            partial(self._set_aside, rejected_events(events)),
        )
        if metrics["changes"]:
            self._commit(version, changes)
        return _get_affected_folders(changes)

    def version(self) -> int | None:
        """Return the latest committed version (0 for the initial load), or None if the archive is not loaded."""
        return self._applied.last()

    def _end(self, version: int | None) -> int:
        version = self.version() if version is None else version
        return 0 if version is None else version + 1

    def detailed_colours(self, version: int | None = None) -> DataFrame:
        """Read the detailed table as of ``version``, defaulting to the latest."""
        return self._detailed.read(before=self._end(version))

    def global_colours(self, version: int | None = None) -> DataFrame:
        """Read the global table as of ``version``, defaulting to the latest."""
        return self._global.latest(before=self._end(version))

    def folder_colours(self, version: int | None = None) -> DataFrame:
        """Read the per-folder coverage table as of ``version``, defaulting to the latest."""
        return self._folders.read(before=self._end(version))

    def touched_folders(self) -> DataFrame:
        """Return the distinct folders of changed images, from both their latest events and the initial load."""
        changed_images = self._images.read(before=self._end(None)).where(
            F.isnotnull("event_id")
        )
        initial_images = self._images.read(before=1).join(
            changed_images.select("image_path"), "image_path", "left_semi"
        )
        return (
            changed_images.select("folder")
            .union(initial_images.select("folder"))
            .distinct()
        )

    def rejected_events(self) -> DataFrame:
        """Return the quarantined events, without duplicates."""
        return self._rejected.read()

    def _set_aside(self, rejected: DataFrame) -> None:
        existing_batches = self._rejected.batches()
        rejected = rejected.join(
            self._rejected.read(existing_batches), "event_id", "left_anti"
        )
        if not existing_batches or not rejected.isEmpty():
            self._rejected.write(max(existing_batches, default=0) + 1, rejected)

    def _commit(self, version: int, changes: DataFrame) -> None:
        updaters = [self._images.replace, *self._updates]
        run_concurrently(
            self.spark, *(partial(updater, version, changes) for updater in updaters)
        )
        self._applied.reach(version)

    def _update_detailed(self, version: int, changes: DataFrame) -> None:
        self._detailed.replace(
            version,
            coverage.detailed_colours(changes),
            changes.where(F.isnull("histogram")),
        )

    def _update_global(self, version: int, changes: DataFrame) -> None:
        self._global.write(
            version, _apply_colour_deltas(self._global.latest(before=version), changes)
        )

    def _update_folders(self, version: int, changes: DataFrame) -> None:
        affected_folders = _get_affected_folders(changes)
        stored_totals = self._folders.rows_of(affected_folders, before=version)
        self._folders.replace(
            version,
            _apply_colour_deltas(stored_totals, changes, by=["folder"]),
            cleared=affected_folders,
        )


def _get_affected_folders(changes: DataFrame) -> DataFrame:
    """Return the folders named in ``changes``, plus those that images are moved or deleted from."""
    folders = F.array(
        "folder", F.when(F.isnotnull("old.histogram"), F.col("old.folder"))
    )
    return changes.select(F.explode(folders).alias("folder")).dropna().distinct()


def _apply_colour_deltas(
    stored_totals: DataFrame, changes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the new histograms to ``stored_totals`` and subtract the old ones, dropping colours that reach zero."""
    added = F.struct("folder", "histogram", F.lit(1).alias("sign"))
    removed = F.struct("old.folder", "old.histogram", F.lit(-1).alias("sign"))
    deltas = explode_histograms(
        changes.select(F.inline(F.array(added, removed))), *by, "sign"
    )
    totals = (
        deltas.select(
            *by,
            "colour",
            (F.col("sign") * F.col("pixel_count")).alias("total_pixel_count"),
        )
        .unionByName(
            stored_totals.select(
                *by, parse_colour("hex_colour").alias("colour"), "total_pixel_count"
            )
        )
        .groupBy(*by, "colour")
        .agg(*sum_columns("total_pixel_count"))
    )
    return coverage.build_coverage_table(
        totals.where(F.col("total_pixel_count") > 0), by
    )


def _apply_change_feed(
    spark: SparkSession, data_dir: str, output_path: str | None, table: str
) -> StoredArchive:
    archive = StoredArchive(
        spark, output_path or new_scratch_path(spark, "archive"), [table]
    )
    archive.load(read_table(spark, data_dir, "rasters"))
    archive.apply(read_table(spark, data_dir, "raster_events"))
    return archive


def merge_image_changes(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the detailed table for ``rasters``, merge the change feed into it and return the result.

    Each image's latest valid event inserts, replaces or deletes all of its rows. Other images are not recomputed,
    and the job is idempotent for a given ``output_path``.
    """
    return _apply_change_feed(
        spark, data_dir, output_path, "detailed_colours"
    ).detailed_colours()


def incremental_global_colours(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the global table for ``rasters``, apply the change feed and return the change for each colour.

    One row per colour present before or after the update. Colours whose count falls to zero are included here but
    dropped from the stored table.
    """
    archive = _apply_change_feed(spark, data_dir, output_path, "global_colours")
    before = archive.global_colours(0).select(
        "hex_colour", F.col("total_pixel_count").alias("pixels_before")
    )
    after = archive.global_colours().select(
        "hex_colour", F.col("total_pixel_count").alias("pixels_after")
    )
    joined = before.join(after, "hex_colour", "full").fillna(0)
    return with_grand_totals(joined, "pixels_before", "pixels_after").select(
        *joined.columns,
        (F.col("pixels_after") - F.col("pixels_before")).alias("pixel_change"),
        percentage("pixels_after", "overall.pixels_after").alias("coverage_percentage"),
    )


def refresh_changed_folders(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write per-folder colour tables, refresh those affected by the change feed and summarise every folder.

    One row per folder that had images or was ``touched``, with its colour and pixel counts after the refresh.
    """
    archive = _apply_change_feed(spark, data_dir, output_path, "folder_colours")
    return (
        archive.folder_colours()
        .unionByName(
            archive.folder_colours(0).select("folder"), allowMissingColumns=True
        )
        .unionByName(
            archive.touched_folders().withColumn("touched", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("folder")
        .agg(
            (F.count("touched") > 0).alias("touched"),
            F.count("total_pixel_count").alias("colours"),
            F.zeroifnull(F.sum("total_pixel_count")).alias("total_pixels"),
        )
    )


def image_version_history(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return each image's versions (SCD Type 2), with validity period, pixel count and dominant colour.

    The archived image is the initial version and has no event; each put adds a version. ``valid_to`` is the time of
    the image's next valid event, or null for the current version.
    """
    history = build_version_history(
        read_table(spark, data_dir, "rasters"),
        read_table(spark, data_dir, "raster_events"),
    )
    return write_table(
        history, output_path or new_scratch_path(spark, "history"), "image_versions"
    )
