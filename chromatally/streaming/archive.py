"""Incremental ingestion of the archive's new files and decoded images."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.colour import colour_labels
from chromatally.functions.columns import sum_columns
from chromatally.functions.paths import DEFAULT_PATTERN, is_listed
from chromatally.operators import coverage
from chromatally.operators.aggregates import with_coverage
from chromatally.operators.copies import deduplicate_stream
from chromatally.operators.coverage import DETAILED_SCHEMA, GLOBAL_SCHEMA
from chromatally.operators.decoding import count_file_colours
from chromatally.operators.histograms import count_colours, filter_valid_rasters
from chromatally.sources.batches import BatchLog, KeyedTable
from chromatally.sources.files import list_images, read_files
from chromatally.sources.hadoop import qualified
from chromatally.sources.tables import stream_table, create_string_table
from chromatally.streaming.job import TableJob
from chromatally.workspace import (
    materialise,
    materialise_measured,
    run_concurrently,
    new_scratch_path,
)

_FAILED_SCHEMA = "image_path string, reason string, cause string"
_FOLDER_SCHEMA = "folder string, files_decoded bigint, files_failed bigint, total_pixels bigint, newest_file timestamp"


class FileIngest(TableJob):
    """Ingests each image file once into ``detailed_colours`` or ``failed_images`` and updates per-folder totals."""

    def __init__(
        self, spark: SparkSession, output_path: str, file_pattern: str = DEFAULT_PATTERN
    ):
        super().__init__(spark, output_path)
        self.file_pattern = file_pattern
        self.detailed_colours = BatchLog(
            spark, f"{output_path}/detailed_colours", DETAILED_SCHEMA
        )
        self.failed_images = BatchLog(
            spark, f"{output_path}/failed_images", _FAILED_SCHEMA
        )
        self.folder_totals = KeyedTable(
            spark, f"{output_path}/folder_totals", _FOLDER_SCHEMA, ["folder"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        images = count_file_colours(
            stream.where(is_listed(self.file_pattern)), "folder", "modified_at"
        )
        return deduplicate_stream(images, "image_path")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(
                self.detailed_colours.write,
                batch_id,
                coverage.detailed_colours(batch_df),
            ),
            partial(
                self.failed_images.write, batch_id, coverage.failed_images(batch_df)
            ),
            partial(self._add_to_totals, batch_df, batch_id),
        )

    def _add_to_totals(self, images: DataFrame, batch_id: int) -> None:
        batch_totals = images.groupBy("folder").agg(
            F.count("total_pixels").alias("files_decoded"),
            F.count("reason").alias("files_failed"),
            F.zeroifnull(F.sum("total_pixels")).alias("total_pixels"),
            F.max("modified_at").alias("newest_file"),
        )
        totals = (
            self.folder_totals.together_with(batch_totals, before=batch_id)
            .groupBy("folder")
            .agg(
                *sum_columns("files_decoded", "files_failed", "total_pixels"),
                F.max("newest_file").alias("newest_file"),
            )
        )
        self.folder_totals.replace(batch_id, totals)

    def result(self) -> DataFrame:
        return self.folder_totals.read()


class DirectoryWatcher:
    """Polls a file system directory and ingests new image files into the tables of a :class:`FileIngest`.

    New files are found by anti-joining the listing used for batch analysis against the already processed paths.
    Spark's file stream source would skip empty files and names like ``_DSC0001.jpg``. Each file is read only once, so
    it must be fully written before it is moved into the directory.
    """

    def __init__(self, directory: str, ingest: FileIngest):
        self.directory = qualified(ingest.spark, directory)
        self.ingest = ingest
        self._taken = BatchLog(
            ingest.spark, f"{ingest.output_path}/taken_files", "image_path string"
        )

    def look(self) -> int:
        """Ingest the files added since the last poll and return the file count.

        Processed paths are committed last. If a poll fails before then, the next poll overwrites its output.
        """
        committed_batch_ids = self._taken.batches()
        listing = list_images(
            create_string_table(self.ingest.spark, "location", [self.directory]),
            self.ingest.file_pattern,
        )
        unprocessed = listing.join(
            self._taken.read(committed_batch_ids), "image_path", "left_anti"
        )
        new_files, metrics = materialise_measured(unprocessed, files=F.count("*"))
        if metrics["files"]:
            batch_id = max(committed_batch_ids, default=-1) + 1
            with_folder = new_files.withColumn(
                "folder", F.regexp_replace("image_path", r"/[^/]*\z", "")
            )
            self.ingest.store(
                materialise(
                    count_file_colours(read_files(with_folder), "folder", "modified_at")
                ),
                batch_id,
            )
            self._taken.write(batch_id, new_files)
        return metrics["files"]


class GlobalColours(TableJob):
    """Maintains the global colour table for a raster stream. Each batch rewrites it in full (at most 4096 rows)."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.global_colours = BatchLog(
            spark, f"{output_path}/global_colours", f"{GLOBAL_SCHEMA}, images bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        images = count_colours(filter_valid_rasters(stream)).dropDuplicates(
            ["image_path"]
        )
        return coverage.aggregate_colour_totals(images, images=F.count("*"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.global_colours.write(
            batch_id,
            with_coverage(batch_df, "total_pixel_count").select("*", *colour_labels()),
        )

    def result(self) -> DataFrame:
        return self.global_colours.latest()


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Analyse ``image_files`` as a stream and return the stored totals per folder.

    Each file is ingested once into the detailed or error table. A later call with the same ``output_path`` resumes
    from the checkpoint and processes only new files.
    """
    job = FileIngest(spark, output_path or new_scratch_path(spark, "file-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "image_files"))


def stream_global_colours(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Analyse ``rasters`` as a stream and return the stored global colour table.

    The table is refreshed with every batch. Its ``images`` column counts the images that contain each colour.
    """
    job = GlobalColours(spark, output_path or new_scratch_path(spark, "global-colours"))
    return job.catch_up(stream_table(spark, data_dir, "rasters"))
