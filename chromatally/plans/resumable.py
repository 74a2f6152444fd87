"""A coverage job that can be interrupted at any point and resumed from its last committed batch."""

import logging
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.colour import get_quantisation_step
from chromatally.functions.histogram import HISTOGRAM_TYPE, sum_pixel_counts
from chromatally.operators import coverage
from chromatally.operators.joins import semi_join
from chromatally.plans.coverage import analyse_found, listed_files, store
from chromatally.sources import hadoop
from chromatally.sources.batches import BatchLog, CommitMarkers
from chromatally.workspace import new_scratch_path

log = logging.getLogger(__name__)

DEFAULT_INSTALMENTS = 4

_FINISHED_SCHEMA = f"image_path string, reason string, cause string, total_pixels int, histogram {HISTOGRAM_TYPE}"


def _progress_path(output_path: str, reduce_colours: bool) -> str:
    return f"{output_path}/progress/step_{get_quantisation_step(reduce_colours)}"


def _file_sort_key() -> Column:
    """Return the non-negative path hash that sets the processing order. It is small enough to be exact as a double."""
    return F.shiftrightunsigned(F.xxhash64("image_path"), 12)


def _is_unreadable() -> Column:
    return F.col("reason").eqNullSafe("unreadable")


def _plan_instalments(
    files: DataFrame, finished: DataFrame, instalments: int
) -> list[tuple[int, int]]:
    """Return an inclusive sort key range for each instalment, splitting the pending files roughly evenly."""
    pending_paths = files.select("image_path").join(finished, "image_path", "left_anti")
    quantiles = [i / instalments for i in range(1, instalments + 1)]
    min_key, upper_bounds, max_key = pending_paths.agg(
        F.min(_file_sort_key()),
        F.percentile_approx(_file_sort_key(), quantiles),
        F.max(_file_sort_key()),
    ).first()
    if min_key is None:
        return []
    return [
        (previous_end + 1, end)
        for previous_end, end in pairwise(sorted({min_key - 1, *upper_bounds, max_key}))
    ]


def _select_pending_files(
    files: DataFrame, finished: DataFrame, in_key_range: Column
) -> DataFrame:
    """Return the pending files of one instalment. Its key range contains finished files only if the input has grown."""
    files = files.where(in_key_range)
    finished = finished.where(in_key_range)
    if finished.isEmpty():
        return files
    return semi_join(
        files,
        files.select("image_path").join(finished, "image_path", "left_anti"),
        "image_path",
    )


class ResumableCoverage:
    """Analyses files in instalments, each of which commits its colour counts and failures as one atomic batch.

    The stored counts also serve as the checkpoint, so results and progress cannot diverge. An interruption loses at
    most one instalment, so choose their number by how much decoding you can afford to repeat. With directory input, an
    instalment reads only its own files. A file table is scanned once per instalment, which is cheap compared with
    decoding as long as there are few instalments.
    """

    def __init__(
        self, spark: SparkSession, output_path: str, reduce_colours: bool = True
    ):
        self.output_path = output_path
        self.reduce_colours = reduce_colours
        if hadoop.exists(spark, _progress_path(output_path, not reduce_colours)):
            raise ValueError(
                f"The run in {output_path} was started with reduce_colours={not reduce_colours}."
            )
        progress_path = _progress_path(output_path, reduce_colours)
        self._finished = BatchLog(spark, f"{progress_path}/files", _FINISHED_SCHEMA)
        self._published = CommitMarkers(spark, f"{progress_path}/published")

    def run(
        self,
        files: DataFrame,
        instalments: int = DEFAULT_INSTALMENTS,
        stop_after: int | None = None,
        retry_unreadable: bool = False,
    ) -> bool:
        """Analyse the ``files`` that are still pending, then write the result tables.

        ``files`` come from :func:`~chromatally.plans.coverage.find_files`. ``stop_after`` limits the instalments in
        this call, to fit a time slot. With ``retry_unreadable``, files that were missing or denied access in an earlier
        call are retried. Returns whether the run is complete.
        """
        if instalments < 1:
            raise ValueError(
                f"There must be at least one instalment, not {instalments}."
            )
        finished = self._finished.read()
        finished = (
            finished.where(~_is_unreadable()) if retry_unreadable else finished
        ).select("image_path")
        key_ranges = _plan_instalments(files, finished, instalments)
        batch_id = max(self._finished.batches(), default=0)
        for num_completed, (min_key, max_key) in enumerate(key_ranges):
            if num_completed == stop_after:
                log.info(
                    "Stopping with %d of %d instalments left",
                    len(key_ranges) - num_completed,
                    len(key_ranges),
                )
                return False
            batch_id += 1
            pending = _select_pending_files(
                files, finished, _file_sort_key().between(min_key, max_key)
            )
            self._finished.write(
                batch_id, analyse_found(pending, reduce_colours=self.reduce_colours)
            )
        if not batch_id:
            log.warning("No images found; nothing is written")
        elif self._published.last() != batch_id:
            store(coverage.build_colour_tables(self._outcomes()), self.output_path)
            self._published.reach(batch_id)
        return True

    def _outcomes(self) -> DataFrame:
        """Return one row per finished file. Only files that were once unreadable can have duplicate rows."""
        stored = self._finished.read()
        readable = stored.where(~_is_unreadable())
        still_unreadable = stored.where(_is_unreadable()).join(
            readable.select("image_path"), "image_path", "left_anti"
        )
        return readable.unionByName(still_unreadable.dropDuplicates(["image_path"]))

    def statuses(self) -> DataFrame:
        """Return each finished file's decode status and the sum of its stored colour counts."""
        status = F.when(F.isnull("reason"), "ok").otherwise("failed")
        return self._outcomes().select(
            "image_path",
            status.alias("status"),
            sum_pixel_counts().alias("pixel_count"),
        )


def resume_coverage_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Analyse ``image_files``, stopping halfway and resuming from the checkpoint alone.

    Returns one row per listed file, based on the stored counts: ``ok`` with its pixel count, or ``failed``. The result
    matches that of an uninterrupted run.
    """
    output_path = output_path or new_scratch_path(spark, "resumable")
    files = listed_files(spark, data_dir)
    ResumableCoverage(spark, output_path).run(files, instalments=2, stop_after=1)
    resumed_job = ResumableCoverage(spark, output_path)
    resumed_job.run(files, instalments=1)
    return resumed_job.statuses()
