"""Registry of the jobs that the CLI can run on the archive's tables, grouped by topic."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chromatally.plans import (
    audit,
    cards,
    colours,
    coverage,
    export,
    folders,
    images,
    incremental,
    learning,
    rasters,
    resumable,
    runs,
    search,
)
from chromatally.sources.results import write_table
from chromatally.streaming import archive, health, uploads

Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Coverage of image files": (
        coverage.colour_coverage_job,
        coverage.wildcard_coverage_job,
        coverage.global_colours,
        coverage.top_colours_report,
        coverage.detailed_colours,
        coverage.per_image_stats,
        coverage.failed_images,
        coverage.lossless_exact_coverage,
        coverage.path_list_job,
        resumable.resume_coverage_job,
        coverage.decoded_images,
    ),
    "Coverage of decoded images": (
        rasters.raster_coverage_job,
        rasters.raster_quarantine,
        rasters.nested_colour_results,
        rasters.exact_detailed_colours,
        rasters.exact_colour_ranking,
        export.database_export,
    ),
    "Saved runs": (
        runs.run_file_listing,
        runs.run_input_check,
        runs.requested_top_colours,
        runs.compare_run_colours,
        runs.combined_run_coverage,
    ),
    "Audits": (
        audit.file_format_inventory,
        audit.folder_run_summary,
        audit.image_size_profile,
        audit.partition_audit,
        audit.result_reconciliation,
    ),
    "Keeping results current": (
        incremental.merge_image_changes,
        incremental.incremental_global_colours,
        incremental.refresh_changed_folders,
        incremental.image_version_history,
    ),
    "Test cards": (
        cards.band_layout,
        cards.skipped_band_recipes,
        cards.render_band_images,
        cards.noisy_band_images,
        cards.jpeg_band_check,
    ),
    "Folders": (
        folders.folder_colour_coverage,
        folders.subject_colour_coverage,
        folders.folder_tree_rollup,
        folders.folder_signature_colours,
        folders.folder_colour_outliers,
        folders.folder_colour_drift,
        folders.channel_histograms,
        folders.hue_coverage,
    ),
    "The whole archive": (
        colours.daily_colour_trend,
        colours.colour_prevalence,
        colours.colour_cooccurrence,
        colours.quantisation_sweep,
        colours.alpha_weighted_coverage,
        colours.global_palette_kmeans,
        colours.approx_distinct_colours,
        colours.approx_heavy_colours,
        colours.approx_coverage_quantiles,
        colours.sampled_colour_coverage,
    ),
    "Single images": (
        images.image_top_colours,
        images.image_colour_summary,
        images.foreground_colours,
        images.image_palette_kmeans,
        images.colour_regions,
    ),
    "Search": (
        search.swatch_coverage,
        search.search_by_colour,
        search.search_by_example,
        search.approx_similar_images,
    ),
    "Learning": (
        learning.variety_colour_profiles,
        learning.image_colour_clusters,
        learning.colour_principal_components,
        learning.variety_classifier,
    ),
    "Streams": (
        archive.stream_file_ingest,
        archive.stream_global_colours,
        uploads.stream_window_top_colours,
        uploads.stream_current_images,
        uploads.stream_upload_sessions,
        uploads.stream_swatch_alerts,
        health.stream_feed_health,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring, without inline code markup."""
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a job by name. If ``output_path`` is set, write the job's tables and a ``result`` table there."""
    job = JOBS[name]
    if not output_path:
        return job(spark, data_dir)
    job_kwargs = (
        {"output_path": output_path}
        if "output_path" in inspect.signature(job).parameters
        else {}
    )
    return write_table(job(spark, data_dir, **job_kwargs), output_path, "result")
