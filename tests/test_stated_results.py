"""Compare every job expressible in SQL with its reference query on typical, edge-case and empty tables."""

import pytest

from chromatally.plans import (
    audit,
    audit_sql,
    cards,
    cards_sql,
    colours,
    colours_sql,
    folders,
    folders_sql,
    images,
    images_sql,
    incremental,
    incremental_sql,
    learning,
    learning_sql,
    rasters,
    rasters_sql,
    runs,
    runs_sql,
    search,
    search_sql,
)
from chromatally.streaming import (
    archive,
    archive_sql,
    health,
    health_sql,
    uploads,
    uploads_sql,
)
from tests.support.compare import assert_matches_sql

SQL_EQUIVALENCE_CASES = [
    (rasters.raster_coverage_job, rasters_sql.RASTER_COVERAGE),
    (rasters.raster_quarantine, rasters_sql.RASTER_QUARANTINE),
    (rasters.nested_colour_results, rasters_sql.NESTED_COLOUR_RESULTS),
    (rasters.exact_detailed_colours, rasters_sql.EXACT_DETAILED_COLOURS),
    (rasters.exact_colour_ranking, rasters_sql.EXACT_COLOUR_RANKING),
    (runs.run_file_listing, runs_sql.RUN_FILE_LISTING),
    (runs.run_input_check, runs_sql.RUN_INPUT_CHECK),
    (runs.requested_top_colours, runs_sql.REQUESTED_TOP_COLOURS),
    (runs.compare_run_colours, runs_sql.RUN_COLOUR_COMPARISON),
    (runs.combined_run_coverage, runs_sql.COMBINED_RUN_COVERAGE),
    (audit.file_format_inventory, audit_sql.FILE_FORMAT_INVENTORY),
    (incremental.merge_image_changes, incremental_sql.MERGED_DETAILED_COLOURS),
    (incremental.incremental_global_colours, incremental_sql.GLOBAL_COLOUR_CHANGES),
    (incremental.refresh_changed_folders, incremental_sql.REFRESHED_FOLDERS),
    (incremental.image_version_history, incremental_sql.IMAGE_VERSION_HISTORY),
    (cards.band_layout, cards_sql.BAND_LAYOUT),
    (cards.skipped_band_recipes, cards_sql.SKIPPED_BAND_RECIPES),
    (cards.render_band_images, cards_sql.RENDERED_BAND_COLOURS),
    (folders.folder_colour_coverage, folders_sql.FOLDER_COLOUR_COVERAGE),
    (folders.subject_colour_coverage, folders_sql.SUBJECT_COLOUR_COVERAGE),
    (folders.folder_tree_rollup, folders_sql.FOLDER_TREE_ROLLUP),
    (folders.folder_signature_colours, folders_sql.FOLDER_SIGNATURE_COLOURS),
    (folders.folder_colour_outliers, folders_sql.FOLDER_COLOUR_OUTLIERS),
    (folders.folder_colour_drift, folders_sql.FOLDER_COLOUR_DRIFT),
    (folders.channel_histograms, folders_sql.CHANNEL_HISTOGRAMS),
    (folders.hue_coverage, folders_sql.HUE_COVERAGE),
    (colours.daily_colour_trend, colours_sql.DAILY_COLOUR_TREND),
    (colours.colour_prevalence, colours_sql.COLOUR_PREVALENCE),
    (colours.colour_cooccurrence, colours_sql.COLOUR_COOCCURRENCE),
    (colours.quantisation_sweep, colours_sql.QUANTISATION_SWEEP),
    (colours.alpha_weighted_coverage, colours_sql.ALPHA_WEIGHTED_COVERAGE),
    (images.image_top_colours, images_sql.IMAGE_TOP_COLOURS),
    (images.image_colour_summary, images_sql.IMAGE_COLOUR_SUMMARY),
    (images.foreground_colours, images_sql.FOREGROUND_COLOURS),
    (search.swatch_coverage, search_sql.SWATCH_COVERAGE),
    (search.search_by_colour, search_sql.SEARCH_BY_COLOUR),
    (search.search_by_example, search_sql.SEARCH_BY_EXAMPLE),
    (learning.variety_colour_profiles, learning_sql.VARIETY_COLOUR_PROFILES),
    (archive.stream_global_colours, archive_sql.GLOBAL_COLOURS),
    (uploads.stream_window_top_colours, uploads_sql.WINDOW_TOP_COLOURS),
    (uploads.stream_current_images, uploads_sql.CURRENT_IMAGES),
    (uploads.stream_upload_sessions, uploads_sql.UPLOAD_SESSIONS),
    (uploads.stream_swatch_alerts, uploads_sql.SWATCH_ALERTS),
    (health.stream_feed_health, health_sql.FEED_HEALTH),
]


@pytest.mark.parametrize(
    "job, sql",
    SQL_EQUIVALENCE_CASES,
    ids=[job.__name__ for job, _ in SQL_EQUIVALENCE_CASES],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
