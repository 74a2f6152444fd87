"""Tests for tables written in batches: resuming, merging and failure recovery."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chromatally.plans import incremental, incremental_sql, resumable
from chromatally.plans.coverage import listed_files
from chromatally.plans.incremental import StoredArchive
from chromatally.plans.resumable import ResumableCoverage
from chromatally.sources.batches import BatchLog, KeyedTable, CommitMarkers
from chromatally.sources.tables import read_table
from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_same_rows


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def fail(*_):
    raise RuntimeError("made-up failure")


def compute_expected_statuses(data_dir):
    pixel_counts = {
        path: tables.count_pixels(file)
        for path, file in tables.load_listed_files(data_dir).items()
    }
    return sorted(
        (path, "ok" if pixels else "failed", pixels)
        for path, pixels in pixel_counts.items()
    )


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log [1]"), "id bigint")
    assert log.read().count() == 0
    log.write(0, spark.range(2))
    log.write(1, spark.range(100))
    Path(log.folder(1), "_SUCCESS").unlink()
    assert log.batches() == [0] and log.latest().count() == 2
    log.write(1, spark.range(3))
    assert log.read().count() == 5


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    schema = "name string, amount int"
    table = KeyedTable(spark, str(tmp_path), schema, ["name"], F.lit(0), max_changes=2)
    expected = {}
    updates = [
        {"a": [1, 2], "b": [3], "": [4]},
        {"a": [5], "c": [6]},
        {"c": [], "b": []},
        {"b": [7, 7], "a": []},
        {},
    ]
    for batch_id, update in enumerate(updates):
        update_df = spark.createDataFrame(
            [(name, amount) for name in update for amount in update[name]], schema
        )
        for _ in range(2):
            table.replace(
                batch_id,
                update_df,
                spark.createDataFrame([(name,) for name in update], "name string"),
            )
        expected.update(update)
        assert sorted(table.read().collect()) == sorted(
            (key, amount) for key in expected for amount in expected[key]
        )
    assert sorted(table.read(before=2).collect()) == [
        ("", 4),
        ("a", 5),
        ("b", 3),
        ("c", 6),
    ]
    superseded_dirs = (
        "batch=0/part=0/whole=true",
        "batch=1/part=0/whole=false",
        "batch=2/part=0/whole=false",
    )
    assert table.superseded() == [f"{tmp_path}/{subdir}" for subdir in superseded_dirs]


def test_single_key_updates_read_and_write_only_one_bucket(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, amount bigint", ["id"])
    table.replace(0, spark.range(200).selectExpr("id", "id AS amount"))
    (bucket,) = table.parts_of(spark.range(7, 8))
    initial_mtimes = get_file_mtimes(tmp_path)
    opened = []
    read_folders = BatchLog.read_folders
    monkeypatch.setattr(
        BatchLog,
        "read_folders",
        lambda log, paths: opened.extend(paths) or read_folders(log, paths),
    )
    for batch_id in range(1, 21):
        combined_df = table.together_with(
            spark.sql("SELECT 7L AS id, 1L AS amount"), before=batch_id
        )
        table.replace(
            batch_id, combined_df.groupBy("id").agg(F.sum("amount").alias("amount"))
        )

    written = get_file_mtimes(tmp_path).items() - initial_mtimes.items()
    assert set(re.findall(r"part=(\d+)", str([opened, written]))) == {str(bucket)}
    assert dict(table.read().collect()) == {
        key: key + 20 * (key == 7) for key in range(200)
    }
    assert len(table.superseded()) == 17
    assert not any(
        folder in file
        for folder in table.superseded()
        for file in table.read().inputFiles()
    )


def test_cleared_partition_stays_empty_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint", ["id"], F.col("id"), max_changes=0
    )
    table.replace(0, spark.range(-1, 2))
    table.replace(1, spark.range(0), cleared=spark.range(-1, 1))
    assert table.read().collect() == [(1,)]


def test_repeated_refresh_reports_same_changed_folders(spark, awkward_dir, tmp_path):
    incremental.refresh_changed_folders(spark, awkward_dir, str(tmp_path))
    rerun_df = incremental.refresh_changed_folders(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, incremental_sql.REFRESHED_FOLDERS, awkward_dir)


def test_resumed_job_matches_uninterrupted_run(spark, data_dir):
    assert sorted(
        resumable.resume_coverage_job(spark, data_dir).collect()
    ) == compute_expected_statuses(data_dir)


def test_restart_decodes_only_unprocessed_files(spark, awkward_dir, tmp_path):
    files_df = listed_files(spark, awkward_dir)
    job = ResumableCoverage(spark, str(tmp_path))
    expected = compute_expected_statuses(awkward_dir)
    assert not job.run(files_df, instalments=4, stop_after=2)
    next(tmp_path.rglob("batch=2/_SUCCESS")).unlink()
    processed = [row.image_path for row in job.statuses().collect()]
    assert 0 < len(processed) < len(expected) / 3
    assert not (tmp_path / "global_colours").exists()

    # Null out the content of processed files, so decoding one again would mark it as unreadable.
    nulled_df = files_df.where(files_df.image_path.isin(processed)).selectExpr(
        "image_path", "binary(NULL) AS image_bytes"
    )
    files_df = (
        files_df.where(~files_df.image_path.isin(processed))
        .select(nulled_df.columns)
        .union(nulled_df)
    )
    assert job.run(files_df, instalments=2)
    assert sorted(job.statuses().collect()) == expected
    total_pixels = sum(pixels or 0 for _, _, pixels in expected)
    assert (
        sum(pq.read_table(tmp_path / "global_colours")["total_pixel_count"].to_pylist())
        == total_pixels
    )

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert job.run(files_df)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_files_added_between_runs_are_processed(spark, awkward_dir, tmp_path):
    files_df = listed_files(spark, awkward_dir)
    job = ResumableCoverage(spark, str(tmp_path))
    job.run(files_df.where("folder <> '/a'"), instalments=1)
    job.run(files_df, instalments=2)
    expected = compute_expected_statuses(awkward_dir)
    assert sorted(job.statuses().collect()) == expected
    assert len(pq.read_table(tmp_path / "per_image_stats")) == sum(
        status == "ok" for _, status, _ in expected
    )


def test_applying_events_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rasters_df, events_df = (
        read_table(spark, awkward_dir, name) for name in ("rasters", "raster_events")
    )
    single_batch, multi_batch = (
        StoredArchive(spark, str(tmp_path / name)) for name in ("at_once", "piecemeal")
    )
    with pytest.raises(ValueError, match="loaded"):
        single_batch.apply(events_df)
    single_batch.load(rasters_df)
    single_batch.apply(events_df)

    multi_batch.load(rasters_df)
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path / "piecemeal").items()
        if path.is_file()
    }
    multi_batch.apply(events_df.where("event_id > 70"))
    before_failure = multi_batch.global_colours().toArrow()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(CommitMarkers, "reach", fail)
        multi_batch.apply(events_df)
    assert_same_rows(multi_batch.global_colours().toArrow(), before_failure)
    multi_batch.apply(events_df.where("event_id < 30"))
    multi_batch.apply(events_df)

    assert_matches_sql(
        multi_batch.detailed_colours(),
        incremental_sql.MERGED_DETAILED_COLOURS,
        awkward_dir,
    )
    for get_table in (
        StoredArchive.global_colours,
        StoredArchive.folder_colours,
        StoredArchive.rejected_events,
    ):
        assert_same_rows(
            get_table(multi_batch).toArrow(), get_table(single_batch).toArrow()
        )
    assert (
        multi_batch.rejected_events().count()
        == len(tables.INVALID_RASTER_OVERRIDES) + 4
    )

    mtimes_before_rerun = get_file_mtimes(tmp_path / "piecemeal")
    assert initial_mtimes.items() <= mtimes_before_rerun.items()
    multi_batch.load(rasters_df)
    assert multi_batch.apply(events_df).count() == 0
    assert get_file_mtimes(tmp_path / "piecemeal") == mtimes_before_rerun


def test_resume_rejects_different_quantisation_setting(spark, awkward_dir, tmp_path):
    ResumableCoverage(spark, str(tmp_path)).run(
        listed_files(spark, awkward_dir), instalments=2, stop_after=1
    )
    with pytest.raises(ValueError, match="reduce_colours=True"):
        ResumableCoverage(spark, str(tmp_path), reduce_colours=False)


@pytest.mark.parametrize(
    "wanted", [["global_colours"], ["detailed_colours", "global_colours"], []]
)
def test_archive_cannot_be_reopened_with_different_tables(
    spark, awkward_dir, tmp_path, wanted
):
    StoredArchive(spark, str(tmp_path), ["detailed_colours"]).load(
        read_table(spark, awkward_dir, "rasters")
    )
    assert StoredArchive(spark, str(tmp_path), ["detailed_colours"]).version() == 0
    with pytest.raises(ValueError, match="keeps detailed_colours"):
        StoredArchive(spark, str(tmp_path), wanted)
