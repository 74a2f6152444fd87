"""Tests for the resume, watch, verify and job CLI commands."""

import shutil

import pyarrow.parquet as pq
import pytest

from chromatally import catalogue, cli
from chromatally.plans.coverage import run_coverage_job
from chromatally.sources.batches import BatchLog
from chromatally.streaming.archive import FileIngest
from tests.support.commands import run
from tests.support.tables import BLUE, RED, png_of


def read_pixel_counts_by_colour(output_dir):
    table = pq.read_table(output_dir / "global_colours").to_pydict()
    return dict(zip(table["hex_colour"], table["total_pixel_count"]))


@pytest.fixture
def photos(tmp_path):
    input_dir = tmp_path / "lot [7]"
    input_dir.mkdir()
    for i in range(1, 7):
        (input_dir / f"{i}.png").write_bytes(png_of([[RED] * i + [BLUE]]))
    return input_dir


def test_resume_skips_processed_files(spark, photos, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        run(spark, "resume", photos, output_dir, "--instalments", 2, "--stop-after", 1)
        == cli.UNFINISHED
    )
    assert not (output_dir / "global_colours").exists()
    processed_paths = pq.read_table(output_dir / "progress" / "step_16" / "files")[
        "image_path"
    ].to_pylist()
    assert len(processed_paths) == 3
    for path in photos.iterdir():
        if str(path) in processed_paths:
            path.write_bytes(b"")

    assert run(spark, "resume", photos, output_dir, "--instalments", 1) == cli.SUCCESS
    assert read_pixel_counts_by_colour(output_dir) == {"#f00000": 21, "#0000f0": 6}


def test_watch_ingests_each_file_exactly_once(spark, photos, tmp_path):
    output_dir = tmp_path / "out"
    (photos / "inner").mkdir()
    (photos / "inner" / "deep.png").write_bytes(png_of([[RED]]))
    assert run(spark, "watch", photos, output_dir) == cli.SUCCESS
    (photos / "late 100%.jpg").write_bytes(png_of([[BLUE] * 3]))
    (photos / "broken.gif").write_bytes(b"GIF89a")
    (photos / "notes.txt").write_bytes(b"text")
    assert run(spark, "watch", photos, output_dir) == cli.SUCCESS

    job = FileIngest(spark, str(output_dir))
    assert job.result().drop("newest_file").collect() == [(f"file:{photos}", 7, 1, 30)]
    assert job.failed_images.read().drop("cause").collect() == [
        (f"file:{photos}/broken.gif", "damaged")
    ]


def test_watch_matches_batch_analysis_after_failed_poll(
    spark, photos, tmp_path, monkeypatch
):
    (photos / "_DSC0001.jpg").write_bytes(png_of([[RED]]))
    (photos / "empty.jpg").write_bytes(b"")
    original_write = BatchLog.write

    def failing_write(log, *args):
        if log.path.endswith("taken_files"):
            raise RuntimeError("made-up failure")
        original_write(log, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(BatchLog, "write", failing_write)
        run(spark, "watch", photos, tmp_path / "out")
    run(spark, "watch", photos, tmp_path / "out")
    (summary,) = FileIngest(spark, str(tmp_path / "out")).result().collect()
    assert run_coverage_job(spark, str(photos))[:3] == (8, 1, 28)
    assert (summary.files_decoded, summary.files_failed, summary.total_pixels) == (
        7,
        1,
        28,
    )
    assert summary.newest_file.timestamp() == pytest.approx(
        (photos / "empty.jpg").stat().st_mtime, abs=1
    )
    assert cli.parse_args(["watch", "in", "out", "--every", "2 minutes"]).every == 120


def test_resume_retries_unreadable_files_when_requested(spark, photos, tmp_path):
    output_dir = tmp_path / "out"
    link_target = tmp_path / "elsewhere"
    (photos / "back.png").symlink_to(link_target)
    (photos / "gone.png").symlink_to(tmp_path / "nowhere")
    run(spark, "resume", photos, output_dir, "--instalments", 1)
    link_target.write_bytes(png_of([[BLUE]]))
    run(spark, "resume", photos, output_dir, "--instalments", 1, "--retry-unreadable")
    assert read_pixel_counts_by_colour(output_dir) == {"#f00000": 21, "#0000f0": 7}
    assert pq.read_table(output_dir / "failed_images")["image_path"].to_pylist() == [
        str(photos / "gone.png")
    ]


def test_file_pattern_matches_in_subdirectories(spark, photos, tmp_path):
    assert (
        run(
            spark, "analyse", tmp_path, tmp_path / "out", "--file-pattern", "*/[12].png"
        )
        == cli.SUCCESS
    )
    assert read_pixel_counts_by_colour(tmp_path / "out") == {"#f00000": 3, "#0000f0": 2}


def test_verify_rejects_tables_from_different_runs(spark, photos, tmp_path, capsys):
    run(spark, "analyse", photos, tmp_path / "first")
    assert run(spark, "verify", tmp_path / "first") == cli.SUCCESS
    (photos / "7.png").write_bytes(png_of([[RED]]))
    run(spark, "analyse", photos, tmp_path / "second")
    for table in ("global_colours", "per_image_stats", "failed_images"):
        shutil.copytree(tmp_path / "first" / table, tmp_path / "mixed" / table)
    shutil.copytree(
        tmp_path / "second" / "detailed_colours",
        tmp_path / "mixed" / "detailed_colours",
    )

    capsys.readouterr()
    assert run(spark, "verify", tmp_path / "mixed") == cli.FAILURE
    assert capsys.readouterr().out.splitlines() == [
        "colours: 1 of 2 disagree",
        "images: 1 of 7 disagree",
    ]


@pytest.mark.parametrize(
    "name, tables",
    [("run_input_check", ["result"]), ("raster_quarantine", ["rasters", "result"])],
)
def test_job_runs_by_name_and_writes_full_result(
    spark, awkward_dir, tmp_path, name, tables
):
    assert run(spark, "job", name, awkward_dir, tmp_path, "--show", 1) == cli.SUCCESS
    assert sorted(table.name for table in tmp_path.iterdir()) == tables
    assert (
        len(pq.read_table(tmp_path / "result"))
        == catalogue.JOBS[name](spark, awkward_dir).count()
        > 1
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["job", "--help"])
    descriptions = dict(
        line.split(None, 1)
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 1
    )
    assert all(descriptions[name].endswith(".") for name in catalogue.JOBS)
