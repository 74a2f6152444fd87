"""Tests for the coverage job and its variants, using file tables and real directories as input."""

import glob
import logging
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from chromatally.operators.audit import reconcile
from chromatally.plans import audit, coverage, rasters
from chromatally.sources.tables import read_table
from tests.support import tables
from tests.support.tables import (
    BLUE,
    GREEN,
    RED,
    WHITE,
    count_pixels,
    load_listed_files,
    png_of,
)

OUTPUT_TABLES = [
    "detailed_colours",
    "failed_images",
    "global_colours",
    "per_image_stats",
]


def format_colour(colour):
    return f"#{colour:06x}", f"({colour >> 16},{colour >> 8 & 255},{colour & 255})"


def build_expected_global_rows(counts):
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    total = counts.total()
    return [
        (*format_colour(colour), count, count / total * 100) for colour, count in ranked
    ]


def read_parquet_rows(path):
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def assert_rows_equal(df, expected):
    assert rows(df) == sorted(expected, key=repr)


@pytest.fixture
def file_histograms(spark, data_dir):
    """Compute per-file histograms in Python from the decoded pixels. Decoding is tested separately."""
    return {
        row.image_path: tables.histogram(
            tables.pack_rgb(np.frombuffer(row.rgb_pixels, np.uint8).reshape(-1, 3))
        )
        for row in coverage.decoded_images(spark, data_dir).collect()
    }


@pytest.fixture
def photos(tmp_path):
    """Create a directory of synthetic images with edge-case file names and a few invalid files."""
    folder = tmp_path / "lot [1] 50%20 #é"
    (folder / "inner.png").mkdir(parents=True)
    contents = {
        "a.jpg": png_of([[RED, RED, 0xF10101]]),
        "_b [x]+%41#試.png": png_of([[WHITE]]),
        ".hidden.png": png_of([[GREEN]]),
        "UP.PNG": png_of([[BLUE, BLUE]]),
        "inner.png/deep.png": png_of([[GREEN]]),
        "empty.gif": b"",
        "text.bmp": b"not an image",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    (folder / "link.jpeg").symlink_to(tmp_path / "gone")
    return folder


def test_job_writes_consistent_tables_and_failed_images(
    spark, data_dir, file_histograms, tmp_path
):
    expected = build_expected_global_rows(sum(file_histograms.values(), Counter()))
    assert_rows_equal(
        coverage.colour_coverage_job(spark, data_dir, str(tmp_path)), expected
    )
    if not expected:
        assert not list(tmp_path.iterdir())
        return
    files = load_listed_files(data_dir)
    assert read_parquet_rows(tmp_path / "global_colours") == expected
    assert dict(read_parquet_rows(tmp_path / "per_image_stats")) == {
        path: count_pixels(files[path]) for path in file_histograms
    }
    assert sum(
        row[-1] for row in read_parquet_rows(tmp_path / "detailed_colours")
    ) == sum(row[2] for row in expected)
    assert len(read_parquet_rows(tmp_path / "failed_images")) == len(files) - len(
        file_histograms
    )


def test_global_colours_and_report(spark, data_dir, file_histograms):
    expected = build_expected_global_rows(sum(file_histograms.values(), Counter()))
    assert_rows_equal(coverage.global_colours(spark, data_dir), expected)
    report = [
        (rank, *row, f"{row[3]:.1f}%") for rank, row in enumerate(expected, start=1)
    ]
    assert_rows_equal(coverage.top_colours_report(spark, data_dir), report[:10])


@pytest.mark.parametrize("count, expected", [(3, 3), (0, 0), (-1, 0)])
def test_report_row_limit_is_configurable(spark, awkward_dir, count, expected):
    assert coverage.top_colours_report(spark, awkward_dir, count).count() == expected


def test_detailed_colours(spark, data_dir, file_histograms):
    expected = [
        (path, *format_colour(colour), n)
        for path, counts in file_histograms.items()
        for colour, n in counts.items()
    ]
    assert_rows_equal(coverage.detailed_colours(spark, data_dir), expected)


def test_every_listed_file_is_either_counted_or_failed(spark, data_dir):
    files = load_listed_files(data_dir).items()
    assert_rows_equal(
        coverage.per_image_stats(spark, data_dir),
        [(path, count_pixels(file)) for path, file in files if count_pixels(file)],
    )
    assert_rows_equal(
        coverage.failed_images(spark, data_dir),
        [(path, file["outcome"]) for path, file in files if not count_pixels(file)],
    )


def test_lossless_exact_coverage(spark, data_dir):
    counts = Counter()
    for file in load_listed_files(data_dir).values():
        if file["outcome"] in ("png", "gif", "bmp"):
            counts.update(tables.pack_rgb(file["levels"]).ravel().tolist())
    assert_rows_equal(
        coverage.lossless_exact_coverage(spark, data_dir),
        build_expected_global_rows(counts),
    )


def test_path_list_job_reports_status_for_every_path(spark, data_dir, tmp_path):
    files = tables.load_files(data_dir)
    expected = {
        (
            (batch, path, "missing", None)
            if path not in files
            else (
                batch,
                path,
                "ok" if count_pixels(files[path]) else "failed",
                count_pixels(files[path]),
            )
        )
        for batch, path in read_parquet_rows(Path(data_dir, "path_lists.parquet"))
        if path is not None
    }
    assert_rows_equal(coverage.path_list_job(spark, data_dir, str(tmp_path)), expected)

    image_totals, batch_totals = Counter(), Counter()
    for batch, path, _, _, pixels in read_parquet_rows(tmp_path / "detailed_colours"):
        image_totals[batch, path] += pixels
        batch_totals[batch] += pixels
    assert image_totals == {
        (batch, path): pixels for batch, path, _, pixels in expected if pixels
    }
    for batch, _, _, pixels, percentage in read_parquet_rows(
        tmp_path / "global_colours"
    ):
        assert percentage == pixels / batch_totals[batch] * 100


def test_folder_run_summary(spark, data_dir):
    row_counts = Counter(
        tables.load_table(data_dir, "image_files")["image_path"].to_pylist()
    )
    totals = {None: np.zeros(6, int)}
    for path, file in tables.load_files(data_dir).items():
        pixels = file["listed"] and count_pixels(file) or 0
        metrics = [
            row_counts[path],
            1,
            file["listed"],
            file["listed"] and not pixels,
            pixels > 0,
            pixels,
        ]
        for folder in (None, file["folder"]):
            totals[folder] = totals.get(folder, 0) + np.array(metrics)
    assert_rows_equal(
        audit.folder_run_summary(spark, data_dir),
        [(folder, *metrics.tolist()) for folder, metrics in totals.items()],
    )


def test_size_profile_aggregates_by_format_and_order_of_magnitude(
    spark, data_dir, file_histograms
):
    groups = defaultdict(list)
    for path, counts in file_histograms.items():
        file = load_listed_files(data_dir)[path]
        size_class = 10 ** (len(str(count_pixels(file))) - 1)
        groups[file["outcome"], size_class].append(
            (file["byte_length"], count_pixels(file), len(counts))
        )
    expected = []
    for size_class, file_stats in groups.items():
        byte_lengths, pixel_counts, colour_counts = zip(*file_stats)
        expected.append(
            (
                *size_class,
                len(file_stats),
                sum(byte_lengths),
                sum(pixel_counts),
                max(pixel_counts),
                sum(colour_counts),
            )
        )
    assert_rows_equal(audit.image_size_profile(spark, data_dir), expected)


def test_output_tables_reconcile(spark, data_dir, file_histograms):
    counts = sum(file_histograms.values(), Counter())
    checked_counts = {
        "images": len(load_listed_files(data_dir)),
        "colours": len(counts),
    }
    expected = [
        (subject, count, 0, None, counts.total(), counts.total())
        for subject, count in checked_counts.items()
    ]
    assert_rows_equal(audit.result_reconciliation(spark, data_dir), expected)


def test_reconcile_detects_missing_duplicate_and_conflicting_rows(spark, photos):
    valid_tables = coverage.run_coverage_job(spark, str(photos)).tables
    conflicting_df = valid_tables.per_image_stats.where("pixel_count = 3").selectExpr(
        "image_path", "'damaged'", "'made up'"
    )
    corrupted_tables = valid_tables._replace(
        global_colours=valid_tables.global_colours.where("hex_colour <> '#f0f0f0'"),
        failed_images=valid_tables.failed_images.union(conflicting_df).union(
            valid_tables.failed_images.where("reason = 'empty'")
        ),
    )
    assert_rows_equal(
        reconcile(corrupted_tables),
        [("images", 5, 2, f"{photos}/a.jpg", 4, 4), ("colours", 2, 1, "#f0f0f0", 3, 4)],
    )


def test_partition_audit_counts_all_listed_rows_including_duplicates(
    spark, awkward_dir
):
    files = load_listed_files(awkward_dir)
    paths = tables.load_table(awkward_dir, "image_files")["image_path"].to_pylist()
    pixel_counts = [count_pixels(files[path]) for path in paths if path in files]
    partition_stats = audit.partition_audit(spark, awkward_dir).toPandas()
    assert len(partition_stats) > 1
    assert partition_stats[
        ["deliveries", "failures", "pixels_decoded"]
    ].sum().tolist() == [
        len(pixel_counts),
        pixel_counts.count(None),
        sum(filter(None, pixel_counts)),
    ]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_directory_listing_follows_shell_glob_rules(spark, photos, scheme):
    run = coverage.run_coverage_job(spark, f"{scheme}{photos}/")
    assert (run.files_found, run.files_failed, run.total_pixels) == (5, 3, 4)
    assert_rows_equal(
        run.tables.global_colours,
        build_expected_global_rows(Counter({0xF00000: 3, 0xF0F0F0: 1})),
    )
    assert_rows_equal(
        run.tables.per_image_stats,
        [(f"{scheme}{photos}/a.jpg", 3), (f"{scheme}{photos}/_b [x]+%41#試.png", 1)],
    )
    reasons = {
        Path(path).name: reason for path, reason, _ in rows(run.tables.failed_images)
    }
    assert (
        "No such file"
        in run.tables.failed_images.where("reason = 'unreadable'").first().cause
    )
    assert reasons == {
        "empty.gif": "empty",
        "text.bmp": "unknown_format",
        "link.jpeg": "unreadable",
    }


def test_rerun_with_different_arguments_overwrites_output(spark, photos, tmp_path):
    output_dir = tmp_path / "out [1]"
    coverage.run_coverage_job(spark, str(photos), str(output_dir))
    run = coverage.run_coverage_job(
        spark, str(photos), str(output_dir), 1, reduce_colours=False, file_pattern="*"
    )
    assert sorted(table.name for table in output_dir.iterdir()) == OUTPUT_TABLES
    assert read_parquet_rows(
        output_dir / "global_colours"
    ) == build_expected_global_rows(Counter({RED: 2, BLUE: 2, 0xF10101: 1, WHITE: 1}))
    assert [
        (row.hex_colour, row.coverage_text) for row in run.top_colours.collect()
    ] == [("#0000ff", "33.3%")]


def test_job_warns_and_writes_nothing_when_no_images_found(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        run = coverage.run_coverage_job(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "out")
        )
    assert run.files_found == 0 and run.top_colours.count() == 0
    assert "No images found" in caplog.text
    assert not (tmp_path / "out").exists()


def test_explicit_paths_bypass_file_name_filter(spark, photos):
    hidden = str(photos / ".hidden.png")
    missing = str(photos / "missing.png")
    result = coverage.analyse_paths(spark, [hidden, hidden, missing, str(photos)])
    assert_rows_equal(result.detailed_colours, [(hidden, "#00f000", "(0,240,0)", 1)])
    assert_rows_equal(
        result.failed_images.drop("cause"),
        [(missing, "unreadable"), (str(photos), "unreadable")],
    )


def test_coverage_is_computed_per_directory(spark, photos, tmp_path):
    input_rows = [
        (str(photos), "outer"),
        (str(photos / "inner.png"), "inner"),
        (str(tmp_path / "none"), "none"),
    ]
    directories_df = spark.createDataFrame(
        [*input_rows, *input_rows, (f"{photos}//", "outer")],
        "location string, folder string",
    )
    result = coverage.analyse_directories(directories_df, str(tmp_path / "out"))
    coverage_df = result.global_colours.select(
        "folder", "hex_colour", "coverage_percentage"
    )
    assert_rows_equal(
        coverage_df,
        [
            ("outer", "#f00000", 75.0),
            ("outer", "#f0f0f0", 25.0),
            ("inner", "#00f000", 100.0),
        ],
    )
    assert read_parquet_rows(tmp_path / "out" / "empty_directories") == [
        ("none", str(tmp_path / "none"))
    ]


def test_job_prints_file_count_and_top_colours(spark, awkward_dir, capsys):
    top_colour = coverage.colour_coverage_job(spark, awkward_dir).first()
    summary, heading, *colour_lines = capsys.readouterr().err.splitlines()
    assert summary.startswith(f"Found {len(load_listed_files(awkward_dir))} images")
    assert len(colour_lines) == 10 and colour_lines[0].split()[:2] == [
        "1",
        top_colour.hex_colour,
    ]


def test_exact_colour_coverage_is_computed_per_directory(spark, photos, tmp_path):
    input_rows = [(str(photos), "outer"), (str(photos / "inner.png"), None)]
    directories_df = spark.createDataFrame(input_rows, "location string, folder string")
    result = coverage.analyse_directories(
        directories_df, str(tmp_path / "out"), reduce_colours=False
    )
    expected = [
        ("outer", "#ff0000", 50.0),
        ("outer", "#f10101", 25.0),
        ("outer", "#ffffff", 25.0),
    ]
    assert_rows_equal(
        result.global_colours.drop("rgb", "total_pixel_count"),
        [*expected, (None, "#00ff00", 100.0)],
    )


@pytest.mark.parametrize(
    "directories, pattern",
    [("*/*", "*/*.jpg"), ("[!b]/", "?/.*"), ("a", "b/*/x.*"), ("*", "*")],
)
def test_wildcards_match_shell_glob_for_directories_and_tables(
    spark, tmp_path, directories, pattern
):
    root, content = tmp_path / "tree", png_of([[RED]])
    folders = [
        "a",
        "a/b",
        "a/b/c",
        "a/b/c/d",
        "a/.b",
        "a/b/.c",
        "A/b",
        "b",
        "b/[1]/x.png.d",
    ]
    paths = [
        root / folder / name
        for folder in folders
        for name in ("x.jpg", "x.png", "x.JPG", ".x.jpg", "_y.gif")
    ]
    for path in paths:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"GIF89a" if path.suffix == ".gif" else content)
    path_globs = (
        f"{root}/{directories.rstrip('/')}/{file_glob}"
        for file_glob in (pattern, "*.png", "*.gif")
    )
    expected_paths = sorted(
        {
            path
            for path_glob in path_globs
            for path in glob.glob(path_glob)
            if Path(path).is_file()
        }
    )

    listing_df = coverage.find_files(
        spark, f"{root}/{directories}", pattern, wildcards=True
    )
    assert (
        sorted(row.image_path for row in listing_df.collect()) == expected_paths != []
    )
    files = [
        tables.make_image_file_row(str(path), path.read_bytes()) for path in paths * 2
    ]
    data_dir = tables.write_tables(tmp_path / "data", image_files=files)
    actual = sorted(
        coverage.wildcard_coverage_job(
            spark, data_dir, None, f"{root}/{directories}", pattern
        ).collect()
    )
    outcomes = [
        ("failed", None, True) if path.endswith(".gif") else ("ok", 1, False)
        for path in expected_paths
    ]
    assert [
        (path, (status, pixels, bool(cause))) for path, status, pixels, cause in actual
    ] == [*zip(expected_paths, outcomes)]


def test_raster_job_writes_consistent_tables(spark, awkward_dir, tmp_path):
    result = rasters.analyse_rasters(
        read_table(spark, awkward_dir, "rasters"), str(tmp_path)
    )
    images = tables.load_images(awkward_dir)
    assert sorted(table.name for table in tmp_path.iterdir()) == OUTPUT_TABLES
    assert_rows_equal(
        result.per_image_stats, [(path, grid.size) for path, grid in images.items()]
    )
    assert_rows_equal(
        result.detailed_colours,
        [
            (path, *format_colour(colour), n)
            for path, grid in images.items()
            for colour, n in tables.histogram(grid).items()
        ],
    )
    assert result.failed_images.count() == len(tables.INVALID_RASTER_OVERRIDES)
