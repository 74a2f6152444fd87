"""Tests that approximate queries stay within their documented error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chromatally.plans import colours, search
from tests.support import tables
from tests.support.tables import BLUE, RED, make_raster_row


@pytest.fixture(params=["large", "ordinary", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def aggregate_colour_counts(data_dir, mask):
    counts = Counter()
    for grid in tables.load_images(data_dir).values():
        counts.update((grid & mask).ravel().tolist())
    return counts


def test_approx_distinct_colours_are_within_five_percent(spark, data_dir):
    raster_columns = tables.load_table(data_dir, "rasters").to_pydict()
    folder_by_path = dict(zip(raster_columns["image_path"], raster_columns["folder"]))
    images_by_folder = defaultdict(list, {None: []})
    for path, grid in tables.load_images(data_dir).items():
        for folder in (None, folder_by_path[path]):
            images_by_folder[folder].append(grid.ravel())
    rows = colours.approx_distinct_colours(spark, data_dir).collect()
    assert Counter(row.folder for row in rows) == Counter(images_by_folder.keys())
    for row in rows:
        pixels = np.concatenate([[], *images_by_folder[row.folder]])
        assert (row.images, row.total_pixels) == (
            len(images_by_folder[row.folder]),
            len(pixels),
        )
        assert row.estimated_colours == pytest.approx(
            len(np.unique(pixels)), rel=0.05, abs=2
        )


def test_heavy_hitters_are_complete_and_within_error_bound(spark, data_dir):
    counts = aggregate_colour_counts(data_dir, 0xFFFFFF)
    total = counts.total()
    heavy_hitters = {
        int(row.hex_colour[1:], 16): row
        for row in colours.approx_heavy_colours(spark, data_dir).collect()
    }
    assert heavy_hitters.keys() >= {
        colour for colour, count in counts.items() if count * 1000 >= total
    }
    for colour, row in heavy_hitters.items():
        assert row.total_pixels == total and counts[colour] * 2000 >= total
        assert abs(row.estimated_pixels - counts[colour]) * 2000 <= total


def test_detects_heavy_hitter_spread_across_partitions(spark, tmp_path, scattered):
    grids = np.random.default_rng(4).integers(2**23, size=(12, 100, 100))
    grids[:6, 0, :2] = grids[6:, 0, :18] = RED
    data_dir = tables.write_tables(
        tmp_path,
        rasters=[make_raster_row(f"/a/{i}.png", grid) for i, grid in enumerate(grids)],
    )
    (row,) = colours.approx_heavy_colours(spark, data_dir).collect()
    assert row.hex_colour == "#ff0000" and 60 <= row.estimated_pixels <= 120


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    coverages = defaultdict(list)
    for grid in tables.load_images(data_dir).values():
        for colour, count in tables.histogram(grid).items():
            coverages[f"#{colour:06x}"].append(count / grid.size * 100)
    rows = colours.approx_coverage_quantiles(spark, data_dir).collect()
    assert {row.hex_colour: row.images for row in rows} == {
        colour: len(values) for colour, values in coverages.items()
    }
    for row in rows:
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = np.flatnonzero(np.sort(coverages[row.hex_colour]) == value) + 1
            assert np.abs(ranks - quantile * row.images).min() <= 0.01 * row.images + 1


def test_samples_about_ten_percent_of_each_colour(spark, data_dir):
    counts = aggregate_colour_counts(data_dir, 0xF0F0F0)
    rows = colours.sampled_colour_coverage(spark, data_dir).collect()
    sampled = Counter({int(row.hex_colour[1:], 16): row.sampled_pixels for row in rows})
    total = sampled.total()
    assert sampled <= counts
    for sampled_count, count in [
        (total, counts.total()),
        *((sampled[colour], count) for colour, count in counts.items()),
    ]:
        assert abs(sampled_count - count / 10) <= 2 * count**0.5 + 5
    for row in rows:
        assert row[2:] == (10 * row.sampled_pixels, row.sampled_pixels / total * 100)


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = tables.write_tables(
        tmp_path, rasters=tables.make_edge_case_tables()["rasters"][::-1]
    )
    sample = sorted(
        colours.sampled_colour_coverage(spark, awkward_dir, 0.5, seed=3).collect()
    )
    assert (
        sorted(
            colours.sampled_colour_coverage(spark, reversed_dir, 0.5, seed=3).collect()
        )
        == sample
    )
    assert (
        sorted(
            colours.sampled_colour_coverage(spark, awkward_dir, 0.5, seed=4).collect()
        )
        != sample
    )


def test_full_sample_is_exact_and_zero_fraction_is_rejected(spark, awkward_dir):
    rows = colours.sampled_colour_coverage(spark, awkward_dir, fraction=1).collect()
    assert {
        int(row.hex_colour[1:], 16): row.estimated_pixels for row in rows
    } == aggregate_colour_counts(awkward_dir, 0xF0F0F0)
    with pytest.raises(ValueError, match="fraction"):
        colours.sampled_colour_coverage(spark, awkward_dir, fraction=0)


def assert_close_to_exact_neighbours(spark, data_dir):
    images = tables.load_images(data_dir)
    index_by_path = {path: index for index, path in enumerate(images)}
    coverage_by_colour = defaultdict(lambda: np.zeros(len(images)))
    for path, grid in images.items():
        for colour, count in tables.histogram(grid).items():
            coverage_by_colour[colour][index_by_path[path]] = count / grid.size
    neighbours_by_path = defaultdict(list)
    for row in sorted(search.approx_similar_images(spark, data_dir).collect()):
        neighbours_by_path[row.image_path].append(row)

    within_tolerance = []
    for path, grid in images.items():
        counts = tables.histogram(grid)
        overlaps = sum(
            np.minimum(coverage_by_colour[colour], count / grid.size)
            for colour, count in counts.items()
        )
        overlaps[index_by_path[path]] = 0
        top_overlaps, rows = (
            np.sort(overlaps[overlaps > 0])[::-1][:5],
            neighbours_by_path[path],
        )
        assert [row.match_rank for row in rows] == list(range(1, len(top_overlaps) + 1))
        matches = [(-row.overlap, row.similar_path) for row in rows]
        assert matches == sorted(set(matches))
        assert [row.overlap for row in rows] == pytest.approx(
            [overlaps[index_by_path[row.similar_path]] for row in rows]
        )
        within_tolerance += [
            row.overlap >= 0.9 * exact for row, exact in zip(rows, top_overlaps)
        ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_similar_images_are_close_to_exact_neighbours(spark, data_dir):
    assert_close_to_exact_neighbours(spark, data_dir)


def test_many_duplicate_images_do_not_suppress_low_overlap_matches(spark, tmp_path):
    duplicate_rows = [
        make_raster_row(f"/crowd/{i}.png", [[RED, BLUE]]) for i in range(1500)
    ]
    low_overlap_rows = [
        make_raster_row(f"/faint/{i}.png", [[0x101010 * i] * 400 + [0x00FF80]])
        for i in range(3)
    ]
    assert_close_to_exact_neighbours(
        spark, tables.write_tables(tmp_path, rasters=duplicate_rows + low_overlap_rows)
    )


def test_similar_images_do_not_depend_on_partitioning(spark, ordinary_dir, request):
    baseline = sorted(search.approx_similar_images(spark, ordinary_dir).collect())
    request.getfixturevalue("scattered")
    assert (
        sorted(search.approx_similar_images(spark, ordinary_dir).collect()) == baseline
    )
