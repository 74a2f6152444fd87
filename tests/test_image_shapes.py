"""Tests for k-means palettes and connected regions against naive reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chromatally.operators import palettes
from chromatally.plans import colours, images
from chromatally.sources.tables import read_table
from tests.support import tables
from tests.support.tables import BLUE, RED, make_raster_row


def fit_palette(pixels, size, iterations):
    """Run k-means and return each centroid's 1-based index, hex colour, pixel count and squared error."""
    quantised_counts = tables.histogram(pixels)
    centroids = tables.unpack_rgb(
        np.array(
            sorted(
                quantised_counts, key=lambda colour: (-quantised_counts[colour], colour)
            )[:size]
        )
    )
    rgb = tables.unpack_rgb(pixels.ravel())
    for iteration in range(iterations + 1):
        distances = ((rgb[:, None] - centroids) ** 2).sum(axis=2)
        cluster_masks = [
            distances.argmin(axis=1) == index for index in range(len(centroids))
        ]
        if iteration < iterations:
            for centroid, mask in zip(centroids, cluster_masks):
                centroid[:] = (
                    np.floor(rgb[mask].mean(axis=0) + 0.5) if mask.any() else centroid
                )
    return [
        (
            index + 1,
            f"#{tables.pack_rgb(centroids[index]):06x}",
            mask.sum(),
            distances[mask, index].sum(),
        )
        for index, mask in enumerate(cluster_masks)
    ]


def flood_regions(grid):
    """Return each colour's pixel count, region count, largest region size and isolated pixel count."""
    unvisited = dict(np.ndenumerate(grid & 0xF0F0F0))
    sizes_by_colour = defaultdict(list)
    while unvisited:
        start, colour = unvisited.popitem()
        region = [start]
        for y, x in region:
            for neighbour in [(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)]:
                if unvisited.get(neighbour) == colour:
                    del unvisited[neighbour]
                    region.append(neighbour)
        sizes_by_colour[colour].append(len(region))
    return [
        (f"#{colour:06x}", sum(sizes), len(sizes), max(sizes), sizes.count(1))
        for colour, sizes in sizes_by_colour.items()
    ]


def compute_per_image_rows(data_dir, compute_rows):
    return Counter(
        (path, *row)
        for path, grid in tables.load_images(data_dir).items()
        for row in compute_rows(grid)
    )


def load_all_pixels(data_dir):
    return np.concatenate(
        [grid.ravel() for grid in tables.load_images(data_dir).values()]
    )


def test_global_palette(spark, data_dir):
    palette_df = colours.global_palette_kmeans(spark, data_dir)
    expected = (
        fit_palette(load_all_pixels(data_dir), 10, 20)
        if tables.load_images(data_dir)
        else []
    )
    assert sorted(palette_df.drop("coverage_percentage").collect()) == expected
    assert sum(
        row.coverage_percentage for row in palette_df.collect()
    ) == pytest.approx(100 if expected else 0)


@pytest.mark.parametrize("iterations", [0, 1])
def test_global_palette_reassigns_pixels_after_final_centroid_update(
    spark, awkward_dir, iterations
):
    palette_df = palettes.fit_global_palette(
        read_table(spark, awkward_dir, "rasters"), 4, iterations
    )
    assert sorted(palette_df.drop("coverage_percentage").collect()) == fit_palette(
        load_all_pixels(awkward_dir), 4, iterations
    )


def test_image_palettes(spark, data_dir):
    expected = compute_per_image_rows(
        data_dir, lambda grid: [centroid[:3] for centroid in fit_palette(grid, 5, 10)]
    )
    assert (
        Counter(map(tuple, images.image_palette_kmeans(spark, data_dir).collect()))
        == expected
    )


def test_empty_cluster_centroid_is_unchanged(spark, tmp_path):
    data_dir = tables.write_tables(
        tmp_path,
        rasters=[make_raster_row("/a/x.png", [[0x0F0F0F, 0x0F0F0F, 0x101010]])],
    )
    palette_df = images.image_palette_kmeans(spark, data_dir).drop("image_path")
    assert sorted(palette_df.collect()) == [(1, "#000000", 0), (2, "#0f0f0f", 3)]


def test_regions(spark, data_dir):
    assert Counter(
        map(tuple, images.colour_regions(spark, data_dir).collect())
    ) == compute_per_image_rows(data_dir, flood_regions)


def test_winding_regions_stay_connected_and_do_not_wrap_at_edges(spark, tmp_path):
    serpentine = np.full((61, 201), RED)
    serpentine[:-1, 1::4] = serpentine[1:, 3::4] = BLUE
    noise = np.random.default_rng(2).choice([RED, BLUE], (150, 150), p=[0.6, 0.4])
    checkerboard = np.where(np.indices((5, 4)).sum(axis=0) % 2, RED, BLUE)
    grids = [
        serpentine,
        serpentine.T,
        serpentine[::-1, ::-1],
        noise,
        noise[:, ::-1],
        checkerboard,
    ]
    data_dir = tables.write_tables(
        tmp_path,
        rasters=[make_raster_row(f"/a/{i}.png", grid) for i, grid in enumerate(grids)],
    )
    assert Counter(
        map(tuple, images.colour_regions(spark, data_dir).collect())
    ) == compute_per_image_rows(data_dir, flood_regions)
