"""Test similarity search recall on a large synthetic archive with no near-duplicates."""

import numpy as np
import pyarrow as pa

from chromatally.functions.pixels import Tally, grid_cell_indices
from chromatally.operators.similarity import find_approx_nearest_neighbours


def make_random_histograms(num_images, pixels_per_image=400):
    """Generate histograms for images that each mix four random colours in random proportions, with per-pixel noise."""
    rng = np.random.default_rng(11)
    base_colours = rng.integers(20, 236, (num_images * 4, 3), np.int16)
    counts = rng.multinomial(
        pixels_per_image, rng.dirichlet([2] * 4, num_images)
    ).ravel()
    colours = np.zeros(num_images * pixels_per_image, np.int32)
    for channel in base_colours.T:
        levels = np.repeat(channel, counts) + 8 * rng.standard_normal(
            len(colours), np.float32
        )
        colours = colours << 8 | levels.clip(0, 255).astype(np.int32) & 0xF0
    return Tally.of(colours, np.arange(num_images + 1) * pixels_per_image)


def compute_approximate_recall(spark, num_images, num_queries=300):
    """Return the fraction of exact top-5 matches whose same-rank result has at least 90% of their overlap.

    Only the first `num_queries` images are evaluated.
    """
    tally = make_random_histograms(num_images)
    columns = {
        "image_path": np.arange(num_images).astype(str),
        "total_pixels": np.full(num_images, 400, np.int32),
    }
    archive_df = spark.createDataFrame(
        pa.table({**columns, "histogram": tally.to_arrow()})
    ).repartition(8)
    result_overlaps = np.zeros((num_queries, 5))
    for row in (
        find_approx_nearest_neighbours(archive_df)
        .where(f"int(image_path) < {num_queries}")
        .collect()
    ):
        result_overlaps[int(row.image_path), row.match_rank - 1] = row.overlap

    cells = grid_cell_indices(tally.keys, 16)
    order = np.argsort(cells, kind="stable")
    entries_by_cell = np.split(order, np.searchsorted(cells[order], np.arange(1, 4096)))
    image_ids = tally.owners()
    hits = []
    for query_id in range(num_queries):
        intersections = np.zeros(num_images)
        for entry in range(*tally.offsets[query_id : query_id + 2]):
            cell_entries = entries_by_cell[cells[entry]]
            intersections[image_ids[cell_entries]] += np.minimum(
                tally.counts[cell_entries], tally.counts[entry]
            )
        intersections[query_id] = 0
        hits.extend(
            result_overlaps[query_id] >= 0.9 * np.sort(intersections)[:-6:-1] / 400
        )
    return np.mean(hits)


def test_approximate_recall_is_high_on_50k_random_images(spark):
    assert compute_approximate_recall(spark, 50_000) >= 0.94
