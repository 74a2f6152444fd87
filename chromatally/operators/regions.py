"""Connected regions of each quantised colour, used to distinguish solid areas from speckle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import QUANTISED_STEP, hex_colour, quantisation_mask
from chromatally.functions.histogram import HISTOGRAM_TYPE
from chromatally.functions.pixels import Pixels
from chromatally.operators.copies import deduplicate_by_key
from chromatally.operators.histograms import (
    explode_histograms,
    measure_rasters,
    filter_valid_rasters,
)

_MEASURES = ("regions", "largest_region", "lone_pixels")


def compute_colour_regions(rasters: DataFrame) -> DataFrame:
    """Return the 4-connected region count, largest region size and isolated pixel count per image and colour."""
    schema = f"histogram {HISTOGRAM_TYPE}, " + ", ".join(
        f"{name} array<int>" for name in _MEASURES
    )
    images = deduplicate_by_key(
        measure_rasters(filter_valid_rasters(rasters), _measure_regions, schema)
    )
    return explode_histograms(images, "image_path", *_MEASURES).select(
        "image_path",
        hex_colour(),
        "pixel_count",
        *(F.get(name, "position").alias(name) for name in _MEASURES),
    )


def _measure_regions(pixels: Pixels) -> list[pa.Array]:
    """Run-length encode each row, merge vertically adjacent runs of the same colour and measure the regions."""
    colours = pixels.colours & quantisation_mask(QUANTISED_STEP)
    row, column = pixels.positions()
    is_run_start = (column == 0) | (colours != np.roll(colours, 1))
    run_ids = np.cumsum(is_run_start, dtype=np.int32) - 1

    lower = np.flatnonzero(row)
    upper = lower - pixels.per_pixel(pixels.column("width"))[lower]
    is_overlap_start = (colours[lower] == colours[upper]) & (
        is_run_start[lower] | is_run_start[upper]
    )
    run_starts = np.flatnonzero(is_run_start)
    region_ids = _find_connected_components(
        len(run_starts),
        run_ids[upper[is_overlap_start]],
        run_ids[lower[is_overlap_start]],
    )

    sizes = np.bincount(region_ids, np.diff(run_starts, append=len(colours))).astype(
        np.int64
    )
    region_starts = run_starts[np.flatnonzero(sizes)]
    sizes = sizes[sizes > 0]
    histogram = pixels.histogram(QUANTISED_STEP)
    image_indices = np.searchsorted(pixels.offsets, region_starts, side="right") - 1
    entry_indices = histogram.find(image_indices, colours[region_starts])
    max_sizes = np.zeros(len(histogram.keys), np.int64)
    np.maximum.at(max_sizes, entry_indices, sizes)
    isolated_counts = np.bincount(entry_indices[sizes == 1], minlength=len(max_sizes))
    return [
        histogram.to_arrow(),
        *map(
            histogram.lists_of, (np.bincount(entry_indices), max_sizes, isolated_counts)
        ),
    ]


def _find_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its component, given edges between ``src`` and ``dst``.

    Uses union-find: each pass links every tree to its smallest neighbour and applies path compression, so even a
    long spiral needs only a logarithmic number of passes.
    """
    root = np.arange(num_nodes, dtype=np.int32)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root
