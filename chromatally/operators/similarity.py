"""Image similarity search by overlap (histogram intersection): the sum of the smaller pixel share per quantised colour."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import QUANTISED_STEP, QUANTISED_COLOUR_COUNT
from chromatally.functions.columns import array_sum, integer_divide
from chromatally.functions.pixels import (
    Tally,
    chunk_indices_by_size,
    grid_cell_indices,
    sizes_to_offsets,
)
from chromatally.functions.shares import descending_order, fraction_sort_keys
from chromatally.operators.histograms import explode_histograms
from chromatally.operators.joins import join_lookup
from chromatally.operators.matrices import build_share_matrix
from chromatally.operators.ranking import (
    range_partition,
    with_running_values,
    top_per_group,
)
from chromatally.workspace import materialise

_HASHES_PER_ORDERING = 4
_HASH_BYTES = 2
_INITIAL_ORDERINGS = 2
_MAX_ORDERINGS_PER_PASS = 8
_IMAGES_PER_BLOCK = 512
_ENTRIES_PER_CHUNK = 4096

# A match counts towards recall if it reaches this fraction of the ground-truth overlap at the same rank.
_MIN_OVERLAP_RATIO = 0.9

# The overlap is negated so that sorting these structs in ascending order puts the best match first.
_MATCHES_SCHEMA = "image_path string NOT NULL, matches array<struct<negated_overlap:double,similar_path:string>>"


def find_probe_matches(images: DataFrame, probes: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact top ``k`` images by overlap for each probe histogram.

    Joining on colour compares only the colours that a probe and an image share. Each task keeps only its local top
    matches.
    """
    probe_colours = probes.select(
        "probe_id",
        F.col("total_pixels").alias("probe_total"),
        F.explode("histogram").alias("colour", "probe_count"),
    )
    # Scale both shares to the common denominator image_total * probe_total.
    image_total, probe_total = (
        F.col(name).cast("bigint") for name in ("total_pixels", "probe_total")
    )
    intersection = F.least(
        F.col("pixel_count") * probe_total, F.col("probe_count") * image_total
    )
    pairs = (
        join_lookup(
            explode_histograms(images, "image_path", "total_pixels"),
            probe_colours,
            "colour",
            spread_by="image_path",
        )
        .groupBy("image_path", "total_pixels", "probe_id", "probe_total")
        .agg(
            F.sum(intersection).alias("shared"),
            F.count("*").cast("int").alias("shared_colours"),
        )
    )
    overlap_order = descending_order(
        fraction_sort_keys("shared", "total_pixels", denominator_bits=31)
    )
    overlap = F.col("shared") / (image_total * probe_total)
    top_matches = top_per_group(
        pairs, "probe_id", [*overlap_order, "image_path"], k, "match_rank"
    )
    return top_matches.select(
        "probe_id",
        "match_rank",
        "image_path",
        overlap.alias("overlap"),
        "shared_colours",
    )


def find_approx_nearest_neighbours(
    images: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    sample_size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Return each image's approximate ``k`` nearest neighbours by overlap. Reported overlaps are exact.

    Images are sorted by weighted MinHash values, whose collision probability increases with overlap. The sorted list
    is split into fixed-size blocks, and each image is matched within its block. Large groups of identical images are
    split across blocks like any others, and the result is independent of partitioning.

    The number of orderings is adaptive. Ground-truth matches for ``sample_size`` random images are computed against
    all images, and orderings are added until recall reaches ``target_recall``. A result counts as a hit if it has at
    least 0.9 of the true overlap at its rank. The ground truth is only used for evaluation, not added to the result.

    An image has fewer than ``k`` matches only if fewer than ``k`` other images share a colour with it.
    """
    images = materialise(images.select("image_path", "total_pixels", "histogram"))
    ground_truth = materialise(_compute_ground_truth(images, k, sample_size, seed))
    matches = materialise(_merge_top_matches(_search_orderings(images, k, 0, seed), k))
    undermatched = matches.where(F.size("matches") < k).select("image_path")
    if not undermatched.isEmpty():
        matches = materialise(
            _merge_top_matches(
                matches.unionByName(_find_fallback_matches(images, undermatched, k)), k
            )
        )
    passes = 1
    while _estimate_recall(matches, ground_truth) < target_recall:
        new_matches = _search_orderings(images, k, passes, seed)
        matches = materialise(_merge_top_matches(matches.unionByName(new_matches), k))
        passes = passes + 1
    return matches.select(
        "image_path", F.posexplode("matches").alias("position", "match")
    ).select(
        "image_path",
        (F.col("position") + 1).alias("match_rank"),
        "match.similar_path",
        F.negate("match.negated_overlap").alias("overlap"),
    )


def _compute_ground_truth(
    images: DataFrame, k: int, sample_size: int, seed: int
) -> DataFrame:
    """Compute ``true_overlap`` per ``match_rank`` for a sample by brute-force comparison against every partition."""
    sample = (
        images.orderBy(F.xxhash64("image_path", F.lit(seed)))
        .limit(sample_size)
        .toArrow()
    )
    paths, histograms = (
        sample[name].combine_chunks() for name in ("image_path", "histogram")
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_shares = np.ascontiguousarray(
            build_share_matrix(
                pa.record_batch({"histogram": histograms}), QUANTISED_STEP
            ).T,
            np.float32,
        )
        top_k = np.zeros((k, len(paths)), np.float32)
        for batch in batches:
            for row_indices in filter(
                len,
                chunk_indices_by_size(
                    np.diff(batch["histogram"].offsets), _ENTRIES_PER_CHUNK
                ),
            ):
                chunk = batch.take(row_indices)
                colours = Tally.from_arrow(chunk["histogram"])
                shares = _compute_shares(chunk, colours)[:, None]
                overlaps = np.add.reduceat(
                    np.minimum(sample_shares[_to_grid_cells(colours)], shares),
                    colours.offsets[:-1],
                )
                sample_indices = (
                    pc.index_in(chunk["image_path"], paths).fill_null(-1).to_numpy()
                )
                overlaps[sample_indices >= 0, sample_indices[sample_indices >= 0]] = 0
                top_k = np.partition(np.vstack([top_k, overlaps]), -k, axis=0)[-k:]
        yield pa.record_batch(
            [paths.take(np.nonzero(top_k)[1]), top_k[top_k > 0]],
            ["image_path", "true_overlap"],
        )

    top_per_partition = images.mapInArrow(
        score_partition, "image_path string, true_overlap float"
    )
    return top_per_group(
        top_per_partition, "image_path", [F.desc("true_overlap")], k, "match_rank"
    )


def _estimate_recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    overlap = -F.get("matches", F.col("match_rank") - 1)["negated_overlap"]
    is_hit = F.zeroifnull(overlap) >= _MIN_OVERLAP_RATIO * F.col("true_overlap")
    # Safe to broadcast: the ground truth has at most k rows per sampled image.
    recall = (
        matches.join(F.broadcast(ground_truth), "image_path")
        .agg(F.avg(is_hit.cast("int")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _search_orderings(
    images: DataFrame, k: int, pass_index: int, seed: int
) -> DataFrame:
    """Return match lists from the blocks of new orderings. Later passes widen the search. Only short keys are sorted."""
    num_orderings = min(_INITIAL_ORDERINGS + pass_index, _MAX_ORDERINGS_PER_PASS)
    num_candidates = (3 + pass_index) * k
    compute_signatures = partial(
        _compute_weighted_minhashes,
        hashes=num_orderings * _HASHES_PER_ORDERING,
        seed=[seed, pass_index],
    )
    signatures = materialise(
        images.mapInArrow(
            compute_signatures, "image_path string NOT NULL, hashes binary"
        )
    )
    # Each ordering sorts by its own hashes first and uses the following ones to break ties.
    start = F.col("ordering") * (_HASHES_PER_ORDERING * _HASH_BYTES) + 1
    sort_key = F.substring(
        F.concat("hashes", "hashes"), start, 2 * _HASHES_PER_ORDERING * _HASH_BYTES
    )
    exploded = signatures.withColumn(
        "ordering", F.explode(F.sequence(F.lit(0), F.lit(num_orderings - 1)))
    )
    keys = exploded.select("ordering", sort_key.alias("sort_key"), "image_path")
    numbered = with_running_values(
        range_partition(keys, keys.columns), keys.columns, sums={"position": F.lit(1)}
    )
    return (
        numbered.select(
            "image_path",
            "ordering",
            integer_divide("position", _IMAGES_PER_BLOCK).alias("block"),
        )
        .join(images.hint("merge"), "image_path")
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda block: _search_block(block, k, num_candidates), _MATCHES_SCHEMA
        )
    )


def _merge_top_matches(match_lists: DataFrame, k: int) -> DataFrame:
    """Merge and deduplicate each image's match lists, keeping the top ``k``. The number of lists per image is fixed."""
    merged = F.sort_array(F.array_distinct(F.flatten(F.collect_list("matches"))))
    # An image's lists come from different tasks, so map-side aggregation would only add a sort.
    return (
        match_lists.repartition("image_path")
        .groupBy("image_path")
        .agg(F.slice(merged, 1, k).alias("matches"))
    )


def _to_grid_cells(colours: Tally) -> np.ndarray:
    return grid_cell_indices(colours.keys, QUANTISED_STEP)


def _compute_shares(images: pa.RecordBatch, colours: Tally) -> np.ndarray:
    return (
        colours.counts / images["total_pixels"].to_numpy()[colours.owners()]
    ).astype(np.float32)


def _compute_weighted_minhashes(
    batches: Iterator[pa.RecordBatch], hashes: int, seed: list[int]
) -> Iterator[pa.RecordBatch]:
    """Hash each image's colour shares with consistent weighted sampling (Ioffe, 2010), using two bytes per hash."""
    rng = np.random.default_rng(seed)
    widths, scales = rng.gamma(2, size=(2, hashes, QUANTISED_COLOUR_COUNT)).astype(
        np.float32
    )
    hash_params = list(
        zip(
            widths,
            np.log(scales),
            rng.random((hashes, QUANTISED_COLOUR_COUNT), np.float32),
        )
    )
    for batch in batches:
        colours = Tally.from_arrow(batch["histogram"])
        cells = _to_grid_cells(colours)
        image_indices = colours.owners()
        log_shares = np.log(_compute_shares(batch, colours))
        samples = np.zeros((len(batch), hashes), ">u2")
        for sample, (width, log_scale, shift) in zip(samples.T, hash_params):
            level = np.floor(log_shares / width[cells] + shift[cells])
            score = log_scale[cells] - width[cells] * (level - shift[cells] + 1)
            min_indices = np.flatnonzero(
                score == np.minimum.reduceat(score, colours.offsets[:-1])[image_indices]
            )
            sample[image_indices[min_indices]] = (
                cells[min_indices] << 4 | level[min_indices].astype(np.int64) & 15
            )
        yield batch.select(["image_path"]).append_column(
            "hashes", pa.array(map(bytes, samples), pa.binary())
        )


def _search_block(block: pa.Table, k: int, num_candidates: int) -> pa.Table:
    """Return each image's top ``k`` matches within a block.

    The dot product of the square roots of two images' shares (the Bhattacharyya coefficient) is an upper bound on
    their overlap, and one matrix product computes it for the whole block. Exact overlaps are computed only for the
    ``num_candidates`` candidates with the highest bounds.
    """
    (images,) = block.sort_by("image_path").combine_chunks().to_batches()
    colours = Tally.from_arrow(images["histogram"])
    totals = images["total_pixels"].to_numpy().astype(np.int64)
    rows = colours.owners()
    # Build a dense count matrix with one row per image and one column per distinct colour in the block.
    distinct_colours, columns = np.unique(colours.keys, return_inverse=True)
    counts, sqrt_shares = (
        np.zeros((len(images), len(distinct_colours)), dtype)
        for dtype in (np.int32, np.float32)
    )
    # Integers of this magnitude sum exactly in float32, regardless of summation order.
    counts[rows, columns], sqrt_shares[rows, columns] = colours.counts, np.ceil(
        2048 * np.sqrt(_compute_shares(images, colours))
    )
    upper_bounds = sqrt_shares @ sqrt_shares.T
    np.fill_diagonal(upper_bounds, -1)
    candidates = np.argsort(-upper_bounds, axis=1, kind="stable")[
        :, : min(num_candidates, len(images) - 1)
    ]

    overlaps = np.zeros(candidates.shape)
    for overlap, candidate in zip(overlaps.T, candidates.T):
        query_scaled = colours.counts * totals[candidate][rows]
        candidate_scaled = counts[candidate[rows], columns] * totals[rows]
        overlap[:] = np.add.reduceat(
            np.minimum(query_scaled, candidate_scaled), colours.offsets[:-1]
        ) / (totals * totals[candidate])
    top_indices = np.argsort(-overlaps, axis=1, kind="stable")[:, :k]
    overlaps, candidates = (
        np.take_along_axis(values, top_indices, axis=1)
        for values in (overlaps, candidates)
    )
    has_overlap = overlaps > 0
    paths = images["image_path"]
    matches = pa.StructArray.from_arrays(
        [-overlaps[has_overlap], paths.take(candidates[has_overlap])],
        ["negated_overlap", "similar_path"],
    )
    match_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(has_overlap.sum(axis=1)), matches
    )
    return pa.table({"image_path": paths, "matches": match_lists})


def _find_fallback_matches(
    images: DataFrame, undermatched: DataFrame, k: int
) -> DataFrame:
    """Match each ``undermatched`` image against the images with the highest share of each of its colours."""
    share = F.col("pixel_count") / F.col("total_pixels")
    shares = explode_histograms(images, "image_path", "total_pixels").select(
        "colour", F.col("image_path").alias("similar_path"), share.alias("their_share")
    )
    # Safe to broadcast: at most k + 1 rows for each of 4096 colours.
    top_per_colour = top_per_group(
        shares, "colour", [F.desc("their_share"), "similar_path"], k + 1, "place"
    )
    query_images = images.join(undermatched.hint("merge"), "image_path", "left_semi")
    candidates = (
        explode_histograms(query_images, "image_path", "total_pixels")
        .join(F.broadcast(top_per_colour), "colour")
        .where(F.col("image_path") != F.col("similar_path"))
        .groupBy("image_path", "similar_path")
        .agg(F.sum(F.least(share, "their_share")).alias("at_least"))
    )
    query_total, candidate_total = (
        F.col(name).cast("bigint") for name in ("total_pixels", "their_total")
    )
    intersection = F.map_zip_with(
        "histogram",
        "their_histogram",
        lambda _, query, candidate: F.least(
            F.zeroifnull(query) * candidate_total, F.zeroifnull(candidate) * query_total
        ),
    )
    overlap = array_sum(F.map_values(intersection)) / (query_total * candidate_total)
    return (
        top_per_group(
            candidates,
            "image_path",
            [F.desc("at_least"), "similar_path"],
            2 * k,
            "place",
        )
        .join(images.hint("merge"), "image_path")
        .join(
            images.toDF("similar_path", "their_total", "their_histogram").hint("merge"),
            "similar_path",
        )
        .select(
            "image_path",
            F.array(
                F.struct((-overlap).alias("negated_overlap"), "similar_path")
            ).alias("matches"),
        )
    )
