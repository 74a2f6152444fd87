"""Clustering and PCA on colour feature vectors: each image's pixel shares in a 4 x 4 x 4 colour grid.

Clustering does not use ``pyspark.ml.clustering.KMeans``, which does not accept initial centres. Initialisation follows
k-means|| (Bahmani et al., 2012): candidates are sampled from all images in rounds that favour those far from existing
candidates, then weighted by the number of images nearest to each. Taking the best of several k-means runs on the
candidates means that only a few full passes are needed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.operators.histograms import compute_image_histograms
from chromatally.operators.matrices import (
    sum_over_batches,
    to_list_array,
    score_images,
    build_share_matrix,
)
from chromatally.workspace import materialise, materialise_measured

FEATURE_STEP = 64
DIMENSIONS = (256 // FEATURE_STEP) ** 3

_SEEDING_ROUNDS = 3
_CANDIDATES_PER_CLUSTER = 16
_SEEDING_ATTEMPTS = 10
_MAX_ITERATIONS = 100

_MEMBER_SCHEMA = "cluster_id int, squared_distance double"


class ClusteringResult(NamedTuple):
    """``means`` has ``cluster_id, images, mean``; ``members`` has each image's cluster and squared distance."""

    means: DataFrame
    members: DataFrame


class PcaResult(NamedTuple):
    """``axes`` describes each principal component; ``coordinates`` has each image's projection onto them."""

    axes: DataFrame
    coordinates: DataFrame


def cluster_images(
    rasters: DataFrame, n_clusters: int = 8, seed: int = 0, tolerance: float = 0.01
) -> ClusteringResult:
    """Fit ``n_clusters`` non-empty k-means clusters, or one per distinct feature vector if there are fewer.

    Iteration stops when the fraction of images that would change cluster is at most ``tolerance``.
    """
    images = materialise(compute_image_histograms(rasters, step=FEATURE_STEP))
    candidates, weights = _sample_seed_candidates(
        images, n_clusters * _CANDIDATES_PER_CLUSTER, seed
    )
    centres = means = np.zeros((0, DIMENSIONS))
    sizes = np.zeros(0)
    if len(candidates):
        rng = np.random.default_rng(seed)
        attempts = [
            _fit_weighted_kmeans(
                candidates, weights, min(n_clusters, len(candidates)), rng
            )
            for _ in range(_SEEDING_ATTEMPTS)
        ]
        centres = means = min(
            attempts,
            key=lambda attempt: weights @ _min_squared_distances(candidates, attempt),
        )
        for iteration in range(_MAX_ITERATIONS):
            sums = sum_over_batches(
                images,
                partial(_sum_by_cluster, centres, means),
                np.zeros((len(means), DIMENSIONS + 2)),
            )
            if (
                iteration
                and sizes.all()
                and sums[:, -1].sum() <= tolerance * sizes.sum()
            ):
                break
            sizes = sums[:, -2]
            centres = means
            means = _update_centres(sums[:, :DIMENSIONS], sizes, candidates)
    model = {
        "cluster_id": np.arange(len(means), dtype=np.int32),
        "images": sizes.astype(np.int64),
    }
    return ClusteringResult(
        rasters.sparkSession.createDataFrame(
            pa.table({**model, "mean": to_list_array(means)})
        ),
        score_images(
            images, partial(_compute_membership, centres, means), _MEMBER_SCHEMA
        ),
    )


def assign_clusters(rasters: DataFrame, means: DataFrame) -> DataFrame:
    """Assign new images to the nearest cluster, using previously saved cluster ``means``."""
    centres = np.array([row.mean for row in means.orderBy("cluster_id").collect()])
    images = compute_image_histograms(rasters, step=FEATURE_STEP)
    return score_images(
        images, partial(_compute_membership, centres, centres), _MEMBER_SCHEMA
    )


def _feature_hash() -> Column:
    """Hash an image's normalised histogram, so that histograms differing only in scale get the same hash."""
    shares = F.transform(
        F.map_values("histogram"),
        lambda pixel_count: pixel_count / F.col("total_pixels"),
    )
    return F.xxhash64(F.map_keys("histogram"), shares).alias("look")


def _sample_seed_candidates(
    images: DataFrame, samples_per_round: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct, well-spread feature vectors, each weighted by the number of images nearest to it."""
    distinct = images.groupBy(_feature_hash()).agg(
        F.count("*").alias("images"), F.first("histogram").alias("histogram")
    )
    distinct = materialise(distinct.withColumn("own_histogram", F.col("histogram")))
    candidates = np.zeros((0, DIMENSIONS))
    for round_index in range(_SEEDING_ROUNDS):
        if round_index:
            scored = score_images(
                distinct,
                partial(_compute_membership, candidates, candidates),
                _MEMBER_SCHEMA,
            )
        else:
            scored = distinct.withColumn("squared_distance", F.lit(1.0))
        uniform_draw = (
            F.shiftrightunsigned(
                F.xxhash64("look", F.lit(seed), F.lit(round_index)), 11
            )
            + 1
        ) / 2**53
        priority = F.col("images") * F.col("squared_distance") / uniform_draw
        sampled = (
            scored.where(priority > 0).orderBy(priority.desc()).limit(samples_per_round)
        )
        for batch in (
            sampled.select(F.col("own_histogram").alias("histogram"))
            .toArrow()
            .to_batches()
        ):
            candidates = np.vstack(
                [candidates, build_share_matrix(batch, FEATURE_STEP)]
            )
        if len(candidates) < (round_index + 1) * samples_per_round:
            break

    def count_nearest(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            _find_nearest_centres(build_share_matrix(batch, FEATURE_STEP), candidates),
            minlength=len(candidates),
        )

    return candidates, (
        sum_over_batches(images, count_nearest, np.zeros(len(candidates)))
        if len(candidates)
        else np.zeros(0)
    )


def _fit_weighted_kmeans(
    candidates: np.ndarray,
    weights: np.ndarray,
    n_clusters: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run weighted k-means once on the candidates, with k-means++ initialisation."""
    centres = candidates[:0]
    sampling_weights = weights
    for _ in range(n_clusters):
        centres = np.vstack(
            [
                centres,
                rng.choice(candidates, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * _min_squared_distances(candidates, centres)
    for _ in range(_MAX_ITERATIONS):
        membership = (
            np.eye(n_clusters)[_find_nearest_centres(candidates, centres)].T * weights
        )
        previous = centres
        centres = _update_centres(
            membership @ candidates, membership.sum(axis=1), candidates
        )
        if np.array_equal(previous, centres):
            break
    return centres


def _update_centres(
    sums: np.ndarray, sizes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the cluster means, reinitialising each empty cluster at the candidate farthest from its nearest centre."""
    means = sums / np.maximum(sizes, 1)[:, None]
    is_active = sizes > 0
    for cluster in np.flatnonzero(~is_active):
        means[cluster] = candidates[
            _min_squared_distances(candidates, means[is_active]).argmax()
        ]
        is_active[cluster] = True
    return means


def _find_nearest_centres(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, einsum sums in the same order for every row, so equal vectors get the same cluster.
    return (
        (centres**2).sum(axis=1) - 2 * np.einsum("id,cd->ic", features, centres)
    ).argmin(axis=1)


def _min_squared_distances(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((features - centres[_find_nearest_centres(features, centres)]) ** 2).sum(
        axis=1
    )


def _sum_by_cluster(
    previous: np.ndarray, centres: np.ndarray, images: pa.RecordBatch
) -> np.ndarray:
    """Return each cluster's feature vector sum, image count and number of images reassigned from other clusters."""
    features = build_share_matrix(images, FEATURE_STEP)
    labels = _find_nearest_centres(features, centres)
    terms = np.column_stack(
        [
            features,
            np.ones(len(features)),
            labels != _find_nearest_centres(features, previous),
        ]
    )
    return np.eye(len(centres))[labels].T @ terms


def _compute_membership(
    centres: np.ndarray, means: np.ndarray, images: pa.RecordBatch
) -> list[np.ndarray]:
    features = build_share_matrix(images, FEATURE_STEP)
    labels = _find_nearest_centres(features, centres)
    return [labels.astype(np.int32), ((features - means[labels]) ** 2).sum(axis=1)]


def compute_principal_components(
    rasters: DataFrame, n_components: int = 5
) -> PcaResult:
    """Compute the top ``n_components`` principal components, or none unless at least two feature vectors differ."""
    images, metrics = materialise_measured(
        compute_image_histograms(rasters, step=FEATURE_STEP).select(
            "*", _feature_hash()
        ),
        varied=F.min("look") < F.max("look"),
    )
    mean, variances, axes = np.zeros(DIMENSIONS), np.zeros(0), np.zeros((0, DIMENSIONS))
    if metrics["varied"]:
        moments = sum_over_batches(
            images, _compute_moments, np.zeros((DIMENSIONS + 1, DIMENSIONS + 1))
        )
        n_images = moments[-1, -1]
        mean = moments[-1, :-1] / n_images
        eigenvalues, eigenvectors = np.linalg.eigh(
            (moments[:-1, :-1] - n_images * np.outer(mean, mean)) / (n_images - 1)
        )
        variances, axes = (
            np.maximum(eigenvalues[::-1], 0),
            eigenvectors.T[::-1][:n_components],
        )
        # Flip signs so each axis's largest-magnitude loading is positive, keeping coordinates comparable between runs.
        axes = axes * np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
        )
    components = {
        "component": np.arange(1, len(axes) + 1, dtype=np.int32),
        "component_variance": variances[:n_components],
        "explained_percentage": variances[:n_components] / variances.sum() * 100,
        "loadings": to_list_array(axes),
    }

    def project(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            to_list_array((build_share_matrix(batch, FEATURE_STEP) - mean) @ axes.T)
        ]

    return PcaResult(
        rasters.sparkSession.createDataFrame(pa.table(components)),
        score_images(images.drop("look"), project, "coordinates array<double>"),
    )


def _compute_moments(images: pa.RecordBatch) -> np.ndarray:
    """Return the Gram matrix of the feature columns. An appended column of ones also yields the sums and count."""
    features = np.column_stack(
        [build_share_matrix(images, FEATURE_STEP), np.ones(len(images))]
    )
    return features.T @ features
