"""Colour profiles and a classifier for the variety labels that graders assign to images."""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.colour import grid_cell_index, hex_colour
from chromatally.functions.shares import percentage
from chromatally.operators.aggregates import with_coverage
from chromatally.operators.coverage import aggregate_colour_totals
from chromatally.operators.histograms import (
    explode_histograms,
    compute_image_histograms,
)
from chromatally.operators.matrices import (
    sum_over_batches,
    to_list_array,
    score_images,
    build_share_matrix,
)
from chromatally.workspace import materialise

FEATURE_STEP = 32
FEATURES = (256 // FEATURE_STEP) ** 3 + 1

# Labels whose label_id is divisible by this value are held out of training.
HOLDOUT_MODULUS = 5

# The model table can be any size, so images are scored against roughly this many rows (about 8 MB) per pass.
VARIETIES_PER_PASS = 2_000


def get_current_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each image, unless its variety is null (withdrawn)."""
    latest_labels = labels.groupBy("image_path").agg(
        F.max("label_id").alias("label_id"),
        F.max_by("variety", "label_id").alias("variety"),
    )
    return latest_labels.where(F.isnotnull("variety"))


def build_colour_profiles(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute colour coverage per variety, including the number of images that contain each colour."""
    labelled_images = images.join(get_current_labels(labels), "image_path")
    totals = aggregate_colour_totals(labelled_images, ["variety"], images=F.count("*"))
    return with_coverage(totals, "total_pixel_count", ["variety"]).select(
        "variety", hex_colour(), "images", "total_pixel_count", "coverage_percentage"
    )


def build_examples(rasters: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialise each image's histogram, ``variety`` and ``image_role`` (train, held_out or unlabelled)."""
    role = (
        F.when(F.isnull("variety"), "unlabelled")
        .when(F.pmod("label_id", HOLDOUT_MODULUS) == 0, "held_out")
        .otherwise("train")
    )
    images = compute_image_histograms(rasters, step=FEATURE_STEP).join(
        get_current_labels(labels), "image_path", "left"
    )
    return materialise(images.withColumn("image_role", role).drop("label_id"))


def _extract_features(images: pa.RecordBatch) -> np.ndarray:
    """Return the square roots of the colour shares, followed by an intercept term.

    The square root keeps a large background from dominating the subject.
    """
    return np.column_stack(
        [np.sqrt(build_share_matrix(images, FEATURE_STEP)), np.ones(len(images))]
    )


def _sum_features_by_variety(training_set: DataFrame) -> DataFrame:
    """Sum the feature vectors (see :func:`_extract_features`) per ``variety`` into a dense ``sums`` array."""
    colour_features = explode_histograms(
        training_set, "variety", "total_pixels"
    ).select(
        "variety",
        grid_cell_index("colour", FEATURE_STEP).alias("feature"),
        F.sqrt(F.col("pixel_count") / F.col("total_pixels")).alias("value"),
    )
    features = colour_features.union(
        training_set.select("variety", F.lit(FEATURES - 1), F.lit(1.0))
    )
    feature_sums = features.groupBy("variety", "feature").agg(
        F.sum("value").alias("value")
    )
    sparse_sums = F.map_from_entries(
        F.collect_list(F.struct("feature", "value"))
    ).alias("sums")
    dense_sums = F.transform(
        F.sequence(F.lit(0), F.lit(FEATURES - 1)),
        lambda i: F.zeroifnull(F.col("sums")[i]),
    )
    return (
        feature_sums.groupBy("variety").agg(sparse_sums).withColumn("sums", dense_sums)
    )


def _predict_variety(
    varieties: pa.Array, weights: np.ndarray, images: pa.RecordBatch
) -> list[pa.Array | np.ndarray]:
    scores = np.einsum("if,vf->iv", _extract_features(images), weights)
    return [varieties.take(scores.argmax(axis=1)), -scores.max(axis=1)]


class VarietyModel(NamedTuple):
    """A ridge classifier on colour shares, stored as a ``table`` with one row of ``weights`` per ``variety``."""

    table: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, l2_penalty: float = 0.1) -> "VarietyModel":
        """Fit the model on the training split from :func:`build_examples`.

        Uses the closed-form solution. All varieties share one fixed-size Gram matrix, so each is solved independently.
        """
        training_set = examples.where(F.col("image_role") == "train")

        def compute_batch_gram(images: pa.RecordBatch) -> np.ndarray:
            features = _extract_features(images)
            return features.T @ features

        gram = sum_over_batches(
            training_set.select("histogram"),
            compute_batch_gram,
            np.zeros((FEATURES, FEATURES)),
        )
        inverse = np.linalg.inv(gram + l2_penalty * np.eye(FEATURES))

        @F.arrow_udf("array<double>")
        def solve_weights(sums: pa.Array) -> pa.Array:
            # Round so that floating-point error, which depends on the order task results are summed, cannot break ties.
            return to_list_array(
                np.around(sums.flatten().to_numpy().reshape(-1, FEATURES) @ inverse, 8)
            )

        return cls(
            materialise(
                _sum_features_by_variety(training_set).select(
                    "variety", solve_weights("sums").alias("weights")
                )
            )
        )

    def predict(
        self, images: DataFrame, varieties_per_pass: int = VARIETIES_PER_PASS
    ) -> DataFrame:
        """Classify images, replacing their histograms with ``predicted_variety``.

        Histograms must be quantised by ``FEATURE_STEP``. Ties go to the variety name that sorts first.
        """
        image_metadata = images.drop("total_pixels", "histogram")
        num_passes = -(-self.table.count() // varieties_per_pass)
        candidates = []
        for pass_index in range(num_passes):
            model_rows = (
                self.table.where(
                    F.pmod(F.xxhash64("variety"), num_passes) == pass_index
                )
                .toArrow()
                .sort_by("variety")
            )
            if len(model_rows):
                varieties, weights = (
                    model_rows[name].combine_chunks() for name in ("variety", "weights")
                )
                score_batch = partial(
                    _predict_variety,
                    varieties,
                    weights.flatten().to_numpy().reshape(-1, FEATURES),
                )
                candidates.append(
                    materialise(
                        score_images(
                            images,
                            score_batch,
                            "contender string, negated_score double",
                        )
                    )
                )
        if not candidates:
            return image_metadata.withColumn(
                "predicted_variety", F.lit(None).cast("string")
            )
        best_variety = F.min(F.struct("negated_score", "contender"))["contender"].alias(
            "predicted_variety"
        )
        return (
            reduce(lambda acc, df: acc.union(df), candidates)
            .groupBy(*image_metadata.columns)
            .agg(best_variety)
        )

    def predict_rasters(self, rasters: DataFrame) -> DataFrame:
        """Return ``image_path`` and ``predicted_variety`` for new images."""
        return self.predict(compute_image_histograms(rasters, step=FEATURE_STEP))


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on held-out images, per variety and overall. The overall row has a null ``variety``."""
    correct_count = F.count_if(F.col("variety") == F.col("predicted_variety"))
    return (
        predictions.where(F.col("image_role") == "held_out")
        .rollup("variety")
        .agg(F.count("*").alias("images"), correct_count.alias("correct"))
        .withColumn("accuracy_percentage", percentage("correct", "images"))
    )
