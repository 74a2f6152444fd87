"""Machine learning jobs based on the colours in ``rasters`` and the labels in ``variety_labels``."""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.operators import looks, varieties
from chromatally.plans.rasters import load_archive_histograms
from chromatally.sources.results import write_table
from chromatally.sources.tables import read_table
from chromatally.workspace import run_concurrently, new_scratch_path


def variety_colour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a colour profile for each variety, using each image's latest label.

    One row per variety and quantised colour, across all folders. Unlabelled images and those whose label was withdrawn
    are excluded.
    """
    labels = read_table(spark, data_dir, "variety_labels")
    return varieties.build_colour_profiles(
        load_archive_histograms(spark, data_dir), labels
    )


def image_colour_clusters(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Group the images into eight clusters by colour and write the centroids for reuse.

    One row per image, with its ``cluster_id`` and squared distance to the centroid.
    Use :func:`~chromatally.operators.looks.assign_clusters` to assign new images to these clusters.
    """
    clusters = looks.cluster_images(read_table(spark, data_dir, "rasters"))
    write_table(
        clusters.means,
        output_path or new_scratch_path(spark, "clusters"),
        "cluster_means",
    )
    return clusters.members


def colour_principal_components(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Compute the top five principal components of the images' colours and write each image's coordinates.

    One row per ``component``, with its explained variance and its loadings on a 64-colour grid. The coordinates are
    a low-dimensional projection of the archive.
    """
    components = looks.compute_principal_components(
        read_table(spark, data_dir, "rasters")
    )
    write_table(
        components.coordinates,
        output_path or new_scratch_path(spark, "components"),
        "image_coordinates",
    )
    return components.axes


def variety_classifier(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train a classifier on colour features and predict the variety of every image.

    Writes the model, the predictions and the holdout accuracy. The accuracy is also printed to stderr.
    """
    output_path = output_path or new_scratch_path(spark, "varieties")
    examples = varieties.build_examples(
        read_table(spark, data_dir, "rasters"),
        read_table(spark, data_dir, "variety_labels"),
    )
    model = varieties.VarietyModel.fit(examples)
    predictions, _ = run_concurrently(
        spark,
        partial(
            write_table, model.predict(examples), output_path, "variety_predictions"
        ),
        partial(write_table, model.table, output_path, "variety_model"),
    )
    accuracy = write_table(
        varieties.compute_holdout_accuracy(predictions), output_path, "variety_accuracy"
    )
    if overall := accuracy.where(F.isnull("variety")).first():
        print(
            f"{overall.correct} of {overall.images} held-out images were predicted correctly",
            file=sys.stderr,
        )
    return predictions
