"""Check clustering and PCA against NumPy on all images, and evaluate the classifier on held-out images."""

import numpy as np
import pandas as pd
import pytest

from chromatally.operators import looks, varieties
from chromatally.operators.matrices import sum_over_batches
from chromatally.plans import learning
from chromatally.sources.tables import read_table
from tests.support import tables
from tests.support.tables import BLUE, GREEN, RED, make_raster_row


@pytest.fixture(params=["large", "ordinary", "awkward"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def compute_colour_histograms(data_dir, paths):
    images = tables.load_images(data_dir)
    assert sorted(paths) == sorted(images)
    bin_indices = [
        (tables.unpack_rgb(images[path].ravel()) // 64) @ [16, 4, 1] for path in paths
    ]
    return np.array(
        [np.bincount(indices, minlength=64) / len(indices) for indices in bin_indices]
    )


def squared_distances(points, centroids):
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def compute_kmeans_cost(points, seed):
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < 8:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    labels = None
    while not np.array_equal(
        labels, labels := squared_distances(points, centroids).argmin(axis=1)
    ):
        centroids = [
            points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)
        ]
    return squared_distances(points, centroids).min(axis=1).sum()


def test_clustering_converges_with_low_cost(spark, filled_dir, tmp_path):
    clusters = learning.image_colour_clusters(
        spark, filled_dir, str(tmp_path)
    ).toPandas()
    points = compute_colour_histograms(filled_dir, clusters.image_path)
    assert set(clusters.cluster_id) == set(range(8))
    centroids = [
        points[clusters.cluster_id == cluster].mean(axis=0) for cluster in range(8)
    ]
    distances = squared_distances(points, centroids)
    np.testing.assert_allclose(
        clusters.squared_distance,
        distances[clusters.index, clusters.cluster_id],
        atol=1e-12,
    )
    assert np.mean(clusters.squared_distance <= distances.min(axis=1) + 1e-12) >= 0.99
    assert clusters.squared_distance.sum() <= 1.1 * min(
        compute_kmeans_cost(points, seed) for seed in range(10)
    )
    assert (
        clusters.groupby([point.tobytes() for point in points])
        .cluster_id.nunique()
        .max()
        == 1
    )

    centroids_df = spark.read.parquet(str(tmp_path / "cluster_means"))
    reassigned = (
        looks.assign_clusters(read_table(spark, filled_dir, "rasters"), centroids_df)
        .toPandas()
        .set_index("image_path")
    )
    np.testing.assert_allclose(
        reassigned.squared_distance[clusters.image_path],
        distances.min(axis=1),
        atol=1e-12,
    )


def test_outliers_among_identical_histograms_get_own_clusters(spark, tmp_path):
    majority = [
        make_raster_row(f"/a/{i}.png", [[RED, BLUE]] * (1 + i % 3)) for i in range(3000)
    ]
    data_dir = tables.write_tables(
        tmp_path,
        rasters=[
            *majority,
            make_raster_row("/b/1", [[GREEN]]),
            make_raster_row("/b/2", [[RED]]),
        ],
    )
    clusters = learning.image_colour_clusters(spark, data_dir).toPandas()
    assert sorted(clusters.cluster_id.value_counts()) == [1, 1, 3000]
    assert clusters.squared_distance.max() == 0


def test_principal_components_match_covariance_eigenvectors(
    spark, filled_dir, tmp_path
):
    components = learning.colour_principal_components(
        spark, filled_dir, str(tmp_path)
    ).toPandas()
    projections = pd.read_parquet(tmp_path / "image_coordinates")
    points = compute_colour_histograms(filled_dir, projections.image_path)
    covariance = np.cov(points.T)
    loadings = np.stack(components.loadings)
    variances = np.linalg.eigvalsh(covariance)[::-1]
    assert components.component.tolist() == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(components.component_variance, variances[:5])
    np.testing.assert_allclose(
        components.explained_percentage, variances[:5] / covariance.trace() * 100
    )
    np.testing.assert_allclose(
        loadings @ covariance, variances[:5, None] * loadings, atol=1e-12
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(5), atol=1e-12)
    np.testing.assert_allclose(
        np.stack(projections.coordinates),
        (points - points.mean(axis=0)) @ loadings.T,
        atol=1e-12,
    )


def test_identical_histograms_have_no_principal_components(spark, tmp_path):
    images = [
        make_raster_row(f"/a/{size}.png", [[RED, RED - size * 65536, BLUE]] * size)
        for size in range(1, 8)
    ]
    assert (
        learning.colour_principal_components(
            spark, tables.write_tables(tmp_path, rasters=images)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.image_colour_clusters,
        learning.colour_principal_components,
        learning.variety_classifier,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_sum_over_batches_aggregates_many_partitions(spark):
    total = sum_over_batches(
        spark.range(1000, numPartitions=70),
        lambda batch: batch["id"].to_numpy().sum(),
        np.zeros(1, int),
    )
    assert total.tolist() == [499_500]


def test_latest_label_determines_image_role(spark, awkward_dir):
    labels = sorted(
        map(tuple, map(dict.values, tables.make_edge_case_tables()["variety_labels"]))
    )
    latest_labels = {
        path: (variety, "train" if label_id % 5 else "held_out")
        for label_id, path, variety in labels
    }
    labelled = {
        path: label for path, label in latest_labels.items() if label[0] is not None
    }
    rows = learning.variety_classifier(spark, awkward_dir).collect()
    expected = [
        (path, *labelled.get(path, (None, "unlabelled")))
        for path in sorted(tables.load_images(awkward_dir))
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert {row.predicted_variety for row in rows} <= {
        row.variety for row in rows if row.image_role == "train"
    }
    assert (
        len(
            {
                row.predicted_variety
                for row in rows
                if row.image_path.startswith("/twins/")
            }
        )
        == 1
    )


def test_classifier_is_accurate_on_held_out_images(spark, large_dir, tmp_path):
    predictions = learning.variety_classifier(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    held_out = predictions[predictions.image_role == "held_out"]
    num_correct = (held_out.variety == held_out.predicted_variety).sum()
    assert num_correct >= 0.85 * len(held_out) > 0
    report = pd.read_parquet(tmp_path / "variety_accuracy")
    assert report[report.variety.isna()][["images", "correct"]].values.tolist() == [
        [len(held_out), num_correct]
    ]

    model = varieties.VarietyModel(spark.read.parquet(str(tmp_path / "variety_model")))
    scored_df = model.predict_rasters(read_table(spark, large_dir, "rasters"))
    assert dict(scored_df.collect()) == dict(
        zip(predictions.image_path, predictions.predicted_variety)
    )


def test_classifier_distinguishes_thousands_of_varieties(spark, tmp_path):
    colours = [
        0x200000 * (cell // 64) + 0x2000 * (cell // 8 % 8) + 0x20 * (cell % 8)
        for cell in range(512)
    ]
    images = [
        make_raster_row(f"/a/{n}", [[colours[n % 60], colours[60 + n // 60]]])
        for n in range(2500)
    ]
    labels = [
        {"label_id": 5 * n + 1, "image_path": f"/a/{n}", "variety": f"kind {n}"}
        for n in range(2500)
    ]
    predictions_df = learning.variety_classifier(
        spark, tables.write_tables(tmp_path, rasters=images, variety_labels=labels)
    )
    assert (
        predictions_df.where("variety = predicted_variety").count()
        == predictions_df.count()
        == 2500
    )


def test_outlier_among_thousands_of_similar_images_gets_own_cluster(spark, tmp_path):
    similar = [
        make_raster_row(f"/a/{n}", [[RED] * 2000 + [BLUE] * (n % 50) + [0] * (n // 50)])
        for n in range(3000)
    ]
    data_dir = tables.write_tables(
        tmp_path, rasters=[*similar, make_raster_row("/b", [[GREEN]])]
    )
    clusters = (
        learning.image_colour_clusters(spark, data_dir)
        .toPandas()
        .set_index("image_path")
    )
    assert (clusters.cluster_id == clusters.cluster_id["/b"]).sum() == 1


def test_held_out_labels_do_not_leak_into_training(spark, ordinary_dir, tmp_path):
    inputs = {
        name: tables.load_table(ordinary_dir, name).to_pylist()
        for name in ("rasters", "variety_labels")
    }
    for label in inputs["variety_labels"]:
        if label["label_id"] % 5 == 0:
            label["variety"] = "changed"
    before, after = (
        dict(
            learning.variety_classifier(spark, data_dir)
            .select("image_path", "predicted_variety")
            .collect()
        )
        for data_dir in (ordinary_dir, tables.write_tables(tmp_path, **inputs))
    )
    assert before == after


def test_prediction_is_null_without_training_images(spark, tmp_path):
    labels = [{"label_id": 5, "image_path": "/a/x.png", "variety": "oat"}]
    data_dir = tables.write_tables(
        tmp_path, rasters=[make_raster_row("/a/x.png", [[RED]])], variety_labels=labels
    )
    assert learning.variety_classifier(spark, data_dir).collect() == [
        ("/a/x.png", "oat", "held_out", None)
    ]
