"""Test sketches, K-Means and silhouette scores against brute-force reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronlens.errors import TooFewCustomersError
from patronlens.fitting import kmeans, silhouette, sketch
from patronlens.fitting.segmentation import fit_segmentation, sweep_clusters
from patronlens.fitting.silhouette import mean_silhouette
from patronlens.models import FEATURES
from patronlens.queries import jobs, segments, segments_sql
from patronlens.sources.model_store import ModelStore
from tests import brute_force
from tests.support import (
    write_data_folder,
    make_df,
    line,
    run_sql,
    to_pandas,
    collect_tuples,
)


def points_to_df(spark, points: np.ndarray, **extra_columns):
    return spark.createDataFrame(
        pa.table(dict(zip(FEATURES, points.T)) | extra_columns)
    ).checkpoint()


def make_blobs(sizes, centres, cluster_std) -> np.ndarray:
    rng = np.random.default_rng(2)
    return np.vstack(
        [
            rng.normal(centre, cluster_std, (size, 3))
            for size, centre in zip(sizes, centres)
        ]
    )


BLOB_DATASETS = {
    "overlapping": make_blobs(
        [3000, 2000, 1000], [(0, 0, 0), (1.5, 1, 0), (0, 2, 2)], 0.8
    ),
    "tight": make_blobs([3000, 3000], [(0.5, 0.5, 0.5), (0.51, 0.5, 0.5)], 0.004),
    "outliers": np.vstack(
        [make_blobs([6000], [(0, 0, 0)], 1), [(40, 0, 0), (0, 900, 900)]]
    ),
    "a third alike": np.vstack(
        [make_blobs([4500], [(0, 0, 0)], 1), np.full((2200, 3), 0.7)]
    ),
}


def compute_sketch(points_df, max_cells: int) -> np.ndarray:
    def list_cells(sketches):
        return [{"cell": row} for row in np.column_stack(sketches[0]).tolist()]

    features = list(map(F.col, FEATURES))
    cells_df = sketch.apply_to_sketches(
        points_df, [], F.lit(0), features, max_cells, list_cells, "cell array<double>"
    )
    return np.array([row.cell for row in cells_df.collect()])


def test_sketch_is_bounded_and_preserves_count_mean_and_variance(spark):
    points = BLOB_DATASETS["outliers"]
    cells = compute_sketch(points_to_df(spark, points), 200)
    means = cells[:, :3]
    weights = cells[:, 3]
    scatter = cells[:, 4]
    assert 100 <= len(cells) <= 200 and weights.sum() == len(points)
    np.testing.assert_allclose(weights @ means, points.sum(axis=0))
    np.testing.assert_allclose(
        scatter.sum() + weights @ (means**2).sum(axis=1), (points**2).sum()
    )


def test_sketch_is_independent_of_partitioning_chunk_size_and_merge_depth(
    spark, monkeypatch
):
    points_df = points_to_df(spark, BLOB_DATASETS["a third alike"])
    expected = compute_sketch(points_df.coalesce(1), 100)
    monkeypatch.setattr(sketch, "ROWS_PER_CHUNK", 250)
    monkeypatch.setattr(sketch, "MOST_SKETCHES_PER_MERGE", 2)
    np.testing.assert_allclose(
        compute_sketch(points_df.repartition(11), 100), expected, atol=1e-9
    )


@pytest.mark.parametrize("shape", BLOB_DATASETS)
def test_sweep_converges_and_matches_reference_inertia_and_silhouette(spark, shape):
    points = BLOB_DATASETS[shape]
    for fit in sweep_clusters(points_to_df(spark, points), [2, 5]).collect():
        labels, sq_distances = brute_force.assign_clusters(
            points, np.array(fit.centroids)
        )
        means = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(fit.k)]
        )
        assert fit.inertia == pytest.approx(sq_distances.sum())
        assert fit.inertia <= 1.01 * brute_force.fit_best_kmeans(points, fit.k)[1]
        assert (brute_force.assign_clusters(points, means)[0] == labels).mean() >= 0.99
        assert fit.silhouette == pytest.approx(
            brute_force.silhouette(points, labels), abs=0.005
        )


def test_recovers_true_clusters_per_group(spark):
    true_centres = [(0, 0, 3), (3, 0, 0), (0, 3, -3), (-3, -3, -6)]
    points = np.vstack(
        [
            make_blobs([3000, 1500, 900], true_centres, 0.3),
            make_blobs([40] * 4, true_centres, 0.3),
        ]
    )
    points_df = points_to_df(
        spark, points, shop=np.repeat(["three", "four"], [5400, 160])
    )
    best_fits = collect_tuples(
        sweep_clusters(points_df, range(2, 7), by=["shop"]).where("is_best"),
        "k",
        "shop",
        "centroids",
    )
    assert [(k, shop) for k, shop, _ in best_fits] == [(3, "three"), (4, "four")]
    for k, _, centroids in best_fits:
        np.testing.assert_allclose(centroids, true_centres[:k], atol=0.15)


def test_silhouette_is_exact_for_small_input_with_singletons_and_duplicates(spark):
    points = np.array(
        [(0, 0, 0), (0, 0, 0), (1, 0, 0), (5, 5, 5), (0, 0, 0), (0, 0, 0), (2, 1, 0)],
        dtype=float,
    )
    labels = np.array([0, 0, 0, 3, 4, 4, 0])
    actual = mean_silhouette(points_to_df(spark, points, cluster=labels)).first()
    assert tuple(actual) == pytest.approx(
        (3, 7, brute_force.silhouette(points, labels))
    )
    assert tuple(
        mean_silhouette(points_to_df(spark, points, cluster=labels * 0)).first()
    ) == (1, 7, None)


@pytest.mark.parametrize("by", [[], ["shop"]])
def test_best_init_is_selected_on_full_data_not_coarse_sketch(spark, monkeypatch, by):
    points = BLOB_DATASETS["overlapping"]
    points_df = points_to_df(spark, points, shop=np.ones(len(points)))
    cells = compute_sketch(points_df, 16)
    coarse_sketch = sketch.GridSketch(cells[:, :3], cells[:, 3], cells[:, 4])
    inertia_ratios = []
    monkeypatch.setattr(kmeans, "SKETCH_CELLS", 16)
    monkeypatch.setattr(kmeans, "MOST_STEPS", 3)
    monkeypatch.setattr(kmeans, "MOMENTUM", 0)

    def inertia_after_three_iterations(centroids: np.ndarray) -> float:
        for _ in range(3):
            labels = brute_force.assign_clusters(points, centroids)[0]
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in range(len(centroids))
                ]
            )
        return brute_force.assign_clusters(points, centroids)[1].sum()

    for fit in kmeans.fit_kmeans(points_df, [4, 5, 6, 7], by).collect():
        inits = kmeans._init_distinct_centroids(
            coarse_sketch, fit.k, kmeans.STARTS, kmeans.SEED
        )
        best_sketch_init = min(
            inits,
            key=lambda init: brute_force.assign_clusters(coarse_sketch.means, init)[1]
            @ coarse_sketch.weights,
        )
        assert sum(fit.inertias) == pytest.approx(
            min(map(inertia_after_three_iterations, inits))
        )
        inertia_ratios.append(
            inertia_after_three_iterations(best_sketch_init) / sum(fit.inertias)
        )
    assert max(inertia_ratios) > 1.002


def test_silhouette_is_refined_to_tolerance_per_group(spark, monkeypatch):
    points = BLOB_DATASETS["overlapping"][::2]
    labels = brute_force.assign_clusters(points, points[[0, -1]])[0]
    points_df = points_to_df(
        spark,
        np.vstack([points, points[[0, -1]]]),
        cluster=[*labels, 0, 1],
        shop=[1] * 3000 + [2] * 2,
    )
    monkeypatch.setattr(silhouette, "FIRST_CELLS_PER_CLUSTER", 4)
    coarse, refined = (
        collect_tuples(
            mean_silhouette(points_df, ["shop"], tolerance), "shop", "silhouette"
        )
        for tolerance in (1, 0.005)
    )
    exact = brute_force.silhouette(points, labels)
    assert abs(coarse[0][1] - exact) > 0.005 and refined == [
        (1, pytest.approx(exact, abs=0.005)),
        (2, 0),
    ]


def test_kmeans_is_deterministic_across_partitionings(spark):
    points_df = points_to_df(spark, BLOB_DATASETS["overlapping"])
    first, second = (
        kmeans.fit_kmeans(df, [4]).first()
        for df in (points_df, points_df.repartition(5))
    )
    assert first.sizes == second.sizes and first.centroids == pytest.approx(
        second.centroids
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
class TestOnOrderLines:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    @pytest.fixture
    def rfm(self, data_dir):
        return (
            run_sql(data_dir, segments_sql.CUSTOMER_RFM)
            .to_pandas()
            .sort_values("customer_id")
        )

    @pytest.fixture
    def saved(self, spark, data_dir, rfm):
        models = ModelStore(spark, data_dir).load()
        features = np.column_stack(
            [rfm.recency_days, np.log1p(rfm.order_count), np.log1p(rfm.monetary)]
        )
        return (features - models.scaler.mean) / models.scaler.scale, models.kmeans

    def test_training_selects_fits_labels_and_saves_segments(
        self, spark, data_dir, tmp_path
    ):
        customers = to_pandas(jobs.train_rfm_segments(spark, data_dir, str(tmp_path)))
        brute_force.assert_good_segmentation(customers.sort_values("customer_id"))
        assert (
            len(ModelStore(spark, str(tmp_path)).load().kmeans)
            == customers.cluster.nunique()
        )

    def test_five_cluster_fit_matches_reference(self, spark, data_dir, rfm):
        points = brute_force.scaled_features(rfm)
        actual = to_pandas(segments.fit_kmeans(spark, data_dir)).sort_values("cluster")
        labels, sq_distances = brute_force.assign_clusters(
            points, actual[list(FEATURES)].to_numpy()
        )
        assert actual.customers.tolist() == np.bincount(labels).tolist()
        np.testing.assert_allclose(
            actual.inertia, np.bincount(labels, sq_distances), atol=1e-9
        )
        assert actual.inertia.sum() <= 1.05 * brute_force.fit_best_kmeans(points, 5)[1]

    def test_sweep_flags_k_with_highest_silhouette(self, spark, data_dir):
        sweep = (
            to_pandas(segments.kmeans_k_sweep(spark, data_dir))
            .set_index("k")
            .sort_index()
        )
        assert (
            sweep.index.tolist() == list(range(2, 9))
            and sweep.inertia.is_monotonic_decreasing
        )
        assert sweep.index[sweep.is_best].tolist() == [sweep.silhouette.idxmax()]

    def test_refit_matches_lloyds_algorithm(self, spark, data_dir, saved):
        points, centroids = saved
        expected, iterations = brute_force.run_lloyd(
            points, np.array(list(centroids.values()))
        )
        labels, sq_distances = brute_force.assign_clusters(points, expected)
        actual = to_pandas(segments.refit_saved_centroids(spark, data_dir)).sort_values(
            "cluster"
        )
        assert actual.cluster.tolist() == list(centroids) and set(actual.rounds) == {
            iterations
        }
        assert (
            actual.customers.tolist()
            == np.bincount(labels, minlength=len(expected)).tolist()
        )
        np.testing.assert_allclose(actual[list(FEATURES)], expected)
        np.testing.assert_allclose(
            actual.inertia, np.bincount(labels, sq_distances, len(expected)), atol=1e-12
        )

    def test_silhouette_of_saved_clusters_matches_reference(
        self, spark, data_dir, saved
    ):
        points, centroids = saved
        labels, _ = brute_force.assign_clusters(
            points, np.array(list(centroids.values()))
        )
        expected = len(set(labels)), len(points), brute_force.silhouette(points, labels)
        assert tuple(
            segments.silhouette_estimate(spark, data_dir).first()
        ) == pytest.approx(expected, abs=0.002)


def test_segmentation_requires_at_least_twenty_customers(spark):
    rfm_df = make_df(
        spark,
        "recency_days int, order_count long, monetary double",
        [(n, n % 3, 9.0) for n in range(20)],
    )
    assert collect_tuples(fit_segmentation(rfm_df).sweep, "k") == [(2,)]
    with pytest.raises(TooFewCustomersError, match="there are 19"):
        fit_segmentation(rfm_df.where("recency_days > 0"))
    with pytest.raises(TooFewCustomersError, match="differ"):
        fit_segmentation(
            rfm_df.withColumns({"recency_days": F.lit(1), "order_count": F.lit(1)})
        )


@pytest.mark.parametrize(
    ("query", "different"), [(segments.fit_kmeans, 4), (segments.kmeans_k_sweep, 8)]
)
def test_raises_on_too_few_distinct_feature_vectors(spark, tmp_path, query, different):
    rows = [line(n, f"C{n}", "1/5/2023", str(1 + n % different)) for n in range(40)]
    with pytest.raises(TooFewCustomersError):
        query(spark, write_data_folder(tmp_path, order_lines=rows))
