"""Tests for feature scaling, segment labeling and per-segment sampling."""

import numpy as np
import pytest

from patronlens.errors import MissingModelError
from patronlens.models import FEATURES, Models
from patronlens.operators import segments
from patronlens.queries import insights, jobs_sql
from tests.odd_tables import SAVED_MODELS
from tests.support import make_df, run_sql, to_pandas, collect_tuples

RFM_SCHEMA = "recency_days int, order_count long, monetary double"


def get_segment_names(spark, rows, decimals=None) -> list[str]:
    clustered_df = make_df(
        spark,
        f"cluster int, {RFM_SCHEMA}",
        [(cluster, *row) for cluster, row in enumerate(rows)],
    )
    return [
        name
        for _, name in collect_tuples(
            segments.with_segment(clustered_df, decimals), "cluster", "rfm_segment"
        )
    ]


def test_five_clusters_can_map_to_all_five_segment_names(spark):
    profiles = [
        (20, 12, 5000.0),
        (200, 9, 3000.0),
        (5, 2, 300.0),
        (400, 1, 100.0),
        (90, 4, 900.0),
    ]
    assert get_segment_names(spark, profiles) == [
        "Champions",
        "Loyal Customers",
        "Recent Customers",
        "At Risk",
        "Needs Attention",
    ]


def test_clusters_tied_for_top_rank_are_not_labeled_champions(spark):
    assert (
        get_segment_names(spark, [(10, 5, 100.0), (20, 4, 100.0)])
        == ["Loyal Customers"] * 2
    )
    nearly_tied = [(10, 5, 100.004), (20, 4, 100.001)]
    assert get_segment_names(spark, nearly_tied) == ["Champions", "Loyal Customers"]
    assert get_segment_names(spark, nearly_tied, decimals=2) == ["Loyal Customers"] * 2


def test_constant_feature_is_scaled_to_exactly_zero(spark):
    rfm_df = make_df(spark, RFM_SCHEMA, [(1, 6, 0.1), (3, 6, 0.1)] * 7)
    scaler = segments.fit_scaler(rfm_df)
    assert scaler.scale == pytest.approx((1, 1, 1))
    assert set(
        collect_tuples(segments.with_scaled_features(rfm_df, scaler), *FEATURES[1:])
    ) == {(0.0, 0.0)}


def test_equidistant_centroids_resolve_to_lowest_cluster_id(spark):
    point_df = make_df(
        spark,
        "z_recency double, z_frequency double, z_monetary double",
        [(0.0, 0.0, 0.0)],
    )
    centroids = {9: (3, 4, 0), 4: (0, -3, 4), 2: (6, 0, 0)}
    assert collect_tuples(
        segments.with_cluster(point_df, centroids), "cluster", "distance"
    ) == [(4, 5.0)]


def test_assign_clusters_raises_without_kmeans_model(spark):
    with pytest.raises(MissingModelError, match="kmeans"):
        segments.assign_clusters(
            make_df(spark, RFM_SCHEMA, []), Models(scaler=SAVED_MODELS.scaler)
        )


def test_scatter_sample_has_exact_size_and_is_representative(spark, sample_dir):
    master = (
        run_sql(sample_dir, jobs_sql.EXPORT_CUSTOMER_MASTER)
        .to_pandas()
        .set_index("customer_id")
    )
    sample = to_pandas(
        insights.rfm_scatter_sample(spark, sample_dir, size=250)
    ).set_index("customer_id")
    common_columns = sample.columns.drop(["rfm_segment", "weight"])
    assert sample.index.is_unique
    np.testing.assert_allclose(
        sample[common_columns], master.loc[sample.index, common_columns], rtol=1e-9
    )
    for segment, population in master.groupby("rfm_segment"):
        segment_sample = sample[sample.rfm_segment == segment]
        assert (
            len(segment_sample) == min(250, len(population))
            and segment_sample.index.isin(population.index).all()
        )
        assert segment_sample.weight.sum() == pytest.approx(len(population))
        for metric in ("recency_days", "order_count", "monetary"):
            cutoffs = population[metric].to_numpy()[:, None]
            cdf_diffs = (segment_sample[metric].to_numpy() <= cutoffs).mean(axis=1) - (
                cutoffs.T <= cutoffs
            ).mean(axis=1)
            assert np.abs(cdf_diffs).max() < 0.12


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    customers_df = spark.range(5000).selectExpr(
        "string(id) AS customer_id", "string(id % 2) AS rfm_segment"
    )
    baseline = collect_tuples(segments.sample_per_segment(customers_df, 20))
    assert baseline == collect_tuples(
        segments.sample_per_segment(customers_df.repartition(13), 20)
    )
    assert baseline != collect_tuples(
        segments.sample_per_segment(customers_df, 20, seed=1)
    )


def test_sampling_expands_undersized_candidate_set(spark, monkeypatch):
    customers_df = spark.range(5000).selectExpr(
        "string(id) AS customer_id", "string(id % 2) AS rfm_segment"
    )
    baseline = collect_tuples(segments.sample_per_segment(customers_df, 20))
    monkeypatch.setattr(segments, "_SHORTLIST_MARGIN", -2)
    assert (
        collect_tuples(segments.sample_per_segment(customers_df, 20)) == baseline
        and len(baseline) == 40
    )
