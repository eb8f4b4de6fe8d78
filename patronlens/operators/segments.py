"""Customer segmentation: RFM feature scaling, cluster assignment and segment labeling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import with_columns_no_pushdown
from patronlens.functions.distances import nearest_centroid_index, squared_distances
from patronlens.functions.money import money_sum
from patronlens.models import FEATURES, Centroids, Models, Scaler

# Training needs this many customers for each cluster beyond the first.
CUSTOMERS_PER_SPLIT = 20
# Oversampling margin of the sampling pre-filter, in standard deviations above the expected sample size.
_SHORTLIST_MARGIN = 10


def _rfm_features() -> list[Column]:
    """Return the RFM features, log-transforming the long-tailed order count and spend but not recency."""
    return [
        F.col("recency_days").cast("double"),
        F.log1p("order_count"),
        F.log1p("monetary"),
    ]


def compute_scaler_stats(rfm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's `customers` count and the `mean` and `scale` arrays of the three features.

    The scale is the population standard deviation, or 1 for a constant feature, which then scales to exactly 0.
    """
    means, scales = [], []
    for feature in _rfm_features():
        has_variance = F.min(feature) < F.max(feature)
        means.append(
            F.coalesce(F.when(has_variance, F.avg(feature)), F.min(feature), F.lit(0.0))
        )
        scales.append(F.when(has_variance, F.stddev_pop(feature)).otherwise(1.0))
    return rfm.groupBy(*by).agg(
        F.count("*").alias("customers"),
        F.array(*means).alias("mean"),
        F.array(*scales).alias("scale"),
    )


def fit_scaler(rfm: DataFrame) -> Scaler:
    stats = compute_scaler_stats(rfm).first()
    return Scaler(tuple(stats.mean), tuple(stats.scale))


def with_scaled_features(rfm: DataFrame, scaler: Scaler) -> DataFrame:
    """Add z_recency, z_frequency and z_monetary."""
    scaled = [
        (feature - mean) / scale
        for feature, mean, scale in zip(_rfm_features(), *scaler)
    ]
    return rfm.withColumns(dict(zip(FEATURES, scaled)))


def has_distinct_points(points: DataFrame, count: int) -> bool:
    """Return whether there are at least `count` distinct feature vectors."""
    return len(points.select(*FEATURES).distinct().take(count)) == count


def with_nearest_row_centroid(points: DataFrame, most: int) -> DataFrame:
    """Add `cluster` and `squared_distance` using each row's `centroids` column of up to `most` centroids."""
    with_distances = points.withColumn(
        "_distances", squared_distances("centroids", most)
    )
    cluster_columns = {
        "cluster": nearest_centroid_index(F.col("_distances")),
        "squared_distance": F.array_min("_distances"),
    }
    return with_distances.withColumns(cluster_columns).drop("_distances", "centroids")


def with_cluster(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest `cluster` (lowest ID on ties) and the Euclidean `distance` to its centroid."""
    cluster_ids = sorted(centroids)
    coordinates = F.lit(
        [float(value) for cluster_id in cluster_ids for value in centroids[cluster_id]]
    )
    assigned = with_nearest_row_centroid(
        points.withColumn("centroids", coordinates), len(cluster_ids)
    )
    cluster_columns = {
        "cluster": F.get(F.lit(cluster_ids), "cluster"),
        "distance": F.sqrt("squared_distance"),
    }
    return assigned.withColumns(cluster_columns).drop("squared_distance")


def assign_clusters(rfm: DataFrame, models: Models) -> DataFrame:
    """Add scaled features, cluster and distance from a fitted scaler and centroids, without refitting."""
    models.require("scaler", "kmeans")
    return with_cluster(with_scaled_features(rfm, models.scaler), models.kmeans)


def _profile_aggregates() -> list[Column]:
    return [
        F.count("*").alias("customers"),
        F.avg("recency_days").alias("avg_recency"),
        F.avg("order_count").alias("avg_orders"),
        (money_sum("monetary") / F.count("*")).alias("avg_monetary"),
    ]


def cluster_profiles(
    assigned: DataFrame, by: Sequence[str] = (), decimals: int | None = None
) -> DataFrame:
    """Compute the size and mean unscaled RFM measures of each non-empty cluster, optionally rounded."""
    profiles = assigned.groupBy(*by, "cluster").agg(*_profile_aggregates())
    if decimals is None:
        return profiles
    mean_columns = ("avg_recency", "avg_orders", "avg_monetary")
    return profiles.withColumns(
        {name: F.bround(name, decimals) for name in mean_columns}
    )


def label_clusters(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the small set of cluster profiles within each group and assign each an rfm_segment label.

    Rank 1 is the most recent, most frequent or highest-spending; ties share the average of their ranks. The
    labels are relative: with two clusters, even the inactive one is labeled loyal.
    """
    profile = F.struct(*profiles.drop(*by).columns)
    with_peers = (
        profiles.groupBy(*by)
        .agg(F.collect_list(profile).alias("peers"))
        .select("*", F.inline("peers"))
    )

    def average_rank(name: str, ascending: bool) -> Column:
        # Ascending rank is the middle rank plus 0.5 per lower-valued peer, minus 0.5 per higher-valued peer.
        sign_sum = F.aggregate(
            f"peers.{name}",
            F.lit(0.0),
            lambda acc, peer: acc + F.signum(F.col(name) - peer),
        )
        return (F.size("peers") + 1 + (sign_sum if ascending else -sign_sum)) / 2

    ranked = with_peers.withColumns(
        {
            "recency_rank": average_rank("avg_recency", ascending=True),
            "frequency_rank": average_rank("avg_orders", ascending=False),
            "monetary_rank": average_rank("avg_monetary", ascending=False),
        }
    )
    recency = F.col("recency_rank")
    frequency = F.col("frequency_rank")
    monetary = F.col("monetary_rank")
    # Labeling rules in priority order; the first match applies.
    label = (
        F.when((monetary == 1) & (recency <= 2), "Champions")
        .when((monetary <= 2) & (frequency <= 2), "Loyal Customers")
        .when(recency == 1, "Recent Customers")
        .when(recency >= F.size("peers") - 1, "At Risk")
        .otherwise("Needs Attention")
    )
    return ranked.withColumn("rfm_segment", label).drop("peers")


def with_segment(assigned: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add rfm_segment, labeling each cluster from the profile of its current members."""
    labels = label_clusters(cluster_profiles(assigned, decimals=decimals))
    return assigned.withColumn(
        "rfm_segment", _build_literal_lookup(labels.select("cluster", "rfm_segment"))
    )


def _build_literal_lookup(pairs: DataFrame) -> Column:
    """Collect a key-value table with one row per cluster or segment into a map literal and look up each row's key."""
    (key, key_type), (_, value_type) = pairs.dtypes
    literal_map = F.create_map(
        *(F.lit(item) for pair in pairs.collect() for item in pair)
    )
    return literal_map.cast(f"map<{key_type},{value_type}>")[F.col(key)]


def segment_customers(rfm: DataFrame, models: Models) -> DataFrame:
    """Add cluster and rfm_segment to materialized RFM measures."""
    return with_segment(assign_clusters(rfm, models).drop(*FEATURES, "distance"))


def segment_summary(segmented: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute size, customer share and RFM means per segment (at most five), ranked by descending mean spend."""
    revenue_window = Window.partitionBy(*by).orderBy(
        F.desc("avg_monetary"), "rfm_segment"
    )
    return (
        segmented.groupBy(*by, "rfm_segment")
        .agg(*_profile_aggregates())
        .select(
            *by,
            "rfm_segment",
            "customers",
            (
                100
                * F.col("customers")
                / F.sum("customers").over(Window.partitionBy(*by))
            ).alias("share_pct"),
            F.col("avg_monetary").alias("avg_revenue"),
            "avg_orders",
            "avg_recency",
            F.row_number().over(revenue_window).alias("sort_order"),
        )
    )


def sample_per_segment(
    segmented: DataFrame, size: int = 500, seed: int = 42
) -> DataFrame:
    """Take a stratified sample of up to `size` customers per segment; `weight` is segment size over sample size.

    The lowest customer_id hashes are selected, so the sample is independent of partitioning and row order. Hashes
    well above the expected cutoff are filtered out before sorting; the filter is relaxed if too few rows remain.
    """
    with_sizes = segmented.withColumn(
        "_members", _build_literal_lookup(segmented.groupBy("rfm_segment").count())
    )
    segment_size = F.col("_members")
    sample_size = F.least("_members", F.lit(size))
    normalized_hash = F.xxhash64(F.lit(seed), "customer_id") / 2.0**64 + 0.5
    with_expected_rank = with_columns_no_pushdown(
        with_sizes, _expected=normalized_hash * segment_size
    )
    rank_cutoff = size + _SHORTLIST_MARGIN * (math.sqrt(size) + 5)

    def has_enough_candidates() -> bool:
        candidate_count = F.count_if(F.col("_expected") <= rank_cutoff).alias("listed")
        return (
            with_expected_rank.groupBy("rfm_segment", "_members")
            .agg(candidate_count)
            .filter(F.col("listed") < sample_size)
            .isEmpty()
        )

    while not has_enough_candidates():
        rank_cutoff *= 2
    rank = F.row_number().over(
        Window.partitionBy("rfm_segment").orderBy(normalized_hash, "customer_id")
    )
    sampled = (
        with_expected_rank.filter(F.col("_expected") <= rank_cutoff)
        .withColumn("_place", rank)
        .filter(F.col("_place") <= size)
    )
    return sampled.select(
        *segmented.columns, (segment_size / sample_size).alias("weight")
    )
