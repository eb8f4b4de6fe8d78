"""Test size-based broadcast joins and salted joins."""

import pytest
from pyspark.sql import functions as F

from patronlens.operators import joins
from tests.support import assert_same_rows, session_settings, collect_tuples


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows are identical and some join keys are null or unmatched."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 700 END AS key"
    return spark.range(20_000, numPartitions=40).selectExpr(
        key_expr, "if(id % 2 = 0, 0, id) AS value"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(600).selectExpr("id AS key", "repeat('x', int(id)) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(rows, lookup, how):
    assert_same_rows(
        joins.salted_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows, lookup):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            joins.salted_join(rows, lookup, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(count for _, count in partition_sizes.collect()) < 6000


def test_lookup_join_broadcasts_only_within_size_threshold(spark, rows, lookup):
    def uses_sort_merge_join(threshold_bytes: int) -> bool:
        with session_settings(
            spark, {joins.BROADCAST_BYTES_CONF_KEY: str(threshold_bytes)}
        ):
            return (
                "SortMergeJoin"
                in joins.lookup_join(rows, lookup, ["key"])
                ._jdf.queryExecution()
                .toString()
            )

    lookup_bytes = joins.measure_bytes(lookup)
    assert lookup_bytes > sum(range(600))
    assert not uses_sort_merge_join(lookup_bytes) and uses_sort_merge_join(
        lookup_bytes - 1
    )


def test_group_aggregates_are_joined_to_every_row(spark, no_broadcast):
    df = spark.range(4).withColumn("half", F.col("id") < 2)
    max_id = F.max("id").alias("largest")
    assert collect_tuples(
        joins.with_group_aggregates(df, ["half"], max_id), "id", "largest"
    ) == [(0, 1), (1, 1), (2, 3), (3, 3)]
    assert (
        collect_tuples(joins.with_group_aggregates(df, [], max_id), "largest")
        == [(3,)] * 4
    )
