"""Distributed exact quantiles, ranks and histograms for data too large for a single task.

Spark's built-in `percentile` moves every distinct value to one task, and a global `rank` does so with every row.
"""

import math
import operator
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from patronlens.execution import materialize, create_local_df
from patronlens.operators.joins import lookup_join

SKETCH_ACCURACY = 10_000
MOST_LISTED_VALUES = 20_000
_MARGIN = 2 / SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return exact quantiles of each column's non-null values, interpolated linearly at (n - 1) * probability.

    A quantile sketch bounds each quantile to a narrow interval. A second pass counts the values outside the
    intervals and collects those inside. Intervals too large to collect are searched recursively, shrinking by
    a factor of over 1,000 each time: two passes handle 30 million rows, and four handle 50 billion.
    `df` should be materialized.
    """
    exact_probs = [Fraction(str(prob)) for prob in probabilities]
    return dict(
        zip(
            columns,
            _compute_quantiles(
                df, [(F.col(name).cast("double"), exact_probs) for name in columns]
            ),
        )
    )


def _compute_quantiles(
    df: DataFrame, queries: Sequence[tuple[Column, Sequence[Fraction]]]
) -> list[list[float | None]]:
    """Compute quantiles for several expressions in shared passes; each needs the same number of probabilities."""

    def build_sketch(value: Column, probs: Sequence[Fraction]) -> Column:
        edge_probs = [
            min(max(prob + sign * _MARGIN, 0.0), 1.0)
            for prob in probs
            for sign in (-1, 1)
        ]
        return F.struct(
            F.count(value), F.percentile_approx(value, edge_probs, SKETCH_ACCURACY)
        )

    sketches = df.agg(F.array(*(build_sketch(*query) for query in queries))).first()[0]
    runs_by_query = _collect_sorted_runs(
        df, [(value, *sketch) for (value, _), sketch in zip(queries, sketches)]
    )

    results = [[None] * len(probs) for _, probs in queries]
    unresolved = {}
    for query_idx, runs in runs_by_query.items():
        (value, probs), cumulative_counts = queries[query_idx], list(
            accumulate(run.size for run in runs)
        )
        for prob_idx, prob in enumerate(probs):
            position = (cumulative_counts[-1] - 1) * prob
            lower_idx, upper_idx = (
                bisect_right(cumulative_counts, round_fn(position))
                for round_fn in (math.floor, math.ceil)
            )
            run = runs[lower_idx]
            if lower_idx < upper_idx:
                results[query_idx][prob_idx] = run.high + (
                    runs[upper_idx].low - run.high
                ) * float(position % 1)
            elif run.low == run.high:
                results[query_idx][prob_idx] = run.low
            else:
                prob_in_run = (position - (cumulative_counts[lower_idx] - run.size)) / (
                    run.size - 1
                )
                unresolved[query_idx, prob_idx] = F.when(
                    value.between(run.low, run.high), value
                ), [prob_in_run]
    if unresolved:
        for (query_idx, prob_idx), (quantile,) in zip(
            unresolved, _compute_quantiles(df, list(unresolved.values()))
        ):
            results[query_idx][prob_idx] = quantile
    return results


def _collect_sorted_runs(
    df: DataFrame, sketches: Sequence[tuple[Column, int, list[float]]]
) -> dict[int, list[Row]]:
    """Collect ascending runs (low, high, size) for each non-empty expression, given its count and interval edges.

    Each edge forms its own run, as does each distinct value inside an interval that is small enough to collect.
    """
    structs = [
        F.struct(
            F.lit(query_idx).alias("number"),
            value.alias("value"),
            F.lit(edges).alias("edges"),
            F.lit(3 * _MARGIN * count <= MOST_LISTED_VALUES).alias("is_short"),
        )
        for query_idx, (value, count, edges) in enumerate(sketches)
        if count
    ]
    if not structs:
        return {}
    value = F.col("value")
    edges = [
        F.get("edges", edge_idx)
        for edge_idx in range(max(len(edges or ()) for *_, edges in sketches))
    ]
    in_interval = reduce(operator.or_, map(value.between, edges[::2], edges[1::2]))
    value_to_collect = F.when(
        value.isin(edges) | (F.col("is_short") & in_interval), value
    )
    runs = (
        df.select(F.inline(F.array(*structs)))
        .filter(value.isNotNull())
        .groupBy(
            "number",
            value_to_collect,
            sum((value > edge).cast("int") for edge in edges),
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("size"),
        )
        .collect()
    )
    runs.sort(key=lambda run: (run.number, run.low))
    return {
        query_idx: list(query_runs)
        for query_idx, query_runs in groupby(runs, lambda run: run.number)
    }


def with_descending_rank(
    df: DataFrame, column: str, key: str, rank_col: str
) -> DataFrame:
    """Add `rank_col` as 1 plus the number of rows with a higher value in `column`, which must not contain nulls.

    Rows are ranked within range partitions, then offset by the row count of the preceding partitions. The unique
    `key` lets a large group of tied rows span multiple partitions.
    """
    partitioned = df.repartitionByRange(F.desc(column), key).withColumn(
        "_range", F.spark_partition_id()
    )
    window = Window.partitionBy("_range").orderBy(F.desc(column))
    ranked = materialize(partitioned).withColumn("_rank", F.rank().over(window))
    partition_stats = ranked.groupBy("_range").agg(
        F.count("*"), F.max(column), F.min(column), F.max("_rank")
    )

    offsets = []
    rows_before = 0
    last_value = None
    last_rank = None
    for partition_id, row_count, max_value, min_value, max_local_rank in sorted(
        partition_stats.collect()
    ):
        top_rank = last_rank if max_value == last_value else rows_before + 1
        offsets.append(
            {"_range": partition_id, "_before": rows_before, "_top_rank": top_rank}
        )
        last_value = min_value
        last_rank = top_rank if min_value == max_value else rows_before + max_local_rank
        rows_before += row_count

    # Small enough to broadcast: one row per shuffle partition.
    lookup = F.broadcast(
        create_local_df(
            df.sparkSession, offsets, "_range int, _before long, _top_rank long"
        )
    )
    global_rank = F.when(F.col("_rank") == 1, F.col("_top_rank")).otherwise(
        F.col("_before") + F.col("_rank")
    )
    return ranked.join(lookup, "_range").select(
        *df.columns, global_rank.alias(rank_col)
    )


def quantiles_per_group(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute named quantiles for each group with a non-null value in `column`, interpolated as in `exact_quantiles`.

    Rows are ranked globally by group and then by value, so a large group is distributed across many tasks.
    """
    values = df.dropna(subset=column).select(
        *by, column, F.monotonically_increasing_id().alias("_row")
    )
    with_sort_key = materialize(values).withColumn(
        "_order", F.struct(*by, column, "_row")
    )
    ranked = with_descending_rank(with_sort_key, "_order", "_row", "_place")
    group_stats = materialize(
        ranked.groupBy(*by).agg(
            F.max("_place").alias("_last"), F.count("*").alias("_size")
        )
    )

    def interpolate_quantile(prob: float) -> Column:
        weight = 1 - F.abs(
            F.col("_last") - F.col("_place") - (F.col("_size") - 1) * prob
        )
        return F.sum(F.when(weight > 0, weight * F.col(column)))

    with_stats = lookup_join(ranked, group_stats, by)
    return with_stats.groupBy(*by).agg(
        *(
            interpolate_quantile(prob).alias(name)
            for name, prob in probabilities.items()
        )
    )


def compute_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count each column's non-null values in equal-width bins from its minimum to its maximum.

    Bins are numbered from 1 and cover lo <= value < hi; the last also includes the maximum. Empty bins are kept,
    and a constant column uses the range value +/- 0.5. `df` should be materialized.
    """
    bounds = df.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in bins)
    ).first()
    edges = {
        name: np.linspace(
            *((low - 0.5, high + 0.5) if low == high else (low, high)), bins[name] + 1
        ).tolist()
        for name, (low, high) in bounds.asDict().items()
        if low is not None
    }
    rows = [
        {"measure": name, "bin": bin_number, "lo": lo, "hi": hi, "count": 0}
        for name, bin_edges in edges.items()
        for bin_number, (lo, hi) in enumerate(zip(bin_edges, bin_edges[1:]), start=1)
    ]
    all_bins = create_local_df(
        df.sparkSession,
        rows,
        "measure string, bin int, lo double, hi double, count long",
    )
    if not edges:
        return all_bins

    def assign_bin(name: str) -> Column:
        # Compare against the edges instead of dividing by the bin width to keep counts and edges consistent.
        bin_sql = " + ".join(f"int({name} >= {edge!r}D)" for edge in edges[name][:-1])
        return F.struct(
            F.lit(name).alias("measure"),
            F.expr(bin_sql).alias("bin"),
            F.lit(1).alias("count"),
        )

    binned = df.select(F.inline(F.array(*map(assign_bin, edges)))).filter(
        F.isnotnull("bin")
    )
    return (
        all_bins.unionByName(binned, allowMissingColumns=True)
        .groupBy("measure", "bin")
        .agg(
            F.max("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.sum("count").alias("count"),
        )
    )
