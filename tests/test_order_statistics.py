"""Test distributed quantiles, ranks and histograms against NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from patronlens.operators import order_statistics
from tests.support import session_settings, to_pandas

QUANTILES = [0, 0.25, 0.5, 0.9, 0.99, 1]


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng, size = np.random.default_rng(5), 60_001
    return pd.DataFrame(
        {
            "key": np.arange(size),
            "skewed": rng.lognormal(3, 2.5, size),
            "tied": np.where(
                rng.random(size) < 0.4, 0, rng.integers(-3, 200, size)
            ).astype(float),
            "constant": 7.0,
            "sparse": np.where(np.arange(size) < 3, np.arange(size), np.nan),
            "absent": np.nan,
        }
    )


@pytest.fixture(scope="module")
def table(spark, values):
    return spark.createDataFrame(pa.Table.from_pandas(values)).checkpoint()


@pytest.mark.parametrize("most_listed", [order_statistics.MOST_LISTED_VALUES, 1])
def test_quantiles_are_exact_even_with_range_narrowing(
    table, values, monkeypatch, most_listed
):
    monkeypatch.setattr(order_statistics, "MOST_LISTED_VALUES", most_listed)
    actual = order_statistics.exact_quantiles(table, table.columns[1:], QUANTILES)
    assert actual.pop("absent") == [None] * len(QUANTILES)
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            values[name].quantile(QUANTILES).tolist(), rel=1e-12
        )


@pytest.mark.parametrize("column", ["skewed", "tied", "constant"])
def test_ranks_match_pandas_when_ties_span_partitions(spark, table, values, column):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = to_pandas(
            order_statistics.with_descending_rank(table, column, "key", "place")
        )
    expected = values[column].rank(method="min", ascending=False)
    assert ranked.sort_values("key").place.tolist() == expected.tolist()


def test_histograms_match_numpy(table, values):
    bins = {"skewed": 50, "tied": 101, "constant": 30, "sparse": 2, "absent": 5}
    actual = to_pandas(order_statistics.compute_histograms(table, bins)).sort_values(
        "bin"
    )
    assert set(actual.measure) == set(bins) - {"absent"}
    for name, rows in actual.groupby("measure"):
        counts, edges = np.histogram(values[name].dropna(), bins[name])
        assert rows["count"].tolist() == counts.tolist()
        assert [*rows.lo, rows.hi.iloc[-1]] == edges.tolist()
