"""Tests for per-shop metrics and models."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from patronlens.operators.shops import shop_rfm
from patronlens.plans.refresh import refresh
from patronlens.queries import shops, shops_sql
from patronlens.sources.model_store import ModelStore
from patronlens.sources.schemas import SCHEMAS
from patronlens.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    write_data_folder,
    make_df,
    run_sql,
    to_pandas,
    collect_tuples,
)


def test_recency_counts_24_hour_periods_and_ignores_dst(spark):
    # In the session time zone, the DST transition skips 02:30 on this day.
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 11, 3, 30),
        datetime(2023, 3, 11, 2, 30),
    ]
    rows = [
        (1, customer_id, None, order_ts, Decimal(1))
        for customer_id, order_ts in enumerate(timestamps)
    ]
    rfm_df = shop_rfm(
        make_df(
            spark,
            SCHEMAS["shop_transactions"],
            [*rows, (2, 0, 7, timestamps[2], Decimal(2))],
        )
    )
    assert collect_tuples(rfm_df) == [
        (1, 0, 1, 0, 1.0),
        (1, 1, 1, 0, 1.0),
        (1, 2, 2, 0, 1.0),
        (2, 0, 1, 1, 2.0),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segments_each_shop_with_enough_customers(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    rfm = run_sql(data_dir, shops_sql.SHOP_RFM).to_pandas().sort_values("customer_id")
    segmented = rfm.merge(
        to_pandas(shops.shop_segments(spark, data_dir, str(tmp_path))), validate="1:1"
    )
    models = to_pandas(spark.read.parquet(str(tmp_path / "segment_models"))).set_index(
        "shop_id"
    )
    assert len(segmented) == len(rfm)
    for shop_id, customers in segmented.groupby("shop_id"):
        if len(customers) < 20:
            assert (
                customers[["k", "cluster", "rfm_segment"]].isna().all(axis=None)
                and shop_id not in models.index
            )
        else:
            brute_force.assert_good_segmentation(customers)
            assert (
                set(customers.k)
                == {customers.cluster.nunique(), len(models.centroids[shop_id])}
                == {models.k[shop_id]}
            )


def test_shop_customer_master_matches_single_shop_refresh(
    spark, odd_dir, tmp_path, no_broadcast
):
    master_df = shops.shop_customer_master(spark, odd_dir)
    shop_df = read_table(spark, odd_dir, "shop_transactions").where("shop_id = 1")
    store = ModelStore(spark, str(tmp_path))
    standalone = refresh(
        shop_df.withColumnRenamed("order_ts", "order_date"), store, str(tmp_path)
    )
    assert_same_rows(
        master_df.where("shop_id = 1").drop("shop_id"),
        standalone.tables["customer_master"],
        1e-6,
    )
    assert set(
        collect_tuples(master_df.where("shop_id = 3"), "cluster", "ltv_12m")
    ) == {(None, None)}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_fits_ltv_models_for_each_shop_with_enough_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    summary = run_sql(data_dir, shops_sql.SHOP_PURCHASE_SUMMARY).to_pandas()
    eligible_shops = {
        shop_id: rows.query("x > 0")
        for shop_id, rows in summary.groupby("shop_id")
        if len(rows) >= 20
    }
    models_by_shop = {
        row.shop_id: row for row in shops.shop_ltv_models(spark, data_dir).collect()
    }
    assert models_by_shop.keys() == eligible_shops.keys()
    for shop_id, repeat_customers in eligible_shops.items():
        expected = dict.fromkeys(models_by_shop[shop_id].asDict())
        expected |= {
            "shop_id": shop_id,
            "repeat_customers": len(repeat_customers),
            "status": "no_repeat_customers",
        }
        histories = repeat_customers[["x", "t_x", "age", "m"]].values.tolist()
        if histories:
            purchase_params, expected["bgnbd_objective"] = (
                brute_force.minimise_multistart("bgnbd", repeat_customers)
            )
            annual_purchases = [
                brute_force.expected_purchases(purchase_params, *row[:3], 365)
                for row in histories
            ]
            expected |= {
                "status": "gate_failed",
                "avg_purchases_365d": np.mean(annual_purchases),
            }
        if histories and abs(repeat_customers.x.corr(repeat_customers.m)) < 0.3:
            spend_params, expected["gamma_gamma_objective"] = (
                brute_force.minimise_multistart("gamma_gamma", repeat_customers)
            )
            lifetime_values = [
                brute_force.lifetime_value(purchase_params, spend_params, *row)
                for row in histories
            ]
            expected |= {"status": "fitted", "avg_ltv": np.mean(lifetime_values)}
        actual = models_by_shop[shop_id].asDict()
        assert actual.pop("status") == expected.pop("status")
        assert actual == {
            name: value and pytest.approx(value, rel=1e-5)
            for name, value in expected.items()
        }


def test_shop_queries_return_no_rows_for_empty_input(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, shop_transactions=[])
    for query in (
        shops.shop_rfm,
        shops.shop_health_checks,
        shops.shop_segments,
        shops.shop_ltv_models,
    ):
        assert query(spark, data_dir).isEmpty()
