"""Tests for the storage layout, filtering and deduplication of the lines underlying the sales master."""

from datetime import datetime

import pyarrow.parquet as pq

from patronlens.sources.schemas import DIMENSIONS
from patronlens.streaming.corrections import CorrectedSalesMaster
from patronlens.streaming.stores import SnapshotTable
from tests.support import line, order_lines, session_settings, collect_tuples


def merge(spark, folder, history: list[dict], corrected_rows: list[dict]):
    corrections = [
        row | {"correction_id": n, "corrected_at": datetime(2025, 1, 1)}
        for n, row in enumerate(corrected_rows)
    ]
    job = CorrectedSalesMaster(spark, str(folder), order_lines(spark, history))
    return job.merge(order_lines(spark, corrections, "line_corrections"))


def test_stored_lines_are_sorted_by_dimensions_before_and_after_correction(
    spark, tmp_path
):
    history = [
        line(
            n,
            "A",
            "1/5/2023",
            "1",
            category=f"C{n % 2}",
            region=f"R{n % 3}",
            market_segment=f"S{n % 5}",
        )
        for n in range(90)
    ]
    merge(spark, tmp_path, history, [history[7] | {"region": "R0"}])
    for batch_id in (0, 1):
        (file,) = tmp_path.glob(f"master_lines/batch-{batch_id:08d}/month=*/*.parquet")
        stored_rows = [
            tuple(row.values())
            for row in pq.read_table(file, columns=[*DIMENSIONS, "row_id"]).to_pylist()
        ]
        assert len(stored_rows) == 90 and stored_rows == sorted(stored_rows)


def test_aggregation_lowers_then_restores_advisory_partition_size(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    sizes = []
    monkeypatch.setattr(
        SnapshotTable,
        "_committed",
        lambda table, folder: sizes.append(int(spark.conf.get(conf_key))),
    )
    with session_settings(spark, {conf_key: "9000000"}):
        merge(spark, tmp_path, [line(1, "A", "1/5/2023", "1")], [])
        assert sizes == [3_000_000] * 2 and spark.conf.get(conf_key) == "9000000"


def test_merge_deduplicates_and_replaces_by_row_id_across_groups(spark, tmp_path):
    # Synthetic data: reformatted duplicates, near-duplicates, null and duplicate IDs, and invalid rows.
    sale = line(1, "A", "1/5/2023", "1")
    null_id_row = line(None, "B", "1/6/2023", "10", order_id=None)
    duplicate_variants = [
        sale,
        sale | {"order_date": "2023-01-05", "sales": "1.00"},
        sale | {"city": "x"},
        null_id_row,
    ]
    invalid_rows = [
        sale | {name: None} for name in ("region", "customer_id", "order_date", "sales")
    ]
    same_id_rows = [
        line(2, "C", "1/7/2023", "100", region=region)
        for region in ("", "East", "West")
    ]
    master_df = merge(
        spark,
        tmp_path,
        [sale, null_id_row, *duplicate_variants, *invalid_rows, *same_id_rows],
        [same_id_rows[0] | {"sales": "5"}],
    )
    assert collect_tuples(
        master_df,
        "region",
        "total_sales",
        "total_orders",
        "total_customers",
        "previous_sales",
    ) == [("", 5.0, 1, 1, 100.0), ("West", 12.0, 1, 2, 112.0)]
