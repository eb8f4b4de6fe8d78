"""Tests that study and refresh jobs process each uploaded file independently. The small files here are synthetic."""

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from patronlens import cli
from patronlens.operators.order_statistics import quantiles_per_group
from patronlens.plans.refresh import refresh
from patronlens.plans.study import run_study
from patronlens.queries import incremental, jobs
from patronlens.sources.model_store import ModelStore
from patronlens.sources.tables import read_order_lines
from patronlens.streaming.uploads import SourceRetrainingJob, UploadRefreshJob
from tests.support import (
    HEADER,
    assert_same_rows,
    write_data_folder,
    make_df,
    read_rows,
    to_pandas,
    collect_tuples,
    make_upload,
)
from tests.test_csv_files import clean_with_python, read_with_python
from tests.test_jobs import read_csv
from tests.test_streaming import stopping_at


def alone(spark, upload: dict, folder: Path):
    """Read an upload as a standalone CSV export, renaming Row ID so it is treated as a regular column."""
    (folder / "alone.csv").write_bytes(upload["content"].replace(b"Row ID", b"Line", 1))
    return read_order_lines(spark, f"{folder}/alone.csv")


def write_upload_file(path: Path, num_customers: int, time: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        HEADER
        + "".join(
            f"\nC{n},1/{1 + n}/2023,O{n},{5 + n * n}" for n in range(num_customers)
        ).encode()
    )
    os.utime(path, (time, time))


def test_quantiles_per_group_are_exact_with_ties_and_nulls(spark):
    values = {
        1: np.random.default_rng(0).integers(50, size=999).tolist(),
        2: [4],
        3: [1, 2],
    }
    df = make_df(
        spark,
        "shop int, value double",
        [(n, v) for n in values for v in (*values[n], None)] + [(4, None)],
    )
    actual = collect_tuples(
        quantiles_per_group(df, ["shop"], "value", {"median": 0.5, "top": 0.9})
    )
    assert actual == [
        pytest.approx((shop, *np.quantile(shop_values, [0.5, 0.9])))
        for shop, shop_values in values.items()
    ]


def test_study_processes_each_valid_file_independently(spark, sample_dir, tmp_path):
    result_df = jobs.study_uploaded_files(spark, sample_dir, f"{tmp_path}/all")
    customers = to_pandas(result_df)
    uploads = read_rows(sample_dir, "upload_files")
    expected_regions = {}
    for upload in uploads:
        for row in clean_with_python(upload["content"]):
            key = upload["file_id"], row["Customer ID"]
            expected_regions[key] = (
                expected_regions.get(key) or row.get("Region") or None
            )
    assert (
        customers.set_index(["file_id", "customer_id"]).region.to_dict()
        == expected_regions
    )
    for _, file_customers in customers.groupby("file_id"):
        distinct_rfm_count = len(
            file_customers[
                ["recency_days", "order_count", "monetary"]
            ].drop_duplicates()
        )
        assert set(file_customers.rfm_segment.notna()) == {distinct_rfm_count >= 9}

    largest = next(
        upload for upload in uploads if upload["file_id"] == customers.file_id.mode()[0]
    )
    tables = run_study(alone(spark, largest, tmp_path), f"{tmp_path}/one")
    assert_same_rows(
        result_df.where(f"file_id = {largest['file_id']}").drop("file_id"),
        tables["customers"],
        1e-6,
    )
    for name in (
        "sales_by_month",
        "yearly_sales",
        "seasonality",
        "retention_curve",
        "segment_summary",
        "forecast_summary",
        "ltv_by_segment",
        "cohort_first_year",
        "coefficients",
    ):
        expected, actual = read_csv(tmp_path / "one" / name), read_csv(
            tmp_path / "all" / name
        )
        actual = actual[actual.file_id == largest["file_id"]][expected.columns]
        sorted_dfs = (
            df.sort_values(list(expected.columns[:2]), ignore_index=True)
            for df in (expected, actual)
        )
        pd.testing.assert_frame_equal(*sorted_dfs, check_dtype=False)


def test_each_source_is_refreshed_from_its_current_file_only(
    spark, sample_dir, tmp_path
):
    sources = incremental.retrain_on_replaced_csv(
        spark, sample_dir, f"{tmp_path}/all"
    ).collect()
    uploads = {
        upload["file_id"]: upload for upload in read_rows(sample_dir, "upload_files")
    }
    current_files = collect_tuples(
        incremental.refresh_on_upload(spark, sample_dir), "source_id", "file_id"
    )
    assert sorted(source[:2] for source in sources) == current_files
    for source in sources:
        content = uploads[source.file_id]["content"]
        clean_rows, raw_rows = clean_with_python(content), read_with_python(content)[1]
        assert source[2:5] == (
            len(clean_rows),
            len(raw_rows) - len(clean_rows),
            len({row["Customer ID"] for row in clean_rows}),
        )
        assert (
            (source.status == "trained")
            == (source.customers >= 20)
            == (source.best_k is not None)
        )

    largest = max(sources, key=lambda source: source.customers)
    standalone = refresh(
        alone(spark, uploads[largest.file_id], tmp_path),
        ModelStore(spark, str(tmp_path)),
        str(tmp_path),
    )
    assert {
        name: largest[name] for name in standalone.run.metadata
    } == standalone.run.metadata
    output_dir = tmp_path / "all/outputs/run-00000001"
    partition = f"source_id={largest.source_id}"
    report_paths = (
        *(output_dir / "model_report" / partition).glob("*.json"),
        tmp_path / "model_report.json",
    )
    actual, expected = (
        json.loads(path.read_text()) | {"generated_at": 0, "trained_at": 0}
        for path in report_paths
    )
    assert (
        actual == expected
        and len(read_csv(output_dir / "customer_master" / partition))
        == largest.customers
    )


@pytest.mark.parametrize(
    "files",
    [[], [make_upload(1, b""), make_upload(2, HEADER), make_upload(3, b"Sales\n5")]],
)
def test_returns_no_rows_without_valid_files(spark, tmp_path, files):
    data_dir = write_data_folder(tmp_path, upload_files=files)
    assert jobs.study_uploaded_files(spark, data_dir).isEmpty()
    assert incremental.retrain_on_replaced_csv(spark, data_dir).isEmpty()


def test_cli_profiles_directory_of_csv_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(
        HEADER + b",Till\nA,1/5/2023,O1,5,\nA,1/5/2023,O1,5\nA,1/6/2023,,5,x"
    )
    assert (
        cli.main(
            ["study-files", "--input", f"{tmp_path}/in", "--output", str(tmp_path)]
        )
        == 0
    )
    null_counts = read_csv(tmp_path / "null_counts").set_index("column_name").null_count
    assert (
        null_counts[null_counts > 0].to_dict() == {"Order ID": 1, "Till": 2}
        and len(null_counts) == 5
    )
    assert read_csv(tmp_path / "duplicate_count").iloc[0, 1:].tolist() == [5, 3, 2, 1]


def test_new_or_replaced_files_in_watched_directory_are_ingested_exactly_once(
    spark, tmp_path, monkeypatch
):
    job = UploadRefreshJob(spark, f"{tmp_path}/state")
    input_dir = tmp_path / "in"

    def refresh_customer_counts() -> list[tuple]:
        return collect_tuples(job.catch_up_folder(str(input_dir)), "unique_customers")

    write_upload_file(input_dir / "north/orders.csv", 2, time=1000)
    assert refresh_customer_counts() == refresh_customer_counts() == [
        (2,)
    ] and job.table.batches() == [1]
    write_upload_file(input_dir / "north/orders.csv", 3, time=2000)
    write_upload_file(input_dir / "south/old orders.csv", 7, time=500)
    (input_dir / "south/blank.csv").touch()
    with stopping_at(monkeypatch, "source_figures/batch-00000002"):
        refresh_customer_counts()
    assert refresh_customer_counts() == refresh_customer_counts() == [
        (3,),
        (7,),
    ] and job.table.batches() == [1, 2]
    assert collect_tuples(job.quarantine.rows(), "status") == [("empty",)]

    write_upload_file(input_dir / "west/orders.csv", 1, time=3000)
    query = job.watch_folder(str(input_dir), "1 hour")
    while not query.awaitTermination(1) and not query.lastProgress:
        pass
    query.stop()
    assert job.result().count() == 3


def test_training_results_are_cleared_when_source_drops_below_min_customers(
    spark, tmp_path
):
    path_args = [
        "--input",
        f"{tmp_path}/in",
        "--state",
        f"{tmp_path}/state",
        "--output",
        f"{tmp_path}/out",
    ]
    job = SourceRetrainingJob(spark, f"{tmp_path}/state", f"{tmp_path}/out")
    results = []
    for mtime, num_customers in enumerate((25, 19), start=1):
        write_upload_file(tmp_path / "in/north/orders.csv", num_customers, mtime)
        assert (
            cli.main(["stream", "retrain-sources", "--format", "csv", *path_args]) == 0
        )
        results += collect_tuples(
            job.result(),
            "status",
            "best_k",
            "customers_ltv",
            "all_checks_passed",
            "outputs",
        )
    assert results == [
        ("trained", 2, 0, False, f"{tmp_path}/out/run-00000001"),
        ("too_few_customers", None, None, None, None),
    ]
    assert not list(tmp_path.glob("out/*/sales_master/source_id=*"))
