"""Test the full refresh, each of its three stages in isolation, and the study job."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from patronlens import cli
from patronlens.errors import MissingModelError, TooFewCustomersError
from patronlens.models import Models
from patronlens.operators.customers import RFM_COLUMNS, customer_measures
from patronlens.operators.forecasts import FORECAST_COLUMNS
from patronlens.plans import export
from patronlens.plans.refresh import read_refresh_log
from patronlens.plans.study import run_study
from patronlens.plans.train import STAGES, train_stage
from patronlens.queries import jobs, jobs_sql, loading_sql, segments, segments_sql
from patronlens.queries.inputs import lines, read_raw_lines
from patronlens.sources.model_store import ModelStore
from patronlens.sources.tables import read_order_lines
from tests import brute_force
from tests.odd_tables import SAVED_MODELS
from tests.support import (
    assert_same_rows,
    write_data_folder,
    line,
    read_rows,
    run_sql,
    to_pandas,
    collect_tuples,
)


def read_csv(csv_dir: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part_file) for part_file in sorted(csv_dir.glob("*.csv"))
    )


def read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "model_report.json").read_text())


@pytest.fixture(scope="module")
def refreshed(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refresh")
    return output_dir, jobs.full_refresh(spark, sample_dir, str(output_dir))


def test_refresh_outputs_reconcile_with_source_and_each_other(sample_dir, refreshed):
    output_dir, master = refreshed
    assert_same_rows(
        master.select("customer_id", *RFM_COLUMNS),
        run_sql(sample_dir, segments_sql.CUSTOMER_RFM),
    )
    customers = to_pandas(master).sort_values("customer_id")
    report = read_report(output_dir)
    brute_force.assert_good_segmentation(customers)

    kpis = read_csv(output_dir / "kpi_summary")
    assert (
        kpis.to_dict("list")
        == run_sql(sample_dir, jobs_sql.EXPORT_KPI_SUMMARY).to_pydict()
    )
    assert kpis.value[:2].tolist() == pytest.approx(
        [customers.monetary.sum(), len(customers)], abs=0.0051
    )
    assert report["rfm"] == {"optimal_k": customers.cluster.nunique()}
    ltv = customers.ltv_12m
    expected = [ltv.count(), ltv.mean(), ltv.median(), ltv.quantile(0.9)]
    assert list(report["ltv"].values()) == pytest.approx(expected, abs=0.0051)


def test_refresh_report_counts_duplicate_rows(sample_dir, refreshed):
    (expected,) = run_sql(sample_dir, jobs_sql.EVALUATE_MODELS).to_pylist()
    metrics = read_report(refreshed[0])["eda"]
    assert metrics.pop("date_range") == {
        "start": str(expected["start_date"]),
        "end": str(expected["end_date"]),
    }
    assert metrics == {name: expected[name] for name in metrics}


def test_retention_csv_is_sorted_wide_matrix_with_empty_cells(refreshed):
    (part_file,) = (refreshed[0] / "cohort_retention").glob("*.csv")
    header, *rows = (row.split(",") for row in part_file.read_text().splitlines())
    assert header[0] == "cohort_month" and header[1:] == sorted(header[1:], key=int)
    assert (
        rows == sorted(rows)
        and {row[1] for row in rows} == {"100.0"}
        and rows[-1][-1] == ""
    )


def test_reloaded_models_score_identically_to_fitted_models(
    spark, sample_dir, refreshed, tmp_path
):
    output_dir, master = refreshed
    tables = export.export_outputs(
        read_raw_lines(spark, sample_dir),
        ModelStore(spark, f"{output_dir}/models"),
        str(tmp_path),
    )
    assert_same_rows(tables["customer_master"], master, tolerance=0)


def test_standalone_training_matches_refresh_models(spark, sample_dir, refreshed):
    trained = {
        tuple(key): value
        for *key, value in collect_tuples(jobs.train_models(spark, sample_dir))
    }
    store = ModelStore(spark, f"{refreshed[0]}/models")
    expected = {
        (row["model"], row["param"], row["idx"]): row["value"]
        for row in store.load().to_rows()
    }
    metadata = store.runs().drop("run_id", "trained_at").first().asDict()
    assert trained == pytest.approx(
        expected | {("metadata", name, 0): value for name, value in metadata.items()}
    )


def test_export_overwrites_larger_and_partially_written_outputs(
    spark, sample_dir, odd_dir, tmp_path
):
    jobs.export_outputs(spark, sample_dir, str(tmp_path))
    (tmp_path / "sales_master/part-99999.csv").write_text(
        "left,behind\nby a,stopped run\n"
    )
    assert_same_rows(
        jobs.export_outputs(spark, odd_dir, str(tmp_path)),
        run_sql(odd_dir, jobs_sql.EXPORT_OUTPUTS),
    )


def test_report_includes_failed_checks_and_nulls(spark, odd_dir, tmp_path):
    jobs.evaluate_models(spark, odd_dir, str(tmp_path))
    report = read_report(tmp_path)
    assert report["trained_at"] == "2024-10-01T00:00:00" < report["generated_at"]
    assert (
        report["ltv"]["avg_ltv_12m"] is None
        and report["model_artifacts"]["bgnbd"]["exists"] is False
    )
    assert (
        report["sanity_checks"]["bgnbd_exists"] is False
        and report["all_checks_passed"] is False
    )


def test_evaluation_and_export_raise_without_trained_models(spark, odd_dir, tmp_path):
    data_dir = write_data_folder(
        tmp_path, order_lines=read_rows(odd_dir, "order_lines")
    )
    with pytest.raises(MissingModelError, match="no training metadata"):
        jobs.evaluate_models(spark, data_dir)
    with pytest.raises(MissingModelError, match="scaler and kmeans"):
        jobs.export_outputs(spark, data_dir)
    with pytest.raises(MissingModelError, match="scaler and kmeans"):
        jobs.retrain_by_stage(spark, data_dir)
    assert jobs.customer_master_backfill(spark, data_dir).isEmpty()


def test_model_store_round_trips_whole_runs(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    assert store.load() == Models()
    assert (
        store.save(SAVED_MODELS) == 1
        and store.load() == SAVED_MODELS
        and store.load_previous() is None
    )
    partial_models = Models(bgnbd=SAVED_MODELS.bgnbd)
    assert [store.save(partial_models), store.save(partial_models)] == [2, 3]
    assert (store.load(), store.load_previous()) == (partial_models, SAVED_MODELS)


def test_save_stage_assigns_run_id_unique_across_tables_and_keeps_other_models(
    spark, odd_dir, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.save(SAVED_MODELS)
    ModelStore(spark, odd_dir).runs().write.parquet(f"{tmp_path}/training_runs.parquet")
    run_id = store.save_stage(
        Models(bgnbd=SAVED_MODELS.bgnbd), ["bgnbd", "gamma_gamma"]
    )
    assert (
        run_id == max(run["run_id"] for run in read_rows(odd_dir, "training_runs")) + 1
    )
    segments.rfm_scaled_features(spark, odd_dir, str(tmp_path))
    assert (
        store.load() == replace(SAVED_MODELS, gamma_gamma=None)
        and store.load_scaler() != SAVED_MODELS.scaler
    )
    with pytest.raises(ValueError, match="together"):
        store.save_stage(SAVED_MODELS, ["scaler"])


def test_training_stages_in_either_order_match_refresh_customer_master(
    spark, sample_dir, refreshed, tmp_path
):
    staged = jobs.retrain_by_stage(spark, sample_dir)
    master = refreshed[1]
    first_df, second_df = (
        staged.where(f"stage = '{stage}'").drop("stage") for stage in STAGES
    )
    segment_cols = ["customer_id", "cluster", "rfm_segment"]
    forecast_cols = ["customer_id", *FORECAST_COLUMNS]
    assert_same_rows(
        first_df.select(segment_cols),
        run_sql(sample_dir, jobs_sql.EXPORT_CUSTOMER_MASTER).select(segment_cols),
    )
    assert_same_rows(first_df.select(forecast_cols), master.select(forecast_cols))
    assert_same_rows(second_df, master.select(second_df.columns))

    store = ModelStore(spark, str(tmp_path))
    customers = customer_measures(lines(spark, sample_dir))
    for stage in reversed(STAGES):
        train_stage(stage, customers, store)
    assert_same_rows(
        export.write_customer_master(customers, store.load(), str(tmp_path)), master
    )


def test_refresh_log_reconciles_row_counts_and_records_failed_runs(
    spark, odd_dir, tmp_path, caplog
):
    with pytest.raises(TooFewCustomersError):
        jobs.full_refresh(
            spark,
            write_data_folder(tmp_path, order_lines=[line(1, "A", "1/5/2023", "5")]),
            str(tmp_path),
        )
    with caplog.at_level(logging.INFO, "patronlens"):
        entry = jobs.refresh_run_log(spark, odd_dir, str(tmp_path)).first().asDict()
    assert (
        caplog.text.index("Loaded")
        < caplog.text.index("unreadable order date")
        < caplog.text.index("Chose")
    )

    reasons = run_sql(odd_dir, loading_sql.QUARANTINE_BAD_LINES)["reason"].to_pylist()
    invalid_dates = run_sql(odd_dir, loading_sql.UNREADABLE_DATES).to_pandas()
    report = read_report(tmp_path)
    (overview,) = run_sql(odd_dir, loading_sql.DATASET_OVERVIEW).to_pylist()
    assert list(entry.values()) == [
        *(
            overview[name]
            for name in (
                "raw_rows",
                "clean_lines",
                "customers",
                "first_date",
                "last_date",
            )
        ),
        *(
            sum(reason.endswith(suffix) for reason in reasons)
            for suffix in ("sales", "customer", "date", "repeat")
        ),
        invalid_dates.query("column_name == 'order_date'").row_count.sum(),
        report["ltv"]["customers_modelled"],
        report["ltv"]["avg_ltv_12m"],
        report["all_checks_passed"],
    ]
    failed_run, successful_run = (
        read_refresh_log(spark, str(tmp_path)).orderBy("started_at").collect()
    )
    assert (
        "at least 20 customers" in failed_run.error
        and failed_run.loaded_lines == 1
        and successful_run.error is None
    )


def test_backfill_matches_point_in_time_export_for_each_run(spark, tiny_dir, tmp_path):
    history = jobs.customer_master_backfill(spark, tiny_dir)
    rows = read_rows(tiny_dir, "order_lines")
    params = read_rows(tiny_dir, "model_params")
    for run in read_rows(tiny_dir, "training_runs"):
        run_params, run_date = [
            row for row in params if row["run_id"] == run["run_id"]
        ], run["trained_at"].date()
        actual = history.where(
            f"run_id = {run['run_id']} AND run_date = '{run_date}'"
        ).drop("run_id", "run_date")
        if {"scaler", "kmeans"} <= {row["model"] for row in run_params}:
            prior_rows = [
                row
                for row in rows
                if (brute_force.parse_date(row["order_date"] or "") or run_date)
                < run_date
            ]
            data_dir = write_data_folder(
                tmp_path / str(run["run_id"]),
                order_lines=prior_rows,
                model_params=run_params,
            )
            assert_same_rows(actual, run_sql(data_dir, jobs_sql.EXPORT_CUSTOMER_MASTER))
        else:
            assert actual.isEmpty()


def test_study_falls_back_to_file_order_without_row_id(spark, tmp_path):
    regions = ("", "West", "East", "West")
    rows = [
        f"C{n},{1 + len(region)}/{1 + n}/2023,O{n},{5 + n * n},{region}"
        for region in regions
        for n in range(25)
    ]
    (tmp_path / "orders.csv").write_text(
        "\n".join(["Customer ID,Order Date,Order ID,Sales,Region", *rows])
    )
    tables = run_study(read_order_lines(spark, f"{tmp_path}/orders.csv"), str(tmp_path))
    assert (
        collect_tuples(tables["customers"], "market_segment", "region")
        == [(None, "West")] * 25
    )
    assert tables["overview"].first().clean_lines == 75


def test_study_tables_reconcile_with_customer_table(spark, tiny_dir, tmp_path):
    result = jobs.customer_analysis_report(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        result.select(result.columns[:6]),
        run_sql(tiny_dir, segments_sql.RFM_WITH_ATTRIBUTES),
    )
    customers = to_pandas(result).sort_values("customer_id")
    brute_force.assert_good_segmentation(customers, range(2, 9), decimals=2)

    tables = {table_dir.name: read_csv(table_dir) for table_dir in tmp_path.iterdir()}
    assert len(tables) == 21 and all(len(table) for table in tables.values())
    assert (
        tables["cluster_sweep"].query("is_best").k.item() == customers.cluster.nunique()
    )
    for name in ("segment_summary", "ltv_by_segment", "cluster_profiles"):
        assert tables[name].groupby("rfm_segment").customers.sum().to_dict() == (
            customers.rfm_segment.value_counts().to_dict()
        )
    for name in ("overview", "sales_by_month", "yearly_sales", "monthly_sales_trend"):
        assert tables[name].total_sales.sum() == pytest.approx(customers.monetary.sum())
    assert tables["forecast_summary"].median_ltv.item() == pytest.approx(
        customers.ltv_12m.median()
    )
    assert (
        tables["forecast_histograms"].customers.sum() == 2 * customers.ltv_12m.count()
    )
    assert len(tables["coefficients"]) == 7


def test_cli_runs_stages_on_four_column_csv(spark, tmp_path):
    # There are no repeat customers, so training produces segments but no lifetime-value models.
    rows = [f"C{n},1/{1 + n % 28}/2023,O{n},{5 + n * n}" for n in range(30)]
    (tmp_path / "orders.csv").write_text(
        "\n".join(["Customer ID,Order Date,Order ID,Sales", *rows])
    )
    common_args = [
        "--input",
        f"{tmp_path}/orders.csv",
        "--models",
        f"{tmp_path}/models",
    ]
    output_args = ["--output", str(tmp_path)]
    assert cli.main(["export", *common_args, *output_args]) == 1
    assert cli.main(["train", *common_args, "--strict-dates"]) == 0
    assert cli.main(["evaluate", *common_args, *output_args]) == 0
    assert read_report(tmp_path)["all_checks_passed"] is False
    assert cli.main(["export", *common_args, *output_args]) == 0
    assert cli.main(["refresh", *common_args, *output_args]) == 0
    master = read_csv(tmp_path / "customer_master")
    assert len(master) == 30 and not set(FORECAST_COLUMNS) & set(master)
    assert (
        read_report(tmp_path)["run_id"] == 2
        and read_csv(tmp_path / "sales_master").empty
    )
    assert (
        cli.main(["train", *common_args, "--stage", "ltv"])
        == cli.main(["export", *common_args, *output_args])
        == 0
    )
    assert cli.main(["backfill", *common_args, *output_args]) == 0
    assert (
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/customer_master_history"), "run_id"
        )
        == [(1,)] * 30 + [(2,)] * 30
    )


def test_cli_returns_nonzero_exit_code_on_error(spark, tiny_dir, tmp_path):
    assert (
        cli.main(
            [
                "refresh",
                "--input",
                f"{tmp_path}/nothing",
                "--models",
                "m",
                "--output",
                "o",
            ]
        )
        == 1
    )
    assert cli.main(["query", "no_such_query", "--data", tiny_dir]) == 1
    assert (
        cli.main(
            ["query", "null_counts", "--data", tiny_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/null_counts").count() == 20
