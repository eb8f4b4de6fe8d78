"""Monthly refresh: train, evaluate and export from a single scan of the raw order lines."""

import json
import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import run_concurrently, materialize
from patronlens.fitting.kmeans import SEED
from patronlens.operators import cohorts, sales
from patronlens.plans import export
from patronlens.plans.evaluate import write_report
from patronlens.plans.load import loaded
from patronlens.plans.train import TrainingRun, train
from patronlens.sources.folders import HadoopFolder
from patronlens.sources.model_store import ModelStore

LOG_FOLDER = "refresh_log"
_LOG_SCHEMA = (
    "started_at timestamp_ntz, seconds double, error string, run_id long, raw_rows long, loaded_lines long, "
    "customers long, start_date date, end_date date, dropped_sales long, dropped_customer long, dropped_date long, "
    "dropped_overlong long, dropped_repeat long, unreadable_order_dates long, customers_modelled long, "
    "avg_ltv_12m double, all_checks_passed boolean"
)


class RefreshResult(NamedTuple):
    """The saved run, the one-row report, the CSV tables by name, and the KPIs of the clean lines."""

    run: TrainingRun
    report: DataFrame
    tables: dict[str, DataFrame]
    figures: DataFrame


def refresh(
    raw_df: DataFrame, store: ModelStore, output_dir: str, seed: int = SEED
) -> RefreshResult:
    """Retrain and save all models on `raw_df`, overwrite the report and the four CSV tables, and append a log entry.

    Tables that need no model are computed during training, but nothing is published unless training succeeds.
    Failed validation checks are recorded in the report and do not fail the job. Any error is logged and re-raised,
    and a rerun overwrites any partial output from the failed run.
    """
    started_at = datetime.now(UTC)
    log_entry = {"started_at": started_at.replace(tzinfo=None)}
    try:
        return _refresh(raw_df, store, output_dir, seed, log_entry)
    except Exception as error:
        log_entry["error"] = f"{type(error).__name__}: {error}"
        raise
    finally:
        log_entry["seconds"] = (datetime.now(UTC) - started_at).total_seconds()
        log_json = json.dumps(log_entry, default=lambda dt: dt.isoformat())
        HadoopFolder(store.spark, f"{output_dir}/{LOG_FOLDER}").write_text(
            f"{started_at:%F}-{uuid.uuid4().hex}.json", log_json
        )


def read_refresh_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row of load and training metrics per refresh; failed runs have partial metrics and an `error`."""
    return spark.read.schema(_LOG_SCHEMA).json(f"{output_dir}/{LOG_FOLDER}")


def _refresh(
    raw_df: DataFrame, store: ModelStore, output_dir: str, seed: int, log_entry: dict
) -> RefreshResult:
    """Run the refresh, updating `log_entry` in place as metrics become available."""
    with loaded(raw_df) as (lines, customers, audit_metrics):
        log_entry |= audit_metrics
        run, stats, sales_master, cohort_counts, log_entry["customers"] = (
            run_concurrently(
                store.spark,
                lambda: train(customers, store, seed),
                lambda: materialize(sales.compute_clean_and_delivered_kpis(lines)),
                lambda: materialize(sales.sales_master(lines)),
                lambda: materialize(cohorts.cohort_counts(lines)),
                customers.count,
            )
        )
    report, *tables = run_concurrently(
        store.spark,
        lambda: write_report(
            stats.select("delivered.*"), *run.tables(store.spark), output_dir
        ),
        lambda: export.write_customer_master(customers, run.models, output_dir),
        lambda: export.write_sales_master(sales_master, output_dir),
        lambda: export.write_kpi_summary(
            sales.unpivot_kpis(stats.select("clean.*")), output_dir
        ),
        lambda: export.write_cohort_retention(cohort_counts, output_dir),
    )
    log_entry |= (
        report.select(
            "run_id", "customers_modelled", "avg_ltv_12m", "all_checks_passed"
        )
        .first()
        .asDict()
    )
    return RefreshResult(
        run, report, dict(zip(export.OUTPUT_TABLES, tables)), stats.select("clean.*")
    )
