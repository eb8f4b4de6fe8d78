"""Ingestion jobs: clean order lines, quarantine dropped rows, and ingest uploaded files."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import bounded_tasks, run_concurrently, staged, write_table
from patronlens.operators.cleaning import (
    clean_lines_with_audit_counts,
    clean_transactions,
    find_dropped_lines,
    find_invalid_lines,
)
from patronlens.operators.customers import customer_measures
from patronlens.sources import uploads
from patronlens.sources.schemas import reporting_columns, with_missing_dimensions

log = logging.getLogger(__name__)

# Maps each dropped-row audit metric to the quarantine reasons it counts.
_DROPPED = {
    "dropped_sales": ("missing_sales", "unreadable_sales", "non_positive_sales"),
    "dropped_customer": ("missing_customer",),
    "dropped_date": ("missing_date", "unreadable_date"),
    "dropped_overlong": ("too_many_fields",),
}


class LoadResult(NamedTuple):
    """The clean lines with their `copies` counts, their `customer_measures`, and audit metrics for all input rows."""

    lines: DataFrame
    customers: DataFrame
    account: dict


@contextmanager
def loaded(raw: DataFrame) -> Iterator[LoadResult]:
    """Clean `raw` in one scan and log the loaded and dropped row counts.

    The lines can be read only within the context, where all actions run in `bounded_tasks`.
    """

    def count_raw_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    reason = F.col("_reason")
    audit_aggs = [
        count_raw_rows(F.lit(True)).alias("raw_rows"),
        F.count_if(reason.isNull()).alias("loaded_lines"),
        F.min("order_date").alias("start_date"),
        F.max("order_date").alias("end_date"),
        *(
            count_raw_rows(reason.isin(*reasons)).alias(name)
            for name, reasons in _DROPPED.items()
        ),
        (count_raw_rows(reason.isNull()) - F.count_if(reason.isNull())).alias(
            "dropped_repeat"
        ),
        count_raw_rows(F.col("_unreadable_day")).alias("unreadable_order_dates"),
    ]
    with bounded_tasks(raw) as num_partitions, staged(
        clean_lines_with_audit_counts(raw, reporting_columns(raw), num_partitions)
    ) as staged_df:
        lines = with_missing_dimensions(
            staged_df.filter(reason.isNull()).drop("_reason", "_unreadable_day")
        )
        customers, audit_metrics = run_concurrently(
            raw.sparkSession,
            lambda: customer_measures(lines),
            lambda: staged_df.agg(*audit_aggs).first().asDict(),
        )
        dropped_counts = {
            name.removeprefix("dropped_"): count
            for name, count in audit_metrics.items()
            if "dropped" in name
        }
        log.info(
            "Loaded %d lines of %d rows; dropped: %s.",
            audit_metrics["loaded_lines"],
            audit_metrics["raw_rows"],
            dropped_counts,
        )
        if audit_metrics["unreadable_order_dates"]:
            log.warning(
                "%(unreadable_order_dates)d rows were lost to an unreadable order date.",
                audit_metrics,
            )
        yield LoadResult(lines, customers, audit_metrics)


def load_transactions(
    raw: DataFrame,
    output_dir: str,
    keep_repeats: bool = False,
    strict_dates: bool = False,
) -> DataFrame:
    """Write the clean lines as the typed table `folder`/transactions, report its size and return it."""
    table = write_table(
        clean_transactions(raw, keep_repeats, strict_dates), output_dir, "transactions"
    )
    line_count, customer_count = table.agg(
        F.count("*"), F.count_distinct("customer_id")
    ).first()
    log.info(
        "Loaded %d lines of %d customers into %s.",
        line_count,
        customer_count,
        output_dir,
    )
    return table


def quarantine_lines(
    raw: DataFrame, output_dir: str, keep_repeats: bool = False
) -> DataFrame:
    """Write each dropped row with its reason to `output_dir`/quarantine, log the counts and return the table."""
    table = write_table(
        find_invalid_lines(raw) if keep_repeats else find_dropped_lines(raw),
        output_dir,
        "quarantine",
    )
    log.info("Quarantined in %s: %s.", output_dir, _format_reason_counts(table))
    return table


def ingest_uploads(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse uploaded `files` into `output_dir`/lines and return it; rejected records go to `output_dir`/quarantine."""
    records = uploads.parse_upload_records(files)
    lines, rejection_summary = run_concurrently(
        files.sparkSession,
        lambda: write_table(uploads.extract_order_lines(records), output_dir, "lines"),
        lambda: _format_reason_counts(
            write_table(uploads.get_rejected_records(records), output_dir, "quarantine")
        ),
    )
    log.info(
        "Ingested the uploads into %s; rejected: %s.", output_dir, rejection_summary
    )
    return lines


def _format_reason_counts(quarantine_df: DataFrame) -> str:
    counts = sorted(quarantine_df.groupBy("reason").count().collect())
    return ", ".join(f"{count} {reason}" for reason, count in counts) or "nothing"
