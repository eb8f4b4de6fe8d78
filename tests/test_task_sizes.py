"""Tests that task count scales with the number of order lines while task size stays bounded."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from patronlens import execution
from patronlens.plans import load
from patronlens.queries import incremental_sql, jobs, jobs_sql, sales, sales_sql
from patronlens.sources.tables import read_table
from patronlens.streaming.corrections import CorrectedHistory
from tests.support import (
    assert_same_rows,
    write_data_folder,
    line,
    read_rows,
    run_sql,
    session_settings,
)

TASKS = 20


@pytest.fixture
def small_tasks(spark, tiny_dir):
    """Lower `rowsPerTask` so the sample needs `TASKS` tasks, in a session with only two shuffle partitions."""
    settings = {
        "spark.patronlens.rowsPerTask": str(
            len(read_rows(tiny_dir, "order_lines")) // TASKS
        ),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def cleaning_stages(monkeypatch) -> list[str]:
    """Capture the physical plan of the latest load's cleaning step, split at each Exchange, with the scan first."""
    stages = []

    def capture_plan_and_stage(df):
        stages[:] = reversed(
            df._jdf.queryExecution().executedPlan().toString().split("Exchange")
        )
        return execution.staged(df)

    monkeypatch.setattr(load, "staged", capture_plan_and_stage)
    return stages


def max_stage_tasks(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the largest number of tasks in any of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_bounded_tasks_keeps_stricter_settings_and_restores_conf_on_error(spark):
    settings = {
        "spark.patronlens.rowsPerTask": "1000",
        "spark.sql.files.maxPartitionBytes": "4KB",
    }
    with session_settings(spark, settings):
        original_conf = spark.conf.getAll
        with pytest.raises(KeyError), execution.bounded_tasks(spark.range(50_001)):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "51"
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4KB"
            assert (
                spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
                == "48000"
            )
            raise KeyError
        assert spark.conf.getAll == original_conf


def test_order_value_task_count_scales_with_row_count(spark, tiny_dir, small_tasks):
    assert (
        max_stage_tasks(
            spark, lambda: sales.order_value_by_group(spark, tiny_dir).collect()
        )
        >= TASKS
    )


@pytest.mark.parametrize("export", [jobs.export_outputs, jobs.export_sales_master])
def test_export_task_count_scales_with_row_count(spark, tiny_dir, small_tasks, export):
    assert max_stage_tasks(spark, lambda: export(spark, tiny_dir)) >= TASKS


def test_refresh_task_count_scales_with_row_count(spark, tiny_dir, small_tasks):
    assert max_stage_tasks(spark, lambda: jobs.full_refresh(spark, tiny_dir)) >= TASKS


def test_run_log_row_counts_reconcile_across_many_tasks(spark, tiny_dir, small_tasks):
    run_log = {}
    assert (
        max_stage_tasks(
            spark,
            lambda: run_log.update(
                jobs.refresh_run_log(spark, tiny_dir).first().asDict()
            ),
        )
        >= TASKS
    )
    dropped_count = sum(
        count for name, count in run_log.items() if name.startswith("dropped_")
    )
    assert (
        run_log["raw_rows"]
        == run_log["loaded_lines"] + dropped_count
        == len(read_rows(tiny_dir, "order_lines"))
    )


def test_refresh_splits_large_row_group_before_aggregating_or_sorting(
    spark, tiny_dir, cleaning_stages, request
):
    expected_df = jobs.full_refresh(spark, tiny_dir)
    assert len(cleaning_stages) == 2
    request.getfixturevalue("small_tasks")
    master_df = jobs.full_refresh(spark, tiny_dir)
    scan_stage = cleaning_stages[0]
    assert (
        "FileScan" in scan_stage
        and "Aggregate" not in scan_stage
        and "Sort" not in scan_stage
    )
    assert_same_rows(master_df, expected_df)


def test_run_log_counts_all_duplicates_when_large_row_group_is_split(
    spark, tmp_path, cleaning_stages
):
    # Synthetic data: one line with 500 duplicates, plus deliberately invalid lines.
    valid_rows = [
        line(n, f"C{n % 40}", f"{n % 12 + 1}/{n % 28 + 1}/2023", str(5 + n % 17))
        for n in range(200)
    ]
    invalid_rows = [line(200, "A", "1/5/2023", "-1")] * 30 + [
        line(201, None, "1/5/2023", "5")
    ] * 20
    invalid_rows += [line(202, "A", "soon", "5")] * 10
    data_dir = write_data_folder(
        tmp_path, order_lines=valid_rows + valid_rows[:1] * 500 + invalid_rows
    )
    with session_settings(spark, {"spark.patronlens.rowsPerTask": "100"}):
        run_log = jobs.refresh_run_log(spark, data_dir).first()
    assert "FileScan" in cleaning_stages[0] and "Aggregate" not in cleaning_stages[0]
    expected = {
        "raw_rows": 760,
        "loaded_lines": 200,
        "customers": 40,
        "dropped_sales": 30,
        "dropped_customer": 20,
        "dropped_date": 10,
        "dropped_repeat": 500,
        "unreadable_order_dates": 10,
    }
    assert {name: run_log[name] for name in expected} == expected


@pytest.mark.parametrize(
    "query, statements",
    [
        (jobs.export_customer_master, jobs_sql),
        (jobs.export_sales_master, jobs_sql),
        (jobs.export_kpi_summary, jobs_sql),
        (sales.order_value_by_group, sales_sql),
    ],
)
def test_splitting_large_row_group_preserves_results(
    spark, tiny_dir, small_tasks, query, statements
):
    assert_same_rows(
        query(spark, tiny_dir),
        run_sql(tiny_dir, getattr(statements, query.__name__.upper())),
    )


@pytest.mark.parametrize("long_tasks", [2, 12])
def test_oversized_partitions_are_split_regardless_of_count_and_skew(spark, long_tasks):
    row_count = long_tasks * 30_000
    df = spark.range(0, row_count, 1, long_tasks).selectExpr(
        "if(id % 3 = 0, '', sha2(string(id), 256)) AS text"
    )
    with session_settings(
        spark, {"spark.patronlens.rowsPerTask": "1000"}
    ), execution.bounded_tasks(df) as split_factor:
        by_partition = execution.split_partitions(df, split_factor).groupBy(
            F.spark_partition_id()
        )
        sizes, distinct_counts = zip(
            *(
                row[1:]
                for row in by_partition.agg(
                    F.count("*"), F.count_distinct("text")
                ).collect()
            )
        )
    assert split_factor == 30 and sum(sizes) == row_count
    assert max(distinct_counts) <= 2_000 and max(sizes) <= 12_000


def test_history_load_and_upsert_task_counts_scale_with_row_count(
    spark, tiny_dir, tmp_path, small_tasks
):
    history = CorrectedHistory(spark, str(tmp_path))
    # Scans are split by bytes, and a row on disk may be only half the assumed size.
    assert (
        max_stage_tasks(
            spark, lambda: history.load(read_table(spark, tiny_dir, "order_lines"))
        )
        >= TASKS / 2
    )
    assert (
        max_stage_tasks(
            spark,
            lambda: history.upsert(read_table(spark, tiny_dir, "line_corrections")),
        )
        >= TASKS
    )
    expected = run_sql(tiny_dir, incremental_sql.UPSERT_LINE_CORRECTIONS)
    assert_same_rows(history.rows().select(expected.column_names), expected)
