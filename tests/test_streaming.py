"""Tests that streaming and merge jobs match a full recompute, regardless of batching and after failures.

Failures are simulated by failing one commit after its data is written but before its commit marker is.
"""

import json
import random
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from patronlens import cli
from patronlens.queries import incremental, jobs
from patronlens.queries import incremental_sql as sql
from patronlens.queries.inputs import read_raw_lines
from patronlens.sources.folders import HadoopFolder
from patronlens.sources.model_store import ModelStore
from patronlens.sources.schemas import SCHEMAS
from patronlens.sources.tables import read_stream
from patronlens.streaming import sightings
from patronlens.streaming.cohorts import CohortCounts
from patronlens.streaming.corrections import CorrectedHistory, CorrectedSalesMaster
from patronlens.streaming.customers import CustomerTotalsStore, merge_customer_rfm
from patronlens.streaming.sales import MonthCloseJob
from patronlens.streaming.stores import (
    AppendTable,
    CompactedLog,
    PartitionedTable,
    SnapshotTable,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    write_data_folder,
    line,
    order_lines,
    read_rows,
    run_sql,
    collect_tuples,
    make_upload,
    write_parquet,
)


@contextmanager
def stopping_at(monkeypatch, batch_folder: str):
    """Inject a failure just before the batch whose path ends with `batch_folder` commits, and expect it to propagate."""
    original_write_text = HadoopFolder.write_text

    def fail_or_write(folder, name, text):
        if folder.path.endswith(batch_folder):
            raise OSError("stopped by the test")
        original_write_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFolder, "write_text", fail_or_write)
        yield


def write_batch_file(data_dir, table: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    write_parquet(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", rows, SCHEMAS[table]
    )


def split_randomly(rows: list[dict], num_batches: int) -> list[list[dict]]:
    shuffled = random.Random(num_batches).sample(rows, len(rows))
    return [shuffled[offset::num_batches] for offset in range(num_batches)]


def correction_batches(spark, data_dir: str, num_batches: int) -> list:
    batches = split_randomly(read_rows(data_dir, "line_corrections"), num_batches)
    return [order_lines(spark, rows, "line_corrections") for rows in batches]


@pytest.fixture
def growing_dir(tmp_path, odd_dir):
    """A data directory with the history and models from `odd_dir`; each test writes its own feed files."""
    write_data_folder(
        tmp_path / "data",
        **{
            table: read_rows(odd_dir, table)
            for table in ("order_lines", "model_params")
        },
    )
    return tmp_path / "data"


@pytest.mark.parametrize(
    ("query", "expected", "last_commit"),
    [
        pytest.param(
            incremental.stream_clean_lines,
            sql.STREAM_CLEAN_LINES,
            "transactions",
            id="lines",
        ),
        pytest.param(
            incremental.stream_sales_master,
            sql.STREAM_SALES_MASTER,
            "sales_master",
            id="master",
        ),
        pytest.param(
            incremental.stream_month_close, sql.STREAM_MONTH_CLOSE, "seen", id="close"
        ),
        pytest.param(
            incremental.stream_cohort_counts,
            sql.STREAM_COHORT_COUNTS,
            "cohort_counts",
            id="cohorts",
        ),
        pytest.param(
            incremental.stream_customer_scores,
            sql.STREAM_CUSTOMER_SCORES,
            "customer_master",
            id="scores",
        ),
        pytest.param(
            incremental.merge_customer_rfm,
            sql.MERGE_CUSTOMER_RFM,
            "customer_totals",
            id="rfm",
        ),
        pytest.param(
            incremental.merge_customer_rfm,
            sql.MERGE_CUSTOMER_RFM,
            "seen",
            id="rfm batches",
        ),
    ],
)
def test_job_recovers_from_failed_commit(
    spark, odd_dir, growing_dir, monkeypatch, request, query, expected, last_commit
):
    def run_job():
        return query(spark, str(growing_dir), str(growing_dir.parent / "state"))

    monkeypatch.setattr(CustomerTotalsStore, "BATCHES_PER_FOLD", 2)
    monkeypatch.setattr(CompactedLog, "FAN_IN", 2)
    first_batch, second_batch, third_batch = split_randomly(
        read_rows(odd_dir, "order_feed"), 3
    )
    write_batch_file(
        growing_dir,
        "order_feed",
        [row for row in first_batch if row["received_at"].month == 1],
    )
    run_job()
    write_batch_file(growing_dir, "order_feed", second_batch)
    with stopping_at(monkeypatch, f"{last_commit}/batch-00000002"):
        run_job()
    write_batch_file(growing_dir, "order_feed", first_batch + third_batch)
    request.getfixturevalue("no_broadcast")
    assert_same_rows(run_job(), run_sql(odd_dir, expected))
    batch_dirs = set((growing_dir.parent / "state").glob("*/batch-*"))
    assert_same_rows(run_job(), run_sql(odd_dir, expected))
    assert set((growing_dir.parent / "state").glob("*/batch-*")) == batch_dirs


def test_monthly_merge_can_rerun_after_old_snapshots_are_pruned(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(CustomerTotalsStore, "BATCHES_PER_FOLD", 1)
    incremental.merge_customer_rfm(spark, tiny_dir, str(tmp_path))
    assert 0 not in SnapshotTable(spark, f"{tmp_path}/customer_totals").batches()
    rerun_df = incremental.merge_customer_rfm(spark, tiny_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(tiny_dir, sql.MERGE_CUSTOMER_RFM))


def test_merges_new_batch_of_same_month_and_size_but_skips_duplicate_batch(
    spark, tmp_path
):
    def merge(*customers: str) -> list[tuple]:
        rows = [
            line(ord(name), name, "1/5/2025", "2")
            | {"received_at": datetime(2025, 1, 6)}
            for name in customers
        ]
        history_df = order_lines(spark, [line(1, "A", "1/5/2024", "1")])
        feed_df = order_lines(spark, rows, "order_feed")
        return collect_tuples(
            merge_customer_rfm(history_df, feed_df, str(tmp_path)),
            "customer_id",
            "monetary",
            "status",
        )

    merge("A", "B")
    assert (
        merge("A", "C")
        == merge("C", "A")
        == [("A", 3.0, "updated"), ("B", 2.0, "new"), ("C", 2.0, "new")]
    )
    store = CustomerTotalsStore(spark, str(tmp_path))
    assert (store.seen.batches(), store.base.batches()) == ([0, 1, 2], [0])
    assert (
        "hashpartitioning"
        not in store.totals()._jdf.queryExecution().executedPlan().toString()
    )


def test_multi_month_backlog_shares_scans_and_deduplication_lookup(
    spark, tmp_path, monkeypatch
):
    rows = [
        line(n, "A", f"{n}/5/2025", "2") | {"received_at": datetime(2025, n, 6)}
        for n in range(1, 6)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    lookup_spy = Mock(wraps=sightings.without_known)
    count_reads_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(sightings, "without_known", lookup_spy)
    feed_df = order_lines(spark, rows, "order_feed").filter(count_reads_udf("row_id"))
    assert collect_tuples(
        merge_customer_rfm(order_lines(spark, []), feed_df, str(tmp_path))
    ) == [("A", 1, 5, 10.0, "new")]
    # The feed is scanned three times: to compute digests, to size tasks and to process the lines.
    assert (rows_read.value, lookup_spy.call_count) == (3 * len(rows), 1)
    assert CustomerTotalsStore(spark, str(tmp_path)).seen.batches() == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]


def test_each_backlog_month_stores_only_first_seen_records(spark, tmp_path):
    # Synthetic data: duplicates within and across months, missing IDs, and a month with only invalid rows.
    old_row = line(1, "A", "1/5/2024", "1")
    new_row = line(2, "B", "1/5/2025", "2")
    rows_by_month = {
        1: [old_row, new_row, new_row],
        2: [
            line(3, None, "2/5/2025", "4"),
            line(4, "B", "soon", "4"),
            line(5, "B", "2/5/2025", None),
        ],
        3: [
            new_row,
            new_row | {"sales": "8"},
            line(6, "", "3/5/2025", "16", order_id=None),
        ],
    }
    rows = [
        row | {"received_at": datetime(2025, month, 6)}
        for month, batch in rows_by_month.items()
        for row in batch
    ]
    rfm_df = merge_customer_rfm(
        order_lines(spark, [old_row]),
        order_lines(spark, rows, "order_feed"),
        str(tmp_path),
    )
    assert collect_tuples(rfm_df) == [
        ("", 1, 0, 16.0, "new"),
        ("A", 426, 1, 1.0, "unchanged"),
        ("B", 60, 1, 10.0, "new"),
    ]
    seen_log = CustomerTotalsStore(spark, str(tmp_path)).seen
    assert {
        seen_log.note(n)["month"]: collect_tuples(
            seen_log.read([n]), "customer_id", "kind"
        )
        for n in (1, 2, 3)
    } == {
        "2025-01": [("B", "day"), ("B", "line"), ("B", "order")],
        "2025-02": [],
        "2025-03": [("", "day"), ("", "line"), ("B", "line")],
    }
    assert seen_log.read([3]).schema == seen_log.read([0]).schema


def test_new_model_run_rescores_customers_without_new_lines(
    spark, odd_dir, growing_dir
):
    def compute_total_ltv(state_name: str) -> float:
        scores_df = incremental.stream_customer_scores(
            spark, str(growing_dir), str(growing_dir.parent / state_name)
        )
        return scores_df.agg({"ltv_12m": "sum"}).first()[0]

    write_batch_file(growing_dir, "order_feed", read_rows(odd_dir, "order_feed"))
    initial_ltv = compute_total_ltv("state")
    params = read_rows(odd_dir, "model_params")
    models = ModelStore(spark, odd_dir).load()
    updated_models = replace(models, gamma_gamma=models.gamma_gamma._replace(v=999.0))
    write_data_folder(
        growing_dir,
        model_params=params
        + [row | {"run_id": 9999} for row in updated_models.to_rows()],
    )
    assert (
        initial_ltv
        != compute_total_ltv("state")
        == pytest.approx(compute_total_ltv("fresh"))
    )


def test_log_compaction_limits_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(CompactedLog, "FAN_IN", 3)
    log = CompactedLog(spark, str(tmp_path))
    for batch_id in range(14):
        log.append(
            batch_id,
            lambda batch_id=batch_id: spark.range(
                batch_id, batch_id + 1, numPartitions=1
            ),
        )
    assert {path.split("/")[-2] for path in log.rows().inputFiles()} == {
        f"batch-{n:08d}" for n in (0, 9, 12, 13)
    }
    for after, before in [(-1, 14), (0, 10), (1, 12), (7, 14)]:
        assert collect_tuples(log.rows(after, before)) == [
            (n,) for n in range(after + 1, before)
        ]


def test_streaming_kpis_count_each_batch_exactly_once_after_failure(
    spark, odd_dir, growing_dir, monkeypatch
):
    def run_job():
        return incremental.stream_approx_kpis(
            spark, str(growing_dir), str(growing_dir.parent / "state")
        )

    first_batch, second_batch = split_randomly(read_rows(odd_dir, "order_feed"), 2)
    write_batch_file(growing_dir, "order_feed", first_batch)
    run_job()
    write_batch_file(growing_dir, "order_feed", second_batch)
    with stopping_at(monkeypatch, "batch-00000002"):
        run_job()
    assert_same_rows(run_job(), incremental.stream_approx_kpis(spark, odd_dir))


def test_invalid_feed_rows_are_quarantined_with_raw_values(spark, growing_dir):
    rows = [
        line(5000, "A", "1/5/2025", "1"),
        line(5001, "A", "1/5/2025", "-1"),
        line(5002, None, "1/5/2025", "1"),
    ]
    write_batch_file(
        growing_dir,
        "order_feed",
        [row | {"received_at": datetime(2025, 1, 6)} for row in rows],
    )
    incremental.stream_clean_lines(spark, str(growing_dir), f"{growing_dir}/state")
    assert (
        len(AppendTable(spark, f"{growing_dir}/state/transactions").rows().columns)
        == 20
    )
    assert collect_tuples(
        AppendTable(spark, f"{growing_dir}/state/quarantine").rows(),
        "row_id",
        "sales",
        "reason",
    ) == [(5001, "-1", "non_positive_sales"), (5002, "1", "missing_customer")]


def test_late_arriving_first_purchase_reassigns_customer_and_drops_empty_cohort(
    spark, tmp_path
):
    history_df = order_lines(
        spark, [line(1, "A", "3/1/2024", "1"), line(2, "A", "5/1/2024", "1")]
    )
    job = CohortCounts(spark, str(tmp_path), history_df)
    job.prepare()
    assert collect_tuples(job.result()) == [("2024-03", 0, 1, 1), ("2024-03", 2, 1, 1)]
    job.process(
        1,
        order_lines(
            spark, [line(3, "A", "1/31/2024", "1"), line(4, "B", "1/1/2024", "1")]
        ),
    )
    assert collect_tuples(job.result()) == [
        ("2024-01", 0, 2, 2),
        ("2024-01", 2, 1, 2),
        ("2024-01", 4, 1, 2),
    ]


def test_running_job_reclassifies_line_when_earlier_duplicate_is_read(spark, tmp_path):
    sale = line(1, "A", "1/31/2025", "5")
    write_batch_file(
        tmp_path, "order_feed", [sale | {"received_at": datetime(2025, 2, 1, 2)}]
    )
    job = MonthCloseJob(spark, f"{tmp_path}/state")
    query = job.start(
        read_stream(spark, f"{tmp_path}/order_feed.parquet", "order_feed"),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("2025-01", 0, 0.0, 1, 5.0)]
        write_batch_file(
            tmp_path / "aside",
            "order_feed",
            [sale | {"received_at": datetime(2025, 2, 1, 1, 59, 59)}],
        )
        (tmp_path / "order_feed.parquet/1.parquet").hardlink_to(
            tmp_path / "aside/order_feed.parquet/0.parquet"
        )
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("2025-01", 1, 5.0, 0, 0.0)]
    finally:
        query.stop()


def test_only_newer_valid_upload_replaces_current_source_file(spark, tmp_path):
    def upload_and_refresh(file_id: int, day: int, content: bytes) -> list[tuple]:
        write_batch_file(
            tmp_path, "upload_files", [make_upload(file_id, content, day=day)]
        )
        return collect_tuples(
            incremental.refresh_on_upload(spark, str(tmp_path), f"{tmp_path}/state"),
            "file_id",
        )

    valid_csv = HEADER + b"\nA,1/5/2023,O1,5"
    assert upload_and_refresh(5, 10, valid_csv) == [(5,)]
    assert upload_and_refresh(9, 9, valid_csv) == [(5,)]
    assert upload_and_refresh(7, 20, HEADER) == [(5,)]
    assert upload_and_refresh(6, 10, valid_csv) == [(6,)]
    assert collect_tuples(
        AppendTable(spark, f"{tmp_path}/state/quarantine").rows(), "file_id", "status"
    ) == [(7, "no_clean_lines")]


def test_retraining_recovers_from_failure_and_is_noop_without_new_data(
    spark, odd_dir, growing_dir, monkeypatch
):
    state_dir = growing_dir.parent / "state"

    def run_job():
        return incremental.retrain_on_new_data(
            spark, str(growing_dir), str(state_dir)
        ).first()

    feed_rows = read_rows(odd_dir, "order_feed")
    first_batch, second_batch = split_randomly(feed_rows, 2)
    write_batch_file(growing_dir, "order_feed", first_batch)
    run_job()
    write_batch_file(growing_dir, "order_feed", second_batch)
    with stopping_at(monkeypatch, "outputs"):
        run_job()
    last_run = run_job()
    run_count = ModelStore(spark, f"{state_dir}/models").runs().count()
    assert (
        run_job() == last_run
        and ModelStore(spark, f"{state_dir}/models").runs().count() == run_count
    )
    assert (
        json.loads((state_dir / "outputs/model_report.json").read_text())["run_id"]
        == run_count
    )

    combined_dir = write_data_folder(
        state_dir.parent / "together",
        order_lines=read_rows(odd_dir, "order_lines") + feed_rows,
    )
    expected = dict(
        collect_tuples(
            jobs.train_models(spark, combined_dir).filter("model = 'metadata'"),
            "param",
            "value",
        )
    )
    (input_summary,) = run_sql(odd_dir, sql.RETRAINING_INPUT).to_pylist()
    assert last_run.asDict() == input_summary | expected


def test_corrected_history_is_independent_of_batching(
    spark, odd_dir, tmp_path, monkeypatch, no_broadcast
):
    batches = correction_batches(spark, odd_dir, 2)
    history = CorrectedHistory(spark, str(tmp_path))
    history.load(read_raw_lines(spark, odd_dir))
    history.upsert(batches[1])
    with stopping_at(monkeypatch, "batch-00000002"):
        history.upsert(batches[0])
    history.load(read_raw_lines(spark, odd_dir))
    for batch_df in batches:
        history.upsert(batch_df)
    expected = run_sql(odd_dir, sql.UPSERT_LINE_CORRECTIONS)
    assert_same_rows(history.rows().select(expected.column_names), expected)


def test_correction_rewrites_only_affected_id_range_partition(spark, odd_dir, tmp_path):
    history = CorrectedHistory(spark, str(tmp_path))
    history.load(read_raw_lines(spark, odd_dir))
    history.upsert(
        order_lines(
            spark, read_rows(odd_dir, "line_corrections")[:1], "line_corrections"
        )
    )
    assert [
        len(list(batch_dir.glob("id_range=*")))
        for batch_dir in sorted(tmp_path.iterdir())
    ] == [8, 1]


def test_corrected_sales_master_is_independent_of_batching(
    spark, odd_dir, tmp_path, monkeypatch
):
    batches = correction_batches(spark, odd_dir, 3)
    master = CorrectedSalesMaster(spark, str(tmp_path), read_raw_lines(spark, odd_dir))
    master.merge(batches[0])
    with stopping_at(monkeypatch, "/sales_master/batch-00000002"):
        master.merge(batches[1])
    expected = run_sql(odd_dir, sql.MERGE_SALES_MASTER)
    assert_same_rows(master.merge(batches[2]), expected)
    assert_same_rows(master.merge(batches[0]), expected)


def test_correction_reads_and_rewrites_only_affected_month_partitions(
    spark, tmp_path, monkeypatch
):
    history_rows = [line(n, "A", f"{n}/5/2023", "1") for n in range(1, 13)]
    correction = line(3, "A", "4/9/2023", "5") | {
        "correction_id": 1,
        "corrected_at": datetime(2025, 1, 1),
    }
    empty_df, correction_df = (
        order_lines(spark, rows, "line_corrections") for rows in ([], [correction])
    )
    CorrectedSalesMaster(spark, str(tmp_path), order_lines(spark, history_rows)).merge(
        empty_df
    )
    original_read = PartitionedTable.rows
    partition_filters = []
    monkeypatch.setattr(
        PartitionedTable,
        "rows",
        lambda self, parts=None: partition_filters.append(parts)
        or original_read(self, parts),
    )
    master_df = CorrectedSalesMaster(
        spark, str(tmp_path), order_lines(spark, [])
    ).merge(correction_df)
    assert collect_tuples(master_df, "month_num", "total_sales") == [
        (n, 6.0 if n == 4 else 1.0) for n in range(1, 13) if n != 3
    ]
    # The first read has no partition filter: it looks up the old version by row_id, using Parquet statistics to skip data.
    assert [
        parts and {month % 12 + 1 for month in parts} for parts in partition_filters
    ] == [None, {3, 4}, {3, 4}]
    assert len(list(tmp_path.glob("master_lines/batch-00000001/month=*"))) == 1


def test_writer_prunes_only_its_own_old_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).commit(0, lambda: spark.range(0))
    table = SnapshotTable(spark, str(tmp_path))
    for batch_id in range(6):
        table.commit(batch_id, lambda batch_id=batch_id: spark.range(batch_id))
    assert table.batches() == [0, 3, 4, 5] and table.superseded() == [
        f"{tmp_path}/batch-00000000"
    ]
    assert (table.latest().count(), table.latest(before=5).count()) == (5, 4)


def test_cli_processes_feed_one_file_per_batch(spark, odd_dir, tmp_path):
    for batch in split_randomly(read_rows(odd_dir, "order_feed"), 3):
        write_batch_file(tmp_path, "order_feed", batch)
    path_args = [
        "--input",
        f"{tmp_path}/order_feed.parquet",
        "--state",
        f"{tmp_path}/state",
    ]
    assert cli.main(["stream", "cohort-counts", *path_args]) == 1
    assert (
        cli.main(["stream", "month-close", *path_args, "--files-per-batch", "1"]) == 0
    )
    job = MonthCloseJob(spark, f"{tmp_path}/state")
    assert job.table.batches() == [1, 2, 3]
    assert_same_rows(job.result(), run_sql(odd_dir, sql.STREAM_MONTH_CLOSE))


def test_cli_merges_corrections_and_monthly_feeds(spark, odd_dir, tmp_path):
    path_args = [
        "--history",
        f"{odd_dir}/order_lines.parquet",
        "--state",
        str(tmp_path),
    ]
    assert (
        cli.main(
            ["correct", "--input", f"{odd_dir}/line_corrections.parquet", *path_args]
        )
        == 0
    )
    assert (
        cli.main(["merge-rfm", "--input", f"{odd_dir}/order_feed.parquet", *path_args])
        == 0
    )
    master_df = SnapshotTable(spark, f"{tmp_path}/sales_master").latest()
    assert_same_rows(master_df, run_sql(odd_dir, sql.MERGE_SALES_MASTER))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/customer_rfm"),
        run_sql(odd_dir, sql.MERGE_CUSTOMER_RFM),
    )


def test_reader_caches_commit_markers_once_found(spark, tmp_path, monkeypatch):
    writer = SnapshotTable(spark, str(tmp_path))
    reader = SnapshotTable(spark, str(tmp_path))
    writer.commit(0, lambda: spark.range(1))
    writer.folder(1).write_text("half-written", "")
    assert reader.batches() == [0]
    writer.commit(1, lambda: spark.range(1))
    assert reader.batches() == [0, 1]
    monkeypatch.setattr(
        type(reader.root),
        "exists",
        lambda folder: pytest.fail(f"Looked for {folder.path} again."),
    )
    assert reader.batches() == [0, 1]
