"""Tests for CSV exports and uploads. All file contents, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from patronlens import cli
from patronlens.errors import InputError, MissingColumnsError
from patronlens.operators.cleaning import clean_transactions, find_dropped_lines
from patronlens.plans.refresh import refresh
from patronlens.queries import incremental, loading
from patronlens.sources import csv_records, uploads
from patronlens.sources.csv_files import write_csv
from patronlens.sources.model_store import ModelStore
from patronlens.sources.schemas import CSV_HEADERS, REQUIRED_COLUMNS
from patronlens.sources.tables import read_order_lines, read_table
from tests import brute_force
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    HEADER,
    assert_same_rows,
    write_data_folder,
    make_df,
    read_rows,
    session_settings,
    collect_tuples,
    make_upload,
)

REQUIRED_HEADERS = [CSV_HEADERS[name] for name in REQUIRED_COLUMNS]
CSV_CONTENTS = [
    b"",
    b"\n\r\n",
    HEADER,
    b"Order ID,sales\nO1,5,6\nO2,5\n",
    b"\r\n\n"
    + HEADER
    + b"\r\nA,1/5/2023,O1,5\r\n\r\nA,2023-01-05,O1,5.0\r\n"
    + HEADER
    + b"\r\nB,1/6/2023,,7",
    b'Sales,"Order Note",Order ID,Order Date,Customer ID,Till\n'
    b'1,"a,b ""c""\r\nd",O1,1/5/2023,Ren\xe9e,1\n'
    b'1,"a,b ""c""\r\nd",O1,1/5/2023,Ren\xe9e,2\n'
    b'2,back\\,O2,1/5/2023," B "\n2,"back\\",O2,1/5/2023, B ,""\n'
    b'3,"",O3,1/5/2023,C,1,\n4\n""\n \n,,,,,\n'
    b'5,"' + b'long, ""text""\n' * 20_000 + b'",O5,1/5/2023,D\x85\n',
    HEADER + b"\nA,someday,O1,5\nA,1/5/2023,O1,-5\n",
]


@pytest.fixture(scope="module", params=["sample", "made up"])
def upload_dir(request, tmp_path_factory, sample_dir):
    files = [
        make_upload(file_id, content, file_id % 3)
        for file_id, content in enumerate(CSV_CONTENTS)
    ]
    return (
        sample_dir
        if request.param == "sample"
        else write_data_folder(tmp_path_factory.mktemp("up"), upload_files=files)
    )


def read_with_python(content: bytes) -> tuple[list[str], list[list[str]], list[dict]]:
    """Return the header, all records, and the loadable records as dicts keyed by column name."""
    csv.field_size_limit(10**7)
    header, *records = [
        row
        for row in csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
        if row
    ] or [[]]
    padded_rows = [
        row + [""] * (len(header) - len(row))
        for row in records
        if len(row) <= len(header)
    ]
    return (
        header,
        records,
        [
            dict(zip(header, row))
            for row in padded_rows
            if set(REQUIRED_HEADERS) <= set(header)
        ],
    )


def clean_with_python(content: bytes) -> list[dict]:
    parsed_rows = [
        row
        | {
            "Order Date": brute_force.parse_date(row["Order Date"]),
            "Sales": brute_force.parse_amount(row["Sales"]),
        }
        for row in read_with_python(content)[2]
    ]
    valid_rows = [
        row
        for row in parsed_rows
        if row["Customer ID"] and row["Order Date"] and (row["Sales"] or 0) > 0
    ]
    return list({tuple(row.values()): row for row in valid_rows}.values())


def test_ingested_records_match_python_csv_reader(spark, upload_dir):
    ingested_df = loading.ingest_csv_files(spark, upload_dir)
    expected = [
        (
            file["file_id"],
            *(row.get(CSV_HEADERS[name]) or None for name in ingested_df.columns[1:]),
        )
        for file in read_rows(upload_dir, "upload_files")
        for row in read_with_python(file["content"])[2]
    ]
    assert sorted(collect_tuples(ingested_df), key=repr) == sorted(expected, key=repr)


def test_validation_matches_python_csv_reader(spark, upload_dir):
    expected = []
    for file in read_rows(upload_dir, "upload_files"):
        header, records, _ = read_with_python(file["content"])
        missing_columns = [name for name in REQUIRED_HEADERS if name not in header]
        clean_rows = clean_with_python(file["content"])
        status = (
            "missing_columns"
            if missing_columns
            else "accepted" if clean_rows else "no_clean_lines"
        )
        expected.append(
            (
                file["file_id"],
                file["source_id"],
                status if header else "empty",
                ",".join(missing_columns) or None,
                len(records),
                sum(len(row) > len(header) for row in records),
                len(clean_rows),
            )
        )
    assert collect_tuples(loading.validate_uploads(spark, upload_dir)) == sorted(
        expected
    )


def test_refresh_reports_metrics_of_latest_valid_file_per_source(spark, upload_dir):
    expected = {}
    for file in sorted(
        read_rows(upload_dir, "upload_files"),
        key=lambda f: (f["uploaded_at"], f["file_id"]),
    ):
        if rows := clean_with_python(file["content"]):
            order_ids = {row["Order ID"] for row in rows} - {""}
            expected[file["source_id"]] = (
                file["source_id"],
                file["file_id"],
                len(rows),
                sum(row["Sales"] for row in rows),
                len({row["Customer ID"] for row in rows}),
                len(order_ids),
                (
                    sum(row["Sales"] for row in rows if row["Order ID"])
                    / len(order_ids)
                    if order_ids
                    else None
                ),
            )
    actual = collect_tuples(incremental.refresh_on_upload(spark, upload_dir))
    assert actual == [pytest.approx(row) for row in sorted(expected.values())]


def test_rejected_files_and_records_are_quarantined_with_reason(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        upload_files=[
            make_upload(file_id, data) for file_id, data in enumerate(CSV_CONTENTS)
        ],
    )
    loading.ingest_csv_files(spark, data_dir, str(tmp_path / "out"))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        "file_id",
        "record",
        "reason",
    ) == [
        (0, "", "empty"),
        (1, "", "empty"),
        (3, "Order ID,sales", "missing_columns"),
        (5, '3,"",O3,1/5/2023,C,1,', "too_many_fields"),
    ]


def test_malformed_files_do_not_block_other_files(spark, tmp_path):
    contents = [
        bytes(range(256)) * 20,
        HEADER + b'\n"A,1/5/2023,O1,5\n',
        HEADER + b'\nA 5" x,1/5/2023,O1,5',
    ]
    data_dir = write_data_folder(
        tmp_path,
        upload_files=[
            make_upload(file_id, data) for file_id, data in enumerate(contents)
        ],
    )
    assert collect_tuples(
        loading.validate_uploads(spark, data_dir), "file_id", "status"
    ) == [(0, "missing_columns"), (1, "accepted"), (2, "accepted")]


def test_upload_folder_matches_upload_table(spark, tmp_path):
    for i, content in enumerate(CSV_CONTENTS):
        (tmp_path / f"in/{i % 2}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"in/{i % 2}/week {i}+.csv").write_bytes(content)
    data_dir = write_data_folder(
        tmp_path,
        upload_files=[make_upload(i, data) for i, data in enumerate(CSV_CONTENTS)],
    )
    files_df = uploads.read_upload_folder(spark, str(tmp_path / "in"))
    assert [
        files_df.select(name).distinct().count() for name in ("file_id", "source_id")
    ] == [len(CSV_CONTENTS), 2]
    assert_same_rows(
        *(
            uploads.extract_order_lines(uploads.parse_upload_records(source_df)).drop(
                "file_id"
            )
            for source_df in (files_df, read_table(spark, data_dir, "upload_files"))
        )
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, upload_files=[make_upload(1, HEADER + b"\nA,1/5/2023,O1,5" * 40_000)]
    )
    records_df = uploads.parse_upload_records(
        read_table(spark, data_dir, "upload_files")
    )
    assert (
        max(
            count
            for _, count in records_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 15_000
    )


def test_latin_1_export_matches_source_table(spark, tiny_dir, tmp_path):
    with open(tmp_path / "orders.csv", "w", encoding="latin-1", newline="") as file:
        rows = read_rows(tiny_dir, "order_lines")
        csv.writer(file).writerows(
            [CSV_HEADERS.values(), *(row.values() for row in rows)]
        )
    assert_same_rows(
        read_order_lines(spark, file.name),
        read_table(spark, tiny_dir, "order_lines"),
        tolerance=0,
    )

    csv_outputs, parquet_outputs = (
        refresh(
            read_order_lines(spark, path),
            ModelStore(spark, f"{tmp_path}/{name}"),
            f"{tmp_path}/{name}",
        ).tables
        for name, path in {
            "csv": file.name,
            "table": f"{tiny_dir}/order_lines.parquet",
        }.items()
    )
    for name, expected_df in parquet_outputs.items():
        assert_same_rows(csv_outputs[name], expected_df, 1e-6)


@pytest.mark.parametrize("chunk_bytes", [0, 37])
def test_chunk_boundaries_inside_quotes_do_not_affect_parsing(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    fuzzed_contents = [
        HEADER + b"\n" + bytes(rng.choices(b'a,,""\n\n\r', k=150)) for _ in range(40)
    ]
    contents = [
        *(
            content.replace(b'long, ""text""\n' * 19_990, b"")
            for content in CSV_CONTENTS
        ),
        *fuzzed_contents,
    ]
    data_dir = write_data_folder(
        tmp_path,
        upload_files=[
            make_upload(file_id, data) for file_id, data in enumerate(contents)
        ],
    )

    def parse_records() -> list[tuple]:
        records_df = uploads.parse_upload_records(
            read_table(spark, data_dir, "upload_files")
        )
        return [
            (file_id, fields)
            for file_id, _, fields in collect_tuples(
                records_df, "file_id", "position", "fields"
            )
        ]

    expected = parse_records()
    monkeypatch.setattr(csv_records, "CHUNK_BYTES", chunk_bytes)
    assert parse_records() == expected


def test_multiline_export_is_read_in_parallel(spark, tmp_path):
    notes = ["plain", 'a "b",\r\nc', "O9,1/5/2023,X,7\n" * 3, "Ren\xe9e\n\n"] * 300
    notes += ["no quote here\n" * 900, "last"]
    rows = [(f"O{i}", "1/5/2023", "A", "5", note) for i, note in enumerate(notes)]
    with open(tmp_path / "orders.csv", "w", encoding="latin-1", newline="") as file:
        csv.writer(file).writerows(
            [("Order ID", "Order Date", "Customer ID", "Sales", "Order Note"), *rows]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2001"}):
        blocks_df = csv_records.read_blocks(spark, file.name).select(
            F.spark_partition_id(), F.length("content")
        )
        partition_ids, block_sizes = zip(*blocks_df.collect())
        assert len(set(partition_ids)) > 20 and max(block_sizes) < 2100
        assert collect_tuples(read_order_lines(spark, file.name)) == sorted(rows)


def test_malformed_export_records_are_neither_lost_nor_misparsed(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "Row ID,Quantity,Order ID,Order Date,Customer ID,Sales\n1,1,O1,1/5/2023,C,1,204.50\n"
        "A1,2.0,O2,1/5/2023,C,7\nA2,2.0,O2,1/5/2023,C,7\nA2,2,O2,1/5/2023,C,7\nA2,2.5,O2,1/5/2023,C,7\n5,1,O3\n"
    )
    raw_df = read_order_lines(spark, f"{tmp_path}/orders.csv")
    assert raw_df.count() == 6 and collect_tuples(
        clean_transactions(raw_df), "quantity", "sales", "untyped_values"
    ) == [
        (None, 7.0, '{"row_id":"A2","quantity":"2.5"}'),
        (2, 7.0, '{"row_id":"A1"}'),
        (2, 7.0, '{"row_id":"A2"}'),
    ]
    assert collect_tuples(find_dropped_lines(raw_df), "reason", "overlong_record") == [
        ("missing_sales", None),
        ("repeat", None),
        ("too_many_fields", "1,1,O1,1/5/2023,C,1,204.50"),
    ]


def test_export_supports_gzip_and_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(HEADER + b",,Sales\nA,1/5/2023,O1,5,x,y")
    )
    assert read_order_lines(spark, f"{tmp_path}/a.csv.gz").first().asDict() == {
        "customer_id": "A",
        "order_date": "1/5/2023",
        "order_id": "O1",
        "sales": "5",
        "_4": "x",
        "sales_5": "y",
    }
    (tmp_path / "b.csv").write_bytes(HEADER)
    with pytest.raises(InputError, match="differ in their headers"):
        read_order_lines(spark, str(tmp_path), "csv")


def test_cli_cleans_export_with_column_mapping_and_custom_date_format(spark, tmp_path):
    # In the session's time zone, 02:30 does not exist on 12 March 2023.
    rows = [
        "A,12.3.2023 2:30,O1,5",
        "A,12.3.2023 3:30,O1,5",
        "A,12.03.2023 03:30,O1,5",
        "A,30.2.2023 1:00,O2,5",
    ]
    (tmp_path / "tills.csv").write_text(
        "\n".join(["Client,Booked,Order ID,Sales", *rows])
    )
    assert (
        cli.main(
            [
                "clean",
                "--input",
                f"{tmp_path}/tills.csv",
                "--output",
                str(tmp_path),
                "--date-format",
                "d.M.yyyy H:mm",
                "--column",
                "Client",
                "customer_id",
                "--column",
                "Booked",
                "order_date",
            ]
        )
        == 0
    )
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/transactions"), "order_date")
        == [(date(2023, 3, 12),)] * 2
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/quarantine"), "reason") == [
        ("repeat",),
        ("unreadable_date",),
    ]


def test_export_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "orders.txt").write_text("Customer ID,Order Date,Sales\nA,1/5/2023,5\n")
    with pytest.raises(MissingColumnsError, match="order_id"):
        read_order_lines(spark, str(tmp_path / "orders.txt"), "csv")


def test_write_csv_round_trips_exactly(spark, tmp_path):
    texts = [None, *EDGE_CASE_NAMES, "cr\rlf\r\n", '"', '""', "\ttab\t", "\\", '\\"']
    df = make_df(
        spark,
        "text string, value double",
        [(text, 0.1**n) for n, text in enumerate(texts)] + [("x", None)],
    )
    assert_same_rows(write_csv(df.coalesce(1), str(tmp_path), "t"), df, tolerance=0)
    (part_file,) = (tmp_path / "t").glob("*.csv")
    with open(part_file, newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["text", "value"] and records[-1] == ["x", ""]
    assert [text for text, _ in records[:-1]] == [text or "" for text in texts]
