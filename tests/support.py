"""Helpers for building small test inputs and comparing results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import create_local_df
from patronlens.sources.schemas import LINE_TYPES, SCHEMAS

HEADER = b"Customer ID,Order Date,Order ID,Sales"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def line(
    row_id: int, customer: str | None, day: str | None, sales: str | None, **overrides
) -> dict:
    """Build a raw order line with its own order ID and default dimensions, unless set in `overrides`."""
    defaults = {
        "order_id": f"O{row_id}",
        "category": "Tools",
        "region": "West",
        "market_segment": "Trade",
    }
    values = {
        "row_id": row_id,
        "customer_id": customer,
        "order_date": day,
        "sales": sales,
    }
    return dict.fromkeys(LINE_TYPES) | defaults | values | overrides


def make_upload(file_id: int, content: bytes, source_id: int = 1, day: int = 1) -> dict:
    return {
        "file_id": file_id,
        "source_id": source_id,
        "uploaded_at": datetime(2025, 1, day),
        "file_name": "orders.csv",
        "content": content,
    }


def order_lines(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "order_lines"
) -> DataFrame:
    return create_local_df(spark, list(rows), SCHEMAS[table])


def write_parquet(path: Path, rows: Iterable[Mapping], schema: str) -> None:
    fields = [field.split() for field in schema.split(", ")]
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles may differ by a relative `tolerance`."""
    left, right = actual.toArrow(), (
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    float_columns = [
        field.name for field in left.schema if pa.types.is_floating(field.type)
    ]
    scalar_columns = [
        field.name for field in left.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(scalar_columns, key=float_columns.__contains__)
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        assert name not in scalar_columns or left[name].type == right[name].type, name
        if name in float_columns:
            assert left[name].is_null().equals(right[name].is_null()), name
            values = left[name].to_numpy(), right[name].to_numpy()
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance / 100, err_msg=name
            )
        else:
            assert left[name].to_pylist() == right[name].to_pylist(), name


def run_with_shuffle_loss(
    spark: SparkSession, query: Callable[[], DataFrame], target_retries: int = 3
) -> pa.Table:
    """Run `query`, dropping its shuffle outputs until it finishes or reaches `target_retries` stage retries."""
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids, retries = set(), 0
    with ThreadPoolExecutor() as pool:
        future = pool.submit(lambda: query().toArrow())
        while wait([future], timeout=0.02).not_done and retries < target_retries:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            stage_ids.update(status_tracker.getActiveStageIds())
            retries = sum(
                stage.currentAttemptId
                for stage in map(status_tracker.getStageInfo, stage_ids)
                if stage
            )
    assert retries
    return future.result()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
