"""Declared schemas for all input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from patronlens.errors import MissingColumnsError

# Order export columns as (CSV header, column name, data type before cleaning).
_ORDER_COLUMNS = (
    ("Row ID", "row_id", "bigint"),
    ("Order ID", "order_id", "string"),
    ("Order Date", "order_date", "string"),
    ("Ship Date", "ship_date", "string"),
    ("Ship Mode", "ship_mode", "string"),
    ("Customer ID", "customer_id", "string"),
    ("Customer Name", "customer_name", "string"),
    ("Segment", "market_segment", "string"),
    ("City", "city", "string"),
    ("Postal Code", "postal_code", "string"),
    ("Region", "region", "string"),
    ("Product ID", "product_id", "string"),
    ("Category", "category", "string"),
    ("Sub-Category", "sub_category", "string"),
    ("Product Name", "product_name", "string"),
    ("Sales", "sales", "string"),
    ("Quantity", "quantity", "int"),
    ("Discount", "discount", "double"),
    ("Profit", "profit", "double"),
    ("Order Note", "order_note", "string"),
)
CSV_HEADERS = {name: header for header, name, _ in _ORDER_COLUMNS}
LINE_TYPES = {name: data_type for _, name, data_type in _ORDER_COLUMNS}

REQUIRED_COLUMNS = ("customer_id", "order_date", "order_id", "sales")
DATE_COLUMNS = ("order_date", "ship_date")
DIMENSIONS = ("category", "region", "market_segment")

# Rescued-data columns, added to raw lines only when needed: a CSV record with too many fields, and the values that
# fail to cast to the declared types, as JSON. They prevent data loss and keep distinct rows from becoming duplicates.
OVERLONG_RECORD = "overlong_record"
UNTYPED_VALUES = "untyped_values"

_LINE = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())
SCHEMAS = {
    "order_lines": _LINE,
    "order_feed": f"{_LINE}, received_at timestamp_ntz",
    "line_corrections": f"correction_id bigint, corrected_at timestamp_ntz, {_LINE}",
    "upload_files": (
        "file_id bigint, source_id bigint, uploaded_at timestamp_ntz, file_name string, content binary"
    ),
    "shop_transactions": (
        "shop_id bigint, customer_id bigint, order_id bigint, order_ts timestamp_ntz, sales decimal(12,2)"
    ),
    "training_runs": (
        "run_id bigint, trained_at timestamp_ntz, best_k int, customers_ltv bigint, "
        "avg_ltv double, median_ltv double, top10_ltv double"
    ),
    "model_params": "run_id bigint, model string, param string, idx int, value double",
}


def require_columns(
    df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing the missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"The input lacks the required column(s) {', '.join(missing)}; it has {', '.join(df.columns)}."
        )
    return df


def present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the optional `columns` that exist in `df`."""
    return [name for name in columns if name in df.columns]


def with_missing_dimensions(df: DataFrame) -> DataFrame:
    """Add missing reporting dimensions as null columns, to support input with only the four required columns."""
    return df.selectExpr(
        "*",
        *(f"string(NULL) AS {name}" for name in DIMENSIONS if name not in df.columns),
    )


def reporting_columns(raw_df: DataFrame) -> list[str]:
    """Return the columns of `raw_df` used by the sales reports and models."""
    return [*REQUIRED_COLUMNS, *present(raw_df, (*DIMENSIONS, "profit"))]
