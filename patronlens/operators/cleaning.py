"""Parse, validate and deduplicate raw order lines, and report the rows that were dropped.

A line is valid if it has a customer, a parseable order date and parseable sales above 0. Clean lines are valid
lines deduplicated on all columns after parsing. Other text columns are compared verbatim.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.errors import UnreadableDatesError
from patronlens.execution import with_columns_no_pushdown, materialize, split_partitions
from patronlens.functions import calendar
from patronlens.functions.fingerprint import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    quoted_col,
)
from patronlens.functions.parsing import (
    finite_or_null,
    is_blank,
    nan_to_null,
    parse_date,
    parse_number,
)
from patronlens.operators.joins import lookup_join
from patronlens.sources.schemas import (
    DATE_COLUMNS,
    OVERLONG_RECORD,
    REQUIRED_COLUMNS,
    present,
    require_columns,
)

_COPIES_PER_TASK = 100_000


def _build_column_parsers(raw_df: DataFrame) -> dict[str, Column]:
    """Return parsing expressions keyed by column name. Columns that are already typed are accepted."""
    dtypes = dict(require_columns(raw_df).dtypes)
    parsers = {
        name: (
            parse_date(F.col(name))
            if dtypes[name] == "string"
            else F.col(name).cast("date")
        )
        for name in present(raw_df, DATE_COLUMNS)
    }
    sales = F.col("sales")
    parsers["sales"] = (
        parse_number(sales) if dtypes["sales"] == "string" else sales.cast("double")
    )
    for name in present(raw_df, ("discount", "profit")):
        if dtypes[name] in ("double", "float"):
            parsers[name] = nan_to_null(F.col(name))
    return parsers


def parse_lines(raw_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Parse dates and amounts, keeping all rows and setting unparseable values to null.

    If order_date is a timestamp, it is preserved in a new order_ts column. `extra_cols` are evaluated against the
    raw values, and can also reference the parsed date as _day and the parsed amount as _amount.
    """
    parsers = _build_column_parsers(raw_df)
    if dict(raw_df.dtypes)["order_date"].startswith("timestamp"):
        raw_df = raw_df.withColumn("order_ts", F.col("order_date"))
    parsed_df = with_columns_no_pushdown(
        raw_df, _day=parsers["order_date"], _amount=parsers["sales"]
    )
    parsers |= {"order_date": F.col("_day"), "sales": finite_or_null(F.col("_amount"))}
    return parsed_df.withColumns(parsers | extra_cols).drop("_day", "_amount")


def _reason(raw_df: DataFrame) -> Column:
    """Return the first validation rule that a raw row fails, or null if it is valid. Requires _day and _amount."""
    amount = finite_or_null(F.col("_amount"))
    return (
        F.when(
            (
                F.isnotnull(OVERLONG_RECORD)
                if OVERLONG_RECORD in raw_df.columns
                else F.lit(False)
            ),
            "too_many_fields",
        )
        .when(is_blank(F.col("sales")), "missing_sales")
        .when(amount.isNull(), "unreadable_sales")
        .when(amount <= 0, "non_positive_sales")
        .when(F.isnull("customer_id"), "missing_customer")
        .when(is_blank(F.col("order_date")), "missing_date")
        .when(F.isnull("_day"), "unreadable_date")
    )


def is_valid() -> Column:
    """Check whether a row from `parse_lines` has a customer, an order date and positive sales."""
    has_required_fields = (
        F.isnotnull("customer_id") & F.isnotnull("order_date") & F.isnotnull("sales")
    )
    return has_required_fields & (F.col("sales") > 0)


def filter_valid_lines(raw_df: DataFrame) -> DataFrame:
    """Return the valid lines, including duplicates.

    This avoids a shuffle and allows column pruning, so it is the starting point for analyses that are unaffected
    by duplicates, such as cohort retention.
    """
    return parse_lines(raw_df).filter(is_valid())


def clean_transactions(
    raw_df: DataFrame, keep_repeats: bool = False, strict_dates: bool = False
) -> DataFrame:
    """Return the clean lines with all columns. With `strict_dates`, raise an error on any unparseable date."""
    if strict_dates:
        require_parseable_dates(raw_df)
    lines = filter_valid_lines(raw_df)
    return lines if keep_repeats else lines.distinct()


def deduplicate_with_counts(
    lines: DataFrame, columns: Sequence[str], pieces: int = 1
) -> DataFrame:
    """Deduplicate lines, returning the selected `columns` and each line's occurrence count in `copies`.

    Duplicates are defined on all columns, but unselected columns are hashed to a fingerprint first to avoid
    shuffling long product names and notes. A task holds all its distinct lines in memory, so large scan
    partitions are first split into the number of `pieces` given by `bounded_tasks`.
    """
    other_cols = [
        name for name in require_columns(lines, columns).columns if name not in columns
    ]
    projected_df = split_partitions(
        lines.select(*columns, *fingerprint(*other_cols)), pieces
    )
    return (
        projected_df.groupBy(*columns, *FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .drop(*FINGERPRINT_COLUMNS)
    )


def clean_lines(
    raw_df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS, pieces: int = 1
) -> DataFrame:
    """Return the selected `columns` of `clean_transactions`, plus order_ts if present, with a much smaller shuffle."""
    lines = filter_valid_lines(raw_df)
    return deduplicate_with_counts(
        lines, _include_timestamp_column(lines, columns), pieces
    ).drop("copies")


def clean_lines_with_row_id(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `clean_lines`, for input without a row_id: add one that orders lines by first occurrence in the source."""
    source_position = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()
    )
    lines = filter_valid_lines(raw_df.withColumn("row_id", source_position))
    output_cols = _include_timestamp_column(lines, columns)
    projected_df = lines.select(
        "row_id",
        *output_cols,
        *fingerprint(*lines.drop("row_id", *output_cols).columns),
    )
    return (
        projected_df.groupBy(*output_cols, *FINGERPRINT_COLUMNS)
        .agg(F.min("row_id").alias("row_id"))
        .drop(*FINGERPRINT_COLUMNS)
    )


def clean_lines_with_audit_counts(
    raw_df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS, pieces: int = 1
) -> DataFrame:
    """Return `clean_lines` with their `copies`, plus summary rows that count invalid lines, in a single scan.

    Summary rows have a _reason and null data columns; _unreadable_day flags those with an unparseable order date.
    """
    flags = {
        "_reason": _reason(raw_df),
        "_unreadable_day": F.isnull("_day") & ~is_blank(F.col("order_date")),
    }
    lines = parse_lines(raw_df, **flags)
    output_cols = _include_timestamp_column(lines, columns)
    projected_df = lines.select(
        *flags, *output_cols, *fingerprint(*lines.drop(*flags, *output_cols).columns)
    )
    null_if_invalid = [
        f"if(_reason IS NULL, {name}, NULL) AS {name}"
        for name in (*output_cols, *FINGERPRINT_COLUMNS)
    ]
    masked_df = split_partitions(
        projected_df.selectExpr(*flags, *null_if_invalid), pieces
    )
    return (
        masked_df.groupBy(masked_df.columns)
        .agg(F.count("*").alias("copies"))
        .drop(*FINGERPRINT_COLUMNS)
    )


def _include_timestamp_column(lines: DataFrame, columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*columns, *present(lines, ["order_ts"])]))


def find_invalid_lines(raw_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and the first failed validation rule in `reason`."""
    parsers = _build_column_parsers(raw_df)
    parsed_df = with_columns_no_pushdown(
        raw_df, _day=parsers["order_date"], _amount=parsers["sales"]
    )
    return (
        with_columns_no_pushdown(parsed_df, reason=_reason(raw_df))
        .filter(F.isnotnull("reason"))
        .drop("_day", "_amount")
    )


def find_dropped_lines(raw_df: DataFrame) -> DataFrame:
    """Return every row that cleaning drops, with its raw values and the rejection `reason`."""
    return find_invalid_lines(raw_df).unionByName(
        find_duplicate_lines(raw_df).withColumn("reason", F.lit("repeat"))
    )


def find_duplicate_lines(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows that deduplication removes, with their raw values.

    Only the few rows that share a row_id are compared on all columns. Identical rows are pre-aggregated before the
    shuffle, so a line with millions of duplicates costs no more than a single row.
    """
    columns = [quoted_col(name) for name in raw_df.columns]
    candidates = raw_df
    if "row_id" in raw_df.columns:
        # Use the hash of row_id as the join key so that null IDs also match.
        keyed_df = raw_df.withColumn("_key", F.xxhash64("row_id"))
        duplicate_keys = materialize(
            keyed_df.groupBy("_key").count().filter(F.col("count") > 1).select("_key")
        )
        candidates = lookup_join(keyed_df, duplicate_keys, ["_key"], "semi")
    raw_counts = candidates.groupBy(columns).agg(F.count("*").alias("_copies"))
    lines = filter_valid_lines(raw_counts.withColumn("_written", F.struct(columns)))
    dedup_window = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("_written")
    is_first = (F.row_number().over(dedup_window) == 1).cast("int")
    duplicates = lines.select(
        "_written", "_copies", *fingerprint(*lines.drop("_written", "_copies").columns)
    ).select("_written.*", (F.col("_copies") - is_first).alias("_copies"))
    return _explode_duplicates(duplicates.filter(F.col("_copies") > 0))


def _explode_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row `_copies` times, distributing large counts across tasks to avoid skew."""
    copies = F.col("_copies")
    chunks = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_TASK)))
    )
    chunk_size = F.least(copies - F.col("_start"), F.lit(_COPIES_PER_TASK))
    repartitioned_df = chunks.repartition("_start", *REQUIRED_COLUMNS)
    return repartitioned_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).drop("_copies", "_start", "_copy")


def find_unparseable_dates(raw_df: DataFrame) -> DataFrame:
    """Return each non-blank, unparseable date string per column, with its row count and first row ID."""
    row_id = F.col("row_id") if "row_id" in raw_df.columns else F.lit(None).cast("long")
    dtypes = dict(require_columns(raw_df).dtypes)
    date_cols = present(raw_df, DATE_COLUMNS)
    date_strings = [
        (F.col(name) if dtypes[name] == "string" else F.lit("")).alias(name)
        for name in date_cols
    ]
    value_counts = (
        raw_df.select(row_id.alias("row_id"), *date_strings)
        .unpivot("row_id", date_cols, "column_name", "raw_text")
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
    )
    parsed_df = with_columns_no_pushdown(
        value_counts, day=parse_date(F.col("raw_text"))
    )
    return parsed_df.filter(F.isnull("day") & ~is_blank(F.col("raw_text"))).drop("day")


def require_parseable_dates(raw_df: DataFrame) -> None:
    """Raise `UnreadableDatesError` if any date string is unparseable, listing the most frequent invalid values."""
    top_invalid = (
        find_unparseable_dates(raw_df)
        .orderBy(F.desc("row_count"), "column_name", "raw_text")
        .take(5)
    )
    if top_invalid:
        examples = "; ".join(
            f"{row.column_name} {row.raw_text!r} in {row.row_count} row(s)"
            for row in top_invalid
        )
        raise UnreadableDatesError(
            f"The input holds unreadable dates, such as {examples}."
        )


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add the year, month and weekday of order_date, as numbers and English names."""
    order_date = F.col("order_date")
    return lines.withColumns(
        {
            "year": F.year(order_date),
            "month_num": F.month(order_date),
            "month_name": calendar.month_name(F.month(order_date)),
            "month_short": calendar.month_short(F.month(order_date)),
            "year_month": calendar.year_month(order_date),
            "day_name": calendar.day_name(order_date),
        }
    )
