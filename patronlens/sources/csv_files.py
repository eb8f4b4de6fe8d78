"""CSV reader for Latin-1 order exports and writer for UTF-8 result tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.errors import InputError
from patronlens.execution import (
    with_columns_no_pushdown,
    make_run_path,
    get_parallelism,
    write_table,
)
from patronlens.functions.fingerprint import quoted_col
from patronlens.sources.csv_records import (
    parse_fields,
    read_blocks,
    record_chunks,
    split_into_records,
)
from patronlens.sources.schemas import CSV_HEADERS, OVERLONG_RECORD

log = logging.getLogger(__name__)

# Escape quotes by doubling them rather than with a backslash, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_order_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an order export as string columns with canonical names; unknown columns keep their source names.

    All files at `path` must share one header; use `sources.uploads` if they differ. The files are parsed once and
    staged as a table in the shared directory. Records with too few fields are padded with nulls. Records with too
    many cannot be parsed reliably, so every field is set to null and the raw record is stored in `OVERLONG_RECORD`.
    That column is present only if such records exist.
    """
    blocks = read_blocks(spark, str(path)).select(
        F.col("file_name").alias("file_id"), "position", "content"
    )
    with record_chunks(blocks) as chunks:
        headers = [
            row.header
            for row in chunks.filter("position = 0").select("header").distinct().take(2)
        ]
        if len(headers) > 1:
            raise InputError(
                f"The files at {path} differ in their headers, such as {headers[0]} and {headers[1]}."
            )
        column_names = _normalize_header(headers[0] if headers else [])
        chunks = chunks.drop("header")
        if "row_id" not in column_names:
            # Without row_id, the original file order can only be recovered from the stored row order.
            sort_keys = ("file_id", "position")
            chunks = chunks.repartitionByRange(
                get_parallelism(spark), *sort_keys
            ).sortWithinPartitions(*sort_keys)
        parsed = _parse_records(
            split_into_records(chunks).filter("position > 0"), column_names
        )
        export = write_table(parsed, make_run_path(spark, "export"), "records")
    return (
        export.drop(OVERLONG_RECORD)
        if export.dropna(subset=OVERLONG_RECORD).isEmpty()
        else export
    )


def _parse_records(records: DataFrame, column_names: list[str]) -> DataFrame:
    """Parse records into known columns with `from_csv`, counting fields only for those it flags as corrupt."""
    schema = ", ".join(
        f"{name} string"
        for name in (*(f"c{index}" for index in range(len(column_names))), "flagged")
    )
    options = {"escape": '"', "columnNameOfCorruptRecord": "flagged"}
    parsed = with_columns_no_pushdown(
        records.select("record"), row=F.from_csv("record", schema, options)
    )
    fits_schema = F.isnull("row.flagged") | (
        F.size(parse_fields(F.col("record"))) <= len(column_names)
    )
    validated = with_columns_no_pushdown(parsed, fits=fits_schema)
    fields = [
        F.when(F.col("fits"), F.col(f"row.c{index}")).alias(name)
        for index, name in enumerate(column_names)
    ]
    return validated.select(
        *fields, F.when(~F.col("fits"), F.col("record")).alias(OVERLONG_RECORD)
    )


def _normalize_header(header: list[str]) -> list[str]:
    """Map header fields to canonical column names, suffixing blank or duplicate names with their index."""
    header_to_column = {source_name: name for name, source_name in CSV_HEADERS.items()}
    column_names = []
    for index, field in enumerate(header):
        name = header_to_column.get(field, field)
        column_names.append(
            name
            if name and name.lower() not in map(str.lower, column_names)
            else f"{name}_{index}"
        )
    return column_names


def write_csv(
    df: DataFrame, output_dir: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the CSV table `name` in `output_dir` and read it back, leaving the rest of the directory untouched.

    Every part file has a header. Nulls are written as empty fields, empty strings as `""` and arrays as JSON.
    The output is partitioned by the `by` columns, if any.
    """
    path = f"{output_dir}/{name}"
    json_columns = {
        column: F.to_json(column)
        for column, data_type in df.dtypes
        if data_type.startswith("array")
    }
    df = df.withColumns(json_columns) if json_columns else df
    df.write.options(**_CSV_OPTIONS, lineSep="\n").mode("overwrite").partitionBy(
        *by
    ).csv(path)
    log.info("Wrote %s.", path)
    # With the default nullValue, quoted empty strings would also be read as null.
    reader = df.sparkSession.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, nullValue="\0null\0"
    )
    return (
        reader.schema(df.schema)
        .csv(path)
        .select([quoted_col(column) for column in df.columns])
    )
