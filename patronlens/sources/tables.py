"""Batch and streaming readers for the input tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.sources.csv_files import read_order_export
from patronlens.sources.folders import HadoopFolder
from patronlens.sources.schemas import (
    DATE_COLUMNS,
    LINE_TYPES,
    SCHEMAS,
    UNTYPED_VALUES,
    present,
    require_columns,
)

FILE_FORMATS = ("parquet", "csv")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the Parquet file or folder for `table` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir`, using its declared schema if it has one."""
    path = table_path(data_dir, table)
    if table == "order_lines":
        return read_order_lines(spark, path)
    return (
        read_with_declared_schema(spark, path, table)
        if table in SCHEMAS
        else spark.read.parquet(path)
    )


def read_with_declared_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at `path` using the declared schema of `table`."""
    return spark.read.schema(SCHEMAS[table]).parquet(str(path))


def read_order_lines(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    column_mapping: Mapping[str, str] | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Read raw order lines from a Parquet table or CSV export and cast them to the declared types.

    Only four columns are required, so column names come from the data; applying the full declared schema
    would silently fill a missing column with nulls. Dates and sales keep their source types, because they
    are parsed during cleaning. A value that fails to cast becomes null, and the original is preserved
    in `UNTYPED_VALUES`.

    file_format: one of `FILE_FORMATS`; inferred from the file extension if omitted.
    column_mapping: maps source column names to canonical names.
    date_format: a Spark datetime pattern for non-default date formats, such as 'd.M.yyyy H:mm'.
    """
    file_format = file_format or (
        "csv" if str(path).lower().endswith((".csv", ".csv.gz")) else "parquet"
    )
    raw_df = (
        spark.read.parquet(str(path))
        if file_format == "parquet"
        else read_order_export(spark, path)
    )
    raw_df = require_columns(
        raw_df.withColumnsRenamed(column_mapping) if column_mapping else raw_df
    )
    if date_format:
        raw_df = _with_iso_dates(raw_df, date_format)
    return _with_declared_types(raw_df)


def _with_declared_types(raw_df: DataFrame) -> DataFrame:
    def cast_column(name: str) -> Column:
        if LINE_TYPES[name] not in ("int", "bigint"):
            return F.col(name).try_cast(LINE_TYPES[name])
        # Accept 2.0 as an integer, but do not truncate 2.5.
        return F.regexp_replace(F.col(name).cast("string"), r"\.0* *\z", "").try_cast(
            LINE_TYPES[name]
        )

    casts = {
        name: cast_column(name)
        for name, source_type in raw_df.dtypes
        if name not in (*DATE_COLUMNS, "sales")
        and LINE_TYPES.get(name, source_type) != source_type
    }
    failures = [
        F.when(casts[name].isNull(), F.col(name)).alias(name)
        for name in casts
        if LINE_TYPES[name] != "string"
    ]
    if failures and not raw_df.select(failures).dropna("all").isEmpty():
        casts[UNTYPED_VALUES] = F.nullif(
            F.to_json(F.struct(failures), {"ignoreNullFields": "true"}), F.lit("{}")
        )
    return raw_df.withColumns(casts) if casts else raw_df


def _with_iso_dates(df: DataFrame, date_format: str) -> DataFrame:
    """Convert dates matching `date_format` to ISO format, leaving the rest to be validated during cleaning.

    The order timestamp is kept in order_ts, so lines that differ only by time of day are not treated as duplicates.
    """

    def parse_ts(name: str) -> Column:
        text, pattern = F.trim(name), F.lit(date_format)
        return F.when(
            F.try_to_timestamp(text, pattern).isNotNull(),
            F.to_timestamp_ntz(text, pattern),
        )

    dates = {
        name: F.coalesce(parse_ts(name).cast("date").cast("string"), name)
        for name in present(df, DATE_COLUMNS)
    }
    return df.withColumns({**dates, "order_ts": parse_ts("order_date")})


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at `path` using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = HadoopFolder(spark, path)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{source.path[:-1]}[{source.path[-1]}]" if source.is_file() else source.path
    )
