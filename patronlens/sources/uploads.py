"""Read and parse uploaded CSV files, each with its own header.

Spark's CSV reader requires a path and a single schema for all files. Uploads vary in column order and
count and may be stored in a binary table column, so they are parsed with `csv_records` instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import materialize, create_local_df
from patronlens.operators.joins import lookup_join
from patronlens.sources.csv_records import (
    parse_fields,
    read_blocks,
    record_chunks,
    split_into_records,
)
from patronlens.sources.schemas import CSV_HEADERS, REQUIRED_COLUMNS

FILE_COLUMNS = ("file_id", "source_id", "uploaded_at")

_CSV_DISCOVERY_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[cC][sS][vV]",
}


def list_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """List the `FILE_COLUMNS`, file_name and modified of the CSV files under `path` without reading their contents.

    Each folder is one source. Replacing a file changes its file_id. Empty files have null timestamps.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(**_CSV_DISCOVERY_OPTIONS)
        .load(str(path))
    )
    metadata_df = files_df.select("_metadata.file_path", "modificationTime", "length")
    non_empty_df = _with_file_metadata(
        metadata_df.toDF("file_name", "modified", "size")
    )
    # Spark lists empty files but returns no rows for them, and they still need to be reported.
    paths_df = create_local_df(
        spark, [{"file_name": uri} for uri in files_df.inputFiles()], "file_name string"
    )
    listing_df = _with_file_metadata(
        paths_df.withColumns(
            {"modified": F.lit(None).cast("timestamp"), "size": F.lit(0)}
        )
    )
    return non_empty_df.unionByName(listing_df.join(non_empty_df, "file_name", "anti"))


def read_upload_folder(
    spark: SparkSession, path: str, listing_df: DataFrame | None = None
) -> DataFrame:
    """Read the CSV files under `path`, or only those in `listing_df`, as upload_files-style rows, one per block.

    Files older than the oldest listed file are not opened.
    """
    listing_df = materialize(
        list_upload_folder(spark, path) if listing_df is None else listing_df
    )
    min_modified = listing_df.agg(F.unix_micros(F.min("modified"))).first()[0]
    blocks_df = _with_file_metadata(
        read_blocks(
            spark,
            str(path),
            F.timestamp_micros(F.lit(min_modified).cast("long")),
            **_CSV_DISCOVERY_OPTIONS,
        )
    )
    empty_files_df = listing_df.filter(F.isnull("modified")).withColumns(
        {"position": F.lit(0).cast("long"), "content": F.lit(b"")}
    )
    listed_blocks_df = lookup_join(
        blocks_df, listing_df.select("file_id"), ["file_id"], "semi"
    )
    return listed_blocks_df.unionByName(empty_files_df).select(
        *FILE_COLUMNS, "file_name", "position", "content"
    )


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    normalized_path = F.regexp_replace("file_name", ":///", ":/")
    return files_df.withColumns(
        {
            "file_id": F.xxhash64(normalized_path, "modified", "size"),
            "source_id": F.xxhash64(F.regexp_replace(normalized_path, "/[^/]*$", "")),
            "uploaded_at": F.convert_timezone(None, F.lit("UTC"), "modified"),
            "file_name": normalized_path,
        }
    ).drop("size")


def parse_upload_records(files_df: DataFrame) -> DataFrame:
    """Parse each file into materialized records with their `fields`, `FILE_COLUMNS` and header metadata.

    positions: the header index of each canonical column; see `field_position`.
    width: the number of header fields, or 0 if there is no header.
    missing_columns: a comma-separated list of missing required headers, or null.
    """
    position = (
        F.col("position")
        if "position" in files_df.columns
        else F.lit(0).cast("long").alias("position")
    )
    missing_headers = F.array_except(
        F.lit([CSV_HEADERS[name] for name in REQUIRED_COLUMNS]), "header"
    )
    positions = F.transform(
        F.lit(list(CSV_HEADERS.values())),
        lambda name: F.array_position("header", name) - 1,
    )
    with record_chunks(
        files_df.select(*FILE_COLUMNS, position, "content"), spread=True
    ) as chunks_df:
        records_df = split_into_records(
            chunks_df.select(
                *FILE_COLUMNS,
                "position",
                "text",
                F.size("header").alias("width"),
                F.nullif(F.array_join(missing_headers, ","), F.lit("")).alias(
                    "missing_columns"
                ),
                positions.cast("array<int>").alias("positions"),
            )
        )
        return materialize(
            records_df.withColumn("fields", parse_fields(F.col("record")))
        )


def field_position(name: str) -> Column:
    """Return the zero-based index of a canonical column in a record's `fields`, or -1 if the file lacks it."""
    return F.get("positions", list(CSV_HEADERS).index(name))


def field_text(name: str) -> Column:
    """Return the raw text of a canonical column, or null if it is empty, missing or past the end of the record."""
    return F.nullif(F.get("fields", field_position(name)), F.lit(""))


def is_header() -> Column:
    return F.col("position") == 0


def has_extra_fields() -> Column:
    return ~is_header() & (F.size("fields") > F.col("width"))


def is_loadable() -> Column:
    """Check that a `parse_upload_records` row is a data record with all required headers and no extra fields."""
    return ~is_header() & F.isnull("missing_columns") & ~has_extra_fields()


def extract_order_lines(records_df: DataFrame) -> DataFrame:
    """Return loadable records as raw order lines with their file_id. All twenty columns are unparsed strings."""
    return records_df.filter(is_loadable()).select(
        "file_id", *(field_text(name).alias(name) for name in CSV_HEADERS)
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return rejected records with a reason. A rejected file is represented by its header at position 0."""
    reason = (
        F.when(F.col("width") == 0, "empty")
        .when(F.isnotnull("missing_columns"), F.when(is_header(), "missing_columns"))
        .when(has_extra_fields(), "too_many_fields")
    )
    flagged_df = records_df.select(
        *FILE_COLUMNS, "position", "record", reason.alias("reason"), "missing_columns"
    )
    return flagged_df.filter(F.isnotnull("reason"))
