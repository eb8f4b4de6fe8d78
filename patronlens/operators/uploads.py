"""Validation and profiling of uploaded files: whether a refresh can use them, and what they would contribute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from patronlens.functions.parsing import finite_or_null, parse_number
from patronlens.operators.cleaning import is_valid, parse_lines
from patronlens.sources import uploads
from patronlens.sources.schemas import DIMENSIONS, REQUIRED_COLUMNS

_FILE_METADATA_COLUMNS = (*uploads.FILE_COLUMNS, "width", "missing_columns")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate `parse_upload_records` output per file, returning reporting columns, `copies` and first `position`.

    Records are duplicates if they match on the parsed date, the parsed sales amount and the raw text of every
    other column in the file, including unrecognized ones.
    """

    def raw_field_text(position: Column) -> Column:
        is_parsed = position.isin(
            uploads.field_position("order_date"), uploads.field_position("sales")
        )
        return F.coalesce(F.when(~is_parsed, F.get("fields", position)), F.lit(""))

    raw_fields = F.transform(F.sequence(F.lit(0), F.col("width") - 1), raw_field_text)
    text_columns = {
        name: F.when(uploads.is_loadable(), uploads.field_text(name))
        for name in (*REQUIRED_COLUMNS, *DIMENSIONS)
    }
    extracted = records.withColumns({"others": raw_fields, **text_columns}).select(
        *_FILE_METADATA_COLUMNS,
        *text_columns,
        "position",
        (~uploads.is_header()).alias("is_record"),
        uploads.has_extra_fields().alias("is_rejected"),
        finite_or_null(parse_number(uploads.field_text("profit"))).alias("profit"),
        (uploads.field_position("profit") >= 0).alias("has_profit"),
        *fingerprint("others"),
    )
    grouped = parse_lines(extracted).groupBy(extracted.drop("position").columns)
    return grouped.agg(
        F.count("*").alias("copies"), F.min("position").alias("position")
    )


def validate_uploads(records: DataFrame) -> DataFrame:
    """Return each file's status and its total, rejected and clean record counts from `deduplicate_records` output."""

    def count_flagged_records(flag_column: str) -> Column:
        return F.sum(F.col("copies") * F.col(flag_column).cast("int"))

    files = records.groupBy(*_FILE_METADATA_COLUMNS).agg(
        count_flagged_records("is_record").alias("records"),
        count_flagged_records("is_rejected").alias("rejected_records"),
        F.count_if(is_valid()).alias("clean_lines"),
    )
    status = (
        F.when(F.col("width") == 0, "empty")
        .when(F.isnotnull("missing_columns"), "missing_columns")
        .when(F.col("clean_lines") == 0, "no_clean_lines")
        .otherwise("accepted")
    )
    return files.select(
        *uploads.FILE_COLUMNS,
        status.alias("status"),
        "missing_columns",
        "records",
        "rejected_records",
        "clean_lines",
    )


def upload_null_counts(records: DataFrame) -> DataFrame:
    """Count the empty fields per column of each usable file in `parse_upload_records` output.

    A string aggregate makes Spark sort its input, which here holds a copy of the record for each field. To avoid
    that, fields are counted first and the column name is aggregated only once each column is reduced to two rows.
    """
    usable = records.filter(F.isnull("missing_columns") & ~uploads.has_extra_fields())
    exploded = usable.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    text = F.coalesce(F.get("fields", "place"), F.lit(""))
    empty_counts = exploded.groupBy(
        "file_id", "place", F.when(uploads.is_header(), text).alias("name")
    ).agg(F.count_if(~uploads.is_header() & (text == "")).alias("empty"))
    return (
        empty_counts.groupBy("file_id", "place")
        .agg(F.max("name").alias("column_name"), F.sum("empty").alias("null_count"))
        .drop("place")
    )


def upload_duplicate_counts(records: DataFrame) -> DataFrame:
    """Count the columns, loadable records and exact duplicates per usable file in `parse_upload_records` output."""
    padded_fields = F.concat(
        "fields", F.array_repeat(F.lit(""), F.col("width") - F.size("fields"))
    )
    fingerprints = records.filter(uploads.is_loadable()).select(
        "file_id", "width", *fingerprint(padded_fields)
    )
    totals = fingerprints.groupBy("file_id", F.col("width").alias("column_count")).agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(*FINGERPRINT_COLUMNS).alias("distinct_rows"),
    )
    return totals.withColumn(
        "duplicate_rows", F.col("total_rows") - F.col("distinct_rows")
    )
