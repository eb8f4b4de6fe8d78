"""Parse Latin-1 CSV files of any size into records and fields, using multiple tasks per file.

Fields are comma-delimited and records end with LF or CRLF. Quoted fields may contain commas, line breaks and doubled
quotes. Spark's CSV reader uses a single task for such a file, because it cannot tell whether an input split starts
inside quotes. This module splits each file into chunks at line boundaries and computes each chunk's final quote
state for both possible initial states. These transitions determine the actual initial state of every chunk. If a
chunk starts mid-record, that fragment is moved to the chunk where the record began.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlens.execution import materialize, get_parallelism, staged
from patronlens.operators.joins import lookup_join, measure_bytes

ENCODING = "ISO-8859-1"
# Target chunk size when distributing a single-block file across tasks. Otherwise, chunks are eight times as large.
CHUNK_BYTES = 32 * 1024
# Spark reads thousands of Parquet rows per batch, so chunk-sized rows need small row groups.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size.row.check.min": 8,
}

# Possessive quantifiers keep matching linear and avoid stack growth, regardless of field length. A stray or
# unclosed quote is treated as a literal character.
_TO_CLOSING_QUOTE = r'(?:[^"]+|"")*+"'
_FIELD = rf'(?:"{_TO_CLOSING_QUOTE})?+(?:[^,\r\n]+|\r(?!\n))*+'
# Within a chunk, a quote that opens a field must be closed; any other quote is a literal character.
_QUOTED = rf'(?:(?<=[^,\n])"|"{_TO_CLOSING_QUOTE})'
_RECORD = rf'((?:[^"\r\n]+|{_QUOTED}|"|\r(?!\n))*+)(?:(?:\r?\n)++|\z)'
_ENDS_OUTSIDE = rf'(?:[^"]+|{_QUOTED})*+\z'
_REST_OF_RECORD = rf'\A{_TO_CLOSING_QUOTE}(?:[^"\n]+|{_QUOTED})*+(?:\n|\z)'


def read_blocks(
    spark: SparkSession, path: str, since: Column | None = None, **options: object
) -> DataFrame:
    """Read files of any size as blocks of complete lines: file_name, modified, size, position and content.

    `position` is 0 for the first block of a file and increases in file order. Empty files produce no blocks, and
    files last modified before `since` are not opened.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split_id, position = None, 0
        for batch in batches:
            split_ids = batch["range"].to_numpy()
            start_rows = [
                0,
                *(np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1).tolist(),
            ]
            for start_row, end_row in zip(start_rows, [*start_rows[1:], len(batch)]):
                if split_ids[start_row] != last_split_id:
                    # Every input split after a file's first skips at least its starting byte.
                    split_offset = batch["position"][start_row].as_py()
                    last_split_id = split_ids[start_row]
                    position = split_offset and split_offset + 1
                content = b"\n".join(
                    [*batch["content"][start_row:end_row].to_pylist(), b""]
                )
                yield _build_chunk_batch(
                    batch.drop_columns("range"), [(start_row, position, content)]
                )
                position += len(content)

    lines = (
        spark.read.options(**options)
        .text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_block_start").alias("position"),
            F.col("value").cast("binary").alias("content"),
        )
    )
    if since is not None:
        lines = lines.filter(F.col("modified") >= since)
    return lines.withColumn("range", F.xxhash64("file_name", "position")).mapInArrow(
        concat_lines, lines.schema
    )


@contextmanager
def record_chunks(blocks: DataFrame, spread: bool = False) -> Iterator[DataFrame]:
    """Yield a DataFrame of record-aligned chunks, each with its `text`, `position` and file's `header` fields.

    `blocks` must have file_id and any other file metadata columns, which are preserved, followed by position and
    content. If a block may be an entire file, set `spread` to repartition its chunks across all tasks. The DataFrame
    is only readable inside the context.
    """
    chunk_size = CHUNK_BYTES if spread else 8 * CHUNK_BYTES
    chunks = blocks.mapInArrow(
        lambda batches: _split_at_line_boundaries(batches, chunk_size), blocks.schema
    )
    if spread:
        chunks = chunks.repartition(
            get_parallelism(blocks.sparkSession), "file_id", "position"
        )
    text = F.col("text")
    annotated = (
        chunks.withColumn("text", F.decode("content", ENCODING))
        .drop("content")
        .withColumn(
            "quoting",
            F.struct(
                (~text.rlike(rf"\A{_ENDS_OUTSIDE}")).alias("opens"),
                (~text.rlike(rf"\A{_TO_CLOSING_QUOTE}{_ENDS_OUTSIDE}")).alias(
                    "stays_open"
                ),
                text.rlike(rf"\A{_TO_CLOSING_QUOTE}").alias("can_close"),
                F.length(F.regexp_extract(text, _REST_OF_RECORD, 0)).alias(
                    "rest_of_record"
                ),
                F.length(text).alias("length"),
            ),
        )
    )
    with staged(annotated, **_SMALL_ROW_GROUPS) as staged_chunks:
        aligned = _realign_chunk_boundaries(
            staged_chunks.drop("quoting"),
            materialize(_find_chunks_starting_in_quotes(staged_chunks)),
        )
        first_record = F.regexp_extract("text", _RECORD, 1)
        header = (
            F.when(first_record != "", parse_fields(first_record))
            .otherwise(F.array())
            .alias("header")
        )
        yield lookup_join(
            aligned,
            materialize(aligned.filter("position = 0").select("file_id", header)),
            ["file_id"],
        )


def split_into_records(chunks: DataFrame) -> DataFrame:
    """Explode each chunk's `text` into one row per raw `record`, with its `position`.

    The header is at position 0, and positions increase in file order. Even an empty file gets a header row. Empty
    lines are skipped.
    """
    exploded = chunks.select(
        "*",
        F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD))).alias(
            "number", "record"
        ),
    )
    records = exploded.withColumn("position", F.col("position") + F.col("number")).drop(
        "text", "number"
    )
    return records.filter("position = 0 OR record != ''")


def parse_fields(record: Column) -> Column:
    """Split a record with any number of fields into an array of unquoted values."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _split_at_line_boundaries(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for row_index, (position, content) in enumerate(
            zip(batch["position"].to_pylist(), batch["content"].to_pylist())
        ):
            content, offsets = content if position else content.lstrip(b"\r\n"), [0]
            while len(offsets) == 1 or offsets[-1] < len(content):
                offsets.append(
                    content.find(b"\n", offsets[-1] + size) + 1 or len(content)
                )
            chunks += [
                (row_index, position + start, content[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
        yield _build_chunk_batch(batch, chunks)


def _build_chunk_batch(
    batch: pa.RecordBatch, pieces: list[tuple[int, int, bytes]]
) -> pa.RecordBatch:
    """Build a batch from (row index, position, content) tuples, copying other columns from that row of `batch`."""
    row_indices, positions, contents = zip(*pieces)
    metadata = batch.drop_columns(["position", "content"]).take(list(row_indices))
    return metadata.append_column("position", pa.array(positions)).append_column(
        "content", pa.array(contents)
    )


def _find_chunks_starting_in_quotes(chunks: DataFrame) -> DataFrame:
    """Find chunks whose first `moved` characters belong to a record that began in the chunk at position `owner`.

    Each chunk either resets the quote state to a fixed value, preserves it or toggles it. A chunk's state is thus
    the value at the last reset, flipped once per subsequent toggle. The windows hold only one row per chunk.
    """
    asc_window, desc_window = (
        Window.partitionBy("file_id").orderBy(direction("position"))
        for direction in (F.asc, F.desc)
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    fragment_length = F.nullif("rest_of_record", F.lit(0))
    states = chunks.select("file_id", "position", "quoting.*")
    states = states.withColumn(
        "swaps", F.count_if(opens & ~stays_open).over(asc_window)
    )
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") + F.col("swaps")),
        ignorenulls=True,
    ).over(asc_window)
    states = states.withColumn(
        "ends_inside", (F.coalesce(last_reset, F.lit(0)) + F.col("swaps")) % 2 == 1
    )
    starts_in_quotes = F.lag("ends_inside", 1, False).over(asc_window) & F.bool_or(
        "can_close"
    ).over(desc_window)
    candidate_owner = F.when(
        ~F.col("is_inside") | fragment_length.isNotNull(), F.col("position")
    )
    owner = F.max(candidate_owner).over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    states = states.withColumn("is_inside", starts_in_quotes).withColumn("owner", owner)
    return states.filter("is_inside").select(
        "file_id",
        "position",
        "owner",
        F.coalesce(fragment_length, "length").alias("moved"),
    )


def _realign_chunk_boundaries(chunks: DataFrame, continuations: DataFrame) -> DataFrame:
    size_bytes = measure_bytes(continuations)
    join_keys = ["file_id", "position"]
    if not size_bytes:
        return chunks
    annotated = lookup_join(chunks, continuations, join_keys, "left", size_bytes)
    fragments = F.sort_array(
        F.collect_list(F.struct("position", F.left("text", "moved").alias("text")))
    )
    suffixes = (
        annotated.dropna(subset="owner")
        .groupBy("file_id", "owner")
        .agg(F.array_join(fragments["text"], ""))
    )
    with_suffixes = lookup_join(
        annotated, materialize(suffixes.toDF(*join_keys, "ending")), join_keys, "left"
    )
    remaining_text = F.substr("text", F.coalesce("moved", F.lit(0)) + 1)
    return with_suffixes.withColumn(
        "text", F.concat_ws("", remaining_text, "ending")
    ).select(chunks.columns)
