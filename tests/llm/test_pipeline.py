"""Tests that each pipeline stage's output feeds the next. The card number and toxic word are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from patronlens.llm import simhash
from patronlens.sources.tables import read_table
from tests.llm.corpus import documents, preserves_conflicting_columns, generate_text
from tests.support import make_df, collect_tuples


def read_stage_tables(spark, output_dir) -> list:
    return [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def write_tables(spark, data_dir, document_rows, label_rows) -> str:
    corpus = documents(spark, document_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    corpus.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_deduplicates_and_pseudonymizes(spark, tmp_path):
    rows = [
        (n, generate_text(n, 60) + " you grubwick, grubwick!" * (n % 4 == 0))
        for n in range(200)
    ]
    rows += [
        (200, rows[1][1].upper()),
        rows[2],
        (201, None),
        (202, ""),
        (203, "paid 3/7/2023 by 4111111111111111"),
    ]
    data_dir = write_tables(
        spark, tmp_path, rows, [(n, int(n % 4 == 0)) for n in range(200)]
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    filtered_df, deduplicated_df, pseudonymized_df, _ = read_stage_tables(
        spark, f"{tmp_path}/out"
    )
    expected_ids = [(n,) for n in range(200) if n % 4] + [(201,), (203,)]
    assert collect_tuples(filtered_df, "doc_id") == sorted(
        [*expected_ids, (2,), (200,), (202,)]
    )
    assert (
        collect_tuples(deduplicated_df, "doc_id")
        == collect_tuples(pseudonymized_df, "doc_id")
        == collect_tuples(pieces_df, "doc_id")
        == expected_ids
    )
    ((text, n_chars),) = collect_tuples(
        pseudonymized_df.exceptAll(deduplicated_df), "text", "n_chars"
    )
    assert (
        "4111111111111111" not in text
        and "3/7/2023" not in text
        and n_chars == len(text)
    )
    assert preserves_conflicting_columns(pseudonymized_df)


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )


def test_pipeline_on_sample_documents(spark, sample_dir, tmp_path):
    pieces_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    raw_df = read_table(spark, sample_dir, "documents")
    filtered_df, deduplicated_df, pseudonymized_df, _ = read_stage_tables(
        spark, tmp_path
    )
    assert (
        raw_df.dtypes
        == filtered_df.dtypes
        == deduplicated_df.dtypes
        == pseudonymized_df.dtypes
    )
    assert (
        raw_df.count()
        > filtered_df.count()
        > deduplicated_df.count()
        == pseudonymized_df.count()
        > 0.7 * raw_df.count()
    )
    assert collect_tuples(deduplicated_df, "doc_id") == collect_tuples(
        simhash.find_near_duplicate_groups(filtered_df)
        .select("component_id")
        .distinct()
    )
    assert collect_tuples(pieces_df.filter("piece = 0"), "doc_id") == collect_tuples(
        pseudonymized_df, "doc_id"
    )
