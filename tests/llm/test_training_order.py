"""Tests that binary shards store the full token stream in shuffled order at seekable offsets."""

from pathlib import Path

import numpy as np
import pytest

from patronlens.llm import queries
from patronlens.llm.training_order import (
    FeistelPermutation,
    read_layout,
    read_sequences,
    write_training_order,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    tokenizer_file,
)
from tests.support import read_rows, session_settings, collect_tuples

ROWS = [
    (None, "no key"),
    *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 40 * n) for n in range(12))]),
]


def write(corpus, output_dir: Path, shuffle_key: str = "first", end_id: int = 7):
    return write_training_order(
        corpus, tokenizer_file(), str(output_dir), shuffle_key, end_id, 32, 50
    )


def read_shard_files(output_dir: Path, num_shards: int) -> list[bytes]:
    return [
        path.read_bytes()
        for (path,) in (
            output_dir.glob(f"shards/shard={n}/part-*") for n in range(num_shards)
        )
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    slots = permutation.forward(values)
    assert (
        sorted(slots) == values.tolist()
        and permutation.backward(slots).tolist() == values.tolist()
    )


def test_permutation_is_pseudorandom_and_depends_on_key():
    values = np.arange(10_000)
    first, second = (
        FeistelPermutation(len(values), key).forward(values) for key in ("a", "b")
    )
    assert (
        np.abs(
            np.corrcoef([values, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )


@pytest.mark.parametrize("end_id, dtype", [(7, "<u2"), (70_000, "<u4")])
def test_seeking_to_each_slot_reconstructs_token_stream(spark, tmp_path, end_id, dtype):
    layout = write(documents(spark, ROWS + ROWS[3:6]), tmp_path, end_id=end_id)
    expected = [[*ids, end_id] for ids in reference_token_ids(text for _, text in ROWS)]
    shard_bytes, stream = read_shard_files(tmp_path, layout.shards), []
    for slot in layout.slots.forward(np.arange(layout.sequences)):
        shard, offset = layout.locate(slot)
        stream += np.frombuffer(shard_bytes[shard], dtype, 32, offset).tolist()
    assert layout == read_layout(spark, str(tmp_path)) and layout.shards > 3
    assert stream == sum(expected, []) + [end_id] * (-layout.tokens % 32)
    assert sum(map(len, shard_bytes)) == layout.sequences * layout.stride
    index = collect_tuples(spark.read.parquet(f"{tmp_path}/documents"))
    assert [stream[start : start + count] for _, start, count in index] == expected


def test_shard_bytes_depend_on_shuffle_key_but_not_partitioning(
    spark, tmp_path, no_broadcast
):
    runs = {"a": (1, "first"), "b": (7, "first"), "c": (1, "second")}
    shard_bytes = {}
    for name, (num_partitions, shuffle_key) in runs.items():
        layout = write(
            documents(spark, ROWS).repartition(num_partitions),
            tmp_path / name,
            shuffle_key,
        )
        shard_bytes[name] = read_shard_files(tmp_path / name, layout.shards)
    assert shard_bytes["a"] == shard_bytes["b"] != shard_bytes["c"]


def test_deduplicates_rows_across_partitions_and_batches(spark, tmp_path):
    distinct_rows = [
        *ROWS,
        (3, "another text under the same key"),
        (None, "nor has this one a key"),
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    expected_layout = write(documents(spark, distinct_rows), tmp_path / "once")
    with session_settings(spark, small_batch_conf):
        actual_layout = write(
            documents(spark, distinct_rows + [ROWS[15]] * 300).repartition(9),
            tmp_path / "repeated",
        )
    indexes = [
        collect_tuples(spark.read.parquet(f"{tmp_path}/{name}/documents"))
        for name in ("once", "repeated")
    ]
    assert (
        actual_layout == expected_layout
        and indexes[0] == indexes[1]
        and len(indexes[0]) == len(distinct_rows)
    )
    assert read_shard_files(
        tmp_path / "repeated", expected_layout.shards
    ) == read_shard_files(tmp_path / "once", expected_layout.shards)


def test_token_ids_are_sent_to_python_once_across_all_passes(
    spark, tmp_path, monkeypatch
):
    corpus, input_columns = documents(spark, ROWS), []
    map_in_arrow = type(corpus).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_columns.extend(df.columns)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(corpus), "mapInArrow", spy_map_in_arrow)
    assert write(corpus, tmp_path).shards > 3 and input_columns.count("ids") == 1


def test_reading_resumes_mid_shard(spark, tmp_path):
    layout = write(documents(spark, ROWS), tmp_path)
    all_sequences = collect_tuples(read_sequences(spark, str(tmp_path)))
    assert [row[0] for row in all_sequences] == list(range(layout.sequences))
    for slot in (73, layout.sequences, layout.sequences + 3):
        assert (
            collect_tuples(read_sequences(spark, str(tmp_path), slot))
            == all_sequences[slot:]
        )


def test_empty_input(spark, tmp_path):
    assert (
        write(documents(spark, []), tmp_path).shards == 0
        and read_sequences(spark, str(tmp_path)).count() == 0
    )


def test_all_sample_document_tokens_are_written(spark, tiny_dir):
    total_tokens = sum(
        len(ids) + 1
        for ids in reference_token_ids(
            row["text"] for row in read_rows(tiny_dir, "documents")
        )
    )
    records = collect_tuples(
        queries.training_shards(spark, tiny_dir), "sequence", "n_tokens"
    )
    assert records == [
        (n, min(2048, total_tokens - start))
        for n, start in enumerate(range(0, total_tokens, 2048))
    ]
