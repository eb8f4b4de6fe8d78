"""Tests for row numbering, connected components, the word cache and batching."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from patronlens.llm import tasks
from patronlens.llm.components import connected_components
from patronlens.llm.rows import (
    unwrap_rows,
    with_row_number,
    with_exclusive_prefix_sum,
    wrap_rows,
)
from patronlens.llm.word_cache import WordCache
from tests.llm.corpus import reference_components
from tests.support import make_df, session_settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_prefix_sums_and_row_numbers_handle_multiple_partitions_and_ties(spark):
    df = spark.range(500, numPartitions=5).withColumn("tie", F.least("id", F.lit(100)))
    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        prefix_sum_df, total = with_exclusive_prefix_sum(
            df, ["id"], F.col("id"), "before"
        )
        numbered_df, count = with_row_number(df, ["tie"], "number")
    assert total == sum(range(500)) and collect_tuples(
        prefix_sum_df, "id", "before"
    ) == [(n, sum(range(n))) for n in range(500)]
    assert count == 500 and collect_tuples(numbered_df, "number", "tie") == [
        (n, min(n, 100)) for n in range(500)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((n, 599) for n in range(300, 599))]
    edges += [rng.sample(range(600, 900), 2) for _ in range(150)]
    edges_df = make_df(
        spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges * 2]
    )
    with session_settings(spark, NO_COALESCE_CONF):
        actual = collect_tuples(connected_components(edges_df))
    assert actual == [
        (node, root)
        for node, root in enumerate(reference_components(900, edges))
        if node != root
    ]


def test_word_cache_reuses_cached_values_and_recomputes_evicted_words():
    computed_words = []

    def to_uppercase(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(to_uppercase, max_bytes=200)
    for words in (
        ["a", "bb", "a"],
        ["bb", "ccc"],
        [],
        ["x" * n for n in range(4, 40)],
        ["a", "x" * 39],
    ):
        assert cache.lookup(pa.array(words, pa.string())).to_pylist() == [
            word.upper().encode() for word in words
        ]
    assert (
        computed_words.count("a") == computed_words.count("bb") == 1
        and computed_words.count("x" * 39) == 2
    )


def test_rebatching_never_splits_a_key_across_batches():
    keys = np.repeat(np.arange(6), [1, 9, 2, 2, 30, 1])
    tables = list(tasks.rebatch_by_key(pa.table({"key": keys}).to_batches(4), "key", 5))
    assert pa.concat_tables(tables)["key"].to_pylist() == keys.tolist()
    assert len(tables) > 2 and sum(len(table["key"].unique()) for table in tables) == 6


def test_text_slices_are_bounded_and_preserve_all_rows():
    slices = tasks.iter_text_slices(
        [pa.array(["ab", None, "cd", "a long one", "e"]), pa.array([], pa.string())], 4
    )
    assert [text_slice.to_pylist() for text_slice in slices] == [
        ["ab", "", "cd"],
        ["a long one"],
        ["e"],
    ]


def test_added_column_replaces_existing_column_case_insensitively(spark):
    df = unwrap_rows(
        wrap_rows(
            make_df(spark, "row int, Score int", [(1, 2)]),
            score=F.lit(3),
            spare=F.lit(4),
        ),
        "score",
    )
    assert df.first().asDict() == {"row": 1, "score": 3}
