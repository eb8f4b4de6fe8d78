"""Tests that multi-stage operators return the same result when shuffle outputs are lost mid-run."""

import pytest

from patronlens.llm import queries
from tests.support import assert_same_rows, run_with_shuffle_loss

QUERIES = [
    queries.pack_documents,
    queries.simhash_groups,
    queries.training_shards,
    queries.embedding_duplicates,
    queries.embedding_neighbours,
]


@pytest.mark.parametrize("query", QUERIES)
def test_stage_retries_do_not_change_results(spark, tiny_dir, no_broadcast, query):
    assert_same_rows(
        query(spark, tiny_dir),
        run_with_shuffle_loss(spark, lambda: query(spark, tiny_dir)),
    )
