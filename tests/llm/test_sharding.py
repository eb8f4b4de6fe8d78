"""Tests that the Maglev lookup table is balanced and stable, and that shard assignment needs no shuffle."""

from collections import Counter

import pytest

from patronlens.llm import queries, sharding
from patronlens.llm.sharding import build_maglev_table, shard_names
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, preserves_conflicting_columns
from tests.support import read_rows, collect_tuples


def slot_owners(names: list[str], num_slots: int = 10_007) -> list[str]:
    return [names[shard_index] for shard_index in build_maglev_table(names, num_slots)]


def test_slots_are_balanced_and_independent_of_name_order():
    names = shard_names(37)
    assert set(Counter(slot_owners(names)).values()) == {270, 271}
    assert slot_owners(names) == slot_owners(names[::-1])


def test_removing_shard_reassigns_few_slots_of_other_shards():
    names = shard_names(20)
    pairs = zip(slot_owners(names), slot_owners(names[:7] + names[8:]))
    assert (
        sum(before != after for before, after in pairs if before != names[7])
        < 0.02 * 10_007
    )


@pytest.mark.parametrize(
    "names, slots", [([], 7), (["a", "a"], 7), (["a"], 9), (["a", "b", "c"], 2)]
)
def test_rejects_invalid_settings(names, slots):
    with pytest.raises(ValueError):
        build_maglev_table(names, slots)


def test_edge_case_rows_are_assigned_by_lookup_table_and_written_intact(
    spark, tmp_path
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "x"), (None, "y")]
    names = shard_names(5)
    written_df = sharding.write_shards(
        sharding.assign_shards(documents(spark, rows), names, slots=101),
        f"{tmp_path}/out",
    )
    assert Counter(collect_tuples(written_df, "doc_id", "text")) == Counter(
        rows
    ) and preserves_conflicting_columns(written_df)
    for key_hash, slot, shard in written_df.selectExpr(
        "xxhash64(doc_id)", "slot", "shard"
    ).collect():
        assert slot == key_hash % 101 and shard == slot_owners(names, 101)[slot]


def test_empty_input(spark, tmp_path):
    assert (
        sharding.write_shards(
            sharding.assign_shards(documents(spark, []), ["a"]), f"{tmp_path}/out"
        ).count()
        == 0
    )


def test_assignment_uses_broadcast_join_without_python_udfs_or_shuffle(spark):
    plan = (
        sharding.assign_shards(spark.range(9), ["a", "b"], "id", 7)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_every_sample_document_is_written_once(spark, sample_dir):
    written_df = queries.shard_documents(spark, sample_dir)
    rows = read_rows(sample_dir, "documents")
    assert collect_tuples(written_df, "doc_id", "text") == sorted(
        (row["doc_id"], row["text"]) for row in rows
    )
    assert written_df.select("shard").distinct().count() == queries.NUM_SHARDS
