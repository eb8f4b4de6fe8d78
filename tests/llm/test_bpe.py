"""Tests that byte-pair encoding and decoding match the tokenizers library."""

import hashlib
import json
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronlens.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    reference_token_ids,
    generate_text,
    tokenizer_file,
)
from tests.support import make_df, read_rows, collect_tuples

MERGES = {
    (0, 0): (0, 3),
    (1, 2): (1, 4),
    (3, 0): (2, 5),
    (0, 1): (3, 6),
    (3, 3): (4, 7),
    (4, 4): (5, 8),
}


@given(st.lists(st.integers(0, 2), max_size=40))
def test_merge_symbols_matches_naive_scan(symbols):
    expected = list(symbols)
    while candidates := [
        (MERGES[pair], i)
        for i, pair in enumerate(zip(expected, expected[1:]))
        if pair in MERGES
    ]:
        (_, merged), i = min(candidates)
        expected[i : i + 2] = [merged]
    assert bpe.merge_symbols(symbols, MERGES) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_matches_reference_on_edge_case_long_and_duplicate_texts(spark, name):
    unicode_sample = " ".join(
        f"a{chr(code)}b" for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000), unicode_sample]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no key")]
    result = bpe.decode(
        bpe.encode(documents(spark, rows), tokenizer_file(name)), tokenizer_file(name)
    )
    actual = result.collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert len(actual) == len(rows) and preserves_conflicting_columns(result)
    assert [row.ids for row in actual] == reference_token_ids(
        [row.text for row in actual], name
    )
    assert all(
        row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
        for row in actual
    )
    assert collect_tuples(
        bpe.encode_and_decode(documents(spark, rows), tokenizer_file(name))
    ) == collect_tuples(result)
    assert name.startswith("word") or all(
        row.decoded == (row.text or "") for row in actual
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    ids = make_df(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, []), (2, [0, None, -5, 99_999, 1])],
    )
    assert collect_tuples(bpe.decode(ids, tokenizer_file()), "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, '! "'),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), tokenizer_file()), tokenizer_file()
        ).count()
        == 0
    )


def test_rejects_tokenizer_with_dropout(spark, tmp_path):
    config = json.loads(Path(tokenizer_file()).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), tmp_path / "dropout.json")


def test_sample_document_digests_match_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    tokenizer = Tokenizer.from_file(tokenizer_file())

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = reference_token_ids(row["text"] for row in rows)
    expected = [
        (row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        for row, ids, decoded in zip(
            rows, encoded, tokenizer.decode_batch(encoded, skip_special_tokens=False)
        )
    ]
    assert collect_tuples(queries.bpe_digests(spark, sample_dir)) == sorted(expected)
