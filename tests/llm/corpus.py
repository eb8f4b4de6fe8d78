"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "size",
    "rank",
    "values",
    "tokens",
    "owner",
    "_salt",
    "_range",
    "a.b",
)

# Covers unusual whitespace, combining marks, special case mappings, control bytes and special-token strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "it's  DON'T we'll\u00a0x\u2003y\x85z\x1c\x1fq",
    "e\u0301 \u0301e ΟΔΟΣ İstanbul ǅ ẞ ﬁ",
    "日本語のテキスト 👩‍👩‍👧 ٣٤ ²½ 12345",
    "nul\x00byte \ufeff\u200b \U0001e4d0\U000e0041",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "a" * 5001,
    "!?" * 300,
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: Iterable[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ne", "ri", "so", "mul", "pe", "dan", "ko", "ur", "vi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (vec_id, embedding) DataFrame with the same partitioning and extra columns as `documents`."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def preserves_conflicting_columns(result: DataFrame) -> bool:
    return all(
        row[name] == "mine" for row in result.collect() for name in CONFLICTING_COLUMNS
    )


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
