"""Pipeline from raw documents to training sequences: toxicity filtering, near-deduplication, pseudonymization, packing.

Every stage takes (spark, docs, sf_dir), where sf_dir is the directory of input tables. All stages except the last
preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import make_run_path, write_table
from patronlens.llm import pseudonyms, queries, simhash, toxicity
from patronlens.llm.tasks import limit_arrow_batch_size
from patronlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled subset of `docs` and drop the documents it flags as toxic."""
    limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each group of near-duplicates."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and update n_chars, since a date without leading zeros may change length."""

    def adjust_n_chars(df: DataFrame, sign: int) -> DataFrame:
        n_chars = F.col("n_chars") + sign * F.coalesce(F.length("text"), F.lit(0))
        return df.withColumn("n_chars", n_chars) if "n_chars" in df.columns else df

    masked_df = pseudonyms.pseudonymize(
        adjust_n_chars(docs, -1), queries.get_pseudonym_secret(spark), found=None
    )
    return adjust_n_chars(masked_df, 1)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    limit_arrow_batch_size(spark)
    return queries.build_packed_chunks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", pseudonymize),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents. Each stage writes a Parquet table under `output`, which the next one reads."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output or make_run_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
