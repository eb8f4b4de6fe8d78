"""Train a toxicity classifier on labelled documents and use it to score or filter a corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.fingerprint import quoted_col
from patronlens.llm.rows import unwrap_rows, wrap_rows
from patronlens.llm.tasks import WorkerSingleton, iter_text_slices
from patronlens.llm.toxicity_model import (
    TextScorer,
    ToxicityModel,
    TrainingSettings,
    train,
)

TOXIC_FROM = 0.5
# Keep slices small: scoring uses many times more memory than the input text.
_SLICE_BYTES = 1024 * 1024


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 2_000,
    sample_bytes: int = 8_000_000,
    training: TrainingSettings = TrainingSettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a text-only classifier on a stratified sample of the documents labelled 0 or 1 in `labels_df`.

    Each class is capped at `sample_rows` and `sample_bytes`, without truncating texts. Sampling uses a hash of the key,
    so it is independent of partitioning. Texts are deduplicated; null keys, labels and texts are skipped; and a key
    with conflicting labels is treated as toxic. If either class is missing, the model predicts a constant score.
    """
    texts_df = documents_df.select(
        quoted_col(key).alias("key"), quoted_col(text).cast("string").alias("text")
    )
    valid_labels_df = labels_df.select(
        quoted_col(key).alias("key"), quoted_col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels_df = (
        valid_labels_df.groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("key").distinct(), "key")
    )
    hashed_df = valid_labels_df.withColumn("draw", F.xxhash64("key"))
    non_toxic_df, toxic_df = (
        hashed_df.filter(F.col("label") == value).orderBy("draw").limit(sample_rows)
        for value in (0, 1)
    )

    # Safe to broadcast: at most 2 * sample_rows keys remain.
    sample_df = texts_df.join(F.broadcast(non_toxic_df.union(toxic_df)), "key").filter(
        F.octet_length("text") <= sample_bytes
    )
    sample_df = sample_df.groupBy("text").agg(
        F.max("label").alias("label"), F.min("draw").alias("draw")
    )
    label_window = Window.partitionBy("label").orderBy("draw", "text")
    sample_df = sample_df.withColumn(
        "bytes", F.sum(F.octet_length("text")).over(label_window)
    )
    sample_table = (
        sample_df.filter(F.col("bytes") <= sample_bytes).toArrow().sort_by("text")
    )
    return train(
        sample_table["text"].cast(pa.string()).combine_chunks(),
        sample_table["label"].to_numpy() == 1,
        training,
    )


def score_toxicity(
    documents_df: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add or replace the `output` column with the maximum toxicity score (0 to 1) over the text's sliding windows.

    The windows overlap and cover the full text, whatever its length. Texts that are null or have no words score 0.
    All rows are preserved, and no shuffle is required.
    """
    training = model.training
    # The broadcast size is bounded: model size depends only on the settings, not on the training data.
    scorer = WorkerSingleton(
        documents_df.sparkSession,
        lambda *params: TextScorer(ToxicityModel(*params, training)),
        model.table,
        model.weights,
    )

    @F.arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(scorer.get(), iter_text_slices(batches, _SLICE_BYTES))

    # Mark the UDF nondeterministic so Catalyst does not evaluate it twice when the score is filtered downstream.
    return documents_df.withColumn(
        output, toxicity_udf.asNondeterministic()(quoted_col(text).cast("string"))
    )


def drop_toxic(
    documents_df: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXIC_FROM,
    text: str = "text",
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, preserving the input columns."""
    return unwrap_rows(
        score_toxicity(wrap_rows(documents_df, text=quoted_col(text)), model).filter(
            F.col("score") < threshold
        )
    )
