"""Tests for the toxicity classifier's gradients and accuracy on unseen texts. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronlens.llm import queries, toxicity
from patronlens.llm import recurrent_network as network
from patronlens.llm.toxicity_model import TrainingSettings
from patronlens.llm.word_inputs import PADDING, WordFeatures, build_sliding_windows
from patronlens.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import make_df, collect_tuples

FAST_TRAINING = TrainingSettings(steps=80)


def generate_toxic_text(seed: int, suffixes: str = "aeiou") -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 90).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), "grubwick" + rng.choice(suffixes))
    return " ".join(words)


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 90))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(303)] + [
        (5, 1),
        (6, None),
        (None, 1),
    ]
    corpus = documents(
        spark, [*rows, *rows[:9], (300, None), (301, ""), (None, "no key")]
    )
    return toxicity.fit_toxicity(
        corpus, labels(spark, label_rows), training=FAST_TRAINING
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = network.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    word_mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = network.backward(
        weights, network.forward(weights, inputs, word_mask, training=True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = network.forward(weights, inputs, word_mask).logits @ d_logits
            values[index] += 1e-7
            delta = (
                network.forward(weights, inputs, word_mask).logits @ d_logits - baseline
            )
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_sliding_windows_overlap_and_cover_all_words_within_each_text():
    text_indices, windows = build_sliding_windows(
        np.arange(14), np.array([2, 0, 4, 8]), size=4, stride=3
    )
    assert text_indices.tolist() == [0, 2, 3, 3, 3]
    words = [[word for word in window if word != PADDING] for window in windows]
    assert words == [[0, 1], [2, 3, 4, 5], [6, 7, 8, 9], [9, 10, 11, 12], [12, 13]]


def test_words_with_common_prefix_share_character_features():
    features = WordFeatures.of(pa.array(["rété", "", "rétés", "rété"]))
    base, _, suffixed, duplicate = np.split(
        features.characters, features.lengths.cumsum()[:-1]
    )
    assert (
        (base == duplicate).all()
        and (base[:4] == suffixed[:4]).all()
        and (base[4] != suffixed[4]).all()
    )
    assert features.whole[0] == features.whole[3] != features.whole[2]


def test_model_generalizes_to_unseen_texts_and_suffixes(spark, model):
    rows = [
        (n, generate_toxic_text(n, "yz").upper() if n % 2 else generate_text(n, 400))
        for n in range(1000, 1100)
    ]
    scores = collect_tuples(
        toxicity.score_toxicity(documents(spark, rows), model), "doc_id", "score"
    )
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scores) >= 98


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    clean_text = generate_text(7, 60_000)
    toxic_text = generate_toxic_text(7)
    texts = [
        clean_text,
        f"{toxic_text} {clean_text}",
        f"{clean_text} {toxic_text} {clean_text}",
        f"{clean_text} {toxic_text}",
    ]
    corpus = documents(spark, enumerate(texts)).withColumn("score", F.lit("mine"))
    filtered_df = toxicity.drop_toxic(corpus, model)
    assert (
        collect_tuples(filtered_df, "doc_id", "score") == [(0, "mine")]
        and filtered_df.columns == corpus.columns
    )


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no key")]
    single_partition_df, multi_partition_df = (
        toxicity.score_toxicity(documents(spark, rows).repartition(n), model)
        for n in (1, 9)
    )
    scores = [
        score for _, score in collect_tuples(single_partition_df, "doc_id", "score")
    ]
    assert (
        len(scores) == len(rows)
        and scores[1:4] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
    )
    assert [
        score for _, score in collect_tuples(multi_partition_df, "doc_id", "score")
    ] == pytest.approx(scores, abs=1e-5)
    assert (
        preserves_conflicting_columns(single_partition_df)
        and toxicity.score_toxicity(documents(spark, []), model).count() == 0
    )


@pytest.mark.parametrize(
    "marks, is_toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_scores_are_constant_when_training_labels_lack_a_class(spark, marks, is_toxic):
    corpus = documents(spark, [(1, "some words"), (2, "others")])
    constant_model = toxicity.fit_toxicity(corpus, labels(spark, marks))
    first, second = collect_tuples(
        toxicity.score_toxicity(corpus, constant_model), "score"
    )
    assert first == second and (first[0] >= 0.5) == is_toxic


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, is_toxic, _: np.bincount(is_toxic).tolist()
    )
    corpus = documents(
        spark, [(n, f"{n:0{100 if n % 2 else 10}d}") for n in range(200)]
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(999)])
    assert toxicity.fit_toxicity(
        corpus, labels_df, sample_rows=20, sample_bytes=550
    ) == [20, 5]


def test_predicts_held_out_sample_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.7 and positive_rate_by_label[0] <= 0.05

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_tuples(scores_df)
