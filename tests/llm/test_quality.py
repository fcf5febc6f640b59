"""Tests for the label model against known accuracies and the classifier against held-out labels."""

import numpy as np
import pytest

from hyetal.llm import quality
from hyetal.llm.label_model import LabelModel
from hyetal.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    table,
)
from tests.rows import collect_sorted_rows


def generate_low_quality_text(seed: int) -> str:
    """Generate prose corrupted in one of four ways, selected by the seed."""
    words = generate_prose(seed, 80).split()
    variants = [
        " ~ ".join(words),
        " ".join(f"{word}@@" for word in words),
        " ".join(f"{word.upper()}!!!" for word in words),
        " ".join(word for word in words[:8] for _ in range(10)),
    ]
    return variants[seed % 4]


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.6, 0.85])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.55, 0.75])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((100_000, 5)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((100_000, 5)) < 0.8
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    is_good = true_labels[:, 0] > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.02
    )


def test_held_out_accuracy(spark, medium_inputs):
    docs_df = read_table(spark, medium_inputs, "documents")
    labels_df = spark.read.parquet(f"{medium_inputs}/labels.parquet")
    classifier = quality.fit_classifier(docs_df.join(labels_df, "doc_id", "left_anti"))
    predictions_df = docs_df.join(labels_df, "doc_id").select(
        "quality", classifier.score() >= quality.THRESHOLD
    )
    is_good, predicted_good = np.array(collect_sorted_rows(predictions_df), bool).T
    assert (
        predicted_good[is_good].mean() >= 0.99
        and predicted_good[~is_good].mean() <= 0.05
    )


def test_fit_on_small_sample_is_accurate_and_independent_of_partitioning(spark):
    texts = [generate_prose(seed, 1 + seed % 150) for seed in range(600)] + [
        generate_low_quality_text(seed) for seed in range(200)
    ]
    docs_df = make_documents(spark, texts)
    classifier = quality.fit_classifier(docs_df, sample_size=250)
    retained_ids = collect_sorted_rows(
        docs_df.filter(classifier.score() >= quality.THRESHOLD), "doc_id"
    )
    assert retained_ids == [(doc_id,) for doc_id in range(600)]
    single_partition_classifier = quality.fit_classifier(
        docs_df.coalesce(1), sample_size=250
    )
    assert np.array_equal(single_partition_classifier.weights, classifier.weights)


def test_clean_corpus_retains_all_rows_and_columns(spark):
    rows = [
        (seed % 50 or None, generate_prose(seed % 90, 3 + seed % 90))
        for seed in range(100)
    ]
    docs_df = table(spark, rows)
    assert collect_sorted_rows(
        quality.drop_low_quality(docs_df)
    ) == collect_sorted_rows(docs_df)


def test_blank_texts_score_zero_and_long_texts_are_not_truncated(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 200_000),
        generate_prose(0, 5000) + f" {generate_low_quality_text(1)}" * 2000,
    ]
    texts += [generate_prose(seed, 80) for seed in range(100)] + [
        generate_low_quality_text(seed) for seed in range(20)
    ]
    rows = collect_by_id(quality.classify(make_documents(spark, texts)))
    assert [rows[doc_id]["quality"] for doc_id in range(4)] == [0.0] * 4
    assert (
        rows[len(EDGE_CASE_TEXTS)]["keep"]
        and not rows[len(EDGE_CASE_TEXTS) + 1]["keep"]
    )
    assert all(0 <= row["quality"] <= 1 for row in rows.values())


def test_handles_empty_and_all_blank_input(spark):
    assert quality.classify(make_documents(spark, [])).collect() == []
    assert quality.drop_low_quality(make_documents(spark, [None, ""])).collect() == []
