"""Tests for the weakly supervised quality classifier and the toxicity classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.quality_classifier import (
    SILENT,
    fit_label_model,
    score_quality,
    train_quality,
)
from orderloom.llm.toxicity import (
    BUCKET_BITS,
    EMBEDDING_DIM,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from orderloom.llm.training import Examples
from tests.llm.corpus import (
    make_adversarial_df,
    make_edge_case_rows,
    make_prose,
    read_rows,
    write_data_folder,
)
from tests.support import make_df, collect_rows

LABELS = {"doc_id": "bigint", "toxic": "bigint"}

# Synthetic insults, each mapped to a misspelling that is absent from the training data.
INSULTS = {
    "grobnock": "grobnnock",
    "snarflewit": "SNARFLEW1T",
    "blixtard": "bliixtard!!",
}


def make_toxic_text(seed, toxic_word):
    words = make_prose(seed).split(" ")
    for i in random.Random(seed).sample(range(len(words)), 4):
        words[i] = toxic_word
    return " ".join(words)


def compute_auc(scores_and_labels):
    """Compute ROC AUC as the fraction of positive-negative pairs that are ranked correctly."""
    scores, labels = np.array(scores_and_labels).T
    return (scores[labels == 1, None] > scores[labels == 0]).mean()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.85, 0.75, 0.9, 0.55]
    true_labels = rng.random((20_000, 1)) < 0.7
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = SILENT
    df = spark.createDataFrame(
        pa.table({"votes": votes.tolist(), "good": true_labels[:, 0]})
    )
    model = fit_label_model(df, tuple("abcde"))
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.prior[1] == pytest.approx(0.7, abs=0.02)
    assert (
        df.filter((model.posterior(F.col("votes")) > 0.5) == F.col("good")).count()
        > 18_500
    )


def test_quality_classifier_matches_unseen_labels(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    scored = queries.quality_classifier(spark, medium_dir).join(labels, "doc_id")
    assert compute_auc(collect_rows(scored, "score", "quality")) > 0.98
    assert scored.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.97


def test_quality_classifier_handles_edge_cases(spark):
    # Deliberately low-quality documents.
    low_quality = [
        (100 + n, (make_prose(n, 4).upper() + "### ") * 40) for n in range(20)
    ]
    docs = make_adversarial_df(
        spark,
        [(n, make_prose(n)) for n in range(60)] + low_quality + make_edge_case_rows(),
    )
    scored = score_quality(docs, train_quality(docs)).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.kept} & set(range(200)) == set(
        range(60)
    )
    assert all(row.score == 0 for row in scored if row.doc_id in range(9000, 9004))


def test_toxicity_gradient_equals_finite_differences():
    parameters = np.random.default_rng(1).normal(size=(5 + 2) * EMBEDDING_DIM + 2)
    bucket_to_row = np.arange(2**BUCKET_BITS) % 6 - 1
    labels = np.array([1, 0, 1])
    bags = ToxicityModel(bucket_to_row, parameters).bags(
        pa.array([make_prose(1, 5), "", "été"])
    )

    def loss(weights):
        probabilities = ToxicityModel(bucket_to_row, weights).probabilities(bags)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    steps = np.eye(parameters.size) * 1e-6
    numerical_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    analytic_grad = ToxicityModel(bucket_to_row, parameters).gradient(bags, labels)
    assert analytic_grad == pytest.approx(numerical_grad, abs=1e-6)


def test_text_chunking_preserves_all_ngrams(monkeypatch):
    model = ToxicityModel(np.arange(2**BUCKET_BITS), None)
    texts = pa.array([make_prose(1), "", "a b"])
    unchunked_bags = model.bags(texts)
    monkeypatch.setattr("orderloom.llm.toxicity.STRETCH_CHARS", 7)
    np.testing.assert_equal(vars(model.bags(texts)), vars(unchunked_bags))


def test_toxicity_classifier_handles_unseen_misspellings_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr("orderloom.llm.training.PART_BYTES", 200_000)
    rows = [
        (n, make_toxic_text(n, list(INSULTS)[n % 3]) if n % 4 == 1 else make_prose(n))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 1)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (9000, 0),
    ]
    model = train_toxicity(
        make_adversarial_df(spark, rows + make_edge_case_rows()),
        make_df(spark, LABELS, labels),
    )
    test_rows = [(n, make_prose(f"new {n}")) for n in range(10, 40)]
    test_rows += [
        (n, make_toxic_text(f"new {n}", word))
        for n, word in enumerate(INSULTS.values())
    ]
    docs = make_adversarial_df(spark, test_rows + make_edge_case_rows())
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.predicted} == {0, 1, 2}


def test_toxicity_query_ranks_held_out_texts_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored = queries.toxicity(spark, medium_dir).collect()
    labels = dict(read_rows(medium_dir, "labels", LABELS))
    held_out = {
        row.doc_id: row.score for row in scored if row.held_out and row.doc_id in labels
    }
    assert (
        compute_auc([(score, labels[doc_id]) for doc_id, score in held_out.items()])
        > 0.9
    )
    flipped = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in labels.items()
    ]
    rescored = queries.toxicity(
        spark, write_data_folder(tmp_path, read_rows(medium_dir), labels=flipped)
    )
    assert sorted(rescored.collect()) == sorted(scored)


def test_training_examples_are_downsampled(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'text' AS text")
    examples = Examples.choose(docs, docs.selectExpr("doc_id", "1.0D AS label"), 500)
    assert examples.count in range(420, 580)
