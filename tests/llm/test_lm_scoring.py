import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.attention import Network, NetworkConfig, Windows
from orderloom.llm.batches import lengths_to_offsets
from orderloom.llm.lm_scoring import encode_words, score_encoded, train_language_model
from orderloom.llm.tokenizer import Tokenizer
from orderloom.llm.unigram import unigram_scores
from tests.llm.corpus import (
    documents,
    make_adversarial_df,
    lower,
    make_edge_case_rows,
    make_prose,
    read_rows,
    split_words,
)
from tests.support import collect_rows

NETWORK = Network(
    np.array([9, 0, 5, 7, 1, 0, 2, 3, 8, 4]), NetworkConfig(4, 5, 2, window=6, stride=4)
)
PARAMETERS = np.random.default_rng(1).normal(0, 0.5, NETWORK.initial_parameters().size)


def make_windows(*texts):
    ids = np.array([token for text in texts for token in text], int)
    return NETWORK.windows(ids, lengths_to_offsets([len(text) for text in texts]))


def compute_baseline_scores(rows, is_training):
    tokens = {doc_id: [*split_words(lower(text)), None] for doc_id, text in rows}
    counts = Counter(
        token for doc_id in tokens if is_training(doc_id) for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            pytest.approx(score),
        )
        for doc_id, doc_tokens in sorted(tokens.items())
        for score in [
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            )
        ]
    ]


def test_overlapping_windows_score_each_token_and_eos_once():
    texts = [[], [0, 2, 3], [0, 2, 3, 4], list(range(9)) * 3]
    windows = make_windows(*texts)
    for index, text in enumerate(texts):
        targets = windows.targets[windows.owners == index].ravel()
        assert (
            targets[targets != NETWORK.padding].tolist()
            == NETWORK.row_of[[*text, -1]].tolist()
        )
    assert (windows.inputs[-1, :2] == windows.inputs[-2, -2:]).all()


def test_attention_is_causal():
    text = [0, 2, 3, 4, 6, 7, 8, 0, 2, 3]
    edited_text = [*text[:6], 0, *text[7:]]
    log_probs, edited_log_probs = NETWORK.log_probabilities(
        PARAMETERS, make_windows(text, edited_text)
    ).reshape(2, -1)
    assert log_probs[:6] == pytest.approx(edited_log_probs[:6])
    assert (abs(log_probs - edited_log_probs)[6:11] > 1e-9).all()


def test_token_and_eos_probabilities_sum_to_one():
    inputs = make_windows([3, 4, 0]).inputs.repeat(10, axis=0)
    vocab_windows = Windows(
        inputs, NETWORK.row_of[:, None].repeat(4, axis=1), np.zeros(10, int)
    )
    probabilities = np.exp(NETWORK.log_probabilities(PARAMETERS, vocab_windows))
    assert probabilities.sum(axis=0) == pytest.approx(1)


def test_gradient_matches_finite_differences():
    batch = make_windows([0, 1, 2, 3, 4, 8, 8, 7, 6], [], [5, 2])
    steps = np.eye(PARAMETERS.size) * 1e-6
    losses = [
        [
            -NETWORK.log_probabilities(PARAMETERS + step, batch).sum()
            for step in sign * steps
        ]
        for sign in (1, -1)
    ]
    numerical_gradient = np.subtract(*losses) / 2e-6
    assert NETWORK.gradient(PARAMETERS, batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_model_learns_word_order_and_scores_edge_cases(spark):
    cycle = "red green blue white black brown "
    corpus = encode_words(
        documents(spark, [(n, cycle * 600) for n in range(30)]), Tokenizer()
    )
    model = train_language_model(corpus)
    reversed_cycle = " ".join(reversed(cycle.split())) + " "
    docs = make_adversarial_df(
        spark,
        [
            (1, cycle * 9),
            (2, reversed_cycle * 9),
            (3, cycle.upper() * 9),
            *make_edge_case_rows(),
        ],
    )
    scored_rows = collect_rows(score_encoded(encode_words(docs, Tokenizer()), model))
    assert len(scored_rows) == docs.count() and all(
        -math.inf < score < 0 for *_, score in scored_rows
    )
    scores = {doc_id: score for doc_id, count, score in scored_rows if count == 54}
    assert (
        scores[1] == pytest.approx(scores[3], abs=1e-3) and scores[1] > scores[2] + 30
    )


@pytest.mark.parametrize("frequent_words", [0, 20, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, frequent_words):
    rows = [(n, make_prose(n)) for n in range(30)] + make_edge_case_rows()
    scores_df = unigram_scores(
        make_adversarial_df(spark, rows), F.col("doc_id") % 3 != 1, frequent_words
    )
    assert sorted(collect_rows(scores_df)) == compute_baseline_scores(
        rows, lambda doc_id: doc_id % 3 != 1
    )


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    scores_df = queries.lm_scoring(spark, medium_dir)
    expected = compute_baseline_scores(
        read_rows(medium_dir), lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1
    )
    assert (
        sorted(collect_rows(scores_df.drop("held_out", "score", "n_subwords")))
        == expected
    )
    baseline_score, model_score = (
        scores_df.filter("held_out").selectExpr("sum(base_score)", "sum(score)").first()
    )
    assert baseline_score < model_score < 0
