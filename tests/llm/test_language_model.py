"""Test the GRU numerically, and document scores against token counts and held-out texts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.helpers import assert_rows, collect_dicts, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, make_documents_df
from tickloom.llm import gru
from tickloom.llm.gru import END, Gru, GruSettings
from tickloom.llm.language_model import score_documents, train_language_model


@pytest.fixture
def network() -> Gru:
    model = Gru(np.array([9, 7, 5, 3, 2, 1, 1]), GruSettings(units=3, classes=3))
    model.vector = model.vector + np.random.default_rng(0).normal(
        0, 0.5, len(model.vector)
    )
    return model


def sequence_log_likelihood(network: Gru, tokens: list[int]) -> float:
    return network.log_likelihoods(
        np.array([*tokens, END]), np.array([len(tokens), 1])
    )[0]


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_continuation_probabilities_sum_to_one(network):
    prefixes = [[END], *product(range(1, 7), range(7))]
    assert sum(
        math.exp(sequence_log_likelihood(network, prefix)) for prefix in prefixes
    ) == pytest.approx(1)


def test_backpropagation_matches_numerical_gradient(network):
    tokens = np.array([3, 1, 6, 3, END, 2, 5, END])
    lengths = np.array([5, 3])
    gradient, _ = network.gradient(
        np.roll(tokens, 1)[:, None], tokens[:, None], np.zeros((3, 1))
    )
    baseline = network.log_likelihoods(tokens, lengths).sum()
    for index, derivative in enumerate(gradient):
        network.vector[index] += 1e-7
        delta = network.log_likelihoods(tokens, lengths).sum() - baseline
        network.vector[index] -= 1e-7
        assert derivative == pytest.approx(-delta / 1e-7 / len(tokens), abs=1e-6)


def test_hidden_state_persists_across_windows_and_resets_between_sequences(
    network, monkeypatch
):
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(1, 7), k=length), END] for length in (40, 0, 7, 40, 1)
    ]
    unbatched_scores = [
        sequence_log_likelihood(network, sequence) for sequence in sequences
    ]
    monkeypatch.setattr(gru, "_TOKENS_PER_WINDOW", 4)
    batched_scores = network.log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert batched_scores == pytest.approx(unbatched_scores)


def test_token_counts_are_exact_whether_broadcast_or_joined(spark):
    rows = [*EDGE_CASE_ROWS, (20, "one never-seen " + "x" * 99)]
    train_rows = EDGE_CASE_ROWS[1:]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in frequencies
        )
        expected.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), base_score)
        )
    results = []
    for common_words in (50, 5_000):
        model = train_language_model(
            make_documents_df(spark, train_rows), 50, common_words, averagings=1
        )
        results.append(
            collect_rows(score_documents(make_documents_df(spark, rows), model))
        )
        assert model.n_tokens == counts.total()
        assert_rows([row[:4] for row in results[-1]], expected, 1e-10)
    assert_rows(*results, 1e-7)


def test_gru_learns_word_order_unlike_unigram_baseline(spark):
    def make_sentence(seed: int) -> list[str]:
        return [WORDS[(seed * 7 + step) % 30] for step in range(80)]

    train_rows = [(doc_id, " ".join(make_sentence(doc_id))) for doc_id in range(1_500)]
    settings = GruSettings(lanes=8, learning_rate=0.03)
    model = train_language_model(
        make_documents_df(spark, train_rows), settings=settings
    )
    held_out_rows = [
        (0, " ".join(make_sentence(3)[:70])),
        (1, " ".join(make_sentence(3)[69::-1])),
    ]
    scores_df = score_documents(make_documents_df(spark, held_out_rows), model)
    forward_row, reversed_row = collect_dicts(scores_df.orderBy("doc_id"))
    assert forward_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert (
        reversed_row["score"] < forward_row["base_score"] < 4 * forward_row["score"] < 0
    )


def test_handles_empty_training_or_scoring_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_rows(score_documents(make_documents_df(spark, []), model)) == []
    (row,) = collect_rows(
        score_documents(make_documents_df(spark, [(1, "new words")]), model)
    )
    assert row == (1, 3, 0, 0.0, pytest.approx(3 * math.log10(0.5)))
