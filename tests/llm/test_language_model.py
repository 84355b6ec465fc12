import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import definitions, language_model, queries
from cabstand.llm.arrays import Ragged
from cabstand.llm.gru import END_TOKEN, Network
from cabstand.llm.language_model import LanguageModel
from cabstand.llm.tables import read_corpus_table
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, run_sql, table, with_clashing_columns

N_TOKENS, STATE_SIZE = 40, 4


@pytest.fixture
def network() -> Network:
    return Network(np.arange(N_TOKENS, 0, -1), STATE_SIZE, embedding_size=3)


@pytest.fixture
def parameters(network) -> np.ndarray:
    initial = network.initial_parameters(seed=0)
    return initial + np.random.default_rng(1).normal(0, 0.5, len(initial))


def log_likelihood(network: Network, parameters: np.ndarray, tokens) -> float:
    """Compute the reference log-likelihood token by token, using the standard GRU equations."""
    weights = network.weights(parameters)
    prev_token = END_TOKEN
    total = 0.0
    for token in tokens:
        if prev_token == END_TOKEN:
            state = np.zeros(STATE_SIZE)
        input_proj = (
            weights.from_input @ weights.embeddings[prev_token]
            + weights.gate_bias[:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        state_proj = (weights.from_state @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_scores, token_scores = (
            np.exp(w @ [*state, 1]) for w in (weights.classes, weights.tokens)
        )
        token_class = network._class_of[token]
        total += np.log(class_scores[token_class] / class_scores.sum())
        total += np.log(
            token_scores[token] / token_scores[network._class_of == token_class].sum()
        )
        prev_token = token
    return total


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, parameters
):
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(1, N_TOKENS, n), END_TOKEN]
        for n in (0, 1, 15, 16, 17, 100, 70, 0, 45)
    ]
    actual = network.log_likelihoods(
        parameters, Ragged.from_lengths(np.concatenate(texts), list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [log_likelihood(network, parameters, text) for text in texts]
    )


def test_gradient_matches_finite_differences(network, parameters):
    targets = np.array([[3, 39, 3, END_TOKEN, 7, 20], [1, 2, 30, 31, 2, END_TOKEN]])
    inputs = np.hstack([np.full((2, 1), END_TOKEN), targets[:, :-1]])
    gradient, _ = network.gradient(
        parameters, inputs.T, targets.T, np.zeros((STATE_SIZE, 2))
    )

    def loss(params: np.ndarray) -> float:
        return -sum(log_likelihood(network, params, sequence) for sequence in targets)

    deltas = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_unigram_columns_match_reference_sql(
    spark, any_corpus, sample_dir, monkeypatch
):
    # Shrink the in-memory vocabulary so that most words are looked up with a join.
    monkeypatch.setattr(language_model, "_MAX_HELD_WORDS", 2000)
    doc_ids = values(read_corpus_table(spark, any_corpus, "documents"), "doc_id")
    held_out = pa.array(
        [zlib.crc32(str(n).encode()) % 7 == 2 for n in doc_ids], pa.bool_()
    )
    folds = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "held_out": held_out})
    expected = run_sql(definitions.UNIGRAM_SCORES, any_corpus, folds=folds)
    actual = queries.language_model_scores(spark, any_corpus).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert all(-np.inf < score < 0 for score in actual["score"].to_pylist())
    if any_corpus == sample_dir:
        held_out_totals = actual.filter(actual["held_out"]).to_pandas().sum()
        assert (
            held_out_totals.score - held_out_totals.base_score
        ) / held_out_totals.n_tokens > 0.15


def test_model_learns_word_order_and_is_deterministic(spark):
    rng = random.Random(0)

    def make_cyclic_sequence() -> list[str]:
        start = rng.randrange(12)
        return [f"n{(start + step) % 12}" for step in range(60)]

    docs = with_clashing_columns(
        documents(spark, [" ".join(make_cyclic_sequence()) for _ in range(300)])
    )
    model = LanguageModel.fit(docs, n_turns=2)
    words = make_cyclic_sequence()
    rows = [(1, " ".join(words)), (1, " ".join(words)), (None, " ".join(sorted(words)))]
    scores = model.score(
        with_clashing_columns(table(spark, "doc_id long, text string", rows))
    )
    original, duplicate, reordered = values(
        scores, "doc_id", "base_score", "perplexity"
    )
    assert original == pytest.approx(duplicate)
    assert original[1] == pytest.approx(reordered[1])
    assert original[2] < 2 < 12 < reordered[2]
    assert np.array_equal(
        LanguageModel.fit(docs, n_turns=2).parameters, model.parameters
    )


def test_model_fitted_on_empty_input_still_scores(spark):
    model = LanguageModel.fit(documents(spark, []), n_turns=1)
    scores = model.score(documents(spark, ["a b", None]))
    assert values(
        scores, "n_tokens", "n_known", "train_tokens", "base_score", "perplexity"
    ) == [
        (1, 0, 0, 0.0, pytest.approx(2)),
        (3, 0, 0, 0.0, pytest.approx(2)),
    ]
