import math
import re
from collections import Counter

import numpy as np
import pytest

from quarterbook.llm import gru
from quarterbook.llm.gru import END, GRUNetwork
from quarterbook.llm.lm_scoring import fit_text_model, score_texts
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table
from tests.support import records


@pytest.fixture
def network():
    network = GRUNetwork(np.arange(12.0, 0, -1), hidden=4, classes=3)
    network.parameters = np.random.default_rng(0).normal(
        0, 0.7, len(network.parameters)
    )
    return network


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    window = *rng.integers(0, 12, (2, 6, 5)), rng.normal(size=(4, 5))
    assert (window[0] == END).any()
    losses = [
        [
            network.gradient(network.parameters + sign * perturbation, *window)[0]
            for sign in (-1, 1)
        ]
        for perturbation in 1e-6 * np.eye(len(network.parameters))
    ]
    _, gradient, _ = network.gradient(network.parameters, *window)
    np.testing.assert_allclose(gradient, np.diff(losses).ravel() / 2e-6, atol=1e-5)


def test_next_token_probabilities_sum_to_one(network):
    hidden_state = np.ones((4, 1))
    losses = [
        network.gradient(
            network.parameters, np.array([[3]]), np.array([[token_id]]), hidden_state
        )[0]
        for token_id in range(12)
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_per_document(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_TOKENS_PER_SCORING_WINDOW", 5)
    rng = np.random.default_rng(2)
    documents = [np.append(rng.integers(1, 12, size), END) for size in (3, 40, 0, 17)]
    expected = [
        -network.gradient(
            network.parameters,
            np.roll(document, 1)[:, None],
            document[:, None],
            np.zeros((4, 1)),
        )[0]
        for document in documents
    ]
    actual = network.log_likelihoods(
        np.concatenate(documents), np.array(list(map(len, documents)))
    )
    assert actual == pytest.approx(expected)


def tokenize_text(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def test_unigram_counts_are_exact_and_untrained_network_matches_baseline(
    spark, chance, no_broadcasts
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(chance, 50, "fr").title()) for doc_id in range(20)
    ]
    model = fit_text_model(
        table(spark, rows[:-5], clashing=True), lexicon_words=60, shortlist=9, passes=0
    )
    assert 9 < len(model.lexicon.words) <= 60
    counts = Counter(token for _, text in rows[:-5] for token in tokenize_text(text))
    assert model.tokens == counts.total()

    docs_df = table(spark, rows, clashing=True)
    actual = records(score_texts(docs_df.withColumn("original", docs_df.text), model))
    assert Counter((row["doc_id"], row["original"]) for row in actual) == Counter(rows)
    for row in actual:
        frequencies = [counts[token] for token in tokenize_text(row["original"])]
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        assert (row["n_tokens"], row["n_known"], row["serial"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            "mine",
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies), rel=1e-10
        )
        assert row["score"] == pytest.approx(row["base_score"], rel=1e-5)


def test_network_learns_word_order_on_held_out_text(spark, chance):
    def generate_cyclic_sequence() -> list[str]:
        start = chance.randrange(20)
        return [f"w{(start + step) % 20}" for step in range(40)]

    rows = [
        (doc_id, " ".join(generate_cyclic_sequence()) + f" {doc_id}")
        for doc_id in range(400)
    ]
    training_df = (
        table(spark, rows).repartition(2, "doc_id").sortWithinPartitions("doc_id")
    )
    words = generate_cyclic_sequence()
    held_out_df = table(
        spark, [(1, " ".join(words)), (2, " ".join(chance.sample(words, 40)))]
    )
    ordered_row, shuffled_row = records(
        score_texts(held_out_df, fit_text_model(training_df, shortlist=20)).orderBy(
            "doc_id"
        )
    )
    assert ordered_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert (
        shuffled_row["score"] < ordered_row["base_score"] < 3 * ordered_row["score"] < 0
    )


def test_empty_tables(spark):
    model = fit_text_model(table(spark, []), averagings=1)
    assert records(score_texts(table(spark, []), model)) == []
    actual = score_texts(table(spark, [(1, "never seen")]), model).first()
    assert (actual.n_tokens, actual.n_known, actual.base_score) == (
        3,
        0,
        pytest.approx(0),
    )
    assert -math.inf < actual.score < 0
