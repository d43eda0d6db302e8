import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from outskirts.llm import language_model, queries
from outskirts.llm.gru import EOS_ID, GRUNetwork
from outskirts.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import create_dataframe, sort_rows, collect_sorted_rows


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def expected_unigram_scores(text, counts):
    total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / total) for token in tokenize(text))
    return (
        len(tokenize(text)),
        sum(token in counts for token in tokenize(text)),
        pytest.approx(score, rel=1e-9, abs=1e-9),
    )


@pytest.fixture
def network():
    """A small network with random weights in double precision."""
    gru = GRUNetwork(
        np.array([5, 90, 9, 4, 3, 2, 1, 1, 1.0]), hidden=3, n_classes=3, seed=0
    )
    gru.parameters = np.random.default_rng(1).normal(0, 0.7, len(gru.parameters))
    return gru


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = *rng.integers(0, 9, (2, 6, 4)), rng.normal(size=(3, 4))
    gradient = network.gradient(*window)[0]
    initial_params = network.parameters

    def compute_loss(delta):
        network.parameters = initial_params + delta
        return -network.log_probabilities(*window)[0].mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(initial_params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_factored_softmax_sums_to_one(network):
    log_probs, _ = network.log_probabilities(
        np.full((1, 9), 3), np.arange(9)[None], np.full((3, 9), 0.3)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("window_tokens", [1, 7, 10_000])
def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, monkeypatch, window_tokens
):
    monkeypatch.setattr(language_model, "_TOKENS_PER_SCORED_WINDOW", window_tokens)
    texts = [
        np.append(np.random.default_rng(n).integers(1, 9, n), EOS_ID)[:, None]
        for n in (5, 0, 40, 5, 17)
    ]
    individual_scores = [
        network.log_probabilities(np.roll(text, 1), text, network.initial_state(1))[
            0
        ].sum()
        for text in texts
    ]
    batched_scores = language_model.text_log_likelihoods(
        network, np.vstack(texts).ravel(), np.array(list(map(len, texts)))
    )
    assert batched_scores == pytest.approx(individual_scores)


def test_network_learns_non_adjacent_dependencies(spark):
    rng = random.Random(0)

    def make_text(closing_brackets):
        return " ".join(
            f"{'([' [kind]} x x {closing_brackets[kind]}"
            for kind in rng.choices([0, 1], k=60)
        )

    model = fit_language_model(
        make_documents(spark, [make_text(")]") for _ in range(1500)]).coalesce(2)
    )
    (_, matched_score, base_score), (_, mismatched_score, _) = collect_sorted_rows(
        score_documents(
            make_documents(spark, [make_text(")]"), make_text("])")]), model
        ),
        "doc_id",
        "score",
        "base_score",
    )
    assert matched_score > 1.5 * 60 * math.log10(0.5) > base_score
    assert mismatched_score < matched_score - 60


@pytest.mark.parametrize("shipped_words", [0, 40, 10**6])
def test_counts_are_exact_regardless_of_shipped_word_limit(
    spark, monkeypatch, shipped_words
):
    monkeypatch.setattr(language_model, "MAX_SHIPPED_WORDS", shipped_words)
    training_texts = [*EDGE_CASE_TEXTS, generate_text(1, 3000), generate_text(1, 3000)]
    model = fit_language_model(
        make_documents(spark, training_texts), TrainingConfig(vocabulary=10, rounds=1)
    )
    counts = Counter(token for text in training_texts for token in tokenize(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    unknown_mass = 0.5 * language_model.N_WORD_BUCKETS
    assert (
        model.lexicon.symbol_frequencies().sum()
        == counts.total() + 0.5 * len(counts) + unknown_mass
    )

    rows = sort_rows(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (4, "one"),
            (None, "never seen"),
            (50, generate_text(2, 30_000)),
        ]
    )
    scored = collect_sorted_rows(
        score_documents(
            create_dataframe(
                spark, [(*row, 1) for row in rows], f"{DOCUMENT_SCHEMA}, score int"
            ),
            model,
        )
    )
    assert [row[:4] for row in scored] == [
        (doc_id, *expected_unigram_scores(text, counts)) for doc_id, text in rows
    ]
    assert all(-math.inf < row[4] < 0 for row in scored)


def test_untrained_network_matches_unigram_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_SHIPPED_WORDS", 40)
    model = fit_language_model(
        make_documents(spark, [generate_text(1, 3000)]),
        TrainingConfig(vocabulary=10, rounds=1, learning_rate=0),
    )
    row = score_documents(make_documents(spark, [generate_text(2, 200)]), model).first()
    known_mass = model.n_tokens + 0.5 * model.n_distinct
    oov_correction = math.log10(
        (known_mass + 0.5) / (known_mass + 0.5 * language_model.N_WORD_BUCKETS)
    )
    assert row.score == pytest.approx(
        row.base_score + row.n_tokens * oov_correction, rel=1e-5
    )


def test_handles_empty_input(spark):
    model = fit_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).collect() == []
    uniform_score = pytest.approx(
        -2 * math.log10(language_model.N_WORD_BUCKETS + 1), rel=1e-5
    )
    assert collect_sorted_rows(
        score_documents(make_documents(spark, ["word"]), model)
    ) == [(0, 2, 0, 0.0, uniform_score)]


def test_likelihoods_on_stored_documents(spark, tables):
    texts = sorted(read_stored_rows(tables, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id, text in texts
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    rows = sorted(queries.document_likelihoods(spark, tables).collect())
    assert [
        (r.doc_id, r.held_out, r.train_tokens, r.n_tokens, r.n_known, r.base_score)
        for r in rows
    ] == [
        (
            doc_id,
            doc_id in held_out_ids,
            counts.total(),
            *expected_unigram_scores(text, counts),
        )
        for doc_id, text in texts
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
