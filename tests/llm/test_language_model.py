import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, lower_ascii, edge_case_rows, split_words
from tests.support import row_multiset, read_rows, stages_run
from trialyard.llm import plans
from trialyard.llm.language_model import fit_language_model, score_documents
from trialyard.llm.log_bilinear import LogBilinear


def expected_unigram_scores(train_rows, rows):
    tokenise = lambda text: [*split_words(lower_ascii(text)), None]
    counts = Counter(token for _, text in train_rows for token in tokenise(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenise(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), math.fsum(
            math.log10((n + 1) / total) for n in freqs
        )


@pytest.fixture(scope="module")
def counting_model():
    """Return a 30-symbol model trained on ascending sequences."""
    model = LogBilinear(np.full(30, 1 / 30), context=3, dimensions=16)
    model.train(np.arange(600_000) % 30, np.full(6000, 100), np.random.default_rng(0))
    return model


@pytest.mark.parametrize("before", [[], [4], [9, 2, 28, 29]])
def test_next_symbol_probabilities_sum_to_one(counting_model, before):
    texts = np.array([[*before, symbol] for symbol in range(30)])
    lifts = counting_model.log_lifts(
        texts.ravel(), np.full(30, texts.shape[1])
    ).reshape(30, -1)[:, -1]
    assert np.exp(lifts) @ counting_model.unigram == pytest.approx(1, abs=1e-4)


def test_training_learns_symbol_order(counting_model):
    ascending, descending = (
        counting_model.log_lifts(np.arange(30)[::step], np.array([30])).mean()
        for step in (1, -1)
    )
    assert ascending > math.log(15) and descending < 0


def test_context_does_not_cross_document_boundaries(counting_model):
    batch_lifts = counting_model.log_lifts(np.array([1, 2, 3, 4, 5]), np.array([3, 2]))
    assert batch_lifts[3:] == pytest.approx(
        counting_model.log_lifts(np.array([4, 5]), np.array([2])), abs=1e-5
    )


@pytest.mark.parametrize("dimensions", [7, 8])
def test_training_supports_odd_and_even_dimensions(dimensions):
    model = LogBilinear(np.full(30, 1 / 30), context=3, dimensions=dimensions)
    model.train(np.arange(600_000) % 30, np.full(6000, 100), np.random.default_rng(0))
    assert model.log_lifts(np.arange(30), np.array([30])).mean() > math.log(10)


def test_large_vocabulary_is_normalised_exactly_in_bounded_memory(monkeypatch):
    # Without AVX-512, numpy's exp2 is not vectorised.
    monkeypatch.delattr(np, "exp2")
    rng, n_classes = np.random.default_rng(0), 500
    unigram = rng.dirichlet(np.ones(n_classes * n_classes)).reshape(
        n_classes, n_classes
    )
    inputs, scale, outputs, classes = (
        rng.normal(0, 1, (n, 4))
        for n in (n_classes * n_classes + 1, 1, n_classes * n_classes, n_classes)
    )
    model = LogBilinear(
        unigram.ravel(), 1, 4, np.concatenate([inputs, scale, outputs, classes])
    )
    symbols = np.append(
        rng.integers(n_classes, size=2500),
        rng.integers(n_classes * n_classes, size=500),
    )
    tracemalloc.start()
    try:
        lifts = model.log_lifts(symbols, np.array([len(symbols)]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1 << 20

    expected = []
    for prediction, class_id, member in zip(
        inputs[[-1, *symbols[:-1]]] * scale, *divmod(symbols, n_classes)
    ):
        class_prob = unigram[class_id].sum() * np.exp(classes[class_id] @ prediction)
        class_prob /= unigram.sum(axis=1) @ np.exp(classes @ prediction)
        member_weights = unigram[class_id] * np.exp(
            outputs.reshape(n_classes, n_classes, -1)[class_id] @ prediction
        )
        expected.append(
            math.log(
                class_prob
                * member_weights[member]
                / member_weights.sum()
                / unigram[class_id, member]
            )
        )
    assert lifts == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("broadcast_tokens", [50, 100_000])
def test_counts_are_exact_whether_broadcast_or_joined(
    spark, as_if_large, broadcast_tokens
):
    train_rows = edge_case_rows()
    rows = [*edge_case_rows(), (50, "never seen w1 " * 50)]
    model = fit_language_model(
        documents(spark, train_rows, clashing=True), broadcast_tokens=broadcast_tokens
    )
    assert len(model.network.frequent) <= broadcast_tokens
    scored = score_documents(documents(spark, rows, clashing=True), model).collect()
    assert row_multiset([row[:4] for row in scored]) == row_multiset(
        list(expected_unigram_scores(train_rows, rows))
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_frequent_words_in_large_vocabulary_get_unique_symbols(spark):
    words = [f"w{n}" for n in range(17_000)]
    model = fit_language_model(
        documents(spark, [(n, " ".join(words)) for n in range(64)])
    )
    assert len(set(model.network.look_up(pa.array(words))[1])) == len(words)


def test_non_broadcast_words_are_bucketed_with_exact_unigram_probabilities(spark):
    words = [f"wé{n}" for n in range(400)] + ["long" * 20]
    model = fit_language_model(
        documents(spark, [(n, " ".join(words)) for n in range(64)]), broadcast_tokens=50
    )
    symbols = model.network.look_up(pa.array([*words, ""]))[1]
    unigram = model.network.unigram
    assert len(set(symbols)) > len(words) / 2
    total = model.n_tokens + model.n_distinct + 1
    assert unigram * total == pytest.approx(
        65 * np.bincount(symbols, minlength=len(unigram)), abs=0.01
    )


def test_weight_shuffle_size_scales_with_tokens_not_model_replicas(spark, monkeypatch):
    monkeypatch.setattr("trialyard.llm.language_model.TOKENS_PER_COPY", 1000)
    docs = documents(
        spark,
        [(n, " ".join(f"w{word}" for word in range(n, n + 2000))) for n in range(64)],
    )
    with stages_run(spark) as stages:
        model = fit_language_model(docs, averaged_at=(1.0,))
    averaging_stage = max(
        (stage for stage in stages if stage.shuffleWriteBytes()),
        key=lambda stage: stage.stageId(),
    )
    assert (
        model.network.weights.nbytes / 2
        < averaging_stage.shuffleWriteBytes()
        < 5 * model.n_tokens
    )


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    assert row_multiset(
        score_documents(documents(spark, [(1, "a b")]), model)
    ) == row_multiset([(1, 3, 0, 0.0, 0.0)])


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    result = plans.language_model_scores(spark, medium_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    held_out = {row.doc_id: row for row in result if row.held_out}
    expected = expected_unigram_scores(
        [row for row in rows if row[0] not in held_out], rows
    )
    assert row_multiset(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in result]
    ) == row_multiset(list(expected))
    assert {row.train_tokens for row in result} == {
        sum(row.n_tokens for row in result if not row.held_out)
    }
    gain = sum(row.score - row.base_score for row in held_out.values()) / sum(
        row.n_tokens for row in held_out.values()
    )
    assert 10**-gain < 0.8
