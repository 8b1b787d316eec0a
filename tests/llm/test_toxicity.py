"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_rows, random_text, write_corpus
from tests.support import row_multiset, read_rows
from trialyard.llm import abuse_grammar as grammar
from trialyard.llm import plans
from trialyard.llm.abuse_grammar import Symbol, abuse_grammar
from trialyard.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))


def scores(model, *texts):
    return model.assess(pa.array(texts))["score"]


def reference_weight(symbols):
    """Compute the last symbol's weight directly from the grammar rules, without the transducers."""
    *preceding, head = symbols
    symbols_since = lambda *delimiters: preceding[
        max(
            (i + 1 for i, symbol in enumerate(preceding) if symbol in delimiters),
            default=0,
        ) :
    ]
    clause = symbols_since(Symbol.CLAUSE_END, Symbol.LINE_END)
    line = symbols_since(Symbol.LINE_END)
    is_threat = head == Symbol.HARM and Symbol.INTENT in clause[-grammar.INTENT_REACH :]
    return (
        (grammar.THREAT_WEIGHT if is_threat else head == Symbol.INSULT)
        * grammar.TARGET_WEIGHT ** (Symbol.TARGET in clause[-grammar.TARGET_REACH :])
        * grammar.NEGATED_WEIGHT
        ** (Symbol.NEGATOR in clause[-grammar.NEGATION_REACH :])
        * grammar.REPORTED_WEIGHT
        ** (Symbol.SAYING in clause or line.count(Symbol.QUOTE) % 2)
    )


GRAMMAR_TABLE = abuse_grammar()


@given(
    st.lists(
        st.sampled_from([symbol for symbol in Symbol if symbol != Symbol.MATCH]),
        min_size=10,
        max_size=60,
    )
)
def test_composed_transducer_matches_reference_weights(symbols):
    expected = [reference_weight(symbols[: i + 1]) for i in range(len(symbols))]
    assert GRAMMAR_TABLE.run(np.array(symbols)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "abusive, harmless",
    [
        ("You are an IDIOT.", "You are not an idiot."),
        ("You’re an idiot", "She said you’re an idiot"),
        ("Listen, you idiot", "The sign read “you idiot”"),
        ("I will kill you.", "Frost can kill your plants."),
        ("I will hurt you", "I will never hurt you"),
        ("It is not late. You idiot!", "Thank you. The stupid printer jammed."),
    ],
)
def test_score_depends_on_clause_context(untrained, abusive, harmless):
    abusive_score, harmless_score = scores(untrained, abusive, harmless)
    assert abusive_score >= plans.TOXICITY_THRESHOLD > harmless_score


@pytest.mark.parametrize("per_length", [0.0, -0.5])
@pytest.mark.parametrize("n_words", [100, 100_000])
def test_targeted_insults_and_threats_are_flagged_at_any_length(
    untrained, n_words, per_length
):
    suffixes = [
        "you idiot",
        "I will kill you",
        "you are not an idiot",
        "she said you idiot",
        "the stupid printer",
    ]
    padding = random_text(0, n_words)
    actual = scores(
        replace(untrained, per_length=per_length),
        *(f"{padding} {suffix}" for suffix in suffixes),
    )
    assert min(actual[:2]) >= plans.TOXICITY_THRESHOLD > max(actual[2:])


def test_unclosed_quote_does_not_affect_next_document(untrained):
    assert (
        scores(untrained, 'an idiot said "', "you idiot")[1]
        == scores(untrained, "you idiot")[0]
    )


def test_learns_new_insults_and_their_inflections(spark):
    rows = [
        (
            n,
            f"{random_text(n, 30)} {'snarglet snarglets' * (n % 4 == 0)} {random_text(-n, 30)}",
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [(1, None), (None, 1), (4, 1)]
    model = fit_toxicity(
        documents(spark, rows + [(1, None)], clashing=True),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    targeted, inflected, negated, clean = scores(
        model,
        "you snarglet",
        "you snargling snargler",
        "you are no snarglet",
        random_text("new", 60),
    )
    assert min(targeted, inflected) > 0.7 > max(negated, clean)


@pytest.mark.parametrize(
    "rows",
    [[*edge_case_rows(), (20, random_text(0, 100_000) + " you idiot")], []],
    ids=["odd", "empty"],
)
def test_rows_are_scored_independently_on_full_text(spark, untrained, rows):
    result = score_toxicity(documents(spark, rows, clashing=True), untrained).select(
        "doc_id", "score", "n_clauses"
    )
    assert row_multiset(result) == row_multiset(
        [
            (doc_id, scores(untrained, text or "")[0], doc_id == 20)
            for doc_id, text in rows
        ]
    )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(medium_dir, "labels")
    }
    held_out_rows = [
        row
        for row in plans.toxicity_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted for row in held_out_rows if true_labels[row.doc_id]])
        >= 0.75
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not true_labels[row.doc_id]])
        <= 0.02
    )


@pytest.mark.parametrize(
    "plan, held_out",
    [
        (plans.toxicity_scores, plans.TOXICITY_HELD_OUT),
        (plans.quality_scores, plans.QUALITY_HELD_OUT),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, small_dir, tmp_path, plan, held_out
):
    is_held_out = (
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % held_out[1] == held_out[0]
    )
    docs, labels = (
        [tuple(row.values()) for row in read_rows(small_dir, name)]
        for name in ("documents", "labels")
    )
    flipped_labels = [
        (doc_id, *(label ^ is_held_out(doc_id) for label in doc_labels))
        for doc_id, *doc_labels in labels
    ]
    result = plan(spark, small_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in result)
    relabelled_dir = write_corpus(
        spark, tmp_path, documents=docs, labels=flipped_labels
    )
    relabelled_scores = {
        row.doc_id: row.score for row in plan(spark, relabelled_dir).collect()
    }
    assert {row.doc_id: row.score for row in result} == pytest.approx(
        relabelled_scores, abs=1e-5
    )
