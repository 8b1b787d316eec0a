import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, edge_case_rows, random_text, split_words
from tests.support import row_multiset, read_rows
from trialyard.llm import plans, quality
from trialyard.llm.labelled import sample_labelled_docs
from trialyard.llm.quality import drop_low_quality, fit_quality, score_quality

LABELS_SCHEMA = "doc_id long, label int"


def spam(seed):
    """Generate synthetic spam text."""
    return random_text(seed, 60).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, random_text(n, 60) if n % 2 else spam(n)) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)] + [(1, 1), (2, None), (None, 1), (999, 0)]
    return fit_quality(
        documents(spark, rows + [(None, None)], clashing=True),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_blockwise_vote_matches_brute_force(model, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_ROWS", 7)
    texts = pa.array(
        [f"{random_text(n, n * n + 1)} {spam(n + 100)}" for n in range(40)]
    )
    expected = []
    for terms in quality._term_frequencies(texts):
        latent = terms @ model.projection
        nearest = sorted(
            zip(model.vectors @ latent / np.linalg.norm(latent), model.labels)
        )[-model.neighbours :]
        cosines, labels = np.array(nearest).T
        expected.append(np.average(labels, weights=quality.vote_weight(cosines)))
    assert model.vote(texts) == pytest.approx(expected, abs=1e-5)
    assert min(expected) < 0.1 and max(expected) > 0.9


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_score_depends_only_on_row_text(spark, model, rows):
    scores = score_quality(documents(spark, rows, clashing=True), model).collect()
    expected = [
        (doc_id, model.vote(pa.array([text]))[0] if split_words(text) else 0.0)
        for doc_id, text in rows
    ]
    assert row_multiset(
        [(doc_id, round(score, 4)) for doc_id, score in scores]
    ) == row_multiset([(i, round(s, 4)) for i, s in expected])


def test_long_text_is_not_truncated(model):
    prefix = random_text(1, 3000)
    assert model.vote(
        pa.array([prefix, f"{prefix} {' '.join(map(spam, range(500)))}"])
    ).round().tolist() == [1, 0]


def test_drop_low_quality_preserves_all_columns(spark, model):
    docs = documents(
        spark,
        [
            (1, random_text(70, 50)),
            (1, spam(71)),
            (2, None),
            (None, random_text(72, 50)),
        ],
        clashing=True,
    )
    assert row_multiset(drop_low_quality(docs, model, 0.3)) == row_multiset(
        docs.filter("text NOT LIKE '%$%'")
    )


def test_score_is_neutral_without_labels(spark):
    docs = documents(spark, [(1, "some words")])
    assert (
        score_quality(docs, fit_quality(docs, spark.createDataFrame([], LABELS_SCHEMA)))
        .first()
        .score
        == 0.5
    )


def test_sample_size_is_capped_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 300, f"text {n}") for n in range(900)])
    assert (
        sample_labelled_docs(
            docs,
            spark.createDataFrame([(n, 1) for n in range(5000)], LABELS_SCHEMA),
            20,
        ).count()
        == 20
    )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    held_out_rows = [
        row
        for row in plans.quality_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
