import corpus_pipeline
from tests.llm.corpora import random_text, write_corpus
from tests.llm.test_packing import expected_pieces
from tests.support import row_multiset
from trialyard.llm.tables import read_table
from trialyard.storage.scratch import materialize


def test_each_stage_drops_expected_documents(spark, tmp_path):
    # Synthetic low-quality documents.
    low_quality = {
        n: random_text(n, 80).upper().replace(" ", "$$$ ") for n in range(100, 130)
    }
    clean = {n: random_text(n, 80) for n in range(30)} | {
        30: random_text(30, 5000),
        None: random_text(31, 80),
    }
    unique_text = random_text(40, 70)
    passage = " ".join(clean[3].split()[10:70])
    blank_or_duplicate = {
        50: None,
        51: " ",
        52: clean[1],
        53: clean[30] + " w1",
        54: f"{unique_text}\n{passage}",
        55: passage,
    }
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in (clean | low_quality | blank_or_duplicate).items()
    ]
    labels = [(doc_id, int(doc_id in clean), None) for doc_id in [*clean, *low_quality]]
    data_dir = write_corpus(spark, tmp_path, documents=rows + rows[:1], labels=labels)

    docs = read_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS n_words", "2 AS row", "3 AS score"
    )
    expected_dtypes = docs.dtypes
    remaining_ids = row_multiset(docs.select("doc_id"))
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[*low_quality, 50, 51], [0, 52], [53], [55]]
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        remaining_ids -= row_multiset([(doc_id,) for doc_id in dropped_ids])
        assert (docs.dtypes, row_multiset(docs.select("doc_id"))) == (
            expected_dtypes,
            remaining_ids,
        ), name
    expected_texts = clean | {54: unique_text}
    assert row_multiset(docs) == row_multiset(
        [
            (doc_id, text, None, "web", len(text), 1, 2, 3)
            for doc_id, text in expected_texts.items()
        ]
    )
    pieces = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert row_multiset(pieces) == row_multiset(
        list(expected_pieces(expected_texts.items(), 1024))
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
