import math
import random

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    run_sql,
    split_words,
)
from tests.support import row_multiset
from trialyard.llm import plans, substrings
from trialyard.llm.substrings import remove_repeated_passages


def brute_force(rows, window):
    tokenized = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen, result = {}, []
    for _, sort_key, words in sorted(tokenized, key=lambda row: row[1]):
        for i in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[i : i + window]), sort_key)
    for doc_id, sort_key, words in tokenized:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if first_seen[tuple(words[i : i + window])] < sort_key
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return result


def outcome(df):
    return row_multiset(
        [
            (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
            for row in df.collect()
        ]
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_substring_dedup_matches_brute_force(spark, rows):
    docs = documents(spark, rows, clashing=True)
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.drop("n_words").columns, "n_words", "n_removed"]
    assert outcome(result) == row_multiset(brute_force(rows, 13))


@pytest.mark.parametrize(
    "window, first_window", [(13, 4), (13, 1), (8, 2), (5, 9), (1, 4)]
)
def test_matches_brute_force_with_two_word_vocabulary(
    spark, monkeypatch, window, first_window
):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 1000)
    rng = random.Random(window)
    rows = [
        (rng.randrange(100), random_text(n, rng.randrange(60), vocabulary=2))
        for n in range(120)
    ]
    result = remove_repeated_passages(documents(spark, rows), window, first_window)
    assert outcome(result) == row_multiset(brute_force(rows, window))


def test_long_words_are_compared_on_every_byte(spark):
    rows = [(n, f"{'y' * n}z{'y' * (40 - n)} {'y' * n}z") for n in range(40)]
    assert outcome(remove_repeated_passages(documents(spark, rows), 1)) == row_multiset(
        brute_force(rows, 1)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b c\n"),
        (2, "x\n\ny a  b\tc z\nw"),
        (3, "q a b c "),
        (4, "a b c"),
        (5, None),
    ]
    result = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert row_multiset(result) == row_multiset(
        [(1, " a b c\n"), (2, "x\n\ny z\nw"), (3, "q"), (4, ""), (5, None)]
    )


def test_plan_matches_sql_and_scans_documents_once(spark, small_dir):
    result = plans.substring_dedup(spark, small_dir)
    assert row_multiset(result) == row_multiset(
        run_sql(f"{small_dir}/documents.parquet", plans.SUBSTRING_DEDUP_SQL)
    )
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
