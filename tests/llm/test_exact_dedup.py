import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, run_sql, split_words
from tests.support import row_multiset
from trialyard.llm import plans, stored
from trialyard.llm.exact_dedup import (
    ExactDedupStream,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from trialyard.llm.stored import StoredCorpus

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def group_by_content(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(split_words(text))].append((doc_id, text))
    return groups


def brute_force(rows):
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in group_by_content(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    ]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_matches_brute_force(spark, rows):
    decisions = find_exact_duplicates(documents(spark, rows, clashing=True))
    assert row_multiset(decisions.select(*DECISION_COLUMNS, "digest")) == row_multiset(
        brute_force(rows)
    )


def test_deduplicates_skewed_group_without_broadcast(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(stored, "MAX_BROADCAST_BYTES", -1)
    rows = edge_case_rows() + [(100 + n, "the same") for n in range(300)]
    docs = documents(spark, rows, clashing=True)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        [group[0] for group in group_by_content(rows).values()]
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (3, "cd"),
        (4, "c  d"),
        (5, "ef"),
        (6, "xyz"),
        (7, ""),
    ]
    parity_hash = lambda content: (F.length(content) % 2).cast("string").cast("binary")
    stream = ExactDedupStream(
        StoredCorpus.of(documents(spark, rows)), str(tmp_path), parity_hash
    )
    stream.catch_up()
    assert row_multiset(stream.result().select(*DECISION_COLUMNS)) == row_multiset(
        [row[:4] for row in brute_force(rows)]
    )


def test_state_persists_across_batches_and_restarts(spark, tmp_path):
    input_dir, all_rows = str(tmp_path / "inbox"), []
    for batch in ([(5, "a b"), (6, "ab"), (7, "c")], [(9, "a  b"), (1, "c"), (2, "d")]):
        documents(spark, batch).write.mode("append").parquet(input_dir)
        all_rows += batch
        stream = ExactDedupStream(
            StoredCorpus(spark, input_dir, "doc_id long, text string"),
            str(tmp_path / "job"),
        )
        stream.catch_up(files_per_batch=2)
        assert row_multiset(
            stream.result().select(*DECISION_COLUMNS, "digest")
        ) == row_multiset(brute_force(all_rows))
    assert any((tmp_path / "job/index/state").rglob("*.changelog"))


def test_source_files_are_reused_only_for_plain_reads(spark, small_dir):
    path = f"{small_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    assert StoredCorpus.of(docs).path.endswith(path)
    assert StoredCorpus.of(docs.where("doc_id < 3")).read("doc_id").count() == 3


def test_plan_matches_sql_and_uses_no_python_udfs(spark, small_dir):
    result = plans.exact_dedup(spark, small_dir)
    assert row_multiset(result) == row_multiset(
        run_sql(f"{small_dir}/documents.parquet", plans.EXACT_DEDUP_SQL)
    )
    assert not any(
        keyword in result._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
