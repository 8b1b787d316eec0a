"""Test deduplication of synthetic studies, covering edge cases and shuffle volume."""

import random

import pytest

from tests.support import LARGE_DATA_CONF, row_multiset, create_df, settings, stages_run
from trialyard.analyses.deliveries import one_row_per_study
from trialyard.operators.skew import HOT_ROWS_SETTING
from trialyard.storage.table import Table

# Every table exceeds the broadcast threshold, but broadcast joins remain enabled.
BLOOM_FILTER_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def deduplicate_studies(spark, rows):
    trials = create_df(
        spark, "trials", [dict(zip(("id", "status", "sponsor"), row)) for row in rows]
    )
    return one_row_per_study(trials).select(
        "id", "status", "sponsor", "n_rows", "n_versions", "n_filled"
    )


@pytest.mark.parametrize(
    "values",
    [{}, LARGE_DATA_CONF, BLOOM_FILTER_CONF, LARGE_DATA_CONF | BLOOM_FILTER_CONF],
    ids=["ordinary", "hot", "filtered", "hot and filtered"],
)
def test_handles_nulls_blanks_duplicates_and_ties(spark, values):
    rows = [(None, "A", "x"), ("", "A", "x"), ("copied", "A", None)] * 3
    rows += [
        ("bare", None, None),
        ("blank", None, None),
        ("blank", "", None),
        ("Blank", None, ""),
    ]
    rows += [
        ("tied", "A", "y"),
        ("tied", "A", "y"),
        ("tied", "B", "x"),
        ("tied", "C", ""),
    ]
    with settings(spark, values):
        assert not row_multiset(deduplicate_studies(spark, []))
        assert row_multiset(deduplicate_studies(spark, rows)) == row_multiset(
            [
                ("copied", "A", None, 3, 1, 2),
                ("bare", None, None, 1, 1, 1),
                ("blank", "", None, 2, 2, 1),
                ("Blank", None, "", 1, 1, 1),
                ("tied", "B", "x", 4, 3, 3),
            ]
        )


def test_rows_are_shuffled_once(spark):
    with stages_run(spark) as stages:
        assert (
            len(
                deduplicate_studies(
                    spark, [(f"S{n % 1900}", "A", f"P{n}") for n in range(2000)]
                ).collect()
            )
            == 1900
        )
    assert 2000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 2100
    assert sum(stage.shuffleReadRecords() for stage in stages) < 2100


def test_hot_key_versions_are_distributed_across_tasks(spark):
    rows = [("hot" if n % 2 else f"S{n}", "A", f"P{n:04}") for n in range(2000)]
    with settings(spark, LARGE_DATA_CONF | {HOT_ROWS_SETTING: "100"}), stages_run(
        spark
    ) as stages:
        assert ("hot", "A", "P1999", 1000, 1000, 3) in row_multiset(
            deduplicate_studies(spark, rows)
        )
    status_store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = (
        status_store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for stage in stages
    )
    task_metrics = (
        tasks.apply(n).taskMetrics().get()
        for tasks in task_lists
        for n in range(tasks.size())
    )
    assert (
        0
        < max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < 300
    )


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("trialyard.analyses.deliveries.ROWS_PER_COLLAPSE", 10)
    assert (
        deduplicate_studies(
            spark, [(f"S{n}",) for n in range(400)]
        ).rdd.getNumPartitions()
        >= 40
    )


@pytest.mark.parametrize("n_studies", [1900, 2000])
def test_shuffles_only_ids_for_studies_without_duplicates(spark, n_studies):
    rows = [
        (f"S{n % n_studies}", "A", random.Random(n).randbytes(500).hex())
        for n in range(2000)
    ]
    with settings(spark, BLOOM_FILTER_CONF), stages_run(spark) as stages:
        actual = row_multiset(deduplicate_studies(spark, rows))
    assert actual == row_multiset(deduplicate_studies(spark, rows))
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(len(sponsor) for *_, sponsor in rows) / 5
    )


def test_saturated_bloom_filter_stays_bounded_and_preserves_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("trialyard.analyses.deliveries.REPEAT_FILTER_WORDS", 4)
    monkeypatch.setattr(
        "trialyard.analyses.deliveries.scratch_folder", lambda *_: str(tmp_path)
    )
    rows = [(f"S{n % 900}", "A", f"P{n % 7}") for n in range(1000)]
    with settings(spark, BLOOM_FILTER_CONF):
        actual = row_multiset(deduplicate_studies(spark, rows))
    assert actual == row_multiset(deduplicate_studies(spark, rows))
    assert Table(spark, str(tmp_path)).read().count() == 4


@pytest.mark.parametrize(
    "n_studies, max_ids", [(50, 1000), (90, 9)], ids=["most rows", "too many ids"]
)
def test_bloom_filter_is_skipped_with_too_many_duplicates(
    spark, monkeypatch, capsys, n_studies, max_ids
):
    monkeypatch.setattr("trialyard.analyses.deliveries.MAX_REPEATED_IDS", max_ids)
    with settings(spark, BLOOM_FILTER_CONF):
        result_df = deduplicate_studies(
            spark, [(f"S{n % n_studies}",) for n in range(100)]
        )
        result_df.explain()
        assert result_df.count() == n_studies
    assert "Join" not in capsys.readouterr().out
