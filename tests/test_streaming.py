"""Streaming jobs that resume after a mid-batch failure must produce the same result as the equivalent batch query."""

import random
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_registry import HEADER
from tests.support import (
    arrow_table,
    row_multiset,
    create_df,
    listed,
    read_rows,
    run_sql,
    settings,
)
from trialyard.plans import streams
from trialyard.sources.restore import restore_feed
from trialyard.sources.tables import read_table
from trialyard.storage.files import FileSystem
from trialyard.storage.table import Table
from trialyard.streaming.ingest import ExportIngestJob
from trialyard.streaming.monitors import (
    DailyActivity,
    NonPharmaSponsors,
    WeeklyConditions,
)
from trialyard.streaming.studies import ClosedByMonth, CurrentStudies, StatusChanges

LATE_REVISIONS_SQL = """
SELECT DISTINCT update_id, id, revised_at, released_at FROM trial_updates
WHERE released_at > revised_at + INTERVAL 7 DAYS
"""


@pytest.fixture(autouse=True)
def few_partitions_and_frequent_compaction(spark, monkeypatch):
    monkeypatch.setattr("trialyard.storage.table.MERGE_FACTOR", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def deliveries(data_dir, table_name, inbox):
    """Split a table randomly into three chunks and return a function that writes the given chunks to the inbox."""
    rows = read_rows(data_dir, table_name)
    random.Random(3).shuffle(rows)
    inbox.mkdir()

    def write_chunks(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                arrow_table(table_name, rows[chunk_id::3]),
                inbox / f"{chunk_id}.parquet",
            )
        return str(inbox)

    return write_chunks


def fail_after_second_version(monkeypatch):
    """Inject a failure as soon as any of a job's tables commits its second version."""
    original_publish = FileSystem.publish_text

    def publish_then_fail(self, path, text, draft):
        original_publish(self, path, text, draft)
        if path.endswith("02.json"):
            raise OSError("power cut")

    monkeypatch.setattr(FileSystem, "publish_text", publish_then_fail)


@pytest.mark.parametrize(
    "kind, plan",
    [
        (CurrentStudies, "STREAM_CURRENT_STUDIES"),
        (ClosedByMonth, "STREAM_CLOSED_BY_MONTH"),
        (StatusChanges, "STREAM_STATUS_CHANGES"),
        (NonPharmaSponsors, "STREAM_NON_PHARMA_SPONSORS"),
        (WeeklyConditions, "STREAM_WEEKLY_CONDITIONS"),
        (DailyActivity, "STREAM_DAILY_ACTIVITY"),
    ],
)
def test_resume_after_failure_matches_batch_query(
    spark, awkward_dir, tmp_path, monkeypatch, kind, plan
):
    write_chunks = deliveries(awkward_dir, "trial_updates", tmp_path / "inbox")
    job_args = (
        [read_table(spark, awkward_dir, "pharma")] if kind is NonPharmaSponsors else []
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        fail_after_second_version(patch)
        kind(spark, str(tmp_path / "job"), *job_args).catch_up(
            write_chunks(0, 1), files_per_batch=1
        )

    resumed_job = kind(spark, str(tmp_path / "job"), *job_args)
    result = resumed_job.catch_up(write_chunks(2), files_per_batch=1)
    assert row_multiset(result) == row_multiset(
        run_sql(awkward_dir, getattr(streams, f"{plan}_SQL"))[1]
    )
    if kind is DailyActivity:
        assert row_multiset(resumed_job.late_revisions()) == row_multiset(
            run_sql(awkward_dir, LATE_REVISIONS_SQL)[1]
        )


def test_ingests_each_line_exactly_once_across_runs(spark, awkward_dir, tmp_path):
    write_chunks = deliveries(awkward_dir, "trial_lines", tmp_path / "inbox")
    for chunk_ids in [(0,), (), (1, 2)]:
        job = ExportIngestJob(spark, str(tmp_path / "job"), HEADER)
        result = job.catch_up(write_chunks(*chunk_ids), files_per_batch=1)
    assert row_multiset(result) == row_multiset(
        run_sql(awkward_dir, streams.STREAM_INGEST_EXPORT_SQL)[1]
    )
    extra_field_rows = [
        row.values()
        for row in read_rows(awkward_dir, "trial_lines")
        if row["line"].count("\t") >= 14
    ]
    assert row_multiset(job.quarantined().drop("n_fields")) == row_multiset(
        extra_field_rows
    )


def test_restored_feed_is_processed_in_multiple_batches(spark, small_dir, tmp_path):
    inbox = str(tmp_path / "inbox")
    files_per_batch = restore_feed(
        read_table(spark, small_dir, "trial_updates"), inbox, batches=3
    )
    query = CurrentStudies(spark, str(tmp_path / "job")).start(
        inbox, files_per_batch, interval="0 seconds"
    )
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3


@pytest.mark.parametrize(
    "kind, name", [(CurrentStudies, "studies"), (StatusChanges, "links")]
)
def test_sink_table_returns_current_rows_and_rejects_new_checkpoint(
    spark, awkward_dir, tmp_path, kind, name
):
    inbox = deliveries(awkward_dir, "trial_updates", tmp_path / "inbox")(0, 1, 2)
    result = kind(spark, str(tmp_path / "job")).catch_up(inbox, files_per_batch=1)
    assert row_multiset(
        Table(spark, str(tmp_path / "job" / name)).read().select("update_id")
    ) == row_multiset(result.select("update_id"))
    shutil.copytree(tmp_path / "job" / name, tmp_path / "without checkpoint" / name)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        kind(spark, str(tmp_path / "without checkpoint")).catch_up(
            inbox, files_per_batch=3
        )


def make_revisions(update_ids):
    defaults = {
        "revised_at": datetime(2024, 1, 1),
        "removed": False,
        "status": "COMPLETED",
        "completion_date": "2023-04",
    }
    rows = [
        {
            "update_id": n,
            "id": f"S{n}",
            "sponsor": f"P{n}",
            "conditions": f"C{n}",
            **defaults,
        }
        for n in update_ids
    ]
    return arrow_table("trial_updates", rows)


def count_input_rows(spark, query):
    """Count the rows read from files by all tasks in one run of a streaming query."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(query.runId)
    )
    # In a long session Spark evicts skipped stages early. They read no rows, so they are safe to ignore.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "kind",
    [CurrentStudies, ClosedByMonth, StatusChanges, NonPharmaSponsors, WeeklyConditions],
)
def test_small_batch_does_not_scan_full_history(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr("trialyard.storage.table.MERGE_FACTOR", 8)
    inbox, history_size = tmp_path / "inbox", 30_000
    inbox.mkdir()
    job = kind(
        spark,
        str(tmp_path / "job"),
        *([create_df(spark, "pharma", [])] if kind is NonPharmaSponsors else []),
    )
    for name, update_ids in (
        ("large", range(history_size)),
        ("small", [7, history_size]),
    ):
        pq.write_table(make_revisions(update_ids), inbox / f"{name}.parquet")
        query = job.start(str(inbox), files_per_batch=1)
        query.awaitTermination()
    assert 0 < count_input_rows(spark, query) < history_size / 5


def test_changed_company_list_reranks_all_sponsors(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for update_ids, parents, top_sponsor in (
        ([1, 2, 3], ["P1"], "P2"),
        ([4], ["P1"], "P2"),
        ([5], ["P2"], "P1"),
    ):
        pq.write_table(
            make_revisions(update_ids), tmp_path / "inbox" / f"{update_ids[0]}.parquet"
        )
        pharma = create_df(spark, "pharma", [("unit", parent) for parent in parents])
        job = NonPharmaSponsors(spark, str(tmp_path / "job"), pharma, k=1)
        assert listed(job.catch_up(str(tmp_path / "inbox"), files_per_batch=1)) == [
            (top_sponsor, 1)
        ]


def test_monthly_counts_track_study_revisions_without_pandas_udf(
    spark, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    job = ClosedByMonth(spark, str(tmp_path / "job"))
    study = make_revisions([1]).to_pylist()[0]
    for update_id, overrides, expected in (
        (2, {}, [(4, 1, 0)]),
        (3, {"status": "TERMINATED", "completion_date": "2023-09"}, [(9, 0, 1)]),
        (4, {"removed": True}, []),
        (1, {}, []),
    ):
        revision = arrow_table(
            "trial_updates", [study | overrides | {"update_id": update_id}]
        )
        pq.write_table(revision, tmp_path / "inbox" / f"{update_id}.parquet")
        query = job.start(str(tmp_path / "inbox"), files_per_batch=1)
        query.awaitTermination()
        assert [row for row in listed(job.result()) if any(row[1:])] == expected
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
