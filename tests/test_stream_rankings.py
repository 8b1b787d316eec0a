"""Test streaming rankings on synthetic revisions, covering edge cases and per-batch cost."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    arrow_table,
    row_multiset,
    create_df,
    listed,
    settings,
    stages_run,
)
from trialyard.streaming.monitors import NonPharmaSponsors, WeeklyConditions

MONDAY = date(2024, 1, 1)
COUNT_STATE_ROWS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


@pytest.fixture
def run_batch(spark, tmp_path):
    """Yield a function that writes a new revisions file, runs a job on it and returns the finished query."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(job, revisions):
        pq.write_table(
            arrow_table("trial_updates", revisions),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        query = job.start(str(inbox), files_per_batch=1)
        query.awaitTermination()
        return query

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


def revision(n, **values):
    defaults = {
        "revised_at": datetime(2024, 1, 3),
        "removed": False,
        "sponsor": f"P{n}",
        "conditions": f"C{n}",
    }
    return {"update_id": n, "id": f"S{n}"} | defaults | values


@pytest.mark.parametrize("kind", [NonPharmaSponsors, WeeklyConditions])
def test_new_key_needs_one_state_store_lookup(spark, tmp_path, run_batch, kind):
    job = kind(
        spark,
        str(tmp_path / "job"),
        *([create_df(spark, "pharma", [])] if kind is NonPharmaSponsors else []),
    )
    state_operators = run_batch(
        job, map(revision, range(100))
    ).lastProgress.stateOperators
    assert [op.customMetrics["rocksdbGetCount"] for op in state_operators] == [100, 100]


def test_resumes_from_state_written_with_row_count_tracking(spark, tmp_path, run_batch):
    job = WeeklyConditions(spark, str(tmp_path / "job"))
    with settings(spark, COUNT_STATE_ROWS):
        assert [
            op.numRowsTotal
            for op in run_batch(job, [revision(1)]).lastProgress.stateOperators
        ] == [1, 1]
    run_batch(job, [revision(1), revision(2, conditions="C1")])
    assert listed(job.result()) == [(MONDAY, 1, "C1", 2)]


def test_weekly_ranking_handles_nulls_blanks_and_duplicates(spark, tmp_path, run_batch):
    job = WeeklyConditions(spark, str(tmp_path / "job"))
    rows = [
        revision(n, conditions=value)
        for n, value in enumerate([None, "", "|", "a|a||A", " a|a"])
    ]
    rows += [revision(None, conditions="a"), revision(5, revised_at=None)]
    rows += [revision(6, removed=True), revision(7, removed=None)]
    for batch in ([], rows + rows, rows):
        run_batch(job, batch)
    expected = [
        (MONDAY, 1, "a", 3),
        (MONDAY, 2, " a", 1),
        (MONDAY, 3, "A", 1),
        (None, 1, "C5", 1),
    ]
    assert row_multiset(job.result()) == row_multiset(expected)


def test_stale_counts_do_not_exclude_new_conditions_from_weekly_top_k(
    spark, tmp_path, run_batch
):
    job = WeeklyConditions(spark, str(tmp_path / "job"), k=3)
    run_batch(
        job,
        [
            revision(n, conditions=value)
            for n, value in enumerate(["a|b|c", "a|b", "a|b"])
        ],
    )
    run_batch(
        job,
        [
            revision(n, conditions=value)
            for n, value in enumerate(["a|b|d|e", "d|e"], start=3)
        ],
    )
    assert row_multiset(job.result()) == row_multiset(
        [(MONDAY, 1, "a", 4), (MONDAY, 2, "b", 4), (MONDAY, 3, "d", 2)]
    )


def test_weekly_ranking_shuffles_only_top_counts(spark, tmp_path):
    job = WeeklyConditions(spark, str(tmp_path / "job"), k=2)
    counts = spark.range(0, 2000, 1, 4).selectExpr(
        f"DATE'{MONDAY}' AS week_start", "'C' || id AS condition", "id AS n"
    )
    with stages_run(spark) as stages:
        job.apply(counts, batch=0)
    assert row_multiset(job.result()) == row_multiset(
        [(MONDAY, 1, "C1999", 1999), (MONDAY, 2, "C1998", 1998)]
    )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 50


@pytest.mark.parametrize(
    "values", [{}, LARGE_DATA_CONF], ids=["ordinary", "no broadcasts"]
)
def test_sponsor_ranking_handles_nulls_blanks_and_duplicates(
    spark, tmp_path, run_batch, values
):
    pharma = create_df(
        spark, "pharma", [("unit", parent) for parent in ("Lab", "Lab", None)]
    )
    job = NonPharmaSponsors(spark, str(tmp_path / "job"), pharma)
    rows = [
        revision(n, sponsor=name)
        for n, name in enumerate([None, "", "Lab", "Lab", "lab", "Lab "])
    ]
    rows += [revision(6, sponsor="lab", id=None), revision(7, sponsor="lab", id="S4")]
    rows += [revision(8, removed=True), revision(9, removed=None)]
    with settings(spark, values):
        for batch in ([], rows + rows, rows):
            run_batch(job, batch)
    assert listed(job.result()) == [("lab", 2), ("", 1), ("Lab ", 1)]


@pytest.mark.parametrize("n_parents", [2, 3, 9])
def test_parent_companies_do_not_displace_sponsors_from_top_k(
    spark, tmp_path, monkeypatch, n_parents
):
    monkeypatch.setattr("trialyard.streaming.monitors.SPARE_PLACES", 2)
    parents = [f"Lab {n}" for n in range(n_parents)]
    job = NonPharmaSponsors(
        spark,
        str(tmp_path / "job"),
        create_df(spark, "pharma", [("unit", parent) for parent in parents]),
        k=3,
    )
    batches = [
        ([("a", 5), ("b", 5), ("c", 1), ("d", 1)], [("a", 5), ("b", 5), ("c", 1)]),
        ([("a", 6), ("b", 7), ("d", 2), ("e", 2)], [("b", 7), ("a", 6), ("d", 2)]),
    ]
    for batch_id, (counts, expected) in enumerate(batches):
        job.apply(
            create_df(
                spark,
                "sponsor string, n bigint",
                counts + [(parent, 10 + batch_id) for parent in parents],
            ),
            batch_id,
        )
        assert listed(job.result()) == expected


def test_sponsor_ranking_avoids_full_shuffle_of_sponsors_and_parents(spark, tmp_path):
    ids = spark.range(0, 40_000, 1, 2)
    job = NonPharmaSponsors(
        spark,
        str(tmp_path / "job"),
        ids.selectExpr("'P' || 2 * id AS parent_company"),
        k=2,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}), stages_run(
        spark
    ) as stages:
        for batch_id in range(2):
            job.apply(
                ids.selectExpr("'P' || id AS sponsor", f"id + {batch_id} AS n"),
                batch_id,
            )
    assert listed(job.result()) == [("P39999", 40_000), ("P39997", 39_998)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20_000
