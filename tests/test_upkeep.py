"""Test table maintenance jobs for idempotency, row routing and storage layout."""

from pathlib import Path

import pytest

from tests.awkward_registry import HEADER
from tests.support import row_multiset, read_rows, run_sql
from trialyard.jobs.loading import load_export
from trialyard.jobs.merging import StudyStore
from trialyard.jobs.publishing import publish_typed_trials
from trialyard.jobs.validation import validate_trials
from trialyard.plans.upkeep import APPLY_UPDATES_SQL, UPSERT_EXPORT_SQL
from trialyard.schema import TRIAL_COLUMNS
from trialyard.sources.tables import read_table
from trialyard.storage.table import Table


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    store = StudyStore(spark, str(tmp_path))
    store.load(read_table(spark, awkward_dir, "trials"))
    return store


def test_reloading_export_overwrites_table(spark, delivery, tmp_path):
    for _ in range(2):
        accepted, quarantined = load_export(spark, delivery, "trials", str(tmp_path))
    assert (accepted.count(), quarantined.count()) == (10, 1)


def test_validation_splits_input_into_valid_and_quarantined_rows(
    spark, small_dir, tmp_path
):
    trials = read_table(spark, small_dir, "trials")
    valid, quarantined = validate_trials(trials, str(tmp_path / "first"))
    assert row_multiset(valid) + row_multiset(
        quarantined.drop("broken_rules")
    ) == row_multiset(trials)
    assert not valid.isEmpty()
    assert validate_trials(valid, str(tmp_path / "second")).quarantined.isEmpty()


def test_republishing_leaves_one_partition_per_year(spark, awkward_dir, tmp_path):
    trials = read_table(spark, awkward_dir, "trials")
    for _ in range(2):
        rows = publish_typed_trials(trials, str(tmp_path)).collect()
    [folder] = Table(spark, str(tmp_path)).folders()
    years = {row.completion_year or "__HIVE_DEFAULT_PARTITION__" for row in rows}
    assert {path.name for path in Path(folder).glob("*=*")} == {
        f"completion_year={year}" for year in years
    }
    assert len(rows) == trials.count()


def test_merge_export_is_idempotent(spark, awkward_dir, store):
    for _ in range(2):
        store.merge_export(read_table(spark, awkward_dir, "trial_lines"), HEADER)
    assert row_multiset(
        store.studies().select(*TRIAL_COLUMNS, "from_export")
    ) == row_multiset(run_sql(awkward_dir, UPSERT_EXPORT_SQL)[1])
    extra_field_rows = [
        row.values()
        for row in read_rows(awkward_dir, "trial_lines")
        if row["line"].count("\t") >= 14
    ]
    assert row_multiset(store.quarantine.read().drop("n_fields")) == row_multiset(
        extra_field_rows
    )


def test_handles_out_of_order_and_duplicate_revisions(spark, awkward_dir, store):
    updates = read_table(spark, awkward_dir, "trial_updates")
    for predicate in (
        "revised_at >= '2024-01-03'",
        "revised_at < '2023-12-28'",
        "revised_at < '2024-01-05'",
    ):
        store.apply_revisions(updates.filter(predicate))
    assert row_multiset(
        store.studies().select(*TRIAL_COLUMNS, "update_id")
    ) == row_multiset(run_sql(awkward_dir, APPLY_UPDATES_SQL)[1])


def test_one_revision_writes_one_row(spark, awkward_dir, store):
    base_folders = store.table.folders()
    revision = read_table(spark, awkward_dir, "trial_updates").limit(1)
    for expected_count in (1, 0):
        store.apply_revisions(revision)
        assert store.table.folders()[:1] == base_folders
        assert spark.read.parquet(store.table.folders()[-1]).count() == expected_count
