from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import row_multiset, listed
from trialyard.storage import scratch
from trialyard.storage.files import escape_glob
from trialyard.storage.table import MERGE_FACTOR, Table, make_row_count_check


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table [1]"))


def local(path):
    return Path(path.removeprefix("file:"))


def test_table_does_not_exist_before_first_write(table):
    assert not table.exists()
    assert table.read(if_absent="id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_read_from_same_table(spark, table):
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(snapshot.selectExpr("id + 10 AS id"))
    assert row_multiset(table.read()) == row_multiset([(10,), (11,)])
    assert row_multiset(snapshot) == row_multiset([(0,), (1,)])


def test_failed_write_or_check_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped midway')) AS id"
            )
        )
    with pytest.raises(RuntimeError, match="5 rows were read but 4 were stored"):
        table.replace(spark.range(4), check=make_row_count_check(spark.range(5)))
    assert listed(table.read()) == [(0,)]


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(spark.range(2), check=lambda _: table.replace(spark.range(1)))
    assert listed(table.read()) == [(0,)]


def test_skips_replayed_batches_and_compacts_folders(spark, table):
    for batch_id in range(MERGE_FACTOR + 1):
        batch_df = spark.range(batch_id, batch_id + 2, numPartitions=1)
        table.append(batch_df, compact=lambda df: df.distinct(), batch=batch_id)
        table.append(batch_df, batch=batch_id)
    table.replace(spark.range(0), batch=0)
    assert len(table.folders()) == 2
    compacted = [*range(MERGE_FACTOR + 1)]
    appended = [MERGE_FACTOR, MERGE_FACTOR + 1]
    assert sorted(row.id for row in table.read().collect()) == compacted + appended


def test_materialize_writes_to_configured_scratch_dir(spark):
    scratch_dir = spark.conf.get(scratch.SCRATCH_DIR_CONF_KEY)
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(local(file).is_relative_to(scratch_dir) for file in files)


def test_scratch_folder_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(cluster_session, "numbers")


def test_temporary_scratch_deletes_only_files_created_in_context(spark):
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.temporary_scratch(spark):
        temp_files = scratch.materialize(spark.range(3), "passing").inputFiles()
    assert not any(local(file).exists() for file in temp_files)
    assert retained_df.count() == 3


def test_iteration_checkpointer_retains_only_latest_result(spark):
    checkpointer = scratch.IterationCheckpointer(spark, "numbers")
    first_checkpoint = checkpointer.store(spark.range(3))
    files = first_checkpoint.inputFiles()
    assert checkpointer.store(first_checkpoint.filter("id > 0")).count() == 2
    assert not any(local(file).exists() for file in files)


def test_upsert_writes_only_deltas_until_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("trialyard.storage.table.MERGE_FACTOR", 4)
    make_df = lambda id_range, value: spark.range(
        *id_range, numPartitions=1
    ).selectExpr("id", f"{value} AS value")
    table.replace(make_df((0, 3), 1).union(make_df((0, 2), 1)).coalesce(1))
    [base_folder] = table.folders()
    for id_range, value in [((1, 2), 2), ((1, 2), 3), ((2, 3), 0)]:
        table.upsert(make_df(id_range, value), ["id"], live="value > 0")
    assert (
        table.folders()[0] == base_folder
        and spark.read.parquet(escape_glob(table.folders()[-1])).count() == 1
    )
    assert row_multiset(table.read()) == row_multiset([(0, 1), (0, 1), (1, 3)])
    table.upsert(make_df((10, 2000), 5), ["id"], live="value > 0")
    assert len(table.folders()) == 1
    assert row_multiset(table.read().filter("id < 10")) == row_multiset(
        [(0, 1), (0, 1), (1, 3)]
    )
    assert listed(table.look_up(lambda df: df.filter("id = 2"))) == [(2, 0)]


def test_expires_own_versions_and_lists_other_runs_as_superseded(
    spark, table, monkeypatch
):
    monkeypatch.setattr("trialyard.storage.table.KEPT_VERSIONS", 1)
    other_run_folder = Path(table.path) / "data-of-another-run"
    other_run_folder.mkdir(parents=True)
    for size in range(1, 5):
        table.replace(spark.range(size))
    assert (
        len(list(Path(table.path).glob("data-*"))) == 3
        and len(list(Path(table.path).glob("_commits/*.json"))) == 2
    )
    assert str(other_run_folder) in table.superseded() and len(table.superseded()) == 3
    assert (
        not set(table.folders()) & set(table.superseded()) and table.read().count() == 4
    )
