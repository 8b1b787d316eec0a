import pyarrow.parquet as pq
import pytest

from tests.sample_delivery import EXPORT
from tests.support import arrow_table, listed, read_rows, run_sql, make_zip
from trialyard.cli import main
from trialyard.plans.streams import STREAM_CURRENT_STUDIES_SQL


@pytest.fixture
def output_of(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_cli


def test_plans_command_lists_descriptions(capsys):
    main(["plans"])
    assert "The five busiest sponsors." in capsys.readouterr().out


def test_run_command_executes_plan(output_of, small_dir):
    assert listed(output_of("run", "row_count", small_dir)) == [
        (len(read_rows(small_dir, "trials")),)
    ]


def test_registry_report_prints_results_and_rejected_count(spark, delivery, capsys):
    main(["registry-report", delivery, "trials"])
    stdout = capsys.readouterr().out
    assert "Lines set aside: 1" in stdout and "North University" in stdout


def test_downstream_commands_read_loaded_export(output_of, delivery, tmp_path):
    loaded_dir = tmp_path / "loaded"
    assert output_of("load-export", delivery, "trials", loaded_dir).count() == 10
    assert (
        listed(output_of("validate", loaded_dir, tmp_path / "valid"))
        == [("T01", "repeated_id", "T01")] * 2
    )
    assert output_of("publish", tmp_path / "valid", tmp_path / "typed").count() == 8
    assert output_of("update", tmp_path / "store", "--trials", loaded_dir).count() == 10


def test_archive_commands(output_of, delivery, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "autumn.zip").write_bytes(make_zip({"autumn.csv": EXPORT}))
    assert output_of("stage-archives", landing_dir, tmp_path / "staging").count() == 12
    report_df = output_of(
        "archive-report", landing_dir, f"{delivery}/pharma.csv", "--dataset", "autumn"
    )
    assert listed(report_df.filter("section = 'studies'")) == [
        ("autumn", "studies", 1, None, 9)
    ]
    staged_report_df = output_of(
        "staged-report",
        landing_dir,
        f"{delivery}/pharma.csv",
        "--staging",
        tmp_path / "exports",
    )
    assert listed(staged_report_df.filter("section = 'study_count'")) == [
        ("autumn", "study_count", 1, None, 9)
    ]
    assert output_of("superseded", tmp_path / "exports").isEmpty()


def test_stream_command(output_of, small_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        arrow_table("trial_updates", read_rows(small_dir, "trial_updates")),
        input_dir / "all.parquet",
    )
    current_df = output_of("stream", "current-studies", input_dir, tmp_path / "job")
    assert current_df.count() == len(run_sql(small_dir, STREAM_CURRENT_STUDIES_SQL)[1])
    assert (
        output_of("publish", tmp_path / "job" / "studies", tmp_path / "typed").count()
        == current_df.count()
    )
    with pytest.raises(SystemExit, match="needs --pharma"):
        output_of("stream", "non-pharma-sponsors", input_dir, tmp_path / "other")
