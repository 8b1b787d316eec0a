"""The command line: ``python -m trialyard <command> ...``, or ``spark-submit trialyard/__main__.py <command> ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trialyard.jobs import loading, publishing, reports, staging, validation
from trialyard.jobs.merging import StudyStore
from trialyard.jobs.quarantine import OUTCOME, split_by_outcome
from trialyard.operators.records import first_line
from trialyard.plans import all_plans
from trialyard.schema import REPORT_YEAR, TABLE_SCHEMAS
from trialyard.session import build_session
from trialyard.storage.table import Table
from trialyard.streaming.ingest import ExportIngestJob
from trialyard.streaming.monitors import (
    DailyActivity,
    NonPharmaSponsors,
    WeeklyConditions,
)
from trialyard.streaming.studies import ClosedByMonth, CurrentStudies, StatusChanges

STREAM_JOBS = {
    "ingest-export": lambda spark, args: ExportIngestJob(
        spark, args.folder, _require_option(args, "header")
    ),
    "current-studies": lambda spark, args: CurrentStudies(spark, args.folder),
    "closed-by-month": lambda spark, args: ClosedByMonth(spark, args.folder, args.year),
    "status-changes": lambda spark, args: StatusChanges(spark, args.folder),
    "daily-activity": lambda spark, args: DailyActivity(spark, args.folder),
    "weekly-conditions": lambda spark, args: WeeklyConditions(spark, args.folder),
    "non-pharma-sponsors": lambda spark, args: NonPharmaSponsors(
        spark, args.folder, _read(spark, "pharma", _require_option(args, "pharma"))
    ),
}


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a plan on a folder of registry tables."""
    return all_plans()[args.plan](spark, args.data_dir)


def load_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a dataset's text files into a study table."""
    studies, set_aside = loading.load_export(
        spark, args.folder, args.dataset, args.target
    )
    _show_if_any("Lines set aside", set_aside, args)
    return studies


def stage_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack zip archives into one text folder per dataset."""
    lines, damaged = staging.stage_archives(
        spark, args.landing, args.staging, args.dataset
    )
    _show_if_any("Damaged archives", damaged, args)
    return lines


def registry_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report missing values and the headline answers for an export."""
    rows, set_aside = reports.registry_report(
        spark,
        args.folder,
        args.dataset,
        args.year,
        args.companies,
        parent_column=args.parent_column,
        companies_folder=args.companies_folder,
    )
    _show_if_any("Lines set aside", set_aside, args)
    return rows.orderBy("section", "place")


def staged_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack each zipped dataset into plain export files, and report missing values and the headline answers."""
    exclusions = reports.EXCLUSIONS | {"top_non_pharma_sponsors": args.parent_column}
    rows, damaged = reports.staged_registry_report(
        spark,
        args.landing,
        args.companies,
        args.dataset,
        args.year,
        exclusions,
        args.staging,
    )
    _show_if_any("Damaged archives", damaged, args)
    return rows.orderBy("dataset", "section", "place")


def archive_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the headline answers for each zipped dataset."""
    rows, damaged = reports.archive_report(
        spark, args.landing, args.companies, args.dataset, args.year
    )
    _show_if_any("Damaged archives", damaged, args)
    return rows.orderBy("dataset", "section", "place")


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store valid and failing study rows apart, and list the broken rules."""
    stored = validation.validate_trials(
        _read(spark, "trials", args.trials), args.target
    )
    return validation.explode_violations(stored.quarantined)


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the studies as a typed table, by completion year."""
    return publishing.publish_typed_trials(
        _read(spark, "trials", args.trials), args.target
    )


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a study store, merge an export into it, or apply revisions to it, in that order."""
    store = StudyStore(spark, args.store)
    if args.trials:
        store.load(_read(spark, "trials", args.trials))
    if args.export:
        lines = _read(spark, "trial_lines", args.export)
        store.merge_export(lines, first_line(lines))
        _show_if_any("Lines set aside", store.quarantine.read(), args)
    if args.revisions:
        store.apply_revisions(_read(spark, "trial_updates", args.revisions))
    return store.studies()


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    job = STREAM_JOBS[args.job](spark, args)
    job.start(args.inbox, args.files_per_batch, args.interval).awaitTermination()
    return job.result()


def superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the folders and files that a stored table no longer needs."""
    return spark.createDataFrame(
        [(path,) for path in Table(spark, args.table).superseded()], "path string"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trialyard", description="Spark jobs for a registry of clinical studies."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser(
        "plans", help="List the plans that the run command knows."
    ).set_defaults(command=None)

    def add(
        command: Callable, *paths: str, year: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        for name in paths:
            added.add_argument(name)
        if year:
            added.add_argument(
                "--year",
                type=int,
                default=REPORT_YEAR,
                help="the year of the monthly counts",
            )
        added.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        added.add_argument(
            "--rows", type=int, default=100, help="how many rows to show"
        )
        return added

    plans = add(run)
    plans.add_argument("plan", choices=all_plans(), metavar="plan")
    plans.add_argument("data_dir")
    add(load_export, "folder", "dataset", "target")
    report = add(registry_report, "folder", "dataset", year=True)
    report.add_argument(
        "--companies",
        default=reports.COMPANY_DATASET,
        help="the dataset name of the company list",
    )
    report.add_argument(
        "--companies-folder",
        help="where the company list lies, if not beside the export",
    )
    staged = add(staged_report, "landing", "companies", year=True)
    staged.add_argument(
        "--staging", help="keep the plain export files under this folder"
    )
    for screened in (report, staged):
        screened.add_argument(
            "--parent-column",
            default=loading.PARENT_COLUMN,
            help="the column of excluded names",
        )
    by_position = add(archive_report, "landing", "companies", year=True)
    for zipped in (add(stage_archives, "landing", "staging"), by_position, staged):
        zipped.add_argument(
            "--dataset", action="append", help="only this dataset; may be repeated"
        )
    add(superseded, "table")
    add(validate, "trials", "target")
    add(publish, "trials", "target")
    updates = add(update, "store")
    updates.add_argument("--trials", help="study rows to start over from")
    updates.add_argument("--export", help="export lines to merge")
    updates.add_argument("--revisions", help="revisions to apply")
    streams = add(stream, year=True)
    streams.add_argument("job", choices=STREAM_JOBS)
    streams.add_argument("inbox")
    streams.add_argument("folder", help="where the job keeps its checkpoint and tables")
    streams.add_argument("--files-per-batch", type=int, default=1000)
    streams.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    streams.add_argument("--header", help="the export's header line, for ingest-export")
    streams.add_argument("--pharma", help="the company table, for non-pharma-sponsors")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, plan in all_plans().items():
            print(f"{name:32}{inspect.getdoc(plan)}")
        return
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60 if len(result.columns) > 1 else False)


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Plain Parquet, or the current, accepted rows of a table that another command has stored."""
    stored = Table(spark, path)
    if not stored.exists():
        return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    rows = stored.read()
    accepted = split_by_outcome(rows).accepted if OUTCOME in rows.columns else rows
    return accepted.select(*StructType.fromDDL(TABLE_SCHEMAS[table]).names)


def _require_option(args: argparse.Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"{args.job} needs --{option}")
    return getattr(args, option)


def _show_if_any(title: str, rows: DataFrame, args: argparse.Namespace) -> None:
    if count := rows.count():
        print(f"{title}: {count}")
        rows.show(args.rows, truncate=100)
