"""End-to-end reports, from raw files to one long-format table of ``section``, ``place``, ``item`` and ``n``.

A report scans its input once. Each line is exploded into items of different kinds, such as its sponsor and conditions,
which are all counted in a single aggregation. The sections are then derived from that small table of counts.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialyard.analyses.outcomes import closure_month
from trialyard.cleaning import HAS_EXTRA_FIELDS, clean_records, parse_export
from trialyard.functions.dates import MONTH_NAMES, month_token, year_token
from trialyard.functions.text import split_literal
from trialyard.functions.values import is_missing
from trialyard.jobs.loading import (
    PARENT_COLUMN,
    pharma_parents,
    split_export,
    validate_export,
)
from trialyard.jobs.staging import stage_exports
from trialyard.operators.counts import count_desc_order, first_per_group, group_count
from trialyard.operators.joins import anti_join
from trialyard.operators.records import project_positions
from trialyard.schema import (
    CLOSED_STATUSES,
    COMPLETED,
    LIST_SEPARATOR,
    REPORT_YEAR,
    TRIAL_COLUMNS,
)
from trialyard.sources.archives import scan_zipped_text
from trialyard.sources.text import dataset_path, read_header, scan_text
from trialyard.storage.scratch import materialize, scratch_folder

COMPANY_DATASET = "pharma"

# Maps each filtered sponsor ranking section to the company list column that holds the names to exclude.
EXCLUSIONS = {
    "top_non_pharma_sponsors": PARENT_COLUMN,
    "top_non_company_sponsors": "Company",
}


class Report(NamedTuple):
    """A report's rows and its rejected input."""

    rows: DataFrame
    left_out: DataFrame


class _TotalSpec(NamedTuple):
    """A fixed report row whose value is the sum of the counts matching a SQL ``condition``."""

    section: str
    place: int
    item: str | None
    condition: str


def registry_report(
    spark: SparkSession,
    folder: str,
    dataset: str,
    year: int = REPORT_YEAR,
    companies: str = COMPANY_DATASET,
    header: str | None = None,
    companies_header: str | None = None,
    parent_column: str | int = PARENT_COLUMN,
    companies_folder: str | None = None,
) -> Report:
    """Return an export's missing-value profile and summary metrics, plus the lines quarantined for extra fields.

    ``folder`` contains ``dataset``, and also ``companies`` unless ``companies_folder`` is given. Sponsors that
    appear in the company list's ``parent_column`` are treated as pharmaceutical.
    """
    path = dataset_path(spark, folder, dataset)
    header = read_header(spark, path) if header is None else header
    lines = scan_text(spark, path)
    companies_path = dataset_path(spark, companies_folder or folder, companies)
    parents = pharma_parents(
        spark, companies_path, parent_column, header=companies_header
    )
    counts = _count_export_items(
        lines.withColumns(
            {"dataset": F.lit(""), "header": F.lit(header).cast("string")}
        ),
        year,
    )
    # Add a placeholder row so that an empty export still reports zero totals.
    counts = counts.union(spark.sql("SELECT '', 'lines', 'loaded', 0L"))
    rows = (
        _build_export_sections(counts, {"top_non_pharma_sponsors": parents})
        .filter("section != 'lines'")
        .drop("dataset")
    )
    return Report(rows, split_export(validate_export(lines, header)).quarantined)


def staged_registry_report(
    spark: SparkSession,
    landing_path: str,
    companies_path: str,
    datasets: Sequence[str] | None = None,
    year: int = REPORT_YEAR,
    exclusions: Mapping[str, str] = EXCLUSIONS,
    staging_path: str | None = None,
    companies_header: str | None = None,
) -> Report:
    """Stage each zipped dataset as plain export files and return its registry report, plus the corrupt archives.

    The files are kept under ``staging_path`` if given. ``exclusions`` maps each filtered sponsor section to the
    column of company names to exclude. The ``lines`` section counts each dataset's lines by load outcome.
    """
    companies_by_section = {
        section: pharma_parents(spark, companies_path, column, header=companies_header)
        for section, column in exclusions.items()
    }
    staged = stage_exports(
        spark, landing_path, staging_path or scratch_folder(spark, "exports"), datasets
    )
    return Report(
        _build_export_sections(
            _count_export_items(staged.lines, year), companies_by_section
        ),
        staged.damaged,
    )


def archive_report(
    spark: SparkSession,
    landing_path: str,
    companies_path: str,
    datasets: Sequence[str] | None = None,
    year: int = REPORT_YEAR,
    companies_header: str | None = None,
) -> Report:
    """Return summary metrics for each zipped dataset, plus the corrupt archives that were skipped.

    No schema is required: fields are selected by position, and dates are split but not validated.
    """
    extracted = scan_zipped_text(spark, landing_path, datasets)
    # The row for a corrupt archive passes through cleaning as a blank line.
    cleaned = clean_records(
        extracted.fillna({"line": ""}), F.col("header"), min_fields=1
    )
    positions = {
        name: TRIAL_COLUMNS.index(name)
        for name in ("id", "status", "conditions", "sponsor", "study_type")
    }
    is_closed_in_year = F.col("status").isin(*CLOSED_STATUSES) & (
        year_token("last_field") == str(year)
    )
    counts = _count_items(
        project_positions(cleaned, {**positions, "last_field": -1}),
        studies=F.expr("if(damage IS NULL, id, NULL)"),
        types=F.col("study_type"),
        non_pharma=F.col("sponsor"),
        closed=F.when(
            is_closed_in_year, F.concat("status", F.lit(" "), month_token("last_field"))
        ),
        damaged=F.expr(
            "if(damage IS NULL, NULL, to_json(struct(archive_name, damage)))"
        ),
    )
    parents = pharma_parents(
        spark, companies_path, quote_aware=False, header=companies_header
    )
    rankings = counts.filter("kind IN ('types', 'conditions')").union(
        _exclude_listed_companies(counts, "non_pharma", parents)
    )
    monthly_specs = (
        _TotalSpec(
            status, month, name[:3], f"kind = 'closed' AND item = '{status} {month:02}'"
        )
        for status in CLOSED_STATUSES
        for month, name in enumerate(MONTH_NAMES, 1)
    )
    study_count_spec = _TotalSpec("studies", 1, None, "kind = 'studies'")
    totals = _compute_totals(
        counts.filter("kind IN ('studies', 'closed')"),
        [study_count_spec, *monthly_specs],
    )
    error_struct = F.from_json("item", "archive_name string, damage string").alias(
        "damaged"
    )
    corrupt_archives = (
        counts.filter("kind = 'damaged'")
        .select("dataset", error_struct)
        .select("dataset", "damaged.*")
    )
    rows = totals.union(
        _top_items_by_kind(rankings, {"types": 4, "conditions": 5, "non_pharma": 10})
    )
    return Report(rows, corrupt_archives.withColumnRenamed("damage", "reason"))


def _count_items(records: DataFrame, **items: Column) -> DataFrame:
    """Count each non-null ``item`` as ``n``, by ``dataset`` and ``kind``. Conditions are always counted.

    Items of kind ``studies`` are ids, and are rolled up into a single distinct count.
    """
    arrays = {kind: F.array(item) for kind, item in items.items()}
    arrays["conditions"] = split_literal(
        F.expr("nullif(conditions, '')"), LIST_SEPARATOR
    )
    structs = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), values.alias("items"))
            for kind, values in arrays.items()
        )
    )
    exploded = records.select("dataset", F.inline(structs)).selectExpr(
        "dataset", "kind", "explode(items) AS item"
    )
    counts = group_count(exploded.filter("item IS NOT NULL"), "dataset", "kind", "item")
    grouped = counts.groupBy(
        "dataset", "kind", F.expr("if(kind = 'studies', '', item) AS item")
    )
    return materialize(
        grouped.agg(F.expr("sum(if(kind = 'studies', 1, n)) AS n")), "tally"
    )


def _count_export_items(lines: DataFrame, year: int) -> DataFrame:
    """Parse rows of ``dataset``, ``header`` and ``line`` into table columns, then apply ``_count_items``.

    An item of kind ``missing`` is a bit string with one digit per column: 1 if the value is missing, otherwise 0.
    """
    outcome = F.expr(
        f"CASE WHEN raw_line = header THEN 'header' WHEN {HAS_EXTRA_FIELDS} THEN 'set_aside' ELSE 'loaded' END"
    )
    parsed = parse_export(lines, None).withColumn("fate", outcome)
    is_loaded = F.col("fate") == "loaded"
    return _count_items(
        parsed.withColumns(
            {name: F.when(is_loaded, F.col(name)) for name in TRIAL_COLUMNS}
        ),
        lines=F.col("fate"),
        missing=F.when(
            is_loaded,
            F.concat(
                *(
                    F.when(is_missing(name), "1").otherwise("0")
                    for name in TRIAL_COLUMNS
                )
            ),
        ),
        studies=F.col("id"),
        types=F.col("study_type"),
        sponsors=F.col("sponsor"),
        no_sponsor=F.when(is_loaded & F.isnull("sponsor"), ""),
        completed=F.when(
            F.col("status") == COMPLETED, closure_month(year).cast("string")
        ),
    )


def _build_export_sections(
    counts: DataFrame, exclusions: Mapping[str, DataFrame]
) -> DataFrame:
    specs = [_TotalSpec("study_count", 1, None, "kind = 'studies'")]
    for position, name in enumerate(TRIAL_COLUMNS, 1):
        missing_condition = f"kind = 'missing' AND substr(item, {position}, 1) = '1'"
        specs.append(
            _TotalSpec("missing_value_profile", position, name, missing_condition)
        )
    for month, name in enumerate(MONTH_NAMES, 1):
        specs.append(
            _TotalSpec(
                "completed_by_month",
                month,
                name,
                f"kind = 'completed' AND item = '{month}'",
            )
        )
    for position, outcome in enumerate(("header", "set_aside", "loaded"), 1):
        specs.append(
            _TotalSpec(
                "lines", position, outcome, f"kind = 'lines' AND item = '{outcome}'"
            )
        )
    totals = _compute_totals(
        counts.filter("kind IN ('studies', 'missing', 'completed', 'lines')"), specs
    )

    unfiltered_counts = counts.filter(
        "kind IN ('conditions', 'sponsors', 'no_sponsor')"
    ).selectExpr(
        "dataset",
        "if(kind = 'conditions', 'top_conditions', 'top_sponsors') AS kind",
        "if(kind = 'no_sponsor', NULL, item) AS item",
        "n",
    )
    filtered_counts = (
        _exclude_listed_companies(counts, "sponsors", names).withColumn(
            "kind", F.lit(kind)
        )
        for kind, names in exclusions.items()
    )
    limits = {"top_conditions": 5, "top_sponsors": 5, **dict.fromkeys(exclusions, 10)}
    type_rank = F.row_number().over(
        Window.partitionBy("dataset").orderBy(*count_desc_order("item"))
    )
    return (
        totals.filter("n > 0 OR section != 'completed_by_month'")
        .union(
            counts.filter("kind = 'types'").select(
                "dataset", F.lit("study_type_counts"), type_rank, "item", "n"
            )
        )
        .union(
            _top_items_by_kind(
                reduce(DataFrame.union, filtered_counts, unfiltered_counts), limits
            )
        )
    )


def _compute_totals(counts: DataFrame, specs: Sequence[_TotalSpec]) -> DataFrame:
    sums_sql = ", ".join(f"sum(if({spec.condition}, n, 0))" for spec in specs)
    labels = (
        f"'{spec.section}', {spec.place}, {f"'{spec.item}'" if spec.item else 'NULL'}"
        for spec in specs
    )
    stack_args = ", ".join(f"{label}, sums[{i}]" for i, label in enumerate(labels))
    aggregated = counts.groupBy("dataset").agg(F.expr(f"array({sums_sql}) AS sums"))
    return aggregated.selectExpr(
        "dataset", f"stack({len(specs)}, {stack_args}) AS (section, place, item, n)"
    )


def _exclude_listed_companies(
    counts: DataFrame, kind: str, companies: DataFrame
) -> DataFrame:
    return anti_join(
        counts.filter(F.col("kind") == kind),
        companies,
        "item",
        "parent_company",
        hot=(),
    )


def _top_items_by_kind(counts: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the top N items per dataset and kind, where ``limits`` gives N for each kind."""
    ranked = first_per_group(
        counts, ["dataset", "kind"], count_desc_order("item"), max(limits.values())
    )
    max_rank = F.create_map(*map(F.lit, chain.from_iterable(limits.items())))[
        F.col("kind")
    ]
    return ranked.filter(F.col("place") <= max_rank).select(
        "dataset", "kind", "place", "item", "n"
    )
