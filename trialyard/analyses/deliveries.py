"""Data quality checks on raw exports, and comparisons between registry versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialyard.analyses.overview import sponsor_counts
from trialyard.cleaning import (
    HAS_EXTRA_FIELDS,
    WRAPPER_CHARS,
    clean_records,
    clean_trials,
    parse_export,
)
from trialyard.functions.text import field_count, split_literal
from trialyard.operators.bloom import BloomFilter
from trialyard.operators.counts import first_per_group, group_count
from trialyard.operators.joins import flag_matches, semi_join
from trialyard.operators.sizing import (
    broadcasts_allowed,
    fits_broadcast,
    shuffle_partitions,
)
from trialyard.operators.skew import find_hot_keys, is_hot, skew_join
from trialyard.schema import DETAIL_COLUMNS, FIELD_SEPARATOR, TRIAL_COLUMNS
from trialyard.storage.scratch import materialize, scratch_folder
from trialyard.storage.table import Table

LINE_CLASSES = ("header", "blank", "short", "whole", "long")

# Deduplication tasks hold full rows in memory, so the partition count scales with table size.
ROWS_PER_COLLAPSE = 100_000

# The Bloom filter of duplicate ids is broadcast, so its bit array is capped at 4 MB.
REPEAT_FILTER_WORDS = 500_000
# Above this many ids, the filter's false positive rate is too high to justify the scan.
MAX_REPEATED_IDS = 16 * REPEAT_FILTER_WORDS

_N_FILLED = (
    " + ".join(f"if({name} != '', 1, 0)" for name in TRIAL_COLUMNS) + " AS n_filled"
)


def preview_files(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` lines of each file."""
    return first_per_group(lines, ["file_name"], ["line_id"], n, "line_no").select(
        "file_name", "line_no", "line"
    )


def audit_export_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Count each file's lines by ``LINE_CLASSES`` category, and report whether the file starts with a header."""
    n_fields = field_count(split_literal("line", FIELD_SEPARATOR))
    annotated = lines.select(
        "file_name",
        "line_id",
        F.equal_null("line", F.lit(header)).alias("is_header"),
        F.rlike("line", F.lit(rf"^[{WRAPPER_CHARS}]*\z")).alias("is_blank"),
        (n_fields - len(TRIAL_COLUMNS)).alias("surplus"),
    )
    classified = annotated.selectExpr(
        "*",
        """CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank' WHEN surplus < 0 THEN 'short'
                WHEN surplus = 0 THEN 'whole' ELSE 'long' END AS class""",
    )
    return classified.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        *(
            F.expr(f"count_if(class = '{line_class}') AS n_{line_class}")
            for line_class in LINE_CLASSES
        ),
        F.expr("min_by(is_header, line_id) AS starts_with_header"),
    )


def compare_cleaning_methods(
    lines: DataFrame, table_header: str | None, record_header: str | None
) -> DataFrame:
    """Return values that differ between table-style and record-style cleaning. Both run in one pass, with no join."""
    parsed = parse_export(lines, table_header).filter(f"NOT {HAS_EXTRA_FIELDS}")
    cleaned = clean_records(parsed.withColumnRenamed("raw_line", "line"), record_header)
    stack_args = ", ".join(
        f"'{name}', {name}, get(fields, {position})"
        for position, name in enumerate(TRIAL_COLUMNS)
    )
    unpivoted = cleaned.selectExpr(
        "line_id",
        f"stack({len(TRIAL_COLUMNS)}, {stack_args}) AS (column_name, table_value, record_value)",
    )
    return unpivoted.filter("NOT table_value <=> record_value")


def compare_parent_parsing(
    trials: DataFrame, parsed: DataFrame, positional: DataFrame
) -> DataFrame:
    """Return row counts for sponsors that match a parent company under only one of the two company list parsers.

    Splitting on every comma breaks parent names such as "Labs, Inc.", which are then ranked as non-pharmaceutical.
    """
    sponsors = sponsor_counts(trials)
    for flag_col, parents in {
        "is_parsed_parent": parsed,
        "is_positional_parent": positional,
    }.items():
        sponsors = flag_matches(
            sponsors, parents, "sponsor", "parent_company", flag_col, hot=()
        )
    return sponsors.filter("is_parsed_parent != is_positional_parent")


def one_row_per_study(trials: DataFrame) -> DataFrame:
    """Deduplicate to each study's most complete row, adding counts of rows, distinct rows and non-empty columns.

    Ties go to the row whose values sort last, so the result is deterministic.

    Single-row studies need no deduplication, so when it is cheaper, only rows with possibly duplicate ids are shuffled.

    A single shuffle by id covers both counting versions and selecting one. Only hot ids are instead partitioned by
    version, with each task sending its best row to a second shuffle.
    """
    valid_trials = trials.filter("id != ''")
    n_rows = trials.count()
    # Each task does both the map-side and reduce-side work here, so it gets at most half the usual number of rows.
    n_partitions = max(
        2 * shuffle_partitions(trials.sparkSession), 1 + n_rows // ROWS_PER_COLLAPSE
    )
    # Several large studies may hash to the same partition, so the hot key threshold is a quarter of a partition.
    is_hot_id = is_hot(["id"], find_hot_keys(valid_trials, ["id"], 4 * n_partitions))
    unique_rows, candidates = _split_by_id_uniqueness(
        valid_trials.filter(~is_hot_id).select(*TRIAL_COLUMNS), n_rows, n_partitions
    )
    deduplicated = _deduplicate_studies(
        candidates.repartition(n_partitions, "id")
    ).union(_deduplicate_studies(valid_trials.filter(is_hot_id)))
    return deduplicated.union(
        unique_rows.selectExpr("*", "1L AS n_rows", "1L AS n_versions", _N_FILLED)
    )


def export_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each study as ``added``, ``absent``, ``unchanged`` or ``changed``, and list the changed columns.

    A study may have several rows in either export, so this compares sets of rows, then sets of values per column.
    """
    combined = old.selectExpr(*TRIAL_COLUMNS, "true AS is_old").union(
        new.selectExpr(*TRIAL_COLUMNS, "false")
    )
    versions = materialize(
        combined.filter("id != ''")
        .groupBy(*TRIAL_COLUMNS)
        .agg(
            F.expr("count_if(is_old) AS n_old"), F.expr("count_if(NOT is_old) AS n_new")
        ),
        "versions",
    )
    studies = versions.groupBy("id").agg(
        F.expr(
            """CASE WHEN sum(n_old) = 0 THEN 'added' WHEN sum(n_new) = 0 THEN 'absent'
                    WHEN bool_and(n_old > 0 AND n_new > 0) THEN 'unchanged' ELSE 'changed' END AS change_kind"""
        ),
        F.expr("sum(n_old) AS n_old"),
        F.expr("sum(n_new) AS n_new"),
    )
    changed = semi_join(versions, studies.filter("change_kind = 'changed'"), "id", "id")
    return studies.join(_changed_columns(changed), "id", "left")


def dataset_status_transitions(lines: DataFrame) -> DataFrame:
    """Count study status transitions between consecutive datasets, ordered by dataset name.

    ``lines`` are unpacked archive lines. A study missing from one of the two datasets has a null status on that side.
    """
    trials = clean_trials(lines, F.col("header")).filter("id != '' AND status != ''")
    statuses = materialize(
        trials.select("dataset", "id", "status").distinct(), "statuses"
    )
    # The unpartitioned window only sees one row per dataset, regardless of dataset size.
    dataset_pairs = (
        statuses.selectExpr("dataset AS from_dataset")
        .distinct()
        .withColumn(
            "to_dataset", F.lead("from_dataset").over(Window.orderBy("from_dataset"))
        )
        .filter("to_dataset IS NOT NULL")
    )
    before = skew_join(
        statuses.toDF("from_dataset", "id", "from_status"),
        dataset_pairs,
        "from_dataset",
    )
    after = skew_join(
        statuses.toDF("to_dataset", "id", "to_status"), dataset_pairs, "to_dataset"
    )
    transitions = before.join(after, ["from_dataset", "to_dataset", "id"], "full")
    return group_count(
        transitions, "from_dataset", "to_dataset", "from_status", "to_status"
    )


def _split_by_id_uniqueness(
    df: DataFrame, total_rows: int, n_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose id is known to be unique and possible duplicates, shuffling only the ids.

    A Bloom filter has no false negatives, and a false positive just leaves a unique row among the possible duplicates.
    All rows are treated as possible duplicates if the table is small, broadcasts are disabled, or there are too many
    duplicates for the filter to be worthwhile.
    """
    spark = df.sparkSession
    fallback = (df.limit(0), df)
    if fits_broadcast(df) or not broadcasts_allowed(spark):
        return fallback
    # Repartition first: map-side aggregation would combine few ids while holding all of a file's ids in memory.
    duplicate_ids = materialize(
        group_count(df.select("id").repartition(n_partitions, "id"), "id").filter(
            "n > 1"
        ),
        "repeated",
    )
    n_duplicate_ids, n_duplicate_rows = duplicate_ids.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    if n_duplicate_ids > MAX_REPEATED_IDS or n_duplicate_rows > total_rows / 2:
        return fallback
    bloom_filter = BloomFilter(
        Table(spark, scratch_folder(spark, "repeat-filter")), REPEAT_FILTER_WORDS
    )
    bloom_filter.build(duplicate_ids, "id")
    flagged = bloom_filter.screen(df, "id", "may_repeat")
    return flagged.filter("NOT may_repeat").drop("may_repeat"), flagged.filter(
        "may_repeat"
    ).drop("may_repeat")


def _deduplicate_studies(df: DataFrame) -> DataFrame:
    versions = group_count(df, *TRIAL_COLUMNS)
    studies = versions.groupBy("id").agg(
        F.expr(f"max(struct({_N_FILLED}, {', '.join(DETAIL_COLUMNS)})) AS best"),
        F.expr("sum(n) AS n_rows"),
        F.expr("count(*) AS n_versions"),
    )
    return studies.select(
        "id",
        *(f"best.{name}" for name in DETAIL_COLUMNS),
        "n_rows",
        "n_versions",
        "best.n_filled",
    )


def _changed_columns(versions: DataFrame) -> DataFrame:
    unpivoted = versions.select(
        "id", "n_old", "n_new", F.posexplode(F.array(*DETAIL_COLUMNS))
    )
    flagged_values = unpivoted.groupBy("id", "pos", "col").agg(
        F.expr("max(n_old) = 0 OR max(n_new) = 0 AS one_sided")
    )
    changed_names_sql = ", ".join(
        f"if(bool_or(one_sided AND pos = {position}), '{name}', NULL)"
        for position, name in enumerate(DETAIL_COLUMNS)
    )
    return flagged_values.groupBy("id").agg(
        F.expr(f"concat_ws(',', {changed_names_sql}) AS changed_columns")
    )
