"""Validate the study table against the registry's data quality rules so that analyses can run on valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.functions.dates import parse_date
from trialyard.functions.values import parse_enrollment
from trialyard.jobs.quarantine import (
    OUTCOME,
    QuarantineSplit,
    split_by_outcome,
    with_outcome,
)
from trialyard.operators.counts import group_count
from trialyard.operators.joins import flag_matches
from trialyard.storage.table import Table, make_row_count_check

# Maps each rule name to the column it checks and the SQL condition that identifies a violation.
RULES = {
    "blank_id": ("id", "id = ''"),
    "repeated_id": ("id", "_repeated"),
    "no_sponsor": ("sponsor", "coalesce(sponsor, '') = ''"),
    "bad_enrollment": ("enrollment", "enrollment != '' AND _enrollment IS NULL"),
    "bad_start": ("start_date", "start_date != '' AND _start IS NULL"),
    "bad_completion": (
        "completion_date",
        "completion_date != '' AND _completion IS NULL",
    ),
    # Compare by month, because a completion date with month precision is parsed as the first of that month.
    "ends_before_start": ("completion_date", "_completion < trunc(_start, 'month')"),
}


def with_rule_violations(trials: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of the names of the rules that each row violates."""
    duplicate_ids = group_count(trials.filter("id != ''"), "id").filter("n > 1")
    parsed = flag_matches(trials, duplicate_ids, "id", "id", "_repeated").withColumns(
        {
            "_enrollment": parse_enrollment("enrollment"),
            "_start": parse_date("start_date"),
            "_completion": parse_date("completion_date"),
        }
    )
    checks = ", ".join(
        f"if({condition}, '{rule}', '')" for rule, (_, condition) in RULES.items()
    )
    return parsed.selectExpr(
        *trials.columns, f"array_remove(array({checks}), '') AS broken_rules"
    )


def validate_trials(trials: DataFrame, target_path: str) -> QuarantineSplit:
    """Write the valid rows, and quarantine the invalid rows with their rule violations.

    Nothing is published unless their combined row count matches the input.
    """
    table = Table(trials.sparkSession, target_path)
    validated = with_outcome(with_rule_violations(trials), "size(broken_rules) > 0")
    table.replace(validated, partition_by=[OUTCOME], check=make_row_count_check(trials))
    valid, quarantined = split_by_outcome(table.read())
    return QuarantineSplit(valid.drop("broken_rules"), quarantined)


def explode_violations(quarantined: DataFrame) -> DataFrame:
    """Return one row per quarantined row and violated rule, with the offending value."""
    when_clauses = " ".join(
        f"WHEN '{rule}' THEN {column}" for rule, (column, _) in RULES.items()
    )
    violations = quarantined.withColumn("rule", F.explode("broken_rules"))
    return violations.selectExpr(
        "id", "rule", f"CASE rule {when_clauses} END AS bad_value"
    )
