"""Publish the studies as a typed table so that downstream analyses do not have to parse strings again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.functions.dates import date_precision, parse_date
from trialyard.functions.values import parse_enrollment
from trialyard.storage.table import Table, make_row_count_check


def cast_trial_columns(trials: DataFrame) -> DataFrame:
    """Select the main columns as numbers, dates and strings. Empty or unparseable values become null."""
    completion_date = parse_date("completion_date")
    return trials.select(
        "id",
        *(
            F.expr(f"nullif({name}, '') AS {name}")
            for name in ("status", "sponsor", "study_type")
        ),
        parse_enrollment("enrollment").alias("enrollment"),
        parse_date("start_date").alias("start_date"),
        completion_date.alias("completion_date"),
        F.year(completion_date).alias("completion_year"),
        date_precision("completion_date").alias("completion_precision"),
    )


def publish_typed_trials(trials: DataFrame, target_path: str) -> DataFrame:
    """Overwrite the table at ``target_path`` with the typed rows, partitioned by completion year, and read it back."""
    table = Table(trials.sparkSession, target_path)
    # Rebalancing spreads a large year across many writers and compacts a small year into one file.
    rebalanced = cast_trial_columns(trials).hint("rebalance", "completion_year")
    table.replace(
        rebalanced, partition_by=["completion_year"], check=make_row_count_check(trials)
    )
    return table.read()
