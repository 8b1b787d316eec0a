"""Summary metrics for the registry.

Only ``study_count`` deduplicates by id. The other functions count rows, so duplicate studies are counted each time.
Strings are compared exactly, and ``''`` is treated as a regular value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.functions.dates import (
    month_full_name,
    month_short_name,
    format_month_number,
)
from trialyard.operators.counts import (
    count_rows,
    distinct_values,
    fill_missing_months,
    first_per_group,
    group_count,
    sort_by_count,
    top_k,
)
from trialyard.operators.joins import anti_join
from trialyard.operators.rows import (
    date_parts,
    date_tokens,
    explode_values,
    filter_equals,
    filter_non_empty,
    filter_not_null,
)
from trialyard.schema import (
    CLOSED_STATUSES,
    COMPLETED,
    LIST_SEPARATOR,
    REPORT_YEAR,
    TERMINATED,
)


def study_count(trials: DataFrame) -> DataFrame:
    """Return the exact number of distinct ids."""
    return count_rows(distinct_values(trials, "id"))


def study_type_counts(trials: DataFrame, k: int | None = None) -> DataFrame:
    """Count rows per non-null study type, most frequent first, optionally limited to the top ``k``."""
    counts = group_count(filter_not_null(trials, "study_type"), "study_type")
    return (
        sort_by_count(counts, "study_type")
        if k is None
        else top_k(counts, "study_type", k)
    )


def explode_conditions(trials: DataFrame) -> DataFrame:
    """Explode non-empty ``conditions`` into one ``condition`` row per token, keeping empty and duplicate tokens."""
    return explode_values(
        filter_non_empty(trials, "conditions"),
        "conditions",
        LIST_SEPARATOR,
        "condition",
    )


def top_conditions(trials: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent conditions."""
    return top_k(group_count(explode_conditions(trials), "condition"), "condition", k)


def top_sponsors(trials: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` sponsors by row count. Null sponsors are ranked as a group of their own."""
    return top_k(group_count(trials, "sponsor"), "sponsor", k)


def sponsor_counts(trials: DataFrame, sponsor_col: str = "sponsor") -> DataFrame:
    """Count rows per non-null sponsor."""
    return group_count(filter_not_null(trials, sponsor_col), sponsor_col)


def top_non_pharma_sponsors(
    trials: DataFrame,
    pharma: DataFrame,
    k: int = 10,
    sponsor_col: str = "sponsor",
    parent_col: str = "parent_company",
) -> DataFrame:
    """Return the top ``k`` sponsors by row count, excluding pharmaceutical parent companies.

    Rows are aggregated before the join, so a shuffle join sees one row per sponsor regardless of its study count.
    """
    non_pharma = anti_join(
        sponsor_counts(trials, sponsor_col), pharma, sponsor_col, parent_col, hot=()
    )
    return top_k(non_pharma, sponsor_col, k)


def status_by_month(
    trials: DataFrame, status: str, year: int = REPORT_YEAR, dense: bool = True
) -> DataFrame:
    """Count rows with ``status`` for each completion month of ``year``, in calendar order.

    If ``dense`` is true, months with no rows are included for charting.
    """
    # The substring filter is pushed down to the scan and avoids parsing dates from other years.
    candidates = filter_equals(trials, {"status": status}).filter(
        F.contains("completion_date", F.lit(f"{year:04}"))
    )
    counts = group_count(
        filter_equals(date_parts(candidates, "completion_date"), {"year": year}),
        "month",
    )
    months = fill_missing_months(counts).sortWithinPartitions("month")
    return (months if dense else months.filter("n > 0")).select(
        "month",
        month_full_name("month").alias("month_name"),
        month_short_name(format_month_number("month")).alias("month_abbr"),
        "n",
    )


def completed_by_month(
    trials: DataFrame, year: int = REPORT_YEAR, dense: bool = True
) -> DataFrame:
    """Count completed studies for each month of ``year``."""
    return status_by_month(trials, COMPLETED, year, dense)


def terminated_by_month(
    trials: DataFrame, year: int = REPORT_YEAR, dense: bool = True
) -> DataFrame:
    """Count terminated studies for each month of ``year``, based on ``completion_date``."""
    return status_by_month(trials, TERMINATED, year, dense)


def month_label_counts(trials: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count studies closed in ``year`` by the month token in ``completion_date``, even if the date is invalid.

    ``place`` ranks the months within each status alphabetically by abbreviation.
    """
    closed = date_tokens(
        trials.filter(F.col("status").isin(*CLOSED_STATUSES)), "completion_date"
    )
    labelled = filter_equals(closed, {"year_token": str(year)}).withColumn(
        "month_abbr", month_short_name("month_token")
    )
    counts = group_count(
        filter_not_null(labelled, "month_abbr"), "status", "month_abbr"
    )
    return first_per_group(counts, ["status"], ["month_abbr"], k=12)
