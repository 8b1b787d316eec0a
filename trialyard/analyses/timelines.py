"""Registry time series. All windows run over daily, monthly or yearly aggregates, never over individual studies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialyard.functions.dates import month_index, parse_date
from trialyard.functions.text import with_pushdown_barrier, distinct_items
from trialyard.operators.counts import fill_missing_months, group_count
from trialyard.operators.intervals import count_open_intervals, with_open_at_start
from trialyard.operators.rows import date_parts

PERIOD_COLUMNS = ("start_date", "completion_date")


def with_period(trials: DataFrame) -> DataFrame:
    """Parse ``start_date`` and ``completion_date`` as dates. Invalid values become null."""
    parsed = trials.withColumn(
        "_period",
        with_pushdown_barrier(
            F.struct(*(parse_date(name).alias(name) for name in PERIOD_COLUMNS))
        ),
    )
    return parsed.withColumns(
        {name: F.col(f"_period.{name}") for name in PERIOD_COLUMNS}
    ).drop("_period")


def with_prior_year_count(counts: DataFrame, year_column: str, *keys: str) -> DataFrame:
    """Add ``n_year_before``: the prior year's count ``n`` for the same keys, or 0 if there is none."""
    prior_year_window = (
        Window.partitionBy(*keys).orderBy(year_column).rangeBetween(-1, -1)
    )
    return counts.withColumn(
        "n_year_before", F.zeroifnull(F.sum("n").over(prior_year_window))
    )


def status_calendar(trials: DataFrame) -> DataFrame:
    """Count studies by status, completion year and month, with year-to-date and prior-year counts."""
    dated = date_parts(trials.filter("status IS NOT NULL"), "completion_date")
    counts = group_count(dated, "status", "year", "month").filter("year IS NOT NULL")
    months = fill_missing_months(counts, by=["status", "year"])
    ytd_count = F.sum("n").over(Window.partitionBy("status", "year").orderBy("month"))
    return with_prior_year_count(
        months.withColumn("n_to_date", ytd_count), "year", "status", "month"
    )


def running_studies_by_month(trials: DataFrame) -> DataFrame:
    """Count running, started and ended studies by study type and month, omitting months with none running."""
    periods = with_period(trials.filter("study_type IS NOT NULL")).selectExpr(
        "study_type",
        "trunc(start_date, 'month') AS first",
        "trunc(completion_date, 'month') AS last",
    )
    changes = count_open_intervals(
        periods.filter("first <= last"), ["study_type"], "first", "last"
    )
    next_change = F.lead("point").over(
        Window.partitionBy("study_type").orderBy("point")
    )
    spans = changes.withColumn("span", month_index(next_change) - month_index("point"))
    # Forward-fill the months between change points, in which no study starts or ends.
    months = spans.selectExpr(
        "*", "explode(sequence(0, coalesce(span, 1) - 1)) AS later"
    )
    return months.selectExpr(
        "study_type",
        "add_months(point, later) AS month_start",
        "if(later = 0, n_running, n_running - n_ended) AS n_running",
        "if(later = 0, n_started, 0) AS n_started",
        "if(later = 0, n_ended, 0) AS n_ended",
    ).filter("n_running > 0")


def competing_studies(trials: DataFrame) -> DataFrame:
    """For each study and condition, count other sponsors' studies of that condition running on its start date.

    Subtracts the sponsor's own running studies from the condition's total to avoid a pairwise self-join.
    """
    periods = with_period(trials.filter("id != '' AND sponsor != ''")).filter(
        "start_date <= completion_date"
    )
    exploded = periods.select(
        "id",
        "sponsor",
        F.explode(distinct_items("conditions")).alias("condition"),
        *PERIOD_COLUMNS,
    )
    group_keys = {"n_all": ["condition"], "n_own": ["condition", "sponsor"]}
    with_counts = with_open_at_start(exploded, group_keys, *PERIOD_COLUMNS)
    return with_counts.selectExpr(*exploded.columns, "n_all - n_own AS n_competing")
