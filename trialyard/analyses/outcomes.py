"""Study outcomes and durations, broken down by study characteristics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialyard.analyses.timelines import with_period
from trialyard.functions.dates import month_index, parse_date
from trialyard.functions.text import distinct_items
from trialyard.operators.counts import group_count
from trialyard.operators.joins import flag_matches
from trialyard.operators.summaries import distinct_cube, distribution
from trialyard.schema import CLOSED_STATUSES, COMPLETED, OPEN_STATUSES, TERMINATED

CUBE_DIMENSIONS = ("status", "study_type", "funder_type")


def closure_month(year: int) -> Column:
    """Return the completion month if the study was completed or terminated in ``year``, otherwise null."""
    # Check for the year as a substring first to avoid parsing dates from other years.
    is_candidate = F.col("status").isin(*CLOSED_STATUSES) & F.contains(
        "completion_date", F.lit(f"{year:04}")
    )
    completion_date = parse_date("completion_date")
    return F.when(
        is_candidate, F.when(F.year(completion_date) == year, F.month(completion_date))
    )


def outcome_counts(weight: str = "1") -> list[Column]:
    """Build the ``n_completed``, ``n_terminated`` and ``termination_rate`` aggregates, weighting rows by ``weight``."""
    completed, terminated = (
        f"sum(if(status = '{status}', {weight}, 0))"
        for status in (COMPLETED, TERMINATED)
    )
    return [
        F.expr(f"{completed} AS n_completed"),
        F.expr(f"{terminated} AS n_terminated"),
        F.expr(
            f"try_divide({terminated}, {completed} + {terminated}) AS termination_rate"
        ),
    ]


def design_outcomes(trials: DataFrame) -> DataFrame:
    """The outcomes of the studies with each design choice, such as ``Masking: NONE``.

    Designs repeat a great deal, so they are counted first and parsed afterwards.
    """
    design_counts = group_count(
        trials.filter("contains(study_design, ':')"), "study_design", "status"
    )
    choices = design_counts.withColumn(
        "tokens", distinct_items("study_design")
    ).selectExpr(
        "status",
        "n",
        """inline(array_distinct(transform(
               filter(tokens, token -> contains(token, ':')),
               token -> struct(
                   trim(substring_index(token, ':', 1)) AS attribute,
                   trim(substr(token, instr(token, ':') + 1)) AS choice))))""",
    )
    return choices.groupBy("attribute", "choice").agg(
        F.expr("sum(n) AS n"), *outcome_counts("n")
    )


def registry_cube(trials: DataFrame) -> DataFrame:
    """Count rows, distinct studies and distinct sponsors by status, study type and funder type, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), distinguishing totals from nulls.
    """
    group_cols = ["rolled_up", *CUBE_DIMENSIONS]
    studies = distinct_cube(trials, CUBE_DIMENSIONS, "id").withColumnRenamed(
        "n_distinct", "n_studies"
    )
    sponsors = distinct_cube(trials, CUBE_DIMENSIONS, "sponsor").selectExpr(
        *group_cols, "n_distinct AS n_sponsors"
    )
    combined = studies.unionByName(sponsors, allowMissingColumns=True)
    measures = (
        F.expr(f"max({name}) AS {name}")
        for name in ("n_rows", "n_studies", "n_sponsors")
    )
    return combined.groupBy(*group_cols).agg(*measures)


def duration_stats(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Return the mean, median and p90 duration in days of completed studies, by study type and ``is_pharma``."""
    completed = with_period(trials.filter(f"status = '{COMPLETED}'")).selectExpr(
        "study_type", "sponsor", "datediff(completion_date, start_date) AS days"
    )
    flagged = flag_matches(
        completed.filter("days >= 0"), pharma, "sponsor", "parent_company", "is_pharma"
    )
    stats = distribution(
        flagged,
        ["study_type", "is_pharma"],
        "days",
        {"median_days": 50, "p90_days": 90},
    )
    return stats.withColumnRenamed("mean", "mean_days")


def closure_curves(trials: DataFrame, as_of: date) -> DataFrame:
    """Estimate the shares of running, completed and terminated studies by study type and months since start.

    Using only closed studies would underestimate durations, since long studies are more likely to still be open.
    This uses the Aalen-Johansen estimator, treating open studies as right-censored at ``as_of``.
    """
    last_seen_sql = f"""CASE WHEN status IN {CLOSED_STATUSES} THEN completion_date
                         WHEN status IN {OPEN_STATUSES} THEN DATE '{as_of}' END"""
    observations = with_period(trials.filter("study_type IS NOT NULL")).withColumn(
        "last_seen", F.expr(last_seen_sql)
    )
    event_table = (
        observations.filter(f"last_seen BETWEEN start_date AND DATE '{as_of}'")
        .groupBy(
            "study_type",
            (month_index("last_seen") - month_index("start_date")).alias("months"),
        )
        .agg(F.expr("count(*) AS n"), *outcome_counts())
    )
    cumulative_window = Window.partitionBy("study_type").orderBy("months")
    at_risk_window = Window.partitionBy("study_type").orderBy(F.desc("months"))
    curves = (
        event_table.withColumn("n_at_risk", F.sum("n").over(at_risk_window))
        .withColumn(
            "running_share",
            F.product(F.expr("1 - (n_completed + n_terminated) / n_at_risk")).over(
                cumulative_window
            ),
        )
        .withColumn(
            "weight",
            F.lag("running_share", default=1.0).over(cumulative_window)
            / F.col("n_at_risk"),
        )
    )
    outcomes = ("completed", "terminated")
    shares = (
        F.sum(F.expr(f"weight * n_{outcome}"))
        .over(cumulative_window)
        .alias(f"{outcome}_share")
        for outcome in outcomes
    )
    return curves.select(
        "study_type",
        "months",
        "n_at_risk",
        "n_completed",
        "n_terminated",
        "running_share",
        *shares,
    )
