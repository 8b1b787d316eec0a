"""Forecast study completions by condition and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.conditions import by_condition
from trialyard.functions.dates import parse_date
from trialyard.functions.text import with_pushdown_barrier
from trialyard.operators.counts import fill_missing_months
from trialyard.schema import COMPLETED
from trialyard.storage.scratch import materialize

# Exponential decay: the weight of each year of history relative to the following year.
YEARLY_DECAY = 0.75
# Lower and upper bounds on the year-over-year growth factor.
GROWTH_LIMITS = (0.5, 1.5)
# Pseudocount added to each month's completions to smooth seasonality when history is short.
SEASON_PRIOR = 5

_MONTHS = range(1, 13)


def completions_forecast(trials: DataFrame, year: int) -> DataFrame:
    """Return ``forecast`` and ``n_actual`` per month of ``year`` for each condition with an earlier completion.

    Most conditions have too few studies to estimate their own trend or seasonality, so the forecast is top-down: the
    registry total is projected from recent growth, then allocated by pooled seasonality and by each condition's
    recent share of the total. The forecast uses no data from ``year`` or later.
    """
    completed = trials.filter(f"status = '{COMPLETED}'").withColumn(
        "day", with_pushdown_barrier(parse_date("completion_date"))
    )
    history = completed.selectExpr(
        "conditions", "month(day) AS month", f"{year} - year(day) AS age"
    ).filter("age >= 0")
    monthly = (
        by_condition(history)
        .groupBy("condition", "month")
        .agg(
            F.expr("count_if(age = 0) AS n_actual"),
            F.expr("count_if(age > 0) AS n_earlier"),
            F.expr(f"sum(if(age > 0, pow({YEARLY_DECAY}, age - 1), 0)) AS level"),
            F.expr(
                f"sum(if(age > 1, pow({YEARLY_DECAY}, age - 2), 0)) AS level_before"
            ),
        )
    )
    monthly = materialize(monthly, "completions")
    level_exprs = (
        f"coalesce(sum(if(month = {month}, level, 0)), 0)" for month in _MONTHS
    )
    *monthly_levels, previous_level = monthly.selectExpr(
        *level_exprs, "coalesce(sum(level_before), 0)"
    ).first()
    factor = F.element_at(
        F.lit(_monthly_factors(monthly_levels, previous_level)), F.col("month")
    )
    all_months = fill_missing_months(
        monthly.drop("level_before"), by=["condition"]
    ).selectExpr(
        "condition",
        "month",
        "n_actual",
        "sum(level) OVER (PARTITION BY condition) AS level",
        "sum(n_earlier) OVER (PARTITION BY condition) AS n_earlier",
    )
    forecast = (factor * F.col("level")).alias("forecast")
    return all_months.filter("n_earlier > 0").select(
        "condition", "month", "n_actual", forecast
    )


def _monthly_factors(monthly_levels: list[float], previous_level: float) -> list[float]:
    """Return multipliers that convert a condition's decayed completion count into next year's monthly forecasts."""
    level = sum(monthly_levels)
    if not level:
        return [0.0 for _ in _MONTHS]
    last_year_total = max(level - YEARLY_DECAY * previous_level, 0.0)
    growth = (
        min(max(level / previous_level, GROWTH_LIMITS[0]), GROWTH_LIMITS[1])
        if previous_level
        else 1.0
    )
    seasonal_shares = [
        (month_level + SEASON_PRIOR) / (level + 12 * SEASON_PRIOR)
        for month_level in monthly_levels
    ]
    return [last_year_total * growth / level * share for share in seasonal_shares]
