"""Models that score every study row.

Each model trains only on studies before the holdout year. ``used_for`` marks each row as training data (``train``),
labelled but held out (``test``) or unlabelled (``score``), so models can be evaluated directly from their output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.timelines import with_period
from trialyard.models.tokens import (
    HOLDOUT_YEAR,
    fit_tokens,
    intervention_kind_tokens,
    logistic_regression,
    naive_bayes,
    part_tokens,
    positive_probability,
    ridge_regression,
    study_plan_tokens,
    token_set,
)
from trialyard.operators.sizing import ensure_parallelism
from trialyard.schema import CLOSED_STATUSES, COMPLETED, STUDY_TYPES, TERMINATED

# Log of the number of days between the earliest and latest dates the registry supports.
_MAX_LOG_DAYS = 15.2


def termination_risk(trials: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Predict each study's termination ``risk`` using logistic regression on closed studies' registration features."""
    is_closed = f"status IN {CLOSED_STATUSES} AND completion_date IS NOT NULL"
    features = with_period(ensure_parallelism(trials)).select(
        "id",
        "status",
        _assign_split(is_closed, "completion_date", holdout_year),
        study_plan_tokens(),
    )
    examples = _training_rows(features, F.col("status") == TERMINATED)
    model = fit_tokens(examples, logistic_regression)
    return model.score(features, positive_probability()).withColumnRenamed(
        "score", "risk"
    )


def duration_estimate(trials: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Predict each study's ``estimated_days`` using ridge regression on the log duration of completed studies."""
    days = f"if(status = '{COMPLETED}' AND completion_date > start_date, datediff(completion_date, start_date), NULL)"
    with_duration = with_period(ensure_parallelism(trials)).withColumn(
        "actual_days", F.expr(days)
    )
    features = with_duration.select(
        "id",
        _assign_split("actual_days IS NOT NULL", "completion_date", holdout_year),
        "actual_days",
        study_plan_tokens(),
    )
    model = fit_tokens(_training_rows(features, F.ln("actual_days")), ridge_regression)
    estimate = F.expr(f"exp(least(greatest(score, 0), {_MAX_LOG_DAYS}))")
    return (
        model.score(features, F.col("prediction"))
        .withColumn("estimated_days", estimate)
        .drop("score")
    )


def fill_study_type(trials: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Infer each study's ``predicted_type`` using naive Bayes on its title and intervention types.

    These fields appear early in each input line, so they are still present in truncated records.
    """
    features = with_period(ensure_parallelism(trials)).select(
        "id",
        "study_type",
        _assign_split(f"study_type IN {STUDY_TYPES}", "start_date", holdout_year),
        token_set(part_tokens("title", "study_title", " "), intervention_kind_tokens()),
    )
    # Naive Bayes only indexes classes present in the training data, so the label encoding must match.
    training_types = (
        features.filter("used_for = 'train'")
        .agg(F.collect_set("study_type"))
        .first()[0]
    )
    classes = F.lit(sorted(training_types or STUDY_TYPES[:1]))
    examples = _training_rows(
        features, F.array_position(classes, F.col("study_type")) - 1
    )
    model = fit_tokens(examples, naive_bayes)
    predicted = F.get(classes, F.expr("int(round(score))"))
    return (
        model.score(features, F.col("prediction"))
        .withColumn("predicted_type", predicted)
        .drop("score")
    )


def _assign_split(is_labelled: str, date_col: str, holdout_year: int) -> Column:
    return F.expr(
        f"if({is_labelled}, if(year({date_col}) >= {holdout_year}, 'test', 'train'), 'score') AS used_for"
    )


def _training_rows(df: DataFrame, label: Column) -> DataFrame:
    return df.filter("used_for = 'train'").withColumn("label", label)
