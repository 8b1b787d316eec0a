"""Weights for long-tail tokens, stored in a DataFrame and fitted and applied using joins.

Input rows contain their distinct ``rare`` tokens and the ``margins`` from the common-token model: a single margin
for a linear model, or one per class. The weight table maps each ``token`` to the ``weights`` added to those margins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.operators.skew import skew_join
from trialyard.storage.scratch import IterationCheckpointer, materialize

# Rare tokens seldom co-occur and regularisation keeps their weights near zero, so they converge in a few steps.
NEWTON_STEPS = 4


def ridge_weights(examples: DataFrame, penalty: float, logistic: bool) -> DataFrame:
    """Fit L2-regularised weights to ``label`` with the margin as an offset, using squared or logistic loss.

    All weights update simultaneously, so each example's correction is split across its tokens to avoid overshooting.
    """
    exploded = _with_row_id(
        examples.filter("size(rare) > 0").select("label", "margins", "rare")
    ).selectExpr(
        "_row",
        "label",
        "margins[0] AS margin",
        "size(rare) AS n_rare",
        "explode(rare) AS token",
    )
    margin = F.col("margin")
    weight = F.first("weight")
    prediction = 1 / (1 + F.exp(-margin)) if logistic else margin
    curvature = F.col("n_rare") * (prediction * (1 - prediction) if logistic else 1)
    step = (F.sum(F.col("label") - prediction) - penalty * weight) / (
        F.sum(curvature) + penalty
    )
    if logistic:
        # Clip the step, since the curvature of the logistic loss is only valid near the current log odds.
        step = F.least(F.greatest(step, F.lit(-1)), F.lit(1))
    checkpointer = IterationCheckpointer(examples.sparkSession, "weights")
    weighted = exploded.withColumn("weight", F.lit(0.0))
    for _ in range(NEWTON_STEPS):
        weights = checkpointer.store(
            weighted.groupBy("token").agg((weight + step).alias("weight"))
        )
        joined = exploded.join(weights, "token", "left")
        weighted = joined.withColumn(
            "margin", F.expr("margin + sum(weight) OVER (PARTITION BY _row)")
        )
    return weights.selectExpr("token", "array(weight) AS weights")


def bayes_weights(examples: DataFrame, n_classes: int) -> DataFrame:
    """Compute each token's log probability among the rare tokens of each ``label`` class, with add-one smoothing."""
    exploded = examples.selectExpr("label", "explode(rare) AS token")
    smoothed_counts = (
        F.expr(f"count_if(label = {label}) + 1 AS n{label}")
        for label in range(n_classes)
    )
    counts = materialize(exploded.groupBy("token").agg(*smoothed_counts), "counts")
    count_cols = counts.columns[1:]
    totals = counts.agg(*map(F.sum, count_cols)).first()
    log_probs = (
        F.ln(F.col(name) / F.lit(total)) for name, total in zip(count_cols, totals)
    )
    return counts.select("token", F.array(*log_probs).alias("weights"))


def add_weights(df: DataFrame, weights: DataFrame, n_margins: int) -> DataFrame:
    """Add the weights of each row's ``rare`` tokens to its ``margins``. Unseen tokens contribute zero."""
    df = _with_row_id(df)
    token_weights = skew_join(
        df.selectExpr("_row", "explode(rare) AS token"), weights, "token", "left"
    )
    sums = F.array(*(F.expr(f"sum(weights[{i}])") for i in range(n_margins)))
    joined = df.drop("rare").join(
        token_weights.groupBy("_row").agg(sums.alias("_sums")), "_row", "left"
    )
    margins = F.array(
        *(F.expr(f"margins[{i}] + coalesce(_sums[{i}], 0)") for i in range(n_margins))
    )
    return joined.withColumn("margins", margins).drop("_row", "_sums")


def _with_row_id(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()), "rows")
