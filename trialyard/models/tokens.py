"""Train and apply models on bag-of-tokens features, such as ``sponsor=Acme`` or ``title=pilot``.

There is no minimum token frequency; regularisation limits the weights of rare tokens. MLlib holds its weights on the
driver, so it fits only the most frequent tokens, using feature hashing. Weights for the rest are then fitted in a
separate table. Null inputs produce no token and unseen tokens have negligible weight, so every row can be scored.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialyard.models.rare_tokens import add_weights, bayes_weights, ridge_weights
from trialyard.operators.counts import group_count, top_k

# Studies from this year onwards are held out as the test set.
HOLDOUT_YEAR = 2022

# Approximate cap on the MLlib vocabulary size, and approximate number of hash buckets per token.
COMMON_TOKENS, FEATURES_PER_TOKEN = 1 << 14, 8

_GAP = "\t"


class TrainingSize(NamedTuple):
    """Training set dimensions used to scale an estimator's regularisation."""

    examples: int
    tokens: int
    features: int


def value_token(name: str, value: Column | str) -> Column:
    """Build a single ``name=value`` token from the trimmed value."""
    return F.concat(F.lit(f"{name}="), F.trim(value))


def part_tokens(name: str, text: Column | str, separator: str) -> Column:
    """Build one token for each ``separator``-delimited part of ``text``."""
    return value_token(name, F.replace(text, F.lit(separator), F.lit(f"{_GAP}{name}=")))


def intervention_kind_tokens() -> Column:
    """Build one token for each intervention's type, such as ``DRUG``."""
    return part_tokens("kind", F.regexp_replace("interventions", ":[^|]*", ""), "|")


def token_set(*sources: Column) -> Column:
    """Combine the tokens from all sources into the array column ``tokens``."""
    return F.split(F.concat_ws(_GAP, *sources), _GAP).alias("tokens")


def study_plan_tokens() -> Column:
    """Build tokens only from fields known at registration, to avoid target leakage."""
    return token_set(
        value_token("funder", "funder_type"),
        value_token("type", "study_type"),
        value_token("sponsor", "sponsor"),
        part_tokens("design", "study_design", "|"),
        part_tokens("condition", "conditions", "|"),
        intervention_kind_tokens(),
    )


def logistic_regression(size: TrainingSize, penalty: float = 20) -> LogisticRegression:
    """Create an L2-regularised classifier in which a token needs many examples to get a large weight."""
    return LogisticRegression(
        regParam=min(penalty / size.examples, 0.01),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )


def ridge_regression(size: TrainingSize, penalty: float = 30) -> LinearRegression:
    """Create a ridge regressor that halves the weight of a token occurring in only ``penalty`` examples."""
    reg_param = min(penalty / size.examples, 0.01)
    return LinearRegression(
        regParam=reg_param, standardization=False, solver="l-bfgs", maxIter=40, tol=1e-4
    )


def naive_bayes(size: TrainingSize) -> NaiveBayes:
    """Create a naive Bayes classifier with per-token add-one smoothing spread over the mostly empty hash buckets."""
    return NaiveBayes(smoothing=min(size.tokens / size.features, 1))


def positive_probability() -> Column:
    """Return the predicted probability of the positive class (label 1)."""
    return F.get(vector_to_array("probability"), 1)


@dataclass(frozen=True)
class TokenWeights:
    """The ``common`` model plus, if its vocabulary cap was exceeded, ``rare`` weights for the ``tail`` tokens."""

    hashing: HashingTF
    common: Model
    tail: StopWordsRemover | None
    rare: DataFrame | None = None

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for classifiers, ``probability``, using both common and rare ``tokens``."""
        scored = self.by_common_tokens(rows)
        if self.rare is None:
            return scored
        projected = scored.select(*rows.drop("tokens").columns, "rare", "margins")
        return add_weights(
            projected, self.rare, len(_margins(self.common))
        ).withColumns(_outputs(self.common))

    def by_common_tokens(self, rows: DataFrame) -> DataFrame:
        """Apply only the common-token model, adding its output columns and ``margins``."""
        scored = self.common.transform(
            self.hashing.transform(_split_rare_tokens(rows, self.tail))
        )
        return scored.withColumn("margins", F.array(*_margins(self.common)))


@dataclass(frozen=True)
class TokenModel:
    """A fitted model, or a ``constant`` fallback when the training set is empty or its labels are all equal."""

    fitted: TokenWeights | None
    constant: float

    def score(self, rows: DataFrame, output: Column) -> DataFrame:
        """Replace ``tokens`` with a ``score`` column holding the given model ``output``."""
        passthrough_cols = [name for name in rows.columns if name != "tokens"]
        if self.fitted is None:
            return rows.select(*passthrough_cols, F.lit(self.constant).alias("score"))
        return self.fitted.transform(rows).select(
            *passthrough_cols, output.alias("score")
        )


def fit_tokens(
    examples: DataFrame, estimator_factory: Callable[[TrainingSize], Estimator]
) -> TokenModel:
    """Fit a model on ``tokens`` and ``label`` using one of this module's estimator factories."""
    examples = examples.selectExpr("tokens", "double(label) AS label").persist()
    try:
        varies, mean, n = examples.selectExpr(
            "min(label) < max(label)", "coalesce(avg(label), 0d)", "count(*)"
        ).first()
        if not varies:
            return TokenModel(None, mean)
        tokens = examples.selectExpr("explode(tokens) AS token")
        vocab_size = tokens.agg(F.approx_count_distinct("token")).first()[0]
        n_common = min(vocab_size, COMMON_TOKENS)
        rare_filter = (
            _build_rare_token_filter(tokens) if vocab_size > COMMON_TOKENS else None
        )
        n_features = 1 << (1024 + FEATURES_PER_TOKEN * n_common).bit_length() - 1
        hashing_tf = HashingTF(
            numFeatures=n_features, binary=True, inputCol="tokens", outputCol="features"
        )
        estimator = estimator_factory(TrainingSize(n, n_common, n_features))
        model = estimator.fit(
            hashing_tf.transform(_split_rare_tokens(examples, rare_filter))
        )
        fitted = TokenWeights(hashing_tf, _prepare_for_scoring(model), rare_filter)
        if rare_filter is None:
            return TokenModel(fitted, mean)
        scored = fitted.by_common_tokens(examples)
        if isinstance(model, NaiveBayesModel):
            rare_weights = bayes_weights(scored, model.numClasses)
        else:
            rare_weights = ridge_weights(
                scored,
                n * estimator.getRegParam(),
                isinstance(model, LogisticRegressionModel),
            )
        return TokenModel(replace(fitted, rare=rare_weights), mean)
    finally:
        examples.unpersist()


def _build_rare_token_filter(tokens: DataFrame) -> StopWordsRemover:
    """Build a transformer that filters out the most frequent tokens and writes the rest to ``rare``."""
    top_tokens = (
        top_k(group_count(tokens, "token"), "token", COMMON_TOKENS)
        .agg(F.collect_list("token"))
        .first()[0]
    )
    return StopWordsRemover(
        stopWords=top_tokens, caseSensitive=True, inputCol="tokens", outputCol="rare"
    )


def _split_rare_tokens(
    rows: DataFrame, rare_filter: StopWordsRemover | None
) -> DataFrame:
    """Move rare tokens from ``tokens`` to ``rare``, stored as 64-bit hashes."""
    if rare_filter is None:
        return rows
    hashes = F.expr("transform(array_distinct(rare), token -> xxhash64(token))")
    return rare_filter.transform(rows).withColumns(
        {"tokens": F.array_except("tokens", "rare"), "rare": hashes}
    )


def _margins(model: Model) -> list[Column]:
    """Return the model's raw margins: the weight sums from which its outputs are computed."""
    if isinstance(model, LinearRegressionModel):
        return [F.col("prediction")]
    raw = vector_to_array("rawPrediction")
    return (
        [raw[1]]
        if isinstance(model, LogisticRegressionModel)
        else [raw[i] for i in range(model.numClasses)]
    )


def _outputs(model: Model) -> dict[str, Column]:
    """Return expressions that compute the model's output columns from ``margins``."""
    margins = [F.col("margins")[i] for i in range(len(_margins(model)))]
    if isinstance(model, LinearRegressionModel):
        return {"prediction": margins[0]}
    logits = (
        [F.lit(0.0), *margins]
        if isinstance(model, LogisticRegressionModel)
        else margins
    )
    predicted_class = F.array_position(F.array(*logits), F.greatest(*logits)) - 1
    probabilities = F.array(
        *(1 / sum(F.exp(other - logit) for other in logits) for logit in logits)
    )
    return {
        "prediction": predicted_class.cast("double"),
        "probability": array_to_vector(probabilities),
    }


def _prepare_for_scoring(model: Model) -> Model:
    """Return an equivalent model with dense coefficients and no training summary.

    MLlib stores mostly zero coefficients as a sparse vector, then scans every non-zero entry for each row. The summary
    references the session, which Spark 4.1 cannot serialise to tasks once it has used an Observation.
    """
    if not isinstance(model, LinearRegressionModel | LogisticRegressionModel):
        return model
    java_class = model._java_obj.getClass().getName()
    dense_coefficients = model._java_obj.coefficients().toDense()
    return type(model)(
        model._new_java_obj(java_class, model.uid, dense_coefficients, model.intercept)
    )
