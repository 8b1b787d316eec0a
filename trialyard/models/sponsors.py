"""Sponsor clustering and classification based on portfolio composition."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.sponsors import with_pharma_flag
from trialyard.models.tokens import (
    fit_tokens,
    logistic_regression,
    part_tokens,
    positive_probability,
    token_set,
    value_token,
)
from trialyard.operators.counts import group_count
from trialyard.storage.scratch import materialize

# Maps each share column in a sponsor's profile to the SQL predicate for the rows it counts.
PROFILE_SHARES = {
    "industry_share": "funder_type = 'INDUSTRY'",
    "interventional_share": "study_type = 'INTERVENTIONAL'",
    "completed_share": "status = 'COMPLETED'",
    "terminated_share": "status = 'TERMINATED'",
    "collaborating_share": "collaborators != ''",
}


def sponsor_profiles(trials: DataFrame) -> DataFrame:
    """Return the row count ``n`` and the ``PROFILE_SHARES`` fractions for each non-empty sponsor."""
    shares = (
        F.expr(f"count_if({predicate}) / count(*) AS {name}")
        for name, predicate in PROFILE_SHARES.items()
    )
    return (
        trials.filter("sponsor != ''")
        .groupBy("sponsor")
        .agg(F.expr("count(*) AS n"), *shares)
    )


def sponsor_segments(
    trials: DataFrame, n_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return each sponsor's profile with its k-means cluster as ``segment``."""
    profiles = materialize(sponsor_profiles(trials).drop("n"), "profiles")
    features = array_to_vector(F.array(*PROFILE_SHARES))
    # Small sponsors often have identical profiles, so deduplicate them into points weighted by count.
    points = materialize(group_count(profiles, *PROFILE_SHARES), "points").withColumn(
        "features", features
    )
    if points.count() <= n_segments:
        centroids = points.agg(
            F.sort_array(F.collect_list(F.array(*PROFILE_SHARES)))
        ).scalar()
        return profiles.withColumn(
            "segment",
            (F.array_position(centroids, F.array(*PROFILE_SHARES)) - 1).cast("int"),
        )
    model = KMeans(
        k=n_segments,
        weightCol="n",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
        seed=seed,
    ).fit(points)
    return model.transform(profiles.withColumn("features", features)).drop("features")


def unlisted_pharma_scores(
    trials: DataFrame, pharma: DataFrame, n_folds: int = 4
) -> DataFrame:
    """Return a ``score`` for how closely each sponsor's name and portfolio resemble a listed parent company.

    The sponsors of interest have a high score but a negative label, and a model trained on that label would mask
    them. Scores are therefore out-of-fold: each fold is scored by a model fitted on the other folds.
    """
    tokens = token_set(
        part_tokens("name", "sponsor", " "),
        value_token("size", F.expr("string(int(log2(n)))")),
        *(
            value_token(name, F.expr(f"string(int(round(2 * {name})))"))
            for name in PROFILE_SHARES
        ),
    )
    sponsor_features = with_pharma_flag(sponsor_profiles(trials), pharma).select(
        "sponsor",
        "n",
        "is_pharma",
        tokens,
        F.expr(f"pmod(xxhash64(sponsor), {n_folds}) AS fold"),
    )
    sponsors = materialize(sponsor_features, "sponsors")

    @inheritable_thread_target(trials.sparkSession)
    def score_fold(fold: int) -> DataFrame:
        examples = sponsors.filter(f"fold != {fold}").withColumnRenamed(
            "is_pharma", "label"
        )
        model = fit_tokens(examples, partial(logistic_regression, penalty=3))
        return model.score(
            sponsors.filter(f"fold = {fold}").drop("fold"), positive_probability()
        )

    with ThreadPoolExecutor(n_folds) as pool:
        return reduce(DataFrame.union, pool.map(score_fold, range(n_folds)))
