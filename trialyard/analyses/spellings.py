"""Find sponsors that fail the exact match against parent companies only because of spelling differences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.overview import sponsor_counts
from trialyard.functions.names import name_key
from trialyard.operators.counts import most_frequent
from trialyard.operators.joins import anti_join, key_set
from trialyard.operators.similarity import similar_texts
from trialyard.operators.skew import skew_join
from trialyard.storage.scratch import materialize


def sponsor_name_variants(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Group sponsor name variants by ``name_key`` and match each group to parent companies on that key."""
    parents = key_set(pharma, "parent_company", "sponsor")
    # Parent company rows are identified by a null count after the union.
    names = sponsor_counts(trials).unionByName(parents, allowMissingColumns=True)
    keyed = materialize(
        names.withColumn("name_key", name_key("sponsor")), "name-keys"
    ).filter("name_key != ''")
    groups = keyed.groupBy("name_key").agg(
        F.expr("sum(n) AS group_n"),
        most_frequent("sponsor", "coalesce(n, 0)").alias("main_spelling"),
        F.expr("bool_or(n IS NULL) AS is_pharma"),
    )
    variants = skew_join(keyed.filter("n IS NOT NULL"), groups, "name_key")
    return variants.select(
        "sponsor", "name_key", "n", "group_n", "main_spelling", "is_pharma"
    )


def fuzzy_match_parents(
    trials: DataFrame, pharma: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match sponsors that have no exact match to parent companies within an edit distance of ``max_distance``."""
    parents = key_set(
        pharma.filter("parent_company != ''"), "parent_company", "parent_company"
    )
    unmatched = anti_join(
        sponsor_counts(trials.filter("sponsor != ''")),
        parents,
        "sponsor",
        "parent_company",
        hot=(),
    )
    sponsors = materialize(unmatched, "sponsors")
    matches = similar_texts(sponsors.select("sponsor"), parents, max_distance)
    pairs = matches.toDF("sponsor", "parent_company", "distance")
    return pairs.join(sponsors, "sponsor")
