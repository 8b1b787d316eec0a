"""Condition analyses. A row's conditions are defined here as its distinct, non-empty, untrimmed tokens."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.timelines import with_prior_year_count
from trialyard.functions.dates import parse_date
from trialyard.functions.text import (
    with_pushdown_barrier,
    distinct_items,
    split_literal,
)
from trialyard.operators.baskets import frequent_itemsets, pair_counts
from trialyard.operators.counts import count_desc_order, first_per_group, group_count
from trialyard.operators.joins import anti_join
from trialyard.operators.sizing import fits_broadcast
from trialyard.operators.skew import find_hot_keys, skew_join, unnest_evenly
from trialyard.schema import LIST_COLUMNS, LIST_SEPARATOR
from trialyard.storage.scratch import materialize

# A row is spread across tasks when the product of its two lists' byte lengths exceeds this (about 100,000 pairs).
LONG_LISTS_SQUARE_BYTES = 1 << 26


def by_condition(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ``condition``."""
    return rows.withColumn("condition", F.explode(distinct_items("conditions")))


def explode_list_columns(trials: DataFrame) -> DataFrame:
    """Explode the multi-valued columns into one row per token, keeping positions so the values can be rebuilt."""
    unpivoted = trials.unpivot("id", list(LIST_COLUMNS), "list_name", "cell").filter(
        "cell != ''"
    )
    return unpivoted.select(
        "id",
        "list_name",
        F.posexplode(split_literal("cell", LIST_SEPARATOR)).alias("pos", "item"),
    )


def top_sponsors_by_condition(
    trials: DataFrame, pharma: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` non-pharmaceutical sponsors for each condition by row count."""
    sponsored = trials.filter("sponsor != ''").select("sponsor", "conditions")
    counts = group_count(
        by_condition(anti_join(sponsored, pharma, "sponsor", "parent_company")),
        "condition",
        "sponsor",
    )
    return first_per_group(
        counts, ["condition"], count_desc_order("sponsor"), k
    ).select("condition", "place", "sponsor", "n")


def top_conditions_by_year(trials: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` conditions for each start year by row count, with their prior-year counts."""
    with_year = trials.withColumn(
        "start_year", with_pushdown_barrier(F.year(parse_date("start_date")))
    )
    counts = group_count(
        by_condition(with_year.filter("start_year IS NOT NULL")),
        "start_year",
        "condition",
    )
    with_prior_year = with_prior_year_count(counts, "start_year", "condition")
    top_conditions = first_per_group(
        with_prior_year, ["start_year"], count_desc_order("condition"), k
    )
    return top_conditions.select(
        "start_year", "place", "condition", "n", "n_year_before"
    )


def condition_interventions(trials: DataFrame) -> DataFrame:
    """Count distinct studies and interventions, and find the top intervention, per condition and intervention kind.

    ``kind`` is the text before the first ``': '``, or null if there is no such separator.
    """
    non_empty = trials.filter("conditions != '' AND interventions != ''")
    has_long_lists = f"bigint(octet_length(conditions)) * octet_length(interventions) > {LONG_LISTS_SQUARE_BYTES}"
    condition_rows = unnest_evenly(non_empty, by_condition, has_long_lists, "condition")
    intervention_rows = condition_rows.withColumn(
        "intervention", F.explode(distinct_items("interventions"))
    )
    # Emit each row twice: once for its intervention, and once with a null choice for the per-kind subtotal.
    rollup_rows = intervention_rows.selectExpr(
        "condition",
        "nullif(substring_index(intervention, ': ', 1), intervention) AS kind",
        "explode(array(intervention, NULL)) AS choice",
        "id",
    )
    counts = rollup_rows.groupBy("condition", "kind", "choice").agg(
        F.expr("count(DISTINCT id) AS n")
    )
    return counts.groupBy("condition", "kind").agg(
        F.expr("max(n) AS n_studies"),
        F.expr("count(choice) AS n_interventions"),
        F.expr(
            "min_by(choice, struct(choice IS NULL, -n, choice)) AS top_intervention"
        ),
    )


def condition_pairs(trials: DataFrame) -> DataFrame:
    """Return the study count and lift for each pair of co-occurring conditions."""
    baskets, n_studies = _build_condition_baskets(trials)
    totals = materialize(group_count(baskets, "item"), "condition-totals")
    can_broadcast = fits_broadcast(totals)
    pairs = joined = (
        pair_counts(baskets)
        if can_broadcast
        else materialize(pair_counts(baskets), "pairs")
    )
    for side in ("first", "second"):
        joined = skew_join(
            joined,
            totals.toDF(side, f"n_{side}"),
            side,
            hot=() if can_broadcast else find_hot_keys(pairs, [side]),
        )
    return joined.selectExpr(
        "first AS condition_a",
        "second AS condition_b",
        "n",
        f"n * {n_studies}d / (double(n_first) * n_second) AS lift",
    )


def frequent_condition_sets(
    trials: DataFrame,
    min_studies: int = 5,
    support_denominator: int = 2000,
    max_size: int = 4,
) -> DataFrame:
    """Return condition sets found in at least ``min_studies`` studies, with support >= ``1 / support_denominator``."""
    baskets, n_studies = _build_condition_baskets(trials)
    itemsets = frequent_itemsets(
        baskets, max(min_studies, math.ceil(n_studies / support_denominator)), max_size
    )
    return itemsets.selectExpr(
        f"array_join(itemset, '{LIST_SEPARATOR}') AS condition_set",
        "size(itemset) AS set_size",
        "n",
        f"n / {n_studies}d AS support",
    )


def _build_condition_baskets(trials: DataFrame) -> tuple[DataFrame, int]:
    """Return each study's distinct conditions across all its rows as a basket, and the non-empty basket count."""
    study_conditions = by_condition(trials.filter("id != ''")).selectExpr(
        "id AS basket", "condition AS item"
    )
    baskets = materialize(study_conditions.distinct(), "study-conditions")
    return baskets, baskets.select("basket").distinct().count()
