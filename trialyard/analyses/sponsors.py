"""Sponsor and collaborator analyses. A sponsor is pharmaceutical if it exactly matches a parent company."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.outcomes import outcome_counts
from trialyard.analyses.overview import sponsor_counts
from trialyard.functions.dates import parse_date
from trialyard.functions.text import distinct_items
from trialyard.functions.values import parse_enrollment
from trialyard.operators.counts import group_count, most_frequent, rank_all
from trialyard.operators.joins import anti_join, flag_matches, not_in_table, semi_join
from trialyard.operators.rows import date_parts
from trialyard.schema import OPEN_STATUSES
from trialyard.storage.scratch import materialize


def with_pharma_flag(sponsors: DataFrame, pharma: DataFrame) -> DataFrame:
    """Add ``is_pharma`` to a table that has one row per sponsor."""
    return flag_matches(
        sponsors, pharma, "sponsor", "parent_company", "is_pharma", hot=()
    )


def sponsor_ranking(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Rank sponsors by row count and compute their cumulative share of all rows."""
    counts = sponsor_counts(trials)
    ranked = rank_all(with_pharma_flag(counts, pharma), "sponsor")
    share = F.col("n_so_far") / counts.agg(F.sum("n")).scalar()
    return ranked.select(
        "sponsor", "n", "place", share.alias("cumulative_share"), "is_pharma"
    )


def compare_not_in_exclusions(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Return the sponsors that pass SQL ``NOT IN`` against the ``as_is`` and ``non_null`` parent lists.

    Demonstrates that a single null in the list makes ``NOT IN`` return no rows.
    """
    counts = group_count(trials, "sponsor")
    parent_lists = {
        "as_is": pharma,
        "non_null": pharma.filter("parent_company IS NOT NULL"),
    }
    as_is, non_null = (
        not_in_table(counts, parents, "sponsor", "parent_company", hot=()).selectExpr(
            f"'{name}' AS parent_list", "*"
        )
        for name, parents in parent_lists.items()
    )
    return as_is.union(non_null)


def sponsor_scorecard(trials: DataFrame) -> DataFrame:
    """Summarize studies, conditions, outcomes, enrollment, and first and last start dates per non-empty sponsor."""
    rows = trials.filter("sponsor != ''")
    start_date = parse_date("start_date")
    totals = rows.groupBy("sponsor").agg(
        F.expr("count(*) AS n_rows"),
        *outcome_counts(),
        F.sum(parse_enrollment("enrollment")).alias("total_enrollment"),
        F.min(start_date).alias("first_start"),
        F.max(start_date).alias("last_start"),
    )
    # Deduplicate ids and conditions with a single distinct; the id is at array position 0.
    values = F.array_prepend(
        F.coalesce(distinct_items("conditions"), F.array()), F.col("id")
    )
    deduped = (
        rows.select("sponsor", F.posexplode(values))
        .selectExpr("sponsor", "pos = 0 AS is_id", "col")
        .distinct()
    )
    distinct_counts = deduped.groupBy("sponsor").agg(
        F.expr("count_if(is_id) AS n_studies"),
        F.expr("count_if(NOT is_id) AS n_conditions"),
    )
    return totals.join(distinct_counts, "sponsor").select(
        "sponsor", "n_rows", "n_studies", "n_conditions", *totals.columns[2:]
    )


def overdue_by_sponsor(trials: DataFrame, as_of: date) -> DataFrame:
    """Return sponsors with open studies whose completion month is earlier than the month of ``as_of``."""
    open_studies = date_parts(
        trials.filter(F.col("status").isin(*OPEN_STATUSES)), "completion_date"
    )
    with_delay = open_studies.withColumn(
        "months_late", F.expr(f"({as_of.year} - year) * 12 + {as_of.month} - month")
    )
    sponsors = with_delay.groupBy("sponsor").agg(
        F.expr("count(*) AS n_open"),
        F.expr("count_if(months_late > 0) AS n_overdue"),
        F.expr("max(months_late) AS max_months"),
    )
    return sponsors.filter("n_overdue > 0")


def pharma_backed_sponsors(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Return non-pharma sponsors that have pharma collaborators, along with the most frequent one for each."""
    rows = trials.filter("sponsor != ''")
    list_counts = group_count(
        rows.filter("collaborators != ''"), "sponsor", "collaborators"
    )
    collaborators = list_counts.withColumn(
        "backer", F.explode(distinct_items("collaborators"))
    )
    backers = materialize(
        semi_join(collaborators, pharma, "backer", "parent_company"), "backers"
    )
    backed_counts = (
        backers.drop("backer")
        .distinct()
        .groupBy("sponsor")
        .agg(F.expr("sum(n) AS n_backed"))
    )
    backer_stats = (
        backers.groupBy("sponsor", "backer")
        .agg(F.expr("sum(n) AS n"))
        .groupBy("sponsor")
        .agg(
            F.expr("count(*) AS n_backers"),
            most_frequent("backer").alias("main_backer"),
        )
    )
    non_pharma = anti_join(
        group_count(rows, "sponsor"), pharma, "sponsor", "parent_company", hot=()
    )
    return (
        non_pharma.toDF("sponsor", "n_rows")
        .join(backed_counts, "sponsor")
        .join(backer_stats, "sponsor")
    )


def collaboration_pairs(trials: DataFrame) -> DataFrame:
    """Count distinct studies for each sponsor-collaborator pair, and for the same pair with the roles reversed."""
    pairs = trials.filter("sponsor != ''").select(
        "id", "sponsor", F.explode(distinct_items("collaborators"))
    )
    # Count both directions of a pair in one group to avoid a self-join.
    studies = pairs.filter("col != sponsor").selectExpr(
        "least(sponsor, col) AS low",
        "greatest(sponsor, col) AS high",
        "sponsor < col AS low_leads",
        "id",
    )
    counts = (
        studies.distinct()
        .groupBy("low", "high")
        .agg(
            F.expr("count_if(low_leads) AS led_by_low"),
            F.expr("count_if(NOT low_leads) AS led_by_high"),
        )
    )
    directed_pairs = counts.selectExpr(
        """stack(2, low, high, led_by_low, led_by_high, high, low, led_by_high, led_by_low)
           AS (sponsor, collaborator, n_studies, n_reverse)"""
    )
    return directed_pairs.filter("n_studies > 0")
