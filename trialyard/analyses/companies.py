"""Attribute studies to pharmaceutical companies and their parent companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.overview import sponsor_counts
from trialyard.functions.dates import parse_date
from trialyard.operators.counts import first_per_group, group_count, most_frequent
from trialyard.operators.graph import find_roots
from trialyard.operators.joins import flag_matches
from trialyard.operators.skew import find_hot_keys_if_large, skew_join
from trialyard.storage.scratch import materialize


def pharma_share_by_year(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Count rows per start year by sponsor category: parent company, other listed company, or neither."""
    start_year = F.year(parse_date("start_date")).alias("start_year")
    # Pre-aggregate to one row per sponsor and year, so the joins have no hot keys.
    counts = group_count(trials.filter("sponsor IS NOT NULL"), "sponsor", start_year)
    with_parent_flag = flag_matches(
        counts, pharma, "sponsor", "parent_company", "is_parent", hot=()
    )
    flagged_counts = flag_matches(
        with_parent_flag, pharma, "sponsor", "company", "is_company", hot=()
    )
    yearly_totals = flagged_counts.groupBy("start_year").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(if(is_parent, n, 0)) AS n_parent"),
        F.expr("sum(if(is_company AND NOT is_parent, n, 0)) AS n_company"),
    )
    return yearly_totals.selectExpr(
        "*", "n - n_parent - n_company AS n_other", "n_parent / n AS parent_share"
    )


def parent_portfolios(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Count each parent's direct subsidiaries, own rows, subsidiary rows, and distinct studies across both.

    Per-sponsor counts are summed, then corrected for the few studies with multiple sponsors. This avoids
    replicating a high-volume subsidiary's studies for each of its parents.
    """
    parent_sponsors = pharma.filter("parent_company IS NOT NULL").selectExpr(
        "parent_company", "explode(array(parent_company, company)) AS sponsor"
    )
    members = materialize(
        parent_sponsors.filter("sponsor IS NOT NULL").distinct(), "members"
    )
    owner_counts = group_count(members, "sponsor").withColumnRenamed("n", "n_owners")
    member_trials = skew_join(trials.select("sponsor", "id"), owner_counts, "sponsor")
    studies = materialize(
        group_count(member_trials, "sponsor", "n_owners", "id"), "studies"
    )

    sponsor_totals = studies.groupBy("sponsor").agg(
        F.expr("sum(n) AS n_rows"), F.expr("count(*) AS n_ids")
    )
    member_totals = skew_join(
        members,
        sponsor_totals,
        "sponsor",
        "left",
        find_hot_keys_if_large(members, ["sponsor"]),
    ).fillna(0)
    parent_totals = member_totals.groupBy("parent_company").agg(
        F.expr("count_if(sponsor != parent_company) AS n_units"),
        F.expr("sum(if(sponsor = parent_company, n_rows, 0)) AS own_rows"),
        F.expr("sum(if(sponsor != parent_company, n_rows, 0)) AS unit_rows"),
        F.expr("sum(n_ids) AS n_ids"),
    )
    return parent_totals.join(
        _count_overlapping_studies(studies, members), "parent_company", "left"
    ).selectExpr(
        "parent_company",
        "n_units",
        "own_rows",
        "unit_rows",
        "n_ids - coalesce(n_twice, 0) AS n_studies",
    )


def direct_owners(pharma: DataFrame) -> DataFrame:
    """Map each listed name (``company``) to the ``owner`` in its latest entry that names another company, or null."""
    candidates = pharma.selectExpr(
        "listed_year",
        "stack(2, company, nullif(parent_company, company), parent_company, NULL) AS (company, owner)",
    ).filter("company IS NOT NULL")
    latest_first = [F.isnull("owner"), F.desc_nulls_last("listed_year"), "owner"]
    return first_per_group(candidates, ["company"], latest_first).select(
        "company", "owner"
    )


def owner_at_start(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Return each study sponsor's owner as of the start year, its current owner, and whether the two differ.

    The as-of owner is the parent in the company's latest entry up to that year, ignoring self-references. Ties go
    to the parent name that sorts first. Undated entries apply only to the current owner, and only as a fallback.
    """
    by_company_year = pharma.filter("parent_company != company").groupBy(
        "company", "listed_year"
    )
    yearly_owners = by_company_year.agg(F.expr("min(parent_company) AS owner"))
    # One entry per year keeps each company's timeline array small, and each study joins to a single row.
    timelines = yearly_owners.groupBy("company").agg(
        F.expr("sort_array(collect_list(struct(listed_year, owner)), false)")
    )
    studies = trials.select(
        "id", "sponsor", F.year(parse_date("start_date")).alias("start_year")
    )
    with_timeline = skew_join(
        studies,
        materialize(timelines.toDF("sponsor", "timeline"), "timelines"),
        "sponsor",
        "left",
    )
    return with_timeline.selectExpr(
        *studies.columns,
        "get(filter(timeline, entry -> entry.listed_year <= start_year), 0).owner AS owner_then",
        "get(timeline, 0).owner AS owner_now",
    ).withColumn("changed_hands", F.expr("owner_then != owner_now"))


def ultimate_parents(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Return each listed name's ultimate parent, hierarchy depth and own row count. Ownership cycles yield nulls."""
    roots = find_roots(direct_owners(pharma).toDF("node", "parent")).toDF(
        "company", "ultimate_parent", "depth"
    )
    return roots.join(
        sponsor_counts(trials).toDF("company", "n_trials"), "company", "left"
    ).fillna({"n_trials": 0})


def ultimate_parent_totals(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Count each ultimate parent's subsidiaries at any depth, its own trial rows, and its subsidiaries' rows."""
    resolved_companies = ultimate_parents(trials, pharma).filter(
        "ultimate_parent IS NOT NULL"
    )
    return resolved_companies.groupBy("ultimate_parent").agg(
        F.expr("count_if(depth > 0) AS n_units"),
        F.expr("max(depth) AS max_depth"),
        F.expr("sum(if(depth = 0, n_trials, 0)) AS own_rows"),
        F.expr("sum(if(depth > 0, n_trials, 0)) AS unit_rows"),
    )


def _count_overlapping_studies(studies: DataFrame, members: DataFrame) -> DataFrame:
    """Return each parent's overcount: the sum of its members' study counts minus their distinct study count.

    A study's ``anchor`` is its sponsor with the most owners. To limit join fan-out, the anchor is checked only
    against the parents of the study's other sponsors.
    """
    anchors = studies.groupBy("id").agg(
        F.expr("count(*) > 1 AS shared"), most_frequent("sponsor", "n_owners")
    )
    multi_sponsor_studies = skew_join(
        studies, anchors.filter("shared").drop("shared").toDF("id", "anchor"), "id"
    )
    non_anchor_counts = (
        skew_join(multi_sponsor_studies.filter("sponsor != anchor"), members, "sponsor")
        .groupBy("parent_company", "anchor")
        .agg(F.expr("count(*) AS n_credits"), F.expr("count(DISTINCT id) AS n_ids"))
    )
    anchor_owners = members.selectExpr(
        "parent_company", "sponsor AS anchor", "true AS owns_anchor"
    )
    flagged_counts = non_anchor_counts.join(
        anchor_owners, ["parent_company", "anchor"], "left"
    )
    return flagged_counts.groupBy("parent_company").agg(
        F.expr("sum(n_credits - if(owns_anchor, 0, n_ids)) AS n_twice")
    )
