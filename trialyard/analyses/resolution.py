"""Entity resolution for organisation and condition names.

Both jobs follow the same three steps. Each name is normalized to a ``key`` that ignores formatting. Each key is
linked to at most one ``other`` key with a similar spelling and a higher ``weight``. The links are then followed to a
``root``, which identifies the entity and is shared by all its name variants.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.conditions import by_condition
from trialyard.functions.names import (
    is_single_typo,
    loose_key,
    qualifiers,
    without_legal_form,
)
from trialyard.functions.text import distinct_items
from trialyard.operators.counts import (
    first_per_group,
    group_count,
    most_frequent,
    rank_all,
)
from trialyard.operators.graph import find_roots
from trialyard.operators.joins import semi_join
from trialyard.operators.similarity import similar_texts
from trialyard.operators.skew import find_hot_keys, find_hot_keys_if_large, skew_join
from trialyard.schema import LIST_SEPARATOR
from trialyard.storage.scratch import materialize

# Minimum frequency ratio of the correct spelling to a typo, for typos seen once and more than once respectively.
# The second threshold is higher because the exact same typo rarely recurs.
TYPO_RARITY, REPEATED_TYPO_RARITY = 3, 15
# Short names have many legitimate near matches, so each character below this length doubles the required ratio.
DISTINCTIVE_LENGTH = 8
# A context item is distinctive of two names if they account for at least this share of its occurrences.
DISTINCTIVE_SHARE = 0.5
# Minimum share of a name's context that must be distinctive of a candidate pair to support a match.
MIN_SHARED_CONTEXT = 0.5
# Generic control-arm interventions, which appear in studies of any condition.
COMPARATORS = r"(?i)\b(placebo|sham|control|usual care|standard (of )?care|no (intervention|treatment))\b"

_HAS_SHARED_CONTEXT = (
    f"coalesce(n_shared >= 2 AND shared >= {MIN_SHARED_CONTEXT}, false)"
)


def resolve_organisations(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Map every sponsor, collaborator, company and parent ``name`` to its canonical ``organisation``.

    Names are merged if they differ only in case, accents, punctuation and legal form, or if one is a single typo away
    from a much more frequent name. A lower frequency ratio is accepted when the two share several distinctive
    conditions or partners. The most frequent spelling becomes the canonical name. ``n`` counts the rows sponsored by
    the name, and ``organisation_n`` those sponsored by any of the organisation's variants. ``non_pharma_place`` ranks
    the sponsoring organisations with no variant that is a parent company.
    """
    name_counts = _organisation_names(trials, pharma)
    names = materialize(
        _with_normalized_key(name_counts, "name").withColumn(
            "key", without_legal_form("form")
        ),
        "names",
    )
    key_weights = names.groupBy("key").agg(F.expr("sum(mentions) AS weight"))

    # The typo may be in the legal form itself, so compare names both with and without it.
    typo_matches = _fuzzy_match_keys(
        names.selectExpr("explode(array(form, key))")
    ).filter("one_slip")
    pairs = typo_matches.select(
        without_legal_form("key"), without_legal_form("other")
    ).toDF("key", "other")
    typo_odds = _typo_odds("weight", "other_weight")
    candidates = _filter_to_higher_weight(pairs.distinct(), key_weights).filter(
        f"{TYPO_RARITY} * {typo_odds} >= 1"
    )
    scored = _with_shared_context(
        candidates, names.select("name", "key"), _organisation_context(trials, pharma)
    )
    members = skew_join(
        names,
        _merge(
            key_weights, scored.filter(f"{typo_odds} >= 1 OR {_HAS_SHARED_CONTEXT}")
        ),
        "key",
    )

    entities = members.groupBy("root").agg(
        most_frequent("name", "mentions").alias("organisation"),
        F.expr("sum(n) AS n"),
        F.expr("bool_or(is_parent) AS is_pharma"),
    )
    entities = materialize(entities, "organisations")
    non_pharma_ranks = rank_all(
        entities.filter("n > 0 AND NOT is_pharma"), "organisation"
    ).select("root", "place")
    ranked = entities.join(non_pharma_ranks, "root", "left").toDF(
        "root", "organisation", "organisation_n", "is_pharma", "non_pharma_place"
    )
    return skew_join(members, ranked, "root").selectExpr(
        "name",
        "organisation",
        _match_type_sql("name", "organisation"),
        "n",
        "organisation_n",
        "is_pharma",
        "non_pharma_place",
    )


def condition_synonyms(trials: DataFrame) -> DataFrame:
    """Map every raw ``condition`` to its canonical ``main_name``.

    Names that differ only in case, accents and punctuation are always merged. Different diseases can have similar
    spellings, so a name that is within two edits of a better-established name, or reorders its words, also needs
    evidence from its studies. It is merged if those studies mostly use several interventions distinctive of the pair,
    excluding comparators such as placebo. A name that differs by a single typo or by word order is also merged if its
    studies use only such interventions, or if it never appears in its studies' titles while the other name does or is
    much more frequent. Names with different number or letter qualifiers, such as "Type 1" and "Type 2", stay separate.
    ``n`` is the name's row count, ``merged_n`` is the total across merged names, and ``place`` ranks those totals.
    """
    condition_rows = by_condition(trials)
    name_counts = condition_rows.groupBy("condition").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(contains(study_title, condition)) AS n_titled"),
    )
    names = materialize(
        _with_normalized_key(name_counts, "condition").withColumnRenamed("form", "key"),
        "names",
    )
    key_weights = names.groupBy("key").agg(
        F.expr("struct(sum(n_titled) > 0 AS titled, sum(n) AS n) AS weight")
    )

    pairs = _fuzzy_match_keys(names.select("key")).union(
        _match_reordered_keys(key_weights)
    )
    candidates = _filter_to_higher_weight(
        pairs.groupBy("key", "other").agg(F.expr("max(one_slip) AS one_slip")),
        key_weights,
    )
    treatments = F.filter(
        distinct_items("interventions"), lambda name: ~name.rlike(COMPARATORS)
    )
    context = trials.select(
        distinct_items("conditions").alias("names"), treatments.alias("items")
    )
    scored = _with_shared_context(candidates, names.select("condition", "key"), context)
    typo_odds = f"if(other_weight.titled, {REPEATED_TYPO_RARITY}, 1) * {_typo_odds('weight.n', 'other_weight.n')}"
    matches = scored.filter(
        f"{_HAS_SHARED_CONTEXT} OR one_slip AND (shared = 1 OR NOT weight.titled AND {typo_odds} >= 1)"
    )
    members = skew_join(names, _merge(key_weights, matches), "key")

    entities = members.groupBy("root").agg(
        F.expr("min_by(condition, struct(key != root, -n, condition)) AS main_name"),
        F.expr("sum(n) AS n"),
    )
    ranked = rank_all(entities, "main_name").selectExpr(
        "root", "main_name", "n AS merged_n", "place"
    )
    return skew_join(members, ranked, "root").selectExpr(
        "condition",
        "main_name",
        _match_type_sql("condition", "main_name"),
        "n",
        "merged_n",
        "place",
    )


def _organisation_names(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Return each ``name`` with its ``mentions`` in any role, sponsored row count ``n`` and ``is_parent`` flag."""
    mentions = (
        trials.selectExpr("sponsor AS name", "'sponsor' AS role")
        .union(
            trials.select(
                F.explode(distinct_items("collaborators")), F.lit("collaborator")
            )
        )
        .union(
            pharma.selectExpr("stack(2, company, 'company', parent_company, 'parent')")
        )
    )
    return (
        mentions.filter("name != ''")
        .groupBy("name")
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("count_if(role = 'sponsor') AS n"),
            F.expr("bool_or(role = 'parent') AS is_parent"),
        )
    )


def _organisation_context(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Return organisation ``names`` and context ``items`` (those names plus any conditions) per trial or pharma row."""
    trial_orgs = distinct_items(F.concat_ws(LIST_SEPARATOR, "sponsor", "collaborators"))
    context_items = distinct_items(
        F.concat_ws(LIST_SEPARATOR, "sponsor", "collaborators", "conditions")
    )
    pharma_orgs = F.array_compact(
        F.array_distinct(F.array("company", "parent_company"))
    )
    return trials.select(trial_orgs.alias("names"), context_items.alias("items")).union(
        pharma.select(pharma_orgs, pharma_orgs)
    )


def _with_normalized_key(names: DataFrame, column: str) -> DataFrame:
    """Add the normalized key as ``form``. Punctuation-only names are left as is so they don't share a key."""
    normalized = names.withColumn("form", loose_key(column))
    return normalized.withColumn("form", F.expr(f"if(form = '', {column}, form)"))


def _fuzzy_match_keys(keys: DataFrame) -> DataFrame:
    """Pair each ``key`` with every ``other`` key within edit distance 2 that has the same qualifiers."""
    distinct_keys = keys.toDF("key").distinct()
    pairs = similar_texts(distinct_keys, distinct_keys, 2).toDF(
        "key", "other", "distance"
    )
    matches = pairs.filter(qualifiers("key") == qualifiers("other"))
    return matches.select(
        "key", "other", is_single_typo("key", "other", "distance").alias("one_slip")
    )


def _match_reordered_keys(key_weights: DataFrame) -> DataFrame:
    """Pair each ``key`` with the highest-weight ``other`` that has the same words. Reordering counts as one typo."""
    tokenized = key_weights.withColumn(
        "words", F.struct(F.sort_array(F.split("key", " ")), qualifiers("key"))
    )
    top_keys = tokenized.groupBy("words").agg(
        F.expr("min_by(key, struct(NOT weight.titled, -weight.n, key)) AS other")
    )
    return (
        tokenized.join(top_keys, "words")
        .filter("key != other")
        .selectExpr("key", "other", "true AS one_slip")
    )


def _typo_odds(count_col: str, other_count_col: str) -> str:
    """Build SQL for the frequency ratio of ``other`` to ``key``, divided by the minimum ratio required for a typo."""
    length_penalty = f"pow(2, greatest({DISTINCTIVE_LENGTH} - length(other), 0))"
    return f"{other_count_col} / ({count_col} * if({count_col} = 1, {TYPO_RARITY}, {REPEATED_TYPO_RARITY}) * {length_penalty})"


def _filter_to_higher_weight(pairs: DataFrame, key_weights: DataFrame) -> DataFrame:
    """Keep pairs where ``other`` has a higher weight than ``key``, or ties and sorts first. This prevents cycles."""
    weighted = pairs.join(key_weights, "key").join(
        key_weights.toDF("other", "other_weight"), "other"
    )
    return weighted.filter(
        "other_weight > weight OR (other_weight = weight AND other < key)"
    )


def _with_shared_context(
    candidates: DataFrame, names: DataFrame, context: DataFrame
) -> DataFrame:
    """Add each pair's distinctive item count (``n_shared``) and their share of the key's item occurrences (``shared``).

    ``names`` maps each name to its key. Each ``context`` row holds arrays of co-occurring ``names`` and ``items``.
    """
    candidates = materialize(candidates, "candidates")
    candidate_names = semi_join(
        names, candidates.selectExpr("explode(array(key, other)) AS key"), "key", "key"
    )
    mentions = context.selectExpr("explode(names) AS name", "items")
    keyed_mentions = skew_join(
        mentions, materialize(candidate_names.toDF("name", "key"), "involved"), "name"
    )
    key_items = keyed_mentions.selectExpr(
        "key", "explode(array_remove(items, name)) AS item"
    )
    item_totals = group_count(
        context.selectExpr("explode(items) AS item"), "item"
    ).toDF("item", "n_overall")
    # Caching preserves the (key, item) partitioning, so the other key's counts can be joined without reshuffling them.
    item_counts = group_count(key_items, "key", "item").persist()
    try:
        hot_keys = find_hot_keys(item_counts, ["key"])
        key_counts = skew_join(
            item_counts, candidates.select("key", "other"), "key", hot=hot_keys
        )
        other_counts = item_counts.selectExpr(
            "key AS other", "item", "n AS other_n"
        ).hint("merge")
        joined = materialize(
            key_counts.join(other_counts, ["other", "item"], "left"), "context"
        )
    finally:
        item_counts.unpersist()
    is_distinctive = f"n + other_n >= {DISTINCTIVE_SHARE} * n_overall"
    with_totals = skew_join(
        joined, item_totals, "item", hot=find_hot_keys_if_large(joined, ["item"])
    )
    overlap = with_totals.groupBy("key", "other").agg(
        F.expr(f"count_if({is_distinctive}) AS n_shared"),
        F.expr(f"sum(if({is_distinctive}, n, 0)) / sum(n) AS shared"),
    )
    return candidates.join(overlap, ["key", "other"], "left")


def _merge(keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Resolve each ``key`` to its ``root``. A key follows only its best match, so it cannot merge distinct entities."""
    best_matches = first_per_group(
        matches, ["key"], [F.desc("other_weight"), "other"]
    ).select("key", "other")
    parent_pointers = (
        keys.select("key").join(best_matches, "key", "left").toDF("node", "parent")
    )
    return find_roots(parent_pointers).selectExpr("node AS key", "root")


def _match_type_sql(name_col: str, canonical_col: str) -> str:
    return f"CASE WHEN {name_col} = {canonical_col} THEN 'main' WHEN key = root THEN 'format' ELSE 'spelling' END AS matched_by"
