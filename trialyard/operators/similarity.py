"""An exact edit-distance similarity join that avoids an all-pairs comparison.

If a string is split into k + 1 segments, k edits leave at least one intact and shift it by a bounded offset (Li,
Deng, Wang and Feng, "Pass-Join", 2011), so only strings that share a segment are compared. Segments such as
"University of" can occur in millions of names, so oversized buckets are split recursively: after removing the
shared segment, the remainders of two matching strings are still within k edits of each other.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.operators.sizing import fits_broadcast, ensure_parallelism
from trialyard.operators.skew import skew_join
from trialyard.storage.scratch import materialize

# Buckets with more candidate pairs than this are split again.
BUCKET_PAIRS = 1 << 16

# 64-bit signature of a string, in which each character bigram sets one bit.
_BIGRAMS = """aggregate(regexp_extract_all(text, '(?s)(?=(..)).', 1), 0L,
                        (bits, bigram) -> bits | shiftleft(1L, hash(bigram) & 63))"""


def similar_texts(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    max_bucket_pairs: int = BUCKET_PAIRS,
) -> DataFrame:
    """Return all (``left_text``, ``right_text``) pairs with a Levenshtein ``distance`` from 1 to ``max_distance``.

    Each input must be a single column of distinct strings. The right side costs several times more per row. Pass
    the same DataFrame twice for a cheaper self-join, where only the longer or later-sorting string of a pair probes.
    """
    is_self_join = left is right
    texts = (
        left.toDF("text")
        .selectExpr("text", "false AS seeks")
        .union(right.toDF("text").selectExpr("text", "true"))
    )
    texts = ensure_parallelism(materialize(texts, "texts")).withColumn(
        "bigrams", F.expr(_BIGRAMS)
    )
    # Each right string probes every candidate length in range; ``surplus`` is its length minus the candidate's.
    length_diffs = f"if(seeks, sequence({0 if is_self_join else -max_distance}, {max_distance}), array(0))"
    entries = texts.selectExpr(
        "*", f"explode({length_diffs}) AS surplus", "text AS rest", "0L AS bucket"
    )
    candidate_dfs = []
    while True:
        bucketed = _split_buckets(entries, max_distance)
        shared_buckets = materialize(
            _find_shared_buckets(bucketed, max_bucket_pairs, is_self_join), "buckets"
        )
        # Spark cannot estimate the row fan-out from splitting, so prevent it from broadcasting the bucketed rows.
        members = skew_join(
            bucketed,
            (
                F.broadcast(shared_buckets)
                if fits_broadcast(shared_buckets)
                else shared_buckets.hint("merge")
            ),
            "bucket",
        )
        members = materialize(
            members.withColumn("rest", F.expr("if(crowded, rest, NULL)")), "members"
        )
        candidate_dfs.append(members.filter("NOT crowded"))
        if shared_buckets.filter("crowded").isEmpty():
            # Materialize so the caller's filters are not pushed down and evaluated on every candidate pair.
            pairs = materialize(
                _compare_candidates(
                    reduce(DataFrame.union, candidate_dfs), max_distance, is_self_join
                ),
                "similar-texts",
            )
            return (
                pairs.union(pairs.select("right_text", "left_text", "distance"))
                if is_self_join
                else pairs
            )
        entries = ensure_parallelism(members.filter("crowded"))


def _split_buckets(entries: DataFrame, k: int) -> DataFrame:
    """Assign each left string to one bucket per segment, and each right string to every bucket it could match.

    Some intact segment i has exactly i edits before it and at most k - i after it, which bounds its shift.
    """
    segment_shifts = ", ".join(
        f"struct({i} AS i, {shift} AS shift)"
        for i in range(k + 1)
        for shift in range(-i, i + 1)
    )
    candidates = entries.selectExpr(
        "*", "length(rest) - surplus AS width", f"inline(array({segment_shifts}))"
    ).filter(f"width >= 0 AND if(seeks, abs(surplus - shift) <= {k} - i, shift = 0)")
    segments = candidates.selectExpr(
        "*",
        f"int(i * width div {k + 1}) + shift AS begin",
        f"int((i + 1) * width div {k + 1}) + shift AS end",
    ).filter("begin >= 0 AND end <= width + surplus")
    return segments.selectExpr(
        "text",
        "bigrams",
        "seeks",
        "surplus",
        "left(rest, begin) || substr(rest, end + 1) AS rest",
        "xxhash64(bucket, width, i, substr(rest, begin + 1, end - begin)) AS bucket",
        f"width - (end - begin) > {k} AS divisible",
    )


def _find_shared_buckets(
    bucketed: DataFrame, max_bucket_pairs: int, is_self_join: bool
) -> DataFrame:
    bucket_sizes = bucketed.groupBy("bucket").agg(
        F.expr("double(count_if(seeks)) * count_if(NOT seeks) AS pairs"),
        F.expr("bool_and(divisible) AS divisible"),
    )
    # In a self-join, each string pairs with itself in each of its buckets, and most buckets have no other pair.
    shared_buckets = bucket_sizes.filter(f"pairs > {1 if is_self_join else 0}")
    return shared_buckets.selectExpr(
        "bucket", f"divisible AND pairs > {max_bucket_pairs} AS crowded"
    )


def _compare_candidates(members: DataFrame, k: int, is_self_join: bool) -> DataFrame:
    left = members.filter("NOT seeks").selectExpr(
        "bucket", "text AS left_text", "bigrams AS a"
    )
    right = members.filter("seeks").selectExpr(
        "bucket", "text AS right_text", "bigrams AS b"
    )
    is_ascending = "(length(left_text), left_text) < (length(right_text), right_text)"
    pair_filter = is_ascending if is_self_join else "left_text != right_text"
    # An edit removes at most two bigrams. This prunes most candidates far more cheaply than computing the distance.
    prefilter = f"bit_count(a & ~b) <= {2 * k} AND bit_count(b & ~a) <= {2 * k} AND {pair_filter}"
    distance = (
        f"if({prefilter}, levenshtein(left_text, right_text, {k}), -1) AS distance"
    )
    scored_pairs = left.join(right, "bucket").selectExpr(
        "left_text", "right_text", distance
    )
    return scored_pairs.filter("distance > 0").distinct()
