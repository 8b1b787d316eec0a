"""Sketch-based approximations for queries whose exact results would require too large a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.analyses.overview import explode_conditions, sponsor_counts
from trialyard.functions.dates import parse_date, year_token
from trialyard.functions.text import with_pushdown_barrier
from trialyard.functions.values import parse_enrollment
from trialyard.operators.bloom import BloomFilter
from trialyard.operators.sketches import heavy_hitters, merge_bucket

# 2^14 registers give a standard error of 0.8% using at most 16 KB.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def period_summaries(trials: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of studies and sponsors per start year (``none`` without a valid date)."""
    period = F.nvl2(
        parse_date("start_date"), year_token(F.trim("start_date")), F.lit("none")
    ).alias("period")
    # Hash the values first: HLL sketches ignore empty strings, which must be counted here.
    buckets = trials.select(period, "id", "sponsor", merge_bucket()).groupBy(
        "period", "lane"
    )
    sketches = buckets.agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"hll_sketch_agg(xxhash64(id), {HLL_PRECISION}) AS studies"),
        F.expr(
            f"hll_sketch_agg(nvl2(sponsor, xxhash64(sponsor), NULL), {HLL_PRECISION}) AS sponsors"
        ),
    )
    return merge_summaries(sketches, "period")


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries, such as those from separate loads, into one per key."""
    return summaries.groupBy(*keys).agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.expr("hll_union_agg(studies, true) AS studies"),
        F.expr("hll_union_agg(sponsors, true) AS sponsors"),
    )


def approx_study_counts(summaries: DataFrame) -> DataFrame:
    """Return row counts and study and sponsor estimates per period and for ``all``, using only ``period_summaries``."""
    overall = merge_summaries(summaries).withColumn("period", F.lit("all"))
    return summaries.unionByName(overall).selectExpr(
        "period",
        "n_rows",
        "hll_sketch_estimate(studies) AS n_studies",
        "hll_sketch_estimate(sponsors) AS n_sponsors",
    )


def approx_frequent_conditions(
    trials: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return conditions with at least ``min_share`` of all mentions, with counts accurate to a tenth of that share."""
    frequent = heavy_hitters(
        explode_conditions(trials), "condition", min_share, error=min_share / 10
    )
    return frequent.withColumnRenamed("total", "total_tokens")


def approx_enrollment_quantiles(
    trials: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate enrollment percentiles for each study type."""
    with_enrollment = trials.filter("study_type IS NOT NULL").withColumn(
        "people", with_pushdown_barrier(parse_enrollment("enrollment"))
    )
    by_type = with_enrollment.filter("people IS NOT NULL").groupBy("study_type")
    quantiles = F.percentile_approx(
        "people", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    stats = by_type.agg(
        F.expr("count(*) AS n"),
        F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    exploded = stats.selectExpr("*", "explode(quantiles) AS (pct, enrollment)")
    return exploded.select("study_type", "pct", "n", "enrollment")


def approx_pharma_screen(trials: DataFrame, parent_filter: BloomFilter) -> DataFrame:
    """Return sponsor row counts with ``maybe_pharma``, true for every parent company and for rare false positives."""
    return parent_filter.screen(sponsor_counts(trials), "sponsor", "maybe_pharma")
