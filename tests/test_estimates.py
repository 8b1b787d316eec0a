"""Test that sketch estimates stay within their error bounds."""

import re
from collections import Counter, defaultdict

import pytest

from tests.support import row_multiset, listed, read_rows, run_sql
from trialyard.analyses import estimates
from trialyard.operators.bloom import BloomFilter
from trialyard.operators.sketches import heavy_hitters
from trialyard.plans import estimates as plans
from trialyard.plans.sql_parts import parse_date_sql
from trialyard.sources.tables import read_table
from trialyard.storage.table import Table

EXACT_STUDY_COUNTS_SQL = f"""
SELECT coalesce(period, 'all'), count(*), count(DISTINCT id), count(DISTINCT sponsor)
FROM (SELECT *, if({parse_date_sql("start_date")} IS NULL, 'none', trim(start_date)[:4]) AS period FROM trials)
GROUP BY ROLLUP (period)
"""


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts(spark, data_dir):
    actual = sorted(listed(plans.approx_study_counts(spark, data_dir)))
    exact = sorted(run_sql(data_dir, EXACT_STUDY_COUNTS_SQL)[1])
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(
        row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)
        for row, exact_row in zip(actual, exact)
    )


def test_merges_summaries_from_separate_loads(spark, awkward_dir):
    trials = read_table(spark, awkward_dir, "trials")
    first, second = (
        estimates.period_summaries(trials.filter(predicate))
        for predicate in ("id < 'S15'", "id >= 'S15'")
    )
    merged = estimates.merge_summaries(first.union(second), "period")
    assert row_multiset(estimates.approx_study_counts(merged)) == row_multiset(
        run_sql(awkward_dir, EXACT_STUDY_COUNTS_SQL)[1]
    )


def test_approx_frequent_conditions(spark, data_dir):
    cells = [
        row["conditions"] for row in read_rows(data_dir, "trials") if row["conditions"]
    ]
    exact = Counter(token for cell in cells for token in cell.split("|"))
    total = exact.total()
    actual = plans.approx_frequent_conditions(spark, data_dir).collect()
    assert {name for name, n in exact.items() if n >= total / 200} <= {
        row.condition for row in actual
    }
    for name, n, total_tokens in actual:
        assert (
            exact[name] >= total / 400
            and abs(n - exact[name]) <= total / 1000
            and total_tokens == total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'at the limit' WHEN id % 200 = 1 THEN 'below' ELSE string(id) END AS value"
    )
    [(value, n, total)] = heavy_hitters(
        values_df, "value", share=0.01, error=0.002
    ).collect()
    assert (value, total) == ("at the limit", 200_000) and 2000 <= n <= 2400


def test_approx_enrollment_quantiles(spark, data_dir):
    enrollments = defaultdict(list)
    for row in read_rows(data_dir, "trials"):
        if row["study_type"] is not None and re.fullmatch(
            "[0-9]{1,9}", row["enrollment"] or ""
        ):
            enrollments[row["study_type"]].append(int(row["enrollment"]))
    actual = plans.approx_enrollment_quantiles(spark, data_dir).collect()
    expected = [
        (study_type, pct, len(values))
        for study_type, values in enrollments.items()
        for pct in (25, 50, 75, 90, 99)
    ]
    assert row_multiset(row[:3] for row in actual) == row_multiset(expected)
    for study_type, pct, n, value in actual:
        assert value in enrollments[study_type]
        assert (
            sum(enrollment <= value for enrollment in enrollments[study_type]) * 100
            >= (pct - 1) * n
        )
        assert (
            sum(enrollment < value for enrollment in enrollments[study_type]) * 100
            <= (pct + 1) * n
        )


def test_pharma_screen_has_no_false_negatives(spark, data_dir):
    parents = {row["parent_company"] for row in read_rows(data_dir, "pharma")}
    sponsor_counts = Counter(
        row["sponsor"]
        for row in read_rows(data_dir, "trials")
        if row["sponsor"] is not None
    )
    actual = plans.approx_pharma_screen(spark, data_dir).collect()
    assert row_multiset(row[:2] for row in actual) == row_multiset(
        sponsor_counts.items()
    )
    assert all(row.maybe_pharma for row in actual if row.sponsor in parents)
    non_pharma_flags = [
        row.maybe_pharma for row in actual if row.sponsor not in parents
    ]
    assert sum(non_pharma_flags) <= len(non_pharma_flags) / 100 + 5


def test_bloom_filter_has_low_false_positive_rate_at_capacity(spark, tmp_path):
    bloom = BloomFilter(Table(spark, str(tmp_path)))
    names_df = spark.range(100_000).selectExpr(
        "id < 50000 AS member", "concat('Firm ', id) AS name"
    )
    bloom.build(names_df.filter("member"), "name")
    positive_counts = dict(
        listed(
            bloom.screen(names_df, "name", "maybe")
            .filter("maybe")
            .groupBy("member")
            .count()
        )
    )
    assert positive_counts[True] == 50_000 and positive_counts[False] < 50_000 / 400
