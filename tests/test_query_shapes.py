"""Test physical plan properties that cannot be verified from query results."""

import re

import pytest

from tests.support import settings
from trialyard.plans import conditions, deliveries, overview, sponsors, trends, upkeep


@pytest.fixture
def explain(spark, small_dir, capsys):
    def get_physical_plan(plan):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan(spark, small_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_monthly_counts_use_predicate_pushdown_and_column_pruning(explain):
    physical_plan = explain(overview.completed_by_month)
    assert (
        "EqualTo(status,COMPLETED)" in physical_plan
        and "StringContains(completion_date,2023)" in physical_plan
    )
    assert "ReadSchema: struct<status:string,completion_date:string>" in physical_plan


def test_sponsors_are_aggregated_before_anti_join(explain, as_if_large):
    plan_pattern = r"TakeOrderedAndProject.*LeftAnti.*count\(1\).*partial_count.*struct<sponsor:string>"
    assert re.search(plan_pattern, explain(overview.top_non_pharma_sponsors), re.DOTALL)


@pytest.mark.parametrize(
    "plan", [deliveries.clean_records, deliveries.scan_ragged_delimited]
)
def test_lines_are_split_once_and_not_shuffled(explain, plan):
    physical_plan = explain(plan)
    assert physical_plan.count("split(") == 1 and "Exchange" not in physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        deliveries.preview_files,
        conditions.leading_sponsors_by_condition,
        conditions.top_conditions_by_year,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(explain, plan):
    assert re.search(r"WindowGroupLimit .* Partial", explain(plan))


@pytest.mark.parametrize(
    "plan",
    [
        overview.top_non_pharma_sponsors,
        overview.studies_with_companies,
        overview.non_pharma_studies,
        overview.strict_exclusions,
        sponsors.pharma_backed_sponsors,
        sponsors.pharma_share_by_year,
        trends.competing_studies,
        trends.running_studies_by_month,
        trends.registry_cube,
        upkeep.one_row_per_study,
    ],
)
def test_no_forced_broadcast_nested_loop_or_python_udf(explain, as_if_large, plan):
    assert not re.search("Broadcast|Cartesian|Python|InArrow|InPandas", explain(plan))


@pytest.mark.parametrize(
    "plan", [deliveries.registry_report, deliveries.archive_report]
)
def test_report_sections_reuse_one_materialized_aggregate(explain, plan):
    scans = [line for line in explain(plan).splitlines() if "FileScan" in line]
    assert (
        sum("/tally-" not in scan for scan in scans) == 1
    ), "only the company list is still to be read"


def test_lists_are_exploded_once(explain):
    physical_plan = explain(conditions.condition_interventions)
    assert (
        physical_plan.count("FileScan") == 2 and "Join" not in physical_plan
    ), "one scan for the rows with long lists, one for the rest"
    assert "explode" not in explain(sponsors.pharma_backed_sponsors)
