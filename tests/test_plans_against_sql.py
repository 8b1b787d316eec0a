"""Test that every plan with a reference SQL query returns the same rows as DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import LARGE_DATA_CONF, row_multiset, listed, run_sql, settings
from trialyard.plans import all_plans, exploration, overview


def get_reference_sql(plan):
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)


WITH_SQL = [plan for plan in all_plans().values() if get_reference_sql(plan)]
SCENARIOS = {
    "sample": ("small_dir", {}),
    "awkward and skewed": (
        "awkward_dir",
        {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Pacific/Apia"},
    ),
    "empty": ("empty_dir", {}),
}
ORDERED_PLANS = [
    overview.study_type_counts,
    overview.top_conditions,
    overview.top_non_pharma_sponsors,
    overview.top_sponsors,
    overview.completed_by_month,
    overview.terminated_by_month,
    exploration.company_list_preview,
    exploration.status_ranking,
    exploration.starts_by_year,
    exploration.starts_by_month_label,
    exploration.withdrawn_by_month,
]


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Return the data directory and a future for each selected plan. Plans run concurrently to use all cores."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "scenario" in item.fixturenames
    ]
    plans = [
        params["plan"]
        for params in selected_params
        if params["scenario"] == request.param
    ]

    @inheritable_thread_target(spark)
    def run_plan(plan):
        result_df = plan(spark, data_dir)
        return result_df.columns, result_df.collect()

    with settings(spark, conf), ThreadPoolExecutor(6) as pool:
        return data_dir, {plan: pool.submit(run_plan, plan) for plan in plans}


@pytest.mark.parametrize("plan", WITH_SQL)
def test_plan_matches_reference_sql(scenario, plan):
    data_dir, futures = scenario
    (columns, rows), (sql_columns, sql_rows) = futures[plan].result(), run_sql(
        data_dir, get_reference_sql(plan)
    )
    assert columns == sql_columns
    assert row_multiset(rows) == row_multiset(sql_rows)


@pytest.mark.parametrize("plan", ORDERED_PLANS)
def test_row_order_without_ansi_mode(spark, awkward_dir, plan):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert (
            listed(plan(spark, awkward_dir))
            == run_sql(awkward_dir, get_reference_sql(plan))[1]
        )
