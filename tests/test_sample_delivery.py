"""End-to-end tests that check the sample files against hand-computed results."""

import pytest

from tests.sample_delivery import EXPORT, HEADER, LONG_LINE
from tests.support import create_df, listed
from trialyard import cleaning
from trialyard.analyses import overview
from trialyard.jobs import loading, reports
from trialyard.operators import counts, joins
from trialyard.schema import TRIAL_COLUMNS


def create_lines_df(spark, *lines):
    return create_df(spark, "line string", [(line,) for line in lines])


@pytest.fixture(scope="module")
def loaded(spark, delivery, tmp_path_factory):
    return loading.load_export(
        spark, delivery, "trials", str(tmp_path_factory.mktemp("studies"))
    )


@pytest.fixture(scope="module")
def trials(loaded):
    return loaded.accepted


@pytest.fixture(scope="module")
def parents(spark, delivery):
    return loading.pharma_parents(spark, f"{delivery}/pharma.csv")


def test_load_export_cleans_rows_and_quarantines_malformed_lines(loaded):
    rows_by_id = {row.id: row for row in loaded.accepted.collect()}
    assert loaded.accepted.columns == list(TRIAL_COLUMNS)
    assert loaded.accepted.count() == 10
    assert rows_by_id["T09"][6:] == ("City Hospital", *[None] * 7)
    assert rows_by_id["T08"][7:] == ("",) * 7
    assert rows_by_id["T04"].study_title == "Four,, revised"
    assert listed(loaded.quarantined) == [(LONG_LINE, 15)]


def test_clean_records_parses_lines_into_field_arrays(spark):
    lines_df = create_lines_df(spark, *EXPORT.splitlines(), "", HEADER + ",")
    records = [row.fields for row in cleaning.clean_records(lines_df, HEADER).collect()]
    assert [len(record) for record in records] == [14] * 9 + [7]
    assert records[3][1] == "Four revised"
    assert cleaning.clean_records(lines_df, header=None).count() == 13


def test_blank_line_is_kept_unless_two_fields_are_required(spark):
    assert listed(cleaning.clean_trials(create_lines_df(spark, ""), HEADER)) == [
        ("", *[None] * 13)
    ]
    assert cleaning.clean_trials(
        create_lines_df(spark, ""), HEADER, min_fields=2
    ).isEmpty()


def test_on_long_modes_handle_extra_fields(spark):
    lines_df = create_lines_df(spark, LONG_LINE)
    assert cleaning.clean_trials(lines_df, HEADER).isEmpty()
    assert listed(cleaning.clean_trials(lines_df, HEADER, on_long="truncate")) == [
        ("T10", *"x" * 13)
    ]
    with pytest.raises(Exception, match="more than 14 fields"):
        cleaning.clean_trials(lines_df, HEADER, on_long="error").select("id").collect()
    with pytest.raises(ValueError):
        cleaning.clean_trials(lines_df, HEADER, on_long="ignore")


def test_company_csv_parsing_with_and_without_quote_handling(spark, delivery, parents):
    path = f"{delivery}/pharma.csv"
    expected_dtypes = [
        ("company", "string"),
        ("parent_company", "string"),
        ("year", "int"),
    ]
    assert loading.load_companies(spark, path).dtypes == expected_dtypes
    assert listed(parents) == [
        ("Acme Pharma",),
        ("Acme Pharma",),
        ("Beta Labs, Inc.",),
        (None,),
    ]
    positional_df = loading.pharma_parents(spark, path, quote_aware=False)
    assert listed(positional_df) == [("Acme Pharma",), (" LLC",), ("Beta Labs",), ("",)]


def test_missing_values(trials):
    assert listed(counts.missing_value_profile(trials)) == [
        (0, 0, 1, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1)
    ]


def test_joins_with_duplicate_and_null_keys(trials, parents):
    operators = (
        joins.left_outer_join,
        joins.anti_join,
        joins.semi_join,
        joins.not_in_table,
    )
    assert [
        join(trials, parents, "sponsor", "parent_company").count() for join in operators
    ] == [11, 8, 2, 0]


def test_overview_counts_and_rankings(trials, parents):
    expected_types = [
        ("INTERVENTIONAL", 5),
        ("OBSERVATIONAL", 2),
        ("", 1),
        ("EXPANDED_ACCESS", 1),
    ]
    expected_sponsors = [("North University", 4), ("City Hospital", 3)]
    assert listed(overview.study_count(trials)) == [(9,)]
    assert listed(overview.study_type_counts(trials)) == expected_types
    assert listed(overview.study_type_counts(trials, k=2)) == expected_types[:2]
    expected_conditions = [
        ("Asthma", 4),
        ("Obesity", 4),
        ("Stroke", 3),
        ("Pain", 2),
        ("", 1),
    ]
    assert listed(overview.top_conditions(trials)) == expected_conditions
    assert listed(overview.top_non_pharma_sponsors(trials, parents)) == [
        *expected_sponsors,
        ("acme pharma", 1),
    ]
    assert listed(overview.top_sponsors(trials, k=4)) == [
        *expected_sponsors,
        ("Acme Pharma", 1),
        ("Beta Labs, Inc.", 1),
    ]


def test_monthly_counts(trials):
    assert [row.n for row in overview.completed_by_month(trials).collect()] == [
        3,
        0,
        0,
        1,
    ] + [0] * 8
    assert listed(overview.completed_by_month(trials, 2022, dense=False)) == [
        (12, "December", "Dec", 1)
    ]
    terminated_df = overview.terminated_by_month(trials, dense=False)
    assert listed(terminated_df) == [
        (2, "February", "Feb", 1),
        (12, "December", "Dec", 1),
    ]


def test_registry_report_for_non_default_year(spark, delivery):
    report = reports.registry_report(spark, delivery, "trials", year=2022)
    rows = listed(report.rows)
    assert [row for row in rows if row[0] == "completed_by_month"] == [
        ("completed_by_month", 12, "December", 1)
    ]
    assert ("top_non_pharma_sponsors", 3, "acme pharma", 1) in rows
    assert report.left_out.count() == 1
