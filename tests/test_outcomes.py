from datetime import date

from tests.support import row_multiset, create_df
from trialyard.analyses.outcomes import closure_curves


def test_open_studies_are_right_censored(spark):
    studies = [
        ("COMPLETED", "2020-01", "2020-02"),
        ("RECRUITING", "2020-11", "2030"),
        ("TERMINATED", "2020-01", "2020-04"),
        ("RECRUITING", "2020-01", None),
        ("WITHDRAWN", "2020-01", "2020-01"),
        ("COMPLETED", "2020-01", "2099"),
        ("NOT_YET_RECRUITING", "2022", "2023"),
    ]
    rows = [
        {
            "id": "x",
            "study_type": "T",
            "status": status,
            "start_date": start,
            "completion_date": end,
        }
        for status, start, end in studies
    ]
    expected = [
        ("T", 1, 4, 1, 0, 0.75, 0.25, 0.0),
        ("T", 2, 3, 0, 0, 0.75, 0.25, 0.0),
        ("T", 3, 2, 0, 1, 0.375, 0.25, 0.375),
        ("T", 12, 1, 0, 0, 0.375, 0.25, 0.375),
    ]
    assert row_multiset(
        closure_curves(create_df(spark, "trials", rows), as_of=date(2021, 1, 31))
    ) == row_multiset(expected)
