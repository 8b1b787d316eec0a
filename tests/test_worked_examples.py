"""Small synthetic cases with hand-computed results, covering ties, null vs. empty string, and duplicate rows."""

from datetime import date, datetime

from tests.support import row_multiset, create_df
from trialyard.analyses import companies, deliveries, outcomes, revisions, timelines


def table(spark, name, columns, rows):
    return create_df(spark, name, [dict(zip(columns.split(), row)) for row in rows])


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def create_updates_df(spark, columns, rows):
    """Build a trial_updates DataFrame from (update_id, day in January, id, removed, *extra values) tuples."""
    dated_rows = [
        (update_id, day(day_of_month), *rest) for update_id, day_of_month, *rest in rows
    ]
    return table(
        spark, "trial_updates", f"update_id revised_at id removed {columns}", dated_rows
    )


def test_export_diff(spark):
    old = [
        ("same", "A", "x"),
        ("same", "A", "x"),
        ("blanked", "A", None),
        ("gone", "A", "x"),
        ("", "A", "x"),
    ]
    old += [("swapped", "A", "x"), ("swapped", "B", "y"), ("both", "A", "x")]
    new = [
        ("same", "A", "x"),
        ("blanked", "A", ""),
        ("new", "A", "x"),
        ("both", "B", "y"),
    ]
    new += [("swapped", "A", "y"), ("swapped", "B", "x")]
    result = deliveries.export_diff(
        *(table(spark, "trials", "id status sponsor", rows) for rows in (old, new))
    )
    assert row_multiset(result) == row_multiset(
        [
            ("same", "unchanged", 2, 1, None),
            ("blanked", "changed", 1, 1, "sponsor"),
            ("both", "changed", 1, 1, "status,sponsor"),
            ("swapped", "changed", 2, 2, ""),
            ("gone", "absent", 1, 0, None),
            ("new", "added", 0, 1, None),
        ]
    )


def test_status_history(spark):
    rows = [
        (1, 1, "s", False, "A"),
        (1, 1, "s", False, "A"),
        (9, 2, "s", False, "A"),
        (4, 3, "s", False, None),
    ]
    rows += [
        (3, 3, "s", False, ""),
        (5, 4, "s", True, "A"),
        (6, 5, "s", True, "B"),
        (7, 6, "s", False, "A"),
    ]
    assert row_multiset(
        revisions.build_status_history(create_updates_df(spark, "status", rows))
    ) == row_multiset(
        [
            ("s", 1, "A", False, day(1), day(3), 2),
            ("s", 2, "", False, day(3), day(3), 1),
            ("s", 3, None, False, day(3), day(4), 1),
            ("s", 4, None, True, day(4), day(6), 2),
            ("s", 5, "A", False, day(6), None, 1),
        ]
    )


def test_reverted_edits(spark):
    rows = [
        (1, 1, "s", False, "A", None),
        (2, 2, "s", False, "B", ""),
        (2, 2, "s", False, "B", ""),
    ]
    rows += [
        (3, 3, "s", True, None, None),
        (4, 4, "s", False, "C", None),
        (5, 4, "s", False, "B", "x"),
    ]
    assert row_multiset(
        revisions.find_reverted_edits(create_updates_df(spark, "status sponsor", rows))
    ) == row_multiset(
        [
            (2, "s", day(2), day(4), "sponsor", "", None),
            (4, "s", day(4), day(4), "status", "C", "B"),
        ]
    )


def test_completion_slippage(spark):
    rows = [
        (1, 1, "a", False, "old", "2024-01"),
        (2, 2, "a", False, "P", "2024-04-30"),
        (3, 3, "a", False, "Q", ""),
    ]
    rows += [
        (5, 1, "b", False, "P", "2025"),
        (4, 1, "b", False, "P", "2024-12"),
        (4, 1, "b", False, "P", "2024-12"),
    ]
    rows += [
        (6, 1, "c", False, None, "2025"),
        (7, 2, "c", False, None, "2024"),
        (8, 1, "d", False, "", "2025"),
    ]
    assert row_multiset(
        revisions.completion_slippage(
            create_updates_df(spark, "sponsor completion_date", rows)
        )
    ) == row_multiset([("P", 2, 2, 0, 2.0), (None, 1, 0, 1, None), ("", 1, 0, 0, None)])


def test_closures_as_reported(spark):
    trials = table(
        spark,
        "trials",
        "id status completion_date",
        [("a", "COMPLETED", "2023-05")] * 2,
    )
    # Revision 2 arrives after revision 1 but has an earlier event time, so it is a no-op. Revision 3 deletes the study.
    rows = [(1, day(9), datetime(2024, 1, 31, 23), False, "TERMINATED")]
    rows += [(2, day(1), datetime(2024, 2, 1), False, "COMPLETED")]
    rows += [(3, day(20), datetime(2024, 4, 2), True, "TERMINATED")]
    columns = "update_id revised_at released_at removed status id completion_date"
    updates = table(
        spark, "trial_updates", columns, [(*row, "a", "2023-5-9") for row in rows]
    )
    result = revisions.closures_as_reported(trials, updates)
    assert result.count() == 48
    assert row_multiset(result.filter("month = 5")) == row_multiset(
        [
            (date(2024, 1, 31), 5, 0, 1, -2, 1),
            (date(2024, 2, 29), 5, 0, 1, 0, 0),
            (date(2024, 3, 31), 5, 0, 1, 0, 0),
            (date(2024, 4, 30), 5, 0, 0, 0, -1),
        ]
    )


def test_competing_studies(spark):
    rows = [
        ("a", "P", "Flu|Flu|", "2020", "2021"),
        ("a", "P", "Flu", "2020-1-1", "2021"),
    ]
    rows += [("b", "Q", "Flu", "2021", "2022"), ("c", "P", "Flu|Gout", "2021", "2021")]
    rows += [("d", "", "Flu", "2020", "2022"), ("e", "R", "Flu", "2022", "2020")]
    trials = table(
        spark, "trials", "id sponsor conditions start_date completion_date", rows
    )
    result = timelines.competing_studies(trials).select(
        "id", "condition", "n_competing"
    )
    assert row_multiset(result) == row_multiset(
        [("a", "Flu", 0), ("b", "Flu", 2), ("c", "Flu", 1), ("c", "Gout", 0)]
    )


OWNERSHIP = [
    ("unit", "P", 2020),
    ("unit", "P", 2020),
    ("unit", "Q", 2020),
    ("sub", "unit", None),
    ("P", "P", 2021),
]
SPONSORED = [
    ("1", "P"),
    ("1", "unit"),
    ("1", "unit"),
    ("2", "unit"),
    ("3", "sub"),
    ("4", ""),
    ("5", None),
]


def test_parent_portfolios(spark):
    pharma = create_df(spark, "pharma", [*OWNERSHIP, (None, ""), ("orphan", None)])
    result = companies.parent_portfolios(
        table(spark, "trials", "id sponsor", SPONSORED), pharma
    )
    assert row_multiset(result) == row_multiset(
        [("P", 1, 1, 3, 2), ("Q", 1, 0, 3, 2), ("unit", 1, 3, 1, 3), ("", 0, 1, 0, 1)]
    )


def test_ultimate_parent_totals(spark):
    pharma = create_df(spark, "pharma", [*OWNERSHIP, ("x", "y"), ("y", "x")])
    result = companies.ultimate_parent_totals(
        table(spark, "trials", "id sponsor", SPONSORED), pharma
    )
    assert row_multiset(result) == row_multiset([("P", 2, 2, 1, 4), ("Q", 0, 0, 0, 0)])


def test_owner_at_start(spark):
    pharma = create_df(
        spark, "pharma", [*OWNERSHIP, ("unit", "", 2022), ("unit", "undated", None)]
    )
    rows = [
        ("unit", "2019"),
        ("unit", "2021"),
        ("unit", "2021"),
        ("unit", "2022"),
        ("sub", "2021"),
        ("P", "2021"),
    ]
    result = companies.owner_at_start(
        table(spark, "trials", "sponsor start_date", rows), pharma
    )
    assert row_multiset(result.drop("id")) == row_multiset(
        [
            ("unit", 2019, None, "", None),
            *[("unit", 2021, "P", "", True)] * 2,
            ("unit", 2022, "", "", False),
            ("sub", 2021, None, "unit", None),
            ("P", 2021, None, None, None),
        ]
    )


def test_registry_cube(spark):
    rows = [("a", None, "P"), ("a", None, "P"), ("a", "", None), ("b", "", "")]
    result = outcomes.registry_cube(table(spark, "trials", "id status sponsor", rows))
    by_status = [(None, None, None, 2, 1, 1), ("", None, None, 2, 2, 1)]
    expected = [(grouping_id, *row) for grouping_id in range(4) for row in by_status]
    assert row_multiset(result) == row_multiset(
        expected
        + [(grouping_id, None, None, None, 4, 2, 2) for grouping_id in range(4, 8)]
    )


def test_duration_stats(spark):
    rows = [
        ("", "P", "2020-1-2"),
        ("", "P", "2020-1-2"),
        ("", "P", "2020-1-5"),
        ("", "P", "2020-1-11"),
    ]
    rows += [(None, None, "2020"), ("", "P", "2019"), ("", "P", "2020-02-30")]
    columns = "study_type sponsor completion_date start_date status"
    trials = table(
        spark, "trials", columns, [(*row, "2020", "COMPLETED") for row in rows]
    )
    result = outcomes.duration_stats(trials, create_df(spark, "pharma", OWNERSHIP))
    assert row_multiset(result) == row_multiset(
        [("", True, 4, 4.0, 1, 10), (None, False, 1, 0.0, 0, 0)]
    )
