"""Test edit-distance joins and entity resolution. All names and misspellings are synthetic."""

import random
from collections import Counter

import pytest

from tests.support import row_multiset, create_df, listed, read_rows, stages_run
from trialyard.analyses import resolution
from trialyard.operators.similarity import similar_texts
from trialyard.plans import spellings as plans


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def apply_random_edits(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "\N{PILL}", "\n"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    "max_distance, bucket_pairs", [(2, 10**6), (2, 30), (1, 1), (3, 500)]
)
def test_finds_all_pairs_within_max_distance(spark, max_distance, bucket_pairs):
    rng = random.Random(max_distance)
    base_texts = [
        "",
        "ab",
        "aaaaaa",
        "abababab",
        "University of Oak",
        "University of Elm",
    ]
    left, right = (
        {apply_random_edits(rng, rng.choice(base_texts)) for _ in range(200)}
        for _ in range(2)
    )
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if 0 < (distance := edit_distance(a, b)) <= max_distance
    ]
    input_dfs = (
        create_df(spark, "name string", [(text,) for text in texts])
        for texts in (left, right)
    )
    assert row_multiset(
        similar_texts(*input_dfs, max_distance, bucket_pairs)
    ) == row_multiset(expected)


@pytest.mark.parametrize("bucket_pairs", [10**6, 30])
def test_self_join_returns_pairs_in_both_directions(spark, bucket_pairs):
    rng = random.Random(4)
    texts = {
        apply_random_edits(rng, rng.choice(["", "ab", "abababab", "University of Oak"]))
        for _ in range(200)
    }
    expected = [
        (a, b, distance)
        for a in texts
        for b in texts
        if 0 < (distance := edit_distance(a, b)) <= 2
    ]
    names_df = create_df(spark, "name string", [(text,) for text in texts])
    assert row_multiset(
        similar_texts(names_df, names_df, 2, bucket_pairs)
    ) == row_multiset(expected)


def test_self_only_candidates_are_not_materialized(spark):
    rng = random.Random(6)
    names_df = create_df(
        spark,
        "name string",
        [("".join(rng.choices("abcdefgh", k=36)),) for _ in range(500)],
    )
    with stages_run(spark) as stages:
        assert similar_texts(names_df, names_df, 2).isEmpty()
    assert 0 < sum(stage.outputRecords() for stage in stages) <= 2 * 500


def test_long_texts_are_compared_without_truncation(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=5000))
    left = create_df(spark, "name string", [("X" + text[:-1],), (text[:-3] + "XYZ",)])
    assert listed(
        similar_texts(left, create_df(spark, "name string", [(text,)]), 2)
    ) == [("X" + text[:-1], text, 2)]


def test_organisations_are_resolved_before_ranking(spark, as_if_large):
    sponsor_counts = {
        "Birchwood Labs, Inc.": 9,
        "BIRCHWOOD LABS": 2,
        "Brichwood Labs, Inc.": 1,
        "Birchwood Labs, Icn.": 1,
        "Université de Marlowe": 4,
        "universite  de marlowe ": 2,
        "Uniersité de Marlowe": 1,
        "Université de Barlowa": 5,
        "NIH": 3,
        "NIA": 1,
        "???": 1,
        "": 2,
        None: 2,
    }
    rows = [
        {"id": "x", "sponsor": name}
        for name, n in sponsor_counts.items()
        for _ in range(n)
    ]
    similar_name_rows = [
        {"id": "z", "collaborators": "Halton Clinic|Walton Clinic"}
    ] * 10
    trials = create_df(
        spark,
        "trials",
        [
            *rows,
            {"id": "y", "collaborators": "Helper Trust||N.I.H."},
            *similar_name_rows,
        ],
    )
    pharma = create_df(
        spark, "pharma", [("Twig GmbH", "The Birchwod Labs Company"), (None, None)]
    )
    resolved = {
        row.name: row
        for row in resolution.resolve_organisations(trials, pharma).collect()
    }

    birchwood = ("Birchwood Labs, Inc.", 13, True, None)
    marlowe = ("Université de Marlowe", 7, False, 1)
    assert {name: (row.organisation, *row[4:]) for name, row in resolved.items()} == {
        **dict.fromkeys(
            [*list(sponsor_counts)[:4], "The Birchwod Labs Company"], birchwood
        ),
        **dict.fromkeys(list(sponsor_counts)[4:7], marlowe),
        "Université de Barlowa": ("Université de Barlowa", 5, False, 2),
        **dict.fromkeys(["NIH", "N.I.H."], ("NIH", 3, False, 3)),
        "???": ("???", 1, False, 4),
        "NIA": ("NIA", 1, False, 5),
        **{
            name: (name, 0, False, None)
            for name in ("Helper Trust", "Twig GmbH", "Halton Clinic", "Walton Clinic")
        },
    }
    assert [resolved[name].matched_by for name in list(sponsor_counts)[:3]] == [
        "main",
        "format",
        "spelling",
    ]


def test_conditions_are_merged_by_spelling_and_context(spark):
    # Raw name -> (row count, name used in study titles, intervention, expected canonical name).
    cases = {
        "Hypertension": (20, "Hypertension", "A", "Hypertension"),
        " HYPERTENSION": (2, "", None, "Hypertension"),
        "yHpertension": (1, "Hypertension", "B", "Hypertension"),
        "Hypotension": (4, "Hypotension", "C", "Hypotension"),
        "Leukemia": (9, "Leukemia", "D", "Leukemia"),
        "Leukaemia": (8, "Leukaemia", "D", "Leukemia"),
        "Dysphagia": (9, "Dysphagia", "E", "Dysphagia"),
        "Dysphasia": (2, "Dysphasia", "F", "Dysphasia"),
        "Diabetes, Type 2": (9, "", "G", "Diabetes, Type 2"),
        "Diabetes (type 2)": (1, "", "G", "Diabetes, Type 2"),
        "Diabetes, Type 1": (1, "", "G", "Diabetes, Type 1"),
    }
    rows = [
        {
            "id": "x",
            "conditions": f"{name}|",
            "study_title": f"A study of {title}",
            "interventions": intervention,
        }
        for name, (n, title, intervention, _) in cases.items()
        for _ in range(n)
    ]
    merged = resolution.condition_synonyms(
        create_df(spark, "trials", [*rows, {"id": "y"}])
    ).collect()
    expected = {
        name: (n, canonical_name) for name, (n, _, _, canonical_name) in cases.items()
    }
    assert {row.condition: (row.n, row.main_name) for row in merged} == expected
    top_conditions = {
        (row.place, row.main_name, row.merged_n) for row in merged if row.place <= 3
    }
    assert top_conditions == {
        (1, "Hypertension", 23),
        (2, "Leukemia", 17),
        (3, "Diabetes, Type 2", 10),
    }


def test_injected_typos_resolve_to_original_sponsors(spark, small_dir):
    rows = read_rows(small_dir, "trials")
    sponsor_counts = Counter(row["sponsor"] for row in rows if row["sponsor"])
    rng = random.Random(4)
    typo_to_sponsor = {}
    for name in sorted(name for name, n in sponsor_counts.items() if n >= 4):
        pos = rng.choice([i for i, char in enumerate(name) if char.isalpha()])
        typo_to_sponsor[name[:pos] + "q" + name[pos + 1 :]] = name
    trials = create_df(
        spark,
        "trials",
        rows + [{"id": "x", "sponsor": typo} for typo in typo_to_sponsor],
    )
    resolved_df = resolution.resolve_organisations(
        trials, create_df(spark, "pharma", [])
    )
    resolved = dict(listed(resolved_df.select("name", "organisation")))
    assert len(typo_to_sponsor) > 30
    assert {typo: resolved[typo] for typo in typo_to_sponsor} == typo_to_sponsor


@pytest.mark.parametrize(
    "plan", [plans.resolve_organisations, plans.condition_synonyms]
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).isEmpty()


def resolve_names(spark, trial_rows, pharma_rows=()):
    resolved_df = resolution.resolve_organisations(
        create_df(spark, "trials", trial_rows), create_df(spark, "pharma", pharma_rows)
    )
    return dict(listed(resolved_df.select("name", "organisation")))


def test_merges_typos_but_not_distinct_organisations_with_similar_names(spark):
    counts_by_org_type = {
        "Clinic": (2, 2, 2),
        "Hospital": (9, 9, 9),
        "Institute": (10, 10, 10),
        "Foundation": (2, 9, 10),
    }
    towns = ("Halton", "Walton", "Dalton")
    distinct_org_counts = {
        f"{town} {org_type}": n
        for org_type, counts in counts_by_org_type.items()
        for town, n in zip(towns, counts)
    }
    distinct_org_counts |= {
        "NIH": 300,
        "NIA": 4,
        "Zentra": 200,
        "Corvid Trust": 1,
        "Corvin Trust": 1,
    }
    rows = [
        {"sponsor": name, "conditions": "Flu"}
        for name, n in (distinct_org_counts | {"Zentar": 1}).items()
        for _ in range(n)
    ]
    rows += [
        {"sponsor": name, "conditions": "Gout|Mumps"}
        for name in ("Marlowe College", "Marlwoe College")
    ]
    expected_merges = {
        "Zentar": "Zentra",
        "Marlwoe College": "Marlowe College",
        "Marlowe College": "Marlowe College",
    }
    assert (
        resolve_names(spark, rows, [(None, "Zentra")])
        == {name: name for name in distinct_org_counts} | expected_merges
    )


def test_merging_conditions_requires_distinctive_evidence(spark):
    # Raw name -> (row count, name used in study titles, interventions, expected canonical name).
    cases = {
        "Asthma": (30, "Asthma", "A", "Asthma"),
        "Astma": (1, "Asthma", "A", "Asthma"),
        "Diabetes": (30, "Diabetes", "B", "Diabetes"),
        "Diabtes": (1, "Diabetes", "B", "Diabetes"),
        "Breast Cancer": (30, "Breast Cancer", "C|D", "Breast Cancer"),
        "Cancer, Breast": (20, "Cancer, Breast", "C|D", "Breast Cancer"),
        "Hypertension": (200, "Hypertension", "E|Exercise|Diet", "Hypertension"),
        "Hypotension": (150, "Hypotension", "F|Exercise|Diet", "Hypotension"),
        "Obesity": (400, "Obesity", "Exercise|Diet", "Obesity"),
        "Stroke after Fall": (9, "", "G", "Stroke after Fall"),
        "Fall after Stroke": (5, "", "H", "Fall after Stroke"),
        "ALS": (40, "ALS", "I", "ALS"),
        "AMS": (3, "", "J", "AMS"),
    }
    rows = [
        {
            "conditions": name,
            "study_title": f"A study of {title}",
            "interventions": f"{interventions}|DRUG: Placebo",
        }
        for name, (n, title, interventions, _) in cases.items()
        for _ in range(n)
    ]
    merged_df = resolution.condition_synonyms(create_df(spark, "trials", rows)).select(
        "condition", "main_name"
    )
    assert dict(listed(merged_df)) == {name: entry[-1] for name, entry in cases.items()}
