"""Small synthetic test registry with deliberately malformed data and skewed keys (one hot value in a third of rows)."""

import random
from datetime import datetime, timedelta

from tests.support import make_zip
from trialyard.schema import TRIAL_COLUMNS

HEADER = '"' + "\t".join(name.title() for name in TRIAL_COLUMNS) + '",,,'
COMPANY_HEADER = 'Company,Parent_Company,Listed_Year,Stake,Remark"s'

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NaN",
    " nan\x0b",
    "NULL",
    "a\\",
    "x,, y",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
    "\N{PILL}",
]
NAMES = [
    "Alder Institute",
    "alder  institute ",
    "Birch Labs, Inc.",
    "Birch Labs Inc",
    "Brich Labs, Inc.",
    'The "Cedar" Co',
    "Universit\N{LATIN SMALL LETTER E WITH ACUTE} Elm",
    "Universite\N{COMBINING ACUTE ACCENT} Elm",
    *(f"Firm {number}" for number in range(40)),
    *EDGE_CASE_TEXTS,
]
CONDITIONS = [
    "Asthma",
    "Obesity",
    "Stroke",
    "Pain",
    "Gout",
    " Asthma",
    "asthma",
    "Diabetes, Type 2",
    *EDGE_CASE_TEXTS,
]
INTERVENTIONS = [
    "DRUG: A",
    "DRUG: B",
    "OTHER: Arm: C",
    "no kind",
    ": bare",
    "DRUG:tight",
    "DRUG: ",
    "",
]
DESIGNS = [
    "Masking: NONE",
    " Masking : NONE ",
    "Masking:",
    "Model: A: B",
    ":",
    "free text",
    "",
]
STATUSES = [
    "COMPLETED",
    "TERMINATED",
    "TERMINATED",
    "RECRUITING",
    "NOT_YET_RECRUITING",
    "WITHDRAWN",
    "Completed",
    "",
]
ENROLLMENTS = [
    *("40", "0", "007", "999999999"),
    *("1000000000", "-1", "40.0", "12,000", " 5", "NaN", "\N{BENGALI DIGIT FOUR}", ""),
]
EDGE_CASE_DATES = [
    *(
        "2023",
        "2023-5",
        "2023-5-7",
        " 2023-11 ",
        "2024-02-29",
        "1900-01",
        "2099-12-31",
        "1582-10-10",
        "0999-03",
    ),
    *(
        "2023-02-30",
        "2023-13",
        "2023-00",
        "2023-",
        "2023-01-01T",
        "2023-01-01 10:00",
        "+2023",
        "12023",
        "0000",
    ),
    *("07/05/2023", "2023-001", "NaN", ""),
]


def generate_tables(seed):
    rng = random.Random(seed)
    trials = [_random_study(rng) for _ in range(400)]
    pharma = [
        (
            _maybe_null(rng, _skewed_choice(rng, NAMES[8:])),
            _maybe_null(rng, _skewed_choice(rng, NAMES[2::3])),
            _maybe_null(rng, rng.randrange(3)),
            1.5,
        )
        for _ in range(60)
    ]
    return {
        "trials": trials + rng.choices(trials, k=40) + trials[:1] * 40,
        "trial_lines": _number_and_shuffle(
            rng, [HEADER] + [_random_export_line(rng, trials) for _ in range(200)]
        ),
        "trial_archives": _generate_archives(rng, trials),
        "trial_updates": _generate_updates(rng),
        "pharma": pharma + pharma[:5],
        "pharma_lines": _number_and_shuffle(
            rng, [COMPANY_HEADER] + [_random_company_line(rng) for _ in range(80)]
        ),
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _random_delimited_list(rng, values, lengths=(0, 1, 1, 2, 3, 7)):
    return "|".join(_skewed_choice(rng, values) for _ in range(rng.choice(lengths)))


def _date(rng, years):
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_DATES)
    return (
        f"{_skewed_choice(rng, years)}-{_skewed_choice(rng, range(1, 13)):02}"
        + rng.choice(["", "-01", "-15"])
    )


def _random_study(rng):
    details = (
        rng.choice(["A study of Asthma", 'The "Oak" trial', *EDGE_CASE_TEXTS]),
        rng.choice(EDGE_CASE_TEXTS),
        _skewed_choice(rng, STATUSES),
        _random_delimited_list(rng, CONDITIONS),
        _random_delimited_list(rng, INTERVENTIONS),
        _skewed_choice(rng, NAMES),
        _random_delimited_list(rng, NAMES, lengths=[0] * 20 + [1, 1, 3]),
        rng.choice(ENROLLMENTS),
        rng.choice(["INDUSTRY", "OTHER", ""]),
        rng.choice(
            ["INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS", "observational", ""]
        ),
        _random_delimited_list(rng, DESIGNS),
        _date(rng, [2021, 2019, 2022, 2023]),
        _date(rng, [2023, 2020, 2021, 2022]),
    )
    study_id = _skewed_choice(
        rng, ["S0", "", "", "s1", "S1 ", *(f"S{number}" for number in range(1, 200))]
    )
    return (study_id, *(_maybe_null(rng, value) for value in details))


def _random_export_line(rng, trials):
    if rng.random() < 0.12:
        return rng.choice([HEADER, HEADER + ",", "", ",,,", '"",', " ", "\t", '"S9",,'])
    fields = [
        value or ""
        for value in (rng.choice(trials) if rng.random() < 0.5 else _random_study(rng))
    ]
    if rng.random() < 0.1:
        fields[0], fields[-1] = fields[0].replace("S", 'S"'), fields[-1].replace(
            "-", '",-'
        )
    text = "\t".join(
        [*fields, "surplus", ""][: rng.choice([14] * 12 + [2, 7, 13, 15, 16])]
    )
    return rng.choice([f'"{text}"', f'"{text}"', text]) + "," * rng.randrange(4)


def _random_company_line(rng):
    if rng.random() < 0.1:
        return rng.choice([COMPANY_HEADER, "", "   ", ",", '""', "#note", "\t"])
    fields = [
        rng.choice(NAMES),
        rng.choice(NAMES[2::3]),
        rng.choice(["2020", "-7", "", "n/a", "2020.5", "99999999999"]),
        rng.choice(["51.5", "100", "", "half", "NaN", "12d"]),
        'said "so", twice',
        "surplus",
    ]
    quoted = [
        (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"') or rng.random() < 0.2
            else field
        )
        for field in fields
    ]
    return ",".join(quoted[: rng.choice([5, 5, 5, 5, 1, 2, 3, 6])])


def _number_and_shuffle(rng, lines):
    rows = [
        (3 * index - 5, _skewed_choice(rng, ["a.csv", "A.csv", "", "b/c"]), line)
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_updates(rng):
    revisions = []
    for update_id in rng.sample(range(1 << 40), 300):
        revised_at = datetime(2023, 12, 24, 23, 30) + timedelta(
            hours=12 * rng.randrange(30)
        )
        released_at = revised_at + timedelta(
            hours=rng.choice([0, 168, 1000]), microseconds=rng.randrange(2)
        )
        revisions.append(
            (
                update_id,
                revised_at,
                released_at,
                rng.random() < 0.15,
                *_random_study(rng),
            )
        )
    with_duplicates = revisions + rng.choices(revisions, k=30) + revisions[:1] * 30
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_archives(rng, trials):
    def make_csv(line_end="\n"):
        return line_end.join(
            [HEADER] + [_random_export_line(rng, trials) for _ in range(25)]
        ).encode()

    valid_zip = make_zip({"a.csv": make_csv(), "b.csv": make_csv()})
    return [
        (
            "one.zip",
            "2023",
            make_zip(
                {"a.csv": make_csv() + b"\n", "in/a folder/b+%.csv": make_csv("\r\n")}
            ),
        ),
        (
            "_hidden.zip",
            "2023",
            make_zip(
                {
                    "a.csv": make_csv("\r") + b"\xff\xe2\x82",
                    "notes.txt": b"x",
                    "B.CSV": b"x",
                }
            ),
        ),
        (
            "../up: [a]*+%20.zip",
            "007",
            make_zip({"a.csv": make_csv(), "empty.csv": b"", "header.csv": HEADER}),
        ),
        (
            "no extension",
            "a/b c=d",
            make_zip(
                {
                    "a.csv": b"\n\n" + make_csv(),
                    "t\tab.csv": "x\x0b\x85\N{LINE SEPARATOR}y",
                }
            ),
        ),
        ("", "", valid_zip),
        ("cut.zip", "2023", valid_zip[:-30]),
        ("headless.zip", "only damaged", valid_zip[10:]),
        ("nothing.zip", "no members", make_zip({})),
    ]
