from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, listed, settings
from trialyard.functions import dates, names, text, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def gives(spark, request):
    """Yield a helper that asserts a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected, dtype="string"):
        input_df = create_df(spark, f"value {dtype}", [(value,) for value in expected])
        assert dict(listed(input_df.select("value", column_fn("value")))) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_text_removal_and_trimming(gives):
    gives(
        lambda c: text.remove_pattern(c, '[",]'),
        {'"20,23",,': "2023", "": "", None: None},
    )
    gives(
        lambda c: text.remove_literal(c, ",,"),
        {"a,,b": "ab", "a,,,b": "a,b", ",,,,": "", None: None},
    )
    gives(lambda c: text.remove_literal(c, "."), {"a.b": "ab"})
    gives(
        lambda c: text.trim_chars(c, ',"'),
        {',"a",b",,': 'a",b', ' "a"': ' "a', '",': ""},
    )


def test_split_preserves_empty_tokens(gives):
    gives(
        lambda c: text.split_literal(c, "|"),
        {"a||b|": ["a", "", "b", ""], "": [""], None: None},
    )
    gives(
        lambda c: text.field_count(text.split_literal(c, ".*")),
        {"a.*b": 2, "ab": 1, None: None},
    )
    gives(text.distinct_items, {"b||a|b| b": ["b", "a", " b"], "": [], None: None})


@pytest.mark.parametrize(
    "position, of_one, of_two",
    [(0, "a", "a"), (1, None, "b"), (-1, "a", "b"), (-2, None, "a")],
)
def test_field_at_returns_null_when_out_of_bounds(gives, position, of_one, of_two):
    gives(
        lambda c: text.field_at(text.split_literal(c, ","), position),
        {"a": of_one, "a,b": of_two},
    )


def test_partial_dates_default_to_first_day_of_period(gives):
    valid_dates = {
        "2023": date(2023, 1, 1),
        "2023-5": date(2023, 5, 1),
        " 2024-02-29 ": date(2024, 2, 29),
        "0001": date.min,
        "9999-12-31": date.max,
    }
    gives(dates.parse_date, valid_dates)
    gives(
        dates.date_precision,
        {"2023": "year", "2023-5": "month", "2023-05-07": "day", "2023-02-30": None},
    )


def test_invalid_dates_parse_to_null(gives):
    invalid_dates = [
        "2023-02-30",
        "2023-13",
        "2023-",
        "2023\n",
        "\t2023",
        "0000",
        "+2023",
        "20230",
        "2023-01-01T00",
        "",
        None,
    ]
    gives(dates.parse_date, dict.fromkeys(invalid_dates))


def test_date_tokens_are_not_validated(gives):
    gives(dates.year_token, {"2023": "2023", " 2023-05": " 2023", "": "", None: None})
    gives(
        dates.month_token,
        {"2023": None, "2023-5": "5", "2023-02-30": "02", "2023-13": "13", "": None},
    )


def test_month_names(gives):
    gives(
        dates.month_full_name,
        {1: "January", 12: "December", 0: "Unknown", 13: "Unknown", None: "Unknown"},
        "int",
    )
    gives(
        dates.month_short_name,
        {"01": "Jan", "12": "Dec", "1": None, "13": None, None: None},
    )


def test_is_missing_detects_null_and_nan(gives):
    gives(
        values.is_missing,
        {
            None: True,
            "NaN": True,
            "\t nAn\r": True,
            "": False,
            "NULL": False,
            "Nancy": False,
        },
    )
    gives(
        lambda c: values.is_missing(F.sqrt(c), "double"),
        {-1.0: True, 1.0: False, None: True},
        "double",
    )
    gives(
        lambda c: values.is_missing(c, "boolean"), {False: False, None: True}, "boolean"
    )


def test_numeric_parsing_is_strict(gives):
    invalid_numbers = dict.fromkeys(
        [
            "1000000000",
            "-1",
            "40.0",
            " 5",
            "5\n",
            "12,000",
            "\N{BENGALI DIGIT FOUR}",
            "",
            None,
        ]
    )
    gives(
        values.parse_enrollment, {"007": 7, "999999999": 999999999, **invalid_numbers}
    )
    gives(
        lambda c: values.parse_as(c, "double"),
        {"1.5": 1.5, "-2e1": -20.0, ".5": 0.5, "NaN": None, "12d": None},
    )


def test_name_key_normalization(gives):
    decomposed = ' "Universite\N{COMBINING ACUTE ACCENT}" ,\tS.A. '
    gives(
        names.name_key,
        {decomposed: "université sa", "ΟΔΟΣ": "οδος", ".,": "", None: None},
    )
    gives(names.name_key, {None: None})
    gives(
        names.loose_key,
        {
            decomposed: "universite sa",
            "A&B (St. Mary's)": "a and b st marys",
            "β-X 病院": "β x 病院",
        },
    )
    base_names = {
        "the oak co ltd": "oak",
        "co op inc": "co op",
        "oak incline": "oak incline",
        "ltd": "ltd",
    }
    gives(names.without_legal_form, base_names)
    gives(
        names.qualifiers,
        {
            "hepatitis b": ["b"],
            "diabetes type 2": ["2"],
            "gout stage iii": ["iii"],
            "gout": [],
        },
    )
