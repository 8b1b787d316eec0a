import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_registry import COMPANY_HEADER
from tests.support import row_multiset, create_df, listed, read_rows
from trialyard.cleaning import clean_trials
from trialyard.jobs.loading import load_companies, pharma_parents
from trialyard.operators.counts import missing_value_profile
from trialyard.operators.records import first_line
from trialyard.plans import deliveries
from trialyard.sources import text
from trialyard.sources.csv import (
    profile_columns,
    parse_csv,
    scan_csv,
    scan_multiline_csv,
)
from trialyard.sources.restore import restore_lines

# Each example runs a Spark job, so use a few examples with many rows each.
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def texts(excluded_chars):
    return st.text(
        st.sampled_from([char for char in ' ,"\\|#aé\t' if char not in excluded_chars]),
        max_size=6,
    ) | st.text(
        st.characters(codec="utf-8", exclude_characters=f"\r\n\0{excluded_chars}"),
        max_size=4,
    )


@few_examples
@given(
    rows=st.lists(
        st.tuples(texts('\t,"'), *[texts("\t")] * 12, texts('\t,"')),
        min_size=10,
        max_size=20,
    ),
    commas=st.integers(0, 9),
)
def test_clean_trials_round_trips_export_format(spark, rows, commas):
    lines = create_df(
        spark,
        "line string",
        [('"' + "\t".join(row) + '"' + "," * commas,) for row in rows],
    )
    assert listed(clean_trials(lines, header=None)) == rows


@few_examples
@given(
    rows=st.lists(st.tuples(*[texts("")] * 3), min_size=50, max_size=80),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parse_csv_round_trips_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    lines = create_df(
        spark, "line string", [(line,) for line in buffer.getvalue().split("\n")]
    )
    assert listed(parse_csv(lines, ["a", "b", "c"])) == [
        tuple(value or None for value in row) for row in rows
    ]


def test_malformed_quoting_yields_one_row_per_line(spark):
    # Synthetic, deliberately malformed input.
    malformed = ['"never closed,b', 'a,"b"c",d', '"', '"""', "," * 30_000]
    assert len(
        listed(
            parse_csv(
                create_df(spark, "line string", [(line,) for line in malformed]),
                ["a", "b"],
            )
        )
    ) == len(malformed)


def test_infers_schema_despite_repeated_headers(spark, tmp_path):
    header = "a.b;big;ratio;word;;WORD"
    (tmp_path / "list.csv").write_text(
        f"{header}\n1;1;1;1;;x\n\n{header}\n;9999999999;0.5;NAN\n"
    )
    inferred_df = scan_csv(spark, str(tmp_path), sep=";")
    assert inferred_df.columns == ["a.b", "big", "ratio", "word", "_c4", "WORD_c5"]
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert listed(inferred_df) == [
        (1, 1, 1.0, "1", None, "x"),
        (None, 9999999999, 0.5, "NAN", None, None),
    ]
    assert listed(missing_value_profile(inferred_df)) == [(1, 0, 0, 1, 2, 1)]
    explicit_schema_df = scan_csv(spark, str(tmp_path), sep=";", schema={"word": "int"})
    assert listed(explicit_schema_df.select("big", "word")) == [
        ("1", 1),
        ("9999999999", None),
    ]


def test_edge_case_company_list_matches_stdlib_csv_reader(spark, awkward_dir):
    lines = [row["line"] for row in read_rows(awkward_dir, "pharma_lines")]
    records = csv.reader(
        line for line in lines if line != COMPANY_HEADER and line.strip(" ")
    )
    companies = deliveries.scan_csv(spark, awkward_dir)
    assert companies.columns == COMPANY_HEADER.split(",")
    assert row_multiset(companies) == row_multiset(
        [value or None for value in [*record, *[""] * 5][:5]] for record in records
    )


def test_load_companies_maps_columns_by_header(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        'Stake,No"te,Parent_Company\n51.5,x,"The ""D"" Co"\n'
    )
    companies = load_companies(spark, str(tmp_path))
    assert companies.first().asDict() == {"stake": 51.5, "parent_company": 'The "D" Co'}


def test_ragged_and_positional_scans(spark, tmp_path):
    (tmp_path / "data.txt").write_text('a\n"b;c";\n\n')
    path = str(tmp_path)
    truncated_df = text.scan_ragged_delimited(
        spark, path, ["x", "y"], ";", on_long="truncate"
    )
    assert listed(truncated_df) == [(1, "a", None), (3, '"b', 'c"'), (1, "", None)]
    assert listed(text.scan_positional(spark, path, ";")) == [
        (["a"],),
        (['"b', 'c"', ""],),
        ([""],),
    ]
    with pytest.raises(Exception, match="more than 2 fields"):
        text.scan_ragged_delimited(spark, path, ["x", "y"], ";").count()


def test_reads_header_from_first_non_empty_file_by_name(spark, tmp_path):
    folder = tmp_path / "export [1] 100%"
    folder.mkdir()
    for name, content in {
        "0.csv": "",
        "1 a+b.csv": "first\n",
        "2.csv": "larger\n" * 1000,
    }.items():
        (folder / name).write_text(content)
    assert (
        text.read_header(spark, text.dataset_path(spark, str(tmp_path), folder.name))
        == "first"
    )
    with pytest.raises(FileNotFoundError):
        text.dataset_path(spark, str(tmp_path), "another")


def test_first_line_orders_by_line_id(spark):
    lines = create_df(
        spark, "line_id bigint, line string", [(9, "c,d"), (-1, "title"), (4, "a,b")]
    )
    assert [first_line(lines, substring) for substring in ("", ",", ";")] == [
        "title",
        "a,b",
        None,
    ]


def test_restored_lines_read_back_unchanged(spark, tmp_path):
    rows = [
        (text.BYTE_ORDER_MARK + "a",),
        ("",),
        (" \x0b\x85",),
        (text.BYTE_ORDER_MARK,),
        ("",),
    ] * 5
    restore_lines(
        create_df(spark, "line string", rows).repartition(3, "line"),
        str(tmp_path / "lines"),
    )
    assert row_multiset(text.scan_text(spark, str(tmp_path / "lines"))) == row_multiset(
        rows
    )


def test_infers_first_type_compatible_with_all_values(spark, tmp_path):
    # Each case holds two column values, the expected type, and the distinct count after casting.
    cases = [
        ("+7", "007", "int", 1),
        ("1", "2147483648", "bigint", 2),
        ("NaN", "9" * 20, "double", 2),
        ("-0.0", "0e3", "double", 1),
        ("TRUE", "true", "boolean", 1),
        ("2024-02-29", "", "date", 1),
        ("2024-02-29", "2024-02-29T00:00:00.000", "timestamp", 1),
        ("2023-02-29", "2023-02-28", "string", 2),
        ("1", " 1", "string", 2),
        ("yes", "no", "string", 2),
        ('"1\n"', '"1\r\n"', "string", 2),
        ("", '""', "string", 0),
    ]
    rows = [[f"c{pos}" for pos in range(len(cases))], *list(zip(*cases))[:2]]
    (tmp_path / "typed.csv").write_bytes(
        "".join(",".join(row) + "\n" for row in rows).encode()
    )
    profile = profile_columns(scan_multiline_csv(spark, str(tmp_path))).orderBy("pos")
    assert listed(profile.select("inferred_type", "n_distinct")) == [
        case[2:] for case in cases
    ]


def test_selects_parent_column_by_name_or_position(spark, tmp_path):
    (tmp_path / "list.csv").write_text("Owner,Company\nBig,Small\n")
    results = [
        listed(pharma_parents(spark, str(tmp_path), column))
        for column in ("Owner", "company", 1)
    ]
    assert results == [[("Big",)], [("Small",)], [("Small",)]]
    with pytest.raises(ValueError, match="no column 'Parent_Company'"):
        pharma_parents(spark, str(tmp_path))
