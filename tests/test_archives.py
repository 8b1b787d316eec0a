"""Test the zip archive jobs against pure Python reference implementations."""

import calendar
import io
import zipfile
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest

from tests.sample_delivery import EXPORT, HEADER, LONG_LINE
from tests.support import (
    row_multiset,
    create_df,
    listed,
    read_rows,
    run_sql,
    write_tables,
    make_zip,
)
from trialyard.jobs.reports import archive_report, registry_report
from trialyard.jobs.staging import read_staged, stage_archives, stage_exports
from trialyard.plans import deliveries
from trialyard.sources import archives, zip_tasks
from trialyard.sources.tables import read_table


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def unzip(content):
    """Return the lines of each CSV member, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, ValueError):
        return None
    return {
        name: [line.decode(errors="replace") for line in data.splitlines()]
        for name, data in members.items()
        if name.endswith(".csv")
    }


def iter_archive_members(data_dir):
    for row in read_rows(data_dir, "trial_archives"):
        for member, lines in (unzip(row["zip_bytes"]) or {}).items():
            yield row["dataset"], row["archive_name"], member, lines


@pytest.mark.parametrize(
    "plan", [deliveries.scan_zipped_text, deliveries.stage_archives]
)
def test_reads_all_lines_from_valid_archives(spark, data_dir, plan):
    expected = [
        (*source, *line)
        for *source, lines in iter_archive_members(data_dir)
        for line in enumerate(lines, 1)
    ]
    assert row_multiset(plan(spark, data_dir)) == row_multiset(expected)


def test_lists_corrupt_archives(spark, data_dir):
    rows = read_rows(data_dir, "trial_archives")
    expected = [
        (row["dataset"], row["archive_name"])
        for row in rows
        if unzip(row["zip_bytes"]) is None
    ]
    assert row_multiset(
        deliveries.damaged_archives(spark, data_dir).drop("reason")
    ) == row_multiset(expected)


def test_archive_report_matches_reference_per_dataset(spark, data_dir):
    company_lines = sorted(
        read_rows(data_dir, "pharma_lines"), key=lambda row: row["line_id"]
    )
    companies = [row["line"].split(",") for row in company_lines if "," in row["line"]]
    parents = {
        fields[1].replace('"', "") for fields in companies if fields != companies[0]
    }
    by_dataset = defaultdict(list)
    for dataset, _, _, lines in iter_archive_members(data_dir):
        records = [line.replace(",,", "").strip(',"').split("\t") for line in lines]
        for record in records:
            if record != records[0]:
                by_dataset[dataset].append(record)

    expected = []
    for dataset, records in by_dataset.items():
        expected.append(
            (dataset, "studies", 1, None, len({record[0] for record in records}))
        )
        rankings = {
            ("types", 4): [value for record in records for value in record[10:11]],
            ("conditions", 5): [
                name
                for record in records
                for cell in record[4:5]
                if cell
                for name in cell.split("|")
            ],
            ("non_pharma", 10): [
                value
                for record in records
                for value in record[6:7]
                if value not in parents
            ],
        }
        for (section, k), items in rankings.items():
            ranked = sorted(
                Counter(items).items(), key=lambda entry: (-entry[1], entry[0])
            )
            expected += [
                (dataset, section, rank, *entry)
                for rank, entry in enumerate(ranked[:k], 1)
            ]
        monthly_counts = Counter(
            (*record[3:4], *record[-1].split("-")[:2]) for record in records
        )
        for status, month in product(["COMPLETED", "TERMINATED"], range(1, 13)):
            expected.append(
                (
                    dataset,
                    status,
                    month,
                    calendar.month_abbr[month],
                    monthly_counts[status, "2023", f"{month:02}"],
                )
            )
    assert row_multiset(deliveries.archive_report(spark, data_dir)) == row_multiset(
        expected
    )


def test_status_transitions_between_datasets(spark, data_dir):
    statuses = defaultdict(lambda: defaultdict(set))
    for dataset, _, _, lines in iter_archive_members(data_dir):
        for fields in (
            line.strip(',"').split("\t") for line in lines if line != lines[0]
        ):
            if 4 <= len(fields) <= 14 and fields[0].replace('"', "") and fields[3]:
                statuses[dataset][fields[0].replace('"', "")].add(fields[3])
    transitions = Counter(
        (old, new, *transition)
        for old, new in pairwise(sorted(statuses))
        for study_id in {*statuses[old], *statuses[new]}
        for transition in product(
            statuses[old].get(study_id, [None]), statuses[new].get(study_id, [None])
        )
    )
    assert row_multiset(
        deliveries.dataset_status_shifts(spark, data_dir)
    ) == row_multiset((*transition, n) for transition, n in transitions.items())


def make_corrupt_zip(members):
    """Build a deliberately corrupt archive in which the member containing ``intact`` fails its CRC check."""
    return make_zip(members, zipfile.ZIP_STORED).replace(b"intact", b"intacT")


def test_corrupt_archive_is_rejected_entirely(spark):
    corrupt_archives = {
        "Bad CRC": make_corrupt_zip({"a.csv": "good\n", "notes.txt": "intact"}),
        "same name": make_zip({"a.csv": "x", "b.csv": "y"}).replace(b"b.csv", b"a.csv"),
        "not a zip": b"",
    }
    archives_df = create_df(
        spark,
        "trial_archives",
        [(reason, "d", content) for reason, content in corrupt_archives.items()],
    )
    rows = archives.unpack_archives(archives_df).collect()
    assert len(rows) == len(corrupt_archives)
    assert all(row.line is None and row.archive_name in row.damage for row in rows)


@pytest.mark.parametrize("chunk_size", [1, 2, 3, 7])
def test_lines_are_preserved_across_chunk_boundaries(monkeypatch, chunk_size):
    monkeypatch.setattr(zip_tasks, "CHUNK_SIZE", chunk_size)
    content = "hé\r\n\r\nlonger line\r\rx\n\n".encode() + b"\xff"
    row = {
        "dataset": "d",
        "archive_name": "a",
        "zip_bytes": make_zip({"m.csv": content}),
    }
    archive = pa.RecordBatch.from_pylist([row])
    chunks = [
        chunk
        for batch in zip_tasks.read_archives([archive], "*.csv")
        for chunk in batch.to_pylist()
    ]
    lines = [
        line
        for chunk in chunks
        for line in enumerate(chunk["text"].split("\n"), chunk["first_line_no"])
    ]
    assert lines == list(
        enumerate(
            ["hé", "", "longer line", "", "x", "", "\N{REPLACEMENT CHARACTER}"], 1
        )
    )
    assert {chunk["header"] for chunk in chunks} == {"hé"}


def test_splitting_large_archive_files_preserves_results(spark, tmp_path):
    members = {f"part {i}.csv": f"{i}\n{EXPORT}" for i in range(12)}
    (tmp_path / "big set").mkdir()
    (tmp_path / "big set" / "whole 100%.zip").write_bytes(make_zip(members))
    (tmp_path / "big set" / "late damage.zip").write_bytes(
        make_corrupt_zip({**members, "last.csv": "intact"})
    )
    (tmp_path / "big set" / "cut.zip").write_bytes(make_zip(members)[:-40])
    (tmp_path / "tiny.zip").write_bytes(make_zip({"a.csv": "x"}))
    split_rows = archives.scan_zipped_text(
        spark, str(tmp_path), split_bytes=1000
    ).collect()
    assert row_multiset(split_rows) == row_multiset(
        archives.scan_zipped_text(spark, str(tmp_path))
    )
    expected_counts = {
        "whole 100%.zip": 12 * 13,
        "late damage.zip": 1,
        "cut.zip": 1,
        "tiny.zip": 1,
    }
    assert Counter(row.archive_name for row in split_rows) == expected_counts
    single_archive_df = archives.scan_zipped_text(spark, str(tmp_path / "tiny.zip"))
    assert listed(single_archive_df) == [
        ("tiny", "tiny.zip", "a.csv", 1, "x", "x", None)
    ]


def test_splitting_large_archives_in_table_preserves_results(spark, awkward_dir):
    archives_df = read_table(spark, awkward_dir, "trial_archives")
    assert row_multiset(
        archives.unpack_archives(archives_df, split_bytes=2000)
    ) == row_multiset(archives.unpack_archives(archives_df))


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "spring").mkdir(parents=True)
    (landing_dir / "spring" / "1.zip").write_bytes(make_zip({"a.csv": "h\nx\n"}))
    (landing_dir / "spring" / "2.zip").write_bytes(b"no archive")
    (landing_dir / "spring" / "3.zip").write_bytes(b"")
    (landing_dir / "autumn.zip").write_bytes(make_zip({"autumn.csv": EXPORT}))
    return str(landing_dir)


def test_staging_is_idempotent(spark, landing, tmp_path):
    staging_dir = str(tmp_path / "staging")
    first_run = row_multiset(stage_archives(spark, landing, staging_dir).accepted)
    assert {path.name for path in Path(staging_dir).glob("*/outcome=accepted/*")} == {
        "dataset=spring",
        "dataset=autumn",
    }
    stage_archives(spark, landing, staging_dir)
    lines_df, corrupt_df = read_staged(spark, staging_dir)
    assert row_multiset(lines_df) == first_run and first_run.total() == 14
    assert row_multiset(corrupt_df) == row_multiset(
        ("spring", name, "BadZipFile: File is not a zip file")
        for name in ("2.zip", "3.zip")
    )


def test_archive_report_filters_by_dataset_and_year(spark, landing, delivery):
    report = archive_report(
        spark, landing, f"{delivery}/pharma.csv", ["autumn"], year=2022
    )
    assert listed(report.rows.filter("section = 'COMPLETED' AND n > 0")) == [
        ("autumn", "COMPLETED", 12, "Dec", 1)
    ]
    assert report.left_out.isEmpty()
    assert (
        archive_report(
            spark, landing, f"{delivery}/pharma.csv", ["spring"]
        ).left_out.count()
        == 2
    )


def test_in_memory_and_file_reads_match_for_every_bit_flip(tmp_path, monkeypatch):
    def read_chunks(**source):
        batch = pa.RecordBatch.from_pylist(
            [{"dataset": "d", "archive_name": "a", **source}]
        )
        chunks = [
            chunk
            for output_batch in zip_tasks.read_archives([batch], "*.csv")
            for chunk in output_batch.to_pylist()
        ]
        return [
            (chunk["damage"] is None, chunk["member"], chunk["text"])
            for chunk in chunks
        ]

    valid_zip = make_zip({"a.csv": "h\nx\n" * 9, "b.txt": "note"})
    zip_path = tmp_path / "a.zip"
    for offset, bit in product(range(len(valid_zip)), range(8)):
        # Deliberately corrupt the archive by flipping one bit.
        content = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ 1 << bit])
            + valid_zip[offset + 1 :]
        )
        zip_path.write_bytes(content)
        with monkeypatch.context() as patch:
            patch.setattr(zip_tasks, "HELD_BYTES", 0)
            file_chunks = read_chunks(path=f"file:{zip_path}", start=0, end=None)
        assert file_chunks == read_chunks(zip_bytes=content), (offset, bit)


def test_wrong_compression_method_is_reported_at_any_split_size(spark, tmp_path):
    content = bytearray(make_zip({f"{i}.csv": EXPORT for i in range(6)}))
    # Deliberately corrupt the central directory so that a deflated member is marked as bzip2.
    content[content.index(b"PK\x01\x02") + 10] ^= 4
    (tmp_path / "bad.zip").write_bytes(content)
    unsplit_rows, split_rows = (
        listed(archives.scan_zipped_text(spark, str(tmp_path), split_bytes=size))
        for size in (10**6, 1000)
    )
    assert unsplit_rows == split_rows and [row[-1] for row in unsplit_rows] == [
        "OSError: Invalid data stream"
    ]


def test_long_archive_and_dataset_names_round_trip(spark, tmp_path):
    names = [
        ("臨床試験" * 40 + ".zip", "登録" * 100),
        ("~" + "0" * 64, ""),
        ("plain.zip", "登録" * 100),
    ]
    data_dir = write_tables(
        tmp_path,
        {"trial_archives": [(*pair, make_zip({"a.csv": "x"})) for pair in names]},
    )
    split_df = archives.scan_zipped_text(
        spark, deliveries._prepare_landing_dir(spark, data_dir), split_bytes=50
    )
    for lines_df in (deliveries.stage_archives(spark, data_dir), split_df):
        assert row_multiset(lines_df.select("archive_name", "dataset")) == row_multiset(
            names
        )


def test_registry_report_reads_staged_exports(spark, delivery, tmp_path):
    (tmp_path / "landing" / "the autumn").mkdir(parents=True)
    # The archive that sorts last is the larger one, which Spark reads first.
    members = {
        "marked.csv": f"\ufeff{LONG_LINE}",
        "z.csv": f"{LONG_LINE}\n{HEADER}",
        "notes.txt": EXPORT * 3,
    }
    larger_zip = make_zip(members, zipfile.ZIP_STORED)
    (tmp_path / "landing" / "the autumn" / "2.zip").write_bytes(larger_zip)
    (tmp_path / "landing" / "the autumn" / "1.zip").write_bytes(
        make_zip({"z.csv": EXPORT})
    )
    staged = stage_exports(spark, str(tmp_path / "landing"), str(tmp_path / "staging"))
    report_df, rejected_df = registry_report(
        spark, staged.folder, "the autumn", companies_folder=delivery
    )
    assert row_multiset(report_df) == row_multiset(
        registry_report(spark, delivery, "trials").rows
    )
    assert row_multiset(rejected_df.select("raw_line")) == row_multiset(
        [(LONG_LINE,), (f"\ufeff{LONG_LINE}",)]
    )


def test_staged_report_matches_sql_per_dataset(spark, data_dir, tmp_path):
    exports = defaultdict(list)
    for dataset, _, _, lines in sorted(iter_archive_members(data_dir)):
        exports[dataset] += lines
    by_company_sql = deliveries.REGISTRY_REPORT_SQL.replace(
        "fields[1] AS company, fields[2] AS parent_company",
        "fields[1] AS company, fields[1] AS parent_company",
    )
    expected = []
    companies = read_rows(data_dir, "pharma_lines")
    for dataset, lines in filter(lambda export: export[1], exports.items()):
        numbered_lines = [(line_id, "file", line) for line_id, line in enumerate(lines)]
        dataset_dir = write_tables(
            tmp_path, {"trial_lines": numbered_lines, "pharma_lines": companies}
        )
        rows = run_sql(dataset_dir, deliveries.REGISTRY_REPORT_SQL)[1]
        non_company_sponsors = [
            row[1:]
            for row in run_sql(dataset_dir, by_company_sql)[1]
            if row[0] == "top_non_pharma_sponsors"
        ]
        rows += [("top_non_company_sponsors", *row) for row in non_company_sponsors]
        line_counts = Counter(
            "set_aside" if line.count("\t") > 13 else "loaded"
            for line in lines
            if line != lines[0]
        )
        line_counts["header"] = lines.count(lines[0])
        rows += [
            ("lines", position, status, line_counts[status])
            for position, status in enumerate(["header", "set_aside", "loaded"], 1)
        ]
        expected += [(dataset, *row) for row in rows]
    assert row_multiset(
        deliveries.staged_registry_report(spark, data_dir)
    ) == row_multiset(expected)
