"""Read quoted CSV with one record per line and a header that may repeat anywhere.

Spark's file reader drops only each file's first line, and one repeated header is enough to make it infer
every column as a string. Header rows are therefore filtered out before the lines reach Spark's CSV parser.
"""

import csv
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.functions.text import as_column, with_pushdown_barrier
from trialyard.functions.values import parse_as
from trialyard.operators.records import drop_header_rows
from trialyard.sources.text import BYTE_ORDER_MARK, read_header, scan_text

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Candidate types in priority order, with the pattern their values must match. Spark's casts alone are too lenient.
TYPE_INFERENCE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?)?",
}

# Spark's parser fails on a line with more fields than this, even if the extra fields are not in the schema.
_PARSER_MAX_FIELDS = 20_480


def scan_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: Mapping[str, str] | None = None,
    header: str | None = None,
) -> DataFrame:
    """Read CSV files into a DataFrame, taking column names from the header.

    ``schema`` maps column names to types. If omitted, types are inferred, which takes an extra pass over the files.
    ``header`` is the header line and defaults to the first line of the first file.
    """
    header = read_header(spark, path) if header is None else header
    if header is None:
        return spark.range(0).select()
    raw_df = parse_csv(
        drop_header_rows(scan_text(spark, path), header),
        parse_column_names(header, sep),
        sep,
    )
    return apply_types(raw_df, schema)


def scan_multiline_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``scan_csv``, for files that each start with the header and may have newlines inside quoted fields.

    Records end with a line feed. These files are not splittable, so a large table should span many files.
    """
    return apply_types(
        spark.read.csv(
            path, sep=sep, header=True, escape='"', multiLine=True, lineSep="\n"
        ),
        schema,
    )


def parse_column_names(header: str, sep: str = ",") -> list[str]:
    """Parse column names from a header line, suffixing empty or duplicate names with their position."""
    names: list[str] = []
    for position, name in enumerate(
        next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)], delimiter=sep))
    ):
        is_duplicate = name.lower() in (existing.lower() for existing in names)
        names.append(f"{name}_c{position}" if is_duplicate or not name else name)
    return names


def parse_csv(lines_df: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Parse each non-blank line into a row of string columns.

    Quotes inside a quoted field are escaped by doubling, and backslashes are literal. Empty and missing fields
    become null, and extra fields are ignored.
    """
    schema = ", ".join(f"_c{position} string" for position in range(len(columns)))
    field_pattern = f'(?:"(?:[^"]++|"")*+")?[^{re.escape(sep)}]*+{re.escape(sep)}'
    truncated_line = F.regexp_extract(
        "line", f"(?s)^(?:(?:{field_pattern}){{{len(columns)}}}|.*)", 0
    )
    line = F.when(
        F.expr(f"octet_length(line) >= {_PARSER_MAX_FIELDS}"), truncated_line
    ).otherwise(F.col("line"))
    record = F.from_csv(line, schema, {"sep": sep, "escape": '"', "mode": "PERMISSIVE"})
    records_df = lines_df.filter("trim(line) != ''").select(
        with_pushdown_barrier(record).alias("record")
    )
    return records_df.select("record.*").toDF(*columns)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Map each non-empty column to the first type in ``TYPE_INFERENCE_PATTERNS`` that fits all its values, if any."""
    if not df.columns:
        return {}
    value = F.col("value")
    type_checks = (
        F.bool_and(
            F.isnotnull(
                F.when(value.rlike(rf"\A(?:{pattern})\z"), value.try_cast(dtype))
            )
        ).alias(dtype)
        for dtype, pattern in TYPE_INFERENCE_PATTERNS.items()
    )
    results = _unpivot_non_null_values(df).groupBy("pos").agg(*type_checks).collect()
    candidates = {
        df.columns[row.pos]: [dtype for dtype in TYPE_INFERENCE_PATTERNS if row[dtype]]
        for row in results
    }
    return {name: dtypes[0] for name, dtypes in candidates.items() if dtypes}


def apply_types(df: DataFrame, schema: Mapping[str, str] | None = None) -> DataFrame:
    """Cast string columns to their inferred types, or to ``schema``, in which case unparseable values become null."""
    if schema is None:
        return df.withColumns(
            {
                name: as_column(name).cast(dtype)
                for name, dtype in infer_types(df).items()
            }
        )
    return df.withColumns(
        {name: parse_as(name, schema[name]) for name in df.columns if name in schema}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's zero-based ``pos``, ``column_name``, ``inferred_type``, ``n_filled`` and ``n_distinct``."""
    column_info = [
        (pos, name, dtype.removesuffix("_ntz"))
        for pos, (name, dtype) in enumerate(df.dtypes)
    ]
    columns_df = df.sparkSession.createDataFrame(
        column_info, "pos int, column_name string, inferred_type string"
    )
    # Adding zero normalizes -0.0 to 0.0. All other values are distinct exactly when their string forms are.
    normalized_df = df.withColumns(
        {name: as_column(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
    )
    value_counts_df = (
        _unpivot_non_null_values(normalized_df).groupBy("pos", "value").count()
    )
    stats_df = value_counts_df.groupBy("pos").agg(
        F.expr("sum(count) AS n_filled"), F.expr("count(*) AS n_distinct")
    )
    return columns_df.join(stats_df, "pos", "left").fillna(0)


def _unpivot_non_null_values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null ``value``, cast to string, with its column index in ``pos``."""
    string_values = F.array(
        *(as_column(name).cast("string") for name in df.columns)
    ).cast("array<string>")
    return df.select(F.posexplode(string_values).alias("pos", "value")).filter(
        "value IS NOT NULL"
    )
