"""Line-based readers for delimited text files that Spark's CSV reader cannot parse."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from trialyard.operators.records import split_onto_columns, split_records
from trialyard.storage.files import FileSystem, escape_glob, list_input_files
from trialyard.storage.names import to_safe_name

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def dataset_path(
    spark: SparkSession, base_dir: str, dataset: str, extension: str = ".csv"
) -> str:
    """Return the glob-escaped path of a dataset's file, directory or staged partition under ``base_dir``."""
    fs = FileSystem(spark, base_dir)
    for path in (
        f"{base_dir}/{dataset}{extension}",
        f"{base_dir}/{dataset}",
        f"{base_dir}/dataset={to_safe_name(dataset)}",
    ):
        if fs.exists(path):
            return escape_glob(path)
    raise FileNotFoundError(
        f"{base_dir} holds neither {dataset}{extension} nor a folder {dataset}"
    )


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a single ``line`` column, one row per line."""
    return spark.read.text(path).toDF("line")


def read_header(spark: SparkSession, path: str) -> str | None:
    """Return the first line of the first non-empty file in name order, or None if there is none."""
    for url in list_input_files(scan_text(spark, path)):
        row = scan_text(spark, escape_glob(unquote(url))).first()
        if row is not None:
            return row.line
    return None


def scan_ragged_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sep: str = "\t",
    on_long: str = "error",
) -> DataFrame:
    """Read lines with varying field counts into a fixed schema of string columns; see ``split_onto_columns``."""
    return split_onto_columns(scan_text(spark, path), columns, sep, on_long)


def scan_positional(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Read each line into a ``fields`` array, for files with an unknown schema."""
    return split_records(scan_text(spark, path), sep).select("fields")
