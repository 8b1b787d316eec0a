"""Read lines from the text files inside zip archives.

A landing directory stores each dataset as ``<dataset>.zip`` or as archives in a ``<dataset>`` subdirectory.
Unpacked rows have the columns ``dataset``, ``archive_name``, ``member``, ``line_no``, ``line``, ``header`` (the
member's first line) and ``damage``. A corrupt archive produces one row with the error in ``damage`` and no lines.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trialyard.operators.sizing import estimated_bytes, shuffle_partitions
from trialyard.sources import zip_tasks
from trialyard.sources.text import dataset_path
from trialyard.storage.files import (
    FileSystem,
    escape_glob,
    get_input_files_df,
    list_input_files,
)

CSV_MEMBERS = "*.csv"

# Archives above this size are processed by multiple tasks and, when read from files, never fully loaded into memory.
SPLIT_BYTES = 32 << 20

_ARCHIVE_KEY_COLUMNS = ["dataset", "archive_name"]


def unpack_archives(
    archives_df: DataFrame,
    members: str | None = CSV_MEMBERS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Unpack rows of ``dataset``, ``archive_name`` and ``zip_bytes``. If ``members`` is None, only check integrity."""
    archives_df = archives_df.select(*_ARCHIVE_KEY_COLUMNS, "zip_bytes")
    if members is None or estimated_bytes(archives_df) <= split_bytes:
        return _explode_lines(_read(archives_df, members))
    is_large = F.octet_length("zip_bytes") > split_bytes
    return _explode_lines(
        _read(archives_df.where(~is_large), members).union(
            _repartition_chunks(_read(archives_df.where(is_large), members))
        )
    )


def scan_zipped_text(
    spark: SparkSession,
    landing_path: str,
    datasets: Sequence[str] | None = None,
    members: str = CSV_MEMBERS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Unpack the given datasets (all by default) from a landing directory. Also accepts a single zip file."""
    paths = [
        dataset_path(spark, landing_path, name, ".zip")
        for name in dict.fromkeys(datasets or ())
    ]
    binary_df = spark.read.load(
        paths or escape_glob(landing_path), "binaryFile", recursiveFileLookup=True
    )
    root = re.sub(
        r"/([^/]*\.zip)?$", "", FileSystem(spark, landing_path).qualify(landing_path)
    )
    files_df = _with_archive_keys(binary_df, root)
    small_df = files_df.where(f"length <= {split_bytes}").selectExpr(
        *_ARCHIVE_KEY_COLUMNS, "path", "content AS zip_bytes"
    )
    if (empty_files_df := _find_empty_files(binary_df)) is not None:
        small_df = small_df.union(
            _with_archive_keys(empty_files_df, root).selectExpr(
                *_ARCHIVE_KEY_COLUMNS, "path", "X''"
            )
        )
    total_bytes = estimated_bytes(binary_df)
    # By default, Spark packs at most a few dozen files into a partition, however small they are.
    num_partitions = max(shuffle_partitions(spark), 4 * total_bytes // split_bytes)
    lines_df = _explode_lines(
        _read(
            small_df.coalesce(num_partitions),
            members,
            prepare=zip_tasks.with_true_names,
        )
    )
    if total_bytes <= split_bytes:
        return lines_df
    return lines_df.union(
        _unpack_large_archives(
            files_df.where(f"length > {split_bytes}"), members, split_bytes
        )
    )


def get_valid_lines(unpacked_df: DataFrame) -> DataFrame:
    """Return the unpacked lines, excluding the error rows of corrupt archives."""
    return unpacked_df.where("damage IS NULL").drop("damage")


def get_corrupt_archives(unpacked_df: DataFrame) -> DataFrame:
    """Return the corrupt archives, each with its error in ``reason``."""
    return unpacked_df.where("damage IS NOT NULL").selectExpr(
        *_ARCHIVE_KEY_COLUMNS, "damage AS reason"
    )


def _with_archive_keys(files_df: DataFrame, root: str) -> DataFrame:
    """Add ``dataset`` and ``archive_name``, derived from each ``path`` relative to the landing directory."""
    parts = F.split(F.expr(f"substr(path, {len(root) + 2})"), "/", 2)
    first_segment = F.get(parts, 0)
    subpath = F.get(parts, 1)
    return files_df.withColumns(
        {
            "dataset": F.nvl2(
                subpath, first_segment, F.regexp_replace(first_segment, r"\.zip\z", "")
            ),
            "archive_name": F.coalesce(subpath, first_segment),
        }
    )


def _find_empty_files(binary_df: DataFrame) -> DataFrame | None:
    """Return the ``path`` of any zero-byte files, such as failed uploads. Spark lists these but does not read them."""
    if len(list_input_files(binary_df)) == binary_df.count():
        return None
    path_expr = "replace(url_decode(replace(url, '+', '%2B')), ':///', ':/') AS path"
    return (
        get_input_files_df(binary_df)
        .selectExpr(path_expr)
        .subtract(binary_df.select("path"))
    )


def _unpack_large_archives(
    files_df: DataFrame, members: str, split_bytes: int
) -> DataFrame:
    """Unpack archives by byte range, verifying all ranges first because one corrupt member invalidates its archive."""
    num_partitions = shuffle_partitions(files_df.sparkSession)
    metadata_df = files_df.select(*_ARCHIVE_KEY_COLUMNS, "path", "length")
    resolved_df = metadata_df.mapInArrow(zip_tasks.with_true_names, metadata_df.schema)
    ranges_df = resolved_df.selectExpr(
        *_ARCHIVE_KEY_COLUMNS,
        "path",
        "length",
        f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start",
    ).selectExpr(
        *_ARCHIVE_KEY_COLUMNS,
        "path",
        "start",
        f"if(start + {split_bytes} < length, start + {split_bytes}, NULL) AS end",
    )
    errors_df = _read(
        ranges_df.repartition(num_partitions, "path", "start"), members=None
    )
    corrupt_df = errors_df.groupBy(*_ARCHIVE_KEY_COLUMNS).agg(
        F.min("damage").alias("damage")
    )
    valid_df = ranges_df.join(
        corrupt_df, _ARCHIVE_KEY_COLUMNS, "left_anti"
    ).repartition(num_partitions, "path", "start")
    chunks_df = _repartition_chunks(_read(valid_df, members, verify=False))
    return _explode_lines(chunks_df.unionByName(corrupt_df, allowMissingColumns=True))


def _read(
    archives_df: DataFrame,
    members: str | None,
    verify: bool = True,
    prepare: Callable = iter,
) -> DataFrame:
    schema = from_arrow_schema(zip_tasks.CHUNK_SCHEMA)
    read_archives = zip_tasks.read_archives
    return archives_df.mapInArrow(
        lambda batches: read_archives(prepare(batches), members, verify), schema
    )


def _repartition_chunks(chunks_df: DataFrame) -> DataFrame:
    """Repartition chunks to parallelize downstream work, since each member is decompressed by a single task."""
    return chunks_df.repartition(
        shuffle_partitions(chunks_df.sparkSession),
        *_ARCHIVE_KEY_COLUMNS,
        "member",
        "first_line_no",
    )


def _explode_lines(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.selectExpr(
        "*", "posexplode_outer(split(text, '\\n', -1)) AS (offset, line)"
    ).selectExpr(
        *_ARCHIVE_KEY_COLUMNS,
        "member",
        "first_line_no + offset AS line_no",
        "line",
        "header",
        "damage",
    )
