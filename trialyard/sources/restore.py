"""Restore source data stored in tables to files, so that file-based jobs can reprocess it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.sources import zip_tasks
from trialyard.sources.text import BYTE_ORDER_MARK
from trialyard.storage.files import FileSystem, escape_glob, list_input_files
from trialyard.storage.names import to_safe_name_column


def restore_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column to text files in a new directory.

    Output files follow the DataFrame's partitions rather than the original files, which avoids a shuffle and
    writes large inputs in parallel. Pass the header explicitly to the job that reads them.
    """
    # Readers strip a BOM at the start of a file, so a first line that begins with one needs a second to preserve it.
    is_first_row = F.expr(
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    extra_bom = F.when(
        is_first_row & F.startswith("line", F.lit(BYTE_ORDER_MARK)), BYTE_ORDER_MARK
    )
    lines_df.select(F.concat_ws("", extra_bom, "line").alias("line")).write.text(
        output_dir
    )


def restore_archives(archives_df: DataFrame, landing_dir: str) -> None:
    """Write each archive from the executors to ``<landing_dir>/<dataset>/<archive_name>`` in a new directory.

    A name that is not path-safe is replaced by its hash, and the original is saved in a hidden sidecar file.
    """
    fs = FileSystem(archives_df.sparkSession, landing_dir)
    if fs.exists(landing_dir):
        raise FileExistsError(landing_dir)
    fs.make_folder(landing_dir)
    path = F.concat_ws(
        "/",
        F.lit(fs.qualify(landing_dir)),
        to_safe_name_column("dataset"),
        to_safe_name_column("archive_name"),
    )
    output_df = archives_df.select(
        path.alias("path"), "dataset", "archive_name", "zip_bytes"
    )
    output_df.mapInArrow(zip_tasks.write_archives, "path string").write.save(
        format="noop", mode="append"
    )


def restore_feed(feed_df: DataFrame, output_dir: str, batches: int) -> int:
    """Write a feed in stored order to a new directory, with enough Parquet files for the given number of batches.

    Returns the number of files to read per batch.
    """
    feed_df.write.option(
        "maxRecordsPerFile", math.ceil(feed_df.count() / batches)
    ).parquet(output_dir)
    files = list_input_files(
        feed_df.sparkSession.read.schema(feed_df.schema).parquet(
            escape_glob(output_dir)
        )
    )
    return max(1, math.ceil(len(files) / batches))
