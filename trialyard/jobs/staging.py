"""Extract landed zip archives once into splittable text files for downstream jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.jobs.quarantine import (
    OUTCOME,
    QuarantineSplit,
    split_by_outcome,
    with_outcome,
)
from trialyard.operators.counts import first_per_group
from trialyard.operators.skew import skew_join
from trialyard.sources.archives import (
    get_corrupt_archives,
    get_valid_lines,
    scan_zipped_text,
)
from trialyard.sources.text import BYTE_ORDER_MARK
from trialyard.storage.names import to_safe_name_column
from trialyard.storage.scratch import materialize
from trialyard.storage.table import Table


class StagedExports(NamedTuple):
    """The export ``folder``, each staged ``line`` with its ``dataset`` and ``header``, and the corrupt archives."""

    folder: str
    lines: DataFrame
    damaged: DataFrame


def stage_archives(
    spark: SparkSession,
    landing_path: str,
    staging_path: str,
    datasets: Sequence[str] | None = None,
) -> QuarantineSplit:
    """Write the lines of the archives' CSV members as text partitioned by dataset, overwriting any staged data.

    Each staged line is prefixed with four tab-separated lineage fields: the dataset (only if it differs from its
    folder name), the archive, the member (all URL-encoded) and the line number. A corrupt archive produces no lines
    and is quarantined with the failure reason instead.
    """
    extracted = with_outcome(
        scan_zipped_text(spark, landing_path, datasets), "damage IS NOT NULL"
    )
    lineage_exprs = [
        "if(folder = dataset, '', '=' || dataset)",
        "archive_name",
        "coalesce(damage, member)",
    ]
    records = extracted.withColumn("folder", to_safe_name_column("dataset")).selectExpr(
        f"concat_ws('\\t', {', '.join(f'url_encode({expr})' for expr in lineage_exprs)}, line_no, line) AS value",
        OUTCOME,
        "folder AS dataset",
    )
    Table(spark, staging_path, "text").replace(
        records, partition_by=[OUTCOME, "dataset"]
    )
    return read_staged(spark, staging_path)


def read_staged(spark: SparkSession, staging_path: str) -> QuarantineSplit:
    """Read the staged lines, and the corrupt archives with their failure reasons."""
    records = (
        Table(spark, staging_path, "text")
        .read()
        .selectExpr(OUTCOME, "dataset", "split(value, '\\t', 5) AS fields")
    )
    lines, corrupt_archives = split_by_outcome(records)
    lineage_exprs = [
        "if(fields[0] = '', dataset, substr(url_decode(fields[0]), 2)) AS dataset",
        "url_decode(fields[1]) AS archive_name",
    ]
    return QuarantineSplit(
        lines.selectExpr(
            *lineage_exprs,
            "url_decode(fields[2]) AS member",
            "bigint(fields[3]) AS line_no",
            "fields[4] AS line",
        ),
        corrupt_archives.selectExpr(*lineage_exprs, "url_decode(fields[2]) AS reason"),
    )


def stage_exports(
    spark: SparkSession,
    landing_path: str,
    staging_path: str,
    datasets: Sequence[str] | None = None,
) -> StagedExports:
    """Extract each dataset into plain export files containing only its lines, overwriting any staged data.

    Pass the resulting folder and a dataset name to ``load_export`` or ``registry_report``. A dataset's first line,
    ordered by archive, member and line number, is written at the top of its first file, where those jobs expect the
    header. The remaining lines are left unordered to avoid a shuffle.
    """
    extracted = materialize(
        scan_zipped_text(spark, landing_path, datasets).drop("header"), "unpacked"
    )
    lines = get_valid_lines(extracted)
    first_lines = first_per_group(
        lines.filter("line_no = 1"), ["dataset"], ["archive_name", "member"]
    )
    header_rows = materialize(
        first_lines.withColumn("folder", to_safe_name_column("dataset")), "headers"
    )
    line_key = F.struct("archive_name", "member", "line_no")
    joined = skew_join(
        lines,
        header_rows.select("dataset", "folder", line_key.alias("first")),
        "dataset",
    )
    flagged = joined.select(
        "line",
        F.col("folder").alias("dataset"),
        (line_key == F.col("first")).alias("is_first"),
    )

    # Readers strip a byte order mark (BOM) at the start of a file. To preserve it, the few lines that start with a
    # BOM are written after the first line, which gets an extra BOM if it has one itself.
    has_bom = F.startswith("line", F.lit(BYTE_ORDER_MARK))
    escaped_line = F.concat_ws(
        "", F.when(F.col("is_first") & has_bom, BYTE_ORDER_MARK), "line"
    )
    leading_lines = (
        flagged.filter(F.col("is_first") | has_bom)
        .withColumn("line", escaped_line)
        .repartition(1)
    )
    remaining_lines = flagged.filter(~F.col("is_first") & ~has_bom)
    ordered = leading_lines.union(remaining_lines).sortWithinPartitions(
        "dataset", F.desc("is_first")
    )
    table = Table(spark, staging_path, "text")
    table.replace(
        ordered.selectExpr("line AS value", "dataset"), partition_by=["dataset"]
    )

    headers = header_rows.selectExpr("folder", "dataset", "line AS header")
    staged = skew_join(table.read().toDF("line", "folder"), headers, "folder")
    return StagedExports(
        table.folders()[0], staged.drop("folder"), get_corrupt_archives(extracted)
    )
