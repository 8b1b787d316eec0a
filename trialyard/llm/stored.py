"""A Parquet-backed corpus whose rows are addressed by file and row index, independently of their ids."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialyard.storage.files import FileSystem, escape_glob
from trialyard.storage.scratch import materialize

# Row selection bitmaps up to this size are broadcast to avoid shuffling the document text.
MAX_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class StoredCorpus:
    """A corpus in the Parquet file or directory at ``path``. Files may be added, but existing ones must not change.

    A row's ``locator`` is a struct of its ``file`` path and its ``row`` index within that file.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    @classmethod
    def of(cls, docs: DataFrame) -> "StoredCorpus":
        """Wrap the source files if ``docs`` is a plain read of one Parquet path, or else materialize a scratch copy."""
        path = _parquet_path(docs) or _parquet_path(materialize(docs, "corpus"))
        return cls(docs.sparkSession, path, docs.schema)

    def read(self, *columns: Column | str) -> DataFrame:
        """Read the given columns and the ``locator`` of every row."""
        rows = self._rows()
        return rows.select(*columns, _row_locator(rows))

    def stream(self, files_per_batch: int, *columns: Column | str) -> DataFrame:
        """Like ``read``, but return a streaming DataFrame over existing and newly added files."""
        pattern = escape_glob(self.path)
        if FileSystem(self.spark, self.path).is_file(self.path):
            # A file stream source needs a directory or glob, so build a glob that matches only this file.
            directory, _, filename = pattern.rpartition("/")
            pattern = f"{directory}/{{{filename}}}"
        rows = (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
        )
        return rows.select(*columns, _row_locator(rows))

    def fetch(self, locators: DataFrame, *columns: Column | str) -> DataFrame:
        """Like ``read``, but return only the rows whose ``locator`` is in ``locators``."""
        rows = self._rows()
        return _filter_by_bitmap(
            rows.select(*columns, _row_locator(rows)), "locator", locators, "left_semi"
        )

    def without(self, locators: DataFrame) -> DataFrame:
        """Return the documents with all their columns, excluding rows whose ``locator`` is in ``locators``."""
        rows = self._rows()
        temp_col = f"locator_{uuid.uuid4().hex}"
        return _filter_by_bitmap(
            rows.withColumn(temp_col, _row_locator(rows)),
            temp_col,
            locators,
            "left_anti",
        ).drop(temp_col)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(escape_glob(self.path))


def _row_locator(rows: DataFrame) -> Column:
    metadata = rows.metadataColumn("_metadata")
    # Normalize the path: streaming and batch reads format an empty URI authority differently.
    file = F.replace(metadata["file_path"], F.lit(":///"), F.lit(":/"))
    return F.struct(file.alias("file"), metadata["row_index"].alias("row")).alias(
        "locator"
    )


def _filter_by_bitmap(
    rows: DataFrame, locator_col: str, locators: DataFrame, how: str
) -> DataFrame:
    """Filter rows against a bitmap of ``locators``, with a broadcast join if it is small or a shuffle join if not."""
    by_word = locators.groupBy(
        F.col("locator.file").alias("file"), F.expr("locator.row div 64 AS word")
    )
    bitmap = materialize(
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(locator.row % 64))) AS bits")),
        "bitmap",
    )
    if (
        bitmap.agg(F.expr("coalesce(sum(octet_length(file) + 64), 0)")).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        bitmap = F.broadcast(bitmap)
    file = rows[locator_col]["file"]
    row_idx = rows[locator_col]["row"]
    is_set = F.getbit(bitmap["bits"], (row_idx % 64).cast("int")) == 1
    return rows.join(
        bitmap,
        (file == bitmap["file"])
        & (F.shiftright(row_idx, 6) == bitmap["word"])
        & is_set,
        how,
    )


def _parquet_path(df: DataFrame) -> str | None:
    plan = df._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().toString().lower() != "parquet"
    ):
        return None
    relation = plan.relation()
    paths = relation.location().rootPaths()
    # Any option besides the path may change which files or values are read.
    is_plain_read = (
        relation.options().size() == relation.options().contains("path")
        and plan.catalogTable().isEmpty()
    )
    return paths.head().toString() if is_plain_read and paths.size() == 1 else None
