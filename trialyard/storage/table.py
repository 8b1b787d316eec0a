"""File-based tables with atomic commits.

A plain directory cannot be overwritten safely because Spark deletes the old files first. Instead, every write goes
to a new directory, and a small commit file then lists the directories that make up the table. A job that fails
midway leaves the previous version intact. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialyard.operators.counts import first_per_group
from trialyard.operators.skew import skew_join
from trialyard.storage.files import FileSystem, escape_glob

# Number of appended directories of one generation that are compacted into one directory of the next.
MERGE_FACTOR = 8

# Number of previous versions that remain readable in addition to the current one.
KEPT_VERSIONS = 10

# Small Parquet pages let a filter on the leading key column skip most of a delta file.
_KEYED_PAGE_ROWS = 1000

DataFrameTransform = Callable[[DataFrame], DataFrame]


class Table:
    """A versioned table stored under ``path``.

    A streaming job passes its query ID as ``writer`` and its ``batch`` ID with each write. Batches that are already
    committed are skipped, so writes are idempotent when Spark replays a batch after a restart. Batches from
    another query are rejected, because a query that has lost its checkpoint restarts its batch IDs at 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        writer: str | None = None,
    ):
        self.spark = spark
        self.file_format = file_format
        self.path = path.rstrip("/")
        self.writer = writer
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return bool(self.folders())

    def folders(self) -> list[str]:
        """Return the data directories of the current version, oldest first."""
        return self._paths(self._head()["folders"])

    def superseded(self) -> list[str]:
        """Return obsolete data directories and commit files, which can be deleted while the table is not in use.

        A job expires only the files it wrote itself, never those left by an earlier run.
        """
        head = self._head()
        active_paths = {
            *self._paths(head["folders"]),
            self._commit_path(head["version"]),
        }
        globs = ((self.path, "data-*"), (f"{self.path}/_commits", "*.json"))
        all_paths = (
            f"{parent}/{name}"
            for parent, pattern in globs
            for name in self._files.names(parent, pattern)
        )
        return [path for path in all_paths if path not in active_paths]

    def read(self, if_absent: StructType | str | None = None) -> DataFrame:
        """Read the current rows. If the table is missing, return no rows with schema ``if_absent``, or else raise."""
        head = self._head()
        df = self._latest(head, if_absent)
        return df.filter(head["live"]) if head.get("live") else df

    def look_up(
        self,
        key_filter: DataFrameTransform | None = None,
        if_absent: StructType | str | None = None,
    ) -> DataFrame:
        """Return the latest rows, including soft-deleted ones, with ``key_filter`` pushed down to the scans."""
        return self._latest(self._head(), if_absent, key_filter)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the table with ``df``. ``check`` validates the written rows and may raise to abort the commit."""
        head = self._head()
        if self._holds(head, batch):
            return
        folders = [self._write(df, partition_by)]
        if check:
            check(self._read(folders, df.schema))
        self._commit(head | {"key": None, "live": None}, folders, df.schema, batch)

    def append(
        self,
        df: DataFrame,
        compact: DataFrameTransform | None = None,
        batch: int | None = None,
    ) -> None:
        """Append ``df`` without rewriting the table.

        The newest directories are compacted periodically, so the directory count and write amplification grow only
        logarithmically with the number of appends. ``compact`` may drop superseded rows during compaction.
        """
        head = self._head()
        if self._holds(head, batch):
            return
        folders = [*head["folders"], self._write(df)]
        while _should_compact(folders):
            merged_df = self._read(folders[-MERGE_FACTOR:], df.schema)
            compacted = self._write(
                compact(merged_df) if compact else merged_df,
                generation=folders[-1]["generation"] + 1,
            )
            folders[-MERGE_FACTOR:] = [compacted]
        self._commit(head, folders, df.schema, batch)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        live: str | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows that match on ``key_columns``. Its keys must be unique and non-null.

        Only ``df`` is written, as a delta. Rows that fail the SQL predicate ``live`` are soft-deleted: stored but
        hidden from ``read``. Deltas are compacted like appends, and merged into the base once they exceed its size.
        """
        head = self._head() | {"key": list(key_columns), "live": live}
        if self._holds(head, batch):
            return
        base, deltas = _split_base_and_deltas(
            [
                *head["folders"],
                self._write(df.sortWithinPartitions(*key_columns), upserted=True),
            ]
        )
        while _should_compact(deltas):
            merged_df = self._resolve(
                deltas[-MERGE_FACTOR:], df.schema, key_columns
            ).orderBy(*key_columns)
            deltas[-MERGE_FACTOR:] = [
                self._write(
                    merged_df, generation=deltas[-1]["generation"] + 1, upserted=True
                )
            ]
            if base and self._bytes(deltas) > self._bytes(base):
                base = [
                    self._write(self._resolve(base + deltas, df.schema, key_columns))
                ]
                deltas = []
        self._commit(head, base + deltas, df.schema, batch)

    def _head(self) -> dict:
        name = self._files.last_name(f"{self.path}/_commits")
        if name is None:
            return {"version": 0, "batch": None, "folders": []}
        return json.loads(self._files.read_text(f"{self.path}/_commits/{name}"))

    def _holds(self, head: dict, batch: int | None) -> bool:
        if batch is None or head["batch"] is None:
            return False
        if head.get("writer", self.writer) != self.writer:
            raise RuntimeError(
                f"{self.path} was written under another checkpoint; restore it or use a new folder"
            )
        return batch <= head["batch"]

    def _paths(self, folders: list[dict]) -> list[str]:
        return [f"{self.path}/{folder['name']}" for folder in folders]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012}.json"

    def _bytes(self, folders: list[dict]) -> int:
        return sum(map(self._files.size, self._paths(folders)))

    def _latest(
        self,
        head: dict,
        if_absent: StructType | str | None,
        key_filter: DataFrameTransform | None = None,
    ) -> DataFrame:
        if head["folders"]:
            return self._resolve(
                head["folders"],
                StructType.fromJson(head["schema"]),
                head.get("key"),
                key_filter,
            )
        if if_absent is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return create_empty_df(self.spark, if_absent)

    def _resolve(
        self,
        folders: list[dict],
        schema: StructType,
        key_columns: Sequence[str],
        key_filter: DataFrameTransform | None = None,
    ) -> DataFrame:
        """Merge the base and deltas in ``folders`` on read, dropping rows superseded by a later upsert."""
        key_filter = key_filter or (lambda df: df)
        base, deltas = _split_base_and_deltas(folders)
        if not deltas:
            return key_filter(self._read(base, schema))
        delta_dfs = (
            self._read([folder], schema).withColumn("_nth", F.lit(i))
            for i, folder in enumerate(deltas)
        )
        changes_df = key_filter(reduce(DataFrame.union, delta_dfs))
        latest_df = (
            changes_df
            if len(deltas) == 1
            else first_per_group(
                changes_df, key_columns, [F.desc("_nth")], place="_place"
            )
        )
        if not base:
            return latest_df.select(*schema.names)
        unchanged_df = skew_join(
            key_filter(self._read(base, schema)),
            changes_df.select(*key_columns),
            key_columns,
            "left_anti",
        )
        return unchanged_df.select(*schema.names).union(latest_df.select(*schema.names))

    def _read(self, folders: list[dict], schema: StructType) -> DataFrame:
        paths = self._paths([folder for folder in folders if not folder["empty"]])
        if not paths:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.load(
            [escape_glob(path) for path in paths], self.file_format, schema
        )
        # Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        generation: int = 0,
        upserted=False,
    ) -> dict:
        path = self._files.new_path(self.path, "data")
        options = {"parquet.page.row.count.limit": _KEYED_PAGE_ROWS} if upserted else {}
        df.write.partitionBy(*partition_by).save(path, self.file_format, **options)
        is_empty = bool(partition_by) and self._files.last_name(path, "*=*") is None
        return {
            "name": path.rpartition("/")[2],
            "generation": generation,
            "empty": is_empty,
            "upserted": upserted,
        }

    def _commit(
        self, head: dict, folders: list[dict], schema: StructType, batch: int | None
    ) -> None:
        commit = head | {
            "version": head["version"] + 1,
            "folders": folders,
            "schema": schema.jsonValue(),
        }
        if batch is not None:
            commit |= {"batch": batch, "writer": self.writer}
        temp_path = f"{self.path}/{folders[-1]['name']}/_commit.json"
        self._files.publish_text(
            self._commit_path(commit["version"]), json.dumps(commit), temp_path
        )
        self._expire(oldest_kept=commit["version"] - KEPT_VERSIONS)

    def _expire(self, oldest_kept: int) -> None:
        """Delete files written by this run that no retained version references."""
        if oldest_kept < 2:
            return
        commit_paths = [
            self._commit_path(version)
            for version in range(oldest_kept, oldest_kept + KEPT_VERSIONS + 1)
        ]
        commits = (
            json.loads(self._files.read_text(path))
            for path in commit_paths
            if self._files.exists(path)
        )
        referenced_paths = {
            path for commit in commits for path in self._paths(commit["folders"])
        }
        for parent in (self.path, f"{self.path}/_commits"):
            self._files.remove_own(parent, keep={*commit_paths, *referenced_paths})


def make_row_count_check(source_df: DataFrame) -> Callable[[DataFrame], None]:
    """Build a check for ``Table.replace`` that raises if the written row count differs from that of ``source_df``."""

    def check_row_count(written_df: DataFrame) -> None:
        source_count = source_df.count()
        written_count = written_df.count()
        if source_count != written_count:
            raise RuntimeError(
                f"{source_count} rows were read but {written_count} were stored"
            )

    return check_row_count


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _split_base_and_deltas(folders: list[dict]) -> tuple[list[dict], list[dict]]:
    deltas = [folder for folder in folders if folder.get("upserted")]
    return [folder for folder in folders if folder not in deltas], deltas


def _should_compact(folders: list[dict]) -> bool:
    return (
        len(folders) >= MERGE_FACTOR
        and folders[-MERGE_FACTOR]["generation"] == folders[-1]["generation"]
    )
