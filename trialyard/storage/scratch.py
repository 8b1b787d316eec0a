"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trialyard.session import is_local
from trialyard.storage.files import FileSystem, escape_glob

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

# Per-application scratch directories, keyed by (application ID, scratch root).
_app_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. What is put there lasts until the application ends."""
    return f"{_scoped_scratch_dir.get() or _get_app_scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage, freezes any nondeterministic results, and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    return _stored(df, scratch_folder(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoint the results of an iterative computation, keeping only the latest."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = scratch_folder(spark, label)
        self._files = FileSystem(spark, self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but also deletes the previous checkpoint, so its DataFrame can no longer be read."""
        checkpoint_dir = self._files.new_path(self._folder, "step")
        checkpointed_df = _stored(df, checkpoint_dir)
        self._files.remove_own(self._folder, keep=[checkpoint_dir])
        return checkpointed_df


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote within the context. Required for long-running jobs."""
    parent = _get_app_scratch_dir(spark)
    with FileSystem(spark, parent).temporary_folder(parent, "block") as temp_dir:
        token = _scoped_scratch_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _get_app_scratch_dir(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _app_scratch_dirs:
        _app_scratch_dirs[key] = FileSystem(spark, scratch_root).new_folder(
            scratch_root, "trialyard"
        )
    return _app_scratch_dirs[key]


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"
