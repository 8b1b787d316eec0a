"""File utilities that work on any file system Spark can resolve a path to."""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Paths created by this process, keyed by parent directory. Only these are eligible for cleanup.
_owned_paths: dict[str, set[str]] = defaultdict(set)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> Sequence[str]:
    """Return the sorted input file URLs of ``df``. The list stays in the JVM and items are fetched on access."""
    jvm = df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    urls = jvm.java.util.ArrayList(
        jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(input_files)
    )
    urls.sort()
    return urls


def get_input_files_df(df: DataFrame) -> DataFrame:
    """Return ``list_input_files`` as a DataFrame with a ``url`` column, built entirely in the JVM."""
    spark = df.sparkSession
    urls = spark._jsparkSession.createDataset(
        list_input_files(df), spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(urls.toDF(), spark).toDF("url")


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isFile()

    def qualify(self, path: str) -> str:
        """Return the absolute path with its scheme, as Spark reports it for input files."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in ``directory`` that match ``pattern``."""
        return [
            entry.getPath().getName() for entry in self._glob(directory, pattern) or ()
        ]

    def last_name(self, directory: str, pattern: str = "*") -> str | None:
        """Return the matching name that sorts last in ``directory``, or None if nothing matches."""
        entries = self._glob(directory, pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, temp_path: str) -> None:
        """Atomically create a small file at ``path`` by writing to the unused ``temp_path`` and renaming it."""
        self.write_bytes(temp_path, text.encode())
        target = self._path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(temp_path), target
        ):
            raise FileExistsError(f"{path} was written by another job in the meantime")
        _owned_paths[path.rpartition("/")[0]].add(path)

    def new_path(self, parent: str, prefix: str) -> str:
        """Return a unique path and register it for later cleanup by ``remove_own``."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        _owned_paths[parent].add(path)
        return path

    def remove_own(self, parent: str, keep: Iterable[str] = ()) -> None:
        """Delete only this process's ``new_path`` and ``publish_text`` paths in ``parent``, except for ``keep``."""
        for path in _owned_paths[parent] - set(keep):
            self._fs.delete(self._path(path), True)
            _owned_paths[parent].discard(path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the Spark application exits."""
        path = self.qualify(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a directory from ``new_folder`` and delete it when the context exits."""
        path = self.new_folder(parent, prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)
            self._fs.cancelDeleteOnExit(self._path(path))

    def _glob(self, directory: str, pattern: str):
        return self._fs.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
