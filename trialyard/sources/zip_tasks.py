"""Executor-side Python code for reading and writing zip archives, which Spark does not support natively."""

import io
import lzma
import os
import re
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from trialyard.storage.names import DIGEST_MARKER

# Ship this module with each task, so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A chunk holds consecutive complete lines of one member, joined by LF. For a corrupt archive it holds only the error.
CHUNK_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "archive_name": pa.string(),
        "damage": pa.string(),
        "member": pa.string(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)
CHUNK_SIZE = 1 << 20

# No lines are emitted until the whole archive is verified. Text up to this size is buffered in memory, so it is
# decompressed only once. Anything larger needs a separate decompression pass for verification.
HELD_BYTES = 64 << 20

_NAMES = ("dataset", "archive_name")
_DIGEST_NAME = re.compile(f"{DIGEST_MARKER}[0-9a-f]{{64}}")

# Exceptions the standard library raises for malformed, encrypted or unsupported archives.
_MALFORMED = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """Raised when an archive cannot be read from storage. This does not imply corruption, so the task is retried."""


class _StorageFileWrapper(io.RawIOBase):
    """Wrap a storage file to behave like an in-memory stream, raising ``StorageError`` on read failures."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        if whence == os.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except (OSError, pa.ArrowException) as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def read_archives(
    batches: Iterable[pa.RecordBatch], members: str | None, verify: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of the archive members matching the ``members`` glob. If it is None, only report corruption.

    Each input row provides an archive as ``zip_bytes``, or as a ``path`` with a byte range ``start`` to ``end``
    that selects the members beginning in that range. Memory use does not depend on member size.
    """
    buffer, buffered_size = [], 0
    for batch in batches:
        for archive in batch.to_pylist():
            for chunk in _read_archive_chunks(archive, members, verify):
                buffer.append(
                    {
                        "dataset": archive["dataset"],
                        "archive_name": archive["archive_name"],
                        **chunk,
                    }
                )
                buffered_size += len(chunk.get("text") or chunk.get("damage") or " ")
                if buffered_size >= CHUNK_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                    buffer, buffered_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)


def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row's ``zip_bytes`` to its ``path``, first saving the original of any hashed name in a sidecar."""
    for batch in batches:
        for archive in batch.to_pylist():
            filesystem, path = _resolve(archive["path"])
            filesystem.create_dir(os.path.dirname(path))
            for column, stored_name in zip(_NAMES, path.split("/")[-2:]):
                if stored_name != archive[column]:
                    _write_atomically(
                        filesystem,
                        _get_name_sidecar_path(path, stored_name),
                        archive[column].encode(),
                    )
            _write_atomically(filesystem, path, archive["zip_bytes"])
        yield batch.select(["path"])


def with_true_names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore the original names from the sidecar files that ``write_archives`` saved next to each ``path``."""
    for batch in batches:
        for column in _NAMES:
            names = list(
                map(
                    _resolve_original_name,
                    batch["path"].to_pylist(),
                    batch[column].to_pylist(),
                )
            )
            batch = batch.set_column(
                batch.schema.get_field_index(column),
                column,
                pa.array(names, pa.string()),
            )
        yield batch


def _resolve_original_name(archive_path: str, written: str) -> str:
    if _DIGEST_NAME.fullmatch(written):
        filesystem, path = _resolve(_get_name_sidecar_path(archive_path, written))
        if filesystem.get_file_info(path).is_file:
            with filesystem.open_input_file(path) as file:
                return file.read().decode()
    return written


def _get_name_sidecar_path(archive_path: str, written: str) -> str:
    return f"{os.path.dirname(archive_path)}/.{written}"


def _write_atomically(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so that failed or duplicate task attempts are safe."""
    temp_path = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def _read_archive_chunks(
    archive: dict, members: str | None, verify: bool
) -> Iterator[dict]:
    if "zip_bytes" in archive:
        stream = io.BytesIO(archive["zip_bytes"])
    else:
        filesystem, path = _resolve(archive["path"])
        stream = io.BufferedReader(
            _StorageFileWrapper(filesystem.open_input_file(path)), CHUNK_SIZE
        )
    with stream:
        try:
            zip_file = zipfile.ZipFile(stream)
            entries = _get_entries_in_range(
                zip_file, archive.get("start", 0), archive.get("end")
            )
            matching_entries = [
                entry
                for entry in entries
                if members and fnmatchcase(entry.filename, members)
            ]
            chunks = (
                chunk
                for entry in matching_entries
                for chunk in _read_member_chunks(zip_file, entry)
            )
            if (
                verify
                and sum(entry.file_size for entry in matching_entries) <= HELD_BYTES
            ):
                chunks = _read_and_verify_members(
                    zip_file, entries, set(matching_entries)
                )
            elif verify:
                _read_and_verify_members(zip_file, entries, set())
        except _MALFORMED as error:
            chunks = [{"damage": f"{type(error).__name__}: {error}"}]
        yield from chunks


def _get_entries_in_range(
    zip_file: zipfile.ZipFile, start: int, end: int | None
) -> list[zipfile.ZipInfo]:
    entries = zip_file.infolist()
    if len({entry.filename for entry in entries}) < len(entries):
        raise zipfile.BadZipFile("Several members have the same name")
    if any(entry.header_offset < 0 for entry in entries):
        raise zipfile.BadZipFile("The beginning of the file is missing")
    return [
        entry
        for entry in entries
        if start <= entry.header_offset and (end is None or entry.header_offset < end)
    ]


def _read_and_verify_members(
    zip_file: zipfile.ZipFile,
    entries: list[zipfile.ZipInfo],
    entries_to_buffer: set[zipfile.ZipInfo],
) -> list[dict]:
    """Read each member to EOF to verify its checksum, and return the chunks of ``entries_to_buffer``."""
    chunks = []
    for entry in entries:
        if entry in entries_to_buffer:
            chunks += _read_member_chunks(zip_file, entry)
            continue
        with zip_file.open(entry) as member:
            while member.read(CHUNK_SIZE):
                pass
    return chunks


def _read_member_chunks(
    zip_file: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[dict]:
    header, line_no = None, 1
    with io.TextIOWrapper(
        zip_file.open(entry), encoding="utf-8", errors="replace", newline=None
    ) as member:
        while text := member.read(CHUNK_SIZE) + member.readline():
            text = text.removesuffix("\n")
            header = text.partition("\n")[0] if header is None else header
            yield {
                "member": entry.filename,
                "header": header,
                "first_line_no": line_no,
                "text": text,
            }
            line_no += text.count("\n") + 1


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))
