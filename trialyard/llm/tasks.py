"""Utilities for running this package's numpy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import trialyard
from trialyard.operators.sizing import ensure_parallelism
from trialyard.storage.files import FileSystem
from trialyard.storage.scratch import scratch_folder

Batches = Iterable[pa.RecordBatch]

# Approximate amount of text a task processes at a time. A larger document gets its own slice.
SLICE_BYTES = 2 << 20

_shipped_app_ids: set[str] = set()
_broadcast_cache: WeakKeyDictionary[Broadcast, dict] = WeakKeyDictionary()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    context = spark.sparkContext
    package_dir = Path(trialyard.__file__).parent
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_folder(spark, 'library')}.zip"
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def get_or_build[Built](shared: Broadcast, build: Callable[..., Built]) -> Built:
    """Return ``build(shared.value)``, cached per worker until the worker runs a task without that broadcast."""
    cache = _broadcast_cache.setdefault(shared, {})
    if build not in cache:
        cache[build] = build(shared.value)
    return cache[build]


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), partitioned so that expensive work uses every core."""
    return ensure_parallelism(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    )


def id_field(docs: DataFrame) -> str:
    """Return the DDL field definition for ``doc_id``."""
    return f"doc_id {docs.select('doc_id').dtypes[0][1]}"


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Mapping], fields: str
) -> DataFrame:
    """Return ``doc_id`` and the ``fields`` computed by ``func``, which maps an array of texts to named columns."""

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], **func(batch["text"])})

    return map_batches(
        select_ids_and_texts(docs), process_batches, f"{id_field(docs)}, {fields}"
    )


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most roughly ``SLICE_BYTES`` of ``text`` each."""
    for batch in filter(len, batches):
        yield from slices(batch, pc.binary_length(batch["text"]).to_numpy())


def slices[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, sizes: np.ndarray
) -> Iterator[Rows]:
    """Split ``rows``, which must not be empty, into slices whose ``sizes`` total at most roughly ``SLICE_BYTES``."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    target_size = cumulative_sizes[-1] // (1 + cumulative_sizes[-1] // SLICE_BYTES) + 1
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(cumulative_sizes // target_size)) + 1, len(rows)]
    ):
        yield rows.slice(start, stop - start)
        release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory, which is otherwise unavailable to numpy and the worker's later tasks."""
    pa.default_memory_pool().release_unused()


def iter_key_groups(
    batches: Batches, keys: Sequence[str], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield groups of consecutive rows with equal ``keys``, in chunks of up to ``max_rows``. Keys must not be null."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.asarray(pc.not_equal(rows[key][1:], rows[key][:-1])) for key in keys],
            axis=0,
        )
        group_bounds = pairwise([0, *np.flatnonzero(key_changed) + 1, len(rows)])
        starts = [
            start
            for group_start, stop in group_bounds
            for start in range(group_start, stop, max_rows)
        ]
        for start, stop in pairwise(starts):
            yield rows.slice(start, stop - start)
        remainder = rows.slice(starts[-1])
    if remainder is not None:
        yield remainder
