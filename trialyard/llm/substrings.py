"""Substring deduplication: remove passages that occur in an earlier document, using prefix doubling.

A window of words can only be a duplicate if all the shorter windows inside it are. The first round therefore finds
short duplicate windows. Only those are extended to twice the length and checked again, until the full length is
reached or no candidates remain. A window's hash (its ``name``) combines the hashes of its two halves.

Documents are shuffled into chunks once, and every round reuses that shuffle. Each chunk partitions its candidate
hashes into buckets, sends one packed row per bucket, and receives the duplicates in response. A chunk sends each hash
at most twice, which limits skew: even a passage in a third of all documents adds at most two hashes per chunk to its
bucket.

The earlier rounds are only prefilters, so they use 32-bit hashes within a bucket: a false positive just remains a
candidate for longer. The final round uses 64-bit hashes within a bucket. The bucket count scales with the corpus,
which keeps the expected number of false positives at about one per 100 TB.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialyard.llm.arrays import (
    WordSpans,
    combine_hashes,
    counts_to_offsets,
    counts_to_segment_ids,
    pack,
    unpack,
)
from trialyard.llm.tasks import release_memory, ship_library
from trialyard.operators.sizing import shuffle_partitions

# Minimum and maximum target text size per chunk. A task needs about 25 times as much memory.
CHUNK_BYTES, MAX_CHUNK_BYTES = 4 << 20, 32 << 20
CHUNKS_PER_BUCKET = 4

_MESSAGES = "chunk long, bucket long, names binary, owners binary"
_AFTER_ALL_IDS = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, first_window: int = 4
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns every row with its deduplicated ``text``, original word count ``n_words`` and removed word count
    ``n_removed``. Sequences are matched against the original input. Each word is removed with its trailing
    whitespace, and text with no removals is unchanged, even if null. Duplicates within one document or between rows
    with the same id are kept; null ids sort last. Other columns are passed through, except that existing ``n_words``
    and ``n_removed`` columns are replaced. Empty input returns no rows.

    ``first_window`` is the length at which doubling starts. It affects performance, not the result.
    """
    if window < 1 or first_window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.drop("n_words", "n_removed")
    # Add a per-row overhead so that chunks of very short texts are no larger than the others.
    size = docs.agg(
        F.expr("coalesce(sum(coalesce(octet_length(text), 0) + 64L), 0)")
    ).first()[0]
    # Above half a terabyte, increase the chunk size so that each chunk still packs about a dozen hashes per bucket.
    chunk_bytes = min(max(CHUNK_BYTES, math.isqrt(24 * size)), MAX_CHUNK_BYTES)
    chunks, buckets = (
        max(size // (n * chunk_bytes) + 1, shuffle_partitions(spark))
        for n in (1, CHUNKS_PER_BUCKET)
    )
    chunked = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_AFTER_ALL_IDS)).alias("owner"),
        "text",
        F.struct("*").withField("text", F.lit(False)).alias("row"),
    ).repartition("chunk")

    def map_chunks(
        func, responses: DataFrame | None, schema: StructType | str
    ) -> DataFrame:
        def process_chunk(chunk, matches):
            result = func(chunk, matches)
            release_memory()
            return result

        if responses is None:
            return chunked.groupBy("chunk").applyInArrow(
                lambda chunk: process_chunk(chunk, None), schema
            )
        return (
            chunked.groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
            .applyInArrow(process_chunk, schema)
        )

    def run_round(stage: _ShuffleRound, responses: DataFrame | None) -> DataFrame:
        requests = map_chunks(stage.ask, responses, _MESSAGES)
        return requests.groupBy("bucket").applyInArrow(
            lambda group: stage.answer(group), _MESSAGES
        )

    responses = None
    for length in (
        length
        for length in _doubling_lengths(window)
        if length >= min(first_window, window)
    ):
        stage = _ShuffleRound(length, buckets, decisive=length == window)
        responses = run_round(stage, responses)
    schema = chunked.selectExpr(
        "row", "text", "0L AS n_words", "0L AS n_removed"
    ).schema.toNullable()
    df = map_chunks(
        lambda chunk, matches: stage.cut(chunk, matches).cast(to_arrow_schema(schema)),
        responses,
        schema,
    )
    return df.withColumn("row", F.col("row").withField("text", F.col("text"))).select(
        "row.*", "n_words", "n_removed"
    )


def _doubling_lengths(window: int) -> list[int]:
    """Return the lengths 1, 2, 4, ..., ``window``. The last window's halves overlap unless it is a power of two."""
    return [min(1 << step, window) for step in range((window - 1).bit_length() + 1)]


@dataclass(frozen=True)
class _ShuffleRound:
    """One shuffle round for windows of ``length`` words. The final (``decisive``) round also sends document ids."""

    length: int
    buckets: int
    decisive: bool

    @property
    def name_type(self) -> type:
        return np.uint64 if self.decisive else np.uint32

    def ask(self, chunk: pa.Table, matches: pa.Table | None) -> pa.Table:
        """Emit a chunk's candidates by bucket: windows with both halves in ``matches``, or all in the first round."""
        words = WordSpans.of(chunk["text"].fill_null(""))
        hashes_by_length = _window_hashes_by_length(words, self.length)
        starts = _window_starts(words, self.length)
        if matches is not None:
            prev_round = _ShuffleRound(
                _doubling_lengths(self.length)[-2], self.buckets, decisive=False
            )
            is_duplicate = (
                prev_round._find(
                    matches, hashes_by_length, _window_starts(words, prev_round.length)
                )
                >= 0
            )
            starts = starts[
                is_duplicate[starts]
                & is_duplicate[starts + self.length - prev_round.length]
            ]
        bucket, hashes = self._addresses(hashes_by_length, starts)
        if self.decisive:
            doc_ids = np.repeat(chunk["owner"].to_numpy(), words.counts)[starts]
            bucket, hashes, doc_ids = _min_and_max_owners(bucket, hashes, doc_ids)
        else:
            bucket, hashes, doc_ids = *_keep_two_per_hash(bucket, hashes), None
        bucket_ids, counts = np.unique(bucket, return_counts=True)
        return _pack_messages(
            np.full(len(bucket_ids), chunk["chunk"][0].as_py()),
            bucket_ids,
            counts,
            hashes,
            doc_ids,
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Return duplicate hashes or, in the final round, those in an earlier document along with their minimum id."""
        hashes, offsets = unpack(requests["names"], self.name_type)
        if self.decisive:
            (distinct, group_idx), (doc_ids, _) = np.unique_inverse(hashes), unpack(
                requests["owners"], np.int64
            )
            min_id_by_hash = np.full(len(distinct), _AFTER_ALL_IDS)
            np.minimum.at(min_id_by_hash, group_idx, doc_ids)
            is_duplicate = min_id_by_hash[group_idx] < doc_ids
            min_doc_ids = min_id_by_hash[group_idx[is_duplicate]]
        else:
            is_duplicate = _duplicate_mask(hashes)
            min_doc_ids = None
        counts = np.add.reduceat(is_duplicate, offsets[:-1], dtype=np.int32)
        chunk, bucket = (
            requests[column].to_numpy()[counts > 0] for column in ("chunk", "bucket")
        )
        return _pack_messages(
            chunk, bucket, counts[counts > 0], hashes[is_duplicate], min_doc_ids
        )

    def cut(self, chunk: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove the windows in a chunk that also occur in an earlier document, according to ``matches``."""
        words = WordSpans.of(chunk["text"].fill_null(""))
        indices = self._find(
            matches,
            _window_hashes_by_length(words, self.length),
            _window_starts(words, self.length),
        )
        min_doc_ids = np.append(unpack(matches["owners"], np.int64)[0], _AFTER_ALL_IDS)[
            indices
        ]
        doc_idx = counts_to_segment_ids(words.counts)
        open_windows = np.cumsum(min_doc_ids < chunk["owner"].to_numpy()[doc_idx])
        open_windows[self.length :] -= open_windows[: -self.length].copy()
        removed = open_windows > 0
        n_removed = np.bincount(doc_idx[removed], minlength=len(chunk))
        deduplicated = pc.ascii_rtrim_whitespace(
            _remove_words(words, doc_idx, removed)
        ).cast(chunk["text"].type)
        text = pc.if_else(n_removed > 0, deduplicated, chunk["text"].combine_chunks())
        return pa.table(
            {
                "row": chunk["row"],
                "text": text,
                "n_words": words.counts,
                "n_removed": n_removed,
            }
        )

    def _addresses(
        self, names: dict[int, np.ndarray], starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's bucket and hash. The bucket is hashed separately, which widens the effective hash."""
        half = _doubling_lengths(self.length)[-2:][0]
        bucket_hash = combine_hashes(
            names[half][starts + self.length - half], ~names[half][starts]
        ) >> np.uint64(32)
        return bucket_hash * np.uint64(self.buckets) >> np.uint64(32), names[
            self.length
        ][starts].astype(self.name_type)

    def _find(
        self, matches: pa.Table, names: dict[int, np.ndarray], starts: np.ndarray
    ) -> np.ndarray:
        """Return the index among the matched hashes of the window starting at each word, or -1 if it is absent."""
        hashes, offsets = unpack(matches["names"], self.name_type)
        keys = _combine_bucket_and_hash(
            np.repeat(matches["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)),
            hashes,
        )
        indices = np.full(len(names[1]), -1, np.int32)
        indices[starts] = pc.index_in(
            _combine_bucket_and_hash(*self._addresses(names, starts)), pa.array(keys)
        ).fill_null(-1)
        return indices


def _window_hashes_by_length(words: WordSpans, length: int) -> dict[int, np.ndarray]:
    """Hash the window starting at each word, for every doubling length up to ``length``."""
    hashes_by_length, half = {1: words.hashes()}, 1
    for n in _doubling_lengths(length)[1:]:
        hashes_by_length[n] = combine_hashes(
            hashes_by_length[half][: half - n], hashes_by_length[half][n - half :]
        )
        half = n
    return hashes_by_length


def _window_starts(words: WordSpans, length: int) -> np.ndarray:
    """Return the starting word index of every window that does not cross a document boundary."""
    document_end = np.repeat(counts_to_offsets(words.counts)[1:], words.counts)
    return np.flatnonzero(np.arange(length, len(document_end) + length) <= document_end)


def _combine_bucket_and_hash(bucket: np.ndarray, name: np.ndarray) -> np.ndarray:
    return (bucket << np.uint64(32)) ^ name


def _duplicate_mask(name: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once. Sorting uses far less memory than a hash table."""
    order = np.argsort(name)
    equals_next = np.diff(name[order]) == 0
    is_duplicate = np.zeros(len(name), bool)
    is_duplicate[order[:-1][equals_next]] = is_duplicate[order[1:][equals_next]] = True
    return is_duplicate


def _keep_two_per_hash(
    bucket: np.ndarray, name: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort 32-bit hashes by bucket and keep at most two of each, which is enough to detect a duplicate."""
    keys = np.sort(_combine_bucket_and_hash(bucket, name))
    keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
    return keys >> np.uint64(32), keys.astype(np.uint32)


def _min_and_max_owners(
    bucket: np.ndarray, name: np.ndarray, owner: np.ndarray
) -> list[np.ndarray]:
    """Return each hash with its minimum document id, and again with its maximum if different, sorted by bucket."""
    windows = pa.table({"bucket": bucket, "name": name, "owner": owner})
    bounds = windows.group_by(["bucket", "name"], use_threads=False).aggregate(
        [("owner", "min"), ("owner", "max")]
    )
    bucket, name, min_ids, max_ids = (
        bounds[col].to_numpy() for col in ("bucket", "name", "owner_min", "owner_max")
    )
    indices = np.concatenate(
        [np.arange(len(min_ids)), np.flatnonzero(max_ids > min_ids)]
    )
    owner = np.concatenate([min_ids, max_ids[max_ids > min_ids]])
    # Runs of the same document id compress well in the shuffle.
    order = np.lexsort((owner, bucket[indices]))
    return [bucket[indices[order]], name[indices[order]], owner[order]]


def _pack_messages(
    chunk: np.ndarray, bucket: np.ndarray, counts: np.ndarray, name: np.ndarray, owner
) -> pa.Table:
    offsets = counts_to_offsets(counts)
    owners = (
        pa.nulls(len(counts), pa.binary()) if owner is None else pack(owner, offsets)
    )
    return pa.table(
        {
            "chunk": chunk,
            "bucket": bucket.astype(np.int64),
            "names": pack(name, offsets),
            "owners": owners,
        }
    )


def _remove_words(
    words: WordSpans, doc_idx: np.ndarray, removed: np.ndarray
) -> pa.Array:
    """Return the texts without the words flagged in ``removed`` and their trailing whitespace."""
    next_starts = np.append(words.starts, len(words.data))[1:]
    starts = words.starts[removed]
    stops = np.minimum(next_starts[removed], words.text_offsets[doc_idx[removed] + 1])
    toggles = np.zeros(len(words.data) + 1, bool)
    toggles[starts] = True
    toggles[stops] ^= True
    drop_mask = np.logical_xor.accumulate(toggles[:-1])
    offset_shifts = counts_to_offsets(stops - starts)[
        np.searchsorted(starts, words.text_offsets)
    ]
    return pack(words.data[~drop_mask], words.text_offsets - offset_shifts).cast(
        pa.string()
    )
