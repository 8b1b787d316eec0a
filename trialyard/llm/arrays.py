"""Vectorized flat-array helpers for texts, words and numeric lists, to avoid per-word Python loops over a corpus."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers with well-mixed bits, from SplitMix64.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each pair of ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def unpack(
    blobs: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary array, which must not contain nulls."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat values and offsets. This is the inverse of ``unpack``."""
    offsets_buffer = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of word delimiter bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = first * _SPREAD
    mixed += second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _STIR
    mixed ^= mixed >> np.uint64(29)
    return mixed


class WordSpans(NamedTuple):
    """The UTF-8 byte offsets of the words in a batch of texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "WordSpans":
        data, offsets = unpack(texts)
        is_space = is_whitespace(data)
        boundary_before = np.concatenate([[True], is_space])
        boundary_after = np.concatenate([is_space, [True]])
        boundary_before[offsets] = boundary_after[offsets] = True
        starts = np.flatnonzero(boundary_before[:-1] > is_space)
        ends = np.flatnonzero(boundary_after[1:] > is_space) + 1
        return cls(
            data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes (nearly all) are read as two integers."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths.view(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        hashes = combine_hashes(
            hashes,
            uint64_view[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)],
        )
        long_idx = np.flatnonzero(lengths > 16)
        spans = zip(self.starts[long_idx].tolist(), self.ends[long_idx].tolist())
        view = memoryview(padded)
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans),
            np.uint64,
            len(long_idx),
        )
        return hashes
