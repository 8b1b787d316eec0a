"""An LRU token cache that avoids re-tokenizing repeated words in a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trialyard.llm.arrays import is_whitespace, pack, unpack

# The least recently used fragments are evicted once the cache exceeds this many bytes or spans more than this many calls.
CACHE_BYTES, CACHE_CALLS = 32 << 20, 256

ID_LISTS = pa.list_(pa.uint32())

# Lookup table of the bytes that can end a UTF-8 whitespace character. The highest such code point is U+3000.
_MAY_END_WHITESPACE = np.isin(
    np.arange(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]
)


class TokenCache:
    """Cache for a tokenizer that never merges whitespace with the preceding non-whitespace, such as byte-level BPE.

    Texts are split into fragments at those boundaries. ``encode_fragments`` receives an array of only the cache
    misses, and returns their token ids as an ``ID_LISTS`` array.
    """

    def __init__(self, encode_fragments: Callable[[pa.Array], pa.Array]):
        self._encode_fragments = encode_fragments
        # One batch per recent call, holding the fragments last used by that call and their packed token ids.
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of uint32 token ids and the offsets of each text in it. Texts must be non-null."""
        data, text_offsets = unpack(texts)
        whitespace_idx = np.flatnonzero(is_whitespace(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[whitespace_idx[~_MAY_END_WHITESPACE[data[whitespace_idx - 1]]]] = (
            is_boundary[text_offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pack(data, boundaries).dictionary_encode()
        ids, fragment_offsets = unpack(
            self._look_up(fragments.dictionary).take(fragments.indices), np.uint32
        )
        return ids, fragment_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct ``fragments``, encoding and caching any misses."""
        # Hashing the few requested fragments and probing with the many cached ones is cheaper than the reverse.
        positions = pc.index_in(
            pa.chunked_array(
                [cached["fragment"] for cached in self._known], pa.binary()
            ),
            fragments,
        )
        hits = positions.drop_null().to_numpy()
        is_requested = positions.is_valid().combine_chunks()
        id_arrays = []
        for i, cached in enumerate(self._known):
            is_hit = is_requested[: len(cached)]
            is_requested = is_requested[len(cached) :]
            id_arrays.append(cached["ids"].filter(is_hit))
            self._known[i] = cached.filter(pc.invert(is_hit))
        misses = np.delete(np.arange(len(fragments)), hits)
        new_ids = self._encode_fragments(fragments.take(misses).cast(pa.string()))
        id_arrays.append(pack(new_ids.values.to_numpy(), new_ids.offsets.to_numpy()))
        ids = pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([hits, misses]))
        )
        self._known.append(pa.record_batch({"fragment": fragments, "ids": ids}))
        while (
            len(self._known) > CACHE_CALLS
            or sum(cached.nbytes for cached in self._known) > CACHE_BYTES
        ):
            del self._known[0]
        return ids
