"""Byte-level BPE in linear time, by backtracking over longest matches instead of merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that their
concatenated bytes encode to those same two tokens. The encoder takes the longest token at each position, tries shorter
ones while the pair is incompatible, and backtracks when none fits. A failed position is never revisited.
"""

import base64
import math
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from trialyard.llm.arrays import counts_to_offsets, pack, unpack
from trialyard.llm.tasks import get_or_build, ship_library, slices, slice_text_batches
from trialyard.llm.token_cache import ID_LISTS, TokenCache

# Pre-tokenizer: contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of token pair compatibility results cached per worker.
PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """A BPE encoder over ``tokens``, indexed by rank. Bytes are decoded as Latin-1 because the automaton needs strings."""

    def __init__(self, tokens: Sequence[bytes | None]):
        self.tokens = [token and token.decode("latin-1") for token in tokens]
        self.ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        if any(chr(byte) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._lengths = [len(token or "") for token in self.tokens]
        self._shorter = [
            self._longest_proper_prefix(token or "") for token in self.tokens
        ]
        # Aho-Corasick reports matches by end position, so run it in reverse to get them by start position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a text, encoding each ``SPLIT_PATTERN`` match independently."""
        return [
            rank
            for piece in SPLIT_PATTERN.findall(text)
            for rank in self.encode_piece(piece.encode())
        ]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids that repeatedly merging the lowest-ranked pair would produce."""
        lengths = self._lengths
        prefix_ids = self._shorter
        is_compatible = self._compatible
        # Positions count down to 0 at the last byte. The longest match at each position is reported first.
        longest_match: dict[int, int] = {}
        for pos, rank in self._automaton.iter(piece.decode("latin-1")[::-1]):
            longest_match.setdefault(pos, rank)
        ids: list[int] = []
        failed_positions: set[int] = set()
        pos = len(piece) - 1
        token = longest_match.get(pos)
        while pos >= 0:
            if token is None:
                failed_positions.add(pos)
                prev_token = ids.pop()
                pos = pos + lengths[prev_token]
                token = prefix_ids[prev_token]
            elif pos - lengths[token] not in failed_positions and (
                not ids or is_compatible(ids[-1], token)
            ):
                ids.append(token)
                pos -= lengths[token]
                token = longest_match.get(pos)
            else:
                token = prefix_ids[token]
        return ids

    def _longest_proper_prefix(self, token: str) -> int | None:
        return next(
            (
                self.ranks[token[:n]]
                for n in range(len(token) - 1, 0, -1)
                if token[:n] in self.ranks
            ),
            None,
        )

    def _survive_merging(self, left: int, right: int) -> bool:
        parts = list(self.tokens[left] + self.tokens[right])
        merge_ranks = [
            self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) < math.inf:
            merge_idx = merge_ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del merge_ranks[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(merge_ranks))):
                merge_ranks[i] = self.ranks.get(parts[i] + parts[i + 1], math.inf)
        return parts == [self.tokens[left], self.tokens[right]]


class BytePairCodec:
    """Column functions that encode and decode using a ``.tiktoken`` rank file, which is only needed on the driver.

    Special tokens are not supported: their names are encoded as ordinary text. Null is treated as empty in both
    directions. Each row is processed independently and in full, regardless of length, duplicates or other columns.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        ship_library(spark)
        self._rank_file = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode a text column into token ids."""
        rank_file = self._rank_file

        @F.arrow_udf("array<int>")
        def encode_bytes(texts: pa.Array) -> pa.Array:
            cache = get_or_build(rank_file, _get_token_cache)
            encoded = (
                cache.encode(batch["text"])
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            )
            return pa.concat_arrays(
                [
                    pa.ListArray.from_arrays(offsets, ids.view(np.int32))
                    for ids, offsets in encoded
                ]
            )

        return encode_bytes(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into bytes. An out-of-vocabulary id raises an error."""
        rank_file = self._rank_file

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            # Decoding one id uses about as much memory as other operations use for four bytes of text.
            batches = slices(id_lists, 4 * _list_lengths(id_lists))
            return pa.concat_arrays(
                [
                    _decode(get_or_build(rank_file, _load_vocabulary), batch)
                    for batch in batches
                ]
            )

        return decode_ids(ids)


def parse_ranks(rank_file: bytes) -> list[bytes | None]:
    """Parse lines of a Base64 token and its rank into a list of tokens indexed by rank. Unused ranks are None."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]


def _decode(vocabulary: pa.Array, id_lists: pa.Array) -> pa.Array:
    tokens = vocabulary.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("Some token ids are null or not in the vocabulary")
    data, token_offsets = unpack(tokens)
    return pack(data, token_offsets[counts_to_offsets(_list_lengths(id_lists))])


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def _load_vocabulary(rank_file: bytes) -> pa.Array:
    return pa.array(parse_ranks(rank_file), pa.binary())


def _get_token_cache(rank_file: bytes) -> TokenCache:
    encoder = BacktrackingEncoder(parse_ranks(rank_file))
    return TokenCache(
        lambda fragments: pa.array(map(encoder.encode, fragments.to_pylist()), ID_LISTS)
    )
