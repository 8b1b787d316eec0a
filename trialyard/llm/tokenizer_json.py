"""Fast batch encoding with a tokenizer loaded from a Hugging Face ``tokenizers`` JSON definition."""

import json
import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from trialyard.llm.arrays import counts_to_offsets, pack, unpack
from trialyard.llm.token_cache import ID_LISTS, TokenCache

# The library's per-call overhead exceeds the cost of encoding a word, so concatenate this many fragments per text.
_JOINED_FRAGMENTS = 256
_TEXTS_PER_CALL = 64

# Fragments with leading but no trailing whitespace are safe to concatenate: the pre-tokenizer splits them apart again.
_JOINABLE = r"(?s)^[\x20\x09-\x0D].*[^\pZ\pC]$"


def json_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder like ``TokenCache.encode``. It adds no special tokens and treats any in the input as text."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = _encode_each(tokenizer, texts)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(np.int64)

    if not _is_plain_byte_level(json.loads(definition)):
        return encode_uncached
    # A byte-level vocabulary represents each byte as one character.
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.bincount(
        list(vocabulary.values()), list(map(len, vocabulary))
    ).astype(np.int64)
    return TokenCache(partial(_encode_joined, tokenizer, token_bytes)).encode


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    batches = (
        texts[i : i + _TEXTS_PER_CALL].to_pylist()
        for i in range(0, len(texts), _TEXTS_PER_CALL)
    )
    encodings = (
        enc
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    return pa.array([enc.ids for enc in encodings], ID_LISTS)


def _encode_joined(
    tokenizer: Tokenizer, token_bytes: np.ndarray, fragments: pa.Array
) -> pa.Array:
    """Like ``_encode_each``, but concatenate fragments to reduce calls and map tokens back to them by byte offset."""
    is_joinable = np.asarray(pc.match_substring_regex(fragments, _JOINABLE))
    data, offsets = unpack(fragments.filter(is_joinable))
    joined = pack(data, np.append(offsets[:-1:_JOINED_FRAGMENTS], len(data))).cast(
        pa.string()
    )
    ids = _encode_each(tokenizer, joined).values
    split_ids = pa.ListArray.from_arrays(
        np.searchsorted(counts_to_offsets(token_bytes[ids.to_numpy()]), offsets), ids
    )
    id_lists = pa.concat_arrays(
        [_encode_each(tokenizer, fragments.filter(~is_joinable)), split_ids]
    )
    return id_lists.take(np.argsort(np.argsort(is_joinable, kind="stable")))


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition["added_tokens"])
    )
