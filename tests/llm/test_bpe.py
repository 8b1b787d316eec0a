import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import row_multiset, read_rows
from trialyard.llm import plans, token_cache
from trialyard.llm.bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    BytePairCodec,
    parse_ranks,
)
from trialyard.llm.tables import tokenizer_file
from trialyard.llm.token_cache import ID_LISTS, TokenCache
from trialyard.llm.tokenizer_json import json_encoder


def load(name):
    tokens = parse_ranks(Path(tokenizer_file(name)).read_bytes())
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tokens, tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def by_merging():
    return load(plans.RANKS_FILE)[1].encode_ordinary


@pytest.fixture(
    scope="module", params=[plans.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    tokens, reference = load(request.param)
    return BacktrackingEncoder(tokens), reference


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "a",
        "à",
        "the",
        "0",
        "=",
    ]
)
TEXTS = st.lists(
    st.lists(
        EDGE_CASE_FRAGMENTS
        | st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=4)
    ).map("".join)
)


def make_token_cache(encode):
    return TokenCache(
        lambda fragments: pa.array(map(encode, fragments.to_pylist()), ID_LISTS)
    )


def encode_to_lists(encode, texts):
    ids, offsets = encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def from_json():
    return json_encoder(
        Path(tokenizer_file(plans.TOKENIZER_FILE)).read_text(encoding="utf-8")
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(TEXTS)
def test_cached_backtracking_encoder_matches_tiktoken(encoders, texts):
    encoder, reference = encoders
    assert encode_to_lists(make_token_cache(encoder.encode).encode, texts) == list(
        map(reference.encode_ordinary, texts)
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(TEXTS)
def test_json_encoder_matches_tiktoken(from_json, by_merging, texts):
    assert encode_to_lists(from_json, texts) == list(map(by_merging, texts))


def test_full_cache_evicts_entries_without_changing_results(by_merging, monkeypatch):
    monkeypatch.setattr(token_cache, "CACHE_BYTES", 5000)
    cache = make_token_cache(by_merging)
    for text in (random_text(seed, 100, vocabulary=2000) for seed in range(60)):
        assert encode_to_lists(cache.encode, [text]) == [by_merging(text)]
    assert sum(map(len, cache._known)) < 500


@pytest.mark.parametrize("unit", ["a", "ab", "-", " ", "0", "臨", "thethere"])
def test_repetitive_text_encodes_in_linear_time(encoders, unit):
    encoder, reference = encoders
    text = unit * 5000
    before = encoder._compatible.cache_info()
    assert encoder.encode(text) == reference.encode_ordinary(text)
    after = encoder._compatible.cache_info()
    assert after.hits + after.misses - before.hits - before.misses < 30 * len(
        text.encode()
    )


def test_backtracks_when_longest_match_violates_merge_order():
    encoder = BacktrackingEncoder(
        [*(bytes([byte]) for byte in range(256)), b"bc", b"ab"]
    )
    assert encoder.encode_piece(b"abc") == [ord("a"), 256]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        BacktrackingEncoder([b"a"])


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip(spark, by_merging, rows):
    codec = BytePairCodec(spark, tokenizer_file(plans.RANKS_FILE))
    encoded_df = documents(spark, rows, clashing=True).withColumn(
        "ids", codec.encode("text")
    )
    expected = [
        (doc_id, by_merging(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert row_multiset(
        encoded_df.select("doc_id", "ids", codec.decode("ids"))
    ) == row_multiset(expected)


def test_decode_returns_empty_for_null_and_rejects_unknown_ids(spark):
    codec = BytePairCodec(spark, tokenizer_file(plans.RANKS_FILE))
    assert (
        spark.range(1).select(codec.decode(F.lit(None).cast("array<int>"))).first()[0]
        == b""
    )
    with pytest.raises(PythonException):
        spark.range(1).select(codec.decode(F.array(F.lit(60_000)))).collect()


def test_plan_matches_tiktoken_on_sample_data(spark, small_dir, by_merging):
    def summarize(text):
        ids = by_merging(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )

    expected = [
        (row["doc_id"], *summarize(row["text"]))
        for row in read_rows(small_dir, "documents")
    ]
    assert row_multiset(plans.bpe_round_trip(spark, small_dir)) == row_multiset(
        expected
    )
