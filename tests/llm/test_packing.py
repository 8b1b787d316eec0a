import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_rows
from tests.support import row_multiset, read_rows
from trialyard.llm import plans
from trialyard.llm.packing import (
    build_sequences,
    tokenise_and_split,
    pack_pieces,
    plan_packing,
)
from trialyard.llm.tables import tokenizer_file


def expected_pieces(rows, capacity, file=plans.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        stops = sorted(range(len(ids), 0, -capacity))
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def pack_sequentially(lengths, capacity):
    large = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bins = []
    while large:
        bins.append([large.pop(0)])
        best_fit = next((n for n in large if n + bins[-1][0] <= capacity), None)
        if best_fit:
            bins[-1].append(large.pop(large.index(best_fit)))
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if not any(sum(bin_items) + length <= capacity for bin_items in bins):
            bins.append([])
        max(
            (bin_items for bin_items in bins if sum(bin_items) + length <= capacity),
            key=sum,
        ).append(length)
    return bins


def checked_sequence_lengths(placements, capacity):
    """Return sorted sequence lengths, asserting that pieces are contiguous from offset 0 and fit in ``capacity``."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert all(end <= capacity for end in end_offsets.values())
    return sorted(end_offsets.values())


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_histogram_packing_matches_sequential_packing(case):
    capacity, lengths = case
    placements = [
        (
            first_sequence + i // per_sequence,
            first_offset + i % per_sequence * length,
            length,
        )
        for length, _, count, first_sequence, per_sequence, first_offset in plan_packing(
            Counter(lengths), capacity
        )
        for i in range(count)
    ]
    assert Counter(length for _, _, length in placements) == Counter(lengths)
    assert checked_sequence_lengths(placements, capacity) == sorted(
        map(sum, pack_sequentially(lengths, capacity))
    )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist(), 1)
    )
    assert len(plan_packing(histogram, 1024)) < 20_000


@pytest.mark.parametrize("file", [plans.TOKENIZER_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_sequences_contain_every_token_exactly_once(spark, as_if_large, rows, file):
    packed_df = pack_pieces(
        tokenise_and_split(
            documents(spark, rows, clashing=True), tokenizer_file(file), 2, 100
        ),
        100,
    )
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == row_multiset(
        list(expected_pieces(rows, 100, file))
    )
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert checked_sequence_lengths(placements, 100) == sorted(
        len(ids) // 4 for ids in sequences.values()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([(length,), (5,)], "length long"), 10)


def test_padding_is_under_two_percent_on_sample_data(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    result = plans.packed_pieces(spark, small_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 1024)
    ]
    assert row_multiset([row[:5] for row in result]) == row_multiset(expected)
    assert (
        np.mean(
            checked_sequence_lengths(
                [(row.sequence_id, row.offset, row.length) for row in result], 1024
            )
        )
        > 0.98 * 1024
    )
