"""Bin-pack tokenised documents into fixed-capacity training sequences with few splits and little padding.

Pieces longer than a third of the capacity are paired by greedy matching, since a sequence holds at most two of them.
The smaller pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed from a length
histogram, whose size depends only on the capacity. Each piece is assigned a slot by its rank within its length.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialyard.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    pack,
    concat_ranges,
)
from trialyard.llm.tasks import (
    Batches,
    get_or_build,
    id_field,
    select_ids_and_texts,
    map_batches,
    slice_text_batches,
)
from trialyard.llm.tokenizer_json import json_encoder
from trialyard.operators.skew import num_salt_buckets
from trialyard.storage.scratch import materialize


class Placement(NamedTuple):
    """Sequence assignment for ``count`` pieces of the same ``length``, starting at rank ``first_rank``.

    They fill consecutive sequences from ``first_sequence``. Each sequence gets ``per_sequence`` contiguous pieces,
    starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenise_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise documents with a ``tokenizers`` JSON file, append ``end_id``, and split those exceeding ``capacity``.

    Returns ``doc_id``, the ``piece`` index, its ``start`` and ``length`` in tokens, and its ``ids`` as little-endian
    unsigned 32-bit integers. Only a document's first piece may be shorter than ``capacity``. Null or empty text
    yields the single token ``end_id``, and special token names are encoded as ordinary text. Rows with null or
    duplicate ids are processed normally, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def split_documents(batches: Batches) -> Batches:
        encode = get_or_build(tokenizer_bc, json_encoder)
        for batch in slice_text_batches(batches):
            ids, offsets = encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = counts_to_segment_ids(n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            stop = doc_lengths[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
            start = np.maximum(stop - capacity, 0)
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": pack(ids_with_eos, counts_to_offsets(stop - start)),
                }
            )

    return map_batches(
        select_ids_and_texts(docs),
        split_documents,
        f"{id_field(docs)}, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Pack rows contiguously by ``length``, assigning each a zero-based ``sequence_id`` and an ``offset``.

    Existing columns with those two names are replaced, and all others are preserved. Duplicate rows each get their
    own slot, and ties are broken by row values, so the result is deterministic. Empty input returns no rows. Raises
    ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").selectExpr("length", "struct(*) AS row")
    hashed = materialize(
        rows.withColumn("draw", F.xxhash64(F.col("row").cast("string"))), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = spark.createDataFrame(pa.table(list(placements.T), names=Placement._fields))
    joined = (
        _with_rank_by_length(hashed)
        .join(F.broadcast(plan), "length")
        .withColumn("nth", F.expr("rank - first_rank"))
    )
    return joined.filter("nth >= 0 AND nth < count").selectExpr(
        "row.*",
        "first_sequence + nth div per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and start ``offsets`` of its pieces."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, ids))) AS pieces")
    )
    ids_expr = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return grouped.selectExpr("sequence_id", ids_expr, "pieces.offset AS offsets")


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a packing plan from a histogram of piece lengths."""
    bins = _OpenBins(capacity)
    large_counts = Counter(
        {length: n for length, n in histogram.items() if 3 * length > capacity}
    )
    while large_counts := +large_counts:
        longest = max(large_counts)
        candidates = [
            length
            for length in large_counts
            if length + longest <= capacity
            and large_counts[length] > (length == longest)
        ]
        matched = [longest, max(candidates)] if candidates else [longest]
        n_sequences = min(
            large_counts[length] // matched.count(length) for length in matched
        )
        bins.open(n_sequences, matched)
        for length in matched:
            large_counts[length] -= n_sequences
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        bins.best_fit(length, histogram[length])
    return bins.placements


class _OpenBins:
    """Open sequences, stored as id ranges keyed by remaining capacity. Each range is filled in bulk."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self._by_gap: dict[int, list[range]] = defaultdict(list)
        self._placed: Counter[int] = Counter()
        self._opened = 0

    def open(self, n_sequences: int, lengths: list[int]) -> None:
        """Open ``n_sequences`` new sequences, each holding one piece per entry in ``lengths``."""
        sequences = range(self._opened, self._opened + n_sequences)
        gap = self.capacity
        self._opened += n_sequences
        for length in lengths:
            gap = self._put(sequences, gap, length, 1)
        self._by_gap[gap].append(sequences)

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces in the smallest gaps that fit. A gap remains the best fit until it is too small."""
        while count:
            gap = next(
                (gap for gap in range(length, self.capacity + 1) if self._by_gap[gap]),
                None,
            )
            if gap is None:
                self.open(-(-count // (self.capacity // length)), [])
                continue
            sequences = self._by_gap[gap].pop()
            per_sequence = min(gap // length, count)
            filled = sequences[: count // per_sequence]
            remaining = sequences[count // per_sequence :]
            if remaining:
                self._by_gap[gap].append(remaining)
            self._by_gap[self._put(filled, gap, length, per_sequence)].append(filled)
            count -= len(filled) * per_sequence

    def _put(self, sequences: range, gap: int, length: int, per_sequence: int) -> int:
        count = len(sequences) * per_sequence
        offset = self.capacity - gap
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                count,
                sequences.start,
                per_sequence,
                offset,
            )
        )
        self._placed[length] += count
        return gap - per_sequence * length


def _with_rank_by_length(pieces: DataFrame) -> DataFrame:
    """Add each piece's zero-based ``rank`` within its length. Uses salting, since lengths may be heavily skewed."""
    salted = pieces.withColumn(
        "lane", F.pmod("draw", F.lit(num_salt_buckets(pieces.sparkSession)))
    )
    bucket_start = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_start.alias("lane_start"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    ranked = salted.withColumn("in_lane", rank_in_bucket).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked.selectExpr("length", "row", "lane_start + in_lane - 1 AS rank")
