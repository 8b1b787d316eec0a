"""Document scoring with a neural language model trained on the corpus.

Texts are ASCII-lowercased and split into word tokens, followed by one end token. All training tokens are counted
exactly. The counts define a unigram model with add-one smoothing and one extra pseudocount for unseen words.

The log-bilinear model adjusts that probability for the context. Its symbol vocabulary grows with the corpus: there
is one symbol for every token frequent enough to train it. Rarer tokens, and those whose counts are not broadcast,
are hashed to shared symbols. A shared symbol's probability is split among its tokens by count, so the model remains
a distribution over the whole vocabulary.

Each task trains a model replica on its own partition, and the replicas' weights are averaged.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    pack,
    split_words,
    unpack,
)
from trialyard.llm.log_bilinear import LogBilinear
from trialyard.llm.tasks import (
    Batches,
    id_field,
    select_ids_and_texts,
    map_batches,
    slice_text_batches,
)
from trialyard.operators.skew import skew_join
from trialyard.storage.scratch import materialize

# Words are never empty, so the end token cannot collide with one.
END = ""

# Maximum number and byte length of tokens whose counts are broadcast. The remaining counts are looked up with a join.
BROADCAST_TOKENS = 1 << 18
BROADCAST_TOKEN_BYTES = 64

# Number of tokens each replica should train on before averaging.
TOKENS_PER_COPY = 1_000_000

_MAX_BUFFERED_COUNTS = 1 << 20
_WEIGHTS_PER_BLOCK = 1 << 13


@dataclass(frozen=True)
class Network:
    """State broadcast to tasks: the ``frequent`` tokens with their counts ``n``, and the log-bilinear model.

    The first ``n_own`` of those tokens have dedicated symbols. All other tokens are hashed to the remaining symbols.
    """

    frequent: pa.Table
    n_own: int
    unigram: np.ndarray
    context: int
    dimensions: int
    weights: np.ndarray | None = None

    def model(self) -> LogBilinear:
        return LogBilinear(self.unigram, self.context, self.dimensions, self.weights)

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's position in ``frequent`` (``len(frequent)`` if absent) and its symbol."""
        encoded = tokens.dictionary_encode()
        distinct = encoded.dictionary
        indices = encoded.indices.to_numpy()
        # Build the hash table on the slice's distinct tokens, as there are far fewer of them than frequent tokens.
        matches = pc.index_in(self.frequent["token"], distinct).fill_null(-1).to_numpy()
        matched_rows = np.flatnonzero(matches >= 0)
        positions = np.full(len(distinct), len(self.frequent))
        positions[matches[matched_rows]] = matched_rows
        symbols = positions.copy()
        is_hashed = positions >= self.n_own
        symbols[is_hashed] = self.n_own + _hash_to_buckets(
            distinct.filter(is_hashed), len(self.unigram) - self.n_own
        )
        return positions.take(indices), symbols.take(indices)

    def copies_for(self, n_tokens: int) -> int:
        """Return the number of replicas to train on ``n_tokens`` tokens.

        Each replica shuffles two vectors per symbol, so it is given at least one token for each of those weights.
        Otherwise the shuffle would grow with corpus size times vocabulary size.
        """
        return max(
            n_tokens // max(TOKENS_PER_COPY, 2 * len(self.unigram) * self.dimensions), 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the materialized count ``n`` per ``token``, total and distinct token counts, and the network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    network: Network


def fit_language_model(
    docs: DataFrame,
    min_symbols: int = 1 << 14,
    context: int = 4,
    dimensions: int = 16,
    averaged_at: Sequence[float] = (0.125, 1.0),
    broadcast_tokens: int = BROADCAST_TOKENS,
    min_count: int = 64,
) -> LanguageModel:
    """Count the tokens in ``docs`` and train for one epoch. Duplicate rows all count; null texts are treated as empty.

    Every token seen at least ``min_count`` times adds a symbol. For a small corpus, rarer tokens fill the vocabulary
    up to ``min_symbols``.

    Replicas are averaged at each cumulative corpus fraction in ``averaged_at``. The early average gives them a common
    starting point, without which their embedding dimensions would not align.
    """
    texts = select_ids_and_texts(docs).select("text")
    partial_counts = map_batches(texts, _count_tokens, "token string, n long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.expr("sum(n) AS n")), "counts"
    )
    totals = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)", f"count_if(n >= {min_count})"
    )
    n_tokens, n_distinct, n_common = totals.first()
    frequent = _get_top_tokens(counts, broadcast_tokens)
    n_common_broadcast = int((frequent["n"].to_numpy() >= min_count).sum())
    n_dedicated = max(n_common_broadcast, min(min_symbols, len(frequent)))
    n_hashed = n_common - n_common_broadcast + math.isqrt(n_distinct - n_dedicated) + 1
    network = Network(
        frequent,
        n_dedicated,
        _unigram_probabilities(counts, frequent[:n_dedicated], n_hashed),
        context,
        dimensions,
    )
    normalized_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    for start, stop in pairwise([0.0, *averaged_at]):
        n_replicas = network.copies_for(int(n_tokens * (stop - start)))
        network = _train_network(
            network,
            texts.filter(
                (normalized_hash >= start) & (normalized_hash < stop)
            ).coalesce(n_replicas),
        )
    return LanguageModel(counts, n_tokens, n_distinct, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` tokens, and the log10 probability of its full text.

    ``unigram_score`` uses the counts alone and ``score`` uses the full model. A null or empty text consists of just
    the end token. Rows with null or duplicate ids are scored independently. A model fitted on an empty corpus has no
    known tokens and scores 0. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_network = docs.sparkSession.sparkContext.broadcast(model.network)
    fields = "n_tokens long, log_counts double, log_lift double, rare array<string>"
    scored = map_batches(
        select_ids_and_texts(docs),
        partial(_score_batches, shared=broadcast_network),
        f"{id_field(docs)}, {fields}",
    )
    with_row_id = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    rare_counts = skew_join(
        with_row_id.selectExpr("row", "explode(rare) AS token"), model.counts, "token"
    )
    rare_totals = rare_counts.groupBy("row").agg(
        F.expr("count(*) AS n_found"), F.expr("sum(log10(n + 1)) AS log_found")
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    unigram_score = f"log_counts + coalesce(log_found, 0) - n_tokens * {log_total!r}d"
    joined = with_row_id.withColumn("rare", F.size("rare")).join(
        rare_totals, "row", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - rare + coalesce(n_found, 0) AS n_known",
        f"{unigram_score} AS unigram_score",
        f"least({unigram_score} + log_lift, 0d) AS score",
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, counts = split_words(pc.ascii_lower(texts))
    data, offsets = unpack(words)
    ends = counts_to_offsets(counts)[1:]
    return (
        pack(data, np.insert(offsets, ends, offsets[ends])).view(pa.string()),
        counts + 1,
    )


def _count_tokens(batches: Batches) -> Batches:
    buffer: list[pa.Table] = []

    def merge_counts() -> pa.Table:
        sums = (
            pa.concat_tables(buffer)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select(["token", "n_sum"]).rename_columns(["token", "n"])

    for batch in slice_text_batches(batches):
        buffer.append(
            pa.table(
                _tokenise(batch["text"])[0].value_counts().flatten(),
                names=["token", "n"],
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts().to_batches()
            buffer = []
    if buffer:
        yield from merge_counts().to_batches()


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` short tokens, most frequent first, using a histogram cutoff to avoid a global sort."""
    # The hash breaks ties, as most tokens share a few small counts. There are at most 2 ** 14 bins.
    frequency_bin = F.expr("floor(16 * log2(n)) * 16 + pmod(xxhash64(token), 16)")
    short_tokens = counts.filter(F.octet_length("token") <= BROADCAST_TOKEN_BYTES)
    min_bin, running_total = math.inf, 0
    for bin_id, bin_size in sorted(
        short_tokens.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + bin_size) <= limit:
            min_bin = bin_id
    return (
        short_tokens.filter(frequency_bin >= min_bin)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )


def _hash_to_buckets(tokens: pa.Array | pa.ChunkedArray, n_buckets: int) -> np.ndarray:
    """Return each token's CRC-32 modulo ``n_buckets``, which can be reproduced in Spark SQL."""
    encoded = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, encoded), np.int64, len(encoded)) % n_buckets


def _unigram_probabilities(
    counts: DataFrame, dedicated_tokens: pa.Table, n_hashed: int
) -> np.ndarray:
    """Return probabilities for ``dedicated_tokens``, then for the hashed symbols, which split the unseen-word mass."""
    bucket = F.expr(f"crc32(token) % {n_hashed} AS bucket")
    bucket_totals = counts.groupBy(bucket).agg(F.expr("sum(n + 1) AS share")).toArrow()
    dedicated_counts = dedicated_tokens["n"].to_numpy() + 1
    hashed_counts = np.zeros(n_hashed, np.int64)
    hashed_counts[bucket_totals["bucket"].to_numpy()] = bucket_totals[
        "share"
    ].to_numpy()
    np.subtract.at(
        hashed_counts,
        _hash_to_buckets(dedicated_tokens["token"], n_hashed),
        dedicated_counts,
    )
    smoothed_counts = np.append(dedicated_counts, hashed_counts + 1 / n_hashed)
    return smoothed_counts / smoothed_counts.sum()


def _train_network(network: Network, texts: DataFrame) -> Network:
    broadcast_network = texts.sparkSession.sparkContext.broadcast(network)
    replica_weights = map_batches(
        texts,
        partial(_train_replica, shared=broadcast_network),
        "block long, n_tokens long, weights binary",
    )
    blocks = (
        replica_weights.groupBy("block")
        .applyInArrow(_average_weights, "block long, weights binary")
        .toArrow()
        .sort_by("block")
    )
    broadcast_network.unpersist()
    return (
        replace(network, weights=unpack(blocks["weights"], np.float32)[0])
        if len(blocks)
        else network
    )


def _train_replica(batches: Batches, shared: Broadcast) -> Batches:
    network, total_tokens = shared.value, 0
    model = network.model()
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in slice_text_batches(batches):
        tokens, counts = _tokenise(batch["text"])
        model.train(network.look_up(tokens)[1], counts, rng)
        total_tokens += len(tokens)
    if total_tokens:
        offsets = np.append(
            np.arange(0, model.weights.size, _WEIGHTS_PER_BLOCK), model.weights.size
        )
        block_ids = np.arange(len(offsets) - 1)
        weights = pack(model.weights, offsets)
        yield pa.record_batch(
            {
                "block": block_ids,
                "n_tokens": np.full_like(block_ids, total_tokens),
                "weights": weights,
            }
        )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one block of weights across replicas, weighted by token count, without loading them all into memory."""
    weighted_sum, total_tokens = 0.0, 0
    for batch in batches:
        n_tokens = batch["n_tokens"].to_numpy()
        weighted_sum += n_tokens @ unpack(batch["weights"], np.float32)[0].reshape(
            len(batch), -1
        )
        total_tokens += n_tokens.sum()
    mean = (weighted_sum / total_tokens).astype(np.float32)
    yield pa.record_batch(
        {"block": batch["block"][:1], "weights": pack(mean, [0, len(mean)])}
    )


def _score_batches(batches: Batches, shared: Broadcast) -> Batches:
    network = shared.value
    model = network.model()
    log_counts = np.append(np.log10(network.frequent["n"].to_numpy() + 1), 0.0)
    for batch in slice_text_batches(batches):
        tokens, counts = _tokenise(batch["text"])
        (positions, symbols), doc_indices = network.look_up(
            tokens
        ), counts_to_segment_ids(counts)
        is_rare = positions == len(network.frequent)
        rare_offsets = counts_to_offsets(
            np.bincount(doc_indices[is_rare], minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": counts,
                "log_counts": np.bincount(doc_indices, log_counts[positions]),
                "log_lift": np.bincount(doc_indices, model.log_lifts(symbols, counts))
                / math.log(10),
                "rare": pa.ListArray.from_arrays(rare_offsets, tokens.filter(is_rare)),
            }
        )
