"""Document quality scoring with weighted k-nearest neighbours in a latent semantic space.

Each text is represented as a bag of hashed terms from four feature groups: words, word shapes, bytes, and the
distances between repeated words and trigrams. The latent space comes from a truncated SVD of the labelled sample's
TF-IDF matrix. The sample's vectors are broadcast, and documents are compared with all of them in blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialyard.llm.arrays import (
    WordSpans,
    combine_hashes,
    counts_to_segment_ids,
    pack,
    unpack,
)
from trialyard.llm.labelled import sample_labelled_docs
from trialyard.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    release_memory,
    slice_text_batches,
)

# Number of term matrix columns allocated to each feature group.
_WORDS = 480
_SHAPES = 256
_BYTES = 256
_RECURRENCES = 16
TERMS = _WORDS + _SHAPES + _BYTES + 2 * _RECURRENCES

# Number of documents compared with the training examples per matrix multiplication.
BLOCK_ROWS = 512

# Word shapes collapse lowercase letters, uppercase letters, digits and non-ASCII bytes into one class each.
_BYTE_KINDS = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_KINDS[_first : _last + 1] = _first


@dataclass(frozen=True)
class QualityModel:
    """k-NN model holding the latent-space ``projection`` and the training examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest training examples."""
        features = _term_frequencies(texts)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            similarities = (
                _l2_normalize(features[block] @ self.projection) @ self.vectors.T
            )
            nearest = np.argpartition(similarities, -k, axis=1)[:, -k:]
            weights = vote_weight(
                np.take_along_axis(similarities, nearest, axis=1).astype(np.float64)
            )
            total = weights.sum(axis=1)
            np.divide(
                (weights * self.labels[nearest]).sum(axis=1),
                total,
                out=scores[block],
                where=total > 0,
            )
        return np.where(features[:, :_WORDS].any(axis=1), scores.clip(0, 1), 0.0)


def vote_weight(similarity: np.ndarray) -> np.ndarray:
    """Weight close neighbours heavily so that distant good examples do not outvote rare types of low-quality text."""
    return np.maximum(similarity, 0) / (1.01 - similarity) ** 2


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a quality model on the documents that ``labels`` (``doc_id``, ``label``) marks as good (1) or bad (0).

    ``max_examples`` caps the labelled sample, and therefore the data collected (2 KB per example) and broadcast.
    """
    examples = sample_labelled_docs(docs, labels, max_examples).selectExpr(
        "xxhash64(text) AS draw", "text", "label"
    )
    sample = (
        map_batches(
            examples, _extract_features, "draw long, terms binary, label double"
        )
        .toArrow()
        .sort_by("draw")
    )
    release_memory()
    features = unpack(sample["terms"], np.float16)[0].reshape(-1, TERMS)
    idf = (
        1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    ).astype(np.float32)
    blocks = np.array_split(features, len(features) // BLOCK_ROWS + 1)
    _, eigenvectors = np.linalg.eigh(
        sum(
            tfidf.T @ tfidf
            for tfidf in (_l2_normalize(block * idf) for block in blocks)
        )
    )
    projection = idf[:, None] * eigenvectors[:, -dimensions:]
    vectors = np.vstack([_l2_normalize(block @ projection) for block in blocks])
    return QualityModel(projection, vectors, sample["label"].to_numpy(), neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full text.

    Null, empty or blank text scores 0. Text with no similarity to any training example gets the mean label, or 0.5
    if there are no examples. Ties between neighbours are broken deterministically, so duplicate rows get the same
    score. Other columns are ignored, and empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, lambda texts: {"score": model_bc.value.vote(texts)}, "score double"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``. Preserves all columns and does not shuffle."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.selectExpr("coalesce(text, '') AS text", "struct(*) AS row")

    def filter_by_score(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield batch.select(["row"]).filter(
                model_bc.value.vote(batch["text"]) >= threshold
            )

    return map_batches(rows, filter_by_score, rows.select("row").schema).select("row.*")


def _extract_features(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        features = pack(
            _term_frequencies(batch["text"]).astype(np.float16),
            np.arange(len(batch) + 1) * TERMS,
        )
        yield pa.record_batch(
            {"draw": batch["draw"], "terms": features, "label": batch["label"]}
        )


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency within its feature group."""
    words, n = WordSpans.of(texts), len(texts)
    doc_idx = counts_to_segment_ids(words.counts)
    hashes = words.hashes()
    boundary_classes = (
        _BYTE_KINDS[words.data[words.starts]] << np.uint64(8)
        | _BYTE_KINDS[words.data[words.ends - 1]]
    )
    shapes = combine_hashes(
        boundary_classes,
        np.minimum(words.ends - words.starts, 12).view(np.uint64) >> np.uint64(1),
    )
    in_same_doc = doc_idx[:-2] == doc_idx[2:]
    trigrams = combine_hashes(combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])[
        in_same_doc
    ]
    group_counts = [
        _histograms(n, doc_idx, hashes % np.uint64(_WORDS), _WORDS),
        _histograms(n, doc_idx, shapes % np.uint64(_SHAPES), _SHAPES),
        np.array(
            [
                np.bincount(text, minlength=_BYTES)
                for text in np.split(words.data, words.text_offsets[1:-1])
            ]
        ),
        _recurrence_histograms(n, doc_idx, hashes),
        _recurrence_histograms(n, doc_idx[2:][in_same_doc], trigrams),
    ]
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in group_counts
    ]
    return np.sqrt(np.hstack(frequencies, dtype=np.float32))


def _histograms(
    n: int, doc_idx: np.ndarray, term: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(
        doc_idx * n_bins + term.astype(np.int64), minlength=n * n_bins
    ).reshape(n, n_bins)


def _recurrence_histograms(
    n: int, doc_idx: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Count each text's terms by distance to their previous occurrence, in log2 bins: none, 1, 2-3, 4-7, etc."""
    keys = combine_hashes(hashes, doc_idx.view(np.uint64)).view(np.int64) >> 32
    keys, positions = np.divmod(np.sort(keys << 32 | np.arange(len(keys))), 1 << 32)
    is_repeat = (keys[1:] == keys[:-1]) & (
        doc_idx[positions[1:]] == doc_idx[positions[:-1]]
    )
    distances = np.zeros(len(keys))
    distances[positions[1:][is_repeat]] = np.diff(positions)[is_repeat]
    return _histograms(
        n, doc_idx, np.minimum(np.frexp(distances)[1], _RECURRENCES - 1), _RECURRENCES
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )
