"""A log-bilinear language model over integer symbols, trained with noise-contrastive estimation (NCE).

The prediction vector is the sum of the preceding symbols' embeddings, each scaled by a position-dependent vector
(Mnih and Kavukcuoglu, 2013). Its dot product with a symbol's output embedding is the log lift: the log ratio of that
symbol's probability in context to its unigram probability. Training only discriminates observed symbols from noise
sampled from the unigram distribution, and never sums over the vocabulary. Scoring normalises exactly with a
class-factored softmax: over symbol classes, then within the symbol's class.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trialyard.llm.arrays import counts_to_offsets

# Groups per training step, tokens per group, and noise samples shared within each group.
GROUPS, GROUP_TOKENS, NOISE_SYMBOLS = 64, 64, 16
LEARNING_RATE = 0.2

# Scoring limits: tokens sorted by class per chunk, and logits per block (sized to fit the CPU cache).
STRETCH_TOKENS, BLOCK_LOGITS = 1 << 17, 60_000


class LogBilinear:
    """A log-bilinear model with the base distribution ``unigram``, which is also what it predicts before training.

    Texts are passed as a flat array of ``symbols`` and the per-text symbol ``counts``.
    """

    def __init__(
        self,
        unigram: np.ndarray,
        context: int,
        dimensions: int,
        weights: np.ndarray | None = None,
    ):
        self.unigram = unigram
        self.context = context
        self.size = len(unigram)
        self.class_size = math.isqrt(self.size - 1) + 1
        self.class_unigram = np.bincount(
            np.arange(self.size) // self.class_size, unigram
        )
        # The last input embedding represents the padding before the start of a text.
        offsets = np.cumsum(
            [self.size + 1, context, self.size, len(self.class_unigram)]
        )
        if weights is None:
            weights = np.zeros((offsets[-1], dimensions))
            weights[: offsets[0]] = np.random.default_rng(0).normal(
                0, 0.1, (offsets[0], dimensions)
            )
            weights[offsets[0] : offsets[1]] = 0.5
        self.weights = np.array(weights, np.float32).reshape(-1, dimensions)
        self._inputs, self._distances, self._outputs, self._classes = np.split(
            self.weights, offsets[:-1]
        )
        self._first_distance, self._first_output, self._first_class = offsets[:-1]
        # Clipping weights to this limit caps logits at 80, so their exponentials cannot overflow float32.
        self._limit = np.float32((80 / (context * dimensions)) ** (1 / 3))
        self._squares = np.ones(len(self.weights), np.float32)
        self._slots = np.zeros(len(self.weights), np.int32)

    def train(
        self, symbols: np.ndarray, counts: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad pass over the texts."""
        padded = self._padded(symbols, counts)
        batch_size = GROUPS * GROUP_TOKENS
        padded = np.append(
            padded, np.full(-(len(padded) - self.context) % batch_size, self.size)
        )
        starts = range(0, len(padded) - self.context, batch_size)
        noise = rng.choice(
            self.size, (len(starts), GROUPS, NOISE_SYMBOLS), p=self.unigram
        )
        for start, batch_noise in zip(starts, noise):
            self._step(padded[start : start + self.context + batch_size], batch_noise)

    def log_lifts(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the natural log of each symbol's normalised in-context probability over its unigram probability."""
        padded = self._padded(symbols, counts)
        chunk_size = STRETCH_TOKENS
        chunks = (
            padded[start : start + self.context + chunk_size]
            for start in range(0, len(padded) - self.context, chunk_size)
        )
        return np.concatenate([self._log_lifts(chunk) for chunk in chunks])

    def _log_lifts(self, chunk: np.ndarray) -> np.ndarray:
        targets = chunk[self.context :]
        valid_indices = np.flatnonzero(targets < self.size)
        order = np.argsort(
            (targets[valid_indices] // self.class_size).astype(np.uint16), kind="stable"
        )
        predictions = self._predict(self._inputs.take(chunk, 0)).take(
            valid_indices[order], 0
        )
        targets = targets[valid_indices[order]]
        class_offsets = counts_to_offsets(np.bincount(targets // self.class_size))
        logits = np.einsum("td,td->t", predictions, self._outputs.take(targets, 0))
        totals = np.empty_like(logits)
        for class_id in np.flatnonzero(np.diff(class_offsets)):
            members = slice(
                class_id * self.class_size, (class_id + 1) * self.class_size
            )
            block = slice(class_offsets[class_id], class_offsets[class_id + 1])
            within_class_prior = self.unigram[members] / self.class_unigram[class_id]
            logits[block] += predictions[block] @ self._classes[class_id]
            totals[block] = _normalisers(
                predictions[block], self._outputs[members], within_class_prior
            )
        log_lifts = np.empty(len(targets))
        log_lifts[order] = (
            logits
            - np.log(totals)
            - np.log(_normalisers(predictions, self._classes, self.class_unigram))
        )
        return log_lifts

    def _padded(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.insert(
            symbols, np.repeat(counts_to_offsets(counts)[:-1], self.context), self.size
        )

    def _predict(self, embeddings: np.ndarray) -> np.ndarray:
        return _window_sums(embeddings[:-1], self._distances)

    def _step(self, batch: np.ndarray, noise: np.ndarray) -> None:
        embeddings = self._inputs.take(batch, 0)
        predictions = self._predict(embeddings)
        targets = batch[self.context :]
        is_valid = targets < self.size
        targets = np.where(is_valid, targets, 0)
        rows, grads, prediction_grads = [], [], 0
        for offset, divisor in (
            (self._first_output, 1),
            (self._first_class, self.class_size),
        ):
            target_rows = offset + targets // divisor
            noise_rows = offset + noise // divisor
            target_grads, noise_grads, level_prediction_grads = _nce_gradients(
                predictions,
                is_valid,
                self.weights.take(target_rows, 0),
                self.weights.take(noise_rows, 0),
            )
            rows += [target_rows, noise_rows.ravel()]
            grads += [target_grads, noise_grads]
            prediction_grads += level_prediction_grads
        input_grads = np.zeros_like(embeddings)
        distance_grads = np.empty_like(self._distances)
        for position, scale in enumerate(self._distances):
            input_grads[position : position + len(prediction_grads)] += (
                prediction_grads * scale
            )
            distance_grads[position] = np.einsum(
                "td,td->d",
                prediction_grads,
                embeddings[position : position + len(prediction_grads)],
            )
        rows += [batch, self._first_distance + np.arange(self.context)]
        self._ascend(
            np.concatenate(rows),
            np.concatenate([*grads, input_grads, distance_grads], dtype=np.float64),
        )

    def _ascend(self, rows: np.ndarray, grads: np.ndarray) -> None:
        unique_rows, inverse_indices = self._distinct(rows)
        update = _scatter_add_rows(grads, inverse_indices, len(unique_rows)).astype(
            np.float32
        )
        self._squares[unique_rows] += (
            np.einsum("rd,rd->r", update, update) / update.shape[1]
        )
        update *= (LEARNING_RATE / np.sqrt(self._squares[unique_rows]))[:, None]
        self.weights[unique_rows] = (self.weights.take(unique_rows, 0) + update).clip(
            -self._limit, self._limit
        )

    def _distinct(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique rows and their inverse indices, like ``np.unique`` but without sorting."""
        positions = np.arange(len(rows), dtype=np.int32)
        self._slots[rows] = positions
        unique_rows = rows[self._slots.take(rows) == positions]
        self._slots[unique_rows] = positions[: len(unique_rows)]
        return unique_rows, self._slots.take(rows).astype(np.intp)


def _window_sums(vectors: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Sum each sliding window of ``len(scales)`` vectors, weighted elementwise by ``scales``."""
    return np.einsum(
        "tdc,cd->td", sliding_window_view(vectors, len(scales), axis=0), scales
    )


def _scatter_add_rows(rows: np.ndarray, indices: np.ndarray, n: int) -> np.ndarray:
    """Scatter-add float64 rows into ``n`` output rows. A complex view adds two columns at a time for even widths."""
    values = rows if rows.shape[1] % 2 else rows.view(np.complex128)
    sums = np.zeros(n * values.shape[1], values.dtype)
    np.add.at(
        sums,
        np.arange(len(sums)).reshape(n, -1).take(indices, 0).ravel(),
        values.ravel(),
    )
    return sums.view(np.float64).reshape(n, -1)


def _nce_gradients(
    predictions: np.ndarray,
    is_valid: np.ndarray,
    target_vectors: np.ndarray,
    noise_vectors: np.ndarray,
) -> list[np.ndarray]:
    """Return the gradients of the NCE objective with respect to the target vectors, noise vectors and predictions."""
    grouped = predictions.reshape(GROUPS, GROUP_TOKENS, -1)
    # The odds that a symbol is observed rather than noise are its lift divided by the number of noise samples.
    target_errors = (
        is_valid
        / (
            1
            + np.exp(np.einsum("td,td->t", predictions, target_vectors)) / NOISE_SYMBOLS
        )
    )[:, None]
    noise_errors = np.exp(grouped @ noise_vectors.transpose(0, 2, 1))
    noise_errors /= -NOISE_SYMBOLS - noise_errors
    noise_errors.reshape(len(is_valid), -1)[~is_valid] = 0
    noise_grads = (noise_errors.transpose(0, 2, 1) @ grouped).reshape(
        -1, predictions.shape[1]
    )
    return [
        target_errors * predictions,
        noise_grads,
        target_errors * target_vectors
        + (noise_errors @ noise_vectors).reshape(predictions.shape),
    ]


def _normalisers(
    predictions: np.ndarray, outputs: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return each prediction's softmax denominator: the sum of ``prior * exp(logit)`` over all ``outputs``."""
    outputs_t = np.ascontiguousarray(outputs.T)
    prior = prior.astype(np.float32)
    block_size = max(BLOCK_LOGITS // len(outputs), 1)
    buffer = np.empty((block_size, len(outputs)), np.float32)
    totals = np.empty(len(predictions), np.float32)
    for start in range(0, len(predictions), block_size):
        block = predictions[start : start + block_size]
        logits = np.matmul(block, outputs_t, out=buffer[: len(block)])
        # Use exp rather than exp2: NumPy only vectorises exp2 with AVX-512 and otherwise falls back to a scalar loop.
        np.matmul(
            np.exp(logits, out=logits), prior, out=totals[start : start + block_size]
        )
    return totals
