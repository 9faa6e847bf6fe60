"""A convolutional text classifier in NumPy (Kim, 2014).

A word's vector is the sum of the embeddings of its hash and of the hashes of its stems. Filters of
several widths are convolved over the whole text, followed by global max pooling and a logistic
output layer. An insult therefore has the same effect regardless of its position or the text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flagfall.llm.batches import rebatch_by_text_size, hash_words

STEM_BYTES = (4, 6)
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4

# Rarer hashes map to the zero vector, since they would only overfit to individual texts.
MIN_TEXTS_PER_HASH = 3

TRAINING_STEPS = 600
BATCH_TEXTS = 32

_LEARNING_RATES = {"filters": 0.01, "filter_bias": 0.03, "weights": 0.01, "bias": 0.05}
_EMBEDDING_RATE = 3.0
_WORD_DROPOUT = 0.2
_WINDOWS_PER_BATCH = 2**15

# All filters are stored at the maximum width; the mask zeroes the unused taps of narrower ones.
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH) < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)[:, :, None]


@dataclass
class TextCnn:
    """Text CNN parameters. Row 0 of ``embeddings`` is zero, and row n + 1 embeds ``hashes[n]``."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> TextCnn:
        """Fit a model on texts and their binary (0 or 1) labels. Training is deterministic."""
        rng = np.random.default_rng(0)
        batches = rebatch_by_text_size(pa.table({"text": texts}).to_batches())
        hashed_batches = [hash_words(batch["text"], STEM_BYTES) for batch in batches]
        hashes, indicator_probs = _frequent_hashes(
            [t for batch in hashed_batches for t in _split_by_offsets(*batch)], labels
        )

        # Max pooling backpropagates to one window per filter, so random initialization seldom finds
        # rare predictive words. Initialize one embedding dimension from label counts instead, and
        # weight every filter toward that dimension (Li et al., 2017).
        embeddings = rng.normal(0, 0.01, (len(hashes) + 1, DIMENSIONS))
        embeddings[1:, 0] = indicator_probs
        embeddings[0] = 0
        filters = rng.normal(0, 0.1, (len(_FILTER_MASK), _MAX_FILTER_WIDTH, DIMENSIONS))
        filters[:, :, 0] += 1
        model = cls(
            hashes,
            embeddings.astype("f4"),
            (filters * _FILTER_MASK).astype("f4"),
            filter_bias=np.zeros(len(filters)),
            weights=np.full(len(filters), 1 / len(filters)),
            bias=np.log([(labels.sum() + 0.1) / ((1 - labels).sum() + 0.9)]),
        )
        if 0 < labels.sum() < len(labels):
            rows = []
            while hashed_batches:
                rows += model._embedding_rows(*hashed_batches.pop(0))
            model._train(rows, labels, rng)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Nulls are treated as empty."""
        rows = self._embedding_rows(*hash_words(texts, STEM_BYTES))
        return self.forward(np.stack([self.strongest_windows(text) for text in rows]))[
            -1
        ]

    def strongest_windows(self, rows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool, returning the embedding row indices of each filter's top window."""
        padded = np.zeros(
            (len(rows) + 2 * _MAX_FILTER_WIDTH, rows.shape[1]), rows.dtype
        )
        padded[_MAX_FILTER_WIDTH:-_MAX_FILTER_WIDTH] = rows
        kernel = self.filters.reshape(len(self.filters), -1)
        running_max = np.full(len(kernel), -np.inf)
        best_starts = np.zeros(len(kernel), int)
        for offset in range(0, len(rows) + _MAX_FILTER_WIDTH, _WINDOWS_PER_BATCH):
            block = padded[offset : offset + _WINDOWS_PER_BATCH + _MAX_FILTER_WIDTH - 1]
            vectors = self.embeddings.take(block.T, axis=0).sum(axis=0)
            windows = sliding_window_view(
                vectors.ravel(), _MAX_FILTER_WIDTH * DIMENSIONS
            )[::DIMENSIONS]
            responses = kernel @ np.ascontiguousarray(windows).T
            block_max = responses.max(axis=1)
            best_starts = np.where(
                block_max > running_max, offset + responses.argmax(axis=1), best_starts
            )
            running_max = np.maximum(block_max, running_max)
        return padded[best_starts[:, None] + np.arange(_MAX_FILTER_WIDTH)]

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word vectors, activations and probabilities for a batch of max-pooled windows."""
        vectors = self.embeddings[windows].sum(axis=3)
        pooled = (vectors * self.filters).reshape(*windows.shape[:2], -1).sum(axis=2)
        activations = np.maximum(pooled + self.filter_bias, 0)
        logits = (activations * self.weights).sum(axis=1) + self.bias
        return vectors, activations, (1 + np.tanh(logits / 2)) / 2

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return mean log loss gradients by parameter; ``vectors`` is per word in the windows."""
        vectors, activations, probabilities = self.forward(windows)
        grad_logits = (probabilities - labels) / len(labels)
        grad_pooled = grad_logits[:, None] * self.weights * (activations > 0)
        return {
            "bias": grad_logits.sum(keepdims=True),
            "weights": grad_logits @ activations,
            "filter_bias": grad_pooled.sum(axis=0),
            "filters": np.einsum("tf,tfwd->fwd", grad_pooled, vectors) * _FILTER_MASK,
            "vectors": grad_pooled[:, :, None, None] * self.filters,
        }

    def _train(
        self, rows: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train dense layers with RMSprop and embeddings with SGD, with linear learning rate decay."""
        mean_squares = dict.fromkeys(_LEARNING_RATES, 1e-3)
        batches = np.resize(rng.permutation(len(rows)), (TRAINING_STEPS, BATCH_TEXTS))
        for step, batch in enumerate(batches):
            after_dropout = (
                rows[i][rng.random(len(rows[i])) > _WORD_DROPOUT] for i in batch
            )
            windows = np.stack([self.strongest_windows(text) for text in after_dropout])
            gradients = self.gradients(windows, labels[batch])
            decay = 1 - step / len(batches)
            for name, rate in _LEARNING_RATES.items():
                mean_squares[name] = (
                    0.95 * mean_squares[name] + 0.05 * gradients[name] ** 2
                )
                scaled = gradients[name] / (np.sqrt(mean_squares[name]) + 1e-2)
                getattr(self, name)[:] -= decay * rate * scaled
            update = decay * _EMBEDDING_RATE * gradients["vectors"][:, :, :, None]
            np.subtract.at(self.embeddings, windows, update.astype("f4"))
            self.embeddings[0] = 0

    def _embedding_rows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        rows = (
            pc.index_in(hashes.ravel(), pa.array(self.hashes)).fill_null(-1).to_numpy()
            + 1
        )
        return _split_by_offsets(rows.reshape(hashes.shape), offsets)


def _split_by_offsets(words: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [words[start:end] for start, end in pairwise(offsets)]


def _frequent_hashes(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the frequent hashes and the posterior probability that each indicates label 1.

    The posterior compares two hypotheses for a hash's counts: an indicator implies label 1 in 90%
    of its texts, while any other hash follows the base rate across all hashes. The prior is that
    one hash in a thousand is an indicator.
    """
    empty = np.array([], np.uint32)
    distinct = [pc.unique(words.ravel()).to_numpy().copy() for words in texts]
    hashes, counts = np.unique(np.concatenate([empty, *distinct]), return_counts=True)
    hashes = hashes[counts >= MIN_TEXTS_PER_HASH]
    counts = counts[counts >= MIN_TEXTS_PER_HASH]

    pos_hashes = np.sort(
        np.concatenate([empty, *(distinct[i] for i in np.flatnonzero(labels))])
    )
    pos_counts = np.searchsorted(pos_hashes, hashes, "right") - np.searchsorted(
        pos_hashes, hashes, "left"
    )
    base_rate = (pos_counts.sum() + 1) / (counts.sum() + 2)
    indicator_rate = 0.9 + 0.1 * base_rate
    neg_counts = counts - pos_counts
    log_likelihood_ratio = pos_counts * np.log(
        indicator_rate / base_rate
    ) + neg_counts * np.log((1 - indicator_rate) / (1 - base_rate))
    return hashes, (1 + np.tanh((log_likelihood_ratio - np.log(1_000)) / 2)) / 2
