"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014): hashed word embeddings, filters of several widths, and max pooling.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import to_bytes_and_offsets
from tickloom.llm.optimizers import Adam, named_views, sigmoid, zero_vector

# Odd 64-bit constants for multiplicative hashing of a word's bytes.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93],
    np.uint64,
)
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_PREFIX_BYTES = (4, 6)

# Embedding id for the padding between texts. Its embedding is always zero.
_PADDING_ID = 0

_WORDS_PER_BATCH = 16_384


@dataclass(frozen=True)
class CnnSettings:
    """Hyperparameters for a CNN with `2 ** hash_bits` embeddings and `filters` filters per width.

    During training, a `word_dropout` fraction of words keep only their prefix features, which
    simulates out-of-vocabulary words.
    """

    hash_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    steps: int = 800
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    word_dropout: float = 0.5
    seed: int = 0


class TextCnn:
    """Binary classifier scoring texts from 0 to 1. Texts with no words score like neutral texts."""

    def __init__(self, settings: CnnSettings = CnnSettings()):
        self.settings = settings
        self._span = max(settings.widths)
        n_filters = settings.filters * len(settings.widths)
        self._shapes = {
            "kernels": (self._span, n_filters, settings.dimensions),
            "thresholds": (n_filters,),
            "output": (n_filters,),
            "bias": (1,),
        }
        # Narrower filters are stored at full width with their trailing taps masked to zero.
        tap_mask = np.arange(self._span)[:, None] < np.repeat(
            settings.widths, settings.filters
        )
        self._taps = tap_mask[:, :, None]
        self._vector = zero_vector(self._shapes)
        self._embeddings = np.zeros(
            (2**settings.hash_bits + 1, settings.dimensions), np.float32
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        weights = named_views(self._shapes, self._vector)
        pooled, _ = self._pool(*self._hash_words(texts), weights.kernels)
        hidden = np.maximum(pooled + weights.thresholds, 0).astype(np.float64)
        return sigmoid(hidden @ weights.output + weights.bias)

    def fit(self, texts: pa.Array, labels: np.ndarray, odds: float) -> None:
        """Train on texts labelled 0 or 1, given the prior `odds` of label 1 at inference time.

        If either class has no examples, every text gets the score implied by the prior odds.
        """
        settings = self.settings
        weights = named_views(self._shapes, self._vector)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if all(map(len, class_indices)):
            rng = np.random.default_rng(settings.seed)
            self._initialise(rng, [texts.take(indices) for indices in class_indices])
            optimizer = Adam(self._vector)
            for step in range(settings.steps):
                batch = np.hstack(
                    [
                        rng.choice(indices, settings.batch_size // 2)
                        for indices in class_indices
                    ]
                )
                feature_ids, bounds = self._hash_words(texts.take(batch))
                feature_ids[:2] *= (
                    rng.random(feature_ids.shape[1]) >= settings.word_dropout
                )
                lr_scale = 1 - step / settings.steps
                gradient = self._learn(feature_ids, bounds, labels[batch], lr_scale)
                optimizer.step(gradient, settings.learning_rate * lr_scale)
        weights.bias += np.log(odds)

    def _hash_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return four feature ids per word, with padding after each text, and the text boundaries.

        Two ids hash the whole word, so a collision in either one is harmless. The other two hash
        its prefixes and are shared with its inflected forms.
        """
        data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
        data = np.concatenate(
            [np.insert(data, offsets[:-1], 0), np.zeros(24, np.uint8)]
        )
        word_bounds = np.flatnonzero(np.diff(_is_word_byte(data))) + 1
        starts = word_bounds[::2]
        sizes = word_bounds[1::2] - word_bounds[::2]
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        word_hash = sizes.astype(np.uint64)
        head = uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
        word_hash = (word_hash * _HASH_MULTIPLIERS[0] ^ head) * _HASH_MULTIPLIERS[1]
        for offset in (8, 16):
            long_idx = np.flatnonzero(sizes > offset)
            chunk = (
                uint64_view[starts[long_idx] + offset]
                & _BYTE_MASKS[np.minimum(sizes[long_idx] - offset, 8)]
            )
            word_hash[long_idx] = (
                word_hash[long_idx] ^ word_hash[long_idx] >> 32 ^ chunk
            ) * _HASH_MULTIPLIERS[2]
        prefixes = [head & _BYTE_MASKS[size] for size in _PREFIX_BYTES]
        hashes = (
            np.stack([word_hash, word_hash ^ word_hash >> 29, *prefixes])
            * _HASH_MULTIPLIERS[:, None]
        )
        feature_ids = (hashes >> (64 - self.settings.hash_bits)).astype(np.int32) + 1
        bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        feature_ids = np.insert(
            feature_ids, np.repeat(bounds[1:], self._span), _PADDING_ID, axis=1
        )
        return feature_ids, bounds + np.arange(len(bounds)) * self._span

    def _embed(self, feature_ids: np.ndarray) -> np.ndarray:
        return self._embeddings.take(feature_ids, axis=0).sum(axis=0)

    def _pool(
        self, feature_ids: np.ndarray, bounds: np.ndarray, kernels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool each text, returning each filter's maximum and its position."""
        pooled = np.full((len(bounds) - 1, kernels.shape[1]), -np.inf, np.float32)
        positions = np.zeros(pooled.shape, np.int64)
        filter_idx = np.arange(kernels.shape[1])
        for text_idx, (text_start, text_end) in enumerate(pairwise(bounds.tolist())):
            for start in range(text_start, text_end - self._span + 1, _WORDS_PER_BATCH):
                size = min(_WORDS_PER_BATCH, text_end - self._span + 1 - start)
                embeddings = self._embed(
                    feature_ids[:, start : start + size + self._span - 1]
                )
                responses = sum(
                    tap @ embeddings[offset : offset + size].T
                    for offset, tap in enumerate(kernels)
                )
                max_idx = responses.argmax(axis=1)
                max_values = responses[filter_idx, max_idx]
                positions[text_idx] = np.where(
                    max_values > pooled[text_idx], max_idx + start, positions[text_idx]
                )
                pooled[text_idx] = np.maximum(max_values, pooled[text_idx])
        return pooled, positions

    def _learn(
        self,
        feature_ids: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        lr_scale: float,
    ) -> np.ndarray:
        """Apply SGD to the max-pooled windows' embeddings and return the dense weights' gradient."""
        weights = named_views(self._shapes, self._vector)
        flat_gradient = zero_vector(self._shapes)
        pooled, positions = self._pool(feature_ids, bounds, weights.kernels)
        hidden = np.maximum(pooled + weights.thresholds, 0)
        logit_grad = (sigmoid(hidden @ weights.output + weights.bias) - labels) / len(
            labels
        )
        pooled_grad = (logit_grad[:, None] * weights.output * (hidden > 0)).astype(
            np.float32
        )
        window_ids = feature_ids[
            :, positions[:, None, :] + np.arange(self._span)[:, None]
        ]

        gradient = named_views(self._shapes, flat_gradient)
        gradient.bias += logit_grad.sum()
        gradient.output += logit_grad @ hidden
        gradient.thresholds += pooled_grad.sum(axis=0)
        gradient.kernels += (
            np.einsum("bf,btfd->tfd", pooled_grad, self._embed(window_ids)) * self._taps
        )
        update = (
            pooled_grad[:, None, :, None]
            * weights.kernels
            * self.settings.embedding_rate
            * lr_scale
        )
        for ids in window_ids:
            np.subtract.at(self._embeddings, ids, update)
        self._embeddings[_PADDING_ID] = 0
        return flat_gradient

    def _initialise(
        self, rng: np.random.Generator, texts_by_label: list[pa.Array]
    ) -> None:
        """Initialise weights, with class log ratios and positive filter weights in dimension 0.

        Max pooling backpropagates to only one window per filter, so purely random initialisation
        would be very slow to find the few discriminative words in long texts.
        """
        weights = named_views(self._shapes, self._vector)
        self._embeddings[:] = 0.02 * rng.standard_normal(
            self._embeddings.shape, np.float32
        )
        self._embeddings[:, 0] += self._evidence(texts_by_label) / len(
            _HASH_MULTIPLIERS
        )
        self._embeddings[_PADDING_ID] = 0
        weights.kernels += 0.3 * rng.standard_normal(weights.kernels.shape) * self._taps
        weights.kernels[:, :, 0] = np.abs(weights.kernels[:, :, 0])
        weights.output += 0.05 * np.abs(rng.standard_normal(weights.output.shape))

    def _evidence(self, texts_by_label: list[pa.Array]) -> np.ndarray:
        """Return each feature's log ratio of class document frequencies, scaled by significance."""
        n_features = len(self._embeddings)
        counts = np.zeros((2, n_features), np.float32)
        for class_counts, texts in zip(counts, texts_by_label):
            for batch_start in range(0, len(texts), self.settings.batch_size):
                feature_ids, bounds = self._hash_words(
                    texts[batch_start : batch_start + self.settings.batch_size]
                )
                for start, end in pairwise(bounds):
                    class_counts[feature_ids[:, start:end]] += 1
        class_sizes = np.array([[len(texts)] for texts in texts_by_label], np.float32)
        class_priors = class_sizes / class_sizes.sum()
        expected = np.maximum(counts.sum(axis=0), 1) * class_priors
        log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=0
        )
        log_freqs = np.log(counts / class_priors + 1)
        return (log_freqs[1] - log_freqs[0]) * np.clip(
            (log_likelihood_ratio - 4) / 6, 0, 1
        )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag digits, letters and non-ASCII bytes, except Latin-1 symbols and general punctuation."""
    is_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        is_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    return is_word
