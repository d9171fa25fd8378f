"""A small convolutional text classifier, with training and inference in NumPy.

A word vector is the sum of the hashed embeddings of the word and its stems.
Filters of several widths are convolved over the word vectors, and their activations
are both max-pooled and mean-pooled. The mean distinguishes a single ambiguous word
from a text that is full of them. A logistic layer maps the pooled features to a
probability. See Kim, "Convolutional Neural Networks for Sentence Classification" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from weirhouse.llm.arrays import RaggedArray, splitmix64
from weirhouse.llm.letters import extract_letters, hash_words
from weirhouse.llm.rows import in_portions

_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum occurrences in the training set for a word or stem to get an embedding.
_MIN_FREQUENCY = 3
# Smoothing pseudo-count, in minority-class texts, that shrinks log odds towards zero.
_PRIOR_TEXTS = 6
# Maximum occurrences of a word per text that count towards its log odds.
_MAX_TERM_FREQUENCY = 4
# Mean activations are scaled to a rate per this many words.
_DENSITY_WORDS = 100
_TEXTS_PER_STEP = 32
_LEARNING_RATE = 0.03
_EMBEDDING_RATE = 0.02


@dataclass(frozen=True)
class TextCnnConfig:
    """Hyperparameters: network size, number of training steps and random seed."""

    buckets: int = 1 << 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    seed: int = 0


@dataclass(frozen=True)
class TextCnn:
    """The weights and forward pass of a text CNN.

    Hashes are bucketed modulo the bucket count. ``owners`` stores the hash each bucket
    was trained on, so a colliding out-of-vocabulary word never gets another's embedding.
    It maps to the last row of ``embeddings``, which stays zero and is also used for padding.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, without truncation."""
        words = self.padded(
            self.rows_of(hash_words(extract_letters(texts), _STEM_LENGTHS))
        )
        return self.classify(_pool(self.responses(self.windows(words)), words))

    def rows_of(self, hashes: RaggedArray) -> RaggedArray:
        """Return the embedding row indices for each word."""
        buckets = (hashes.values % len(self.owners)).astype(np.int32)
        in_vocab = (self.owners.take(buckets) == hashes.values) & (hashes.values != 0)
        return RaggedArray(
            np.where(in_vocab, buckets, len(self.owners)), hashes.offsets
        )

    def padded(self, words: RaggedArray) -> RaggedArray:
        """Pad around each text so that no convolution window spans two texts."""
        pad_width = max(self.filters.shape[1] - 1, 1)
        offsets = words.offsets + pad_width * np.arange(len(words) + 1)
        rows = np.full(
            (offsets[-1] + pad_width, words.values.shape[1]), len(self.owners), np.int32
        )
        rows[np.arange(len(words.values)) + pad_width * (words.owners + 1)] = (
            words.values
        )
        return RaggedArray(rows, offsets)

    def windows(self, words: RaggedArray) -> np.ndarray:
        """Return the flattened sliding window of word vectors starting at each position."""
        _, width, dimensions = self.filters.shape
        vectors = sum(self.embeddings.take(rows, axis=0) for rows in words.values.T)
        windows = sliding_window_view(vectors.ravel(), width * dimensions)[::dimensions]
        return windows[: words.offsets[-1]].copy()

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return ReLU activations, with one row per filter and one column per window."""
        activations = self.filters.reshape(len(self.filters), -1) @ windows.T
        activations += self.filter_biases[:, None]
        return np.maximum(activations, 0, out=activations)

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -(np.tensordot(self.output, pooled) + self.bias))
        )


def _pool(activations: np.ndarray, words: RaggedArray) -> np.ndarray:
    """Return the max and the log-scaled mean activation for each filter and text."""
    starts = words.offsets[:-1]
    density = (
        np.add.reduceat(activations, starts, axis=1)
        * _DENSITY_WORDS
        / _pooling_lengths(words)
    )
    return np.stack(
        [np.maximum.reduceat(activations, starts, axis=1), np.log1p(density)]
    )


def _pooling_lengths(words: RaggedArray) -> np.ndarray:
    """Return mean-pooling lengths, clamped so one word cannot dominate a very short text."""
    return np.maximum(words.lengths, _DENSITY_WORDS)


def train(
    texts: pa.Array,
    labels: np.ndarray,
    prior: float,
    config: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train a network on texts of both classes. ``prior`` is the true base rate of class 1."""
    rng = np.random.default_rng(config.seed)
    texts_by_class = [
        _drop_near_duplicates(texts.filter(labels == label)) for label in (0, 1)
    ]
    network = _init_network(*_compute_log_odds(texts_by_class), config, rng)
    words = [
        RaggedArray.stack([*map(network.rows_of, _iter_word_hashes(class_texts))])
        for class_texts in texts_by_class
    ]
    trainer = _Trainer(network)
    targets = np.repeat([0, 1], _TEXTS_PER_STEP // 2)
    for lr_scale in np.linspace(1, 0, config.steps):
        samples = [
            class_words.take(rng.choice(len(class_words), _TEXTS_PER_STEP // 2))
            for class_words in words
        ]
        trainer.step(network.padded(RaggedArray.stack(samples)), targets, lr_scale)
    # Training batches were class-balanced, so correct the bias for the true prior.
    network.bias[:] += np.log(prior / (1 - prior))
    return network


def _iter_word_hashes(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield word hashes in chunks. Not cached, as they take six times the memory of the texts."""
    return (
        hash_words(extract_letters(*chunk), _STEM_LENGTHS)
        for chunk in in_portions(texts)
    )


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    """Deduplicate near-identical texts, which would inflate the log odds of their rare words."""
    seen, is_new = set(), []
    for words in chain.from_iterable(_iter_word_hashes(texts)):
        trigrams = splitmix64(splitmix64(words[:-2, 0]) + words[1:-1, 0]) + words[2:, 0]
        signature = set(np.unique(trigrams)[:8].tolist())
        is_new.append(len(signature & seen) <= len(signature) / 2)
        seen |= signature
    return texts.filter(is_new)


def _compute_log_odds(texts_by_class: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes frequent enough to embed, and their smoothed log odds for class 1."""

    def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        capped = np.concatenate(
            [*map(_cap_term_frequency, chain.from_iterable(_iter_word_hashes(texts)))]
        )
        return np.unique(capped, return_counts=True)

    term_counts = [*map(count_terms, texts_by_class)]
    vocab = np.union1d(*(hashes for hashes, _ in term_counts))
    frequencies = np.zeros((len(vocab), 2))
    class_sizes = np.array([*map(len, texts_by_class)])
    for label, (hashes, counts) in enumerate(term_counts):
        frequencies[vocab.searchsorted(hashes), label] = counts
    is_frequent = (frequencies.sum(axis=1) >= min(_MIN_FREQUENCY, *class_sizes)) & (
        vocab != 0
    )
    rates = frequencies[is_frequent] / class_sizes + _PRIOR_TEXTS / class_sizes.min()
    return vocab[is_frequent], np.log(rates[:, 1] / rates[:, 0])


def _cap_term_frequency(words: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(words, axis=None)
    excess = np.flatnonzero(
        sorted_hashes[_MAX_TERM_FREQUENCY:] == sorted_hashes[:-_MAX_TERM_FREQUENCY]
    )
    return np.delete(sorted_hashes, excess)


def _init_network(
    vocab: np.ndarray,
    log_odds: np.ndarray,
    config: TextCnnConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise weights randomly, setting the first embedding dimension to the log odds.

    Max pooling passes a gradient to one window per filter and text. With fully random
    initialisation it would rarely reach the few discriminative words of a long text.
    """
    strongest_first = np.argsort(-np.abs(log_odds), kind="stable")
    buckets, first_indices = np.unique(
        vocab[strongest_first] % config.buckets, return_index=True
    )
    owners = np.zeros(config.buckets, np.uint64)
    owners[buckets] = vocab[strongest_first[first_indices]]
    embeddings = np.zeros((config.buckets + 1, config.dimensions), np.float32)
    embeddings[buckets] = rng.normal(0, 0.02, (len(buckets), config.dimensions))
    embeddings[buckets, 0] = log_odds[strongest_first[first_indices]]

    widths = np.repeat(config.widths, config.filters_per_width)
    filters = rng.normal(0, 0.1, (len(widths), max(widths), config.dimensions))
    filters[np.arange(max(widths)) >= widths[:, None]] = 0
    output = rng.uniform(0, 0.1, (2, len(widths)))
    biases = np.zeros(len(widths), np.float32)
    # Initialise a few filters to activate at increasing log-odds thresholds.
    for row, threshold in enumerate((1, 3, 5, 8)[: config.filters_per_width]):
        filters[row, 0, 0], biases[row] = 1, -threshold
    return TextCnn(
        owners, embeddings, filters.astype(np.float32), biases, output, np.zeros(1)
    )


class _Trainer:
    """Minimises log loss by backpropagation: Adam for the layers, plain SGD for the embeddings."""

    def __init__(self, network: TextCnn) -> None:
        self.network = network
        self.layers = [
            network.filters,
            network.filter_biases,
            network.output,
            network.bias,
        ]
        self.moments = [np.zeros((2, *layer.shape)) for layer in self.layers]
        self.within_width = network.filters != 0
        self.steps = 0

    def step(self, words: RaggedArray, targets: np.ndarray, pace: float) -> None:
        network = self.network
        windows = network.windows(words)
        activations = network.responses(windows)
        bounds = zip(words.offsets, words.offsets[1:])
        peaks = np.array(
            [start + activations[:, start:stop].argmax(1) for start, stop in bounds]
        )
        pooled = _pool(activations, words)

        grad_logits = (network.classify(pooled) - targets) / len(targets)
        grad_max, grad_density = network.output[:, :, None] * grad_logits
        grad_sums = (
            grad_density * np.exp(-pooled[1]) * _DENSITY_WORDS / _pooling_lengths(words)
        )
        grad_peaks = (grad_max * (pooled[0] > 0)).T
        grad_activations = np.repeat(
            grad_sums.astype(np.float32), words.lengths, axis=1
        )
        grad_activations *= activations > 0
        grad_activations[np.arange(len(activations)), peaks] += grad_peaks
        grad_filters = grad_activations @ windows

        # Backpropagate to the embeddings through max pooling only, to keep the update sparse.
        grad_words = (grad_peaks[:, :, None, None] * network.filters).astype(np.float32)
        rows = words.values[peaks[:, :, None] + np.arange(network.filters.shape[1])]
        np.subtract.at(
            network.embeddings, rows, _EMBEDDING_RATE * grad_words[:, :, :, None]
        )
        network.embeddings[-1] = 0
        grad_filters = grad_filters.reshape(network.filters.shape) * self.within_width
        self._adam(
            [
                grad_filters,
                grad_activations.sum(axis=1),
                pooled @ grad_logits,
                grad_logits.sum(),
            ],
            pace,
        )
        # Keep output weights non-negative so benign filler cannot cancel a class 1 signal.
        np.maximum(network.output, 0, out=network.output)

    def _adam(self, gradients: list[np.ndarray], pace: float) -> None:
        self.steps += 1
        step_size = (
            pace
            * _LEARNING_RATE
            * np.sqrt(1 - 0.999**self.steps)
            / (1 - 0.9**self.steps)
        )
        for layer, (first_moment, second_moment), gradient in zip(
            self.layers, self.moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
