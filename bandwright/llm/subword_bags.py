"""Hashed bag-of-subwords features and a binary softmax classifier over their mean embedding."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bandwright.llm.words import (
    RangeHashes,
    lengths_to_offsets,
    ranges,
    mix64,
    iter_slices,
    split_words,
)

# Digits and symbols such as $, @ and * are not separators, because they are used as letter substitutes.
_SEPARATORS = b' \t\n\x0b\x0c\r.,;:!?"()[]{}<>|/'

# Pad every bag with this many zero vectors to limit the weight of a single word in a very short text.
_PADDING = 200

# Expand words into subwords in chunks of this size to keep intermediate arrays small.
_PART_WORDS = 1 << 14

_STEP = 10.0
_SOFTMAX_STEP = 0.1
_MOMENTUM = 0.8
_DECAY = 0.95

# The penalty scales with the training error down to this floor. A weaker penalty would allow overfitting.
_MIN_ERROR = 0.06


class Bags:
    """Sparse matrix that averages subword buckets per text, factored as (texts x words) @ (words x buckets)."""

    def __init__(
        self, texts: pa.Array, gram_sizes: tuple[int, ...], n_buckets: int
    ) -> None:
        chunks, lengths = [], []
        for words in (
            split_words(texts[text_slice], _SEPARATORS)
            for text_slice in iter_slices(texts)
        ):
            chunks.append(pa.DictionaryArray.from_arrays(*reversed(words.dictionary())))
            lengths.append(words.lengths)
        encoded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
        vocabulary = encoded.dictionary
        self._parts = [
            slice(start, start + _PART_WORDS)
            for start in range(0, max(len(vocabulary), 1), _PART_WORDS)
        ]
        self._subwords = [
            _subwords(vocabulary[vocab_slice], gram_sizes, n_buckets)
            for vocab_slice in self._parts
        ]
        self._codes = encoded.indices.to_numpy()
        self._n_words = np.concatenate(lengths)
        self._n_buckets = n_buckets
        n_subwords = np.concatenate([counts for _, counts in self._subwords])
        self.sizes = _segment_sums(n_subwords[self._codes], self._n_words) + _PADDING

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean subword value of each text, or 0 for a text with no subwords."""
        word_sums = np.concatenate(
            [
                _segment_sums(bucket_values.take(buckets), counts)
                for buckets, counts in self._subwords
            ]
        )
        return _segment_sums(word_sums.take(self._codes), self._n_words) / self.sizes

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `mean`: sum text values per bucket, weighted by its share of each text's subwords."""
        word_sums = np.bincount(
            self._codes, np.repeat(text_values / self.sizes, self._n_words)
        )
        return sum(
            np.bincount(
                buckets, np.repeat(word_sums[vocab_slice], counts), self._n_buckets
            )
            for vocab_slice, (buckets, counts) in zip(self._parts, self._subwords)
        )


class Softmax(NamedTuple):
    """Binary softmax parameters. Logits are ``mean embedding @ weights + biases``, with columns for classes 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """Return the per-bucket and bias logit margins (class 1 minus class 0), which determine a binary softmax."""
        return (
            self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]),
            self.biases[1] - self.biases[0],
        )


def probabilities(bags: Bags, bucket_margins: np.ndarray, bias: float) -> np.ndarray:
    """Return each text's probability of class 1, given the output of `Softmax.margins`."""
    return np.exp(-np.logaddexp(0, -(bags.mean(bucket_margins).astype(float) + bias)))


def train(
    bags: Bags,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    dimensions: int,
    n_steps: int,
    sparsity: float,
) -> Softmax:
    """Jointly train the embeddings and softmax to minimise the log loss weighted by `sample_weights`.

    Uses full-batch gradient descent with momentum and a per-bucket learning rate. A group-lasso penalty keeps an
    embedding at zero unless its gradient is `sparsity` times the gradient expected from random labels. Without it,
    the many rare n-grams would overfit the sample.
    """
    frequency = bags.spread(sample_weights)
    noise_scale = np.sqrt(bags.spread(sample_weights * sample_weights / bags.sizes))
    weights = (
        np.random.default_rng(0)
        .normal(scale=0.7, size=(dimensions, 2))
        .astype(np.float32)
    )
    embeddings = np.zeros((len(frequency), dimensions), np.float32)
    model = Softmax(embeddings, weights, np.zeros(2))
    velocity = np.zeros_like(embeddings)
    second_moment = np.zeros(len(frequency))
    intercept = 0.0

    for step in range(1, n_steps + 1):
        predicted = probabilities(bags, *model.margins())
        errors = (predicted - labels) * sample_weights
        # Centre the margins on the average text so that common n-grams do not act as a bias term.
        gradient = (bags.spread(errors) - frequency * errors.sum()).astype(np.float32)
        embedding_direction = _l2_normalize(weights[:, 1] - weights[:, 0])
        weight_direction = _l2_normalize(gradient @ embeddings)

        second_moment = _DECAY * second_moment + (1 - _DECAY) * np.square(
            gradient, dtype=float
        )
        learning_rates = _STEP / (
            np.sqrt(second_moment / (1 - _DECAY**step)) + noise_scale + 1e-12
        )
        velocity *= _MOMENTUM
        velocity += np.outer((1 - _MOMENTUM) * gradient, embedding_direction)
        embeddings -= learning_rates.astype(np.float32)[:, None] * velocity
        penalty = (
            learning_rates
            * sparsity
            * noise_scale
            * max(_MIN_ERROR, np.sqrt(errors @ (predicted - labels)))
        )
        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings)) + 1e-12
        embeddings *= np.maximum(1 - penalty / norms, 0).astype(np.float32)[:, None]

        weights += (
            _SOFTMAX_STEP / 2 * np.column_stack([weight_direction, -weight_direction])
        )
        intercept -= np.clip(
            errors.sum() / (sample_weights @ (predicted * (1 - predicted)) + 1e-9),
            -1,
            1,
        )
        model.biases[1] = intercept - frequency @ model.margins()[0]
    return model


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) + np.float32(1e-12))


def _subwords(
    words: pa.Array, gram_sizes: tuple[int, ...], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each ``<word>`` and its character n-grams in word order, and the count per word."""
    delimited = b"<%b>" % b"><".join(words.to_pylist()) if len(words) else b""
    code_points = np.frombuffer(
        delimited.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    starts = np.flatnonzero(code_points == ord("<"))
    ends = np.flatnonzero(code_points == ord(">")) + 1
    ngram_counts = [np.maximum(ends - starts - size + 1, 0) for size in gram_sizes]
    n_subwords = 1 + sum(ngram_counts)

    hasher = RangeHashes(code_points)
    offsets = lengths_to_offsets(n_subwords)
    subword_hashes = np.empty(offsets[-1], np.uint64)
    write_offsets = offsets[:-1] + 1
    subword_hashes[offsets[:-1]] = hasher.of(starts, ends)
    for size, count in zip(gram_sizes, ngram_counts):
        ngram_starts = ranges(starts, count)
        subword_hashes[ranges(write_offsets, count)] = hasher.of(
            ngram_starts, ngram_starts + size
        )
        write_offsets += count
    return ((mix64(subword_hashes) >> 32) * n_buckets >> 32).astype(
        np.int32
    ), n_subwords


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums
