"""Scaled forward-backward algorithm for a hidden Markov model, vectorised over a batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bandwright.llm.words import lengths_to_offsets, ranges


class Hmm(NamedTuple):
    """Initial-state, transition and emission parameters, as probabilities or expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class Lattice:
    """A batch of non-empty symbol sequences, arranged so that one array operation advances them all by one token.

    A long text would need one operation per token, so it is split into segments that are processed in parallel. Each
    segment's transfer matrix propagates the exact distribution across segment boundaries, with no approximation.
    """

    def __init__(
        self,
        model: Hmm,
        symbols: np.ndarray,
        lengths: np.ndarray,
        segment_tokens: int = 512,
    ) -> None:
        self._model, self._symbols = model, symbols
        n_segments = -(-lengths // segment_tokens)
        self._text = np.repeat(np.arange(len(lengths)), n_segments)
        self._index = ranges(0, n_segments)
        self._sizes = np.minimum(
            lengths[self._text] - self._index * segment_tokens, segment_tokens
        )
        self._begins = lengths_to_offsets(self._sizes)[:-1]
        self._by_size = np.argsort(-self._sizes, stable=True)
        # Group continuation segments by their index j = 1, 2, ... within their text.
        self._continuations = [
            np.flatnonzero(self._index == j) for j in range(1, n_segments.max())
        ]
        self._goes_on = np.append(self._index[1:] > 0, False)
        self._transfers = self._transfer_matrices()

    def log10_likelihoods(self) -> np.ndarray:
        """Return each text's log10 likelihood by summing the logs of its forward scaling factors."""
        totals = np.zeros(len(self._sizes))
        for _, _, scale in self._forward():
            totals[: len(scale)] += np.log10(scale)
        return np.bincount(self._text[self._by_size], totals)

    def expected_counts(self) -> Hmm:
        """Compute the expected initial-state, transition and emission counts (the Baum-Welch E-step)."""
        _, transition, emission = self._model
        steps = list(self._forward())
        final_alphas = np.empty((len(transition), len(self._sizes)), emission.dtype)
        for _, alpha, scale in steps:
            final_alphas[:, : len(scale)] = alpha

        # A message is the next token's emission times its backward variable, scaled like the forward variables.
        messages = self._exit_messages()[self._by_size].T.copy()
        messages /= (final_alphas * (transition @ messages)).sum(0)
        has_next = self._goes_on[self._by_size]
        transition_weights = (
            final_alphas[:, has_next] @ messages[:, has_next].T
        ).astype(float)
        n_next = 0
        for symbols, alpha, scale in reversed(steps):
            transition_weights += alpha[:, :n_next] @ messages[:, :n_next].T
            n_next = len(scale)
            beta = transition @ messages[:, :n_next]
            messages[:, :n_next] = beta * emission.take(symbols, axis=1) / scale
            alpha *= beta

        observations = np.concatenate([symbols for symbols, _, _ in steps])
        posteriors = [posterior for _, posterior, _ in steps]
        start_counts = posteriors[0][:, self._index[self._by_size] == 0].sum(
            1, dtype=float
        )
        posteriors_by_state = (
            np.concatenate(rows, dtype=float) for rows in zip(*posteriors)
        )
        emission_counts = np.stack(
            [
                np.bincount(observations, weights, emission.shape[1])
                for weights in posteriors_by_state
            ]
        )
        return Hmm(start_counts, transition_weights * transition, emission_counts)

    def _steps(self, segments: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the symbols of the segments still active at each time step. `segments` must be sorted longest first."""
        sizes = self._sizes[segments]
        offsets = self._begins[segments]
        for t, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        ):
            yield self._symbols[offsets[:n_active] + t]

    def _forward(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        start, transition, emission = self._model
        initial_probs = np.tile(start, (len(self._sizes), 1))
        for segments in self._continuations:
            initial_probs[segments] = normalise_rows(
                np.einsum(
                    "si,sij->sj",
                    initial_probs[segments - 1],
                    self._transfers[segments - 1],
                )
            )
        predicted = initial_probs[self._by_size].T
        for symbols in self._steps(self._by_size):
            alpha = emission.take(symbols, axis=1)
            alpha *= predicted[:, : len(symbols)]
            scale = alpha.sum(0)
            alpha /= scale
            predicted = transition.T @ alpha
            yield symbols, alpha, scale

    def _exit_messages(self) -> np.ndarray:
        _, transition, emission = self._model
        exit_messages = np.ones(self._transfers.shape[:2], self._transfers.dtype)
        last_segments = self._by_size[
            ((self._index > 0) & ~self._goes_on)[self._by_size]
        ]
        messages = exit_messages[last_segments].T.copy()
        for symbols in reversed(list(self._steps(last_segments))):
            weighted = emission.take(symbols, axis=1) * (
                transition @ messages[:, : len(symbols)]
            )
            messages[:, : len(symbols)] = weighted / weighted.sum(0)
        exit_messages[last_segments - 1] = messages.T
        for segments in reversed(self._continuations):
            inner_segments = segments[self._goes_on[segments]]
            exit_messages[inner_segments - 1] = normalise_rows(
                np.einsum(
                    "sij,sj->si",
                    self._transfers[inner_segments],
                    exit_messages[inner_segments],
                )
            )
        return exit_messages

    def _transfer_matrices(self) -> np.ndarray:
        """Compute P(symbols, next state j | initial state i) for each segment, up to a scaling factor.

        Only inner segments need the full matrix. A text's first segment starts from the model's initial distribution,
        so all its rows hold the same result. The last segment has no successor, so `_exit_messages` only needs its
        row sums.
        """
        start, transition, emission = self._model
        transfers = np.ones((len(self._sizes), *transition.shape), emission.dtype)
        for segment_mask, initial_probs in (
            (self._index == 0, start[None]),
            (self._index > 0, np.eye(len(start))),
        ):
            # Every segment with a successor is full length.
            segments = np.flatnonzero(segment_mask & self._goes_on)
            products = np.repeat(
                initial_probs.astype(emission.dtype)[:, :, None], len(segments), axis=2
            )
            for symbols in self._steps(segments):
                products *= emission.take(symbols, axis=1) / products[:, 0].sum(0)
                products = transition.T @ products
            transfers[segments] = products.transpose(2, 0, 1)
        return transfers


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(-1, keepdims=True)
