"""Split Arrow batches of texts into words within a task, without creating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Both separator sets are ASCII-only, so UTF-8 text can be split at the byte level.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays are several times the size of the text, so batches are processed in slices of about this size.
SLICE_BYTES = 2 << 20

# Upper bound on the amount of text that any operator needs at once.
BATCH_BYTES = 6 << 20

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a batch of texts. Word i is ``data[starts[i]:starts[i + 1] - 1]``, followed by one space."""

    data: np.ndarray
    starts: np.ndarray
    # Text t contains the words from bounds[t] to bounds[t + 1] (exclusive).
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts) - 1, buffers
        ).dictionary_encode()
        return (
            pc.binary_slice(encoded.dictionary, 0, -1).cast(pa.binary()),
            encoded.indices.to_numpy(),
        )

    def phrases(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[bytes]:
        """Return the words in each index range, joined by spaces."""
        byte_starts = self.starts[word_starts]
        byte_ends = np.maximum(self.starts[word_ends] - 1, byte_starts)
        return map(
            self.data.tobytes().__getitem__,
            map(slice, byte_starts.tolist(), byte_ends.tolist()),
        )


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split texts on any byte in `separators`, lowercasing A-Z if `lower` is set. A null text has no words."""
    translation = bytes.maketrans(separators, b" " * len(separators))
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    raw = terminated.buffers()[2].slice(0, offsets[-1]).to_pybytes()
    data = np.frombuffer(
        raw.translate(translation.lower() if lower else translation), np.uint8
    )

    in_word = data != _SPACE
    is_word_end = np.roll(in_word, 1) & ~in_word
    compacted = data[in_word | is_word_end]
    starts = np.concatenate([[0], np.flatnonzero(compacted == _SPACE) + 1])
    return Words(
        compacted, starts, np.searchsorted(np.flatnonzero(is_word_end), offsets)
    )


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, each exceeding `n_bytes` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // n_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + lengths[i])`` for every i."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RangeHashes:
    """Polynomial rolling hash over `symbols` that uses prefix sums to hash any range in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros_like(self._powers)
        np.cumsum(symbols * self._powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return an unsigned 64-bit hash for each range that depends only on the symbols in it."""
        # Shifting every range to the end of the array leaves one common factor, cancelled by its modular inverse.
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return shifted * np.uint64(pow(_HASH_BASE, -len(self._powers), 1 << 64))
