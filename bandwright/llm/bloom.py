"""Bloom filters over 64-bit hashes, built in a distributed job and probed on executors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.llm.words import mix64


class BloomFilter(NamedTuple):
    cells: np.ndarray
    n_probes: int

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that may be in the filter. There are no false negatives."""
        candidate_indices = np.arange(len(hashes))
        for _ in range(self.n_probes):
            hashes = mix64(hashes)
            word_idx, bit_mask = _bit_address(hashes, len(self.cells))
            hits = np.flatnonzero(self.cells[word_idx] & bit_mask)
            candidate_indices = candidate_indices[hits]
            hashes = hashes[hits]
        return candidate_indices


def build_bloom_filter(hashes: DataFrame, n_bits: int, n_probes: int) -> BloomFilter:
    """Build a filter of about `n_bits` from the single long column of `hashes`. Only nonzero words are collected."""
    n_words = n_bits // 64 + 1

    def compute_bit_masks(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for _ in range(n_probes):
                values = mix64(values)
                word_idx, bit_mask = _bit_address(values, n_words)
                yield pa.record_batch(
                    {"cell": word_idx, "bits": bit_mask.view(np.int64)}
                )

    bit_masks = hashes.mapInArrow(compute_bit_masks, "cell long, bits long")
    merged = bit_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(bitset.view(np.uint64), n_probes)


def _bit_address(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    return ((hashes >> 32) * n_words >> 32).view(np.int64), 1 << (hashes & 63)
