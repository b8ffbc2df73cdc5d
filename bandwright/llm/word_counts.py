"""Exact word counts for a vocabulary of any size, aggregated from per-block dictionaries and joined back to them.

The vocabulary is hash-partitioned by word, and the number of shards grows with the corpus. The words of each
(block, shard) pair are shuffled as a single row. A word appears once per dictionary, so frequent words cause no skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.llm.words import RangeHashes, lengths_to_offsets, mix64
from bandwright.operators.lookups import MaterializedTable

# Approximate number of dictionary entries that a task processes at a time.
_SHARD_ENTRIES = 1 << 18


def pack_words(words: pa.Array) -> bytes:
    """Join `words` into a space-delimited byte string. The words must not contain spaces."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")[
        0
    ].as_py()


def unpack_words(packed: pa.Array) -> pa.Array:
    """Split the packed values into a single flat array of words."""
    return pc.split_pattern(packed, b" ").flatten()


class WordCounts:
    """Total word counts over `blocks`, whose rows have a `block` id, packed `words` and `n_uses` as int64 bytes.

    `blocks` must provide the `n_entries` measure, the number of words across all its rows.
    """

    def __init__(self, blocks: MaterializedTable) -> None:
        self.n_shards = 1 + blocks.measures["n_entries"] // _SHARD_ENTRIES
        grouped_df = self._gathered(blocks, "words", "n_uses")
        self._shards = MaterializedTable(
            grouped_df.mapInArrow(
                _sum_word_counts,
                "shard long, known binary, totals binary, n_words long, n_tokens long",
            ),
            **{name: F.zeroifnull(F.sum(name)) for name in ("n_words", "n_tokens")},
        )
        self.n_words, self.n_tokens = (
            self._shards.measures["n_words"],
            self._shards.measures["n_tokens"],
        )

    def table(self) -> DataFrame:
        """Return each `word` that occurs at least once, with its count in `n_uses`."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in iter_single_rows(batches):
                yield pa.record_batch(
                    {
                        "word": unpack_words(shard["known"]),
                        "n_uses": _numbers(shard["totals"]),
                    }
                )

        return self._shards.rows.mapInArrow(unpack, "word binary, n_uses long").filter(
            "n_uses > 0"
        )

    def look_up(self, blocks: MaterializedTable) -> DataFrame:
        """Return each `block` with its `replies` for `lookup_word_counts`. The blocks need not be the ones counted."""
        requests_df = self._gathered(blocks, "words", "block").join(
            self._shards.rows.hint("merge"), "shard", "left"
        )
        replies_df = requests_df.mapInArrow(
            _resolve_count_lookups, "block long, shard long, n_uses binary"
        )
        return replies_df.groupBy("block").agg(
            F.expr("sort_array(collect_list(struct(shard, n_uses))).n_uses AS replies")
        )

    def _gathered(self, blocks: MaterializedTable, *columns: str) -> DataFrame:
        """Group `columns` by shard into `parts`.

        For a corpus larger than the counted one, each shard is salted across several rows to bound the row size.
        """
        n_salts = 1 + blocks.measures["n_entries"] // (_SHARD_ENTRIES * self.n_shards)
        sharded_df = blocks.rows.select("block", "words", "n_uses").mapInArrow(
            partial(_partition_words, n_shards=self.n_shards),
            "shard long, block long, words binary, n_uses binary",
        )
        return sharded_df.groupBy("shard", F.pmod(F.xxhash64("block"), n_salts)).agg(
            F.collect_list(F.struct(*columns)).alias("parts")
        )


def lookup_word_counts(words: pa.Array, replies: pa.Array, n_shards: int) -> np.ndarray:
    """Return the total count of each of a block's `words`, or 0 for an out-of-vocabulary word."""
    counts = np.empty(len(words), np.int64)
    counts[np.argsort(_assign_word_shards(words, n_shards), stable=True)] = _numbers(
        replies
    )
    return counts


def _assign_word_shards(words: pa.Array, n_shards: int) -> np.ndarray:
    starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    hashes = RangeHashes(np.frombuffer(pack_words(words), np.uint8)).of(
        starts[:-1], starts[1:] - 1
    )
    return (mix64(hashes) % n_shards).astype(np.min_scalar_type(n_shards))


def _numbers(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)


def iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _partition_words(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_single_rows(batches):
        words = unpack_words(block["words"])
        shards = _assign_word_shards(words, n_shards)
        order = np.argsort(shards, stable=True)
        unique_shards, shard_sizes = np.unique(shards, return_counts=True)
        offsets = lengths_to_offsets(shard_sizes)
        yield pa.record_batch(
            {
                "shard": unique_shards.astype(np.int64),
                "block": pa.repeat(block["block"][0], len(unique_shards)),
                "words": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, words.take(order)), b" "
                ),
                "n_uses": [
                    chunk.tobytes()
                    for chunk in np.split(
                        _numbers(block["n_uses"])[order], offsets[1:-1]
                    )
                ],
            }
        )


def _sum_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in iter_single_rows(batches):
        words, counts = shard["parts"].flatten().flatten()
        encoded = unpack_words(words).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), _numbers(counts)).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "shard": shard["shard"],
                "known": [pack_words(encoded.dictionary)],
                "totals": [totals.tobytes()],
                "n_words": [np.count_nonzero(totals)],
                "n_tokens": [totals.sum()],
            }
        )


def _resolve_count_lookups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in iter_single_rows(batches):
        words, block_ids = shard["parts"].flatten().flatten()
        totals = _numbers(shard["totals"].drop_null())
        vocab_indices = pc.index_in(
            unpack_words(words), unpack_words(shard["known"])
        ).fill_null(len(totals))
        ends = np.cumsum(pc.count_substring(words, " ").to_numpy() + 1)
        replies = [
            chunk.tobytes()
            for chunk in np.split(
                np.append(totals, 0)[vocab_indices.to_numpy()], ends[:-1]
            )
        ]
        yield pa.record_batch(
            {
                "block": block_ids,
                "shard": pa.repeat(shard["shard"][0], len(block_ids)),
                "n_uses": replies,
            }
        )
