"""A hidden Markov language model, trained with Baum-Welch on the whole corpus (Rabiner, 1989).

Each state emits a symbol, and each symbol emits one of its words in proportion to that word's smoothed count. Frequent
words get dedicated symbols, and all others are hashed to shared symbols by prefix and suffix. This keeps the broadcast
tables at a fixed size, while the exact vocabulary grows with the corpus and remains a distributed table.

The corpus is tokenized once into dictionary-encoded blocks. Each iteration takes one scan of the blocks and one
aggregation of expected counts. Word counts are looked up per dictionary entry rather than per token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.llm.documents import get_column_type
from bandwright.llm.hmm import Hmm, Lattice, normalise_rows
from bandwright.llm.word_counts import (
    WordCounts,
    pack_words,
    iter_single_rows,
    unpack_words,
    lookup_word_counts,
)
from bandwright.llm.words import (
    BATCH_BYTES,
    WHITE_SPACE,
    lengths_to_offsets,
    mix64,
    iter_slices,
    split_words,
)
from bandwright.operators.lookups import MaterializedTable

# Additive smoothing constant, applied to every word and to the single unknown word.
_PSEUDO_COUNT = 0.5

# Minimum frequency and maximum byte length for a word to get a dedicated symbol.
_MIN_SYMBOL_USES, _MAX_SYMBOL_BYTES = 5, 64

# Initial self-transition probability. A high value helps states separate languages and topics early in training.
_SELF_TRANSITION_PROB = 0.95


@dataclass(frozen=True)
class HmmSettings:
    n_states: int = 8
    n_iterations: int = 6
    n_word_symbols: int = 1 << 14
    n_shared_symbols: int = 1 << 12
    seed: int = 0


class Alphabet(NamedTuple):
    """Maps words to symbol IDs: first the `frequent` words in order, then the shared symbols, then the unknown symbol."""

    frequent: pa.Array
    n_shared: int

    @property
    def unknown(self) -> int:
        return len(self.frequent) + self.n_shared

    def symbols(self, words: pa.Array) -> np.ndarray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        first = offsets[:-1]
        last = np.maximum(offsets[1:] - 2, offsets[:-1])
        affix_offsets = np.column_stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
        )
        affixes = (
            np.frombuffer(pack_words(words) + b" ", np.uint8)[affix_offsets]
            .view("<u4")
            .ravel()
        )
        shared_ids = len(self.frequent) + (
            mix64(affixes.astype(np.uint64)) % self.n_shared
        ).astype(np.intp)
        frequent_ids = pc.index_in(words, self.frequent).fill_null(-1).to_numpy()
        return np.where(frequent_ids >= 0, frequent_ids, shared_ids)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` holds the training word counts, and `unigram` each symbol's smoothed probability."""

    counts: WordCounts
    alphabet: Alphabet
    unigram: np.ndarray
    hmm: Hmm

    def score(self, blocks: MaterializedTable) -> DataFrame:
        """Score each document in the output of `tokenize_corpus`.

        Returns `id`, `is_training`, `n_tokens`, `n_known`, `base_score` and `score`. Both scores are log10
        probabilities of the whole text: `base_score` uses only smoothed word counts, and `score` uses the HMM, summed
        over all state paths. Both assign the same small probability to unknown words.
        """
        total = self.counts.n_tokens + _PSEUDO_COUNT * (self.counts.n_words + 1)
        broadcast_model = _share(
            blocks.rows, self.alphabet, self.hmm, self.unigram, np.float64
        )
        schema = (
            f"id {get_column_type(blocks.rows.select(F.explode('ids')), 'col')}, is_training boolean, "
            "n_tokens long, n_known long, base_score double, score double"
        )
        joined_df = blocks.rows.drop("n_uses").join(
            self.counts.look_up(blocks).hint("merge"), "block"
        )
        return joined_df.mapInArrow(
            partial(
                _score_blocks,
                shared=broadcast_model,
                total=total,
                n_shards=self.counts.n_shards,
            ),
            schema,
        )


def tokenize_corpus(
    docs: DataFrame,
    is_training: Column | bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> MaterializedTable:
    """Tokenize documents into checkpointed blocks for fitting and scoring. `is_training` selects the training rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so a null or empty text has
    one token. Duplicate rows are counted and scored separately.
    """
    input_df = docs.select(id_col, F.lit(is_training).eqNullSafe(True), text_col).toDF(
        "id", "is_training", "text"
    )
    schema = (
        f"ids array<{get_column_type(input_df, 'id')}>, is_training array<boolean>, lengths array<long>, "
        "n_entries long, words binary, n_uses binary, codes binary"
    )
    blocks_df = input_df.mapInArrow(_encode_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return MaterializedTable(blocks_df, n_entries=F.zeroifnull(F.sum("n_entries")))


def fit_language_model(
    blocks: MaterializedTable, settings: HmmSettings = HmmSettings()
) -> LanguageModel:
    """Run Baum-Welch on all training rows from `tokenize_corpus`. If there are none, every token is unknown."""
    counts = WordCounts(blocks)
    eligible_df = counts.table().filter(
        f"n_uses >= {_MIN_SYMBOL_USES} AND length(word) <= {_MAX_SYMBOL_BYTES}"
    )
    frequent_words = (
        eligible_df.orderBy(F.desc("n_uses"), "word")
        .limit(settings.n_word_symbols)
        .toArrow()["word"]
    )
    alphabet = Alphabet(
        frequent_words.combine_chunks().cast(pa.binary()), settings.n_shared_symbols
    )

    [symbol_counts] = _sum_tables(
        counts.table(),
        partial(_symbol_masses, alphabet=alphabet),
        (1, alphabet.unknown + 1),
    )
    symbol_counts[alphabet.unknown] = _PSEUDO_COUNT
    unigram = normalise_rows(symbol_counts)
    n_states = settings.n_states

    noise = np.random.default_rng(settings.seed).lognormal(
        size=(n_states, len(unigram))
    )
    initial_transition = (
        _SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _SELF_TRANSITION_PROB) / n_states
    )
    hmm = Hmm(
        normalise_rows(np.ones(n_states)),
        initial_transition,
        _emission_probabilities(noise * symbol_counts, unigram),
    )
    for _ in range(settings.n_iterations):
        broadcast_model = _share(blocks.rows, alphabet, hmm, unigram, np.float32)
        shape = np.column_stack(hmm).shape
        sums = _sum_tables(
            blocks.rows.drop("ids", "n_uses"),
            partial(_expected_counts, shared=broadcast_model),
            shape,
        )
        broadcast_model.destroy()
        start, transition, emission = np.hsplit(sums, [1, 1 + n_states])
        hmm = Hmm(
            normalise_rows(start.ravel() + 1),
            normalise_rows(transition + 1),
            _emission_probabilities(emission, unigram),
        )
    return LanguageModel(counts, alphabet, unigram, hmm)


def _emission_probabilities(counts: np.ndarray, unigram: np.ndarray) -> np.ndarray:
    """Normalize counts using a unigram prior worth one count per symbol. All states share one unknown-word probability."""
    known = counts[:, :-1] + np.count_nonzero(unigram) * unigram[:-1]
    known *= (1 - unigram[-1]) / np.maximum(
        known.sum(1, keepdims=True), np.finfo(float).tiny
    )
    return np.column_stack([known, np.full(len(known), unigram[-1])])


def _share(
    blocks: DataFrame, alphabet: Alphabet, hmm: Hmm, unigram: np.ndarray, dtype: type
) -> Broadcast:
    """Broadcast the model. Emissions are divided by the unigram, so likelihoods are relative to the base score."""
    ratios = np.divide(
        hmm.emission, unigram, out=np.ones_like(hmm.emission), where=unigram > 0
    )
    relative_hmm = Hmm(
        *(table.astype(dtype) for table in (hmm.start, hmm.transition, ratios))
    )
    return blocks.sparkSession.sparkContext.broadcast(
        (tuple(alphabet), tuple(relative_hmm))
    )


def _sum_tables(
    df: DataFrame, compute_tables: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the matrices that `compute_tables` yields across all partitions. Each matrix column is shuffled as one row."""
    value_cols = [f"value_{row}" for row in range(shape[0])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute_tables(batches), np.zeros(shape))
        nonzero_positions = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            [nonzero_positions, *total[:, nonzero_positions]], ["position", *value_cols]
        )

    partials_df = df.mapInArrow(
        sum_partition,
        ", ".join(["position long", *(f"{name} double" for name in value_cols)]),
    )
    positions, *values = (
        column.to_numpy()
        for column in partials_df.groupBy("position").sum(*value_cols).toArrow().columns
    )
    sums = np.zeros(shape)
    sums[:, positions] = values
    return sums


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], BATCH_BYTES):
            rows = batch[row_slice]
            words = split_words(rows["text"], WHITE_SPACE)
            dictionary, codes = words.dictionary()
            # The end token is the empty string, which cannot collide with a real word.
            codes = np.insert(codes, words.bounds[1:], len(dictionary))
            lengths = words.lengths + 1
            training_mask = np.repeat(
                rows["is_training"].to_numpy(zero_copy_only=False), lengths
            )
            list_cols = {
                "ids": rows["id"],
                "is_training": rows["is_training"],
                "lengths": lengths,
            }
            # Byte-shuffle the codes: grouping the mostly zero high bytes greatly improves compression.
            byte_planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T
            yield pa.record_batch(
                {
                    **{
                        name: pa.ListArray.from_arrays([0, len(rows)], values)
                        for name, values in list_cols.items()
                    },
                    "n_entries": [len(dictionary) + 1],
                    "words": [
                        pack_words(pa.concat_arrays([dictionary, pa.array([b""])]))
                    ],
                    "n_uses": [
                        np.bincount(
                            codes[training_mask], minlength=len(dictionary) + 1
                        ).tobytes()
                    ],
                    "codes": [pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)],
                }
            )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield the row, dictionary, token codes and document lengths of each block."""
    for block in iter_single_rows(batches):
        lengths = block["lengths"].flatten().to_numpy()
        byte_planes = np.frombuffer(
            pa.decompress(block["codes"][0].as_buffer(), 4 * lengths.sum(), "zstd"),
            np.uint8,
        )
        codes = np.column_stack(tuple(byte_planes.reshape(4, -1))).view("<i4").ravel()
        yield block, unpack_words(block["words"]), codes, lengths


def _symbol_masses(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[np.ndarray]:
    for batch in batches:
        smoothed_counts = batch["n_uses"].to_numpy() + _PSEUDO_COUNT
        yield np.bincount(
            alphabet.symbols(batch["word"]), smoothed_counts, alphabet.unknown + 1
        )


def _expected_counts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[np.ndarray]:
    alphabet = Alphabet(*shared.value[0])
    hmm = Hmm(*shared.value[1])
    for block, words, codes, lengths in _decode_blocks(batches):
        if (
            is_training := block["is_training"].flatten().to_numpy(zero_copy_only=False)
        ).any():
            symbols = alphabet.symbols(words)[codes[np.repeat(is_training, lengths)]]
            yield np.column_stack(
                Lattice(hmm, symbols, lengths[is_training]).expected_counts()
            )


def _score_blocks(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, total: float, n_shards: int
) -> Iterator[pa.RecordBatch]:
    alphabet = Alphabet(*shared.value[0])
    hmm = Hmm(*shared.value[1])
    for block, words, codes, lengths in _decode_blocks(batches):
        word_counts = lookup_word_counts(words, block["replies"].flatten(), n_shards)
        doc_starts = lengths_to_offsets(lengths)[:-1]
        symbols = np.where(word_counts > 0, alphabet.symbols(words), alphabet.unknown)
        base_scores = np.add.reduceat(
            np.log10((word_counts + _PSEUDO_COUNT) / total)[codes], doc_starts
        )
        yield pa.record_batch(
            {
                "id": block["ids"].flatten(),
                "is_training": block["is_training"].flatten(),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (word_counts > 0)[codes], doc_starts, dtype=np.int64
                ),
                "base_score": base_scores,
                "score": base_scores
                + Lattice(hmm, symbols[codes], lengths).log10_likelihoods(),
            }
        )
