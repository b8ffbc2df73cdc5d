"""Pack tokenized documents into sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Planning uses only the chunk length histogram, whose size is bounded by the sequence length regardless of corpus
size. The plan gives the number of sequences for each pattern of lengths. The k-th chunk of a given length is then
assigned to the k-th slot of that length. Only lengths are sorted; token ids are written once and joined once.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.llm.documents import get_column_type
from bandwright.llm.tokenizing import TextEncoder
from bandwright.llm.words import lengths_to_offsets, ranges, iter_slices
from bandwright.operators.lookups import MaterializedTable
from bandwright.operators.ranking import with_distributed_row_number
from bandwright.sources.folders import new_scratch_path
from bandwright.sources.tables import create_local_df

_ID_BYTES = 4


class Pattern(NamedTuple):
    """A layout shared by `n_packs` sequences of `n_tokens` tokens each, as `runs` of (chunk length, chunk count)."""

    n_tokens: int
    runs: tuple[tuple[int, int], ...]
    n_packs: int

    def extended(self, length: int, n_chunks: int, n_packs: int) -> "Pattern":
        runs = Counter(dict(self.runs)) + Counter({length: n_chunks})
        return self._make(
            (self.n_tokens + length * n_chunks, tuple(runs.items()), n_packs)
        )


def plan_patterns(histogram: Mapping[int, int], max_tokens: int) -> list[Pattern]:
    """Assign each chunk, longest first, to the shortest pack, or to a new pack if it does not fit.

    Identical packs are updated together as one pattern, so the cost does not depend on the chunk counts.
    """
    if not all(length is not None and 0 < length <= max_tokens for length in histogram):
        raise ValueError(f"every length must lie between 1 and {max_tokens}")
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].n_tokens + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.n_packs)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_assigned)
                )
            n_remaining -= n_assigned
        # Only a new pack has capacity left, so fill each one before opening the next.
        n_full_packs, remainder = divmod(n_remaining, max_tokens // length)
        for n_chunks, n_packs in ((max_tokens // length, n_full_packs), (remainder, 1)):
            if n_chunks and n_packs:
                heapq.heappush(
                    patterns, Pattern(length * n_chunks, ((length, n_chunks),), n_packs)
                )
    return sorted(patterns, reverse=True)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into chunks of at most `max_tokens` tokens.

    Returns one row per chunk: the id, `start`, `length`, `doc_tokens`, and `ids` as little-endian uint32 values.
    Null or empty text yields only `end_id`, and duplicate rows are chunked separately. `tokenizer_path` only needs
    to be readable on the driver.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {get_column_type(texts, 'id')}, start long, length long, doc_tokens long, ids binary"
    chunks = texts.mapInArrow(
        partial(
            _chunk_batches, shared=tokenizer_bc, end_id=end_id, max_tokens=max_tokens
        ),
        schema,
    )
    return chunks.withColumnRenamed("id", id_col)


def pack_chunks(chunks: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Pack chunks by `length`, adding a contiguous zero-based `sequence_id` and the `offset` within that sequence.

    Chunks of equal length are ranked by content hash, so the result is independent of partitioning and a heavily
    skewed length is ranked across many tasks. Duplicate rows get adjacent slots.
    """
    spark = chunks.sparkSession
    scratch_path = new_scratch_path(chunks.sparkSession, "pieces")
    keyed = chunks.selectExpr(
        "monotonically_increasing_id() AS piece",
        "length",
        "xxhash64(*) AS draw",
        "struct(*) AS row",
    )
    # Write Parquet instead of checkpointing so that counting and ranking benefit from column pruning.
    keyed.write.parquet(scratch_path, compression="zstd")
    staged = spark.read.schema(keyed.schema).parquet(scratch_path)

    patterns = plan_patterns(
        dict(staged.groupBy("length").count().take(max_tokens + 1)), max_tokens
    )
    schema = "length long, first_rank long, end_rank long, per_pack long, first_sequence long, first_offset long"
    # Safe to broadcast: there are at most three patterns per length, so `max_tokens` bounds the table size.
    placements = F.broadcast(
        create_local_df(spark, list(_iter_placements(patterns)), schema)
    )
    ranked = with_distributed_row_number(
        staged.drop("row"), ["length"], [F.col("draw"), F.col("piece")], "rank"
    )
    assignments = (
        ranked.join(placements, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) DIV per_pack AS sequence_id",
            "first_offset + (rank - first_rank) % per_pack * length AS offset",
        )
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        staged.join(MaterializedTable(assignments).join_side(), "piece")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, the chunk `offsets`, and `ids` padded to `max_tokens`."""
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.rpad(
        ids, max_tokens * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _iter_placements(patterns: list[Pattern]) -> Iterator[dict]:
    """Yield the chunk rank range and starting position for each run of each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += per_pack * pattern.n_packs
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank[length],
                "per_pack": per_pack,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            offset += length * per_pack
        first_sequence += pattern.n_packs


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    # Workers cache broadcast values, so storing the encoder there reuses its word cache across tasks.
    encoder = shared.value["encoder"] = shared.value.get("encoder") or TextEncoder(
        shared.value["definition"]
    )
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice])
            # Release memory freed as the encoder's arrays grow; Arrow would otherwise hold it until the worker exits.
            pa.default_memory_pool().release_unused()
            ids = np.insert(
                encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<u4")
            doc_tokens = encoded.value_lengths().to_numpy() + 1
            n_chunks = -(-doc_tokens // max_tokens)
            doc_idx = np.repeat(np.arange(len(encoded)), n_chunks)
            start = ranges(0, n_chunks) * max_tokens
            length = np.minimum(doc_tokens[doc_idx] - start, max_tokens)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(length) * _ID_BYTES),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"][row_slice].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_idx), buffers
                    ).cast(pa.binary()),
                }
            )
