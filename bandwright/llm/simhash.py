"""Detect near-duplicate documents with SimHash (Charikar, 2002) and a self-join over binary tries.

Only distinct 8-byte fingerprints are shuffled. Spark partitions the top level of the trie: fingerprints that match
under a pigeonhole mask share a bucket, which is a trie root. Each task traverses the node pairs under its roots and
returns a spanning forest of the matches instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.llm.components import Components
from bandwright.llm.documents import (
    document_key,
    deduplicate_by_document_key,
    exclude_keys,
)
from bandwright.llm.pigeonhole import block_masks, bucket_key, explode_masks
from bandwright.llm.storing import stored
from bandwright.llm.trie import Tries
from bandwright.llm.words import WHITE_SPACE, Words, ranges, iter_slices, split_words
from bandwright.operators.lookups import MaterializedTable
from bandwright.sources.folders import materialize

_SEED = 42

# Target maximum number of unrelated fingerprints per trie root.
_ROOT_SIZE = 256


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash as a long: the bits set in over half of the XXH64 shingle hashes, including duplicates.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than `shingle_words` words forms
    a single shingle. Null text or text without words yields 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            _majority_vote_bits(split_words(texts[rows], WHITE_SPACE), shingle_words)
            for rows in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return fingerprint(text)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, so all texts without words
    form one group. Duplicate rows are preserved, and null ids sort first.
    """
    groups = _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    return groups.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, choosing by smallest id, then smallest text hash."""
    groups = _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    return exclude_keys(
        deduplicate_by_document_key(docs, id_col, text_col),
        groups.filter("key != keeper"),
    )


def find_hamming_edges(
    fingerprints: MaterializedTable, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values into near-duplicate groups.

    The edges yield the same connected components as all pairs within `max_distance`. Skewed buckets are split into
    tiles of at least `tile_size`, with one trie per pair of tiles. This distributes arbitrarily large groups of near
    duplicates across the cluster without missing any matches.
    """
    masks = block_masks(max_distance, fingerprints.n_rows, _ROOT_SIZE)
    bucketed = fingerprints.rows.select("fingerprint", explode_masks(masks)).select(
        "fingerprint", bucket_key().alias("root")
    )
    # Each fingerprint is replicated once per tile, so scale the tile size with the bucket size, up to a cap.
    scaled_tile_size = F.least(
        F.greatest(F.sqrt(F.count("*") * tile_size) / 2, F.lit(tile_size)),
        F.lit(64 * tile_size),
    )
    tile_counts = bucketed.groupBy("root").agg(
        F.ceil(F.count("*") / scaled_tile_size).alias("n_tiles")
    )
    skewed_buckets = stored(
        tile_counts.filter("n_tiles > 2"), fingerprints.n_rows * len(masks) // tile_size
    )

    n_tiles = F.ifnull("n_tiles", F.lit(2))
    tiled = skewed_buckets.look_up(bucketed, "root").select(
        "root",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), n_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    trie_key = F.xxhash64(
        "root", F.least("tile", "other"), F.greatest("tile", "other")
    ).alias("trie")
    partitioned = (
        tiled.filter("tile != other")
        .select(trie_key, "fingerprint")
        .repartition("trie")
    )
    sorted_fingerprints = partitioned.sortWithinPartitions("trie", "fingerprint")
    return sorted_fingerprints.mapInArrow(
        partial(_find_trie_edges, budget=max_distance), "a long, b long"
    )


def _assign_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper`, the canonical (smallest) key in its group."""
    fingerprinted = materialize(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    vertices = MaterializedTable(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("size")
        )
    )
    components = Components(find_hamming_edges(vertices, max_distance), vertices.n_rows)
    labelled = components.label(vertices.rows, "fingerprint", "component")
    canonical_keys = labelled.groupBy("component").agg(
        F.min("key").alias("keeper"), F.sum("size").alias("n_members")
    )
    duplicate_groups = stored(canonical_keys.filter("n_members > 1"), vertices.n_rows)
    joined = duplicate_groups.look_up(
        components.label(fingerprinted, "fingerprint", "component"), "component"
    )
    return joined.withColumn("keeper", F.coalesce("keeper", "key"))


def _majority_vote_bits(words: Words, shingle_words: int) -> np.ndarray:
    widths = np.minimum(words.lengths, shingle_words)
    shingle_counts = words.lengths - widths + (widths > 0)
    starts = ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Building a histogram for each of the eight bytes per text is cheaper than counting 64 individual bits.
    bin_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")


def _find_trie_edges(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for trie_keys, fingerprints in _rebatch_by_trie(batches):
        starts = np.flatnonzero(np.append(True, trie_keys[1:] != trie_keys[:-1]))
        # Flipping the sign bit maps Spark's signed order to the trie's unsigned order and preserves Hamming distances.
        labels = fingerprints[
            Tries(fingerprints.view(np.uint64) ^ (1 << 63), starts).link(budget)
        ]
        yield pa.record_batch(
            {
                "a": labels[labels != fingerprints],
                "b": fingerprints[labels != fingerprints],
            }
        )


def _rebatch_by_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the sorted `trie` and `fingerprint` columns so that no trie spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        buffered = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            buffered, [np.searchsorted(buffered[0], buffered[0, -1])]
        )
        if complete.size:
            yield complete
    if pending.size:
        yield pending
