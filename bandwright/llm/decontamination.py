"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join (Xiao et al., 2008).

Each sliding window of a benchmark item is a set of tokens: its shingles paired with their offsets. A document span of
the same length matches if it contains at least the fraction `min_containment` of them. If a match may miss m tokens, it
must contain one of any m + 1, so only the m + 1 rarest in the corpus are used as join keys. Length and position filters
then drop spans that fall outside their document, and the remaining candidates are verified by exact word comparison.

The corpus is scanned twice, once to count tokens and once to probe the index, and is never shuffled: a size-capped
Bloom filter drops non-matching shingles before the joins. The benchmark stays a distributed table and can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.limits import BROADCAST_BYTES
from bandwright.llm.bloom import build_bloom_filter
from bandwright.llm.documents import (
    document_key,
    with_document_key,
    get_column_type,
    exclude_keys,
)
from bandwright.llm.expressions import once
from bandwright.llm.words import (
    NON_ALPHANUMERIC,
    RangeHashes,
    Words,
    lengths_to_offsets,
    ranges,
    iter_slices,
    split_words,
)
from bandwright.operators.lookups import MaterializedTable
from bandwright.sources.folders import materialize

# These settings give the Bloom filter a false positive rate of about 1 in 200,000.
_FILTER_BITS_PER_TOKEN, _FILTER_PROBES = 80, 4


@dataclass(frozen=True)
class OverlapSettings:
    """Contamination thresholds. The default containment of 1 requires an exact word-for-word window match."""

    window_words: int = 13
    shingle_words: int = 4
    min_containment: float = 1.0
    # A document is contaminated if at least 1 / one_word_in of its words are matched.
    one_word_in: int = 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words, self.one_word_in) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                f"sizes must be positive, and min_containment above 0 and at most 1: {self}"
            )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return each document's id, `n_words`, `n_hit`, sorted `item_ids`, word `spans` (begin, end) and `contaminated`.

    `items` is the benchmark, with columns item_id and text. Text is split on non-alphanumeric ASCII characters, and
    A-Z is lowercased. An item shorter than a window forms a single window; an item with no words matches nothing. A
    word counts toward `n_hit` if any window match covers it. Null texts have no words, duplicate items count once,
    items with a null id match but are omitted from `item_ids`, and duplicate documents each produce an output row.
    """
    report = _build_contamination_report(docs, items, id_col, text_col, overlap)
    return report.select(
        F.col("key.id").alias(id_col),
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged."""
    report = _build_contamination_report(docs, items, id_col, text_col, overlap)
    return exclude_keys(
        with_document_key(docs, id_col, text_col), report.filter("contaminated")
    )


def _build_contamination_report(
    docs: DataFrame,
    items: DataFrame,
    id_col: str,
    text_col: str,
    overlap: OverlapSettings,
) -> DataFrame:
    corpus = docs.select(
        document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    windows = _build_item_windows(items, overlap)
    # Map each shingle width to the maximum number of words a window can extend beyond the shingle.
    reach = {width: size - width for width, size in sorted(windows.measures["shapes"])}
    prefix_index = _build_prefix_index(windows, corpus, reach)

    bloom_filter = _broadcast_bloom_filter(
        prefix_index.rows.select("token"), prefix_index.n_rows
    )
    probes_type = "array<struct<token: long, position: long, context_begin: long, context: binary>>"
    schema = f"key {get_column_type(corpus, 'key')}, n_words long, probes {probes_type}"
    scanned_docs = corpus.mapInArrow(
        partial(_probe_shingles, sieve=bloom_filter, reach=reach), schema
    )
    probed_docs = materialize(
        scanned_docs.withColumn("row", F.monotonically_increasing_id())
    )

    matches = (
        _verify_candidates(probed_docs, prefix_index)
        .groupBy("row")
        .agg(
            _merge_spans(F.collect_set("span")).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    candidate_docs = (
        probed_docs.filter("size(probes) > 0")
        .drop("probes")
        .join(matches, "row", "left")
    )
    all_docs = candidate_docs.unionByName(
        probed_docs.filter("size(probes) = 0").drop("probes"), allowMissingColumns=True
    )
    return (
        all_docs.withColumns(
            {name: F.ifnull(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.begin)"
            ),
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND {overlap.one_word_in} * n_hit >= n_words"),
        )
    )


def _build_item_windows(
    items: DataFrame, overlap: OverlapSettings
) -> MaterializedTable:
    """Return the distinct benchmark windows with their item ids and the number of tokens required for a match."""
    schema = f"item_id {get_column_type(items, 'item_id')}, phrase binary, size long, width long, tokens array<long>"
    windows = items.select("item_id", "text").mapInArrow(
        partial(_extract_windows, overlap=overlap), schema
    )
    distinct_windows = windows.groupBy("phrase", "size", "width", "tokens").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    n_needed = F.greatest(
        F.ceil(F.size("tokens") * overlap.min_containment - 1e-9), F.lit(1)
    )
    return MaterializedTable(
        distinct_windows.withColumns(
            {"n_needed": n_needed, "window": F.monotonically_increasing_id()}
        ),
        n_tokens=F.zeroifnull(F.sum(F.size("tokens"))),
        shapes=F.collect_set(F.struct("width", "size")),
    )


def _build_prefix_index(
    windows: MaterializedTable, corpus: DataFrame, reach: dict[int, int]
) -> MaterializedTable:
    """Build an inverted index of `windows` by their rarest tokens, omitting tokens absent from the corpus."""
    tokens = windows.rows.select(
        "window", F.posexplode("tokens").alias("offset", "token")
    )
    bloom_filter = _broadcast_bloom_filter(
        tokens.select("token"), windows.measures["n_tokens"]
    )
    partial_counts = corpus.select("text").mapInArrow(
        partial(_count_shingles, sieve=bloom_filter, reach=reach), "token long, n long"
    )
    token_counts = tokens.join(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "token", "left"
    ).fillna({"n": 0})
    sorted_tokens = token_counts.groupBy("window").agg(
        F.expr("sort_array(collect_list(struct(n, token, offset))) AS by_rarity")
    )
    prefix_tokens = sorted_tokens.join(windows.rows, "window").selectExpr(
        "*", "inline(slice(by_rarity, 1, size(tokens) - n_needed + 1))"
    )
    posting = F.struct("offset", "phrase", "size", "width", "n_needed", "item_ids")
    return MaterializedTable(
        prefix_tokens.filter("n > 0")
        .groupBy("token")
        .agg(F.collect_list(posting).alias("windows"))
    )


def _verify_candidates(
    probed_docs: DataFrame, prefix_index: MaterializedTable
) -> DataFrame:
    """Verify candidates and return each matching `span` with its document's `row` and its window's `item_ids`."""
    joined = prefix_index.look_up(
        probed_docs.select("row", "n_words", F.inline("probes")), "token"
    )
    aligned = joined.select("*", F.inline("windows")).withColumn(
        "begin", F.expr("position - offset")
    )
    in_bounds = aligned.filter(
        "n_words >= size AND begin >= 0 AND begin + size <= n_words"
    ).withColumns(
        {
            "wanted": F.expr("split(string(phrase), ' ')"),
            "found": F.expr(
                "slice(split(string(context), ' '), begin - context_begin + 1, size)"
            ),
        }
    )
    n_shared = "size(filter(sequence(1, size - width + 1), at -> slice(wanted, at, width) = slice(found, at, width)))"
    verified = in_bounds.filter(f"wanted = found OR {n_shared} >= n_needed")
    return verified.selectExpr(
        "row", "item_ids", "struct(begin, begin + size AS end) AS span"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def positions_to_spans(positions: Column) -> Column:
        run_starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        run_ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda first, last: F.struct(first.alias("begin"), (last + 1).alias("end")),
        )

    covered_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["begin"], span["end"] - 1))
    )
    return once(F.sort_array(F.array_distinct(covered_positions)), positions_to_spans)


def _broadcast_bloom_filter(tokens: DataFrame, n_tokens: int) -> Broadcast:
    """Broadcast a Bloom filter of `tokens`, capped at the broadcast limit. False positives only add join input."""
    spark = tokens.sparkSession
    n_bits = min(_FILTER_BITS_PER_TOKEN * n_tokens, 8 * BROADCAST_BYTES.of(spark))
    return spark.sparkContext.broadcast(
        build_bloom_filter(tokens, n_bits, _FILTER_PROBES)
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch[row_slice], split_words(
                batch["text"][row_slice], NON_ALPHANUMERIC
            )


def _extract_windows(
    batches: Iterator[pa.RecordBatch], overlap: OverlapSettings
) -> Iterator[pa.RecordBatch]:
    for batch, words in _tokenize_batches(batches):
        size_per_item = np.minimum(words.lengths, overlap.window_words)
        n_windows = words.lengths - size_per_item + (size_per_item > 0)
        window_starts = ranges(words.bounds[:-1], n_windows)
        window_sizes = np.repeat(size_per_item, n_windows)
        widths = np.minimum(window_sizes, overlap.shingle_words)
        n_tokens = window_sizes - widths + 1
        positions = ranges(window_starts, n_tokens)
        tokens = RangeHashes(words.data).of(
            words.starts[positions],
            words.starts[positions + np.repeat(widths, n_tokens)],
        )
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(
                    np.repeat(np.arange(len(batch)), n_windows)
                ),
                "phrase": pa.array(
                    words.phrases(window_starts, window_starts + window_sizes),
                    pa.binary(),
                ),
                "size": window_sizes,
                "width": widths,
                "tokens": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_tokens), tokens.view(np.int64)
                ),
            }
        )


def _filter_shingles(
    words: Words, sieve: Broadcast, reach: dict[int, int]
) -> np.ndarray:
    """Return shingles that pass the Bloom filter, in text order: token, text index, position and context bounds."""
    hashes = RangeHashes(words.data)
    candidates = [np.empty((5, 0), np.int64)]
    for width, margin in reach.items():
        tokens = hashes.of(words.starts[:-width], words.starts[width:])
        positions = sieve.value.passing(tokens)
        text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
        text_begin = words.bounds[text_idx]
        text_end = words.bounds[text_idx + 1]
        context_bounds = np.maximum(positions - margin, text_begin), np.minimum(
            positions + width + margin, text_end
        )
        candidates.append(
            np.stack(
                [tokens[positions].view(np.int64), text_idx, positions, *context_bounds]
            )[:, positions + width <= text_end]
        )
    shingles = np.hstack(candidates)
    return shingles[:, np.argsort(shingles[2])]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast, reach: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for _, words in _tokenize_batches(batches):
        yield pa.record_batch(
            list(np.unique_counts(_filter_shingles(words, sieve, reach)[0])),
            ["token", "n"],
        )


def _probe_shingles(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast, reach: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for batch, words in _tokenize_batches(batches):
        tokens, text_idx, positions, context_begin, context_end = _filter_shingles(
            words, sieve, reach
        )
        text_begin = words.bounds[text_idx]
        context = pa.array(words.phrases(context_begin, context_end), pa.binary())
        probes = pa.StructArray.from_arrays(
            [tokens, positions - text_begin, context_begin - text_begin, context],
            ["token", "position", "context_begin", "context"],
        )
        probes_per_text = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(batch) + 1)), probes
        )
        yield pa.record_batch(
            {"key": batch["key"], "n_words": words.lengths, "probes": probes_per_text}
        )
