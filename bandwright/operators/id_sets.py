"""Bitmap sets of request ids. Each row holds a `word` index (id // 64) and a `bits` mask with one bit per id.

Packing is an aggregation, so it deduplicates redelivered requests and runs mostly before the shuffle. With
sequential ids, dozens of requests are shuffled as one row. With sparse ids, packing costs the same as
ordinary deduplication. The results are exact in both cases.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.operators.lookups import MaterializedTable

PACKED_SCHEMA = "word bigint, bits bigint"

# A request id's word index, and its bit mask within that word.
WORD_INDEX_EXPR = "shiftright(request_id, 6)"
BIT_MASK_EXPR = "shiftleft(1L, int(request_id & 63))"

# Persisted state is split into ranges of about four million ids, assigned round-robin to 256 buckets.
WORD_BUCKET_EXPR = "pmod(shiftright(word, 16), 256)"
ID_BUCKET_EXPR = WORD_BUCKET_EXPR.replace("word", WORD_INDEX_EXPR)

# Maximum number of id ranges in a scan filter.
_MAX_RANGES = 16

_IS_MEMBER = f"{WORD_INDEX_EXPR} = member_word AND {BIT_MASK_EXPR} & member_bits <> 0"


def pack_ids(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Pack request ids into one bitmap per combination of `keys`. Duplicates of a request must have equal `keys`."""
    return df.groupBy(*keys, F.expr(f"{WORD_INDEX_EXPR} AS word")).agg(
        F.expr(f"bit_or({BIT_MASK_EXPR}) AS bits")
    )


def unpack_ids(packed: DataFrame) -> DataFrame:
    """Explode bitmaps into one row per id, with `request_id` followed by the key columns."""
    # Generate only the offsets from the lowest to the highest set bit, so a word with a single id yields one row.
    offsets_sql = "sequence(length(bin(bits)) - greatest(length(btrim(bin(bits), '0')), 1), length(bin(bits)) - 1)"
    offsets = packed.selectExpr("*", f"explode({offsets_sql}) AS offset").filter(
        "getbit(bits, offset) = 1"
    )
    return offsets.select(
        F.expr("shiftleft(word, 6) + offset AS request_id"), *_key_columns(packed)
    )


def unite_ids(packed: DataFrame) -> DataFrame:
    """Union the bitmaps that have the same keys."""
    return packed.groupBy(*_key_columns(packed), "word").agg(
        F.expr("bit_or(bits) AS bits")
    )


def count_ids(packed: DataFrame) -> DataFrame:
    """Return the cardinality of each bitmap as `n_requests`."""
    return packed.groupBy(*_key_columns(packed)).agg(
        F.expr("sum(bit_count(bits)) AS n_requests")
    )


def _key_columns(packed: DataFrame) -> list[str]:
    return [name for name in packed.columns if name not in ("word", "bits")]


class IdSet:
    """A materialized bitmap of request ids with size statistics, used to filter larger tables.

    Its `buckets` and id ranges enable file skipping. The bitmap is broadcast only if it fits the broadcast limit.
    """

    def __init__(self, words: DataFrame) -> None:
        self._table = MaterializedTable(
            words, buckets=F.expr(f"collect_set({WORD_BUCKET_EXPR})")
        )
        self.words, self.buckets = self._table.rows, self._table.measures["buckets"]

    @classmethod
    def of(cls, df: DataFrame) -> IdSet:
        """Build a set from the `request_id` column."""
        return cls(pack_ids(df))

    def intersect(self, packed: DataFrame) -> DataFrame:
        """Intersect each bitmap in `packed` with this set."""
        matched = packed.join(
            self._members(), F.expr("word = member_word AND bits & member_bits <> 0")
        )
        return matched.withColumn("bits", F.expr("bits & member_bits")).select(
            *packed.columns
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to this set's ids without a shuffle. Other ids may remain unless the set is broadcast."""
        in_range = df.filter(
            " OR ".join(
                [
                    "false",
                    *(f"request_id BETWEEN {lo}L AND {hi}L" for lo, hi in self._ranges),
                ]
            )
        )
        return (
            in_range.join(self._members(), F.expr(_IS_MEMBER), "left_semi")
            if self._table.is_small
            else in_range
        )

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Drop rows whose id is in the set. If the anti join needs a shuffle, deduplicate the rows first."""
        if not self._table.n_rows:
            return df
        candidates = df if self._table.is_small else df.distinct()
        return candidates.join(self._members(), F.expr(_IS_MEMBER), "left_anti")

    @cached_property
    def _ranges(self) -> list[tuple[int, int]]:
        """Id ranges covering the set, split at the largest gaps so that one very old id does not widen the scan."""
        bounds = (
            self.words.groupBy(F.expr(WORD_BUCKET_EXPR))
            .agg(F.min("word") * 64, F.max("word") * 64 + 63)
            .collect()
        )
        starts, ends = (
            sorted(row[col_index] for row in bounds) for col_index in (1, 2)
        )
        gap_indices = sorted(
            range(1, len(bounds)), key=lambda i: ends[i - 1] - starts[i]
        )[: _MAX_RANGES - 1]
        splits = [
            0,
            *sorted(i for i in gap_indices if starts[i] > ends[i - 1] + 1),
            len(bounds),
        ]
        return [
            (starts[lo], ends[hi - 1]) for lo, hi in zip(splits, splits[1:]) if bounds
        ]

    def _members(self) -> DataFrame:
        return self._table.join_side().selectExpr(
            "word AS member_word", "bits AS member_bits"
        )
