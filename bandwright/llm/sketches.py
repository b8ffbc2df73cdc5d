"""FracMinHash (scaled MinHash) shingle sketches (Irber et al., 2022), using only Spark built-in functions.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range, so it grows with the text. Sampling
is consistent across texts, so the fraction of one sketch found in another estimates containment, even for texts of
very different lengths. The sketch of a union is the union of the sketches.

A text too short to have a hash below the threshold retains its minimum hash, so that different short texts remain
distinguishable. Containment estimates exclude this fallback hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.llm.expressions import once

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class ScaledSketch:
    """Operations on sketches (sorted arrays of distinct longs). Only compare sketches built with the same settings."""

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError(f"scale and shingle_words must be positive: {self}")

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of `text` after lowercasing it and splitting on ASCII whitespace.

        Text with fewer than `shingle_words` words forms a single shingle. Null text or text without words yields an
        empty sketch.
        """
        words = F.array_remove(F.split(F.lower(F.ifnull(text, F.lit(""))), r"\s+"), "")
        return once(
            once(
                F.transform(words, lambda word: F.xxhash64(word)), self._shingle_hashes
            ),
            self._retained,
        )

    def merge(self, *sketches: Column | str) -> Column:
        """Merge `sketches` into the sketch of the union of their shingle sets."""
        return once(F.concat(*sketches), self._retained)

    def containment(self, query: Column | str, target: Column | str) -> Column:
        """Estimate the fraction of `query` shingles found in `target`, or null if `query` has no sampled hashes."""
        return once(
            self._below(query),
            lambda hashes: F.try_divide(
                F.size(F.array_intersect(hashes, target)), F.size(hashes)
            ),
        )

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity. Identical sketches, including empty ones, score 1."""
        intersection_size = F.size(F.array_intersect(left, right))
        union_size = F.size(F.array_union(left, right))
        return F.ifnull(F.try_divide(intersection_size, union_size), F.lit(1.0))

    def n_shingles(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles."""
        return F.size(self._below(sketch)).cast("long") * self.scale

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            word_hashes = (
                F.get(words, start + offset) for offset in range(self.shingle_words)
            )
            return F.xxhash64(*word_hashes).bitwiseAND(_MAX_HASH)

        return F.transform(
            F.slice(
                words, 1, F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))
            ),
            hash_shingle,
        )

    def _below(self, hashes: Column | str) -> Column:
        return F.filter(hashes, lambda value: value <= _MAX_HASH // self.scale)

    def _retained(self, hashes: Column) -> Column:
        return F.sort_array(
            F.array_union(
                self._below(hashes), F.array_compact(F.array(F.array_min(hashes)))
            )
        )


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Add a `sketch` column without a shuffle. Identical texts get identical sketches; see `ScaledSketch.of`."""
    return docs.withColumn("sketch", sketch.of(text_col))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a lowercase hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
