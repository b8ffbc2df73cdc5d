"""Blocking keys for texts with high edit similarity, using only Spark built-in functions.

Two similar texts are guaranteed to share a key if both are short. Longer texts share one if an unedited substring is
sampled from both. This is almost certain for whole-word edits, but less likely when typos affect nearly every word.
Guaranteed recall would require four-character substrings, which nearly all texts have in common.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwright.llm.expressions import once

# Texts with fewer characters than this are treated as short.
_SHORT_TEXT_CHARS = 20

# (inclusive min length, exclusive max length, substring width), where length is that of the shorter text in a pair.
_SUBSTRING_WIDTHS = ((8, 32, 8), (32, 64, 12), (64, 1 << 31, 16))

# Bottom-k sample size: for each width, a text is represented by the substrings with the smallest hashes.
_SAMPLE_SIZE = 24

# Approximate number of hashes sorted per text to select its sample. Affects performance only.
_SHORTLIST_SIZE = 40


def allowed_edits(longer_length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance that satisfies `min_similarity`, given the longer text's length."""
    return F.floor(longer_length * (1 - min_similarity) + 1e-9).cast("int")


def edit_blocking_keys(text: Column, min_similarity: float) -> Column:
    """Return the array of blocking keys for a non-empty text. Hash collisions only cause extra comparisons."""
    length = F.length(text)
    empty_keys = F.array().cast("array<long>")
    max_edits = allowed_edits(length, min_similarity)
    keys = [
        F.when(length < _SHORT_TEXT_CHARS, _deletion_hashes(text, max_edits)).otherwise(
            empty_keys
        )
    ]
    can_match_long_text = length >= _SHORT_TEXT_CHARS - allowed_edits(
        F.lit(_SHORT_TEXT_CHARS), min_similarity
    )
    for min_length, max_length, width in _SUBSTRING_WIDTHS:
        width_applies = (
            can_match_long_text
            & (length >= min_length)
            & (length - max_edits < max_length)
        )
        keys.append(
            F.when(width_applies, _substring_min_hashes(text, width)).otherwise(
                empty_keys
            )
        )
    return F.concat(*keys)


def _deletion_hashes(text: Column, max_deletions: Column) -> Column:
    """Hash all variants with up to `max_deletions` deletions. Similar texts are equal without their edited characters."""

    def delete_one_char(variant: Column) -> Column:
        # The position past the end deletes nothing, which keeps the variant itself.
        return F.transform(
            F.sequence(F.lit(1), F.length(variant) + 1),
            lambda pos: F.overlay(variant, F.lit(""), pos, 1),
        )

    def expand_variants(variants: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))

    variants = F.aggregate(
        F.array_repeat(F.lit(0), max_deletions), F.array(text), expand_variants
    )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _substring_min_hashes(text: Column, width: int) -> Column:
    """Return the `_SAMPLE_SIZE` smallest hashes of the substrings of length `width`."""
    return F.slice(F.sort_array(_candidate_hashes(text, width)), 1, _SAMPLE_SIZE)


def _candidate_hashes(text: Column, width: int) -> Column:
    """Return the distinct substring hashes below a selective threshold, or all hashes if too few remain for a sample.

    The text is encoded as UTF-16 so that each substring can be extracted in constant time.
    """

    def select_hashes(encoded: Column) -> Column:
        def hash_substring(pos: Column) -> Column:
            return F.xxhash64(F.substring(encoded, pos, 2 * width))

        def distinct_hashes(positions: Column) -> Column:
            return F.array_distinct(F.transform(positions, hash_substring))

        last_start = F.length(encoded) - 2 * width + 1
        starts = F.sequence(F.lit(1), last_start, F.lit(2))
        sample_fraction = F.least(2 * _SHORTLIST_SIZE / last_start, F.lit(0.999))
        threshold = ((sample_fraction - 0.5) * 2.0**64).cast("long")
        sampled_starts = once(
            threshold,
            lambda limit: F.filter(starts, lambda pos: hash_substring(pos) < limit),
        )
        return once(
            distinct_hashes(sampled_starts),
            lambda hashes: F.when(F.size(hashes) >= _SAMPLE_SIZE, hashes).otherwise(
                distinct_hashes(starts)
            ),
        )

    return once(F.encode(text, "UTF-16BE"), select_hashes)
