"""Column expressions for operators that use only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chunk size, in characters, for the initial comparison of long texts.
_PIECE_CHARS = 256

# These only affect the speed of `exceeds_edits` and the tightness of its bound: the substring lengths to try in order,
# the number of edits to detect per segment, and the stride between shift ranges.
_CUT_WIDTHS = (3, 4, 5, 6, 8, 12, 24, 40, 64, 128)
_USUAL_WIDTH = 4
_STRETCH_EDITS, _SHIFT_STRIDE = 64, 384

# Sentinel position indicating that the text is exhausted.
_RUN_OUT = (1 << 31) - 1

_PAIR_FIELDS = ("left", "right", "left_codes", "right_codes")


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once per row instead of once per array element that references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def within_edits(
    left: Column,
    right: Column,
    max_edits: Column,
    codes: tuple[Column, Column] | None = None,
) -> Column:
    """Check whether two non-empty texts of single-space-separated words have an edit distance of at most `max_edits`.

    The common prefix and suffix do not affect the distance, so they are stripped before comparing. Pass `codes` to
    reuse precomputed `character_codes` for both texts.
    """
    codes = codes or (character_codes(left), character_codes(right))

    def slice_pair(pair: Column, n_prefix: Column, n_suffix: Column) -> Column:
        n_left, n_right = (
            F.length(pair[name]) - n_prefix - n_suffix
            for name in ("left_codes", "right_codes")
        )
        field_sizes = zip(_PAIR_FIELDS, (n_left, n_right, n_left, n_right))
        return F.struct(
            *(
                F.substring(pair[name], n_prefix + 1, size).alias(name)
                for name, size in field_sizes
            )
        )

    def strip_common_affixes(pair: Column) -> Column:
        texts = pair["left"], pair["right"]
        min_length = F.least(
            F.length(pair["left_codes"]), F.length(pair["right_codes"])
        )
        return once(
            _common_affix_length(*texts, min_length, F.left),
            lambda n_prefix: once(
                _common_affix_length(*texts, min_length - n_prefix, F.right),
                lambda n_suffix: slice_pair(pair, n_prefix, n_suffix),
            ),
        )

    def is_within_limit(pair: Column) -> Column:
        n_left = F.length(pair["left_codes"])
        n_right = F.length(pair["right_codes"])
        return (
            F.when(F.greatest(n_left, n_right) <= max_edits, True)
            .when(F.abs(n_left - n_right) > max_edits, False)
            .otherwise(
                _within_edits_by_bounds(
                    *(pair[name] for name in _PAIR_FIELDS), max_edits
                )
            )
        )

    input_pair = F.struct(
        *(value.alias(name) for name, value in zip(_PAIR_FIELDS, (left, right, *codes)))
    )
    return once(once(input_pair, strip_common_affixes), is_within_limit)


def _common_affix_length(
    left: Column,
    right: Column,
    max_length: Column,
    get_affix: Callable[[Column, Column], Column],
) -> Column:
    """Binary search for the length of the common prefix (`F.left`) or suffix (`F.right`), up to `max_length`."""

    def try_extend(n_matched: Column, bit: Column) -> Column:
        length = n_matched + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (length <= max_length)
            & (get_affix(left, length) == get_affix(right, length)),
            length,
        ).otherwise(n_matched)

    return F.aggregate(
        F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0)), F.lit(0), try_extend
    )


def _within_edits_by_bounds(
    left: Column,
    right: Column,
    left_codes: Column,
    right_codes: Column,
    max_edits: Column,
) -> Column:
    """Check the edit limit using bounds first, falling back to the quadratic-time exact distance.

    `exceeds_edits` rejects most dissimilar pairs. Any edit script gives an upper bound, and two linear-time ones accept
    most near-duplicates: replacing whole words, and editing aligned chunks.
    """
    word_bound = once(
        F.array(F.split(left, " "), F.split(right, " ")),
        lambda pair: _wordwise_edit_bound(pair[0], pair[1]),
    )
    exceeds_limit = exceeds_edits(left_codes, right_codes, max_edits)
    length = F.length(left_codes)
    # The lower bound is also quadratic, so very long texts try the linear-time upper bounds first.
    is_very_long = length > 64 * _PIECE_CHARS
    # Levenshtein's cost is proportional to its threshold, and most near-duplicates use only part of the edit budget.
    within_sixteenth, within_quarter, within_limit = (
        F.call_function("levenshtein", left, right, F.shiftright(max_edits, n)) >= 0
        for n in (4, 2, 0)
    )
    return (
        F.when(
            ~is_very_long & (length > _CUT_WIDTHS[0] * max_edits) & exceeds_limit, False
        )
        .when(word_bound <= max_edits, True)
        .when(
            (length > 4 * _PIECE_CHARS)
            & (_chunkwise_edit_bound(left, right) <= max_edits),
            True,
        )
        .when(is_very_long & exceeds_limit, False)
        .otherwise(within_sixteenth | within_quarter | within_limit)
    )


def character_codes(text: Column) -> Column:
    """Encode each character as its last UTF-8 byte. Collisions can only underestimate the edit distance."""
    byte_chars = F.decode(text.cast("binary"), "ISO-8859-1")
    return F.encode(
        F.regexp_replace(byte_chars, r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", ""),
        "ISO-8859-1",
    )


def exceeds_edits(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether a lower bound on the edit distance exceeds `max_edits`, given two texts' `character_codes`.

    A substring of `left` must contain an edit if it does not match `right` at any shift within the edit budget. `left`
    is split into consecutive unmatched substrings until their count exceeds `max_edits` or the text is exhausted.

    Shifts also cost edits, so in a segment with fewer than `_STRETCH_EDITS` edits, all shifts fall in one of several
    overlapping ranges. Each range is searched separately, and the next segment starts at the furthest end position.
    """
    # After padding, an unedited character is 0 to `max_edits` positions later in `right` than in `left`.
    padded = F.lpad(
        right,
        F.shiftright(max_edits + F.length(left) + F.length(right), 1),
        F.lit(b"\0"),
    )
    shifts = F.sequence(
        F.lit(0), F.greatest(F.lit(0), max_edits - _STRETCH_EDITS), F.lit(_SHIFT_STRIDE)
    )
    range_width = F.least(max_edits, F.lit(_SHIFT_STRIDE + _STRETCH_EDITS))

    def scan_segment(
        start: Column, n_found: Column, text: Column, other: Column
    ) -> Column:
        n_mismatches = F.least(max_edits + 1 - n_found, F.lit(_STRETCH_EDITS))
        max_length = n_mismatches * _CUT_WIDTHS[-1]

        def find_segment_end(shift: Column) -> Column:
            substrings = F.substring(text, start, max_length), F.substring(
                other, start + shift, max_length + range_width
            )
            return F.ifnull(
                start + _mismatch_prefix_length(*substrings, range_width, n_mismatches),
                F.lit(_RUN_OUT),
            )

        return F.when(
            start < _RUN_OUT, F.array_max(F.transform(shifts, find_segment_end))
        ).otherwise(start)

    def scan_all_segments(text: Column, other: Column) -> Column:
        edit_counts = F.sequence(F.lit(0), max_edits, F.lit(_STRETCH_EDITS))
        return F.aggregate(
            edit_counts,
            F.lit(1),
            lambda start, n_found: scan_segment(start, n_found, text, other),
        )

    return (
        once(
            left,
            lambda text: once(padded, lambda other: scan_all_segments(text, other)),
        )
        < _RUN_OUT
    )


def _mismatch_prefix_length(
    left: Column, right: Column, max_shift: Column, n_mismatches: Column
) -> Column:
    """Return the prefix length of `left` that yields `n_mismatches` unmatched substrings, or null if there is none.

    An unmatched substring does not occur in `right` at any shift from 0 to `max_shift`.
    """

    def find_prefix_length(text: Column, other: Column, window_size: Column) -> Column:
        def find_mismatch_end(start: Column, _: Column) -> Column:
            # Innermost loop: the most common widths share one `window_size`, which saves an addition each.
            end = F.lit(None).cast("int")
            for width in reversed(_CUT_WIDTHS):
                search_window = F.substring(
                    other,
                    start,
                    window_size if width <= _USUAL_WIDTH else window_size + width,
                )
                is_present = F.contains(search_window, F.substring(text, start, width))
                end = F.call_function("if", is_present, end, start + width)
            return end

        return (
            F.aggregate(
                F.array_repeat(F.lit(0), n_mismatches), F.lit(1), find_mismatch_end
            )
            - 1
        )

    window_size = max_shift + _USUAL_WIDTH
    return once(
        left,
        lambda text: once(
            right,
            lambda other: once(
                window_size, lambda size: find_prefix_length(text, other, size)
            ),
        ),
    )


def _wordwise_edit_bound(left: Column, right: Column) -> Column:
    """Upper-bound the edit distance by aligning words from the start up to the best split point, then from the end."""

    def substitution_cost(a: Column, b: Column) -> Column:
        return F.when(a == b, 0).otherwise(F.greatest(F.length(a), F.length(b)))

    def alignment_cost(shorter: Column, longer: Column) -> Column:
        n_extra = F.size(longer) - F.size(shorter)

        def update_costs(acc: Column, i: Column) -> Column:
            prefix_cost = acc["ahead"] + substitution_cost(shorter[i], longer[i])
            insertion_cost = (
                acc["inserted"] + F.length(longer[i + n_extra]) - F.length(longer[i])
            )
            best_cost = F.least(
                acc["best"] + substitution_cost(shorter[i], longer[i + n_extra]),
                prefix_cost + insertion_cost,
            )
            return F.struct(
                prefix_cost.alias("ahead"),
                insertion_cost.alias("inserted"),
                best_cost.alias("best"),
            )

        insertion_cost = (
            F.length(F.array_join(F.slice(longer, 1, n_extra), "")) + n_extra
        )
        initial_costs = F.struct(
            F.lit(0).alias("ahead"),
            insertion_cost.alias("inserted"),
            insertion_cost.alias("best"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(shorter) - 1), initial_costs, update_costs
        )["best"]

    sorted_by_size = F.when(
        F.size(left) <= F.size(right), F.array(left, right)
    ).otherwise(F.array(right, left))
    # With equal word counts, there is no split point to search for.
    total_substitution_cost = _array_sum(F.zip_with(left, right, substitution_cost))
    return F.when(F.size(left) == F.size(right), total_substitution_cost).otherwise(
        once(sorted_by_size, lambda pair: alignment_cost(pair[0], pair[1]))
    )


def _chunkwise_edit_bound(left: Column, right: Column) -> Column:
    """Upper-bound the edit distance by splitting both texts at the same offsets and summing the chunk distances."""
    chunks = (
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE_CHARS}}}"), 0)
        for text in (left, right)
    )
    return _array_sum(
        F.zip_with(
            *chunks,
            lambda a, b: F.levenshtein(F.ifnull(a, F.lit("")), F.ifnull(b, F.lit(""))),
        )
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)
