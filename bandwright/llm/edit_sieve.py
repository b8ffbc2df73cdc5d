"""Prefilter text pairs by a lower bound on their edit distance, using only Spark built-in functions.

A substring must contain an edit if it does not match the other text at any shift reachable within the edit budget. The
left text is split into seven-character blocks, and each block is split two ways: after its third and fourth characters.
A block contains at least two edits if both parts of a split are unmatched, and at least one if any part is unmatched.

Texts are encoded as bit planes for bit-parallel comparison. Loops over chunks (`piece`) and shifts are exploded into
rows and immediately aggregated, because Spark compiles those operators but interprets higher-order array functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.llm.expressions import character_codes, once

# The five low bits distinguish a-z and space. Collisions between characters can only underestimate the distance.
_N_PLANES = 5

_BLOCK_CHARS = 7
_BLOCK_PARTS = {
    "short_head": (0, 3),
    "long_tail": (3, 4),
    "long_head": (0, 4),
    "short_tail": (4, 3),
}

# Each row compares a seven-block chunk at as many shifts as fit in a 64-bit word. With many more shifts per row, the
# generated code would be too large for the JVM to compile.
_PIECE_BLOCKS = 7
_PIECE_CHARS = _PIECE_BLOCKS * _BLOCK_CHARS
_ROW_SHIFTS = 64 - _PIECE_CHARS + 1

# A band's rows must cover at least as many shifts as the number of edits detectable in one segment (`stretch`).
_STRETCH_PIECES, _BAND_ROWS = 6, 6


def bit_planes(text: Column) -> Column:
    """Encode a non-empty text as one word per bit plane for every 64 characters, first character in the highest bit."""

    def pack_plane(blocks: Column, plane: int) -> Column:
        # Taking the value modulo 254 packs the low bits of seven bytes into adjacent bits.
        low_bit_mask = int.from_bytes(b"\1" * 7)
        return F.aggregate(
            blocks,
            F.lit(0).cast("long"),
            lambda acc, block: F.shiftleft(acc, 7).bitwiseOR(
                F.shiftright(block, plane).bitwiseAND(low_bit_mask) % 254
            ),
        ).alias(f"plane_{plane}")

    def pack_all_planes(codes: Column, word_start: Column) -> Column:
        block_starts = F.sequence(word_start, word_start + 63, F.lit(7))
        blocks = F.transform(
            block_starts,
            lambda pos: F.conv(F.hex(F.substring(codes, pos, 7)), 16, 10).cast("long"),
        )
        return once(
            blocks,
            lambda block_values: F.struct(
                *(pack_plane(block_values, plane) for plane in range(_N_PLANES))
            ),
        )

    # Ten blocks hold six characters more than a 64-bit word, so the first six are shifted out.
    padded = F.concat(F.lit(bytes(6)), character_codes(text), F.lit(bytes(64)))
    word_starts = F.sequence(F.lit(1), F.length(text), F.lit(64))
    return once(
        padded,
        lambda codes: F.transform(
            word_starts, lambda word_start: pack_all_planes(codes, word_start)
        ),
    )


def prefilter_pairs(pairs: DataFrame, *keys: str) -> DataFrame:
    """Return the `keys` and `left_length` of all pairs within `allowed` edits, possibly with false positives.

    Each pair is identified by `keys`. Its `left` and `right` columns hold the texts' `bit_planes`, and `left_length`
    and `right_length` their lengths in characters. The filter is more selective when the left text is the longer one.
    No shuffle is needed if `pairs` is already partitioned by a subset of `keys`.

    Changing the shift also costs edits, so a segment (`stretch`) either stays within two adjacent bands of shifts or
    contains more edits than its blocks could detect. This keeps the bound tight for long texts.
    """
    size_aggs = F.max("left_length").alias("left_length"), F.max("allowed").alias(
        "allowed"
    )
    match_aggs = (
        F.expr(f"bit_or({_matching_blocks_sql(*part)})").alias(name)
        for name, part in _BLOCK_PARTS.items()
    )
    bands = (
        _compute_mismatch_masks(pairs)
        .groupBy(*keys, "stretch", "band")
        .agg(*size_aggs, *match_aggs)
    )

    max_lower_band = f"greatest(allowed DIV {_BAND_ROWS * _ROW_SHIFTS} - 1, 0)"
    exploded_bands = bands.selectExpr(
        "*",
        f"explode(sequence(greatest(band - 1, 0), least(band, {max_lower_band}))) AS lower_band",
    )
    band_pairs = exploded_bands.groupBy(*keys, "stretch", "lower_band").agg(
        *size_aggs, *(F.bit_or(name).alias(name) for name in _BLOCK_PARTS)
    )

    n_unproven = "bit_count((short_head | long_tail) & (long_head | short_tail)) + bit_count(long_head & long_tail)"
    segments = band_pairs.groupBy(*keys, "stretch").agg(
        *size_aggs, F.expr(f"max({n_unproven}) AS n_unproven")
    )
    totals = segments.groupBy(*keys).agg(
        *size_aggs, F.sum("n_unproven").alias("n_unproven")
    )
    n_blocks = f"ceil(left_length / {_PIECE_CHARS}) * {_PIECE_BLOCKS}"
    return totals.filter(f"2 * {n_blocks} - n_unproven <= allowed").select(
        *keys, "left_length"
    )


def _compute_mismatch_masks(pairs: DataFrame) -> DataFrame:
    """Compute the mismatch bitmasks `unlike_0`, `unlike_1`, ... for each left chunk (`piece`) and range of shifts.

    The texts are aligned at both ends, and each shift away from that alignment costs one edit. A chunk therefore skips
    shifts that cost as many edits as could be detected in all blocks from that chunk to the nearer end.
    """
    # Non-nullable values need no null checks, which keeps the generated code small.
    with_bounds = pairs.selectExpr(
        "*",
        f"ifnull(int((left_length - 1) DIV {_PIECE_CHARS}), 0) AS last_piece",
        "ifnull(shiftright(allowed + left_length - right_length, 1), 0) AS at_start",
        "ifnull(shiftright(allowed + right_length - left_length, 1), 0) AS at_end",
    )
    chunks = with_bounds.selectExpr(
        "*",
        f"posexplode(sequence(0, left_length - 1, {_PIECE_CHARS})) AS (piece, left_start)",
    )
    aligned_shift = "if(piece <= last_piece - piece, at_start, at_end)"
    radius = f"({2 * _PIECE_BLOCKS} * least(piece, last_piece - piece) + {2 * _PIECE_BLOCKS - 1})"
    min_shift = f"greatest({aligned_shift} - {radius}, 0) & {-_ROW_SHIFTS}"
    max_shift = f"least({aligned_shift} + {radius}, allowed)"
    shifts = f"sequence({min_shift}, greatest({min_shift}, {max_shift}), {_ROW_SHIFTS})"
    chunk_shifts = _with_plane_bits(chunks, "left").selectExpr(
        "*", f"explode({shifts}) AS shift"
    )
    mismatch_exprs = (
        " | ".join(
            f"(left_{plane} ^ shiftleft(right_{plane}, {shift}))"
            for plane in range(_N_PLANES)
        )
        + f" unlike_{shift}"
        for shift in range(_ROW_SHIFTS)
    )
    with_planes = _with_plane_bits(
        chunk_shifts.selectExpr("*", "left_start - at_start + shift AS right_start"),
        "right",
    )
    segment_expr = f"piece DIV {_STRETCH_PIECES} AS stretch"
    band_expr = f"shift DIV {_BAND_ROWS * _ROW_SHIFTS} AS band"
    return with_planes.selectExpr("*", segment_expr, band_expr, *mismatch_exprs)


def _with_plane_bits(df: DataFrame, side: str) -> DataFrame:
    """Add a column per bit plane of `side` with the 64 bits from its start offset. Out-of-range bits are zero."""
    start_col = f"{side}_start"
    current_word, next_word = (
        f"get({side}, shiftright({start_col}, 6){increment})"
        for increment in ("", " + 1")
    )
    plane_exprs = (
        f"shiftleft(ifnull({side}_own.plane_{plane}, 0), {start_col} & 63) | shiftrightunsigned("
        f"shiftrightunsigned(ifnull({side}_behind.plane_{plane}, 0), 1), ~{start_col} & 63) AS {side}_{plane}"
        for plane in range(_N_PLANES)
    )
    return df.selectExpr(
        "*", f"{current_word} AS {side}_own", f"{next_word} AS {side}_behind"
    ).selectExpr("*", *plane_exprs)


def _matching_blocks_sql(offset: int, width: int) -> str:
    """Build SQL for a bitmask of blocks whose part matches at any of a row's shifts.

    Chunks in the same segment use disjoint bits.
    """
    mismatch_sql = " & ".join(
        "("
        + " | ".join(
            [
                f"unlike_{shift}",
                *(
                    f"shiftleft(unlike_{shift}, {char_idx})"
                    for char_idx in range(1, width)
                ),
            ]
        )
        + ")"
        for shift in range(_ROW_SHIFTS)
    )
    last_block_bit = 63 - (_PIECE_CHARS - _BLOCK_CHARS) - offset
    block_mask = sum(1 << bit for bit in range(0, _PIECE_CHARS, _BLOCK_CHARS))
    return f"shiftleft(shiftrightunsigned(~({mismatch_sql}), {last_block_bit}) & {block_mask}, piece % {_STRETCH_PIECES})"
