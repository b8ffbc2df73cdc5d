"""Equi-join keys guaranteed to match 64-bit fingerprints within a given Hamming distance (Arasu et al., 2006)."""

from itertools import batched, combinations, pairwise, product
from math import comb, log2

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64


def block_masks(
    max_distance: int, n_fingerprints: int, bucket_size: int, min_bits: int = 0
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one.

    If the bits are split into g equal segments, one has at most ``e = max_distance // g`` differing bits. At least m
    of that segment's e + m blocks then match exactly, so there is one mask per segment and combination of m blocks.

    g and m minimize the number of masks, subject to a width of at least `min_bits` and at most `bucket_size` random
    fingerprints per key. This keeps comparisons per fingerprint constant as the corpus grows, and does not affect
    which pairs are found.
    """
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS // 4}, not {max_distance}"
        )
    required_bits = max(min_bits, log2(max(n_fingerprints, 1) / bucket_size))

    def cost(params: tuple[int, int]) -> tuple[float, int, float]:
        n_blocks = params[1] + max_distance // params[0]
        width = BITS / params[0] * params[1] / n_blocks
        return (
            max(required_bits - width, 0),
            params[0] * comb(n_blocks, params[1]),
            -width,
        )

    n_segments, n_matching = min(
        product(range(1, max_distance + 2), range(1, 9)), key=cost
    )
    per_segment = n_matching + max_distance // n_segments
    boundaries = [
        1 << BITS * block // (n_segments * per_segment)
        for block in range(n_segments * per_segment + 1)
    ]
    segments = batched((high - low for low, high in pairwise(boundaries)), per_segment)
    masks = (
        sum(selected)
        for blocks in segments
        for selected in combinations(blocks, n_matching)
    )
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def explode_masks(masks: list[int]) -> Column:
    """Return a `mask` column that explodes each input row into one row per mask."""
    return F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks))).alias(
        "mask"
    )


def bucket_key(fingerprint_col: str = "fingerprint", mask_col: str = "mask") -> Column:
    """Hash the mask and the masked fingerprint into a bucket key. Collisions only add comparisons."""
    return F.xxhash64(mask_col, F.col(fingerprint_col).bitwiseAND(F.col(mask_col)))


def hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))
