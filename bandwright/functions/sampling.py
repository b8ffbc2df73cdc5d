"""Deterministic pseudo-random assignment of rows to train/test splits, folds and nested samples."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_FRACTION = 0.7

# Separate seeds keep the split, fold and sample assignments independent of one another.
_SIDE_SEED = 1 << 32
_FOLD_SEED = 2 << 32
_SAMPLE_SEED = 3 << 32


def _uniform_hash(key: str, seed: int) -> Column:
    """Hash the key to a uniform value in [0, 1), independent of row order and partitioning."""
    return F.expr(f"shiftrightunsigned(xxhash64({seed}L, `{key}`), 11) / {1 << 53}D")


def is_train_split(key: str, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return a predicate that is true for about `train_fraction` of the rows."""
    return _uniform_hash(key, _SIDE_SEED) < train_fraction


def assign_fold(key: str, folds: int) -> Column:
    """Assign each row a fold from 0 to ``folds - 1`` with equal probability."""
    return F.floor(_uniform_hash(key, _FOLD_SEED) * folds).cast("int")


def assign_training_fold(
    key: str, folds: int, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Assign a fold to rows in the training split, and null to rows in the test split."""
    return F.when(is_train_split(key, train_fraction), assign_fold(key, folds))


def split_counts(
    profiles: DataFrame, folds: int, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Distribute each profile's `n_rows` across the training folds and the test split (null `fold`).

    This is `assign_training_fold` for rows without a key, such as CSV lines. Identical rows are interchangeable,
    so only their count per fold matters. Counts come from a multinomial draw seeded with the profile's hash,
    so they do not depend on how the input is partitioned.
    """
    columns = [name for name in profiles.columns if name != "n_rows"]
    fractions = [*[train_fraction / folds] * folds, 1 - train_fraction]

    @F.arrow_udf("array<bigint>")
    def sample_fold_counts(seeds: pa.Array, totals: pa.Array) -> pa.Array:
        pairs = zip(seeds.to_numpy().view(np.uint64), totals.to_numpy())
        return pa.array(
            [
                np.random.default_rng(seed).multinomial(total, fractions)
                for seed, total in pairs
            ]
        )

    fold_counts = profiles.select(
        *columns,
        F.posexplode(sample_fold_counts(F.xxhash64(*columns), "n_rows")).alias(
            "fold", "n_rows"
        ),
    )
    return fold_counts.filter("n_rows > 0").withColumn(
        "fold", F.nullif("fold", F.lit(folds))
    )


def first_sample(key: str, fractions: Sequence[float]) -> Column:
    """Return the index of the smallest nested sample containing the row; `fractions` must be ascending."""
    hash_value = _uniform_hash(key, _SAMPLE_SEED)
    return F.coalesce(
        *(
            F.when(hash_value < fraction, index)
            for index, fraction in enumerate(fractions)
        )
    )
