"""Shard rows with jump consistent hashing (Lamping and Veach, 2014), using only Spark built-in functions.

A row's shard depends only on its key and the shard count, so no hash ring, statistics or shuffle is needed.
Resharding from n to n + 1 shards moves 1 / (n + 1) of the rows, all to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.operators.ranking import with_distributed_row_number

# The paper's LCG multiplier, split as _MULTIPLIER_HIGH * 2**32 + _MULTIPLIER_LOW. Making the low half negative keeps
# products with 32-bit values from overflowing a long, which would raise an error in ANSI mode.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (_MULTIPLIER >> 32) + 1
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)
_LOW_32_MASK = (1 << 32) - 1

# A key needs ln(shards) jumps on average. The probability that any of the 2**64 keys needs this many is below 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit `key` to a shard from 0 to ``n_shards - 1`` using the published jump consistent hash."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError(f"n_shards must be a positive 32-bit number, not {n_shards}")

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        product = state["low"] * _MULTIPLIER_LOW + 1
        high = (
            F.shiftright(product, 32)
            + state["high"] * _MULTIPLIER_LOW
            + state["low"] * _MULTIPLIER_HIGH
        ).bitwiseAND(_LOW_32_MASK)
        target = (
            (state["target"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        ).cast("long")
        next_state = build_state(
            high, product.bitwiseAND(_LOW_32_MASK), state["target"], target
        )
        return F.when(state["target"] < n_shards, next_state).otherwise(state)

    key = key.cast("long")
    zero = F.lit(0).cast("long")
    initial_state = build_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    return F.aggregate(
        F.array_repeat(zero, min(n_shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def shard_for_key(key_col: str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so type widening does not change shards."""
    return jump_hash(_key_hash(key_col), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the contiguous zero-based row number within the shard, ordered by key hash.

    Null is treated as an ordinary key. Rows with the same key get adjacent slots in the same shard, ordered by row
    hash. Row numbering is distributed across tasks, so shards can be arbitrarily large.
    """
    sharded = df.select(
        shard_for_key(key_col, n_shards).alias("shard"),
        _key_hash(key_col).alias("key_hash"),
        F.struct("*").alias("row"),
    )
    order_by = [F.col("key_hash"), F.xxhash64(F.col("row").cast("string"))]
    numbered = with_distributed_row_number(sharded, ["shard"], order_by, "slot")
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def rows_to_move(
    df: DataFrame, old_n_shards: int, new_n_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their `old_shard` and new `shard`."""
    shard_cols = {
        "old_shard": shard_for_key(key_col, old_n_shards),
        "shard": shard_for_key(key_col, new_n_shards),
    }
    return df.withColumns(shard_cols).filter("old_shard != shard")


def write_shards(
    df: DataFrame, path: str, n_shards: int, key_col: str = "doc_id"
) -> None:
    """Write Parquet partitioned by `shard` to `path`, which must not exist. Large shards span multiple files."""
    sharded = df.withColumn("shard", shard_for_key(key_col, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _key_hash(key_col: str) -> Column:
    return F.xxhash64(F.col(key_col).cast("string"))
