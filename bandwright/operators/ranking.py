"""Row numbering and order statistics for data that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwright.limits import SORT_BYTES
from bandwright.operators.lookups import MaterializedTable
from bandwright.sources.folders import materialize

_BINS_PER_PASS = 4096


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    largest_group_bytes: int,
) -> DataFrame:
    """Add `output_col`, the zero-based row number within each `keys` group. `order_by` must break all ties."""
    if largest_group_bytes <= SORT_BYTES.of(df.sparkSession):
        row_number = (
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
        )
        return df.withColumn(output_col, row_number.cast("long"))
    return with_distributed_row_number(df, keys, order_by, output_col)


def with_distributed_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add row numbers like `with_row_number`, for groups of any size. Ties in `order_by` get consecutive numbers."""
    # Sort globally, number the rows within each partition, and offset by the sizes of the preceding partitions.
    # Range boundaries are sampled, so checkpoint the result to keep the partitioning stable across both reads.
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    stats_df = indexed_df.groupBy(*keys, "slice").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    running_total = F.sum("size").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets_df = stats_df.select(
        *keys, "slice", (running_total - F.col("size") - F.col("first")).alias("shift")
    )
    joined_df = indexed_df.join(
        MaterializedTable(offsets_df).join_side(), [*keys, "slice"]
    )
    return joined_df.select(
        *df.columns, (F.col("serial") + F.col("shift")).alias(output_col)
    )


def kth_smallest(df: DataFrame, value_col: str, weight_col: str, k: int) -> float:
    """Return the exact k-th smallest `value_col` (one-based), using `weight_col` as frequency weights.

    Instead of sorting the data, each pass builds an equal-width histogram and narrows the search to the bin
    containing the k-th value, until a single value remains.
    """
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    while low < high:
        bin_index = F.floor((F.col(value_col) - low) / (high - low) * _BINS_PER_PASS)
        bins = df.filter(F.col(value_col).between(low, high)).groupBy(bin_index)
        for _, count, low, high in sorted(
            bins.agg(F.sum(weight_col), F.min(value_col), F.max(value_col)).collect()
        ):
            if k <= count:
                break
            k -= count
    return low
