"""Co-locate and deduplicate redelivered requests with minimal shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ids are counted in one hash slot per shuffle partition, with at least this many slots.
_MIN_SLOTS = 1024

# Hash slot reserved for rows with a null id.
_NO_ID_SENTINEL = -1

# Slots with at most this many rows cannot overload a task, whatever their fraction of the input.
_HOT_KEY_THRESHOLD = 1000


def deduplicate_hot_keys(
    df: DataFrame, requests: DataFrame, key: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Deduplicate by `key` only the requests that were redelivered often enough to cause skew.

    `df` is derived from `requests`, whose id column is rescanned and counted by hash slot. Rows in a slot with more
    than twice the average count are deduplicated by an aggregation, which drops duplicates before the shuffle. So are
    rows with a null id, which may differ in their other columns. All other requests keep their duplicates.
    """
    n_slots = max(_MIN_SLOTS, _get_shuffle_partitions(df.sparkSession))
    slot = F.expr(
        f"if(request_id IS NULL, {_NO_ID_SENTINEL}, pmod(hash(request_id), {n_slots}))"
    )
    counts = dict(requests.groupBy(slot).count().collect())
    threshold = max(_HOT_KEY_THRESHOLD, 2 * sum(counts.values()) / n_slots)
    hot_slots = [
        slot_id
        for slot_id, count in counts.items()
        if count > threshold or slot_id == _NO_ID_SENTINEL
    ]
    if not hot_slots:
        return df
    return df.filter(~slot.isin(hot_slots)).unionByName(
        df.filter(slot.isin(hot_slots)).dropDuplicates(list(key))
    )


def partition_by_request(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Repartition by `request_id`, first sorting each partition by `sort_cols` to improve shuffle compression.

    The partition count is explicit because AQE would otherwise coalesce by compressed size, creating larger tasks.
    Every duplicate is shuffled, so hot keys must be deduplicated first.
    """
    return df.sortWithinPartitions(*sort_cols).repartition(
        _get_shuffle_partitions(df.sparkSession), "request_id"
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by `key` using a sort. Without a shuffle, an aggregation would buffer the rows twice in one task."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    return (
        df.withColumn("copy_number", row_number)
        .filter("copy_number = 1")
        .drop("copy_number")
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
