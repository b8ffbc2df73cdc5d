"""Left joins to lookup tables with unique keys, handling any table size and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.functions.sizes import row_bytes, total_bytes
from bandwright.limits import BROADCAST_BYTES
from bandwright.sources.folders import materialize, materialize_with_metrics


class MaterializedTable:
    """A DataFrame materialized to the shared folder, with its row count, size in bytes and any extra `measures`."""

    def __init__(self, df: DataFrame, **measures: Column) -> None:
        self.rows, self.measures = materialize_with_metrics(
            df, n_rows=F.count("*"), n_bytes=total_bytes(df), **measures
        )
        self.n_rows = self.measures["n_rows"]
        self._limit = BROADCAST_BYTES.of(df.sparkSession)
        self.is_small = self.measures["n_bytes"] <= self._limit

    def join_side(self) -> DataFrame:
        """Return the DataFrame for a join without hot keys, with a broadcast hint if it fits the broadcast limit."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def look_up(self, df: DataFrame, key: str, **aliases: str) -> DataFrame:
        """Left join this table to `df` on `key`. Pass ``new="old"`` to rename a lookup column before the join.

        A small table is broadcast in full. For a large one, only hot keys are broadcast: those whose fraction of `df`
        exceeds their fraction of the broadcast limit. The fractions of `df` sum to one, so the hot rows fit the limit.
        """
        rename_map = {old: new for new, old in aliases.items()}
        lookup = self.rows.toDF(
            *(rename_map.get(name, name) for name in self.rows.columns)
        )
        if self.is_small:
            return df.join(F.broadcast(lookup), key, "left")
        key_counts, metrics = materialize_with_metrics(
            df.groupBy(key).agg(F.count("*").alias("n_uses")),
            n_rows=F.zeroifnull(F.sum("n_uses")),
        )
        is_hot = F.col("n_uses") * float(self._limit) > row_bytes(lookup) * float(
            metrics["n_rows"]
        )
        return skew_lookup_join(
            df,
            lookup,
            key,
            head=materialize(
                lookup.join(key_counts, key).filter(is_hot).drop("n_uses")
            ),
        )


def lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Materialize and left join a lookup table that is used only once. See `MaterializedTable.look_up`."""
    return MaterializedTable(lookup).look_up(df, key)


def skew_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, head: DataFrame
) -> DataFrame:
    """Left join `lookup`, broadcasting its hot-key subset `head`. The caller must bound the size of `head`.

    Rows with a hot or null key are resolved without a shuffle. Only the remaining rows, which are evenly
    distributed, are shuffled.
    """
    broadcast_joined = df.join(
        F.broadcast(head.withColumn("in_head", F.lit(True))), key, "left"
    )
    is_resolved = F.col("in_head").isNotNull() | F.col(key).isNull()
    shuffle_joined = (
        broadcast_joined.filter(~is_resolved)
        .select(*df.columns)
        .join(lookup, key, "left")
    )
    return (
        broadcast_joined.filter(is_resolved).drop("in_head").unionByName(shuffle_joined)
    )
