"""Checkpoint helpers for intermediate tables that are small but expensive to compute."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from bandwright.operators.lookups import MaterializedTable

_ROWS_PER_FILE = 250_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def compact_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition `df` into just enough partitions for `max_rows` rows, without reducing upstream parallelism.

    Otherwise even a few edges would produce one small file per shuffle partition in every downstream step.
    """
    return df.repartition(1 + max_rows // _ROWS_PER_FILE)


def stored(df: DataFrame, max_rows: int, **metrics: Column) -> MaterializedTable:
    return MaterializedTable(compact_partitions(df, max_rows), **metrics)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query in this context finishes, instead of waiting for garbage collection.

    Use this for queries that end in a checkpoint, since their shuffle output is never read again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
