"""Aggregate categorical rows into counts, which are sufficient for encoding, fitting and evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.sources.tables import create_local_df

WEIGHT_COL = "n_rows"


def row_weight(df: DataFrame) -> Column:
    """Return the number of source rows each row represents: `n_rows` if pre-aggregated, otherwise 1."""
    return F.col(WEIGHT_COL) if WEIGHT_COL in df.columns else F.lit(1)


def count_profiles(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Group by `columns` and return the weighted row count of each combination as `n_rows`.

    Categories repeat heavily, so map-side aggregation does nearly all of the work, and a hot
    key costs no more than any other.
    """
    return df.groupBy(*columns).agg(F.sum(row_weight(df)).alias(WEIGHT_COL))


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per `column_name` and value (`category`, including null), in a single pass over all columns."""
    weighted = df.withColumn(WEIGHT_COL, row_weight(df))
    unpivoted = weighted.unpivot(
        [*by, WEIGHT_COL], list(columns), "column_name", "category"
    )
    return count_profiles(unpivoted, *by, "column_name", "category")


def with_zero_counts(counts: DataFrame, groups: Sequence[dict]) -> DataFrame:
    """Append a row with `n_rows` = 0 for each of `groups`, so that aggregations also report empty groups.

    Each group is a dict of key column values. All other columns are null.
    """
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in counts.dtypes)
    return counts.unionByName(
        create_local_df(
            counts.sparkSession, [{**group, WEIGHT_COL: 0} for group in groups], schema
        )
    )
