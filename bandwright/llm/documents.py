"""Helpers for building document keys and using them to deduplicate and filter the source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.operators.lookups import MaterializedTable


def document_key(id_col: str, text_col: str) -> Column:
    """Return an (id, text hash) key that is stable across scans. Keys are never null and sort by id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.select(column).dtypes[0][1]


def with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add a `key` column and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(
        document_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )


def deduplicate_by_document_key(
    docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Apply `with_document_key` and keep one arbitrary row per key. Only rows with duplicate ids are shuffled."""
    keyed_docs = with_document_key(docs, id_col, text_col)
    id_counts = docs.groupBy(F.col(id_col).alias("repeated_id")).count()
    duplicate_ids = MaterializedTable(id_counts.filter("count > 1").drop("count"))
    if not duplicate_ids.n_rows:
        return keyed_docs
    same_id = F.col("key.id").eqNullSafe(F.col("repeated_id"))
    duplicates = keyed_docs.join(duplicate_ids.join_side(), same_id, "left_semi")
    return keyed_docs.join(duplicate_ids.join_side(), same_id, "left_anti").unionByName(
        duplicates.dropDuplicates(["key"])
    )


def exclude_keys(keyed_docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `keyed_docs` against `excluded` on `key` and return the original columns."""
    return keyed_docs.join(
        MaterializedTable(excluded.select("key").distinct()).join_side(),
        "key",
        "left_anti",
    ).select("row.*")
