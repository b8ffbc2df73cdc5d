"""String column helpers. Only null and the empty string count as missing, and comparisons are always exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel index for a value that is not in a list.
NOT_FOUND = -1

# Up to this many values are looked up in an array literal, which is cheaper than any join.
MAX_STRING_LITERALS = 64


def all_present(columns: Sequence[str]) -> Column:
    """Check that none of the columns is null or empty. The result is never null."""
    return F.expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND octet_length(`{name}`) > 0" for name in columns
        )
    )


def missing_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the null or empty columns, in the given order."""
    return F.concat_ws(",", *(F.when(~all_present([name]), name) for name in columns))


def string_array(values: Sequence[str]) -> Column:
    """Return a literal array of strings."""
    return F.expr(_array_literal(values))


def string_to_index(values: Sequence[str], column: str) -> Column:
    """Return the zero-based index of the column's value in `values`, or `NOT_FOUND` if it is absent or null."""
    return F.expr(
        f"int(coalesce(array_position({_array_literal(values)}, `{column}`), 0L)) - 1"
    )


def index_to_string(values: Sequence[str], index: str | Column) -> Column:
    """Invert `string_to_index`, returning null for a null or out-of-range index."""
    return F.get(string_array(values), index)


def require_string_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a single ValueError listing any columns that are missing from `df` or are not strings."""
    dtypes = dict(df.dtypes)
    if invalid_columns := [name for name in columns if dtypes.get(name) != "string"]:
        raise ValueError(
            f"not text columns of the input: {invalid_columns}; it has {df.schema.simpleString()}"
        )


def _array_literal(values: Sequence[str]) -> str:
    """Build a SQL string array from hex literals, so arbitrary data values need no escaping."""
    literals = (f"X'{value.encode().hex()}'" for value in values)
    return f"CAST(array({', '.join(literals)}) AS array<string>)"
