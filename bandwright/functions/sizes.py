"""Data size estimates used to choose between a broadcast, a single task and a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_FIELD_BYTES = 8


def row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in bytes: a fixed amount per field, plus string, binary and nested contents."""
    return F.expr(
        " + ".join(
            _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
        )
    )


def total_bytes(df: DataFrame) -> Column:
    """Estimate the total size of all rows in bytes, or 0 if there are none."""
    return F.zeroifnull(F.sum(row_bytes(df)))


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    terms = [f"{_FIELD_BYTES}L"]
    if isinstance(data_type, StructType):
        terms += [
            _size_in_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, StringType | BinaryType):
        terms.append(f"coalesce(octet_length({expr}), 0)")
    elif isinstance(data_type, ArrayType | MapType):
        terms.append(f"coalesce(octet_length(to_json({expr})), 0)")
    return " + ".join(terms)
