"""Read and write training files: headerless CSV with seven string fields, mapped to columns by position.

Empty and missing fields are null, extra fields are dropped, and whitespace is preserved. A missing folder or an
unreadable file raises an error. `file_name` is the name of the source file, or the ``file_name=...`` partition
value if the input is partitioned that way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bandwright.cars import CSV_COLUMNS
from bandwright.sources.tables import string_schema

CSV_SCHEMA = string_schema(CSV_COLUMNS)

_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Matches a field and its trailing comma. The field is either fully double-quoted or contains no commas.
_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_csv_folder(lines_df: DataFrame, path: str) -> None:
    """Write logged lines as text files, partitioned by `file_name` and sorted by `line_id`.

    The rebalance hint splits a partition into multiple files only if it is too large for one task. Readers treat
    a byte-order mark (BOM) at the start of a file as an encoding marker, so a blank line is inserted before any
    line that starts with one.
    """
    sorted_df = lines_df.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "line_id"
    )
    prefix = F.when(F.col("line_text").startswith(_BYTE_ORDER_MARK), "\n").otherwise("")
    sorted_df.select("file_name", F.concat(prefix, "line_text")).write.partitionBy(
        "file_name"
    ).text(path)


def read_csv_folder(
    spark: SparkSession, path: str, columns: Sequence[str] = CSV_COLUMNS
) -> DataFrame:
    """Return one row per non-blank line, with `file_name` and `columns` (the seven training fields by default)."""
    return parse_lines(
        read_csv_lines(spark.read, path).filter(~is_blank()), columns
    ).select("file_name", *columns)


def read_csv_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line's `file_name` and `line_text`, as a batch (``spark.read``) or stream (``spark.readStream``)."""
    lines_df = reader.options(**_STRICT_READ_OPTIONS).text(path)
    return lines_df.select(_file_name(lines_df), F.col("value").alias("line_text"))


def parse_lines(lines_df: DataFrame, columns: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Parse `line_text` into the string `columns` and add `n_fields`, the line's actual field count.

    All jobs share this parser. Lines without quotes are simply split on commas.
    """
    line = F.col("line_text")
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    split_df = lines_df.withColumn(
        "parts", F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))
    )
    field_exprs = (
        f"{_unquote_sql(f'get(parts, {position})')} AS `{name}`"
        for position, name in enumerate(columns)
    )
    return split_df.selectExpr(
        *lines_df.columns, "size(parts) AS n_fields", *field_exprs
    )


def is_blank() -> Column:
    """Return a predicate that is true when `line_text` is empty or contains only spaces and tabs."""
    return F.btrim("line_text", F.lit(" \t")) == ""


def field_count_error() -> Column:
    """Return 'short' or 'long' for a parsed line with fewer or more than seven fields, otherwise null."""
    expected_count = len(CSV_COLUMNS)
    return F.when(F.col("n_fields") < expected_count, "short").when(
        F.col("n_fields") > expected_count, "long"
    )


def _unquote_sql(field: str) -> str:
    """Build a SQL expression that unquotes a field and converts an empty result to null."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"') AND {field} RLIKE r'{_QUOTED_FIELD_PATTERN}', {unquoted}, {field}), '')"""


def _file_name(df: DataFrame) -> Column:
    source_column = "file_name" if "file_name" in df.columns else "_metadata.file_name"
    return F.col(source_column).cast("string").alias("file_name")
