"""Load CSV lines into a table and quarantine the rejected ones.

The table and the quarantine are two partitions of one output folder. A single pass writes both, so every
non-blank line ends up in exactly one of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.cars import CSV_COLUMNS, PRICE_TASK
from bandwright.sources.csv_files import (
    CSV_SCHEMA,
    is_blank,
    parse_lines,
    read_csv_lines,
    field_count_error,
)

_SCHEMA = f"file_name string, {CSV_SCHEMA}, line_text string, n_fields int, reason string, destination string"


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the blank, short, long and usable lines in each file, to detect malformed input files."""
    validated = parse_lines(lines).select(
        "file_name",
        F.when(is_blank(), "blank").otherwise(field_count_error()).alias("fault"),
        PRICE_TASK.is_usable().alias("is_usable"),
    )
    return validated.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("fault") == error_type).alias(f"n_{error_type}")
            for error_type in ("blank", "short", "long")
        ),
        F.count_if("is_usable").alias("n_usable"),
    )


def route_lines(lines: DataFrame, rejection_reason: Column) -> DataFrame:
    """Parse non-blank lines and set their `destination`, quarantining those with a non-null `rejection_reason`."""
    return (
        parse_lines(lines.filter(~is_blank()))
        .withColumn("reason", rejection_reason)
        .selectExpr(
            "file_name",
            *CSV_COLUMNS,
            "if(reason IS NULL, NULL, line_text) AS line_text",
            "n_fields",
            "reason",
            "if(reason IS NULL, 'table', 'quarantine') AS destination",
        )
    )


def load_csv_folder(spark: SparkSession, csv_folder: str, output_path: str) -> None:
    """Write lines with exactly seven fields to the table and quarantine all other non-blank lines."""
    routed = route_lines(read_csv_lines(spark.read, csv_folder), field_count_error())
    routed.write.partitionBy("destination").parquet(output_path)


def read_loaded_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the source file name and seven fields of each accepted line."""
    return _read(spark, output_path, "table").select("file_name", *CSV_COLUMNS)


def read_quarantined_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the raw rejected lines with their rejection reasons."""
    return _read(spark, output_path, "quarantine").select(
        "file_name", "line_text", "n_fields", "reason"
    )


def _read(spark: SparkSession, output_path: str, destination: str) -> DataFrame:
    return (
        spark.read.schema(_SCHEMA)
        .parquet(output_path)
        .filter(F.col("destination") == destination)
    )
