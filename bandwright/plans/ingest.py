"""Queries that ingest and validate CSV files."""

from pyspark.sql import DataFrame, SparkSession

from bandwright.jobs.load_csv import (
    audit_files,
    load_csv_folder,
    read_quarantined_lines,
)
from bandwright.plans.inputs import Inputs
from bandwright.sources.csv_files import read_csv_folder, write_csv_folder
from bandwright.sources.folders import new_scratch_path


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each non-blank line in the CSV folder as seven string columns plus the source file name."""
    csv_dir = new_scratch_path(spark, "csv")
    write_csv_folder(Inputs(spark, data_dir).lines, csv_dir)
    return read_csv_folder(spark, csv_dir)


def scan_csv_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV folder into a table and return the lines quarantined for not having exactly seven fields."""
    output_dir = new_scratch_path(spark, "loaded-csv")
    with Inputs(spark, data_dir).csv_folder() as csv_dir:
        load_csv_folder(spark, csv_dir, output_dir)
    return read_quarantined_lines(spark, output_dir)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, short, long and usable training lines per file to detect malformed files."""
    return audit_files(Inputs(spark, data_dir).lines)
