"""Queries that profile the input data before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.cars import (
    BANDS,
    CANDIDATE_FEATURES,
    CSV_COLUMNS,
    FEATURE_COLUMNS,
    PRICE_TASK,
)
from bandwright.functions.text import all_present
from bandwright.operators.counting import count_profiles, count_values
from bandwright.operators.profiling import (
    accuracy_bounds,
    describe_columns,
    estimate_vocabulary_sizes,
    estimate_frequent_values,
    mutual_information,
)
from bandwright.plans.inputs import Inputs

# Minimum fraction of cars a trim code must appear in to warrant its own index.
_FREQUENT_SHARE = 0.001


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, empty, distinct and singleton counts and the maximum length of each categorical column."""
    value_counts = _count_values_with_trim_codes(
        Inputs(spark, data_dir).cars, CSV_COLUMNS
    )
    return describe_columns(value_counts, [*CSV_COLUMNS, "trim_code"])


def feature_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information, in nats, between the band and each candidate feature."""
    value_counts = _count_values_with_trim_codes(
        Inputs(spark, data_dir).cars, CANDIDATE_FEATURES, by=("buying",)
    )
    report_df = mutual_information(
        value_counts, [*CANDIDATE_FEATURES, "trim_code"], "buying", BANDS
    )
    return report_df.withColumnRenamed("n_rows", "n_cars")


def accuracy_floor_and_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the majority-class baseline accuracy and the highest accuracy achievable with the five features."""
    bounds_df = accuracy_bounds(Inputs(spark, data_dir).cars, PRICE_TASK)
    return bounds_df.withColumnsRenamed(
        {"n_rows": "n_cars", "majority_label": "majority_band"}
    )


def approx_vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column in the cars and requests, to within a few percent."""
    inputs = Inputs(spark, data_dir)
    car_vocab_sizes = estimate_vocabulary_sizes(
        inputs.cars, [*CSV_COLUMNS, "trim_code"]
    )
    request_vocab_sizes = estimate_vocabulary_sizes(inputs.requests, FEATURE_COLUMNS)
    return car_vocab_sizes.select(F.lit("cars").alias("table_name"), "*").union(
        request_vocab_sizes.select(F.lit("price_requests"), "*")
    )


def approx_frequent_trims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trim codes with a frequency of at least 0.1%, with approximate counts."""
    cars = Inputs(spark, data_dir).cars.filter(all_present(["trim_code"]))
    return estimate_frequent_values(
        cars, "trim_code", _FREQUENT_SHARE
    ).withColumnRenamed("n_rows", "approx_cars")


def _count_values_with_trim_codes(
    cars: DataFrame, columns: tuple[str, ...], by: tuple[str, ...] = ()
) -> DataFrame:
    """Count values, pre-aggregating the low-cardinality `columns` and counting high-cardinality trim codes separately."""
    attribute_counts = count_values(count_profiles(cars, *by, *columns), columns, by)
    return attribute_counts.union(count_values(cars, ["trim_code"], by))
