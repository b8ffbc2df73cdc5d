"""Queries that monitor the deployed model's inputs, confidence and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from bandwright.jobs.labelled_table import LabelledRequests
from bandwright.operators.demand import confidence_quantiles
from bandwright.operators.monitoring import (
    count_band_changes,
    find_swapped_inputs,
    find_unseen_values,
    weekly_accuracy,
    weekly_drift,
)
from bandwright.plans.inputs import Inputs
from bandwright.sources.folders import new_scratch_path
from bandwright.streaming.replay import NUM_CHUNKS, assign_chunk_by_time


def rescore_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct dealers per band transition between the previous and latest models."""
    inputs = Inputs(spark, data_dir)
    return count_band_changes(
        inputs.requests, *(saved.model for saved in inputs.models.newest(2))
    )


def unseen_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request values unseen by the latest model, to help distinguish typos from new categories."""
    inputs = Inputs(spark, data_dir)
    return find_unseen_values(inputs.requests, inputs.model)


def swapped_inputs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests per dealer that the latest model could score if two feature values were swapped."""
    inputs = Inputs(spark, data_dir)
    return find_swapped_inputs(inputs.requests, inputs.model)


def feature_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift per feature as the total variation distance (0 to 1) between requests and cars."""
    inputs = Inputs(spark, data_dir)
    return weekly_drift(inputs.requests, inputs.cars)


def live_accuracy_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and accuracy of predictions with confirmed outcomes, per week and deployed model."""
    inputs = Inputs(spark, data_dir)
    return weekly_accuracy(inputs.requests, inputs.outcomes, inputs.models)


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the latest model's confidence for each predicted band."""
    inputs = Inputs(spark, data_dir)
    return confidence_quantiles(
        inputs.requests, inputs.model, percentiles=(5, 25, 50, 75, 95)
    )


def upsert_labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reported outcomes in three batches and return the labelled requests table."""
    inputs = Inputs(spark, data_dir)
    table = LabelledRequests(spark, new_scratch_path(spark, "labelled-requests"))
    chunk_col = assign_chunk_by_time(inputs.outcomes, "confirmed_at")
    for chunk_index in range(NUM_CHUNKS):
        table.apply(inputs.outcomes.filter(chunk_col == chunk_index), inputs.requests)
    return table.read()
