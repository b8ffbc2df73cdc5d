"""Evaluate saved models on the valid labelled cars, excluding those with unseen feature values."""

from pyspark.sql import DataFrame, SparkSession

from bandwright.cars import CANDIDATE_FEATURES, FEATURE_COLUMNS, PRICE_TASK
from bandwright.functions.metrics import METRIC_NAMES
from bandwright.operators.counting import count_profiles
from bandwright.operators.evaluation import (
    bootstrap_intervals,
    calibration,
    class_report,
    compare_models,
    confusion_counts,
    grade,
    metric_report,
    roc_auc,
    slice_report,
)
from bandwright.operators.scoring import predict, encode_scorable_rows
from bandwright.plans.inputs import Inputs


def evaluate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every supported model selection metric for the latest model."""
    inputs = Inputs(spark, data_dir)
    return metric_report(
        _evaluate_latest_model(inputs), inputs.model.labels, METRIC_NAMES
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars by true and predicted band for the latest model, including zero-count cells."""
    inputs = Inputs(spark, data_dir)
    return confusion_counts(
        _evaluate_latest_model(inputs), inputs.model.labels
    ).selectExpr(
        "actual_label AS true_band",
        "predicted_label AS predicted_band",
        "n_rows AS n_cars",
        "try_divide(n_rows, sum(n_rows) OVER (PARTITION BY actual_label)) AS share_of_true",
    )


def per_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's precision, recall, F1 and false-positive rate for each band."""
    inputs = Inputs(spark, data_dir)
    return class_report(
        _evaluate_latest_model(inputs), inputs.model.labels
    ).withColumnsRenamed(
        {
            "class_label": "band",
            "precision": "band_precision",
            "recall": "band_recall",
            "f1": "band_f1",
        }
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the latest model's weighted precision, recall and F-measure."""
    inputs = Inputs(spark, data_dir)
    metric_names = ("weightedPrecision", "weightedRecall", "weightedFMeasure")
    return bootstrap_intervals(
        _evaluate_latest_model(inputs), inputs.model.labels, metric_names
    )


def slice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's accuracy and log loss per feature value to find underperforming slices."""
    evaluated_df = _evaluate_latest_model(Inputs(spark, data_dir), "person")
    return slice_report(evaluated_df, CANDIDATE_FEATURES).withColumnRenamed(
        "n_rows", "n_cars"
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model's probabilities with observed frequencies, per band, in ten equal-width bins."""
    evaluated_df = _evaluate_latest_model(Inputs(spark, data_dir))
    return calibration(evaluated_df).withColumnsRenamed(
        {"class_label": "band", "n_rows": "n_cars"}
    )


def band_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's one-vs-rest ROC AUC for each band."""
    inputs = Inputs(spark, data_dir)
    return roc_auc(
        _evaluate_latest_model(inputs), inputs.model.labels
    ).withColumnRenamed("class_label", "band")


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's recall, log loss and regularization, and flag the best (the earliest on ties)."""
    inputs = Inputs(spark, data_dir)
    return compare_models(inputs.cars, inputs.models.history(), PRICE_TASK).selectExpr(
        "model_id",
        "elastic_net",
        "reg",
        "n_rows AS n_cars",
        "accuracy AS weighted_recall",
        "log_loss",
        "is_best",
    )


def _evaluate_latest_model(inputs: Inputs, *extra_cols: str) -> DataFrame:
    """Compute correctness and loss for the latest model. Cars are pre-aggregated so each profile is scored once."""
    profiles_df = count_profiles(inputs.usable_cars, *PRICE_TASK.columns, *extra_cols)
    return grade(
        predict(
            encode_scorable_rows(profiles_df, inputs.model, FEATURE_COLUMNS),
            inputs.model,
        ),
        PRICE_TASK.label,
    )
