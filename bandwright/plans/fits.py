"""Queries that train and evaluate the classifier with fixed regularization parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.cars import (
    CAR_CLASSES,
    CSV_COLUMNS,
    FEATURE_COLUMNS,
    PRICE_TASK,
    DEFAULT_PARAM_GRID,
    DEFAULT_PENALTY,
)
from bandwright.functions.dates import month_start
from bandwright.functions.metrics import metric, n_scored
from bandwright.functions.sampling import is_train_split
from bandwright.learning.training_sets import TrainingSets, fit_model
from bandwright.learning.tuning import build_nested_samples
from bandwright.model import Task, penalty_grid
from bandwright.operators.counting import count_profiles
from bandwright.operators.scoring import is_known, score
from bandwright.plans.inputs import Inputs
from bandwright.sources.folders import materialize

# The default regularization strengths, followed by values large enough to shrink every coefficient to zero.
_LASSO_PATH = penalty_grid(
    [1], [*sorted({penalty.reg for penalty in DEFAULT_PARAM_GRID}), 0.01, 0.1, 1]
)
_SAMPLE_PERCENTAGES = (10, 25, 50, 100)


def fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all usable cars and return each band's car count, intercept and coefficients."""
    fit_df = TrainingSets(Inputs(spark, data_dir).cars, PRICE_TASK).fit(
        [DEFAULT_PENALTY], with_tallies=False
    )
    return fit_df.selectExpr("*", "posexplode(labels) AS (k, band)").selectExpr(
        "band",
        "label_sizes[k] AS n_cars",
        "intercepts[k] AS intercept",
        *(
            f"features[{index}].weights[k] AS w_{name}"
            for index, name in enumerate(FEATURE_COLUMNS)
        ),
    )


def fit_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all usable cars and return each car's band probabilities and predicted band."""
    cars = Inputs(spark, data_dir).usable_cars
    model = fit_model(cars, PRICE_TASK, DEFAULT_PENALTY)
    probability_exprs = {
        band: f"probabilities[{index}]" for index, band in enumerate(model.labels)
    }
    return score(cars, model).selectExpr(
        "car_id",
        "buying",
        *(
            f"{probability_exprs.get(band, '0D')} AS p_{band}"
            for band in ("low", "med", "high", "vhigh")
        ),
        "predicted_label AS predicted_band",
    )


def fit_convergence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial training objective and its value after each optimizer iteration."""
    fit_df = TrainingSets(Inputs(spark, data_dir).cars, PRICE_TASK).fit(
        [DEFAULT_PENALTY], with_tallies=False
    )
    return fit_df.selectExpr("posexplode(objectives) AS (iteration, objective)")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable car's split and predicted band, fitting the encoding and model on the training split only.

    Logs metrics for both splits.
    """
    split = F.when(is_train_split("car_id"), "train").otherwise("test")
    cars = Inputs(spark, data_dir).usable_cars.withColumn("side", split)
    training_sets = TrainingSets(
        cars, PRICE_TASK, train="side = 'train'", test="side = 'test'"
    )
    model = training_sets.fit_and_measure(DEFAULT_PENALTY).model
    return score(cars, model).selectExpr(
        "car_id", "side", "buying", "predicted_label AS predicted_band"
    )


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective, nonzero coefficient count and training accuracy for increasing L1 penalties."""
    return (
        TrainingSets(Inputs(spark, data_dir).cars, PRICE_TASK)
        .fit(_LASSO_PATH)
        .select(
            "reg",
            F.element_at("objectives", -1).alias("objective"),
            F.expr(
                "size(filter(flatten(features.weights), weight -> weight <> 0)) AS n_nonzero"
            ),
            metric("accuracy", "train").alias("accuracy"),
        )
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy for models trained on increasing fractions of the training split."""
    fractions = [percentage / 100 for percentage in _SAMPLE_PERCENTAGES]
    samples = build_nested_samples(
        Inputs(spark, data_dir).cars, PRICE_TASK, "car_id", fractions
    )
    return samples.fit([DEFAULT_PENALTY]).select(
        F.get(F.lit(list(_SAMPLE_PERCENTAGES)), "sample").alias("pct"),
        F.col("n_encode").alias("n_usable"),
        "n_train",
        "n_test",
        metric("accuracy", "test").alias("accuracy"),
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each month after the first with a model trained on all earlier months (expanding window)."""
    dated_cars = Inputs(spark, data_dir).usable_cars.filter("listed_at IS NOT NULL")
    monthly_counts = materialize(
        count_profiles(
            dated_cars, month_start("listed_at").alias("listed"), *PRICE_TASK.columns
        )
    )
    months = sorted(
        row.listed for row in monthly_counts.select("listed").distinct().collect()
    )
    # Each month's counts are test data for that month and training data for every later month.
    test_months = F.filter(
        F.lit(months[1:]).cast("array<date>"), lambda month: month >= F.col("listed")
    )
    training_sets = TrainingSets(
        monthly_counts.withColumn("month_start", F.explode(test_months)),
        PRICE_TASK,
        "month_start",
        train="listed < month_start",
        test="listed = month_start",
    )
    return training_sets.fit([DEFAULT_PENALTY]).select(
        "month_start",
        "n_train",
        (F.col("n_test") - n_scored("test")).alias("n_unseen"),
        n_scored("test").alias("n_scored"),
        metric("logLoss", "test").alias("log_loss"),
        metric("accuracy", "test").alias("accuracy"),
    )


def train_other_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict `car_class` from the other six attributes for every car, including unlabelled cars."""
    cars = Inputs(spark, data_dir).cars
    task = Task(
        "car_class",
        CAR_CLASSES,
        tuple(name for name in CSV_COLUMNS if name != "car_class"),
    )
    model = fit_model(cars, task, DEFAULT_PENALTY)
    return score(cars, model).select(
        "car_id",
        task.is_usable().alias("is_training"),
        is_known(model).alias("is_scored"),
        F.col("predicted_label").alias("predicted_class"),
    )
