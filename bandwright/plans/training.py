"""End-to-end training jobs. Models are saved to shared storage, never to the input data directory."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.cars import PRICE_TASK, DEFAULT_PENALTY
from bandwright.jobs.dealer_models import (
    predict_by_dealer,
    compare_with_global_model,
    train_dealer_models,
)
from bandwright.jobs.predict import price_requests
from bandwright.jobs.promote import promote_if_better
from bandwright.jobs.train import (
    get_training_params,
    train,
    train_configured_runs,
    train_from_csv,
)
from bandwright.learning.training_sets import fit_model
from bandwright.model import Penalty
from bandwright.operators.counting import count_profiles
from bandwright.operators.evaluation import accuracy_and_loss, grade
from bandwright.operators.outcomes import labelled_requests
from bandwright.operators.requests import filter_complete_requests, with_price_range
from bandwright.operators.scoring import score
from bandwright.plans.inputs import Inputs, new_model_folder
from bandwright.settings import TrainingSettings
from bandwright.sources.csv_files import read_csv_folder
from bandwright.sources.folders import materialize, new_scratch_path
from bandwright.sources.spark_ml import load_pipeline, save_pipeline
from bandwright.sources.tables import create_local_df

# This penalty shrinks every weight to zero, so the model always predicts the most frequent band.
_MAJORITY_ONLY = Penalty(elastic_net=1.0, reg=1.0)

# Maps each report column to its training metric.
_TRAIN_METRICS = {
    "train_precision": "weightedPrecision",
    "train_recall": "weightedRecall",
    "train_f1": "weightedFMeasure",
    "train_tpr": "weightedTruePositiveRate",
    "train_fpr": "weightedFalsePositiveRate",
}


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV folder with default settings and return one row with the best parameters and metrics."""
    with Inputs(spark, data_dir).csv_folder() as csv_dir:
        result = train_from_csv(
            spark, csv_dir, TrainingSettings(), new_model_folder(spark).path
        )
    summary = {
        "elastic_net": result.model.elastic_net,
        "reg": result.model.reg,
        "holdout_recall": result.holdout["weightedRecall"],
        **{column: result.train[metric] for column, metric in _TRAIN_METRICS.items()},
    }
    record = {
        "n_usable": result.n_train + result.n_holdout,
        "n_train": result.n_train,
        **summary,
    }
    schema = ", ".join(
        ["n_usable bigint", "n_train bigint", *(f"{name} double" for name in summary)]
    )
    return create_local_df(spark, [record], schema)


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the cars table and return one row per selected parameter, training metric and holdout metric."""
    settings = TrainingSettings()
    result = train(
        Inputs(spark, data_dir).cars,
        settings,
        new_model_folder(spark).path,
        key="car_id",
    )
    values_by_scope = {
        "parameter": {
            name: float(value)
            for name, value in get_training_params(result, settings).items()
        },
        "train": {"n_rows": result.n_train, **result.train},
        "holdout": {"n_rows": result.n_holdout, **result.holdout},
    }
    records = [
        {"scope": scope, "name": name, "value": value}
        for scope, values in values_by_scope.items()
        for name, value in values.items()
    ]
    return create_local_df(spark, records, "scope string, name string, value double")


def train_then_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the CSV folder, save it, and price every request using only the saved model."""
    inputs = Inputs(spark, data_dir)
    model_folder = new_model_folder(spark)
    with inputs.csv_folder() as csv_dir:
        model_folder.save(
            fit_model(read_csv_folder(spark, csv_dir), PRICE_TASK, DEFAULT_PENALTY)
        )
    return price_requests(
        inputs.requests,
        model_folder.path,
        inputs.ranges,
        new_scratch_path(spark, "answers"),
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model, save and reload it as a Spark ML pipeline, and score requests with no missing or unseen values."""
    inputs = Inputs(spark, data_dir)
    model_path = new_scratch_path(spark, "spark-ml-model")
    save_pipeline(
        spark, fit_model(inputs.cars, PRICE_TASK, DEFAULT_PENALTY), model_path
    )
    scored_df = PipelineModel.load(model_path).transform(
        filter_complete_requests(inputs.requests)
    )
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return scored_df.select(
        "request_id", F.col("predicted_label").alias("predicted_band"), confidence
    )


def publish_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the CSV folder, replace an untuned Spark ML pipeline with the best model, and price requests with it.

    Return one row per band of the reloaded model, with its coefficients and the number of requests assigned to it.
    """
    inputs = Inputs(spark, data_dir)
    publish_path = new_scratch_path(spark, "spark-ml-model")
    with inputs.csv_folder() as csv_dir:
        save_pipeline(
            spark,
            fit_model(read_csv_folder(spark, csv_dir), PRICE_TASK, _MAJORITY_ONLY),
            publish_path,
        )
        result = train_from_csv(
            spark,
            csv_dir,
            TrainingSettings(),
            new_model_folder(spark).path,
            publish_path,
        )
    predictions_df = price_requests(
        inputs.requests, publish_path, inputs.ranges, new_scratch_path(spark, "answers")
    )

    model = load_pipeline(publish_path)
    common_fields = {
        "n_usable": result.n_train + result.n_holdout,
        "elastic_net": model.elastic_net,
        "reg": model.reg,
    }
    records = [
        {
            "predicted_band": band,
            **common_fields,
            "intercept": intercept,
            "weights": weights,
        }
        for band, intercept, *weights in zip(
            model.labels, model.intercepts, *(f.weights for f in model.features)
        )
    ]
    schema = (
        "predicted_band string, n_usable bigint, elastic_net double, reg double, "
        "intercept double, weights array<double>"
    )
    counts_df = predictions_df.groupBy("predicted_band").agg(
        F.count("*").alias("n_requests")
    )
    bands_df = (
        create_local_df(spark, records, schema)
        .join(counts_df, "predicted_band", "left")
        .fillna({"n_requests": 0})
    )
    return with_price_range(bands_df, inputs.ranges, model.labels).withColumnRenamed(
        "predicted_band", "band"
    )


def train_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every run with valid settings and return each run's selected penalty and holdout metric.

    Validation errors for the other runs are logged.
    """
    inputs = Inputs(spark, data_dir)
    return train_configured_runs(
        inputs.runs, inputs.cars, new_scratch_path(spark, "run-models")
    ).drop("problems")


def per_dealer_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model for every dealer with enough cars, and return the training metrics per dealer."""
    models_df = train_dealer_models(
        Inputs(spark, data_dir).cars,
        DEFAULT_PENALTY,
        new_scratch_path(spark, "dealer-models"),
    )
    return models_df.selectExpr(
        "dealer_id", "n_cars", "size(labels) AS n_bands", "objective", "accuracy"
    )


def dealer_models_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dealer model with the global model on holdout data, for every dealer with enough cars."""
    return compare_with_global_model(Inputs(spark, data_dir).cars, DEFAULT_PENALTY)


def predict_with_dealer_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train dealer models and price each request with its dealer's model, falling back to the latest saved model."""
    inputs = Inputs(spark, data_dir)
    models_df = train_dealer_models(
        inputs.cars, DEFAULT_PENALTY, new_scratch_path(spark, "dealer-models")
    )
    return predict_by_dealer(inputs.requests, models_df, inputs.model, inputs.ranges)


def retrain_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the cars plus the labelled requests, and return the new model's metrics per source table."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "cars": inputs.usable_cars,
        "price_requests": labelled_requests(inputs.requests, inputs.outcomes),
    }
    cars_df, requests_df = (
        df.select(F.lit(name).alias("source_table"), *PRICE_TASK.columns)
        for name, df in sources.items()
    )
    profiles_df = materialize(
        count_profiles(cars_df.union(requests_df), *cars_df.columns)
    )
    model = fit_model(profiles_df, PRICE_TASK, DEFAULT_PENALTY)
    new_model_folder(spark).save(model)
    evaluated_df = grade(score(profiles_df, model), PRICE_TASK.label)
    metrics_df = accuracy_and_loss(
        evaluated_df,
        ["source_table"],
        always=[{"source_table": name} for name in sources],
    )
    return metrics_df.select("source_table", "n_rows", "log_loss", "accuracy")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a challenger on the cars and promote it only if it beats the latest saved model on labelled requests."""
    inputs = Inputs(spark, data_dir)
    model_folder = new_model_folder(spark)
    model_folder.save(inputs.model)
    challenger = fit_model(inputs.cars, PRICE_TASK, DEFAULT_PENALTY)
    labelled_df = labelled_requests(inputs.requests, inputs.outcomes)
    promotion = promote_if_better(
        model_folder, challenger, labelled_df, PRICE_TASK.label
    )
    schema = (
        "n_compared bigint, old_recall double, new_recall double, is_promoted boolean"
    )
    return create_local_df(spark, [promotion._asdict()], schema)
