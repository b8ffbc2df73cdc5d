"""Queries that score price requests with the saved models. Redelivered requests are always deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.jobs.predict import DailyPredictions, price_requests
from bandwright.operators.demand import dealer_demand, get_least_confident, price_table
from bandwright.operators.estimates import (
    predict_conformal_sets,
    estimate_rejected_bands,
)
from bandwright.operators.lookups import lookup_join
from bandwright.operators.requests import (
    predict_as_of,
    filter_complete_requests,
    filter_incomplete_requests,
    score_requests,
)
from bandwright.operators.scoring import explain
from bandwright.plans.inputs import Inputs
from bandwright.sources.folders import new_scratch_path
from bandwright.sources.tables import write_table


def predict_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return each request's status, plus its band and price range if it can be scored."""
    inputs = Inputs(spark, data_dir)
    return price_requests(
        inputs.requests,
        inputs.models.path,
        inputs.ranges,
        new_scratch_path(spark, "answers"),
    )


def required_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that have all five required features."""
    return filter_complete_requests(Inputs(spark, data_dir).requests)


def required_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete requests with the names of their missing features."""
    return filter_incomplete_requests(Inputs(spark, data_dir).requests)


def price_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the price range for each car's recorded band and flag whether the band is in the lookup table."""
    inputs = Inputs(spark, data_dir)
    ranges_df = inputs.ranges.selectExpr(
        "band AS buying", "price_range", "true AS is_mapped"
    )
    joined_df = lookup_join(inputs.cars.select("car_id", "buying"), ranges_df, "buying")
    return joined_df.select("car_id", *ranges_df.columns).fillna({"is_mapped": False})


def score_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's raw score and probability per band for each request it can score."""
    inputs = Inputs(spark, data_dir)
    band_scores = F.inline(F.arrays_zip("labels", "scores", "probabilities")).alias(
        "band", "raw_score", "probability"
    )
    return score_requests(inputs.requests, inputs.model).select(
        "request_id", band_scores
    )


def estimate_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rejected request's band from the latest model's predictions for cars matching its known features."""
    inputs = Inputs(spark, data_dir)
    return estimate_rejected_bands(
        inputs.requests, inputs.cars, inputs.model, inputs.ranges
    )


def quote_band_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's conformal prediction set of bands and price ranges, targeting 90% coverage."""
    inputs = Inputs(spark, data_dir)
    return predict_conformal_sets(
        inputs.requests, inputs.outcomes, inputs.model, inputs.ranges
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runner-up band, margin and top contributing feature for each prediction."""
    inputs = Inputs(spark, data_dir)
    return explain(
        score_requests(inputs.requests, inputs.model), inputs.model
    ).selectExpr(
        "request_id",
        "predicted_label AS predicted_band",
        "runner_up",
        "margin",
        "top_feature",
        "top_contribution",
    )


def profile_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a lookup table of predictions for every feature combination the latest model accepts."""
    inputs = Inputs(spark, data_dir)
    return write_table(
        price_table(inputs.requests, inputs.model, inputs.ranges),
        new_scratch_path(spark, "price-table"),
    )


def dealer_price_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by dealer and predicted band. Requests with a null dealer ID form one group."""
    inputs = Inputs(spark, data_dir)
    return dealer_demand(inputs.requests, inputs.model, inputs.ranges)


def least_certain_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's ten lowest-confidence predictions for manual pricing."""
    inputs = Inputs(spark, data_dir)
    return get_least_confident(inputs.requests, inputs.model, per_dealer=10)


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time predictions using the model that was deployed when each request arrived."""
    inputs = Inputs(spark, data_dir)
    return predict_as_of(inputs.requests, inputs.models)


def score_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts from the predictions table after a backfill and an incremental run for the last day."""
    inputs = Inputs(spark, data_dir)
    predictions = DailyPredictions(spark, new_scratch_path(spark, "daily-answers"))
    last_day = inputs.requests.agg(F.to_date(F.max("received_at"))).first()[0]
    for until in (last_day, None):
        predictions.score_new_requests(
            inputs.requests, inputs.model, inputs.ranges, until=until
        )
    band_or_status = F.coalesce("predicted_band", "status").alias("answer")
    return (
        predictions.read()
        .groupBy("received_day", band_or_status, "price_range")
        .agg(F.count("*").alias("n_requests"))
    )
