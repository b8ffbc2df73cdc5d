"""A price model for each dealer, since dealers ask different prices for the same car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.cars import BANDS, FEATURE_COLUMNS, PRICE_TASK
from bandwright.functions.metrics import metric
from bandwright.functions.sampling import is_train_split
from bandwright.learning.training_sets import TrainingSets, fit_model
from bandwright.model import MODEL_COLUMNS, Model, Penalty
from bandwright.operators.counting import count_profiles
from bandwright.operators.requests import decode_verdict, with_price_range, with_verdict
from bandwright.operators.scoring import score, score_by_key
from bandwright.sources.tables import write_table

MIN_CARS = 50


def train_dealer_models(
    cars: DataFrame, penalty: Penalty, output_path: str, min_cars: int = MIN_CARS
) -> DataFrame:
    """Fit a model for each dealer with enough usable cars in two or more bands, and write them as a table.

    Returns the table written to `output_path`. Each row is a complete model with its own vocabularies
    and training metrics.
    """
    models = _fit_per_dealer(cars, penalty, min_cars).select(
        "dealer_id",
        *MODEL_COLUMNS,
        F.col("n_train").alias("n_cars"),
        F.element_at("objectives", -1).alias("objective"),
        metric("accuracy", "train").alias("accuracy"),
    )
    return write_table(models, output_path)


def predict_by_dealer(
    requests: DataFrame,
    dealer_models: DataFrame,
    global_model: Model,
    ranges: DataFrame,
) -> DataFrame:
    """Score each request with its dealer's model, falling back to `global_model`.

    The fallback applies if the dealer has no model or a feature value is not in that model's vocabulary.
    Returns one row per request: `is_own_model`, `status`, `predicted_band` and `price_range`.
    """
    deduplicated = (
        with_verdict(requests, global_model)
        .select("request_id", "dealer_id", *FEATURE_COLUMNS, "verdict")
        .distinct()
    )
    scored = score_by_key(
        decode_verdict(deduplicated, global_model.labels),
        dealer_models,
        "dealer_id",
        PRICE_TASK,
    )
    dealer_predictions = scored.withColumn(
        "own", F.when(F.col("status") != "missing", F.col("predicted_label"))
    )
    predictions = dealer_predictions.selectExpr(
        "request_id",
        "own IS NOT NULL AS is_own_model",
        "if(own IS NULL, status, 'ok') AS status",
        "coalesce(own, predicted_band) AS predicted_band",
    )
    return with_price_range(predictions, ranges, BANDS)


def compare_with_global_model(
    cars: DataFrame, penalty: Penalty, min_cars: int = MIN_CARS
) -> DataFrame:
    """Compare the holdout accuracy of each dealer's model with that of a global model of all dealers.

    Training accuracy on a few dozen cars is optimistic, so a holdout set is needed to judge a dealer's model.
    Both are fitted on the training split and evaluated on the dealer's holdout cars that both can score.
    """
    is_training = is_train_split("car_id")
    train_df = cars.filter(is_training)
    holdout_df = PRICE_TASK.usable_rows(cars.filter(~is_training))
    is_correct = F.col("predicted_label") == F.col("buying")
    global_predictions = score(holdout_df, fit_model(train_df, PRICE_TASK, penalty))
    profiles = count_profiles(
        global_predictions,
        "dealer_id",
        *PRICE_TASK.columns,
        is_correct.alias("general_hit"),
    )
    scored = score_by_key(
        profiles, _fit_per_dealer(train_df, penalty, min_cars), "dealer_id", PRICE_TASK
    )
    comparison = scored.select(
        "dealer_id", "general_hit", is_correct.alias("own_hit"), "n_rows"
    )
    # The global model's vocabulary is a superset of every dealer model's.
    totals = comparison.groupBy("dealer_id").agg(
        F.expr("sum(if(own_hit IS NULL, 0, n_rows)) AS n_compared"),
        F.expr("sum(if(own_hit, n_rows, 0)) AS n_own"),
        F.expr("sum(if(own_hit IS NOT NULL AND general_hit, n_rows, 0)) AS n_general"),
    )
    return totals.filter("n_compared > 0").selectExpr(
        "dealer_id",
        "n_compared",
        "n_own / n_compared AS own_accuracy",
        "n_general / n_compared AS general_accuracy",
    )


def _fit_per_dealer(cars: DataFrame, penalty: Penalty, min_cars: int) -> DataFrame:
    training_sets = TrainingSets(
        cars.filter("dealer_id IS NOT NULL"), PRICE_TASK, "dealer_id", min_rows=min_cars
    )
    return training_sets.fit([penalty], with_levels=True)
