"""Predictions under uncertainty: fallback estimates for rejected requests, and conformal prediction sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.cars import FEATURE_COLUMNS
from bandwright.functions.text import (
    NOT_FOUND,
    all_present,
    string_to_index,
    index_to_string,
)
from bandwright.model import Model
from bandwright.operators.copies import deduplicate_hot_keys, partition_by_request
from bandwright.operators.counting import count_profiles
from bandwright.operators.lookups import MaterializedTable, lookup_join
from bandwright.operators.outcomes import latest_outcomes
from bandwright.operators.ranking import kth_smallest
from bandwright.operators.requests import deduplicate_requests, with_price_range
from bandwright.operators.scoring import (
    code_columns,
    encode,
    is_known,
    predict,
    encode_scorable_rows,
)
from bandwright.sources.folders import materialize

# Probabilities that are equal when rounded to this many decimals are treated as ties.
_DECIMALS = 9


def estimate_rejected_bands(
    requests: DataFrame, cars: DataFrame, model: Model, ranges: DataFrame
) -> DataFrame:
    """Estimate each unscorable request's band as the one with the highest mean probability among its peers.

    Peers are the scorable cars that match the request on all feature values known to the model. A cube over the
    car profiles precomputes the means for every subset of features, so each request needs a single lookup.
    """
    code_cols = code_columns(model)
    profiles = predict(
        count_profiles(encode_scorable_rows(cars, model, FEATURE_COLUMNS), *code_cols),
        model,
    )
    means_sql = ", ".join(
        f"sum(n_rows * probabilities[{k}]) / sum(n_rows)"
        for k in range(len(model.labels))
    )
    cube = profiles.cube(*code_cols).agg(
        F.sum("n_rows").alias("n_peers"), F.expr(f"array({means_sql}) AS means")
    )
    join_key = F.array(*(F.ifnull(code, F.lit(NOT_FOUND)) for code in code_cols)).alias(
        "known"
    )
    rounded_sql = f"transform(means, mean -> round(mean, {_DECIMALS}))"
    lookup = cube.withColumn(
        "best",
        F.expr(f"int(array_position({rounded_sql}, array_max({rounded_sql}))) - 1"),
    ).select(
        join_key,
        "n_peers",
        index_to_string(model.labels, "best").alias("predicted_band"),
        F.expr("means[best] AS confidence"),
    )

    rejected = encode(requests, model).filter(
        ~(all_present(FEATURE_COLUMNS) & is_known(model))
    )
    joined = lookup_join(
        deduplicate_requests(rejected.select("request_id", *code_cols)).select(
            "request_id", join_key
        ),
        lookup,
        "known",
    )
    estimates = joined.selectExpr(
        "request_id",
        f"size(known) - size(array_remove(known, {NOT_FOUND})) AS n_unknown",
        "zeroifnull(n_peers) AS n_peers",
        "predicted_band",
        "confidence",
    )
    return with_price_range(estimates, ranges, model.labels).withColumnRenamed(
        "predicted_band", "estimated_band"
    )


def predict_conformal_sets(
    requests: DataFrame,
    outcomes: DataFrame,
    model: Model,
    ranges: DataFrame,
    inverse_alpha: int = 10,
) -> DataFrame:
    """Return each scorable request's predicted band and every band with a probability of at least `threshold`.

    Uses split conformal prediction. The threshold is calibrated on the probabilities of the reported true bands, so
    that the miscoverage rate is at most 1 / `inverse_alpha`. It is 0 if there are too few outcomes to calibrate on.
    """
    code_cols = code_columns(model)
    encoded = deduplicate_hot_keys(
        encode_scorable_rows(requests, model, FEATURE_COLUMNS).select(
            "request_id", *code_cols
        ),
        requests,
    )
    deduped = deduplicate_requests(
        partition_by_request(encoded, code_cols), partitioned_by="request_id"
    )
    true_labels = latest_outcomes(outcomes).select(
        "request_id", string_to_index(model.labels, "buying").alias("truth")
    )
    # Checkpointing loses the partitioning, so join first to reuse one shuffle for both deduplication and the join.
    joined = materialize(
        deduped.join(true_labels.filter(f"truth != {NOT_FOUND}"), "request_id", "left")
    )
    labelled = count_profiles(joined.filter("truth IS NOT NULL"), *code_cols, "truth")
    true_label_probs = predict(labelled, model).selectExpr(
        "probabilities[truth] AS probability", "n_rows"
    )
    calibration = MaterializedTable(
        true_label_probs, n_confirmed=F.zeroifnull(F.sum("n_rows"))
    )
    rank = (calibration.measures["n_confirmed"] + 1) // inverse_alpha
    threshold = (
        kth_smallest(calibration.rows, "probability", "n_rows", rank) if rank else 0.0
    )

    per_band = (
        predict(joined, model)
        .selectExpr("*", "posexplode(probabilities) AS (position, probability)")
        .selectExpr(
            "request_id",
            "labels[position] AS predicted_band",
            "position = prediction AS is_predicted",
            "probability",
            f"{threshold!r}D AS threshold",
        )
    )
    prediction_sets = per_band.filter(
        f"is_predicted OR round(probability, {_DECIMALS}) >= round(threshold, {_DECIMALS})"
    )
    return with_price_range(prediction_sets, ranges, model.labels).withColumnRenamed(
        "predicted_band", "band"
    )
