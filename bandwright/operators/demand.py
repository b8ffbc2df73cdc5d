"""Demand reports for dealers and pricing teams, built from the requests."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwright.cars import FEATURE_COLUMNS
from bandwright.model import Model
from bandwright.operators.copies import deduplicate_hot_keys
from bandwright.operators.id_sets import count_ids, pack_ids
from bandwright.operators.requests import (
    deduplicate_requests,
    predict_bands,
    with_price_range,
)
from bandwright.operators.scoring import (
    code_columns,
    decode,
    load_levels,
    predict,
    encode_scorable_rows,
)

# Confidences that are equal when rounded to this many decimals are treated as ties.
_CONFIDENCE_DECIMALS = 9

# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000


def dealer_demand(requests: DataFrame, model: Model, ranges: DataFrame) -> DataFrame:
    """Return the request count, share of the dealer's total and mean confidence per dealer and predicted band."""
    predictions = predict_bands(requests, model, "dealer_id")
    demand = predictions.groupBy("dealer_id", "predicted_band").agg(
        F.count("*").alias("n_requests"), F.avg("confidence").alias("mean_confidence")
    )
    # Each window partition has only one row per band.
    return with_price_range(demand, ranges, model.labels).selectExpr(
        "dealer_id",
        "predicted_band",
        "price_range",
        "n_requests",
        "n_requests / sum(n_requests) OVER (PARTITION BY dealer_id) AS dealer_share",
        "mean_confidence",
    )


def get_least_confident(
    requests: DataFrame, model: Model, per_dealer: int
) -> DataFrame:
    """Return each dealer's lowest-confidence predictions, ranked from 1, breaking ties by lowest request id.

    Spark applies the limit within each partition before shuffling by dealer, so even the largest dealer
    shuffles only `per_dealer` requests per partition. Duplicates share a dense rank, so they do not displace
    other requests and can be dropped after the shuffle.
    """
    predictions = predict_bands(
        requests.filter("dealer_id IS NOT NULL"), model, "dealer_id", with_copies=True
    )
    window = Window.partitionBy("dealer_id").orderBy(
        F.round("confidence", _CONFIDENCE_DECIMALS), "request_id"
    )
    ranked = deduplicate_hot_keys(predictions, requests).withColumn(
        "review_rank", F.dense_rank().over(window)
    )
    deduped = deduplicate_requests(
        ranked.filter(F.col("review_rank") <= per_dealer), partitioned_by="dealer_id"
    )
    return deduped.select(
        "dealer_id", "review_rank", "request_id", "predicted_band", "confidence"
    )


def confidence_quantiles(
    requests: DataFrame, model: Model, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate confidence percentiles per predicted band, using mergeable sketches of bounded size."""
    probs = [percentile / 100 for percentile in percentiles]
    per_band = (
        predict_bands(requests, model)
        .groupBy("predicted_band")
        .agg(
            F.count("*").alias("n_requests"),
            F.percentile_approx("confidence", probs, _QUANTILE_ACCURACY).alias("q"),
        )
    )
    quantile_cols = F.inline(F.arrays_zip(F.lit(list(percentiles)), "q")).alias(
        "pct", "confidence"
    )
    return per_band.select("*", quantile_cols).select(
        "predicted_band", "pct", "n_requests", "confidence"
    )


def price_table(requests: DataFrame, model: Model, ranges: DataFrame) -> DataFrame:
    """Return the prediction and request count for every combination of the model's feature levels.

    Each combination gets a mixed-radix id whose digits are its feature codes. `spark.range` then distributes
    the combinations across the cluster, and requests are counted by a single narrow key.
    """
    spark = requests.sparkSession
    code_cols = code_columns(model)
    sizes = [
        len(feature.levels) or load_levels(spark, feature).count()
        for feature in model.features
    ]
    strides = [prod(sizes[:i]) for i in range(len(sizes))]
    id_sql = " + ".join(
        f"{code} * {stride}L" for code, stride in zip(code_cols, strides)
    )
    demand = count_ids(
        pack_ids(
            encode_scorable_rows(requests, model, FEATURE_COLUMNS),
            F.expr(f"{id_sql} AS id"),
        )
    )

    code_exprs = (
        f"int(id DIV {stride}L % {size}) AS {code}"
        for code, stride, size in zip(code_cols, strides, sizes)
    )
    combinations = spark.range(prod(sizes)).selectExpr("id", *code_exprs)
    predictions = predict(decode(combinations, model), model).select(
        "id",
        *(
            (
                name
                if name in model.feature_names
                else F.lit(None).cast("string").alias(name)
            )
            for name in FEATURE_COLUMNS
        ),
        F.col("predicted_label").alias("predicted_band"),
        "confidence",
    )
    priced = with_price_range(predictions, ranges, model.labels)
    return priced.join(demand, "id", "left").drop("id").fillna({"n_requests": 0})
