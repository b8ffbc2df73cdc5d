"""Validate and score price requests. Redelivered requests are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.cars import BANDS, FEATURE_COLUMNS, PRICE_TASK
from bandwright.functions.text import (
    all_present,
    missing_column_names,
    string_to_index,
    index_to_string,
)
from bandwright.model import Model
from bandwright.operators.copies import (
    deduplicate_hot_keys,
    deduplicate_by_key,
    partition_by_request,
)
from bandwright.operators.id_sets import pack_ids, unpack_ids
from bandwright.operators.scoring import (
    code_columns,
    predict,
    encode_scorable_rows,
    score,
    score_by_key,
)
from bandwright.sources.models import ModelFolder

# A verdict is either the index of the predicted band or one of these rejection codes.
UNSEEN, MISSING, NO_MODEL = -1, -2, -3
_REJECTION_STATUSES = {UNSEEN: "unseen", MISSING: "missing", NO_MODEL: "no_model"}


def deduplicate_requests(
    df: DataFrame, *, partitioned_by: str | None = None
) -> DataFrame:
    """Return one row per `request_id`. Rows that share an ID are exact duplicates, so any one can be kept.

    Map-side deduplication prevents a heavily redelivered request from causing skew. Callers should first
    select only the columns they need; if those have low cardinality, `pack_ids` is even cheaper.
    If the input is already `partitioned_by` one of its columns, duplicates are co-located and are not reshuffled.
    """
    if partitioned_by:
        return deduplicate_by_key(
            df, list(dict.fromkeys([partitioned_by, "request_id"]))
        )
    return df.dropDuplicates(["request_id"])


def filter_complete_requests(requests: DataFrame) -> DataFrame:
    """Return the ID and features of each distinct request that has all required features."""
    complete_df = requests.filter(all_present(FEATURE_COLUMNS)).select(
        "request_id", *FEATURE_COLUMNS
    )
    deliveries_df = deduplicate_hot_keys(complete_df, requests, key=complete_df.columns)
    return deduplicate_by_key(
        partition_by_request(deliveries_df, FEATURE_COLUMNS), key=complete_df.columns
    )


def filter_incomplete_requests(requests: DataFrame) -> DataFrame:
    """Return each distinct incomplete request with the names and count of its missing features."""
    incomplete_df = requests.filter(~all_present(FEATURE_COLUMNS))
    missing_df = incomplete_df.select(
        "request_id",
        "dealer_id",
        missing_column_names(FEATURE_COLUMNS).alias("missing_features"),
    )
    return missing_df.distinct().withColumn(
        "n_missing", F.size(F.split("missing_features", ","))
    )


def with_verdict(requests: DataFrame, model: Model) -> DataFrame:
    """Add each request's `verdict` and `confidence`. The confidence is null for rejected requests."""
    is_complete = all_present(FEATURE_COLUMNS)
    verdict = F.when(is_complete, F.coalesce("prediction", F.lit(UNSEEN))).otherwise(
        MISSING
    )
    confidence = F.when(is_complete, F.col("confidence"))
    return score(requests, model).withColumns(
        {"verdict": verdict, "confidence": confidence}
    )


def with_verdict_as_of(requests: DataFrame, models: ModelFolder) -> DataFrame:
    """Add the `model_id` active when each request was received and its `verdict`, indexed against `BANDS`."""
    versioned_df = models.with_id_in_service(requests, "received_at")
    verdict = (
        F.when(~all_present(FEATURE_COLUMNS), MISSING)
        .when(F.isnull("model_id"), NO_MODEL)
        .when(F.isnull("predicted_label"), UNSEEN)
        .otherwise(string_to_index(BANDS, "predicted_label"))
    )
    return score_by_key(
        versioned_df, models.history(), "model_id", PRICE_TASK
    ).withColumn("verdict", verdict)


def decode_verdict(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Replace `verdict` with `status` and `predicted_band`."""
    when_clauses = " ".join(
        f"WHEN {verdict} THEN '{status}'"
        for verdict, status in _REJECTION_STATUSES.items()
    )
    status = F.expr(f"CASE verdict {when_clauses} ELSE 'ok' END")
    return df.withColumns(
        {"status": status, "predicted_band": index_to_string(labels, "verdict")}
    ).drop("verdict")


def with_price_range(
    df: DataFrame, ranges: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Look up the `price_range` for `predicted_band`. Unmapped bands get null."""
    # Bands are unique in the lookup table, so at most one row per label is broadcast.
    lookup_df = ranges.filter(F.col("band").isin(*labels)).selectExpr(
        "band AS predicted_band", "price_range"
    )
    return df.join(F.broadcast(lookup_df), "predicted_band", "left").select(
        *df.columns, "price_range"
    )


def answer_requests(
    requests: DataFrame, model: Model, ranges: DataFrame, *, confidence: bool = False
) -> DataFrame:
    """Return one row per request with its `status`, `predicted_band`, `price_range` and optionally `confidence`.

    `status` is 'missing' if a required feature is null or empty, 'unseen' if a value is not in the model's
    vocabulary, and 'ok' otherwise.
    """
    verdicts_df = with_verdict(requests, model)
    if confidence:
        deduped_df = deduplicate_requests(
            verdicts_df.select("request_id", "verdict", "confidence")
        )
    else:
        deduped_df = unpack_ids(pack_ids(verdicts_df, "verdict"))
    return with_price_range(
        decode_verdict(deduped_df, model.labels), ranges, model.labels
    )


def predict_as_of(requests: DataFrame, models: ModelFolder) -> DataFrame:
    """Return each request's `status` and `predicted_band`, using the model active when it was received."""
    return unpack_ids(
        decode_verdict(
            pack_ids(with_verdict_as_of(requests, models), "model_id", "verdict"), BANDS
        )
    )


def score_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Return one row per scorable request with all `scoring.predict` output columns."""
    encoded_df = encode_scorable_rows(requests, model, FEATURE_COLUMNS).select(
        "request_id", *code_columns(model)
    )
    return predict(deduplicate_requests(encoded_df), model)


def predict_bands(
    requests: DataFrame, model: Model, *extra_cols: str, with_copies: bool = False
) -> DataFrame:
    """Return one row per scorable request with `extra_cols`, `confidence` and `predicted_band`.

    Set `with_copies` to skip deduplication when the caller can do it more cheaply downstream.
    """
    scored_df = predict(encode_scorable_rows(requests, model, FEATURE_COLUMNS), model)
    result_df = scored_df.select("request_id", *extra_cols, "confidence", "prediction")
    if not with_copies:
        result_df = deduplicate_requests(result_df)
    return result_df.withColumn(
        "predicted_band", index_to_string(model.labels, "prediction")
    ).drop("prediction")
