"""Join requests to their ground-truth bands, which arrive later and may be corrected or withdrawn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.cars import BANDS, FEATURE_COLUMNS
from bandwright.functions.text import all_present
from bandwright.operators.id_sets import BIT_MASK_EXPR, WORD_INDEX_EXPR, IdSet
from bandwright.operators.requests import deduplicate_requests

# Schema of stored outcomes. The column order matches the sort order of the files.
OUTCOME_SCHEMA = (
    "request_id bigint, confirmed_at timestamp_ntz, outcome_id bigint, buying string"
)

# When a request has several outcomes, the latest by these columns takes precedence.
_ORDER_COLUMNS = ("confirmed_at", "outcome_id")


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per request. Uses an aggregation so that hot keys are reduced before the shuffle."""
    value_cols = [
        name for name in outcomes.columns if name not in ("request_id", *_ORDER_COLUMNS)
    ]
    latest = outcomes.groupBy("request_id").agg(
        F.max(F.struct(*_ORDER_COLUMNS, *value_cols)).alias("latest")
    )
    return latest.select("request_id", "latest.*")


def with_true_band(latest: DataFrame) -> DataFrame:
    """Filter the latest outcomes to those with a valid band. A withdrawal or typo leaves the request unlabelled."""
    return latest.filter(F.col("buying").isin(*BANDS))


def latest_outcomes_with_features(
    outcomes: DataFrame, requests: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each request's latest outcome to its features and add an `is_matched` flag.

    Both sides are deduplicated by request first, so the join has no hot keys and needs no extra shuffle.
    """
    candidates = IdSet.of(outcomes).narrow(
        requests.select("request_id", *FEATURE_COLUMNS)
    )
    deduped = deduplicate_requests(candidates).withColumn("is_matched", F.lit(True))
    return latest_outcomes(outcomes).join(deduped, "request_id", how)


def labelled_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per complete request that has a true band, with its features and `buying` label."""
    matched = latest_outcomes_with_features(
        outcomes, requests.filter(all_present(FEATURE_COLUMNS))
    )
    return with_true_band(matched).drop("is_matched")


def count_true_bands(packed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `n_true` to each row of packed request ids: an array of request counts per true band, in `BANDS` order."""
    bitmaps_sql = ", ".join(
        f"bit_or(if(buying = '{band}', {BIT_MASK_EXPR}, 0L))" for band in BANDS
    )
    band_bitmaps = (
        latest_outcomes(outcomes)
        .groupBy(F.expr(f"{WORD_INDEX_EXPR} AS word"))
        .agg(F.expr(f"array({bitmaps_sql}) AS truth"))
    )
    counts_sql = ", ".join(
        f"zeroifnull(bit_count(bits & truth[{k}]))" for k in range(len(BANDS))
    )
    return packed.join(band_bitmaps, "word", "left").selectExpr(
        *packed.columns, f"array({counts_sql}) AS n_true"
    )
