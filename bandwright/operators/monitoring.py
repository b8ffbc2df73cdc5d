"""Monitor a deployed model: request traffic, feature drift, rejections and accuracy."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.cars import FEATURE_COLUMNS
from bandwright.functions.dates import week_start
from bandwright.functions.text import NOT_FOUND, all_present, index_to_string
from bandwright.model import Model
from bandwright.operators.counting import count_profiles, count_values
from bandwright.operators.id_sets import count_ids, pack_ids
from bandwright.operators.outcomes import count_true_bands
from bandwright.operators.requests import (
    MISSING,
    UNSEEN,
    deduplicate_requests,
    with_verdict,
    with_verdict_as_of,
)
from bandwright.operators.scoring import (
    code_columns,
    encode,
    is_known,
    predict,
    encode_scorable_rows,
)
from bandwright.operators.vocabulary import Vocabulary, code_column
from bandwright.sources.models import ModelFolder


def count_band_changes(
    requests: DataFrame, new_model: Model, old_model: Model | None = None
) -> DataFrame:
    """Count requests and distinct dealers for each pair of old and new predicted bands."""
    old_scored = (
        with_verdict(requests, old_model)
        if old_model
        else requests.withColumn("verdict", F.lit(UNSEEN))
    )
    both_scored = with_verdict(
        old_scored.withColumnRenamed("verdict", "old"), new_model
    )
    # Collapse both rejection reasons into a single value.
    verdict_exprs = (
        f"greatest(old, {UNSEEN}) AS old",
        f"greatest(verdict, {UNSEEN}) AS new",
    )
    transitions = (
        deduplicate_requests(
            both_scored.selectExpr("request_id", "dealer_id", *verdict_exprs)
        )
        .groupBy("old", "new")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("dealer_id").alias("n_dealers"),
        )
    )
    band_cols = (
        F.coalesce(index_to_string(labels, version), F.lit("unscored")).alias(
            f"{version}_band"
        )
        for version, labels in (
            ("old", old_model.labels if old_model else ()),
            ("new", new_model.labels),
        )
    )
    return transitions.select(*band_cols, "n_requests", "n_dealers")


def find_unseen_values(requests: DataFrame, model: Model) -> DataFrame:
    """Return out-of-vocabulary feature values with their request and dealer counts and first and last seen dates.

    A typo comes from a few dealers, whereas a new category comes from many, starting on the same day.
    """
    names = list(model.feature_names)
    unseen_exprs = (
        f"if({code} = {NOT_FOUND}, {name}, NULL) AS {name}"
        for name, code in zip(names, code_columns(model))
    )
    rejected = encode(requests, model).filter(~is_known(model))
    unseen_values = (
        rejected.selectExpr(
            "request_id", "dealer_id", "to_date(received_at) AS day", *unseen_exprs
        )
        .unpivot(["request_id", "dealer_id", "day"], names, "feature", "category")
        .filter(all_present(["category"]))
        .distinct()
    )
    return unseen_values.groupBy("feature", "category").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("dealer_id").alias("n_dealers"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def find_swapped_inputs(requests: DataFrame, model: Model) -> DataFrame:
    """Count rejected requests that become scorable when two features are swapped, per dealer and feature pair.

    Clients send features by position, so a high count suggests that a client has the field order wrong.
    """
    rejected = encode(requests.filter(all_present(FEATURE_COLUMNS)), model).filter(
        ~is_known(model)
    )
    profiles = count_ids(pack_ids(rejected, "dealer_id", *FEATURE_COLUMNS))

    def swap_features(first: str, second: str) -> Column:
        swapped_cols = (
            F.col({first: second, second: first}.get(name, name)).alias(name)
            for name in FEATURE_COLUMNS
        )
        return F.struct(
            F.lit(first).alias("first_feature"),
            F.lit(second).alias("second_feature"),
            *swapped_cols,
        )

    variants = F.inline(
        F.array(*(swap_features(*pair) for pair in combinations(FEATURE_COLUMNS, 2)))
    )
    scorable = encode_scorable_rows(
        profiles.select("dealer_id", "n_requests", variants), model, FEATURE_COLUMNS
    )
    return scorable.groupBy("dealer_id", "first_feature", "second_feature").agg(
        F.sum("n_requests").alias("n_requests")
    )


def weekly_drift(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute the total variation distance between the request and car distributions per week and feature.

    The distance is one minus the overlap of the two distributions. Values absent from `cars` add nothing to the
    overlap and can share one code, so requests are shuffled as a few integers instead of strings.
    """
    empty_to_null = {name: F.expr(f"nullif({name}, '')") for name in FEATURE_COLUMNS}
    vocabulary = Vocabulary(
        count_profiles(cars, *FEATURE_COLUMNS).withColumns(empty_to_null),
        FEATURE_COLUMNS,
    )
    code_cols = (
        F.expr(f"if({name} <> '', int({code_column(name)}), NULL) AS {name}")
        for name in FEATURE_COLUMNS
    )
    week = week_start("received_at").alias("week_start")
    encoded = deduplicate_requests(
        vocabulary.encode(requests, unknown="keep").select(
            "request_id", week, *code_cols
        )
    )
    counts = count_values(
        count_profiles(encoded, "week_start", *FEATURE_COLUMNS),
        FEATURE_COLUMNS,
        by=["week_start"],
    )
    counts = counts.filter("category IS NOT NULL").withColumnRenamed("category", "code")

    group_cols = ["week_start", "column_name"]
    # Safe to broadcast: five rows per week, regardless of request volume or cardinality.
    totals = counts.groupBy(group_cols).agg(F.sum("n_rows").alias("n_requests"))
    joined = counts.join(F.broadcast(totals), group_cols).join(
        vocabulary.shares(), ["column_name", "code"], "left"
    )
    overlaps = joined.groupBy(*group_cols, "n_requests").agg(
        F.expr("sum(least(n_rows / n_requests, zeroifnull(share))) AS overlap")
    )
    has_baseline = F.col("column_name").isin(
        [name for name in FEATURE_COLUMNS if vocabulary.size(name)]
    )
    distance = F.when(has_baseline, F.expr("greatest(1 - overlap, 0D)")).alias(
        "distance"
    )
    return overlaps.select(
        "week_start", F.col("column_name").alias("feature"), "n_requests", distance
    )


def weekly_accuracy(
    requests: DataFrame, outcomes: DataFrame, models: ModelFolder
) -> DataFrame:
    """Return scored and confirmed counts, and the accuracy on confirmed requests, per week and deployed model."""
    week = week_start("received_at").alias("week_start")
    packed = pack_ids(with_verdict_as_of(requests, models), week, "model_id", "verdict")
    count_exprs = {
        "n_scored": "bit_count(bits)",
        "n_confirmed": "aggregate(n_true, 0, (total, n) -> total + n)",
        "n_hits": "get(n_true, verdict)",
    }
    agg_exprs = (
        F.expr(f"sum({expr}) FILTER (WHERE verdict >= 0) AS {name}")
        for name, expr in count_exprs.items()
    )
    weekly = (
        count_true_bands(packed, outcomes)
        .groupBy("week_start", "model_id")
        .agg(*agg_exprs)
    )
    return (
        weekly.filter("n_scored > 0")
        .withColumn("accuracy", F.try_divide("n_hits", "n_confirmed"))
        .drop("n_hits")
    )


def hourly_band_counts(requests: DataFrame, model: Model) -> DataFrame:
    """Count all requests and those received over an hour late, per event-time hour and predicted band."""
    scored = predict(
        encode_scorable_rows(
            requests.filter("requested_at IS NOT NULL"), model, FEATURE_COLUMNS
        ),
        model,
    )
    hour = F.window("requested_at", "1 hour").start.alias("hour_start")
    is_late = F.expr("received_at > requested_at + INTERVAL 1 HOUR AS is_late")
    packed = pack_ids(scored, hour, "prediction", is_late)
    return packed.groupBy(
        "hour_start",
        index_to_string(model.labels, "prediction").alias("predicted_band"),
    ).agg(
        F.expr("sum(bit_count(bits)) AS n_requests"),
        F.expr("sum(if(is_late, bit_count(bits), 0)) AS n_late"),
    )


def sliding_reject_counts(
    requests: DataFrame, model: Model, window_duration: str, slide_duration: str
) -> DataFrame:
    """Count all requests and those with missing or unseen values, per sliding window over `received_at`.

    `window_duration` must be a multiple of `slide_duration`. Requests are pre-aggregated per slide interval, so
    only those counts are replicated across the overlapping windows.
    """
    slide_start = F.window("received_at", slide_duration).start.alias("step_start")
    per_slide = count_ids(
        pack_ids(
            with_verdict(requests, model),
            slide_start,
            F.expr("least(verdict, 0) AS reason"),
        )
    )
    return per_slide.groupBy(
        F.window("step_start", window_duration, slide_duration).start.alias(
            "window_start"
        )
    ).agg(
        F.expr("sum(n_requests) AS n_requests"),
        F.expr(f"sum(if(reason = {MISSING}, n_requests, 0)) AS n_missing"),
        F.expr(f"sum(if(reason = {UNSEEN}, n_requests, 0)) AS n_unseen"),
    )
