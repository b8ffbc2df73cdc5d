"""Test that redelivered requests are deduplicated in one shuffle without partition skew. All data is synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bandwright.cars import FEATURE_COLUMNS
from bandwright.operators.copies import deduplicate_hot_keys, partition_by_request
from bandwright.operators.demand import get_least_confident
from bandwright.operators.estimates import predict_conformal_sets
from bandwright.operators.requests import filter_complete_requests
from bandwright.plans import pricing
from tests.samples import (
    ECHO_MODEL,
    EDGE_CASE_STRINGS,
    PRICE_RANGES,
    TYPICAL_VALUES,
    make_outcome,
    request,
)
from tests.support import make_df, physical_plan, sorted_rows


@pytest.fixture
def flooded(spark):
    """Return 20,000 unique requests plus 5,000 copies of request 0, all with the same features and dealer."""
    feature_exprs = (
        f"'{TYPICAL_VALUES[name][0]}' AS {name}" for name in FEATURE_COLUMNS
    )
    ids_df = spark.range(0, 25_000, numPartitions=4)
    return ids_df.selectExpr(
        "if(id % 5 = 0, 0, id) AS request_id", "1L AS dealer_id", *feature_exprs
    )


def shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def shuffled_bytes(df):
    """Execute `df` and return the total shuffle bytes written. Requires a linear plan with AQE disabled."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    total_bytes = 0
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
        node = node.children().head()
    return total_bytes


def test_hot_key_leaves_partitions_balanced_and_uncoalesced(flooded):
    partitioned_df = partition_by_request(
        deduplicate_hot_keys(flooded, flooded), FEATURE_COLUMNS
    )
    partition_sizes = [
        n_rows
        for _, n_rows in partitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 20_001)
    assert max(partition_sizes) < 3000


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_partition_count_follows_session_config(flooded, configured, setting):
    with configured({f"spark.sql.{setting}": 13}):
        assert (
            partition_by_request(flooded, FEATURE_COLUMNS).rdd.getNumPartitions() == 13
        )


def test_band_sets_shuffle_requests_and_outcomes_once_each(
    spark, odd_dir, configured, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        plans.append(physical_plan(pricing.quote_band_sets(spark, odd_dir)))
    assert shuffle_keys("".join(plans)).count("request_id") == 2


@pytest.mark.parametrize("n_copies", [2, 1500])
def test_band_sets_handle_duplicates_null_ids_and_invalid_outcomes(spark, n_copies):
    # Requests 0 to 8 are confirmed. Request 0 has the lowest true-band probability, so it sets the threshold.
    requests = [request(i) for i in range(12)] + [
        request(12, safety=""),
        request(13, maintenance=None),
    ]
    requests += [request(1), request(None)] * n_copies
    outcomes = [make_outcome(i, i, "low" if i else "med") for i in range(10)]
    outcomes += [
        make_outcome(10, 9, None, day=2),
        make_outcome(11, 10, "LOW"),
        make_outcome(12, None, "vhigh"),
    ]
    outcomes += [make_outcome(13, 12, "vhigh"), make_outcome(14, 99, "vhigh")]
    band_sets_df = predict_conformal_sets(
        make_df(spark, "price_requests", requests),
        make_df(spark, "request_outcomes", outcomes * 2),
        ECHO_MODEL,
        make_df(spark, "price_ranges", PRICE_RANGES),
    )
    expected = [
        (request_id, band, band == "low")
        for request_id in (None, *range(12))
        for band in ("low", "med")
    ]
    assert sorted_rows(band_sets_df, "request_id", "band", "is_predicted") == sorted(
        expected, key=repr
    )


def test_least_confident_uses_one_shuffle(spark, odd_dir):
    assert shuffle_keys(
        physical_plan(pricing.least_certain_per_dealer(spark, odd_dir))
    ) == ["dealer_id"]


def test_hot_key_is_deduplicated_before_shuffle_by_dealer(flooded):
    ranked_df = get_least_confident(flooded, ECHO_MODEL, per_dealer=3)
    assert shuffle_keys(physical_plan(ranked_df)) == ["dealer_id", "request_id"]
    assert sorted_rows(ranked_df, "review_rank", "request_id") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_least_confident_ranks_duplicates_and_null_ids_once(spark):
    # The model has lower confidence for maintenance "med" than for "low".
    requests = [request(request_id, dealer_id=1) for request_id in (1, 1, 2, 3, 3)]
    requests += [request(9, dealer_id=1, maintenance="med")] * 20
    requests += [
        request(4, dealer_id=None),
        request(5, dealer_id=2, doors=""),
        request(6, dealer_id=2, safety=None),
    ]
    requests += [
        request(None, dealer_id=3, maintenance=value) for value in ("low", "med")
    ] + [request(7, dealer_id=3)]
    ranked_df = get_least_confident(
        make_df(spark, "price_requests", requests).repartition(3),
        ECHO_MODEL,
        per_dealer=3,
    )
    expected = [(1, 1, 9), (1, 2, 1), (1, 3, 2), (3, 1, None), (3, 2, 7)]
    assert sorted_rows(ranked_df, "dealer_id", "review_rank", "request_id") == expected


def test_complete_requests_shuffle_under_half_the_bytes_of_distinct(spark, configured):
    rng = random.Random(0)
    request_ids = rng.sample(range(10**9), 30_000)
    rows = [
        request(
            i, **{name: rng.choice(TYPICAL_VALUES[name]) for name in FEATURE_COLUMNS}
        )
        for i in request_ids
    ]
    requests_df = make_df(spark, "price_requests", rows).coalesce(2)
    with configured(
        {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 2}
    ):
        baseline_bytes = shuffled_bytes(
            requests_df.select("request_id", *FEATURE_COLUMNS).distinct()
        )
        assert (
            0
            < shuffled_bytes(filter_complete_requests(requests_df))
            < baseline_bytes / 2
        )


@pytest.mark.parametrize("n_copies", [2, 1500])
@pytest.mark.parametrize("repeated_id", [None, -1])
def test_complete_requests_drop_only_exact_duplicates_and_keep_edge_case_strings(
    spark, n_copies, repeated_id
):
    rows = [request(i, doors=text) for i, text in enumerate(EDGE_CASE_STRINGS)] * 2
    rows += [request(repeated_id, doors=doors) for doors in ("2", "3", "")] * n_copies
    expected = {
        tuple(row[name] for name in ("request_id", *FEATURE_COLUMNS))
        for row in rows
        if row["doors"]
    }
    assert sorted_rows(
        filter_complete_requests(make_df(spark, "price_requests", rows))
    ) == sorted(expected, key=repr)
