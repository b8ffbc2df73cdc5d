"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from bandwright.limits import BROADCAST_BYTES
from bandwright.operators.lookups import lookup_join
from bandwright.operators.scoring import score
from bandwright.plans import evaluation, features, monitoring, pricing, training
from bandwright.plans.inputs import Inputs
from tests.support import physical_plan

# The JVM does not JIT-compile methods above this bytecode size, so they are interpreted for every row.
JIT_LIMIT_BYTES = 8000


def test_scoring_prunes_columns_and_avoids_shuffles_and_udfs(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    plan = physical_plan(
        score(inputs.requests, inputs.model).select("request_id", "predicted_label")
    )
    assert not re.search("Exchange|Python|UDF|dealer_id|received_at", plan)


def test_required_input_filter_is_pushed_down(spark, small_dir):
    assert "PushedFilters: [IsNotNull(maintenance)" in physical_plan(
        pricing.required_valid(spark, small_dir)
    )


def test_per_dealer_limit_is_applied_before_shuffle(spark, small_dir):
    plan = physical_plan(pricing.least_certain_per_dealer(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(dealer_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "query",
    [features.split_train_test, features.index_features, features.scale_features],
)
def test_splitting_and_encoding_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in physical_plan(query(spark, small_dir))


def test_lookup_join_avoids_skew_when_table_is_too_large_to_broadcast(
    spark, configured
):
    skewed_df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(24_000).selectExpr("id AS key", "-id AS found")
    shuffle_conf = {
        BROADCAST_BYTES.key: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(shuffle_conf):
        partition_counts = (
            lookup_join(skewed_df, lookup_df, "key")
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(n_rows for _, n_rows in partition_counts) == 24_000
    assert max(n_rows for _, n_rows in partition_counts) < 2400


@pytest.mark.parametrize(
    "query",
    [
        evaluation.evaluate_metrics,
        monitoring.live_accuracy_weekly,
        monitoring.rescore_band_changes,
        pricing.explain_predictions,
        pricing.replay_requests_as_of,
        training.predict_with_dealer_models,
    ],
)
def test_generated_methods_stay_within_jit_limit(spark, small_dir, configured, query):
    with configured({"spark.sql.adaptive.enabled": False}):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan()
        stages = getattr(
            spark._jvm.org.apache.spark.sql.execution.debug, "package"
        ).codegenStringSeq(plan)
    assert (
        0
        < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < JIT_LIMIT_BYTES
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", plan.toString())
